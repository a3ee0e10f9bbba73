"""Judge URLs by host and path rules, as web-scale block lists do.

A rule ``host/path`` fits its host and every subdomain when the URL's path
starts with the rule's path. Each URL is expanded into the host suffixes and
path prefixes that a rule could have, the expressions meet the rules on a short
hash, full digests confirm the match, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import read_table

#: Copies of each rule; URLs pick one at random, so that a rule which fits most URLs is spread.
SPREAD = 16

#: The site rules that pages are judged by: (verdict, host and path).
PAGE_RULES = (
    ("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
    ("allow", "com/fr/"), ("block", "com/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?``, ``#`` or the end, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """Rules as rows (verdict, rule) from (verdict, ``host/path``) pairs."""
    return spark.createDataFrame(list(rules), "verdict string, rule string")


def _short(expression: Column) -> Column:
    return F.xxhash64(expression).bitwiseAND(0xFFFFFFFF)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has ``verdict`` and ``rule`` (host, then path from its first
    ``/``). The longest rule that fits wins; of rules given twice, ``block``
    wins. URLs that no rule fits get ``default`` and a null ``rule``; so do
    null URLs and texts without ``://``, whose host and path are empty. Every
    row is kept, repeated ones too. Columns of ``pages`` with one of the four
    names are replaced.

    Distinct URLs are expanded, not rows. Only lengths that rules have are
    expanded; there are at most as many as a URL has characters.
    """
    rules = (rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
             .withColumn("_host", F.substring_index("rule", "/", 1))
             .withColumn("_digest", F.sha2("rule", 256)))
    labels, lengths = (sorted(r[0] for r in rules.select(c).distinct().collect()) for c in (
        F.size(F.split("_host", r"\.")), F.length("rule") - F.length("_host")))

    places = pages.select(host_of(F.col(url)).alias("_h"), path_of(F.col(url)).alias("_p")).distinct()
    suffixes = F.array_compact(F.array(*[
        F.when(F.size(F.split("_h", r"\.")) >= n, F.substring_index("_h", ".", -n)) for n in labels]))
    prefixes = F.array_compact(F.array(*[
        F.when(F.length("_p") >= n, F.substring("_p", 1, n)) for n in lengths]))
    asked = (places.withColumn("_suffix", F.explode(suffixes)).withColumn("_prefix", F.explode(prefixes))
             .withColumn("_expression", F.concat("_suffix", "_prefix"))
             .withColumn("_short", _short(F.col("_expression")))
             .withColumn("_copy", F.pmod(F.xxhash64("_h", "_p"), F.lit(SPREAD))))
    offered = rules.select("rule", "verdict", F.col("_digest"), _short(F.col("rule")).alias("_short"),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))).alias("_copy"))
    fitting = asked.join(offered, ["_short", "_copy"]).where(F.sha2("_expression", 256) == F.col("_digest"))
    best = F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict"))
    judged = fitting.groupBy("_h", "_p").agg(best.alias("_best"))

    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return (pages.select(*kept, host_of(F.col(url)).alias("_h"), path_of(F.col(url)).alias("_p"))
            .join(judged, ["_h", "_p"], "left")
            .select(*kept, F.col("_h").alias("host"), F.col("_p").alias("path"), F.col("_best.rule").alias("rule"),
                    F.coalesce("_best.verdict", F.lit(default)).alias("verdict")))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict under ``PAGE_RULES``."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, PAGE_RULES)).drop("url")
