"""Fingerprints that estimate how much of a document another one contains.

A sketch keeps every shingle hash below a fixed share of the hash range, so a
long document keeps more hashes than a short one and sketches of parts merge
into the sketch of the whole by union. All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import read_table, shuffle_partitions

SHINGLE_WORDS = 5
#: The share of shingle hashes that a sketch keeps is one in this many. A text of ten
#: words has six shingles; with one in two, it keeps none of them once in 64 times.
KEPT_ONE_IN = 2
#: Text bytes that one window partition holds, about.
PARTITION_BYTES = 32 << 20


def sketch(text: Column, shingle: int = SHINGLE_WORDS, one_in: int = KEPT_ONE_IN) -> Column:
    """The sorted distinct shingle hashes below the threshold, and always the least hash.

    A text of fewer words than ``shingle`` is one shingle, also without words;
    a null text counts as empty. The least hash makes sure that no sketch is
    empty; like the others it survives a merge.
    """
    below = -(1 << 63) + (1 << 64) // one_in
    words = F.transform(F.split(F.coalesce(text, F.lit("")), r"\s+"), lambda w: F.xxhash64(w))

    def hashes(codes: Column) -> Column:
        places = F.sequence(F.lit(0), F.greatest(F.size(codes) - shingle, F.lit(0)))
        return F.transform(places, lambda i: F.xxhash64(*[F.get(codes, i + k) for k in range(shingle)]))

    def kept(all_hashes: Column) -> Column:
        return F.sort_array(F.array_distinct(F.concat(
            F.array(F.array_min(all_hashes)), F.filter(all_hashes, lambda h: h < below))))

    # a one-element array names a value, which is then computed once and not for each use
    return F.transform(F.transform(F.array(words), hashes), kept)[0]


def containment(a: Column, b: Column, one_in: int = KEPT_ONE_IN) -> Column:
    """The estimated share of the smaller document's shingles that the other one has, from 0 to 1.

    Hashes below the threshold decide. Where one document is too short to have
    any, the least hashes are compared.
    """
    below = -(1 << 63) + (1 << 64) // one_in
    common = F.size(F.array_intersect(a, b))
    smaller = F.least(F.size(a), F.size(b))
    short = (a[0] >= below) | (b[0] >= below)
    least_shared = F.array_contains(a, b[0]) | F.array_contains(b, a[0])
    return F.when(short, least_shared.cast("double")).otherwise(common / smaller)


def merged(sketches: Column, one_in: int = KEPT_ONE_IN) -> Column:
    """The sketch of several texts together, from an array of their sketches.

    Hashes above the threshold that were a part's least are left out, unless one is the least of all.
    """
    below = -(1 << 63) + (1 << 64) // one_in
    return F.filter(F.sort_array(F.array_distinct(F.flatten(sketches))), lambda h, i: (i == 0) | (h < below))


def as_text(hashes: Column) -> Column:
    """A sketch as hexadecimal text, 16 digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next_row(rows: DataFrame, order: str, value: str, name: str, size: str) -> DataFrame:
    """Add ``name``: ``value`` of the next row by ``order``; the last row gets the first one's.

    Rows are dealt into ranges of ``order`` of about ``PARTITION_BYTES`` by the
    number column ``size``. The first row of each range is copied to the end of
    the range before, so that no window holds more than one range.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    ranges = max(shuffle_partitions(rows.sparkSession), -(-total // PARTITION_BYTES))
    bounds = sorted(set(rows.approxQuantile(order, [i / ranges for i in range(1, ranges)], 0.2 / ranges))) if total else []
    at = F.lit(0)
    if bounds:
        at = F.size(F.filter(F.lit(bounds), lambda b: b <= F.col(order)))
    dealt = rows.withColumn("_range", F.when(F.col(order).isNull(), 0).otherwise(at))
    firsts = [r for r in dealt.groupBy("_range").agg(F.min(order).alias("first")).orderBy("_range").collect()
              if r["first"] is not None]
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("copied"))
    places = F.array(own)
    if firsts:
        before = F.create_map(*[F.lit(x) for i, r in enumerate(firsts) for x in (r["first"], firsts[i - 1]["_range"])])
        copy = F.element_at(before, F.col(order))
        places = F.when(copy.isNotNull(), F.array(own, F.struct(copy.alias("range"), F.lit(True).alias("copied")))).otherwise(places)
    window = Window.partitionBy("_place.range").orderBy("_place.copied", order)
    return (dealt.withColumn("_place", F.explode(places)).withColumn(name, F.lead(value).over(window))
            .where("not _place.copied").drop("_place", "_range"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with their likeness.

    In a copy, the second half of the characters is replaced by as many from
    the start of the next document's text. Likeness is the estimated
    containment in the smaller of the two texts.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.length("text")
    half = F.floor(n / 2).cast("int")
    # sketches are as large as the text, so they are made where its next row is known
    pairs = with_next_row(docs.withColumn("size", F.octet_length("text")), "doc_id", "text", "next", "size").select(
        "doc_id", "text", "next", n.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), n - half), F.substring("next", F.lit(1), half)).alias("edited"))
    done = pairs.select("doc_id", "n_chars", "edited", sketch(F.col("text")).alias("sketch"),
                        sketch(F.col("next")).alias("following"), sketch(F.col("edited")).alias("edited_sketch"))
    return done.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), F.col("following")).alias("near_next"))
