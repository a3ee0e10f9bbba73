"""From raw documents to training sequences: the corpus operators in a row.

Each stage takes the documents that the stage before it kept. All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendspan.llm.decontamination import find_passages
from trendspan.llm.packing import pack_pieces, token_pieces
from trendspan.llm.quality import ACCEPTED_FROM, train_quality, with_quality
from trendspan.llm.simhash import near_duplicate_groups
from trendspan.llm.suffix_dedup import remove_repeated_passages
from trendspan.llm.tables import read_table, shuffle_partitions, stored_by
from trendspan.llm.tokens import vocabulary_path
from trendspan.session import checkpointed, new_work_dir, shuffles_removed


def whole_rows(docs: DataFrame) -> DataFrame:
    """Each document as one column ``doc`` beside its id and text, so that columns that a step adds cannot clash with its own."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "text")


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = train_quality(docs, read_table(spark, data_dir, "labels"))
    return with_quality(whole_rows(docs), model, ("doc",)).where(F.col("score") >= ACCEPTED_FROM).select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id, a null id only if there is no other.

    Rows are told apart by a stored number, as ids may be null or repeated. Each
    text is stored once, in chunks that learn which of their rows stay.
    """
    row, chunk = F.monotonically_increasing_id(), F.shiftright("row", 10).alias("chunk")
    rows = stored_by(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), row.alias("row")).select("*", chunk),
                     "chunk", shuffle_partitions(spark))
    groups = near_duplicate_groups(rows.select("row", "doc.text"), "row").select(F.col("id").alias("row"), "component")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).getField("row").alias("row")
    kept = groups.join(rows.select("row", "doc.doc_id"), "row").groupBy("component").agg(first)
    stay = kept.groupBy(chunk).agg(F.collect_list("row").alias("stay"))
    return rows.join(stay, "chunk").where(F.array_contains("stay", F.col("row"))).select("doc.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents have.

    Characters that a passage's edge splits go with it. Documents of which
    nothing is left go as well; those that were empty stay.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc")
    found = remove_repeated_passages(docs.select(others, F.col("text").isNull().alias("absent"), "doc_id", "text"), ("doc", "absent"))
    text = F.when(~F.col("absent"), F.when(F.size("removed") == 0, F.col("left").cast("string")).otherwise(F.col("left_text")))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return found.where("size(removed) = 0 or left_text != ''").select(
        *[(changed[c] if c in changed else F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    found = find_passages(whole_rows(docs), read_table(spark, data_dir, "benchmark"), ("doc",))
    return found.where(F.size("hits") == 0).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as token pieces, packed into training sequences."""
    return pack_pieces(checkpointed(token_pieces(docs, vocabulary_path())), ["doc_id", "piece"])


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each),
    ("suffix-array dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        with shuffles_removed(spark):
            stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
