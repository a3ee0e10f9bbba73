"""Render dialogues for training once from each speaker's side.

For every speaker of a conversation the dialogue is written with that speaker
as the assistant and all others as named users. Only the assistant's own words
are marked for the loss. All work is done by SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import numbered, read_table

#: Messages in one row of the result; longer dialogues continue in further rows.
MESSAGES_PER_PART = 256
#: Speakers who set the scene and take no side.
NARRATORS = ("system",)


def _plain(words: Column) -> Column:
    """Words that hold no control mark: ``<|`` becomes ``<\\|``, and marks broken so before get one more backslash."""
    return F.regexp_replace(words, r"<(\\*)\|", r"<\\$1|")


def _head(role: Column, name: Column) -> Column:
    """What stands before a message: its role, and a user's name."""
    return F.concat(F.lit("<|im_start|>"), role, F.when(role == "user", F.concat(F.lit(" name="), name)).otherwise(""), F.lit("\n"))


def rotate_perspectives(turns: DataFrame, narrators: tuple[str, ...] = NARRATORS,
                        most: int = MESSAGES_PER_PART) -> DataFrame:
    """Rows (conv_id, perspective, part, n_messages, text, trained) for each speaker of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``;
    other columns are ignored. Messages follow ``turn``, nulls first; ties
    follow speaker and text, and repeated rows are repeated messages. A null
    speaker is called ``unknown``, a null text is empty, and rows with a null
    ``conv_id`` form one conversation. Narrators keep their own role and get no
    perspective; a conversation of narrators alone gives no row.

    What speakers write cannot open or end a turn: ``<|`` in a text or a name
    is written ``<\\|`` (reversibly, see ``_plain``), and line breaks in a name
    become spaces.

    ``trained`` has (start, end) character ranges of ``text`` that count for
    the loss: what the perspective's speaker says and the end mark after it. A
    row holds at most ``most`` messages; the parts of a dialogue, numbered from
    0, follow each other without a gap, so that a conversation of any length is
    spread over many tasks.
    """
    said = turns.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("speaker"),
                        _plain(F.coalesce("text", F.lit(""))).alias("text"))
    order = numbered(said, ["conv_id", "turn", "speaker", "text"], "place").withColumn("conv", F.struct("conv_id"))
    begins = order.groupBy("conv").agg(F.min("place").alias("begin"))
    parts = (order.join(begins, "conv").withColumn("part", F.floor((F.col("place") - F.col("begin")) / most).cast("int"))
             .groupBy("conv", "part").agg(F.array_sort(F.collect_list(F.struct("place", "speaker", "text"))).alias("said")))
    speakers = order.where(~F.col("speaker").isin(*narrators)).select("conv", F.col("speaker").alias("perspective")).distinct()

    own = F.col("perspective")
    messages = F.transform("said", lambda m: F.struct(
        F.when(m["speaker"].isin(*narrators), m["speaker"]).when(m["speaker"] == own, "assistant").otherwise("user").alias("role"),
        _plain(F.regexp_replace(m["speaker"], "[\\r\\n]+", " ")).alias("name"), m["text"].alias("text")))
    written = F.transform("messages", lambda m: F.struct(
        _head(m["role"], m["name"]).alias("head"), F.concat(m["text"], F.lit("<|im_end|>\n")).alias("body"),
        (m["role"] == "assistant").alias("trained")))
    ends = F.transform("written", lambda m, i: F.aggregate(
        F.slice("written", 1, i + 1), F.lit(0), lambda n, w: n + F.length(w["head"]) + F.length(w["body"])))
    spans = F.filter(F.transform("written", lambda m, i: F.struct(
        (F.col("ends")[i] - F.length(m["body"])).alias("start"), (F.col("ends")[i] - 1).alias("end"),
        m["trained"].alias("trained"))), lambda s: s["trained"])
    return (parts.join(speakers, "conv").withColumn("messages", messages).withColumn("written", written)
            .withColumn("ends", ends).select(
                "conv.conv_id", "perspective", "part", F.size("said").alias("n_messages"),
                F.array_join(F.transform("written", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
                F.transform(spans, lambda s: F.struct(s["start"], s["end"])).alias("trained")))


def speaker_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation, rendered from the side of each of its speakers."""
    return rotate_perspectives(read_table(spark, data_dir, "conversations"))
