"""Session helpers: time zone, work folders and size checks for broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Largest row count of a side that jobs broadcast after measuring it.
BROADCAST_MAX_ROWS = 2_000_000
#: Whether Spark removes a query's shuffle files when the query ends, and not when the driver next collects garbage.
_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders made inside the innermost ``stages_removed`` block.
_MADE: ContextVar[list[str] | None] = ContextVar("made", default=None)


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Snapshot instants are compared, bucketed into days and weeks and rendered
    as text in UTC, so every job runs with a UTC session.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the context's).

    Jobs write their tables and streaming checkpoints below it, because it is
    the folder every executor of the cluster can reach. A session whose tasks
    all run in one process on this machine may leave it unset; it then gets a
    new temporary folder. Any other session must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a "
                "shared folder; trendspan writes its tables below it"
            )
        root = tempfile.mkdtemp(prefix="trendspan-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of job ``name``."""
    path = f"{checkpoint_root(spark)}/trendspan/{name}-{uuid.uuid4().hex}"
    if (made := _MADE.get()) is not None:
        made.append(path)
    return path


@contextmanager
def stages_removed(spark: SparkSession) -> Iterator[Callable[..., None]]:
    """Give a function that removes the folders made inside the block so far, except those that the given tables read.

    A job of many steps then keeps the tables of one. Folders made elsewhere are left alone.
    """
    made: list[str] = []
    outer = _MADE.get()
    token = _MADE.set(made)

    def keep(*tables: DataFrame) -> None:
        read = {part for t in tables for f in t.inputFiles() for part in f.split("/")}
        for path in [p for p in made if p.rsplit("/", 1)[1] not in read]:
            hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
            made.remove(path)

    try:
        yield keep
    finally:
        _MADE.reset(token)
        if outer is not None:
            outer.extend(made)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries that run inside the block leave no shuffle files: a job of many steps then needs the disk of one."""
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` as a Parquet table in the shared folder and reading it back.

    The result is a plain file scan: later stages never recompute ``df``, a
    lost executor re-reads the table instead of replaying its plan, and
    chains of such steps (iterations) keep a one-step lineage. The table
    lives in a fresh folder below ``spark.checkpoint.dir``.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    with shuffles_removed(spark):
        df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
