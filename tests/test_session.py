"""Tables that a job writes on its way leave nothing but themselves on disk."""

from __future__ import annotations

from pyspark.sql import functions as F

from trendspan.session import checkpointed


def test_written_tables_leave_no_shuffle_files(spark):
    shuffles = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().shuffleStatuses()
    held = [spark.range(1000).groupBy((F.col("id") % (7 + i)).alias("k")).count() for i in range(4)]
    before = shuffles.size()
    tables = [checkpointed(df) for df in held]
    assert shuffles.size() <= before
    assert [t.count() for t in tables] == [df.count() for df in held] == [7, 8, 9, 10]
