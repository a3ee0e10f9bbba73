"""trendspan: Spark-native analytics for ranked-chart time series.

A ranked chart (for example a trending-video list) is polled repeatedly. Each
poll yields one snapshot row per charting item. trendspan ingests archived CSV
files and landed API payloads into one snapshot table, turns each item's
history into lifecycle and content features, reduces and clusters them,
validates and names the clusters, and mines tag association rules. Every step
is a DataFrame job, so it runs unchanged on a laptop or a large cluster.

Layout:

* ``trendspan.sources``   - archive CSV bodies, landed JSON payloads, sinks
* ``trendspan.functions`` - column expressions (dates, counts, text, tags)
* ``trendspan.operators`` - DataFrame -> DataFrame operators
* ``trendspan.plans``     - end-to-end jobs over a folder of tables
* ``trendspan.streaming`` - Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
