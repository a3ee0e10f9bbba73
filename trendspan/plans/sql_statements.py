"""SQL (DuckDB dialect) stating the results of jobs that plain SQL can express.

Each ``.sql`` file beside the plan modules answers one question over the raw
tables, registered as views under their table names. They are the
specification the Spark jobs are tested against, not an execution path.
A file may include another as a sub-query by naming it in braces, e.g.
``{tag_baskets}``.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).resolve().parent
FEATURES_SQL = HERE.parent / "operators" / "video_features.sql"
INCLUDES = ("hand_labels", "tag_baskets", "k_distance_curve")

#: Job name -> the SQL file that states its result.
QUERY_SQL = {
    "build_features": "video_features",
    "daily_view_gains": "daily_view_gains",
    "weekly_rising_tags": "weekly_rising_tags",
    "dataset_summary": "dataset_summary",
    "chart_turnover": "chart_turnover",
    "chart_survival_curves": "chart_survival_curves",
    "top_categories": "top_categories",
    "observation_stats": "observation_stats",
    "observation_histogram": "observation_histogram",
    "missing_value_counts": "missing_value_counts",
    "singleton_videos": "singleton_videos",
    "dedupe_snapshots": "first_arrival_snapshots",
    "upsert_snapshot_backfill": "first_arrival_snapshots",
    "min_observations_filter": "min_observations_rows",
    "recent_days_window": "recent_days_rows",
    "drop_undated_rows": "dated_rows",
    "view_deltas": "view_deltas",
    "snapshot_grid": "snapshot_grid",
    "first_observed_metadata": "first_observed_metadata",
    "normalized_trajectories": "normalized_trajectories",
    "label_snapshots": "label_snapshots",
    "cluster_sizes": "cluster_sizes",
    "cluster_centroids": "cluster_centroids",
    "label_crosstab": "label_crosstab",
    "adjusted_rand_index": "adjusted_rand_index",
    "calinski_harabasz": "calinski_harabasz",
    "silhouette_score": "silhouette_score",
    "tag_baskets": "tag_baskets",
    "top_tags": "top_tags",
    "distinctive_tags": "distinctive_tags",
    "cluster_tfidf_tags": "cluster_tfidf_tags",
    "tag_cooccurrence_edges": "tag_cooccurrence_edges",
    "k_distance_curve": "k_distance_curve",
    "suggest_eps": "suggest_eps",
}


def statement(name: str) -> str:
    """The SQL text of ``name``, with included sub-queries expanded."""
    path = FEATURES_SQL if name == "video_features" else HERE / f"{name}.sql"
    text = path.read_text()
    for inc in INCLUDES:
        marker = "{" + inc + "}"
        if marker in text:
            text = text.replace(marker, _body(statement(inc)))
    return text


def _body(sql: str) -> str:
    """A statement without comment lines or trailing semicolon, for use as a sub-query."""
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def query_sql(query: str) -> str:
    """The SQL stating the result of job ``query``."""
    return statement(QUERY_SQL[query])
