"""Loading the stored mart set for analysis, with fallbacks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from usagelens.operators import features as feat
from usagelens.operators import funnels as fun
from usagelens.operators import spans as sp
from usagelens.operators import usage as ops
from usagelens.plans.common import PROCESSED_AT, table
from usagelens.plans.jobs import build_marts
from usagelens.session import work_dir
from usagelens.sources import read_csv_table

# The tables an analysis session needs; funnel tables may be missing.
REQUIRED = ["mart_top_features", "mart_dashboard_overview", "int_user_sessions", "int_feature_popularity", "stg_usage"]
OPTIONAL = ["int_funnel_conversions"]

SCHEMAS = {
    "stg_usage": "window_start timestamp, user_id string, feature string, event_count int, source_job string, processed_at timestamp",
    "int_feature_popularity": "feature string, total_events long, unique_users long, active_days long, avg_events_per_occurrence double, events_per_user double",
    "int_user_sessions": "user_id string, session_start timestamp, session_end timestamp, feature_count long, total_events long, hourly_periods_active long, session_duration_hours double",
    "mart_dashboard_overview": "total_unique_users long, total_events long, avg_events_per_user double, avg_features_per_user double, avg_session_duration_hours double",
    "mart_top_features": "feature string, total_events long, unique_users long, events_per_user double, rank int, percentage_of_total double",
}

FUNNEL_CONVERSIONS = (
    "funnel_type string, funnel_step string, step_order int, users_at_step long, "
    "users_at_previous_step long, step_conversion_rate double"
)


def derive_marts(usage: DataFrame, funnel_steps: DataFrame | None, processed_at=PROCESSED_AT) -> dict:
    """The mart set computed from base tables, lazily."""
    staged_full = ops.stage_usage(usage, processed_at)
    staged = ops.staged_core(staged_full)
    popularity = feat.feature_popularity(staged)
    spans = sp.user_activity_span(staged)
    marts = {
        "stg_usage": staged_full,
        "int_feature_popularity": popularity,
        "int_user_sessions": spans,
        "mart_dashboard_overview": sp.overview_kpis(spans),
        "mart_top_features": feat.ranked_features(popularity),
    }
    if funnel_steps is not None:
        marts["int_funnel_conversions"] = fun.funnel_step_conversion(fun.funnel_step_counts(funnel_steps))
    return marts


def _try_read(spark: SparkSession, folder: str, name: str, fmt: str, schema) -> DataFrame | None:
    """A stored table, or None if its folder is missing.  Any other fault is raised, not hidden."""
    path = f"{folder.rstrip('/')}/{name}"
    try:
        # A missing path fails when the read is defined.
        if fmt == "csv":
            return read_csv_table(spark, path, T._parse_datatype_string(schema))
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def load_marts(
    spark: SparkSession, folders: list[tuple[str, str]], usage: DataFrame | Callable[[], DataFrame], funnel_steps: DataFrame | None
):
    """The first complete mart set among ``folders``, else marts derived from base tables.

    ``folders`` lists (folder, format) pairs in order of preference, format
    'csv' or 'parquet'.  A folder is used when it holds every required table;
    a missing funnel table becomes an empty table of the right schema.  Base
    tables are touched only if no folder is complete; ``usage`` may be a function that reads them.
    Returns (tables, source) with source the chosen folder or 'derived'.
    """
    for folder, fmt in folders:
        found = {name: _try_read(spark, folder, name, fmt, SCHEMAS[name]) for name in REQUIRED}
        if all(df is not None for df in found.values()):
            for name in OPTIONAL:
                df = _try_read(spark, folder, name, fmt, FUNNEL_CONVERSIONS)
                found[name] = df if df is not None else spark.createDataFrame([], FUNNEL_CONVERSIONS)
            return found, f"{fmt}:{folder}"
    derived = derive_marts(usage() if callable(usage) else usage, funnel_steps)
    if "int_funnel_conversions" not in derived:
        derived["int_funnel_conversions"] = spark.createDataFrame([], FUNNEL_CONVERSIONS)
    return derived, "derived"


def mart_load_with_fallback(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the marts as Parquet, then load them preferring a CSV folder (absent here), then Parquet.

    A second load with no usable folder derives the marts from the base
    tables.  Output: one row per (load, table) with the source used and the
    row count.
    """
    out_dir = out_dir or work_dir(spark, "marts_for_loading")
    usage, steps = table(spark, data_dir, "usage_hourly"), table(spark, data_dir, "funnel_steps")
    build_marts(usage, steps, f"{out_dir}/parquet")
    preferred = [(f"{out_dir}/csv", "csv"), (f"{out_dir}/parquet", "parquet")]
    rows = []
    for label, folders in (("stored", preferred), ("fallback", [(f"{out_dir}/missing", "parquet")])):
        tables, source = load_marts(spark, folders, usage, steps)
        kind = source.split(":", 1)[0]
        for name in sorted(tables):
            rows.append((label, name, kind, tables[name].count()))
    return spark.createDataFrame(rows, "load string, table_name string, source string, row_count bigint")
