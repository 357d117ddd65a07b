"""Data-quality checks.  Each returns a DataFrame and never raises.

Every check is one aggregate (or a grouped aggregate for per-value
failures), so a check over a large table is a single scan with map-side
partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.operators.spans import user_activity_span

# Accepted subscription values, compared exactly.
ACCEPTED_SUBSCRIPTIONS = ["Premium", "Free", "Trial", "Enterprise"]

NULL_RATE_THRESHOLD = 0.05
DUPLICATE_RATE_THRESHOLD = 0.01


def check_not_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """NULL rows per listed column (empty text is not NULL)."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack_args = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.selectExpr(f"stack({len(cols)}, {stack_args}) as (column_name, null_rows)").select(
        "column_name", F.col("null_rows").cast("long")
    )


def check_range(df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Rows whose value lies outside [lo, hi]; NULL passes."""
    v = F.col(col)
    return df.agg(F.count_if((v < lo) | (v > hi)).cast("long").alias("failing_rows")).select(
        F.lit(col).alias("column_name"),
        F.lit(lo).cast("long").alias("lo"),
        F.lit(hi).cast("long").alias("hi"),
        "failing_rows",
    )


def check_unique(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their row counts."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_accepted_values(df: DataFrame, col: str, values: list[str] | None = None) -> DataFrame:
    """Distinct values outside the accepted list (exact text), with row counts; NULL passes."""
    values = ACCEPTED_SUBSCRIPTIONS if values is None else values
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def check_relationship(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Child key values with no equal parent key, with their child row counts; NULL passes.

    Child rows are counted per key first, so the anti join sees one row per
    distinct key rather than every child row.
    """
    per_key = child.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("orphan_rows"))
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return per_key.join(parents, key, "left_anti")


def check_sessions(usage: DataFrame) -> DataFrame:
    """Activity spans with negative durations or zero events; a row only when a problem exists.

    Spans use the stored rows with non-NULL user_id and window_start, and
    sum event_count as stored.
    """
    rows = usage.where(F.col("user_id").isNotNull() & F.col("window_start").isNotNull())
    spans = user_activity_span(rows)
    report = spans.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("session_duration_hours") < 0).alias("invalid_durations"),
        F.count_if(F.col("total_events") == 0).alias("zero_event_sessions"),
    )
    return report.where((F.col("invalid_durations") > 0) | (F.col("zero_event_sessions") > 0)).select(
        F.lit("user_activity_span").alias("table_name"),
        F.col("total_records").cast("long"),
        F.col("invalid_durations").cast("long"),
        F.col("zero_event_sessions").cast("long"),
    )


def quality_gate(
    df: DataFrame,
    cols: list[str] | None = None,
    key: str | None = None,
    null_threshold: float = NULL_RATE_THRESHOLD,
    duplicate_threshold: float = DUPLICATE_RATE_THRESHOLD,
) -> DataFrame:
    """Null rate per column and duplicate-key rate against thresholds; passes at or below.

    duplicate_rate = (rows - distinct non-NULL keys) / rows.  With no rows,
    every rate is 0.0 and passes.
    """
    cols = list(df.columns) if cols is None else cols
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"null_rate:{c}") for c in cols]
    if key is not None:
        aggs.append(F.countDistinct(F.col(key)).alias("__distinct_keys"))
    counts = df.agg(*aggs)
    rows = F.col("__rows")
    entries = []
    for c in cols:
        rate = F.when(rows > 0, F.col(f"`null_rate:{c}`") / rows).otherwise(F.lit(0.0))
        entries.append(F.struct(F.lit(f"null_rate:{c}").alias("check_name"), rate.alias("value"),
                                F.lit(null_threshold).alias("threshold")))
    if key is not None:
        rate = F.when(rows > 0, (rows - F.col("__distinct_keys")) / rows).otherwise(F.lit(0.0))
        entries.append(F.struct(F.lit("duplicate_rate").alias("check_name"), rate.alias("value"),
                                F.lit(duplicate_threshold).alias("threshold")))
    return counts.select(F.explode(F.array(*entries)).alias("e")).select(
        F.col("e.check_name").alias("check_name"),
        F.col("e.value").cast("double").alias("value"),
        F.col("e.threshold").cast("double").alias("threshold"),
        (F.col("e.value") <= F.col("e.threshold")).alias("passed"),
    )


def data_quality_report(
    usage: DataFrame,
    registrations: DataFrame,
    events: DataFrame,
    range_lo: int = 1,
    range_hi: int = 1000,
    accepted: list[str] | None = None,
    gate_key: str = "event_id",
    null_threshold: float = NULL_RATE_THRESHOLD,
    duplicate_threshold: float = DUPLICATE_RATE_THRESHOLD,
) -> DataFrame:
    """One row per check over the raw tables: check_name, table_name, failing, total, passed.

    The usage checks share one scan, the registration checks one grouped
    aggregate and the gate one scan of the events; every check runs even when
    another fails.  Gate rows carry failing counts (NULL rows, or rows minus
    distinct keys) and pass when the rate is at or below the threshold.
    """
    accepted = ACCEPTED_SUBSCRIPTIONS if accepted is None else accepted
    ec = F.col("event_count")
    u = usage.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("window_start").isNull()).alias("nn_ws"),
        F.count_if(ec.isNull()).alias("nn_ec"),
        F.count_if((ec < range_lo) | (ec > range_hi)).alias("range"),
    )
    orphans = check_relationship(usage, registrations, "user_id").agg(
        F.coalesce(F.sum("orphan_rows"), F.lit(0)).alias("orphans")
    )
    # Two one-row aggregates merged without a join: union, then take each column's value.
    usage_side = (
        u.select("total", "nn_ws", "nn_ec", "range", F.lit(None).cast("long").alias("orphans"))
        .unionByName(
            orphans.select(
                F.lit(None).cast("long").alias("total"),
                F.lit(None).cast("long").alias("nn_ws"),
                F.lit(None).cast("long").alias("nn_ec"),
                F.lit(None).cast("long").alias("range"),
                F.col("orphans").cast("long"),
            )
        )
        .agg(*[F.max(c).alias(c) for c in ["total", "nn_ws", "nn_ec", "range", "orphans"]])
    )
    usage_rows = _explode_checks(
        usage_side,
        "usage_hourly",
        [
            ("not_null:window_start", "nn_ws"),
            ("not_null:event_count", "nn_ec"),
            ("range:event_count", "range"),
            ("relationship:user_id", "orphans"),
        ],
    )

    tier = F.col("subscription_tier")
    per_user = registrations.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(tier.isNotNull() & ~tier.isin(accepted)).alias("bad_tier"),
    )
    r = per_user.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total"),
        F.coalesce(
            F.sum(F.when(F.col("user_id").isNotNull() & (F.col("n") > 1), F.col("n"))), F.lit(0)
        ).alias("dup"),
        F.coalesce(F.sum("bad_tier"), F.lit(0)).alias("bad"),
    )
    reg_rows = _explode_checks(
        r, "registrations", [("unique:user_id", "dup"), ("accepted:subscription_tier", "bad")]
    )
    basic = usage_rows.unionByName(reg_rows).withColumn("passed", F.col("failing") == 0)

    cols = list(events.columns)
    g = events.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{i}") for i, c in enumerate(cols)],
        F.countDistinct(F.col(gate_key)).alias("distinct_keys"),
    )
    g = g.withColumn("dups", F.col("total") - F.col("distinct_keys"))
    gate_rows = _explode_checks(
        g,
        "app_events",
        [(f"gate:null_rate:{c}", f"null_{i}") for i, c in enumerate(cols)] + [("gate:duplicate_rate", "dups")],
        thresholds=[null_threshold] * len(cols) + [duplicate_threshold],
    )
    gate_rows = gate_rows.withColumn(
        "passed",
        F.when(F.col("total") > 0, F.col("failing") / F.col("total") <= F.col("threshold")).otherwise(True),
    ).drop("threshold")
    return basic.unionByName(gate_rows).select(
        "check_name", "table_name", F.col("failing").cast("long"), F.col("total").cast("long"), "passed"
    )


def _explode_checks(agg: DataFrame, table: str, checks, thresholds=None) -> DataFrame:
    entries = []
    for i, (name, col) in enumerate(checks):
        fields = [F.lit(name).alias("check_name"), F.col(col).cast("long").alias("failing")]
        if thresholds is not None:
            fields.append(F.lit(float(thresholds[i])).alias("threshold"))
        entries.append(F.struct(*fields))
    out = agg.select(F.explode(F.array(*entries)).alias("c"), F.col("total").cast("long").alias("total"))
    extra = ["c.threshold"] if thresholds is not None else []
    return out.select("c.check_name", F.lit(table).alias("table_name"), "c.failing", "total", *extra)
