"""Case-level aggregates of an event log: sizes, durations, intervals and attributes.

All of them group by case once; global figures are then taken over the
one-row-per-case table, with partial aggregation before the final exchange.
Exact medians use Spark's ``percentile``, whose buffer holds one counter per
distinct value: event counts and whole-second durations have few distinct
values however many cases there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.functions.time import elapsed_minutes, elapsed_seconds
from tracemill.operators.tracelog import ED_ROLES, LogRoles


def trace_order_key(roles: LogRoles = ED_ROLES) -> Column:
    """A struct that sorts events in trace order: time ascending, null times last, then the tie-break."""
    return F.struct(
        F.col(roles.ts).isNull().alias("t_null"), F.col(roles.ts).alias("t"), roles.order_expr().alias("o")
    )


def per_case(log: DataFrame, roles: LogRoles = ED_ROLES) -> DataFrame:
    """One row per case: event count and the earliest and latest non-null times."""
    return log.groupBy(roles.case).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min(roles.ts).alias("first_ts"),
        F.max(roles.ts).alias("last_ts"),
    )


def events_per_case_stats(cases: DataFrame) -> DataFrame:
    """Min, max, mean (2 decimals, half away from zero) and interpolated median of ``n_events``."""
    return cases.agg(
        F.min("n_events").cast("bigint").alias("min_events"),
        F.max("n_events").cast("bigint").alias("max_events"),
        F.round(F.avg("n_events"), 2).alias("mean_events"),
        F.percentile("n_events", F.lit(0.5)).alias("median_events"),
    )


def case_duration_stats(cases: DataFrame) -> DataFrame:
    """Statistics of first-to-last event time in seconds; cases without a time are left out."""
    d = cases.select(elapsed_seconds("first_ts", "last_ts").alias("d")).where(F.col("d").isNotNull())
    return d.agg(
        F.min("d").alias("min_duration_s"),
        F.max("d").alias("max_duration_s"),
        F.avg("d").alias("mean_duration_s"),
        F.percentile("d", F.lit(0.5)).alias("median_duration_s"),
    )


def log_summary(log: DataFrame, roles: LogRoles = ED_ROLES, patient: str = "subject_id") -> DataFrame:
    """Exact counts of patients, cases, events and activities."""
    return log.agg(
        F.count_distinct(patient).alias("patients"),
        F.count_distinct(roles.case).alias("cases"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct(roles.activity).alias("activities"),
    )


def activity_counts(log: DataFrame, roles: LogRoles = ED_ROLES) -> DataFrame:
    """Events and distinct cases per activity label."""
    return log.groupBy(roles.activity).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(roles.case).alias("cases")
    )


def case_intervals(log: DataFrame, start: str, end: str, roles: LogRoles = ED_ROLES) -> DataFrame:
    """Earliest time of a ``start`` event and latest time of an ``end`` event per case."""
    a, t = F.col(roles.activity), F.col(roles.ts)
    return log.groupBy(roles.case).agg(
        F.min(F.when(a == start, t)).alias("enter_ts"),
        F.max(F.when(a == end, t)).alias("exit_ts"),
    )


def length_of_stay(intervals: DataFrame, limit_min: float = 500.0) -> DataFrame:
    """Fractional minutes between the interval bounds, grouped ``Normal`` (<= limit) or ``Prolonged``."""
    los = elapsed_minutes("enter_ts", "exit_ts")
    return intervals.withColumn("los_min", los).withColumn(
        "los_group", F.when(F.col("los_min") <= F.lit(limit_min), F.lit("Normal")).otherwise(F.lit("Prolonged"))
    )



def first_non_null(log: DataFrame, attr: str, alias: str, roles: LogRoles = ED_ROLES) -> DataFrame:
    """Per case, the first non-null ``attr`` in trace order; null when the case has none."""
    key = F.when(F.col(attr).isNotNull(), trace_order_key(roles))
    return log.groupBy(roles.case).agg(F.min_by(F.col(attr), key).alias(alias))


def distribution(cases: DataFrame, attrs: list[str]) -> DataFrame:
    """Counts and shares of each non-null value of each attribute; nulls leave numerator and base."""
    stacked = cases.select(
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in attrs])
        ).alias("kv")
    ).select("kv.attribute", "kv.value")
    counts = stacked.where(F.col("value").isNotNull()).groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n_cases")
    )
    total = F.sum("n_cases").over(Window.partitionBy("attribute"))
    return counts.withColumn("share", F.col("n_cases") / total)


def cohort_crosstab(cases: DataFrame, row: str, col: str) -> DataFrame:
    """Share of each ``col`` value within each ``row`` value, with counts; nulls are values of their own."""
    counts = cases.groupBy(row, col).agg(F.count(F.lit(1)).alias("n_cases"))
    total = F.sum("n_cases").over(Window.partitionBy(row))
    return counts.withColumn("row_total", total).withColumn("share", F.col("n_cases") / F.col("row_total"))
