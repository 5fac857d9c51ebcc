"""Profiles of the stored event log: counts, case sizes, durations, traces and variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators import case_stats as cs
from tracemill.operators import ed_events as ev
from tracemill.operators import tracelog as tl
from tracemill.plans.common import clean_log, raw_log
from tracemill.plans.construction import case_ids


def _profile_row(stage: str, log: DataFrame, patients: DataFrame) -> DataFrame:
    cases = cs.per_case(log)
    counts = log.agg(
        F.count_distinct("stay_id").alias("cases"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("activity").alias("activities"),
    )
    sizes = cs.events_per_case_stats(cases)
    durations = cs.case_duration_stats(cases)
    # Each input is a single row, so these joins pair one row with one row.
    one = F.lit(1)
    row = (
        patients.withColumn("_k", one)
        .join(counts.withColumn("_k", one), "_k")
        .join(sizes.withColumn("_k", one), "_k")
        .join(durations.withColumn("_k", one), "_k")
    )
    return row.select(
        F.lit(stage).alias("stage"), "patients", "cases", "events", "activities", "min_events", "max_events",
        "mean_events", "median_events", "min_duration_s", "max_duration_s", "mean_duration_s", "median_duration_s",
    )


def log_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients, cases, events, activities, case sizes and durations before and after cleaning."""
    raw = raw_log(spark, base_dir)
    clean = clean_log(spark, base_dir)
    raw_patients = case_ids(spark, base_dir).agg(F.count_distinct("subject_id").alias("patients"))
    clean_patients = clean.agg(F.count_distinct("subject_id").alias("patients"))
    return _profile_row("raw", raw, raw_patients).unionByName(_profile_row("clean", clean, clean_patients))


def log_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact patient, case, event and activity counts of the clean log."""
    return cs.log_summary(clean_log(spark, base_dir))


def activity_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and cases per activity of the clean log."""
    return cs.activity_counts(clean_log(spark, base_dir))


def events_per_case_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.events_per_case_stats(cs.per_case(clean_log(spark, base_dir)))


def case_duration_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return cs.case_duration_stats(cs.per_case(clean_log(spark, base_dir)))


def case_intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival and departure of every clean case, from its arrival and discharge events."""
    return cs.case_intervals(clean_log(spark, base_dir), ev.ENTER, ev.DISCHARGE)


def length_of_stay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length of stay in minutes and its Normal/Prolonged group at 500 minutes."""
    return cs.length_of_stay(case_intervals(spark, base_dir)).select(
        "stay_id", "enter_ts", "exit_ts", "los_min", "los_group"
    )


def case_attributes(log: DataFrame) -> DataFrame:
    """One row per case: ids, triage acuity, disposition and event count."""
    base = log.groupBy("stay_id").agg(
        F.any_value("subject_id").alias("subject_id"),
        F.any_value("hadm_id").alias("hadm_id"),
        F.min_by(F.when(F.col("activity") == ev.TRIAGE, F.col("acuity")),
                 F.when(F.col("activity") == ev.TRIAGE, cs.trace_order_key())).alias("acuity_case"),
        F.min_by(F.when(F.col("activity") == ev.DISCHARGE, F.col("disposition")),
                 F.when(F.col("activity") == ev.DISCHARGE, cs.trace_order_key())).alias("disposition_case"),
        F.count(F.lit(1)).alias("n_events"),
        F.min(F.when(F.col("activity") == ev.ENTER, F.col("timestamps"))).alias("enter_ts"),
        F.max(F.when(F.col("activity") == ev.DISCHARGE, F.col("timestamps"))).alias("exit_ts"),
    )
    return base


def case_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean log collapsed to one row per case."""
    return case_attributes(clean_log(spark, base_dir)).select(
        "stay_id", "subject_id", "hadm_id", "acuity_case", "disposition_case", "n_events"
    )


def acuity_first_nonnull(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean case with the first non-null acuity among its events in trace order."""
    return cs.first_non_null(clean_log(spark, base_dir), "acuity", "acuity_first")


def traces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean case's activity labels in trace order."""
    return tl.traces(clean_log(spark, base_dir))


def variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct traces of the clean log and their case counts."""
    return tl.variants(traces(spark, base_dir))
