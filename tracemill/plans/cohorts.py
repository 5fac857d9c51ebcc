"""Acuity cohort jobs: case labels, length-of-stay zones, sampling, occupancy and crowding.

The cohort is the clean cases whose triage acuity is 1 to 5. Its one-row-per-case
table (with length of stay, groups, zone, and later peak load) is written as a
stage so the many jobs that need it read a short lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.operators import case_stats as cs
from tracemill.operators import ed_events as ev
from tracemill.operators import occupancy as occ
from tracemill.operators.sampling import stratified_case_sample
from tracemill.plans.common import clean_log, stay_buckets
from tracemill.plans.profiling import case_attributes
from tracemill.sources.csv_io import write_log_csv
from tracemill.sources.stages import materialized, save_stage, stage_path

ACUITY_LEVELS = (1.0, 2.0, 3.0, 4.0, 5.0)
HIGH_ACUITY = (1.0, 2.0)
LOS_LIMIT_MIN = 500.0
TARGET_EVENTS = 5_000_000
SAMPLE_SEED = 42
CASE_COLUMNS = ["acuity_case", "los_min", "los_group", "acuity_group", "disposition_case", "zone"]


def zone_of(acuity_group: str = "acuity_group", los_group: str = "los_group"):
    """Q1 High+Normal, Q2 Low+Normal, Q3 Low+Prolonged, Q4 High+Prolonged."""
    a, g = F.col(acuity_group), F.col(los_group)
    return (
        F.when((a == "High") & (g == "Normal"), F.lit("Q1"))
        .when((a == "Low") & (g == "Normal"), F.lit("Q2"))
        .when((a == "Low") & (g == "Prolonged"), F.lit("Q3"))
        .when((a == "High") & (g == "Prolonged"), F.lit("Q4"))
    )


def los_group(cases: DataFrame, limit_min: float = LOS_LIMIT_MIN) -> DataFrame:
    """``Normal`` when ``los_min`` is at most the limit, otherwise (null included) ``Prolonged``."""
    return cases.withColumn(
        "los_group", F.when(F.col("los_min") <= F.lit(limit_min), F.lit("Normal")).otherwise(F.lit("Prolonged"))
    )


def acuity_group(cases: DataFrame, high=HIGH_ACUITY) -> DataFrame:
    """``High`` for the urgent acuity levels, otherwise (null included) ``Low``."""
    return cases.withColumn(
        "acuity_group", F.when(F.col("acuity_case").isin(*high), F.lit("High")).otherwise(F.lit("Low"))
    )


def zone(cases: DataFrame) -> DataFrame:
    """Length-of-stay zone from the acuity and length-of-stay groups."""
    return cases.withColumn("zone", zone_of())


def label_cases(cases: DataFrame, limit_min: float = LOS_LIMIT_MIN) -> DataFrame:
    """Add length of stay, its group, the acuity group and the zone to case rows."""
    return zone(acuity_group(cs.length_of_stay(cases, limit_min)))


def _stage(spark: SparkSession, base_dir: str, name: str, build) -> DataFrame:
    """A stored stage in the same buckets of stays as the event log, so that they join without a shuffle."""
    return materialized(spark, base_dir, name, lambda: build(spark, base_dir), buckets=stay_buckets(spark, base_dir))


def _build_cohort_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    cases = case_attributes(clean_log(spark, base_dir)).where(F.col("acuity_case").isin(*ACUITY_LEVELS))
    return label_cases(cases).select(
        "stay_id", "subject_id", "hadm_id", "n_events", "enter_ts", "exit_ts", *CASE_COLUMNS
    )


def cohort_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per cohort case with its labels (stored stage)."""
    return _stage(spark, base_dir, "cohort_cases", _build_cohort_cases)


def _build_cohort_log(spark: SparkSession, base_dir: str) -> DataFrame:
    cases = cohort_cases(spark, base_dir).select("stay_id", *CASE_COLUMNS)
    return clean_log(spark, base_dir).join(cases, "stay_id", "inner").select(*ev.LOG_COLUMNS, *CASE_COLUMNS)


def cohort_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event of the cohort with the six case columns (stored stage)."""
    return _stage(spark, base_dir, "cohort_log", _build_cohort_log)


def write_zone_log(spark: SparkSession, base_dir: str) -> str:
    """Export the enriched cohort log as CSV with a header and return its folder."""
    return write_log_csv(cohort_log(spark, base_dir), stage_path(spark, base_dir, "exports/los_zone_csv"))


def los_zone_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched cohort log, also exported as CSV with a header."""
    write_zone_log(spark, base_dir)
    return cohort_log(spark, base_dir)


def zone_case_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per length-of-stay zone: the number of cohort cases and their median stay in minutes."""
    return cohort_cases(spark, base_dir).groupBy("zone").agg(
        F.count(F.lit(1)).alias("n_cases"), F.percentile("los_min", F.lit(0.5)).alias("median_los_min")
    )


def acuity3_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acuity-3 cases by first non-null acuity, with time text repaired, exported as CSV."""
    log = clean_log(spark, base_dir)
    first = cs.first_non_null(log, "acuity", "acuity_case")
    out = log.join(first.where(F.col("acuity_case") == 3.0), "stay_id", "inner")
    out = out.withColumn("timestamps", F.date_format("timestamps", "yyyy-MM-dd HH:mm:ss")).select(
        *ev.LOG_COLUMNS, "acuity_case"
    )
    path = save_stage(out, stage_path(spark, base_dir, "acuity3_log"))
    stored = spark.read.parquet(path)
    write_log_csv(stored, stage_path(spark, base_dir, "exports/acuity3_csv"))
    return stored


def sample_fraction_frame(cases: DataFrame, target: int = TARGET_EVENTS) -> DataFrame:
    """One row: the cohort's events, the target and ``min(1, target / events)`` (null when 0 events)."""
    return cases.agg(F.coalesce(F.sum("n_events"), F.lit(0)).cast("bigint").alias("events")).select(
        "events",
        F.lit(target).cast("bigint").alias("target_events"),
        F.when(F.col("events") > 0, F.least(F.lit(1.0), F.lit(float(target)) / F.col("events"))).alias("fraction"),
    )


def sample_fraction(spark: SparkSession, base_dir: str) -> DataFrame:
    return sample_fraction_frame(cohort_cases(spark, base_dir))


def acuity_stratified_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole cases sampled per acuity stratum to about five million events; the sampled log is written."""
    cases = cohort_cases(spark, base_dir)
    frac = sample_fraction_frame(cases)
    chosen = stratified_case_sample(
        cases.select("stay_id", "acuity_case"), "acuity_case", frac, case="stay_id", seed=SAMPLE_SEED
    )
    log = clean_log(spark, base_dir).join(chosen, "stay_id", "inner").select(*ev.LOG_COLUMNS, "acuity_case")
    path = save_stage(log, stage_path(spark, base_dir, "sampled_log"))
    return spark.read.parquet(path)


def case_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case counts and shares by acuity, length-of-stay group, zone and disposition."""
    return cs.distribution(cohort_cases(spark, base_dir), ["acuity_case", "los_group", "zone", "disposition_case"])


def event_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts and shares by case acuity, each case weighted by its events."""
    per = cohort_cases(spark, base_dir).groupBy("acuity_case").agg(F.sum("n_events").cast("bigint").alias("n_events"))
    return per.withColumn("share", F.col("n_events") / F.sum("n_events").over(Window.partitionBy()))


def los_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length-of-stay quartiles and the share within 500 minutes, per acuity and overall (null acuity).

    The overall row is there without any cases too, with null figures.
    """
    return los_profile_of(cohort_cases(spark, base_dir))


def los_profile_of(cases: DataFrame) -> DataFrame:
    """``los_profile`` of case rows with ``acuity_case`` and ``los_min``; rows without a length of stay don't count."""
    cases = cases.where(F.col("los_min").isNotNull())
    figures = [
        F.count(F.lit(1)).alias("n_cases"),
        F.percentile("los_min", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
        F.avg(F.when(F.col("los_min") <= LOS_LIMIT_MIN, 1.0).otherwise(0.0)).alias("share_within_limit"),
    ]
    overall = cases.agg(*figures).withColumn("acuity_case", F.lit(None).cast("double"))
    return cases.groupBy("acuity_case").agg(*figures).unionByName(overall).select(
        "acuity_case", "n_cases",
        F.col("_q")[0].alias("q1_min"), F.col("_q")[1].alias("median_min"), F.col("_q")[2].alias("q3_min"),
        "share_within_limit",
    )


def los_quantiles_approx(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate length-of-stay quartiles per acuity; rank error at most ``n / accuracy``."""
    cases = cohort_cases(spark, base_dir).where(F.col("los_min").isNotNull())
    q = F.percentile_approx("los_min", [0.25, 0.5, 0.75], accuracy)
    out = cases.groupBy("acuity_case").agg(F.count(F.lit(1)).alias("n_cases"), q.alias("_q"))
    return out.select(
        "acuity_case", "n_cases",
        F.col("_q")[0].alias("q1_min"), F.col("_q")[1].alias("median_min"), F.col("_q")[2].alias("q3_min"),
    )


# Occupancy and crowding over the whole cohort.

def _intervals(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohort_cases(spark, base_dir).select("stay_id", "enter_ts", "exit_ts")


def occupancy_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Patients present after each arrival and departure of the cohort, in time order."""
    return occ.occupancy_timeline(_intervals(spark, base_dir)).drop("_bucket")


def _build_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    intervals = _intervals(spark, base_dir)
    peaks = occ.peak_concurrency(intervals, occ.occupancy_timeline(intervals))
    joined = intervals.join(peaks, "stay_id", "left").select("stay_id", "enter_ts", "exit_ts", "peak")
    return joined.repartition(stay_buckets(spark, base_dir)[1], "stay_id")


def peak_concurrency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest number of cohort patients present during each case's stay, itself included (stored stage)."""
    return _stage(spark, base_dir, "peak_load", _build_peaks)


def crowding_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cohort case: interval, peak, threshold and crowded flag, from the stored peaks."""
    return occ.crowded_flag(peak_concurrency(spark, base_dir))


def crowded_flag(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 75th-percentile crowding threshold and each case's crowded flag."""
    return crowding_cases(spark, base_dir).select("stay_id", "peak", "threshold", "crowded")


def _build_crowding_log(spark: SparkSession, base_dir: str) -> DataFrame:
    flags = crowding_cases(spark, base_dir).select(
        "stay_id", F.col("peak").alias("concurrency"), F.col("crowded").alias("crowded_flag")
    )
    return cohort_log(spark, base_dir).join(flags, "stay_id", "left")


def crowding_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return _stage(spark, base_dir, "crowding_log", _build_crowding_log)


def crowding_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched cohort log with peak concurrency and crowded flag, exported as CSV."""
    log = crowding_log(spark, base_dir)
    write_log_csv(log, stage_path(spark, base_dir, "exports/crowding_csv"))
    return log


def enriched_log_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows of the crowding log in stay and trace order."""
    return (
        crowding_log(spark, base_dir)
        .orderBy(F.col("stay_id"), F.col("timestamps").asc_nulls_last(), ev.activity_rank("activity"))
        .select("stay_id", "timestamps", "activity", "acuity_case", "los_min", "zone", "concurrency", "crowded_flag")
        .limit(n)
    )


def admission_by_crowding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each disposition among crowded and uncrowded cohort cases."""
    cases = cohort_cases(spark, base_dir).select("stay_id", "disposition_case").join(
        crowding_cases(spark, base_dir).select("stay_id", "crowded"), "stay_id"
    )
    return cs.cohort_crosstab(cases, "crowded", "disposition_case")
