"""Process-map jobs over the clean log and its cohorts: directly-follows graphs,
timing of transitions, loops, edge coverage and heuristics dependency measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators import ed_events as ev
from tracemill.operators import graphs as g
from tracemill.operators import tracelog as tl
from tracemill.plans.cohorts import cohort_cases, cohort_log, crowding_log
from tracemill.plans.common import clean_log

APPROX_ACCURACY = 10_000


def directly_follows(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.directly_follows(clean_log(spark, base_dir))


def directly_follows_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.directly_follows(cohort_log(spark, base_dir), by=("zone",))


def start_end_activities(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.start_end_activities(clean_log(spark, base_dir))


def footprint(spark: SparkSession, base_dir: str) -> DataFrame:
    log = clean_log(spark, base_dir)
    return g.footprint(log, g.directly_follows(log))


def transition_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.transition_times(clean_log(spark, base_dir))


def transition_times_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.transition_times(clean_log(spark, base_dir), approx_accuracy=APPROX_ACCURACY)


def transition_times_by_acuity(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.transition_times(cohort_log(spark, base_dir), by=("acuity_case",))


def transition_times_by_disposition(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.transition_times(cohort_log(spark, base_dir), by=("disposition_case",))


def transition_times_by_crowding_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.transition_times(crowding_log(spark, base_dir), by=("crowded_flag", "acuity_group"))


def self_loop_rate_by_acuity(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.self_loop_rate(cohort_log(spark, base_dir), ev.VITAL, by=("acuity_case",))


def self_loop_rate_by_zone(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.self_loop_rate(cohort_log(spark, base_dir), ev.VITAL, by=("zone",))


def triage_to_discharge_by_acuity(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.edge_case_share(cohort_log(spark, base_dir), ev.TRIAGE, ev.DISCHARGE, by=("acuity_case",))


def edge_coverage_by_acuity(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.edge_case_share(cohort_log(spark, base_dir), by=("acuity_case",))


def dependency_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.dependency_graph(clean_log(spark, base_dir))


def dependency_graph_by_acuity(spark: SparkSession, base_dir: str) -> DataFrame:
    return g.dependency_graph(cohort_log(spark, base_dir), by=("acuity_case",))


def variants_by_acuity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variants and their case counts within each acuity cohort."""
    return tl.variants(tl.traces(cohort_log(spark, base_dir), by=("acuity_case",)), by=("acuity_case",))


def delay_bottlenecks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes per case on each step between activities, in normal and in prolonged stays, and what the latter lose there.

    The minutes of a group's steps add up to its mean length of stay. A group without cases has null minutes.
    """
    cases = cohort_cases(spark, base_dir).where("los_min is not null").select("stay_id", "enter_ts", "exit_ts", "los_group")
    log = clean_log(spark, base_dir).select("stay_id", "activity", "timestamps").join(cases, "stay_id")
    steps = g.step_minutes(log, "los_group", "enter_ts", "exit_ts")
    sizes = {row["los_group"]: row["count"] for row in cases.groupBy("los_group").count().collect()}  # two groups at most

    def per_case(group: str) -> Column:
        total = F.coalesce(F.sum(F.when(F.col("los_group") == group, F.col("minutes"))), F.lit(0.0))
        return total / F.lit(sizes.get(group)).cast("long")

    return steps.groupBy("src", "dst").agg(
        per_case("Normal").alias("normal_min"), per_case("Prolonged").alias("prolonged_min")
    ).withColumn("extra_min", F.col("prolonged_min") - F.col("normal_min"))
