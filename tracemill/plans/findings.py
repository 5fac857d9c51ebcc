"""The main findings on patient flow in one table: acuity, length of stay and crowding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators import ed_events as ev
from tracemill.plans import cohorts, process_maps


def study_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twelve figures by name, always all of them; ``value`` is null where a group has no cases or no gap.

    A gap is the median of minutes from one vital-sign check directly to the next.
    """

    def one(name: str, rows: DataFrame, value: str | Column) -> DataFrame:
        # An aggregate without groups gives a row for no rows too.
        value = F.max(value) if isinstance(value, str) else value
        return rows.agg(value.cast("double").alias("value")).select(F.lit(name).alias("finding"), "value")

    def gaps(rows: DataFrame) -> DataFrame:
        return rows.where((F.col("src") == ev.VITAL) & (F.col("dst") == ev.VITAL))

    repeats = process_maps.self_loop_rate_by_acuity(spark, base_dir)
    by_zone = process_maps.self_loop_rate_by_zone(spark, base_dir)
    by_acuity = gaps(process_maps.transition_times_by_acuity(spark, base_dir))
    by_end = gaps(process_maps.transition_times_by_disposition(spark, base_dir))
    by_risk = gaps(process_maps.transition_times_by_crowding_risk(spark, base_dir)).where("crowded_flag")
    straight = process_maps.triage_to_discharge_by_acuity(spark, base_dir)
    admitted = cohorts.admission_by_crowding(spark, base_dir)

    def share_in(zone: str) -> Column:
        return F.max(F.when(F.col("zone") == zone, F.col("case_share")))

    # A group with cases but no admission has a share of 0, one without cases none.
    share = F.max(F.when(F.col("disposition_case") == "ADMITTED", F.col("share")).otherwise(0.0))
    found = [
        one("vital_repeat_acuity_1", repeats.where("acuity_case = 1"), "case_share"),
        one("vital_gap_acuity_1", by_acuity.where("acuity_case = 1"), "median_gap_min"),
        one("straight_discharge_acuity_5", straight.where("acuity_case = 5"), "share"),
        one("within_500_min", cohorts.los_profile(spark, base_dir).where("acuity_case is null"), "share_within_limit"),
        one("vital_repeat_q4_minus_q1", by_zone, share_in("Q4") - share_in("Q1")),
        one("vital_gap_home", by_end.where("disposition_case = 'HOME'"), "median_gap_min"),
        one("vital_gap_admitted", by_end.where("disposition_case = 'ADMITTED'"), "median_gap_min"),
        one("crowding_threshold", cohorts.crowded_flag(spark, base_dir), "threshold"),
        one("admitted_crowded", admitted.where("crowded"), share),
        one("admitted_uncrowded", admitted.where("not crowded"), share),
        one("vital_gap_crowded_high", by_risk.where("acuity_group = 'High'"), "median_gap_min"),
        one("vital_gap_crowded_low", by_risk.where("acuity_group = 'Low'"), "median_gap_min"),
    ]
    return reduce(DataFrame.unionByName, found)
