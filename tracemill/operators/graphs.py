"""Process maps: directly-follows relations, their timing, loops and the footprint.

Consecutive events are found with ``lead`` over the case window, which needs one
shuffle by case; every count below is then a grouped aggregate with partial
aggregation, so hot edges or cohorts are combined map-side before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.functions.time import elapsed_minutes
from tracemill.operators.case_stats import trace_order_key
from tracemill.operators.tracelog import ED_ROLES, NEXT2_ACT, NEXT_ACT, NEXT_TS, LogRoles, with_successors


def _pairs(log: DataFrame, roles: LogRoles, by: tuple[str, ...], two_steps: bool = False) -> DataFrame:
    return with_successors(log, roles, by, two_steps).withColumnsRenamed({roles.activity: "src", NEXT_ACT: "dst"})


def directly_follows(log: DataFrame, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = ()) -> DataFrame:
    """``n_transitions`` and ``n_cases`` of every ordered pair of consecutive labels."""
    pairs = _pairs(log, roles, by).where(F.col("dst").isNotNull())
    per_case = pairs.groupBy(*by, roles.case, "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    return per_case.groupBy(*by, "src", "dst").agg(
        F.sum("n").cast("bigint").alias("n_transitions"), F.count(F.lit(1)).alias("n_cases")
    )


def start_end_activities(log: DataFrame, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = ()) -> DataFrame:
    """How many traces each activity opens and closes."""
    key = trace_order_key(roles)
    ends = log.groupBy(*by, roles.case).agg(
        F.min_by(roles.activity, key).alias("first"), F.max_by(roles.activity, key).alias("last")
    )
    both = ends.select(
        *by,
        F.explode(
            F.array(
                F.struct(F.col("first").alias("activity"), F.lit(1).alias("s"), F.lit(0).alias("e")),
                F.struct(F.col("last").alias("activity"), F.lit(0).alias("s"), F.lit(1).alias("e")),
            )
        ).alias("x"),
    ).select(*by, "x.activity", "x.s", "x.e")
    return both.groupBy(*by, "activity").agg(
        F.sum("s").cast("bigint").alias("n_start"), F.sum("e").cast("bigint").alias("n_end")
    )


def alphabet(log: DataFrame, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = ()) -> DataFrame:
    """Per cohort, the sorted array of distinct labels (partial sets are merged map-side)."""
    return log.groupBy(*by).agg(F.array_sort(F.collect_set(roles.activity)).alias("labels"))


def footprint(log: DataFrame, dfg: DataFrame, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = ()) -> DataFrame:
    """Relation of every ordered label pair: causal, reverse, parallel or unrelated."""
    labels = alphabet(log, roles, by)
    pairs = labels.select(*by, F.explode("labels").alias("a"), "labels").select(
        *by, "a", F.explode("labels").alias("b")
    )
    fwd = dfg.select(*by, F.col("src").alias("a"), F.col("dst").alias("b"), F.col("n_transitions").alias("ab"))
    back = dfg.select(*by, F.col("dst").alias("a"), F.col("src").alias("b"), F.col("n_transitions").alias("ba"))
    keys = [*by, "a", "b"]
    out = pairs.join(fwd, keys, "left").join(back, keys, "left")
    ab = F.coalesce(F.col("ab"), F.lit(0)) > 0
    ba = F.coalesce(F.col("ba"), F.lit(0)) > 0
    relation = (
        F.when(ab & ba, F.lit("parallel"))
        .when(ab, F.lit("causal"))
        .when(ba, F.lit("reverse"))
        .otherwise(F.lit("unrelated"))
    )
    return out.select(*keys, relation.alias("relation"))


def transition_times(
    log: DataFrame, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = (), approx_accuracy: int | None = None
) -> DataFrame:
    """Count, timed count, mean and median gap in minutes of each directly-follows edge.

    With ``approx_accuracy`` the median is approximate with rank error at most
    ``n / approx_accuracy``; counts and means stay exact.
    """
    pairs = _pairs(log, roles, by).where(F.col("dst").isNotNull())
    gap = F.timestamp_diff("MICROSECOND", F.col(roles.ts), F.col(NEXT_TS)) / F.lit(60_000_000.0)
    pairs = pairs.withColumn("gap", gap)
    median = (
        F.percentile_approx("gap", 0.5, approx_accuracy).cast("double")
        if approx_accuracy
        else F.percentile("gap", F.lit(0.5))
    )
    return pairs.groupBy(*by, "src", "dst").agg(
        F.count(F.lit(1)).alias("n_transitions"),
        F.count("gap").alias("n_timed"),
        F.avg("gap").alias("mean_gap_min"),
        median.alias("median_gap_min"),
    )


def step_minutes(log: DataFrame, group: str, start: str, end: str, roles: LogRoles = ED_ROLES) -> DataFrame:
    """Minutes that the cases of each ``group`` spend on each step from one event to the next.

    Only events with a time from ``start`` to ``end`` of their case count, so the minutes of a case add up to the
    time between these if both are events. One row per group, ``src`` and ``dst``.
    """
    within = log.where(F.col(roles.ts).between(F.col(start), F.col(end)))
    steps = with_successors(within, roles).where(F.col(NEXT_ACT).isNotNull())
    return steps.groupBy(group, F.col(roles.activity).alias("src"), F.col(NEXT_ACT).alias("dst")).agg(
        F.sum(elapsed_minutes(roles.ts, NEXT_TS)).alias("minutes")
    )


def self_loop_rate(log: DataFrame, activity: str, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = ()) -> DataFrame:
    """Cases and events where ``activity`` is directly followed by itself, per cohort."""
    pairs = _pairs(log, roles, by)
    is_a = F.col("src") == activity
    loop = is_a & (F.col("dst") == activity)
    per_case = pairs.groupBy(*by, roles.case).agg(
        F.count_if(is_a).alias("a_events"), F.count_if(loop).alias("loops")
    )
    out = per_case.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.count_if(F.col("loops") > 0).alias("cases_with_loop"),
        F.sum("a_events").cast("bigint").alias("vital_events"),
        F.sum("loops").cast("bigint").alias("loop_events"),
    )
    return out.select(
        *by, "n_cases", "cases_with_loop",
        (F.col("cases_with_loop") / F.col("n_cases")).alias("case_share"),
        "vital_events", "loop_events",
        F.try_divide(F.col("loop_events").cast("double"), F.col("vital_events").cast("double")).alias("event_share"),
    )


def edge_case_share(
    log: DataFrame, src: str | None = None, dst: str | None = None, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = ()
) -> DataFrame:
    """Per cohort and edge: cases containing the edge, cohort size and share.

    With ``src`` and ``dst`` given, one row per cohort for that edge only, cohorts
    without it included with zero.
    """
    keys = list(by) or ["_all"]
    if not by:
        log = log.withColumn("_all", F.lit(1))
    pairs = _pairs(log, roles, tuple(keys))
    has_next = F.col("dst").isNotNull()
    per_case_edges = pairs.where(has_next).select(*keys, roles.case, "src", "dst").distinct()
    sizes = log.groupBy(*keys).agg(F.count_distinct(roles.case).alias("n_cases"))
    if src is not None:
        hit = per_case_edges.where((F.col("src") == src) & (F.col("dst") == dst))
        counts = hit.groupBy(*keys).agg(F.count(F.lit(1)).alias("cases_with_edge"))
        out = sizes.join(counts, keys, "left").withColumn(
            "cases_with_edge", F.coalesce("cases_with_edge", F.lit(0)).cast("bigint")
        )
        return out.select(*by, "n_cases", "cases_with_edge", (F.col("cases_with_edge") / F.col("n_cases")).alias("share"))
    counts = per_case_edges.groupBy(*keys, "src", "dst").agg(F.count(F.lit(1)).alias("cases_with_edge"))
    out = counts.join(sizes, keys, "inner")
    return out.select(
        *by, "src", "dst", "cases_with_edge", "n_cases", (F.col("cases_with_edge") / F.col("n_cases")).alias("share")
    )


def dependency_graph(
    log: DataFrame, threshold: float = 0.5, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = ()
) -> DataFrame:
    """Heuristics-miner dependency and two-step-loop measures for every observed pair."""
    pairs = _pairs(log, roles, by, two_steps=True)
    n = pairs.where(F.col("dst").isNotNull()).groupBy(*by, "src", "dst").agg(F.count(F.lit(1)).alias("n"))
    aba = (
        pairs.where((F.col(NEXT2_ACT) == F.col("src")) & (F.col("dst") != F.col("src")))
        .groupBy(*by, "src", "dst")
        .agg(F.count(F.lit(1)).alias("aba"))
    )
    keys = [*by, "src", "dst"]
    back = n.select(*by, F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("n").alias("n_back"))
    aba_back = aba.select(*by, F.col("src").alias("dst"), F.col("dst").alias("src"), F.col("aba").alias("bab"))
    out = n.join(back, keys, "left").join(aba, keys, "left").join(aba_back, keys, "left")
    nf = F.col("n").cast("double")
    nb = F.coalesce(F.col("n_back"), F.lit(0)).cast("double")
    s = (F.coalesce(F.col("aba"), F.lit(0)) + F.coalesce(F.col("bab"), F.lit(0))).cast("double")
    self_pair = F.col("src") == F.col("dst")
    dependency = F.when(self_pair, nf / (nf + 1.0)).otherwise((nf - nb) / (nf + nb + 1.0))
    loop2 = F.when(self_pair, F.lit(0.0)).otherwise(s / (s + 1.0))
    return out.select(
        *keys,
        F.col("n").cast("bigint").alias("n_forward"),
        F.coalesce(F.col("n_back"), F.lit(0)).cast("bigint").alias("n_backward"),
        dependency.alias("dependency"),
        loop2.alias("loop2"),
        (dependency >= F.lit(threshold)).alias("kept"),
    )
