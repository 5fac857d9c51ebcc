"""Process discovery and conformance jobs over the clean log and its acuity cohorts.

Models are mined from the log they are scored on. Mined nets and per-variant
scores are stored as stages: mining runs once per application and input, and
the summaries read the stored scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators import alpha, heuristics, inductive
from tracemill.operators import ed_events as ev
from tracemill.operators import conformance as cf
from tracemill.operators.flow_alignment import Flow, align_with_flow
from tracemill.operators.heuristics import split_net
from tracemill.operators import tracelog as tl
from tracemill.plans.cohorts import cohort_log, write_zone_log
from tracemill.plans.common import clean_log, stay_buckets
from tracemill.sources.csv_io import read_log_columns
from tracemill.sources.stages import materialized, save_buckets, save_stage, stage_path

BY_ACUITY = ("acuity_case",)
#: Arrival and triage, then treatments in any order, then discharge.
STANDARD_FLOW = Flow((ev.ENTER, ev.TRIAGE), (ev.VITAL, ev.MEDRECON, ev.PYXIS), (ev.DISCHARGE,))


def _log_for(spark: SparkSession, base_dir: str, by: tuple[str, ...]) -> DataFrame:
    return cohort_log(spark, base_dir) if by else clean_log(spark, base_dir)


def _suffix(by: tuple[str, ...]) -> str:
    return "_by_" + "_".join(by) if by else ""


def case_traces(spark: SparkSession, base_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Per case: its trace (and cohort columns)."""
    return materialized(
        spark, base_dir, f"traces{_suffix(by)}",
        lambda: tl.traces(_log_for(spark, base_dir, by), by=by).select(*by, "stay_id", F.col("trace").alias("variant")),
    )


def case_variants(spark: SparkSession, base_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    """Distinct variants per cohort with their case counts."""
    return case_traces(spark, base_dir, by).groupBy(*by, "variant").agg(F.count(F.lit(1)).alias("n_cases"))


# Stored nets: one table of places, transitions and arcs per model and cohort.

def combine_net(places: DataFrame, transitions: DataFrame, arcs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    none_s, none_i = F.lit(None).cast("string"), F.lit(None).cast("int")
    p = places.select(*by, F.lit("place").alias("kind"), "place", none_s.alias("transition"), none_s.alias("label"),
                      none_s.alias("direction"), F.col("initial_tokens").cast("int"), F.col("final_tokens").cast("int"))
    t = transitions.select(*by, F.lit("transition").alias("kind"), none_s.alias("place"), "transition", "label",
                           none_s.alias("direction"), none_i.alias("initial_tokens"), none_i.alias("final_tokens"))
    a = arcs.select(*by, F.lit("arc").alias("kind"), "place", "transition", none_s.alias("label"), "direction",
                    none_i.alias("initial_tokens"), none_i.alias("final_tokens"))
    return p.unionByName(t).unionByName(a)


def stored_net(spark: SparkSession, base_dir: str, name: str, build, by: tuple[str, ...] = ()):
    """Materialize a model's net once and return its (places, transitions, arcs)."""
    net = materialized(spark, base_dir, f"{name}_net{_suffix(by)}", build)
    return split_net(net, list(by))


def alpha_model(spark: SparkSession, base_dir: str, by: tuple[str, ...] = ()):
    """The stored Alpha net (places, transitions, arcs) of the clean log or of each cohort."""
    return stored_net(
        spark, base_dir, "alpha", lambda: combine_net(*alpha.alpha_net(_log_for(spark, base_dir, by), by=by), by=by), by
    )


def discover_alpha(spark: SparkSession, base_dir: str) -> DataFrame:
    """The Alpha net of the clean log as place-transition arcs."""
    _, _, arcs = alpha_model(spark, base_dir)
    return arcs.select("place", "transition", "direction")


def _alpha_replay_variants(spark: SparkSession, base_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    def build():
        _, transitions, arcs = alpha_model(spark, base_dir, by)
        return cf.replay_relational(case_variants(spark, base_dir, by).select(*by, "variant"), transitions, arcs, by)

    return materialized(spark, base_dir, f"alpha_replay{_suffix(by)}", build)


def alpha_token_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token replay of every clean case on the Alpha net of the clean log."""
    key = cf.trace_key("variant").alias(cf.TRACE_KEY)
    scores = _alpha_replay_variants(spark, base_dir).withColumn(cf.TRACE_KEY, key).drop("variant")
    return case_traces(spark, base_dir).select("stay_id", key).join(scores, cf.TRACE_KEY).select(
        "stay_id", "produced", "consumed", "missing", "remaining", "skipped", "fitness"
    )


def replay_summary(replay: DataFrame, fitness: str = "fitness") -> DataFrame:
    """Token totals and the plain mean of case fitness, reported as both log and average fitness."""
    return replay.agg(
        F.count(F.lit(1)).alias("n_traces"),
        *[F.sum(c).cast("bigint").alias(c) for c in ("produced", "consumed", "missing", "remaining")],
        F.avg(fitness).alias("log_fitness"),
        F.avg(fitness).alias("avg_trace_fitness"),
    )


def alpha_replay_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return replay_summary(alpha_token_replay(spark, base_dir))


# Heuristics and Inductive models.

def heuristics_model(spark: SparkSession, base_dir: str, by: tuple[str, ...] = ()):
    def build():
        places, transitions, arcs = heuristics.heuristics_net(_log_for(spark, base_dir, by), by=by)
        return combine_net(places, transitions, arcs, by)

    return stored_net(spark, base_dir, "heuristics", build, by)


def inductive_tree(spark: SparkSession, base_dir: str, by: tuple[str, ...] = ()) -> DataFrame:
    return materialized(
        spark, base_dir, f"inductive_tree{_suffix(by)}",
        lambda: inductive.discover_tree(case_variants(spark, base_dir, by), by),
    )


def inductive_model(spark: SparkSession, base_dir: str, by: tuple[str, ...] = ()):
    def build():
        net, _ = inductive.tree_net(inductive_tree(spark, base_dir, by), by)
        return net

    return stored_net(spark, base_dir, "inductive", build, by)


def _net_table(places: DataFrame, transitions: DataFrame, arcs: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """A readable one-table form of a net: one row per arc with the transition's label."""
    return arcs.join(transitions, [*by, "transition"], "left").select(*by, "place", "transition", "label", "direction")


def discover_heuristics(spark: SparkSession, base_dir: str) -> DataFrame:
    """A Heuristics-miner Petri net per acuity cohort, as arcs with transition labels (null: silent)."""
    return _net_table(*heuristics_model(spark, base_dir, BY_ACUITY), BY_ACUITY)


def discover_inductive(spark: SparkSession, base_dir: str) -> DataFrame:
    """A process tree per acuity cohort, mined by recursive log splitting; its net is stored beside it."""
    inductive_model(spark, base_dir, BY_ACUITY)
    return inductive_tree(spark, base_dir, BY_ACUITY)


def standard_flow_conformance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far every clean case is from the standard flow, with the labels to remove and to add."""
    traces = case_traces(spark, base_dir).withColumnRenamed("variant", "trace")
    return align_with_flow(traces, STANDARD_FLOW).select("stay_id", "conforms", "deviations", "fitness", "steps")


def mine_log(log: DataFrame, folder: str, roles: tl.LogRoles = tl.ED_ROLES, n_buckets: int = 8) -> DataFrame:
    """Mine all three models of a log whose columns ``roles`` names, and return the Alpha net as arcs.

    The Alpha net, the Heuristics net and the process tree are stored below ``folder``, and the log in ``n_buckets``
    buckets of cases, as every miner follows the cases anew.
    """
    spark = log.sparkSession
    log = spark.table(save_buckets(log.repartition(n_buckets, roles.case), f"{folder}/log", roles.case, n_buckets))
    arcs = spark.read.parquet(save_stage(combine_net(*alpha.alpha_net(log, roles)), f"{folder}/alpha_net")).where("kind = 'arc'")
    save_stage(combine_net(*heuristics.heuristics_net(log, roles)), f"{folder}/heuristics_net")
    variants = tl.variants(tl.traces(log, roles)).select("variant", "n_cases")
    save_stage(inductive.discover_tree(variants), f"{folder}/process_tree")
    return arcs.select("place", "transition", "direction")


def mine_exported_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models of the exported zone log, from nothing but its CSV file: the Alpha net as arcs, the others stored."""
    log = read_log_columns(spark, write_zone_log(spark, base_dir), "stay_id", "activity", "timestamps")
    return mine_log(log, stage_path(spark, base_dir, "exported_log_models"), n_buckets=stay_buckets(spark, base_dir)[1])
