"""Token replay of variants on a Petri net, as a relational job.

Cases that follow the same trace get the same score, so each cohort's distinct variants are scored once and the
results are joined back to the cases. The net is sent to every task, and a fold over the trace keeps each place's token
balance, from which the missing and remaining tokens follow. So token moves are never shuffled. This needs a net whose
transitions carry distinct labels, none of them silent, such as an Alpha net.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRACE_KEY = "_trace_key"


def trace_key(*columns: str) -> Column:
    """A short key of a trace (and its cohort): tasks that match many traces hold it instead of the labels."""
    return F.md5(F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}))


def _places(transitions: DataFrame, arcs: DataFrame, keys: list[str], initial: str, final: str) -> DataFrame:
    """One row per cohort: the net's ``known`` labels and its ``places``, each with the labels that take from it and put to it."""

    def labels(direction: str) -> Column:
        return F.collect_list(F.when(F.col("direction") == direction, F.col("transition")))

    # The first and the last place hold tokens in any net, even without arcs.
    ends = transitions.select(*keys).distinct() if keys else transitions.sparkSession.range(1).select()
    ends = ends.select(*keys, F.explode(F.array(F.lit(initial), F.lit(final))).alias("place")).select(
        "*", F.lit(None).cast("string").alias("transition"), F.lit(None).cast("string").alias("direction")
    )
    places = arcs.select(*keys, "place", "transition", "direction").unionByName(ends).groupBy(*keys, "place").agg(
        labels("consume").alias("takers"), labels("produce").alias("givers")
    )
    places = places.groupBy(*keys).agg(F.collect_list(F.struct("place", "takers", "givers")).alias("places"))
    known = transitions.groupBy(*keys).agg(F.collect_set("label").alias("known"))
    return places.join(known, keys) if keys else places.crossJoin(known)


def replay_relational(
    variants: DataFrame, transitions: DataFrame, arcs: DataFrame, by: tuple[str, ...] = (),
    initial: str = "source", final: str = "sink",
) -> DataFrame:
    """Token replay of each variant on a net with distinct visible labels and no silent transitions.

    Per variant and place, events consume before they produce; the missing
    tokens of a place are the deepest deficit of its running balance and the
    remaining tokens what is left after the final marking is taken.
    """
    keys = list(by)
    net = F.broadcast(_places(transitions, arcs, keys, initial, final))
    variants = variants.select(*keys, "variant")
    replayed = variants.join(net, keys) if keys else variants.crossJoin(net)

    def times(labels: Column, label: Column) -> Column:
        return F.size(F.filter(labels, lambda x: x == label)).cast("long")

    def tokens(place: Column) -> Column:
        def take(state: Column, n: Column) -> tuple[Column, Column]:
            return state["c"] + n, F.when(n > 0, F.greatest(state["miss"], state["c"] + n - state["p"])).otherwise(state["miss"])

        def step(state: Column, label: Column) -> Column:
            used, missing = take(state, times(place["takers"], label))
            made = state["p"] + times(place["givers"], label)
            return F.struct(made.alias("p"), used.alias("c"), missing.alias("miss"))

        def end(state: Column) -> Column:
            used, missing = take(state, (place["place"] == final).cast("long"))
            return F.struct(state["p"].alias("p"), used.alias("c"), missing.alias("miss"))

        zero = F.lit(0).cast("long")
        start = F.struct((place["place"] == initial).cast("long").alias("p"), zero.alias("c"), zero.alias("miss"))
        return F.aggregate("variant", start, step, end)

    def total(field: str) -> Column:
        return F.aggregate(F.col(f"_tokens.{field}"), F.lit(0).cast("long"), lambda a, b: a + b)

    skipped = F.filter("variant", lambda x: ~F.coalesce(F.array_contains("known", x), F.lit(False)))
    replayed = replayed.select(*keys, "variant", F.transform("places", tokens).alias("_tokens"), F.size(skipped).cast("bigint").alias("skipped"))
    out = replayed.select(
        *keys, "variant", total("p").alias("produced"), total("c").alias("consumed"), total("miss").alias("missing"), "skipped"
    ).withColumn("remaining", F.col("produced") - F.col("consumed") + F.col("missing"))
    return out.select(
        "variant", *keys, "produced", "consumed", "missing", "remaining", "skipped",
        replay_fitness("produced", "consumed", "missing", "remaining").alias("fitness"),
    )


def replay_fitness(produced: str, consumed: str, missing: str, remaining: str) -> F.Column:
    f1 = F.when(F.col(consumed) > 0, 1.0 - F.col(missing) / F.col(consumed)).otherwise(F.lit(1.0))
    f2 = F.when(F.col(produced) > 0, 1.0 - F.col(remaining) / F.col(produced)).otherwise(F.lit(1.0))
    return 0.5 * f1 + 0.5 * f2
