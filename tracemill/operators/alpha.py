"""The Alpha algorithm as Spark jobs, one net per cohort.

The log-sized work, the directly-follows counts and start and end activities,
runs as grouped aggregates. The place search then works on the activities only.
A place joins a set A of activities before it with a set B after it, where all of
A cause all of B and no two within a set ever follow each other. Take every
activity twice, once on each side, and link what may share a place: places are
then the largest groups whose members are all linked. They are grown by adding
one activity after another, so only groups that some place contains are ever held,
and any number of activities works.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracemill.operators import graphs as g
from tracemill.operators.tracelog import ED_ROLES, LogRoles
from tracemill.sources.stages import checkpoint_dir

SOURCE, SINK = "source", "sink"

# Adds member m.id to all groups: joined with what it is linked with in a group it makes a new one. Groups that lie
# within another go.
_ADD_MEMBER = """
    (groups, m) -> concat(
      filter(groups, g -> size(array_except(g, m.linked)) > 0),
      flatten(transform(
        array(array_distinct(transform(groups, g -> array_sort(array_append(array_intersect(g, m.linked), m.id))))),
        new -> filter(new, g -> not exists(new, h -> size(h) > size(g) and size(array_except(g, h)) = 0)))))
"""


def largest_groups(links: DataFrame, keys: list[str]) -> DataFrame:
    """All groups (keys..., members) of mutually linked members that no further member could join.

    ``links`` has a row (keys..., id, linked) for each member, with the array of all members it is linked with.
    """
    members = links.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("id", "linked"))).alias("all"))
    kind = links.schema["id"].dataType.simpleString()
    groups = F.expr(f"aggregate(all, array(cast(array() as array<{kind}>)), {_ADD_MEMBER})")
    return members.select(*keys, F.explode(groups).alias("members"))


def alpha_net(log: DataFrame, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = ()):
    """Mine the Alpha net of each cohort: returns ``(places, transitions, arcs)`` DataFrames.

    places: (by..., place, initial_tokens, final_tokens); transitions: (by...,
    transition, label); arcs: (by..., place, transition, direction).
    """
    keys = list(by)
    checkpoint_dir(log.sparkSession)
    # The log-sized passes run once each; everything after works on these small tables.
    labels = g.alphabet(log, roles, by).checkpoint()
    rel = g.footprint(log, g.directly_follows(log, roles, by), roles, by).checkpoint()

    def member(side: str, label: str) -> F.Column:
        return F.struct(F.lit(side).alias("side"), F.col(label).alias("label"))

    # An activity that follows itself can't join any place.
    calm = rel.where("a = b and relation = 'unrelated'").select(*keys, "a")
    calm_pairs = rel.join(calm, [*keys, "a"], "left_semi").join(
        calm.withColumnRenamed("a", "b"), [*keys, "b"], "left_semi"
    )
    apart, causal = calm_pairs.where("relation = 'unrelated'"), calm_pairs.where("relation = 'causal'")
    links = (
        apart.select(*keys, member("before", "a").alias("id"), member("before", "b").alias("other"))
        .unionByName(apart.select(*keys, member("after", "a").alias("id"), member("after", "b").alias("other")))
        .unionByName(causal.select(*keys, member("before", "a").alias("id"), member("after", "b").alias("other")))
        .unionByName(causal.select(*keys, member("after", "b").alias("id"), member("before", "a").alias("other")))
        .groupBy(*keys, "id").agg(F.collect_list("other").alias("linked"))
    )
    named = (
        largest_groups(links, keys)
        .withColumn("la", F.expr("array_sort(transform(filter(members, m -> m.side = 'before'), m -> m.label))"))
        .withColumn("lb", F.expr("array_sort(transform(filter(members, m -> m.side = 'after'), m -> m.label))"))
        .where("size(la) > 0 and size(lb) > 0")
        .select(
            *keys, "la", "lb",
            F.concat(F.lit("({"), F.array_join("la", ","), F.lit("},{"), F.array_join("lb", ","), F.lit("})")).alias("place"),
        )
        .checkpoint()
    )
    place_arcs = named.select(*keys, "place", F.explode("la").alias("transition"), F.lit("produce").alias("direction"))
    place_arcs = place_arcs.unionByName(
        named.select(*keys, "place", F.explode("lb").alias("transition"), F.lit("consume").alias("direction"))
    )
    se = g.start_end_activities(log, roles, by).checkpoint()
    io_arcs = se.where(F.col("n_start") > 0).select(
        *keys, F.lit(SOURCE).alias("place"), F.col("activity").alias("transition"), F.lit("consume").alias("direction")
    ).unionByName(
        se.where(F.col("n_end") > 0).select(
            *keys, F.lit(SINK).alias("place"), F.col("activity").alias("transition"), F.lit("produce").alias("direction")
        )
    )
    arcs = place_arcs.unionByName(io_arcs)
    cohorts = labels.select(*keys)
    places = named.select(*keys, "place", F.lit(0).alias("initial_tokens"), F.lit(0).alias("final_tokens"))
    places = places.unionByName(
        cohorts.select(*keys, F.lit(SOURCE).alias("place"), F.lit(1).alias("initial_tokens"), F.lit(0).alias("final_tokens"))
    ).unionByName(
        cohorts.select(*keys, F.lit(SINK).alias("place"), F.lit(0).alias("initial_tokens"), F.lit(1).alias("final_tokens"))
    )
    transitions = labels.select(*keys, F.explode("labels").alias("transition")).withColumn("label", F.col("transition"))
    return places, transitions, arcs
