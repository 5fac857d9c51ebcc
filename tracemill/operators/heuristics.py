"""The Heuristics miner as Spark jobs: dependency measures, then one Petri net per cohort.

Dependency, self-loop and two-step-loop measures come from
:func:`tracemill.operators.graphs.dependency_graph` (grouped aggregates over the
log). Building the net only needs those activity-sized tables, so each cohort's
measures are turned into a net by one ``applyInPandas`` call per cohort.

Net construction (a causal net made into a Petri net with silent transitions):
kept edges are those whose dependency, or two-step-loop measure, reaches the
threshold, plus the best input and output of every activity left unconnected.
Outputs of an activity that are not AND-related fall into one exclusive group
and share a place; AND-related groups get places of their own. Inputs are
grouped the same way. Each kept edge a->b is a silent transition from a's
output place for b to b's input place for a.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.operators import graphs as g
from tracemill.operators.tracelog import ED_ROLES, LogRoles

NET_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),  # place, transition or arc
        T.StructField("place", T.StringType()),
        T.StructField("transition", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("direction", T.StringType()),
        T.StructField("initial_tokens", T.IntegerType()),
        T.StructField("final_tokens", T.IntegerType()),
    ]
)


def _components(nodes: list[str], linked) -> list[list[str]]:
    seen, groups = set(), []
    for n in nodes:
        if n in seen:
            continue
        stack, comp = [n], []
        seen.add(n)
        while stack:
            x = stack.pop()
            comp.append(x)
            for y in nodes:
                if y not in seen and linked(x, y):
                    seen.add(y)
                    stack.append(y)
        groups.append(sorted(comp))
    return sorted(groups)


def build_heuristics_net(
    deps: pd.DataFrame, ends: pd.DataFrame, threshold: float, and_threshold: float, loop2_threshold: float
) -> list[tuple]:
    """Rows of :data:`NET_SCHEMA` for one cohort (pure Python over activity-sized tables)."""
    n = {(r.src, r.dst): int(r.n_forward) for r in deps.itertuples()}
    dep = {(r.src, r.dst): float(r.dependency) for r in deps.itertuples()}
    loop2 = {(r.src, r.dst): float(r.loop2) for r in deps.itertuples()}
    acts = sorted(set(ends["activity"]) | {a for a, _ in n} | {b for _, b in n})
    starts = sorted(ends.loc[ends["n_start"] > 0, "activity"])
    finals = sorted(ends.loc[ends["n_end"] > 0, "activity"])
    kept = {e for e, d in dep.items() if d >= threshold}
    self_loops = {a for a, b in kept if a == b}
    # Two-step loops only between activities without a self-loop of their own.
    for (a, b), v in loop2.items():
        if a != b and v >= loop2_threshold and a not in self_loops and b not in self_loops:
            kept |= {(a, b), (b, a)}
    for b in acts:
        if b not in starts and not any(e[1] == b and e[0] != b for e in kept):
            cands = [(dep[(a, b)], a) for a in acts if a != b and (a, b) in dep]
            if cands:
                kept.add((max(cands)[1], b))
    for a in acts:
        if a not in finals and not any(e[0] == a and e[1] != a for e in kept):
            cands = [(dep[(a, b)], b) for b in acts if a != b and (a, b) in dep]
            if cands:
                kept.add((a, max(cands)[1]))

    def nn(x, y):
        return n.get((x, y), 0)

    outs = {a: sorted({b for x, b in kept if x == a}) for a in acts}
    ins = {b: sorted({a for a, y in kept if y == b}) for b in acts}
    out_group, in_group = {}, {}
    for a in acts:
        def xor_out(b, c, a=a):
            return (nn(b, c) + nn(c, b)) / (nn(a, b) + nn(a, c) + 1) < and_threshold
        for gi, grp in enumerate(_components(outs[a], xor_out)):
            for b in grp:
                out_group[(a, b)] = f"out({a}|{gi})"
    for b in acts:
        def xor_in(a1, a2, b=b):
            return (nn(a1, a2) + nn(a2, a1)) / (nn(a1, b) + nn(a2, b) + 1) < and_threshold
        for gi, grp in enumerate(_components(ins[b], xor_in)):
            for a in grp:
                in_group[(a, b)] = f"in({b}|{gi})"
    rows: list[tuple] = []
    places = {"source": (1, 0), "sink": (0, 1)}
    arcs: set[tuple[str, str, str]] = set()
    transitions = {a: a for a in acts}
    in_places = {b: sorted({p for (a, y), p in in_group.items() if y == b}) for b in acts}
    out_places = {a: sorted({p for (x, b), p in out_group.items() if x == a}) for a in acts}
    for a in starts:
        if not in_places[a]:
            in_places[a] = [f"in({a}|start)"]
    for a in finals:
        if not out_places[a]:
            out_places[a] = [f"out({a}|end)"]
    for a in acts:
        for p in in_places[a]:
            places.setdefault(p, (0, 0))
            arcs.add((p, a, "consume"))
        for p in out_places[a]:
            places.setdefault(p, (0, 0))
            arcs.add((p, a, "produce"))
    for a, b in sorted(kept):
        t = f"tau({a}->{b})"
        transitions[t] = None
        arcs.add((out_group[(a, b)], t, "consume"))
        arcs.add((in_group[(a, b)], t, "produce"))
    for a in starts:
        t = f"tau(start->{a})"
        transitions[t] = None
        arcs.add(("source", t, "consume"))
        for p in in_places[a]:
            arcs.add((p, t, "produce"))
    for a in finals:
        t = f"tau({a}->end)"
        transitions[t] = None
        arcs.add(("sink", t, "produce"))
        for p in out_places[a]:
            arcs.add((p, t, "consume"))
    for p, (i0, f0) in sorted(places.items()):
        rows.append(("place", p, None, None, None, i0, f0))
    for t, lab in sorted(transitions.items()):
        rows.append(("transition", None, t, lab, None, None, None))
    for p, t, d in sorted(arcs):
        rows.append(("arc", p, t, None, d, None, None))
    return rows


def heuristics_net(
    log: DataFrame, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = (), threshold: float = 0.5,
    and_threshold: float = 0.65, loop2_threshold: float = 0.5,
):
    """Mine a Heuristics net per cohort: returns ``(places, transitions, arcs)`` DataFrames."""
    keys = list(by)
    deps = g.dependency_graph(log, threshold, roles, by).select(
        *keys, F.lit("dep").alias("_kind"), "src", "dst", "n_forward", "dependency", "loop2",
        F.lit(None).cast("string").alias("activity"), F.lit(None).cast("bigint").alias("n_start"),
        F.lit(None).cast("bigint").alias("n_end"),
    )
    se = g.start_end_activities(log, roles, by).select(
        *keys, F.lit("se").alias("_kind"), F.lit(None).cast("string").alias("src"),
        F.lit(None).cast("string").alias("dst"), F.lit(None).cast("bigint").alias("n_forward"),
        F.lit(None).cast("double").alias("dependency"), F.lit(None).cast("double").alias("loop2"),
        "activity", "n_start", "n_end",
    )
    both = deps.unionByName(se)
    key_fields = [f for f in both.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + list(NET_SCHEMA.fields))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        d = pdf[pdf["_kind"] == "dep"]
        e = pdf[pdf["_kind"] == "se"]
        rows = build_heuristics_net(d, e, threshold, and_threshold, loop2_threshold)
        out = pd.DataFrame(rows, columns=[f.name for f in NET_SCHEMA.fields])
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[f.name for f in schema.fields]]

    grouped = both.groupBy(*keys) if keys else both.groupBy(F.lit(1).alias("_all"))
    if not keys:
        both = both.withColumn("_all", F.lit(1))
        net = both.groupBy("_all").applyInPandas(lambda pdf: build(pdf.drop(columns=["_all"])), schema)
    else:
        net = grouped.applyInPandas(build, schema)
    return split_net(net, keys)


def split_net(net: DataFrame, keys: list[str]):
    places = net.where(F.col("kind") == "place").select(*keys, "place", "initial_tokens", "final_tokens")
    transitions = net.where(F.col("kind") == "transition").select(*keys, "transition", "label")
    arcs = net.where(F.col("kind") == "arc").select(*keys, "place", "transition", "direction")
    return places, transitions, arcs
