"""The Inductive miner as Spark jobs: recursive log splitting, one process tree per cohort.

The log enters as distinct traces with their case counts. Each round handles all
open tree nodes of one depth together:

1. Spark aggregates each node's sub-log into activity-sized facts (directly-follows
   counts, start and end activities, alphabet, empty and repeated traces).
2. One ``applyInPandas`` call per node finds a cut on those facts (exclusive
   choice, sequence, parallel, loop, in that order; else a flower model).
3. Array functions split every trace of the node into the children's sub-traces
   (projection for sequence and parallel, runs for loops), and the children's
   traces are re-counted with a grouped sum.

Each round's sub-logs are checkpointed, which cuts the lineage. Splitting real
sub-logs, rather than cutting the graph alone, makes every trace of the log fit
the tree. The tree is then turned into a Petri net with silent transitions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tracemill.sources.stages import checkpoint_dir

ROOT = "r"
TREE_FIELDS = [
    T.StructField("node", T.StringType()),
    T.StructField("parent", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("operator", T.StringType()),
    T.StructField("label", T.StringType()),
]
DECISION_FIELDS = [
    T.StructField("kind", T.StringType()),
    *TREE_FIELDS,
    T.StructField("groups", T.ArrayType(T.ArrayType(T.StringType()))),
    T.StructField("children", T.ArrayType(T.StringType())),
]


# Cut detection on one node's facts (activity-sized, pure Python).

def _reach(acts: list[str], succ: dict[str, set[str]]) -> dict[str, set[str]]:
    out = {}
    for a in acts:
        seen, stack = set(), list(succ.get(a, ()))
        while stack:
            x = stack.pop()
            if x not in seen:
                seen.add(x)
                stack.extend(succ.get(x, ()))
        out[a] = seen
    return out


def _undirected_components(acts: list[str], linked) -> list[list[str]]:
    seen, comps = set(), []
    for a in acts:
        if a in seen:
            continue
        comp, stack = [], [a]
        seen.add(a)
        while stack:
            x = stack.pop()
            comp.append(x)
            for y in acts:
                if y not in seen and (linked(x, y) or linked(y, x)):
                    seen.add(y)
                    stack.append(y)
        comps.append(sorted(comp))
    return sorted(comps)


def sequence_cut(acts: list[str], edges: set[tuple[str, str]]) -> list[list[str]] | None:
    succ: dict[str, set[str]] = {}
    for a, b in edges:
        succ.setdefault(a, set()).add(b)
    reach = _reach(acts, succ)
    parent = {a: a for a in acts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a in acts:
        for b in acts:
            if a < b:
                mutual = b in reach[a] and a in reach[b]
                neither = b not in reach[a] and a not in reach[b]
                if mutual or neither:
                    parent[find(a)] = find(b)
    groups: dict[str, list[str]] = {}
    for a in acts:
        groups.setdefault(find(a), []).append(a)
    parts = [sorted(g) for g in groups.values()]
    if len(parts) < 2:
        return None

    def before(g1, g2):
        return all(y in reach[x] and x not in reach[y] for x in g1 for y in g2)

    for i, g1 in enumerate(parts):
        for g2 in parts[i + 1:]:
            if not (before(g1, g2) or before(g2, g1)):
                return None
    # Order groups: a group precedes every group it reaches.
    groups_in = list(parts)
    return sorted(groups_in, key=lambda g1: -sum(1 for g2 in groups_in if g2 is not g1 and before(g1, g2)))


def parallel_cut(acts, edges, starts, ends) -> list[list[str]] | None:
    comps = _undirected_components(acts, lambda x, y: not ((x, y) in edges and (y, x) in edges))
    if len(comps) < 2:
        return None
    good = [c for c in comps if set(c) & starts and set(c) & ends]
    bad = [a for c in comps if c not in good for a in c]
    if not good:
        return None
    if bad:
        good[0] = sorted(good[0] + bad)
    return sorted(good) if len(good) >= 2 else None


def loop_cut(acts, edges, starts, ends) -> list[list[str]] | None:
    body = set(starts) | set(ends)
    rest = [a for a in acts if a not in body]
    if not rest:
        return None
    comps = _undirected_components(rest, lambda x, y: (x, y) in edges)
    changed = True
    redo = [set(c) for c in comps]
    while changed:
        changed = False
        for c in list(redo):
            into = {a for a, b in edges if b in c and a not in c}
            out = {b for a, b in edges if a in c and b not in c}
            if any(a not in ends or a not in body for a in into) or any(b not in starts or b not in body for b in out):
                redo.remove(c)
                body |= c
                changed = True
    if not redo:
        return None
    return [sorted(body)] + sorted(sorted(c) for c in redo)


def decide(node: str, parent: str | None, position: int, facts: pd.DataFrame) -> list[tuple]:
    """Decision rows for one node: its own tree row, direct leaf children, and the cut to split by."""
    acts = sorted(set(facts.loc[facts["kind"] == "act", "a"]))
    edges = {(r.a, r.b) for r in facts[facts["kind"] == "edge"].itertuples()}
    starts = set(facts.loc[facts["kind"] == "start", "a"])
    ends = set(facts.loc[facts["kind"] == "end", "a"])
    has_empty = bool((facts["kind"] == "empty").any())
    max_len = int(facts.loc[facts["kind"] == "maxlen", "n"].max()) if (facts["kind"] == "maxlen").any() else 0
    rows: list[tuple] = []

    def tree(nid, par, pos, op, label=None):
        rows.append(("tree", nid, par, pos, op, label, None, None))

    def cut(op, groups, children):
        rows.append(("cut", node, parent, position, op, None, groups, children))

    if not acts:
        tree(node, parent, position, "tau")
        return rows
    if has_empty:
        tree(node, parent, position, "xor")
        tree(f"{node}.0", node, 0, "tau")
        cut("xor_tau", [acts], [f"{node}.1"])
        return rows
    if len(acts) == 1:
        if max_len <= 1:
            tree(node, parent, position, "activity", acts[0])
        else:
            tree(node, parent, position, "loop")
            tree(f"{node}.0", node, 0, "activity", acts[0])
            tree(f"{node}.1", node, 1, "tau")
        return rows
    comps = _undirected_components(acts, lambda x, y: (x, y) in edges)
    found = None
    if len(comps) > 1:
        found = ("xor", comps)
    if found is None:
        s = sequence_cut(acts, edges)
        found = ("seq", s) if s else None
    if found is None:
        p = parallel_cut(acts, edges, starts, ends)
        found = ("and", p) if p else None
    if found is None:
        lp = loop_cut(acts, edges, starts, ends)
        found = ("loop", lp) if lp else None
    if found is None:
        tree(node, parent, position, "loop")
        tree(f"{node}.0", node, 0, "tau")
        for i, a in enumerate(acts, start=1):
            tree(f"{node}.{i}", node, i, "activity", a)
        return rows
    op, groups = found
    tree(node, parent, position, op)
    cut(op, groups, [f"{node}.{i}" for i in range(len(groups))])
    return rows


def sub_traces() -> F.Column:
    """The children's sub-traces (node, trace) of ``trace`` under the cut ``operator``, ``groups``, ``children``."""
    # ``at`` holds the number of each event's group, from 1; a run starts where it changes.
    runs = """
        transform(
          filter(sequence(1, size(trace)), i -> i = 1 or at[i - 1] != at[i - 2]),
          i -> struct(i as start, children[at[i - 1] - 1] as node))"""
    return F.expr(
        f"""
        case
          when operator in ('seq', 'and') then transform(
            children, (child, i) -> struct(child as node, filter(trace, (x, j) -> at[j] = i + 1) as trace))
          when size(trace) = 0 then array()
          when operator in ('xor', 'xor_tau') then array(struct(children[at[0] - 1] as node, trace))
          else flatten(transform(array({runs}), runs -> transform(runs, (r, i) -> struct(
            r.node as node, slice(trace, r.start, coalesce(get(runs, i + 1).start, size(trace) + 1) - r.start) as trace))))
        end"""
    )


# Spark rounds.

def _facts(state: DataFrame, keys: list[str]) -> DataFrame:
    k = [*keys, "node"]
    size = F.size("trace")
    pairs = state.where(size >= 2).select(
        *k, "n",
        F.explode(F.expr("transform(sequence(0, size(trace) - 2), i -> named_struct('a', trace[i], 'b', trace[i + 1]))"))
        .alias("e"),
    )
    edges = pairs.groupBy(*k, F.col("e.a").alias("a"), F.col("e.b").alias("b")).agg(F.sum("n").alias("n"))
    nonempty = state.where(size >= 1)
    starts = nonempty.groupBy(*k, F.col("trace")[0].alias("a")).agg(F.sum("n").alias("n"))
    ends = nonempty.groupBy(*k, F.element_at("trace", -1).alias("a")).agg(F.sum("n").alias("n"))
    acts = nonempty.select(*k, F.explode(F.array_distinct("trace")).alias("a")).groupBy(*k, "a").agg(
        F.count(F.lit(1)).alias("n")
    )
    stats = state.groupBy(*k).agg(
        F.count_if(size == 0).alias("empties"), F.max(size).alias("maxlen")
    )
    none_s = F.lit(None).cast("string")
    parts = [
        edges.select(*k, F.lit("edge").alias("kind"), "a", "b", F.col("n").cast("bigint").alias("n")),
        starts.select(*k, F.lit("start").alias("kind"), "a", none_s.alias("b"), F.col("n").cast("bigint").alias("n")),
        ends.select(*k, F.lit("end").alias("kind"), "a", none_s.alias("b"), F.col("n").cast("bigint").alias("n")),
        acts.select(*k, F.lit("act").alias("kind"), "a", none_s.alias("b"), F.col("n").cast("bigint").alias("n")),
        stats.where(F.col("empties") > 0).select(
            *k, F.lit("empty").alias("kind"), none_s.alias("a"), none_s.alias("b"), F.col("empties").cast("bigint").alias("n")
        ),
        stats.select(*k, F.lit("maxlen").alias("kind"), none_s.alias("a"), none_s.alias("b"),
                     F.col("maxlen").cast("bigint").alias("n")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _parent_of(node: str) -> tuple[str | None, int]:
    if "." not in node:
        return None, 0
    head, _, tail = node.rpartition(".")
    return head, int(tail)


def discover_tree(variants: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Process tree rows (by..., node, parent, position, operator, label) per cohort.

    ``variants`` has (by..., variant array<string>, n_cases).
    """
    spark = variants.sparkSession
    checkpoint_dir(spark)
    keys = list(by)
    key_fields = [f for f in variants.schema.fields if f.name in keys]
    decision_schema = T.StructType(key_fields + DECISION_FIELDS)
    state = variants.select(
        *keys, F.lit(ROOT).alias("node"), F.col("variant").alias("trace"), F.col("n_cases").cast("bigint").alias("n")
    )
    trees: list[DataFrame] = []

    def decide_group(pdf: pd.DataFrame) -> pd.DataFrame:
        node = pdf["node"].iloc[0]
        parent, pos = _parent_of(node)
        rows = decide(node, parent, pos, pdf)
        out = pd.DataFrame(rows, columns=[f.name for f in DECISION_FIELDS])
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[f.name for f in decision_schema.fields]]

    group_of_each = F.expr("transform(trace, x -> cast(array_position(transform(groups, g -> array_contains(g, x)), true) as int))")
    # Every cut leaves each child fewer activities, or takes the empty traces away, so the rounds come to an end.
    while not trees or not state.isEmpty():
        facts = _facts(state, keys)
        decisions = facts.groupBy(*keys, "node").applyInPandas(decide_group, decision_schema).checkpoint()
        trees.append(decisions.where(F.col("kind") == "tree").select(*keys, *[f.name for f in TREE_FIELDS]))
        cuts = decisions.where(F.col("kind") == "cut").select(*keys, "node", "operator", "groups", "children")
        split = state.join(cuts, [*keys, "node"]).withColumn("at", group_of_each).select(*keys, "n", F.inline(sub_traces()))
        state = split.groupBy(*keys, "node", "trace").agg(F.sum("n").alias("n")).checkpoint()
    out = trees[0]
    for t in trees[1:]:
        out = out.unionByName(t)
    return out


# Process tree to Petri net.

def tree_to_net(tree: pd.DataFrame) -> list[tuple]:
    """Rows (kind, place, transition, label, direction, initial_tokens, final_tokens) of the tree's net."""
    children: dict[str, list[tuple[int, str]]] = {}
    info = {}
    for r in tree.itertuples():
        info[r.node] = (r.operator, r.label)
        if r.parent is not None and not (isinstance(r.parent, float) and pd.isna(r.parent)):
            children.setdefault(r.parent, []).append((int(r.position), r.node))
    for k in children:
        children[k].sort()
    places = {"source": (1, 0), "sink": (0, 1)}
    transitions: dict[str, str | None] = {}
    arcs: set[tuple[str, str, str]] = set()
    counter = [0]

    def new_place(tag):
        counter[0] += 1
        p = f"p{counter[0]}:{tag}"
        places[p] = (0, 0)
        return p

    def silent(tag, ins, outs):
        t = f"tau:{tag}"
        transitions[t] = None
        for p in ins:
            arcs.add((p, t, "consume"))
        for p in outs:
            arcs.add((p, t, "produce"))

    def build(node, p_in, p_out):
        op, label = info[node]
        kids = [c for _, c in children.get(node, [])]
        if op == "activity":
            t = f"t:{node}"
            transitions[t] = label
            arcs.add((p_in, t, "consume"))
            arcs.add((p_out, t, "produce"))
        elif op == "tau":
            silent(node, [p_in], [p_out])
        elif op == "xor":
            for c in kids:
                build(c, p_in, p_out)
        elif op == "seq":
            cur = p_in
            for i, c in enumerate(kids):
                nxt = p_out if i == len(kids) - 1 else new_place(f"{node}.{i}")
                build(c, cur, nxt)
                cur = nxt
        elif op == "and":
            ins = [new_place(f"{c}:in") for c in kids]
            outs = [new_place(f"{c}:out") for c in kids]
            silent(f"{node}:split", [p_in], ins)
            silent(f"{node}:join", outs, [p_out])
            for c, a, b in zip(kids, ins, outs):
                build(c, a, b)
        elif op == "loop":
            q1, q2 = new_place(f"{node}:do"), new_place(f"{node}:redo")
            silent(f"{node}:enter", [p_in], [q1])
            silent(f"{node}:exit", [q2], [p_out])
            build(kids[0], q1, q2)
            for c in kids[1:]:
                build(c, q2, q1)
        else:
            raise ValueError(op)

    build(ROOT, "source", "sink")
    rows = [("place", p, None, None, None, i0, f0) for p, (i0, f0) in sorted(places.items())]
    rows += [("transition", None, t, lab, None, None, None) for t, lab in sorted(transitions.items())]
    rows += [("arc", p, t, None, d, None, None) for p, t, d in sorted(arcs)]
    return rows


def tree_net(tree: DataFrame, by: tuple[str, ...] = ()):
    """The Petri net of each cohort's tree: returns ``(places, transitions, arcs)``."""
    from tracemill.operators.heuristics import NET_SCHEMA, split_net

    keys = list(by)
    key_fields = [f for f in tree.schema.fields if f.name in keys]
    schema = T.StructType(key_fields + list(NET_SCHEMA.fields))

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame(tree_to_net(pdf), columns=[f.name for f in NET_SCHEMA.fields])
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out[[f.name for f in schema.fields]]

    if keys:
        net = tree.groupBy(*keys).applyInPandas(build, schema)
    else:
        net = tree.withColumn("_all", F.lit(1)).groupBy("_all").applyInPandas(
            lambda pdf: build(pdf.drop(columns=["_all"])), schema
        )
    return net, split_net(net, keys)
