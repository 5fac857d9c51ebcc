"""The textbook log used by the miner tests: abcd three times, acbd twice, aed once."""

from __future__ import annotations

import datetime as dt

from tracemill.operators.tracelog import LogRoles

ROLES = LogRoles(case="case_id", activity="activity", ts="ts", order="event_order")
TRACES = ["abcd"] * 3 + ["acbd"] * 2 + ["aed"]


def event_rows(traces):
    rows, eid = [], 0
    base = dt.datetime(2150, 1, 1, 8, 0, 0)
    for c, tr in enumerate(traces):
        for i, a in enumerate(tr):
            rows.append((c, a, base + dt.timedelta(minutes=10 * i), eid))
            eid += 1
    return rows


def textbook_log(spark, traces=TRACES):
    return spark.createDataFrame(event_rows(traces), "case_id long, activity string, ts timestamp_ntz, event_order long")


def variant_frame(spark, traces):
    return spark.createDataFrame([(list(t),) for t in traces], "variant array<string>")


def accepts(tree, trace):
    """Whether a process tree, given as rows, can run a trace; tried out from every position."""
    rows = {r.node: r for r in tree}
    children = {n: sorted((r for r in tree if r.parent == n), key=lambda r: r.position) for n in rows}

    def labels(node):
        return {rows[node].label} | {x for c in children[node] for x in labels(c.node)}

    def ends(node, word, i):
        """Positions at which a run of the node that starts at ``i`` can end."""
        kind, kids = rows[node].operator, [c.node for c in children[node]]
        if kind == "activity":
            return {i + 1} if word[i : i + 1] == (rows[node].label,) else set()
        if kind == "tau":
            return {i}
        if kind == "xor":
            return {e for c in kids for e in ends(c, word, i)}
        if kind == "seq":
            found = {i}
            for c in kids:
                found = {e for s in found for e in ends(c, word, s)}
            return found
        if kind == "and":  # the children's labels differ, so each sees its own part of the word
            return {
                e for e in range(i, len(word) + 1)
                if all(len(part) in ends(c, part, 0) for c in kids for part in [tuple(x for x in word[i:e] if x in labels(c))])
                and set(word[i:e]) <= labels(node)
            }
        found, new = set(), ends(kids[0], word, i)
        while new - found:
            found |= new
            again = {e for s in found for c in kids[1:] for e in ends(c, word, s)}
            new = {e for s in again for e in ends(kids[0], word, s)}
        return found

    return len(trace) in ends("r", tuple(trace), 0)


def token_game(arcs, trace):
    """Produced, consumed, missing and remaining tokens of a trace, counted event by event."""
    held, made, used, missing = {"source": 1}, 1, 0, 0
    for label in trace:
        for place in [p for p, t, d in arcs if t == label and d == "consume"]:
            missing += held.get(place, 0) < 1
            held[place] = max(held.get(place, 0), 1) - 1
            used += 1
        for place in [p for p, t, d in arcs if t == label and d == "produce"]:
            held[place] = held.get(place, 0) + 1
            made += 1
    missing += held.get("sink", 0) < 1
    held["sink"] = max(held.get("sink", 0), 1) - 1
    return made, used + 1, missing, sum(held.values())
