"""The Inductive miner's cuts, and the fitness guarantee on random logs."""

import random

from textbook import accepts
from tracemill.operators import inductive


def test_sequence_cut_orders_groups_by_reachability():
    edges = {("a", "b"), ("b", "c"), ("c", "c"), ("a", "c")}
    assert inductive.sequence_cut(["a", "b", "c"], edges) == [["a"], ["b"], ["c"]]
    edges = {("E", "T"), ("T", "V"), ("V", "D"), ("V", "V"), ("M", "V"), ("V", "M"), ("D", "D")}
    assert inductive.sequence_cut(["D", "E", "M", "T", "V"], edges) == [["E"], ["T"], ["M", "V"], ["D"]]


def test_every_trace_fits_the_mined_tree(spark):
    rng = random.Random(11)
    for _ in range(3):
        traces = {}
        for _ in range(40):
            t = tuple(rng.choice("abcde") for _ in range(rng.randint(0, 6)))
            traces[t] = traces.get(t, 0) + 1
        v = spark.createDataFrame([(list(t), n) for t, n in traces.items()], "variant array<string>, n_cases long")
        tree = inductive.discover_tree(v).collect()
        assert all(accepts(tree, t) for t in traces)
