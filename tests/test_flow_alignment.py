"""Alignment with a prescribed flow against trying all flows, and on the stored stays."""

import itertools
import random

import pytest
import support

from tracemill.operators.flow_alignment import Flow, align_with_flow
from tracemill.plans import models, profiling


def _common(x, y):
    """Length of the longest common subsequence."""
    t = [[0] * (len(y) + 1) for _ in range(len(x) + 1)]
    for i, a in enumerate(x):
        for j, b in enumerate(y):
            t[i + 1][j + 1] = t[i][j] + 1 if a == b else max(t[i][j + 1], t[i + 1][j])
    return t[-1][-1]


@pytest.mark.parametrize("flow", [Flow(("E", "T"), ("v", "m"), ("D",)), Flow((), ("v",), ("D", "D")), Flow(("E",), (), ())])
def test_cheapest_of_all_flows(spark, flow):
    rng = random.Random(1)
    traces = ["", "ETD", "EvTD", "D", "vvmm", "DTE", "ETvmvD", "EETTDD"]
    traces += ["".join(rng.choices("ETvmDx", k=rng.randint(0, 7))) for _ in range(150)]
    free = [c for n in range(8) for c in itertools.product(flow.free, repeat=n)] if flow.free else [()]
    runs = [[*flow.opening, *middle, *flow.closing] for middle in free]
    df = spark.createDataFrame([(list(t), 5) for t in traces], "trace array<string>, i int")
    for row in align_with_flow(df, flow).collect():
        trace = row["trace"]
        want = min(len(trace) + len(run) - 2 * _common(trace, run) for run in runs)
        assert row["deviations"] == want and row["conforms"] == (want == 0)
        if trace or flow.fixed:
            assert row["fitness"] == pytest.approx(1 - want / (len(trace) + len(flow.fixed)))
        steps = [tuple(s) for s in row["steps"]]
        assert [a for a, _ in steps if a != ">>"] == trace
        assert [b for _, b in steps if b != ">>"] in runs
        assert sum(a != b for a, b in steps) == want and all(a == b or ">>" in (a, b) for a, b in steps)


def test_every_clean_case_is_checked(spark):
    base = support.data_dir("sf0.001")
    got = models.standard_flow_conformance(spark, base)
    assert got.columns == ["stay_id", "conforms", "deviations", "fitness", "steps"]
    rows = {r["stay_id"]: r for r in got.collect()}
    traces = {r["stay_id"]: r["trace"] for r in profiling.traces(spark, base).collect()}
    assert rows.keys() == traces.keys()
    for stay, row in rows.items():
        assert [s["log_label"] for s in row["steps"] if s["log_label"] != ">>"] == traces[stay]
        model = [s["model_label"] for s in row["steps"] if s["model_label"] != ">>"]
        assert model[:2] + model[-1:] == ["Enter the ED", "Triage in the ED", "Discharge from the ED"]
        assert not {*model[2:-1]} & {"Enter the ED", "Triage in the ED", "Discharge from the ED"}
        assert sum(s["log_label"] != s["model_label"] for s in row["steps"]) == row["deviations"]
