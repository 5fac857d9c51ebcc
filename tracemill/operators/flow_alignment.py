"""Alignment of traces with a prescribed flow: labels in a fixed order around a part in free order.

The cheapest alignment is a dynamic programme over the trace. It runs as a fold inside Spark that keeps, for
each number of prescribed labels passed, the least cost and where those labels came; the steps follow from these.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NO_MOVE = ">>"


@dataclass(frozen=True)
class Flow:
    """``opening`` labels once each in order, any number of ``free`` ones in any order, then ``closing`` labels."""

    opening: tuple[str, ...]
    free: tuple[str, ...]
    closing: tuple[str, ...]

    @property
    def fixed(self) -> tuple[str, ...]:
        return self.opening + self.closing


def _bound(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), 0)


def _start(flow: Flow) -> Column:
    """Before the first event, every fixed label passed was added there."""
    states = [
        F.struct(F.lit(n).alias("cost"), F.array(*[F.lit(0)] * n).cast("array<int>").alias("at")).alias(f"s{n}")
        for n in range(len(flow.fixed) + 1)
    ]
    return F.struct(F.lit(0).alias("i"), *states)


def _after_event(flow: Flow, before: Column, label: Column) -> Column:
    """The state after one more event.

    ``at`` tells where each fixed label passed came: 2 * i + 1 if event i was it, 2 * i if it was added before event i.
    """
    i = before["i"]

    def passed(n: int, found: list[Column]) -> Column:
        if n > len(flow.fixed):
            return F.struct((i + 1).alias("i"), *[state.alias(f"s{k}") for k, state in enumerate(found)])
        old = before[f"s{n}"]
        stays = F.when(label.isin(*flow.free), 0).otherwise(1) if n == len(flow.opening) and flow.free else F.lit(1)
        ways = [F.struct((old["cost"] + stays).alias("cost"), old["at"].alias("at"))]
        if n:
            last = before[f"s{n - 1}"]
            is_it = F.struct(last["cost"].alias("cost"), F.concat(last["at"], F.array(2 * i + 1)).alias("at"))
            ways.append(F.when(label == flow.fixed[n - 1], is_it))
            ways.append(F.struct((found[-1]["cost"] + 1).alias("cost"), F.concat(found[-1]["at"], F.array(2 * i + 2)).alias("at")))
        return _bound(F.least(*ways) if n else ways[0], lambda best: passed(n + 1, [*found, best]))

    return passed(0, [])


def _steps(flow: Flow, trace: Column, at: Column) -> Column:
    """The alignment as (log_label, model_label) pairs, from where the fixed labels came."""

    def step(log: Column, model: Column) -> Column:
        return F.struct(log.alias("log_label"), model.alias("model_label"))

    none = F.lit(NO_MOVE)
    places = F.array(*[F.struct(F.get(at, n).alias("at"), F.lit(label).alias("label")) for n, label in enumerate(flow.fixed)])
    n_open = len(flow.opening)

    def around(i: Column) -> Column:
        added = F.transform(F.filter(places, lambda p: p["at"] == 2 * i), lambda p: step(none, p["label"]))
        label = F.get(trace, i)
        in_free_part = label.isin(*flow.free) if flow.free else F.lit(False)
        if n_open:
            in_free_part &= F.get(at, n_open - 1) <= 2 * i
        if flow.closing:
            in_free_part &= F.get(at, n_open) > 2 * i + 1
        event = F.when(F.array_contains(at, 2 * i + 1) | in_free_part, step(label, label)).otherwise(step(label, none))
        return F.when(i < F.size(trace), F.concat(added, F.array(event))).otherwise(added)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(trace)), around))


def align_with_flow(traces: DataFrame, flow: Flow, trace: str = "trace") -> DataFrame:
    """``traces`` with the cheapest alignment of each with ``flow``.

    ``deviations`` is the least number of labels to remove from or add to the trace, ``conforms`` whether it is 0,
    ``fitness`` 1 - deviations / (labels of the trace and the fixed ones), and ``steps`` one cheapest alignment:
    ``>>`` as model_label marks a removed label, as log_label an added one. Work grows with the trace's length.
    """
    last = F.aggregate(trace, _start(flow), lambda state, label: _after_event(flow, state, label))[f"s{len(flow.fixed)}"]
    cost = F.col("_best.cost")
    return (
        traces.withColumn("_best", last)
        .withColumns(
            {
                "conforms": cost == 0,
                "deviations": cost.cast("long"),
                "fitness": 1 - cost / (F.size(trace) + len(flow.fixed)),
                "steps": _steps(flow, F.col(trace), F.col("_best.at")),
            }
        )
        .drop("_best")
    )
