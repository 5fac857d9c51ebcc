"""Generic event-log operators over (case, activity, time, tie-break order).

A log is any DataFrame with a case column, an activity label and an event time.
Events of a case are ordered by time ascending with null times last, and ties by
a tie-break column; events tied on both carry the same label, so traces are
well defined. Everything that follows a case's events in order is a window
partitioned by the case, which Spark evaluates with one shuffle by case key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.operators.ed_events import activity_rank


@dataclass(frozen=True)
class LogRoles:
    """Which columns play the case, activity and time roles, and how ties break."""

    case: str = "stay_id"
    activity: str = "activity"
    ts: str = "timestamps"
    order: str | Column | None = field(default=None, compare=False)

    def order_expr(self) -> Column:
        if self.order is None:
            return activity_rank(self.activity)
        return F.col(self.order) if isinstance(self.order, str) else self.order


ED_ROLES = LogRoles()
ORDER_COL = "_event_order"
NEXT_ACT = "_next_activity"
NEXT_TS = "_next_ts"
NEXT2_ACT = "_next2_activity"


def with_event_order(log: DataFrame, roles: LogRoles = ED_ROLES) -> DataFrame:
    return log.withColumn(ORDER_COL, roles.order_expr())


def case_window(roles: LogRoles = ED_ROLES, by: tuple[str, ...] = ()) -> Window:
    """Window over one case's events in trace order (the log must carry the order column)."""
    return Window.partitionBy(*by, roles.case).orderBy(F.col(roles.ts).asc_nulls_last(), F.col(ORDER_COL))


def with_successors(log: DataFrame, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = (), two_steps: bool = False) -> DataFrame:
    """Add the next event's activity and time (and the one after, when asked) in trace order."""
    if ORDER_COL not in log.columns:
        log = with_event_order(log, roles)
    w = case_window(roles, by)
    cols = {NEXT_ACT: F.lead(roles.activity, 1).over(w), NEXT_TS: F.lead(roles.ts, 1).over(w)}
    if two_steps:
        cols[NEXT2_ACT] = F.lead(roles.activity, 2).over(w)
    return log.withColumns(cols)


def traces(log: DataFrame, roles: LogRoles = ED_ROLES, by: tuple[str, ...] = ()) -> DataFrame:
    """One row per case: its labels in trace order and their number.

    Each case's list is built inside the task that owns the case after one
    shuffle by case key; its size is the case's own event count.
    """
    keyed = log.select(
        *by,
        roles.case,
        F.struct(
            F.col(roles.ts).isNull().alias("t_null"),
            F.col(roles.ts).alias("t"),
            roles.order_expr().alias("o"),
            F.col(roles.activity).alias("a"),
        ).alias("_ev"),
    )
    return keyed.groupBy(*by, roles.case).agg(
        F.transform(F.array_sort(F.collect_list("_ev")), lambda e: e["a"]).alias("trace"),
        F.count(F.lit(1)).alias("n_events"),
    )


def variants(trace_df: DataFrame, by: tuple[str, ...] = (), sep: str = ",") -> DataFrame:
    """Distinct traces and the number of cases following each (partial counts map-side)."""
    return trace_df.groupBy(*by, "trace").agg(F.count(F.lit(1)).alias("n_cases")).select(
        *by,
        F.array_join("trace", sep).alias("variant_text"),
        F.col("trace").alias("variant"),
        "n_cases",
    )
