"""Laws that hold for any log: totals of the directly-follows graph."""

import support
from tracemill.plans import process_maps, profiling


def test_dfg_totals(spark):
    base = support.data_dir("sf0.001")
    dfg = process_maps.directly_follows(spark, base).collect()
    s = profiling.log_summary(spark, base).collect()[0]
    assert sum(r.n_transitions for r in dfg) == s.events - s.cases
    ends = process_maps.start_end_activities(spark, base).collect()
    assert sum(r.n_start for r in ends) == s.cases == sum(r.n_end for r in ends)
