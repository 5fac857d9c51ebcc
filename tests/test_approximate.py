"""Approximate quantiles must lie within their stated rank error of the exact ones."""

import bisect

import support
from tracemill.plans import cohorts, process_maps
from tracemill.plans.statements import SQL_DIR


def _rank_ok(values, v, p, tol):
    values = sorted(values)
    lo = bisect.bisect_left(values, v)
    hi = bisect.bisect_right(values, v)
    target = p * len(values)
    return lo - tol <= target <= hi + tol


def test_los_quantiles_within_rank_error(spark):
    base = support.data_dir("sf0.001")
    cases = cohorts.cohort_cases(spark, base).where("los_min is not null").collect()
    by = {}
    for r in cases:
        by.setdefault(r.acuity_case, []).append(r.los_min)
    for r in cohorts.los_quantiles_approx(spark, base).collect():
        vals = by[r.acuity_case]
        assert r.n_cases == len(vals)
        for p, v in ((0.25, r.q1_min), (0.5, r.median_min), (0.75, r.q3_min)):
            assert _rank_ok(vals, v, p, 0.01 * len(vals) + 1)


def test_transition_median_within_rank_error(spark):
    base = support.data_dir("sf0.001")
    exact = {(r.src, r.dst): r for r in process_maps.transition_times(spark, base).collect()}
    approx = process_maps.transition_times_approx(spark, base).collect()
    assert len(approx) == len(exact)
    ctes = "\n".join(l for l in (SQL_DIR / "event_log_ctes.sql").read_text().splitlines() if not l.startswith("--"))
    gaps = {}
    sql = (f"WITH {ctes} SELECT activity, next_activity, date_diff('microsecond', timestamps, next_ts) / 60000000.0 "
           "FROM succ WHERE next_activity IS NOT NULL AND next_ts IS NOT NULL AND timestamps IS NOT NULL")
    for a, b, gap in support.duck(base).execute(sql).fetchall():
        gaps.setdefault((a, b), []).append(gap)
    for r in approx:
        e = exact[(r.src, r.dst)]
        assert (r.n_transitions, r.n_timed) == (e.n_transitions, e.n_timed)
        if e.n_timed:
            assert abs(r.mean_gap_min - e.mean_gap_min) < 1e-9
            assert _rank_ok(gaps[(r.src, r.dst)], r.median_gap_min, 0.5, 0.01 * e.n_timed + 1)
        else:
            assert r.median_gap_min is None
