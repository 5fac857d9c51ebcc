import datetime as dt
from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tracemill.operators import occupancy, sampling


def test_stratum_sizes_are_exact_and_stable(spark):
    rows = [(i, float(1 + i % 5)) for i in range(1, 2001)]
    cases = spark.createDataFrame(rows, "stay_id long, acuity_case double")
    picked = sampling.stratified_case_sample(cases, "acuity_case", 0.3)
    sizes = {r.acuity_case: r["count"] for r in picked.groupBy("acuity_case").count().collect()}
    assert sizes == {float(a): round(0.3 * 400) for a in range(1, 6)}
    again = sampling.stratified_case_sample(cases.repartition(7).orderBy(F.rand(3)), "acuity_case", 0.3)
    assert {r.stay_id for r in picked.collect()} == {r.stay_id for r in again.collect()}


def test_round_half_even(spark):
    cases = spark.createDataFrame([(i, 1.0) for i in range(5)] + [(10 + i, 2.0) for i in range(3)],
                                  "stay_id long, acuity_case double")
    picked = sampling.stratified_case_sample(cases, "acuity_case", 0.5)
    sizes = {r.acuity_case: r["count"] for r in picked.groupBy("acuity_case").count().collect()}
    assert sizes == {1.0: 2, 2.0: 2}


def test_peaks_equal_naive_range_join(spark):
    base = dt.datetime(2150, 1, 1)
    rows = []
    for i in range(300):
        start = base + dt.timedelta(minutes=(i * 37) % 2000)
        rows.append((i, start, start + dt.timedelta(minutes=5 + (i * 53) % 900)))
    rows.append((1000, base + dt.timedelta(minutes=100), base + dt.timedelta(minutes=100)))  # zero-length stay
    iv = spark.createDataFrame(rows, "stay_id long, enter_ts timestamp_ntz, exit_ts timestamp_ntz")
    timeline = occupancy.occupancy_timeline(iv, bucket_seconds=1800)
    pts = sorted((r.ts, r.stay_id, -r.delta, r.level) for r in timeline.collect())
    level = 0
    for ts, sid, neg, lvl in pts:
        level += -neg
        assert lvl == level
    assert level == 0
    peaks = {r.stay_id: r.peak for r in occupancy.peak_concurrency(iv, timeline, bucket_seconds=1800).collect()}
    for sid, a, b in rows:
        assert peaks[sid] == max(l for ts, _, _, l in pts if a <= ts <= b)


def test_peaks_of_a_crowded_hour_and_a_stay_of_years(spark):
    base = dt.datetime(1965, 3, 1, 8)
    rows = [(i, base + dt.timedelta(seconds=i % 3000), base + dt.timedelta(seconds=i % 3000 + i * 7 % 590)) for i in range(5000)]
    rows += [(5000 + i, base + dt.timedelta(days=40 * i), base + dt.timedelta(days=40 * i, hours=i)) for i in range(100)]
    rows.append((9000, base - dt.timedelta(hours=2), base + dt.timedelta(days=365 * 12)))
    rows.append((9001, base + dt.timedelta(days=1), base + dt.timedelta(days=365 * 9)))
    intervals = spark.createDataFrame(
        [*rows, (9002, base, None)], "stay_id long, enter_ts timestamp_ntz, exit_ts timestamp_ntz"
    )
    timeline = occupancy.occupancy_timeline(intervals)
    peaks = {r.stay_id: r.peak for r in occupancy.peak_concurrency(intervals, timeline).collect()}
    points = sorted((r.ts, r.level) for r in timeline.collect())
    times, levels = [p[0] for p in points], [p[1] for p in points]
    assert peaks == {i: max(levels[bisect_left(times, a) : bisect_right(times, b)]) for i, a, b in rows}
