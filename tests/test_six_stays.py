"""A hand-made six-stay fixture with the edge cases of log construction and crowding."""

import os
import tempfile

import pytest

import support

from tracemill.plans import cohorts, construction, profiling
from tracemill.sources.ed_tables import SCHEMAS

D = "2150-01-01 "


@pytest.fixture(scope="module")
def six(spark):
    # All rows are made up for the test.
    tables = {
        "edstays": [
            (1, 22595853, 101, D + "08:00:00", D + "10:00:00", "F", "GROUP A", "SELF", "HOME"),
            (1, None, 102, D + "09:00:00", D + "17:20:00", "F", "GROUP A", "SELF", "HOME"),
            (2, None, 103, D + "10:00:00", D + "18:21:00", "M", "GROUP B", "AMBULANCE", "ADMITTED"),
            (3, None, 104, D + "12:00:00", D + "12:00:00", "M", "GROUP B", "SELF", "HOME"),
            (4, None, 105, D + "13:00:00", "2150-01-02", "F", "UNKNOWN", "SELF", "HOME"),
            (5, None, 106, D + "14:00:00", D + "15:00:00", "F", "UNKNOWN", "SELF", "HOME"),
        ],
        "triage": [
            (1, 101, None, None, None, None, None, None, "3", 1.0, "pain"),
            (1, 102, None, None, None, None, None, None, "0", 3.0, "cough"),
            (2, 103, None, None, None, None, None, None, None, 2.0, "fall"),
            (3, 104, None, None, None, None, None, None, None, 4.0, "rash"),
            (4, 105, None, None, None, None, None, None, None, 5.0, "cut"),
            (5, 106, None, None, None, None, None, None, None, None, "fever"),
        ],
        "diagnosis": [
            (1, 101, 1, "A1", 10, "first"), (1, 101, 2, "A2", 10, "second"),
            (2, 103, 1, "B1", 10, "b"), (3, 104, 1, "C1", 10, "c"), (4, 105, 1, "D1", 9, "d"),
            (5, 106, 2, "E2", 10, "e"),
        ],
        "vitalsign": [
            (1, 101, D + "08:30:00", None, None, None, None, None, None, None, None),
            (1, 101, D + "09:00:00", None, None, None, None, None, None, None, None),
            (1, 101, D + "10:00:00", None, None, None, None, None, None, None, None),
            (2, 103, D + "09:50:00", None, None, None, None, None, None, None, None),
            (2, 103, D + "11:00:00", None, None, None, None, None, None, None, None),
            (9, 999, D + "11:00:00", None, None, None, None, None, None, None, None),
        ],
        "medrecon": [
            (1, 102, D + "09:10:00", "drug", "000123", "0", 1, 1.0, "class"),
            (1, 102, D + "09:10:00", "drug", "000123", "0", 1, 1.0, "class"),
        ],
        "pyxis": [
            (1, 101, D + "09:30:00", 1, "DRUG", 1, 123.0),
            (4, 105, "2150-01-02 01:00:00", 1, "DRUG", 1, 123.0),
        ],
    }
    base = tempfile.mkdtemp(prefix="six-stays-")
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(base, f"{name}.parquet"))
    return base


def test_counts_before_and_after_cleaning(spark, six):
    prof = {r.stage: r for r in profiling.log_profile(spark, six).collect()}
    assert (prof["raw"].events, prof["raw"].cases, prof["raw"].patients) == (24, 6, 5)
    assert (prof["clean"].events, prof["clean"].cases, prof["clean"].patients, prof["clean"].activities) == (21, 5, 4, 6)
    clean = prof["clean"]
    assert (clean.min_events, clean.max_events, clean.mean_events, clean.median_events) == (2, 6, 4.2, 5.0)
    assert (clean.min_duration_s, clean.max_duration_s, clean.median_duration_s) == (1.0, 39600.0, 30000.0)
    assert abs(clean.mean_duration_s - 21492.2) < 1e-9
    acts = {r.activity: r.events for r in profiling.activity_counts(spark, six).collect()}
    assert acts["Enter the ED"] == 5 and acts["Discharge from the ED"] == 4


def test_traces(spark, six):
    letter = {"Enter the ED": "E", "Triage in the ED": "T", "Vital sign check": "V",
              "Medicine reconciliation": "M", "Medicine dispensations": "P", "Discharge from the ED": "D"}
    got = {r.stay_id: "".join(letter[a] for a in r.trace) for r in profiling.traces(spark, six).collect()}
    assert got == {101: "ETVVPD", 102: "ETMMD", 103: "VETVD", 105: "ETD", 106: "ET"}


def test_ids_keep_full_precision(spark, six):
    row = [r for r in construction.enter_events(spark, six).collect() if r.stay_id == 101][0]
    assert row.hadm_id == 22595853


def test_zones_and_crowding(spark, six):
    cases = {r.stay_id: r for r in cohorts.cohort_cases(spark, six).collect()}
    assert {k: (round(v.los_min), v.zone) for k, v in cases.items()} == {
        101: (120, "Q1"), 102: (500, "Q2"), 103: (501, "Q4"), 105: (660, "Q3")
    }
    flags = {r.stay_id: (r.peak, r.threshold, r.crowded) for r in cohorts.crowded_flag(spark, six).collect()}
    assert flags == {101: (2, 3, False), 102: (3, 3, True), 103: (3, 3, True), 105: (3, 3, True)}


def test_invalid_and_lost(spark, six):
    inv = {r.stay_id: (r.reason, r.raw_events) for r in construction.invalid_cases(spark, six).collect()}
    assert inv == {104: ("not_after", 3)}
    lost = {r.stay_id: r.discharge_events for r in construction.lost_discharges(spark, six).collect()}
    assert lost == {106: 0}
    orphans = {(r.table_name, r.stay_id): r.rows for r in construction.orphan_detail_rows(spark, six).collect()}
    assert orphans == {("vitalsign", 999): 1}


def test_helpers_agree_with_the_jobs(spark, six):
    from tracemill.operators import ed_events as ev
    from tracemill.plans.common import raw_log, source, stays

    st = stays(spark, six)
    assert ev.keep_valid_cases(raw_log(spark, six), st).count() == 21
    assert ev.boundary_events(st, source(spark, six).diagnosis).count() == 11
    ends = st.select("stay_id", st["out_ts"].alias("end_ts"))
    vit = ev.conform_events(source(spark, six).vitalsign.select(
        "stay_id", ev.parse_time_text("charttime").alias("timestamps")), keep=())
    kept = ev.trim_after_end(vit.join(st.select("stay_id"), "stay_id", "left_semi"), ends)
    assert kept.count() == 4


def test_source_csv_round_trip(spark, six):
    from tracemill.sources.ed_tables import read_source_csv, read_table

    for table in ("edstays", "triage", "medrecon"):
        df = read_table(spark, six, table)
        path = os.path.join(tempfile.mkdtemp(prefix="csv-"), table)
        df.write.option("header", True).option("escape", '"').csv(path)
        back = read_source_csv(spark, table, path)
        assert support.spark_rows(back) == support.spark_rows(df)
