"""Jobs see changed source tables, late stays lose no events, and odd time text and empty cohorts have defined results."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import support
from tracemill.functions.time import parse_time_text
from tracemill.plans import construction
from tracemill.plans.cohorts import sample_fraction_frame
from tracemill.plans.statements import statement_sql
from tracemill.streaming import log_append


def copy_tables(target, **changed):
    for table in support.ED_TABLES:
        rows = changed.get(table, pq.read_table(os.path.join(support.data_dir("sf0.001"), f"{table}.parquet")))
        pq.write_table(rows, os.path.join(target, f"{table}.parquet"))


def expected(base, name):
    return support.duck_rows(support.duck(base), statement_sql(name))


def test_appended_log_takes_late_stays_and_changed_departures(spark):
    stays = pq.read_table(os.path.join(support.data_dir("sf0.001"), "edstays.parquet"))
    base = tempfile.mkdtemp(prefix="run-")
    copy_tables(base, edstays=stays.slice(0, stays.num_rows // 2))
    first = log_append.incremental_log_append(spark, base).count()
    out = stays["outtime"].to_pylist()
    out[0] = stays["intime"][0].as_py()  # this stay now ends as it begins
    column = stays.schema.get_field_index("outtime")
    pq.write_table(stays.set_column(column, "outtime", pa.array(out)), os.path.join(base, "edstays.parquet"))
    got = support.spark_rows(log_append.incremental_log_append(spark, base))
    assert got == expected(base, "incremental_log_append")
    assert sum(got.values()) > first


def test_study_population_and_early_events_make_up_the_clean_log(spark):
    base = support.data_dir("sf0.001")
    kept = construction.study_population_log(spark, base)
    early = construction.pre_arrival_events(spark, base)
    assert early.count() > 0
    assert kept.count() + early.count() == construction.ed_event_log_clean(spark, base).count()
    firsts = kept.groupBy("stay_id").agg(F.min("timestamps").alias("first"), F.min(
        F.when(F.col("activity") == "Enter the ED", F.col("timestamps"))).alias("arrival"))
    assert firsts.where("arrival is null or first < arrival").count() == 0


def test_sample_fraction_of_an_empty_cohort_is_null(spark):
    row = sample_fraction_frame(spark.createDataFrame([], "n_events long")).first()
    assert (row["events"], row["fraction"]) == (0, None)


def test_time_text_with_a_line_break_is_no_time(spark):
    texts = ["2160-01-01\n", "2160-01-01 10:00:00\n", "2160-01-01"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time_text("t")).collect()
    assert [r[0] is None for r in got] == [True, True, False]
