"""Streams over files that arrive in two steps: restart resumes, late rows count, nothing twice."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import support
from pyspark.sql import functions as F
from tracemill.sources.ed_tables import read_table
from tracemill.streaming import census, log_append


def _split_copy(src_dir, dst_dir, table, first_fraction=0.6):
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    cut = int(t.num_rows * first_fraction)
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    pq.write_table(t.slice(0, cut), os.path.join(folder, "part-0.parquet"))
    return lambda: pq.write_table(t.slice(cut), os.path.join(folder, "part-1.parquet"))


def test_census_stream_resumes_and_counts_late_rows(spark):
    src = support.data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="census-")
    add_rest = _split_copy(src, base, "edstays")
    census.hourly_census_stream(spark, base).collect()
    add_rest()
    got = sorted(census.hourly_census_stream(spark, base).collect())
    again = sorted(census.hourly_census_stream(spark, base).collect())
    want = sorted(census.hourly_census_batch(read_table(spark, src, "edstays")).collect())
    assert got == want and again == want


def test_small_stay_files_share_a_batch(spark):
    base = tempfile.mkdtemp(prefix="census-")
    stays = read_table(spark, support.data_dir("sf0.001"), "edstays")
    stays.repartition(6).write.parquet(f"{base}/stays")
    updates = census.run_census_stream(spark, f"{base}/stays", f"{base}/state")
    assert len([name for name in os.listdir(updates) if name.startswith("batch=")]) == 1
    assert sorted(census.read_census(spark, updates).collect()) == sorted(census.hourly_census_batch(stays).collect())


def test_log_append_resumes_without_duplicates(spark):
    src = support.data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="append-")
    adds = [_split_copy(src, base, t) for t in ("vitalsign", "medrecon", "pyxis")]
    pq.write_table(pq.read_table(os.path.join(src, "edstays.parquet")), os.path.join(base, "edstays.parquet"))
    first = log_append.incremental_log_append(spark, base).count()
    for add in adds:
        add()
    rows = support.spark_rows(log_append.incremental_log_append(spark, base))
    rerun = support.spark_rows(log_append.incremental_log_append(spark, base))
    want = support.duck_rows(support.duck(src), support_sql())
    assert first < sum(want.values())
    assert rows == want and rerun == want


def test_small_delivery_rewrites_only_its_buckets(spark):
    src = support.data_dir("sf0.001")
    base = tempfile.mkdtemp(prefix="append-")
    stays = pq.read_table(os.path.join(src, "edstays.parquet"))
    vital = pq.read_table(os.path.join(src, "vitalsign.parquet"))
    late = vital["stay_id"][0].as_py()  # the stay of the first vital signs comes with the second delivery
    is_late = pc.equal(stays["stay_id"], late)
    for table in ("edstays", "vitalsign", "medrecon", "pyxis"):
        os.makedirs(os.path.join(base, f"{table}.parquet"))
        rows = stays.filter(pc.invert(is_late)) if table == "edstays" else pq.read_table(os.path.join(src, f"{table}.parquet"))
        pq.write_table(rows, os.path.join(base, f"{table}.parquet", "part-0.parquet"))
    root = os.path.join(base, "log")
    before = log_append.append_to_log(spark, base, root, n_buckets=16)
    assert log_append.append_to_log(spark, base, root, n_buckets=16) == before
    pq.write_table(stays.filter(is_late), os.path.join(base, "edstays.parquet", "part-1.parquet"))
    pq.write_table(vital.slice(0, 1), os.path.join(base, "vitalsign.parquet", "part-1.parquet"))
    after = log_append.append_to_log(spark, base, root, n_buckets=16)
    assert len(before) == 16 and len(set(after.values()) - set(before.values())) == 1
    con = support.duck(src, ("medrecon", "pyxis", "triage", "diagnosis", "edstays"))
    con.execute(f"CREATE VIEW vitalsign AS SELECT * FROM read_parquet('{base}/vitalsign.parquet/*.parquet')")
    assert support.spark_rows(log_append.read_log(spark, after)) == support.duck_rows(con, support_sql())


def test_events_are_written_as_they_are_dealt_for_the_join(spark):
    base = support.data_dir("sf0.001")
    stays, *details = (read_table(spark, base, t).withColumn("_bucket", log_append._bucket_of("stay_id", 16))
                       for t in ("edstays", *log_append.BUILDERS))
    events = log_append.events_by_bucket(stays.hint("merge"), dict(zip(log_append.BUILDERS, details)), 16)
    held = events.select("_bucket", F.spark_partition_id().alias("task")).distinct().groupBy("task").count()
    assert held.where("count > 1").isEmpty()


def support_sql():
    from tracemill.plans.statements import statement_sql

    return statement_sql("incremental_log_append")
