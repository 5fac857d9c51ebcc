"""CSV deliveries, exported logs and stored versions."""

import csv
import glob
import gzip
import os
import subprocess
import sys
import tempfile
from collections import Counter

import pytest
import support
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tracemill.operators import tracelog
from tracemill.plans import cohorts, construction, findings, models, process_maps
from tracemill.sources.csv_io import write_log_csv
from tracemill.sources.ed_tables import SCHEMAS, read_source_csv, read_table
from tracemill.sources.stages import read_stage, save_stage, stage_path

STAY = "1,2,3,2150-01-01 08:00:00,2150-01-01 10:00:00,F,A,SELF,HOME\n"  # made up for the test


def deliver(spark, base, folder, files):
    for table in SCHEMAS:
        rows = read_table(spark, base, table).repartition(files).write.option("header", True).option("escape", '"')
        rows.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{folder}/{table}")


def no_empty_text(rows):
    """Counted rows with null for empty text, as CSV need not tell them apart."""
    out = Counter()
    for row, n in rows.items():
        out[tuple(None if v == "" else v for v in row)] += n
    return out


@pytest.mark.parametrize("scale, files", [("sf0.001", 3), ("odd", 1)])
def test_log_of_a_csv_delivery_equals_that_of_the_tables(spark, scale, files):
    base, folder = support.data_dir(scale), tempfile.mkdtemp(prefix="run-")
    deliver(spark, base, folder, files)
    got = no_empty_text(support.spark_rows(construction.clean_log_from_csv(spark, folder)))
    assert got == no_empty_text(support.spark_rows(construction.ed_event_log_clean(spark, base)))


def test_stays_of_a_larger_delivery_are_joined_in_more_parts(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-")
    deliver(spark, support.data_dir(), folder, 1)
    monkeypatch.setattr(construction, "PART_BYTES", 10_000)
    assert len(construction.clean_log_from_csv(spark, folder).inputFiles()) > 60


@pytest.mark.parametrize("row", ["1,2,3\n", STAY.strip() + ",more\n", STAY.replace("3,", "three,", 1)])
def test_malformed_rows_fail_whatever_columns_are_used(spark, tmp_path, row):
    header = ",".join(SCHEMAS["edstays"].names) + "\n"
    (tmp_path / "stays.csv").write_text(header + STAY)
    stays = read_source_csv(spark, "edstays", str(tmp_path))
    assert stays.count() == stays.where("gender = 'F'").count() == 1
    (tmp_path / "stays.csv").write_text(header + STAY + row)
    stays = read_source_csv(spark, "edstays", str(tmp_path))
    for plan in (stays, stays.select("gender"), stays.groupBy().count()):
        with pytest.raises((PySparkException, Py4JJavaError)):
            plan.collect()


def test_exported_log_gives_the_net_of_the_cohort(spark):
    base = support.data_dir("sf0.001")
    got = models.mine_exported_log(spark, base)
    assert got.columns == ["place", "transition", "direction"]
    log = cohorts.cohort_log(spark, base)
    want = models.mine_log(log.select("stay_id", "activity", "timestamps"), tempfile.mkdtemp(prefix="run-"))
    assert support.spark_rows(got) == support.spark_rows(want) and got.count()
    for model in ("heuristics_net", "process_tree"):
        assert read_stage(spark, base, f"exported_log_models/{model}").count() > 0


def test_step_minutes_add_up_to_the_mean_stay(spark):
    base = support.data_dir("sf0.001")
    steps = process_maps.delay_bottlenecks(spark, base).groupBy().sum("normal_min", "prolonged_min").first()
    means = dict(cohorts.cohort_cases(spark, base).where("los_min is not null").groupBy("los_group").avg("los_min").collect())
    assert tuple(steps) == pytest.approx((means["Normal"], means["Prolonged"]))


def test_findings_always_have_all_rows(spark):
    base = support.data_dir("sf0.001")
    got = {r["finding"]: r["value"] for r in findings.study_findings(spark, base).collect()}
    assert len(got) == 12 and all(v is not None for v in got.values())
    empty = tempfile.mkdtemp(prefix="run-")
    for table, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{empty}/{table}.parquet")
    rows = findings.study_findings(spark, empty).collect()
    assert {r["finding"] for r in rows} == got.keys() and all(r["value"] is None for r in rows)
    assert [r["n_cases"] for r in cohorts.los_profile(spark, empty).collect()] == [0]


def test_frames_of_earlier_exports_keep_working(spark):
    base = support.data_dir("sf0.001")
    first = construction.log_csv_export(spark, base)
    assert construction.log_csv_export(spark, base).count() == first.count() > 0


def test_exported_files_are_compressed_csv_with_a_header(spark, tmp_path):
    rows = spark.createDataFrame([(1, 'a "quoted", text'), (2, None)], "id int, note string")
    (file,) = glob.glob(f"{write_log_csv(rows.coalesce(1), str(tmp_path))}/*.csv.gz")
    with gzip.open(file, "rt", newline="") as f:
        assert list(csv.reader(f)) == [["id", "note"], ["1", 'a "quoted", text'], ["2", ""]]


def test_mined_log_is_kept_in_buckets_of_cases(spark, capsys, monkeypatch):
    seen, real = [], models.heuristics.heuristics_net
    monkeypatch.setattr(models.heuristics, "heuristics_net", lambda log, roles: seen.append(log) or real(log, roles))
    log = cohorts.cohort_log(spark, support.data_dir("sf0.001")).select("stay_id", "activity", "timestamps")
    models.mine_log(log, tempfile.mkdtemp(prefix="run-"))
    capsys.readouterr()
    tracelog.traces(seen[0]).explain()
    assert "Exchange" not in capsys.readouterr().out


def test_another_application_reads_the_current_stage_by_name(spark):
    base = tempfile.mkdtemp(prefix="run-")
    path = stage_path(spark, base, "numbers")
    old = spark.read.parquet(save_stage(spark.range(3), path))
    save_stage(spark.range(5), path)
    assert (read_stage(spark, base, "numbers").count(), old.count()) == (5, 3)
    code = f"""
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config(
    "spark.checkpoint.dir", {spark.conf.get("spark.checkpoint.dir")!r}).getOrCreate()
from tracemill.sources.stages import read_stage
print("rows", read_stage(spark, {base!r}, "numbers").count())
"""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    run = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=300)
    assert "rows 5" in run.stdout, run.stderr[-2000:]
