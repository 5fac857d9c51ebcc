"""Jobs that turn the six ED source tables into a stored event log, and audit that step.

Every job takes the Spark session and the folder holding the source tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.functions.text import integer_text
from tracemill.functions.time import parse_time_text, time_shape
from tracemill.operators import ed_events as ev
from tracemill.plans import common
from tracemill.plans.common import ARRIVAL, clean_log, raw_log, source, stays
from tracemill.sources.csv_io import read_log_csv, write_log_csv
from tracemill.sources.ed_tables import DETAIL_TABLES, TABLES, TIME_COLUMNS, TIMED_DETAIL_TABLES, csv_source, read_table
from tracemill.sources.stages import materialized, save_stage, stage_path, stored_bytes

LOG_STAGE = "ed_event_log"
CLEAN_LOG_STAGE = "ed_event_log_clean"
PART_BYTES = 64 << 20  # of a delivery's CSV files, for each part of the stays that a task joins


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def typed_copy(df: DataFrame, table: str) -> DataFrame:
    """A source table with parsed times beside their text and codes as integer text."""
    out = df
    for c in TIME_COLUMNS[table]:
        out = out.withColumn(f"{c}_ts", parse_time_text(c))
    if table == "medrecon":
        out = out.withColumn("etccode", integer_text("etccode"))
    if table == "pyxis":
        out = out.withColumn("gsn", integer_text("gsn"))
    return out


def ingest_source_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the six tables with declared types, write typed copies and report what was read."""
    rows = []
    for table in TABLES:
        df = read_table(spark, base_dir, table)
        path = save_stage(typed_copy(df, table), stage_path(spark, base_dir, f"typed/{table}"))
        shapes = [time_shape(c) for c in TIME_COLUMNS[table]]
        agg = df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            *[
                (reduce(lambda a, b: a + b, [F.count_if(s == kind) for s in shapes]) if shapes else F.lit(0))
                .cast("bigint")
                .alias(name)
                for kind, name in (("null", "null_times"), ("date_only", "date_only_times"), ("bad", "bad_times"))
            ],
        )
        written = spark.read.parquet(path).count()
        rows.append(
            agg.select(
                F.lit(table).alias("table_name"),
                "rows_read",
                F.lit(written).cast("bigint").alias("rows_written"),
                "null_times", "date_only_times", "bad_times",
            )
        )
    return _union(rows)


def _events_of(spark: SparkSession, base_dir: str, part: str, columns: list[str]) -> DataFrame:
    return common.event_parts(spark, base_dir)[part].select(*columns)


def enter_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One arrival event per ED stay at its parsed arrival time."""
    return _events_of(
        spark, base_dir, "enter",
        ["stay_id", "subject_id", "hadm_id", "timestamps", "activity", "gender", "race", "arrival_transport"],
    )


def discharge_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Departure events paired with the primary diagnosis, filtered after the match."""
    return _events_of(
        spark, base_dir, "discharge",
        ["stay_id", "subject_id", "hadm_id", "timestamps", "activity", "disposition",
         "seq_num", "icd_code", "icd_version", "icd_title"],
    )


def triage_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """One triage event per triage row with a stay, one second after arrival."""
    return _events_of(
        spark, base_dir, "triage",
        ["stay_id", "subject_id", "hadm_id", "timestamps", "activity", *ev.VITALS,
         "pain", "acuity", "chiefcomplaint"],
    )


def vitalsign_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vital-sign checks of existing stays, without those at or after departure."""
    return _events_of(
        spark, base_dir, "vitalsign",
        ["stay_id", "subject_id", "hadm_id", "timestamps", "activity", *ev.VITALS, "pain", "rhythm"],
    )


def medrecon_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medicine reconciliations of existing stays, without those at or after departure."""
    return _events_of(
        spark, base_dir, "medrecon",
        ["stay_id", "subject_id", "hadm_id", "timestamps", "activity", "name", "gsn", "ndc",
         "etc_rn", "etccode", "etcdescription"],
    )


def pyxis_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medicine dispensations of existing stays, without those at or after departure."""
    return _events_of(
        spark, base_dir, "pyxis",
        ["stay_id", "subject_id", "hadm_id", "timestamps", "activity", "name", "gsn", "med_rn", "gsn_rn"],
    )


def ed_event_log_build(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw event log: all six activities in 31 columns, built anew and stored as a table of its own."""
    return materialized(spark, base_dir, LOG_STAGE, lambda: raw_log(spark, base_dir, refresh=True), refresh=True)


def ed_event_log_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean event log, built anew and stored as a table of its own."""
    return materialized(spark, base_dir, CLEAN_LOG_STAGE, lambda: clean_log(spark, base_dir), refresh=True)


def clean_log_from_csv(spark: SparkSession, delivery: str) -> DataFrame:
    """The clean event log of a CSV delivery, stored; ``delivery`` has a folder of CSV files for each source table.

    A malformed row fails the load. Each file is read whole by one task. The stays are joined in parts that grow in
    number with the delivery, not in size.
    """
    n_parts = max(8, stored_bytes(spark, [delivery]) // PART_BYTES)
    raw = common.build_raw(csv_source(spark, delivery), n_parts).where(ev.STAY_VALID).select(*ev.LOG_COLUMNS)
    return spark.read.parquet(save_stage(raw, stage_path(spark, delivery, CLEAN_LOG_STAGE)))


def case_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (subject_id, hadm_id, stay_id) triples of all stays."""
    return source(spark, base_dir).edstays.select("subject_id", "hadm_id", "stay_id").distinct()


def subject_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct patients over every stay, whatever its times."""
    return case_ids(spark, base_dir).agg(F.count_distinct("subject_id").alias("patients"))


def invalid_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays that cleaning removes, with the reason and the raw events they lose."""
    st = stays(spark, base_dir)
    reason = (
        F.when(F.col("in_ts").isNull(), F.lit("missing_intime"))
        .when(F.col("out_ts").isNull(), F.lit("missing_outtime"))
        .when(F.col("out_ts") <= F.col("in_ts"), F.lit("not_after"))
    )
    bad = st.select("stay_id", "subject_id", reason.alias("reason")).where(F.col("reason").isNotNull())
    lost = (
        common.raw_log_stage(spark, base_dir)
        .where(~F.col(ev.STAY_VALID))
        .groupBy("stay_id")
        .agg(F.count(F.lit(1)).alias("raw_events"))
    )
    return bad.join(lost, "stay_id", "left").select(
        "stay_id", "subject_id", "reason", F.coalesce("raw_events", F.lit(0)).cast("bigint").alias("raw_events")
    )


def trimmed_after_discharge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per timed detail table: rows matched to a stay, and those trimmed at or after departure."""
    src = source(spark, base_dir)
    keys = stays(spark, base_dir).select("stay_id", "out_ts")
    frames = []
    for table in TIMED_DETAIL_TABLES:
        d = getattr(src, table).select("stay_id", parse_time_text("charttime").alias("ts"))
        m = d.join(keys, "stay_id", "inner")
        trimmed = F.col("ts").isNotNull() & F.col("out_ts").isNotNull() & (F.col("ts") >= F.col("out_ts"))
        frames.append(
            m.agg(F.count(F.lit(1)).alias("rows_matched"), F.count_if(trimmed).alias("rows_trimmed")).select(
                F.lit(table).alias("table_name"),
                "rows_matched",
                "rows_trimmed",
                (F.col("rows_matched") - F.col("rows_trimmed")).alias("rows_kept"),
            )
        )
    return _union(frames)


def _before_arrival() -> Column:
    return F.coalesce(F.col("timestamps") < F.col(ARRIVAL), F.lit(False))


def study_population_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean log without events strictly before their stay's arrival, so every trace starts with it.

    Events at the arrival and events without a time stay.
    """
    return clean_log(spark, base_dir, hidden=True).where(~_before_arrival()).select(*ev.LOG_COLUMNS)


def pre_arrival_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean-log events strictly before their stay's arrival, which an opt-in trim removes."""
    log = clean_log(spark, base_dir, hidden=True)
    return log.where(_before_arrival()).select(
        "stay_id", "activity", "timestamps",
        F.col(ARRIVAL).alias("arrival"),
        (F.timestamp_diff("MICROSECOND", F.col("timestamps"), F.col(ARRIVAL)) / F.lit(60_000_000.0)).alias(
            "minutes_before"
        ),
    )


def orphan_detail_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Detail rows whose stay is missing, kept aside in quarantine tables and counted per stay."""
    src = source(spark, base_dir)
    known = src.edstays.select("stay_id")
    frames = []
    for table in DETAIL_TABLES:
        orphans = getattr(src, table).join(known, "stay_id", "left_anti")
        path = save_stage(orphans, stage_path(spark, base_dir, f"quarantine/{table}"))
        frames.append(
            spark.read.parquet(path)
            .groupBy("stay_id")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "stay_id", "rows")
        )
    return _union(frames)


def lost_discharges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays whose departure event the primary-diagnosis filter loses or multiplies."""
    dx = source(spark, base_dir).diagnosis.groupBy("stay_id").agg(
        F.count(F.lit(1)).alias("diagnosis_rows"),
        F.count_if(F.col("seq_num") == 1).alias("primary_rows"),
        F.count_if((F.col("seq_num") == 1) | F.col("seq_num").isNull()).alias("kept_rows"),
    )
    st = source(spark, base_dir).edstays.select("stay_id")
    return (
        st.join(dx, "stay_id", "inner")
        .select("stay_id", "diagnosis_rows", "primary_rows", F.col("kept_rows").alias("discharge_events"))
        .where(F.col("discharge_events") != 1)
    )


def repeated_source_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact repeated rows per source table, nulls equal to nulls and text compared exactly."""
    frames = []
    for table in TABLES:
        df = read_table(spark, base_dir, table)
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        frames.append(
            groups.agg(
                F.sum("n").cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(F.col("n") > 1).alias("repeated_groups"),
            ).select(
                F.lit(table).alias("table_name"),
                F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                "distinct_rows",
                (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
                "repeated_groups",
            )
        )
    return _union(frames)


def log_csv_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export the clean log as CSV ordered by stay then trace order, and read it back."""
    log = clean_log(spark, base_dir)
    path = write_log_csv(
        log,
        stage_path(spark, base_dir, "exports/clean_log_csv"),
        order_by=[F.col("stay_id"), F.col("timestamps").asc_nulls_last(), ev.activity_rank("activity")],
    )
    return read_log_csv(spark, path, ev.LOG_SCHEMA)
