"""Shared inputs of the ED plans: stays, the raw and clean event logs.

The raw log is written once per application as a stage table (with the stay's
validity and arrival kept in hidden columns), and the clean log is a filter on
it, so later jobs read a short lineage and push their column selection and
filters into the Parquet scan. The events of a stay lie in one bucket, so the many
jobs that follow stays don't shuffle the log again. Buckets grow in number with
the source tables, not in size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracemill.operators import ed_events as ev
from tracemill.sources.ed_tables import TABLES, EDSource, table_path
from tracemill.sources.stages import materialized, stored_bytes

RAW_LOG_STAGE = "ed_eventlog_raw"
ARRIVAL = ev.ARRIVAL
BUCKET_BYTES = 8 << 20  # of source files


def source(spark: SparkSession, base_dir: str) -> EDSource:
    return EDSource(spark, base_dir)


def stays(spark: SparkSession, base_dir: str) -> DataFrame:
    """``edstays`` with parsed times and the validity flag."""
    return ev.prepared_stays(source(spark, base_dir).edstays)


def event_parts(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The six activities' events, each with the hidden stay-validity column."""
    src = source(spark, base_dir)
    st = stays(spark, base_dir)
    return {
        "enter": ev.enter_events(st),
        "discharge": ev.discharge_events(st, src.diagnosis),
        "triage": ev.triage_events(src.triage, st),
        "vitalsign": ev.vitalsign_events(src.vitalsign, st),
        "medrecon": ev.medrecon_events(src.medrecon, st),
        "pyxis": ev.pyxis_events(src.pyxis, st),
    }


def stay_buckets(spark: SparkSession, base_dir: str) -> tuple[str, int]:
    """Key and number of the buckets for stages of ``base_dir`` that hold stays or their events."""
    return "stay_id", max(8, stored_bytes(spark, [table_path(base_dir, t) for t in TABLES]) // BUCKET_BYTES)


def build_raw(src: EDSource, n_parts: int | None = None) -> DataFrame:
    """Arrivals and departures from the stays, and all detail events through one stay join.

    With ``n_parts`` the rows are dealt by stay before they are joined, so each task makes events of one bucket.
    """
    st = ev.prepared_stays(src.edstays)
    if n_parts:
        st = st.repartition(n_parts, "stay_id")
    parts = [
        ev.enter_events(st),
        ev.discharge_events(st, src.diagnosis),
        ev.detail_events_one_join(src.triage, src.vitalsign, src.medrecon, src.pyxis, st, n_parts=n_parts),
    ]
    return ev.build_event_log(parts)


def raw_log_stage(spark: SparkSession, base_dir: str, refresh: bool = False) -> DataFrame:
    """The stored raw log with hidden columns ``_stay_valid`` and ``_arrival``."""
    buckets = stay_buckets(spark, base_dir)
    return materialized(
        spark, base_dir, RAW_LOG_STAGE, lambda: build_raw(source(spark, base_dir), buckets[1]), refresh, buckets
    )


def raw_log(spark: SparkSession, base_dir: str, refresh: bool = False) -> DataFrame:
    """All six activities' events in the 31 log columns, repeats kept, no stay dropped."""
    return raw_log_stage(spark, base_dir, refresh).select(*ev.LOG_COLUMNS)


def clean_log(spark: SparkSession, base_dir: str, hidden: bool = False) -> DataFrame:
    """Events of stays whose arrival and departure parse with arrival before departure."""
    log = raw_log_stage(spark, base_dir).where(F.col(ev.STAY_VALID))
    return log.drop(ev.STAY_VALID) if hidden else log.select(*ev.LOG_COLUMNS)
