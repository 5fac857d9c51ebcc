"""Keep a stored event log current as detail rows arrive.

Vital-sign, reconciliation and dispensation rows are read as streams and landed as they are by
Spark's file sink, whose commit log and checkpoint record progress durably: after a stop or failure
the next run resumes with the next uncommitted batch, so every source row is landed once, repeated
source rows included.

Landed rows and the log lie in buckets of stays. A run writes anew only the buckets that got rows or in
which a stay came or changed, and leaves the files of all others as they are. Rows that came before
their stay therefore enter the log with it, and a stay whose departure changes is trimmed afresh.
A small table names the folder of each bucket's current events; it is switched in one step once all
of them are written, so a run that fails leaves the log as it was.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tracemill.operators import ed_events as ev
from tracemill.sources.ed_tables import SCHEMAS, read_table, stream_source_path
from tracemill.sources.stages import current_version, exists, save_stage, stage_path

BUILDERS = {
    "vitalsign": ev.vitalsign_events,
    "medrecon": ev.medrecon_events,
    "pyxis": ev.pyxis_events,
}
BUCKET = "_bucket"


def _bucket_of(stay: str, n_buckets: int) -> F.Column:
    """The bucket of a stay, which is also the partition that ``repartition`` puts it in."""
    return F.pmod(F.hash(stay), F.lit(n_buckets)).cast("int")


def land_new_rows(spark: SparkSession, base_dir: str, table: str, root: str, n_buckets: int) -> DataFrame:
    """Land every row of ``table`` not landed yet, and return all landed rows with their bucket."""
    rows = spark.readStream.schema(SCHEMAS[table]).parquet(stream_source_path(base_dir, table))
    landed = f"{root}/rows/{table}"
    query = (
        rows.withColumn(BUCKET, _bucket_of("stay_id", n_buckets))
        .repartition(BUCKET)
        .writeStream.format("parquet")
        .partitionBy(BUCKET)
        .outputMode("append")
        .option("checkpointLocation", f"{root}/state/{table}")
        .trigger(availableNow=True)
        .start(landed)
    )
    query.awaitTermination()
    return spark.read.schema(StructType([*SCHEMAS[table], StructField(BUCKET, IntegerType())])).parquet(landed)


def bucket_states(stays: DataFrame, landed: dict[str, DataFrame]) -> DataFrame:
    """What each bucket's events depend on: its number of landed rows per table, and a checksum of its stays."""
    # Landed rows are only ever added, so their number tells whether there are new ones; file footers hold it.
    parts = [rows.groupBy(BUCKET).count().select(BUCKET, F.lit(t).alias("part"), F.col("count").alias("n"), F.lit(0).alias("sum"))
             for t, rows in landed.items()]
    content = F.xxhash64(F.to_json(F.struct(*[c for c in stays.columns if c != BUCKET]))).cast("decimal(38,0)")
    parts.append(stays.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("n"), F.sum(content).alias("sum"))
                 .select(BUCKET, F.lit("stays").alias("part"), "n", "sum"))
    state = F.array_sort(F.collect_list(F.struct("part", "n", F.col("sum").cast("string").alias("sum"))))
    return reduce(lambda a, b: a.unionByName(b), parts).groupBy(BUCKET).agg(F.to_json(state).alias("state"))


def read_log(spark: SparkSession, folders: dict[int, str]) -> DataFrame:
    """The events in the given folders of buckets."""
    if not folders:
        return spark.createDataFrame([], ev.LOG_SCHEMA)
    return spark.read.schema(ev.LOG_SCHEMA).parquet(*folders.values())


def events_by_bucket(stays: DataFrame, landed: dict[str, DataFrame], n_buckets: int) -> DataFrame:
    """Events of the landed rows with their bucket.

    Rows are dealt by stay before they are joined and widened to events, so a task holds one bucket and can write it
    as it is.
    """
    prepared = ev.prepared_stays(stays.drop(BUCKET)).repartition(n_buckets, "stay_id")
    parts = [
        ev.conform_events(build(landed[t].drop(BUCKET).repartition(n_buckets, "stay_id"), prepared), keep=())
        for t, build in BUILDERS.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).withColumn(BUCKET, _bucket_of("stay_id", n_buckets))


def append_to_log(spark: SparkSession, base_dir: str, root: str, n_buckets: int = 64) -> dict[int, str]:
    """Bring the log below ``root`` up to date, and return the folder of each bucket that holds events.

    Choose ``n_buckets`` so that one bucket of the log is cheap to write anew. Another number starts another log.
    """
    root = f"{root}/{n_buckets}-stay-buckets"
    stays = read_table(spark, base_dir, "edstays").withColumn(BUCKET, _bucket_of("stay_id", n_buckets))
    landed = {table: land_new_rows(spark, base_dir, table, root, n_buckets) for table in BUILDERS}
    states = {r[BUCKET]: r["state"] for r in bucket_states(stays, landed).collect()}  # one row per bucket
    known = {}
    if exists(spark, f"{root}/buckets"):
        known = {r[BUCKET]: r for r in spark.read.parquet(current_version(spark, f"{root}/buckets")).collect()}
    changed = [b for b, state in states.items() if b not in known or known[b]["state"] != state]
    folders = {b: r["folder"] for b, r in known.items()}
    if changed:
        in_changed = F.col(BUCKET).isin(changed)
        events = events_by_bucket(stays.where(in_changed), {t: rows.where(in_changed) for t, rows in landed.items()}, n_buckets)
        new = f"{root}/log/{uuid.uuid4().hex}"
        events.write.partitionBy(BUCKET).parquet(new)
        folders |= {b: f"{new}/{BUCKET}={b}" if exists(spark, f"{new}/{BUCKET}={b}") else None for b in changed}
        rows = [(b, states[b], folders[b]) for b in states]
        save_stage(spark.createDataFrame(rows, f"{BUCKET} int, state string, folder string").coalesce(1), f"{root}/buckets")
    return {b: folder for b, folder in folders.items() if folder}


def incremental_log_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the stored detail-event log up to date and return it."""
    return read_log(spark, append_to_log(spark, base_dir, stage_path(spark, base_dir, "streams/detail_event_log")))
