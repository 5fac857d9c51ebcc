"""Hourly ED census maintained from stays read as a stream.

Each valid stay contributes to the hour of its arrival (one arrival, +1 present)
and to the hour of its departure (one departure, -1 present). A streaming
aggregation keeps these per-hour sums in checkpointed state, so rows may arrive
in any order, late ones included, and a restart resumes from the last committed
batch. Every batch writes the new totals of the hours it touched into a folder
named after its batch id: a replayed batch rewrites the same folder, so nothing
is counted twice. Reading the census takes each hour's latest totals, fills the
hours without change and turns the +1/-1 deltas into the number present at each
hour's end with a running sum over the hour table (one row per hour of the time
span, however many stays there are).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tracemill.functions.time import parse_time_text
from tracemill.sources.ed_tables import SCHEMAS, stream_source_path

BATCH_BYTES = 1 << 30  # of stay files


def hour_of(c: str) -> F.Column:
    """The clock hour containing a ``timestamp_ntz`` value, computed without time zones."""
    col = F.col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col), F.lit(0), F.lit(0))


def hour_contributions(stays: DataFrame) -> DataFrame:
    """Per valid stay: (hour, arrivals, departures, present_delta) rows for its two hours."""
    t = stays.select(parse_time_text("intime").alias("in_ts"), parse_time_text("outtime").alias("out_ts")).where(
        F.col("in_ts").isNotNull() & F.col("out_ts").isNotNull() & (F.col("in_ts") < F.col("out_ts"))
    )
    return t.select(
        F.explode(
            F.array(
                F.struct(hour_of("in_ts").alias("hour"), F.lit(1).alias("a"),
                         F.lit(0).alias("d"), F.lit(1).alias("delta")),
                F.struct(hour_of("out_ts").alias("hour"), F.lit(0).alias("a"),
                         F.lit(1).alias("d"), F.lit(-1).alias("delta")),
            )
        ).alias("c")
    ).select("c.*")


def hourly_totals(contrib: DataFrame) -> DataFrame:
    return contrib.groupBy("hour").agg(
        F.sum("a").cast("bigint").alias("arrivals"),
        F.sum("d").cast("bigint").alias("departures"),
        F.sum("delta").cast("bigint").alias("delta"),
    )


def census_from_totals(totals: DataFrame) -> DataFrame:
    """Fill the hour range and compute patients present at each hour's end."""
    span = totals.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start")
    )
    filled = hours.join(totals.withColumnRenamed("hour", "hour_start"), "hour_start", "left").na.fill(
        0, ["arrivals", "departures", "delta"]
    )
    # One row per hour of the span: bounded by time, not by the number of stays.
    running = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "hour_start", "arrivals", "departures", F.sum("delta").over(running).cast("bigint").alias("present")
    )


def hourly_census_batch(stays: DataFrame) -> DataFrame:
    """The same census computed over a whole table at once."""
    return census_from_totals(hourly_totals(hour_contributions(stays)))


def run_census_stream(spark: SparkSession, source_path: str, state_dir: str, batch_bytes: int = BATCH_BYTES) -> str:
    """Process every available stay file and record per-hour totals under ``state_dir``.

    A batch takes files of about ``batch_bytes`` together, as each one costs the same however few stays it brings.
    """
    updates = f"{state_dir}/updates"
    stream = (
        spark.readStream.schema(SCHEMAS["edstays"])
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(source_path)
    )
    totals = hourly_totals(hour_contributions(stream))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{updates}/batch={batch_id:012d}"
        )

    query = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", f"{state_dir}/checkpoint")
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return updates


def read_census(spark: SparkSession, updates: str) -> DataFrame:
    latest = spark.read.parquet(updates).groupBy("hour").agg(
        F.max_by(F.struct("arrivals", "departures", "delta"), "batch_id").alias("v")
    )
    return census_from_totals(latest.select("hour", "v.*"))


def hourly_census_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the census stream over the stay table of ``base_dir`` and return the final census."""
    from tracemill.sources.stages import stage_path

    state = stage_path(spark, base_dir, "streams/hourly_census")
    updates = run_census_stream(spark, stream_source_path(base_dir, "edstays"), state)
    return read_census(spark, updates)
