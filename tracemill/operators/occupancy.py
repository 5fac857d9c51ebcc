"""Occupancy over time and the peak load during each stay, without a global window.

A running count over all stays in time order would move every row into one
task. Instead points are cut into fixed time buckets: the running sum is taken
inside each bucket and shifted by the bucket's offset, a prefix sum over the
small table of bucket totals (one row per bucket of the time span). The peak of
a stay is then the greatest of the suffix maximum from its arrival inside the
first bucket, the prefix maximum up to its departure inside the last bucket,
and the maximum over the whole buckets between. That one, and the peak of a stay
inside a single bucket, come from maxima stored for blocks of doubling length:
any range is covered by a few blocks, about two for each doubling of its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tracemill.sources.stages import checkpoint_dir


def time_bucket(ts: str | Column, bucket_seconds: int) -> Column:
    c = F.col(ts) if isinstance(ts, str) else ts
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("SECOND", epoch, c) / F.lit(bucket_seconds)).cast("bigint")


def occupancy_points(intervals: DataFrame, case: str = "stay_id") -> DataFrame:
    """Two points per complete interval: (enter_ts, +1) and (exit_ts, -1)."""
    complete = intervals.where(F.col("enter_ts").isNotNull() & F.col("exit_ts").isNotNull())
    return complete.select(
        case,
        F.explode(
            F.array(
                F.struct(F.col("enter_ts").alias("ts"), F.lit(1).alias("delta")),
                F.struct(F.col("exit_ts").alias("ts"), F.lit(-1).alias("delta")),
            )
        ).alias("p"),
    ).select(F.col("p.ts").alias("ts"), case, F.col("p.delta").alias("delta"))


def occupancy_timeline(intervals: DataFrame, case: str = "stay_id", bucket_seconds: int = 3600) -> DataFrame:
    """Running count of cases present after each point, ordered by (ts, case, delta desc)."""
    pts = occupancy_points(intervals, case).withColumn("_bucket", time_bucket("ts", bucket_seconds))
    in_bucket = (
        Window.partitionBy("_bucket")
        .orderBy("ts", case, F.col("delta").desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    pts = pts.withColumn("_local", F.sum("delta").over(in_bucket))
    totals = pts.groupBy("_bucket").agg(F.sum("delta").alias("_total"))
    # One row per non-empty bucket: bounded by the time span, not by the number of stays.
    offsets = totals.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_bucket", "_offset")
    return pts.join(offsets, "_bucket").select(
        "ts", case, F.col("delta").cast("int").alias("delta"),
        (F.col("_local") + F.col("_offset")).cast("bigint").alias("level"),
        "_bucket",
    )


def block_maxima(values: DataFrame, top_size: Column) -> DataFrame:
    """Greatest ``m`` in each aligned block of two to the ``size`` positions, for sizes from 0 to ``top_size``.

    ``values`` has (part, at, m); blocks lie within a part, and block ``n`` of a size starts at ``n * 2**size``.
    """
    sized = values.select("part", "at", "m", F.explode(F.sequence(F.lit(0), top_size)).alias("size"))
    return sized.groupBy("part", "size", F.expr("shiftright(at, size)").alias("block")).agg(F.max("m").alias("m"))


def covering_blocks(first: str, last: str) -> Column:
    """The largest aligned blocks (size, block) that together cover exactly the positions ``first`` to ``last``."""
    # Of each size only an odd first block and an even last one can count: others are halves of a larger block.
    return F.expr(
        f"""if({first} > {last}, null, flatten(transform(sequence(0, length(bin({last} - {first} + 1)) - 1), size ->
              transform(
                filter(array(shiftright({first} + shiftleft(1L, size) - 1, size), shiftright({last} + 1, size) - 1),
                       (block, i) -> (block & 1) = 1 - i
                         and shiftleft(block, size) >= {first} and shiftleft(block + 1, size) <= {last} + 1),
                block -> struct(size, block)))))"""
    )


def peak_concurrency(
    intervals: DataFrame, timeline: DataFrame, case: str = "stay_id", bucket_seconds: int = 3600
) -> DataFrame:
    """Greatest timeline level at any point inside each closed interval [enter_ts, exit_ts].

    ``timeline`` is that of the same intervals with the same buckets. Intervals that end before they begin
    have no row.
    """
    checkpoint_dir(intervals.sparkSession)
    w = Window.partitionBy("_bucket").orderBy("ts")
    # At most one row for each instant of the time span, stored as it serves four joins and groupings.
    instants = timeline.groupBy("_bucket", "ts").agg(F.max("level").alias("m")).select(
        "_bucket", "ts", "m",
        F.row_number().over(w).cast("bigint").alias("at"),
        F.count("ts").over(Window.partitionBy("_bucket")).alias("n"),
        F.max("m").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("until"),
        F.max("m").over(w.rowsBetween(Window.currentRow, Window.unboundedFollowing)).alias("since"),
    ).checkpoint()
    # Instants have positions within their bucket; the buckets have theirs in a part of their own, null.
    inside = instants.select(F.col("_bucket").alias("part"), "at", "m", "n")
    across = instants.groupBy(F.col("_bucket").alias("at")).agg(F.max("m").alias("m")).select(
        F.lit(None).cast("bigint").alias("part"), "at", "m"
    )
    all_buckets = F.length(F.bin(F.lit(9999 * 366 * 86400 // bucket_seconds)))
    maxima = block_maxima(inside, F.length(F.bin("n"))).unionByName(block_maxima(across, all_buckets))

    arrivals = instants.select(F.col("ts").alias("enter_ts"), F.col("_bucket").alias("b_in"), F.col("at").alias("at_in"), "since")
    departures = instants.select(F.col("ts").alias("exit_ts"), F.col("_bucket").alias("b_out"), F.col("at").alias("at_out"), "until")
    one_bucket = F.col("b_in") == F.col("b_out")
    ranges = (
        intervals.where("enter_ts <= exit_ts").select(case, "enter_ts", "exit_ts")
        .join(arrivals, "enter_ts").join(departures, "exit_ts")
        .select(
            case,
            F.when(one_bucket, F.col("b_in")).alias("part"),
            F.when(one_bucket, F.col("at_in")).otherwise(F.col("b_in") + 1).alias("first"),
            F.when(one_bucket, F.col("at_out")).otherwise(F.col("b_out") - 1).alias("last"),
            F.when(~one_bucket, F.greatest("since", "until")).alias("at_ends"),
        )
    )
    wanted = ranges.select(case, "part", "at_ends", F.explode_outer(covering_blocks("first", "last")).alias("b")).alias("w")
    known = maxima.alias("k")
    same_block = (
        F.col("w.part").eqNullSafe(F.col("k.part")) & (F.col("w.b.size") == F.col("k.size")) & (F.col("w.b.block") == F.col("k.block"))
    )
    return wanted.join(known, same_block, "left").groupBy(case).agg(F.max(F.greatest("at_ends", "k.m")).alias("peak"))


def crowding_threshold(peaks: DataFrame, q: float = 0.75) -> DataFrame:
    """One row: the floor of the interpolated ``q`` percentile of the non-null peaks."""
    return peaks.where(F.col("peak").isNotNull()).agg(
        F.floor(F.percentile("peak", F.lit(q))).cast("bigint").alias("threshold")
    )


def crowded_flag(peaks: DataFrame, q: float = 0.75) -> DataFrame:
    """Each row of ``peaks`` with the shared threshold and ``crowded = peak >= threshold``."""
    th = F.broadcast(crowding_threshold(peaks, q).withColumn("_one", F.lit(1)))
    out = peaks.withColumn("_one", F.lit(1)).join(th, "_one", "left").drop("_one")
    return out.withColumn("crowded", F.coalesce(F.col("peak") >= F.col("threshold"), F.lit(False)))
