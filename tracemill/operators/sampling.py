"""Stratified sampling of whole cases with exact stratum sizes.

Each case gets a pseudo-random key, ``md5('<seed>:<case>')``, so the choice
depends neither on partitioning nor on row order and a rerun draws the same
cases. A stratum keeps its ``k`` smallest keys. Ranking a whole stratum in one
window would put a large stratum into one task, so the keys are first cut into
hash-prefix slices: a small table of slice counts gives each slice its offset
within the stratum, and ranks are only taken inside slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_HEX_DIGITS = 4


def sample_key(case: str, seed: int) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(case).cast("string")))


def stratified_case_sample(
    cases: DataFrame, stratum: str, fraction: float | DataFrame, case: str = "stay_id", seed: int = 42
) -> DataFrame:
    """Cases chosen so each stratum of ``n`` cases keeps exactly ``round_half_even(fraction * n)``.

    ``fraction`` is a number or a one-row DataFrame with a ``fraction`` column.
    Returns the chosen rows of ``cases``.
    """
    keyed = cases.withColumn("_key", sample_key(case, seed)).withColumn(
        "_slice", F.substring("_key", 1, SLICE_HEX_DIGITS)
    )
    slices = keyed.groupBy(stratum, "_slice").agg(F.count(F.lit(1)).alias("_slice_n"))
    per_stratum = Window.partitionBy(stratum)
    ordered = per_stratum.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns(
        {
            "_before": F.coalesce(F.sum("_slice_n").over(ordered), F.lit(0)),
            "_stratum_n": F.sum("_slice_n").over(per_stratum),
        }
    )
    if isinstance(fraction, DataFrame):
        # A one-row aggregate joined by a constant key: its size is fixed.
        f = F.broadcast(fraction.select(F.col("fraction").alias("_fraction")).withColumn("_one", F.lit(1)))
        slices = slices.withColumn("_one", F.lit(1)).join(f, "_one").drop("_one")
    else:
        slices = slices.withColumn("_fraction", F.lit(float(fraction)))
    slices = slices.withColumn("_take", F.bround(F.col("_fraction") * F.col("_stratum_n"), 0).cast("bigint"))
    slices = slices.where(F.col("_before") < F.col("_take"))
    ranked = keyed.join(slices.select(stratum, "_slice", "_before", "_take"), [stratum, "_slice"], "inner")
    rank = F.row_number().over(Window.partitionBy(stratum, "_slice").orderBy("_key", case))
    return (
        ranked.withColumn("_rank", F.col("_before") + rank)
        .where(F.col("_rank") <= F.col("_take"))
        .drop("_key", "_slice", "_before", "_take", "_rank")
    )
