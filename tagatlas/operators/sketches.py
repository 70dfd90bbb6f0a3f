"""Bounded-memory estimates: distinct counts, frequent items and quantiles.

All three are mergeable sketches that Spark combines map-side, so memory per
group is fixed whatever the group's size and a hot group never reaches one
task as raw rows:

* distinct counts use the HLL sketch (``hll_sketch_agg``), which counts small
  groups almost exactly and has about 0.8% relative error on large ones;
* frequent items use the frequent-items sketch behind ``approx_top_k``;
* quantiles use the GK summary behind ``percentile_approx``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the number of HLL buckets per group (16 KiB of registers).
HLL_LG_K = 14

# Least counters kept by the frequent-items sketch of each group; its count
# error is then a few parts in ten thousand of the group's rows.
FREQUENT_ITEMS_TRACKED = 8192

# Percentile accuracy: rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: list[str], col: str, out: str) -> DataFrame:
    """Estimated distinct ``col`` values per group, as a double."""
    return df.groupBy(*group).agg(distinct_estimate(col).alias(out))


def distinct_estimate(col: str):
    """Aggregate expression: estimated number of distinct non-null ``col`` values.

    The sketch ignores empty strings, so every value gets a fixed one-character
    prefix first; the empty string then counts like any other value.
    """
    keyed = F.concat(F.lit("v"), F.col(col).cast("string"))
    return F.hll_sketch_estimate(F.hll_sketch_agg(keyed, HLL_LG_K)).cast("double")


def frequent_items(df: DataFrame, group: list[str], item: str, support: float = 0.01,
                   floor: float = 0.005) -> DataFrame:
    """Items whose share of the group's rows is at least ``support``, with estimated counts.

    Reported: every item with estimated count >= (support + floor) / 2 of the
    group's rows ``T``.  With the sketch's error far below ``(support -
    floor) / 2 * T``, every item at or above ``support`` appears and none
    below ``floor`` does.  The sketch grows as the two get smaller or closer;
    Spark raises an error where it would need over a million counters.
    Output: ``group..., item, n_estimate``.
    """
    if not 0 < floor < support <= 1:
        raise ValueError("need 0 < floor < support <= 1")
    threshold = (support + floor) / 2.0
    reported = math.ceil(1 / floor)  # no more items can have a share of floor
    # The count error is at most 3.5 / tracked of the group's rows.
    tracked = max(FREQUENT_ITEMS_TRACKED, reported, math.ceil(7 / (support - floor)))
    sketch = F.expr(f"approx_top_k({item}, {reported}, {tracked})")
    per_group = df.groupBy(*group).agg(sketch.alias("_top"), F.count(F.lit(1)).alias("_T"))
    return (
        per_group.select(*group, "_T", F.explode("_top").alias("_e"))
        .where(F.col("_e.count") >= F.lit(threshold) * F.col("_T"))
        .select(*group, F.col("_e.item").alias(item), F.col("_e.count").cast("double").alias("n_estimate"))
    )


def approx_quantiles(values: DataFrame, col: str, qs: list[float]) -> DataFrame:
    """``q, value``: approximate quantiles of ``col``; each value is one of the input values."""
    arr = F.percentile_approx(col, qs, QUANTILE_ACCURACY)
    return values.agg(arr.alias("_v")).select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("value"))).alias("_z")
    ).select(F.col("_z.q").cast("double").alias("q"), F.col("_z.value").cast("bigint").alias("value"))
