"""Approximate distinct counts with mergeable sketches.

``approx_count_distinct`` (HyperLogLog++) aggregates partially on every task,
so a hot country sends one small sketch per task through the shuffle.  For
estimates that must roll up later (any range of days), the daily HLL
sketches themselves are kept (``hll_sketch_agg``, Apache DataSketches) and
unioned with ``hll_union_agg``; a union of sketches estimates the distinct
count of the union of their inputs, so repeated ids never inflate it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.functions.text import normalise_country

# HLL register counts: 2^14 registers give about 0.8 % standard error.
SKETCH_LG_K = 14


def approx_distinct_ids_per_country(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    return records.groupBy(normalise_country("country").alias("country")).agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("id", rsd).alias("approx_ids")
    )


def daily_state_sketches(records: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """One HLL sketch of ids per (landed_day, country, state): the mergeable
    summary to keep and roll up to any day range."""
    return records.groupBy(
        "landed_day",
        normalise_country("country").alias("country"),
        F.coalesce("state_province", F.lit("")).alias("state_province"),
    ).agg(F.hll_sketch_agg("id", lg_k).alias("sketch"))


def approx_ids_per_state_per_day(records: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Daily distinct-id estimates per state and the estimate over all days
    up to each day, from unions of the daily sketches.  The running union
    runs over one row per state and day."""
    daily = daily_state_sketches(records, lg_k)
    to_date = Window.partitionBy("country", "state_province").orderBy("landed_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily.select(
        "landed_day",
        "country",
        "state_province",
        F.hll_sketch_estimate("sketch").alias("approx_ids"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch", True).over(to_date)).alias("approx_ids_to_date"),
    )
