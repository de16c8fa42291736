"""Joins that pair up rows with a common key, however many rows share it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of one key that a task pairs with all rows of that key on the other side.
ROWS_PER_PART = 2_000


def join_crowded(left: DataFrame, right: DataFrame, keys: Sequence[str], rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``left`` joined with ``right`` on ``keys``, which hold no NULL.

    The rows of ``left`` under a crowded key are dealt out to several parts, each
    of which gets all the key's rows of ``right``.  So the pairs of one key, whose
    number grows with its square, are made by many tasks instead of one.  Other
    keys have a single part."""
    sizes = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > rows_per_part)
    crowded = sizes.select(*keys, F.ceil(F.col("_n") / rows_per_part).alias("_parts"))
    parts = F.coalesce("_parts", F.lit(1))
    dealt = left.join(crowded, list(keys), "left").withColumn("_part", F.pmod(F.xxhash64(*left.columns), parts)).drop("_parts")
    copied = right.join(crowded, list(keys), "left").withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("_parts")
    return dealt.join(copied, [*keys, "_part"]).drop("_part")
