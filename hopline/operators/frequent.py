"""Values that fill much of a text column, such as placeholders.

Each landed day has one small sketch per column that tracks its most frequent
values.  Sketches merge, so any range of days can be asked without reading its
rows again, and a value that fills a whole day costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Values tracked per sketch.  Counts are then off by at most 0.05% of the rows.
TRACKED = 6_000

#: Least share of the rows that is reported.  It lies between 0.8% and 1% by more
#: than the sketch's error, so all values of 1% are found and none under 0.8%.
LEAST_SHARE = 0.009

#: More values than can reach the least share.
_MOST_VALUES = 200


def daily_sketches(records: DataFrame, day: str = "landed_day") -> DataFrame:
    """Per day and string column: ``row_count`` and the ``sketch`` of its values.

    Rows whose value is NULL count as rows.  All columns are sketched in one
    pass, and only sketches are shuffled."""
    names = [f.name for f in records.schema.fields if isinstance(f.dataType, T.StringType)]
    sketches = [F.call_function("approx_top_k_accumulate", F.col(c), F.lit(TRACKED)).alias(f"sketch_{i}") for i, c in enumerate(names)]
    days = records.groupBy(day).agg(F.count(F.lit(1)).alias("row_count"), *sketches)
    per_column = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"sketch_{i}").alias("sketch")) for i, c in enumerate(names)])
    return days.select(day, "row_count", F.inline(per_column))


def merge_days(sketches: DataFrame) -> DataFrame:
    """One sketch per column over all days of ``sketches``, which may be any range."""
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(TRACKED)).alias("sketch")
    return sketches.groupBy("column_name").agg(F.sum("row_count").alias("row_count"), merged)


def values_of(sketches: DataFrame) -> DataFrame:
    """The frequent values of each sketch with their count, in place of ``sketch``
    and the span's ``row_count``.  The empty string is a value, NULL isn't."""
    found = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(_MOST_VALUES))
    kept = [c for c in sketches.columns if c not in ("sketch", "row_count")]
    listed = sketches.select(*kept, F.col("row_count").alias("span_rows"), F.inline(found).alias("value", "row_count"))
    return listed.where(F.col("value").isNotNull() & (F.col("row_count") >= F.col("span_rows") * LEAST_SHARE)).drop("span_rows")


def frequent_values(records: DataFrame) -> DataFrame:
    """Frequent values of each string column per landed day (span ``day``) and
    over all days up to it (span ``to_date``)."""
    days = daily_sketches(records)
    so_far = Window.partitionBy("column_name").orderBy("landed_day")
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), F.lit(TRACKED)).over(so_far)
    to_date = days.select("landed_day", F.lit("to_date").alias("span"), "column_name", F.sum("row_count").over(so_far).alias("row_count"), merged.alias("sketch"))
    spans = days.select("landed_day", F.lit("day").alias("span"), "column_name", "row_count", "sketch").unionByName(to_date)
    return values_of(spans).select("landed_day", "span", "column_name", "value", "row_count")
