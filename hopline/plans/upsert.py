"""A current brewery table kept by upserting each landed day in order.

Each day's cleaned records are reduced to one row per id (greatest raw
updated_at with NULL lowest, then name, then street), which replaces the
stored row of that id or is inserted; nothing is deleted.  The table is
written after every day with a staged replace, and a marker records the last
merged day, so merging a day again changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import session as S
from hopline.operators.cleaning import cleaned_row_values
from hopline.sources.files import read_partitioned, swap_in, write_parquet
from hopline.spec import BREWERIES

_COLS = BREWERIES.silver_columns
_MARKER = "_MERGED_THROUGH"


def best_rows_per_day(records: DataFrame) -> DataFrame:
    """Per (id, landed_day), the cleaned row that wins that day."""
    cleaned = cleaned_row_values(records.select(*BREWERIES.source_columns, "updated_at", "landed_day"))
    pick = F.max(
        F.struct(
            F.col("updated_at").isNotNull().alias("_has"),
            F.col("updated_at"),
            F.col("name"),
            F.col("street"),
            F.struct(*[F.col(c) for c in _COLS]).alias("row"),
        )
    )
    best = cleaned.groupBy("id_brewery", "landed_day").agg(pick.alias("m"))
    return best.select(*[F.col(f"m.row.{c}").alias(c) for c in _COLS], F.col("landed_day").alias("last_seen"))


def merged_through(spark: SparkSession, table_path: str) -> dt.date | None:
    text = S.read_text(spark, f"{table_path.rstrip('/')}/{_MARKER}")
    return dt.date.fromisoformat(text.strip()) if text else None


def upsert_day(spark: SparkSession, day_rows: DataFrame, day: dt.date, table_path: str) -> bool:
    """Merge one day's winning rows into the table; False when the day was
    already merged (a no-op)."""
    done = merged_through(spark, table_path)
    if done is not None and day <= done:
        return False
    incoming = day_rows.where(F.col("last_seen") == F.lit(day))
    if done is None:
        merged = incoming
    else:
        current = spark.read.schema(day_rows.schema).parquet(table_path)
        merged = current.join(incoming.select("id_brewery"), "id_brewery", "left_anti").unionByName(incoming)
    staged = f"{table_path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    merged.write.parquet(staged)
    S.write_marker(spark, f"{staged}/{_MARKER}", day.isoformat())
    swap_in(spark, staged, table_path)
    return True


def upsert_history(spark: SparkSession, records: DataFrame, table_path: str) -> DataFrame:
    """Merge every landed day in ascending order and return the table.  The
    winning rows of all days are computed once and written with a folder per
    day, so that each day reads only its own."""
    best = best_rows_per_day(records)
    winners = S.scratch_path(spark, "day-winners")
    write_parquet(best.hint("rebalance", "last_seen"), winners, ["last_seen"])
    day_rows = read_partitioned(spark, winners, best.schema)
    days = sorted(r[0] for r in day_rows.select("last_seen").distinct().collect())
    for day in days:
        upsert_day(spark, day_rows, day, table_path)
    return spark.read.parquet(table_path).select(*_COLS, "last_seen")
