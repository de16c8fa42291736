"""Gold kept up to date as days are landed, some of them again.

The history table holds each landed day's distinct rows with a digest of each
row, in a folder per country and day.  A landed day is compared with what the
history holds for it.  Silver keeps a row as long as any day holds it, so a
country changes only if the day gains or loses a row that no other day has;
just the digests of the other days are read to tell.  Only these countries are
counted anew.

Gold is written before the history.  A run that stops in between finds the same
differences when it is started again, so repeating it finishes the work.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import session as S
from hopline.functions.text import normalise_country
from hopline.operators.cleaning import silver_rows
from hopline.operators.history import USUAL_DAYS, PartialSnapshotError, require_full_snapshot
from hopline.plans import layers
from hopline.sources.files import overwrite_partitions, read_partitioned, write_parquet
from hopline.spec import BREWERIES

_MAPPED = BREWERIES.source_columns
_FOLDERS = ["country_key", "landed_day"]


def _day_rows(records: DataFrame) -> DataFrame:
    """Each day's distinct rows, with a digest and the country they count for.

    The key's leading mark keeps an empty country apart from a missing one."""
    value = lambda c: F.when(F.col(c) == 0, 0.0).otherwise(F.col(c)) if c in BREWERIES.numeric_fill_columns else F.col(c)
    row = F.to_json(F.struct(*[value(c).alias(c) for c in _MAPPED]))
    return records.select(*_MAPPED, "landed_day").distinct().select(
        *_MAPPED, F.unhex(F.sha2(row, 256)).alias("digest"), F.concat(F.lit("="), normalise_country("country")).alias("country_key"), "landed_day"
    )


def _gold(rows: DataFrame) -> DataFrame:
    return layers.build_gold(silver_rows(rows.select(*_MAPPED)))


def _set_aside(spark: SparkSession, table: str, folders: DataFrame, levels: int) -> None:
    """Move partition folders out of ``table`` into a new folder beside it,
    where they stay until the owner of the table no longer wants them."""
    aside = f"{table.rstrip('/')}.retired-{uuid.uuid4().hex[:12]}"
    for (folder,) in folders.distinct().toLocalIterator():
        S.rename(spark, folder, "/".join([aside, *folder.split("/")[-levels:]]))


def _folder() -> F.Column:
    # Spark escapes file paths but for the plus sign, which unescaping would turn into a space.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(path, "/[^/]*$", "").alias("folder")


def start(records: DataFrame, history_path: str, gold_path: str) -> None:
    """Build the history and gold from all days landed so far."""
    write_parquet(_day_rows(records).hint("rebalance", *_FOLDERS), history_path, _FOLDERS)
    layers.write_gold(_gold(records), gold_path)


def _require_full_day(new: DataFrame, history: DataFrame, day: dt.date) -> None:
    """Raise unless the day's rows are as many as the days before it lead to expect."""
    if new.isEmpty():
        raise PartialSnapshotError(f"{day} has no records")
    earlier = history.where(F.col("landed_day") < F.lit(day)).select("landed_day").distinct()
    # What is usual shows in the last days, so only their folders are read.
    recent = [found for (found,) in earlier.orderBy(F.desc("landed_day")).limit(USUAL_DAYS).collect()]
    columns = ["id", "country", "landed_day"]
    require_full_snapshot(history.where(F.col("landed_day").isin(recent)).select(*columns).unionByName(new.select(*columns)))


def land_day(
    spark: SparkSession, records: DataFrame, day: dt.date, history_path: str, gold_path: str, require_full: bool = False
) -> None:
    """Make ``records`` the rows of ``day``, in place of any that it had.

    Gold then equals a full rebuild.  Partitions of countries whose silver rows
    stay the same aren't touched, those of countries without rows are moved out
    of the table, and landing the same rows again changes nothing.

    With ``require_full``, a day that lost over a fifth of some country, as
    partial loads do, raises ``PartialSnapshotError`` before anything is written."""
    new = S.cut_lineage(_day_rows(records.withColumn("landed_day", F.lit(day))))
    history = read_partitioned(spark, history_path, new.schema)
    if require_full:
        _require_full_day(new, history, day)
    this_day, other_days = F.col("landed_day") == F.lit(day), F.col("landed_day") != F.lit(day)
    row = ["country_key", "digest"]
    had, has = history.where(this_day).select(*row), new.select(*row)
    moved = S.cut_lineage(has.subtract(had).unionByName(had.subtract(has)))
    changed = moved.join(history.where(other_days).select("digest"), "digest", "left_anti")
    changed = S.cut_lineage(changed.select("country_key").distinct())

    after = history.where(other_days).unionByName(new).join(changed, "country_key", "left_semi")
    overwrite_partitions(_gold(after), gold_path, [BREWERIES.partition_column])
    gone = changed.join(after.select("country_key"), "country_key", "left_anti")
    stored = layers.read_gold(spark, gold_path).select(F.concat(F.lit("="), "country").alias("country_key"), _folder())
    _set_aside(spark, gold_path, stored.join(gone, "country_key", "left_semi").select("folder"), levels=1)

    touched = moved.select("country_key").distinct()
    emptied = touched.join(new, "country_key", "left_anti")
    stored = history.where(this_day).select("country_key", _folder())
    _set_aside(spark, history_path, stored.join(emptied, "country_key", "left_semi").select("folder"), levels=2)
    overwrite_partitions(new.join(touched, "country_key", "left_semi").select(*history.columns), history_path, _FOLDERS)


def incremental_gold(spark: SparkSession, records: DataFrame, history_path: str, gold_path: str) -> DataFrame:
    """Gold over every landed day but the last, then refreshed with the last."""
    last = records.agg(F.max("landed_day")).first()[0]
    start(records.where(F.col("landed_day") < F.lit(last)), history_path, gold_path)
    if last is not None:
        land_day(spark, records.where(F.col("landed_day") == F.lit(last)), last, history_path, gold_path)
    return layers.read_gold(spark, gold_path).select(*BREWERIES.group_keys, BREWERIES.count_column)
