"""Merge the small files of a partitioned Parquet table into few large ones.

A partitioned write leaves up to one file per task and partition.  Partitions
whose files are much smaller, or larger, than the target size are written anew
beside the table, in order of their old files, and each then takes the place of
the old folder.  Other partitions aren't read.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopline import session as S
from hopline.sources.files import read_partitioned

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20

#: Folder, hidden from readers, for partitions that are being replaced.
ASIDE = "_replaced"


class CompactionError(RuntimeError):
    """The merged files don't hold the rows of the old ones; the table is as it was."""


@dataclass(frozen=True)
class Partition:
    folder: str
    rows: int
    size: int
    files: int

    def wanted_files(self, target: int) -> int:
        return max(1, -(-self.size // target))

    def is_compact(self, target: int) -> bool:
        """One file if the data fits the target, else files of about that size."""
        if self.size <= target:
            return self.files == 1
        return self.files == self.wanted_files(target) or self.files > 1 and target / 2 <= self.size / self.files <= 1.5 * target


def _folder() -> Column:
    """Name of the partition folder that a row's file lies in."""
    # Spark escapes these paths but for the plus sign, which unescaping would turn into a space.
    escaped = F.element_at(F.split("_metadata.file_path", "/"), -2)
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def data_files(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Every data file with rows: ``folder``, ``file``, ``size`` in bytes and ``rows``.

    Only the files' footers are read."""
    table = read_partitioned(spark, path, schema)
    found = table.select(_folder().alias("folder"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"))
    return found.groupBy("folder", "file", "size").agg(F.count("*").alias("rows"))


def partitions(files: DataFrame) -> list[Partition]:
    """One entry per partition folder, of which a session lists all anyway."""
    found = files.groupBy("folder").agg(F.sum("rows"), F.sum("size"), F.count("*"))
    return [Partition(*row) for row in found.collect()]


def restore_partitions(spark: SparkSession, path: str) -> None:
    """Put back partitions that a stopped compaction had moved aside but not replaced."""
    for run in S.list_names(spark, f"{path}/{ASIDE}"):
        for folder in S.list_names(spark, f"{path}/{ASIDE}/{run}"):
            if not S.path_exists(spark, f"{path}/{folder}"):
                S.rename(spark, f"{path}/{ASIDE}/{run}/{folder}", f"{path}/{folder}")


def _replace(spark: SparkSession, path: str, merged: str, folder: str, aside: str) -> None:
    if not S.rename(spark, f"{path}/{folder}", f"{aside}/{folder}"):
        raise OSError(f"could not move {folder} aside")
    placed = False
    try:
        placed = S.rename(spark, f"{merged}/{folder}", f"{path}/{folder}")
    finally:
        if not placed:
            S.rename(spark, f"{aside}/{folder}", f"{path}/{folder}")
    if not placed:
        raise OSError(f"could not move the merged {folder} into place")


def _merge(spark: SparkSession, path: str, schema: T.StructType, column: str, files: DataFrame, chosen: list[Partition], target: int, merged: str) -> None:
    """Write the chosen partitions to ``merged``, each task taking about
    ``target`` bytes: part of a large partition, or several small ones."""
    places, task, filled = [], 0, 0
    for part in sorted(chosen, key=lambda p: p.folder):
        n = part.wanted_files(target)
        if filled and (n > 1 or filled + part.size > target):
            task, filled = task + 1, 0
        places.append((part.folder, task, n, part.rows))
        task, filled = (task + n, 0) if n > 1 else (task, filled + part.size)
    tasks = task + (filled > 0)
    plan = spark.createDataFrame(places, "folder string, task int, n int, partition_rows long")
    before = F.sum("rows").over(Window.partitionBy("folder").orderBy("file")) - F.col("rows")
    starts = files.join(plan, "folder").select("file", "task", "n", "partition_rows", before.alias("first_row"))

    rows = read_partitioned(spark, path, schema)
    rows = rows.select("*", _folder().alias("folder"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = rows.where(F.col("folder").isin([part.folder for part in chosen])).join(starts, "file")
    # Rows in their old order, dealt evenly: the n-th part of a partition to its n-th task.
    at = F.col("task") + F.floor((F.col("first_row") + F.col("row")) * F.col("n") / F.col("partition_rows")).cast("int")
    dealt = rows.withColumn("task", at).repartitionById(tasks, "task").sortWithinPartitions(F.col(column), "file", "row")
    dealt.select(*[field.name for field in schema]).write.partitionBy(column).option("maxRecordsPerFile", 0).parquet(merged)


def compact(spark: SparkSession, path: str, schema: T.StructType, column: str, target_bytes: int = TARGET_BYTES) -> list[str]:
    """Compact the table at ``path``, partitioned by ``column``; returns the
    folders that were rewritten, none if all partitions are compact.

    The merged files are complete, and their rows counted, before any folder is
    replaced.  If the job stops while one is, the next call restores it."""
    path = path.rstrip("/")
    restore_partitions(spark, path)
    files = S.cut_lineage(data_files(spark, path, schema))
    chosen = [part for part in partitions(files) if not part.is_compact(target_bytes)]
    if not chosen:
        return []
    run = uuid.uuid4().hex
    merged, aside = f"{path}.merged-{run}", f"{path}/{ASIDE}/{run}"
    try:
        _merge(spark, path, schema, column, files, chosen, target_bytes, merged)
        found = {part.folder: part for part in partitions(data_files(spark, merged, schema))}
        if {f: p.rows for f, p in found.items()} != {p.folder: p.rows for p in chosen}:
            raise CompactionError(f"rows of {path} changed while it was compacted")
        for part in chosen:
            _replace(spark, path, merged, part.folder, aside)
    finally:
        S.delete_own(spark, merged)
    S.delete_own(spark, aside)
    log.info("compacted %d partitions of %s", len(chosen), path)
    # Merged data can shrink so much that fewer files are due.
    if any(part.files > part.wanted_files(target_bytes) and not part.is_compact(target_bytes) for part in found.values()):
        compact(spark, path, schema, column, target_bytes)
    return sorted(part.folder for part in chosen)


def partition_files(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """One row per partition: ``partition_value`` (NULL for the default
    partition), ``row_count`` and its number of data ``files``."""
    table = read_partitioned(spark, path, schema).select(F.col(column).alias("partition_value"), F.col("_metadata.file_path").alias("file"))
    per_file = table.groupBy("partition_value", "file").agg(F.count("*").alias("rows"))
    return per_file.groupBy("partition_value").agg(F.sum("rows").alias("row_count"), F.count("*").alias("files"))
