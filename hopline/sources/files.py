"""File sources and sinks: Parquet (plain and partitioned) and JSON.

Every path is a Hadoop URI, so ``s3a://`` or ``abfs://`` only needs the
matching ``spark.hadoop.*`` settings on the caller's session.

Table replacement is staged: the new table is written next to the target and
swapped in only after the write succeeded, so a failed write leaves the
previous table readable.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopline import session as S


def swap_in(spark: SparkSession, staged: str, target: str) -> None:
    """Move a fully written staging folder into place of ``target``."""
    displaced = None
    if S.path_exists(spark, target):
        displaced = f"{target.rstrip('/')}.replaced-{uuid.uuid4().hex[:12]}"
        if not S.rename(spark, target, displaced):
            raise OSError(f"could not move previous table {target} aside")
    if not S.rename(spark, staged, target):
        if displaced is not None:
            S.rename(spark, displaced, target)
        raise OSError(f"could not move new table into {target}")
    if displaced is not None:
        # The previous version, moved aside above in this same call.
        S.delete_own(spark, displaced)


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    staged: bool = True,
) -> None:
    """Write ``df`` as Parquet replacing the whole table at ``path``.

    With ``partition_by`` every value gets its own ``key=value`` folder and
    partitions missing from ``df`` disappear (static overwrite)."""
    spark = df.sparkSession
    dest = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}" if staged else path
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(dest)
    if staged:
        swap_in(spark, dest, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite)."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def read_parquet(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read a Parquet table with its stored schema; selecting ``columns`` here
    prunes the scan to them."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """Read a partitioned table, recovering partition columns from folder
    names.  A declared ``schema`` pins their types (a country '007' stays text)
    and lets a table with no rows be read."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_json_lines(df: DataFrame, path: str, staged: bool = True) -> None:
    """Write rows as UTF-8 JSON Lines replacing the folder; non-ASCII is not
    escaped and NULL fields are written as ``null`` rather than omitted, so a
    column that is NULL everywhere survives a round trip."""
    spark = df.sparkSession
    dest = f"{path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}" if staged else path
    df.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(dest)
    if staged:
        swap_in(spark, dest, path)


def read_json(
    spark: SparkSession,
    path: str,
    schema: T.StructType | str | None = None,
    multiline: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Read JSON files in the layout they were written in: JSON Lines by
    default, whole-document arrays with ``multiline``.  Strict mode fails on
    the first malformed record instead of returning a corrupt-record column."""
    reader = spark.read.option("multiLine", multiline).option("mode", "FAILFAST" if strict else "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_file_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files below ``folder``, at any depth: ``line_id``
    (unique), ``file_path`` below the folder, ``line_no`` from 1, and ``line``.

    Lines end at a newline only.  Large files are read in blocks by several
    tasks; lines are numbered from the blocks' line counts, so the text isn't
    shuffled.  Files whose names start with ``_`` or ``.`` are left out, as Spark
    does."""
    text = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("line"),
    )
    # A block's lines have consecutive ids, as one task reads them in order.
    blocks = lines.groupBy("file", "block").agg(F.min("line_id").alias("first_id"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col("n")
    starts = blocks.select("file", "block", (before - F.col("first_id") + 1).alias("shift"))
    # Spark escapes these paths but for the plus sign, which unescaping would turn into a space.
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    return lines.join(starts, ["file", "block"]).select(
        "line_id",
        F.substr(path, F.lit(len(S.qualified_path(spark, folder)) + 2)).alias("file_path"),
        (F.col("line_id") + F.col("shift")).alias("line_no"),
        "line",
    )


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows for a quick look; repeatable when ``order_by`` is given."""
    if order_by:
        return df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by]).limit(n)
    return df.limit(n)
