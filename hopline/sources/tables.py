"""Reading the directory's stored tables by name from a root folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, root: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Scan one Parquet table; selecting ``columns`` here lets the scan read
    only those columns from storage."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def brewery_records(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, root, "brewery_records", columns)


def brewery_pages(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, root, "brewery_pages", columns)


def brewery_feeds(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, root, "brewery_feeds", columns)


def brewery_types(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, root, "brewery_types", columns)


def landing_lines(spark: SparkSession, root: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, root, "landing_lines", columns)
