"""The bronze -> silver -> gold jobs over stored tables.

Each job reads its input layer by path, builds one declarative plan and
replaces its output layer.  Silver and gold are partitioned by
``country_value``, a copy of ``country`` that keeps ``country`` inside the
data files.  A country of '' lands in Spark's default partition and reads
back with ``country_value`` NULL.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopline.operators.cleaning import SILVER_ROWS_SQL, silver_rows
from hopline.session import delete_own, scratch_path
from hopline.operators.metrics import assert_reconciled, gold_counts, gold_reconciliation, sort_by_keys
from hopline.sources.files import read_partitioned, swap_in, write_parquet
from hopline.sources.tables import table_path
from hopline.spec import BREWERIES, PipelineSpec

SILVER_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in ("longitude", "latitude") else T.StringType())
        for c in BREWERIES.silver_columns
    ]
    + [T.StructField("country_value", T.StringType())]
)

GOLD_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in BREWERIES.group_keys]
    + [T.StructField(BREWERIES.count_column, T.LongType()), T.StructField("country_value", T.StringType())]
)


def restore_partition_copy(df: DataFrame, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """After reading a partitioned layer back, give the '' country its copy
    again (the default partition reads as NULL)."""
    return df.withColumn(spec.partition_column, F.col(spec.partition_source))


def balanced_for_partitioned_write(df: DataFrame, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """Group rows of one partition value into few tasks so each folder gets
    few, large files; adaptive execution splits a hot country over several
    tasks instead of one."""
    return df.hint("rebalance", spec.partition_column)


def build_silver(bronze: DataFrame, spec: PipelineSpec = BREWERIES) -> DataFrame:
    return silver_rows(bronze, spec)


def build_gold(silver: DataFrame, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """Gold counts sorted by the keys, with the partition column.  The sort
    leads with the partition source, so the partitioned writer needs no
    second sort."""
    gold = sort_by_keys(gold_counts(silver, spec), spec.group_keys)
    return gold.withColumn(spec.partition_column, F.col(spec.partition_source))


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, SILVER_SCHEMA)


def read_gold(spark: SparkSession, path: str) -> DataFrame:
    return read_partitioned(spark, path, GOLD_SCHEMA)


def silver_job(spark: SparkSession, bronze_path: str, silver_path: str, spec: PipelineSpec = BREWERIES) -> None:
    """Bronze Parquet -> silver, partitioned by country, replacing the table."""
    silver = build_silver(spark.read.parquet(bronze_path), spec)
    write_silver(silver, silver_path, spec)


def write_silver(silver: DataFrame, silver_path: str, spec: PipelineSpec = BREWERIES) -> None:
    write_parquet(balanced_for_partitioned_write(silver, spec), silver_path, [spec.partition_column])


def gold_job(
    spark: SparkSession, silver_path: str, gold_path: str, spec: PipelineSpec = BREWERIES, reconcile: bool = True
) -> None:
    """Silver -> gold counts, sorted and partitioned by country, replacing the
    table.  The new gold is written beside the old one and, with
    ``reconcile``, published only if its counts add up to the silver rows of
    every country; otherwise the previous gold stays and the job fails."""
    silver = read_silver(spark, silver_path)
    staged = f"{gold_path.rstrip('/')}.staging-{uuid.uuid4().hex[:12]}"
    write_parquet(build_gold(silver, spec), staged, [spec.partition_column], staged=False)
    if reconcile:
        try:
            assert_reconciled(gold_reconciliation(silver, restore_partition_copy(read_gold(spark, staged), spec)))
        except Exception:
            delete_own(spark, staged)
            raise
    swap_in(spark, staged, gold_path)


def write_gold(gold: DataFrame, gold_path: str, spec: PipelineSpec = BREWERIES) -> None:
    write_parquet(gold, gold_path, [spec.partition_column])


def gold_for_country(spark: SparkSession, gold_path: str, country: str, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """Gold rows of one country from the partitioned gold table.  The filter
    is on the partition column, so only that country's folder is listed and
    read; '' lives in the default partition, which reads back as NULL."""
    gold = read_gold(spark, gold_path)
    part = F.col(spec.partition_column)
    only = part.isNull() if country == "" else part == F.lit(country)
    return gold.where(only).select(*spec.group_keys, spec.count_column)


# ---- entry points over a tables folder -------------------------------------


def run_silver_job(spark: SparkSession, root: str) -> DataFrame:
    """silver_job over the stored bronze history; returns silver read back."""
    out = scratch_path(spark, "silver")
    silver_job(spark, table_path(root, "brewery_records"), out)
    return restore_partition_copy(read_silver(spark, out))


def run_gold_job(spark: SparkSession, root: str) -> DataFrame:
    """silver_job then gold_job; returns gold read back."""
    silver = scratch_path(spark, "silver")
    gold = scratch_path(spark, "gold")
    silver_job(spark, table_path(root, "brewery_records"), silver)
    gold_job(spark, silver, gold)
    return restore_partition_copy(read_gold(spark, gold))


def partition_report(spark: SparkSession, path: str, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """Rows per partition folder of a table partitioned by the country copy;
    the default partition (country '') reports as NULL."""
    table = read_partitioned(spark, path, SILVER_SCHEMA)
    return table.groupBy(F.col(spec.partition_column).alias("partition_value")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


# ---- SQL statements of the same results (DuckDB), used as test oracles -----

# Silver as read back from its partitioned table: '' country in the default
# partition, whose folder value reads as NULL.
PARTITIONED_SILVER_SQL = (
    "SELECT * EXCLUDE (country_value), nullif(country_value, '') AS country_value FROM ("
    + SILVER_ROWS_SQL
    + ")"
)

PARTITION_REPORT_SQL = (
    "SELECT nullif(country_value, '') AS partition_value, count(*) AS row_count FROM ("
    + SILVER_ROWS_SQL
    + ") GROUP BY 1"
)
