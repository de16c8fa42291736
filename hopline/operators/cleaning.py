"""Silver cleaning operators: projection, deduplication, null fills and the
country normalisation, in the order silver applies them.

Order matters: rows are deduplicated on their raw projected values *before*
any fill or normalisation, so rows that only become equal through cleaning
are all kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopline.functions.text import normalise_country, normalise_country_sql, title_case, title_case_sql, trim_spaces
from hopline.sources.tables import brewery_records
from hopline.spec import BREWERIES, PipelineSpec


class MissingColumnError(ValueError):
    """A mapped source column is absent from the input."""


def select_rename(df: DataFrame, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """Keep the mapped columns in map order under their target names; drop the
    rest.  Fails, naming the columns, when a mapped column is missing."""
    present = set(df.columns)
    missing = [s for s, _ in spec.column_map if s not in present]
    if missing:
        raise MissingColumnError(f"mapped column(s) missing from input: {', '.join(missing)}")
    return df.select(*[F.col(s).alias(t) for s, t in spec.column_map])


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns.  Spark's grouping
    treats NULL = NULL, NaN = NaN and -0.0 = 0.0.  Runs as a partial
    (map-side) and a final hash aggregate."""
    return df.distinct()


def fill_null_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULL to '' in every top-level string column (or the given ones); the
    column set follows the run-time schema."""
    string_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    targets = string_cols if columns is None else string_cols & set(columns)
    return df.select(
        *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def fill_null_numeric(
    df: DataFrame, columns: Sequence[str] = BREWERIES.numeric_fill_columns, value: float = 0.0
) -> DataFrame:
    """NULL and NaN to ``value`` in each listed floating-point column, each on
    its own.  A listed column that is not floating point is left alone."""
    float_cols = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) and f.name in set(columns)
    }
    return df.select(
        *[
            F.when(F.col(c).isNull() | F.isnan(c), F.lit(value).cast(df.schema[c].dataType))
            .otherwise(F.col(c))
            .alias(c)
            if c in float_cols
            else F.col(c)
            for c in df.columns
        ]
    )


def normalise_country_column(df: DataFrame, column: str = "country") -> DataFrame:
    """Trim U+0020 and title-case ``column`` in place."""
    return df.withColumn(column, title_case(column))


def partition_key_copy(df: DataFrame, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """Add the partition column as a copy of its source, so the source stays
    inside the data files once the table is partitioned."""
    return df.withColumn(spec.partition_column, F.col(spec.partition_source))


def clean_records(df: DataFrame, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """The silver transform without the partition column: project, deduplicate
    on raw values, fill NULL strings, fill coordinates, normalise country."""
    out = drop_duplicate_rows(select_rename(df, spec))
    out = fill_null_strings(out)
    out = fill_null_numeric(out, spec.numeric_fill_columns)
    return normalise_country_column(out, spec.normalised_column)


def silver_rows(df: DataFrame, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """Silver rows with the partition column, as silver_job stores them."""
    return partition_key_copy(clean_records(df, spec), spec)


def cleaned_row_values(df: DataFrame, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """Per raw row, the mapped fields with silver's fills and country
    normalisation, without deduplication (used to compare a brewery's state
    across days).  Extra input columns are carried along unchanged."""
    exprs = []
    for s, t in spec.column_map:
        dt = df.schema[s].dataType
        c = F.col(s)
        if s == spec.normalised_column:
            e = normalise_country(c)
        elif isinstance(dt, T.StringType):
            e = F.coalesce(c, F.lit(""))
        elif s in spec.numeric_fill_columns and isinstance(dt, (T.DoubleType, T.FloatType)):
            e = F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c)
        else:
            e = c
        exprs.append(e.alias(t))
    mapped = {s for s, _ in spec.column_map}
    extra = [F.col(c) for c in df.columns if c not in mapped]
    return df.select(*exprs, *extra)


# ---- entry points over a tables folder -------------------------------------


def run_select_rename(spark: SparkSession, root: str) -> DataFrame:
    return select_rename(brewery_records(spark, root))


def run_drop_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return drop_duplicate_rows(select_rename(brewery_records(spark, root)))


def run_fill_null_strings(spark: SparkSession, root: str) -> DataFrame:
    return fill_null_strings(select_rename(brewery_records(spark, root)))


def run_fill_null_numeric(spark: SparkSession, root: str) -> DataFrame:
    return fill_null_numeric(brewery_records(spark, root, ["id", "longitude", "latitude"]))


def run_trim_spaces(spark: SparkSession, root: str) -> DataFrame:
    df = brewery_records(spark, root, ["id", "country"])
    return df.select("id", F.col("country").alias("country_raw"), trim_spaces("country").alias("country"))


def run_title_case(spark: SparkSession, root: str) -> DataFrame:
    df = brewery_records(spark, root, ["id", "country"])
    return df.select("id", F.col("country").alias("country_raw"), title_case("country").alias("country"))


def run_partition_key_copy(spark: SparkSession, root: str) -> DataFrame:
    return partition_key_copy(clean_records(brewery_records(spark, root))).select(
        "id_brewery", "country", "country_value"
    )


# ---- SQL statements of the same results (DuckDB), used as test oracles -----

_MAPPED = ", ".join(
    f"{s} AS {t}" if s != t else s for s, t in BREWERIES.column_map
)


def _filled(c: str) -> str:
    if c == "country":
        return f"{normalise_country_sql('country')} AS country"
    if c in BREWERIES.numeric_fill_columns:
        return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"
    return f"coalesce({c}, '') AS {c}"


SELECT_RENAME_SQL = f"SELECT {_MAPPED} FROM brewery_records"

DROP_DUPLICATE_ROWS_SQL = f"SELECT DISTINCT {_MAPPED} FROM brewery_records"

FILL_NULL_STRINGS_SQL = (
    "SELECT "
    + ", ".join(c if c in BREWERIES.numeric_fill_columns else f"coalesce({c}, '') AS {c}" for c in BREWERIES.silver_columns)
    + f" FROM ({SELECT_RENAME_SQL})"
)

FILL_NULL_NUMERIC_SQL = (
    "SELECT id, CASE WHEN longitude IS NULL OR isnan(longitude) THEN 0.0 ELSE longitude END AS longitude, "
    "CASE WHEN latitude IS NULL OR isnan(latitude) THEN 0.0 ELSE latitude END AS latitude FROM brewery_records"
)

TRIM_SPACES_SQL = "SELECT id, country AS country_raw, trim(country, ' ') AS country FROM brewery_records"

TITLE_CASE_SQL = f"SELECT id, country AS country_raw, {title_case_sql('country')} AS country FROM brewery_records"

SILVER_ROWS_SQL = (
    "SELECT " + ", ".join(_filled(c) for c in BREWERIES.silver_columns) + f", {normalise_country_sql('country')} AS country_value"
    f" FROM ({DROP_DUPLICATE_ROWS_SQL})"
)

PARTITION_KEY_COPY_SQL = f"SELECT id_brewery, country, country_value FROM ({SILVER_ROWS_SQL})"
