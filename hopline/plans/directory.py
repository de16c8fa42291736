"""One directory of breweries out of several captures of the same source.

The page log, the landing files and the bronze history each hold dated records.
The directory keeps, field by field, the latest value that any of them has, so
that a field missing from the newest record doesn't hide what is known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline.functions.geo import usable_location
from hopline.functions.text import normalise_country, normalise_country_sql, trim_spaces
from hopline.operators.geo import BREWERY_LOCATIONS_SQL
from hopline.operators.landing_files import BRONZE_RECORDS_SQL
from hopline.operators.paging import LANDING_RECORDS_SQL
from hopline.sources.files import write_parquet
from hopline.spec import BREWERIES

_TEXTS = [c for c in BREWERIES.source_columns if c not in ("id", *BREWERIES.numeric_fill_columns)]


def file_days(records: DataFrame, lines: DataFrame) -> DataFrame:
    """The records of landing files, dated by the latest day of their file's lines."""
    days = lines.groupBy(F.col("file_path").alias("source_file")).agg(F.max("landed_day").alias("day"))
    return records.join(days, "source_file")


def merged_directory(captures: list[DataFrame]) -> DataFrame:
    """One row per id over ``captures``, each with the raw fields and ``day``.

    A text field has the value of the latest day that has one, the greatest if
    there are several, and '' if there is none; blank texts are no values, and
    records without an id are left out.  Coordinates come as a pair, the least
    of the latest day with a usable one, else 0.0.  ``captures`` says how many
    captures hold the id."""
    columns = [c for c in BREWERIES.source_columns if c != "country"]
    marked = [
        capture.select(*columns, normalise_country("country").alias("country"), "day", F.lit(1 << place).alias("capture"))
        for place, capture in enumerate(captures)
    ]
    rows = reduce(DataFrame.unionByName, marked).where(trim_spaces("id") != "")
    latest = [F.max(F.when(trim_spaces(c) != "", F.struct("day", c))).alias(c) for c in _TEXTS]
    pair = F.struct("day", (-F.col("latitude")).alias("latitude"), (-F.col("longitude")).alias("longitude"))
    merged = rows.groupBy("id").agg(
        *latest,
        F.max(F.when(usable_location(F.col("latitude"), F.col("longitude")), pair)).alias("place"),
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
        F.bit_count(F.bit_or("capture")).cast("int").alias("captures"),
    )
    values = {c: F.coalesce(F.col(f"{c}.{c}"), F.lit("")) for c in _TEXTS} | {"id": F.col("id")}
    values |= {c: F.coalesce(-F.col(f"place.{c}"), F.lit(0.0)) for c in BREWERIES.numeric_fill_columns}
    return merged.select(*[values[s].alias(t) for s, t in BREWERIES.column_map], "first_seen", "last_seen", "captures")


def master_directory(spark: SparkSession, captures: list[DataFrame], path: str) -> DataFrame:
    """Write ``merged_directory`` as the table at ``path`` and read it back."""
    write_parquet(merged_directory(captures), path)
    return spark.read.parquet(path)


# ---- SQL statement of the same result (DuckDB), used as a test oracle -------

_FIELDS = ", ".join(c for c in BREWERIES.source_columns if c != "country")
_CAPTURED = f"{_FIELDS}, {normalise_country_sql('country')} AS country"

MASTER_DIRECTORY_SQL = f"""
WITH captured AS (
  SELECT {_CAPTURED}, CAST(run_day AS DATE) AS landed_day, 1 AS capture FROM ({LANDING_RECORDS_SQL})
  UNION ALL
  SELECT {_CAPTURED}, day, 2 FROM ({BRONZE_RECORDS_SQL})
  JOIN (SELECT file_path AS source_file, max(landed_day) AS day FROM landing_lines GROUP BY 1) USING (source_file)
  UNION ALL
  SELECT {_CAPTURED}, landed_day, 3 FROM brewery_records),
named AS (SELECT * FROM captured WHERE trim(id, ' ') <> ''),
places AS ({BREWERY_LOCATIONS_SQL.replace("FROM brewery_records", "FROM named")}),
texts AS (
  SELECT id, min(landed_day) AS first_seen, max(landed_day) AS last_seen, CAST(count(DISTINCT capture) AS INT) AS captures,
    {", ".join(f"coalesce((list({c} ORDER BY landed_day DESC, {c} DESC) FILTER (WHERE trim({c}, ' ') <> ''))[1], '') AS {c}" for c in _TEXTS)}
  FROM named GROUP BY id)
SELECT {", ".join(f"coalesce(places.{c}, 0.0)" if c in BREWERIES.numeric_fill_columns else f"texts.{c}" for c in BREWERIES.source_columns)},
  first_seen, last_seen, captures
FROM texts LEFT JOIN places USING (id)
"""
