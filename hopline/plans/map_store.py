"""Silver stored by location, so that a map window reads only what lies near it.

The table has a folder per tile of ten by ten degrees.  Within a tile, rows are in
the order of a curve that keeps neighbours together (latitude and longitude with
their bits interleaved), so a file's row groups each cover a small area.  A window
names the tiles that it touches, and Parquet's statistics skip all row groups
outside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopline.plans.layers import SILVER_SCHEMA
from hopline.sources.files import read_partitioned, write_parquet
from hopline.spec import BREWERIES

#: Degrees of a tile, and its numbers from the south-west corner; places beyond count to the last tile.
TILE, ROWS, COLUMNS = 10, 18, 36

WINDOW_COLUMNS = ("id_brewery", "name", "brewery_type", "city", "country", "latitude", "longitude")

SCHEMA = T.StructType([*[f for f in SILVER_SCHEMA if f.name != BREWERIES.partition_column], T.StructField("tile", T.IntegerType())])


def _tile_row(latitude: float) -> int:
    return int(min(max((latitude + 90) // TILE, 0), ROWS - 1))


def _tile_column(longitude: float) -> int:
    return int(min(max((longitude + 180) // TILE, 0), COLUMNS - 1))


def tile(latitude: Column, longitude: Column) -> Column:
    """Number of the tile that holds a place."""
    step = lambda degrees, most: F.least(F.greatest(F.floor(degrees / TILE), F.lit(0)), F.lit(most - 1))
    return (step(latitude + 90, ROWS) * COLUMNS + step(longitude + 180, COLUMNS)).cast("int")


def curve(latitude: Column, longitude: Column) -> Column:
    """Place along the curve: 16 bits each of latitude and longitude, interleaved."""

    def spread(share: Column) -> Column:
        bits = F.least(F.greatest(share * 2**16, F.lit(0.0)), F.lit(2.0**16 - 1)).cast("long")
        for shift, mask in ((8, 0x00FF00FF), (4, 0x0F0F0F0F), (2, 0x33333333), (1, 0x55555555)):
            bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
        return bits

    return F.shiftleft(spread((latitude + 90) / 180), 1).bitwiseOR(spread((longitude + 180) / 360))


def write_by_location(silver: DataFrame, path: str) -> None:
    """Write silver rows by tile and curve, replacing the table at ``path``.

    Rows are dealt by ranges of the curve, so a crowded tile gets several files."""
    placed = silver.drop(BREWERIES.partition_column).withColumn("tile", tile(F.col("latitude"), F.col("longitude")))
    ordered = placed.withColumn("curve", curve(F.col("latitude"), F.col("longitude")))
    ordered = ordered.repartitionByRange("tile", "curve", "id_brewery").sortWithinPartitions("tile", "curve").drop("curve")
    write_parquet(ordered, path, ["tile"])


def in_window(spark: SparkSession, path: str, south: float, north: float, west: float, east: float) -> DataFrame:
    """Silver rows from ``south`` to ``north`` and ``west`` to ``east``, bounds included.

    If ``west`` is greater than ``east``, the window crosses the 180th meridian.
    Rows at 0, 0 have no location and are left out."""
    spans = [(west, east)] if west <= east else [(west, 180), (-180, east)]
    rows = range(_tile_row(south), _tile_row(north) + 1)
    tiles = sorted({r * COLUMNS + c for r in rows for a, b in spans for c in range(_tile_column(a), _tile_column(b) + 1)})
    latitude, longitude = F.col("latitude"), F.col("longitude")
    within = longitude.between(west, east) if west <= east else (longitude >= west) | (longitude <= east)
    located = (latitude != 0.0) | (longitude != 0.0)
    stored = read_partitioned(spark, path, SCHEMA).where(F.col("tile").isin(tiles))
    return stored.where(latitude.between(south, north) & within & located).select(*WINDOW_COLUMNS)
