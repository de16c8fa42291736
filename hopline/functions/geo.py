"""Spherical geometry as Spark column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column, radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2.0 * radius) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def unit_vector(lat: Column, lon: Column) -> list[Column]:
    """Point on the unit sphere; straight-line (chord) distance between two
    such points grows monotonically with their great-circle distance."""
    p, l = F.radians(lat), F.radians(lon)
    return [F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)]


def chord_for_km(km: float, radius: float = EARTH_RADIUS_KM) -> float:
    """Chord length on the unit sphere for a great-circle distance in km."""
    return 2.0 * math.sin(min(km / radius, math.pi) / 2.0)


def km_for_chord(chord: float, radius: float = EARTH_RADIUS_KM) -> float:
    return 2.0 * radius * math.asin(min(1.0, chord / 2.0))


def usable_location(lat: Column, lon: Column) -> Column:
    """Both present, not NaN, not both exactly 0.0 and inside the valid ranges."""
    return (
        lat.isNotNull()
        & lon.isNotNull()
        & ~F.isnan(lat)
        & ~F.isnan(lon)
        & ~((lat == 0.0) & (lon == 0.0))
        & lat.between(-90.0, 90.0)
        & lon.between(-180.0, 180.0)
    )


def exact_mean(c: Column | str) -> Column:
    """Mean of a coordinate column computed in exact decimal arithmetic, so
    the result does not depend on the order in which partial sums from
    different tasks are combined (a double sum can differ in its last bits
    from run to run)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.avg(col.cast("decimal(38,18)")).cast("double")
