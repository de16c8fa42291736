"""Locations, distances and spatial joins.

Exact nearest-neighbour and radius searches use a grid on the unit sphere:
each point becomes a 3-D unit vector, and a cube grid of edge ``s`` puts
every point within chord distance ``s`` of a query into the 27 cells around
the query's own cell.  Candidate pairs are therefore found with an equi-join
on cell keys, never with a cross join, and the work grows with the number of
true neighbours, not with the square of a country's size.

Ids that share one exact location are first collapsed into a *site* (its
least and second-least id and its size), so a stack of duplicate listings at
one point costs one row instead of all its pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hopline import session as S
from hopline.functions.geo import EARTH_RADIUS_KM, chord_for_km, exact_mean, haversine_km, unit_vector, usable_location
from hopline.functions.text import normalise_country, normalise_country_sql
from hopline.operators.pairs import join_crowded

# Grid levels for the nearest-neighbour search: cube edges from about 10 m
# (as a chord on the unit sphere) growing 4x per level until one cell holds
# the whole sphere.
_FINEST_CHORD = chord_for_km(0.01)
_LEVEL_GROWTH = 4.0
_LEVELS = 12  # _FINEST_CHORD * 4**11 > 2, the diameter of the unit sphere


def _edge(level: F.Column | int) -> F.Column:
    return F.lit(_FINEST_CHORD) * F.pow(F.lit(_LEVEL_GROWTH), level if isinstance(level, F.Column) else F.lit(level))


def brewery_locations(records: DataFrame) -> DataFrame:
    """One usable location per id: from its greatest landed day with a usable
    row, the least latitude, then the least longitude of that day."""
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = records.where(usable_location(lat, lon)).select("id", "landed_day", lat, lon)
    best = usable.groupBy("id").agg(
        F.max(F.struct("landed_day", (-lat).alias("nlat"), (-lon).alias("nlon"))).alias("m")
    )
    return best.select(
        "id",
        (-F.col("m.nlat")).alias("latitude"),
        (-F.col("m.nlon")).alias("longitude"),
        F.col("m.landed_day").alias("as_of"),
    )


def geo_grid_density(locations: DataFrame) -> DataFrame:
    """Located ids per one-degree cell (floor of latitude and longitude)."""
    return locations.groupBy(
        F.floor("latitude").cast("int").alias("lat_cell"), F.floor("longitude").cast("int").alias("lon_cell")
    ).agg(F.count(F.lit(1)).alias("breweries"))


def sites(locations: DataFrame) -> DataFrame:
    """Distinct exact locations: least id, second-least id, id count and the
    unit vector of the point.  Two plain aggregations, so a point holding
    many stacked listings never gathers them into one list."""
    first = locations.groupBy("latitude", "longitude").agg(
        F.min("id").alias("site"), F.count(F.lit(1)).alias("n")
    )
    second = (
        locations.join(first, ["latitude", "longitude"])
        .where(F.col("id") != F.col("site"))
        .groupBy("latitude", "longitude")
        .agg(F.min("id").alias("second"))
    )
    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    return first.join(second, ["latitude", "longitude"], "left").select(
        "site", "second", "n", "latitude", "longitude", x.alias("x"), y.alias("y"), z.alias("z")
    )


def _cell(edge: F.Column) -> list[F.Column]:
    # Shift to [0, 2] so the coarsest level has a single cell.
    return [F.floor((F.col(c) + 1.0) / edge).cast("long").alias(f"c{c}") for c in ("x", "y", "z")]


def _neighbours() -> F.Column:
    """The 27 cell offsets around a cell, itself included."""
    return F.array(
        *[
            F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
            for dz in (-1, 0, 1)
        ]
    )


def _search_level(site_df: DataFrame) -> DataFrame:
    """Per site, the finest grid level whose cell around it holds another site."""
    levels = site_df.select("site", F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("level"), "x", "y", "z")
    cells = levels.select("site", "level", *_cell(_edge(F.col("level"))))
    counts = cells.groupBy("level", "cx", "cy", "cz").agg(F.count(F.lit(1)).alias("k"))
    crowded = cells.join(counts, ["level", "cx", "cy", "cz"]).where(F.col("k") >= 2)
    return crowded.groupBy("site").agg(F.min("level").alias("level"))


def _neighbour_candidates(query: DataFrame, build: DataFrame) -> DataFrame:
    """Pairs (query site, build site) whose build site lies in one of the 27
    cells around the query site at the query's level."""
    q = query.select(
        "site", "level", "latitude", "longitude", *_cell(_edge(F.col("level"))), F.explode(_neighbours()).alias("d")
    ).select(
        F.col("site").alias("q_site"),
        "level",
        F.col("latitude").alias("q_lat"),
        F.col("longitude").alias("q_lon"),
        (F.col("cx") + F.col("d.dx")).alias("cx"),
        (F.col("cy") + F.col("d.dy")).alias("cy"),
        (F.col("cz") + F.col("d.dz")).alias("cz"),
    )
    return q.join(build, ["level", "cx", "cy", "cz"]).where(F.col("q_site") != F.col("b_site"))


def nearest_sites(site_df: DataFrame) -> DataFrame:
    """For every site, the nearest other site (least id on equal distance)
    and the great-circle distance, exact."""
    site_df = S.cut_lineage(site_df)
    start = _search_level(site_df)
    build = site_df.select(
        F.col("site").alias("b_site"),
        F.col("latitude").alias("b_lat"),
        F.col("longitude").alias("b_lon"),
        F.explode(F.sequence(F.lit(0), F.lit(_LEVELS - 1))).alias("level"),
        "x",
        "y",
        "z",
    ).select("b_site", "b_lat", "b_lon", "level", *_cell(_edge(F.col("level"))))

    def best_at(query: DataFrame) -> DataFrame:
        cand = _neighbour_candidates(query, build).select(
            "q_site",
            "level",
            F.struct(
                haversine_km(F.col("q_lat"), F.col("q_lon"), F.col("b_lat"), F.col("b_lon")).alias("d"),
                F.col("b_site").alias("id"),
            ).alias("c"),
        )
        best = cand.groupBy("q_site", "level").agg(F.min("c").alias("c"))
        reach = F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), _edge(F.col("level")) / 2.0))
        return best.select(
            F.col("q_site").alias("site"),
            "level",
            F.col("c.id").alias("nearest_site"),
            F.col("c.d").alias("distance_km"),
            (F.col("c.d") <= reach).alias("exact"),
        )

    query1 = site_df.join(start, "site")
    round1 = S.cut_lineage(best_at(query1))
    # A site whose cell held another site found it within the cell diagonal,
    # which the next level's edge (4x) always covers: round two is exact.
    retry = round1.where(~F.col("exact")).select("site", (F.col("level") + 1).alias("level"))
    query2 = site_df.join(retry, "site")
    round2 = best_at(query2)
    done = round1.where(F.col("exact")).unionByName(round2)
    return done.select("site", "nearest_site", "distance_km")


def nearest_brewery(locations: DataFrame) -> DataFrame:
    """Per located id, the nearest other located id and the distance."""
    site_df = sites(locations)
    near = nearest_sites(site_df.select("site", "latitude", "longitude", "x", "y", "z"))
    ids = locations.join(site_df.select("latitude", "longitude", "site", "second", "n"), ["latitude", "longitude"])
    ids = ids.join(near, "site", "left")
    stacked = F.col("n") > 1
    nearest = F.when(stacked & (F.col("id") == F.col("site")), F.col("second")).when(stacked, F.col("site")).otherwise(
        F.col("nearest_site")
    )
    dist = F.when(stacked, F.lit(0.0)).otherwise(F.col("distance_km"))
    return ids.select("id", nearest.alias("nearest_id"), dist.alias("distance_km")).where(
        F.col("nearest_id").isNotNull()
    )


def breweries_within_radius(locations: DataFrame, radius_km: float = 0.1) -> DataFrame:
    """Every unordered pair of located ids at most ``radius_km`` apart."""
    site_df = sites(locations)
    edge = F.lit(chord_for_km(radius_km) * 1.000001)
    pts = site_df.select("site", "latitude", "longitude", "x", "y", "z").select(
        "site", "latitude", "longitude", *_cell(edge)
    )
    q = pts.select(
        F.col("site").alias("a"),
        F.col("latitude").alias("a_lat"),
        F.col("longitude").alias("a_lon"),
        F.explode(_neighbours()).alias("d"),
        "cx",
        "cy",
        "cz",
    ).select(
        "a",
        "a_lat",
        "a_lon",
        (F.col("cx") + F.col("d.dx")).alias("cx"),
        (F.col("cy") + F.col("d.dy")).alias("cy"),
        (F.col("cz") + F.col("d.dz")).alias("cz"),
    )
    b = pts.select(F.col("site").alias("b"), F.col("latitude").alias("b_lat"), F.col("longitude").alias("b_lon"), "cx", "cy", "cz")
    close = (
        join_crowded(q, b, ["cx", "cy", "cz"])
        .where(F.col("a") < F.col("b"))
        .select("a", "b", haversine_km(F.col("a_lat"), F.col("a_lon"), F.col("b_lat"), F.col("b_lon")).alias("distance_km"))
        .where(F.col("distance_km") <= radius_km)
    )
    # Expand site pairs to id pairs, and add the pairs stacked on one site.
    members = locations.join(site_df.select("latitude", "longitude", "site"), ["latitude", "longitude"]).select(
        "site", "id"
    )
    ma = members.select(F.col("site").alias("a"), F.col("id").alias("ia"))
    mb = members.select(F.col("site").alias("b"), F.col("id").alias("ib"))
    across = close.join(ma, "a").join(mb, "b").select(
        F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "distance_km"
    )
    stacked_sites = site_df.where(F.col("n") > 1).select("site")
    on_site = members.join(stacked_sites, "site")
    within = (
        join_crowded(on_site.withColumnRenamed("id", "id_a"), on_site.withColumnRenamed("id", "id_b"), ["site"])
        .where(F.col("id_a") < F.col("id_b"))
        .select("id_a", "id_b", F.lit(0.0).alias("distance_km"))
    )
    return across.unionByName(within)


def place_of_ids(records: DataFrame) -> DataFrame:
    """Per id, its place (silver country, state, city; NULL as '') from its
    rows on its greatest landed day, the least in binary order if several."""
    place = F.struct(
        normalise_country("country").alias("country"),
        F.coalesce("state_province", F.lit("")).alias("state_province"),
        F.coalesce("city", F.lit("")).alias("city"),
    )
    per_day = records.groupBy("id", "landed_day").agg(F.min(place).alias("p"))
    last = per_day.groupBy("id").agg(F.max(F.struct("landed_day", "p")).alias("m"))
    return last.select("id", "m.p.country", "m.p.state_province", "m.p.city")


def _place_centres(places: DataFrame, locations: DataFrame) -> DataFrame:
    return (
        places.join(locations, "id")
        .groupBy("country", "state_province", "city")
        .agg(
            exact_mean("latitude").alias("c_lat"),
            exact_mean("longitude").alias("c_lon"),
            F.count(F.lit(1)).alias("located"),
        )
    )


def impute_coordinates_city_mean(records: DataFrame, locations: DataFrame) -> DataFrame:
    """Every id with a location: its own (imputed false), else its place's
    mean location over located ids (imputed true), else NULL."""
    places = place_of_ids(records)
    centres = _place_centres(places, locations)
    joined = places.join(locations.select("id", "latitude", "longitude"), "id", "left").join(
        centres, ["country", "state_province", "city"], "left"
    )
    own = F.col("latitude").isNotNull()
    return joined.select(
        "id",
        F.when(own, F.col("latitude")).otherwise(F.col("c_lat")).alias("latitude"),
        F.when(own, F.col("longitude")).otherwise(F.col("c_lon")).alias("longitude"),
        (~own & F.col("c_lat").isNotNull()).alias("imputed"),
    )


def coordinate_outliers(records: DataFrame, locations: DataFrame, max_km: float = 100.0, min_ids: int = 3) -> DataFrame:
    """Located ids more than ``max_km`` from their place's centre (places with
    at least ``min_ids`` located ids)."""
    places = place_of_ids(records)
    centres = _place_centres(places, locations).where(F.col("located") >= min_ids)
    located = places.join(locations, "id").join(centres, ["country", "state_province", "city"])
    d = haversine_km(F.col("latitude"), F.col("longitude"), F.col("c_lat"), F.col("c_lon"))
    return located.select("id", "country", "state_province", "city", d.alias("distance_km")).where(
        F.col("distance_km") > max_km
    )


def geo_kmeans_clusters(locations: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20) -> DataFrame:
    """Regional groups by k-means on the unit-sphere vectors of the locations
    (so longitudes wrap correctly), fitted with Spark ML's distributed
    k-means.  Returns each id's cluster, its centre and the distance to it."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    x, y, z = unit_vector(F.col("latitude"), F.col("longitude"))
    pts = locations.select("id", "latitude", "longitude", x.alias("x"), y.alias("y"), z.alias("z"))
    feats = VectorAssembler(inputCols=["x", "y", "z"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(feats)
    assigned = model.transform(feats)
    centres = [tuple(float(v) for v in c) for c in model.clusterCenters()]
    spark: SparkSession = locations.sparkSession
    rows = []
    for i, (cx, cy, cz) in enumerate(centres):
        norm = math.sqrt(cx * cx + cy * cy + cz * cz) or 1.0
        rows.append((i, math.degrees(math.asin(cz / norm)), math.degrees(math.atan2(cy, cx))))
    centre_df = spark.createDataFrame(rows, "cluster int, centre_lat double, centre_lon double")
    out = assigned.join(F.broadcast(centre_df), "cluster")
    return out.select(
        "id",
        F.col("cluster").cast("int").alias("cluster"),
        "latitude",
        "longitude",
        "centre_lat",
        "centre_lon",
        haversine_km(F.col("latitude"), F.col("longitude"), F.col("centre_lat"), F.col("centre_lon")).alias(
            "distance_km"
        ),
    )



# ---- SQL statements of the same results (DuckDB), used as test oracles -----

def _haversine_sql(a: str, b: str) -> str:
    return (
        f"2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians({b}.latitude) - radians({a}.latitude)) / 2), 2) + "
        f"cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * "
        f"pow(sin((radians({b}.longitude) - radians({a}.longitude)) / 2), 2))))"
    )


BREWERY_LOCATIONS_SQL = """
WITH u AS (
  SELECT id, landed_day, latitude, longitude FROM brewery_records
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
    AND NOT (latitude = 0 AND longitude = 0) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_day DESC, latitude, longitude) AS rk FROM u)
SELECT id, latitude, longitude, landed_day AS as_of FROM r WHERE rk = 1
"""

GEO_GRID_DENSITY_SQL = f"""
SELECT CAST(floor(latitude) AS INT) AS lat_cell, CAST(floor(longitude) AS INT) AS lon_cell, count(*) AS breweries
FROM ({BREWERY_LOCATIONS_SQL}) GROUP BY ALL
"""

# Brute force over all pairs of located ids: only for small test tables.
NEAREST_BREWERY_SQL = f"""
WITH l AS ({BREWERY_LOCATIONS_SQL}),
d AS (SELECT a.id, b.id AS nearest_id, {_haversine_sql('a', 'b')} AS distance_km FROM l a JOIN l b ON a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, nearest_id) AS rk FROM d)
SELECT id, nearest_id, distance_km FROM r WHERE rk = 1
"""

BREWERIES_WITHIN_RADIUS_SQL = f"""
WITH l AS ({BREWERY_LOCATIONS_SQL})
SELECT a.id AS id_a, b.id AS id_b, {_haversine_sql('a', 'b')} AS distance_km
FROM l a JOIN l b ON a.id < b.id WHERE {_haversine_sql('a', 'b')} <= 0.1
"""

_PLACES_SQL = f"""
p1 AS (
  SELECT id, landed_day, min(({normalise_country_sql('country')}, coalesce(state_province, ''), coalesce(city, ''))) AS p
  FROM brewery_records GROUP BY ALL),
places AS (SELECT id, arg_max(p, landed_day) AS p FROM p1 GROUP BY id),
l AS ({BREWERY_LOCATIONS_SQL}),
centres AS (
  SELECT places.p, avg(l.latitude) AS c_lat, avg(l.longitude) AS c_lon, count(*) AS located
  FROM places JOIN l USING (id) GROUP BY places.p)
"""

IMPUTE_COORDINATES_CITY_MEAN_SQL = f"""
WITH {_PLACES_SQL}
SELECT places.id, coalesce(l.latitude, c.c_lat) AS latitude, coalesce(l.longitude, c.c_lon) AS longitude,
       l.id IS NULL AND c.c_lat IS NOT NULL AS imputed
FROM places LEFT JOIN l USING (id) LEFT JOIN centres c ON c.p = places.p
"""

COORDINATE_OUTLIERS_SQL = f"""
WITH {_PLACES_SQL},
x AS (
  SELECT l.id, places.p, l.latitude, l.longitude, c.c_lat, c.c_lon
  FROM l JOIN places USING (id) JOIN centres c ON c.p = places.p WHERE c.located >= 3),
d AS (SELECT id, p, {_haversine_sql('x', 'ctr')} AS distance_km
      FROM x, LATERAL (SELECT x.c_lat AS latitude, x.c_lon AS longitude) ctr)
SELECT id, p[1] AS country, p[2] AS state_province, p[3] AS city, distance_km FROM d WHERE distance_km > 100
"""
