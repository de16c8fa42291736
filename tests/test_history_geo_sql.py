"""History, location and duplicate-listing queries against DuckDB statements."""

import os

import pytest

from hopline.operators import geo, history, matching
from hopline.plans import reports
from tests.oracle import diff

CASES = {
    "removed_breweries": (reports.removed_breweries, history.REMOVED_BREWERIES_SQL),
    "latest_snapshot_silver": (reports.latest_snapshot_silver, history.LATEST_SNAPSHOT_SILVER_SQL),
    "snapshot_diff": (reports.snapshot_diff, history.SNAPSHOT_DIFF_SQL),
    "attribute_change_counts": (reports.attribute_change_counts, history.ATTRIBUTE_CHANGE_COUNTS_SQL),
    "brewery_history_scd2": (reports.brewery_history_scd2, history.BREWERY_HISTORY_SCD2_SQL),
    "silver_upsert_merge": (reports.silver_upsert_merge, history.SILVER_UPSERT_MERGE_SQL),
    "type_transitions": (reports.type_transitions, history.TYPE_TRANSITIONS_SQL),
    "snapshot_volume_check": (reports.snapshot_volume_check, history.SNAPSHOT_VOLUME_CHECK_SQL),
    "brewery_locations": (reports.brewery_locations, geo.BREWERY_LOCATIONS_SQL),
    "geo_grid_density": (reports.geo_grid_density, geo.GEO_GRID_DENSITY_SQL),
    "nearest_brewery": (reports.nearest_brewery, geo.NEAREST_BREWERY_SQL),
    "breweries_within_radius": (reports.breweries_within_radius, geo.BREWERIES_WITHIN_RADIUS_SQL),
    "impute_coordinates_city_mean": (reports.impute_coordinates_city_mean, geo.IMPUTE_COORDINATES_CITY_MEAN_SQL),
    "coordinate_outliers": (reports.coordinate_outliers, geo.COORDINATE_OUTLIERS_SQL),
    "near_duplicate_breweries": (reports.near_duplicate_breweries, matching.NEAR_DUPLICATE_BREWERIES_SQL),
    "duplicate_clusters": (reports.duplicate_clusters, matching.DUPLICATE_CLUSTERS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, which):
    root = os.path.join(data_dir, which)
    run, sql = CASES[name]
    assert diff(run(spark, root), root, sql) == ""


def test_publishing_is_held_back_when_a_country_shrinks(spark):
    full = [(str(i), day, "Norvania") for day in (1, 2, 3) for i in range(10)]
    rows = lambda last: spark.createDataFrame(full + last, "id string, day int, country string").selectExpr(
        "id", "country", "date_add(DATE'2026-01-01', day) AS landed_day"
    )
    history.require_full_snapshot(rows([(str(i), 4, " norvania") for i in range(8)]))
    with pytest.raises(history.PartialSnapshotError, match="Norvania"):
        history.require_full_snapshot(rows([(str(i), 4, "Norvania") for i in range(7)]))
    with pytest.raises(history.PartialSnapshotError, match="Norvania"):
        history.require_full_snapshot(rows([("a", 4, "Elsewhere")]))
