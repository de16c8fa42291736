"""Queries whose answers are estimates or models: checked against exact
counts, rank bounds and held-out accuracy."""

import math
import os

import pytest
from pyspark.sql import functions as F

from hopline.functions.text import normalise_country
from hopline.operators import learning, pagelog
from hopline.plans import reports
from hopline.sources.tables import brewery_pages, brewery_records, brewery_types


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_ids_per_country_within_5_percent(spark, sf):
    got = {r.country: r for r in reports.approx_distinct_ids_per_country(spark, sf).collect()}
    rec = brewery_records(spark, sf)
    exact = rec.groupBy(normalise_country("country").alias("country")).agg(
        F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("rows")
    )
    for r in exact.collect():
        assert got[r.country].rows == r.rows
        assert abs(got[r.country].approx_ids - r.ids) <= 0.05 * r.ids


def test_approx_ids_per_state_per_day_within_5_percent(spark, sf):
    got = {(r.landed_day, r.country, r.state_province): r for r in reports.approx_ids_per_state_per_day(spark, sf).collect()}
    rec = brewery_records(spark, sf).select(
        "id", "landed_day", normalise_country("country").alias("country"),
        F.coalesce("state_province", F.lit("")).alias("state_province"),
    )
    daily = rec.groupBy("landed_day", "country", "state_province").agg(F.count_distinct("id").alias("n")).collect()
    assert len(daily) == len(got)
    for r in daily:
        assert abs(got[(r.landed_day, r.country, r.state_province)].approx_ids - r.n) <= 0.05 * r.n
    a, b = rec.alias("a"), rec.alias("b")
    to_date = (
        rec.select("landed_day", "country", "state_province").distinct().alias("d")
        .join(b, (F.col("b.country") == F.col("d.country")) & (F.col("b.state_province") == F.col("d.state_province"))
              & (F.col("b.landed_day") <= F.col("d.landed_day")))
        .groupBy("d.landed_day", "d.country", "d.state_province").agg(F.count_distinct("b.id").alias("n"))
    )
    del a
    for r in to_date.collect():
        g = got[(r.landed_day, r.country, r.state_province)]
        assert abs(g.approx_ids_to_date - r.n) <= 0.05 * r.n
        assert g.approx_ids_to_date >= g.approx_ids * 0.95


def test_latency_percentiles_respect_rank_bounds(spark, sf):
    got = {(r.feed_id, r.status_class): r for r in reports.api_latency_percentiles(spark, sf).collect()}
    lat = brewery_pages(spark, sf, ["fetch_id", "feed_id", "status", "latency_ms"]).dropDuplicates(["fetch_id"])
    lat = lat.where(F.col("latency_ms").isNotNull()).withColumn(
        "cls", F.when(F.col("status") == 200, "ok").otherwise("error")
    )
    groups = {}
    for r in lat.collect():
        groups.setdefault((r.feed_id, r.cls), []).append(r.latency_ms)
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].responses == n
        slack = max(1, math.ceil(0.01 * n))
        for q, v in ((50, got[key].p50), (95, got[key].p95), (99, got[key].p99)):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(rk - target) for rk in ranks) <= slack


def test_type_classifier_beats_majority_on_held_out(spark, sf):
    cols = ["id", "name", "website_url", "country", "state_province", "city", "brewery_type"]
    recs = brewery_records(spark, sf, cols)
    result = learning.brewery_type_classifier(recs, brewery_types(spark, sf))
    assert result.held_out_rows > 0
    # At least as good as always answering the held-out set's commonest type.
    assert result.held_out_accuracy >= result.baseline_accuracy
    preds = result.predictions
    unknown = recs.join(brewery_types(spark, sf).select("brewery_type"), "brewery_type", "left_anti")
    assert preds.count() == unknown.distinct().count()
    assert preds.where(F.col("predicted_type").isNull()).count() == 0


def test_listing_matcher_finds_and_scores_repeated_listings(spark, sf):
    listings, reviewed = spark.read.parquet(f"{sf}/brewery_listings.parquet"), spark.read.parquet(f"{sf}/listing_pairs.parquet")
    found = learning.candidate_pairs(learning.listing_attributes(listings))
    same = reviewed.where("same_place").select(F.least("listing_a", "listing_b").alias("listing_a"), F.greatest("listing_a", "listing_b").alias("listing_b")).distinct()
    assert same.join(found, ["listing_a", "listing_b"]).count() >= 0.95 * same.count()
    result = learning.duplicate_listing_matcher(listings, reviewed)
    assert result.held_out_rows > 30 and result.held_out_accuracy >= 0.9
    assert result.predictions.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert result.predictions.groupBy("listing_a", "listing_b").count().where("count > 1").count() == 0


def test_listing_matcher_needs_reviewed_pairs_and_takes_odd_rows(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert reports.duplicate_listing_matcher(spark, odd).where("score IS NULL").count() == 0
    listings, reviewed = spark.read.parquet(f"{odd}/brewery_listings.parquet"), spark.read.parquet(f"{odd}/listing_pairs.parquet")
    with pytest.raises(ValueError, match="both kinds"):
        learning.duplicate_listing_matcher(listings, reviewed.where("same_place"))


def test_page_log_reports_have_feeds_without_responses(spark, sf):
    feeds = spark.createDataFrame([(1, "ghost")], "feed_id long, feed_name string")
    empty = brewery_pages(spark, sf).limit(0)
    rows = pagelog.feed_error_rates(empty, feeds).collect()
    assert rows[0].responses == 0 and rows[0].error_share is None
