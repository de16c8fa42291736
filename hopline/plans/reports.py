"""Report jobs over a folder of stored tables.

Each function takes the session and the folder holding the directory's
tables (``brewery_records``, ``brewery_pages``, ...) and returns a lazy
DataFrame.  Reports that start from silver or gold build those layers inside
the same plan, so Catalyst prunes the columns the report does not need;
reports whose point is the stored layout (partition pruning, files written)
write the layers under the session's checkpoint folder first.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from hopline.operators import frequent, geo, history, landing_files, learning, matching, metrics, pagelog, paging, places, profile, sketches, spelling
from hopline.operators.cleaning import SILVER_ROWS_SQL, silver_rows
from hopline.plans import directory, incremental, landing, layers, map_store, refresh, upsert, wide_bronze
from hopline.session import cut_lineage, is_folder, scratch_path
from hopline.sources.files import preview, read_json, read_parquet, write_json_lines, write_parquet
from hopline.spec import GOLD_COUNT, GOLD_KEYS
from hopline.streaming import jobs as streams
from hopline.streaming import stalled
from hopline.streaming.replay import deliveries
from hopline.sources.tables import (
    brewery_feeds,
    brewery_pages,
    brewery_records,
    brewery_types,
    landing_lines,
    read_table,
    table_path,
)

log = logging.getLogger(__name__)


def _records(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    return brewery_records(spark, root, columns)


def _silver(spark: SparkSession, root: str) -> DataFrame:
    return silver_rows(_records(spark, root))


def _gold(spark: SparkSession, root: str) -> DataFrame:
    return metrics.gold_counts(_silver(spark, root))


def _type_codes(spark: SparkSession, root: str) -> list[str]:
    # The documented lookup: ten rows that do not grow with the data.
    rows = brewery_types(spark, root, ["brewery_type", "sort_order"]).orderBy("sort_order").collect()
    return [r.brewery_type for r in rows]


# ---- counts over silver and gold -------------------------------------------


def group_count(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows per stored (country, state, city, type), NULL a value of its own."""
    return profile.raw_group_count(_records(spark, root, ["country", "state_province", "city", "brewery_type"]))


def multi_key_sort(spark: SparkSession, root: str) -> DataFrame:
    """Gold rows with their 1-based place in binary order of the four keys."""
    ranked = metrics.with_positions(_gold(spark, root))
    return ranked.select("position", "country", "state_province", "city", "brewery_type", "total_breweries")


def gold_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Silver counts at the total, country, state, city and full-key levels."""
    return metrics.gold_rollup(_gold(spark, root))


def country_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per country, one count column per documented type, plus other and total."""
    return metrics.country_type_pivot(_silver(spark, root), _type_codes(spark, root))


def type_share_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Each type's share of a country's distinct breweries."""
    return metrics.type_share_by_country(_silver(spark, root))


def top_cities_per_country(spark: SparkSession, root: str) -> DataFrame:
    """The five cities (dense rank, ties kept) with most distinct breweries per country."""
    return metrics.top_cities_per_country(_silver(spark, root))


def type_rank_per_state(spark: SparkSession, root: str) -> DataFrame:
    """Types ranked by silver rows within each state, with their share."""
    return metrics.type_rank_per_state(_gold(spark, root))


def breweries_without_contact(spark: SparkSession, root: str) -> DataFrame:
    """Silver breweries with neither phone nor website."""
    return metrics.breweries_without_contact(_silver(spark, root))


def conflicting_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids that keep more than one distinct silver row."""
    return metrics.conflicting_ids(_silver(spark, root))


def gold_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per country, silver rows against the gold total: the publish check."""
    silver = _silver(spark, root)
    return metrics.gold_reconciliation(silver, metrics.gold_counts(silver))


def silver_partition_balance(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows, share and suggested file count per country partition."""
    return metrics.partition_balance(_silver(spark, root))


def gold_for_country(spark: SparkSession, root: str, country: str = "Norvania") -> DataFrame:
    """Gold rows of one country, read from the partitioned gold table so that
    only that country's folder is scanned."""
    silver_path, gold_path = scratch_path(spark, "silver"), scratch_path(spark, "gold")
    layers.silver_job(spark, table_path(root, "brewery_records"), silver_path)
    layers.gold_job(spark, silver_path, gold_path)
    return layers.gold_for_country(spark, gold_path, country)


# ---- bronze history profiles -----------------------------------------------


def country_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Raw country spellings and the silver spelling each folds into."""
    return profile.country_spelling_variants(_records(spark, root, ["country"]))


def coordinate_quality(spark: SparkSession, root: str) -> DataFrame:
    """Missing, NaN, zero, out-of-range and usable coordinates per country."""
    return profile.coordinate_quality(_records(spark, root, ["country", "latitude", "longitude"]))


def hot_key_skew_report(spark: SparkSession, root: str) -> DataFrame:
    """Row concentration on (country, state), for planning around hot keys."""
    return profile.hot_key_skew_report(_records(spark, root, ["country", "state_province"]))


def phone_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Phone digits per (id, phone), with ten-digit and international flags."""
    return profile.phone_normalize(_records(spark, root, ["id", "phone"]))


def website_domain_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct breweries and countries per website host."""
    return profile.website_domain_counts(_records(spark, root, ["id", "website_url", "country"]))


def name_token_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of brewery names over distinct (id, name) pairs."""
    return profile.name_token_frequency(_records(spark, root, ["id", "name"]))


def unknown_brewery_types(spark: SparkSession, root: str) -> DataFrame:
    """Raw type codes the documented lookup does not know."""
    return profile.unknown_brewery_types(_records(spark, root, ["id", "brewery_type"]), brewery_types(spark, root))


def first_last_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last landed day, days seen and rows per id."""
    return profile.first_last_seen(_records(spark, root, ["id", "landed_day"]))


def daily_country_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct breweries and rows per landed day and silver country."""
    return profile.daily_country_counts(_records(spark, root, ["landed_day", "country", "id"]))


def new_breweries_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Ids first seen per landed day and the running total."""
    return profile.new_breweries_running_total(_records(spark, root, ["id", "landed_day"]))


def missing_run_days(spark: SparkSession, root: str) -> DataFrame:
    """Calendar days inside the landed span with no rows at all."""
    return profile.missing_run_days(_records(spark, root, ["landed_day"]))


def text_length_profile(spark: SparkSession, root: str) -> DataFrame:
    """Longest values, values over 255 and non-ASCII values per text column."""
    return profile.text_length_profile(_records(spark, root))


def column_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL, blank, NaN and distinct counts per bronze column."""
    return profile.column_null_profile(_records(spark, root))


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact and near repeated bronze rows per landed day."""
    return profile.duplicate_row_report(_records(spark, root))


# ---- history across landed days --------------------------------------------


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Ids added, removed or changed between consecutive landed days."""
    return history.snapshot_diff(_records(spark, root))


def attribute_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each silver column changes between consecutive landed days."""
    return history.attribute_change_counts(_records(spark, root))


def brewery_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Validity-dated versions of name, type, phone and website per id."""
    cols = ["id", "landed_day", "name", "brewery_type", "phone", "website_url"]
    return history.brewery_history_scd2(_records(spark, root, cols))


def type_transitions(spark: SparkSession, root: str) -> DataFrame:
    """Moves of breweries between types, such as planned ones that opened."""
    return history.type_transitions(_records(spark, root, ["id", "landed_day", "brewery_type"]))


def snapshot_volume_check(spark: SparkSession, root: str) -> DataFrame:
    """Landed days on which a country lost over a fifth of its usual breweries."""
    return history.snapshot_volume_check(_records(spark, root, ["id", "landed_day", "country"]))


def removed_breweries(spark: SparkSession, root: str) -> DataFrame:
    """Ids absent from the latest landed day, with their last day and country."""
    return history.removed_breweries(_records(spark, root, ["id", "landed_day", "country"]))


def latest_snapshot_silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver built from the latest landed day only."""
    return history.latest_snapshot_silver(_records(spark, root))


def silver_upsert_merge(spark: SparkSession, root: str) -> DataFrame:
    """The current table after upserting each landed day in order, written
    after every day into a new table under the checkpoint folder."""
    return upsert.upsert_history(spark, _records(spark, root), scratch_path(spark, "current"))


# ---- locations and distances ------------------------------------------------


def _locations(spark: SparkSession, root: str) -> DataFrame:
    return geo.brewery_locations(_records(spark, root, ["id", "landed_day", "latitude", "longitude"]))


def brewery_locations(spark: SparkSession, root: str) -> DataFrame:
    """One usable location per id from its most recent records."""
    return _locations(spark, root)


def geo_grid_density(spark: SparkSession, root: str) -> DataFrame:
    """Located breweries per one-degree cell."""
    return geo.geo_grid_density(_locations(spark, root))


def nearest_brewery(spark: SparkSession, root: str) -> DataFrame:
    """Each located brewery's nearest other located brewery (exact grid search)."""
    return geo.nearest_brewery(_locations(spark, root))


def breweries_within_radius(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of located breweries within 100 metres."""
    return geo.breweries_within_radius(_locations(spark, root))


def impute_coordinates_city_mean(spark: SparkSession, root: str) -> DataFrame:
    """Locations with the place's mean filled in where an id has none."""
    recs = _records(spark, root, ["id", "landed_day", "country", "state_province", "city", "latitude", "longitude"])
    return geo.impute_coordinates_city_mean(recs, geo.brewery_locations(recs))


def coordinate_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Located breweries more than 100 km from their place's centre."""
    recs = _records(spark, root, ["id", "landed_day", "country", "state_province", "city", "latitude", "longitude"])
    return geo.coordinate_outliers(recs, geo.brewery_locations(recs))


def misspelled_cities(spark: SparkSession, root: str) -> DataFrame:
    """City names one or two edits from a commoner city of their country."""
    return spelling.misspelled_cities(_records(spark, root, ["id", "country", "city"]))


def silver_in_map_window(spark: SparkSession, root: str, south: float = 40, north: float = 42, west: float = -97, east: float = -93) -> DataFrame:
    """Silver breweries inside a map window, from a table stored by location."""
    path = scratch_path(spark, "map-silver")
    map_store.write_by_location(_silver(spark, root), path)
    return map_store.in_window(spark, path, south, north, west, east)


def geo_kmeans_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Regional groups of locations by distributed k-means."""
    return geo.geo_kmeans_clusters(_locations(spark, root))



# ---- the API page log -------------------------------------------------------

_LOG_COLUMNS = ["fetch_id", "feed_id", "run_day", "attempt", "page", "status", "body"]


def _pages(spark: SparkSession, root: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return brewery_pages(spark, root, [*_LOG_COLUMNS, *extra])


def run_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per feed run: attempts, landing, landed attempt, records and fetch span."""
    return pagelog.run_outcomes(_pages(spark, root, ("fetched_at",)))


def feed_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """HTTP errors, bad bodies and empty pages per feed."""
    return pagelog.feed_error_rates(_pages(spark, root), brewery_feeds(spark, root))


def api_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """p50/p95/p99 latency per feed and status class."""
    return pagelog.api_latency_percentiles(brewery_pages(spark, root, ["fetch_id", "feed_id", "status", "latency_ms"]))


def late_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Responses logged late per feed and run day."""
    cols = ["fetch_id", "feed_id", "run_day", "fetched_at", "stored_at"]
    return pagelog.late_page_report(brewery_pages(spark, root, cols))


def page_size_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Accepted pages per feed by records on the page, short pages flagged."""
    return pagelog.page_size_histogram(_pages(spark, root), brewery_feeds(spark, root))


def pages_past_stop(spark: SparkSession, root: str) -> DataFrame:
    """Responses fetched beyond each attempt's stop page, per feed."""
    return pagelog.pages_past_stop(_pages(spark, root))


def extraction_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Records landed per second for each landed run."""
    return pagelog.extraction_throughput(_pages(spark, root, ("fetched_at",)))


def page_log_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Attempts whose logged pages skip or repeat page numbers."""
    return pagelog.page_log_gaps(_pages(spark, root))


def landing_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: latest landed run day, latest run day and runs not landed since."""
    return pagelog.landing_freshness(_pages(spark, root), brewery_feeds(spark, root))


def paged_api_scan(spark: SparkSession, root: str) -> DataFrame:
    """The requests a sequential scan would issue, answered from the page log."""
    return pagelog.logged_page_requests(_pages(spark, root), brewery_feeds(spark, root))


def duplicate_records_across_pages(spark: SparkSession, root: str) -> DataFrame:
    """Ids a landed run delivered more than once, with their pages."""
    recs = paging.landing_records(_pages(spark, root))
    return pagelog.duplicate_records_across_pages(recs)


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Delivered records that the bronze history of their day lacks or holds changed."""
    return history.delivery_faults(paging.landing_records(_pages(spark, root)), _records(spark, root))


# ---- landing files ----------------------------------------------------------


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return landing_lines(spark, root)


def corrupt_line_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined landing lines, written to their own table and read back."""
    out = scratch_path(spark, "quarantine")
    write_parquet(landing_files.quarantine(_lines(spark, root)), out)
    return spark.read.parquet(out)


def json_multiline_scan(spark: SparkSession, root: str) -> DataFrame:
    """Whole-document landing files in tolerant mode.  Skipped files are
    written, with their paths, to a report table next to the run's scratch
    output and counted in the log."""
    rows, skipped = landing_files.multiline_scan(_lines(spark, root))
    report = scratch_path(spark, "skipped-files")
    skipped.write.parquet(report)
    n = spark.read.parquet(report).count()
    if n:
        log.warning("skipped %d landing file(s) that are not one JSON array; paths in %s", n, report)
    return rows


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file, missing, extra, quoted and all-null fields."""
    return landing_files.schema_drift(_lines(spark, root))


def bronze_job(spark: SparkSession, root: str) -> DataFrame:
    """Landing files -> bronze Parquet, with unparseable input quarantined."""
    return landing.bronze_job(
        spark, _lines(spark, root), scratch_path(spark, "bronze"), scratch_path(spark, "quarantine")
    )


def bronze_all_fields(spark: SparkSession, root: str) -> DataFrame:
    """Landing files -> bronze with every field, and the fields' inferred types."""
    bronze, rejected = scratch_path(spark, "wide-bronze"), scratch_path(spark, "quarantine")
    return wide_bronze.bronze_all_fields(spark, _lines(spark, root), bronze, rejected)


# ---- storage round trips ----------------------------------------------------


def json_landing_sink(spark: SparkSession, root: str) -> DataFrame:
    """brewery_records written as a JSON Lines snapshot (null fields kept)
    into a new folder, then read back with the table's own schema."""
    records = _records(spark, root)
    out = f"{scratch_path(spark, 'json-snapshot')}/records"
    write_json_lines(records, out)
    return read_json(spark, out, schema=records.schema, multiline=False)


def parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """brewery_records with only five columns read from storage."""
    return read_parquet(spark, table_path(root, "brewery_records"), ["id", "country", "state_province", "city", "brewery_type"])


def partitioned_parquet_scan(spark: SparkSession, root: str) -> DataFrame:
    """silver_job's table read back; country_value comes from folder names
    with a declared string type, NULL for the default partition."""
    out = scratch_path(spark, "silver")
    layers.silver_job(spark, table_path(root, "brewery_records"), out)
    return layers.read_silver(spark, out)


def preview_limit(spark: SparkSession, root: str) -> DataFrame:
    """The first 20 rows in a fixed order, for a quick look."""
    cols = ["id", "country", "state_province", "city", "brewery_type", "landed_day"]
    return preview(_records(spark, root, cols), 20, order_by=["landed_day", "id", "country", "state_province", "city", "brewery_type"])


# ---- refresh jobs -------------------------------------------------------------


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """All four layers rebuilt from the stored page log under a new folder."""
    paths = refresh.LayerPaths.under(scratch_path(spark, "refresh"))
    gold = refresh.full_refresh(spark, _pages(spark, root), paths)
    return gold.select(*GOLD_KEYS, GOLD_COUNT)


def incremental_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold refreshed for a new landed day by rewriting only changed countries."""
    return incremental.incremental_gold(spark, _records(spark, root), scratch_path(spark, "history"), scratch_path(spark, "gold"))


def master_directory(spark: SparkSession, root: str) -> DataFrame:
    """The page log, the landing files and the bronze history merged into one
    best record per brewery."""
    lines = _lines(spark, root)
    captures = [
        landing.run_landing_job(spark, root).withColumn("day", F.col("run_day").cast("date")),
        directory.file_days(bronze_job(spark, root), lines),
        _records(spark, root).withColumn("day", F.col("landed_day")),
    ]
    return directory.master_directory(spark, captures, scratch_path(spark, "directory"))


# ---- sketches and duplicate listings ------------------------------------------


def approx_distinct_ids_per_country(spark: SparkSession, root: str) -> DataFrame:
    """HyperLogLog estimate of distinct ids per country."""
    return sketches.approx_distinct_ids_per_country(_records(spark, root, ["id", "country"]))


def approx_ids_per_state_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily and to-date distinct-id estimates per state from merged sketches."""
    cols = ["id", "landed_day", "country", "state_province"]
    return sketches.approx_ids_per_state_per_day(_records(spark, root, cols))


def near_duplicate_breweries(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of ids whose name, city and country match ignoring case and spacing."""
    return matching.near_duplicate_pairs(_records(spark, root, ["id", "name", "city", "country"]))


def duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of near-duplicate ids."""
    return matching.duplicate_clusters(_records(spark, root, ["id", "name", "city", "country"]))


def frequent_values(spark: SparkSession, root: str) -> DataFrame:
    """Values that fill much of a text column, per landed day and over all days so far."""
    return frequent.frequent_values(_records(spark, root))


# ---- streaming ------------------------------------------------------------------


def _stream_input(spark: SparkSession, root: str, name: str) -> streams.StreamSource:
    """A stored table as a stream: the files in its folder, or its only file."""
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return streams.StreamSource(path, schema)
    return streams.StreamSource(root, schema, glob=f"{name}.parquet")


def stream_dedup_records(spark: SparkSession, root: str) -> DataFrame:
    """Distinct records passed on once as files stream in."""
    src = _stream_input(spark, root, "brewery_records")
    return streams.stream_dedup_records(spark, src, streams.StreamPaths.under(scratch_path(spark, "stream-dedup")))


def stream_gold_counts(spark: SparkSession, root: str) -> DataFrame:
    """Gold counts kept current as records stream in."""
    src = _stream_input(spark, root, "brewery_records")
    return streams.stream_gold_counts(spark, src, streams.StreamPaths.under(scratch_path(spark, "stream-gold")))


def stream_page_landing(spark: SparkSession, root: str) -> DataFrame:
    """Landed records released as page responses stream in."""
    src = _stream_input(spark, root, "brewery_pages")
    return streams.stream_page_landing(spark, src, streams.StreamPaths.under(scratch_path(spark, "stream-landing")))


def _replayed(log: DataFrame, stream: Callable[[streams.StreamSource, streams.StreamPaths], DataFrame], n: int = 4) -> DataFrame:
    """The last result of a stream that is started anew after each of ``n`` deliveries of the log."""
    folder = scratch_path(log.sparkSession, "replay")
    src, paths = streams.StreamSource(f"{folder}/incoming", log.schema), streams.StreamPaths.under(folder)
    for _ in deliveries(log, "stored_at", src.folder, n):
        result = stream(src, paths)
    return result


def stream_page_windows(spark: SparkSession, root: str) -> DataFrame:
    """Hourly per-feed response and error counts over the response stream,
    without responses that were stored too late."""
    pages = _pages(spark, root, ("fetched_at", "stored_at"))
    return _replayed(pages, lambda src, paths: streams.stream_page_windows(spark, src, paths))


def stalled_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs that hadn't reached their last page two hours after their start."""
    pages = _pages(spark, root, ("stored_at",))
    return _replayed(pages, lambda src, paths: stalled.stream_stalled_runs(spark, src, paths))


# ---- models ---------------------------------------------------------------------


def brewery_type_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Predicted types for listings whose type is missing or undocumented."""
    cols = ["id", "name", "website_url", "country", "state_province", "city", "brewery_type"]
    result = learning.brewery_type_classifier(_records(spark, root, cols), brewery_types(spark, root))
    log.info("type classifier held-out accuracy %s on %d listings", result.held_out_accuracy, result.held_out_rows)
    return result.predictions


def duplicate_listing_matcher(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of submitted listings with the probability that they describe one place."""
    listings, reviewed = read_table(spark, root, "brewery_listings"), read_table(spark, root, "listing_pairs")
    result = learning.duplicate_listing_matcher(listings, reviewed)
    log.info("listing matcher held-out accuracy %s on %d pairs", result.held_out_accuracy, result.held_out_rows)
    return result.predictions


def listing_directory(spark: SparkSession, root: str) -> DataFrame:
    """Submitted listings merged into one record per place, stored as a table."""
    merged = places.listing_directory(read_table(spark, root, "brewery_listings"), read_table(spark, root, "listing_pairs"))
    path = scratch_path(spark, "listing-directory")
    write_parquet(merged, path)
    return read_parquet(spark, path)


# ---- SQL statements of the same results (DuckDB), used as test oracles -----

# A round trip through a sink returns the table itself.
RECORDS_ROUND_TRIP_SQL = "SELECT * FROM brewery_records"

PREVIEW_LIMIT_SQL = (
    "SELECT id, country, state_province, city, brewery_type, landed_day FROM brewery_records "
    "ORDER BY landed_day NULLS FIRST, id NULLS FIRST, country NULLS FIRST, state_province NULLS FIRST, "
    "city NULLS FIRST, brewery_type NULLS FIRST LIMIT 20"
)

DELIVERY_AUDIT_SQL = history.delivery_audit_sql(paging.LANDING_RECORDS_SQL)

SILVER_IN_MAP_WINDOW_SQL = (
    f"SELECT {', '.join(map_store.WINDOW_COLUMNS)} FROM ({SILVER_ROWS_SQL}) "
    "WHERE latitude BETWEEN 40 AND 42 AND longitude BETWEEN -97 AND -93"
)
