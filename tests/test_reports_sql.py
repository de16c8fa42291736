"""Report queries against DuckDB statements of the same results."""

import os

import pytest

from hopline.operators import metrics, profile
from hopline.plans import reports
from tests.oracle import diff

CASES = {
    "group_count": (reports.group_count, profile.RAW_GROUP_COUNT_SQL),
    "multi_key_sort": (reports.multi_key_sort, metrics.MULTI_KEY_SORT_SQL),
    "gold_rollup": (reports.gold_rollup, metrics.GOLD_ROLLUP_SQL),
    "country_type_pivot": (reports.country_type_pivot, metrics.COUNTRY_TYPE_PIVOT_SQL),
    "type_share_by_country": (reports.type_share_by_country, metrics.TYPE_SHARE_BY_COUNTRY_SQL),
    "top_cities_per_country": (reports.top_cities_per_country, metrics.TOP_CITIES_PER_COUNTRY_SQL),
    "type_rank_per_state": (reports.type_rank_per_state, metrics.TYPE_RANK_PER_STATE_SQL),
    "breweries_without_contact": (reports.breweries_without_contact, metrics.BREWERIES_WITHOUT_CONTACT_SQL),
    "conflicting_ids": (reports.conflicting_ids, metrics.CONFLICTING_IDS_SQL),
    "gold_reconciliation": (reports.gold_reconciliation, metrics.GOLD_RECONCILIATION_SQL),
    "gold_for_country": (reports.gold_for_country, metrics.GOLD_FOR_COUNTRY_SQL),
    "silver_partition_balance": (reports.silver_partition_balance, metrics.PARTITION_BALANCE_SQL),
    "country_spelling_variants": (reports.country_spelling_variants, profile.COUNTRY_SPELLING_VARIANTS_SQL),
    "coordinate_quality": (reports.coordinate_quality, profile.COORDINATE_QUALITY_SQL),
    "hot_key_skew_report": (reports.hot_key_skew_report, profile.HOT_KEY_SKEW_REPORT_SQL),
    "phone_normalize": (reports.phone_normalize, profile.PHONE_NORMALIZE_SQL),
    "website_domain_counts": (reports.website_domain_counts, profile.WEBSITE_DOMAIN_COUNTS_SQL),
    "name_token_frequency": (reports.name_token_frequency, profile.NAME_TOKEN_FREQUENCY_SQL),
    "unknown_brewery_types": (reports.unknown_brewery_types, profile.UNKNOWN_BREWERY_TYPES_SQL),
    "first_last_seen": (reports.first_last_seen, profile.FIRST_LAST_SEEN_SQL),
    "daily_country_counts": (reports.daily_country_counts, profile.DAILY_COUNTRY_COUNTS_SQL),
    "new_breweries_running_total": (reports.new_breweries_running_total, profile.NEW_BREWERIES_RUNNING_TOTAL_SQL),
    "missing_run_days": (reports.missing_run_days, profile.MISSING_RUN_DAYS_SQL),
    "text_length_profile": (reports.text_length_profile, profile.TEXT_LENGTH_PROFILE_SQL),
    "duplicate_row_report": (reports.duplicate_row_report, profile.DUPLICATE_ROW_REPORT_SQL),
    "delivery_audit": (reports.delivery_audit, reports.DELIVERY_AUDIT_SQL),
    "silver_in_map_window": (reports.silver_in_map_window, reports.SILVER_IN_MAP_WINDOW_SQL),
    "column_null_profile": (reports.column_null_profile, profile.COLUMN_NULL_PROFILE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, which):
    root = os.path.join(data_dir, which)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    run, sql = CASES[name]
    assert diff(run(spark, root), root, sql) == ""
