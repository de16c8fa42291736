"""Streams over tables that are stored as folders of several files."""

import datetime as dt

from hopline.plans import reports
from hopline.spec import BREWERIES

FIELDS = [source for source, _ in BREWERIES.column_map]
RECORD = ", ".join(f"{f} {'double' if f in BREWERIES.numeric_fill_columns else 'string'}" for f in FIELDS)


def _record(**values):
    return tuple(values.get(f) for f in FIELDS)


def _store(spark, path, parts, schema):
    for rows in parts:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _store_records(spark, scratch):
    """Five records, two of them equal, in three files."""
    ale = _record(id="1", country="Austria", city="Graz")
    parts = [ale, _record(id="2", country=" austria", city="Graz")], [_record(id="3"), _record(id="4", country="Peru")], [ale]
    _store(spark, f"{scratch}/brewery_records.parquet", parts, RECORD)


def test_distinct_records(spark, scratch):
    _store_records(spark, scratch)
    assert sorted(r.id for r in reports.stream_dedup_records(spark, scratch).collect()) == ["1", "2", "3", "4"]


def test_gold_counts(spark, scratch):
    _store_records(spark, scratch)
    found = {(r.country, r.city): r.total_breweries for r in reports.stream_gold_counts(spark, scratch).collect()}
    assert found == {("Austria", "Graz"): 2, ("", ""): 1, ("Peru", ""): 1}


def test_page_landing(spark, scratch):
    day, at = dt.date(2026, 3, 1), dt.datetime(2026, 3, 1, 4)
    log = "fetch_id long, feed_id long, run_day date, attempt int, page long, status int, body string, fetched_at timestamp, stored_at timestamp"
    response = lambda page, body: (page, 1, day, 1, page, 200, body, at, at)
    _store(spark, f"{scratch}/brewery_pages.parquet", [[response(1, '[{"id":"a"}]')], [response(2, '[{"id":"b"}]'), response(3, "[]")]], log)
    found = reports.stream_page_landing(spark, scratch).collect()
    assert sorted((r.feed_id, r.run_day, r.page, r.id) for r in found) == [(1, day, 1, "a"), (1, day, 2, "b")]
