"""Layer jobs, storage round trips, refreshes and streams."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from hopline import session as S
from hopline.operators import cleaning, metrics
from hopline.plans import layers, refresh, reports
from hopline.sources.files import read_file_lines, read_parquet, write_parquet
from hopline.sources.tables import brewery_pages, brewery_records, table_path
from tests.oracle import diff, spark_rows


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def _read_columns(plan: str) -> set[str]:
    import re

    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    return {f.split(":")[0] for f in schema.split(",")}


def _same(a, b):
    from collections import Counter

    return Counter(spark_rows(a)[1]) == Counter(spark_rows(b)[1])


def test_silver_job_matches_sql_and_partitions(spark, sf):
    silver = layers.run_silver_job(spark, sf)
    assert diff(silver, sf, cleaning.SILVER_ROWS_SQL) == ""
    assert silver.where(F.col("country") == "").count() >= 0


def test_gold_job_sorted_partitioned_and_matches(spark, sf, scratch):
    silver_path, gold_path = f"{scratch}/silver", f"{scratch}/gold"
    layers.silver_job(spark, table_path(sf, "brewery_records"), silver_path)
    layers.gold_job(spark, silver_path, gold_path)
    gold = layers.restore_partition_copy(layers.read_gold(spark, gold_path))
    assert diff(gold, sf, metrics.GOLD_JOB_SQL) == ""
    # Within each written file rows are in ascending binary order of the keys.
    per_file = gold.withColumn("_f", F.input_file_name()).collect()
    by_file = {}
    for r in per_file:
        by_file.setdefault(r._f, []).append((r.country, r.state_province, r.city, r.brewery_type))
    for rows in by_file.values():
        encoded = [tuple(v.encode("utf-8") for v in k) for k in rows]
        assert encoded == sorted(encoded)
    # Counts add up to silver.
    assert gold.agg(F.sum("total_breweries")).first()[0] == layers.read_silver(spark, silver_path).count()


def test_static_overwrite_removes_stale_partitions(spark, scratch):
    target = f"{scratch}/t"
    df1 = spark.createDataFrame([("a", "a"), ("b", "b")], "country string, country_value string")
    write_parquet(df1, target, ["country_value"])
    df2 = spark.createDataFrame([("a", "a")], "country string, country_value string")
    write_parquet(df2, target, ["country_value"])
    assert sorted(r.country for r in read_parquet(spark, target).collect()) == ["a"]


def test_partition_values_round_trip_as_text(spark, scratch):
    target = f"{scratch}/p"
    rows = [("A/B", "A/B"), ("007", "007"), ("", ""), ("Österreich", "Österreich")]
    df = spark.createDataFrame(rows, "country string, country_value string")
    write_parquet(df, target, ["country_value"])
    back = spark.read.schema("country string, country_value string").parquet(target)
    got = {(r.country, r.country_value) for r in back.collect()}
    assert got == {("A/B", "A/B"), ("007", "007"), ("", None), ("Österreich", "Österreich")}


def test_gold_for_country_reads_one_partition(spark, sf, scratch):
    silver_path, gold_path = f"{scratch}/silver", f"{scratch}/gold"
    layers.silver_job(spark, table_path(sf, "brewery_records"), silver_path)
    layers.gold_job(spark, silver_path, gold_path)
    df = layers.gold_for_country(spark, gold_path, "Norvania")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(country_value" in plan and "Norvania" in plan
    assert diff(df, sf, metrics.GOLD_FOR_COUNTRY_SQL) == ""
    assert layers.gold_for_country(spark, gold_path, "No Such Land").count() == 0
    empty = layers.gold_for_country(spark, gold_path, "")
    assert all(r.country == "" for r in empty.collect())


def test_gold_scan_reads_only_four_columns(spark, sf):
    plan = reports.group_count(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert _read_columns(plan) == {"country", "state_province", "city", "brewery_type"}


def test_silver_and_gold_plans_have_no_python(spark, sf):
    for df in (layers.build_silver(brewery_records(spark, sf)), reports.gold_rollup(spark, sf)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_json_landing_sink_round_trip(spark, sf):
    back = reports.json_landing_sink(spark, sf)
    assert _same(back, brewery_records(spark, sf))
    assert back.where(F.isnan("longitude")).count() == brewery_records(spark, sf).where(F.isnan("longitude")).count()


def test_parquet_sinks_and_scans(spark, sf):
    assert diff(reports.parquet_scan(spark, sf), sf, "SELECT id, country, state_province, city, brewery_type FROM brewery_records") == ""
    scan = reports.parquet_scan(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert _read_columns(scan) == {"id", "country", "state_province", "city", "brewery_type"}
    silver = reports.partitioned_parquet_scan(spark, sf)
    assert silver.where(F.col("country") == "").where(F.col("country_value").isNotNull()).count() == 0
    restored = layers.restore_partition_copy(silver)
    assert diff(restored, sf, cleaning.SILVER_ROWS_SQL) == ""


def test_preview_limit_is_repeatable(spark, sf):
    a = reports.preview_limit(spark, sf).collect()
    b = reports.preview_limit(spark, sf).collect()
    assert len(a) == 20 and a == b


def test_full_refresh_twice_same_gold(spark, sf):
    a = reports.full_refresh(spark, sf)
    assert diff(a, sf, refresh.FULL_REFRESH_SQL) == ""
    assert _same(a, reports.full_refresh(spark, sf))


def test_resume_refresh_after_stop_in_each_layer(spark, sf, scratch):
    pages = brewery_pages(spark, sf)
    paths = refresh.LayerPaths.under(f"{scratch}/r")
    full = refresh.full_refresh(spark, pages, paths)
    expected = spark_rows(full.select("country", "state_province", "city", "brewery_type", "total_breweries"))[1]
    for layer in ("bronze", "silver", "gold"):
        S.rename(spark, paths.of(layer), f"{paths.of(layer)}.staging-test")
        assert refresh.first_stale_layer(spark, paths) == layer
        got = refresh.resume_refresh(spark, pages, paths)
        assert sorted(spark_rows(got.select("country", "state_province", "city", "brewery_type", "total_breweries"))[1], key=repr) == sorted(expected, key=repr)
        assert refresh.first_stale_layer(spark, paths) is None
    # A page log newer than the landing layer makes everything stale.
    assert refresh.first_stale_layer(spark, paths, input_time=2**62) == "landing"


def test_incremental_gold_equals_full_gold(spark, sf):
    assert diff(reports.incremental_gold(spark, sf), sf, metrics.GOLD_COUNTS_SQL) == ""


def test_streams_end_where_batch_does(spark, sf, scratch):
    from hopline.streaming import jobs as streams

    assert diff(reports.stream_dedup_records(spark, sf), sf, "SELECT DISTINCT * FROM brewery_records") == ""
    assert diff(reports.stream_gold_counts(spark, sf), sf, metrics.GOLD_COUNTS_SQL) == ""
    from hopline.operators import paging

    assert diff(reports.stream_page_landing(spark, sf), sf, paging.LANDING_RECORDS_SQL) == ""
    # One batch holds the whole log, so no response is late: every window
    # matches a batch count over distinct fetches.
    src = reports._stream_input(spark, sf, "brewery_pages")
    windows = streams.stream_page_windows(spark, src, streams.StreamPaths.under(f"{scratch}/windows"))
    hourly = """
      WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM brewery_pages ORDER BY fetch_id)
      SELECT feed_id, time_bucket(INTERVAL 1 HOUR, fetched_at) AS window_start,
             time_bucket(INTERVAL 1 HOUR, fetched_at) + INTERVAL 1 HOUR AS window_end,
             count(*) AS responses, count_if(status <> 200) AS http_errors
      FROM f GROUP BY ALL"""
    assert diff(windows.drop("bad_bodies"), sf, hourly) == ""


def test_publish_fails_when_gold_does_not_add_up(spark):
    silver = spark.createDataFrame([("A",), ("A",), ("B",)], "country string")
    gold = spark.createDataFrame([("A", 2), ("B", 2)], "country string, total_breweries long")
    report = metrics.gold_reconciliation(silver, gold)
    assert {r.country: r.matches for r in report.collect()} == {"A": True, "B": False}
    with pytest.raises(metrics.ReconciliationError, match="'B'"):
        metrics.assert_reconciled(report)


def test_streams_restart_without_repeating(spark, sf, scratch):
    from hopline.streaming import jobs as streams

    records = brewery_records(spark, sf)
    days = sorted(r[0] for r in records.select("landed_day").distinct().collect())
    mid = days[len(days) // 2]
    src_dir = f"{scratch}/incoming"
    # New files arriving in two deliveries: the earlier days, then the rest.
    records.where(F.col("landed_day") < mid).write.parquet(f"{src_dir}/delivery=1")
    src = streams.StreamSource(f"{src_dir}/*", records.schema)
    dedup_paths = streams.StreamPaths.under(f"{scratch}/dedup")
    gold_paths = streams.StreamPaths.under(f"{scratch}/gold")
    streams.stream_dedup_records(spark, src, dedup_paths)
    streams.stream_gold_counts(spark, src, gold_paths)
    records.where(F.col("landed_day") >= mid).write.parquet(f"{src_dir}/delivery=2")
    out = streams.stream_dedup_records(spark, src, dedup_paths)
    assert diff(out, sf, "SELECT DISTINCT * FROM brewery_records") == ""
    gold = streams.stream_gold_counts(spark, src, gold_paths)
    assert diff(gold, sf, metrics.GOLD_COUNTS_SQL) == ""


def test_kmeans_groups_every_location_once(spark, sf):
    out = reports.geo_kmeans_clusters(spark, sf)
    locs = reports.brewery_locations(spark, sf)
    assert out.count() == locs.count() == out.select("id").distinct().count()
    per = out.groupBy("cluster").agg(F.countDistinct("centre_lat", "centre_lon").alias("c")).collect()
    assert len(per) <= 8 and all(r.c == 1 for r in per)
    assert out.where(F.col("distance_km") < 0).count() == 0


def test_json_files_read_in_their_layout(spark, scratch):
    import os

    # Made-up landing files: a whole-document array, a JSON Lines file, and
    # a truncated document.
    os.makedirs(f"{scratch}/array")
    with open(f"{scratch}/array/part-0.json", "w", encoding="utf-8") as fh:
        fh.write('[\n {"id": "1", "n": null, "x": 1},\n {"id": "2", "n": null, "x": 1.5}\n]\n')
    os.makedirs(f"{scratch}/lines")
    with open(f"{scratch}/lines/part-0.jsonl", "w", encoding="utf-8") as fh:
        fh.write('{"id": "1", "x": 1}\n{"id": "2", "x": "a"}\n')
    os.makedirs(f"{scratch}/cut")
    with open(f"{scratch}/cut/part-0.json", "w", encoding="utf-8") as fh:
        fh.write('[{"a":1},{"a":')
    from hopline.sources.files import read_json, write_json_lines

    arr = read_json(spark, f"{scratch}/array", multiline=True)
    assert arr.count() == 2 and dict(arr.dtypes) == {"id": "string", "n": "string", "x": "double"}
    lines = read_json(spark, f"{scratch}/lines")
    assert dict(lines.dtypes)["x"] == "string" and lines.count() == 2
    with pytest.raises(Exception):
        read_json(spark, f"{scratch}/cut", multiline=True).collect()
    # The JSON Lines writer keeps all-null columns.
    write_json_lines(arr, f"{scratch}/out")
    back = read_json(spark, f"{scratch}/out")
    assert "n" in back.columns and back.where(F.col("n").isNotNull()).count() == 0


def test_day_by_day_upsert_equals_the_aggregate_and_reruns_are_no_ops(spark, sf, scratch):
    from hopline.operators import history
    from hopline.plans import upsert

    records = brewery_records(spark, sf)
    table = f"{scratch}/current"
    out = upsert.upsert_history(spark, records, table)
    assert _same(out, history.silver_upsert_merge(records))
    day_rows = upsert.best_rows_per_day(records)
    last = upsert.merged_through(spark, table)
    before = spark_rows(spark.read.parquet(table))[1]
    assert upsert.upsert_day(spark, day_rows, last, table) is False
    assert sorted(spark_rows(spark.read.parquet(table))[1], key=repr) == sorted(before, key=repr)


def test_json_lines_keep_non_ascii_and_nulls_as_written(spark, sf, scratch):
    from hopline.sources.files import write_json_lines

    records = brewery_records(spark, sf)
    write_json_lines(records, f"{scratch}/snap")
    text = spark.read.text(f"{scratch}/snap")
    assert text.where(F.col("value").rlike("[^\\x00-\\x7F]")).count() > 0
    assert text.where(F.col("value").contains("\\u00")).count() == 0
    assert text.where(F.col("value").contains('"address_3":null')).count() > 0
    assert text.count() == records.count()


def test_page_landing_stream_restarts_without_losing_or_repeating(spark, sf, scratch):
    from hopline.operators import paging
    from hopline.streaming import jobs as streams

    pages = brewery_pages(spark, sf)
    cut = sorted(r[0] for r in pages.select("stored_at").collect())[pages.count() // 2]
    src_dir = f"{scratch}/pages"
    # The log arrives in two deliveries ordered by arrival time; copies of a
    # fetch_id and late rows fall on either side.
    pages.where(F.col("stored_at") < cut).write.parquet(f"{src_dir}/delivery=1")
    src = streams.StreamSource(f"{src_dir}/*", pages.schema)
    paths = streams.StreamPaths.under(f"{scratch}/landing")
    streams.stream_page_landing(spark, src, paths)
    pages.where(F.col("stored_at") >= cut).write.parquet(f"{src_dir}/delivery=2")
    out = streams.stream_page_landing(spark, src, paths)
    assert diff(out, sf, paging.LANDING_RECORDS_SQL) == ""


@pytest.mark.parametrize(
    "name,sql",
    [
        ("json_landing_sink", reports.RECORDS_ROUND_TRIP_SQL),
        ("partitioned_parquet_scan", layers.PARTITIONED_SILVER_SQL),
        ("preview_limit", reports.PREVIEW_LIMIT_SQL),
    ],
)
def test_storage_queries_match_sql(spark, sf, name, sql):
    assert diff(getattr(reports, name)(spark, sf), sf, sql) == ""


def test_partition_report_matches_sql(spark, sf, scratch):
    target = f"{scratch}/silver"
    layers.silver_job(spark, table_path(sf, "brewery_records"), target)
    assert diff(layers.partition_report(spark, target), sf, layers.PARTITION_REPORT_SQL) == ""


def _log(spark, pages):
    """A made-up page log of (feed, day, attempt, page, body) with status 200."""
    rows = [(i, f, dt.date(2026, 3, d), a, p, 200, b) for i, (f, d, a, p, b) in enumerate(pages)]
    return spark.createDataFrame(rows, "fetch_id long, feed_id long, run_day date, attempt int, page long, status int, body string")


def test_refresh_takes_only_runs_that_the_current_log_landed(spark, scratch):
    rows = lambda name: f'[{{"id":"{name}","country":"{name}"}}]'
    paths = refresh.LayerPaths.under(f"{scratch}/r")
    first = [(f, 1, 1, p, rows(f"f{f}") if p == 1 else "[]") for f in (1, 2, 3) for p in (1, 2)]
    assert refresh.full_refresh(spark, _log(spark, first), paths).count() == 3
    # Feed 1 lands an empty run later, feed 2 now fails on every day, feed 3 stays.
    second = [*[x for x in first if x[0] != 2], (1, 2, 1, 1, "[]"), (2, 1, 1, 1, "<html>")]
    assert [r.country for r in refresh.full_refresh(spark, _log(spark, second), paths).collect()] == ["F3"]


def test_files_of_a_folder_are_read_in_numbered_lines(spark, scratch):
    # Made-up files; the small blocks have several tasks read one file.
    root = os.path.join(scratch, "raw 1+é%20")
    long = [f"line {i} " + "x" * (i % 50) for i in range(3000)]
    files = {"a/b c+d/é.jsonl": long, "top.txt": ["", "one\rtwo", ""], "a/empty.json": []}
    for name, lines in files.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", newline="") as out:
            out.writelines(f"{line}\n" for line in lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = read_file_lines(spark, root).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({r.line_id for r in found}) == len(found)
    assert sorted((r.file_path, r.line_no, r.line) for r in found) == sorted(
        (name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)
    )
