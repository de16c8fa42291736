import datetime as dt

from pyspark.sql import functions as F

from hopline.plans import reports
from hopline.streaming import stalled
from hopline.streaming import jobs as streams
from hopline.streaming.replay import deliveries
from tests.oracle import diff

LOG = "fetch_id long, feed_id long, run_day date, attempt int, page long, status int, body string, fetched_at timestamp, stored_at timestamp"


def _at(hour, minute=0, day=1):
    return dt.datetime(2026, 3, day, hour, minute)


def _response(fetch_id, feed_id, stored, body='[{"id":"a"}]', attempt=1, fetched=None, status=200):
    return (fetch_id, feed_id, dt.date(2026, 3, 1), attempt, 1, status, body, fetched or stored, stored)


def _stream_parts(spark, scratch, parts, stream):
    """The stream's result after each part of a log, with a restart in between."""
    src = streams.StreamSource(f"{scratch}/incoming", spark.createDataFrame([], LOG).schema)
    for rows in parts:
        spark.createDataFrame(rows, LOG).write.mode("append").parquet(src.folder)
        yield stream(spark, src, streams.StreamPaths.under(f"{scratch}/stream"))


def test_stalled_runs_equal_a_query_over_the_whole_log(spark, sf0001, sf001):
    for tables in (sf0001, sf001):
        assert diff(reports.stalled_runs(spark, tables), tables, stalled.STALLED_RUNS_SQL) == ""


def test_each_stalled_run_is_reported_once(spark, scratch):
    parts = [
        [
            _response(1, 1, _at(4)),
            _response(1, 1, _at(4)),  # logged twice
            _response(2, 1, _at(4, 5), attempt=2),
            _response(3, 2, _at(5)),
            _response(4, 2, _at(5, 59), "[]"),  # finished in time
        ],
        [_response(5, 3, _at(6), "{}")],  # finished at the deadline itself; nothing is overdue yet
        [_response(6, 4, _at(6, 1))],  # first heard of after its deadline
        [_response(7, 1, _at(7), "[]"), _response(8, 4, _at(8), "[]")],  # too late to withdraw a report
    ]
    found = [
        sorted((r.feed_id, r.attempts, r.responses, r.last_stored) for r in result.collect())
        for result in _stream_parts(spark, scratch, parts, stalled.stream_stalled_runs)
    ]
    first = (1, 2, 2, _at(4, 5))
    assert found == [[], [], [first, (4, 0, 0, None)], [first, (4, 0, 0, None)]]


def test_rows_stored_at_the_same_time_in_two_deliveries_both_count(spark, scratch):
    parts = [[_response(1, 1, _at(5))], [_response(2, 1, _at(5)), _response(1, 1, _at(5))], [_response(3, 9, _at(7), "null")]]
    *_, last = _stream_parts(spark, scratch, parts, stalled.stream_stalled_runs)
    assert {r.feed_id: r.responses for r in last.collect()} == {1: 2, 9: 0}


def test_windows_drop_responses_that_are_stored_too_late(spark, scratch):
    parts = [
        [_response(1, 1, _at(4)), _response(2, 1, _at(9), status=500)],
        [
            _response(3, 1, _at(10), fetched=_at(4, 30)),  # more than two hours behind
            _response(4, 1, _at(10), fetched=_at(8, 30)),  # late, but within the allowance
            _response(5, 1, _at(10), fetched=_at(9, 30)),
        ],
    ]
    *_, last = _stream_parts(spark, scratch, parts, streams.stream_page_windows)
    assert {r.window_start.hour: (r.responses, r.http_errors) for r in last.collect()} == {4: (1, 0), 8: (1, 0), 9: (2, 1)}


def test_deliveries_hold_every_row_in_order(spark, scratch):
    log = spark.createDataFrame([(i, None if i == 7 else i // 3) for i in range(20)], "id int, t int")
    ends, seen = [], 0
    for _ in deliveries(log, "t", f"{scratch}/log", 4):
        rows = spark.read.parquet(f"{scratch}/log")
        assert rows.count() > seen
        seen = rows.count()
        ends.append(rows.agg(F.max("t")).first()[0])
        assert rows.where(F.col("t") <= ends[-1]).count() == log.where(F.col("t") <= ends[-1]).count()
    assert seen == 20 and ends == sorted(set(ends)) and len(ends) == 4
    assert list(deliveries(log.limit(0), "t", f"{scratch}/none", 4)) == [0]
    assert spark.read.parquet(f"{scratch}/none").count() == 0
