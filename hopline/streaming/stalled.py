"""Runs of the page log that haven't reached their last page in time."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from hopline import session as S
from hopline.functions import json as J
from hopline.operators.paging import RUN_KEY
from hopline.streaming.jobs import StreamPaths, StreamSource, file_stream, run_to_end

_REPORT = "feed_id long, run_day date, deadline timestamp, attempts int, responses long, last_stored timestamp"
_REPORT_MICROS = "feed_id long, run_day date, deadline long, attempts int, responses long, last_stored long"
_STATE = "settled boolean, attempts array<int>, responses long, last_stored long"


def _watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in new responses of one run, or its timer; yield its report once it is stalled.

    A settled run has finished in time or been reported.  It is remembered, as
    responses may still arrive long after."""
    feed_id, run_day, deadline = int(key[0]), key[1], int(key[2])
    settled, attempts, responses, last = state.get if state.exists else (False, [], 0, None)
    attempts = set(attempts or [])
    for batch in batches:
        in_time = batch[batch["stored"] <= deadline]
        if settled or in_time.empty:
            continue
        settled = bool(in_time["stops"].any())
        attempts |= set(in_time["attempt"].tolist())
        responses += len(in_time)
        last = max(last or 0, int(in_time["stored"].max()))
    # All that was stored up to the watermark has been seen.
    overdue = state.hasTimedOut or deadline // 1000 < state.getCurrentWatermarkMs()
    if overdue and not settled:
        yield pd.DataFrame(
            {
                "feed_id": [feed_id],
                "run_day": [run_day],
                "deadline": [deadline],
                "attempts": [len(attempts)],
                "responses": [responses],
                "last_stored": pd.array([last], dtype="Int64"),
            }
        )
    settled = settled or overdue
    state.update((settled, [] if settled else sorted(attempts), responses, last))
    if not settled:
        state.setTimeoutTimestamp(deadline // 1000)


def stream_stalled_runs(
    spark: SparkSession, src: StreamSource, paths: StreamPaths, start_hour: int = 4, allowed_minutes: int = 120
) -> DataFrame:
    """Report each run without a last page ``allowed_minutes`` after its start at
    ``start_hour`` UTC on its day, exactly once.

    Responses must arrive in the order of ``stored_at``, which is the stream's
    clock: a run is reported when something stored after its deadline shows up.
    ``attempts``, ``responses`` and ``last_stored`` tell what had been stored by
    then; copies of a response count once.  A last page that comes later doesn't
    withdraw the report.

    Each run keeps a small state with a timer in the checkpoint, so a restart
    neither loses nor repeats a report."""
    deadline = F.unix_date("run_day").cast("long") * 86_400_000_000 + (start_hour * 60 + allowed_minutes) * 60_000_000
    responses = file_stream(spark, src).select(
        *RUN_KEY,
        "attempt",
        "fetch_id",
        F.unix_micros("stored_at").alias("stored"),
        ((F.col("status") == 200) & (J.body_kind(F.col("body")) == J.EMPTY)).alias("stops"),
        deadline.alias("deadline"),
        # A millisecond ahead of a watermark that lags by one: the watermark is then the
        # latest storing time, yet rows stored at that very time aren't late.
        (F.col("stored_at") + F.expr("INTERVAL 0.001 SECOND")).alias("clock"),
    )
    unique = responses.withWatermark("clock", "1 millisecond").dropDuplicatesWithinWatermark(["fetch_id"])
    reports = unique.groupBy("feed_id", "run_day", "deadline").applyInPandasWithState(
        _watch, _REPORT_MICROS, _STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    query = (
        reports.withColumns({c: F.timestamp_micros(c) for c in ("deadline", "last_stored")})
        .writeStream.format("parquet")
        .option("path", paths.output)
        .option("checkpointLocation", paths.checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    if not S.path_exists(spark, paths.output):
        return spark.createDataFrame([], _REPORT)
    return spark.read.schema(_REPORT).parquet(paths.output)


# The same result over the whole log at once, with the usual times (DuckDB), used as a test oracle.
STALLED_RUNS_SQL = """
WITH f AS (SELECT DISTINCT * FROM brewery_pages),
r AS (SELECT DISTINCT feed_id, run_day, run_day + INTERVAL 6 HOUR AS deadline FROM f),
t AS (SELECT r.*, f.attempt, f.fetch_id, f.stored_at,
        f.status = 200 AND json_valid(f.body) AND trim(f.body) IN ('[]', '{}', 'null') AS stops
      FROM r LEFT JOIN f ON f.feed_id = r.feed_id AND f.run_day = r.run_day AND f.stored_at <= r.deadline)
SELECT feed_id, run_day, deadline, count(DISTINCT attempt) AS attempts, count(DISTINCT fetch_id) AS responses,
       max(stored_at) AS last_stored FROM t
WHERE deadline < (SELECT max(stored_at) FROM f)
GROUP BY ALL HAVING NOT coalesce(bool_or(stops), false)
"""
