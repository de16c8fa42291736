"""Reports over the API page log (``brewery_pages``).

They share one narrow projection of the log: per fetch_id the attempt key,
page, status, timestamps and two facts derived JVM-side from the body (its
kind and its element count).  Bodies are parsed once per report and then
dropped, so every shuffle below moves a few dozen bytes per response.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.functions import json as J
from hopline.operators.paging import (
    PAGE_CUTOFF_CTES_SQL,
    LANDING_RECORDS_SQL,
    PAGE_FACTS_SQL,
    ATTEMPT_KEY,
    RUN_KEY,
    accepted_pages,
    attempt_pages,
    landed_attempts,
    page_cutoff,
    page_url,
    unique_fetches,
)


def log_facts(pages_log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per fetch_id with the body reduced to kind and element count."""
    return unique_fetches(
        pages_log.select(
            "fetch_id",
            *ATTEMPT_KEY,
            "page",
            "status",
            *extra,
            J.body_kind(F.col("body")).alias("kind"),
            J.element_count(F.col("body")).alias("elements"),
        )
    )


def run_outcomes(pages_log: DataFrame) -> DataFrame:
    """Per run: attempts, whether and on which attempt it landed, landed
    records, failed attempts and the fetch time span."""
    facts = log_facts(pages_log, ("fetched_at",))
    per_page = attempt_pages(facts)
    cutoff = page_cutoff(per_page)
    landed = landed_attempts(cutoff)
    records = (
        accepted_pages(per_page, landed).groupBy(*RUN_KEY).agg(F.sum("elements").cast("bigint").alias("records"))
    )
    attempts = cutoff.groupBy(*RUN_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        F.count_if(F.col("outcome") != "ok").cast("int").alias("failed_attempts"),
    )
    span = facts.groupBy(*RUN_KEY).agg(F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))
    return (
        attempts.join(span, RUN_KEY)
        .join(landed.select(*RUN_KEY, F.col("attempt").alias("landed_attempt")), RUN_KEY, "left")
        .join(records, RUN_KEY, "left")
        .select(
            *RUN_KEY,
            "attempts",
            F.col("landed_attempt").isNotNull().alias("landed"),
            "landed_attempt",
            F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
            "failed_attempts",
            "first_fetch",
            "last_fetch",
        )
    )


def feed_error_rates(pages_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: responses, HTTP errors, bad 200 bodies, empty pages and the
    error share.  Feeds without responses appear with zeros."""
    facts = log_facts(pages_log)
    ok = F.col("status") == 200
    per = facts.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(~ok).alias("http_errors"),
        F.count_if(ok & F.col("kind").isin(J.INVALID, J.OBJECT)).alias("bad_bodies"),
        F.count_if(ok & (F.col("kind") == J.EMPTY)).alias("empty_pages"),
    )
    out = feeds.select("feed_id", "feed_name").join(per, "feed_id", "left")
    zero = F.lit(0).cast("bigint")
    cols = {c: F.coalesce(c, zero).alias(c) for c in ("responses", "http_errors", "bad_bodies", "empty_pages")}
    return out.select("feed_id", "feed_name", *cols.values()).withColumn(
        "error_share",
        F.when(F.col("responses") > 0, (F.col("http_errors") + F.col("bad_bodies")) / F.col("responses")),
    )


def api_latency_percentiles(pages_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p95/p99 latency per feed and status class.  ``percentile_approx``
    keeps a mergeable quantile summary per group (partial aggregation), with
    rank error at most responses / ``accuracy``."""
    lat = unique_fetches(pages_log.select("fetch_id", "feed_id", "status", "latency_ms")).where(
        F.col("latency_ms").isNotNull()
    )
    cls = F.when(F.col("status") == 200, F.lit("ok")).otherwise(F.lit("error")).alias("status_class")
    per = lat.groupBy("feed_id", cls).agg(
        F.count(F.lit(1)).alias("responses"),
        F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy).alias("p"),
    )
    return per.select(
        "feed_id",
        "status_class",
        "responses",
        F.col("p")[0].cast("int").alias("p50"),
        F.col("p")[1].cast("int").alias("p95"),
        F.col("p")[2].cast("int").alias("p99"),
    )


def late_page_report(pages_log: DataFrame, late_after_s: int = 3600) -> DataFrame:
    """Per run day: responses, those logged over an hour late, the longest
    delay, and those logged after 04:00 of the next day."""
    rows = unique_fetches(pages_log.select("fetch_id", "feed_id", "run_day", "fetched_at", "stored_at"))
    delay = F.unix_micros("stored_at") - F.unix_micros("fetched_at")
    # 04:00 UTC of the day after run_day, in epoch microseconds, so the
    # session's time zone plays no part.
    next_run = (F.unix_date("run_day").cast("bigint") + 1) * 86_400_000_000 + 4 * 3_600_000_000
    return rows.groupBy("feed_id", "run_day").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(delay > late_after_s * 1_000_000).alias("late"),
        F.floor(F.max(delay) / 1_000_000).cast("bigint").alias("max_delay_s"),
        F.count_if(F.unix_micros("stored_at") > next_run).alias("late_after_next_run"),
    )


def page_size_histogram(pages_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Accepted pages per feed and record count, flagging short pages."""
    per_page = attempt_pages(log_facts(pages_log))
    accepted = accepted_pages(per_page, landed_attempts(page_cutoff(per_page)))
    hist = accepted.groupBy("feed_id", F.col("elements").cast("int").alias("records_on_page")).agg(
        F.count(F.lit(1)).alias("pages")
    )
    return hist.join(feeds.select("feed_id", "per_page"), "feed_id", "left").select(
        "feed_id", "records_on_page", "pages", (F.col("records_on_page") < F.col("per_page")).alias("short")
    )


def pages_past_stop(pages_log: DataFrame) -> DataFrame:
    """Per feed: responses beyond their attempt's stop page, the array
    elements they carried and how many were errors."""
    facts = log_facts(pages_log)
    stops = page_cutoff(attempt_pages(facts)).where(F.col("stop_page").isNotNull()).select(*ATTEMPT_KEY, "stop_page")
    past = facts.join(stops, ATTEMPT_KEY).where(F.col("page") > F.col("stop_page"))
    per = past.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("past_stop"),
        F.coalesce(F.sum("elements"), F.lit(0)).cast("bigint").alias("past_stop_records"),
        F.count_if(F.col("status") != 200).alias("past_stop_errors"),
    )
    feeds_seen = facts.select("feed_id").distinct()
    zero = F.lit(0).cast("bigint")
    return feeds_seen.join(per, "feed_id", "left").select(
        "feed_id",
        F.coalesce("past_stop", zero).alias("past_stop"),
        F.coalesce("past_stop_records", zero).alias("past_stop_records"),
        F.coalesce("past_stop_errors", zero).alias("past_stop_errors"),
    )


def extraction_throughput(pages_log: DataFrame) -> DataFrame:
    """Per landed run: records, requests up to and including the stop page,
    the fetch time span and records per second."""
    per_page = attempt_pages_with_time(log_facts(pages_log, ("fetched_at",)))
    landed = landed_attempts(page_cutoff(per_page.drop("fetched_at")))
    used = per_page.join(landed, ATTEMPT_KEY).where(F.col("page") <= F.col("stop_page"))
    agg = used.groupBy(*RUN_KEY).agg(
        F.sum(F.when(F.col("page") < F.col("stop_page"), F.col("elements"))).cast("bigint").alias("records"),
        F.count(F.lit(1)).alias("requests"),
        ((F.unix_micros(F.max("fetched_at")) - F.unix_micros(F.min("fetched_at"))) / 1e6).alias("seconds"),
    )
    return agg.select(
        *RUN_KEY,
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        "requests",
        "seconds",
        F.when(F.col("seconds") > 0, F.coalesce("records", F.lit(0)) / F.col("seconds")).alias("records_per_s"),
    )


def attempt_pages_with_time(facts: DataFrame) -> DataFrame:
    """Like ``attempt_pages`` but keeping the chosen response's fetch time."""
    first = F.min(F.struct("fetch_id", "status", "kind", "elements", "fetched_at")).alias("r")
    return facts.groupBy(*ATTEMPT_KEY, "page").agg(first).select(
        *ATTEMPT_KEY, "page", "r.fetch_id", "r.status", "r.kind", "r.elements", "r.fetched_at"
    )


def page_log_gaps(pages_log: DataFrame) -> DataFrame:
    """Attempts whose logged pages up to the top page skip or repeat numbers."""
    facts = log_facts(pages_log)
    ends = (F.col("status") != 200) | (F.col("kind") == J.EMPTY)
    tops = facts.groupBy(*ATTEMPT_KEY).agg(
        F.coalesce(F.min(F.when(ends, F.col("page"))), F.max("page")).alias("top")
    )
    logged = facts.groupBy(*ATTEMPT_KEY, "page").agg(F.count(F.lit(1)).alias("n"))
    expected = tops.select(*ATTEMPT_KEY, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("top"))).alias("page"))
    missing = (
        expected.join(logged, [*ATTEMPT_KEY, "page"], "left_anti")
        .groupBy(*ATTEMPT_KEY)
        .agg(F.array_sort(F.collect_list("page")).alias("missing_pages"))
    )
    repeated = (
        logged.join(tops, ATTEMPT_KEY)
        .where((F.col("n") > 1) & (F.col("page") <= F.col("top")) & (F.col("page") >= 1))
        .groupBy(*ATTEMPT_KEY)
        .agg(F.array_sort(F.collect_list("page")).alias("repeated_pages"))
    )
    empty = F.array().cast("array<bigint>")
    return missing.join(repeated, ATTEMPT_KEY, "full_outer").select(
        *ATTEMPT_KEY,
        F.coalesce("missing_pages", empty).alias("missing_pages"),
        F.coalesce("repeated_pages", empty).alias("repeated_pages"),
    )


def logged_page_requests(pages_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """The requests a sequential scan of each logged attempt would issue, with
    the log answering for the API: pages 1 up to and including the first page
    that stops the scan.  A page absent from the log answers 404 with an
    empty body, which also stops the scan."""
    keyed = pages_log.select("fetch_id", *ATTEMPT_KEY, "page", "status", "body")
    per_page = attempt_pages(log_facts(keyed))
    cut = page_cutoff(per_page)
    last = cut.select(*ATTEMPT_KEY, F.coalesce("stop_page", F.col("kept_pages") + 1).alias("last_page"))
    requests = last.select(*ATTEMPT_KEY, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("last_page"))).alias("page"))
    answered = requests.join(per_page.select(*ATTEMPT_KEY, "page", "fetch_id"), [*ATTEMPT_KEY, "page"], "left")
    bodies = unique_fetches(keyed.select("fetch_id", "status", "body"))
    with_body = answered.join(bodies, "fetch_id", "left")
    url = page_url(F.col("url_template"), F.col("page"), F.col("per_page"))
    return with_body.join(feeds.select("feed_id", "url_template", "per_page"), "feed_id", "left").select(
        *ATTEMPT_KEY,
        "page",
        url.alias("url"),
        F.coalesce("status", F.lit(404)).cast("int").alias("status"),
        F.coalesce("body", F.lit("")).alias("body"),
    )


def duplicate_records_across_pages(landed: DataFrame) -> DataFrame:
    """Ids a landed run delivered more than once, with the pages holding them."""
    return (
        landed.where(F.col("id").isNotNull())
        .groupBy(*RUN_KEY, "id")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("page")).alias("pages"))
        .where(F.col("copies") > 1)
    )


# ---- SQL statements of the same results (DuckDB), used as test oracles -----

LANDED_CTES_SQL = PAGE_CUTOFF_CTES_SQL + """,
landed AS (SELECT feed_id, run_day, max(attempt) AS attempt FROM cut WHERE outcome = 'ok' GROUP BY ALL),
acc AS (
  SELECT pf.* FROM pf JOIN landed USING (feed_id, run_day, attempt)
  JOIN cut USING (feed_id, run_day, attempt) WHERE pf.page < cut.stop_page)
"""

RUN_OUTCOMES_SQL = PAGE_FACTS_SQL + LANDED_CTES_SQL + """,
runs AS (
  SELECT feed_id, run_day, CAST(count(DISTINCT attempt) AS INT) AS attempts, min(fetched_at) AS first_fetch,
         max(fetched_at) AS last_fetch
  FROM brewery_pages GROUP BY ALL),
fails AS (SELECT feed_id, run_day, CAST(count_if(outcome <> 'ok') AS INT) AS failed_attempts FROM cut GROUP BY ALL),
recs AS (SELECT feed_id, run_day, CAST(sum(elements) AS BIGINT) AS records FROM acc GROUP BY ALL)
SELECT r.feed_id, r.run_day, r.attempts, l.attempt IS NOT NULL AS landed, l.attempt AS landed_attempt,
       coalesce(x.records, 0) AS records, f.failed_attempts, r.first_fetch, r.last_fetch
FROM runs r JOIN fails f USING (feed_id, run_day) LEFT JOIN landed l USING (feed_id, run_day)
LEFT JOIN recs x USING (feed_id, run_day)
"""

FEED_ERROR_RATES_SQL = PAGE_FACTS_SQL + """
, per AS (
  SELECT feed_id, count(*) AS responses, count_if(status <> 200) AS http_errors,
         count_if(status = 200 AND kind IN ('invalid', 'object')) AS bad_bodies,
         count_if(status = 200 AND kind = 'empty') AS empty_pages
  FROM f GROUP BY feed_id)
SELECT b.feed_id, b.feed_name, coalesce(responses, 0) AS responses, coalesce(http_errors, 0) AS http_errors,
       coalesce(bad_bodies, 0) AS bad_bodies, coalesce(empty_pages, 0) AS empty_pages,
       CASE WHEN coalesce(responses, 0) > 0 THEN (http_errors + bad_bodies) / responses END AS error_share
FROM brewery_feeds b LEFT JOIN per USING (feed_id)
"""

LATE_PAGE_REPORT_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) * FROM brewery_pages ORDER BY fetch_id)
SELECT feed_id, run_day, count(*) AS responses,
       count_if(epoch_us(stored_at) - epoch_us(fetched_at) > 3600000000) AS late,
       CAST(floor(max(epoch_us(stored_at) - epoch_us(fetched_at)) / 1000000) AS BIGINT) AS max_delay_s,
       count_if(stored_at > CAST(run_day + INTERVAL 1 DAY + INTERVAL 4 HOUR AS TIMESTAMPTZ)) AS late_after_next_run
FROM f GROUP BY ALL
"""

PAGE_SIZE_HISTOGRAM_SQL = PAGE_FACTS_SQL + LANDED_CTES_SQL + """
SELECT acc.feed_id, CAST(elements AS INT) AS records_on_page, count(*) AS pages, elements < b.per_page AS short
FROM acc JOIN brewery_feeds b USING (feed_id) GROUP BY ALL
"""

PAGES_PAST_STOP_SQL = PAGE_FACTS_SQL + PAGE_CUTOFF_CTES_SQL + """,
past AS (SELECT f.* FROM f JOIN cut USING (feed_id, run_day, attempt) WHERE cut.stop_page IS NOT NULL AND f.page > cut.stop_page)
SELECT s.feed_id, count(past.fetch_id) AS past_stop, CAST(coalesce(sum(past.elements), 0) AS BIGINT) AS past_stop_records,
       count_if(past.status <> 200) AS past_stop_errors
FROM (SELECT DISTINCT feed_id FROM brewery_pages) s LEFT JOIN past USING (feed_id) GROUP BY s.feed_id
"""

EXTRACTION_THROUGHPUT_SQL = PAGE_FACTS_SQL + LANDED_CTES_SQL + """,
used AS (
  SELECT pf.*, cut.stop_page, bp.fetched_at FROM pf JOIN landed USING (feed_id, run_day, attempt)
  JOIN cut USING (feed_id, run_day, attempt)
  JOIN (SELECT DISTINCT ON (fetch_id) fetch_id, fetched_at FROM brewery_pages ORDER BY fetch_id) bp USING (fetch_id)
  WHERE pf.page <= cut.stop_page)
SELECT feed_id, run_day, CAST(coalesce(sum(elements) FILTER (WHERE page < stop_page), 0) AS BIGINT) AS records,
       count(*) AS requests, (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS seconds,
       CASE WHEN epoch_us(max(fetched_at)) > epoch_us(min(fetched_at))
            THEN coalesce(sum(elements) FILTER (WHERE page < stop_page), 0) / ((epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6) END AS records_per_s
FROM used GROUP BY ALL
"""

PAGE_LOG_GAPS_SQL = PAGE_FACTS_SQL + """,
tops AS (
  SELECT feed_id, run_day, attempt, coalesce(min(page) FILTER (WHERE status <> 200 OR kind = 'empty'), max(page)) AS top
  FROM f GROUP BY ALL),
logged AS (SELECT feed_id, run_day, attempt, page, count(*) AS n FROM f GROUP BY ALL),
miss AS (
  SELECT t.feed_id, t.run_day, t.attempt, list_sort(list(g.page)) AS missing_pages
  FROM tops t, LATERAL (SELECT unnest(generate_series(1, t.top)) AS page) g
  WHERE NOT EXISTS (SELECT 1 FROM logged l WHERE l.feed_id = t.feed_id AND l.run_day = t.run_day
                    AND l.attempt = t.attempt AND l.page = g.page)
  GROUP BY ALL),
rep AS (
  SELECT l.feed_id, l.run_day, l.attempt, list_sort(list(l.page)) AS repeated_pages
  FROM logged l JOIN tops t USING (feed_id, run_day, attempt) WHERE l.n > 1 AND l.page BETWEEN 1 AND t.top GROUP BY ALL)
SELECT feed_id, run_day, attempt, coalesce(missing_pages, []) AS missing_pages, coalesce(repeated_pages, []) AS repeated_pages
FROM miss FULL OUTER JOIN rep USING (feed_id, run_day, attempt)
"""

DUPLICATE_RECORDS_ACROSS_PAGES_SQL = f"""
WITH l AS ({LANDING_RECORDS_SQL})
SELECT feed_id, run_day, id, count(*) AS copies, list_sort(list(DISTINCT page)) AS pages
FROM l WHERE id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

PAGED_API_SCAN_SQL = PAGE_FACTS_SQL + PAGE_CUTOFF_CTES_SQL + """,
req AS (SELECT feed_id, run_day, attempt, unnest(generate_series(1, coalesce(stop_page, kept_pages + 1))) AS page FROM cut)
SELECT r.feed_id, r.run_day, r.attempt, r.page,
       regexp_replace(regexp_replace(b.url_template, '[{][}]', CAST(r.page AS VARCHAR)), '[{][}]', CAST(b.per_page AS VARCHAR)) AS url,
       coalesce(pf.status, 404) AS status, coalesce(pf.body, '') AS body
FROM req r LEFT JOIN pf USING (feed_id, run_day, attempt, page) LEFT JOIN brewery_feeds b USING (feed_id)
"""


def landing_freshness(pages_log: DataFrame, feeds: DataFrame) -> DataFrame:
    """Per feed: the latest run day that landed, the latest run day in the
    log, and how many logged runs after the last landed one did not land
    (0 when the newest run landed).  Feeds that never landed show NULL."""
    facts = log_facts(pages_log)
    landed = landed_attempts(page_cutoff(attempt_pages(facts))).groupBy("feed_id").agg(
        F.max("run_day").alias("last_landed_day")
    )
    runs = facts.select(*RUN_KEY).distinct()
    per = runs.join(landed, "feed_id", "left").groupBy("feed_id").agg(
        F.max("run_day").alias("last_run_day"),
        F.first("last_landed_day").alias("last_landed_day"),
        F.count_if(F.col("last_landed_day").isNull() | (F.col("run_day") > F.col("last_landed_day"))).alias(
            "runs_not_landed_since"
        ),
    )
    return feeds.select("feed_id", "feed_name").join(per, "feed_id", "left").select(
        "feed_id",
        "feed_name",
        "last_landed_day",
        "last_run_day",
        F.coalesce("runs_not_landed_since", F.lit(0)).cast("bigint").alias("runs_not_landed_since"),
    )


LANDING_FRESHNESS_SQL = PAGE_FACTS_SQL + LANDED_CTES_SQL + """,
runs AS (SELECT DISTINCT feed_id, run_day FROM brewery_pages),
ll AS (SELECT feed_id, max(run_day) AS last_landed_day FROM landed GROUP BY feed_id)
SELECT b.feed_id, b.feed_name, ll.last_landed_day, max(r.run_day) AS last_run_day,
       count(r.run_day) FILTER (WHERE ll.last_landed_day IS NULL OR r.run_day > ll.last_landed_day) AS runs_not_landed_since
FROM brewery_feeds b LEFT JOIN ll USING (feed_id) LEFT JOIN runs r USING (feed_id)
GROUP BY b.feed_id, b.feed_name, ll.last_landed_day
"""
