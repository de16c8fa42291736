"""Page-log operators: which pages of a run attempt count, and the records they
carry.

The scan rules: pages 1, 2, ... of an attempt are read until the first page
that is missing, failed (status other than 200), unparseable, not an array of
objects, or empty (``[]``, ``{}`` or ``null``).  An attempt succeeds when that
stop page is an empty 200 page; a run lands its highest successful attempt.

Bodies are large, so the decisions run on a narrow metadata projection
(ids, status, body kind, element count); only the accepted pages' bodies are
parsed into records afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hopline.functions import json as J
from hopline.sources.tables import brewery_pages
from hopline.spec import API_FIELDS

ATTEMPT_KEY = ["feed_id", "run_day", "attempt"]
RUN_KEY = ["feed_id", "run_day"]


def unique_fetches(pages: DataFrame) -> DataFrame:
    """One row per fetch_id.  Rows logged twice with one fetch_id are exact
    copies, so a distinct over the projected columns removes them; that runs
    as a hash aggregate (partial, then final), where a drop of duplicates by
    key would sort whole bodies."""
    return pages.distinct()


def page_metadata(pages: DataFrame) -> DataFrame:
    """Narrow per-response facts, one row per fetch_id."""
    meta = pages.select(
        "fetch_id",
        *ATTEMPT_KEY,
        "page",
        "status",
        J.body_kind(F.col("body")).alias("kind"),
        J.element_count(F.col("body")).alias("elements"),
    )
    return unique_fetches(meta)


def attempt_pages(meta: DataFrame) -> DataFrame:
    """One row per (attempt, page): the logged response with the lowest fetch_id."""
    first = F.min(F.struct("fetch_id", "status", "kind", "elements")).alias("r")
    return meta.groupBy(*ATTEMPT_KEY, "page").agg(first).select(
        *ATTEMPT_KEY, "page", "r.fetch_id", "r.status", "r.kind", "r.elements"
    )


def _scan_marks(pages: DataFrame) -> DataFrame:
    """Per page of an attempt, where the scan would stop on or before it."""
    w = Window.partitionBy(*ATTEMPT_KEY).orderBy("page")
    ok = (F.col("status") == 200) & (F.col("kind") == J.RECORDS)
    end = (F.col("status") == 200) & (F.col("kind") == J.EMPTY)
    return (
        pages.where(F.col("page") >= 1)
        .withColumn("rn", F.row_number().over(w))
        .withColumn(
            "stop_at",
            F.when(F.col("page") != F.col("rn"), F.col("rn").cast("bigint")).when(~ok, F.col("page")),
        )
        .withColumn("stop_is_end", (F.col("page") == F.col("rn")) & end)
    )


def page_cutoff(pages: DataFrame) -> DataFrame:
    """Per attempt: the stop page, outcome ('ok', 'failed', 'open') and the
    number of pages kept before it.  ``pages`` is ``attempt_pages`` output."""
    marks = _scan_marks(pages)
    agg = marks.groupBy(*ATTEMPT_KEY).agg(
        F.min(F.when(F.col("stop_at").isNotNull(), F.struct("stop_at", "stop_is_end"))).alias("s"),
        F.count(F.lit(1)).alias("logged"),
    )
    return agg.select(
        *ATTEMPT_KEY,
        F.col("s.stop_at").alias("stop_page"),
        F.when(F.col("s").isNull(), F.lit("open"))
        .when(F.col("s.stop_is_end"), F.lit("ok"))
        .otherwise(F.lit("failed"))
        .alias("outcome"),
        F.coalesce(F.col("s.stop_at") - 1, F.col("logged")).cast("bigint").alias("kept_pages"),
    )


def landed_attempts(cutoff: DataFrame) -> DataFrame:
    """Per run, the highest successful attempt and its stop page."""
    return (
        cutoff.where(F.col("outcome") == "ok")
        .groupBy(*RUN_KEY)
        .agg(F.max(F.struct("attempt", "stop_page")).alias("a"))
        .select(*RUN_KEY, F.col("a.attempt").alias("attempt"), F.col("a.stop_page").alias("stop_page"))
    )


def accepted_pages(pages: DataFrame, landed: DataFrame) -> DataFrame:
    """The pages of each landed attempt below its stop page."""
    return (
        pages.join(landed, ATTEMPT_KEY)
        .where(F.col("page") < F.col("stop_page"))
        .select(*ATTEMPT_KEY, "page", "fetch_id", "elements")
    )


def decode_records(bodies: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element of each body: ``keep`` columns, pos (1-based)
    and the 16 API fields with numeric coordinates."""
    exploded = bodies.select(*keep, F.posexplode(J.json_records(F.col("body"))).alias("pos0", "el"))
    return exploded.select(*keep, (F.col("pos0") + 1).cast("int").alias("pos"), *J.map_record_columns(F.col("el")))


def records_of_pages(pages_log: DataFrame, accepted: DataFrame) -> DataFrame:
    """Decode the bodies of the ``accepted`` pages (fetch_id, feed_id,
    run_day, page) into records.  Only these bodies are parsed a second time."""
    # Keep only the accepted responses first (a semi-join on fetch_id), so
    # bodies of failed attempts and of pages past a stop are never hashed or
    # shuffled; then drop logged copies.
    keys = accepted.select("fetch_id")
    bodies = unique_fetches(
        pages_log.select("fetch_id", "feed_id", "run_day", "page", "body").join(keys, "fetch_id", "left_semi")
    )
    return decode_records(bodies, ["feed_id", "run_day", "page"])


def landing_records(pages_log: DataFrame) -> DataFrame:
    """The records of every landed run: one row per element of the accepted
    pages of its landed attempt, duplicates kept."""
    per_page = attempt_pages(page_metadata(pages_log))
    landed = landed_attempts(page_cutoff(per_page))
    return records_of_pages(pages_log, accepted_pages(per_page, landed))


def json_page_flatten(pages_log: DataFrame) -> DataFrame:
    """Every status-200 array body, one row per element, whatever its page or
    attempt: fetch_id, pos, is_object and the id/name/country strings."""
    bodies = unique_fetches(pages_log.where(F.col("status") == 200).select("fetch_id", "body"))
    elements = J.element_fields(F.col("body"), ("id", "name", "country"))
    el = bodies.select("fetch_id", F.posexplode_outer(elements).alias("pos0", "el")).where("el IS NOT NULL")
    return el.select("fetch_id", (F.col("pos0") + 1).cast("int").alias("pos"), "el.*")


def page_url(template: F.Column, page: F.Column, per_page: F.Column) -> F.Column:
    """Fill the two ``{}`` slots of a URL template with page, then page size."""
    parts = F.split(template, r"\{\}", 3)
    return F.when(
        F.size(parts) == 3,
        F.concat(parts[0], page.cast("string"), parts[1], per_page.cast("string"), parts[2]),
    ).otherwise(template)


# ---- entry points over a tables folder -------------------------------------


def run_page_cutoff(spark: SparkSession, root: str) -> DataFrame:
    log = brewery_pages(spark, root, ["fetch_id", *ATTEMPT_KEY, "page", "status", "body"])
    return page_cutoff(attempt_pages(page_metadata(log)))


def run_json_page_flatten(spark: SparkSession, root: str) -> DataFrame:
    return json_page_flatten(brewery_pages(spark, root, ["fetch_id", "status", "body"]))



# ---- SQL statements of the same results (DuckDB), used as test oracles -----

# Body kind and element count of each distinct response, then the response
# with the lowest fetch_id for each page of an attempt.
PAGE_FACTS_SQL = """
WITH f AS (
  SELECT DISTINCT ON (fetch_id) fetch_id, feed_id, run_day, attempt, page, status, body,
    CASE
      WHEN NOT json_valid(body) THEN 'invalid'
      WHEN json_type(body) = 'ARRAY' AND json_array_length(body) = 0 THEN 'empty'
      WHEN json_type(body) = 'ARRAY' AND list_bool_and(list_transform(
        CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END,
        lambda x: json_type(x) = 'OBJECT')) THEN 'records'
      WHEN json_type(body) = 'ARRAY' THEN 'mixed_array'
      WHEN json_type(body) = 'NULL' THEN 'empty'
      WHEN json_type(body) = 'OBJECT' AND len(json_keys(CASE WHEN json_valid(body) THEN body END)) = 0 THEN 'empty'
      WHEN json_type(body) = 'OBJECT' THEN 'object'
      ELSE 'scalar'
    END AS kind,
    CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(CASE WHEN json_valid(body) THEN body END) END AS elements
  FROM brewery_pages ORDER BY fetch_id),
p AS (
  SELECT feed_id, run_day, attempt, page, min(fetch_id) AS fetch_id
  FROM f WHERE page >= 1 GROUP BY ALL),
pf AS (SELECT f.* FROM f JOIN p USING (fetch_id))
"""

# The stop page is the least page number from 1 that is not an accepted
# records page, looked for among 1 .. the greatest logged page.
PAGE_CUTOFF_CTES_SQL = """,
tops AS (SELECT feed_id, run_day, attempt, max(page) AS top FROM pf GROUP BY ALL),
cand AS (SELECT feed_id, run_day, attempt, unnest(generate_series(1, top)) AS page FROM tops),
stops AS (
  SELECT c.feed_id, c.run_day, c.attempt, min(c.page) AS stop_page
  FROM cand c LEFT JOIN pf ON pf.feed_id = c.feed_id AND pf.run_day = c.run_day AND pf.attempt = c.attempt
    AND pf.page = c.page
  WHERE pf.page IS NULL OR NOT (pf.status = 200 AND pf.kind = 'records')
  GROUP BY ALL),
cut AS (
  SELECT t.feed_id, t.run_day, t.attempt, s.stop_page,
    CASE WHEN s.stop_page IS NULL THEN 'open'
         WHEN x.status = 200 AND x.kind = 'empty' THEN 'ok' ELSE 'failed' END AS outcome,
    CAST(coalesce(s.stop_page - 1, t.top) AS BIGINT) AS kept_pages
  FROM tops t LEFT JOIN stops s USING (feed_id, run_day, attempt)
  LEFT JOIN pf x ON x.feed_id = t.feed_id AND x.run_day = t.run_day AND x.attempt = t.attempt AND x.page = s.stop_page)
"""

PAGE_CUTOFF_SQL = PAGE_FACTS_SQL + PAGE_CUTOFF_CTES_SQL + "SELECT * FROM cut"

_COORD = "CASE WHEN regexp_matches(json_extract_string(el, '$.{f}'), '^\\s*[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\\s*$') THEN CAST(trim(json_extract_string(el, '$.{f}')) AS DOUBLE) END AS {f}"

LANDING_RECORDS_SQL = PAGE_FACTS_SQL + PAGE_CUTOFF_CTES_SQL + """,
landed AS (SELECT feed_id, run_day, max(attempt) AS attempt FROM cut WHERE outcome = 'ok' GROUP BY ALL),
acc AS (
  SELECT pf.* FROM pf JOIN landed USING (feed_id, run_day, attempt)
  JOIN cut USING (feed_id, run_day, attempt) WHERE pf.page < cut.stop_page),
el AS (
  SELECT feed_id, run_day, page, u.el, u.pos
  FROM acc, unnest(json_extract(acc.body, '$[*]')) WITH ORDINALITY AS u(el, pos))
SELECT feed_id, run_day, page, CAST(pos AS INT) AS pos, """ + ", ".join(
    _COORD.format(f=f) if f in ("longitude", "latitude") else f"json_extract_string(el, '$.{f}') AS {f}"
    for f in API_FIELDS
) + " FROM el"

JSON_PAGE_FLATTEN_SQL = """
WITH f AS (SELECT DISTINCT ON (fetch_id) fetch_id, body FROM brewery_pages WHERE status = 200 ORDER BY fetch_id),
a AS (SELECT fetch_id, body FROM f WHERE json_valid(body) AND json_type(body) = 'ARRAY'),
e AS (SELECT fetch_id, u.el, u.pos FROM a, unnest(json_extract(CASE WHEN json_valid(a.body) THEN a.body END, '$[*]')) WITH ORDINALITY AS u(el, pos))
SELECT fetch_id, CAST(pos AS INT) AS pos, json_type(el) = 'OBJECT' AS is_object,
  CASE WHEN json_type(el) = 'OBJECT' AND json_type(json_extract(el, '$.id')) = 'VARCHAR' THEN json_extract_string(el, '$.id') END AS id,
  CASE WHEN json_type(el) = 'OBJECT' AND json_type(json_extract(el, '$.name')) = 'VARCHAR' THEN json_extract_string(el, '$.name') END AS name,
  CASE WHEN json_type(el) = 'OBJECT' AND json_type(json_extract(el, '$.country')) = 'VARCHAR' THEN json_extract_string(el, '$.country') END AS country
FROM e
"""
