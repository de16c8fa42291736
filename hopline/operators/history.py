"""The bronze history across landed days: snapshots, changes and versions.

An id's state on a day is the set of its distinct cleaned rows that day.  Sets
are compared through an order-independent fingerprint (the sorted array of
distinct row hashes plus the row count), so comparing two days of one id is a
join on (id, day) rather than a comparison of collected row lists.  Each id
holds only a few rows per day, so per-(id, day) groups stay small even when a
country or state is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline.functions.text import normalise_country, normalise_country_sql
from hopline.operators.cleaning import SILVER_ROWS_SQL, cleaned_row_values, silver_rows
from hopline.spec import BREWERIES

_SILVER_COLS = BREWERIES.silver_columns
_VALUE_COLS = [c for c in _SILVER_COLS if c != "id_brewery"]


def landed_days(records: DataFrame) -> DataFrame:
    """Distinct landed days with their ordinal (1 = first landed day).  One
    row per day, so the ordering window is tiny."""
    days = records.select("landed_day").distinct()
    return days.withColumn("day_no", F.row_number().over(Window.orderBy("landed_day")))


def last_landed_day(records: DataFrame):
    """The greatest landed_day, as a value (one aggregate, answered largely
    from Parquet statistics)."""
    return records.agg(F.max("landed_day")).first()[0]


def _cleaned(records: DataFrame) -> DataFrame:
    out = cleaned_row_values(records.select(*BREWERIES.source_columns, "landed_day"))
    # Coordinates compare as numbers: -0.0 and 0.0 are one value.
    for c in BREWERIES.numeric_fill_columns:
        out = out.withColumn(c, F.when(F.col(c) == 0.0, F.lit(0.0)).otherwise(F.col(c)))
    return out


def _row_hash(cols: list[str]) -> F.Column:
    # Two 64-bit hashes of the row give a 128-bit fingerprint per value.
    return F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))


def day_states(records: DataFrame) -> DataFrame:
    """Per (id, landed_day): a fingerprint of the id's set of distinct cleaned rows."""
    rows = _cleaned(records).select(
        F.col("id_brewery").alias("id"), "landed_day", _row_hash(_VALUE_COLS).alias("rh")
    )
    return (
        rows.distinct()
        .groupBy("id", "landed_day")
        .agg(F.array_sort(F.collect_list("rh")).alias("state"))
    )


def snapshot_diff(records: DataFrame) -> DataFrame:
    """Per landed day, ids added, removed or changed against the previous
    landed day.  One window per id over the days it is present: a gap
    before a present day means 'added', a gap after it means 'removed' on the
    next landed day, and consecutive days with different states 'changed'."""
    days = landed_days(records)
    last_no = days.agg(F.max("day_no")).first()[0]
    states = day_states(records).join(days, "landed_day")
    w = Window.partitionBy("id").orderBy("day_no")
    marked = states.select(
        "id",
        "day_no",
        "state",
        F.lag("day_no").over(w).alias("prev_no"),
        F.lag("state").over(w).alias("prev_state"),
        F.lead("day_no").over(w).alias("next_no"),
    )
    added_or_changed = marked.where(F.col("day_no") > 1).select(
        "id",
        "day_no",
        F.when(F.col("prev_no").isNull() | (F.col("prev_no") != F.col("day_no") - 1), F.lit("added"))
        .when(F.col("prev_state") != F.col("state"), F.lit("changed"))
        .alias("change"),
    )
    removed = marked.where(
        (F.col("day_no") < F.lit(last_no)) & (F.col("next_no").isNull() | (F.col("next_no") != F.col("day_no") + 1))
    ).select("id", (F.col("day_no") + 1).alias("day_no"), F.lit("removed").alias("change"))
    changes = added_or_changed.where(F.col("change").isNotNull()).unionByName(removed)
    return changes.join(days, "day_no").select("landed_day", "id", "change")


def attribute_change_counts(records: DataFrame) -> DataFrame:
    """Per silver column: changes of its value set between consecutive landed
    days where the id is present on both, and the ids with any change.

    One aggregation builds, per (id, day), the sorted set of the hashes of each
    column's values; one window per id compares each day with the id's previous day;
    only the final counts are unpivoted."""
    days = landed_days(records)
    cleaned = _cleaned(records).withColumnRenamed("id_brewery", "id")
    sets = cleaned.groupBy("id", "landed_day").agg(
        *[F.array_sort(F.collect_set(F.xxhash64(c))).alias(c) for c in _VALUE_COLS]
    ).join(days, "landed_day")
    # Each id's days in order: a day is compared with the id's previous
    # present day only when that is the previous landed day.
    w = Window.partitionBy("id").orderBy("day_no")
    consecutive = F.lag("day_no").over(w) == F.col("day_no") - 1
    flags = sets.select(
        "id",
        *[F.when(consecutive, (F.col(c) != F.lag(c).over(w)).cast("int")).alias(c) for c in _VALUE_COLS],
    )
    per_id = flags.groupBy("id").agg(*[F.sum(c).alias(c) for c in _VALUE_COLS])
    counts = per_id.agg(
        *[F.sum(c).alias(f"{c}__changes") for c in _VALUE_COLS],
        *[F.count_if(F.col(c) > 0).alias(f"{c}__ids") for c in _VALUE_COLS],
    )
    stack = ", ".join(f"'{c}', coalesce(`{c}__changes`, 0), `{c}__ids`" for c in _VALUE_COLS)
    return counts.selectExpr(f"stack({len(_VALUE_COLS)}, {stack}) as (column_name, changes, ids_changed)").select(
        "column_name", F.col("changes").cast("bigint").alias("changes"), F.col("ids_changed").cast("bigint").alias("ids_changed")
    )


def brewery_history_scd2(records: DataFrame) -> DataFrame:
    """Validity-dated versions of (name, type, phone, website) per id: a
    version is a run of consecutive landed days with one value."""
    days = landed_days(records)
    last_day = last_landed_day(records)
    vals = records.select(
        "id",
        "landed_day",
        F.struct(
            *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("name", "brewery_type", "phone", "website_url")]
        ).alias("v"),
    )
    daily = vals.groupBy("id", "landed_day").agg(F.max("v").alias("v")).join(days, "landed_day")
    w = Window.partitionBy("id").orderBy("day_no")
    prev_no = F.lag("day_no").over(w)
    prev_v = F.lag("v").over(w)
    starts = daily.withColumn(
        "_new", F.when(prev_no.isNull() | (prev_no != F.col("day_no") - 1) | (prev_v != F.col("v")), 1).otherwise(0)
    )
    versioned = starts.withColumn("version_no", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    hist = versioned.groupBy("id", "version_no", "v").agg(
        F.min("landed_day").alias("valid_from"), F.max("landed_day").alias("valid_to")
    )
    return hist.select(
        "id",
        F.col("version_no").cast("int").alias("version_no"),
        "valid_from",
        "valid_to",
        (F.col("valid_to") == F.lit(last_day)).alias("is_current"),
        "v.name",
        "v.brewery_type",
        "v.phone",
        "v.website_url",
    )


def removed_breweries(records: DataFrame) -> DataFrame:
    """Ids present on some landed day but not on the greatest one."""
    last = last_landed_day(records)
    per = records.groupBy("id").agg(
        F.max(F.struct("landed_day", normalise_country("country").alias("country"))).alias("m")
    )
    return per.where(F.col("m.landed_day") < F.lit(last)).select(
        "id", F.col("m.landed_day").alias("last_seen"), F.col("m.country").alias("last_country")
    )


def type_transitions(records: DataFrame) -> DataFrame:
    """Moves of ids from one brewery type to another between days on which they
    have a type: how many, of how many ids, and the day of the latest."""
    typed = records.where(F.trim("brewery_type") != "").select("id", "landed_day", F.lower("brewery_type").alias("to_type"))
    daily = typed.groupBy("id", "landed_day").agg(F.max("to_type").alias("to_type"))
    before = F.lag("to_type").over(Window.partitionBy("id").orderBy("landed_day"))
    moves = daily.withColumn("from_type", before).where("from_type != to_type")
    # Summed per id first, so that distinct ids need no set per pair of types.
    per_id = moves.groupBy("from_type", "to_type", "id").agg(F.count("*").alias("n"), F.max("landed_day").alias("last_day"))
    return per_id.groupBy("from_type", "to_type").agg(
        F.sum("n").alias("transitions"), F.count("*").alias("ids"), F.max("last_day").alias("last_day")
    )


#: Landed days whose median is a country's usual size.
USUAL_DAYS = 7


class PartialSnapshotError(RuntimeError):
    """The newest landed day lacks many breweries of some country."""


def snapshot_volume_check(records: DataFrame) -> DataFrame:
    """Per landed day but the first and country: distinct ids that day, the
    median of the days before it, and whether more than a fifth is missing."""
    # One value per landed day, so the list stays short at any data size.
    days = [row[0] for row in records.select("landed_day").distinct().orderBy("landed_day").collect()]
    ids = records.select(normalise_country("country").alias("country"), "landed_day", "id").distinct()
    sizes = ids.groupBy("country", "landed_day").agg(F.count("*").alias("n")).groupBy("country").agg(
        F.map_from_entries(F.collect_list(F.struct("landed_day", "n"))).alias("by_day")
    )
    every_day = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    all_sizes = sizes.select("country", F.transform(every_day, lambda day: F.coalesce(F.try_element_at("by_day", day), F.lit(0))).alias("sizes"), every_day.alias("days"))
    rows = all_sizes.select("country", "sizes", F.posexplode("days").alias("i", "landed_day")).where("i > 0")
    first = F.greatest(F.col("i") - USUAL_DAYS, F.lit(0))
    earlier = rows.withColumn("earlier", F.array_sort(F.slice("sizes", first + 1, F.col("i") - first)))
    k = F.size("earlier")
    usual = (F.get("earlier", F.floor((k - 1) / 2).cast("int")) + F.get("earlier", F.floor(k / 2).cast("int"))) / F.lit(2.0)
    judged = earlier.select("landed_day", "country", F.get("sizes", F.col("i")).alias("breweries"), usual.alias("usual"))
    return judged.withColumn("suspicious", 5 * F.col("breweries") < 4 * F.col("usual"))


def require_full_snapshot(records: DataFrame) -> None:
    """Raise ``PartialSnapshotError`` when the newest landed day has lost more
    than a fifth of some country; call it before publishing that day."""
    newest = snapshot_volume_check(records).where((F.col("landed_day") == F.lit(last_landed_day(records))) & F.col("suspicious"))
    lost = newest.agg(F.count("*"), F.min("country")).first()
    if lost[0]:
        raise PartialSnapshotError(f"{lost[0]} countries have lost over a fifth of their breweries, {lost[1]!r} among them")


def latest_snapshot_silver(records: DataFrame) -> DataFrame:
    """Silver built from the rows of the greatest landed day only."""
    latest = records.where(F.col("landed_day") == F.lit(last_landed_day(records)))
    return silver_rows(latest)


def silver_upsert_merge(records: DataFrame) -> DataFrame:
    """The current table after upserting each landed day in order: per id the
    cleaned row of its last landed day (greatest updated_at, NULL lowest, then
    name, then street), with that day as last_seen."""
    cleaned = cleaned_row_values(records.select(*BREWERIES.source_columns, "updated_at", "landed_day"))
    pick = F.max(
        F.struct(
            F.col("landed_day"),
            F.col("updated_at").isNotNull().alias("_has"),
            F.col("updated_at"),
            F.col("name"),
            F.col("street"),
            F.struct(*[F.col(c) for c in _SILVER_COLS]).alias("row"),
        )
    )
    best = cleaned.groupBy("id_brewery").agg(pick.alias("m"))
    return best.select(*[F.col(f"m.row.{c}").alias(c) for c in _SILVER_COLS], F.col("m.landed_day").alias("last_seen"))


def delivery_faults(delivered: DataFrame, records: DataFrame) -> DataFrame:
    """Records the API delivered that bronze lacks, or holds with other values.

    ``delivered`` are landed records, ``records`` the bronze history; they meet on
    day and id.  On each side a field has the distinct values of all rows of that
    day and id, compared by their hashes, with NULL as '' and no number as 0.0.
    One row per faulty day and id: ``problem`` ('missing' or 'different') and the
    ``fields`` that differ."""
    fields = [c for c in BREWERIES.source_columns if c != "id"]

    def value(c: str) -> F.Column:
        if c not in BREWERIES.numeric_fill_columns:
            return F.coalesce(F.col(c), F.lit(""))
        return F.when(F.col(c).isNull() | F.isnan(c) | (F.col(c) == 0.0), F.lit(0.0)).otherwise(F.col(c))

    def values(rows: DataFrame, day: str) -> DataFrame:
        hashes = [F.array_sort(F.collect_set(F.xxhash64(value(c)))).alias(c) for c in fields]
        return rows.where("id IS NOT NULL").groupBy(F.col(day).alias("day"), "id").agg(*hashes)

    stored = values(records, "landed_day").select("day", "id", F.struct(*fields).alias("stored"))
    both = values(delivered, "run_day").join(stored, ["day", "id"], "left")
    differing = F.array_compact(F.array(*[F.when(F.col(c) != F.col(f"stored.{c}"), F.lit(c)) for c in sorted(fields)]))
    missing = F.col("stored").isNull()
    found = both.select(
        "day", "id", F.when(missing, "missing").otherwise("different").alias("problem"),
        F.when(missing, F.array().cast("array<string>")).otherwise(differing).alias("fields"),
    )
    return found.where((F.col("problem") == "missing") | (F.size("fields") > 0))


# ---- SQL statements of the same results (DuckDB), used as test oracles -----

_NORM_COUNTRY = normalise_country_sql("country")
_CLEAN = ", ".join(
    f"{_NORM_COUNTRY} AS country" if c == "country"
    else f"CASE WHEN {c} IS NULL OR isnan({c}) OR {c} = 0 THEN 0.0 ELSE {c} END AS {c}" if c in ("longitude", "latitude")
    else f"coalesce({c}, '') AS {c}"
    for c in _VALUE_COLS
)
_DAYS = "days AS (SELECT landed_day, row_number() OVER (ORDER BY landed_day) AS n FROM (SELECT DISTINCT landed_day FROM brewery_records))"

REMOVED_BREWERIES_SQL = f"""
WITH per AS (SELECT id, max(landed_day) AS last_seen FROM brewery_records GROUP BY id)
SELECT per.id, per.last_seen,
  (SELECT max({_NORM_COUNTRY}) FROM brewery_records r WHERE r.id = per.id AND r.landed_day = per.last_seen) AS last_country
FROM per WHERE per.last_seen < (SELECT max(landed_day) FROM brewery_records)
"""

LATEST_SNAPSHOT_SILVER_SQL = SILVER_ROWS_SQL.replace(
    "FROM brewery_records",
    "FROM (SELECT * FROM brewery_records WHERE landed_day = (SELECT max(landed_day) FROM brewery_records))",
)

SNAPSHOT_DIFF_SQL = f"""
WITH c AS (SELECT DISTINCT coalesce(id, '') AS id, landed_day, {_CLEAN} FROM brewery_records),
s AS (SELECT id, landed_day, list_sort(list(({", ".join(_VALUE_COLS)}))) AS st FROM c GROUP BY ALL),
{_DAYS},
sd AS (SELECT s.*, days.n FROM s JOIN days USING (landed_day)),
j AS (
  SELECT coalesce(a.n, b.n + 1) AS n, coalesce(a.id, b.id) AS id, a.st AS cur, b.st AS prev
  FROM sd a FULL OUTER JOIN sd b ON a.id = b.id AND a.n = b.n + 1)
SELECT days.landed_day, j.id,
  CASE WHEN prev IS NULL THEN 'added' WHEN cur IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM j JOIN days USING (n)
WHERE j.n > 1 AND (prev IS NULL OR cur IS NULL OR cur <> prev)
"""

ATTRIBUTE_CHANGE_COUNTS_SQL = f"""
WITH c AS (SELECT id, landed_day, {_CLEAN} FROM brewery_records),
v AS ({" UNION ALL ".join(f"SELECT '{col}' AS column_name, id, landed_day, CAST({col} AS VARCHAR) AS value FROM c" for col in _VALUE_COLS)}),
s AS (SELECT column_name, id, landed_day, list_sort(list(DISTINCT value)) AS vals FROM v GROUP BY ALL),
{_DAYS},
sd AS (SELECT s.*, days.n FROM s JOIN days USING (landed_day)),
ch AS (
  SELECT a.column_name, a.id FROM sd a JOIN sd b ON a.column_name = b.column_name AND a.id = b.id AND a.n = b.n + 1
  WHERE a.vals <> b.vals),
names AS (SELECT unnest([{", ".join(f"'{col}'" for col in _VALUE_COLS)}]) AS column_name)
SELECT names.column_name, count(ch.id) AS changes, count(DISTINCT ch.id) AS ids_changed
FROM names LEFT JOIN ch USING (column_name) GROUP BY names.column_name
"""

BREWERY_HISTORY_SCD2_SQL = f"""
WITH {_DAYS},
v AS (
  SELECT id, landed_day,
    max((coalesce(name, ''), coalesce(brewery_type, ''), coalesce(phone, ''), coalesce(website_url, ''))) AS v
  FROM brewery_records GROUP BY ALL),
x AS (SELECT v.*, days.n FROM v JOIN days USING (landed_day)),
g AS (SELECT *, n - row_number() OVER (PARTITION BY id, v ORDER BY n) AS grp FROM x),
isl AS (SELECT id, v, grp, min(n) AS first_n, min(landed_day) AS valid_from, max(landed_day) AS valid_to FROM g GROUP BY ALL)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY first_n) AS INT) AS version_no, valid_from, valid_to,
  valid_to = (SELECT max(landed_day) FROM brewery_records) AS is_current,
  v[1] AS name, v[2] AS brewery_type, v[3] AS phone, v[4] AS website_url
FROM isl
"""

SILVER_UPSERT_MERGE_SQL = f"""
WITH c AS (
  SELECT id AS id_brewery, {", ".join(
      f"{_NORM_COUNTRY} AS country" if col == "country"
      else f"CASE WHEN {col} IS NULL OR isnan({col}) THEN 0.0 ELSE {col} END AS {col}" if col in ("longitude", "latitude")
      else f"coalesce({col}, '') AS {col}" for col in _VALUE_COLS)}, updated_at, landed_day
  FROM brewery_records),
r AS (
  SELECT *, row_number() OVER (PARTITION BY id_brewery ORDER BY landed_day DESC, updated_at DESC NULLS LAST,
    name DESC, street DESC, {", ".join(f"{col} DESC" for col in _SILVER_COLS)}) AS rk
  FROM c)
SELECT {", ".join(_SILVER_COLS)}, landed_day AS last_seen FROM r WHERE rk = 1
"""

TYPE_TRANSITIONS_SQL = """
WITH d AS (
  SELECT id, landed_day, max(lower(brewery_type)) AS t FROM brewery_records
  WHERE trim(brewery_type, ' ') <> '' GROUP BY ALL),
m AS (SELECT id, landed_day, t, lag(t) OVER (PARTITION BY id ORDER BY landed_day) AS f FROM d)
SELECT f AS from_type, t AS to_type, count(*) AS transitions, count(DISTINCT id) AS ids, max(landed_day) AS last_day
FROM m WHERE f <> t GROUP BY ALL
"""

SNAPSHOT_VOLUME_CHECK_SQL = f"""
WITH r AS (SELECT {_NORM_COUNTRY} AS country, landed_day, id FROM brewery_records),
{_DAYS},
g AS (SELECT landed_day, country FROM days CROSS JOIN (SELECT DISTINCT country FROM r)),
n AS (SELECT g.landed_day, g.country, count(DISTINCT r.id) AS breweries FROM g LEFT JOIN r USING (landed_day, country) GROUP BY ALL),
u AS (
  SELECT *, median(breweries) OVER (PARTITION BY country ORDER BY landed_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS usual
  FROM n)
SELECT landed_day, country, breweries, CAST(usual AS DOUBLE) AS usual, 5 * breweries < 4 * usual AS suspicious
FROM u WHERE landed_day > (SELECT min(landed_day) FROM days)
"""


def delivery_audit_sql(landing_records_sql: str) -> str:
    """``delivery_faults`` of the landed records that the given statement selects."""
    fields = sorted(c for c in BREWERIES.source_columns if c != "id")
    clean = {c: f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END" if c in BREWERIES.numeric_fill_columns else f"coalesce({c}, '')" for c in fields}
    sets = ", ".join(f"list_sort(list(DISTINCT {clean[c]})) AS {c}" for c in fields)
    differ = ", ".join(f"CASE WHEN d.{c} <> s.{c} THEN '{c}' END" for c in fields)
    return f"""
WITH l AS ({landing_records_sql}),
d AS (SELECT run_day AS day, id, {sets} FROM l WHERE id IS NOT NULL GROUP BY ALL),
s AS (SELECT landed_day AS day, id, {sets} FROM brewery_records GROUP BY ALL),
f AS (SELECT d.day, d.id, CASE WHEN s.id IS NULL THEN 'missing' ELSE 'different' END AS problem,
  CASE WHEN s.id IS NULL THEN [] ELSE list_filter([{differ}], lambda x: x IS NOT NULL) END AS fields
  FROM d LEFT JOIN s USING (day, id))
SELECT * FROM f WHERE problem = 'missing' OR len(fields) > 0"""
