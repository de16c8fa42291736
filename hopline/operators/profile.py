"""Reports over the bronze history (``brewery_records``): data quality,
skew, spelling variants and per-column profiles.

All are single-pass aggregations.  Per-column profiles unpivot the columns
with ``stack`` after a per-row projection, so one scan and one shuffle cover
every column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hopline.functions.text import digits_only, is_blank, normalise_country, normalise_country_sql, url_host
from hopline.operators.metrics import with_positions


def country_spelling_variants(records: DataFrame) -> DataFrame:
    """Each distinct raw country (NULL included) with its silver spelling and rows."""
    return (
        records.groupBy(F.col("country").alias("country_raw"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select("country_raw", normalise_country("country_raw").alias("country"), "row_count")
    )


def raw_group_count(records: DataFrame) -> DataFrame:
    """Rows per raw (country, state, city, type), no cleaning."""
    return records.groupBy("country", "state_province", "city", "brewery_type").agg(
        F.count(F.lit(1)).alias("total_breweries")
    )


def coordinate_quality(records: DataFrame) -> DataFrame:
    """Per silver country: missing, NaN, zero, out-of-range and usable rows."""
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    nan = F.coalesce(F.isnan(lat), F.lit(False)) | F.coalesce(F.isnan(lon), F.lit(False))
    zero = (lat == 0.0) & (lon == 0.0)
    present = ~missing & ~nan
    out = present & ((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180))
    zero = F.coalesce(zero, F.lit(False))
    usable = ~missing & ~nan & ~zero & ~out
    return records.groupBy(normalise_country("country").alias("country")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(missing).alias("missing"),
        F.count_if(nan).alias("nan"),
        F.count_if(zero).alias("zero"),
        F.count_if(out).alias("out_of_range"),
        F.count_if(usable).alias("usable"),
    )


def hot_key_skew_report(records: DataFrame) -> DataFrame:
    """Rows per (silver country, raw state) with their share and rank.  Groups
    are ranked by a sort over ranges, so no task holds all of them."""
    groups = records.groupBy(normalise_country("country").alias("country"), "state_province").agg(
        F.count(F.lit(1)).alias("row_count")
    )
    ranked = with_positions(groups.withColumn("_fewer", -F.col("row_count")), ["_fewer", "country", "state_province"])
    total = records.count()
    return ranked.select(
        "country",
        "state_province",
        "row_count",
        (F.col("row_count") / F.lit(total)).alias("share"),
        F.col("position").cast("int").alias("rank"),
    )


def phone_normalize(records: DataFrame) -> DataFrame:
    """Distinct (id, phone): its digits, whether they are ten, and a leading '+'."""
    pairs = records.where(F.col("phone").isNotNull()).select("id", F.col("phone").alias("phone_raw")).distinct()
    digits = digits_only("phone_raw")
    return pairs.select(
        "id",
        "phone_raw",
        digits.alias("digits"),
        (F.length(digits) == 10).alias("valid"),
        F.ltrim(F.col("phone_raw")).startswith("+").alias("international"),
    )


def website_domain_counts(records: DataFrame) -> DataFrame:
    """Distinct ids and silver countries per website host."""
    hosted = records.select(
        url_host("website_url").alias("host"), "id", normalise_country("country").alias("country")
    ).where(F.col("host").isNotNull())
    return hosted.groupBy("host").agg(
        F.count_distinct("id").alias("breweries"), F.count_distinct("country").alias("countries")
    )


def name_token_frequency(records: DataFrame) -> DataFrame:
    """Word tokens (runs of Unicode letters or digits, lower-cased) of brewery
    names over distinct (id, name) pairs."""
    pairs = records.where(F.col("name").isNotNull()).select("id", "name").distinct()
    tokens = pairs.select(
        "id", F.explode(F.regexp_extract_all("name", F.lit(r"[\p{L}\p{Nd}]+"), 0)).alias("token")
    ).withColumn("token", F.lower("token"))
    return tokens.groupBy("token").agg(
        F.count_distinct("id").alias("breweries"), F.count(F.lit(1)).alias("occurrences")
    )


def unknown_brewery_types(records: DataFrame, types: DataFrame) -> DataFrame:
    """Raw type codes the lookup does not know (exact match), NULL included."""
    known = types.select(F.col("brewery_type").alias("_code")).distinct()
    per = records.groupBy("brewery_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("ids")
    )
    unknown = per.join(known, per.brewery_type == known._code, "left_anti")
    lower = known.select(F.col("_code").alias("_lower"))
    return (
        unknown.join(lower, F.lower(unknown.brewery_type) == lower._lower, "left")
        .groupBy("brewery_type", "row_count", "ids")
        .agg(F.count("_lower").alias("_hits"))
        .select("brewery_type", "row_count", "ids", (F.col("_hits") > 0).alias("lower_known"))
    )


def first_last_seen(records: DataFrame) -> DataFrame:
    return records.groupBy("id").agg(
        F.min("landed_day").alias("first_seen"),
        F.max("landed_day").alias("last_seen"),
        F.count_distinct("landed_day").alias("days_seen"),
        F.count(F.lit(1)).alias("row_count"),
    )


def daily_country_counts(records: DataFrame) -> DataFrame:
    return records.groupBy("landed_day", normalise_country("country").alias("country")).agg(
        F.count_distinct("id").alias("breweries"), F.count(F.lit(1)).alias("row_count")
    )


def new_breweries_running_total(records: DataFrame) -> DataFrame:
    """Per landed day, ids first seen that day and the running total so far.
    The running window runs over one row per day."""
    firsts = records.groupBy("id").agg(F.min("landed_day").alias("first_day"))
    new = firsts.groupBy(F.col("first_day").alias("landed_day")).agg(F.count(F.lit(1)).alias("new_ids"))
    days = records.select("landed_day").distinct()
    per_day = days.join(new, "landed_day", "left").select(
        "landed_day", F.coalesce("new_ids", F.lit(0)).cast("bigint").alias("new_ids")
    )
    running = Window.orderBy("landed_day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.withColumn("cumulative_ids", F.sum("new_ids").over(running).cast("bigint"))


def missing_run_days(records: DataFrame) -> DataFrame:
    """Calendar days inside the landed span with no rows, with the landed days
    either side.  Works on the distinct days only (a few per month)."""
    days = records.select("landed_day").distinct()
    bounds = days.agg(F.min("landed_day").alias("lo"), F.max("landed_day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    gaps = calendar.join(days, calendar.day == days.landed_day, "left_anti")
    prev = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    nxt = Window.orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    marked = calendar.join(days, calendar.day == days.landed_day, "left").select(
        "day",
        F.max("landed_day").over(prev).alias("previous_landed"),
        F.min("landed_day").over(nxt).alias("next_landed"),
    )
    return marked.join(gaps, "day", "left_semi")


def text_length_profile(records: DataFrame) -> DataFrame:
    """Per string column: longest value in code points, values over 255 and
    values with any non-ASCII character."""
    cols = [f.name for f in records.schema.fields if isinstance(f.dataType, T.StringType)]
    parts = []
    for c in cols:
        parts += [
            F.max(F.char_length(c)).cast("int").alias(f"{c}__max"),
            F.count_if(F.char_length(c) > 255).alias(f"{c}__over"),
            F.count_if(F.col(c).rlike(r"[^\x00-\x7F]")).alias(f"{c}__nonascii"),
        ]
    wide = records.agg(*parts)
    stack = ", ".join(f"'{c}', `{c}__max`, `{c}__over`, `{c}__nonascii`" for c in cols)
    return wide.selectExpr(
        f"stack({len(cols)}, {stack}) as (column_name, max_chars, over_255, non_ascii)"
    )


def column_null_profile(records: DataFrame) -> DataFrame:
    """Per stored column: rows, NULLs, blanks (strings only), NaNs (doubles
    only) and exact distinct non-NULL values."""
    fields = records.schema.fields
    parts = [F.count(F.lit(1)).alias("__rows")]
    for f in fields:
        c = F.col(f.name)
        is_str = isinstance(f.dataType, T.StringType)
        is_dbl = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        parts += [
            F.count_if(c.isNull()).alias(f"{f.name}__null"),
            (F.count_if(is_blank(c)) if is_str else F.lit(0).cast("bigint")).alias(f"{f.name}__blank"),
            (F.count_if(F.isnan(c)) if is_dbl else F.lit(0).cast("bigint")).alias(f"{f.name}__nan"),
            F.count_distinct(c).alias(f"{f.name}__distinct"),
        ]
    wide = records.agg(*parts)
    stack = ", ".join(
        f"'{f.name}', `{f.name}__null`, `{f.name}__blank`, `{f.name}__nan`, `{f.name}__distinct`" for f in fields
    )
    return wide.selectExpr(
        f"stack({len(fields)}, {stack}) as (column_name, null_count, blank_count, nan_count, distinct_count)",
        "__rows as row_count",
    ).select("column_name", "row_count", "null_count", "blank_count", "nan_count", "distinct_count")


def duplicate_row_report(records: DataFrame) -> DataFrame:
    """Per landed day: rows, distinct rows, exact repeats, and near repeats
    (rows distinct as stored but equal once NULL strings read as '')."""
    string_cols = {f.name for f in records.schema.fields if isinstance(f.dataType, T.StringType)}
    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) if c in string_cols else F.col(c) for c in records.columns]
    exact = records.groupBy(*records.columns).agg(F.count(F.lit(1)).alias("_n"))
    # Each distinct stored row once, grouped by its filled form: the rows of a
    # filled group beyond the first are near repeats.
    near = (
        exact.select(*filled)
        .groupBy(*records.columns)
        .agg(F.count(F.lit(1)).alias("_variants"))
        .groupBy("landed_day")
        .agg(F.sum(F.col("_variants") - 1).alias("near_repeats"))
    )
    per_day = exact.groupBy("landed_day").agg(
        F.sum("_n").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_day.join(near, "landed_day", "left").select(
        "landed_day",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("row_count") - F.col("distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.coalesce("near_repeats", F.lit(0)).cast("bigint").alias("near_repeats"),
    )



# ---- SQL statements of the same results (DuckDB), used as test oracles -----

_COUNTRY = normalise_country_sql("country")

COUNTRY_SPELLING_VARIANTS_SQL = (
    f"SELECT country AS country_raw, {_COUNTRY} AS country, count(*) AS row_count FROM brewery_records GROUP BY country"
)

RAW_GROUP_COUNT_SQL = (
    "SELECT country, state_province, city, brewery_type, count(*) AS total_breweries "
    "FROM brewery_records GROUP BY ALL"
)

COORDINATE_QUALITY_SQL = f"""
WITH r AS (
  SELECT {_COUNTRY} AS country,
         latitude IS NULL OR longitude IS NULL AS missing,
         coalesce(isnan(latitude), false) OR coalesce(isnan(longitude), false) AS nan,
         coalesce(latitude = 0.0 AND longitude = 0.0, false) AS zero,
         latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
           AND (latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180) AS out_of_range
  FROM brewery_records)
SELECT country, count(*) AS row_count, count_if(missing) AS missing, count_if(nan) AS nan, count_if(zero) AS zero,
       count_if(out_of_range) AS out_of_range,
       count_if(NOT missing AND NOT nan AND NOT zero AND NOT out_of_range) AS usable
FROM r GROUP BY country
"""

HOT_KEY_SKEW_REPORT_SQL = f"""
WITH g AS (SELECT {_COUNTRY} AS country, state_province, count(*) AS row_count FROM brewery_records GROUP BY ALL)
SELECT country, state_province, row_count, row_count / sum(row_count) OVER () AS share,
       CAST(row_number() OVER (ORDER BY row_count DESC, country ASC NULLS FIRST, state_province ASC NULLS FIRST) AS INT) AS rank
FROM g
"""

PHONE_NORMALIZE_SQL = """
SELECT id, phone AS phone_raw, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
       length(regexp_replace(phone, '[^0-9]', '', 'g')) = 10 AS valid,
       starts_with(ltrim(phone, ' '), '+') AS international
FROM (SELECT DISTINCT id, phone FROM brewery_records WHERE phone IS NOT NULL)
"""

WEBSITE_DOMAIN_COUNTS_SQL = f"""
WITH h AS (
  SELECT regexp_replace(lower(regexp_extract(website_url, '://([^/:?#]*)', 1)), '^www\\.', '') AS host, id,
         {_COUNTRY} AS country
  FROM brewery_records WHERE website_url LIKE '%://%')
SELECT host, count(DISTINCT id) AS breweries, count(DISTINCT country) AS countries FROM h WHERE host <> '' GROUP BY host
"""

NAME_TOKEN_FREQUENCY_SQL = """
WITH p AS (SELECT DISTINCT id, name FROM brewery_records WHERE name IS NOT NULL),
t AS (SELECT id, lower(unnest(regexp_extract_all(name, '[\\p{L}\\p{Nd}]+'))) AS token FROM p)
SELECT token, count(DISTINCT id) AS breweries, count(*) AS occurrences FROM t GROUP BY token
"""

UNKNOWN_BREWERY_TYPES_SQL = """
SELECT r.brewery_type, count(*) AS row_count, count(DISTINCT r.id) AS ids,
       coalesce(lower(r.brewery_type) IN (SELECT brewery_type FROM brewery_types), false) AS lower_known
FROM brewery_records r
WHERE r.brewery_type IS NULL OR r.brewery_type NOT IN (SELECT brewery_type FROM brewery_types)
GROUP BY r.brewery_type
"""

FIRST_LAST_SEEN_SQL = """
SELECT id, min(landed_day) AS first_seen, max(landed_day) AS last_seen, count(DISTINCT landed_day) AS days_seen,
       count(*) AS row_count
FROM brewery_records GROUP BY id
"""

DAILY_COUNTRY_COUNTS_SQL = f"""
SELECT landed_day, {_COUNTRY} AS country, count(DISTINCT id) AS breweries, count(*) AS row_count
FROM brewery_records GROUP BY ALL
"""

NEW_BREWERIES_RUNNING_TOTAL_SQL = """
WITH f AS (SELECT id, min(landed_day) AS d FROM brewery_records GROUP BY id),
days AS (SELECT DISTINCT landed_day FROM brewery_records),
n AS (SELECT days.landed_day, count(f.id) AS new_ids FROM days LEFT JOIN f ON f.d = days.landed_day GROUP BY ALL)
SELECT landed_day, new_ids, CAST(sum(new_ids) OVER (ORDER BY landed_day) AS BIGINT) AS cumulative_ids FROM n
"""

MISSING_RUN_DAYS_SQL = """
WITH days AS (SELECT DISTINCT landed_day FROM brewery_records),
cal AS (SELECT CAST(unnest(generate_series(min(landed_day), max(landed_day), INTERVAL 1 DAY)) AS DATE) AS day FROM days)
SELECT day, (SELECT max(landed_day) FROM days WHERE landed_day < day) AS previous_landed,
       (SELECT min(landed_day) FROM days WHERE landed_day > day) AS next_landed
FROM cal WHERE day NOT IN (SELECT landed_day FROM days)
"""

_STRING_COLUMNS = (
    "id", "address_1", "address_2", "address_3", "brewery_type", "city", "country", "name", "phone",
    "postal_code", "state", "state_province", "street", "updated_at", "website_url",
)

TEXT_LENGTH_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(max(length({c})) AS INT) AS max_chars, "
    f"count_if(length({c}) > 255) AS over_255, count_if(regexp_matches({c}, '[^\\x00-\\x7F]')) AS non_ascii "
    "FROM brewery_records"
    for c in _STRING_COLUMNS
)

DUPLICATE_ROW_REPORT_SQL = f"""
WITH exact AS (SELECT DISTINCT * FROM brewery_records),
per AS (SELECT landed_day, count(*) AS row_count FROM brewery_records GROUP BY ALL),
d AS (SELECT landed_day, count(*) AS distinct_rows FROM exact GROUP BY ALL),
f AS (SELECT landed_day, count(*) AS filled_rows FROM (
        SELECT DISTINCT {", ".join(f"coalesce({c}, '') AS {c}" if c in _STRING_COLUMNS else c for c in (
            "id", "address_1", "address_2", "address_3", "brewery_type", "city", "country", "latitude", "longitude",
            "name", "phone", "postal_code", "state", "state_province", "street", "tags", "updated_at", "website_url",
            "landed_day"))} FROM exact) GROUP BY ALL)
SELECT landed_day, row_count, distinct_rows, row_count - distinct_rows AS repeated_rows,
       distinct_rows - filled_rows AS near_repeats
FROM per JOIN d USING (landed_day) JOIN f USING (landed_day)
"""

# Stored columns of brewery_records with their kinds, in table order.
_RECORD_COLUMNS = (
    ("id", "s"), ("address_1", "s"), ("address_2", "s"), ("address_3", "s"), ("brewery_type", "s"),
    ("city", "s"), ("country", "s"), ("latitude", "d"), ("longitude", "d"), ("name", "s"), ("phone", "s"),
    ("postal_code", "s"), ("state", "s"), ("state_province", "s"), ("street", "s"), ("tags", "a"),
    ("updated_at", "s"), ("website_url", "s"), ("landed_day", "t"),
)

COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS row_count, count_if({c} IS NULL) AS null_count, "
    + (f"count_if({c} IS NOT NULL AND trim({c}, ' ') = '')" if k == "s" else "CAST(0 AS BIGINT)")
    + " AS blank_count, "
    + (f"count_if(isnan({c}))" if k == "d" else "CAST(0 AS BIGINT)")
    + f" AS nan_count, count(DISTINCT {c}) AS distinct_count FROM brewery_records"
    for c, k in _RECORD_COLUMNS
)
