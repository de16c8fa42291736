"""Counts over silver and gold: the published question (breweries per place
and type) and the reports built on it.

Aggregations run as partial (map-side) plus final hash aggregates, so a hot
country or state only sends one partial row per task through the shuffle.
Reports that rank or roll up start from gold, which is far smaller than
silver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hopline import session as S
from hopline.operators.cleaning import SILVER_ROWS_SQL
from hopline.spec import BREWERIES, GOLD_COUNT, GOLD_KEYS, PipelineSpec


def group_count(df: DataFrame, keys: Sequence[str] = GOLD_KEYS, name: str = GOLD_COUNT) -> DataFrame:
    """Rows per distinct key combination; NULL is a group value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def gold_counts(silver: DataFrame, spec: PipelineSpec = BREWERIES) -> DataFrame:
    """The gold question: silver rows per (country, state, city, type)."""
    return group_count(silver, spec.group_keys, spec.count_column)


def sort_by_keys(df: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Ascending binary string order, NULLs first.  A range exchange spreads
    the sort over tasks, splitting a hot leading key by the later keys."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def with_positions(df: DataFrame, keys: Sequence[str] = GOLD_KEYS) -> DataFrame:
    """Add ``position`` (1-based place in the total order of ``keys``) without
    pulling rows into one partition: sort by range, count rows per sorted
    partition, and add each partition's offset to the row's place in it.
    The keys must be unique for positions to be a permutation."""
    sorted_ids = sort_by_keys(df, keys).withColumn("_mid", F.monotonically_increasing_id())
    sorted_ids = S.cut_lineage(sorted_ids)
    with_part = sorted_ids.withColumn("_pid", F.shiftrightunsigned("_mid", 33)).withColumn(
        "_row", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    # One row per sorted partition: bounded by the partition count.
    sizes = with_part.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_offset")
    joined = with_part.join(F.broadcast(offsets), "_pid")
    return joined.withColumn("position", (F.col("_offset") + F.col("_row") + 1).cast("bigint")).drop(
        "_mid", "_pid", "_row", "_offset"
    )


def gold_rollup(gold: DataFrame, keys: Sequence[str] = GOLD_KEYS, count: str = GOLD_COUNT) -> DataFrame:
    """Counts at every level of the hierarchy: level 0 is the total, level
    ``len(keys)`` the gold groups; rolled-up key columns are NULL."""
    n = len(keys)
    rolled = gold.rollup(*keys).agg(F.sum(count).alias(count), F.grouping_id().alias("_gid"))
    level = F.lit(n) - F.bit_count("_gid")
    return rolled.select(level.cast("int").alias("level"), *keys, F.col(count).cast("bigint").alias(count))


def country_type_pivot(silver: DataFrame, type_codes: Sequence[str]) -> DataFrame:
    """One row per country, one count column per documented type code, plus
    ``other`` (any other value, '' and case variants included) and ``total``."""
    t = F.col("brewery_type")
    known = t.isin(*type_codes) if type_codes else F.lit(False)
    aggs = [F.count_if(t == F.lit(code)).alias(code) for code in type_codes]
    aggs += [F.count_if(~known).alias("other"), F.count(F.lit(1)).alias("total")]
    return silver.groupBy("country").agg(*aggs)


def type_share_by_country(silver: DataFrame) -> DataFrame:
    """Per (country, type): distinct ids and their share of the country's
    distinct ids (an id with two types counts in both)."""
    pairs = silver.select("country", "brewery_type", "id_brewery").distinct()
    per_type = pairs.groupBy("country", "brewery_type").agg(F.count(F.lit(1)).alias("breweries"))
    per_country = (
        pairs.select("country", "id_brewery").distinct().groupBy("country").agg(F.count(F.lit(1)).alias("_ids"))
    )
    return per_type.join(per_country, "country").select(
        "country", "brewery_type", "breweries", (F.col("breweries") / F.col("_ids")).alias("share")
    )


def top_cities_per_country(silver: DataFrame, top: int = 5) -> DataFrame:
    """Cities ranked by distinct breweries within their country (dense rank,
    ties kept), ranks 1 to ``top``."""
    cities = (
        silver.select("country", "state_province", "city", "id_brewery")
        .distinct()
        .groupBy("country", "state_province", "city")
        .agg(F.count(F.lit(1)).alias("breweries"))
    )
    w = Window.partitionBy("country").orderBy(F.col("breweries").desc())
    return cities.withColumn("rank", F.dense_rank().over(w).cast("int")).where(F.col("rank") <= top)


def type_rank_per_state(gold: DataFrame) -> DataFrame:
    """Types ranked by silver rows within each state (competition rank), with
    their share of the state's rows."""
    per = gold.groupBy("country", "state_province", "brewery_type").agg(
        F.sum(GOLD_COUNT).cast("bigint").alias(GOLD_COUNT)
    )
    state = Window.partitionBy("country", "state_province")
    return per.select(
        "country",
        "state_province",
        "brewery_type",
        GOLD_COUNT,
        F.rank().over(state.orderBy(F.col(GOLD_COUNT).desc())).cast("int").alias("rank"),
        (F.col(GOLD_COUNT) / F.sum(GOLD_COUNT).over(state)).alias("share"),
    )


def gold_reconciliation(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Per silver country: silver rows against the gold total and group count."""
    s = silver.groupBy("country").agg(F.count(F.lit(1)).alias("silver_rows"))
    g = gold.groupBy("country").agg(
        F.sum(GOLD_COUNT).cast("bigint").alias("gold_total"), F.count(F.lit(1)).alias("gold_groups")
    )
    return (
        s.join(g, "country", "left")
        .select(
            "country",
            "silver_rows",
            F.coalesce("gold_total", F.lit(0)).cast("bigint").alias("gold_total"),
            F.coalesce("gold_groups", F.lit(0)).cast("bigint").alias("gold_groups"),
        )
        .withColumn("matches", F.col("silver_rows") == F.col("gold_total"))
    )


class ReconciliationError(RuntimeError):
    """Gold does not add up to silver for some country."""


def assert_reconciled(report: DataFrame) -> None:
    """Fail the publish step when any country does not match."""
    bad = report.where(~F.col("matches")).select("country").orderBy("country").collect()
    if bad:
        raise ReconciliationError(
            "gold counts do not match silver for: " + ", ".join(repr(r.country) for r in bad)
        )


def breweries_without_contact(silver: DataFrame) -> DataFrame:
    """Distinct (id, name, country, city) of rows with neither phone nor site."""
    return (
        silver.where((F.col("phone") == "") & (F.col("website_url") == ""))
        .select("id_brewery", "name", "country", "city")
        .distinct()
    )


def conflicting_ids(silver: DataFrame) -> DataFrame:
    """Ids holding more than one distinct silver row."""
    return (
        silver.groupBy("id_brewery")
        .agg(
            F.count(F.lit(1)).alias("silver_rows"),
            F.count_distinct("name").alias("distinct_names"),
            F.count_distinct("brewery_type").alias("distinct_types"),
        )
        .where(F.col("silver_rows") > 1)
    )



# ---- SQL statements of the same results (DuckDB), used as test oracles -----

# The documented brewery type codes, in display order.
DOCUMENTED_TYPES = ("micro", "nano", "regional", "brewpub", "large", "planning", "bar", "contract", "proprietor", "closed")

_KEYS = "country, state_province, city, brewery_type"

GOLD_COUNTS_SQL = (
    f"SELECT {_KEYS}, count(*) AS total_breweries FROM ({SILVER_ROWS_SQL}) GROUP BY {_KEYS}"
)

GOLD_JOB_SQL = f"SELECT *, country AS country_value FROM ({GOLD_COUNTS_SQL})"

MULTI_KEY_SORT_SQL = (
    f"SELECT row_number() OVER (ORDER BY {_KEYS}) AS position, {_KEYS}, total_breweries FROM ({GOLD_COUNTS_SQL})"
)

GOLD_ROLLUP_SQL = (
    "SELECT (CAST(country IS NOT NULL AS INT) + CAST(state_province IS NOT NULL AS INT) + "
    "CAST(city IS NOT NULL AS INT) + CAST(brewery_type IS NOT NULL AS INT)) AS level, "
    f"{_KEYS}, CAST(count(*) AS BIGINT) AS total_breweries FROM ({SILVER_ROWS_SQL}) GROUP BY ROLLUP ({_KEYS})"
)

COUNTRY_TYPE_PIVOT_SQL = (
    "SELECT country, "
    + ", ".join(f"count_if(brewery_type = '{t}') AS {t}" for t in DOCUMENTED_TYPES)
    + ", count_if(brewery_type NOT IN ("
    + ", ".join(f"'{t}'" for t in DOCUMENTED_TYPES)
    + f")) AS other, count(*) AS total FROM ({SILVER_ROWS_SQL}) GROUP BY country"
)

TYPE_SHARE_BY_COUNTRY_SQL = f"""
WITH s AS ({SILVER_ROWS_SQL}),
t AS (SELECT country, brewery_type, count(DISTINCT id_brewery) AS breweries FROM s GROUP BY ALL),
c AS (SELECT country, count(DISTINCT id_brewery) AS ids FROM s GROUP BY ALL)
SELECT t.country, t.brewery_type, t.breweries, t.breweries / c.ids AS share FROM t JOIN c USING (country)
"""

TOP_CITIES_PER_COUNTRY_SQL = f"""
WITH c AS (SELECT country, state_province, city, count(DISTINCT id_brewery) AS breweries
           FROM ({SILVER_ROWS_SQL}) GROUP BY ALL),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY country ORDER BY breweries DESC) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""

TYPE_RANK_PER_STATE_SQL = f"""
WITH g AS (SELECT country, state_province, brewery_type, CAST(sum(total_breweries) AS BIGINT) AS total_breweries
           FROM ({GOLD_COUNTS_SQL}) GROUP BY ALL)
SELECT country, state_province, brewery_type, total_breweries,
       CAST(rank() OVER (PARTITION BY country, state_province ORDER BY total_breweries DESC) AS INT) AS rank,
       total_breweries / sum(total_breweries) OVER (PARTITION BY country, state_province) AS share
FROM g
"""

BREWERIES_WITHOUT_CONTACT_SQL = (
    f"SELECT DISTINCT id_brewery, name, country, city FROM ({SILVER_ROWS_SQL}) WHERE phone = '' AND website_url = ''"
)

CONFLICTING_IDS_SQL = (
    "SELECT id_brewery, count(*) AS silver_rows, count(DISTINCT name) AS distinct_names, "
    f"count(DISTINCT brewery_type) AS distinct_types FROM ({SILVER_ROWS_SQL}) GROUP BY id_brewery HAVING count(*) > 1"
)

GOLD_RECONCILIATION_SQL = f"""
WITH s AS (SELECT country, count(*) AS silver_rows FROM ({SILVER_ROWS_SQL}) GROUP BY ALL),
g AS (SELECT country, CAST(sum(total_breweries) AS BIGINT) AS gold_total, count(*) AS gold_groups
      FROM ({GOLD_COUNTS_SQL}) GROUP BY ALL)
SELECT country, silver_rows, gold_total, gold_groups, silver_rows = gold_total AS matches FROM s JOIN g USING (country)
"""

GOLD_FOR_COUNTRY_SQL = f"SELECT {_KEYS}, total_breweries FROM ({GOLD_COUNTS_SQL}) WHERE country = 'Norvania'"


def partition_balance(silver: DataFrame, rows_per_file: int = 1_000_000) -> DataFrame:
    """Silver rows per country partition, their share of all rows, and the
    number of files of about ``rows_per_file`` rows that partition should be
    written as, to spot countries that need splitting over several tasks."""
    per = silver.groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    everything = Window.partitionBy()
    return per.select(
        "country",
        "rows",
        (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
        F.ceil(F.col("rows") / F.lit(rows_per_file)).cast("bigint").alias("suggested_files"),
    )


PARTITION_BALANCE_SQL = f"""
WITH p AS (SELECT country, count(*) AS rows FROM ({SILVER_ROWS_SQL}) GROUP BY country)
SELECT country, rows, rows / sum(rows) OVER () AS share, CAST(ceil(rows / 1000000) AS BIGINT) AS suggested_files FROM p
"""
