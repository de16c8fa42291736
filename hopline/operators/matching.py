"""Duplicate listings: near-duplicate pairs and clusters of them.

Pairs come from an equi-join on a normalised signature (name, city, country
with case and spacing ignored).  Clusters never go through pairs: each
signature links its ids to the signature's least id (a star), and connected
components of those stars are found with the alternating large-star /
small-star rounds of Kiveris et al., "Connected Components in MapReduce and
Beyond" (SoCC 2014).  Each round is two aggregations and joins over edges,
no list of neighbours is ever gathered, and the round count grows with the
logarithm of the component size rather than its diameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline import session as S
from hopline.functions.text import loose_form
from hopline.operators.pairs import join_crowded


def signatures(records: DataFrame) -> DataFrame:
    """Distinct (id, name form, city form, country form) with a non-empty name form."""
    return (
        records.select(
            "id",
            loose_form("name").alias("nf"),
            loose_form("city").alias("cf"),
            loose_form("country").alias("kf"),
        )
        .where(F.col("nf") != "")
        .distinct()
    )


def near_duplicate_pairs(records: DataFrame) -> DataFrame:
    """Unordered pairs of different ids sharing a signature, with the least
    shared name form."""
    sig = signatures(records)
    a = sig.select(F.col("id").alias("id_a"), "nf", "cf", "kf")
    b = sig.select(F.col("id").alias("id_b"), "nf", "cf", "kf")
    pairs = join_crowded(a, b, ["nf", "cf", "kf"]).where(F.col("id_a") < F.col("id_b"))
    return pairs.groupBy("id_a", "id_b").agg(F.min("nf").alias("name_key"))


def star_edges(records: DataFrame) -> DataFrame:
    """Per signature, an edge from each of its ids to its least id: the same
    components as the pair graph with a linear number of edges."""
    sig = signatures(records)
    hub = sig.groupBy("nf", "cf", "kf").agg(F.min("id").alias("hub"))
    return (
        sig.join(hub, ["nf", "cf", "kf"])
        .where(F.col("id") != F.col("hub"))
        .select(F.col("id").alias("u"), F.col("hub").alias("v"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return (
        both.join(m, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    smaller = both.where(F.col("v") < F.col("u"))
    m = smaller.groupBy("u").agg(F.min("v").alias("m"))
    moved = smaller.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return moved.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return int(row[0]), int(row[1] or 0)


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (u, v), its component's least node.  Lineage is
    cut after every round so long chains do not grow the plan."""
    current = S.cut_lineage(edges.where(F.col("u") != F.col("v")).select("u", "v").distinct())
    seen = _fingerprint(current)
    if seen[0] == 0:
        return current.select(F.col("u").alias("id"), F.col("v").alias("cluster_id"))
    before = None
    while seen != before:
        current = S.cut_lineage(_small_star(_large_star(current)))
        before, seen = seen, _fingerprint(current)
    # Converged: every node points at its component's least node.
    both = _both_ways(current)
    label = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("cluster_id"))
    return label.select(F.col("u").alias("id"), "cluster_id")


def duplicate_clusters(records: DataFrame) -> DataFrame:
    """Ids in near-duplicate components of two or more, with the component's
    least id and size."""
    comp = connected_components(star_edges(records))
    sizes = comp.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "cluster_id").where(F.col("cluster_size") >= 2).select("id", "cluster_id", "cluster_size")


# ---- SQL statements of the same results (DuckDB), used as test oracles -----

def _form_sql(c: str) -> str:
    return f"lower(trim(regexp_replace(coalesce({c}, ''), '[\\s\\p{{Z}}]+', ' ', 'g'), ' '))"


_SIGNATURES_SQL = (
    f"SELECT DISTINCT id, {_form_sql('name')} AS nf, {_form_sql('city')} AS cf, {_form_sql('country')} AS kf "
    "FROM brewery_records"
)

NEAR_DUPLICATE_BREWERIES_SQL = f"""
WITH s AS ({_SIGNATURES_SQL})
SELECT a.id AS id_a, b.id AS id_b, min(a.nf) AS name_key
FROM s a JOIN s b ON a.nf = b.nf AND a.cf = b.cf AND a.kf = b.kf AND a.id < b.id WHERE a.nf <> ''
GROUP BY ALL
"""

DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE p AS ({NEAR_DUPLICATE_BREWERIES_SQL}),
e AS (SELECT id_a AS a, id_b AS b FROM p UNION SELECT id_b, id_a FROM p),
cc(id, label) AS (SELECT a, a FROM e UNION SELECT e.b, cc.label FROM cc JOIN e ON cc.id = e.a),
lab AS (SELECT id, min(label) AS cluster_id FROM cc GROUP BY id)
SELECT id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM lab
"""
