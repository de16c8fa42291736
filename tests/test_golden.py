"""Small hand-built inputs with known answers: silver and gold on edge-case
rows, and the page-scan rules on page sequences."""

import json

import pytest
from pyspark.sql import functions as F

from hopline.operators import cleaning, metrics, paging
from hopline.spec import BREWERIES

_COLS = [s for s, _ in BREWERIES.column_map]


def _records(spark, rows):
    schema = ", ".join(f"{c} {'double' if c in ('longitude', 'latitude') else 'string'}" for c in _COLS)
    full = [tuple(r.get(c) for c in _COLS) for r in rows]
    return spark.createDataFrame(full, schema)


def test_silver_and_gold_on_edge_case_rows(spark):
    # Made-up listings, one per cleaning rule.
    base = dict(brewery_type="micro", city="Austin", state_province="Texas")
    rows = [
        dict(base, id="1", country="United States", longitude=-97.75),
        dict(base, id="1", country="United States", longitude=-97.75),  # exact duplicate, removed
        dict(base, id="2", country=" United States"),  # trim and numeric fill
        dict(base, id="2", country="UNITED STATES"),  # equal only after cleaning, kept
        dict(base, id="3", brewery_type="brewpub", country="united states", longitude=-97.5),
        dict(base, id="3", brewery_type="brewpub", country="united states", phone="", longitude=-97.5),
        dict(base, id="4", city=" austin", country="United States", longitude=-97.25),
        dict(id="5", city="Douglas", country="isle of man", longitude=-4.5),
        dict(id="6", brewery_type="micro", city="Wien", state_province="Wien", country="ÖSTERREICH", longitude=16.25),
        dict(id="7", brewery_type="large"),
        dict(id="8", brewery_type="large", country="   "),
    ]
    silver = cleaning.silver_rows(_records(spark, rows))
    assert silver.count() == 10
    assert {r.country_value for r in silver.collect()} == {"Isle Of Man", "United States", "Österreich", ""}
    assert silver.where(F.col("id_brewery") == "2").where(F.col("longitude") == 0.0).count() == 2
    gold = metrics.sort_by_keys(metrics.gold_counts(silver)).collect()
    assert [tuple(r) for r in gold] == [
        ("", "", "", "large", 2),
        ("Isle Of Man", "", "Douglas", "", 1),
        ("United States", "Texas", " austin", "micro", 1),
        ("United States", "Texas", "Austin", "brewpub", 2),
        ("United States", "Texas", "Austin", "micro", 3),
        ("Österreich", "Wien", "Wien", "micro", 1),
    ]


def _page(n):
    return json.dumps([{"id": f"r{i}", "name": "n"} for i in range(n)])


def _log(spark, pages, attempt=1):
    rows = [(i + 1, 1, attempt, p, s, b) for i, (p, s, b) in enumerate(pages)]
    df = spark.createDataFrame(rows, "fetch_id long, feed_id long, attempt int, page long, status int, body string")
    return df.withColumn("run_day", F.to_date(F.lit("2026-03-01")))


SEQUENCES = [
    ([(1, 200, _page(200)), (2, 200, _page(200)), (3, 200, _page(50)), (4, 200, "[]")], 450, "ok"),
    ([(1, 200, _page(3)), (2, 200, _page(200)), (3, 200, "[]")], 203, "ok"),
    ([(1, 200, _page(200)), (2, 200, "[]"), (3, 200, _page(200))], 200, "ok"),
    ([(1, 200, _page(200)), (2, 200, "[]"), (3, 500, "")], 200, "ok"),
    ([(1, 200, _page(200)), (2, 200, "{}")], 200, "ok"),
    ([(1, 200, _page(200)), (2, 200, "null")], 200, "ok"),
    ([(1, 200, _page(200)), (2, 204, "")], 0, "failed"),
    ([(1, 200, _page(200)), (2, 429, '{"message": "slow down"}')], 0, "failed"),
    ([(1, 200, _page(200)), (2, 500, "")], 0, "failed"),
    ([(1, 200, _page(200)), (2, 200, "<html>")], 0, "failed"),
    ([(1, 200, '{"message": "x"}')], 0, "failed"),
    ([(1, 200, _page(2)), (3, 200, "[]")], 0, "failed"),
    ([(1, 200, _page(2)), (2, 200, _page(2))], 0, "open"),
]


@pytest.mark.parametrize("pages,records,outcome", SEQUENCES)
def test_page_sequences(spark, pages, records, outcome):
    log = _log(spark, pages)
    cut = paging.page_cutoff(paging.attempt_pages(paging.page_metadata(log))).collect()
    assert [r.outcome for r in cut] == [outcome]
    assert paging.landing_records(log).count() == records


def test_same_record_on_two_pages_lands_twice(spark):
    one = json.dumps([{"id": "same"}])
    log = _log(spark, [(1, 200, one), (2, 200, one), (3, 200, "[]")])
    assert [r.id for r in paging.landing_records(log).collect()] == ["same", "same"]


def test_highest_successful_attempt_lands(spark):
    a1 = _log(spark, [(1, 200, _page(1)), (2, 200, "[]")], attempt=1)
    a2 = _log(spark, [(1, 200, _page(2)), (2, 500, "")], attempt=2).withColumn("fetch_id", F.col("fetch_id") + 10)
    a3 = _log(spark, [(1, 200, _page(3)), (2, 200, "[]")], attempt=3).withColumn("fetch_id", F.col("fetch_id") + 20)
    recs = paging.landing_records(a1.unionByName(a2).unionByName(a3))
    assert recs.count() == 3


def test_copies_and_repeated_pages(spark):
    # Two log rows with one fetch_id are copies; a page logged under two
    # fetch_ids counts with the lower one.
    log = _log(spark, [(1, 200, _page(2)), (1, 200, _page(5)), (2, 200, "[]")])
    log = log.unionByName(log.where(F.col("fetch_id") == 1))
    assert paging.landing_records(log).count() == 2


def test_connected_components_on_long_chains(spark):
    from hopline.operators.matching import connected_components

    # A chain of 60 ids in shuffled order, a star and two separate pairs.
    chain = [f"c{i:03d}" for i in range(60)]
    order = chain[::7] + [c for c in chain if c not in chain[::7]]
    edges = [(order[i], order[i + 1]) for i in range(len(order) - 1)]
    edges += [("s0", f"s{i}") for i in range(1, 8)] + [("p1", "p2"), ("q2", "q1")]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    expected = {}
    for node in parent:
        root = find(node)
        members = sorted(n for n in parent if find(n) == root)
        expected[node] = members[0]
    df = spark.createDataFrame(edges, "u string, v string")
    got = {r.id: r.cluster_id for r in connected_components(df).collect()}
    assert got == expected


def test_nearest_and_radius_match_brute_force_on_awkward_points(spark):
    import math
    import random

    from hopline.operators import geo

    rng = random.Random(5)
    # Made-up locations: a dense cluster, points across the date line and near
    # both poles, far-away singles, and listings stacked on one point.
    pts = [(f"d{i:03d}", 52.0 + rng.random() * 0.002, 13.0 + rng.random() * 0.002) for i in range(60)]
    pts += [(f"e{i}", rng.uniform(-1, 1), 179.9995 if i % 2 else -179.9995) for i in range(6)]
    pts += [(f"n{i}", 89.9999, rng.uniform(-180, 180)) for i in range(4)]
    pts += [(f"s{i}", -89.99, rng.uniform(-180, 180)) for i in range(3)]
    pts += [(f"f{i}", rng.uniform(-60, 60), rng.uniform(-180, 180)) for i in range(20)]
    pts += [(f"t{i}", 10.0, 10.0) for i in range(3)]
    locs = spark.createDataFrame(pts, "id string, latitude double, longitude double")

    def hav(a, b):
        p1, p2 = math.radians(a[1]), math.radians(b[1])
        dl = math.radians(b[2]) - math.radians(a[2])
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(dl / 2) ** 2
        return 2 * 6371.0 * math.asin(min(1.0, math.sqrt(h)))

    got = {r.id: (r.nearest_id, r.distance_km) for r in geo.nearest_brewery(locs).collect()}
    for p in pts:
        best = min((hav(p, q), q[0]) for q in pts if q[0] != p[0])
        assert got[p[0]][0] == best[1] or math.isclose(hav(p, next(q for q in pts if q[0] == got[p[0]][0])), best[0], rel_tol=1e-12)
        assert math.isclose(got[p[0]][1], best[0], rel_tol=1e-9, abs_tol=1e-9)
    pairs = {(r.id_a, r.id_b) for r in geo.breweries_within_radius(locs).collect()}
    want = {(a[0], b[0]) for a in pts for b in pts if a[0] < b[0] and hav(a, b) <= 0.1}
    assert pairs == want
