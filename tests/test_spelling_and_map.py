"""Misspelled cities against all pairs, and the table stored by location; places are made up."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from hopline.operators import spelling
from hopline.plans import layers, map_store


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def misspelled(rng, name):
    letters = list(name)
    for _ in range(rng.randint(1, 3)):
        at, new = rng.randrange(len(letters) + 1), rng.choice("abcé🙂")
        letters[at : at + rng.randint(0, 1)] = [new] * rng.randint(0, 1)
    return "".join(letters).strip()


def test_misspelled_cities_equal_comparing_all_pairs(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices("abcé", k=n)) for n in (1, 2, 3, 5, 8, 12, 29, 30, 31, 32, 33, 34, 35, 60, 200) for _ in range(3)]
    names += [near for name in names for near in (misspelled(rng, name) for _ in range(3)) if near]
    rows = [(str(rng.randint(0, 300)), rng.choice(["X", " x ", None]), f" {name.upper()}") for name in names for _ in range(rng.randint(1, 4))]
    rows += [("1", "x", None), ("1", "x", " ")]
    sizes = {}
    for key, country, city in rows:
        if (city or "").strip():
            sizes.setdefault(((country or "").strip().lower(), city.strip().lower()), set()).add(key)
    want = set()
    for (ca, a), (cb, b) in combinations(sizes, 2):
        if ca == cb and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2:
            common, rare = sorted((a, b), key=lambda n: (-len(sizes[ca, n]), n.encode()))
            want.add((ca, rare, common, edits(a, b), len(sizes[ca, rare]), len(sizes[ca, common])))
    found = spelling.misspelled_cities(spark.createDataFrame(rows, "id string, country string, city string")).collect()
    assert len(found) == len(want) > 50 and {tuple(r) for r in found} == want


PLACES = [(40.0, -97.0), (42.0, -93.0), (41.0, -95.0), (41.0, -95.0), (39.99, -95.0), (0.0, 0.0), (0.0, 179.5), (0.0, -179.5), (-95.0, 400.0), (90.0, 180.0), (-90.0, -180.0)]


def stored(spark, places, path):
    columns = {f.name: F.lit(None).cast(f.dataType) for f in layers.SILVER_SCHEMA} | {"latitude": F.col("a"), "longitude": F.col("b")}
    silver = spark.createDataFrame(places, "a double, b double").select(*[c.alias(n) for n, c in columns.items()])
    map_store.write_by_location(silver, path)
    return lambda *window: sorted((r.latitude, r.longitude) for r in map_store.in_window(spark, path, *window).collect())


def test_windows_hold_exactly_their_places(spark, scratch):
    rng = random.Random(2)
    places = PLACES + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(500)]
    window = stored(spark, places, f"{scratch}/map")
    assert window(40, 42, -97, -93) == sorted(p for p in places if 40 <= p[0] <= 42 and -97 <= p[1] <= -93)
    assert window(-1, 1, 179, -179) == sorted(p for p in places if -1 <= p[0] <= 1 and (p[1] >= 179 or p[1] <= -179))
    assert window(-1000, 1000, -1000, 1000) == sorted(p for p in places if p != (0.0, 0.0))
    assert window(10, 10, 10, 10) == [] and stored(spark, places[:0], f"{scratch}/none")(40, 42, -97, -93) == []
    both = window(0, 30, -50, 20) + window(0, 30, 20, 60)
    assert sorted(both) == window(0, 30, -50, 60)


def test_a_window_reads_only_files_near_it(spark, scratch):
    rng = random.Random(3)
    places = [(rng.uniform(30, 50), rng.uniform(-110, -80)) for _ in range(4000)]
    stored(spark, places, f"{scratch}/map")
    found = map_store.in_window(spark, f"{scratch}/map", 41, 42, -97, -96)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().apply(0)
    files = scan.metrics().apply("numFiles").value()
    total = spark.read.parquet(f"{scratch}/map").select("_metadata.file_path").distinct().count()
    assert files <= total / 3 and "GreaterThanOrEqual(latitude,41.0)" in plan.toString()
