from collections import Counter

from pyspark.sql import functions as F

from hopline.operators import frequent, renames
from hopline.sources.tables import brewery_records


def _check(found, rows, columns):
    """All values of 1% are in ``found`` {(column, value): count}, none under 0.8%, counts within 0.1%."""
    for column in columns:
        exact = Counter(r[column] for r in rows)
        exact.pop(None, None)
        listed = {v: n for (c, v), n in found.items() if c == column}
        assert {v for v, n in exact.items() if n >= 0.01 * len(rows)} <= set(listed)
        for value, n in listed.items():
            assert exact[value] >= 0.008 * len(rows) and abs(n - exact[value]) <= 0.001 * len(rows)


def test_frequent_values_stay_within_their_error(spark, sf001):
    columns = ["id", "name", "city", "country", "phone", "address_2"]
    records = brewery_records(spark, sf001, [*columns, "landed_day"])
    rows = records.collect()
    found = frequent.frequent_values(records).collect()
    days = sorted({r.landed_day for r in rows})
    assert {r.landed_day for r in found} == set(days)
    for day in (days[0], days[len(days) // 2], days[-1]):
        for span, own in (("day", lambda d: d == day), ("to_date", lambda d: d <= day)):
            listed = {(r.column_name, r.value): r.row_count for r in found if (r.landed_day, r.span) == (day, span)}
            _check(listed, [r for r in rows if own(r.landed_day)], columns)
    # Any range of days can be merged.
    some = days[3:9]
    merged = frequent.values_of(frequent.merge_days(frequent.daily_sketches(records).where(F.col("landed_day").isin(some))))
    _check({(r.column_name, r.value): r.row_count for r in merged.collect()}, [r for r in rows if r.landed_day in some], columns)


def test_frequent_values_survive_more_values_than_a_sketch_tracks(spark):
    rows = spark.range(60_000).select(
        F.lit("2026-03-01").cast("date").alias("landed_day"),
        F.when(F.col("id") % 50 == 0, "n/a").when(F.col("id") % 50 == 1, "").when(F.col("id") % 2 == 0, F.col("id").cast("string")).alias("v"),
    )
    found = {(r.span, r.value): r.row_count for r in frequent.frequent_values(rows).collect()}
    assert set(found) == {(span, value) for span in ("day", "to_date") for value in ("n/a", "")}
    assert all(abs(n - 1200) <= 60 for n in found.values())
    assert frequent.frequent_values(rows.limit(0)).count() == 0


def test_renamed_columns_are_found_by_their_values(spark):
    old = spark.createDataFrame(
        [(i, f"n{i}", str(i % 7), float(i), None, "") for i in range(1000)],
        "id int, name string, kind string, latitude double, fax string, note string",
    )
    new = spark.createDataFrame(
        [(i, str(i % 7), f"n{i}", i, "", float("nan")) for i in range(500, 1500)],
        "id int, a string, b string, c int, d string, e double",
    )
    found = {r.column_name: (r.proposed_field, round(r.overlap, 2)) for r in renames.propose_renames(old, new).collect()}
    assert found == {"name": ("b", 0.33), "kind": ("a", 1.0), "latitude": ("c", 0.33), "fax": (None, 0.0), "note": (None, 0.0)}
    # Text never matches numbers, and an empty old table proposes nothing.
    numbers = new.select("id", "c")
    assert {r.column_name for r in renames.propose_renames(old, numbers).where("proposed_field IS NOT NULL").collect()} == {"latitude"}
    assert renames.propose_renames(old.limit(0), new).count() == 0


def test_overlap_of_many_values_is_close(spark):
    old = spark.range(0, 300_000).select(F.concat(F.lit("v"), "id").alias("old"))
    new = spark.range(200_000, 500_000).select(F.concat(F.lit("v"), "id").alias("new"))
    found = renames.propose_renames(old, new).first()
    assert found.proposed_field == "new" and abs(found.overlap - 0.2) < 0.02
