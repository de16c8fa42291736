from pyspark.sql import functions as F

from hopline.operators import places
from hopline.sources.tables import read_table


def _grouped(spark, rows):
    scored = spark.createDataFrame(rows, "listing_a long, listing_b long, score double, same_place boolean")
    return {r.listing_id: r.place_id for r in places.group_listings(scored).collect()}


def test_verdicts_bind_and_wrong_chains_are_parted(spark):
    found = _grouped(
        spark,
        [
            (1, 2, 0.1, True),  # the verdict counts, not the score
            (2, 3, 0.9, None),
            (3, 4, 0.6, None),  # would chain 1 and 4, which editors hold apart
            (1, 4, 0.9, False),
            (10, 11, 0.6, None),
            (20, 21, 0.2, None),
            (30, 31, 0.9, True),
            (31, 32, 0.9, True),
            (30, 32, 0.1, False),  # true pairs connect them all the same
            (40, 41, 1.0, None),
            (41, 42, 1.0, None),
            (40, 42, 0.1, False),  # no score can part these
        ],
    )
    place = lambda n: found.get(n, n)
    assert [place(n) for n in (1, 2, 3, 4)] == [1, 1, 1, 4]
    assert [place(n) for n in (10, 11, 20, 21)] == [10, 10, 20, 21]
    assert [place(n) for n in (30, 31, 32)] == [30, 30, 30]
    assert [place(n) for n in (40, 41, 42)] == [40, 41, 42]
    assert _grouped(spark, []) == {}


def test_merged_listing_takes_the_commonest_values(spark):
    columns = ", ".join(f"{c} string" for c in places.TEXT_FIELDS)
    blank = [None] * (len(places.TEXT_FIELDS) - 2)
    rows = [
        (1, "Ale", "micro", *blank, 0.0, None),
        (2, "Bar", " ", *blank, 0.0, 0.0),
        (3, "Bar", None, *blank, 50.0, 8.0),
        (4, "Ale", "", *blank, 51.0, 9.0),
        (5, " ", "\t", *blank, None, None),
    ]
    listings = spark.createDataFrame(rows, f"listing_id long, {columns}, latitude double, longitude double")
    same = spark.createDataFrame([(n, 1) for n in (1, 2, 3, 4)], "listing_id long, place_id long")
    found = {r.place_id: r for r in places.merge_listings(listings, same).collect()}
    assert found[1].listings == [1, 2, 3, 4]
    assert (found[1].name, found[1].brewery_type, found[1].street) == ("Bar", "micro", None)
    assert (found[1].latitude, found[1].longitude) == (50.0, 8.0)
    assert (found[5].listings, found[5].name, found[5].latitude) == ([5], None, None)


def test_withheld_verdicts_are_mostly_met(spark, sf001):
    listings, pairs = read_table(spark, sf001, "brewery_listings"), read_table(spark, sf001, "listing_pairs")
    withheld = F.pmod(F.xxhash64("pair_id"), F.lit(5)) == 1
    directory = places.listing_directory(listings, pairs.where(~withheld)).collect()
    place = {listing: r.place_id for r in directory for listing in r.listings}
    assert sorted(place) == sorted(r.listing_id for r in listings.select("listing_id").collect())
    assert all(r.place_id == min(r.listings) for r in directory)
    met = {True: [], False: []}
    for r in pairs.where(withheld).collect():
        met[r.same_place].append((place[r.listing_a] == place[r.listing_b]) == r.same_place)
    assert all(sum(hits) >= 0.9 * len(hits) > 0 for hits in met.values()), met
