"""Models trained and applied with Spark ML on the bronze history.

* ``brewery_type_classifier``: learns the documented brewery type from the
  words of the name, the website host and the place (multinomial naive
  Bayes over hashed tokens), then predicts it for listings whose type is
  missing or not a documented code.
* ``duplicate_listing_matcher``: learns from the pairs of submitted listings
  that editors have reviewed which listings describe one place, and scores
  every pair that agrees in some contact detail or place and name.

Both hold out a deterministic fifth of their examples (by a hash of the id)
and report accuracy on it, so a change that hurts the model is visible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.functions.geo import haversine_km, usable_location
from hopline.functions.text import digits_only, normalise_country, url_host
from hopline.operators.pairs import join_crowded
from hopline.session import cut_lineage


@dataclass
class ModelResult:
    predictions: DataFrame
    held_out_accuracy: float | None
    held_out_rows: int
    baseline_accuracy: float | None = None


def _held_out(key: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(5)) == 0


def _type_features(df: DataFrame) -> DataFrame:
    words = F.regexp_extract_all(F.lower(F.coalesce("name", F.lit(""))), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    host = F.coalesce(url_host("website_url"), F.lit(""))
    place = F.array(
        F.concat(F.lit("country="), normalise_country("country")),
        F.concat(F.lit("state="), F.lower(F.coalesce("state_province", F.lit("")))),
        F.concat(F.lit("host="), host),
    )
    host_words = F.transform(F.split(host, r"[.\-]"), lambda w: F.concat(F.lit("hw="), w))
    return df.withColumn("tokens", F.concat(F.transform(words, lambda w: F.concat(F.lit("w="), w)), host_words, place))


def brewery_type_classifier(records: DataFrame, types: DataFrame) -> ModelResult:
    """Train on listings with a documented type; predict for the rest."""
    cols = ["id", "name", "website_url", "country", "state_province", "city", "brewery_type"]
    listings = records.select(*cols).distinct()
    codes = types.select(F.col("brewery_type").alias("_code"))
    known = listings.join(codes, listings.brewery_type == codes._code, "left_semi")
    unknown = listings.join(codes, listings.brewery_type == codes._code, "left_anti")
    # Features are materialised once: fitting, held-out scoring and the
    # baseline all read them.
    data = cut_lineage(_type_features(known))
    train, test = data.where(~_held_out(F.col("id"))), data.where(_held_out(F.col("id")))
    indexer = StringIndexer(inputCol="brewery_type", outputCol="label", handleInvalid="keep").fit(train)
    # Multinomial naive Bayes: one distributed pass of token counts per type,
    # and it falls back to the class prior when the words carry no signal.
    pipe = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 14),
            NaiveBayes(smoothing=1.0, modelType="multinomial"),
        ]
    )
    model = pipe.fit(indexer.transform(train))
    to_label = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=indexer.labels)
    scored_test = to_label.transform(model.transform(indexer.transform(test)))
    acc_row = scored_test.agg(
        F.avg((F.col("predicted_type") == F.col("brewery_type")).cast("double")), F.count(F.lit(1))
    ).first()
    top = test.groupBy("brewery_type").count().orderBy(F.desc("count")).first()
    baseline = top["count"] / acc_row[1] if top and acc_row[1] else None
    preds = to_label.transform(model.transform(_type_features(unknown)))
    out = preds.select(
        "id",
        "name",
        F.col("brewery_type").alias("brewery_type_raw"),
        "predicted_type",
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )
    return ModelResult(out, acc_row[0], int(acc_row[1]), baseline)


def _known(text: Column) -> Column:
    return F.when(text != "", text)


def listing_attributes(listings: DataFrame) -> DataFrame:
    """Each listing's details in a form that can be compared, NULL where not known."""
    plain = lambda column: _known(F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]", ""))
    located = usable_location(F.col("latitude"), F.col("longitude"))
    return listings.select(
        "listing_id",
        plain(F.regexp_replace(F.lower("name"), "^the ", "")).alias("name"),
        plain(F.col("city")).alias("city"),
        _known(F.regexp_extract("street", r"\d+", 0)).alias("house"),
        _known(F.trim("postal_code")).alias("postcode"),
        # The last ten digits leave out country codes.
        _known(F.right(digits_only(F.coalesce("phone", F.lit(""))), F.lit(10))).alias("phone"),
        _known(F.regexp_replace(url_host("website_url"), r"^www\.", "")).alias("site"),
        F.when(located, F.col("latitude")).alias("latitude"),
        F.when(located, F.col("longitude")).alias("longitude"),
    )


#: Side in degrees of the cells in which listings count as near each other.
NEAR_CELL = 0.002


def candidate_pairs(attributes: DataFrame) -> DataFrame:
    """Pairs (listing_a < listing_b) that share a phone number, a postcode and
    house number, a postcode or city and the start of the name, or a spot on the map.

    Each key is as narrow as one place and its neighbours, so the pairs grow
    with the listings and not with the size of a city."""
    start = lambda n: F.left("name", F.lit(n))
    cell = lambda c, shift: F.floor(F.col(c) / NEAR_CELL + shift)
    # Two grids per axis, half a cell apart, so that no border parts near neighbours.
    cells = [F.concat_ws(",", F.lit(f"spot{x}{y}"), cell("latitude", x / 2), cell("longitude", y / 2)) for x in (0, 1) for y in (0, 1)]
    keys = [
        F.concat(F.lit("phone "), "phone"),
        F.concat(F.lit("house "), "postcode", F.lit(" "), "house"),
        F.concat(F.lit("postcode "), "postcode", F.lit(" "), start(3)),
        F.concat(F.lit("city "), "city", F.lit(" "), start(6)),
        *[F.when(F.col("latitude").isNotNull(), c) for c in cells],
    ]
    keyed = attributes.select("listing_id", F.explode(F.array_compact(F.array(*keys))).alias("key"))
    a, b = keyed.withColumnRenamed("listing_id", "listing_a"), keyed.withColumnRenamed("listing_id", "listing_b")
    return join_crowded(a, b, ["key"]).where("listing_a < listing_b").select("listing_a", "listing_b").distinct()


def _pair_features(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """``pairs`` with, per detail, whether both sides know it and agree or differ."""
    for side in "ab":
        pairs = pairs.join(attributes.select(*[F.col(c).alias(c if c == "listing_id" else f"{side}_{c}") for c in attributes.columns])
                           .withColumnRenamed("listing_id", f"listing_{side}"), f"listing_{side}")
    km = haversine_km(F.col("a_latitude"), F.col("a_longitude"), F.col("b_latitude"), F.col("b_longitude"))
    longest = F.greatest(F.length("a_name"), F.length("b_name"), F.lit(1))
    same = {c: F.col(f"a_{c}") == F.col(f"b_{c}") for c in ("city", "house", "postcode", "phone", "site")} | {"spot": km < 0.3}
    flag = lambda condition: F.coalesce(condition.cast("double"), F.lit(0.0))
    return pairs.select(
        "listing_a",
        "listing_b",
        "same_place",
        F.coalesce(1 - F.levenshtein("a_name", "b_name") / longest, F.lit(0.0)).alias("name_similarity"),
        *[flag(condition).alias(f"same_{c}") for c, condition in same.items()],
        *[flag(~condition).alias(f"other_{c}") for c, condition in same.items()],
    )


def duplicate_listing_matcher(listings: DataFrame, reviewed: DataFrame) -> ModelResult:
    """Score pairs of listings for describing one place: all candidates and all
    ``reviewed`` pairs (listing_a, listing_b, same_place), from which it learns.

    Pairs reviewed more than once count as one place if any review says so.
    Raises ``ValueError`` unless there are reviewed pairs of both kinds."""
    attributes = cut_lineage(listing_attributes(listings).dropDuplicates(["listing_id"]))
    labels = reviewed.where("listing_a != listing_b AND same_place IS NOT NULL").groupBy(
        F.least("listing_a", "listing_b").alias("listing_a"), F.greatest("listing_a", "listing_b").alias("listing_b")
    ).agg(F.bool_or("same_place").alias("same_place"))
    pairs = candidate_pairs(attributes).join(labels, ["listing_a", "listing_b"], "full")
    features = cut_lineage(_pair_features(pairs, attributes))
    known = features.where("same_place IS NOT NULL").withColumn("label", F.col("same_place").cast("double"))
    held_out = _held_out(F.concat_ws("|", "listing_a", "listing_b"))
    train = known.where(~held_out)
    if train.select("label").distinct().count() < 2:
        raise ValueError("reviewed pairs of both kinds are needed to learn from")
    inputs = [c for c in features.columns if c not in ("listing_a", "listing_b", "same_place")]
    assembled = VectorAssembler(inputCols=inputs, outputCol="features")
    model = Pipeline(stages=[assembled, LogisticRegression(maxIter=50, regParam=0.01)]).fit(train)
    scored = model.transform(features).withColumn("score", vector_to_array("probability")[1])
    right = ((F.col("score") >= 0.5) == F.col("same_place")).cast("double")
    accuracy, n = scored.where(F.col("same_place").isNotNull() & held_out).agg(F.avg(right), F.count("*")).first()
    return ModelResult(scored.select("listing_a", "listing_b", "same_place", "score", *inputs), accuracy, int(n))
