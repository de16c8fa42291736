import os

import pytest
from pyspark.sql import functions as F

from hopline.operators import cleaning
from hopline.operators.cleaning import MissingColumnError, select_rename
from tests.oracle import diff

CASES = {
    "select_rename": (cleaning.run_select_rename, cleaning.SELECT_RENAME_SQL),
    "drop_duplicate_rows": (cleaning.run_drop_duplicate_rows, cleaning.DROP_DUPLICATE_ROWS_SQL),
    "fill_null_strings": (cleaning.run_fill_null_strings, cleaning.FILL_NULL_STRINGS_SQL),
    "fill_null_numeric": (cleaning.run_fill_null_numeric, cleaning.FILL_NULL_NUMERIC_SQL),
    "trim_spaces": (cleaning.run_trim_spaces, cleaning.TRIM_SPACES_SQL),
    "title_case": (cleaning.run_title_case, cleaning.TITLE_CASE_SQL),
    "partition_key_copy": (cleaning.run_partition_key_copy, cleaning.PARTITION_KEY_COPY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, name, which):
    root = os.path.join(data_dir, which)
    if not os.path.isdir(root):
        pytest.skip(f"{root} not present")
    run, sql = CASES[name]
    assert diff(run(spark, root), root, sql) == ""


def test_select_rename_names_missing_column(spark):
    df = spark.createDataFrame([("a", "b")], "id string, name string")
    with pytest.raises(MissingColumnError, match="brewery_type"):
        select_rename(df)


def test_title_case_examples(spark):
    # Spellings chosen to exercise the word and whitespace rules.
    rows = [("USA",), ("guinea-bissau",), ("côte d'ivoire",), ("south  korea",), ("\tireland\t",), ("ÖTLAND",), (None,), ("  ",)]
    df = spark.createDataFrame(rows, "country string")
    got = [r[0] for r in df.select(cleaning.title_case("country")).collect()]
    assert got == ["Usa", "Guinea-bissau", "Côte D'ivoire", "South  Korea", "\tireland\t", "Ötland", None, ""]


def test_numeric_fill_is_per_column_and_keeps_text(spark):
    df = spark.createDataFrame(
        [(None, 1.0), (float("nan"), None), (-0.0, 500.0)], "longitude double, latitude double"
    )
    got = [tuple(r) for r in cleaning.fill_null_numeric(df).collect()]
    assert got[0] == (0.0, 1.0) and got[1] == (0.0, 0.0) and got[2][1] == 500.0
    text = spark.createDataFrame([(None, "1.5")], "longitude string, latitude string")
    assert [tuple(r) for r in cleaning.fill_null_numeric(text).collect()] == [(None, "1.5")]


def test_dedup_runs_before_cleaning(spark):
    # Made-up listings: two rows that only become equal after cleaning both
    # stay (NULL against '').
    base = dict(id="1", name="n", brewery_type="micro", address_1=None, address_2=None, address_3=None,
                city="Austin", state_province="Texas", postal_code=None, country="united states",
                longitude=None, latitude=None, phone=None, website_url=None, street=None)
    other = dict(base, phone="")
    cols = list(base)
    schema = ", ".join(f"{c} {'double' if c in ('longitude', 'latitude') else 'string'}" for c in cols)
    df = spark.createDataFrame([tuple(base.values()), tuple(base.values()), tuple(other.values())], schema)
    out = cleaning.silver_rows(df)
    assert out.count() == 2
    assert {r.country for r in out.collect()} == {"United States"}
    assert out.where(F.col("country_value") == "United States").count() == 2
