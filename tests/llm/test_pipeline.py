"""What each stage of the corpus pipeline keeps and drops; all documents are made up."""

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng, letters="aeioulmn", n=40):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def docs_of(spark, rows):
    """Rows of (doc_id, text) or (doc_id, text, lang)."""
    return spark.createDataFrame([(row[0], row[1], row[2] if len(row) > 2 else "xx", "s", None) for row in rows], DOCS)


@pytest.fixture()
def tables(spark, scratch):
    """A folder of tables with one benchmark item of thirty words, one of a single word and a null one."""
    item = prose(random.Random(9), n=30)
    spark.createDataFrame([(1, item), (2, "lamina"), (3, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, item


def kept(stage, spark, rows, tables=""):
    docs = docs_of(spark, rows)
    found = stage(spark, docs, tables)
    assert found.columns[: len(docs.columns)] == docs.columns and stage(spark, docs.limit(0), tables).count() == 0
    return sorted((r.doc_id for r in found.collect()), key=str)


def test_short_and_repetitive_texts_go(spark):
    rng = random.Random(1)
    good = prose(rng)
    rows = [(1, good), (2, "too short"), (3, None), (4, ""), (5, "a b c d e " * 20), (6, good), (None, prose(rng)), (7, good), (7, good)]
    assert kept(pipeline.keep_good_texts, spark, rows) == [1, 6, 7, 7, None]


def test_texts_without_a_known_language_go_and_missing_labels_are_filled_in(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng), "xx") for i in range(20)] + [(i, prose(rng, "bcdgtrke"), "yy") for i in range(20, 40)]
    rows += [(40, prose(rng), None), (None, prose(rng, "bcdgtrke"), None), (41, "12 34 !", None), (42, None, "xx"), (43, "", None)]
    assert kept(pipeline.keep_known_languages, spark, rows) == [*sorted(range(41), key=str), None]
    found = {r.doc_id: r.lang for r in pipeline.keep_known_languages(spark, docs_of(spark, rows), "").collect()}
    assert (found[40], found[None], found[0], found[39]) == ("xx", "yy", "xx", "yy")


def test_one_of_each_group_of_near_copies_stays(spark):
    rng = random.Random(3)
    long, other = prose(rng, n=2000), prose(rng, n=2000)
    near = long.replace(" ", " changed ", 1)
    assert kept(pipeline.keep_one_of_each_group, spark, [(5, long), (3, long), (9, near), (4, other), (4, other)]) == [3, 4]


def test_documents_with_a_benchmark_item_go(spark, tables):
    rng, (folder, item) = random.Random(4), tables
    changed = " ".join("changed" if i == 12 else word for i, word in enumerate(item.split()))
    rows = [(1, f"{prose(rng)} {item} {prose(rng)}"), (2, f"{prose(rng)} {changed}"), (3, prose(rng)), (4, "The lamina is thin."), (5, None), (None, prose(rng))]
    assert kept(pipeline.drop_benchmark_leaks, spark, rows, folder) == [3, 4, 5, None]


def test_texts_get_tokens_that_decode_to_them(spark):
    rows = [(1, "Some text, é"), (2, None), (None, ""), (1, "Some text, é")]
    assert kept(pipeline.encode_texts, spark, rows) == [1, 1, 2, None]
    found = pipeline.encode_texts(spark, docs_of(spark, rows), "").collect()
    assert all(r.intact and r.n_tokens == len(r.token_ids) for r in found) and {r.n_tokens for r in found if not r.text} == {0}


def test_all_stages_in_turn(spark, tables):
    rng, (folder, item) = random.Random(5), tables
    good = [prose(rng, n=200) for _ in range(12)]
    rows = [*enumerate(good), (20, good[0]), (21, "short"), (22, f"{prose(rng, n=200)} {item}"), (23, "1 2 3 4 5 6 7 8 9 10 11 12")]
    docs_of(spark, rows).write.parquet(f"{folder}/documents.parquet")
    found = pipeline.run(spark, folder).collect()
    assert sorted(r.doc_id for r in found) == list(range(12)) and all(r.intact and r.n_tokens > 0 for r in found)
