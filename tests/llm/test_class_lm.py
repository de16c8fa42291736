"""The class model against sums over every token in plain Python; the texts are made up."""

import math
import random
import tracemalloc
import zlib
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from hopline.llm import class_lm
from hopline.llm.class_lm import Settings

DOCS = "doc_id long, text string, word string"
SMALL = Settings(classes=4, sent=50, frequent=40, endings=16)


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], DOCS)


def words(rng, n, letters):
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


def alternating(rng, n):
    """Texts in which words of two kinds take turns."""
    ones, twos = words(rng, 60, "abcd"), words(rng, 60, "wxyz")
    return [" ".join(w for _ in range(20) for w in (rng.choice(ones), rng.choice(twos))) for _ in range(n)]


def tokens_of(text):
    return [*(text or "").encode().lower().split(), None]


def expected(model, train, text):
    """(tokens, known, base score, score), token by token."""
    counts = Counter(t for own in train for t in tokens_of(own))
    total = math.log10(sum(counts.values()) + len(counts) + 1)
    table = {r.word.encode(): (r.n, r["class"]) for r in model.words.collect()}
    assert {w: n for w, (n, _) in table.items()} == {w: n for w, n in counts.items() if w is not None}
    base = own_score = 0.0
    before = end = model.settings.classes
    for token in tokens_of(text):
        base += math.log10(counts[token] + 1) - total
        n, c = table.get(token, (0, end if token is None else model.endings[zlib.crc32(token[-3:]) % model.settings.endings]))
        own_score += model.transitions[before, c]
        if token is not None:
            own_score += model.known[c] + math.log10(n) if n else model.unknown[c]
        before = c
    own = tokens_of(text)
    return len(own), sum(counts[t] > 0 for t in own), base, own_score


@pytest.mark.parametrize("sent", [0, 50, 10_000])
def test_both_scores_equal_a_sum_over_the_tokens(spark, sent):
    rng = random.Random(7)
    texts = alternating(rng, 60)
    new = [" ".join(rng.choice([*texts[i].split(), "new", "É", "unseen"]) for _ in range(30)) for i in range(20)]
    model = class_lm.train(docs_of(spark, texts), settings=Settings(classes=4, sent=sent, frequent=40, endings=16))
    given = [*texts[:5], *new, None, "", " \n", "unseen only words", texts[0].split()[0]]
    found = {r.doc_id: r for r in class_lm.score(docs_of(spark, given), model).collect()}
    assert len(found) == len(given)
    for i, text in enumerate(given):
        row, want = found[i], expected(model, texts, text)
        assert (row.n_tokens, row.n_known) == want[:2] and np.allclose((row.base_score, row.score), want[2:])


@pytest.mark.parametrize("sent", [0, 50, 10_000])
def test_transitions_count_every_pair_of_neighbours(spark, sent):
    texts = [*alternating(random.Random(3), 60), None, "once"]
    settings = Settings(classes=4, sent=sent, frequent=40, endings=16)
    model = class_lm.train(docs_of(spark, texts), settings=settings)
    classes = {r.word.encode(): r["class"] for r in model.words.collect()} | {None: settings.classes}
    follows = np.zeros((settings.classes + 1, settings.classes + 1))
    for text in texts:
        path = [classes[token] for token in [None, *tokens_of(text)]]
        np.add.at(follows, (path[:-1], path[1:]), 1)
    assert np.allclose(model.transitions, class_lm._transitions(follows, settings))


def test_class_model_beats_single_words_on_held_out_texts(spark):
    texts = alternating(random.Random(7), 120)
    model = class_lm.train(docs_of(spark, texts[:100]), settings=SMALL)
    found = class_lm.score(docs_of(spark, texts[100:]), model).collect()
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    # Words that weren't exchanged get the class of their kind all the same.
    kinds = {}
    for row in model.words.collect():
        kinds.setdefault(row["class"], Counter())[row.word[0] in "abcd"] += row.n
    assert sum(max(own.values()) for own in kinds.values()) > 0.95 * sum(sum(own.values()) for own in kinds.values())


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    model = class_lm.train(docs_of(spark, alternating(random.Random(1), 50)), settings=SMALL)
    given = np.zeros(model.settings.classes + 1)
    for row in model.words.collect():
        given[row["class"]] += 10 ** model.known[row["class"]] * row.n
    given += 10**model.unknown
    given[-1] = 1  # the end token is alone in its class
    assert np.allclose((10**model.transitions * given).sum(1), 1)


def test_tasks_without_rows_and_tables_without_words(spark):
    texts = ["one two three", "two three four", "one two"]
    sparse = docs_of(spark, texts).repartition(8)  # most tasks have no row
    model = class_lm.train(sparse, settings=SMALL)
    assert [r.n_known for r in class_lm.score(sparse, model).orderBy("doc_id").collect()] == [4, 4, 3]
    for train in ([], [None, ""]):
        model = class_lm.train(docs_of(spark, train or ["x"]).limit(len(train)), settings=SMALL)
        found = class_lm.score(docs_of(spark, ["one", None]), model).orderBy("doc_id").collect()
        assert [(r.n_tokens, r.n_known) for r in found] == [(2, int(bool(train))), (1, int(bool(train)))]
        assert all(math.isfinite(r.score) and math.isfinite(r.base_score) for r in found)
    assert class_lm.score(docs_of(spark, ["x"]).limit(0), model).count() == 0


def _neighbour_counts(texts):
    """Counts of two words that take turns in every text: [row, side, class]."""
    codes = np.r_[np.arange(1000) % 2, 2].astype(np.int32)
    batch = pa.RecordBatch.from_pydict({"codes": [codes.tobytes()] * texts})
    parts = class_lm._neighbours(iter([batch]), np.arange(3), np.arange(3), 3, 3)
    return [np.frombuffer(part["counts"][0].as_py(), np.int32).reshape(3, 2, 3) for part in parts]


def test_neighbours_are_counted_a_few_texts_at_a_time():
    tracemalloc.start()
    (counts,) = _neighbour_counts(10_000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.tolist() == [[[0, 4_990_000, 10_000], [0, 5_000_000, 0]], [[5_000_000, 0, 0], [4_990_000, 0, 10_000]], [[0, 10_000, 0], [10_000, 0, 0]]]
    assert peak < 2**26


def test_neighbour_counts_begin_anew_before_they_overflow(monkeypatch):
    monkeypatch.setattr(class_lm, "FULL", 1_000_000)
    parts = _neighbour_counts(3000)
    assert len(parts) > 1 and all(part.sum() <= 2_000_000 for part in parts)
    monkeypatch.undo()
    assert np.array_equal(np.sum(parts, axis=0), _neighbour_counts(3000)[0])


def _word_batch(n):
    """Texts of a thousand words each, in which no word comes twice."""
    return pa.RecordBatch.from_pydict({"text": [" ".join(f"word-{i}" for i in range(j, j + 1000)) for j in range(0, n, 1000)]})


def _own_memory():
    """MB of this process that no file backs."""
    status = Path("/proc/self/status").read_text().split()
    return int(status[status.index("RssAnon:") + 1]) / 1e3


def _kept_after_counting():
    batch = _word_batch(450_000)
    sum(map(len, class_lm._counted(iter([batch.slice(0, 1)]))))
    before = _own_memory()
    assert sum(map(len, class_lm._counted(iter([batch])))) == 450_000
    return _own_memory() - before


def test_a_worker_gives_back_memory_after_counting_words():
    # A process of its own has no memory that other tests left.
    with ProcessPoolExecutor(1, mp_context=get_context("spawn")) as worker:
        assert worker.submit(_kept_after_counting).result() < 40


def test_word_counts_passed_on_in_parts_are_whole(monkeypatch):
    monkeypatch.setattr(class_lm, "HELD", 1000)
    monkeypatch.setattr(class_lm, "RUN", 2**14)
    found = Counter()
    parts = list(class_lm._counted(iter([_word_batch(5000)] * 3)))
    for part in parts:
        for row in part.to_pylist():
            found[row["word"]] += row["n"]
    assert max(map(len, parts)) < 5000 and found == {f"word-{i}": 3 for i in range(5000)}
