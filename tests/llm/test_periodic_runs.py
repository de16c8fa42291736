"""Periodic runs against a search of every start and period; the texts are made up."""

import random

from pyspark.sql import functions as F

from hopline.llm.periodic_runs import RunRules, collapse, find_runs, periodic_runs


def all_runs(words, rules):
    found, n = [], len(words)
    for period in range(1, n // rules.periods + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = (d for d in range(1, period) if period % d == 0)
            if end > start and length >= max(rules.length, rules.periods * period):
                if not any(words[start : start + length - d] == words[start + d : start + length] for d in smaller):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_text(rng):
    words = [rng.choice([b"a", b"b", b"c"][: rng.randint(1, 3)]) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < 0.6:
        start = rng.randrange(len(words))
        unit = words[start : start + rng.randint(1, 9)]
        words = words[:start] + (unit * 50)[: rng.randint(0, 90)] + words[:5]
    return words


def test_runs_equal_a_search_of_all_starts_and_periods():
    rng = random.Random(1)
    for _ in range(300):
        rules = RunRules(*rng.choice([(4, 2), (6, 3), (9, 3), (24, 3)]))
        texts = [periodic_text(rng) for _ in range(rng.randint(0, 5))]
        assert find_runs(texts, rules) == [all_runs(words, rules) for words in texts]


def test_a_very_long_periodic_text_is_one_run():
    words = [b"w%d" % (i % 7) for i in range(200_000)]
    assert find_runs([words, words[:3]]) == [[(0, 200_000, 7)], []]
    assert collapse(words, [(0, 200_000, 7)]) == b" ".join(words[:7])


def test_runs_of_odd_texts_in_groups_of_any_size(spark):
    texts = [None, "", " \n\t ", "ab " * 30, "ab " * 30, "x " + "É y " * 12 + "z", "one two", "a" * 5000]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    for group in (1, 50, 2**17):
        found = rows.select("doc_id", periodic_runs(F.col("text"), RunRules(group=group)).alias("f")).orderBy("doc_id").collect()
        assert [r.f.n_words for r in found] == [0, 0, 0, 30, 30, 26, 2, 1]
        assert [[tuple(run) for run in r.f.runs] for r in found] == [[], [], [], [(0, 30, 1)], [(0, 30, 1)], [(1, 24, 2)], [], []]
        assert [r.f.collapsed for r in found] == ["", "", "", "ab", "ab", "x É y z", "one two", "a" * 5000]
    assert rows.limit(0).select(periodic_runs(F.col("text")).alias("f")).count() == 0
