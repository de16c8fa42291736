"""The licence scan against its rules, phrase counts and pairwise suppression; all notices are made up."""

import random
import re

from pyspark.sql import functions as F

from hopline.llm import license_scan, queries
from hopline.llm.license_rules import PHRASES, RULES


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_every_rule_has_a_keyword_and_a_gate():
    gates = license_scan.gates(rule.keyword for rule in RULES)
    assert all(len(rule.keyword) >= 3 and any(gate in rule.keyword for gate in gates) for rule in RULES)
    assert len(RULES) > 200 and all(re.compile(license_scan.numbered(rule.pattern)) for rule in RULES)


def test_phrases_are_counted_wherever_they_stand(spark, scratch):
    rng = random.Random(3)
    parts = [*PHRASES, "license", "CC", "BY", "rights", "public", "É", "x", "all-Rights\nRESERVED", "[cc]by", ""]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(200)] + [None, "", "--", "all rights reserved. " * 3000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, plain string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    for row in queries.document_licenses(spark, scratch).collect():
        words = words_of(texts[row.doc_id])
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        labels = sorted({label for _, label in places})
        assert (row.n_words, row.n_base, row.base_labels) == (len(words), len(places), ",".join(labels))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert set(labels) <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_notices_get_their_most_specific_label(spark):
    notices = {
        "Released under the MIT License.": ["mit"],
        "GNU Lesser General Public License, version 2.1": ["lgpl-2.1"],
        "GPLv3 or Apache-2.0": ["gpl-3.0", "apache-2.0"],
        "licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
        "http://creativecommons.org/licenses/by-sa/3.0/": ["cc-by-sa-3.0"],
        "the BSD 3-Clause License": ["bsd-3-clause"],
        "Alle Rechte vorbehalten": ["reserved"],
        "He went with success to occupy the general's public library.": [],
        "Wir kommen mit der Lizenz": [],
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = license_scan.scan(docs).orderBy("doc_id").collect()
    assert [[match.label for match in row.matches] for row in found] == list(notices.values())


def test_suppression_equals_comparing_all_pairs(spark):
    rng = random.Random(4)
    rows = []
    for i in range(150):
        starts = [(rng.randint(0, 9), rng.randint(0, 5), rng.randint(1, 3)) for _ in range(rng.randint(0, 8))]
        rows.append((i, [(a, a + n, rank, strength, str(rank)) for rank, (a, n, strength) in enumerate(starts)]))
    found = spark.createDataFrame(rows, f"id long, found array<{license_scan.MATCH}>").select("id", license_scan.unsuppressed(F.col("found")).alias("kept"))

    def gives_way(a, b):
        within = b[0] <= a[0] and a[1] <= b[1] and b[3] >= a[3]
        return within and (a[:2] != b[:2] or b[3] > a[3] or b[2] < a[2])

    for row in found.collect():
        own = rows[row.id][1]
        assert {m.rank for m in row.kept} == {a[2] for a in own if not any(gives_way(a, b) for b in own if b is not a)}


def test_repeated_and_missing_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "gpl"), (None, "gpl"), (1, None)], "doc_id long, text string")
    assert [len(r.matches) for r in license_scan.scan(docs).collect()] == [1, 1, 0]
    assert license_scan.scan(docs.limit(0)).count() == 0
