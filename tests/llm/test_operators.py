"""The training-data operators against brute force, round trips and held-out texts.

All texts and pages are made up for the tests.
"""

import random
import re
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from hopline import session
from hopline.llm import byte_bpe, decontamination, html_text, language_id, near_duplicates, quality, queries, sharding
from hopline.llm import token_rollup, url_filter

DOCS = "doc_id long, text string, lang string, source string, key string, word string"
ODD = [None, "", " \n\t ", "ß" * 3000, "one two", "one two", "a" * 5000 + " b", "🙂 ＡＢ 12½", "x\r\ny\x0bz"]


def docs_of(spark, texts, lang=None, source="s"):
    """A table with repeated rows and columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, lang, source, "k", "w") for i, t in enumerate(texts)], DOCS)


def words(rng, n, letters="abcdefgh"):
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


def test_byte_bpe_equals_tiktoken_and_decodes(spark):
    import tiktoken

    ranks = byte_bpe.read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(ranks)}, special_tokens={})
    coder = byte_bpe.ByteBPE(byte_bpe.sentencepiece_model(ranks))
    for text in [*ODD, *(t.decode("utf-8", "ignore") for t in ranks[::50]), "<unk> <|endoftext|>"]:
        ids = coder.encode(text)
        assert ids.tolist() == expected.encode_ordinary(text or "")
        assert coder.decode(ids) == (text or "").encode()
    model = queries.bpe_model()
    rows = docs_of(spark, ODD)
    full = byte_bpe.with_tokens(rows.withColumn("n_tokens", F.lit("old")), "text", model).collect()
    assert len(full) == len(ODD) and all(r.intact and r.n_tokens == len(r.token_ids) for r in full)
    pair = rows.select(byte_bpe.encode(F.col("text"), model).alias("ids")).select(byte_bpe.decode(F.col("ids"), model).alias("b"))
    assert sorted(bytes(r.b) for r in pair.collect()) == sorted((t or "").encode() for t in ODD)
    assert byte_bpe.with_tokens(rows.limit(0), "text", model).count() == 0


def test_near_duplicate_groups_equal_brute_force():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 20)
    near = np.array([s ^ sum(1 << int(b) for b in rng.choice(62, rng.integers(0, 5), False)) for s in seeds for _ in range(15)])
    values = np.unique(near.astype(np.int64))

    def groups(links):
        label = {int(v): int(v) for v in values}
        for a, b in links:
            old, new = label[a], label[b]
            label = {k: new if g == old else g for k, g in label.items()}
        return {frozenset(k for k, g in label.items() if g == own) for own in label.values()}

    brute = [(int(a), int(b)) for a, b in combinations(values, 2) if bin((int(a) ^ int(b)) & (2**64 - 1)).count("1") <= 3]
    assert groups(near_duplicates.joining_links(values, None, 3)) == groups(brute)
    half = [(int(a), int(b)) for a, b in brute if (int(a) in values[::2]) != (int(b) in values[::2])]
    assert groups(near_duplicates.joining_links(values[::2], values[1::2], 3)) == groups(half)


def test_a_large_shard_is_cut_into_parts_without_losing_links(spark):
    chain = spark.range(60).select((F.lit(2**40) + F.expr("shiftleft(1L, cast(id % 16 AS int))") + F.expr("shiftleft(1L, cast(id % 15 AS int))")).alias("print")).distinct()
    ends = lambda links: sorted(r.cluster_id for r in near_duplicates.connected_components(links).select("id", "cluster_id").collect())
    assert ends(near_duplicates.near_links(chain, 3, part=7)) == ends(near_duplicates.near_links(chain, 3)) != []


def test_near_duplicates_of_odd_texts(spark):
    rows = near_duplicates.near_duplicate_groups(docs_of(spark, ODD)).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(ODD) and group[0] == group[1] == group[2] == 0 and group[5] == 4
    assert near_duplicates.near_duplicate_groups(docs_of(spark, []).limit(0)).count() == 0


def test_shards_differ_by_one_row_and_growth_moves_few(spark):
    rows = spark.range(5003).withColumnRenamed("id", "doc_id").withColumn("shard", F.lit("clash"))
    eight = {r.doc_id: r for r in sharding.shard_rows(rows, "doc_id", shards=8).collect()}
    nine = {r.doc_id: r.shard for r in sharding.shard_rows(rows, "doc_id", shards=9).collect()}
    slots = [sorted(r.slot for r in eight.values() if r.shard == s) for s in range(8)]
    assert len(eight) == 5003 and all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {625, 626}
    assert sum(nine[i] != r.shard for i, r in eight.items()) < 0.3 * 5003  # a plain modulus moves eight ninths
    assert sharding.shard_rows(rows.limit(0), "doc_id").count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    texts = [(" ".join(words(rng, 30, "aeioulmn")), "xx") for _ in range(40)] + [(" ".join(words(rng, 30, "bcdgtrke")), "yy") for _ in range(40)]
    rows = spark.createDataFrame([(i, t, l) for i, (t, l) in enumerate(texts)], "doc_id long, text string, lang string")
    model = language_id.train(rows.where("doc_id % 4 <> 2"), "text", "lang", queries.piece_vocabulary())
    found = rows.where("doc_id % 4 = 2").select("lang", language_id.identify(F.col("text"), model).alias("f")).collect()
    assert np.mean([r.lang == r.f.lang_pred for r in found]) >= 0.95
    odd = docs_of(spark, [None, "", "12 ½", "lamina"]).select(language_id.identify(F.col("text"), model).alias("f"), "doc_id").collect()
    assert [r.f.lang_pred for r in sorted(odd, key=lambda r: r.doc_id)] == ["und", "und", "und", "xx"]
    beside_digits = docs_of(spark, ["lamina₂", "½lamina", "²", "2lamina"]).orderBy("doc_id").select(language_id.identify(F.col("text"), model).alias("f"))
    assert [r.f.lang_pred for r in beside_digits.collect()] == ["xx", "xx", "und", "xx"]


def test_languages_without_labels_or_rows_and_on_a_tie(spark):
    vocabulary, docs = queries.piece_vocabulary(), docs_of(spark, ["lamina", None])
    for rows in (docs, docs.limit(0)):  # no label, no row
        model = language_id.train(rows, "text", "lang", vocabulary)
        assert not model.languages and docs.select(language_id.identify(F.col("text"), model).alias("f")).where("f.lang_pred <> 'und'").count() == 0
    both = docs_of(spark, ["lamina"], "zz").unionByName(docs_of(spark, ["lamina"], "aa"))
    found = docs.select(language_id.identify(F.col("text"), language_id.train(both, "text", "lang", vocabulary)).alias("f")).first().f
    assert (found.lang_pred, found.score) == ("aa", 0.5)


def test_word_likelihood_sums_over_all_segmentations():
    vocabulary = queries.piece_vocabulary()
    known = language_id._vocabulary(vocabulary)
    chances = np.random.default_rng(3).random((known.size + 2, 1))
    chances[-1] = 0
    model = language_id.LanguageModel(vocabulary, ("xx",), chances)

    def total(word):
        if not word:
            return 1.0
        ways = range(1, min(len(word), known.longest) + 1)
        return sum(chances[known.pieces.get(word[:n], known.size if n == 1 else known.size + 1), 0] * total(word[n:]) for n in ways)

    for word in ("the", "stations", "ж"):
        assert np.isclose(language_id.word_likelihoods([word], model)[0, 0], np.log(total("▁" + word)))


def test_leaks_with_substituted_words_are_found_and_others_left(spark):
    rng = random.Random(4)
    item, other = words(rng, 30), words(rng, 200)
    changed = list(item)
    changed[5] = changed[16] = changed[26] = "changed"
    texts = [" ".join(other[:40] + item + other[40:]), " ".join(other[:9] + changed + other), " ".join(other), " ".join(item[:8] + other), None, ""]
    benchmark = spark.createDataFrame([(7, " ".join(item).upper() + "!"), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.leaks(docs_of(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word, r.n_equal) for r in found) == [(0, 7, 40, 30), (1, 7, 9, 27)]


def test_masks_fit_wherever_words_may_differ():
    rules = decontamination.SeedRules()
    for length in range(1, rules.stretch + 1):
        most = max(n for n in range(length + 1) if length - n >= rules.agreeing * length)
        reads = [{start + i for i, bit in enumerate(mask) if bit == "1"} for mask in rules.masks_for(length) for start in range(length - len(mask) + 1)]
        assert all(any(not read & set(changed) for read in reads) for changed in combinations(range(length), most)), length


def test_leaks_are_found_at_every_place_and_with_any_words_changed(spark):
    rng = random.Random(9)
    items = {n: words(rng, n, "abcdefghijklmnop") for n in (9, 13)}
    benchmark = spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")
    texts = []
    for n, most in ((9, 1), (13, 2)):
        for changed in combinations(range(n), most):
            copy = ["changed" if i in changed else word for i, word in enumerate(items[n])]
            texts += [" ".join(["before"] * offset + copy + ["after"] * 9) for offset in (4, 5)]
    found = decontamination.leaks(docs_of(spark, texts), benchmark).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))


def test_short_items_are_found_and_empty_ones_are_not(spark):
    items = [(1, "Oslo"), (2, "who won it"), (3, "one two three four five"), (4, ""), (5, None), (6, "?!")]
    texts = ["from oslo.", "So, who won it?", "zero one two other four five six", "who won", "one other three four six", "", None]
    found = decontamination.leaks(docs_of(spark, texts), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(0, 1, 1), (1, 2, 1), (2, 3, 1)]


def test_furniture_lines_deplete_a_document_but_copies_stay(spark):
    rng = random.Random(5)
    line = lambda: " ".join(words(rng, 12))
    menu, page = [line() for _ in range(6)], [line() for _ in range(6)]
    full = ["\n".join([*menu, *(line() for _ in range(8))]) for _ in range(30)]
    bare = ["\n".join([*menu, line()]) for _ in range(30)]
    copies = ["\n".join(page)] * 40
    kept = {r.doc_id: r.kept for r in quality.judge(docs_of(spark, full + bare + copies)).collect()}
    assert all(kept[i] for i in range(30)) and not any(kept[i] for i in range(30, 60)) and all(kept[i] for i in range(60, 100))
    odd = quality.judge(docs_of(spark, ODD)).collect()
    assert len(odd) == len(ODD) and all(r.base_failed and not r.kept for r in odd)


def test_furniture_is_found_whatever_else_the_pages_share_or_repeat(spark):
    rng = random.Random(8)
    line = lambda n=12: " ".join(words(rng, n))
    rows, gone = [], set()
    for host in range(12):  # pages of ten shared lines and one of their own
        menu = [line() for _ in range(10)]
        rows += [("\n".join([*menu, line()]), f"menu {host}") for _ in range(30)]
    menu = [line() for _ in range(6)]
    rows += [("\n".join([*menu, line()]), "copied") for _ in range(60)]
    gone.update(range(len(rows)))
    page = "\n".join([*menu, *(line() for _ in range(8))])
    rows += [(page, "copied")] * 200
    article = [line(50) for _ in range(20)]
    for i in range(60):  # near copies: one word differs
        near = list(article)
        near[i % 20] += f" {line(1)}"
        rows.append(("\n".join(near), "near copies"))
    docs = spark.createDataFrame([(i, text, host) for i, (text, host) in enumerate(rows)], "doc_id long, text string, source string")
    assert {r.doc_id for r in quality.judge(docs).where("NOT kept").collect()} == gone


def test_page_text_leaves_boilerplate_out():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header class="site"><p>Site name</p></header><nav><a href=x>Home</a></nav>
    <div class="cookie-notice">We use cookies.</div><article><header><h1>A  head&amp;line</h1></header><p>First <b>bold<br>line<p>Second one.
    <script>var t="</p>";</script><aside>See also this page</aside><div class="comments"><p>A reader says that this is wrong, at some length, twice and thrice.</p></div>
    <p>Last</article><form><label>Mail</label></form><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A head&line\n\nFirst bold line\n\nSecond one.\n\nLast"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>x</nav>") == ""


def measured(text):
    """The text measures, word by word and window by window."""
    found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(found[i : i + 5]) for i in range(len(found) - 4)]
    repeated = {i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(5)}
    return len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated)


def test_text_measures_equal_brute_force():
    rng = random.Random(10)
    for text in [*ODD[:3], *ODD[4:], *("".join(rng.choices(["a ", "b ", "#é ", "\n", "a b a b a\n"], k=rng.randint(0, 60))) for _ in range(300))]:
        assert quality.measure(text) == measured(text)


def test_pages_whose_own_lines_begin_alike_are_told_apart(spark):
    rng = random.Random(11)
    line = lambda n=12: " ".join(words(rng, n))
    menu = [line() for _ in range(10)]
    pages = ["\n".join([*menu, f"This page is about {line(8)}"]) for _ in range(300)]
    copies = ["\n".join(line() for _ in range(11))] * 200
    kept = {r.doc_id: r.kept for r in quality.judge(docs_of(spark, pages + copies)).collect()}
    assert not any(kept[i] for i in range(300)) and all(kept[i] for i in range(300, 500))
    assert quality.judge(docs_of(spark, []).limit(0)).count() == 0


ARTICLE = """<article class="post comments-open"><h1>Head line</h1><p>First paragraph of the article, which has a sentence or two. And more.</p><p>Short one.</p></article>"""


def test_wrappers_and_odd_declarations_keep_the_article():
    remarks = f"<div id=comments><p>{'A reader says that this is wrong, at great length. ' * 9}</p></div><footer>Us</footer>"
    wanted = "Head line\n\nFirst paragraph of the article, which has a sentence or two. And more.\n\nShort one."
    for start in ('<div class="site has-sidebar">', '<form id="aspnetForm">', '<div class="no-comments layout">', '<div class="sidebar-page">', "<![ if !IE]>", "<![foo]>", "<![CDATA[ x ]]>"):
        for rest in ("", remarks, "<![endif]>", "<![ unfinished"):
            assert html_text.main_text(f"<body>{start}<nav><a href=x>Home</a></nav>{ARTICLE}{rest}") == wanted, (start, rest)
    plain = f"<form id=f><div>{ARTICLE.replace('<article', '<div').replace('</article', '</div').replace('h1', 'p')}</div></form>"
    assert html_text.main_text(plain) == wanted


def test_very_long_pages_empty_tables_and_repeated_rows(spark):
    blocks = [f"Paragraph {i} says something. It is text." for i in range(20_000)]
    page = "<div class=post>" + "".join(f"<p>{b}</p>" for b in blocks) + "</div>"
    rows = spark.createDataFrame([(1, page), (1, page), (2, None), (3, "<div>" * 5000 + "x")], "page_id long, html string")
    found = [r.text for r in rows.orderBy("page_id").select(html_text.extract_text("html").alias("text")).collect()]
    assert found[0] == found[1] == "\n\n".join(blocks) and found[2] == ""
    assert rows.limit(0).select(html_text.extract_text("html").alias("text")).count() == 0


def test_minimum_cut_equals_brute_force():
    rng = random.Random(6)
    for _ in range(60):
        n = rng.randint(1, 7)
        scores = [rng.randint(-9, 9) for _ in range(n)]
        ties = [(a, b, rng.randint(0, 6)) for a, b in combinations(range(n), 2) if rng.random() < 0.5]
        cost = lambda side: sum(max(s, 0) if not k else max(-s, 0) for s, k in zip(scores, side)) + sum(c for a, b, c in ties if side[a] != side[b])
        assert cost(html_text.source_side(scores, ties)) == min(cost([i >> j & 1 for j in range(n)]) for i in range(2**n))


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(3000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = url_filter.build_cascade(universe.where("key LIKE '%7'"), universe)
    assert universe.where(cascade.contains(F.col("key")) != F.col("key").endswith("7")).count() == 0
    urls = spark.createDataFrame([(1, "HTTP://A.Example.NET/en/x?q"), (2, "http://net"), (3, None), (4, "b.net/"), (5, "x://b.net/en/")], "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(urls, queries.URL_RULES).collect()}
    assert found[1] == ("a.example.net", "/en/x", "example.net/en/", "allow") and found[2] == ("net", "", None, "allow")
    assert found[3] == found[4] == ("", "", None, "allow") and found[5] == ("b.net", "/en/", "net/", "block")


def test_totals_follow_changes_and_count_a_batch_once(spark, scratch):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    one = spark.createDataFrame([(1, "a", "x", "v", 5), (2, "a", None, "v", 7), (3, "b", "x", "v", 1)], schema)
    two = spark.createDataFrame([(1, "a", "x", "v", 6), (2, "a", "x", "v", 7)], schema)
    for batch, before, after in (("1", one.limit(0), one), ("2", one, two), ("1", one.limit(0), one)):
        token_rollup.commit(spark, f"{scratch}/t", batch, token_rollup.changes_between(before, after))
    assert [tuple(r) for r in token_rollup.totals(spark, f"{scratch}/t").collect()] == [("a", "x", "v", 2, 13)]


def test_a_batch_that_stopped_anywhere_is_counted_once_when_sent_again(spark, scratch, monkeypatch):
    schema = "doc_id long, source string, lang string, tokenizer string, n_tokens long"
    rows = spark.createDataFrame([(1, "a", "x", "v", 5), (None, None, None, "v", 7), (None, None, None, "v", 7)], schema)
    changes = token_rollup.changes_between(rows.limit(0), rows)
    assert token_rollup.totals(spark, scratch).count() == 0

    def stop(*args):
        raise OSError("stopped")

    for step in ("deltas", "create_marker"):
        with monkeypatch.context() as patched:
            patched.setattr(token_rollup, step, stop)
            try:
                token_rollup.commit(spark, scratch, "1", changes)
            except OSError:
                pass
        assert token_rollup.totals(spark, scratch).count() == 0
    # A marker that was being written when its job was lost.
    session.write_marker(spark, f"{scratch}/batches/.half", "")
    assert token_rollup.commit(spark, scratch, "1", changes) and not token_rollup.commit(spark, scratch, "1", changes)
    assert sorted(map(tuple, token_rollup.totals(spark, scratch).collect()), key=str) == [("a", "x", "v", 1, 5), (None, None, "v", 1, 14)]
