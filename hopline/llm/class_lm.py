"""Brown class-based bigram language model.

A text's probability is a chain of two factors per token: the probability of
the token's class after the class before it, and that of the token in its class.
Classes come from exchange clustering, which moves each word to the class that
makes the training text most likely, given the classes of its neighbours.

The most frequent words are exchanged with each other, round by round, with all
others grouped by their ending.  Each other word is then put in the class that its
own neighbours make most likely.  So every training word has a class and a count of
its own, and the classes' transitions are counted over every pair of neighbouring
training tokens; endings only name the class of unseen words.

The rounds read texts in which words are numbers.  The most frequent words, which
make up most of a text, are numbered by their rank; the rest are grouped and joined
by Spark, both in training and in scoring.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopline.llm.staging import staged


@dataclass(frozen=True)
class Settings:
    classes: int = 48
    #: Words that are exchanged between classes in rounds.
    frequent: int = 3072
    #: Groups of the other words by their last three bytes.
    endings: int = 1024
    #: Words whose classes and counts are sent to every scoring task.
    sent: int = 2**17
    rounds: int = 6
    #: Weight of a class's overall frequency against its frequency after one class.
    prior: float = 50.0

    @property
    def end(self) -> int:
        """The unit of the token that ends a text, and stands before its first word."""
        return self.frequent + self.endings

    @property
    def units(self) -> int:
        return self.end + 1


@dataclass(frozen=True)
class ClassModel:
    settings: Settings
    #: (word, n, class) of every training word.
    words: DataFrame
    #: The same of the most frequent words.
    sent: pa.Table
    #: The class of unseen words with each ending.
    endings: np.ndarray
    #: log10 of a class's probability after another (row: the one before); the
    #: last class is that of the end token.
    transitions: np.ndarray
    #: log10 factors of a class: of a known word's count, and of an unknown word.
    known: np.ndarray
    unknown: np.ndarray
    tokens: int
    distinct: int
    texts: int


#: Bytes of text, or of its tokens' codes, that a task works on at once.
RUN = 2**21
#: Words whose counts a task holds before it passes them on.
HELD = 100_000


def _runs(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows, a few texts at a time."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy())
        cuts = np.flatnonzero(np.diff(size // RUN)) + 1
        for start, stop in pairwise([0, *cuts.tolist(), len(batch)]):
            yield batch.slice(start, stop - start)
        # Python workers stay for later tasks, and with them memory that Arrow keeps at hand.
        pa.default_memory_pool().release_unused()


def _words(texts: pa.Array) -> pa.ListArray:
    """The words of each text with A-Z in lower case; null without any."""
    texts = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    return pc.ascii_split_whitespace(pc.if_else(pc.equal(texts, ""), None, texts))


@dataclass(frozen=True)
class Codes:
    """A number for every token: a word's place among ``listed``, or for others
    their number plus that of the group of their ending; the end comes last."""

    listed: pa.Array
    endings: int

    @property
    def end(self) -> int:
        return len(self.listed) + self.endings

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """(the texts' tokens one after the other, the place of each text's end, the words not listed)."""
        lists = _words(texts)
        words = pc.list_flatten(lists)
        own = pc.fill_null(pc.index_in(words, value_set=self.listed), -1).to_numpy(zero_copy_only=False).astype(np.int32)
        unlisted = np.flatnonzero(own < 0)
        others = words.take(pa.array(unlisted))
        last = pc.binary_slice(others.cast(pa.binary()), -3, None).dictionary_encode()
        groups = np.array([zlib.crc32(ending) % self.endings for ending in last.dictionary.to_pylist()], np.int32)
        own[unlisted] = len(self.listed) + groups[last.indices.to_numpy()]
        ends = np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy() + 1) - 1
        codes = np.full(len(own) + len(ends), self.end, np.int32)
        is_word = np.ones(len(codes), bool)
        is_word[ends] = False
        codes[is_word] = own
        return codes, ends, others


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) of a task's texts; a word may come again once its count was passed on."""
    nothing = pa.table({"word": pa.array([], pa.string()), "n": pa.array([], pa.int64())})
    found = nothing
    for run in _runs(batches):
        counts = pc.value_counts(pc.list_flatten(_words(run["text"])))
        new = pa.table({"word": counts.field("values").cast(pa.string()), "n": counts.field("counts")})
        found = pa.concat_tables([found, new]).group_by("word").aggregate([("n", "sum")]).rename_columns(["word", "n"])
        if len(found) > HELD:
            yield from found.to_batches()
            found = nothing
    yield from found.to_batches()


def _word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts, summed up within each task first."""
    return texts.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _coded(texts: DataFrame, codes: Broadcast) -> DataFrame:
    """Per text the codes of its tokens and, parted by spaces, its words that aren't listed."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches):
            found, ends, others = codes.value.of(run["text"])
            raw, bounds = found.tobytes(), [0, *((ends + 1) * found.itemsize).tolist()]
            unlisted = np.cumsum((found >= len(codes.value.listed)) & (found < codes.value.end))
            own = pa.ListArray.from_arrays(pa.array(np.r_[0, unlisted[ends]], pa.int32()), others.cast(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array([raw[i:j] for i, j in pairwise(bounds)], pa.binary()), pc.binary_join(own, " ")], ["codes", "text"])

    return texts.mapInArrow(code, "codes binary, text string")


def _tokens(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["codes"].to_pylist()), np.int32)


#: Rows of neighbour counts that are added up together.
BLOCK = 2**9
#: Tokens that one table of 32-bit counts can take without an overflow.
FULL = 2**31 - 1


def _neighbours(batches: Iterator[pa.RecordBatch], row_of: np.ndarray, class_of: np.ndarray, n_rows: int, width: int) -> Iterator[pa.RecordBatch]:
    """Blocks of the counts [row, side, class] of a task's tokens."""
    total, one, added = np.zeros(n_rows * 2 * width, np.int32), np.int32(1), 0

    def blocks() -> Iterator[pa.RecordBatch]:
        for block in range(0, n_rows, BLOCK):
            part = total[block * 2 * width : (block + BLOCK) * 2 * width]
            yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "counts": [part.tobytes()]})

    for run in _runs(batches, "codes"):
        codes = _tokens(run)
        if added + len(codes) > FULL:
            yield from blocks()
            total[:], added = 0, 0
        added += len(codes)
        # The last token is an end, and an end stands before the first word.
        before, after = class_of[np.roll(codes, 1)], class_of[np.roll(codes, -1)]
        own = row_of[codes].astype(np.int64)
        used = own >= 0
        first = own[used] * (2 * width)
        np.add.at(total, first + before[used], one)
        np.add.at(total, first + width + after[used], one)
    yield from blocks()


def _beside(coded: DataFrame, rows: np.ndarray, classes: np.ndarray, then: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``then`` of the counts [row, side, class] of the classes before (0) and after (1)
    each row's tokens.  ``rows`` and ``classes`` hold those of every code; a row of -1 isn't counted.

    Each task adds up one table, whose size doesn't depend on that of the texts."""
    sc = coded.sparkSession.sparkContext
    width, n_rows = int(classes.max()) + 1, int(rows.max()) + 1
    shared = sc.broadcast((rows.astype(np.int32), classes.astype(np.int32)))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _neighbours(batches, *shared.value, n_rows, width)

    def add_tasks(parts: pa.Table) -> pa.Table:
        total = np.sum([np.frombuffer(part, np.int32) for part in parts["counts"].to_pylist()], axis=0, dtype=np.int64)
        return pa.table({"block": parts["block"][:1], "result": [then(total.reshape(-1, 2, width)).astype(np.int64).tobytes()]})

    few = coded.select("codes").coalesce(max(1, sc.defaultParallelism))
    sums = few.mapInArrow(add_up, "block int, counts binary").groupBy("block").applyInArrow(add_tasks, "block int, result binary")
    found = {row.block: np.frombuffer(row.result, np.int64) for row in sums.collect()}
    out = then(np.zeros((n_rows, 2, width), np.int64))
    # Without any task, as for a table without files, nothing was counted.
    return np.concatenate([found[block] for block in sorted(found)]).reshape(out.shape) if found else out


def _best_classes(transitions: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """The class that is most likely between the classes beside each row's tokens."""
    # Whole numbers add up to the same sum in any order.
    likely = np.rint(transitions * 2**20)
    return lambda counts: (counts[:, 0] @ likely[:, :-1] + counts[:, 1] @ likely[:-1].T).argmax(1)


def _follows(coded: DataFrame, classes: np.ndarray, sure: np.ndarray, width: int) -> np.ndarray:
    """[before, class]: how often a class follows another among neighbours that are both ``sure``."""
    known = np.where(sure, classes, width)
    counts = _beside(coded, known, known, lambda counts: counts)
    return counts[:width, 0, :width].T.copy()


def _other_words(coded: DataFrame, codes: Broadcast, classes: np.ndarray, transitions: np.ndarray) -> DataFrame:
    """(word, n, class, pair) of the words that aren't listed: each has the class
    that is most likely between the classes beside it, over all its places.

    Rows without a word tell how often a class follows another (``pair``: the
    first times the number of classes plus the second) where one of the two
    tokens is such a word and the other is listed."""
    n_listed, end, width = len(codes.value.listed), codes.value.end, len(transitions)
    # A neighbour that isn't listed has the class of its ending for now, marked by adding ``width``.
    marked = classes + np.where((np.arange(len(classes)) >= n_listed) & (np.arange(len(classes)) < end), width, 0)
    likely = np.tile(np.rint(transitions * 2**20), (2, 2))
    # [before, after, class]: how likely a class is between two others.
    between = (likely[:, None, : width - 1] + likely[: width - 1].T[None]).reshape(4 * width * width, width - 1)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "codes"):
            own = _tokens(run)
            before, after = marked[np.roll(own, 1)], marked[np.roll(own, -1)]
            beside = (before * 2 * width + after)[(own >= n_listed) & (own < end)]
            yield pa.RecordBatch.from_pydict({"word": pc.list_flatten(_words(run["text"])), "beside": pa.array(beside, pa.int32())})

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(width * width, np.int64)

        def settle(rows: pa.Table) -> pa.RecordBatch:
            starts, beside = _starts(rows["word"]), rows["beside"].to_numpy()
            n = np.diff(np.r_[starts, len(rows)])
            own = np.add.reduceat(between[beside], starts, axis=0).argmax(1)
            before, after, here = beside // (2 * width), beside % (2 * width), np.repeat(own, n)
            np.add.at(pairs, (before * width + here)[before < width], 1)
            np.add.at(pairs, (here * width + after)[after < width], 1)
            words = rows["word"].take(pa.array(starts)).combine_chunks()
            return _batch(words, n, own, np.full(len(n), -1))

        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = pa.concat_tables([rest, rows]) if rest is not None else rows
            # The last word's places may go on in the next batch.
            last = int(_starts(rows["word"])[-1]) if len(rows) else 0
            if last:
                yield settle(rows.slice(0, last))
            rest = rows.slice(last)
        if rest is not None and len(rest):
            yield settle(rest)
        used = np.flatnonzero(pairs)
        yield _batch(pa.nulls(len(used), pa.string()), pairs[used], np.full(len(used), -1), used)

    dealt = coded.where("text != ''").mapInArrow(places, "word string, beside int").repartition("word").sortWithinPartitions("word")
    return dealt.mapInArrow(best, "word string, n long, class int, pair int")


def _starts(words: pa.ChunkedArray) -> np.ndarray:
    """Where another word begins than the one before."""
    changes = pc.not_equal(words.slice(1), words.slice(0, max(len(words) - 1, 0))).to_numpy()
    return np.r_[0, np.flatnonzero(changes) + 1]


def _batch(words: pa.Array, n: np.ndarray, classes: np.ndarray, pairs: np.ndarray) -> pa.RecordBatch:
    columns = [words, pa.array(n, pa.int64()), pa.array(classes, pa.int32()), pa.array(pairs, pa.int32())]
    return pa.RecordBatch.from_arrays(columns, ["word", "n", "class", "pair"])


def _pairs_of_others(coded: DataFrame, codes: Broadcast, others: DataFrame, width: int) -> DataFrame:
    """(pair, n) of neighbours that both aren't listed."""
    n_listed, end = len(codes.value.listed), codes.value.end

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "codes"):
            own, words = _tokens(run), pc.list_flatten(_words(run["text"]))
            other = np.flatnonzero((own >= n_listed) & (own < end))
            first = np.flatnonzero(np.diff(other) == 1)
            yield pa.RecordBatch.from_arrays([words.take(pa.array(first)), words.take(pa.array(first + 1))], ["word", "next_word"])

    pairs = coded.where("text LIKE '% %'").mapInArrow(places, "word string, next_word string")
    following = others.select(F.col("word").alias("next_word"), F.col("class").alias("next_class"))
    placed = pairs.join(others.select("word", "class"), "word").select("class", "next_word").join(following, "next_word")
    return placed.groupBy((F.col("class") * width + F.col("next_class")).alias("pair")).agg(F.count("*").alias("n"))


def _weight(n: np.ndarray) -> np.ndarray:
    return n * np.log(np.maximum(n, 1))


def exchange(contexts: np.ndarray, classes: np.ndarray, settings: Settings) -> np.ndarray:
    """Move each unit to the class under which its contexts are most likely."""
    n_classes = settings.classes
    classes, flat = classes.copy(), contexts.reshape(len(contexts), -1)
    size = contexts[:, 0].sum(1)
    joint = np.zeros((n_classes, flat.shape[1]))
    np.add.at(joint, classes[: settings.end], flat[: settings.end])
    total = np.bincount(classes[: settings.end], size[: settings.end], n_classes)
    for unit in np.argsort(-size[: settings.end], kind="stable"):
        if not size[unit]:
            break
        own, here = flat[unit], classes[unit]
        used = np.flatnonzero(own)
        joint[here] -= own
        total[here] -= size[unit]
        part = joint[:, used]
        gain = (_weight(part + own[used]) - _weight(part)).sum(1) - 2 * (_weight(total + size[unit]) - _weight(total))
        classes[unit] = here = int(gain.argmax())
        joint[here] += own
        total[here] += size[unit]
    return classes


def _transitions(follows: np.ndarray, settings: Settings) -> np.ndarray:
    """log10 of each class's probability after another, from counts [before, class]."""
    overall = (follows.sum(0) + 1) / (follows.sum() + len(follows))
    return np.log10((follows + settings.prior * overall) / (follows.sum(1, keepdims=True) + settings.prior))


def train(docs: DataFrame, text: str = "text", settings: Settings = Settings()) -> ClassModel:
    """Learn from every text of ``docs``; a null text counts as an empty one.

    Without any text, all classes are equally likely and all words unknown."""
    spark = docs.sparkSession
    texts = docs.select(F.col(text).alias("text"))
    counts = staged(_word_counts(texts), "word-counts")
    distinct, tokens = counts.agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(max(settings.sent, settings.frequent)).toArrow()
    codes = Codes(top["word"].combine_chunks(), settings.endings)
    shared = spark.sparkContext.broadcast(codes)
    coded = staged(_coded(texts, shared), "coded-texts")
    n_texts = coded.count()

    n_listed, width = len(codes.listed), settings.classes + 1
    n_frequent = min(n_listed, settings.frequent)
    # The unit of every code: frequent words are their own, others share that of their ending.
    endings = np.array([zlib.crc32(word.encode()[-3:]) % settings.endings for word in codes.listed[n_frequent:].to_pylist()], int)
    unit = settings.frequent + np.r_[np.arange(n_frequent) - settings.frequent, endings, np.arange(settings.endings + 1)].astype(int)
    units = np.arange(settings.units) % settings.classes
    units[settings.end] = settings.classes
    for _ in range(settings.rounds):
        units = exchange(_beside(coded, unit, units[unit], lambda counts: counts), units, settings)

    # Groups of endings mix words of several classes, so only words with a class of their own teach what follows what.
    classes, place = units[unit], np.arange(len(unit))
    sure = (place < n_frequent) | (place == codes.end)
    rest = np.where((place >= n_frequent) & (place < n_listed), place - n_frequent, -1)
    for _ in range(2 if n_listed > n_frequent else 0):  # the second time, by the neighbours' own classes
        transitions = _transitions(_follows(coded, classes, sure, width), settings)
        classes[n_frequent:n_listed] = _beside(coded, rest, classes, _best_classes(transitions))
        sure[:n_listed] = True
    follows = _follows(coded, classes, sure, width)
    found = staged(_other_words(coded, shared, classes, _transitions(follows, settings)), "other-words")
    others = found.where("word IS NOT NULL").select("word", "n", "class")
    pairs = found.where("word IS NULL").select("pair", "n").unionByName(_pairs_of_others(coded, shared, others, width))
    for pair, n in pairs.groupBy("pair").agg(F.sum("n")).collect():
        follows[divmod(pair, width)] += n
    transitions = _transitions(follows, settings)

    top = top.append_column("class", pa.array(classes[:n_listed], pa.int32()))
    words = staged(spark.createDataFrame(top, "word string, n long, class int").unionByName(others), "word-classes")
    totals = words.groupBy("class").agg(F.sum("n"), F.count_if(F.col("n") == 1)).collect()
    size, once = np.zeros(width), np.zeros(width)
    for c, n, n_once in totals:
        size[c], once[c] = n, n_once
    # Good and Turing: unknown words are as frequent as words seen once.
    new = np.where(size > 0, (once + 1) / (size + 2), 1)
    known, unknown = np.log10(np.where(size > 0, (1 - new) / np.maximum(size, 1), 1)), np.log10(new)
    endings = units[settings.frequent : settings.end]
    return ClassModel(settings, words, top.slice(0, settings.sent), endings, transitions, known, unknown, int(tokens) + n_texts, distinct + (n_texts > 0), n_texts)


def _text_parts(rows: DataFrame, model: ClassModel) -> DataFrame:
    """Per text a row of sums over the words that were sent, and one row for each
    other word: with its class if it is unseen (``guess``), the classes beside it
    where they are known (else -1), and the word after it if that is another one."""
    settings, endings, transitions = model.settings, model.endings, model.transitions
    known, base = model.known, _base_total(model)
    end, end_known, end_base = settings.classes, int(model.texts > 0), math.log10(model.texts + 1) - base

    codes = Codes(model.sent["word"].combine_chunks(), settings.endings)
    shared = rows.sparkSession.sparkContext.broadcast((codes, model.sent["n"].to_numpy(), model.sent["class"].to_numpy()))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, n, own_class = shared.value
        nothing = np.zeros(settings.endings)
        in_base = np.r_[np.log10(n + 1) - base, nothing, end_base]
        in_class = np.r_[known[own_class] + np.log10(np.maximum(n, 1)), nothing, 0]
        class_of = np.r_[own_class, endings, end].astype(np.int64)
        is_known = np.r_[np.ones(len(n), np.int64), nothing.astype(np.int64), end_known]
        for run in _runs(batches):
            if not len(run):
                continue
            found, ends, others = codes.of(run["text"])
            starts = np.r_[0, ends[:-1] + 1]
            path = np.r_[end, class_of[found]]
            sure = np.r_[True, (found < len(n)) | (found == codes.end)]
            steps = np.where(sure[:-1] & sure[1:], transitions[path[:-1], path[1:]], 0)
            sums = {c: np.add.reduceat(v, starts) for c, v in (("n_known", is_known[found]), ("base_score", in_base[found]), ("score", in_class[found] + steps))}
            yield filled({"key": run["key"], "n_tokens": ends - starts + 1, **sums}, len(run))

            other = np.flatnonzero(~sure[1:])
            beside = np.where(sure, path, -1)
            after = beside[other + 2]
            # The word after one whose next class isn't sure is the next of these.
            following = pa.array(np.arange(1, len(other) + 1), mask=after >= 0)
            rest = {
                "key": run["key"].take(pa.array(np.searchsorted(ends, other))), "word": others, "next_word": others.take(following),
                "guess": path[other + 1], "before": beside[other], "after": after, "next_guess": path[other + 2],
            }
            yield filled(rest, len(other))

    schema = "word string, next_word string, guess int, before int, after int, next_guess int, n_tokens long, n_known long, base_score double, score double"
    kinds = {"string": pa.string(), "int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    columns = {name: kinds[kind] for name, kind in map(str.split, schema.split(", "))}

    def filled(values: dict, n: int) -> pa.RecordBatch:
        """A batch of ``n`` rows with nulls in the columns that have no values."""
        cast = lambda name, kind: pa.array(values[name]).cast(kind) if name in values else pa.nulls(n, kind)
        return pa.RecordBatch.from_arrays([values["key"], *(cast(*column) for column in columns.items())], ["key", *columns])

    return rows.mapInArrow(add_up, f"key {rows.schema['key'].dataType.simpleString()}, {schema}")


def _base_total(model: ClassModel) -> float:
    return math.log10(model.tokens + model.distinct + 1)


def score(docs: DataFrame, model: ClassModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, ``n_tokens``, ``n_known``, ``base_score``, the
    log10 probability under smoothed single-word counts, ``score``, that under
    the class model, and ``perplexity`` per token.

    Every text ends with one end token, so a null or empty text has just this.
    Rows that share a key add up to one.  All unseen words of a class count as one word."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    parts = staged(_text_parts(rows, model), "text-parts")
    base = _base_total(model)
    width = len(model.transitions)
    at = lambda values, place: F.get(F.split(F.lit(",".join(map(repr, values.ravel().tolist()))), ",").cast("array<double>"), place)
    step = lambda before, after: at(model.transitions, before * width + after)
    seen = F.col("n").isNotNull()
    own = F.coalesce("class", "guess")

    placed = parts.where("word IS NOT NULL").join(model.words, "word", "left")
    single = placed.select(
        "key",
        F.lit(0).alias("n_tokens"),
        seen.cast("long").alias("n_known"),
        (F.log10(F.coalesce("n", F.lit(0)) + 1) - base).alias("base_score"),
        F.when(seen, at(model.known, own) + F.log10("n")).otherwise(at(model.unknown, own))
        + F.when(F.col("before") >= 0, step(F.col("before"), own)).otherwise(0.0)
        + F.when(F.col("after") >= 0, step(own, F.col("after"))).otherwise(0.0),
    ).toDF("key", "n_tokens", "n_known", "base_score", "score")
    following = model.words.select(F.col("word").alias("next_word"), F.col("class").alias("next_class"))
    pairs = parts.where("next_word IS NOT NULL").join(model.words, "word", "left").select("key", own.alias("own"), "next_word", "next_guess")
    pairs = pairs.join(following, "next_word", "left").select(
        "key", F.lit(0).alias("n_tokens"), F.lit(0).alias("n_known"), F.lit(0.0).alias("base_score"),
        step(F.col("own"), F.coalesce("next_class", "next_guess")).alias("score"),
    )
    sums = ["n_tokens", "n_known", "base_score", "score"]
    total = parts.where("word IS NULL").select("key", *sums).unionByName(single).unionByName(pairs).groupBy("key").agg(*[F.sum(c).alias(c) for c in sums])
    result = total.select(F.col("key").alias(key), *sums)
    return result.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
