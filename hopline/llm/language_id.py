"""Language identification with unigram models over vocabulary pieces.

For each language the model holds the probability of every piece of a fixed
public vocabulary.  A word's probability is the sum over all ways to cut it
into pieces, which a forward pass over its letters adds up; a text's is the
product over its words.  Only runs of letters count as words, in lower case.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hopline.llm.staging import staged

UNDETERMINED = "und"

#: Most label values for which a model is made; more means that the label
#: column holds something other than languages.
MOST_LANGUAGES = 1_000

#: Added to every piece's count.
SMOOTHING = 0.1

_RUNS = re.compile(r"[^\W\d_]+")


def letter_runs(text: str | None) -> list[str]:
    """The runs of letters of a text in lower case; any other character parts them."""
    runs = _RUNS.findall((text or "").lower())
    # Superscripts, fractions and the like count as parts of words elsewhere.
    return runs if all(map(str.isalpha, runs)) else "".join(c if c.isalpha() else " " for c in " ".join(runs)).split()


class Vocabulary:
    """Pieces of a sentencepiece model that letters can make up."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = self.processor.get_piece_size()
        names = [self.processor.id_to_piece(i) for i in range(self.size)]
        self.pieces = {name: i for i, name in enumerate(names) if name.lstrip("▁").isalpha() or name == "▁"}
        self.longest = max(map(len, self.pieces))


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> Vocabulary:
    return Vocabulary(model)


@dataclass(frozen=True)
class LanguageModel:
    """``probability``: a row per piece, then one for a letter outside the
    vocabulary and one of zeros; a column per language."""

    vocabulary: bytes
    languages: tuple[str, ...]
    probability: np.ndarray


def train(docs: DataFrame, text: str, label: str, vocabulary: bytes) -> LanguageModel:
    """Learn from all rows with a label and letters in their text.

    Each task sums up piece counts per language, so what is shuffled and
    gathered is at most languages x vocabulary numbers per task."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _vocabulary(vocabulary)
        totals: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(known.size, np.int64))
        for batch in batches:
            for language, texts in batch.groupby("label")["text"]:
                words = Counter(chain.from_iterable(map(letter_runs, texts)))
                ids = known.processor.encode(list(words), num_threads=1)
                times = np.repeat(list(words.values()), [len(i) for i in ids]) if words else []
                totals[language] += np.bincount(
                    np.fromiter(chain.from_iterable(ids), np.int64), weights=times, minlength=known.size
                ).astype(np.int64)
        for language, n in totals.items():
            used = np.flatnonzero(n)
            yield pd.DataFrame({"label": language, "piece": used, "n": n[used]})

    rows = docs.select(F.col(text).alias("text"), F.col(label).alias("label")).where("text IS NOT NULL AND label IS NOT NULL")
    counts = rows.mapInPandas(count, "label string, piece int, n long").groupBy("label", "piece").agg(F.sum("n").alias("n"))
    counts = staged(counts, "pieces")
    languages = tuple(sorted(r[0] for r in counts.select("label").distinct().limit(MOST_LANGUAGES + 1).collect()))
    if len(languages) > MOST_LANGUAGES:
        raise ValueError(f"{label} has over {MOST_LANGUAGES} values, too many for languages")
    size = _vocabulary(vocabulary).size
    table = np.zeros((size + 2, len(languages)))
    for language, piece, n in counts.toLocalIterator():
        table[piece, languages.index(language)] = n
    table[:-1] += SMOOTHING
    return LanguageModel(vocabulary, languages, table / np.maximum(table.sum(0), 1))


def word_likelihoods(words: list[str], model: LanguageModel) -> np.ndarray:
    """Log-probability of each word (row) in each language (column).

    Words of one length are passed over together.  After each letter the sums
    so far are scaled to make the latest 1, so no length underflows."""
    known = _vocabulary(model.vocabulary)
    get, absent, unknown = known.pieces.get, known.size + 1, known.size
    out = np.zeros((len(words), len(model.languages)))
    by_length = defaultdict(list)
    for i, word in enumerate(words):
        by_length[len(word)].append(i)
    for length, places in by_length.items():
        marked = ["▁" + words[i] for i in places]
        before = np.zeros((known.longest, len(places), len(model.languages)))
        before[0] = 1  # before[k]: sum over cuts of what lies more than k letters back
        total = np.zeros_like(before[0])
        for end in range(1, length + 2):
            now = np.zeros_like(total)
            for size in range(1, min(end, known.longest) + 1):
                missing = unknown if size == 1 else absent
                ids = [get(word[end - size : end], missing) for word in marked]
                now += before[size - 1] * model.probability[ids]
            total += np.log(now)
            before[1:] = before[:-1] / now
            before[0] = 1
        out[places] = total
    return out


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang_pred`` and ``score``, its probability given the text
    if each language is as likely at first.

    A text without letters, a null one included, is ``und`` with score 0, and
    so is every text if nothing was learned.  On a tie, the first language in
    alphabetical order wins."""

    def judge(texts: pd.Series) -> pd.DataFrame:
        runs = list(map(letter_runs, texts))
        words = {word: i for i, word in enumerate(set(chain.from_iterable(runs)))}
        per_word = word_likelihoods(list(words), model)
        rows = []
        for own in runs:
            if own and model.languages:
                total = per_word[np.fromiter(map(words.__getitem__, own), np.int64)].sum(0)
                best = int(total.argmax())
                rows.append((model.languages[best], float(1 / np.exp(total - total[best]).sum())))
            else:
                rows.append((UNDETERMINED, 0.0))
        return pd.DataFrame(rows, columns=["lang_pred", "score"])

    @F.pandas_udf("lang_pred string, score double")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return judge(texts)

    # Else the optimiser would run it anew for each filter and column that uses it.
    return identified.asNondeterministic()(text)
