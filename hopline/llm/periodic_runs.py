"""Periodic runs in texts: stretches of words that repeat with a fixed period.

The suffixes of a text are put into classes by how many words they share, from
the longest shared start down, as Kruskal's algorithm joins trees: each step
unites two classes that share ``common`` words.  A class keeps its positions in
order.  Two positions that become neighbours in the united class, at a distance
of no more than ``common``, see the same words one distance apart: they seed a
run, which ends where their shared words end.  As longer shared starts come
first, the distance is the run's smallest period, and each run has one seed that
no earlier word extends.

Texts are searched a group at a time, so memory is bounded by ``RunRules.group``
words or by the longest text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

Run = tuple[int, int, int]

FOUND = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@dataclass(frozen=True)
class RunRules:
    #: Words of a run, and how often its period must fit into them.
    length: int = 24
    periods: int = 3
    #: Words that are searched at once.
    group: int = 2**17

    @property
    def common(self) -> int:
        """Words that the seed of any such run shares at least."""
        return max(1, self.length - self.length // self.periods)


def window_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all windows of 1, 2, 4, ... codes, up to a length that no two share.

    The last code must occur once.  A rank is the number of smaller windows, so
    it stays as it is once a window is the only one of its kind."""
    _, first, sizes = np.unique(codes, return_inverse=True, return_counts=True)
    starts = np.cumsum(sizes) - sizes
    levels = [starts[first]]
    open_places = np.flatnonzero(sizes[first] > 1)
    width = 1
    while len(open_places):
        rank = levels[-1]
        key = rank[open_places] * len(codes) + rank[open_places + width]
        order = np.argsort(key, kind="stable")
        places, key = open_places[order], key[order]
        own = rank[places]
        at = np.arange(len(places))
        new_rank = np.r_[True, own[1:] != own[:-1]]
        new_key = np.r_[True, key[1:] != key[:-1]]
        since = lambda new: np.maximum.accumulate(np.where(new, at, 0))
        rank = rank.copy()
        rank[places] = own + since(new_key) - since(new_rank)
        levels.append(rank)
        open_places = places[~(new_key & np.r_[new_key[1:], True])]
        width *= 2
    return levels


def shared_starts(codes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(one position, next position, words shared) of suffixes that are next to
    each other in order and share ``least`` words or more, most shared first."""
    levels = window_ranks(codes)
    ordered = np.empty(len(codes), np.int64)
    ordered[levels[-1]] = np.arange(len(codes))
    one, two = ordered[:-1], ordered[1:]
    # Most pairs differ within the largest window that isn't over the least length.
    window = levels[min(least.bit_length() - 1, len(levels) - 1)]
    near = window[one] == window[two]
    one, two = one[near], two[near]
    common = np.zeros(len(one), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        common += (levels[level][one + common] == levels[level][two + common]) * 2**level
    order = np.argsort(-common, kind="stable")
    order = order[common[order] >= least]
    return one[order], two[order], common[order]


def seeds(one: np.ndarray, two: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Unite the classes of each pair in turn; yields (position, next position,
    words shared) for positions that become neighbours in a class."""
    above: dict[int, int] = {}
    members: dict[int, list[int]] = {}

    def root(place: int) -> int:
        while (up := above.get(place, place)) != place:
            above[place] = place = above.get(up, up)
        return place

    for a, b, shared in zip(one.tolist(), two.tolist(), common.tolist()):
        a, b = root(a), root(b)
        large, small = members.pop(a, [a]), members.pop(b, [b])
        if len(large) < len(small):
            a, b, large, small = b, a, small, large
        above[b] = a
        places = [bisect_left(large, new) for new in small]
        for i, (new, place) in enumerate(zip(small, places)):
            # A neighbour in its own class, if nearer, was one before.
            if place and (not i or small[i - 1] < large[place - 1]):
                yield large[place - 1], new, shared
            if place < len(large) and (i + 1 == len(small) or large[place] < small[i + 1]):
                yield new, large[place], shared
        if places[0] == len(large):
            large += small
        elif len(small) < 8:
            for new, place in zip(reversed(small), reversed(places)):
                large.insert(place, new)
        else:
            large = sorted(large + small)
        members[a] = large


def find_runs(texts: list[list[bytes]], rules: RunRules = RunRules()) -> list[list[Run]]:
    """The runs (start, length, period) of each text's words, by start and period."""
    if not texts:
        return []
    numbers: dict = defaultdict(count(1).__next__)
    sizes = np.array([len(words) + 1 for words in texts])
    bounds = np.cumsum(sizes) - sizes
    # 0 ends a text.  The same word has another code in each text.
    codes = np.fromiter(chain.from_iterable(chain(map(numbers.__getitem__, words), (0,)) for words in texts), np.int64)
    codes += np.repeat(np.arange(len(texts)), sizes) * (len(numbers) + 1)
    found: list[list[Run]] = [[] for _ in texts]
    for place, onward, common in seeds(*shared_starts(codes, rules.common)):
        period = onward - place
        length = period + common
        if period <= common and length >= rules.length and length >= rules.periods * period and codes[place - 1] != codes[onward - 1]:
            text = int(np.searchsorted(bounds, place, "right")) - 1
            found[text].append((place - int(bounds[text]), length, period))
    return [sorted(own, key=lambda run: (run[0], run[2])) for own in found]


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without those that a run repeats, parted by one space."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep).tolist()])


def periodic_runs(text: Column, rules: RunRules = RunRules()) -> Column:
    """A struct of each text's number of words ``n_words``, its ``runs`` (word
    number of the start, length and smallest period, by start and then period)
    and ``collapsed``, its words with only the first period of every run.

    Words are parted by ASCII white space.  A null or blank text has no words,
    no runs and an empty collapsed text."""

    def groups(texts: pd.Series) -> Iterator[list[list[bytes]]]:
        held, size = [], 0
        for value in texts:
            words = (value or "").encode().split()
            if held and size + len(words) > rules.group:
                yield held
                held, size = [], 0
            held.append(words)
            size += len(words)
        if held:
            yield held

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for group in groups(texts):
            for words, runs in zip(group, find_runs(group, rules)):
                named = [{"start": start, "length": length, "period": period} for start, length, period in runs]
                rows.append((len(words), named, collapse(words, runs).decode()))
        return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    # Else the optimiser would run it anew for each column taken from it.
    return search.asNondeterministic()(text)
