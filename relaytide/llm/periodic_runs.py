"""Passages that repeat the same few words over and over, found as the runs of a text."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaytide.llm.text import fresh

SHORTEST, REPEATS = 24, 3
FOUND = "start array<bigint>, length array<bigint>, period array<bigint>, strongest bigint, collapsed string"
MIX = np.uint64(0x9E3779B97F4A7C15)


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each place; the end of the text counts as smallest.

    This is the first phase of Baier's suffix sorting. Suffixes are grouped by the Lyndon word that they are known to
    start with, at first one letter. Groups are taken from the greatest down, and the word of a group whose turn has
    come is final. Each of its suffixes lengthens the word of the nearest suffix before it in a smaller group.
    """
    letters = sorted(set(codes))
    members: list[list[int]] = [[] for _ in letters]
    group_of = [0] * len(codes)
    rank = {letter: g for g, letter in enumerate(letters)}
    for i, letter in enumerate(codes):
        group_of[i] = g = rank[letter]
        members[g].append(i)
    size = [1] * len(letters)
    below, above = list(range(-1, len(letters) - 1)), list(range(1, len(letters) + 1))
    above[-1:] = [-1]
    final, before = [0] * len(codes), [-1] * len(codes)
    group = len(letters) - 1
    while group >= 0:
        word = size[group]
        current = sorted(i for i in members[group] if group_of[i] == group)
        for i in current:
            final[i] = word
        times: dict[int, int] = {}
        for i in current:
            j = i - 1
            while j >= 0 and final[j]:
                j = before[j]
            before[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, n in times.items():
            moves.setdefault((n, group_of[j]), []).append(j)
        for n, old in sorted(moves, reverse=True):  # more copies of the word make a greater suffix
            new, higher = len(size), above[old]
            size.append(size[old] + n * word)
            members.append(moves[n, old])
            below.append(old)
            above.append(higher)
            above[old] = below[higher] = new
            for j in moves[n, old]:
                group_of[j] = new
        group = below[group]
    return final


class Extensions:
    """How far two places of a text agree, by names for all its stretches of 1, 2, 4, ... words."""

    def __init__(self, codes: np.ndarray):
        self.size, self.names = len(codes), [codes]
        while 2 << (len(self.names) - 1) <= self.size:
            last, step = self.names[-1].astype("i8"), 1 << (len(self.names) - 1)
            pairs = last[:-step] * (last.max() + 1) + last[step:]
            self.names.append(np.unique(pairs, return_inverse=True)[1].astype("i4"))

    def forward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from ``i`` and ``j`` on, where ``i < j``."""
        reach = np.zeros_like(i)
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            inside = j + reach + (1 << level) <= self.size
            same = inside & (names[np.where(inside, i + reach, 0)] == names[np.where(inside, j + reach, 0)])
            reach += same.astype(reach.dtype) << level
        return reach

    def backward(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words before ``i`` and ``j``, where ``i < j``."""
        reach = np.zeros_like(i)
        for level in range(len(self.names) - 1, -1, -1):
            names = self.names[level]
            start = i - reach - (1 << level)
            same = (start >= 0) & (names[np.maximum(start, 0)] == names[np.where(start >= 0, j - reach - (1 << level), 0)])
            reach += same.astype(reach.dtype) << level
        return reach


def runs_of(codes: np.ndarray, shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least ``shortest`` codes and ``repeats`` (two or more) periods.

    Every run has a root that is the longest Lyndon word at its place, under the order of the codes or its reverse.
    """
    top = int(codes.max())
    roots = [np.array(lyndon_lengths(x.tolist())) for x in (codes, top - codes)]
    places = np.arange(len(codes))
    pairs = np.unique(np.concatenate([np.stack([places, root], 1) for root in roots]), axis=0)
    at, period = pairs[pairs.sum(1) < len(codes)].T
    maybe = codes[at] == codes[at + period]
    at, period = at[maybe], period[maybe]
    extend = Extensions(codes)
    start = at - extend.backward(at, at + period)
    length = at + period + extend.forward(at, at + period) - start
    long = length >= np.maximum(shortest, repeats * period)
    return [tuple(r) for r in np.unique(np.stack([start, length, period], 1)[long], axis=0).tolist()]


def _repetitive(words: list[bytes], size: int) -> list[tuple[int, int]]:
    """Stretches (start, end) in which every ``size`` consecutive words occur at least twice in the text.

    Words are compared by hash: a clash can only lengthen a stretch.
    """
    hashes = np.fromiter(map(hash, words), "i8", len(words)).view("u8")
    n = len(words) - size + 1
    grams = hashes[:n].copy()
    for j in range(1, size):
        grams *= MIX
        grams += hashes[j:n + j]
    order = np.argsort(grams)
    equal = grams[order[1:]] == grams[order[:-1]]
    if not equal.any():
        return []
    change = np.zeros(len(words) + 1, "i4")
    again = np.union1d(order[1:][equal], order[:-1][equal])
    change[again] += 1
    change[again + size] -= 1
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    return np.flatnonzero(inside[1:] != inside[:-1]).reshape(-1, 2).tolist()


def find_in_words(words: list[bytes], shortest: int = SHORTEST, repeats: int = REPEATS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of a text's words, by start, then period.

    A run of ``n`` words with period ``q`` has ``n - 2 * q + 1`` consecutive words twice, wherever they start. So only
    stretches made of such repetitions are searched, and no run crosses their borders.
    """
    size = shortest * (repeats - 2) // repeats
    if len(words) < shortest:
        return []
    found = []
    for start, end in _repetitive(words, size) if size else [(0, len(words))]:
        if end - start >= shortest:
            codes = np.unique(np.array(words[start:end], object), return_inverse=True)[1]
            found += [(start + at, length, period) for at, length, period in runs_of(codes, shortest, repeats)]
    return sorted(found, key=lambda run: (run[0], run[2]))


def find_periodic_runs(docs: DataFrame, text: str = "text", shortest: int = SHORTEST, repeats: int = REPEATS) -> tuple[DataFrame, str]:
    """``docs`` with a struct column about the runs of each text, and that column's name.

    Words are parted by ASCII white space and numbered from 0. A run is a stretch of at least ``shortest`` words and
    ``repeats`` times its smallest period that no neighbouring word extends. Fields: ``runs`` (start, length, period),
    by start, then period; ``strongest``, the one with the most periods (the first of equals; null without runs); and
    ``collapsed``, the text with each run cut to its first period and its words joined by one blank.

    Null and empty texts have no runs and an empty collapsed text. Every text is read whole; nothing is shuffled.
    """
    def search(texts: pd.Series) -> pd.DataFrame:
        out = []
        for value in texts:
            words = (value or "").encode().split()
            runs = find_in_words(words, shortest, repeats)
            best = max(range(len(runs)), key=lambda i: (Fraction(runs[i][1], runs[i][2]), -i), default=None)
            if runs:
                keep = np.ones(len(words), bool)
                for start, length, period in runs:
                    keep[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(keep)]
            out.append((*(list(x) for x in (zip(*runs) if runs else ((), (), ()))), best, b" ".join(words).decode()))
        return pd.DataFrame(out, columns=["start", "length", "period", "strongest", "collapsed"]).astype({"strongest": "Int64"})

    name = fresh(docs, "periodic")
    working = fresh(docs, "found")
    found = docs.withColumn(working, F.pandas_udf(search, FOUND)(F.col(text)))
    runs = F.arrays_zip(*[F.col(working)[c].alias(c) for c in ("start", "length", "period")])
    return found.withColumn(name, F.struct(runs.alias("runs"), F.get(runs, F.col(working)["strongest"].cast("int")).alias("strongest"),
                                           F.col(working)["collapsed"].alias("collapsed"))).drop(working), name
