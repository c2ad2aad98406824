"""Benchmark passages inside training documents, found with suffix arrays of the training text."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaytide.llm.text import fresh, words

WINDOW = 10
SHARD_CHARS = 8 << 20
BLOCK_CHARS = 16_000_000


def suffix_array(ids: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in order, by sorting ever longer prefixes (1, 2, 4, ... words)."""
    rank, step = np.unique(ids, return_inverse=True)[1].astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-step] = rank[step:] + 1
        pair = rank * (len(ids) + 1) + after
        order = np.argsort(pair, kind="stable")
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(pair[order]) != 0)])
        step *= 2
        if rank[order[-1]] == len(ids) - 1 or step >= len(ids):
            return order


class BenchmarkWindows:
    """All windows of a block of benchmark items, to be looked up in the suffix array of a shard of documents."""

    def __init__(self, items: list[tuple[str, str]]):
        self.ids: dict[bytes, int] = {}
        by_text: dict[bytes, list[str]] = defaultdict(list)
        for item, text in items:
            if found := [self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)]:
                by_text[np.array(found, ">u4").tobytes()].append(item)
        self.names = list(by_text.values())
        self.flat = np.frombuffer(b"".join(by_text), ">u4")
        lengths = np.array([len(t) // 4 for t in by_text], np.int64)
        sizes = np.minimum(lengths, WINDOW)
        self.shortest = int(sizes.min(initial=WINDOW)) if len(sizes) else 0
        # Every window: its item, its first word in the joined texts and its number of words.
        n = lengths - sizes + 1
        self.owner = np.repeat(np.arange(len(n), dtype=np.int32), n)
        first = np.repeat(np.cumsum(lengths) - lengths - np.cumsum(n) + n, n)
        self.first = (first + np.arange(n.sum())).astype(np.int32)
        self.size = sizes.astype(np.int32)[self.owner]
        # Only pairs of words that some item has can lie inside an occurrence.
        pairs = (self.flat[:-1].astype(np.int64) << 32) | self.flat[1:]
        inside = np.ones(len(pairs), bool)
        inside[np.cumsum(lengths)[:-1] - 1] = False
        self.pairs, slots = np.unique(pairs[inside], return_inverse=True)
        self.pair_at = np.full(len(pairs), len(self.pairs), np.int32)
        self.pair_at[inside] = slots

    def encode(self, text: str | None) -> np.ndarray:
        """A text as word numbers; 0 stands for words that no item has, and for the end."""
        found = words(text)
        return np.fromiter(map(self.ids.get, found + [b""], repeat(0)), np.int32, len(found) + 1)

    def search(self, texts: list[np.ndarray]) -> tuple[list[list[tuple[int, int]]], list[set[str]], list[int]]:
        """For each document of a shard: its covered runs of words, the items found, the longest match in words."""
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        items: list[set[str]] = [set() for _ in texts]
        longest = [0] * len(texts)
        sizes = np.array([len(t) for t in texts])
        ends = np.cumsum(sizes)
        ids = np.concatenate(texts).astype(np.int64)
        kept = self._runs(ids)
        if not len(kept):
            return spans, items, longest
        # The shard's text without the runs that can't hold a window; 0 parts what wasn't adjacent.
        parted = np.flatnonzero(np.diff(kept) != 1) + 1
        place = np.insert(kept, parted, -1)
        text = np.append(np.where(place < 0, 0, ids[place]), 0)
        order = suffix_array(text).tolist()
        raw = text.astype(">u4").tobytes()
        runs: dict[int, int] = {}
        ranges: dict[bytes, list[int]] = {}
        before: dict[int, int] = {}
        last = -1
        for window in self._possible(text).tolist():
            owner, at, size = int(self.owner[window]), int(self.first[window]), int(self.size[window])
            key = self.flat[at:at + size].tobytes()
            if key not in ranges:
                def head(p: int, n: int = len(key)) -> bytes:
                    return raw[4 * p:4 * p + n]
                ranges[key] = order[bisect_left(order, key, key=head):bisect_right(order, key, key=head)]
            # A match that began at the word before goes on here.
            if window != last + 1 or owner != self.owner[last]:
                before = {}
            before, last = {p: before.get(p - 1, size - 1) + 1 for p in ranges[key]}, window
            for p, length in before.items():
                first = int(place[p]) + size - length
                runs[first] = max(runs.get(first, 0), length)
                items[int(np.searchsorted(ends, first, side="right"))].update(self.names[owner])
        for first, length in sorted(runs.items()):
            doc = int(np.searchsorted(ends, first, side="right"))
            start = first - int(ends[doc] - sizes[doc])
            longest[doc] = max(longest[doc], length)
            if spans[doc] and start <= spans[doc][-1][1]:
                spans[doc][-1] = (spans[doc][-1][0], max(spans[doc][-1][1], start + length))
            else:
                spans[doc].append((start, start + length))
        return spans, items, longest

    def _slots(self, pair: np.ndarray) -> np.ndarray:
        """The number of each pair of words, or that after the last for pairs that no item has."""
        slot = np.searchsorted(self.pairs, pair)
        known = slot < len(self.pairs)
        known[known] = self.pairs[slot[known]] == pair[known]
        return np.where(known, slot, len(self.pairs))

    def _possible(self, text: np.ndarray) -> np.ndarray:
        """The windows whose words and pairs of neighbours all occur in the text: few, however large the benchmark."""
        word, pair = np.zeros(len(self.ids) + 1, bool), np.zeros(len(self.pairs) + 1, bool)
        word[text] = True
        pair[self._slots((text[:-1] << 32) | text[1:])] = True
        pair[-1] = False
        missing = np.concatenate([[0], np.cumsum(~pair[self.pair_at])])
        return np.flatnonzero((missing[self.first + self.size - 1] == missing[self.first]) & word[self.flat[self.first]])

    def _runs(self, ids: np.ndarray) -> np.ndarray:
        """Positions in runs of known words, with known neighbours, that are long enough for a window."""
        if not self.shortest:
            return np.empty(0, np.int64)
        inside = (ids[:-1] > 0) & (ids[1:] > 0)
        at = np.flatnonzero(inside)
        inside[at] = self._slots((ids[at] << 32) | ids[at + 1]) < len(self.pairs)
        joined = np.concatenate([[False], inside, [False]])
        starts = np.flatnonzero((ids > 0) & ~joined[:-1])
        stops = np.flatnonzero((ids > 0) & ~joined[1:]) + 1
        long = stops - starts >= self.shortest
        starts, sizes = starts[long], (stops - starts)[long]
        return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    """The benchmark in blocks of bounded size."""
    rows = benchmark.select(F.col(item).cast("string"), F.coalesce(F.col(text), F.lit("")))
    block, size = [], 0
    for row in rows.toLocalIterator():
        block.append((row[0] or "", row[1]))
        size += len(row[1])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    yield block


RESULT = "n_words bigint, spans array<struct<start:bigint,end:bigint>>, items array<string>, longest bigint"


def _searcher(tests: Broadcast) -> Callable[[pd.Series], pd.DataFrame]:
    """A function that searches each batch of texts, in shards of about 8 million characters."""
    def search(texts: pd.Series) -> pd.DataFrame:
        out, shard, size = [], [], 0
        for i, text in enumerate(texts):
            shard.append(tests.value.encode(text))
            size += len(text or "")
            if size >= SHARD_CHARS or i == len(texts) - 1:
                spans, items, longest = tests.value.search(shard)
                out += zip([len(t) - 1 for t in shard], [[{"start": a, "end": b} for a, b in s] for s in spans],
                           map(sorted, items), longest)
                shard, size = [], 0
        return pd.DataFrame(out, columns=["n_words", "spans", "items", "longest"])
    return search


def find_benchmark(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                   item_text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a struct column about verbatim benchmark passages, and that column's name.

    Each batch of documents is a shard with its own suffix array, in which every window of ten consecutive
    words of an item (or the whole of a shorter item) is looked up by binary search. The struct holds
    ``n_words``, the covered ``spans`` of words (end exclusive), the ``items`` found and the length of the
    ``longest`` match. Null texts have no words; items without words match nothing; a null item id counts as
    an empty string. A large benchmark is searched in blocks, one after the other.
    """
    name = fresh(docs, "overlap")
    for block in _blocks(benchmark, item, item_text):
        tests = docs.sparkSession.sparkContext.broadcast(BenchmarkWindows(block))
        found = F.pandas_udf(_searcher(tests), RESULT)(F.col(text))
        if name not in docs.columns:
            docs = docs.withColumn(name, found)
        else:
            more = fresh(docs, "more")
            docs = docs.withColumn(more, found)
            docs = docs.withColumn(name, F.struct(
                F.col(name)["n_words"].alias("n_words"),
                F.concat(F.col(name)["spans"], F.col(more)["spans"]).alias("spans"),
                F.array_sort(F.array_union(F.col(name)["items"], F.col(more)["items"])).alias("items"),
                F.greatest(F.col(name)["longest"], F.col(more)["longest"]).alias("longest"))).drop(more)
    return docs, name


def hit_words(spans: Column) -> Column:
    """Words covered by spans, which may overlap where a benchmark took several blocks."""
    merged = F.aggregate(F.array_sort(spans), F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("to")),
                         lambda s, x: F.struct((s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["to"]), F.lit(0))).alias("n"),
                                               F.greatest(s["to"], x["end"]).alias("to")))
    return merged["n"]


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **columns: str) -> DataFrame:
    """The documents that hold no benchmark passage, with their columns unchanged."""
    found, name = find_benchmark(docs, benchmark, **columns)
    return found.where(F.size(F.col(name)["items"]) == 0).select(*docs.columns)
