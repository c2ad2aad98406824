"""Packing of documents into training sequences of a fixed size."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPACITY = 8192
SHARD_ROWS = 2048


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, longest first: always the fullest bin that has room and no conflict.

    Open bins are kept in the order of their room left. Each carries two bitmaps, of the sources and of the
    duplicate clusters in it; the search starts at the tightest bin with room and goes on to the next ones until
    neither bitmap meets the item's. A null source or cluster conflicts with nothing.
    """
    source_bits, cluster_bits = defaultdict(lambda: 1 << len(source_bits)), defaultdict(lambda: 1 << len(cluster_bits))
    in_sources, in_clusters = [], []
    open_bins: list[tuple[int, int]] = []
    bins, offsets = [0] * len(lengths), [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        source = 0 if pd.isna(sources[i]) else source_bits[sources[i]]
        cluster = 0 if pd.isna(clusters[i]) else cluster_bits[clusters[i]]
        at = bisect_left(open_bins, (lengths[i], -1))
        while at < len(open_bins) and (in_sources[open_bins[at][1]] & source or in_clusters[open_bins[at][1]] & cluster):
            at += 1
        room, b = open_bins.pop(at) if at < len(open_bins) else (capacity, len(in_sources))
        if b == len(in_sources):
            in_sources.append(0)
            in_clusters.append(0)
        in_sources[b] |= source
        in_clusters[b] |= cluster
        bins[i], offsets[i] = b, capacity - room
        if room > lengths[i]:
            insort(open_bins, (room - lengths[i], b))
    return bins, offsets


def pack(docs: DataFrame, key: str, length: Column, source: Column, cluster: Column, capacity: int = CAPACITY,
         shard_rows: int = SHARD_ROWS, text: Column | None = None) -> DataFrame:
    """Places of all documents in sequences that hold ``capacity`` units of ``length``.

    One row per piece: ``key``; ``piece`` and ``start``, its number and first unit in the document; ``length``;
    ``sequence`` and ``offset``, where it lies. A sequence never holds two documents of one source or of one
    duplicate cluster. A document longer than a sequence fills whole ones first, and its remainder is packed
    like any other document. An empty or null length gives one piece without a sequence. Rows with equal keys
    are placed one by one. With ``text``, whose characters ``length`` must count, a last column ``text`` holds
    the piece itself.

    Documents are dealt by hash over shards of about 2,048 rows that are packed apart, so a source or a group of
    copies that holds much of the table is spread over all of them.
    """
    rows = docs.select(F.col(key).alias("key"), F.coalesce(length, F.lit(0)).cast("bigint").alias("length"),
                       source.alias("source"), cluster.alias("cluster"), *([] if text is None else [text.alias("text")]))
    shards = max(1, -(-docs.count() // shard_rows))
    whole = F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / capacity)
    rest = rows.select("*", whole.alias("whole"), F.pmod(F.xxhash64("key", "cluster"), F.lit(shards)).alias("shard"))

    columns = ["key", "length", "whole", "shard", "first", "bin", "offset", *([] if text is None else ["text"])]

    def placed(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["key", "length", "source", "cluster"], na_position="first", ignore_index=True)
        left = frame["length"] - frame["whole"] * capacity
        some = frame[left > 0].assign(left=left)
        bins, offsets = best_fit(some["left"].tolist(), some["source"].tolist(), some["cluster"].tolist(), capacity)
        # Whole pieces take the sequence numbers after those of the shared ones.
        shared = max(bins, default=-1) + 1
        frame["first"] = shared + frame["whole"].cumsum() - frame["whole"]
        frame["bin"] = pd.Series(bins, some.index, dtype="Int64")
        frame["offset"] = pd.Series(offsets, some.index, dtype="Int64")
        if "text" in columns:
            frame["text"] = [[t[i:i + capacity] for i in range(0, max(len(t), 1), capacity)] if isinstance(t, str) else [None] for t in frame["text"]]
        return frame[columns]

    key_type = rows.schema["key"].dataType.simpleString()
    packed = rest.groupBy("shard").applyInPandas(
        placed, f"key {key_type}, length bigint, whole bigint, shard bigint, first bigint, bin bigint, offset bigint"
        + (", text array<string>" if text is not None else ""))
    last = F.col("piece") == F.col("whole")
    number = F.when(last, F.col("bin")).otherwise(F.col("first") + F.col("piece"))
    if text is None:
        pieces = packed.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), "whole")).alias("piece"))
    else:
        pieces = packed.select(*columns[:-1], F.posexplode("text").alias("piece", "text")).withColumn("piece", F.col("piece").cast("bigint"))
    return pieces.select(
        F.col("key").alias(key), "piece", (F.col("piece") * capacity).alias("start"),
        F.when(last, F.col("length") - F.col("whole") * capacity).otherwise(capacity).alias("length"),
        F.concat_ws("-", "shard", number).alias("sequence"), F.when(last, F.col("offset")).otherwise(0).alias("offset"),
        number.isNotNull().alias("placed"), *columns[7:]).withColumn("sequence", F.when(F.col("placed"), F.col("sequence"))).drop("placed")


def pack_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                   capacity: int = CAPACITY, keep_text: bool = False) -> DataFrame:
    """:func:`pack` by characters of text; texts equal but for case and white space form a duplicate cluster.

    ``keep_text`` adds the text of each piece, so that sequences can be put together without ``docs``.
    """
    plain = F.lower(F.regexp_replace(F.trim(F.col(text)), r"\s+", " "))
    return pack(docs, key, F.length(text), F.col(source), F.xxhash64(plain), capacity,
                text=F.col(text) if keep_text else None)
