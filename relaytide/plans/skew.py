"""Keeping hot keys out of single tasks.

A change log is rarely uniform: one invoice can take a tenth (or a third) of
all change rows. Aggregations are safe because Spark combines map-side before
the shuffle, but a join on the key sends every row of a hot key to one task.
:func:`join_splitting_hot_keys` routes the rows of the hottest keys through a
broadcast join instead. The hot-key list is a top-k, so its size is bounded by
``limit`` no matter how large the data grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_KEY_LIMIT = 1000       # at most this many keys are ever broadcast
HOT_KEY_MIN_ROWS = 100_000  # a key below this many rows never needs splitting

_HOT = "__rt_hot"


def hot_keys(counts: DataFrame, key: list[str], count_col: str, limit: int = HOT_KEY_LIMIT,
             min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """The at most ``limit`` keys with the most rows, each holding at least ``min_rows``.

    ``counts`` has one row per key; the top-k runs distributed (per-partition
    top-k, then a merge) and never sorts the whole table.
    """
    return (counts.filter(F.col(count_col) >= min_rows)
            .orderBy(F.col(count_col).desc()).limit(limit).select(*key))


def join_splitting_hot_keys(big: DataFrame, lookup: DataFrame, key: list[str], hot: DataFrame,
                            how: str = "left") -> DataFrame:
    """``big.join(lookup, key, how)`` where ``lookup`` has one row per key.

    Rows of hot keys meet a broadcast copy of their (at most ``limit``) lookup
    rows where they are; all other rows take the ordinary shuffle join, which
    adaptive execution may still turn into a broadcast when ``lookup`` is small.
    """
    hot_b = F.broadcast(hot.withColumn(_HOT, F.lit(True)))
    flagged = big.join(hot_b, key, "left")
    is_hot: Column = F.col(_HOT).isNotNull()
    hot_rows = flagged.filter(is_hot).drop(_HOT)
    cold_rows = flagged.filter(~is_hot).drop(_HOT)
    hot_lookup = lookup.join(hot_b.drop(_HOT), key, "left_semi")
    return (hot_rows.join(F.broadcast(hot_lookup), key, how)
            .unionByName(cold_rows.join(lookup, key, how)))
