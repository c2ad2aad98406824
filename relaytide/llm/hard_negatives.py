"""Hard negatives for contrastive training: rows of another label that score just below an anchor's positives."""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCALE = 256
# Anchors and rows meet in cells of bounded size, so that every task holds a small part of both.
ANCHORS_PER_CELL = 4096
ROWS_PER_CELL = 2048
CELL_COMPONENTS = 2 ** 24
SCORES_AT_ONCE = 2 ** 22
HIGHEST = 2 ** 63 // 101  # a hundredfold score still fits a long
FOUND = "anchor long, slot int, score long, id long"


def _matrix(table: pa.Table) -> np.ndarray:
    """The vectors as rows of whole numbers, in double precision; shorter ones are filled with zeros."""
    column = pa.concat_arrays(table["vector"].chunks) if table["vector"].num_chunks else pa.array([], pa.list_(pa.float64()))
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype("f8") * SCALE)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows; doubles where these hold them exactly, else whole numbers of any size."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2 ** 53:
        return a @ b.T
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(a) @ whole(b).T, -HIGHEST, HIGHEST)


def _best(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of the ``k`` highest scores of each row above minus infinity; the first column wins ties."""
    found = []
    every = np.arange(len(scores))
    for _ in range(min(k, scores.shape[1])):
        at = scores.argmax(1)
        value = scores[every, at]
        some = value > -np.inf
        if not some.any():
            break
        found.append((every[some], at[some], value[some].astype("i8")))
        scores[every, at] = -np.inf
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, int),) * 3


def _search(anchors: pa.Table, rows: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """The best ``k`` rows of a cell for each anchor and slot.

    Anchors without limits look for rows of their own label, all in slot 0. Else slot ``i`` holds the rows of other
    labels that score at most ``high`` percent of positive ``i`` and more than that share of the next one.
    """
    rows = rows.sort_by("id")
    ids, row_ids = anchors["id"].to_numpy(), rows["id"].to_numpy()
    labels = pd.factorize(pd.concat([anchors["label"].to_pandas(), rows["label"].to_pandas()]))[0]
    own, labels = labels[:len(ids)], labels[len(ids):]
    limits = anchors["limits"].to_pylist() if "limits" in anchors.column_names else None
    if limits:
        depth = max(map(len, limits))
        scores = np.array([[*x, *[x[-1]] * (depth - len(x))] for x in limits], "i8")
        upper = np.column_stack([(scores * high // 100).astype("f8"), np.full(len(ids), -np.inf)])
        least = -(-np.where(scores >= 0, scores, HIGHEST).min(1) * low // 100)
    a = _matrix(anchors)
    step = max(1, SCORES_AT_ONCE // max(1, len(ids)))
    found = [np.empty((4, 0), "i8")]
    for start in range(0, len(row_ids), step):
        part = slice(start, start + step)
        product = _products(a, _matrix(rows[part]))
        same = own[:, None] == labels[part]
        if limits is None:
            product[~same | (ids[:, None] == row_ids[part])] = -np.inf
            at, place, score = _best(product, k)
            found.append(np.stack([ids[at], np.zeros_like(at), score, row_ids[part][place]]))
            continue
        product[same | (product < least[:, None])] = -np.inf
        for slot in range(depth):
            inside = (product <= upper[:, slot, None]) & (product > upper[:, slot + 1, None])
            at, place, score = _best(np.where(inside, product, -np.inf), k)
            found.append(np.stack([ids[at], np.full_like(at, slot), score, row_ids[part][place]]))
    anchor, slot, score, row = np.concatenate(found, 1)
    order = np.lexsort((row, -score, slot, anchor))
    group = np.stack([anchor, slot])[:, order]
    fresh = np.append(True, (group[:, 1:] != group[:, :-1]).any(0))[:len(order)]
    starts = np.flatnonzero(fresh)
    order = order[np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order)))) < k]
    return pa.table({"anchor": anchor[order], "slot": slot[order].astype("i4"), "score": score[order], "id": row[order]})


def _best_of_all(anchors: DataFrame, rows: DataFrame, chunks: int, slices: int, k: int, low: int = 0, high: int = 0) -> DataFrame:
    """The best ``k`` of all rows for each anchor and slot (see :func:`_search`), cell by cell and then over the cells."""
    spread = F.xxhash64("id")
    # Anchors come from the same rows; columns named anew tell the two sides apart.
    left = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], F.pmod(spread, F.lit(chunks)).cast("int").alias("chunk"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    right = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk"),
                        F.pmod(spread, F.lit(slices)).cast("int").alias("slice"))
    cells = left.groupBy("chunk", "slice").cogroup(right.groupBy("chunk", "slice"))
    found = cells.applyInArrow(partial(_search, k=k, low=low, high=high), FOUND)
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k).drop("place")


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                        high: int = 95, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best negatives that score ``low`` to ``high`` percent of it.

    Components count as whole 256ths, rounded down, and a score is the inner product with the anchor, so results are
    the same on every machine. The positives are the ``positives`` best other rows of the anchor's label, negatives
    are rows of other labels. Higher scores come first, then smaller keys. One row per anchor, positive and negative:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.

    The windows of an anchor's positives overlap, but their upper limits part all scores into slots. One search keeps
    the best few of each slot; a positive's answer is the best of its own slot and all lower ones.

    Rows take no part if key, label, vector or any component is null or a component is not finite. Vectors of unlike
    length are compared over the shorter one's length. Keys should be unique: repeated rows are each listed, and rows
    with the anchor's key are none of its positives. Scores beyond 9 * 10**16 count as that. Every anchor meets every
    row, so the work grows with anchors times rows.
    """
    usable = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"), anchors.alias("anchor"))
    usable = usable.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    rows, chosen = usable.drop("anchor"), usable.where("anchor").drop("anchor")
    n, m, width = usable.agg(F.count(F.lit(1)), F.count_if("anchor"), F.max(F.size("vector"))).first()
    per_cell = max(ROWS_PER_CELL, min(n // 64, CELL_COMPONENTS // max(1, width or 0)))
    chunks, slices = -(-max(m, 1) // ANCHORS_PER_CELL), -(-max(n, 1) // per_cell)
    best = _best_of_all(chosen, rows, chunks, slices, positives)
    best = best.groupBy(F.col("anchor").alias("id")).agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("order"), F.col("id").alias("positive"), "score"))).alias("positives")).checkpoint()
    limited = chosen.join(best.select("id", F.col("positives.score").alias("limits")), "id")
    found = _best_of_all(limited, rows, chunks, slices, negatives, low, high).groupBy(F.col("anchor").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), F.col("id").alias("negative"), "score", "slot"))).alias("found"))
    windows = best.join(found, "id").select("id", F.posexplode("positives").alias("place", "positive"), "found")
    within = F.slice(F.filter("found", lambda x: x["slot"] >= F.col("place")), 1, negatives)
    within = F.filter(within, lambda x: x["score"] * 100 >= F.col("positive.score") * low)
    return windows.select("id", "positive", F.posexplode(within).alias("rank", "negative")).select(
        F.col("id").alias("anchor_id"), F.col("positive.positive").alias("positive_id"), (F.col("rank") + 1).alias("rank"),
        F.col("negative.negative").alias("negative_id"), F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"))
