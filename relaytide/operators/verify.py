"""Replica verification across nodes: values, counts, checksums, drift and orphans.

``nodes`` maps a node label to that node's copy of a table. Comparisons
union the nodes and aggregate per key (combined map-side, one shuffle), so the
cost grows with the table and not with the number of nodes squared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE = "node"
_FP = "__rt_fp"


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_text(columns: list[str]) -> Column:
    """A whole row as text; nulls, empty strings and blanks all read differently.

    Each value is rendered exactly (timestamps to the microsecond) and the
    rendering keeps null fields, so ``(NULL, 'a')`` and ``('a', NULL)`` differ.
    """
    opts = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
            "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    return F.to_json(F.struct(*[F.col(c) for c in columns]), opts)


def row_fingerprint(columns: list[str]) -> Column:
    """A 256-bit digest of a whole row (see :func:`row_text`)."""
    return F.sha2(row_text(columns), 256)


def distinct_rows(df: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of each distinct row of ``df``, repeats counted once.

    Rows are told apart by a digest of the whole row, so the deduplicating
    shuffle carries the kept columns and 32 bytes, not the (possibly wide) row.
    """
    return df.select(*keep, row_fingerprint(df.columns).alias("__rt_fp")).dropDuplicates().drop("__rt_fp")


def compare_values(nodes: dict[str, DataFrame], columns: list[str], condition: Column | None = None) -> DataFrame:
    """Chosen columns of every node's rows (optionally filtered), labelled by node."""
    frames = []
    for label, df in nodes.items():
        d = df if condition is None else df.filter(F.coalesce(condition, F.lit(False)))
        frames.append(d.select(F.lit(label).alias(NODE), *columns))
    return union_all(frames)


def compare_counts(nodes: dict[str, DataFrame], condition: Column | None = None) -> DataFrame:
    """Rows matching ``condition`` per node; an ungrouped count per node, so a node with no match reports 0."""
    frames = []
    for label, df in nodes.items():
        d = df if condition is None else df.filter(F.coalesce(condition, F.lit(False)))
        frames.append(d.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(label).alias(NODE), "row_count"))
    return union_all(frames)


def _keyed_fingerprints(nodes: dict[str, DataFrame], key: list[str], columns: list[str]) -> DataFrame:
    return union_all([df.select(*key, F.lit(label).alias(NODE), row_fingerprint(columns).alias(_FP))
                      for label, df in nodes.items()])


def checksum_status(publisher: str, nodes: dict[str, DataFrame], key: list[str], columns: list[str]) -> DataFrame:
    """Per key present on any node: for each other node, ``same``, ``differs``, ``missing`` or ``extra``.

    Only keys and digests are shuffled, never whole rows. Exact repeated rows
    on a node share one digest, so they count once.
    """
    fps = _keyed_fingerprints(nodes, key, columns)
    per_key = fps.groupBy(*key).agg(*[F.max(F.when(F.col(NODE) == label, F.col(_FP))).alias(label)
                                      for label in nodes])
    p = F.col(publisher)

    def status(label: str) -> Column:
        r = F.col(label)
        return (F.when(p.isNotNull() & r.isNotNull(), F.when(p == r, F.lit("same")).otherwise(F.lit("differs")))
                .when(p.isNotNull(), F.lit("missing")).when(r.isNotNull(), F.lit("extra")))

    return per_key.select(*key, *[status(label).alias(label) for label in nodes if label != publisher])


def drift_summary(publisher: str, nodes: dict[str, DataFrame], key: list[str], columns: list[str]) -> DataFrame:
    """Per replica node: publisher_rows, node_rows, missing, extra, differing and same (keys counted once)."""
    status = checksum_status(publisher, nodes, key, columns)
    frames = []
    for label in nodes:
        if label == publisher:
            continue
        s = F.col(label)
        frames.append(status.agg(
            F.count(F.when(s.isin("same", "differs", "missing"), 1)).alias("publisher_rows"),
            F.count(F.when(s.isin("same", "differs", "extra"), 1)).alias("node_rows"),
            F.count(F.when(s == "missing", 1)).alias("missing"),
            F.count(F.when(s == "extra", 1)).alias("extra"),
            F.count(F.when(s == "differs", 1)).alias("differing"),
            F.count(F.when(s == "same", 1)).alias("same"),
        ).select(F.lit(label).alias(NODE), "*"))
    return union_all(frames)


def drift_columns(publisher: str, nodes: dict[str, DataFrame], key: list[str], columns: list[str]) -> DataFrame:
    """Per replica node and column: keys on both the node and the publisher whose value differs (zeros kept)."""
    # Exact repeated rows on a node give the same struct, so the max below already counts them once.
    rows = union_all([df.select(*key, F.lit(label).alias(NODE), F.struct(*columns).alias("r"))
                      for label, df in nodes.items()])
    per_key = rows.groupBy(*key).agg(*[F.max(F.when(F.col(NODE) == label, F.col("r"))).alias(label)
                                       for label in nodes])
    p = F.col(publisher)
    counts = []
    for label in nodes:
        if label == publisher:
            continue
        r = F.col(label)
        both = p.isNotNull() & r.isNotNull()
        counts += [F.count(F.when(both & ~p[c].eqNullSafe(r[c]), 1)).alias(f"{label}\u0001{c}") for c in columns]
    wide = per_key.agg(*counts)
    pairs = [F.struct(F.lit(label).alias(NODE), F.lit(c).alias("column_name"),
                      F.col(f"`{label}\u0001{c}`").alias("differing"))
             for label in nodes if label != publisher for c in columns]
    return wide.select(F.explode(F.array(*pairs)).alias("x")).select("x.*")


def find_orphans(child: DataFrame, child_fk: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent row (what a foreign key would have refused)."""
    parents = parent.select(F.col(parent_key).alias(child_fk)).dropDuplicates()
    return child.filter(F.col(child_fk).isNotNull()).join(parents, child_fk, "left_anti")
