"""Replication health measures over change logs and queues."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaytide.operators.verify import distinct_rows, row_fingerprint
from relaytide.spec import COMMITTED, OP, PUB, RECEIVED, SEQ, TABLE, UPDATE, UPDATED


def top_changed_keys(changes: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most distinct change rows (ties: smaller key), with their share of all keyed rows.

    Counting is one aggregation (combined map-side, so the hot key is cheap);
    the top-k is a distributed take-ordered; the total is a scalar.
    """
    counts = distinct_rows(changes, [key]).filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("changes"))
    total = counts.agg(F.sum("changes")).first()[0] or 0
    top = counts.orderBy(F.col("changes").desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("changes").desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, "changes",
                      (F.col("changes") / F.lit(total if total else None).cast("double")).alias("share"))


def column_assignment_counts(changes: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: update messages naming it and distinct update rows naming it (zeros kept)."""
    spark = changes.sparkSession
    named = (distinct_rows(changes.filter(F.col(OP) == UPDATE), [PUB, SEQ, UPDATED])
             .select(PUB, SEQ, F.explode(F.array_distinct(UPDATED)).alias("column_name"))
             .filter(F.col("column_name").isin(*columns)))
    counts = named.groupBy("column_name").agg(
        F.count_distinct(PUB, SEQ).alias("messages"), F.count(F.lit(1)).alias("rows"))
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(counts, "column_name", "left")
            .select("column_name", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def late_rows(changes: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per table and commit day: rows received more than ``late_after_seconds`` after commit, and the worst delay."""
    delay_us = (F.unix_micros(F.col(RECEIVED).cast("timestamp")) - F.unix_micros(F.col(COMMITTED).cast("timestamp")))
    rows = changes.select(TABLE, F.to_date(COMMITTED).alias("day"), delay_us.alias("d"))
    late = rows.filter(F.col("d") > late_after_seconds * 1_000_000)
    return late.groupBy(TABLE, "day").agg(F.count(F.lit(1)).alias("late_rows"),
                                          F.floor(F.max("d") / 1_000_000).cast("long").alias("max_delay_seconds"))


def approx_keys_per_day(changes: DataFrame, key: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per table and commit day (HyperLogLog++, relative error ``rsd``)."""
    return (changes.filter(F.col(key).isNotNull())
            .groupBy(TABLE, F.to_date(COMMITTED).alias("day"))
            .agg(F.approx_count_distinct(key, rsd).cast("long").alias("approx_keys")))


def multi_publisher_keys(changes: DataFrame, key: str) -> DataFrame:
    """Keys changed by two or more publishers, with their first and last ``_seq``."""
    return (changes.filter(F.col(key).isNotNull()).groupBy(key)
            .agg(F.count_distinct(PUB).cast("int").alias("publishers"),
                 F.min(SEQ).alias("first_seq"), F.max(SEQ).alias("last_seq"))
            .filter(F.col("publishers") >= 2))


def redelivery(df: DataFrame, name: str) -> DataFrame:
    """Stored rows, distinct rows (null equals null) and repeats, in one grouping pass over row digests."""
    groups = df.groupBy(row_fingerprint(df.columns).alias("__rt_fp")).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")).select(
        F.lit(name).alias("source_table"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.col("distinct_rows").cast("long"),
        (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).cast("long").alias("repeated"))


def update_flags(changes: DataFrame, columns: list[str]) -> DataFrame:
    """One row per all-update message: a 0/1 flag per column, 1 when some row's ``_updated`` names it."""
    agg = changes.groupBy(PUB, SEQ).agg(
        F.bool_and(F.col(OP) == UPDATE).alias("__rt_all_u"),
        *[F.max(F.coalesce(F.array_contains(UPDATED, c), F.lit(False)).cast("int")).alias(c) for c in columns])
    return agg.filter("__rt_all_u").select(PUB, SEQ, *[F.col(c).cast("int") for c in columns])
