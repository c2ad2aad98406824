"""Following reference chains (each row points to at most one other row) by pointer doubling.

Every round joins the not-yet-finished rows with the rows they point to and
jumps to *their* target, so the distance covered doubles each round: a chain
of length n needs about log2(n) rounds, each one shuffle of the unfinished
rows. Rows still unfinished after enough rounds to cover every possible chain
lead into a cycle. Each round is written with ``checkpoint()``, which cuts the lineage.
Rows converging on one chain end are split off the join like any hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaytide.plans.skew import hot_keys, join_splitting_hot_keys


def follow_links(nodes: DataFrame, node: str, link: str) -> DataFrame:
    """Per node: chain_end, chain_length, dangling, cycle (chain_end and chain_length null on a cycle)."""
    ids = nodes.select(F.col(node).alias("__rt_id")).dropDuplicates()
    # Next hop only when the target exists; a non-null link to a missing row is a dangling end.
    hop = (nodes.select(node, link).join(ids, F.col(link) == F.col("__rt_id"), "left")
           .select(node, link, F.col("__rt_id").alias("nxt")))
    state = hop.select(
        F.col(node).alias("id"),
        F.coalesce("nxt", node).alias("end"),
        F.col("nxt").isNotNull().cast("long").alias("len"))
    terminal = hop.filter(F.col("nxt").isNull()).select(F.col(node).alias("end"), F.lit(True).alias("t"))
    state = state.join(terminal, "end", "left").select("id", "end", "len", F.coalesce("t", F.lit(False)).alias("fin"))
    state = state.checkpoint()
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for r in range(rounds):
        nxt = state.select(F.col("id").alias("end"), F.col("end").alias("e2"), F.col("len").alias("l2"),
                           F.col("fin").alias("f2"))
        # Only unfinished rows move; rows sharing a popular chain end meet its row through a broadcast.
        moving = state.filter(~F.col("fin"))
        hot = hot_keys(moving.groupBy("end").agg(F.count(F.lit(1)).alias("n")), ["end"], "n")
        moved = join_splitting_hot_keys(moving, nxt, ["end"], hot, "left").select(
            "id", F.col("e2").alias("end"), (F.col("len") + F.col("l2")).alias("len"),
            F.coalesce("f2", F.lit(False)).alias("fin"))
        # Each round is materialized in the shared checkpoint folder: the plan stays one round deep.
        state = state.filter("fin").unionByName(moved).checkpoint()
        if state.filter(~F.col("fin")).isEmpty() or r == rounds - 1:
            break
    links = nodes.select(F.col(node).alias("end"), F.col(link).alias("end_link"))
    out = state.join(links, "end", "left")
    cycle = ~F.col("fin")
    return out.select(
        F.col("id").alias(node),
        F.when(~cycle, F.col("end")).alias("chain_end"),
        F.when(~cycle, F.col("len")).cast("int").alias("chain_length"),
        (F.col("fin") & F.col("end_link").isNotNull()).alias("dangling"),
        cycle.alias("cycle"))
