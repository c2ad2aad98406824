"""Applying a log that needs more tasks than the session's shuffle has, on made-up rows."""

from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaytide.operators import apply
from relaytide.spec import table_spec

SPEC = table_spec("stock", T.StructType([T.StructField("id", T.LongType()), T.StructField("place", T.StringType()),
                                         T.StructField("n", T.IntegerType())]), ["id"])


def test_changes_are_sorted_only_after_they_are_dealt_out(spark, monkeypatch):
    replica = spark.range(30).select("id", F.lit("old").alias("place"), F.lit(0).alias("n"))
    log = spark.range(400).select(
        F.lit("a").alias("_pub"), F.col("id").alias("_seq"), F.element_at(F.array(*map(F.lit, "IUUD")), (F.hash("id") % 4 + 5).cast("int") % 4 + 1).alias("_op"),
        F.array(F.when(F.col("id") % 5 == 0, "n").otherwise("place")).alias("_updated"), (F.col("id") * 7 % 41).alias("id"),
        F.col("id").cast("string").alias("place"), F.col("id").cast("int").alias("n"))
    combined_before = sorted(apply.apply_changes(replica, log, SPEC, hot_key_min_rows=1).collect())
    gathered = sorted(apply.apply_changes(replica, log, SPEC).collect())
    monkeypatch.setattr(apply, "ROWS_PER_TASK", 20)
    folded = apply.fold_changes(log, SPEC)
    plan = folded._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" in plan and "Aggregate" not in plan[plan.index("Exchange hashpartitioning(id"):]
    assert folded.rdd.getNumPartitions() == 21
    assert sorted(apply.apply_changes(replica, log, SPEC).collect()) == gathered == combined_before
    assert 0 < len(gathered) < 41


def _log(spark):
    """400 made-up updates of 41 keys, 31 of which have ten each."""
    return spark.range(400).select(
        F.lit("a").alias("_pub"), F.col("id").alias("_seq"), F.lit("U").alias("_op"), F.array(F.lit("n")).alias("_updated"),
        (F.col("id") % 41).alias("id"), F.lit(None).cast("string").alias("place"), F.col("id").cast("int").alias("n"))


def test_parts_of_a_large_log_are_not_merged_by_their_compressed_size(spark, monkeypatch):
    monkeypatch.setattr(apply, "ROWS_PER_TASK", 20)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        assert apply.fold_changes(_log(spark), SPEC).rdd.getNumPartitions() == 40
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_hot_keys_cost_a_large_log_no_second_shuffle(spark, monkeypatch):
    monkeypatch.setattr(apply, "ROWS_PER_TASK", 20)
    replica = spark.range(50).select("id", F.lit("old").alias("place"), F.lit(-1).alias("n"))
    applied = apply.apply_changes(replica, _log(spark), SPEC, hot_key_min_rows=10)
    assert applied.rdd.getNumPartitions() == 21
    assert {r["id"]: r["n"] for r in applied.collect()} == {k: max(range(k, 400, 41)) if k < 41 else -1 for k in range(50)}
