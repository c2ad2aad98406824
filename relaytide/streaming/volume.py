"""Hourly change volume as a streaming aggregation that counts late rows in their own hour.

Rows are deduplicated by a digest of the whole row, messages by
(hour, operation, publisher, statement), and both are counted per
(hour of ``_committed``, ``_op``). No watermark: a row however late still
updates its hour, so the result is exact; the price is that deduplication
state keeps one digest per distinct row (in the state store, checkpointed
with the query). The sink rewrites the complete table each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaytide.operators.verify import row_fingerprint
from relaytide.spec import COMMITTED, OP, PUB, SEQ


def hourly_counts(stream: DataFrame, unique: str) -> DataFrame:
    hour = F.date_trunc("hour", F.col(COMMITTED)).alias("window_start")
    if unique == "rows":
        keyed = stream.select(hour, OP, row_fingerprint(stream.columns).alias("__rt_id"))
    else:
        keyed = stream.select(hour, OP, F.concat_ws("\u0001", F.col(PUB), F.col(SEQ).cast("string")).alias("__rt_id"))
    return (keyed.dropDuplicates(["window_start", OP, "__rt_id"])
            .groupBy("window_start", OP).agg(F.count(F.lit(1)).alias(unique)))


def start_hourly_volume(spark: SparkSession, stream: DataFrame, out: str) -> list:
    """Two complete-mode queries (distinct rows, distinct messages), each with its own checkpoint."""
    queries = []
    for unique in ("rows", "messages"):
        agg = hourly_counts(stream, unique)
        path = f"{out}/{unique}"
        q = (agg.writeStream.outputMode("complete")
             .option("checkpointLocation", f"{out}/_checkpoint_{unique}")
             .foreachBatch(lambda df, bid, p=path: df.write.mode("overwrite").parquet(p))
             .trigger(availableNow=True).start())
        queries.append(q)
    return queries


def hourly_volume(spark: SparkSession, out: str) -> DataFrame:
    rows = spark.read.parquet(f"{out}/rows")
    msgs = spark.read.parquet(f"{out}/messages")
    return (msgs.join(rows, ["window_start", OP], "full_outer")
            .select(F.col("window_start").cast("timestamp_ntz"), OP,
                    F.coalesce("messages", F.lit(0)).cast("long").alias("messages"),
                    F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))
