"""Dead-letter table: every rejected message is kept with its reason, payload and time.

Each rejected change row becomes one dead-letter row whose id is a digest of
its message and payload, so the same rejection always has the same id. A
batch writes its own ``batch=<id>`` folder with overwrite: a retried batch
replaces its earlier attempt instead of adding a second copy, and other
batches are untouched (dynamic partition overwrite).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaytide.sources.storage import COMPRESSION
from relaytide.spec import PUB, SEQ, TABLE

S, L = T.StringType(), T.LongType()
DEAD_LETTER_SCHEMA = T.StructType([T.StructField(name, kind) for name, kind in (
    ("id", S), (PUB, S), (SEQ, L), ("message_type", S), ("reason", S), ("payload", S),
    ("dead_lettered_at", T.TimestampType()), ("batch", L))])


def change_dead_letters(rejected_rows: DataFrame, verdicts: DataFrame, batch: int,
                        message: tuple[str, ...] = (PUB, SEQ)) -> DataFrame:
    """Dead-letter rows for the distinct change rows of rejected messages."""
    payload = F.to_json(F.struct(*[F.col(c) for c in rejected_rows.columns]),
                        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
    mtype = F.col(TABLE) if TABLE in rejected_rows.columns else F.lit(None).cast("string")
    reasons = verdicts.filter(~F.col("accepted")).select(*message, "reason")
    return (rejected_rows.join(reasons, list(message), "inner")
            .select(F.sha2(F.concat_ws("\u0001", F.col(PUB), F.col(SEQ).cast("string"), payload), 256).alias("id"),
                    F.col(PUB), F.col(SEQ), mtype.alias("message_type"), F.col("reason"),
                    payload.alias("payload"), F.current_timestamp().alias("dead_lettered_at"),
                    F.lit(batch).cast("long").alias("batch")))


def write_dead_letters(dead: DataFrame, path: str) -> None:
    """Overwrite only this batch's partition of the dead-letter table."""
    (dead.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", COMPRESSION)
     .partitionBy("batch").parquet(path))


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """The dead-letter table at ``path``; the schema is declared, as a clean log leaves no file to infer it from."""
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path)


def message_summary(dead: DataFrame) -> DataFrame:
    """One row per dead-lettered message: reason, distinct rows and when it was written."""
    return dead.groupBy(PUB, SEQ).agg(F.first("reason").alias("reason"),
                                      F.count_distinct("id").alias("rows"),
                                      F.max("dead_lettered_at").alias("dead_lettered_at"))
