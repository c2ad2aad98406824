"""Keeping replicas current from the raw message queue read as a stream.

Messages take effect in order of ``_seq``, whatever their arrival. Beside each
table's state (see :mod:`relaytide.streaming.replicate`) the stream keeps the
column maps of all publishers as a versioned table of its own: a map serves the
updates of any later batch. When a schema sync arrives after updates that it
rules, these are read again from the stored queue, judged with the new map, and
their keys are folded anew.

Failed messages are dead-lettered with type, payload, reason and UTC time. One
that failed for want of a column map is taken back once the map arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaytide.operators import messages as msg
from relaytide.sources import storage
from relaytide.spec import PUB, PUBLISHED, SEQ, TableSpec
from relaytide.streaming.replicate import BATCH, PART, POSITIONS_PER_FOLDER, advance, append_batch, current_replica, read_batches

LETTER = "_seq long, message_type string, reason string, payload string, dead_lettered_at timestamp, batch int"
UPDATES = [t for spec in PUBLISHED for t, operation in spec.message_types.items() if operation == "U"]


def _latest(rows: DataFrame) -> DataFrame:
    """Of each message the rows of the last batch that judged it."""
    last = rows.groupBy(PUB, SEQ).agg(F.max(BATCH).alias(BATCH))
    return rows.join(last, [PUB, SEQ, BATCH], "left_semi")


def _learn_maps(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> tuple[DataFrame, int | None]:
    """All column maps known after this batch, and the first position at which it brought a new one."""
    last = batch_id and storage.latest_version(spark, f"{out}/maps")
    path = storage.version_path(f"{out}/maps", batch_id + 1)
    found = msg.column_maps(batch).withColumn(BATCH, F.lit(batch_id))
    if last and last <= batch_id:
        known = spark.read.parquet(storage.version_path(f"{out}/maps", last))
        found = known.unionByName(found.join(known, ["publisher_id", "from_seq"], "left_anti"))
    storage.write_once(found, path)
    maps = spark.read.parquet(path)
    return maps.drop(BATCH), maps.filter(F.col(BATCH) == batch_id).agg(F.min("from_seq")).first()[0]


def _apply_batch(spark: SparkSession, out: str, batch: DataFrame, batch_id: int) -> None:
    append_batch(batch, F.floor(F.col(SEQ) / POSITIONS_PER_FOLDER), f"{out}/queue", batch_id)
    stored = read_batches(spark, f"{out}/queue", batch.schema)
    new = stored.filter(F.col(BATCH) == batch_id).drop(BATCH, PART)
    maps, first = _learn_maps(spark, out, new, batch_id)
    again = None
    if batch_id and first is not None:
        again = stored.filter((F.col(BATCH) < batch_id) & (F.col(PART) >= first // POSITIONS_PER_FOLDER) & (F.col(SEQ) > first)
                              & F.col(msg.TYPE).isin(UPDATES)).drop(BATCH, PART)
    judged = msg.judge_messages(new if again is None else new.unionByName(again), maps).checkpoint()
    letters = judged if again is not None else judged.filter(F.col("reason").isNotNull())
    (letters.filter(F.col("reason").isNotNull() | F.col(msg.TYPE).isin(UPDATES))
     .select(SEQ, msg.TYPE, "reason", F.when(F.col("reason").isNotNull(), F.col(msg.BODY)).alias("payload"),
             F.current_timestamp().alias("dead_lettered_at"), F.lit(batch_id).alias("batch"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{out}/dead_letters"))
    for spec in PUBLISHED:
        changes = msg.judged_changes(judged, spec)
        revoked = None if again is None else changes.join(again.select(SEQ).dropDuplicates(), SEQ, "left_semi").select(*spec.key)
        advance(spark, spec, f"{out}/{spec.element}", changes, batch_id, revoked, _latest)


def replicate_queue(spark: SparkSession, source: DataFrame, out: str, processing_time: str | None = None):
    """Start the stream over queued messages; ``processing_time`` None drains what is there and stops."""
    w = source.writeStream.option("checkpointLocation", f"{out}/_stream_checkpoint").foreachBatch(
        lambda df, batch_id: _apply_batch(spark, out, df, batch_id))
    w = w.trigger(availableNow=True) if processing_time is None else w.trigger(processingTime=processing_time)
    return w.start()


def current_table(spark: SparkSession, out: str, snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """One table's snapshot with all changes of the committed batches."""
    return current_replica(spark, f"{out}/{spec.element}", snapshot, spec)


def read_dead_letters(spark: SparkSession, out: str) -> DataFrame:
    """One row per message that fails by all that is known now."""
    letters = spark.read.schema(LETTER).parquet(f"{out}/dead_letters")
    latest = letters.groupBy(SEQ).agg(F.max_by(F.struct(msg.TYPE, "reason", "payload", "dead_lettered_at"), "batch").alias("last"))
    return latest.select(SEQ, "last.*").filter(F.col("reason").isNotNull())
