"""Keeping a replica current from a change log read as a stream.

The state is one row per changed key with all that its changes amount to (see
:func:`relaytide.operators.apply.fold_changes`). It doesn't depend on the order
of arrival, so a late row is folded in like any other and no batch reads the
earlier ones through. The replica is the snapshot under the state.

Each micro-batch (``foreachBatch``):

1. appends its raw rows to the log, in folders by position (``_seq``);
2. validates its messages whole: rows of a message that came in earlier batches
   are read back from the few folders that hold the batch's positions;
3. dead-letters the invalid ones and adds the rows of the valid ones to the
   history, in folders by key;
4. folds these rows into the state. Some keys are folded anew from their whole
   history: those of a message that a late row made invalid, and those whose
   late delete falls between inserts. Only their folders are read;
5. writes the next version of the state. Its ``_SUCCESS`` marker commits the
   batch; a batch whose version is already committed is skipped on restart, and
   one that stopped half way overwrites what it left.

Dead letters have deterministic ids; :func:`read_dead_letters` reports each
message once, with the verdict of the latest batch that saw it. The stream's
own checkpoint (offsets) lives beside the state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaytide.operators.apply import fold_changes, materialise, reopened_keys
from relaytide.operators.validate import rejected_messages, rejections
from relaytide.sources import storage
from relaytide.sources.deadletter import DEAD_LETTER_SCHEMA, change_dead_letters, message_summary
from relaytide.spec import PUB, SEQ, TableSpec

BATCH, PART = "__rt_batch", "__rt_part"
POSITIONS_PER_FOLDER = 1_000_000
KEY_FOLDERS = 16


def append_batch(rows: DataFrame, part: F.Column, path: str, batch_id: int) -> None:
    """Write a batch's rows, replacing those of an earlier attempt at the same batch."""
    (rows.withColumns({BATCH: F.lit(batch_id), PART: part}).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH, PART).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: T.StructType, parts: list[int] | None = None) -> DataFrame:
    """Rows of all batches, from the named folders alone; the schema is declared, as no batch may have left a file."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema).withColumns({BATCH: F.lit(0), PART: F.lit(0)})
    tagged = T.StructType([*schema.fields, T.StructField(BATCH, T.IntegerType()), T.StructField(PART, T.IntegerType())])
    rows = spark.read.schema(tagged).parquet(path)
    return rows if parts is None else rows.filter(F.col(PART).isin(parts))


def _folders(rows: DataFrame, part: F.Column) -> list[int]:
    """The folders that hold ``rows``: few, as each stands for many positions or keys."""
    return [r[0] for r in rows.select(part.cast("int")).distinct().collect()]


def advance(spark: SparkSession, spec: TableSpec, out: str, valid: DataFrame, batch_id: int,
            revoked: DataFrame | None = None, settle: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Fold a batch's valid change rows into the state and write its next version.

    Keys in ``revoked`` are folded anew from their history, of which ``settle`` keeps the rows that still hold.
    """
    if storage.is_committed(spark, storage.version_path(f"{out}/state", batch_id + 1)):
        return
    key = list(spec.key)
    folder = F.pmod(F.xxhash64(*key), F.lit(KEY_FOLDERS))
    append_batch(valid, folder, f"{out}/history", batch_id)
    history = read_batches(spark, f"{out}/history", valid.schema).filter(F.col(BATCH) <= batch_id)
    new = history.filter(F.col(BATCH) == batch_id)
    last = storage.latest_version(spark, f"{out}/state")
    previous = last and spark.read.parquet(storage.version_path(f"{out}/state", last))
    if previous:
        again = reopened_keys(new, previous, spec)
        again = (again if revoked is None else again.unionByName(revoked)).dropDuplicates().checkpoint()
        parts = _folders(again, folder)
        if parts:
            whole = settle(history.filter(F.col(PART).isin(parts)).join(again, key, "left_semi"))
            new = new.join(again, key, "left_anti").unionByName(whole)
            previous = previous.join(again, key, "left_anti")
    storage.write_once(fold_changes(new, spec, previous or None), storage.version_path(f"{out}/state", batch_id + 1))


def _apply_batch(spark: SparkSession, spec: TableSpec, out: str, batch: DataFrame, batch_id: int) -> None:
    if storage.is_committed(spark, storage.version_path(f"{out}/state", batch_id + 1)):
        return
    key, folder = list(spec.key), F.floor(F.col(SEQ) / POSITIONS_PER_FOLDER)
    append_batch(batch, folder, f"{out}/log", batch_id)
    log = read_batches(spark, f"{out}/log", batch.schema)
    rows = log.filter(F.col(BATCH) == batch_id).drop(BATCH, PART)
    earlier = None
    if batch_id:
        same = log.filter((F.col(BATCH) < batch_id) & F.col(PART).isin(_folders(rows, folder))).drop(BATCH, PART)
        earlier = same.join(rows.select(PUB, SEQ).dropDuplicates(), [PUB, SEQ], "left_semi")
    messages = rows if earlier is None else rows.unionByName(earlier)
    verdicts = rejections(rejected_messages(messages, spec).checkpoint())
    rejected = verdicts.select(PUB, SEQ)
    dead = change_dead_letters(messages.join(rejected, [PUB, SEQ], "left_semi").dropDuplicates(), verdicts, batch_id)
    (dead.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(f"{out}/dead_letters"))
    revoked = None if earlier is None else earlier.join(rejected, [PUB, SEQ], "left_semi").select(*key).dropna()
    excluded = _dead_letters(spark, out).select(PUB, SEQ).dropDuplicates()
    # Repeated rows may stay: applying a change again alters nothing.
    advance(spark, spec, out, rows.join(rejected, [PUB, SEQ], "left_anti"), batch_id, revoked,
            lambda history: history.join(excluded, [PUB, SEQ], "left_anti"))


def replicate_stream(spark: SparkSession, source: DataFrame, spec: TableSpec, out: str, processing_time: str | None = None):
    """Start the replication stream; ``processing_time`` None drains what is there and stops."""
    w = (source.writeStream.option("checkpointLocation", f"{out}/_stream_checkpoint")
         .foreachBatch(lambda df, bid: _apply_batch(spark, spec, out, df, bid)))
    w = w.trigger(availableNow=True) if processing_time is None else w.trigger(processingTime=processing_time)
    return w.start()


def current_replica(spark: SparkSession, out: str, snapshot: DataFrame, spec: TableSpec) -> DataFrame:
    """The snapshot with all changes of the committed batches."""
    last = storage.latest_version(spark, f"{out}/state")
    return snapshot if last is None else materialise(snapshot, spark.read.parquet(storage.version_path(f"{out}/state", last)), spec)


def _dead_letters(spark: SparkSession, out: str) -> DataFrame:
    path = f"{out}/dead_letters"
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(path) if storage.exists(spark, path) else spark.createDataFrame([], DEAD_LETTER_SCHEMA)


def read_dead_letters(spark: SparkSession, out: str) -> DataFrame:
    """One row per dead-lettered message, as of the latest batch that judged it (late rows can change a reason)."""
    dead = _dead_letters(spark, out)
    latest = dead.groupBy(PUB, SEQ).agg(F.max("batch").alias("batch"))
    return message_summary(dead.join(latest, [PUB, SEQ, "batch"], "left_semi"))
