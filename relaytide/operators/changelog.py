"""Change-log sources and sinks: seeding replicas, publishing, reading pending changes, dead letters.

The log is Parquet, one folder per table and publisher (``_table=…/_pub=…``),
appended per publish. Each publish writes only its own ``publish_id``
partitions with dynamic overwrite, so publishing the same input again
replaces instead of adding; readers take it as a batch or a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaytide.operators.ranking import global_position
from relaytide.sources import storage
from relaytide.sources.deadletter import change_dead_letters, write_dead_letters
from relaytide.spec import HEADER, PUB, SEQ, TABLE, TableSpec, change_schema


def seed_replica(snapshot: DataFrame, spec: TableSpec, path: str) -> str:
    """Write the snapshot's rows and the spec's columns as version 0 of a replica; returns the version folder."""
    return storage.write_once(snapshot.select(*spec.columns), storage.version_path(path, 0))


def log_schema(spec: TableSpec) -> T.StructType:
    """Schema of a published log as read back: the change columns, partition columns last."""
    s = change_schema(spec)
    return T.StructType([f for f in s.fields if f.name not in (TABLE, PUB)]
                        + [T.StructField(TABLE, T.StringType()), T.StructField(PUB, T.StringType()),
                           T.StructField("publish_id", T.StringType())])


def publish(changes: DataFrame, log_path: str, publish_id: str) -> None:
    """Append change rows as they are (each keeps its ``_pub``) under ``publish_id``."""
    (changes.withColumn("publish_id", F.lit(publish_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(TABLE, PUB, "publish_id").parquet(log_path))


def publish_changes(changes: DataFrame, publisher_id: str, log_path: str, publish_id: str) -> None:
    """Stamp captured changes with their publisher and append them to the log."""
    publish(changes.withColumn(PUB, F.lit(publisher_id)), log_path, publish_id)


def read_log(spark: SparkSession, log_path: str, spec: TableSpec, streaming: bool = False,
             max_files: int | None = None) -> DataFrame:
    """The change log of one table as a batch or a stream, with a declared schema."""
    if streaming:
        r = spark.readStream.schema(log_schema(spec))
        if max_files:
            r = r.option("maxFilesPerTrigger", max_files)
        return r.parquet(log_path)
    return spark.read.schema(log_schema(spec)).parquet(log_path)


def read_changes(log: DataFrame, after_seq: int, batch_messages: int = 1000,
                 columns: list[str] | None = None) -> DataFrame:
    """Distinct rows pending after ``after_seq`` with ``batch``: whole messages, ``batch_messages`` per batch,
    numbered in ``(_seq, _pub)`` order. The numbering never gathers the log in one task.

    With ``columns``, only those columns (plus ``_pub`` and ``_seq``) of each distinct row are kept, and
    rows are deduplicated on a digest instead of shuffling whole rows.
    """
    from relaytide.operators.verify import distinct_rows
    pending = log.filter(F.col(SEQ) > after_seq)
    if columns is None:
        pending = pending.dropDuplicates()
    else:
        pending = distinct_rows(pending, [PUB, SEQ] + [c for c in columns if c not in (PUB, SEQ)])
    messages = global_position(pending.select(SEQ, PUB).dropDuplicates(), [SEQ, PUB], name="__rt_pos")
    batches = messages.select(SEQ, PUB, (F.col("__rt_pos") / batch_messages).cast("int").alias("batch"))
    return pending.join(batches, [SEQ, PUB])


def dead_letter(rejected_rows: DataFrame, verdicts: DataFrame, path: str, batch: int) -> None:
    """Keep the rows of rejected messages with reason, payload and time; a retried batch replaces its own copy."""
    write_dead_letters(change_dead_letters(rejected_rows, verdicts, batch), path)


def select_published(changes: DataFrame, publication: list[str], spec: TableSpec) -> DataFrame:
    """Rows of published tables only (exact names), with the header and the columns the publisher ships."""
    extra = [c for c in ("_committed", "_received") if c in changes.columns]
    return changes.filter(F.col(TABLE).isin(*publication)).select(*HEADER, *extra, *spec.columns)


def recompute_derived(replica: DataFrame, spec: TableSpec) -> DataFrame:
    """The replica with its computed columns rebuilt from the shipped ones."""
    return replica.withColumns({name: F.expr(sql) for name, sql in spec.derived.items()})
