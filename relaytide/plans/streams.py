"""Streaming jobs over a data folder: each drains the log available now and returns the result."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaytide.session import run_dir
from relaytide.sources import storage
from relaytide.sources.tables import SCHEMAS, output_dir, read_table
from relaytide.spec import INVOICES, SALES_ORDERS
from relaytide.streaming import queue, replicate, volume


def table_stream(spark: SparkSession, root: str, name: str, max_bytes: int = 1 << 30) -> DataFrame:
    """One table of a data folder, a file or a folder of files, as a stream of micro-batches of about ``max_bytes``."""
    # A stream takes a plain path for a folder; a pattern, here one that only this name matches, may be either.
    return spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", max_bytes).parquet(f"{root.rstrip('/')}/{name}.[p]arquet")


def _replicate(spark: SparkSession, root: str, snapshot_name: str, log_name: str, spec, job: str) -> DataFrame:
    out = run_dir(spark, job, root)
    snapshot = read_table(spark, root, snapshot_name)
    q = replicate.replicate_stream(spark, table_stream(spark, root, log_name), spec, out)
    q.awaitTermination()
    return replicate.current_replica(spark, out, snapshot, spec)


def replicate_invoices_stream(spark: SparkSession, root: str) -> DataFrame:
    return _replicate(spark, root, "invoices", "invoice_changes", INVOICES, "replicate_invoices_stream")


def replicate_orders_stream(spark: SparkSession, root: str) -> DataFrame:
    return _replicate(spark, root, "sales_orders", "order_changes", SALES_ORDERS, "replicate_orders_stream")


def arrivals(spark: SparkSession, table: DataFrame, time: str, inbox: str, slices: int) -> Iterator[DataFrame]:
    """A table as a stream that grows by one stretch of arrival time after the other, all equally long.

    Each stretch is written once, whole, before the stream over all of them is handed out again.
    """
    at = F.unix_micros(F.col(time).cast("timestamp"))
    first, last = table.agg(F.min(at), F.max(at)).first()
    if first is None:
        return
    place = F.floor((at - first) * slices / (last - first + 1))
    for number in range(slices):
        storage.write_once(table.filter(place == number), f"{inbox}/slice-{number}")
        yield spark.readStream.schema(table.schema).option("recursiveFileLookup", "true").parquet(inbox)


def replicate_invoices_stream_by_arrival(spark: SparkSession, root: str, slices: int = 3) -> DataFrame:
    """Invoices replica kept from the log as it arrived: late rows come in later micro-batches and change nothing else.

    The stream stops after each batch and goes on from its checkpoint with the next.
    """
    out = output_dir(spark, "replicate_invoices_stream_by_arrival", root, "invoices", "invoice_changes")
    for stream in arrivals(spark, read_table(spark, root, "invoice_changes"), "_received", f"{out}/inbox", slices):
        replicate.replicate_stream(spark, stream, INVOICES, out).awaitTermination()
    return replicate.current_replica(spark, out, read_table(spark, root, "invoices"), INVOICES)


def replicate_queue_stream(spark: SparkSession, root: str, slices: int = 2) -> DataFrame:
    """Invoices and orders replicas kept from the raw queue as it arrived, one row per invoice or order.

    ``row_id`` is the key; columns that a table lacks are null.
    """
    out = output_dir(spark, "replicate_queue_stream", root, "invoices", "sales_orders", "queue_messages")
    for stream in arrivals(spark, read_table(spark, root, "queue_messages"), "enqueued_at", f"{out}/inbox", slices):
        queue.replicate_queue(spark, stream, out).awaitTermination()
    invoices, orders = (
        queue.current_table(spark, out, read_table(spark, root, name), spec).withColumnRenamed(spec.key[0], "row_id").select(
            F.lit(spec.name).alias("object_name"), "row_id", *spec.values)
        for name, spec in (("invoices", INVOICES), ("sales_orders", SALES_ORDERS)))
    return invoices.unionByName(orders, allowMissingColumns=True)


def change_volume_by_hour(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "change_volume_by_hour", root)
    for q in volume.start_hourly_volume(spark, table_stream(spark, root, "invoice_changes"), out):
        q.awaitTermination()
    return volume.hourly_volume(spark, out)
