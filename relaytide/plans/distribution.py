"""Distribution jobs: seed subscribers, publish to the change log, fan messages out."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaytide.operators import routing
from relaytide.operators.apply import apply_changes
from relaytide.operators.changelog import publish, read_log
from relaytide.operators.verify import distinct_rows, union_all
from relaytide.plans.replication import dead_letter_changes, valid_log
from relaytide.session import run_dir
from relaytide.sources import storage
from relaytide.sources.tables import output_dir, read_table
from relaytide.spec import INVOICES, PUB, SALES_ORDERS, SEQ, TABLE

SNAPSHOTS = {"Sales.Invoices": "invoices", "Sales.Orders": "sales_orders"}


def _messages(spark: SparkSession, root: str) -> DataFrame:
    """Distinct change rows of both logs counted per message (table, publisher, statement)."""
    frames = []
    for name in ("invoice_changes", "order_changes"):
        frames.append(distinct_rows(read_table(spark, root, name), [TABLE, PUB, SEQ])
                      .groupBy(TABLE, PUB, SEQ).agg(F.count(F.lit(1)).alias("rows")))
    return frames[0].unionByName(frames[1])


def fan_out(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries per subscriber, written as one folder per subscriber and read back."""
    out = output_dir(spark, "fan_out", root, "invoice_changes", "order_changes", "subscriptions")
    delivered = routing.fan_out(_messages(spark, root), read_table(spark, root, "subscriptions"))
    storage.write_once(delivered.select("subscriber_id", TABLE, PUB, SEQ, "rows"), f"{out}/deliveries",
                       partition_by=["subscriber_id"])
    schema = T.StructType([T.StructField(TABLE, T.StringType()), T.StructField(PUB, T.StringType()),
                           T.StructField(SEQ, T.LongType()), T.StructField("rows", T.LongType()),
                           T.StructField("subscriber_id", T.StringType())])
    return spark.read.schema(schema).parquet(f"{out}/deliveries").select("subscriber_id", TABLE, PUB, SEQ, "rows")


def seed_replicas(spark: SparkSession, root: str) -> DataFrame:
    """Version 0 of every subscriber's replica of each table it takes, copied from the snapshot in one job per table."""
    out = output_dir(spark, "seed_replicas", root, *SNAPSHOTS.values(), "subscriptions")
    pairs = routing.subscribed_tables(read_table(spark, root, "subscriptions"), list(SNAPSHOTS))
    frames = []
    for object_name, table in SNAPSHOTS.items():
        snapshot = read_table(spark, root, table)
        path = storage.version_path(f"{out}/{table}", 0)
        # One scan of the snapshot writes every subscriber's copy (one folder each).
        copies = routing.join_control_table(snapshot.withColumn("object_name", F.lit(object_name)),
                                            pairs.filter(F.col("object_name") == object_name), ["object_name"])
        storage.write_once(copies.drop("object_name"), path, partition_by=["subscriber_id"])
        schema = T.StructType([*snapshot.schema.fields, T.StructField("subscriber_id", T.StringType())])
        frames.append(spark.read.schema(schema).parquet(path).groupBy("subscriber_id").agg(F.count(F.lit(1)).alias("row_count"))
                      .select("subscriber_id", F.lit(object_name).alias("object_name"), "row_count"))
    # A subscriber of an empty snapshot has a replica without rows.
    return pairs.join(union_all(frames), ["subscriber_id", "object_name"], "left").select(
        "subscriber_id", "object_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def replicate_to_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Every subscriber's invoices replica, brought up to date from the publishers that it subscribes to.

    Subscribers of the same publishers hold the same replica, so the log is applied once for each such feed.
    Invalid messages are dead-lettered once for all.
    """
    out = output_dir(spark, "replicate_to_subscribers", root, "invoices", "invoice_changes", "subscriptions")
    path = storage.version_path(f"{out}/invoices", 1)
    if not storage.is_committed(spark, path):
        dead_letter_changes(spark, root)
        log = valid_log(spark, root)
        feeds = routing.subscriber_feeds(read_table(spark, root, "subscriptions"), log.select(PUB).dropDuplicates(),
                                         INVOICES.name).checkpoint()
        spec = replace(INVOICES, schema=T.StructType([T.StructField("feed", T.StringType()), *INVOICES.schema.fields]),
                       key=("feed", *INVOICES.key))
        each = feeds.select("feed", F.lit(INVOICES.name).alias("object_name")).dropDuplicates()
        start = routing.join_control_table(read_table(spark, root, "invoices").withColumn("object_name", F.lit(INVOICES.name)),
                                           each, ["object_name"])
        changes = routing.join_control_table(log, feeds.select("feed", F.explode("publishers").alias(PUB)).dropDuplicates(), [PUB])
        replicas = apply_changes(start.select(*spec.columns), changes, spec)
        copies = routing.join_control_table(replicas, feeds.select("feed", "subscriber_id"), ["feed"]).drop("feed")
        storage.write_once(copies, path, partition_by=["subscriber_id"])
    schema = T.StructType([*INVOICES.schema.fields, T.StructField("subscriber_id", T.StringType())])
    return spark.read.schema(schema).parquet(path).select("subscriber_id", *INVOICES.columns)


def publish_changes(spark: SparkSession, root: str) -> DataFrame:
    """Publish both change logs as given (repeats included) and report rows and statements per table and publisher."""
    out = run_dir(spark, "publish_changes", root)
    summaries = []
    for name, spec in (("invoice_changes", INVOICES), ("order_changes", SALES_ORDERS)):
        path = f"{out}/log/{name}"
        publish(read_table(spark, root, name), path, publish_id=run_dir(spark, "publish", root, name).rsplit("/", 1)[1])
        summaries.append(read_log(spark, path, spec).groupBy(TABLE, PUB).agg(
            F.count(F.lit(1)).alias("rows"), F.count_distinct(SEQ).alias("messages")))
    return summaries[0].unionByName(summaries[1])
