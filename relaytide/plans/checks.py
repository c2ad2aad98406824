"""Verification jobs comparing the publisher's invoices with the subscriber nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaytide.operators import verify as vf
from relaytide.sources.tables import read_table
from relaytide.spec import INVOICES

PUBLISHER = "publisher"
REPLICA_NODES = ("replica-east", "replica-west")


def invoice_nodes(spark: SparkSession, root: str, extra_empty: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Node label -> that node's invoices. Labels in ``extra_empty`` are nodes that hold no rows yet."""
    replicas = read_table(spark, root, "replica_invoices")
    nodes = {PUBLISHER: read_table(spark, root, "invoices")}
    for n in REPLICA_NODES + extra_empty:
        nodes[n] = replicas.filter(F.col("node") == n).drop("node")
    return nodes


def compare_values(spark: SparkSession, root: str) -> DataFrame:
    return vf.compare_values(invoice_nodes(spark, root), ["invoice_id", "invoice_date", "last_edited_when"])


def compare_counts(spark: SparkSession, root: str) -> DataFrame:
    """Credit notes per node, including the empty disaster-recovery node ``dr-north``."""
    nodes = invoice_nodes(spark, root, extra_empty=("dr-north",))
    return vf.compare_counts(nodes, F.col("is_credit_note"))


def compare_checksums(spark: SparkSession, root: str) -> DataFrame:
    status = vf.checksum_status(PUBLISHER, invoice_nodes(spark, root), list(INVOICES.key), INVOICES.columns)
    return status.select("invoice_id", F.col("`replica-east`").alias("east_status"),
                         F.col("`replica-west`").alias("west_status"))


def replica_drift_summary(spark: SparkSession, root: str) -> DataFrame:
    return vf.drift_summary(PUBLISHER, invoice_nodes(spark, root), list(INVOICES.key), INVOICES.columns)


def replica_drift_columns(spark: SparkSession, root: str) -> DataFrame:
    return vf.drift_columns(PUBLISHER, invoice_nodes(spark, root), list(INVOICES.key), INVOICES.values)


def find_invoice_orphans(spark: SparkSession, root: str) -> DataFrame:
    invoices = read_table(spark, root, "invoices")
    lines = vf.find_orphans(read_table(spark, root, "invoice_lines"), "invoice_id", invoices, "invoice_id")
    trans = vf.find_orphans(read_table(spark, root, "customer_transactions"), "invoice_id", invoices, "invoice_id")
    return (lines.select(F.lit("invoice_lines").alias("child_table"), F.col("invoice_line_id").alias("child_id"),
                         "invoice_id")
            .unionByName(trans.select(F.lit("customer_transactions").alias("child_table"),
                                      F.col("customer_transaction_id").alias("child_id"), "invoice_id")))


def find_order_orphans(spark: SparkSession, root: str) -> DataFrame:
    orders = read_table(spark, root, "sales_orders")
    refs = [("order_lines", read_table(spark, root, "order_lines"), "order_id", "order_line_id"),
            ("invoices", read_table(spark, root, "invoices"), "order_id", "invoice_id"),
            ("sales_orders", orders, "backorder_order_id", "order_id")]
    frames = [vf.find_orphans(df, fk, orders, "order_id")
              .select(F.lit(name).alias("child_table"), F.lit(fk).alias("child_column"),
                      F.col(pk).alias("child_id"), F.col(fk).alias("missing_id"))
              for name, df, fk, pk in refs]
    return vf.union_all(frames)
