"""History jobs over the invoice log and order links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaytide.operators import history as hist
from relaytide.operators.conflicts import overruled_values
from relaytide.operators.graph import follow_links
from relaytide.plans.replication import SHARED_ORDERS, valid_log
from relaytide.plans.skew import HOT_KEY_LIMIT, HOT_KEY_MIN_ROWS, hot_keys, join_splitting_hot_keys
from relaytide.sources.tables import read_table
from relaytide.spec import INVOICES


def change_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version each invoice passes through while the valid log is applied, with validity ranges."""
    return hist.versions(read_table(spark, root, "invoices"), valid_log(spark, root), INVOICES)


def change_history_with_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each invoice with the invoice's number of versions; busy invoices are split over tasks."""
    versions = change_history(spark, root).drop("is_current").checkpoint()
    totals = versions.groupBy("invoice_id").agg(F.max("version").alias("versions"))
    busy = hot_keys(totals, ["invoice_id"], "versions", HOT_KEY_LIMIT, HOT_KEY_MIN_ROWS)
    return join_splitting_hot_keys(versions, totals, ["invoice_id"], busy, "left").select(
        "invoice_id", "version", "versions", "valid_from_seq", "valid_to_seq", *INVOICES.values)


def audit_value_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every value that a valid update changed on an invoice, with the old and the new value as text."""
    return hist.value_changes(read_table(spark, root, "invoices"), valid_log(spark, root), INVOICES)


def find_overruled_changes(spark: SparkSession, root: str) -> DataFrame:
    """Values of ``orders`` that stem from an older change than the latest one committed, with both changes."""
    return overruled_values(read_table(spark, root, "orders"), valid_log(spark, root, "orders_log", SHARED_ORDERS), SHARED_ORDERS)


def noop_updates(spark: SparkSession, root: str) -> DataFrame:
    """Per column: applied update assignments and those that left the value unchanged."""
    return hist.noop_assignments(read_table(spark, root, "invoices"), valid_log(spark, root), INVOICES)


def backorder_chains(spark: SparkSession, root: str) -> DataFrame:
    """Each order's backorder chain: its last order, length, and whether it dangles or cycles."""
    orders = read_table(spark, root, "sales_orders").select("order_id", "backorder_order_id")
    return follow_links(orders, "order_id", "backorder_order_id")
