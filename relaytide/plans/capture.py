"""Capture jobs: change rows from two images of the invoices table.

The before image is one subscriber's copy (``replica_invoices`` of one node)
and the after image the publisher snapshot, which is how a drifted replica
is compared with its source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaytide.operators import capture as cap
from relaytide.sources.tables import read_table
from relaytide.spec import INVOICES

CAPTURE_NODE = "replica-west"
REPAIR_NODE = "replica-east"


def node_image(spark: SparkSession, root: str, node: str) -> DataFrame:
    """One subscriber node's invoices, without the node column."""
    return read_table(spark, root, "replica_invoices").filter(F.col("node") == node).drop("node")


def _images(spark: SparkSession, root: str, node: str = CAPTURE_NODE) -> tuple[DataFrame, DataFrame]:
    return node_image(spark, root, node), read_table(spark, root, "invoices")


def classify_changes(spark: SparkSession, root: str) -> DataFrame:
    before, after = _images(spark, root)
    return cap.classify_changes(before, after, INVOICES)


def capture_inserts(spark: SparkSession, root: str) -> DataFrame:
    before, after = _images(spark, root)
    return cap.capture_inserts(before, after, INVOICES)


def capture_updates(spark: SparkSession, root: str) -> DataFrame:
    before, after = _images(spark, root)
    return cap.capture_updates(before, after, INVOICES)


def capture_deletes(spark: SparkSession, root: str) -> DataFrame:
    before, after = _images(spark, root)
    return cap.capture_deletes(before, after, INVOICES)


def capture_assigned_updates(spark: SparkSession, root: str) -> DataFrame:
    """The demo statement: move every seventh invoice's date by a day and stamp the edit time."""
    invoices = read_table(spark, root, "invoices")
    return cap.capture_assigned_updates(
        invoices, F.col("invoice_id") % 7 == 0,
        {"invoice_date": F.date_add("invoice_date", 1),
         "last_edited_when": F.lit("2026-01-02 00:00:00").cast("timestamp_ntz")},
        INVOICES)


def repair_replica(spark: SparkSession, root: str) -> DataFrame:
    """Change rows that bring a drifted node's copy back to the publisher snapshot."""
    before, after = _images(spark, root, REPAIR_NODE)
    return cap.diff_images(before, after, INVOICES)
