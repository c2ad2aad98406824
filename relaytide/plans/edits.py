"""Publisher-side edit jobs: each writes the edited tables and keeps the images for capture."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaytide.operators import edits as ed
from relaytide.operators.apply import apply_changes
from relaytide.operators.capture import capture_assigned_updates, capture_deletes, capture_inserts
from relaytide.operators.routing import join_control_table
from relaytide.operators.verify import union_all
from relaytide.sources import storage
from relaytide.sources.tables import SCHEMAS, output_dir, read_table
from relaytide.spec import INVOICES, PUB, SEQ, conform_changes, table_spec

EDIT_STAMP = "2026-01-02 00:00:00"


def update_where_edit(spark: SparkSession, root: str) -> ed.Edit:
    """Move the date of every invoice with ``invoice_id % 10 = 1`` by one day and stamp the edit time."""
    invoices = read_table(spark, root, "invoices")
    return ed.update_where(invoices, F.col("invoice_id") % 10 == 1,
                           {"invoice_date": F.date_add("invoice_date", 1),
                            "last_edited_when": F.lit(EDIT_STAMP).cast("timestamp_ntz")})


def update_where(spark: SparkSession, root: str) -> DataFrame:
    return update_where_edit(spark, root).table


def cascade_delete(spark: SparkSession, root: str) -> DataFrame:
    """Delete credit-note invoices with their lines and transactions; report rows before, deleted and after."""
    out = output_dir(spark, "cascade_delete", root, "invoices", "invoice_lines", "customer_transactions")
    invoices = read_table(spark, root, "invoices")
    children = {"invoice_lines": (read_table(spark, root, "invoice_lines"), "invoice_id"),
                "customer_transactions": (read_table(spark, root, "customer_transactions"), "invoice_id")}
    res = ed.cascade_delete(invoices, "invoice_id", F.col("is_credit_note"), children)
    storage.write_once(res.parent.before, f"{out}/deleted_invoices")
    storage.write_once(res.parent.table, f"{out}/invoices")
    for name, df in res.children.items():
        storage.write_once(df, f"{out}/{name}")
    tables = [("invoices", invoices, f"{out}/invoices")] + [
        (name, children[name][0], f"{out}/{name}") for name in children]
    counts = union_all(
        [before.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"),
                                                         F.lit("before").alias("kind"), "n")
         for name, before, _ in tables]
        + [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("n"))
           .select(F.lit(name).alias("table_name"), F.lit("after").alias("kind"), "n")
           for name, _, path in tables])
    per_table = counts.groupBy("table_name").agg(
        F.sum(F.when(F.col("kind") == "before", F.col("n"))).alias("rows_before"),
        F.sum(F.when(F.col("kind") == "after", F.col("n"))).alias("rows_after"))
    return per_table.select("table_name", "rows_before",
                            (F.col("rows_before") - F.col("rows_after")).alias("rows_deleted"), "rows_after")


def clone_rows(spark: SparkSession, root: str) -> DataFrame:
    """Copy invoices with ``delivery_method_id = 3`` under fresh keys; writes invoices plus clones."""
    out = output_dir(spark, "clone_rows", root, "invoices")
    invoices = read_table(spark, root, "invoices")
    res = ed.clone_rows(invoices, F.col("delivery_method_id") == 3, "invoice_id", "source_invoice_id")
    storage.write_once(res.table, f"{out}/invoices")
    return res.after.select("invoice_id", "source_invoice_id", *INVOICES.values)


def carry_edits_to_replicas(spark: SparkSession, root: str) -> DataFrame:
    """Three edits of the publisher's invoices, carried to every node; one row per node and invoice that it then holds.

    The edits move the date of invoices with chilled items by a day, delete credit notes, and copy invoices with
    ``delivery_method_id = 3`` under fresh keys. Each is captured as one statement. The nodes apply them in order, so
    drift and rows of their own stay as they are. The publisher's edited table is the node ``publisher``.
    """
    path = storage.version_path(output_dir(spark, "carry_edits_to_replicas", root, "invoices", "replica_invoices"), 1)
    if not storage.is_committed(spark, path):
        original = read_table(spark, root, "invoices")
        chilled, later = F.col("total_chiller_items") > 0, {"invoice_date": F.date_add("invoice_date", 1)}
        moved = ed.update_where(original, chilled, later).table
        left = moved.filter(~F.coalesce("is_credit_note", F.lit(False)))
        copied = ed.clone_rows(left, F.col("delivery_method_id") == 3, "invoice_id", keys=original).table
        statements = [capture_assigned_updates(original, chilled, later, INVOICES), capture_deletes(moved, left, INVOICES),
                      capture_inserts(left, copied, INVOICES)]
        changes = union_all([conform_changes(rows, INVOICES).withColumns({PUB: F.lit("publisher"), SEQ: F.lit(number).cast("long")})
                             for number, rows in enumerate(statements)])
        replicas = read_table(spark, root, "replica_invoices")
        nodes = replicas.select("node", F.lit("publisher").alias(PUB)).dropDuplicates()
        spec = table_spec(INVOICES.name, SCHEMAS["replica_invoices"], ["node", "invoice_id"])
        carried = apply_changes(replicas, join_control_table(changes, nodes, [PUB]), spec)
        storage.write_once(carried.unionByName(copied.withColumn("node", F.lit("publisher"))), path)
    return spark.read.schema(SCHEMAS["replica_invoices"]).parquet(path)
