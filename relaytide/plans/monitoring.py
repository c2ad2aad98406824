"""Monitoring jobs over the change logs and the snapshot: skew, lateness, redelivery, rule checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaytide.operators import changelog as cl
from relaytide.operators import monitor as mon
from relaytide.operators.validate import message_verdicts
from relaytide.operators.verify import distinct_rows, union_all
from relaytide.plans.replication import middle_position
from relaytide.sources import storage
from relaytide.sources.tables import output_dir, read_table
from relaytide.spec import INVOICES, OP, PUB, SALES_ORDERS, SEQ, TABLE

PUBLICATION = ("Sales.Invoices",)
READ_BATCH_MESSAGES = 1000


def hot_keys(spark: SparkSession, root: str) -> DataFrame:
    return mon.top_changed_keys(read_table(spark, root, "invoice_changes"), "invoice_id", 10)


def column_update_frequency(spark: SparkSession, root: str) -> DataFrame:
    return mon.column_assignment_counts(read_table(spark, root, "invoice_changes"), INVOICES.values)


def _both_logs(spark: SparkSession, root: str) -> DataFrame:
    cols = [PUB, SEQ, TABLE, OP, "_committed", "_received"]
    inv = distinct_rows(read_table(spark, root, "invoice_changes"), cols)
    orders = distinct_rows(read_table(spark, root, "order_changes"), cols)
    return inv.unionByName(orders)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return mon.late_rows(_both_logs(spark, root))


def approx_changed_keys(spark: SparkSession, root: str) -> DataFrame:
    inv = read_table(spark, root, "invoice_changes").select(TABLE, "_committed", F.col("invoice_id").alias("k"))
    orders = read_table(spark, root, "order_changes").select(TABLE, "_committed", F.col("order_id").alias("k"))
    return mon.approx_keys_per_day(inv.unionByName(orders), "k")


def multi_publisher_keys(spark: SparkSession, root: str) -> DataFrame:
    return mon.multi_publisher_keys(read_table(spark, root, "invoice_changes"), "invoice_id")


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    names = ("invoice_changes", "order_changes", "queue_messages")
    return union_all([mon.redelivery(read_table(spark, root, n), n) for n in names])


def dead_letter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Rejected messages and their distinct rows per table and reason, over both logs."""
    message = (TABLE, PUB, SEQ)
    frames = [message_verdicts(read_table(spark, root, name), spec, message)
              for name, spec in (("invoice_changes", INVOICES), ("order_changes", SALES_ORDERS))]
    rejected = union_all(frames).filter(~F.col("accepted"))
    return rejected.groupBy(TABLE, "reason").agg(F.count(F.lit(1)).alias("messages"),
                                                  F.sum("rows").cast("long").alias("rows"))


def pivot_update_flags(spark: SparkSession, root: str) -> DataFrame:
    return mon.update_flags(read_table(spark, root, "invoice_changes"), INVOICES.values)


def select_published(spark: SparkSession, root: str, publication: tuple[str, ...] = PUBLICATION) -> DataFrame:
    """Change rows of published tables only, with the header and the invoice columns the publisher ships."""
    rows = read_table(spark, root, "invoice_changes").unionByName(
        read_table(spark, root, "order_changes"), allowMissingColumns=True)
    return cl.select_published(rows, list(publication), INVOICES)


def read_changes(spark: SparkSession, root: str, after_seq: int | None = None,
                 batch_messages: int = READ_BATCH_MESSAGES) -> DataFrame:
    """Distinct pending rows after ``after_seq`` (default: mid-log), cut into batches of whole messages."""
    log = read_table(spark, root, "invoice_changes")
    a = middle_position(log) if after_seq is None else after_seq
    return cl.read_changes(log, a, batch_messages, [OP, "invoice_id"]).select("batch", PUB, SEQ, OP, "invoice_id")


def snapshot_rule_breaks(invoices: DataFrame) -> DataFrame:
    """One row per broken rule per invoice row: (invoice_id, rule) where rule is the column name."""
    checks = [F.when(F.col(c).isNull(), F.lit(c)) for c in INVOICES.required]
    checks += [F.when(F.length(c) > n, F.lit(c)) for c, n in INVOICES.max_chars.items()]
    return (invoices.select("invoice_id", F.explode(F.array_compact(F.array(*checks))).alias("rule")))


def validate_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Rule breaks of the invoice snapshot; failing rows go to a quarantine table, the rest pass on."""
    out = output_dir(spark, "validate_snapshot", root, "invoices")
    invoices = read_table(spark, root, "invoices")
    breaks = snapshot_rule_breaks(invoices)
    broken = reduce(lambda a, b: a | b,
                    [F.col(c).isNull() for c in INVOICES.required]
                    + [F.coalesce(F.length(c) > n, F.lit(False)) for c, n in INVOICES.max_chars.items()])
    storage.write_once(invoices.filter(broken), f"{out}/quarantine")
    storage.write_once(invoices.filter(~broken), f"{out}/passed")
    return breaks


def recompute_derived(spark: SparkSession, root: str) -> DataFrame:
    rebuilt = cl.recompute_derived(read_table(spark, root, "invoices"), INVOICES)
    return rebuilt.select("invoice_id", *INVOICES.derived)
