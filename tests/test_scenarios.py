"""End-to-end scenarios: an edit at the publisher, captured, applied at two subscribers, then verified."""

from pyspark.sql import functions as F

from relaytide.operators import (apply_changes, capture_assigned_updates, capture_deletes, capture_inserts,
                                 cascade_delete, checksum_status, clone_rows, compare_counts, compare_values,
                                 find_orphans, update_where)
from relaytide.sources.tables import read_table
from relaytide.spec import INVOICES


def _as_message(changes, seq):
    """Stamp captured rows as one statement of one publisher."""
    return (changes.withColumn("_pub", F.lit("publisher")).withColumn("_seq", F.lit(seq).cast("long"))
            .withColumn("_ver", F.lit(1)))


def _nodes(publisher, east, west):
    return {"publisher": publisher, "replica-east": east, "replica-west": west}


def test_update_delete_insert_reach_every_subscriber(spark, small):
    pub = read_table(spark, small, "invoices")
    east = west = pub
    k1, k2 = [r.invoice_id for r in pub.orderBy("invoice_id").limit(2).collect()]

    # Update: invoice k1's date moves by one day; every node shows the new date.
    date_plus_one = {"invoice_date": F.date_add("invoice_date", 1)}
    edit = update_where(pub, F.col("invoice_id") == k1, date_plus_one)
    changes = _as_message(capture_assigned_updates(pub, F.col("invoice_id") == k1, date_plus_one, INVOICES), 1)
    pub, east, west = edit.table, apply_changes(east, changes, INVOICES), apply_changes(west, changes, INVOICES)
    seen = compare_values(_nodes(pub, east, west), ["invoice_id", "invoice_date"], F.col("invoice_id") == k1)
    assert seen.select("invoice_date").distinct().count() == 1 and seen.count() == 3

    # Delete: invoice k2 and its child rows go at the publisher; subscribers drop the invoice only.
    lines = read_table(spark, small, "invoice_lines")
    before = pub
    counts = {r.node: r.row_count for r in compare_counts(_nodes(pub, east, west), F.col("invoice_id") == k2).collect()}
    assert set(counts.values()) == {1}
    res = cascade_delete(pub, "invoice_id", F.col("invoice_id") == k2, {"invoice_lines": (lines, "invoice_id")})
    changes = _as_message(capture_deletes(before, res.parent.table, INVOICES), 2)
    pub, east, west = res.parent.table, apply_changes(east, changes, INVOICES), apply_changes(west, changes, INVOICES)
    counts = {r.node: r.row_count for r in compare_counts(_nodes(pub, east, west), F.col("invoice_id") == k2).collect()}
    assert set(counts.values()) == {0}
    kept_lines = lines.filter(F.col("invoice_id") == k2).count()
    assert find_orphans(lines, "invoice_id", east, "invoice_id").filter(F.col("invoice_id") == k2).count() == kept_lines

    # Insert: a copy of invoice k1 under a fresh key has the same checksum on every node.
    clone = clone_rows(pub, F.col("invoice_id") == k1, "invoice_id", "source_invoice_id")
    changes = _as_message(capture_inserts(pub, clone.table, INVOICES), 3)
    pub, east, west = clone.table, apply_changes(east, changes, INVOICES), apply_changes(west, changes, INVOICES)
    new_key = clone.after.first().invoice_id
    status = checksum_status("publisher", _nodes(pub, east, west), ["invoice_id"], INVOICES.columns)
    row = status.filter(F.col("invoice_id") == new_key).first()
    assert (row["replica-east"], row["replica-west"]) == ("same", "same")
    assert status.filter((F.col("replica-east") != "same") | (F.col("replica-west") != "same")).count() == 0
