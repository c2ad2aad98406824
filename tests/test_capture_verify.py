"""Capture laws, replica checks, orphans, edits, monitoring and reference chains."""

import pandas as pd
from pyspark.sql import functions as F

from relaytide.operators.apply import apply_changes
from relaytide.operators.capture import diff_images
from relaytide.operators.graph import follow_links
from relaytide.plans import capture, checks, edits, monitoring
from relaytide.sources.tables import read_table
from relaytide.spec import INVOICES


def _as_log(diff):
    return diff.withColumn("_seq", F.lit(1).cast("long")).withColumn("_pub", F.lit("p"))


def test_applying_repair_changes_gives_publisher(spark, small):
    before = capture.node_image(spark, small, "replica-east")
    after = read_table(spark, small, "invoices")
    fixed = apply_changes(before, _as_log(diff_images(before, after, INVOICES)), INVOICES)
    assert fixed.exceptAll(after).count() == 0 and after.exceptAll(fixed).count() == 0


def test_capture_updates_are_exact(spark):
    # Made-up rows for the test: blanks, case and empty string versus null all count as changes.
    cols = INVOICES.columns
    base = {c: None for c in cols}
    rows_b = [dict(base, invoice_id=1, comments="a"), dict(base, invoice_id=2, comments=""),
              dict(base, invoice_id=3, comments="x"), dict(base, invoice_id=4)]
    rows_a = [dict(base, invoice_id=1, comments="a "), dict(base, invoice_id=2, comments=None),
              dict(base, invoice_id=3, comments="x"), dict(base, invoice_id=5)]
    b = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows_b], INVOICES.schema)
    a = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows_a], INVOICES.schema)
    out = {r.invoice_id: (r._op, r._updated, r.comments) for r in diff_images(b, a, INVOICES).collect()}
    assert out[1] == ("U", ["comments"], "a ")
    assert out[2] == ("U", ["comments"], None)
    assert 3 not in out and out[4][0] == "D" and out[5][0] == "I"


def test_checksums_and_drift_agree_with_pandas(spark, small):
    pub = pd.read_parquet(f"{small}/invoices.parquet")
    rep = pd.read_parquet(f"{small}/replica_invoices.parquet")
    status = {r.invoice_id: (r.east_status, r.west_status) for r in checks.compare_checksums(spark, small).collect()}
    summary = {r.node: r for r in checks.replica_drift_summary(spark, small).collect()}
    for node, idx in (("replica-east", 0), ("replica-west", 1)):
        n = rep[rep.node == node].drop(columns="node")
        missing = set(pub.invoice_id) - set(n.invoice_id)
        extra = set(n.invoice_id) - set(pub.invoice_id)
        assert {k for k, s in status.items() if s[idx] == "missing"} == missing
        assert {k for k, s in status.items() if s[idx] == "extra"} == extra
        assert summary[node].missing == len(missing) and summary[node].extra == len(extra)
        both = pub.merge(n, on="invoice_id", suffixes=("_p", "_n"))
        differ = set()
        for c in INVOICES.values:
            x, y = both[c + "_p"], both[c + "_n"]
            d = ~((x == y) | (x.isna() & y.isna()))
            differ |= set(both.invoice_id[d])
        assert {k for k, s in status.items() if s[idx] == "differs"} == differ
    counts = {r.node: r.row_count for r in checks.compare_counts(spark, small).collect()}
    assert counts["dr-north"] == 0 and counts["publisher"] == int(pub.is_credit_note.fillna(False).sum())


def test_orphans_agree_with_pandas(spark, small):
    inv = pd.read_parquet(f"{small}/invoices.parquet")
    lines = pd.read_parquet(f"{small}/invoice_lines.parquet")
    want = set(lines.invoice_line_id[lines.invoice_id.notna() & ~lines.invoice_id.isin(inv.invoice_id)])
    got = {r.child_id for r in checks.find_invoice_orphans(spark, small).collect() if r.child_table == "invoice_lines"}
    assert got == want


def test_cascade_delete_counts(spark, small):
    res = {r.table_name: r for r in edits.cascade_delete(spark, small).collect()}
    inv = pd.read_parquet(f"{small}/invoices.parquet")
    doomed = set(inv.invoice_id[inv.is_credit_note.fillna(False)])
    assert res["invoices"].rows_deleted == len(doomed)
    lines = pd.read_parquet(f"{small}/invoice_lines.parquet")
    assert res["invoice_lines"].rows_deleted == int(lines.invoice_id.isin(doomed).sum())


def test_clone_keys_never_collide(spark, small):
    clones = edits.clone_rows(spark, small)
    inv = read_table(spark, small, "invoices")
    assert clones.join(inv, "invoice_id", "left_semi").count() == 0
    assert clones.count() == inv.filter(F.col("delivery_method_id") == 3).count()


def test_follow_links_against_brute_force(spark):
    # Made-up links for the test: a chain, a dangling link, a two-cycle and a tail into that cycle.
    links = [(1, 2), (2, 3), (3, None), (4, 99), (5, 6), (6, 5), (7, 5), (8, None)]
    df = spark.createDataFrame(links, "order_id long, backorder_order_id long")
    got = {r.order_id: (r.chain_end, r.chain_length, r.dangling, r.cycle)
           for r in follow_links(df, "order_id", "backorder_order_id").collect()}
    assert got == {1: (3, 2, False, False), 2: (3, 1, False, False), 3: (3, 0, False, False),
                   4: (4, 0, True, False), 5: (None, None, False, True), 6: (None, None, False, True),
                   7: (None, None, False, True), 8: (8, 0, False, False)}


def test_monitoring_counts(spark, small):
    log = pd.read_parquet(f"{small}/invoice_changes.parquet")
    log["_updated"] = log["_updated"].map(tuple)
    d = log.drop_duplicates()
    dup = {r.source_table: r for r in monitoring.duplicate_deliveries(spark, small).collect()}
    assert dup["invoice_changes"].rows == len(log) and dup["invoice_changes"].distinct_rows == len(d)
    top = monitoring.hot_keys(spark, small).collect()
    counts = d[d.invoice_id.notna()].groupby("invoice_id").size().sort_values(ascending=False)
    assert top[0].changes == counts.iloc[0] and abs(sum(r.share for r in top) - counts.iloc[:10].sum() / counts.sum()) < 1e-9
    approx = monitoring.approx_changed_keys(spark, small).collect()
    assert all(r.approx_keys > 0 for r in approx)


def test_backorder_chains_against_walk(spark, small):
    from relaytide.plans import history
    orders = pd.read_parquet(f"{small}/sales_orders.parquet")
    link = dict(zip(orders.order_id, orders.backorder_order_id))
    want = {}
    for o in link:
        seen, cur, n = {o}, o, 0
        while True:
            nxt = link[cur]
            if pd.isna(nxt) or int(nxt) not in link:
                want[o] = (cur, n, not pd.isna(nxt), False)
                break
            cur, n = int(nxt), n + 1
            if cur in seen:
                want[o] = (None, None, False, True)
                break
            seen.add(cur)
    got = {r.order_id: (r.chain_end, r.chain_length, r.dangling, r.cycle)
           for r in history.backorder_chains(spark, small).collect()}
    assert got == want


def test_key_change_is_captured_as_delete_and_insert(spark, small):
    inv = read_table(spark, small, "invoices")
    k = inv.agg(F.min("invoice_id")).first()[0]
    fresh = inv.agg(F.max("invoice_id")).first()[0] + 1
    after = inv.withColumn("invoice_id", F.when(F.col("invoice_id") == k, F.lit(fresh)).otherwise(F.col("invoice_id")))
    out = {r.invoice_id: r._op for r in diff_images(inv, after, INVOICES).collect()}
    assert out == {k: "D", fresh: "I"}


def test_approx_changed_keys_within_bounds(spark, data_root):
    root = f"{data_root}/sf0.1"
    frames = []
    for name, key in (("invoice_changes", "invoice_id"), ("order_changes", "order_id")):
        d = pd.read_parquet(f"{root}/{name}.parquet", columns=["_table", "_committed", key])
        d = d[d[key].notna()]
        frames.append(d.assign(day=d._committed.dt.date).groupby(["_table", "day"])[key].nunique())
    exact = pd.concat(frames).to_dict()
    got = {(r._table, r.day): r.approx_keys for r in monitoring.approx_changed_keys(spark, root).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
