"""Batch and streaming replication against a one-message-at-a-time loop."""

import pandas as pd
import pytest
from pyspark.sql import functions as F
from serial_model import _cell, serial_history

from relaytide.operators.apply import apply_changes
from relaytide.operators.validate import message_verdicts, split_messages
from relaytide.plans import history
from relaytide.sources.tables import read_table
from relaytide.spec import INVOICES, SALES_ORDERS

CASES = [(INVOICES, "invoices", "invoice_changes"), (SALES_ORDERS, "sales_orders", "order_changes")]


def _pandas(root, base_name, log_name):
    base = pd.read_parquet(f"{root}/{base_name}.parquet")
    log = pd.read_parquet(f"{root}/{log_name}.parquet")
    log["_updated"] = log["_updated"].map(list)
    return base, log


def _same_table(expected: dict, rows, spec):
    got = {r[spec.key[0]]: r.asDict() for r in rows}
    assert set(got) == set(expected)
    for k, want in expected.items():
        for c in spec.columns:
            assert _cell(got[k][c]) == _cell(want[c]) or (_cell(got[k][c]) is None and _cell(want[c]) is None), (k, c)


def test_every_message_has_one_verdict(spark, odd):
    log = read_table(spark, odd, "invoice_changes")
    v = message_verdicts(log, INVOICES)
    assert v.count() == log.select("_pub", "_seq").distinct().count()
    assert v.filter(F.col("accepted") == F.col("reason").isNotNull()).count() == 0


def test_rows_shuffled_within_batch_give_same_replica(spark, small):
    log = read_table(spark, small, "invoice_changes")
    accepted, _ = split_messages(log, INVOICES)
    base = read_table(spark, small, "invoices")
    a = apply_changes(base, accepted, INVOICES)
    b = apply_changes(base, accepted.repartition(7).orderBy(F.rand(3)), INVOICES)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hot_key_split_path_gives_same_result(spark, small):
    accepted, _ = split_messages(read_table(spark, small, "invoice_changes"), INVOICES)
    base = read_table(spark, small, "invoices")
    normal = apply_changes(base, accepted, INVOICES)
    split = apply_changes(base, accepted, INVOICES, hot_key_limit=5, hot_key_min_rows=2)
    assert normal.exceptAll(split).count() == 0 and split.exceptAll(normal).count() == 0


def test_history_matches_serial_loop(spark, small):
    base, log = _pandas(small, "invoices", "invoice_changes")
    versions, noop = serial_history(base, log, "invoice_id", INVOICES.columns, INVOICES.max_chars)
    got = history.change_history(spark, small).select("invoice_id", "version", "valid_from_seq", "valid_to_seq")
    got = {tuple(r) for r in got.collect()}
    want = {(k, v, None if f is None else int(f), None if t is None else int(t)) for k, v, f, t in versions}
    assert got == want
    n = {r.column_name: (r.assignments, r.unchanged) for r in history.noop_updates(spark, small).collect()}
    assert n == {c: tuple(v) for c, v in noop.items()}


def test_history_with_hot_keys_cut_into_segments(spark, small):
    from relaytide.operators import history as hist
    accepted, _ = split_messages(read_table(spark, small, "invoice_changes"), INVOICES)
    base = read_table(spark, small, "invoices")
    whole = hist.versions(base, accepted, INVOICES)
    cut = hist.versions(base, accepted, INVOICES, segment_rows=3, hot_limit=50)
    assert whole.exceptAll(cut).count() == 0 and cut.exceptAll(whole).count() == 0
    n1 = sorted(map(tuple, hist.noop_assignments(base, accepted, INVOICES).collect()))
    n2 = sorted(map(tuple, hist.noop_assignments(base, accepted, INVOICES, segment_rows=3, hot_limit=50).collect()))
    assert n1 == n2
