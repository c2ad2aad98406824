"""Jobs that build on a replica, against the one-message-at-a-time model."""

from collections import Counter, defaultdict

import pandas as pd
import pyarrow.parquet as pq
import pytest
from serial_model import _same, serial_apply, serial_history

from relaytide.plans import distribution, history
from relaytide.spec import INVOICES


def _read(folder: str, name: str) -> pd.DataFrame:
    table = pq.read_table(f"{folder}/{name}.parquet").to_pandas(integer_object_nulls=True, date_as_object=True)
    return table.astype(object)


def _assert_same(rows, want: dict, key: str, columns: list[str]) -> None:
    assert len(rows) == len(want) and {r[key] for r in rows} == set(want)
    for r in rows:
        for c in columns:
            have, expected = r[c], want[r[key]][c]
            assert _same(have, expected), (r[key], c, have, expected)


@pytest.fixture(scope="module", params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def invoices(folder):
    return _read(folder, "invoices"), _read(folder, "invoice_changes")


def test_each_subscriber_follows_its_publishers(spark, folder, invoices):
    base, log = invoices
    got = defaultdict(list)
    for r in distribution.replicate_to_subscribers(spark, folder).collect():
        got[r["subscriber_id"]].append(r)
    taken = defaultdict(set)
    for s in _read(folder, "subscriptions").to_dict("records"):
        if s["object_name"] in (None, INVOICES.name):
            taken[s["subscriber_id"]] |= {p for p in set(log["_pub"]) if s["delivery"] == "service" and s["publisher_id"] in (None, p)}
    assert set(got) == set(taken)
    for subscriber, publishers in taken.items():
        want = serial_apply(base, log[log["_pub"].isin(publishers)], "invoice_id", INVOICES.columns, INVOICES.max_chars)
        _assert_same(got[subscriber], want, "invoice_id", INVOICES.columns)


def test_audit_lists_the_assignments_that_changed_a_value(spark, folder, invoices):
    _, noop = serial_history(*invoices, "invoice_id", INVOICES.columns, INVOICES.max_chars)
    rows = history.audit_value_changes(spark, folder).collect()
    assert Counter(r["column_name"] for r in rows) == Counter({c: n - same for c, (n, same) in noop.items() if n > same})
    assert all(r["old_value"] != r["new_value"] for r in rows)
    assert len({(r["invoice_id"], r["_seq"], r["_pub"], r["column_name"]) for r in rows}) == len(rows)


def test_history_carries_the_number_of_versions(spark, folder, invoices):
    versions, _ = serial_history(*invoices, "invoice_id", INVOICES.columns, INVOICES.max_chars)
    total = Counter(v[0] for v in versions)
    got = history.change_history_with_totals(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter((k, n, total[k], a, b) for k, n, a, b in versions)
