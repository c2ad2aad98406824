"""Overruled changes against a loop over one message at a time, on the given tables and on made-up busy keys."""

import random
from datetime import datetime

import pandas as pd
import pyarrow.parquet as pq
import pytest
from serial_model import _cell, _same, message_reasons

from relaytide.operators.conflicts import overruled_values
from relaytide.plans import history
from relaytide.spec import change_schema, table_spec


def overruled(base, log, key, columns):
    """{(key, column, kept publisher and position, newest publisher and position)} by the plain loop."""
    log = log.copy()
    log["__upd"] = log["_updated"].map(lambda a: "\u0001".join(a) if a is not None else None)
    reasons = message_reasons(log, key, {})
    rows = log.drop_duplicates(subset=[c for c in log.columns if c != "_updated"])
    present = {k: {c: [] for c in columns} for k in base[key]}
    for r in sorted(rows.to_dict("records"), key=lambda r: (r["_seq"], r["_pub"])):
        k = r[key]
        if reasons[r["_pub"], r["_seq"]] is not None:
            continue
        if r["_op"] == "D":
            present.pop(k, None)
        elif (r["_op"] == "I") != (k in present):
            for c in columns if r["_op"] == "I" else set(r["_updated"]) & set(columns):
                present.setdefault(k, {c: [] for c in columns})[c].append((r["_committed"], r["_pub"], r["_seq"], _cell(r[c])))
    out = set()
    for k, by_column in present.items():
        for c, assigned in by_column.items():
            if assigned:
                kept, newest = assigned[-1], max(enumerate(assigned), key=lambda a: (a[1][0], a[0]))[1]
                if not _same(kept[3], newest[3]):
                    out.add((k, c, *kept[1:3], *newest[1:3]))
    return out


@pytest.mark.parametrize("name", ["small", "odd"])
def test_orders_of_two_publishers(spark, request, name):
    folder = request.getfixturevalue(name)
    base, log = (pq.read_table(f"{folder}/{t}.parquet").to_pandas(integer_object_nulls=True).astype(object) for t in ("orders", "orders_log"))
    want = overruled(base, log, "o_orderkey", [c for c in base.columns if c != "o_orderkey"])
    got = [tuple(r) for r in history.find_overruled_changes(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


@pytest.mark.parametrize("hot_rows", [1, 10**9])
def test_busy_keys_and_late_commits(spark, hot_rows):
    spec = table_spec("t", spark.createDataFrame([], "k bigint, a string, b string").schema, ["k"])
    rng = random.Random(7)
    log = []
    for seq in range(300):
        op = rng.choice("IUUUUD")
        named = [c for c in "ab" if rng.random() < 0.6] if op == "U" else ["a", "b"] if op == "I" else []
        when = datetime(2024, 1, 1, rng.randrange(24))
        log.append((rng.choice("pq"), seq, "t", op, 1, named, when, when, rng.choice([1, 1, 1, 2, 3]), rng.choice(["x", "y", None]), "z" * rng.randrange(3)))
    changes = spark.createDataFrame(log, change_schema(spec))
    base = pd.DataFrame({"k": [1, 9], "a": ["x", "x"], "b": ["x", "x"]}, dtype=object)
    want = overruled(base, pd.DataFrame(log, columns=changes.columns).astype(object), "k", ["a", "b"])
    got = overruled_values(spark.createDataFrame([(1, "x", "x"), (9, "x", "x")], spec.schema), changes, spec, hot_key_min_rows=hot_rows)
    assert want and {tuple(r) for r in got.collect()} == want
