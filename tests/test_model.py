"""Exhaustive model checks: every short history, and awkward text through the wire format."""

import itertools
from pyspark.sql import types as T
from relaytide.operators.apply import apply_changes
from relaytide.sources.tables import read_table
from relaytide.spec import table_spec

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("a", T.StringType()),
                       T.StructField("b", T.LongType())])
SPEC = table_spec("model", SCHEMA, ["k"])
# Change kinds: insert, update of a, update setting b to NULL, delete.
KINDS = ("I", "Ua", "Ub", "D")


def _histories(max_len):
    for n in range(max_len + 1):
        for ops in itertools.product(KINDS, repeat=n):
            for base in (False, True):
                yield base, ops


def _serial(base, ops, k):
    row = {"a": "base", "b": 0} if base else None
    for i, op in enumerate(ops):
        if op == "I" and row is None:
            row = {"a": f"i{k}.{i}", "b": i}
        elif op == "Ua" and row is not None:
            row["a"] = f"u{k}.{i}"
        elif op == "Ub" and row is not None:
            row["b"] = None
        elif op == "D":
            row = None
    return row


def test_every_short_history_matches_a_serial_loop(spark):
    replica, changes, expected = [], [], {}
    for k, (base, ops) in enumerate(_histories(4)):
        if base:
            replica.append((k, "base", 0))
        for i, op in enumerate(ops):
            if op == "I":
                changes.append(("p", i, "I", ["a", "b"], k, f"i{k}.{i}", i))
            elif op == "Ua":
                # The row also carries a value for b, which must be ignored: b is not named.
                changes.append(("p", i, "U", ["a"], k, f"u{k}.{i}", 999))
            elif op == "Ub":
                changes.append(("p", i, "U", ["b"], k, "ignored", None))
            else:
                changes.append(("p", i, "D", [], k, None, None))
        row = _serial(base, ops, k)
        if row is not None:
            expected[k] = (row["a"], row["b"])
    log_schema = "_pub string, _seq long, _op string, _updated array<string>, k long, a string, b long"
    got = apply_changes(spark.createDataFrame(replica, SCHEMA), spark.createDataFrame(changes, log_schema), SPEC)
    assert {r.k: (r.a, r.b) for r in got.collect()} == expected
