from datetime import datetime

from relaytide.operators.changelog import recompute_derived
from relaytide.spec import INVOICES


def test_only_whole_json_and_iso_times_count(spark):
    # Delivery documents made up for the test.
    cases = {
        '{"delivered_at": "2020-01-02T03:04:05", "received_by": " Ann "}': (datetime(2020, 1, 2, 3, 4, 5), " Ann "),
        '{"delivered_at": "2020-01-02T03:04:05", "received_by": "Ann"} x': (None, None),
        '{"received_by": "Ann"}, {"received_by": "Bob"}': (None, None),
        '{"delivered_at": "2020", "received_by": 7}': (None, None),
        '{"delivered_at": "2020-1-2", "received_by": null}': (None, None),
        '{"delivered_at": " 2020-01-02T03:04:05 "}': (None, None),
        '{"delivered_at": "2020-13-02T03:04:05"}': (None, None),
        "{}": (None, None), "": (None, None), '{"received_by": "An': (None, None), "[1]": (None, None), None: (None, None),
    }
    rows = spark.createDataFrame([(c,) for c in cases], "returned_delivery_data string")
    got = {r[0]: (r["confirmed_delivery_time"], r["confirmed_received_by"]) for r in recompute_derived(rows, INVOICES).collect()}
    assert got == cases
