import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from relaytide.operators import routing
from relaytide.sources.tables import read_table

TABLES = ("invoices", "sales_orders", "invoice_lines", "customer_transactions", "invoice_changes", "order_changes", "subscriptions")


@pytest.fixture
def folder(tmp_path, small):
    for name in TABLES:
        shutil.copyfile(f"{small}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def test_many_subscribers_are_joined_without_a_broadcast(spark, monkeypatch):
    subscribers = spark.range(10_001).select(F.lpad(F.col("id").cast("string"), 5, "0").alias("subscriber_id"), F.lit("service").alias("delivery"),
                                             F.lit(None).cast("string").alias("publisher_id"), F.lit(None).cast("string").alias("object_name"))
    messages = spark.range(30).select(F.lit("P").alias("_pub"), F.lit("T").alias("_table"), F.col("id").alias("_seq"))
    monkeypatch.setattr(routing, "BROADCAST_SUBSCRIPTIONS", 10)
    delivered = routing.fan_out(messages, subscribers)
    assert delivered.count() == 30 * 10_001
    assert delivered.where("subscriber_id = '00007'").count() == 30
