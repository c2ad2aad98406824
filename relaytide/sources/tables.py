"""Reading the published snapshots, child tables and change logs with declared schemas.

Schemas are written out here and never inferred: a file whose columns do not
match fails at read time instead of silently changing the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from relaytide.session import run_dir
from relaytide.sources.storage import content_key
from relaytide.spec import INVOICES, SALES_ORDERS, change_schema

L, I, D, S, B, TS, DB = (T.LongType(), T.IntegerType(), T.DateType(), T.StringType(), T.BooleanType(),
                         T.TimestampNTZType(), T.DoubleType())


def _st(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "invoices": INVOICES.schema,
    "sales_orders": SALES_ORDERS.schema,
    "invoice_changes": change_schema(INVOICES),
    "order_changes": change_schema(SALES_ORDERS),
    "replica_invoices": T.StructType([T.StructField("node", S)] + list(INVOICES.schema.fields)),
    "invoice_lines": _st([
        ("invoice_line_id", L), ("invoice_id", L), ("stock_item_id", L), ("description", S),
        ("package_type_id", I), ("quantity", I), ("unit_price", DB), ("tax_rate", DB),
        ("extended_price", DB), ("line_profit", DB), ("last_edited_when", TS)]),
    "order_lines": _st([
        ("order_line_id", L), ("order_id", L), ("stock_item_id", L), ("description", S),
        ("package_type_id", I), ("quantity", I), ("unit_price", DB), ("tax_rate", DB),
        ("picked_quantity", I), ("picking_completed_when", TS), ("last_edited_when", TS)]),
    "customer_transactions": _st([
        ("customer_transaction_id", L), ("customer_id", L), ("transaction_type_id", I), ("invoice_id", L),
        ("payment_method_id", I), ("transaction_date", D), ("amount_excluding_tax", DB), ("tax_amount", DB),
        ("transaction_amount", DB), ("outstanding_balance", DB), ("is_finalized", B), ("last_edited_when", TS)]),
    "queue_messages": _st([("_seq", L), ("message_type", S), ("message", S), ("enqueued_at", TS)]),
    "column_catalog": _st([
        ("publisher_id", S), ("object_name", S), ("column_id", I), ("column_name", S), ("type_name", S),
        ("max_length", I), ("is_nullable", B), ("is_computed", B)]),
    "subscriptions": _st([
        ("subscription_id", L), ("subscriber_id", S), ("delivery", S), ("publisher_id", S),
        ("object_name", S), ("endpoint_guid", S), ("address", S), ("created_at", TS)]),
    "orders": _st([
        ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", DB),
        ("o_orderdate", TS), ("o_orderpriority", S)]),
    "orders_log": T.StructType([
        T.StructField("_pub", S), T.StructField("_seq", L), T.StructField("_op", S), T.StructField("_ver", I),
        T.StructField("_updated", T.ArrayType(S)), T.StructField("_committed", TS), T.StructField("_received", TS),
        *_st([("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", DB),
              ("o_orderdate", TS), ("o_orderpriority", S)]).fields]),
    "lineitem": _st([
        ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", DB),
        ("l_extendedprice", DB), ("l_discount", DB), ("l_tax", DB), ("l_returnflag", S),
        ("l_linestatus", S), ("l_shipdate", TS)]),
    "events": _st([
        ("event_id", L), ("ts", TS), ("user_id", L), ("event_type", S), ("value", DB), ("props", S)]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder, read with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def output_dir(spark: SparkSession, job: str, root: str, *tables: str) -> str:
    """Output folder of a job over the present files of its input tables.

    A rerun over unchanged tables finds its own committed work; once a table changes, the job starts anew.
    """
    return run_dir(spark, job, root, content_key(spark, *[table_path(root, t) for t in tables]))
