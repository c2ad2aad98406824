"""relaytide: change capture and table replication on Spark DataFrames.

Captures insert / update / delete changes between table images, packs them as
XML messages with column bitmasks, routes and validates them, and applies
ordered change logs to replicas as batch jobs or Structured Streaming queries.
Replicas are checked by value, count, checksum and orphan reports.
"""

from relaytide.spec import INVOICES, SALES_ORDERS, TableSpec, table_spec

__all__ = ["INVOICES", "SALES_ORDERS", "TableSpec", "table_spec"]
