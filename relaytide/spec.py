"""Table specifications: the one place that says what a replicated table looks like.

Every operator builds its expressions from a :class:`TableSpec` instead of
inferring anything from the data, so the same code serves invoices, orders or
any other keyed table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Header columns of a change row (one row per changed table row).
PUB, SEQ, TABLE, OP, VER, UPDATED = "_pub", "_seq", "_table", "_op", "_ver", "_updated"
COMMITTED, RECEIVED = "_committed", "_received"
HEADER = (PUB, SEQ, TABLE, OP, VER, UPDATED)

# Operations and the message version this subscriber understands.
INSERT, UPDATE, DELETE = "I", "U", "D"
OPERATIONS = (INSERT, UPDATE, DELETE)
SUPPORTED_VERSIONS = (1,)


def normalize_name(name: str) -> str:
    """Column names match ignoring case and underscores: InvoiceID == invoice_id."""
    return name.replace("_", "").lower()


@dataclass(frozen=True)
class TableSpec:
    """A replicated table.

    name       published object name, e.g. ``Sales.Invoices``
    schema     shipped columns in table order, key first
    key        key column names (never null in a valid change)
    max_chars  length rules checked on assigned values, in Unicode code points
    required   columns the source declares NOT NULL
    derived    computed columns rebuilt at the subscriber: name -> SQL expression
    root, element, type_prefix   message envelope names (``Invoices``/``Invoice``/``Invoice``)
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    max_chars: dict[str, int] = field(default_factory=dict)
    required: tuple[str, ...] = ()
    derived: dict[str, str] = field(default_factory=dict)
    root: str = ""
    element: str = ""
    type_prefix: str = ""

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def values(self) -> list[str]:
        """Non-key columns in table order."""
        return [c for c in self.columns if c not in self.key]

    def type_of(self, column: str) -> T.DataType:
        return self.schema[column].dataType

    @property
    def message_types(self) -> dict[str, str]:
        """Queue message type -> operation letter."""
        p = self.type_prefix
        return {f"{p}Insert": INSERT, f"{p}Update": UPDATE, f"{p}Delete": DELETE}


def table_spec(name: str, schema: T.StructType, key: tuple[str, ...] | list[str]) -> TableSpec:
    """Spec of any keyed table, with no length rules or derived columns."""
    return TableSpec(name=name, schema=schema, key=tuple(key))


def _schema(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


L, I, D, S, B, TS = T.LongType(), T.IntegerType(), T.DateType(), T.StringType(), T.BooleanType(), T.TimestampNTZType()

ISO_TIME = "^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?)?$"


def _delivery_text(name: str) -> str:
    """SQL for a top-level string of the delivery document; null unless the whole text is one JSON value.

    The parser passes over what follows a value, so the text is read as the only element of an array.
    """
    doc = "try_parse_json(concat('[', returned_delivery_data, ']'))"
    return (f"CASE WHEN schema_of_variant(variant_get({doc}, '$[0].{name}')) = 'STRING' AND variant_get({doc}, '$[1]') IS NULL "
            f"THEN variant_get({doc}, '$[0].{name}', 'string') END")


INVOICES = TableSpec(
    name="Sales.Invoices",
    schema=_schema([
        ("invoice_id", L), ("customer_id", L), ("bill_to_customer_id", L), ("order_id", L),
        ("delivery_method_id", I), ("contact_person_id", L), ("accounts_person_id", L),
        ("salesperson_person_id", L), ("packed_by_person_id", L), ("invoice_date", D),
        ("customer_purchase_order_number", S), ("is_credit_note", B), ("credit_note_reason", S),
        ("comments", S), ("delivery_instructions", S), ("internal_comments", S),
        ("total_dry_items", I), ("total_chiller_items", I), ("delivery_run", S), ("run_position", S),
        ("returned_delivery_data", S), ("last_edited_by", L), ("last_edited_when", TS),
    ]),
    key=("invoice_id",),
    # Source length limits of the nvarchar(20) / nvarchar(5) columns.
    max_chars={"customer_purchase_order_number": 20, "delivery_run": 5, "run_position": 5},
    required=("invoice_id", "customer_id", "bill_to_customer_id", "delivery_method_id",
              "contact_person_id", "accounts_person_id", "salesperson_person_id",
              "packed_by_person_id", "invoice_date", "is_credit_note", "total_dry_items",
              "total_chiller_items", "last_edited_by", "last_edited_when"),
    # The two computed columns are never shipped; the subscriber rebuilds them
    # from the delivery document (top-level string fields only).
    derived={
        "confirmed_delivery_time":
            f"CASE WHEN {_delivery_text('delivered_at')} RLIKE '{ISO_TIME}' "
            f"THEN try_cast({_delivery_text('delivered_at')} AS TIMESTAMP_NTZ) END",
        "confirmed_received_by": _delivery_text("received_by"),
    },
    root="Invoices", element="Invoice", type_prefix="Invoice",
)

SALES_ORDERS = TableSpec(
    name="Sales.Orders",
    schema=_schema([
        ("order_id", L), ("customer_id", L), ("salesperson_person_id", L), ("picked_by_person_id", L),
        ("contact_person_id", L), ("backorder_order_id", L), ("order_date", D),
        ("expected_delivery_date", D), ("customer_purchase_order_number", S),
        ("is_undersupply_backordered", B), ("comments", S), ("delivery_instructions", S),
        ("internal_comments", S), ("picking_completed_when", TS), ("last_edited_by", L),
        ("last_edited_when", TS),
    ]),
    key=("order_id",),
    max_chars={"customer_purchase_order_number": 20},
    required=("order_id", "customer_id", "salesperson_person_id", "contact_person_id",
              "order_date", "expected_delivery_date", "is_undersupply_backordered",
              "last_edited_by", "last_edited_when"),
    root="Orders", element="Order", type_prefix="Order",
)

PUBLISHED = (INVOICES, SALES_ORDERS)


def spec_for(name: str) -> TableSpec:
    for s in PUBLISHED:
        if s.name == name:
            return s
    raise KeyError(name)


def conform_changes(changes, spec: TableSpec):
    """Change rows with every column of the spec: a column a capture left out (never assigned) becomes null."""
    from pyspark.sql import functions as F
    missing = [c for c in spec.columns if c not in changes.columns]
    if not missing:
        return changes
    return changes.withColumns({c: F.lit(None).cast(spec.type_of(c)) for c in missing})


def change_schema(spec: TableSpec, with_times: bool = True) -> T.StructType:
    """Schema of the change log of one table."""
    head = [
        T.StructField(PUB, T.StringType()), T.StructField(SEQ, T.LongType()),
        T.StructField(TABLE, T.StringType()), T.StructField(OP, T.StringType()),
        T.StructField(VER, T.IntegerType()), T.StructField(UPDATED, T.ArrayType(T.StringType())),
    ]
    if with_times:
        head += [T.StructField(COMMITTED, T.TimestampNTZType()), T.StructField(RECEIVED, T.TimestampNTZType())]
    return T.StructType(head + list(spec.schema.fields))
