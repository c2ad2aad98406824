"""Change capture: turn before and after images of a keyed table into change rows.

Both images have one row per key. Everything comes out of one full outer join
on the key (one shuffle of each image), classified per key:

* only in after  -> ``I`` with every column, ``_updated`` naming all non-key columns;
* only in before -> ``D`` with the key only and an empty ``_updated``;
* in both        -> ``U`` naming the columns whose values differ (null-safe and
  exact: blanks, case and empty string versus null all count), carrying those
  columns' after values and nulls elsewhere. Equal rows produce nothing.

Applying the output to the before image gives the after image.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaytide.spec import DELETE, INSERT, OP, UPDATE, UPDATED, TableSpec

BEFORE, AFTER = _B, _A = "__rt_b", "__rt_a"  # a key's row in either image, null where it has none


def marked(df: DataFrame, spec: TableSpec, mark: str) -> DataFrame:
    return df.select(*spec.key, F.struct(F.lit(True).alias("present"), *spec.values).alias(mark))


def _joined(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    return marked(before, spec, _B).join(marked(after, spec, _A), list(spec.key), "full_outer")


def _names(cols: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(cond, F.lit(n)) for n, cond in cols])).cast("array<string>")


def classify_changes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per key of either image: ``U`` in both (even when equal), ``D`` before only, ``I`` after only."""
    j = _joined(before.select(*spec.key), after.select(*spec.key), _keys_only(spec))
    op = (F.when(F.col(_B).isNotNull() & F.col(_A).isNotNull(), F.lit(UPDATE))
          .when(F.col(_B).isNotNull(), F.lit(DELETE)).otherwise(F.lit(INSERT)))
    return j.select(*spec.key, op.alias(OP))


def _keys_only(spec: TableSpec) -> TableSpec:
    from pyspark.sql import types as T
    return TableSpec(name=spec.name, schema=T.StructType([spec.schema[k] for k in spec.key]), key=spec.key)


def diff_images(before: DataFrame, after: DataFrame, spec: TableSpec, ops: tuple[str, ...] = (INSERT, UPDATE, DELETE)) -> DataFrame:
    """Change rows (key, ``_op``, ``_updated``, value columns) that turn ``before`` into ``after``."""
    return diff_rows(_joined(before, after, spec), spec, ops)


def diff_rows(j: DataFrame, spec: TableSpec, ops: tuple[str, ...] = (INSERT, UPDATE, DELETE)) -> DataFrame:
    """The same for images that were brought together by key (columns ``BEFORE`` and ``AFTER``)."""
    j = j.filter(F.col(_B).isNotNull() | F.col(_A).isNotNull())
    b, a = F.col(_B), F.col(_A)
    differs = [(c, ~b[c].eqNullSafe(a[c])) for c in spec.values]
    changed = _names(differs)
    all_names = F.array(*[F.lit(c) for c in spec.values]).cast("array<string>")
    op = (F.when(b.isNull(), F.lit(INSERT)).when(a.isNull(), F.lit(DELETE))
          .when(F.size(changed) > 0, F.lit(UPDATE)))
    updated = (F.when(F.col(OP) == INSERT, all_names).when(F.col(OP) == DELETE, F.array().cast("array<string>"))
               .otherwise(changed))

    def value(c: str, cond: Column) -> Column:
        return (F.when(F.col(OP) == INSERT, a[c])
                .when((F.col(OP) == UPDATE) & cond, a[c])).alias(c)

    with_op = j.select("*", op.alias(OP)).filter(F.col(OP).isin(*ops))
    return with_op.select(*spec.key, OP, updated.alias(UPDATED), *[value(c, cond) for c, cond in differs])


def changed_rows(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """The keys whose rows differ, with ``_op`` and the whole row after the change, null for a removed key."""
    b, a = F.col(_B), F.col(_A)
    op = F.when(b.isNull(), F.lit(INSERT)).when(a.isNull(), F.lit(DELETE)).otherwise(F.lit(UPDATE))
    return _joined(before, after, spec).filter(~b.eqNullSafe(a)).select(*spec.key, op.alias(OP), *[a[c].alias(c) for c in spec.values])


def capture_inserts(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Insert rows for keys only in ``after``: an anti join, no value comparison needed."""
    all_names = F.array(*[F.lit(c) for c in spec.values]).cast("array<string>")
    return (after.join(before.select(*spec.key), list(spec.key), "left_anti")
            .select(*spec.key, F.lit(INSERT).alias(OP), all_names.alias(UPDATED), *spec.values))


def capture_deletes(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Delete rows (keys only) for keys only in ``before``."""
    return (before.select(*spec.key).join(after.select(*spec.key), list(spec.key), "left_anti")
            .select(*spec.key, F.lit(DELETE).alias(OP), F.array().cast("array<string>").alias(UPDATED)))


def capture_updates(before: DataFrame, after: DataFrame, spec: TableSpec) -> DataFrame:
    """Update rows carrying only the changed columns, for keys in both images whose rows differ."""
    return diff_images(before, after, spec, ops=(UPDATE,))


def capture_assigned_updates(table: DataFrame, condition: Column, assignments: dict[str, Column],
                             spec: TableSpec) -> DataFrame:
    """An update statement captured per statement: every matched row names all assigned columns.

    The mask means *assigned*, not *changed*: a column set to its own value is
    still named. Values are computed from the row before the statement.
    """
    names = [c for c in spec.values if c in assignments]
    return (table.filter(F.coalesce(condition, F.lit(False)))
            .select(*spec.key, F.lit(UPDATE).alias(OP),
                    F.array(*[F.lit(c) for c in names]).cast("array<string>").alias(UPDATED),
                    *[assignments[c].cast(spec.type_of(c)).alias(c) for c in names]))
