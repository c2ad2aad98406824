"""Source-side edits that produce a new table plus the before / after images for capture."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Edit:
    """Result of an edit: the new table and the changed rows before and after."""

    table: DataFrame
    before: DataFrame
    after: DataFrame


def update_where(table: DataFrame, condition: Column, assignments: dict[str, Column]) -> Edit:
    """Assign expressions to the rows matching ``condition`` (null counts as false).

    All assignments see the row as it was before the statement, as in SQL.
    """
    cond = F.coalesce(condition, F.lit(False))
    new = table.select(*[F.when(cond, assignments[c].cast(table.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                         if c in assignments else F.col(c) for c in table.columns])
    before = table.filter(cond)
    after = before.select(*[assignments[c].cast(table.schema[c].dataType).alias(c) if c in assignments else F.col(c)
                            for c in table.columns])
    return Edit(new, before, after)


@dataclass
class CascadeResult:
    parent: Edit
    children: dict[str, DataFrame]        # child name -> remaining rows
    deleted_children: dict[str, DataFrame]


def cascade_delete(parent: DataFrame, parent_key: str, condition: Column,
                   children: dict[str, tuple[DataFrame, str]]) -> CascadeResult:
    """Delete matching parent rows and every child row pointing to them.

    ``children`` maps a child table name to (rows, foreign-key column). A child
    whose reference is null or points to a parent that never existed stays.
    The doomed keys are a key list, joined to each child table (broadcast by
    adaptive execution when small, a shuffle join otherwise).
    """
    cond = F.coalesce(condition, F.lit(False))
    doomed_rows = parent.filter(cond)
    doomed = doomed_rows.select(F.col(parent_key)).dropDuplicates()
    kept_parent = parent.filter(~cond)
    kept, gone = {}, {}
    for name, (rows, fk) in children.items():
        keys = doomed.withColumnRenamed(parent_key, fk)
        kept[name] = rows.join(keys, fk, "left_anti")
        gone[name] = rows.join(keys, fk, "left_semi")
    return CascadeResult(Edit(kept_parent, doomed_rows, doomed_rows.limit(0)), kept, gone)


def clone_rows(table: DataFrame, condition: Column, key: str, source_col: str = "source_key",
               keys: DataFrame | None = None) -> Edit:
    """Copy matching rows under fresh keys ``key + span`` where ``span = max(key) - min(key) + 1``.

    The span is that of ``keys`` if given (a table with at least the keys of this one), so that keys deleted before
    aren't used again. No clone can collide with an existing key. The span is one scalar
    aggregate computed first; the clones are then a map-only projection.
    """
    row = (table if keys is None else keys).agg((F.max(key) - F.min(key) + 1).alias("span")).first()
    span = row["span"] if row and row["span"] is not None else 0
    matched = table.filter(F.coalesce(condition, F.lit(False)))
    clones = matched.select((F.col(key) + F.lit(span)).alias(key), F.col(key).alias(source_col),
                            *[c for c in table.columns if c != key])
    new_table = table.unionByName(clones.drop(source_col))
    return Edit(new_table, matched.limit(0), clones)
