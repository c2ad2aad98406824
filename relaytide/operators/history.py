"""Per-key history of an applied change log: every version a row passes through.

Presence before each change follows from running maxima: a key is present
when the latest insert seen so far comes after the latest delete (the replica
row counts as an insert before everything). Repeated rows count once. From that, each change is known
to be applied or a no-op, and every column's value after a change is the
latest applied assignment of it.

These are prefix scans in key order. A key that holds a large share of the
log must not be scanned by one task, so the hottest keys (a bounded top-k)
are cut into stretches ("segments") of ``segment_rows`` consecutive
events; every other key is one segment. Each segment is
scanned by its own window, and what a segment needs from the segments before
it (latest insert and delete, versions started, latest value per column, the
next applied change after it) is carried through a small table with one row
per segment. The output has one row per version, as large as the applied part
of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaytide.operators.apply import _before_everything, order_token
from relaytide.operators.ranking import position_in_group
from relaytide.plans.skew import HOT_KEY_LIMIT
from relaytide.spec import DELETE, INSERT, OP, PUB, SEQ, UPDATE, UPDATED, TableSpec, conform_changes

_O, _SEG = "__rt_o", "__rt_seg"
SEGMENT_ROWS = 1_000_000


def _events(replica: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    key, vals = list(spec.key), spec.values
    base = replica.select(*key, F.lit(INSERT).alias(OP), F.lit(None).cast("long").alias(SEQ),
                          F.lit(None).cast("array<string>").alias(UPDATED),
                          _before_everything().alias(_O), *vals)
    log = conform_changes(changes, spec).select(*key, OP, F.col(SEQ).cast("long").alias(SEQ),
                                                # Only updates need the names: an insert assigns every column.
                                                F.when(F.col(OP) == UPDATE, F.col(UPDATED)).alias(UPDATED),
                                                order_token().alias(_O), *vals)
    return base.unionByName(log)


def _segmented(ev: DataFrame, key: list[str], segment_rows: int, hot_limit: int) -> tuple[DataFrame, bool]:
    """Adds ``__rt_seg``: 0 for ordinary keys; for hot keys the number of each stretch of ``segment_rows`` events.

    Returns whether any key was cut. That is decided by one small aggregate
    first, so a log without hot keys is scanned once per key with no carries.
    """
    counts = ev.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > segment_rows)
    hot = counts.orderBy(F.col("n").desc()).limit(hot_limit).select(*key).checkpoint()
    if hot.isEmpty():
        return ev.withColumn(_SEG, F.lit(0).cast("long")), False
    numbered = position_in_group(ev.join(F.broadcast(hot), key, "left_semi").dropDuplicates([*key, _O]), key, [_O], name=_SEG)
    cut = numbered.withColumn(_SEG, F.floor(F.col(_SEG) / segment_rows))
    return ev.join(F.broadcast(hot), key, "left_anti").withColumn(_SEG, F.lit(0).cast("long")).unionByName(cut), True


def _assigns(c: str) -> Column:
    return F.col("applied") & ((F.col(OP) == INSERT)
                               | ((F.col(OP) == UPDATE) & F.coalesce(F.array_contains(UPDATED, c), F.lit(False))))


def _last(c: str) -> str:
    return f"__rt_last_{c}"


def _latest(c: str, rows: WindowSpec) -> Column:
    """The value last assigned to a column within a frame in apply order, or else in an earlier segment."""
    here = F.max(F.when(_assigns(c), F.struct(F.col(_O).alias("o"), F.col(c).alias("v")))).over(rows)
    return F.greatest(F.col(_last(c)), here)["v"]


def applied_events(replica: DataFrame, changes: DataFrame, spec: TableSpec, segment_rows: int = SEGMENT_ROWS,
                   hot_limit: int = HOT_KEY_LIMIT) -> DataFrame:
    """Every event (replica rows first) with ``applied`` and, carried in from earlier segments of its key:
    versions started, latest assignment per column, and the next applied change after the segment."""
    key, vals = list(spec.key), spec.values
    segkey = key + [_SEG]
    ev, cut = _segmented(_events(replica, changes, spec), key, segment_rows, hot_limit)
    token = ev.schema[_O].dataType

    # Pass 1: latest insert / delete before each segment.
    earlier = Window.partitionBy(*key).orderBy(_SEG).rowsBetween(Window.unboundedPreceding, -1)
    if cut:
        per_seg = ev.groupBy(*segkey).agg(F.max(F.when(F.col(OP) == INSERT, F.col(_O))).alias("i"),
                                          F.max(F.when(F.col(OP) == DELETE, F.col(_O))).alias("d"))
        carry1 = per_seg.select(*segkey, F.max("i").over(earlier).alias("ci"), F.max("d").over(earlier).alias("cd"))
        ev = ev.join(carry1, segkey)
    else:
        ev = ev.withColumn("ci", F.lit(None).cast(token)).withColumn("cd", F.lit(None).cast(token))

    inside = Window.partitionBy(*segkey).orderBy(_O)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    prev_i = F.greatest(F.col("ci"), F.max(F.when(F.col(OP) == INSERT, F.col(_O))).over(before))
    prev_d = F.greatest(F.col("cd"), F.max(F.when(F.col(OP) == DELETE, F.col(_O))).over(before))
    present = prev_i.isNotNull() & (prev_d.isNull() | (prev_i > prev_d))
    applied = ((F.col(OP) == INSERT) & ~present) | (F.col(OP).isin(UPDATE, DELETE) & present)
    # A valid message holds one row for a key, so rows of a key at the same place in the order are repeats.
    applied = applied & ~F.lag(_O).over(inside).eqNullSafe(F.col(_O))
    ev = ev.withColumn("applied", applied).filter("applied").drop("ci", "cd")

    if not cut:
        return ev.select("*", F.lit(0).cast("long").alias("starts_before"), F.lit(None).cast("long").alias("next_after"),
                         *[F.lit(None).cast(T.StructType([T.StructField("o", token), T.StructField("v", spec.type_of(c))]))
                           .alias(_last(c)) for c in vals])

    # Pass 2: per segment, versions started, latest assignment per column, first applied position.
    per_seg2 = ev.groupBy(*segkey).agg(
        F.count(F.when(F.col(OP) != DELETE, 1)).alias("starts"),
        F.min(F.struct(_O, SEQ)).alias("first"),
        *[F.max(F.when(_assigns(c), F.struct(F.col(_O).alias("o"), F.col(c).alias("v")))).alias(_last(c))
          for c in vals])
    later = Window.partitionBy(*key).orderBy(_SEG).rowsBetween(1, Window.unboundedFollowing)
    carry2 = per_seg2.select(
        *segkey, F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("starts_before"),
        F.min("first").over(later)[SEQ].alias("next_after"),
        *[F.max(_last(c)).over(earlier).alias(_last(c)) for c in vals])
    return ev.join(carry2, segkey)


def versions(replica: DataFrame, changes: DataFrame, spec: TableSpec, segment_rows: int = SEGMENT_ROWS,
             hot_limit: int = HOT_KEY_LIMIT) -> DataFrame:
    """One row per version: key, version, valid_from_seq, valid_to_seq, is_current and the row's values."""
    key, vals = list(spec.key), spec.values
    ev = applied_events(replica, changes, spec, segment_rows, hot_limit)
    w = Window.partitionBy(*key, _SEG).orderBy(_O)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    starts = F.col(OP) != DELETE

    out = ev.select(*key, SEQ, starts.alias("__rt_start"),
                    (F.col("starts_before") + F.sum(starts.cast("int")).over(upto)).alias("version"),
                    F.coalesce(F.lead(SEQ).over(w), F.col("next_after")).alias("valid_to_seq"),
                    *[_latest(c, upto).alias(c) for c in vals])
    return out.filter("__rt_start").select(
        *key, F.col("version").cast("int"), F.col(SEQ).alias("valid_from_seq"), "valid_to_seq",
        F.col("valid_to_seq").isNull().alias("is_current"), *vals)


def _value_before(c: str, key: list[str]) -> Column:
    """A column's value just before each applied event."""
    return _latest(c, Window.partitionBy(*key, _SEG).orderBy(_O).rowsBetween(Window.unboundedPreceding, -1))


def value_changes(replica: DataFrame, changes: DataFrame, spec: TableSpec, segment_rows: int = SEGMENT_ROWS,
                  hot_limit: int = HOT_KEY_LIMIT) -> DataFrame:
    """One row per value that an update really changed: key, _seq, _pub, column_name, old_value and new_value as text."""
    key, vals = list(spec.key), spec.values
    ev = applied_events(replica, changes, spec, segment_rows, hot_limit)
    ev = ev.select(*key, SEQ, F.col(_O)["p"].alias(PUB), OP, UPDATED, *vals,
                   *[_value_before(c, key).alias(f"__rt_old_{c}") for c in vals]).filter(F.col(OP) == UPDATE)
    changed = F.array(*[
        F.when(F.array_contains(UPDATED, c) & ~F.col(c).eqNullSafe(F.col(f"__rt_old_{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"__rt_old_{c}").cast("string").alias("old_value"),
            F.col(c).cast("string").alias("new_value"))) for c in vals])
    return ev.select(*key, SEQ, PUB, F.explode(F.array_compact(changed)).alias("x")).select(*key, SEQ, PUB, "x.*")


def noop_assignments(replica: DataFrame, changes: DataFrame, spec: TableSpec, segment_rows: int = SEGMENT_ROWS,
                     hot_limit: int = HOT_KEY_LIMIT) -> DataFrame:
    """Per non-key column: applied update assignments, and how many left the value as it was."""
    key, vals = list(spec.key), spec.values
    ev = applied_events(replica, changes, spec, segment_rows, hot_limit)
    cols = []
    for c in vals:
        prev = _value_before(c, key)
        is_assign = (F.col(OP) == UPDATE) & F.coalesce(F.array_contains(UPDATED, c), F.lit(False))
        cols += [is_assign.alias(f"a\u0001{c}"), (is_assign & F.col(c).eqNullSafe(prev)).alias(f"u\u0001{c}")]
    totals = ev.select(*cols).agg(*[F.count(F.when(F.col(f"`{k}\u0001{c}`"), 1)).alias(f"{k}\u0001{c}")
                                    for c in vals for k in ("a", "u")])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(f"`a\u0001{c}`").alias("assignments"),
                      F.col(f"`u\u0001{c}`").alias("unchanged")) for c in vals]
    return totals.select(F.explode(F.array(*pairs)).alias("x")).select("x.*")
