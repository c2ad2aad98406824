"""Ordered apply of a change log to a replica, without a per-message loop.

Applying messages one at a time in ``(_seq, _pub)`` order means, per key:

* an insert adds the row only when the key is absent (not an upsert);
* an update sets only the columns named in ``_updated`` (a null there means
  "set to NULL") on a present key;
* a delete removes the key; updates and deletes of absent keys do nothing.

The same final table comes out of set-based steps. :func:`fold_changes` sums
up the log in one row per key: the latest delete, the earliest insert after it
(``born``) and the latest update of each column. None of these depends on the
order in which changes arrive, so the sum of a log's parts is that of the whole
log. :func:`materialise` then takes each row of the replica as an insert before
everything: it survives without a delete, else the ``born`` row does, and each
column holds its latest update if that comes after the survivor's insert.

The changes of a key are brought together once and summed up there. Hot keys are
split off (see ``plans.skew``): their latest delete and updates are plain aggregates,
combined map-side, and only ``born`` needs a join with the latest delete of its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaytide.operators.capture import AFTER, BEFORE, marked
from relaytide.plans.skew import HOT_KEY_LIMIT, HOT_KEY_MIN_ROWS, hot_keys, join_splitting_hot_keys
from relaytide.spec import DELETE, INSERT, OP, PUB, SEQ, UPDATE, UPDATED, TableSpec, conform_changes

# Reserved helper names; withColumn would silently replace a data column of the same name.
_O, _N, _LAST_D, _LAST_I, _BORN = "__rt_o", "__rt_n", "__rt_last_d", "__rt_last_i", "__rt_born"
_D, _PRESENT = "__rt_d", "__rt_present"
_MIN_SEQ = -(2 ** 63)
ROWS_PER_TASK = 100_000  # changes that one task sorts by key


def _upd(c: str) -> str:
    return f"__rt_u_{c}"


def order_token(seq: str = SEQ, pub: str = PUB) -> F.Column:
    """Apply order of a change row: ``_seq``, then ``_pub`` for ties between publishers."""
    return F.struct(F.col(seq).cast("long").alias("s"), F.col(pub).cast("string").alias("p"))


def _before_everything() -> F.Column:
    return F.struct(F.lit(_MIN_SEQ).cast("long").alias("s"), F.lit("").alias("p"))


def fold_changes(changes: DataFrame, spec: TableSpec, previous: DataFrame | None = None,
                 hot_key_limit: int = HOT_KEY_LIMIT, hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """One row per key with all that its valid changes amount to; ``previous`` is such a sum of earlier parts.

    Repeated changes count once. Where a key's new latest delete falls between inserts of earlier parts
    (see :func:`reopened_keys`), the earliest insert after it is unknown here.
    """
    key = list(spec.key)
    log = conform_changes(changes, spec).select(*key, OP, UPDATED, order_token().alias(_O), *spec.values)
    if previous is not None:
        return _combined(log, spec, previous, hot_key_limit, hot_key_min_rows)
    counts = log.groupBy(*key).agg(F.count(F.lit(1)).alias(_N))
    rows, most = counts.agg(F.sum(_N), F.max(_N)).first()
    parts = _parts(log.sparkSession, rows or 0)
    if hot_key_limit < 1 or (most or 0) < hot_key_min_rows:
        return _gathered(log, spec, parts)
    hot = F.broadcast(log.sparkSession.createDataFrame(
        hot_keys(counts, key, _N, hot_key_limit, hot_key_min_rows).collect(), log.select(*key).schema))
    hottest = _combined(log.join(hot, key, "left_semi"), spec, None, hot_key_limit, hot_key_min_rows)
    # Dealt alike, the few sums of hot keys join the others without another shuffle of all.
    return _gathered(log.join(hot, key, "left_anti"), spec, parts).unionByName(hottest.repartition(parts, *key) if parts else hottest)


def _parts(spark: SparkSession, rows: int) -> int | None:
    """How many parts to deal a log of ``rows`` into, so that each fits in memory; None if Spark's own partitions will do.

    They do while all parts can run at once. Larger logs Spark would deal into partitions of a certain compressed size,
    which says little about the memory that sorting them takes.
    """
    parts = rows // ROWS_PER_TASK + 1
    return max(parts, int(spark.conf.get("spark.sql.shuffle.partitions"))) if parts > spark.sparkContext.defaultParallelism else None


def _latest(spec: TableSpec) -> dict[str, F.Column]:
    """What a change may be the latest of: a delete, an insert and an update of each column."""
    return {_LAST_D: F.when(F.col(OP) == DELETE, F.col(_O)), _LAST_I: F.when(F.col(OP) == INSERT, F.col(_O)), **{
        _upd(c): F.when((F.col(OP) == UPDATE) & F.array_contains(UPDATED, c), F.struct(F.col(_O).alias("o"), F.col(c).alias("v")))
        for c in spec.values}}


def _gathered(log: DataFrame, spec: TableSpec, parts: int | None) -> DataFrame:
    """The sum of a log whose keys have few changes each: they meet as they are, in one shuffle and one sort."""
    key, latest = list(spec.key), _latest(spec)
    last_delete = F.max(latest[_LAST_D]).over(Window.partitionBy(*key))
    born = F.when((F.col(OP) == INSERT) & (F.col(_D).isNull() | (F.col(_O) > F.col(_D))), F.struct(_O, *spec.values))
    if parts:
        log = log.repartition(parts, *key)
    return log.withColumn(UPDATED, F.when(F.col(OP) == UPDATE, F.col(UPDATED))).withColumn(_D, last_delete).groupBy(*key).agg(
        F.count(F.lit(1)).alias(_N), *[F.max(change).alias(name) for name, change in latest.items()], F.min(born).alias(_BORN))


def _combined(log: DataFrame, spec: TableSpec, previous: DataFrame | None, hot_key_limit: int, hot_key_min_rows: int) -> DataFrame:
    """The same with each key's changes combined before the shuffle, for hot keys and for sums of earlier parts."""
    key, vals, latest = list(spec.key), spec.values, _latest(spec)
    # The sum sorts the log's rows before they are combined, so they hold only what updates assign.
    is_update = F.col(OP) == UPDATE
    narrow = log.select(*key, OP, F.when(is_update, F.col(UPDATED)).alias(UPDATED), _O, *[F.when(is_update, F.col(c)).alias(c) for c in vals])
    summary = narrow.groupBy(*key).agg(F.count(F.lit(1)).alias(_N), *[F.max(change).alias(name) for name, change in latest.items()])
    inserts = log.filter(F.col(OP) == INSERT).select(*key, F.struct(_O, *vals).alias(_BORN))
    if previous is not None:
        summary = summary.unionByName(previous.select(*summary.columns)).groupBy(*key).agg(
            F.sum(_N).alias(_N), *[F.max(name).alias(name) for name in latest])
        inserts = inserts.unionByName(previous.filter(F.col(_BORN).isNotNull()).select(*key, _BORN))
    hot = hot_keys(summary, key, _N, hot_key_limit, hot_key_min_rows)
    with_d = join_splitting_hot_keys(inserts, summary.select(*key, _LAST_D), key, hot, "left")
    born = (with_d.filter(F.col(_LAST_D).isNull() | (F.col(_BORN)[_O] > F.col(_LAST_D)))
            .groupBy(*key).agg(F.min(_BORN).alias(_BORN)))
    return summary.join(born, key, "left")


def reopened_keys(changes: DataFrame, previous: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys with a late delete among ``changes`` that falls between inserts which ``previous`` summed up."""
    key = list(spec.key)
    deletes = changes.filter(F.col(OP) == DELETE).groupBy(*key).agg(F.max(order_token()).alias(_O))
    between = (F.col(_O) >= F.col(_BORN)[_O]) & (F.col(_O) < F.col(_LAST_I))
    return previous.select(*key, _BORN, _LAST_I).join(deletes, key).filter(between).select(*key)


def materialise(replica: DataFrame, folded: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of ``replica``, one per key, after the changes that :func:`fold_changes` summed up."""
    born, stays = F.col(_BORN), F.col(_PRESENT).isNotNull() & F.col(_LAST_D).isNull()
    start = F.when(stays, _before_everything()).otherwise(born[_O])
    both = replica.select(*spec.columns, F.lit(True).alias(_PRESENT)).join(folded, list(spec.key), "full_outer")
    return both.filter(stays | born.isNotNull()).select(*spec.key, *[F.when(F.col(_upd(c))["o"] > start, F.col(_upd(c))["v"]).when(
        stays, F.col(c)).otherwise(born[c]).alias(c) for c in spec.values]).select(*spec.columns)


def touched_images(replica: DataFrame, folded: DataFrame, spec: TableSpec) -> DataFrame:
    """Each changed key's row before and after the changes that :func:`fold_changes` summed up, from one join."""
    old, born = F.col(BEFORE), F.col(_BORN)
    stays = old.isNotNull() & F.col(_LAST_D).isNull()
    start = F.when(stays, _before_everything()).otherwise(born[_O])
    row = F.struct(F.lit(True).alias("present"), *[F.when(F.col(_upd(c))["o"] > start, F.col(_upd(c))["v"]).when(stays, old[c]).otherwise(
        born[c]).alias(c) for c in spec.values])
    both = folded.join(marked(replica, spec, BEFORE), list(spec.key), "left")
    return both.select(*spec.key, BEFORE, F.when(stays | born.isNotNull(), row).alias(AFTER))


def apply_changes(replica: DataFrame, changes: DataFrame, spec: TableSpec,
                  hot_key_limit: int = HOT_KEY_LIMIT, hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """The replica after applying ``changes`` (valid, distinct change rows) in ``(_seq, _pub)`` order.

    ``replica`` has the spec's columns, one row per key. The result has the
    same columns, one row per present key, in no particular order.
    """
    return materialise(replica, fold_changes(changes, spec, None, hot_key_limit, hot_key_min_rows), spec)


def apply_only(replica: DataFrame, changes: DataFrame, spec: TableSpec, op: str) -> DataFrame:
    """Apply just the changes of one operation (``I``, ``U`` or ``D``) of an already validated log."""
    key, chosen = list(spec.key), changes.filter(F.col(OP) == op)
    if op == DELETE:
        return replica.select(*spec.columns).join(chosen.select(*key), key, "left_anti")
    if op == INSERT:
        rows = conform_changes(chosen, spec).groupBy(*key).agg(F.min(F.struct(order_token().alias(_O), *spec.values)).alias(_BORN))
        added = rows.join(replica.select(*key), key, "left_anti").select(*key, *[F.col(_BORN)[c].alias(c) for c in spec.values])
        return replica.select(*spec.columns).unionByName(added.select(*spec.columns))
    return apply_changes(replica, chosen, spec)


def empty_like(df: DataFrame) -> DataFrame:
    return df.sparkSession.createDataFrame([], df.schema)


def as_of(changes: DataFrame, position: int) -> DataFrame:
    """The part of a log at or before position ``position`` (whole messages, since a message shares its ``_seq``)."""
    return changes.filter(F.col(SEQ) <= F.lit(position).cast(T.LongType()))
