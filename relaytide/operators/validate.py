"""Message validation: one bad row fails its whole message.

A message is the set of change rows that share ``(_pub, _seq)`` (plus
``_table`` when several tables' logs are mixed). Exact repeated rows, the
at-least-once redeliveries, count once. Validation looks only at the message
itself, never at replica state, so the verdict does not depend on the order
in which messages are applied.

Reasons, first that applies:

unsupported_version  a row's ``_ver`` is not a supported version
unknown_operation    ``_op`` is not exactly ``I``, ``U`` or ``D`` (case and blanks count)
null_key             a key column is null
too_long             an assigned value breaks a length rule of the table
duplicate_key        two differing rows for one key
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaytide.spec import OP, OPERATIONS, PUB, SEQ, SUPPORTED_VERSIONS, UPDATED, VER, TableSpec, conform_changes

REASONS = ("unsupported_version", "unknown_operation", "null_key", "too_long", "duplicate_key")
MESSAGE = (PUB, SEQ)
REJECTED_SCHEMA = f"{PUB} string, {SEQ} bigint, accepted boolean, reason string"  # of stored invalid messages
BROADCAST_MESSAGES = 1_000_000  # up to so many rejected messages go to every task, so that the log stays where it is


def _any(cols: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, cols) if cols else F.lit(False)


def row_faults(spec: TableSpec, versions: tuple[int, ...] = SUPPORTED_VERSIONS) -> dict[str, Column]:
    """Per-row fault flags, in reason order (duplicate_key needs the whole message)."""
    too_long = [F.coalesce(F.array_contains(F.col(UPDATED), c) & (F.length(c) > n), F.lit(False))
                for c, n in spec.max_chars.items()]
    return {
        "unsupported_version": ~F.coalesce(F.col(VER).isin(*versions), F.lit(False)),
        "unknown_operation": ~F.coalesce(F.col(OP).isin(*OPERATIONS), F.lit(False)),
        "null_key": _any([F.col(k).isNull() for k in spec.key]),
        "too_long": _any(too_long),
    }


def _first_reason() -> Column:
    return F.coalesce(*[F.when(F.col(r), F.lit(r)) for r in REASONS])


def message_verdicts(changes: DataFrame, spec: TableSpec, message: tuple[str, ...] = MESSAGE,
                     versions: tuple[int, ...] = SUPPORTED_VERSIONS) -> DataFrame:
    """One row per message: the message columns, ``rows`` (distinct), ``accepted`` and ``reason``.

    Three aggregations, each combined map-side before its shuffle, so neither a
    huge statement nor a hot key nor a flood of copies lands in one task:
    distinct rows, then per (message, key), then per message. Rows are told
    apart by a digest of the whole row, so only message, key, digest and
    fault flags are shuffled, never the (possibly large) row values.
    """
    from relaytide.operators.verify import row_fingerprint
    changes = conform_changes(changes, spec)
    faults = row_faults(spec, versions)
    flagged = changes.select(*message, *spec.key, F.unhex(row_fingerprint(changes.columns)).alias("__rt_fp"),
                             *[c.alias(n) for n, c in faults.items()]).dropDuplicates()
    per_key = flagged.groupBy(*message, *spec.key).agg(
        F.count(F.lit(1)).alias("n"), *[F.bool_or(n).alias(n) for n in faults])
    dup = (F.col("n") > 1) & ~F.col("null_key")
    per_msg = per_key.groupBy(*message).agg(
        F.sum("n").alias("rows"), *[F.bool_or(n).alias(n) for n in faults],
        F.bool_or(dup).alias("duplicate_key"))
    reason = _first_reason()
    return per_msg.select(*message, F.col("rows").cast("long").alias("rows"),
                          reason.isNull().alias("accepted"), reason.alias("reason"))


def rejected_messages(changes: DataFrame, spec: TableSpec, message: tuple[str, ...] = MESSAGE,
                      versions: tuple[int, ...] = SUPPORTED_VERSIONS) -> DataFrame:
    """The invalid messages alone, as :func:`message_verdicts` gives them but for the number of their rows.

    Without that number one aggregation per (message, key) tells whether its rows differ, and only faulty keys
    go on to the next one. Rows of one key in one message are told apart by 64 bits of their text.
    """
    from relaytide.operators.verify import row_text
    changes = conform_changes(changes, spec)
    faults = row_faults(spec, versions)
    flagged = changes.select(*message, *spec.key, F.xxhash64(row_text(changes.columns)).alias("__rt_fp"),
                             *[c.alias(n) for n, c in faults.items()])
    per_key = flagged.groupBy(*message, *spec.key).agg(
        (F.min("__rt_fp") != F.max("__rt_fp")).alias("differ"), *[F.bool_or(n).alias(n) for n in faults])
    faulty = per_key.withColumn("duplicate_key", F.col("differ") & ~F.col("null_key")).filter(_any([F.col(r) for r in REASONS]))
    per_msg = faulty.groupBy(*message).agg(*[F.bool_or(r).alias(r) for r in REASONS])
    return per_msg.select(*message, F.lit(False).alias("accepted"), _first_reason().alias("reason"))


def rejections(rejected: DataFrame) -> DataFrame:
    """Stored invalid messages for joins with the log, which don't shuffle it unless they are very many."""
    return F.broadcast(rejected) if rejected.count() <= BROADCAST_MESSAGES else rejected


def without_messages(changes: DataFrame, rejected: DataFrame, message: tuple[str, ...] = MESSAGE) -> DataFrame:
    """The rows of all other messages as they came, repeats included (applying a change again alters nothing)."""
    bad = rejected.select(*[F.col(c).alias(f"__rt_bad{c}") for c in message])
    # A message without a publisher is a message too, so nulls match.
    return changes.join(bad, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__rt_bad{c}")) for c in message]), "left_anti")


def valid_changes(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows of a log's valid messages as they came, for a log that is judged only once."""
    return without_messages(changes, rejections(rejected_messages(changes, spec).checkpoint()))


def split_messages(changes: DataFrame, spec: TableSpec, message: tuple[str, ...] = MESSAGE,
                   versions: tuple[int, ...] = SUPPORTED_VERSIONS) -> tuple[DataFrame, DataFrame]:
    """(accepted distinct change rows, verdicts). Every input message is in the verdicts exactly once.

    The accepted rows keep the distinct rows of messages without a reason: an
    anti join against the rejected messages, which adaptive execution
    broadcasts when the rejected set is small (the usual case).
    """
    verdicts = message_verdicts(changes, spec, message, versions)
    return without_messages(changes.dropDuplicates(), verdicts.filter(~F.col("accepted")), message), verdicts
