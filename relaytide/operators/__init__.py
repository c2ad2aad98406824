"""DataFrame-to-DataFrame operators, under the names of the operator inventory.

Sources and sinks, change capture, message jobs, distribution, apply,
column-map sync, streaming, source-side edits and replica verification.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from relaytide.operators.apply import apply_changes, apply_only
from relaytide.operators.capture import (capture_assigned_updates, capture_deletes, capture_inserts,
                                         capture_updates, classify_changes, diff_images)
from relaytide.operators.changelog import (dead_letter, publish_changes, read_changes, read_log,
                                           recompute_derived, seed_replica, select_published)
from relaytide.operators.edits import cascade_delete, clone_rows, update_where
from relaytide.operators.monitor import update_flags
from relaytide.operators.routing import fan_out
from relaytide.operators.validate import SUPPORTED_VERSIONS, split_messages
from relaytide.operators.verify import checksum_status, compare_counts, compare_values, find_orphans
from relaytide.spec import DELETE, INSERT, UPDATE, VER, TableSpec


def pivot_update_flags(changes: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per all-update message with a 0/1 flag per non-key column."""
    return update_flags(changes, spec.values)


def gate_versions(messages: DataFrame, supported: tuple[int, ...] = SUPPORTED_VERSIONS):
    """(accepted, rejected) change rows by message version; queued XML messages use ``gate_message_versions``."""
    from pyspark.sql import functions as F
    ok = F.coalesce(F.col(VER).isin(*supported), F.lit(False))
    return messages.filter(ok), messages.filter(~ok)


def reject_invalid_messages(changes: DataFrame, spec: TableSpec):
    """(accepted distinct rows, one verdict per message)."""
    return split_messages(changes, spec)


def apply_inserts(replica: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    return apply_only(replica, changes, spec, INSERT)


def apply_updates(replica: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    return apply_only(replica, changes, spec, UPDATE)


def apply_deletes(replica: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    return apply_only(replica, changes, spec, DELETE)


def compare_checksums(nodes: dict[str, DataFrame], key: list[str], columns: list[str],
                      publisher: str = "publisher") -> DataFrame:
    return checksum_status(publisher, nodes, key, columns)


def replicate_stream(*args, **kwargs):
    from relaytide.streaming.replicate import replicate_stream as run
    return run(*args, **kwargs)


__all__ = [
    "seed_replica", "publish_changes", "read_changes", "read_log", "dead_letter", "select_published",
    "classify_changes", "capture_inserts", "capture_updates", "capture_assigned_updates", "capture_deletes",
    "diff_images",
    "pivot_update_flags", "fan_out",
     "apply_changes",
    "recompute_derived", "replicate_stream", "update_where",
    "cascade_delete", "clone_rows", "compare_values", "compare_counts", "compare_checksums", "find_orphans",
]
