"""Plan shape: no nested-loop or cartesian joins in the heavy jobs, and scans read only what they need."""

from relaytide.operators.apply import apply_changes
from relaytide.operators.validate import split_messages, valid_changes
from relaytide.plans import checks, distribution
from relaytide.sources.tables import read_table
from relaytide.spec import INVOICES


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_apply_and_fan_out_use_equi_joins(spark, small):
    accepted, _ = split_messages(read_table(spark, small, "invoice_changes"), INVOICES)
    applied = apply_changes(read_table(spark, small, "invoices"), accepted, INVOICES)
    for df in (applied, distribution.fan_out(spark, small)):
        plan = _plan(df)
        assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_orphan_scan_is_pruned(spark, small):
    plan = _plan(checks.find_invoice_orphans(spark, small))
    assert "ReadSchema: struct<invoice_line_id:bigint,invoice_id:bigint>" in plan


def test_leaving_out_invalid_messages_does_not_shuffle_the_log(spark, small):
    log = read_table(spark, small, "invoice_changes")
    valid = valid_changes(log, INVOICES)
    plan = valid._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    accepted, _ = split_messages(log, INVOICES)
    assert valid.dropDuplicates().count() == accepted.count() > 0
