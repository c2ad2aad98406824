"""Changes of several publishers that overrule each other.

Publishers number their statements on their own, so the order in which a
replica applies them need not be the order in which they were committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaytide.operators.apply import _BORN, _LAST_D, _N, _O, _before_everything, fold_changes, order_token
from relaytide.plans.skew import HOT_KEY_LIMIT, HOT_KEY_MIN_ROWS, hot_keys, join_splitting_hot_keys
from relaytide.spec import COMMITTED, INSERT, OP, UPDATE, UPDATED, TableSpec, conform_changes

_THERE, _START = "__rt_there", "__rt_start"


def overruled_values(replica: DataFrame, changes: DataFrame, spec: TableSpec, hot_key_limit: int = HOT_KEY_LIMIT,
                     hot_key_min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Values in the replica that an older change left there, because it was applied after a newer one.

    ``changes`` are valid, distinct change rows with their commit time. One row per present key and column whose
    kept value, from the assignment applied last, differs from that of the assignment committed last (of equally
    late ones, the last applied): the key, ``column_name``, and publisher and position of both. Assignments before
    a key's latest delete don't count, and the rows of ``replica`` itself assign nothing.

    Both assignments are maxima, combined before the shuffle; only the start of a key's present life is joined to
    its changes, with hot keys split off.
    """
    key, vals = list(spec.key), spec.values
    folded = fold_changes(changes, spec, None, hot_key_limit, hot_key_min_rows).select(
        *key, _N, _LAST_D, F.col(_BORN)[_O].alias(_BORN)).checkpoint()
    there = replica.select(*key, F.lit(True).alias(_THERE)).dropDuplicates()
    stays = F.col(_THERE).isNotNull() & F.col(_LAST_D).isNull()
    starts = folded.join(there, key, "left").select(
        *key, F.when(stays, _before_everything()).otherwise(F.col(_BORN)).alias(_START)).filter(F.col(_START).isNotNull())
    log = conform_changes(changes, spec).select(*key, OP, UPDATED, COMMITTED, order_token().alias(_O), *vals)
    alive = join_splitting_hot_keys(log, starts, key, hot_keys(folded, key, _N, hot_key_limit, hot_key_min_rows), "inner").filter(
        ((F.col(OP) == INSERT) & (F.col(_O) == F.col(_START))) | ((F.col(OP) == UPDATE) & (F.col(_O) > F.col(_START))))

    def last(c: str, *order: Column) -> Column:
        assigned = (F.col(OP) == INSERT) | F.array_contains(UPDATED, c)
        return F.max(F.when(assigned, F.struct(*order, F.col(_O).alias("o"), F.col(c).alias("v"))))
    latest = alive.groupBy(*key).agg(
        *[last(c).alias(f"kept_{i}") for i, c in enumerate(vals)], *[last(c, F.col(COMMITTED)).alias(f"newest_{i}") for i, c in enumerate(vals)])
    found = [F.when(~F.col(f"kept_{i}")["v"].eqNullSafe(F.col(f"newest_{i}")["v"]), F.struct(
        F.lit(c).alias("column_name"), F.col(f"kept_{i}")["o"].alias("kept"), F.col(f"newest_{i}")["o"].alias("newest")))
        for i, c in enumerate(vals)]
    return latest.select(*key, F.inline(F.array_compact(F.array(*found)))).select(
        *key, "column_name", F.col("kept")["p"].alias("kept_pub"), F.col("kept")["s"].alias("kept_seq"),
        F.col("newest")["p"].alias("newest_pub"), F.col("newest")["s"].alias("newest_seq"))
