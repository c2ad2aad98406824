"""Distribution: which subscriber receives which message.

A subscription row may leave its publisher or table open (null = all). A
conditional join on such wildcards would be a nested-loop join; instead each
message probes the four key combinations it can match ((pub, table),
(pub, any), (any, table), (any, any)) and subscriptions are keyed the same
way, so delivery is a plain equi-join that scales with either side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaytide.spec import PUB, TABLE

ANY = "\u0000any"  # stands for "all publishers" / "all tables"; no real name starts with NUL
BROADCAST_SUBSCRIPTIONS = 100_000  # covering subscription rows broadcast to every task


def covering_subscriptions(subscriptions: DataFrame, delivery: str = "service") -> DataFrame:
    """(subscriber_id, publisher key, table key) of the subscriptions that deliver every covered message."""
    return (subscriptions.filter(F.col("delivery") == delivery)
            .select("subscriber_id", F.coalesce("publisher_id", F.lit(ANY)).alias("__rt_pk"),
                    F.coalesce("object_name", F.lit(ANY)).alias("__rt_tk")))


def join_control_table(rows: DataFrame, control: DataFrame, on: list[str]) -> DataFrame:
    """Equi-join with a control table, a single key of which may match every row.

    A control table of a checked size is broadcast. A larger one is copied to as many slices as there are
    shuffle partitions, over which the rows are dealt, so no task gets all rows of a key.
    """
    if control.count() <= BROADCAST_SUBSCRIPTIONS:
        return rows.join(F.broadcast(control), on)
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("__rt_slice", F.pmod(F.xxhash64(*rows.columns), F.lit(slices)).cast("int"))
    copies = control.withColumn("__rt_slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))))
    return dealt.join(copies, [*on, "__rt_slice"]).drop("__rt_slice")


def fan_out(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Each message once per subscriber whose service subscription covers it (any number of subscribers)."""
    probes = messages.withColumn("__rt_probe", F.explode(F.array(
        F.struct(F.col(PUB).alias("pk"), F.col(TABLE).alias("tk")),
        F.struct(F.col(PUB).alias("pk"), F.lit(ANY).alias("tk")),
        F.struct(F.lit(ANY).alias("pk"), F.col(TABLE).alias("tk")),
        F.struct(F.lit(ANY).alias("pk"), F.lit(ANY).alias("tk")))))
    probes = probes.select("*", F.col("__rt_probe.pk").alias("__rt_pk"),
                           F.col("__rt_probe.tk").alias("__rt_tk")).drop("__rt_probe")
    subs = covering_subscriptions(subscriptions).dropDuplicates()
    # Every message probes the (any, any) key.
    delivered = join_control_table(probes, subs, ["__rt_pk", "__rt_tk"]).drop("__rt_pk", "__rt_tk")
    return delivered.dropDuplicates(["subscriber_id", TABLE, PUB, "_seq"])


def subscribed_tables(subscriptions: DataFrame, tables: list[str]) -> DataFrame:
    """(subscriber_id, object_name) pairs to seed.

    A subscriber takes every table unless all its subscription rows name single
    tables, in which case it takes just those (and only published ones).
    """
    wants_all = subscriptions.groupBy("subscriber_id").agg(
        F.bool_or(F.col("object_name").isNull()).alias("all_tables"))
    everything = wants_all.filter("all_tables").select(
        "subscriber_id", F.explode(F.array(*[F.lit(t) for t in tables])).alias("object_name"))
    named = (subscriptions.filter(F.col("object_name").isin(*tables))
             .select("subscriber_id", "object_name"))
    return everything.unionByName(named).dropDuplicates()


def subscriber_feeds(subscriptions: DataFrame, publishers: DataFrame, table: str) -> DataFrame:
    """(subscriber_id, feed, publishers) of every subscriber of a table.

    ``publishers`` are those whose messages the subscriber gets; subscribers with the same ones share a ``feed``.
    """
    subs = subscriptions.filter(F.col("object_name").isNull() | (F.col("object_name") == table))
    wanted = covering_subscriptions(subs).select("subscriber_id", "__rt_pk").dropDuplicates()
    probes = publishers.select(PUB, F.explode(F.array(F.col(PUB), F.lit(ANY))).alias("__rt_pk"))
    taken = join_control_table(probes, wanted, ["__rt_pk"]).select("subscriber_id", PUB)
    return (subs.select("subscriber_id").dropDuplicates().join(taken, "subscriber_id", "left")
            .groupBy("subscriber_id").agg(F.array_sort(F.collect_set(PUB)).alias("publishers"))
            .select("subscriber_id", F.to_json("publishers").alias("feed"), "publishers"))
