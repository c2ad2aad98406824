"""The whole rows of changed keys, from made-up images."""

from pyspark.sql import types as T

from relaytide.operators.capture import changed_rows
from relaytide.spec import table_spec

SPEC = table_spec("stock", T.StructType([T.StructField("id", T.LongType()), T.StructField("place", T.StringType()),
                                         T.StructField("n", T.IntegerType())]), ["id"])


def test_changed_rows_come_whole_from_one_join(spark):
    before = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 3), (4, None, None)], SPEC.schema)
    after = spark.createDataFrame([(1, "a", 1), (2, "b", 0), (4, None, None), (5, None, 5)], SPEC.schema)
    changed = changed_rows(before, after, SPEC)
    assert sorted(map(tuple, changed.collect())) == [(2, "U", "b", 0), (3, "D", None, None), (5, "I", None, 5)]
    assert changed._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
