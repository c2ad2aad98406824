"""How committed tables are stored, on made-up rows."""

from pyspark.sql import functions as F

from relaytide.sources import storage


def test_one_folder_per_subscriber_is_written_compactly_and_whole(spark, tmp_path):
    rows = spark.range(3000).select("id", F.concat(F.lit("s"), F.col("id") % 40).alias("subscriber_id"))
    path = storage.write_once(rows, f"{tmp_path}/copies", partition_by=["subscriber_id"])
    files = [f.name for f in (tmp_path / "copies").glob("*/*.parquet")]
    assert files and all(name.endswith(".zstd.parquet") for name in files)
    assert sorted(spark.read.parquet(path).select("id", "subscriber_id").collect()) == sorted(rows.collect())
