"""Committed folders on any Hadoop-compatible file system.

A folder counts as written only once Spark's job commit has left its
``_SUCCESS`` marker, so a job that stops half way is simply redone and a job
that finished is never redone: reruns give the same data and add no copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPRESSION = "zstd"  # about a third smaller than Spark's default; replicas and dead letters are written once and kept


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself wrote in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def content_key(spark: SparkSession, *paths: str) -> str:
    """A digest of the names, sizes and times of all files below ``paths``; Spark lists the files and opens none."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    n, digest = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{n}:{digest}"


def is_committed(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/_SUCCESS")


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def write_once(df_or_fn: DataFrame | Callable[[], DataFrame], path: str, partition_by: list[str] | None = None,
               mode: str = "overwrite") -> str:
    """Write a folder unless a committed copy is there already; returns ``path``."""
    fn = df_or_fn if callable(df_or_fn) and not isinstance(df_or_fn, DataFrame) else (lambda: df_or_fn)
    df = fn()
    spark = df.sparkSession
    if is_committed(spark, path):
        return path
    w = df.write.mode(mode).option("compression", COMPRESSION)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def version_path(root: str, version: int) -> str:
    return f"{root}/version={version:010d}"


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("version=") and is_committed(spark, f"{root}/{name}"):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    v = committed_versions(spark, root)
    return v[-1] if v else None
