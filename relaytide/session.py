"""Spark session defaults and the shared folder jobs write to."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall-clock times, adaptive execution for
# runtime broadcast / partition coalescing / skew splitting, invalid UTF-16
# bytes decoded leniently so a bad payload is rejected, not fatal, a disk-backed
# streaming state store, and tables in a few folders (one per subscriber) written
# with a file open in each, so that their rows need no sort by folder.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # Streaming state (deduplication of late rows) lives in RocksDB on local disk, not in executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session (they are all runtime settings)."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "relaytide",
                  driver_memory: str = "8g") -> SparkSession:
    """A session for local runs; clusters configure their own and call :func:`configure`."""
    b = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions)).config("spark.ui.enabled", "false")
    for k, v in SESSION_DEFAULTS.items():
        b = b.config(k, v)
    return configure(b.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write replicas, dead letters and checkpoints below it, so the folder
    must be visible to every executor; a job fails rather than fall back to a
    machine-local path.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return d.rstrip("/")


# Bumped whenever a job's output format or meaning changes, so committed output
# of an older release is never taken for this release's work.
OUTPUT_FORMAT = "5"
RUN_TAG = "spark.relaytide.runTag"


def run_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """Deterministic output folder of one job over given inputs, so a rerun finds its own work.

    Setting ``spark.relaytide.runTag`` starts a separate line of runs (a new
    folder) without touching earlier output.
    """
    tag = spark.conf.get(RUN_TAG, "")
    digest = hashlib.sha1("|".join((job, OUTPUT_FORMAT, tag) + inputs).encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/relaytide/{job}/{digest}"
