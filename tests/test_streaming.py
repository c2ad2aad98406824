"""Stream replication under batch cuts and restarts equals the batch result."""

import random
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relaytide.operators.apply import apply_changes
from relaytide.operators.validate import split_messages
from relaytide.plans import streams
from relaytide.sources.tables import SCHEMAS, read_table
from relaytide.spec import table_spec
from relaytide.streaming import replicate

SMALL = T.StructType([T.StructField("k", T.LongType()), T.StructField("a", T.StringType())])


def _split_log(spark, root, pieces):
    """The log written as ``pieces`` files in arrival order, so late rows fall in later micro-batches."""
    folder = tempfile.mkdtemp(prefix="relaytide-stream-log-")
    log = read_table(spark, root, "invoice_changes")
    # A test-sized log: one ordered window over it is fine here.
    ranked = log.withColumn("__piece", F.ntile(pieces).over(Window.orderBy("_received", "_seq", "invoice_id")))
    for i in range(1, pieces + 1):
        ranked.filter(F.col("__piece") == i).drop("__piece").coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return folder


def _stream(spark, folder):
    return (spark.readStream.schema(SCHEMAS["invoice_changes"]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def _small_log(spark, rows):
    """Made-up changes of a small table: (batch, publisher, position, operation, key, value)."""
    changes = [(b, p, s, "t", op, 1, [] if op == "D" else ["a"], k, v) for b, p, s, op, k, v in rows]
    return spark.createDataFrame(changes, "batch int, _pub string, _seq long, _table string, _op string, _ver int, _updated array<string>, k long, a string")


def test_any_cut_of_small_histories_equals_the_whole_log(spark, monkeypatch):
    monkeypatch.setattr(replicate, "POSITIONS_PER_FOLDER", 3)
    spec = table_spec("t", SMALL, ["k"])
    rng = random.Random(4)
    rows, k = [], 0
    for k in range(400):
        ops = [rng.choice("IIUDD") for _ in range(rng.randint(1, 5))]
        rows += [(rng.randrange(3), "p", 100 * i + k % 50, op, k, f"{k}.{i}") for i, op in enumerate(ops)]
    # Rows of one message in several batches: a second value for a key, or a null key, makes it invalid late.
    rows += [(b, "q", 7, "I", 500 + b, "x") for b in range(3)] + [(b, "q", 8, "U", 3, f"y{b}") for b in range(2)]
    rows += [(0, "q", 9, "D", k, None) for k in range(0, 90, 7)] + [(2, "q", 9, "D", None, None)]
    log = _small_log(spark, rows)
    base = spark.createDataFrame([(k, "base") for k in range(0, 400, 2)], SMALL)
    out = tempfile.mkdtemp(prefix="relaytide-stream-out-")
    for batch in range(3):
        replicate._apply_batch(spark, spec, out, log.filter(F.col("batch") == batch).drop("batch"), batch)
        sofar = log.filter(F.col("batch") <= batch).drop("batch")
        accepted, verdicts = split_messages(sofar, spec)
        want = apply_changes(base, accepted, spec)
        assert sorted(replicate.current_replica(spark, out, base, spec).collect()) == sorted(want.collect())
        dead = replicate.read_dead_letters(spark, out).select("_pub", "_seq", "reason").collect()
        assert sorted(dead) == sorted(verdicts.filter(~F.col("accepted")).select("_pub", "_seq", "reason").collect())


def test_tables_of_several_files_are_streamed_whole(spark, small):
    folder = tempfile.mkdtemp(prefix="relaytide-parted-")
    for name in ("invoices", "invoice_changes"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (streams.change_volume_by_hour, streams.replicate_invoices_stream):
        whole = job(spark, small)
        assert whole.count() and whole.exceptAll(job(spark, folder)).isEmpty() and job(spark, folder).exceptAll(whole).isEmpty()
