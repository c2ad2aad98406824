from collections import defaultdict

from pyspark.sql import functions as F

import corpus_pipeline
from relaytide.llm import packing


def test_pieces_carry_the_masked_text(spark):
    # The password is made up for the test.
    texts = {1: "a𝄞é" * 50, 2: "my password=hunter2hunter2 ends", 3: None, 4: "", 5: "x" * 100, 6: "y" * 101}
    docs = spark.createDataFrame([(i, t, f"s{i}") for i, t in texts.items()] + [(1, "other", "s9")], "doc_id long, text string, source string")
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    want = sorted((r["doc_id"], r["text"] or "") for r in masked.collect())
    packed = packing.pack_documents(masked, capacity=100, keep_text=True)
    plain = packing.pack_documents(masked, capacity=100)
    assert sorted(map(str, packed.drop("text").collect())) == sorted(map(str, plain.collect()))
    pieces = defaultdict(str)
    for r in packed.orderBy("doc_id", "piece").collect():
        assert len(r["text"] or "") == r["length"]
        pieces[r["doc_id"], r["text"] == "other"] += r["text"] or ""
    assert sorted((k[0], t) for k, t in pieces.items()) == want
    assert pieces[2, False] == "my password=[secret] ends"


def test_the_result_holds_the_cleaned_texts(spark, small):
    got = corpus_pipeline.run(spark, small)
    assert "text" in got.columns
    assert got.where((F.length("text") != F.col("length")) | F.col("text").contains("AKIA")).count() == 0
    assert got.where(F.length("text") > 0).count() > 0
