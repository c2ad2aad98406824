"""The Python-backed text operators against brute-force versions, on small made-up texts."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relaytide.llm import decontamination, language, licenses, packing, pages, tokens
from relaytide.llm.text import bucket, words

ODD = [None, "", " \n\t", "...", "é𝄞", "don't  STOP\x1cnow", "a" * 3000, "MIT License, mit license; Apache-License 2.0"]


def table(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def test_benchmark_passages_match_a_window_search(spark):
    rng = random.Random(2)
    items = [" ".join(f"b{rng.randrange(40)}" for _ in range(n)) for n in (3, 9, 10, 11, 30, 60, 60)] + [None, "", "x x x"]
    texts = ODD + ["x " * 7]
    for _ in range(40):
        item = words(rng.choice(items[:7]))
        start = rng.randrange(len(item))
        piece = b" ".join(item[start:start + rng.choice([5, 9, 10, 11, 40])]).decode()
        texts.append(f"{rng.choice(['q', 'b1 b2'])} {piece.upper()}, {rng.choice(['q', 'b3'])} {piece}")
    benchmark = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(items)], "item_id string, text string")
    docs = table(spark, texts).withColumn("overlap", F.lit(1))
    found, name = decontamination.find_benchmark(docs, benchmark)
    clean = []
    for row in found.withColumn("hit", decontamination.hit_words(F.col(name)["spans"])).collect():
        doc, inside, names = words(texts[row["doc_id"]]), set(), set()
        for i, item in enumerate(map(words, items)):
            size = min(10, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)} if item else set()
            for at in range(len(doc) - size + 1):
                if tuple(doc[at:at + size]) in windows:
                    inside.update(range(at, at + size))
                    names.add(f"i{i}")
        assert (row[name]["n_words"], row["hit"], row[name]["items"]) == (len(doc), len(inside), sorted(names))
        clean += [] if names else [row["doc_id"]]
    kept = decontamination.remove_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == sorted(clean)


def test_token_counts_match_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD + ["<|endoftext|> x <|startoftext|>", "a b c ́d", "Ünïcode 12345 !? 's"]
    found, name = tokens.count_tokens(table(spark, texts), path)
    whole = Tokenizer.from_file(path)
    assert {r["doc_id"]: r[name] for r in found.collect()} == {
        i: len(whole.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}


def test_sequences_hold_every_piece_without_conflict(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice([None, 0, 1, 10, 40, 60, 100, 101, 350]), rng.choice(["hot", "hot", "b", "c", None]), rng.randrange(30)) for i in range(300)]
    docs = spark.createDataFrame(rows + rows[:3], "id long, n long, source string, cluster long")
    placed = packing.pack(docs, "id", F.col("n"), F.col("source"), F.col("cluster"), capacity=100, shard_rows=64).collect()
    lengths, sequences = Counter(), defaultdict(list)
    for r in placed:
        lengths[r["id"]] += r["length"]
        if r["sequence"] is not None:
            sequences[r["sequence"]].append((r["offset"], r["length"], r["id"]))
    copies = Counter(r[0] for r in rows + rows[:3])
    assert lengths == {r[0]: (r[1] or 0) * copies[r[0]] for r in rows}
    by_id = {r[0]: r for r in rows}
    for pieces in sequences.values():
        pieces.sort()
        assert all(a + n == b for (a, n, _), (b, _, _) in zip(pieces, pieces[1:])) and sum(pieces[-1][:2]) <= 100
        for column in (2, 3):
            values = [by_id[i][column] for _, _, i in pieces if by_id[i][column] is not None]
            assert len(values) == len(set(values))


def test_best_fit_takes_the_tightest_bin_without_conflict():
    bins, offsets = packing.best_fit([70, 60, 30, 30, 10], ["a", "b", "a", "c", None], [1, 2, 3, 1, None], 100)
    assert (bins, offsets) == ([0, 1, 1, 2, 1], [0, 0, 60, 0, 90])


def test_languages_of_held_out_documents(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet").select("doc_id", "text", "lang")
    held_out = bucket(F.col("doc_id"), 5) == 0
    network = language.learn_languages(docs.where(~held_out))
    found, name = language.identify_languages(docs.where(held_out & F.col("lang").isNotNull()), network)
    right, total = found.where(F.col(name)["lang"] != "und").agg(F.count_if(F.col(name)["lang"] == F.col("lang")), F.count("*")).first()
    assert right >= 0.9 * total
    odd, name = language.identify_languages(table(spark, ODD), network)
    assert [r[name]["lang"] == "und" for r in odd.orderBy("doc_id").collect()] == [True] * 4 + [False] * 4


def test_rare_languages_and_copies_leave_the_others_right(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").where("lang is not null").select("doc_id", "text", "lang")
    held_out = bucket(F.col("doc_id"), 5) == 0
    # Made-up languages of one text each, and one text in half of all rows.
    rare = spark.createDataFrame([(-i, f"q{i}x zz{i} " * 40, f"rare{i}") for i in range(1, 6)], "doc_id long, text string, lang string")
    copies = spark.range(9000).select(F.col("id").alias("doc_id"), F.lit("the same words again and again").alias("text"), F.lit("en").alias("lang"))
    network = language.learn_languages(docs.where(~held_out).union(rare).union(copies))
    assert len(network.languages) == docs.select("lang").distinct().count() + 5
    found, name = language.identify_languages(docs.where(held_out), network)
    right, total = found.where(F.col(name)["lang"] != "und").agg(F.count_if(F.col(name)["lang"] == F.col("lang")), F.count("*")).first()
    assert right >= 0.95 * total


def test_licences():
    assert licenses.scan(ODD[-1])[:6] == (8, 3, 0, 4, "apache,mit", "apache,mit")
    assert licenses.scan(None)[:6] == (0, 0, None, None, "", "")
    assert licenses.evaluate("MIT OR (GPL-2.0 AND Apache-2.0)") == ({"mit", "gpl-2.0", "apache-2.0"}, True)
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0 AND MIT") == ({"gpl-2.0", "mit"}, False)
    assert licenses.evaluate("MIT OR") is None and licenses.evaluate("(MIT") is None and licenses.evaluate("") is None


def test_page_text(spark):
    assert pages.render("<title>t</title><p>a  b<p>c<br>d<script>x</script><div hidden>y</div>") == "a b\n\nc\nd"
    assert pages.render("<ul><li>x<li>y</ul>") == "- x\n- y"
    assert pages.render("<table><tr><td>a<td>bb<tr><td>ccc<td>d</table>") == "a    bb\nccc  d"
    assert pages.render("<div>" * 5000 + "deep") == "deep" and pages.render("a < b &amp; </p></td> c") == "a < b & c"
    # Authors may leave out </head> and <body>.
    assert pages.render("<html><head>\n<title>x</title><meta name=a><style>p {}</style>\n<p>text<p>more") == "text\n\nmore"
    assert pages.render("<head><title>x</title> plain <b>words</b>") == "plain words"
    assert pages.render("<head><script>a</script><noscript><p>b</noscript><title>x</title></head><body>c") == "c"
    found, name = pages.extract_text(spark.createDataFrame([(1, None, "x"), (2, "", "y")], "id int, html string, text string"))
    assert [r[name] for r in found.collect()] == ["", ""] and found.columns[:3] == ["id", "html", "text"]
