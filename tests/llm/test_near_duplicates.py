import random

import pytest

from relaytide.llm import near_duplicates
from relaytide.llm.near_duplicates import choose_bands, components, grams, join_similar, keep_one_each


def brute_classes(texts, threshold=0.8):
    """Least row of each row's connected component, comparing all pairs."""
    sets = [set(grams(t, 5).tolist()) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(texts)):
        for j in range(i):
            if (texts[i] or "") == (texts[j] or "") or sets[i] and sets[j] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(texts))]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: a family with ever more edits around one origin, copies, chains of edits and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    origin = rng.choices(vocabulary, k=150)
    out = [" ".join(origin)] * 5
    for edits in (1, 2, 3, 4, 5, 6, 8, 10) * 12:
        changed = origin[:]
        for at in rng.sample(range(150), edits):
            changed[at] = rng.choice(vocabulary)
        out.append(" ".join(changed))
    chain = rng.choices(vocabulary, k=120)
    for _ in range(12):
        chain[rng.randrange(120)] = rng.choice(vocabulary)
        chain[rng.randrange(120)] = rng.choice(vocabulary)
        out.append(" ".join(chain))
    out += [" ".join(rng.choices(vocabulary, k=80)) for _ in range(40)]
    return out + [None, "", "...", "!!!", "one two", "One, two!", "one two three"]


def test_classes_match_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in join_similar(docs).collect()}
    want = brute_classes(texts)
    # Banding may miss a pair near the threshold once in a thousand; these texts have none such.
    assert [got[i] for i in range(len(texts))] == want


@pytest.mark.parametrize("block", [256, 7])
def test_links_match_all_pairs(spark, texts, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    distinct = {t or "": set(grams(t, 5).tolist()) for t in texts}
    want = {t: sum(t != u and len(a & b) >= 0.8 * len(a | b) > 0 for u, b in distinct.items()) for t, a in distinct.items()}
    for parts in (1, 5):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(parts)
        assert {r["doc_id"]: r["n_links"] for r in join_similar(docs).collect()} == {i: want[t or ""] for i, t in enumerate(texts)}


def test_a_long_text_does_not_split_other_classes(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_GRAMS", 1000)
    classes = spark.createDataFrame([(i, 0, 20) for i in range(20)] + [(i, 1, 2) for i in (20, 21)], "id long, class long, texts long")
    sets = spark.createDataFrame([(i, list(range(10 if i < 20 else 900))) for i in range(22)], "id long, grams array<bigint>")
    dealt = near_duplicates._deal(classes, sets).groupBy("class").agg({"blocks": "max"}).collect()
    assert {r["class"]: r["max(blocks)"] for r in dealt} == {0: 1, 1: 2}
    links = {r["id"]: r["links"] for r in near_duplicates.count_links(classes, sets).collect()}
    assert links == {i: 19 if i < 20 else 1 for i in range(22)}


def test_one_of_each_class_stays(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[0], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string")
    kept = keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(brute_classes(texts)))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert join_similar(docs).count() == 0
    assert keep_one_each(docs).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r["node"]: r["root"] for r in components(links).collect()} == {**{i: 0 for i in range(1, 41)}, 101: 100}


def test_band_choice_reaches_recall():
    bands, rows = choose_bands(0.8, 0.999)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.999
    assert bands * rows <= near_duplicates.MAX_HASHES
