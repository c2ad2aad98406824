"""Runs of small made-up texts against a search through all stretches."""

import random

import numpy as np
import pytest

from relaytide.llm.periodic_runs import find_in_words, find_periodic_runs, lyndon_lengths


def search(words, shortest, repeats):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length = end - start
            if length >= max(shortest, repeats * period) and not any(
                    all(words[i] == words[i + q] for i in range(start, end - q)) for q in range(1, period)):
                found.append((start, length, period))
            start = max(start + 1, end - period + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def periodic_text(rng, letters):
    words = []
    while len(words) < rng.randrange(120):
        unit = [b"w%d" % rng.randrange(letters) for _ in range(rng.randint(1, 9))]
        words += (unit * rng.randint(1, 12))[:rng.randint(1, 60)]
    return words


@pytest.mark.parametrize("shortest, repeats", [(24, 3), (6, 3), (4, 2), (10, 4)])
def test_runs_match_a_search_of_all_stretches(shortest, repeats):
    rng = random.Random(shortest)
    for n in range(400):
        words = periodic_text(rng, rng.randint(1, 6))
        assert find_in_words(words, shortest, repeats) == search(words, shortest, repeats), words


def test_lyndon_words():
    rng = random.Random(5)
    for _ in range(300):
        text = [rng.randrange(3) for _ in range(rng.randrange(25))]
        ends = [next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text)) for i in range(len(text))]
        assert lyndon_lengths(text) == [end - i for i, end in enumerate(ends)]


def test_texts(spark):
    beat = "a b " * 12 + "c"
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t", "x"), (4, "one two  three", "x"), (5, "v " + beat + " " + "é " * 30, "x"), (5, beat, "x"),
            (6, "w " * 300_000, "x"), (7, "y" * 1_000_000, "x")]
    found, name = find_periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, found string"))
    assert found.columns == ["doc_id", "text", "found", name]
    got = [(r["doc_id"], [tuple(x) for x in r[name]["runs"]], r[name]["strongest"] and tuple(r[name]["strongest"]), r[name]["collapsed"])
           for r in found.orderBy("doc_id", "text").collect()]
    assert got == [
        (1, [], None, ""), (2, [], None, ""), (3, [], None, ""), (4, [], None, "one two three"),
        (5, [(0, 24, 2)], (0, 24, 2), "a b c"), (5, [(1, 24, 2), (26, 30, 1)], (26, 30, 1), "v a b c é"),
        (6, [(0, 300_000, 1)], (0, 300_000, 1), "w"), (7, [], None, "y" * 1_000_000)]
    assert find_periodic_runs(spark.createDataFrame([], "text string"))[0].count() == 0


def test_time_grows_with_the_text():
    rng = np.random.default_rng(1)
    words = [b"%d" % x for x in rng.integers(0, 2, 50_000)]
    assert all(length >= 3 * period for _, length, period in find_in_words(words * 3)) and (0, 150_000, 50_000) in find_in_words(words * 3)
