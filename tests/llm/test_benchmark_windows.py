"""The lookup of benchmark windows, on made-up words."""

import random

from relaytide.llm.decontamination import BenchmarkWindows


def test_few_windows_of_a_large_benchmark_are_looked_up():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(2000)]
    items = [(str(i), " ".join(rng.choices(vocabulary, k=200))) for i in range(300)]
    leak = items[7][1].split()[20:45]
    shard = [" ".join(rng.choices(vocabulary, k=300)), " ".join(["before", *leak, "after"]), ""]
    windows = BenchmarkWindows(items)
    texts = [windows.encode(t) for t in shard]
    assert len(windows.first) == 300 * 191
    assert len(windows._possible(texts[1].astype("i8"))) == len(leak) - 9
    spans, found, longest = windows.search(texts)
    assert spans == [[], [(1, 1 + len(leak))], []] and found == [set(), {"7"}, set()] and longest == [0, len(leak), 0]


def test_short_items_and_an_empty_benchmark():
    for items, spans in (([], []), ([("a", "")], []), ([("a", "one"), ("b", "two one")], [(0, 1), (2, 4)])):
        windows = BenchmarkWindows(items)
        assert windows.search([windows.encode("one three two one")])[0] == [spans]
