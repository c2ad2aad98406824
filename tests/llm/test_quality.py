import random
import re
from collections import Counter

from pyspark.sql import functions as F

from relaytide.llm.quality import filter_quality, judge

BLANK = r"[\x20\x09-\x0D]"


def expected(text):
    """Every count by plain loops over the text."""
    text = text or ""
    words = [w for w in re.split(BLANK + "+", text) if w]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = set()
    for i, w in enumerate(windows):
        if windows.count(w) > 1:
            inside.update(range(i, i + 8))
    lines = [x for x in text.split("\n") if re.sub(BLANK, "", x)]
    failed = len(words) < 20 or 100 * len(inside) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside), failed)


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h a b c d e f g h", "x " * 40, "é𝄞 ü ß " * 9 + "\x1c\x85"]
    for size in (7, 8, 9, 15, 16, 17, 30, 60, 200):
        for vocabulary in (1, 2, 3, 50):
            texts.append("".join(rng.choice([f"w{rng.randrange(vocabulary)}", "#", "a|b"]) + rng.choice([" ", " ", "\n", "\r\n"]) for _ in range(size)))
    part = " ".join(f"p{i}" for i in range(12))
    return texts + [f"{part} x y {part}\n{part}\n\n{part}", f"{part} " + " ".join(f"q{i}" for i in range(90)) + f" {part}"]


def test_counts_match_plain_loops(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, None, "s") for i, t in enumerate(texts)], "id int, text string, lang string, source string")
    judged, name = judge(docs)
    assert judged.count() == len(texts)
    for row in judged.select("id", f"{name}.*").collect():
        got = tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"))
        assert got == expected(texts[row["id"]]), texts[row["id"]]
        assert not (row["base_failed"] and row["kept"])


def test_limits_follow_the_group(spark):
    """A share of symbols that is usual for one source is far outside the range of another."""
    rng = random.Random(4)

    def text(share):
        return " ".join(("#" if rng.random() < share else "") + f"word{rng.randrange(10**6)}" for _ in range(60))
    rows = [(i, text(0.0), "en", "prose") for i in range(300)] + [(300 + i, text(0.9), "en", "code") for i in range(300)]
    rows += [(1000, text(1.0).replace("#", "####"), "en", "prose"), (1001, text(0.9), "en", "code")]
    docs = spark.createDataFrame(rows, "id int, text string, lang string, source string").withColumn("quality", F.lit(1))
    kept = filter_quality(docs)
    assert kept.columns == docs.columns
    assert {r["id"] for r in kept.select("id").collect()} == {r[0] for r in rows} - {1000}


def test_small_groups_keep_their_own_shape(spark):
    """Clean documents stay whatever the number of rows of their group, and odd ones don't."""
    rng = random.Random(7)

    def text(symbols, length):
        return " ".join("#" * symbols + "".join(rng.choices("abcdefghij", k=length)) for _ in range(60))
    rows = [("prose", "en", "web", text(0, 5)) for _ in range(600)]
    for n in (3, 10, 60, 199, 200, 201):
        rows += [("code", "en", f"code-{n}", text(2, 5)) for _ in range(n)]
        rows += [("unspaced", f"lang-{n}", "web", text(0, 25 + i % 5)) for i in range(n)]
        if n > 3:
            rows += [("odd", "en", f"code-{n}", text(40, 5)), ("odd", f"lang-{n}", "web", text(0, 400))]
    docs = spark.createDataFrame(rows, "kind string, lang string, source string, text string")
    kept = {(r["kind"], r["lang"], r["source"]): r["count"] for r in filter_quality(docs).groupBy("kind", "lang", "source").count().collect()}
    assert kept == Counter(r[:3] for r in rows if r[0] != "odd")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "id int, text string, lang string, source string")
    assert filter_quality(docs).count() == 0
