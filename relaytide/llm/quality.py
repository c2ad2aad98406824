"""Quality rules whose limits adapt to each language and source.

Every document is measured with SQL expressions. Quantile sketches of the measures, kept per language and
source and merged per language and over all rows, give the limits; a document far outside the usual range of
its own group is rejected, so no cutoff is tuned by hand for one language or one site.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaytide.llm.text import fresh, let

SPACE = r"[\x20\x09-\x0D]+"
SYMBOL = "[#*$%&|<>]"
WINDOW = 8
# Each shape is compared with its group's quartiles; the number is the least spread assumed, so that a group
# of nearly equal documents doesn't reject small differences.
SHAPES = {"word_length": 0.5, "symbol_share": 0.02, "repeated_lines": 0.02, "repeated_words": 0.02}
FENCE = 8.0
BROADCAST_GROUPS = 100_000


def _repeated_starts(keys: Column) -> Column:
    """Sorted 0-based positions of the keys that occur at least twice."""
    def marked(ranked: Column) -> Column:
        follows = F.zip_with(ranked, F.slice(ranked, 2, F.greatest(F.size(ranked), F.lit(1))),
                             lambda a, b: F.struct(a.k.alias("k"), a.i.alias("i"), (a.k == b.k).alias("again")))
        before = F.concat(F.array(F.lit(None).cast("struct<k:bigint,i:int>")), ranked)
        return F.zip_with(follows, before, lambda a, b: F.when(a.again | (a.k == b.k), a.i))
    ranked = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("k"), i.alias("i"))))
    return F.sort_array(F.filter(let(ranked, marked), lambda i: i.isNotNull()))


def _covered(starts: Column) -> Column:
    """Words covered by windows that begin at the sorted ``starts``."""
    gaps = F.zip_with(starts, F.slice(starts, 2, F.greatest(F.size(starts), F.lit(1))),
                      lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
    return F.aggregate(gaps, F.lit(0).cast("bigint"), lambda total, gap: total + F.coalesce(gap, F.lit(0)))


def _window_keys(words: Column) -> Column:
    """A 64-bit hash for each window of eight words, doubled up from single words by way of pairs and fours."""
    def doubled(keys: Column, step: int) -> Column:
        return let(keys, lambda k: F.zip_with(F.slice(k, 1, F.size(k) - step), F.slice(k, step + 1, F.size(k)),
                                              lambda a, b: F.xxhash64(a, b)))
    return doubled(doubled(doubled(F.transform(words, lambda w: F.xxhash64(w)), 1), 2), 4)


def _repeat_words(words: Column) -> Column:
    """Words inside windows of eight that the text holds at least twice (windows compared by 64-bit hash)."""
    repeats = let(_window_keys(words), lambda k: F.when(
        F.size(F.array_distinct(k)) < F.size(k), let(_repeated_starts(k), _covered)))
    return F.when(F.size(words) > WINDOW, F.coalesce(repeats, F.lit(0))).otherwise(0).cast("bigint")


def measures(text: Column) -> Column:
    """A struct of counts over one whole text; a null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))

    def counted(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        of_words = let(F.array_remove(F.split(t, SPACE), ""), lambda w: F.struct(
            F.size(w).cast("bigint").alias("n"), _repeat_words(w).alias("repeated")))
        of_lines = let(lines, lambda x: F.struct(
            F.size(x).cast("bigint").alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("again")))
        return F.struct(
            of_words.alias("words"), of_lines.alias("lines"),
            (F.length(t) - F.regexp_count(t, F.lit(SPACE[:-1]))).cast("bigint").alias("word_chars"),
            F.regexp_count(t, F.lit(SYMBOL)).cast("bigint").alias("n_symbols"))
    return let(let(text, counted), lambda m: F.struct(
        m.words.n.alias("n_words"), m.word_chars.alias("word_chars"), m.n_symbols.alias("n_symbols"),
        m.lines.again.alias("n_dup_lines"), m.words.repeated.alias("n_repeat_words"),
        ((m.words.n < 20) | (100 * m.words.repeated > 30 * m.words.n)).alias("base_failed"),
        F.when(m.words.n > 0, F.struct(
            (m.word_chars / m.words.n).alias("word_length"), (m.n_symbols / m.word_chars).alias("symbol_share"),
            (m.lines.again / m.lines.n).alias("repeated_lines"),
            (m.words.repeated / m.words.n).alias("repeated_words"))).alias("shape")))


def adaptive_limits(measured: DataFrame, quality: str, lang: str, source: str) -> DataFrame:
    """Per language and source: the range (``low``, ``high``) of each shape that counts as usual there.

    The range of a group of n documents is n parts its own and one part its language's, which is blended with
    that of all rows in the same way. So a group's own shape counts from its first document on, and no number
    of rows changes the rule. Ranges come from merged sketches; the documents are read once.
    """
    sketches = measured.where(F.col(quality)["shape"].isNotNull()).groupBy(
        F.col(lang).alias("lang"), F.col(source).alias("source")).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.kll_sketch_agg_double(F.col(quality)["shape"][s]).alias(s) for s in SHAPES]).checkpoint()

    def merged(*by: str) -> DataFrame:
        return sketches.groupBy(*by).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(s).alias(s) for s in SHAPES])

    def ranges(df: DataFrame, name: str) -> DataFrame:
        def fence(s: str) -> Column:
            return let(F.kll_sketch_get_quantile_double(F.col(s), F.array(F.lit(0.25), F.lit(0.75))), lambda q: F.struct(
                (q[0] - FENCE * F.greatest(q[1] - q[0], F.lit(SHAPES[s]))).alias("low"),
                (q[1] + FENCE * F.greatest(q[1] - q[0], F.lit(SHAPES[s]))).alias("high")))
        keys = [c for c in ("lang", "source") if c in df.columns]
        return df.select(*keys, F.col("n").alias(f"{name}_n"), F.struct(*[fence(s).alias(s) for s in SHAPES]).alias(name))

    def blended(own: str, parent: str) -> Column:
        n, own, parent = F.col(f"{own}_n"), F.col(own), F.col(parent)
        return F.struct(*[F.struct(*[((n * own[s][end] + parent[s][end]) / (n + 1)).alias(end) for end in ("low", "high")]).alias(s)
                          for s in SHAPES])

    by_lang = ranges(merged("lang"), "of_lang").withColumnRenamed("lang", "of").crossJoin(
        F.broadcast(ranges(merged(), "of_all"))).withColumn("of_lang", blended("of_lang", "of_all"))  # of_all is a single row
    return ranges(sketches, "own").join(by_lang, F.col("lang").eqNullSafe(F.col("of")), "left").select(
        "lang", "source", blended("own", "of_lang").alias("limits"))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
          keep_text: bool = True) -> tuple[DataFrame, str]:
    """``docs`` with one struct column of measures and the verdict ``kept``, and that column's name.

    A document is kept when it passes the fixed rules (20 words or more, at most 30 % of words in repeated
    windows) and every shape lies inside its group's range. Null and empty texts have no words and fail; null
    languages and sources form groups of their own; repeated rows are judged alike; an empty table stays
    empty. All other columns pass through. ``keep_text=False`` drops the text once it is measured.
    """
    quality = fresh(docs, "quality")
    measured = docs.withColumn(quality, measures(F.col(text)))
    measured = (measured if keep_text else measured.drop(text)).checkpoint()
    limits = adaptive_limits(measured, quality, lang, source).checkpoint()
    if limits.count() <= BROADCAST_GROUPS:
        limits = F.broadcast(limits)
    names = {c: fresh(measured, c) for c in ("limit_lang", "limit_source", "limits")}
    limits = limits.toDF(*names.values())
    joined = measured.join(limits, F.col(lang).eqNullSafe(F.col(names["limit_lang"]))
                           & F.col(source).eqNullSafe(F.col(names["limit_source"])), "left")
    q, limit = F.col(quality), F.col(names["limits"])
    usual = F.lit(True)
    for s in SHAPES:
        usual = usual & q["shape"][s].between(limit[s]["low"], limit[s]["high"])
    verdict = ~q["base_failed"] & F.coalesce(usual, F.lit(False))
    return joined.withColumn(quality, q.withField("kept", verdict)).drop(*names.values()), quality


def filter_quality(docs: DataFrame, **columns: str) -> DataFrame:
    """The rows of ``docs`` that pass the rules of :func:`judge`, with their columns unchanged."""
    judged, quality = judge(docs, **columns)
    return judged.where(F.col(quality)["kept"]).select(*docs.columns)
