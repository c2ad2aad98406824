"""Secrets in text, found with SQL expressions: credential patterns and strings of high entropy."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaytide.llm.text import fresh, let

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# These two take whole runs, so the least length can stand in the pattern.
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Character classes of candidates: what marks the class, and the entropy (bits per character) that some
# window must reach. Random text reaches about 3.3 and 4.0 bits in 20 characters.
CLASSES = [
    (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    (r"^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z])", 3.75),
    (r"^(?=.*[0-9])(?=.*[A-Za-z])[A-Za-z0-9]+$", 3.6),
]
# Strings that look random but are public or made to be seen.
ALLOWED = [
    "(?i)example|sample|dummy|placeholder|changeme",
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "^sha(256|384|512)-",
]
# A string with three slashes may be a path. Names in a path are short or made of words and numbers, while a
# random string changes between lower case, upper case and digits at almost every character.
SLASHES = "(?:/[^/]*){3}"
SHORT_NAME = 11
RUN = "[A-Z]?[a-z]+|[A-Z]+|[0-9]+"
RUN_LENGTH = 2.5
KINDS = ("assign", "access", "hex", "entropy")
MASK = "[secret]"


def _sums(values: Column) -> Column:
    """0 and the running sums of a short array."""
    return F.aggregate(values, F.array(F.lit(0).cast("bigint")),
                       lambda sums, v: F.concat(sums, F.array(F.element_at(sums, -1) + v)))


def _offsets(values: Column, block: int = 256) -> Column:
    """The sum of all earlier values at each place, block by block so that long arrays stay cheap."""
    def placed(blocks: Column) -> Column:
        heads = _sums(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("bigint"), lambda s, v: s + v)))
        return F.flatten(F.transform(F.arrays_zip(blocks.alias("b"), F.slice(heads, 1, F.size(blocks)).alias("h")),
                                     lambda x: F.transform(F.slice(_sums(x["b"]), 1, F.size(x["b"])),
                                                           lambda v: v + x["h"])))
    return let(values, lambda v: let(
        F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / block).cast("int")),
                    lambda i: F.slice(v, i * block + 1, block)), placed))


def _found(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right: ``start``, ``end`` (exclusive, code points) and ``value``."""
    def spans(hits: Column) -> Column:
        steps = F.zip_with(F.split(text, pattern), hits,
                           lambda gap, hit: F.struct(F.length(gap).cast("bigint").alias("gap"), hit.alias("value"),
                                                     F.coalesce(F.length(hit), F.lit(0)).cast("bigint").alias("n")))
        return let(F.slice(steps, 1, F.size(hits)), lambda s: F.zip_with(
            s, _offsets(F.transform(s, lambda x: x["gap"] + x["n"])),
            lambda x, at: F.struct((at + x["gap"]).alias("start"), (at + x["gap"] + x["n"]).alias("end"),
                                   x["value"].alias("value"))))
    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.when(text.rlike(pattern), let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)).otherwise(none)


def _weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def _peak_entropy(piece: Column) -> Column:
    """Greatest entropy of any 20-character window: each step updates the two counts that change."""
    def count(part: Column, char: Column) -> Column:
        return F.length(part) - F.length(F.replace(part, char, F.lit("")))

    def slide(state: Column, i: Column) -> Column:
        rest, out, new = piece.substr(i + 1, F.lit(WINDOW - 1)), piece.substr(i, F.lit(1)), piece.substr(i + WINDOW, F.lit(1))
        left, joined = count(rest, out), count(rest, new)
        total = state["now"] - _weight(left + 1) + _weight(left) - _weight(joined) + _weight(joined + 1)
        return let(total, lambda t: F.struct(t.alias("now"), F.least(state["least"], t).alias("least")))

    first = piece.substr(F.lit(1), F.lit(WINDOW))
    start = F.aggregate(F.array_distinct(F.split(first, "")), F.lit(0.0),
                        lambda s, c: s + F.when(c != "", _weight(count(first, c))).otherwise(0.0))
    steps = F.when(F.length(piece) > WINDOW, F.sequence(F.lit(1), F.length(piece) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    least = F.aggregate(steps, let(start, lambda s: F.struct(s.alias("now"), s.alias("least"))), slide)["least"]
    return F.lit(math.log2(WINDOW)) - least / WINDOW


def _is_dense(value: Column) -> Column:
    """Whether some window of a string reaches the entropy that marks random text of its character class."""
    limit = F.lit(None).cast("double")
    for pattern, bits in reversed(CLASSES):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    # Long strings are cut into pieces that overlap by a window, so that each piece is cheap to index.
    cut = F.lit(r"(.{1,236})(?=(.{0,19}))")
    pieces = F.filter(F.zip_with(F.regexp_extract_all(value, cut, F.lit(1)), F.regexp_extract_all(value, cut, F.lit(2)),
                                 lambda a, b: F.concat(a, b)), lambda p: F.length(p) >= WINDOW)
    return let(limit, lambda bits: bits.isNotNull() & F.exists(pieces, lambda p: _peak_entropy(p) >= bits))


def is_random(value: Column) -> Column:
    """Whether a candidate string has a window as random as a generated secret and isn't on the allow-list.

    A string is judged as a whole and by its parts between separators, since a name before a secret
    (``auth_key=``, ``sk-``) changes the character class. A path is judged by its parts alone.
    """
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    names = F.split(value, "/")
    path = value.rlike(SLASHES) & F.forall(names, lambda p: (F.length(p) <= SHORT_NAME) | (F.length(p) >= WINDOW) | (
        F.length(p) >= RUN_LENGTH * F.regexp_count(p, F.lit(RUN))))
    parts = F.concat(F.when(path, names).otherwise(F.array(value)), F.split(value, "[+/_=-]+"))
    parts = F.filter(F.array_distinct(parts), lambda p: F.length(p) >= WINDOW)
    return ~allowed & F.exists(parts, _is_dense)


def secret_spans(text: Column) -> Column:
    """Spans (``start``, ``kind``, ``end``; kind is an index into :data:`KINDS`) sorted by start, then kind.

    Positions count code points and ends are exclusive. A null text has no spans.
    """
    def tagged(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    def scan(t: Column) -> Column:
        # A short value is dropped only after it was matched, since it uses up the text it stands in.
        assigned = F.filter(_found(t, ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 6)
        random = F.filter(_found(t, CANDIDATE), lambda s: is_random(s["value"]))
        return F.array_sort(F.concat(tagged(assigned, 0), tagged(_found(t, ACCESS), 1), tagged(_found(t, HEX), 2), tagged(random, 3)))
    return let(F.coalesce(text, F.lit("")), scan)


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one array column of spans (see :func:`secret_spans`) and that column's name."""
    name = fresh(docs, "secrets")
    return docs.withColumn(name, secret_spans(F.col(text))), name


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``[secret]``; rows and other columns stay as they are.

    The key before an assigned value stays readable. Null texts stay null.
    """
    masked = F.regexp_replace(F.col(text), r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)[A-Za-z0-9+/_.=-]{6,}""", "$1" + MASK.replace("[", r"\["))
    masked = F.regexp_replace(F.regexp_replace(masked, ACCESS, MASK), HEX, MASK)

    def strings(t: Column) -> Column:
        hits = F.transform(F.regexp_extract_all(t, F.lit(CANDIDATE), F.lit(0)), lambda v: F.when(is_random(v), MASK).otherwise(v))
        return F.array_join(F.flatten(F.zip_with(F.split(t, CANDIDATE), hits, lambda gap, hit: F.array(gap, F.coalesce(hit, F.lit(""))))), "")
    return docs.withColumn(text, let(masked, lambda t: F.when(t.rlike(CANDIDATE), strings(t)).otherwise(t)))
