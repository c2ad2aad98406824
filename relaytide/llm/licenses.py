"""Licences named in texts: notice phrases, identifier tags and the licence expressions behind them."""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaytide.llm.text import fresh, words

NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "gnu lesser general public license": "lgpl",
    "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "bsd license": "bsd",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose with or without fee": "isc",
    "eclipse public license": "epl",
    "boost software license": "bsl",
    "zlib license": "zlib",
    "free and unencumbered software released into the public domain": "unlicense",
    "licensed under cc by": "cc-by",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"(?i)spdx-license-identifier:[ \t]*([^\r\n]*)")
TERM = re.compile(r"[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?|[()]")
# Start of the identifiers of licences that allow use without conditions on derived work.
PERMISSIVE = ("mit", "apache", "bsd", "isc", "zlib", "cc0", "cc-by", "unlicense", "0bsd", "boost", "bsl")
CONDITIONS = ("cc-by-nc", "cc-by-sa", "cc-by-nd")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def _permits(label: str) -> bool:
    return label.startswith(PERMISSIVE) and not label.startswith(CONDITIONS)


def evaluate(expression: str) -> tuple[frozenset[str], bool] | None:
    """Licences named in an expression and whether one can choose permissive terms; None if it is malformed.

    ``or`` leaves the choice, ``and`` binds to both sides, ``with`` adds an exception to its licence. The two
    stacks are those of the shunting-yard method: an operator is applied when a weaker one follows.
    """
    values: list[tuple[frozenset[str], bool]] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            choose = any if operator == "or" else all
            values.append((left[0] | right[0], choose((left[1], right[1]))))

    operand_next = True
    for term in map(str.lower, TERM.findall(expression)):
        if term == "(" and operand_next:
            operators.append(term)
        elif term == ")" and not operand_next and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif term in PRECEDENCE and not operand_next:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[term]:
                apply()
            operators.append(term)
            operand_next = True
        elif term not in PRECEDENCE and term not in "()" and operand_next:
            values.append((frozenset([term]), _permits(term)))
            operand_next = False
        else:
            return None
    if operand_next or "(" in operators:
        return None
    while operators:
        apply()
    return values[0]


def leading_expression(line: str) -> str:
    """The part of a line before two terms that no operator joins: there other text follows the expression.

    A small ``and`` or ``or`` just before that place belongs to the other text.
    """
    terms = TERM.findall(line)
    for at in range(1, len(terms)):
        before, term = terms[at - 1].lower(), terms[at].lower()
        if before not in PRECEDENCE and before != "(" and term not in PRECEDENCE and term != ")":
            while at > 2 and terms[at - 2] in PRECEDENCE:
                at -= 2
            return " ".join(terms[:at])
    return " ".join(terms)


@cache
def _phrases() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*NAMES, *NOTICES, TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan(text: str | None) -> tuple:
    """Words, places of licence names, the first and last of them, labels, score and permissiveness of a text."""
    found = words(text)
    line = f" {b' '.join(found).decode()} "
    starts, base, labels = [], set(), set()
    permits, tagged, score, word, at = True, False, 0.0, 0, 0
    for end, phrase in _phrases().iter(line):
        start = end - len(phrase) - 1
        # Longer phrases may end with a shorter one that began later, so counting can go back as well.
        word += line.count(" ", at, start) if start >= at else -line.count(" ", start, at)
        at = start
        if phrase in NAMES:
            starts.append(word)
            base.add(NAMES[phrase])
            permits &= _permits(NAMES[phrase])
            score = max(score, 0.6)
        elif phrase in NOTICES:
            labels.add(NOTICES[phrase])
            permits &= _permits(NOTICES[phrase])
            score = max(score, 0.8)
        else:
            tagged = True
    for value in filter(None, map(evaluate, map(leading_expression, EXPRESSION.findall(text) if tagged else ()))):
        labels |= value[0]
        permits &= value[1]
        score = 1.0
    labels |= base
    return (len(found), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score, permits if labels else None)


RESULT = ("n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
          "score double, permissive boolean")


def _scan(texts: pd.Series) -> pd.DataFrame:
    columns = [c.split()[0] for c in RESULT.split(", ")]
    found = pd.DataFrame([scan(t) for t in texts], columns=columns)
    return found.astype({"first_word": "Int64", "last_word": "Int64", "permissive": "boolean"})


def scan_licenses(docs: DataFrame, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one struct column about licences, and that column's name.

    The struct holds ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for licence
    names; ``labels`` with those of notices and identifier tags too; ``score`` (1 for a valid identifier tag,
    0.8 for a notice, 0.6 for a name, 0 for none); and ``permissive``, null where no licence is named. Null
    and empty texts have no words and no licence. Malformed expressions are passed over.
    """
    name = fresh(docs, "license")
    return docs.withColumn(name, F.pandas_udf(_scan, RESULT)(F.col(text))), name
