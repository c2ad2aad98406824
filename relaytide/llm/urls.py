"""Allow and block rules for web addresses, found through an index of their rarest words."""

from __future__ import annotations

import json
import re
import string
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaytide.llm.text import fresh, let

ALLOW, BLOCK = "allow", "block"
WORD = "[0-9a-z]+"
# A word of a rule counts for the index only if every fitting address has it as a whole word.
WHOLE_WORD = re.compile(r"(?<![*0-9a-z])[0-9a-z]+(?=[^*0-9a-z])")
BORDER = r"(?:(?<![0-9A-Za-z])|(?![0-9A-Za-z]))"
ENTRY = "array<array<struct<word string, expression string, site int, size int, text string, verdict string>>>"


@dataclass(frozen=True)
class UrlRule:
    """A rule for addresses, written as host and path; it fits every address that starts so.

    ``net/`` fits the host ``net`` and all its subdomains, ``example.net/en/`` only their paths below ``/en/``.
    ``*`` stands for any characters but a slash and ``^`` for the border of a word. A rule that starts with ``*``
    is a pattern: it decides only where no other rule fits. Of several fitting rules the longest text wins, then
    the last in the order of their texts.
    """

    text: str
    verdict: str

    @property
    def is_site(self) -> bool:
        return not self.text.startswith("*")

    @property
    def expression(self) -> str:
        body = "".join({"*": "[^/]*", "^": BORDER}.get(c) or re.escape(c) for c in self.text)
        return r"\A" + (r"(?:[^/]*\.)?" if self.is_site else "") + body

    @property
    def words(self) -> list[str]:
        return WHOLE_WORD.findall(_lower(self.text))


SITES = [UrlRule("net/", BLOCK), UrlRule("example.net/en/", ALLOW), UrlRule("example.com/de/", BLOCK), UrlRule("org/fr/", ALLOW)]
# Words in host names of sites whose text is of no use for training: adult content, gambling, drugs, advertising, spam.
UNWANTED = ("adult porn sex xxx escort casino poker bet bets betting gambling jackpot lottery pills viagra cialis pharmacy "
            "ads adserver doubleclick spam warez torrent").split()
DEFAULT_RULES = SITES + [UrlRule(f"*^{word}^", BLOCK) for word in UNWANTED]


def _lower(text: str) -> str:
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://``: the host up to ``/``, ``?`` or ``#``, A-Z as a-z, and the path up to ``?`` or ``#``.

    Both are empty for null and for text without ``://``.
    """
    rest = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^?#]*)", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A[^/]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, r"(?s)/.*", 0)


def _words(address: Column) -> Column:
    """The distinct words of an address, and an empty one for rules that have no word of their own."""
    lower = F.translate(address, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_union(F.array(F.lit("")), F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)))


def index_rules(addresses: DataFrame, address: Column, rules: list[UrlRule]) -> list[list[dict]]:
    """Buckets of rules, each under the word of it that the fewest addresses have.

    The words of all addresses are counted, but only those that rules have leave the tasks.
    """
    wanted = sorted({word for rule in rules for word in rule.words})
    counted = addresses.select(F.explode(_words(address)).alias("word")).where(F.col("word").isin(wanted)).groupBy("word").count()
    uses = {row["word"]: row["count"] for row in counted.collect()} if wanted else {}
    buckets: list[list[dict]] = [[] for _ in range(2 * len(rules) + 1)]
    for rule in rules:
        word = min(rule.words, key=lambda w: (uses.get(w, 0), w), default="")
        buckets[crc32(word.encode()) % len(buckets)].append({
            "word": word, "expression": rule.expression, "site": int(rule.is_site), "size": len(rule.text),
            "text": rule.text, "verdict": rule.verdict})
    return buckets


def filter_urls(pages: DataFrame, rules: list[UrlRule] | None = None, url: str = "url") -> tuple[DataFrame, str]:
    """``pages`` with a struct column about each address, and that column's name.

    Its fields: ``host``, ``path``; ``rule`` (the deciding rule's text, null if none that names a site fits);
    ``pattern`` (the deciding pattern's text, else null); ``verdict``. Where nothing fits, and for null, empty and
    malformed addresses, the verdict is ``allow``. Repeated rows are judged one by one; nothing is shuffled.

    The rules travel with every task, so they must fit in its memory (about 300 bytes each). An address is compared
    only with rules that are indexed under one of its words.
    """
    rules = DEFAULT_RULES if rules is None else rules
    host, path = host_and_path(F.col(url))
    index = index_rules(pages, F.concat(host, path), rules)
    buckets = F.from_json(F.lit(json.dumps(index)), ENTRY)

    def judge(parts: Column) -> Column:
        address = F.concat(parts["host"], parts["path"])
        candidates = F.flatten(F.transform(_words(address), lambda word: F.filter(
            F.get(buckets, (F.crc32(word.cast("binary")) % len(index)).cast("int")), lambda rule: rule["word"] == word)))
        fitting = F.filter(candidates, lambda rule: F.regexp_like(address, rule["expression"]))
        best = F.array_max(F.transform(fitting, lambda rule: F.struct(*[rule[c].alias(c) for c in ("site", "size", "text", "verdict")])))
        return let(best, lambda b: F.struct(
            parts["host"].alias("host"), parts["path"].alias("path"), F.when(b["site"] == 1, b["text"]).alias("rule"),
            F.when(b["site"] == 0, b["text"]).alias("pattern"), F.coalesce(b["verdict"], F.lit(ALLOW)).alias("verdict")))

    name = fresh(pages, "judged")
    return pages.withColumn(name, let(F.struct(host.alias("host"), path.alias("path")), judge)), name
