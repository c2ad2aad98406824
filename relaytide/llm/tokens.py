"""Token counts of whole texts by a given tokenizer file."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from relaytide.llm.text import fresh

BATCH_BYTES = 1 << 20
CACHED_BYTES = 100_000_000
PIECE_OVERHEAD = 120  # of a cached piece beside its text


class PieceLengths(dict):
    """Token counts of pieces without white space, kept for the life of a Python worker."""

    def __init__(self, path: str):
        super().__init__()
        self.bytes = 0
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def learn(self, pieces: Iterable[bytes]) -> None:
        """Encode pieces in batches of about a megabyte, whatever their number, and keep only the lengths."""
        batch, size = [], 0
        for piece in pieces:
            batch.append(piece)
            size += len(piece)
            if size >= BATCH_BYTES:
                self._encode(batch)
                batch, size = [], 0
        self._encode(batch)

    def _encode(self, batch: list[bytes]) -> None:
        encoded = self.tokenizer.encode_batch_fast([p.decode() for p in batch], add_special_tokens=False)
        self.update(zip(batch, map(len, encoded)))
        self.bytes += sum(map(len, batch)) + PIECE_OVERHEAD * len(batch)

    def trim(self) -> None:
        """Forget all pieces once they take much memory."""
        if self.bytes > CACHED_BYTES:
            self.clear()
            self.bytes = 0


@lru_cache(maxsize=2)
def _lengths(path: str) -> PieceLengths:
    return PieceLengths(path)


def token_count(text: Column, tokenizer: str) -> Column:
    """Tokens of each whole text, without added begin or end tokens; a null text has none.

    ``tokenizer`` is the path of a tokenizer file (JSON) that every executor can read. The tokenizer must drop
    white space, so that no token spans it: texts are cut there, and a piece that recurs is encoded once.
    """
    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        known = _lengths(tokenizer)
        known.trim()
        split = [t.encode().split() if t else [] for t in texts]  # on ASCII white space
        known.learn({p for pieces in split for p in pieces}.difference(known))
        return pd.Series([sum(map(known.__getitem__, pieces)) for pieces in split], dtype="int64")
    return count(text)


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with a column of token counts (see :func:`token_count`), and that column's name."""
    name = fresh(docs, "n_tokens")
    return docs.withColumn(name, token_count(F.col(text), tokenizer)), name
