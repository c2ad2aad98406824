"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of ASCII letters and digits or of any characters beyond ASCII; A-Z count as a-z.
# In UTF-8 every byte of a character beyond ASCII is 128 or more, so the table works on bytes.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """The lower-cased words of a text as UTF-8; a null text has none."""
    return [] if text is None else text.encode().translate(_WORD_BYTES).split()


def fresh(df: DataFrame, name: str) -> str:
    """``name``, lengthened until the table has no such column, so that working columns never clash."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often the expression names it."""
    return F.transform(F.array(value), use)[0]


def bucket(key: Column, modulus: int) -> Column:
    """CRC-32 of the key's text modulo ``modulus``: a split into folds that any tool can repeat."""
    return F.crc32(key.cast("string").cast("binary")) % modulus
