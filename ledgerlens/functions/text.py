"""Cleaning of text that records are matched on."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# the characters that Unicode counts as white space
WHITE_SPACE = "".join(map(chr, [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                0x202F, 0x205F, 0x3000]))


def clean_text(col: Column | str) -> Column:
    """Text without Unicode white space at its ends, in lower case whatever the locale."""
    return F.lower(F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITE_SPACE)))


def prefixed_id(col: Column | str, prefix: str) -> Column:
    """The number in an id such as `p:42`. NULL unless the id is exactly the prefix and
    then digits 0-9 that fit a 64-bit integer."""
    text = F.col(col) if isinstance(col, str) else col
    digits = F.substr(text, F.lit(len(prefix) + 1))
    return F.when(F.startswith(text, F.lit(prefix)) & digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint"))
