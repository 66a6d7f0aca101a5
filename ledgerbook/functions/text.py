"""Text cleaning for extract values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\r\x0b\x0c\u00a0"


def blank_to_null(c: Column) -> Column:
    """Trim white space at both ends; an empty result becomes NULL."""
    t = F.btrim(c, F.lit(WHITE_SPACE))
    return F.when(t == "", F.lit(None)).otherwise(t)


def strip_trailing_commas(c: Column) -> Column:
    """Remove stray commas that end a value (``',,'`` becomes empty)."""
    return F.regexp_replace(F.btrim(c, F.lit(WHITE_SPACE)), ",+$", "")


def clean_text(c: Column, trailing_commas: bool = False) -> Column:
    if trailing_commas:
        c = strip_trailing_commas(c)
    return blank_to_null(c)


def char_length(c: Column) -> Column:
    """Length in Unicode characters."""
    return F.char_length(c)
