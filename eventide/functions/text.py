"""String helpers with the tokenizing rules of the upstream producers.

The producers split text with Java's ``String.split``: leading and inner empty
tokens are kept, trailing empty tokens are dropped, an empty string gives one
empty token and a string made only of delimiters gives none.  Spark's ``split``
keeps trailing empty tokens, so :func:`split_keep_leading` trims them first.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# In these patterns ``\z`` is the end of the text; ``$`` would also match before a last line break.
# Java's Character.isWhitespace, which counts tab and U+3000 as blank.
JAVA_BLANK = r"^\p{javaWhitespace}*\z"
JAVA_NON_BLANK = r"[^\p{javaWhitespace}]"
# An optionally signed run of decimal digits, nothing else (no padding).
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DIGITS = r"^[0-9]+\z"


def split_keep_leading(col: Column, delimiter: str) -> Column:
    """Split ``col`` on a literal ``delimiter`` the way ``String.split`` does."""
    d = "\t" if delimiter == "\t" else re.escape(delimiter)
    stripped = F.regexp_replace(col, rf"(?:{d})+\z", "")
    return (
        F.when(col.isNull(), F.lit(None).cast("array<string>"))
        .when(col == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, d, -1))
    )


def is_blank(col: Column) -> Column:
    """True for an empty or whitespace-only string, null for null."""
    return col.rlike(JAVA_BLANK)


def has_text(col: Column) -> Column:
    """True when ``col`` holds at least one non-whitespace character."""
    return F.coalesce(col.rlike(JAVA_NON_BLANK), F.lit(False))


def strict_long(col: Column, signed: bool = True) -> Column:
    """Parse plain decimal digits to bigint; null for padding, junk or overflow."""
    pattern = SIGNED_DIGITS if signed else DIGITS
    return F.when(col.rlike(pattern), col.try_cast("bigint"))


def strict_int(col: Column, signed: bool = True) -> Column:
    """Like :func:`strict_long` for a 32-bit integer."""
    pattern = SIGNED_DIGITS if signed else DIGITS
    return F.when(col.rlike(pattern), col.try_cast("int"))
