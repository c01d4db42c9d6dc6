"""Trimming and validation of manually entered text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, lit, trim

# Unicode White_Space characters plus the four separator control characters U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

WORD_CHARACTERS = r"\p{L}\p{N}_"

# Symbols and whole-word keywords that suggest a pasted SQL fragment.
UNSAFE_SQL_SYMBOLS = ("--", ";", "'", '"')
UNSAFE_SQL_KEYWORDS = ("drop", "select", "insert", "update", "delete", "union")

_UNSAFE_KEYWORD_PATTERN = f"(?<![{WORD_CHARACTERS}])(?iu:{'|'.join(UNSAFE_SQL_KEYWORDS)})(?![{WORD_CHARACTERS}])"
_UNSAFE_PATTERN = "|".join((*UNSAFE_SQL_SYMBOLS, _UNSAFE_KEYWORD_PATTERN))
_MARKUP_PATTERN = r"<[^<>\n]*+>"


def strip(text: Column | str) -> Column:
    """Remove Unicode whitespace from both ends. Spark's ``trim`` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def is_unsafe(text: Column) -> Column:
    """Check for SQL symbols or whole keywords: ``drop-off`` matches, ``reunion`` does not."""
    return text.rlike(_UNSAFE_PATTERN)


def has_markup(text: Column) -> Column:
    """Check whether the text contains a ``<`` followed by a ``>`` on the same line."""
    return text.rlike(_MARKUP_PATTERN)
