"""Cleaning and matching of manually entered text.

*Strip* removes leading and trailing Unicode whitespace. *Trim* removes leading and trailing spaces only.
"""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, preserving nulls."""
    if isinstance(text, Column):
        return F.btrim(text, F.lit(WHITE_SPACE))
    # Fast path: nearly all stored codes are unpadded ASCII, and checking for that is four times cheaper than stripping.
    is_unpadded_ascii = f"{text} >= '!' AND length({text}) = octet_length({text}) AND substr({text}, -1) >= '!'"
    return F.expr(f"if({is_unpadded_ascii}, {text}, btrim({text}, '{WHITE_SPACE}'))")


def strip_to_null(text: ColumnOrName) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def strip_to_empty(text: ColumnOrName) -> Column:
    """Strip whitespace and convert nulls to empty strings."""
    return F.coalesce(strip(text), F.lit(""))


def ascii_upper(text: ColumnOrName) -> Column:
    """Convert ASCII letters to uppercase, leaving other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Return whether the text matches a regex, such as those built below."""
    return F.rlike(text, F.lit(pattern))


def contains_any_pattern(*words: str) -> str:
    """Build a case-insensitive regex matching text that contains any of the words."""
    return "(?iu:" + "|".join(map(re.escape, words)) + ")"


def contains_all_pattern(*words: str) -> str:
    """Build a case-insensitive regex matching text that contains all of the words, in any order."""
    return r"\A" + "".join(f"(?=(?s:.*){contains_any_pattern(word)})" for word in words)


def stripped_equals_pattern(word: str, ignore_case: bool = False) -> str:
    """Build a regex matching text that equals the word, ignoring leading and trailing whitespace."""
    word_pattern = contains_any_pattern(word) if ignore_case else re.escape(word)
    return rf"\A\p{{IsWhite_Space}}*{word_pattern}\p{{IsWhite_Space}}*\z"


def equals_pattern(word: str) -> str:
    """Build a regex matching text that equals the word exactly."""
    return rf"\A{re.escape(word)}\z"
