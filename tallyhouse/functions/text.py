"""Column expressions for repairing, trimming and normalising text."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, including no-break spaces, plus the four ASCII separator control characters.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
REPLACEMENT_CHARACTER = "\ufffd"

# Strings that represent a missing value in source files.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "nan", "NaN", "None")


def trim_space(text: Column | str) -> Column:
    """Strip all kinds of whitespace from both ends; Spark's `trim` strips only U+0020.

    The full trim is slow, so it is skipped in the common case of visible ASCII at both ends.
    """
    text = F.col(text) if isinstance(text, str) else text
    last_byte = F.substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(is_trimmed, text).otherwise(F.btrim(text, F.lit(WHITESPACE_CHARS)))


def drop_replacements(text: Column | str) -> Column:
    """Remove the replacement characters (U+FFFD) that a decoder substitutes for invalid bytes."""
    return F.replace(text, F.lit(REPLACEMENT_CHARACTER))


def repair(text: Column | str) -> Column:
    """Remove invalid UTF-8 bytes and replacement characters. Mojibake is left unchanged."""
    return drop_replacements(F.make_valid_utf8(text))


def null_if_missing(
    text: Column, null_markers: Collection[str] = NULL_MARKERS
) -> Column:
    return F.when(~text.isin(*null_markers), text)


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def spaces_to_underscores(text: Column | str) -> Column:
    return F.replace(text, F.lit(" "), F.lit("_"))


def underscores_to_spaces(text: Column | str) -> Column:
    return F.replace(text, F.lit("_"), F.lit(" "))


def normal_header(text: Column | str) -> Column:
    """Trim and lowercase a column name, preserving accents and punctuation."""
    return F.lower(trim_space(text))


def to_snake_case_header(text: Column | str) -> Column:
    """Normalise a column name and replace each space with an underscore."""
    return spaces_to_underscores(normal_header(text))
