"""Parsing and formatting of delimited text whose delimiter and column count vary by row.

Spark's CSV reader needs one dialect and one schema per scan, and silently truncates records with
extra fields. These expressions let a single scan handle files of any layout.

Records end at LF, CRLF or CR, and empty lines are skipped. A field that starts with a double
quote extends to its closing quote, with `""` as an escaped quote; any other quote is literal.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The supported delimiters by name, in order of preference.
DELIMITERS = {"semicolon": ";", "comma": ",", "tab": "\t", "pipe": "|"}

NO_HEADER = "no header"
UNCLOSED_QUOTE = "unclosed quote"
TOO_MANY_FIELDS = "a record has more fields than the header"

# `~` is a placeholder for the delimiter. All quantifiers are possessive, so matching takes linear
# time and constant stack space regardless of field or file length.
_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^~\r\n]*+'
_RECORD_PATTERN = rf"(?=[^\r\n]){_FIELD_PATTERN}(?:[~]{_FIELD_PATTERN})*+"


def _build_pattern(template: str | Column, delimiter: Column) -> Column:
    return F.replace(F.lit(template), F.lit("~"), delimiter)


def semicolon_or_comma(text: Column) -> Column:
    """Return a semicolon if it splits the header, else a comma. Column names often contain commas."""
    is_semicolon_delimited = text.rlike(
        rf"\A[\r\n]*+{_FIELD_PATTERN}~".replace("~", ";")
    )
    return F.when(is_semicolon_delimited, ";").otherwise(",")


def sniff_delimiter(text: Column) -> Column:
    """Return the most frequent delimiter outside quotes in the first line, defaulting to a comma."""
    unquoted_header = F.regexp_replace(
        F.regexp_extract(text, r"[^\r\n]+", 0), '"[^"]*"?', ""
    )
    matches = F.regexp_extract_all(
        unquoted_header, F.lit(f"[{''.join(DELIMITERS.values())}]"), 0
    )
    candidates = F.transform(
        F.lit(list(DELIMITERS.values())),
        lambda delimiter, position: F.struct(
            F.size(F.filter(matches, lambda match: match == delimiter)).alias("count"),
            (-position).alias("preference"),
            delimiter.alias("mark"),
        ),
    )
    best = F.array_max(F.filter(candidates, lambda candidate: candidate["count"] > 0))
    return F.coalesce(best["mark"], F.lit(","))


def first_record(text: Column, delimiter: Column) -> Column:
    return F.regexp_substr(text, _build_pattern(_RECORD_PATTERN, delimiter))


def has_complete_first_field(text: Column) -> Column:
    """Check whether a file's leading complete lines are enough to detect its delimiter."""
    return text.rlike(rf'\A[\r\n]*+(?:"{_QUOTED_CONTENT_PATTERN}"|[^"])')


def extract_record_remainder(text: Column, delimiter: Column) -> Column:
    """Return the rest of the record from text that starts inside quotes, or null if it is incomplete."""
    remainder_pattern = (
        rf'\A{_QUOTED_CONTENT_PATTERN}"[^~\r\n]*+(?:[~]{_FIELD_PATTERN})*+(?![^\r\n])'
    )
    return F.regexp_substr(text, _build_pattern(remainder_pattern, delimiter))


def split_records(text: Column, delimiter: Column) -> Column:
    """Split well-formed text into raw records, header first."""
    return F.regexp_extract_all(text, _build_pattern(_RECORD_PATTERN, delimiter), 0)


def _unquote(field: Column) -> Column:
    content, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def split_fields(record: Column, delimiter: Column) -> Column:
    """Split a record into fields, removing enclosing quotes but preserving whitespace."""
    raw_fields = F.regexp_extract_all(
        F.concat(delimiter, record), _build_pattern(f"[~]({_FIELD_PATTERN})", delimiter)
    )
    plain_fields = F.split(record, _build_pattern(r"\~", delimiter))
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        plain_fields
    )


def _is_well_formed(
    text: Column, delimiter: Column, field_quantifier: Column
) -> Column:
    prefix = F.lit(rf"\A(?:{_FIELD_PATTERN}(?:[~]{_FIELD_PATTERN})")
    suffix = F.lit(r"(?:[\r\n]++|\z))*+\z")
    return F.regexp_like(
        text, _build_pattern(F.concat(prefix, field_quantifier, suffix), delimiter)
    )


def ends_inside_quotes(text: Column, delimiter: Column) -> Column:
    return text.contains('"') & ~_is_well_formed(text, delimiter, F.lit("*+"))


def find_format_error(text: Column, delimiter: Column, width: Column) -> Column:
    """Return the reason the text is not a valid table of `width` columns, or null if it is valid."""
    field_quantifier = F.format_string("{0,%d}+", F.greatest(width - 1, F.lit(0)))
    return (
        F.when(~text.rlike(r"[^\r\n]"), NO_HEADER)
        .when(_is_well_formed(text, delimiter, field_quantifier), F.lit(None))
        .when(ends_inside_quotes(text, delimiter), UNCLOSED_QUOTE)
        .otherwise(TOO_MANY_FIELDS)
    )


def quote_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting it only when necessary."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    needs_quotes = reduce(or_, map(value.contains, '",\r\n'), value == "")
    return F.when(needs_quotes, quoted).otherwise(value)


def join_fields(values: Column) -> Column:
    """Format an array of values as a comma-separated record, writing nulls as empty fields."""
    return F.array_join(F.transform(values, quote_field), ",", "")
