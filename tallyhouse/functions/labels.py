"""Search keys for ballot labels and polling stations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import (
    WHITESPACE_CHARS,
    underscores_to_spaces,
    trim_space,
)

# In the prefixed layout, vote columns are named `nb_voix_<first name>_<last name>`.
VOTE_PREFIX = "nb_voix_"


def normalize_label(header: Column | str, prefix: str | None = None) -> Column:
    """Convert a header to its uppercase search key.

    If `prefix` is given, first remove all its occurrences and replace underscores with spaces.
    """
    if prefix is None:
        return F.upper(header)
    return F.upper(underscores_to_spaces(F.replace(header, F.lit(prefix))))


def normalize_list_name(header: Column | str) -> Column:
    """Trim and uppercase a list name and replace underscores with spaces. Accents are preserved."""
    return underscores_to_spaces(F.upper(trim_space(header)))


def strip_vote_prefix(label: Column) -> Column:
    """Convert an uppercase label from the prefixed layout to the plain one; leave others unchanged."""
    name = underscores_to_spaces(F.substr(label, F.lit(len(VOTE_PREFIX) + 1)))
    return F.when(label.startswith(VOTE_PREFIX.upper()), name).otherwise(label)


def extract_station_code(station_label: Column | str) -> Column:
    """Return the first sequence of ASCII digits, keeping leading zeros, or null if there is none."""
    return F.regexp_substr(station_label, F.lit("[0-9]+"))


def extract_station_name(station_label: Column | str) -> Column:
    """Return the trimmed, uppercase text after the first ` - `, or an empty string if there is none."""
    return F.upper(
        F.btrim(
            F.regexp_extract(station_label, "(?s) - (.*)", 1), F.lit(WHITESPACE_CHARS)
        )
    )
