"""Layouts of wide result files: rules for selecting vote columns and deriving their candidate labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.labels import VOTE_PREFIX, normalize_label
from tallyhouse.functions.text import to_snake_case_header
from tallyhouse.operators.constraints import TableSpec
from tallyhouse.plans.schema import MUNICIPAL_RESULTS, PRESIDENTIAL_RESULTS

# The layout determines the vote columns: all non-station columns (PLAIN), columns with the vote
# prefix (PREFIXED), or columns listed in the manifest (LISTED).
PLAIN = "plain"
PREFIXED = "prefixed"
LISTED = "listed"
PREFIXED_LAYOUT_YEAR = 2017

# Station metadata and turnout columns in presidential files.
STATION_COLUMNS = (
    "bureau vote",
    "bureaux",
    "bureau",
    "nom bureau vote",
    "circonscription",
    "inscrits",
    "abstentions",
    "votants_urne",
    "votants_emarg",
    "blancs",
    "nuls",
    "exprimes",
    "geo shape",
    "geo_point_2d",
)

# Additional turnout columns in municipal files.
MUNICIPAL_TURNOUT_COLUMNS = ("votants", "enveloppes", "exprimés", "procurations")


@dataclass(frozen=True)
class ElectionType:
    """Configuration for an election type: manifest name, source table, result table and layouts."""

    scrutin: str
    lines: str
    results: TableSpec
    layouts: tuple[str, ...]


PRESIDENTIAL = ElectionType(
    "presidentielle", "presidential_lines", PRESIDENTIAL_RESULTS, (PLAIN, PREFIXED)
)
MUNICIPAL = ElectionType("municipale", "municipal_lines", MUNICIPAL_RESULTS, (LISTED,))
ELECTION_TYPES = (PRESIDENTIAL, MUNICIPAL)


def with_layout(manifest: DataFrame) -> DataFrame:
    """Filter to known election types and add a `layout` column derived from `scrutin` and `annee`."""
    layout = (
        F.when(F.col("scrutin") == MUNICIPAL.scrutin, LISTED)
        .when(F.col("annee") == PREFIXED_LAYOUT_YEAR, PREFIXED)
        .otherwise(PLAIN)
    )
    supported = manifest.filter(
        F.col("scrutin").isin([election.scrutin for election in ELECTION_TYPES])
    )
    return supported.withColumn("layout", layout)


def vote_label(header_col: str) -> Column:
    """Normalize a vote column header into a lookup key according to the row's `layout`."""
    return (
        F.when(
            F.col("layout") == LISTED, normalize_label(to_snake_case_header(header_col))
        )
        .when(F.col("layout") == PREFIXED, normalize_label(header_col, VOTE_PREFIX))
        .otherwise(normalize_label(header_col))
    )


def is_vote_column(header_col: str) -> Column:
    """Check whether the row's `layout` and `listes` select the column for loading. Treat null as false."""
    return (
        F.when(
            F.col("layout") == LISTED,
            F.array_contains("listes", to_snake_case_header(header_col)),
        )
        .when(F.col("layout") == PREFIXED, F.col(header_col).startswith(VOTE_PREFIX))
        .otherwise(True)
    )


def load_rank(header_col: str) -> Column:
    """Return a vote column's load order: its position in `listes` for the LISTED layout, else `col_no`."""
    list_position = F.array_position("listes", to_snake_case_header(header_col)).cast(
        "int"
    )
    return F.when(F.col("layout") == LISTED, list_position).otherwise(F.col("col_no"))
