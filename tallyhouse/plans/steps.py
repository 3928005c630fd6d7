"""Individual cleaning and loading steps, each run in isolation on a full source table.

They show the effect of each step on real data and serve as usage examples for the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.periods import TABLE_PERIOD_PATTERN, parse_period
from tallyhouse.functions.text import to_snake_case_header
from tallyhouse.operators import (
    aliases,
    columns,
    constraints,
    joins,
    keys,
    reshape,
    rows,
)
from tallyhouse.plans.dimensions import build_alias_table, party_dimension
from tallyhouse.plans.facts import LOAD_ORDER, read_facts
from tallyhouse.plans.incremental import append_with_ids
from tallyhouse.plans.indicators import DEFAULT_ZONE, unpivot_unemployment
from tallyhouse.plans.layouts import (
    ELECTION_TYPES,
    MUNICIPAL,
    PRESIDENTIAL,
    vote_label,
    with_layout,
)
from tallyhouse.plans.lines import (
    MUNICIPAL_COUNT_COLUMNS,
    STATION_KEY,
    clean_municipal_lines,
    explode_columns,
    with_station_code,
)
from tallyhouse.plans.schema import CANDIDATES, MUNICIPAL_RESULTS, PARTIES
from tallyhouse.plans.warehouse import WarehouseLoad, open_warehouse, table_builders
from tallyhouse.sinks.csv_files import export_csv
from tallyhouse.sources.seed import read_seed
from tallyhouse.sources.tables import read_table
from tallyhouse.sources.typed import read_csv_text
from tallyhouse.storage.scratch import new_scratch_folder

_ORIGIN_COLUMNS = ("fichier", "ville", "annee", "tour", "publie_le")
_LARGE_COLUMNS = ("geo_point_2d", "geo_shape", "colonnes")
_ZONE_COLUMNS = ("ze2020", "libze2020")


def register_with_search_keys(spark: SparkSession, source: str) -> DataFrame:
    """Read the manually maintained register from Parquet or JSON and add the uppercased label as `search_key`."""
    return read_seed(spark, source, "candidate_entries").withColumn(
        "search_key", F.upper("libelle")
    )


def turnout_columns(spark: SparkSession, source: str) -> DataFrame:
    """Drop the geometry and candidate columns from the presidential lines."""
    return columns.project_columns(
        read_table(spark, source, "presidential_lines"), drop=_LARGE_COLUMNS
    )


def crime_in_warehouse_terms(spark: SparkSession, source: str) -> DataFrame:
    """Rename the quarter column of the crime series to match the warehouse schema."""
    crime = read_table(spark, source, "crime_rates")
    return columns.rename_columns(crime, {"trimestre": "num_trimestre"})


def first_quarter_unemployment(spark: SparkSession, source: str) -> DataFrame:
    """Select each zone's first-quarter columns, to compare years without seasonal effects."""
    wide = rows.nans_to_nulls(read_table(spark, source, "unemployment_wide"))
    return columns.select_columns_by_rule(
        wide, columns.match_containing("_t1"), _ZONE_COLUMNS
    )


def register_with_popularity(spark: SparkSession, source: str) -> DataFrame:
    """Add a typed null `popularite` column to the register, as the load does for every candidate."""
    entries = read_seed(spark, source, "candidate_entries")
    return columns.add_literal_columns(entries, {"popularite": (None, "double")})


def zone_unemployment(
    spark: SparkSession, source: str, zone: str = DEFAULT_ZONE
) -> DataFrame:
    """Return quarterly unemployment for the zone whose name exactly matches `zone`."""
    wide = read_table(spark, source, "unemployment_wide")
    return unpivot_unemployment(rows.filter_equals(wide, "libze2020", zone))


def repaired_stations(spark: SparkSession, source: str) -> DataFrame:
    """Remove undecodable characters from each municipal line's station text."""
    return rows.repair_text(
        read_table(spark, source, "municipal_lines").select("line_id", "bureau")
    )


def trimmed_stations(spark: SparkSession, source: str) -> DataFrame:
    """Repair and then trim each municipal line's station text."""
    return rows.trim_text(repaired_stations(spark, source))


def lines_with_turnout(spark: SparkSession, source: str) -> DataFrame:
    """Return the presidential lines that have a station or at least one turnout value."""
    lines = turnout_columns(spark, source)
    return rows.drop_empty_rows(
        lines, columns.match_denylist(["line_id", *_ORIGIN_COLUMNS])(lines.columns)
    )


def complete_entries(spark: SparkSession, source: str) -> DataFrame:
    """Return the register entries that have a first name, last name and party."""
    return rows.drop_incomplete_rows(read_seed(spark, source, "candidate_entries"))


def attributable_results(spark: SparkSession, source: str) -> DataFrame:
    """Return the stored results with a non-null candidate, year and round."""
    results = read_table(spark, source, "stored_results")
    return rows.drop_null_keys(results, ["candidat_id", "annee", "num_tour"])


def distinct_poverty_rates(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate the poverty series."""
    return rows.dedupe_rows(read_table(spark, source, "poverty_rates"))


def registered_people(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct people in the register, each with their first entry number."""
    entries = read_seed(spark, source, "candidate_entries")
    return rows.get_distinct_members(entries, ["prenom", "nom"], "entry_no")


def cleaning_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count the lines kept and removed by cleaning, per municipal file."""
    lines = read_table(spark, source, "municipal_lines")
    return rows.audit_row_counts(lines, clean_municipal_lines(lines), "fichier")


def voters_by_method(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot presidential voter counts to one row per line and counting method (ballots or signatures)."""
    return reshape.unpivot_by_prefix(
        turnout_columns(spark, source), ["line_id"], "votants_"
    )


def municipal_counts(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot municipal turnout counts to one row per line and count, excluding the descriptive columns."""
    lines = rows.nans_to_nulls(read_table(spark, source, "municipal_lines"))
    return reshape.unpivot_by_exclusion(
        lines, ["line_id"], [*_ORIGIN_COLUMNS, "bureau", *_LARGE_COLUMNS]
    )


def ballots_by_kind(spark: SparkSession, source: str) -> DataFrame:
    """Unpivot each line's valid, blank and spoilt ballot counts. Municipal lines have no blank count."""
    return rows.union_batches(
        reshape.unpivot_by_allowlist(
            lines, ["scrutin", "line_id"], ["exprimes", "blancs", "nuls"]
        )
        for lines in _read_lines_by_election_type(spark, source)
    )


def _read_lines_by_election_type(spark: SparkSession, source: str) -> list[DataFrame]:
    tables = {
        election.scrutin: read_table(spark, source, election.lines)
        for election in ELECTION_TYPES
    }
    return [
        columns.add_literal_columns(
            rows.nans_to_nulls(lines), {"scrutin": (scrutin, "string")}
        )
        for scrutin, lines in tables.items()
    ]


def all_result_lines(spark: SparkSession, source: str) -> DataFrame:
    """Union the publication metadata of the lines of both election types, keeping duplicates."""
    common_columns = ["scrutin", "line_id", *_ORIGIN_COLUMNS, "bureau"]
    return rows.union_batches(
        lines.select(*common_columns)
        for lines in _read_lines_by_election_type(spark, source)
    )


def unemployment_periods(spark: SparkSession, source: str) -> DataFrame:
    """Parse each unemployment cell's period label into a year and quarter."""
    cells = reshape.unpivot_by_exclusion(
        read_table(spark, source, "unemployment_wide"), _ZONE_COLUMNS, []
    )
    period = F.lower("label")
    year, quarter = parse_period(period, TABLE_PERIOD_PATTERN)
    return cells.select(
        *_ZONE_COLUMNS,
        period.alias("period"),
        year.alias("annee"),
        quarter.alias("num_trimestre"),
    )


def presidential_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return each presidential cell's header with the normalized lookup key used by the load."""
    cells = explode_columns(read_table(spark, source, "presidential_lines"))
    cells_with_layout = with_layout(
        cells.withColumn("scrutin", F.lit(PRESIDENTIAL.scrutin))
    )
    return cells_with_layout.select(
        "line_id", "col_no", "colonne", vote_label("colonne").alias("label")
    )


def resolved_municipal_headers(spark: SparkSession, source: str) -> DataFrame:
    """Resolve each municipal cell's header to a candidate, or null if unmatched."""
    cells = explode_columns(read_table(spark, source, "municipal_lines"))
    headers = cells.select(
        "line_id", "col_no", "colonne", to_snake_case_header("colonne").alias("label")
    )
    return aliases.resolve_aliases(
        headers, "label", build_alias_table(spark, source)
    ).drop("label")


def results_with_lists(spark: SparkSession, source: str) -> DataFrame:
    """Inner join the stored results to the register to add the ballot label and party."""
    results = read_table(spark, source, "stored_results")
    entries = read_seed(spark, source, "candidate_entries")
    return joins.join_inner_dimension(
        results, entries, "candidat_id", "entry_no", ["libelle", "parti"]
    )


def register_with_party_ids(spark: SparkSession, source: str) -> DataFrame:
    """Look up the party id for each register entry, or null if unmatched."""
    parties = party_dimension(read_table(spark, source, "party_labels"))
    entries = read_seed(spark, source, "candidate_entries")
    return joins.lookup_foreign_key(
        entries, "parti", parties, "nom_parti", "parti_politique_id"
    )


def numbered_stations(spark: SparkSession, source: str) -> DataFrame:
    """Assign surrogate keys to the presidential polling stations, ordered by town and code."""
    lines = with_station_code(read_table(spark, source, "presidential_lines"))
    return keys.add_surrogate_key(lines.select(*STATION_KEY).distinct(), STATION_KEY)


def results_with_ids_filled(spark: SparkSession, source: str) -> DataFrame:
    """Backfill null ids in the stored results, continuing from the current maximum id."""
    results = read_table(spark, source, "stored_results")
    without_ids = results.filter("id IS NULL").drop("id")
    backfilled = keys.add_surrogate_key_after_max(
        without_ids, without_ids.columns, results
    )
    return rows.union_batches([rows.drop_null_keys(results, ["id"]), backfilled])


def municipal_counts_as_integers(spark: SparkSession, source: str) -> DataFrame:
    """Cast municipal turnout counts, which arrive as values like `230.0`, to integers or null."""
    schema = ", ".join(
        ["line_id bigint", *(f"{name} int" for name in MUNICIPAL_COUNT_COLUMNS)]
    )
    lines = read_table(spark, source, "municipal_lines")
    return constraints.conform_to_schema(lines, schema, strict=False)


def exported_results(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the stored results as Excel-compatible CSV and read them back."""
    results = read_table(spark, source, "stored_results")
    folder = target or new_scratch_folder(spark)
    export_csv(results, folder, byte_order_mark=True)
    return constraints.conform_to_schema(read_csv_text(spark, folder), results.schema)


def appended_results(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Append all municipal facts to the existing results, continuing their id sequence."""
    store = open_warehouse(spark, source, target)
    facts = read_facts(spark, source, MUNICIPAL)
    return append_with_ids(store, MUNICIPAL_RESULTS.name, facts, LOAD_ORDER)


def refreshed_results(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Fully refresh the municipal results, candidates and parties in a single validated load."""
    store = open_warehouse(spark, source, target)
    builders = table_builders(spark, source)
    with WarehouseLoad(store) as load:
        load.prepare(
            {
                spec.name: builders[spec.name]
                for spec in (PARTIES, CANDIDATES, MUNICIPAL_RESULTS)
            }
        )
        load.publish()
    return store.read(MUNICIPAL_RESULTS.name)
