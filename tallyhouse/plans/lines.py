"""Transformations for result lines, each holding one polling station's published counts for one round."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.labels import extract_station_code, extract_station_name
from tallyhouse.functions.numbers import nan_to_null, sum_or_zero
from tallyhouse.functions.text import REPLACEMENT_CHARACTER
from tallyhouse.operators.rows import (
    audit_row_counts,
    drop_empty_rows,
    get_latest_by_key,
    nans_to_nulls,
    repair_text,
    trim_text,
)
from tallyhouse.runtime import repartition_by_row_count
from tallyhouse.sources.tables import read_table
from tallyhouse.storage.store import TableStore

STATION_KEY = ("ville", "code")
ROUND_KEY = ("annee", "tour")
STATION_ROUND_KEY = (*STATION_KEY, *ROUND_KEY)
STATION_YEAR_KEY = (*STATION_KEY, "annee")

# Among lines for the same station and round, the one that sorts last by these columns supersedes the rest.
VERSION_ORDER = ("publie_le", "line_id")

MUNICIPAL_COUNT_COLUMNS = (
    "inscrits",
    "votants",
    "enveloppes",
    "nuls",
    "exprimes",
    "procurations",
)


def cells_per_line() -> Column:
    """Return the size of a line's `colonnes` array, counting a null or empty array as one."""
    return F.greatest(F.array_size("colonnes.valeur"), F.lit(1))


def count_cells(lines: DataFrame) -> int:
    """Sum `cells_per_line` over all lines."""
    return lines.agg(sum_or_zero(cells_per_line())).first()[0]


def deduplicate_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Select `line_id` and `columns`, deduplicated by `line_id`."""
    return lines.select("line_id", *columns).dropDuplicates(["line_id"])


def with_station_code(lines: DataFrame) -> DataFrame:
    """Filter to lines whose `bureau` contains a digit and add the extracted station `code`."""
    return lines.filter(F.col("bureau").rlike("[0-9]")).withColumn(
        "code", extract_station_code("bureau")
    )


def get_latest_lines(
    lines: DataFrame, *columns: str, size: int | None = None
) -> DataFrame:
    """Return the key and `columns` of the latest line for each station and round.

    If `size` is given, first repartition by `STATION_YEAR_KEY`, sizing for that many downstream rows.
    """
    keyed = with_station_code(lines).select(
        *dict.fromkeys([*STATION_ROUND_KEY, *VERSION_ORDER, *columns])
    )
    latest = get_latest_by_key(
        (
            keyed
            if size is None
            else repartition_by_row_count(keyed, size, *STATION_YEAR_KEY)
        ),
        STATION_ROUND_KEY,
        VERSION_ORDER,
    )
    return latest.select(*STATION_ROUND_KEY, *columns)


def explode_headers(lines: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per cell with `columns` and the header `colonne`. Other fields are pruned from the scan."""
    return lines.select(*columns, F.explode("colonnes.colonne").alias("colonne"))


def explode_columns(lines: DataFrame) -> DataFrame:
    """Explode `colonnes` into one (col_no, colonne, valeur) row per element. `col_no` is 1-based."""
    other_columns = [name for name in lines.columns if name != "colonnes"]
    exploded = lines.select(
        *other_columns, F.posexplode("colonnes").alias("_index", "_element")
    )
    return exploded.select(
        *other_columns, (F.col("_index") + 1).alias("col_no"), "_element.*"
    )


def clean_municipal_lines(lines: DataFrame) -> DataFrame:
    """Repair and trim the station text, drop blank lines, and deduplicate lines within each file.

    Each output line keeps the id and source metadata of its first occurrence. `n_copies` counts all occurrences.
    """
    cleaned_cells = F.transform(
        "colonnes",
        lambda e: F.struct(
            e["colonne"].alias("colonne"), nan_to_null(e["valeur"]).alias("valeur")
        ),
    )
    cleaned = nans_to_nulls(trim_text(repair_text(lines, ["bureau"]), ["bureau"]))
    cleaned = cleaned.withColumn("colonnes", cleaned_cells).withColumn(
        "_vote", F.array_max("colonnes.valeur")
    )
    first_occurrence = F.min_by(
        F.struct("line_id", "ville", "annee", "tour", "publie_le"), "line_id"
    )
    return (
        drop_empty_rows(cleaned, ["bureau", *MUNICIPAL_COUNT_COLUMNS, "_vote"])
        .groupBy("fichier", "bureau", *MUNICIPAL_COUNT_COLUMNS, "colonnes")
        .agg(first_occurrence.alias("_origin"), F.count("*").alias("n_copies"))
        .select("*", "_origin.*")
        .select(*lines.columns, "n_copies")
    )


def clean_result_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Clean the municipal result lines, treating each file independently.

    Writes the cleaned lines with all their columns, plus input and output row counts per file.
    """
    lines = read_table(spark, source, "municipal_lines")
    store = TableStore(spark, target)
    cleaned = store.stage("clean_municipal_lines", clean_municipal_lines(lines))
    counts = store.stage(
        "cleaning_counts", audit_row_counts(lines, store.load(cleaned), "fichier")
    )
    store.publish({"clean_municipal_lines": cleaned, "cleaning_counts": counts})
    return store.load(cleaned).select(
        "line_id", "fichier", "bureau", "inscrits", "exprimes", "n_copies"
    )


def build_station_name_history(lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive rounds in which a station kept its name."""
    name = F.col("name")
    named = get_latest_lines(lines, "bureau").withColumn(
        "name", extract_station_name("bureau")
    )
    valid_names = named.filter((name != "") & ~name.contains(REPLACEMENT_CHARACTER))
    # A station has one current line per round, so the window partitions stay small.
    window = Window.partitionBy(*STATION_KEY).orderBy(*ROUND_KEY)
    flagged = valid_names.withColumn(
        "_same", F.lag("name").over(window).eqNullSafe(name)
    )
    return flagged.filter("NOT _same").select(
        *STATION_KEY,
        F.row_number().over(window).alias("version"),
        "name",
        *[F.col(key_col).alias(f"from_{key_col}") for key_col in ROUND_KEY],
        *[
            F.lead(key_col).over(window).alias(f"until_{key_col}")
            for key_col in ROUND_KEY
        ],
    )


def station_name_history(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 station dimension, which tracks station names across elections."""
    versions = build_station_name_history(read_table(spark, source, "municipal_lines"))
    return TableStore(spark, target).replace("station_names", versions)
