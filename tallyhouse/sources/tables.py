"""Schemas and reader for the source tables, each a Parquet file or folder named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_LINE_ORIGIN_DDL = (
    "line_id bigint, fichier string, ville string, annee int, tour int, publie_le timestamp, "
    "bureau string"
)
_QUARTER_KEY_DDL = "ville string, trimestre int, annee int"

# `unemployment_wide` gains a column every quarter, so its schema is merged from all its files.
SCHEMAS = {
    "presidential_lines": (
        f"{_LINE_ORIGIN_DDL}, circonscription int, inscrits int, abstentions int, votants_urne int, "
        "votants_emarg int, blancs int, nuls int, exprimes int, geo_point_2d string, "
        "geo_shape string, colonnes array<struct<colonne: string, valeur: int>>"
    ),
    "municipal_lines": (
        f"{_LINE_ORIGIN_DDL}, inscrits double, votants double, enveloppes double, nuls double, "
        "exprimes double, procurations double, "
        "colonnes array<struct<colonne: string, valeur: double>>"
    ),
    "raw_files": "file_path string, modified_at timestamp, file_bytes binary",
    "legacy_files": "file_path string, modified_at timestamp, file_bytes binary, charset string",
    "source_manifest": "source_no bigint, fichier string, role string, requis boolean",
    "election_manifest": (
        "load_no bigint, fichier string, scrutin string, ville string, annee int, tour int, "
        "col_bureau string, listes array<string>"
    ),
    "party_labels": (
        "line_no bigint, type_nuance string, bloc string, libelle_nuance string, "
        "signification string, commentaires string"
    ),
    "candidate_entries": "entry_no bigint, libelle string, prenom string, nom string, parti string",
    "alias_overrides": "override_no bigint, variante string, cible string",
    "crime_rates": f"{_QUARTER_KEY_DDL}, taux_criminalite double",
    "poverty_rates": f"{_QUARTER_KEY_DDL}, taux_pauvrete double",
    "median_incomes": f"{_QUARTER_KEY_DDL}, revenu_median int",
    "stored_results": (
        "id bigint, nom string, prenom string, nb_voix int, num_tour int, annee int, "
        "candidat_id bigint"
    ),
}


def table_path(source: str, name: str) -> str:
    return f"{source}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read a source table from the folder `source`. Raises if it is missing."""
    reader = (
        spark.read.schema(SCHEMAS[name])
        if name in SCHEMAS
        else spark.read.option("mergeSchema", True)
    )
    return reader.parquet(table_path(source, name))
