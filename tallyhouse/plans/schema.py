"""Warehouse schema: two result tables → candidates → parties, plus the quarterly indicators."""

from __future__ import annotations

from tallyhouse.operators.constraints import TableSpec

_RESULT_COLUMNS = "id bigint, nom string, prenom string, nb_voix int, num_tour int, annee int, candidat_id bigint"

PARTIES = TableSpec("parti_politique", "id int, nom_parti string, bord string")
CANDIDATES = TableSpec(
    "candidat",
    "id bigint, nom string, prenom string, parti_politique_id int, popularite double",
    {"parti_politique_id": PARTIES.name},
)
INDICATORS = TableSpec(
    "donnees_villes",
    "id bigint, ville string, num_trimestre int, annee int, taux_chomage double, "
    "revenu_median double, taux_pauvrete double, taux_criminalite double",
)
PRESIDENTIAL_RESULTS = TableSpec(
    "resultats_presidentielles", _RESULT_COLUMNS, {"candidat_id": CANDIDATES.name}
)
MUNICIPAL_RESULTS = TableSpec(
    "resultats_municipales", _RESULT_COLUMNS, {"candidat_id": CANDIDATES.name}
)

# In foreign key dependency order: parent tables before child tables.
WAREHOUSE_TABLES = (
    PARTIES,
    CANDIDATES,
    INDICATORS,
    PRESIDENTIAL_RESULTS,
    MUNICIPAL_RESULTS,
)
RESULT_TABLES = (PRESIDENTIAL_RESULTS, MUNICIPAL_RESULTS)
