"""Tests for the CLI commands, using synthetic input files for a single town."""

from __future__ import annotations

import json
import shutil

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import JOBS
from tallyhouse.storage.store import TableStore
from tests.comparing import assert_matches_reference_sql, assert_rows_equal
from tests.made_up import build_xls, build_xlsx, write_folder

RAW_FILES = {
    "labels.csv": 'bloc;signification;note\nAUBE;Aurore;"a; b"\nVAL;Cèdre;\nAUBE;Aurore;\n'.encode(
        "cp1252"
    ),
    "zones.xlsx": build_xlsx(
        ["LIBZE2020", "2019-T4", "2020-T1"], ["Brux", "7.5", "8"], ["Gy", "1", "2"]
    ),
    "income.csv": b"ville, trimestre, annee, revenu_median\nBrux, 4, 2019, 21000\nBrux, 1, 2026, 9",
    "outdated labels.csv": b"bloc;signification\nRIVE;Autrefois",
    "p12.xls": build_xls(
        ["Bureaux", "Inscrits", "Ed Roy", "Nobody"], ["01", 9, 4.0, 1]
    ),
    "p17.csv": "Bureau,NB_VOIX_ÉD_ROY\n01,5\n02,5\n".encode(),
    "m14.csv": "Bureaux;CAP, ENFIN;CŒUR VIF;AUTRE\n01;230.0;0.0;1\n02;12.0;;2\n".encode(
        "utf-8-sig"
    ),
}
REFERENCE_TABLES = {
    "candidate_entries": [
        {"libelle": "Éd Roy", "prenom": "Éd", "nom": "Roy", "parti": "Cèdre"},
        {"libelle": "CAP, ENFIN", "prenom": "Su", "nom": "Ze", "parti": "Aurore"},
        {"libelle": "CŒUR VIF", "prenom": "Li", "nom": "D'Or"},
    ],
    "alias_overrides": [{"variante": "ED ROY", "cible": "ÉD ROY"}],
    "source_manifest": [
        {"fichier": file_stem, "role": role, "requis": True}
        for file_stem, role in [
            ("labels", "nuances"),
            ("zones", "taux_chomage"),
            ("income", "revenu_median"),
        ]
    ],
    "election_manifest": [
        {"fichier": "p12", "scrutin": "presidentielle", "annee": 2012, "tour": 1},
        {"fichier": "gone", "scrutin": "presidentielle", "annee": 2012, "tour": 2},
        {"fichier": "p17", "scrutin": "presidentielle", "annee": 2017, "tour": 2},
        {"fichier": "m14", "scrutin": "municipale", "annee": 2014, "tour": 1}
        | {"listes": ["cœur_vif", "cap,_enfin"]},
    ],
}
EXPECTED_TABLES = {
    "parti_politique": [(1, "Aurore", "AUBE"), (2, "Cèdre", "VAL")],
    "candidat": [
        (1, "Roy", "Éd", 2, None),
        (2, "Ze", "Su", 1, None),
        (3, "D'Or", "Li", None, None),
    ],
    "donnees_villes": [
        (1, "Brux", 4, 2019, 7.5, 21000.0, None, None),
        (2, "Brux", 1, 2020, 8.0, None, None, None),
    ],
    "resultats_presidentielles": [
        (1, "Roy", "Éd", 4, 1, 2012, 1),
        (2, "Roy", "Éd", 5, 2, 2017, 1),
        (3, "Roy", "Éd", 5, 2, 2017, 1),
    ],
    "resultats_municipales": [
        (1, "D'Or", "Li", 0, 1, 2014, 3),
        (2, "D'Or", "Li", None, 1, 2014, 3),
        (3, "Ze", "Su", 230, 1, 2014, 2),
        (4, "Ze", "Su", 12, 1, 2014, 2),
    ],
    "dropped_columns": [
        ("presidentielle", 2012, 1, "nobody", "unresolved", 1, 1, 1),
        ("municipale", 2014, 1, "autre", "not_selected", 1, 2, 3),
    ],
}


def test_clean_and_load_builds_all_tables_from_raw_files(spark, tmp_path, capsys):
    raw_dir = write_folder(tmp_path / "raw", RAW_FILES)
    reference_dir = write_folder(
        tmp_path / "lists",
        {f"{n}.json": json.dumps(v).encode() for n, v in REFERENCE_TABLES.items()},
    )
    store_dir = str(tmp_path / "warehouse")
    main(
        [
            "clean-and-load",
            raw_dir,
            str(tmp_path / "clean"),
            reference_dir,
            store_dir,
            "--zone",
            "Brux",
        ]
    )
    assert "missing" in capsys.readouterr().out
    for table, rows in EXPECTED_TABLES.items():
        assert_rows_equal(TableStore(spark, store_dir).read(table), rows)

    main(["export", store_dir, "parti_politique", str(tmp_path / "export")])
    (part_file,) = (tmp_path / "export").glob("*.csv")
    assert (
        part_file.read_text("utf-8-sig")
        == "id,nom_parti,bord\n1,Aurore,AUBE\n2,Cèdre,VAL\n"
    )


def test_running_and_listing_jobs(spark, small, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["run", "municipal_winners", small, "--save", str(tmp_path / "out")])
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "out")), "municipal_winners", small
    )
    with pytest.raises(SystemExit, match="--save"):
        main(["run", "municipal_winners", small, "--target", str(tmp_path)])


def test_stream_once_processes_available_files(spark, small, tmp_path):
    input_dir = write_folder(tmp_path / "inbox", {})
    store_dir = str(tmp_path / "store")
    for name in ("first", "again"):
        shutil.copyfile(
            f"{small}/municipal_lines.parquet", f"{input_dir}/{name}.parquet"
        )
        main(
            [
                "stream",
                "municipal-facts",
                input_dir,
                store_dir,
                "--lists",
                small,
                "--once",
            ]
        )
    assert_matches_reference_sql(
        TableStore(spark, store_dir).read("vote_facts"),
        "streamed_municipal_facts",
        small,
    )


@pytest.mark.parametrize(
    "absent, named, complaint",
    [
        ("zones.xlsx", False, "no file gives taux_chomage"),
        ("income.csv", False, "no file gives revenu_median"),
        ("income.csv", True, "income is missing"),
        ("labels.csv", True, "no file gives nuances"),
    ],
)
def test_missing_required_file_leaves_warehouse_unchanged(
    spark, tmp_path, absent, named, complaint
):
    raw_dir = write_folder(
        tmp_path / "raw",
        {name: data for name, data in RAW_FILES.items() if name != absent},
    )
    reference_files = {
        f"{n}.json": json.dumps(v).encode()
        for n, v in REFERENCE_TABLES.items()
        if named or n != "source_manifest"
    }
    store = TableStore(spark, str(tmp_path / "warehouse"))
    store.replace("parti_politique", spark.range(3))
    before = store.tables()
    with pytest.raises(FileNotFoundError, match=complaint):
        main(
            [
                "clean-and-load",
                raw_dir,
                str(tmp_path / "clean"),
                write_folder(tmp_path / "lists", reference_files),
                store.root,
            ]
        )
    assert store.tables() == before
