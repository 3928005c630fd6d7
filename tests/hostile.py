"""Synthetic edge-case source tables with many ties, nulls, duplicates and malformed records.

Values are sampled from low-cardinality sets, so most rows collide with another row.
"""

from __future__ import annotations

import random
from datetime import timedelta
from math import inf, nan
from pathlib import Path

from tests.made_up import (
    BASE_TIMESTAMP,
    build_xls,
    build_xlsx,
    write_raw_files,
    write_table,
)

NBSP = "\N{NO-BREAK SPACE}"
BROKEN = "\N{REPLACEMENT CHARACTER}"

TOWNS = ["Métravelle"] * 4 + [
    "MÉTRAVELLE",
    "Aix",
    "Éze",
    "Zut",
    "l'Île",
    "Brux",
    "Gy",
    "",
]
STATION_LABELS = [
    *[
        "001 - École",
        "001 - ÉCOLE ",
        f"{NBSP}001 - Halle\t",
        "01 - A - B",
        "n° 2 - ",
        "2",
        "3 - x",
    ],
    *[f"2 - {BROKEN}cole", f"{BROKEN} ", "sans code", "", None],
]
CANDIDATE_LABELS = [
    "ana bel",
    "nb_voix_ana_bel",
    "Ana_Bel",
    " ana bel",
    "éd roy",
    "nb_voix_éd_roy",
    "ed roy",
]
CANDIDATE_LABELS += [
    "nb_voix_io_nb_voix_lu",
    "NB_VOIX_IO_LU",
    "io lu",
    "max o",
    "nb_voix_max_o",
    "total",
    "",
    None,
]
LIST_LABELS = [
    "UNIS POUR TOUS",
    f"unis pour tous{NBSP}",
    "Unis_pour_tous",
    "UNI POUR TOUS",
    "cœur vif",
]
LIST_LABELS += ["COEUR VIF", "CAP", "CA", "l'élan, enfin", "ana bel", "total", "", None]
ALLOWED_LABELS = [
    "unis_pour_tous",
    "cœur_vif",
    "coeur_vif",
    "cap",
    "ca",
    "l'élan,_enfin",
    "absent",
    None,
]
QUARTER_COLUMNS = [
    f"a{year}_t{quarter}" for year in range(2003, 2026) for quarter in (1, 2, 3, 4)
]
WIDE_SCHEMA = ", ".join(
    ["ze2020 string", "libze2020 string", *(f"{c} double" for c in QUARTER_COLUMNS)]
)

CANDIDATE_ENTRIES = [
    ("Ana Bel", "Ana", "Bel", "Aurore"),
    ("Ed Roy", "Éd", "Roy", "Cèdre"),
    ("Éd Roy", "Éd", "Roy", "Cèdre"),
    ("Io Lu", None, "Lu", "Deux"),
    ("Max O", "Max", "O", "aurore"),
    ("Unis pour tous", "Li", "D'Or", "Rivage"),
    ("UNIS POUR TOUS", "Mo", None, "Ailleurs"),
    ("Cœur vif", "Li", "D'Or", None),
    ("Cap", "Su", "Ze", "Sans bloc"),
    ("L'élan, enfin", "Su", "Ze", "Vallon"),
    ("Jamais vue", None, None, "Inconnu"),
    ("Car", "A", "B", "Vallon"),
    ("Cal", "C", "D", "Vallon"),
    ("C", "E", "F", "Vallon"),
]
OVERRIDES = [
    ("ED ROY", "ANA BEL"),
    ("ED ROY", "ÉD ROY"),
    ("ED_ROY", "ÉD ROY"),
    ("COEUR_VIF", "CŒUR VIF"),
    ("COEUR VIF", "COEUR_VIF"),
    ("CAP", "cap"),
    ("SOI", "SOI"),
    ("ALLER", "RETOUR"),
    ("RETOUR", "ALLER"),
    ("VERS LE CERCLE", "ALLER"),
]
PARTIES = [
    ("Aurore", "AUBE"),
    ("Deux", "SOIR"),
    ("Cèdre", "CIME"),
    (None, "VAL"),
    ("Deux", "MIDI"),
    ("Deux", "SOIR"),
    ("Sans bloc", None),
    ("Rivage", "RIVE"),
    ("Vallon", "VAL"),
    ("Ailleurs", "AUTRE"),
]

SERIES_HEADER = b"ville;annee;trimestre;taux_pauvrete\n"
RESULTS_CSV = 'Bureaux;Inscrits;Ana Bel;NB_VOIX_ÉD_ROY;Cœur vif; UNIS POUR TOUS\n"1; €";9;2.5;-2.5;230.0;NA\n'
RESULTS_CSV += "2;9;2147483647.5;+0;1e3;1,5\n2;9;2147483647.49;007;.5;3\n"
FILES = {
    "f0.csv": RESULTS_CSV.encode("cp1252"),
    "f1.csv": b"\xfe\xff" + RESULTS_CSV.encode("utf-16-be"),
    "f2.xlsx": build_xlsx(
        [],
        ["Bureaux", "Cap", None, "io lu", ""],
        [None] * 5 + ["x"],
        ["1", "4", "", "5"],
    ),
    "f3.xls": build_xls(["Bureaux", "Cap"], ["1", 2]),
    "twin.csv": b"a,b\n1,2\n",
    "empty.csv": b"",
    "mark only.csv": b"\xef\xbb\xbf",
    "header only.csv": b"a;b",
    "one column.csv": ' \n\nété\n""\n été\n"a\r\nb"\n'.encode(),
    "clash.csv": b"Total; total\n1;2\n",
    "overlong.csv": b"a;b\n1;2;\n",
    "unclosed.csv": b'a;b\n1;"2""\n',
    "stray quotes.csv": b'a,b\r5" disc, "x"\r"q"r"s,""""\ra,b\r',
    "latin.csv": b"a;b\n\x81\x80\xe9;\x85x\xa0\n",
    "bad bytes.csv": b"\xef\xbb\xbfa;b\n\xff N\xe9A;x\xe2\x82\n",
    "cut utf-16.csv": "a;b\n😀;".encode("utf-16") + b"\x00\xd8x\x00\x00\xdcy",
    "tabs.csv": b'"a;b;c"\tb|c\td\n1\t\t3\n',
    "_hidden: 100%.csv": b"b,a\n2,1\n,\n2 ,1\n3\n3,NA\n",
    "types.csv": b"a,b,c,d,e\n1,1.0,x,,1234567890123456789\n-02,+3,1,NaN,1\n",
    "cut.xlsx": build_xlsx(["a"], ["1"])[:200],
    "blank.xlsx": build_xlsx([""]),
    "UPPER.CSV": b"a;b\n1;2\n",
    "sub/f9.csv": b"a;b\n1;2\n",
    "zones.csv": b"LIBZE2020;2019-T4;2020-t1;note\nAix;7.5;7,5;x\n;;8;\n",
    "new zones.csv": b"libze2020;2019-t4;2020-t2\nAix;9;1\nAix;8;\n",
    "no zones.csv": b"libze2020;2019-t4\n",
    "bad zones.csv": b"libze2020;2019-t4;2019-t5\nAix;1;2\n",
    "labels.csv": "bloc;signification\nAUBE;Aurore\nCIME;Cèdre\nAUBE;Aurore \n;Vide\n".encode(),
    "old labels.csv": b"bloc;signification\nRIVE;Autrefois\n",
    "series.csv": SERIES_HEADER
    + b"Aix;2019.0;3.5;1\nAix;2019;4;2\nGy;2020;5;1\n;2020;1;1\nGy;2020;1;1,5\n",
    "later.csv": SERIES_HEADER
    + b"Aix;2019;4;\nGy;1999;1;3\nGy;9999999999;1;3\nGy;2011;1;2.5\n",
    "twin.xlsx": build_xlsx(["a", "b"], ["1", "2"]),
}
SOURCES = [
    *[
        ("labels", "nuances", True),
        ("labels", "nuances", False),
        ("Labels", "nuances", False),
    ],
    *[
        (name, "taux_chomage", name == "zones")
        for name in ("zones", "new zones", "no zones", "bad zones", "twin")
    ],
    *[
        ("series", "taux_pauvrete", True),
        ("later", "taux_pauvrete", False),
        ("later", "revenu_median", False),
    ],
    *[("unclosed", "nuances", False), ("old labels", "NUANCES", False)],
]
CHARSETS = [
    "iso-8859-15",
    "Macintosh",
    "ibm850",
    "windows-1252",
    "iso-8859-1",
    "UTF-8",
    "no-such-set",
    None,
]


def _generate_rows(
    rng: random.Random, count_columns: list[str], headers: list, values: list
) -> list[dict]:
    def generate_cells() -> list | None:
        cells = [
            {"colonne": rng.choice(headers), "valeur": rng.choice(values)}
            for _ in range(7)
        ]
        return rng.choice([cells, cells, cells, cells[:2], [*cells, None], [], None])

    rows = []
    for line_id in rng.sample(range(-1000, 1000), 700):
        row = {
            "line_id": line_id * 10**12,
            "fichier": f"f{rng.randrange(8)}",
            "ville": rng.choice(TOWNS),
            "annee": rng.choice([2012, 2014, 2017, 2022]),
            "tour": rng.choice([1, 1, 1, 2, 2, 3]),
            "publie_le": BASE_TIMESTAMP
            + timedelta(seconds=rng.choice([0, 0, 0.6, 3599.9, 3600, -2e9])),
            "bureau": rng.choice(STATION_LABELS),
            "colonnes": generate_cells(),
            **{name: rng.choice(values) for name in count_columns},
        }
        duplicate_row = {**rng.choice(rows or [row]), "line_id": row["line_id"]}
        blank_row = {
            **row,
            **dict.fromkeys(count_columns),
            "colonnes": [{"colonne": "total"}],
        }
        rows += [rng.choice([row] * 8 + [duplicate_row, blank_row])] * rng.choice(
            [1, 1, 1, 3]
        )
    return rng.sample(rows, len(rows))


def _generate_random_csv(rng: random.Random) -> bytes:
    fragments = [
        *"aab1é €;;;,,|\t\n\n\n\r",
        '"',
        '""',
        '"x;\n"',
        "NA",
        NBSP,
        "\x00",
        "\\",
    ]
    text = rng.choice(["", "a;b;c;d\n", "a,b,c,d\r\n"]) + "".join(
        rng.choices(fragments, k=rng.randrange(25))
    )
    return text.encode(rng.choice(["utf-8", "utf-8-sig", "utf-16", "cp1252"]))


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    int_values = [0, 0, 10, 10, 50, 50, 50, 100, 100, 700, 1200, -1, 2**31 - 1, None]
    float_values = [*int_values, 0.5, 2.5, -0.5, -0.25, 2**31 - 0.5, nan, inf]
    count_columns = ["inscrits", "nuls", "exprimes"]
    presidential_rows = _generate_rows(
        rng,
        [*count_columns, "circonscription", "votants_urne"],
        CANDIDATE_LABELS,
        int_values,
    )
    municipal_rows = _generate_rows(
        rng,
        [*count_columns, "votants", "enveloppes", "procurations"],
        LIST_LABELS,
        float_values,
    )
    write_table(output_dir, "presidential_lines", presidential_rows)
    write_table(output_dir, "municipal_lines", municipal_rows)

    manifest = [
        {
            "load_no": load_no,
            "fichier": rng.choice(
                ["f0", "f0", "f1", "f2", "f3", "f4", "twin", "sub/f9", "F0", "gone"]
            ),
            "scrutin": rng.choice(["presidentielle", "municipale"] * 4 + ["autre"]),
            "annee": rng.choice([2008, 2014, 2017]),
            "tour": rng.choice([1, 2]),
            "col_bureau": rng.choice(["bureaux", "Bureaux", None]),
            "listes": rng.choice([rng.choices(ALLOWED_LABELS, k=6)] * 5 + [[], None]),
        }
        for load_no in rng.sample(range(-99, 99), 50)
    ]
    write_table(output_dir, "election_manifest", manifest)

    for name, fields, rows in [
        (
            "candidate_entries",
            ("entry_no", "libelle", "prenom", "nom", "parti"),
            CANDIDATE_ENTRIES,
        ),
        ("alias_overrides", ("override_no", "variante", "cible"), OVERRIDES),
        ("party_labels", ("line_no", "signification", "bloc"), PARTIES),
    ]:
        numbered_rows = [
            dict(zip(fields, (7 * n - 14, *row))) for n, row in enumerate(rows)
        ]
        write_table(output_dir, name, rng.sample(numbered_rows, len(numbered_rows)))

    rates = [1.0, 2.5, 2.5, 7.1, 7.2, -3.0, 0.0, nan, inf, None]
    zones = [
        {"ze2020": rng.choice(["z1", None]), "libze2020": town}
        | {column: rng.choice(rates) for column in QUARTER_COLUMNS}
        for town in [*TOWNS[2:-2], "Nulle part", None]
    ]
    write_table(output_dir, "unemployment_wide", zones + zones[:2], WIDE_SCHEMA)
    for name, measure, values in [
        ("crime_rates", "taux_criminalite", rates),
        ("poverty_rates", "taux_pauvrete", rates),
        ("median_incomes", "revenu_median", [100, 100, 20000, 20001, 30000, -5, None]),
    ]:
        rows = [
            {
                "ville": rng.choice([*TOWNS, None]),
                "annee": rng.choice(
                    [2002, 2003, 2010, 2011, 2016, 2021, 2025, 2026, None]
                ),
                "trimestre": rng.choice([0, 1, 1, 2, 3, 4, 4, 5, None]),
                measure: rng.choice(values),
            }
            for _ in range(500)
        ]
        write_table(output_dir, name, rows)

    stored_results = [
        {
            "id": rng.choice([None, *range(-5, 60)]),
            "nom": rng.choice(["Bel", ' "D\'Or",\nfils ', None]),
            "nb_voix": rng.choice([1, 2**31 - 1, None]),
            "num_tour": rng.choice([1, None]),
            "annee": rng.choice([2008, 2014, None]),
            "candidat_id": rng.choice([0, 7, 8, 10**15, None]),
        }
        for _ in range(80)
    ]
    write_table(output_dir, "stored_results", stored_results + stored_results[:5])
    write_raw_files(
        output_dir,
        FILES | {f"random {n}.csv": _generate_random_csv(rng) for n in range(400)},
    )
    fields = ("source_no", "fichier", "role", "requis")
    write_table(
        output_dir,
        "source_manifest",
        [dict(zip(fields, (n, *row))) for n, row in enumerate(SOURCES)],
    )
    contents = [
        b"a;b\n1;" + bytes(range(0x80, 0x100)),
        *(RESULTS_CSV.encode(encoding) for encoding in ("utf-8", "utf-16")),
    ]
    legacy_files = [
        {
            "file_path": f"{n} {charset}.csv",
            "modified_at": BASE_TIMESTAMP,
            "file_bytes": data,
            "charset": charset,
        }
        for n, data in enumerate(contents)
        for charset in CHARSETS
    ]
    write_table(
        output_dir,
        "legacy_files",
        [*legacy_files, {**legacy_files[0], "file_path": "0 iso-8859-15.xls"}],
    )
    return str(output_dir)
