"""Test the raw file jobs against a file-by-file reference implementation in plain Python."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from tallyhouse.plans import clean_folder, drills, folder_load, incremental
from tallyhouse.plans.layouts import MUNICIPAL_TURNOUT_COLUMNS, STATION_COLUMNS
from tallyhouse.quality.load import dropped_file_columns
from tallyhouse.sources import scans
from tallyhouse.storage.store import TableStore
from tests import plain_files as plain
from tests.comparing import assert_rows_equal, to_tuples, run_reference_sql

MEASURES = {"taux_criminalite", "taux_pauvrete", "revenu_median"}


def get_files_by_format(source, extension):
    return [file for file in plain.listed(source) if file.format == extension]


def enumerate_cells(header, records):
    for row_no, record in enumerate(records, 1):
        for col_no, (name, value) in enumerate(zip(header, record), 1):
            yield row_no, col_no, name, value or None


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def test_detects_encodings(spark, source):
    actual = to_tuples(scans.scan_detect_encoding(spark, source))
    expected = []
    for file in get_files_by_format(source, "csv"):
        text = file.text.replace("\N{REPLACEMENT CHARACTER}", "")
        non_ascii_chars = "".join(sorted({char for char in text if not char.isascii()}))
        expected.append((file.path, file.encoding, len(text), non_ascii_chars))
    assert_rows_equal([row[:4] for row in actual], expected)
    assert all(0 <= row[4] <= 1 for row in actual)


def test_reads_csv_cells(spark, source):
    expected = [
        (file.path, row_no, col_no, file.delimiter, name, value)
        for file in get_files_by_format(source, "csv")
        if file.rows
        for row_no, col_no, name, value in enumerate_cells(file.rows[0], file.rows[1:])
    ]
    assert_rows_equal(scans.scan_csv_fallback(spark, source), expected)


def test_sniffs_delimiters(spark, source):
    delimiter_names = {";": "semicolon", ",": "comma", "\t": "tab", "|": "pipe"}
    expected = []
    for file in get_files_by_format(source, "csv"):
        delimiter = plain.sniff_delimiter(file.text)
        counts = (None, None, None)
        if rows := plain.parse_csv(file.text, delimiter):
            counts = (
                len(rows[0]),
                len(rows) - 1,
                sum(bool(v) for row in rows[1:] for v in row),
            )
        expected.append((file.path, delimiter_names[delimiter], *counts))
    assert_rows_equal(scans.scan_csv_sniffed(spark, source), expected)


@pytest.mark.parametrize(
    "extension, scan", [("xlsx", scans.scan_excel), ("xls", scans.scan_excel_legacy)]
)
def test_reads_workbook_cells(spark, source, extension, scan):
    workbooks = [file for file in get_files_by_format(source, extension) if file.rows]
    expected = [
        (f.path, *cell)
        for f in workbooks
        for cell in enumerate_cells(f.rows[0], f.rows[1:])
    ]
    assert_rows_equal(scan(spark, source), expected)


def test_cleans_files_with_declared_encodings(spark, source):
    files = [
        plain.ParsedFile(
            row["file_path"],
            row["modified_at"],
            row["file_bytes"],
            charset=row["charset"],
        )
        for row in plain.table(source, "legacy_files")
        if re.fullmatch(r"[^/]*\.csv", row["file_path"])
    ]
    expected = [
        (file.path, row_no, col_no, file.encoding, name, value)
        for file in files
        if file.status == "ok"
        for row_no, col_no, name, value in enumerate_cells(file.headers, file.records)
    ]
    assert_rows_equal(clean_folder.clean_declared_encodings(spark, source), expected)


def test_cleaning_reports_status_and_row_counts(spark, source):
    expected = []
    for file in plain.listed(source):
        outcome = (None,) * 4
        if file.status == "ok":
            rows_in = len(file.rows) - 1
            rows_out = len(file.records)
            outcome = (f"{file.stem}_clean.csv", rows_in, rows_out, rows_in - rows_out)
        expected.append((file.path, file.status, *outcome))
    assert_rows_equal(clean_folder.clean_folder(spark, source), expected)


def test_cleaned_cells_match_reference(spark, source):
    files = plain.load_valid_files(source)
    expected = [
        (f.path, *cell) for f in files for cell in enumerate_cells(f.headers, f.records)
    ]
    assert_rows_equal(clean_folder.clean_file_rows(spark, source), expected)


def test_resumed_cleaning_skips_processed_files(spark, source):
    expected = [
        (
            (
                f.path,
                "ok",
                len(f.records),
                1 if f.modified_at < drills.FIRST_RUN_CUTOFF else 2,
            )
            if f.status == "ok"
            else (f.path, f.status, None, None)
        )
        for f in plain.listed(source)
    ]
    assert_rows_equal(drills.clean_folder_resume(spark, source), expected)


def profile_column(cells):
    values = [cell for cell in cells if cell is not None]
    counts = (len(cells), len(cells) - len(values), len(set(values)))
    numbers = list(map(plain.number, values))
    if not values or None in numbers:
        return ("string" if values else "empty", *counts, None, None)
    is_integer = all(re.fullmatch("[+-]?[0-9]{1,18}", value) for value in values)
    return ("bigint" if is_integer else "double", *counts, min(numbers), max(numbers))


def parse_vote_label(manifest_row, header):
    if manifest_row["scrutin"] == "municipale":
        name = header.replace(" ", "_")
        return name.upper() if name in (manifest_row["listes"] or []) else None
    if manifest_row["annee"] != 2017:
        return None if header in STATION_COLUMNS else header.upper()
    if header.startswith("nb_voix_"):
        return header.replace("nb_voix_", "").replace("_", " ").upper()
    return None


def iter_manifest_records(source):
    records_by_stem = {
        file.stem: file.named_records() for file in plain.load_valid_files(source)
    }
    for manifest_row in plain.table(source, "election_manifest"):
        if manifest_row["scrutin"] in ("presidentielle", "municipale"):
            for row_no, record in records_by_stem.get(manifest_row["fichier"], []):
                yield manifest_row, row_no, record


def iter_vote_cells(source):
    for manifest_row, row_no, record in iter_manifest_records(source):
        for col_no, (header, value) in enumerate(record.items(), 1):
            if (label := parse_vote_label(manifest_row, header)) is not None:
                yield manifest_row, row_no, col_no, record.get(
                    manifest_row["col_bureau"]
                ), label, value


def build_vote_facts(source):
    ids = {
        alias: candidate_id
        for alias, candidate_id, _ in to_tuples(
            run_reference_sql("alias_table", source)
        )
    }
    return [
        (
            manifest_row["scrutin"],
            manifest_row["annee"],
            manifest_row["tour"],
            ids[label],
            plain.integer(value),
        )
        for manifest_row, *_, label, value in iter_vote_cells(source)
        if ids.get(label) is not None
    ]


def test_clean_and_load_matches_reference_totals(spark, source):
    names = {
        e["entry_no"]: (e["nom"], e["prenom"])
        for e in plain.table(source, "candidate_entries")
    }
    expected = []
    for key, facts in group_by_key(
        build_vote_facts(source), lambda fact: fact[:4]
    ).items():
        votes = [fact[4] for fact in facts]
        expected.append(
            (
                *key,
                *names[key[3]],
                len(votes),
                votes.count(None),
                sum(filter(None, votes)),
            )
        )
    assert expected
    assert_rows_equal(folder_load.clean_and_load(spark, source), expected)


def test_reports_dropped_columns(spark, source):
    resolved_aliases = {
        alias
        for alias, candidate_id, _ in to_tuples(
            run_reference_sql("alias_table", source)
        )
        if candidate_id is not None
    }
    dropped = defaultdict(list)
    for manifest_row, _, record in iter_manifest_records(source):
        for header in record.keys() - {*STATION_COLUMNS, *MUNICIPAL_TURNOUT_COLUMNS}:
            if (
                label := parse_vote_label(manifest_row, header)
            ) not in resolved_aliases:
                reason = "not_selected" if label is None else "unresolved"
                key = (
                    manifest_row["scrutin"],
                    manifest_row["annee"],
                    manifest_row["tour"],
                    header,
                    reason,
                )
                dropped[key].append(
                    (manifest_row["fichier"], plain.integer(record[header]) or 0)
                )
    expected = [
        (*key, len(dict(cells)), len(cells), sum(n for _, n in cells))
        for key, cells in dropped.items()
    ]
    assert_rows_equal(dropped_file_columns(spark, source), expected)


def iter_quarterly_cells(source):
    for file in plain.load_valid_files(source):
        periods = {
            h: re.fullmatch("([0-9]{4})-t([1-4])", h) for h in file.headers if "-t" in h
        }
        if "libze2020" in file.headers and all(periods.values()):
            for row_no, record in file.named_records():
                for header, period in periods.items():
                    rate = plain.number(record[header])
                    yield file.path, row_no, int(period[1]), int(period[2]), record[
                        "libze2020"
                    ], rate


def iter_series_rows(source):
    for file in plain.load_valid_files(source):
        keys = set(file.headers) - MEASURES
        layouts = ({"ville", "annee", "trimestre"}, {"ville", "annee", "num_trimestre"})
        if len(file.headers) != 4 or keys not in layouts:
            continue
        (measure,) = set(file.headers) - keys
        for row_no, record in file.named_records():
            raw = (
                record["annee"],
                record.get("trimestre", record.get("num_trimestre")),
                record[measure],
            )
            year, quarter, value = parsed = (
                *map(plain.integer, raw[:2]),
                plain.number(raw[2]),
            )
            status = (
                "ok"
                if record["ville"] and year is not None and quarter in (1, 2, 3, 4)
                else "bad_key"
            )
            if parsed.count(None) > raw.count(None):
                status = "unreadable"
            yield file, row_no, record["ville"], year, quarter, measure, value, status


def test_merge_upserts_indicator_values(spark, source):
    existing = to_tuples(run_reference_sql("known_values", source))
    before = {
        (town, measure, year, quarter): value
        for measure, town, year, quarter, value in existing
    }
    after = dict(before)
    incoming = sorted(
        iter_series_rows(source),
        key=lambda row: (row[0].modified_at, row[0].path, row[1]),
    )
    for _, _, town, year, quarter, measure, value, status in incoming:
        if status == "ok" and value is not None:
            after[town, measure, year, quarter] = value
    expected = [
        (
            *key,
            value,
            (
                "inserted"
                if key not in before
                else "kept" if before[key] == value else "updated"
            ),
        )
        for key, value in after.items()
    ]
    assert_rows_equal(incremental.merge_indicator_files(spark, source), expected)


def infer_roles(file):
    headers = set(file.headers)
    periods = [header for header in file.headers if "-t" in header]
    roles = {"nuances"} if {"signification", "bloc"} <= headers else set()
    if (
        "libze2020" in headers
        and periods
        and all(re.fullmatch("[0-9]{4}-t[1-4]", name) for name in periods)
    ):
        roles.add("taux_chomage")
    if (
        len(headers) == 4
        and {"ville", "annee"} <= headers
        and headers & {"trimestre", "num_trimestre"}
    ):
        roles |= headers & MEASURES
    return roles


def test_loads_full_warehouse_from_files(spark, source, tmp_path):
    declared_roles = {
        (row["fichier"], row["role"]) for row in plain.table(source, "source_manifest")
    }
    files = {
        file.path: file
        for file in sorted(plain.load_valid_files(source), key=lambda file: file.path)
    }
    party_files = [
        file for file in files.values() if (file.stem, "nuances") in declared_roles
    ]
    parties = [
        (record["signification"], record["bloc"])
        for file in party_files
        for _, record in file.named_records()
    ]
    observations = [row[:7] for row in iter_series_rows(source) if row[7] == "ok"]
    for path, row_no, year, quarter, town, rate in iter_quarterly_cells(source):
        observations.append(
            (files[path], row_no, town, year, quarter, "taux_chomage", rate)
        )
    values = defaultdict(list)
    for file, _, *key, value in sorted(
        observations, key=lambda row: (row[0].modified_at, row[0].path, row[1])
    ):
        if (file.stem, key[-1]) in declared_roles and key[0]:
            values[tuple(key)] += [] if value is None else [value]
    measures = ["taux_chomage", "revenu_median", "taux_pauvrete", "taux_criminalite"]
    indicators = [
        (
            town,
            quarter,
            year,
            *[
                [None, *values.get((town, year, quarter, name), [])][-1]
                for name in measures
            ],
        )
        for town, year, quarter, measure in values
        if measure == "taux_chomage"
    ]

    folder_load.load_warehouse_from_files(spark, source, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    valid_parties = dict.fromkeys(party for party in parties if None not in party)
    assert_rows_equal(
        store.read("parti_politique"),
        [(party_id, *party) for party_id, party in enumerate(valid_parties, 1)],
    )
    assert store.read("candidat").count() == len(
        plain.table(source, "candidate_entries")
    )
    assert_rows_equal(store.read("donnees_villes").drop("id"), indicators)
    conflicts = [
        (*key, versions[-1], min(versions), max(versions))
        for key, versions in values.items()
        if len(set(versions)) > 1
    ]
    assert_rows_equal(
        store.read(folder_load.INDICATOR_CONFLICTS).drop("file_path"), conflicts
    )
    for election_type, facts in group_by_key(
        build_vote_facts(source), lambda fact: fact[0]
    ).items():
        loaded_df = store.read(f"resultats_{election_type}s").select(
            "annee", "num_tour", "candidat_id", "nb_voix"
        )
        assert_rows_equal(loaded_df, [fact[1:] for fact in facts])
