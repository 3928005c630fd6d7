"""Tests for cleaning directories on disk: output files, reports and rerun behavior.

All file contents, including the corrupt ones, are synthetic.
"""

from __future__ import annotations

import codecs
import os
import random

import pytest
from pyspark.errors import PySparkException

from tallyhouse.plans.clean_folder import WITHDRAWN_DIR, CleanFolder, clean_directory
from tallyhouse.runtime import session_settings
from tallyhouse.sinks import csv_files
from tallyhouse.sources.folder import list_folder
from tallyhouse.sources.records import LARGE_FILE_BYTES_KEY, PIECE_BYTES_KEY
from tallyhouse.storage.store import TableStore
from tests import plain_files as plain
from tests.comparing import assert_rows_equal, to_tuples
from tests.made_up import BASE_TIMESTAMP, build_xls, build_xlsx, write_folder

RAW_CSV = ' Bureau ;CŒUR, VIF\r\n1 ;12 €\r\n;NA\r\n1;12 €\r\n"2 ""b""\nest"\r\n'
CLEANED_CSV = codecs.BOM_UTF8 + 'bureau,"cœur, vif"\n1,12 €\n"2 ""b""\nest",\n'.encode()
RAW_ROWS = [
    [" Bureau ", "CŒUR, VIF"],
    ["1 ", "12 €"],
    [None, "NA"],
    ["1", "12 €"],
    ['2 "b"\nest'],
]


@pytest.fixture
def raw(tmp_path):
    return tmp_path / "raw é 100%"


@pytest.fixture
def out(tmp_path):
    return tmp_path / "clean é 100%"


@pytest.fixture
def clean(spark, raw, out):
    def run(files=None, **options):
        report_df = clean_directory(
            spark, write_folder(raw, files or {}), str(out), **options
        )
        return {row.file_path: row for row in report_df.collect()}

    return run


def read_outputs(folder):
    return {path.name: path.read_bytes() for path in folder.glob("*.csv")}


def get_inodes_and_mtimes(folder):
    return {
        path.name: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in folder.glob("*.csv")
    }


@pytest.mark.parametrize("large", [False, True])
def test_output_is_identical_across_encodings_and_formats(request, clean, out, large):
    if large:
        request.getfixturevalue("as_if_huge")
    files = {
        f"{encoding}.csv": RAW_CSV.encode(encoding)
        for encoding in ("utf-8", "utf-8-sig", "utf-16", "cp1252")
    }
    report = clean(
        files | {"new.xlsx": build_xlsx(*RAW_ROWS), "_old.xls": build_xls(*RAW_ROWS)}
    )
    assert {(row.rows_in, row.rows_out, row.removed) for row in report.values()} == {
        (4, 2, 2)
    }
    assert read_outputs(out) == {
        row.output_name: CLEANED_CSV for row in report.values()
    }
    assert len(report) == 6


def test_preserves_row_order_when_file_is_split_across_tasks(
    spark, as_if_huge, clean, out
):
    numbers = [*range(40_000, 0, -1), *range(50_000)]
    clean({"long.csv": "\n".join(["N", *map(str, numbers)]).encode()})
    deduplicated = list(map(str, dict.fromkeys(numbers)))
    assert read_outputs(out)["long_clean.csv"].decode("utf-8-sig").split() == [
        "n",
        *deduplicated,
    ]
    records_df = CleanFolder(spark, str(out)).records().selectExpr("row_no", "cells[0]")
    assert_rows_equal(records_df, enumerate(deduplicated, 1))


def test_sniffing_detects_tab_and_pipe_delimiters(clean, out):
    clean(
        {
            f"{n}.csv": f"A{delimiter}B\n1{delimiter}2".encode()
            for n, delimiter in enumerate(";,\t|")
        },
        sniff=True,
    )
    assert list(read_outputs(out).values()) == [codecs.BOM_UTF8 + b"a,b\n1,2\n"] * 4


def test_cleaning_is_idempotent(clean, out):
    clean({"a.csv": CLEANED_CSV})
    assert read_outputs(out) == {"a_clean.csv": CLEANED_CSV}


def test_invalid_files_are_reported_without_failing_the_run(clean, out):
    expected = {
        "empty.csv": (b"", "failed", "no header"),
        "quote.csv": (b'a;b\n"1;2', "failed", "unclosed quote"),
        "long.csv": (b"a;b\n1;2;3", "failed", "more fields"),
        "clash.csv": (b"A; a", "failed", "headers are equal"),
        "cut.xlsx": (build_xlsx(["a"])[:99], "failed", "unreadable workbook"),
        "old.xls": (build_xls(["a"])[:-5], "failed", "unreadable workbook"),
        f"{'n' * 248}.csv": (b"a\n1", "failed", "cannot write the output"),
        "twin.csv": (b"a", "collision", "same stem"),
        "twin.xlsx": (build_xlsx(["a"]), "collision", "same stem"),
    }
    ignored = dict.fromkeys(
        ["A.CSV", "notes.txt", "sub/a.csv", "folder.csv/a.csv"], b"a"
    )
    report = clean(
        {name: data for name, (data, _, _) in expected.items()}
        | ignored
        | {"good.csv": b"a\n1"}
    )
    assert set(report) == {*expected, "good.csv"}
    for name, (_, status, reason) in expected.items():
        assert (report[name].status, report[name].output_name) == (status, None)
        assert reason in report[name].reason
    assert list(read_outputs(out)) == ["good_clean.csv"]


def test_handles_files_larger_than_fetch_limit(spark, clean, out, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.fetching.MAX_FETCH_BYTES", 500)
    shape = "1,2\n" * 40
    rows = [["n", "shape"], *([str(number), shape + "end"] for number in range(60))]
    workbook = build_xlsx(*rows)
    files = {
        "shapes.csv": "\n".join(f'{n};"{text}"' for n, text in rows).encode(),
        "book.xlsx": workbook,
    }
    files |= {
        "cut.xlsx": workbook[:-30],
        "blank.xlsx": build_xlsx([""]),
        "open.csv": b'a;b\n1;"' + b"x\n" * 999,
    }
    with session_settings(spark, {LARGE_FILE_BYTES_KEY: "0", PIECE_BYTES_KEY: "100"}):
        report = clean(files)
        records_df = CleanFolder(spark, str(out)).records().select("row_no", "cells")
    assert [report[name].rows_in for name in files] == [60, 60, None, None, None]
    assert (report["open.csv"].reason, report["blank.xlsx"].reason) == (
        "unclosed quote",
        "no header",
    )
    assert_rows_equal(records_df, list(enumerate(rows[1:], 1)) * 2)


@pytest.mark.parametrize("piece_bytes", ["8", "1000"])
def test_uses_declared_charset_unless_file_has_bom(spark, clean, out, piece_bytes):
    with session_settings(
        spark, {LARGE_FILE_BYTES_KEY: "0", PIECE_BYTES_KEY: piece_bytes}
    ):
        clean(
            {"a.csv": RAW_CSV.encode("iso-8859-15"), "b.csv": RAW_CSV.encode("utf-16")},
            charset="ISO-8859-15",
        )
    assert list(read_outputs(out).values()) == [CLEANED_CSV, CLEANED_CSV]


def test_large_listing_is_paginated_to_disk(spark, raw, monkeypatch):
    monkeypatch.setattr("tallyhouse.sources.folder.FILES_PER_PAGE", 3)
    files = {f"_{size}: é.csv": b"x" * size for size in range(7)}
    listing_df = list_folder(spark, write_folder(raw, files))
    assert listing_df.inputFiles()
    assert_rows_equal(listing_df.select("file_path", "size"), zip(files, range(7)))


def generate_multiline_csv(seed):
    """Generate CSV text with many literal quotes and most line breaks inside quoted fields."""
    rng = random.Random(seed)

    def generate_field():
        content = "".join(
            rng.choices(["\n", "\r\n", ";", ",", '""', "é", "\u0a00\u000a\u0100"], k=6)
        )
        return rng.choice([f'"{content}"', f'"{content}"x"', '5"', "é", ""])

    return "a;b;c\n" + "\n".join(
        ";".join(generate_field() for _ in range(3)) for _ in range(30)
    )


@pytest.mark.parametrize("piece_bytes", ["7", "64"])
def test_chunked_read_matches_whole_file_read(spark, hostile, clean, out, piece_bytes):
    files = {
        file.path: file.data for file in plain.listed(hostile) if not file.collides
    }
    for seed, encoding in enumerate(["utf-8", "utf-8-sig", "utf-16"] * 3):
        files[f"quoted {seed}.csv"] = generate_multiline_csv(seed).encode(encoding)
    files["quoted big-endian.csv"] = codecs.BOM_UTF16_BE + generate_multiline_csv(
        0
    ).encode("utf-16-be")
    files["late euro.csv"] = "a\né\n".encode() + b"1\n" * 99 + b"\x80"
    files["late latin.csv"] = b"a\n\x80\n" + b"\xff\xfe\n" * 99 + b"\x81"
    files["late header.csv"] = b"\r\n" * 300 + b"a;b\n1;2"
    files["tall header.csv"] = b'\n"' + b"a,\n" * 99 + b'";b\n1;2'
    files["only blank lines.csv"] = b"\n" * 200
    reference_files = [
        plain.ParsedFile(name, BASE_TIMESTAMP, data) for name, data in files.items()
    ]
    with session_settings(
        spark, {LARGE_FILE_BYTES_KEY: "0", PIECE_BYTES_KEY: piece_bytes}
    ):
        report = clean(files)
        records_df = CleanFolder(spark, str(out)).records().drop("modified_at")
    assert {name: (row.status, row.rows_in) for name, row in report.items()} == {
        file.path: (file.status, len(file.rows) - 1 if file.status == "ok" else None)
        for file in reference_files
    }
    expected = [
        (file.path, file.headers, row_no, list(record))
        for file in reference_files
        if file.status == "ok"
        for row_no, record in enumerate(file.records, 1)
    ]
    assert_rows_equal(records_df, expected)


def test_empty_folder_returns_empty_report(clean):
    assert clean() == {}


def test_rerun_overwrites_output(clean, out):
    clean({"a.csv": b"a\n1\n2"})
    clean({"a.csv": b"b\n3"})
    assert read_outputs(out) == {"a_clean.csv": codecs.BOM_UTF8 + b"b\n3\n"}


def test_resume_processes_only_new_changed_and_corrupt_files(spark, clean, raw, out):
    clean(dict.fromkeys(["same.csv", "changed.csv", "cut.csv"], b"a\n1"), resume=True)
    os.utime(raw / "changed.csv", (0, 0))
    (out / "cut_clean.csv").write_bytes(b"a")
    (out / "new_clean.csv").write_bytes(b"left by nobody")
    before = get_inodes_and_mtimes(out)
    clean({"new.csv": b"a\n1"}, resume=True)
    after = get_inodes_and_mtimes(out)
    assert [name for name in after if after[name] == before[name]] == ["same_clean.csv"]
    assert set(read_outputs(out).values()) == {codecs.BOM_UTF8 + b"a\n1\n"}

    clean(resume=True)
    assert get_inodes_and_mtimes(out) == after
    runs = dict(
        to_tuples(
            CleanFolder(spark, str(out)).report().select("file_path", "written_in_run")
        )
    )
    assert runs == {"same.csv": 1, "changed.csv": 2, "cut.csv": 2, "new.csv": 2}


def test_resume_skips_files_completed_by_failed_run(clean, out, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(TableStore, "publish")
        clean({"a.csv": b"a\n1"})
    before = get_inodes_and_mtimes(out)
    assert clean(resume=True)["a.csv"].rows_out == 1
    assert get_inodes_and_mtimes(out) == before


def test_new_stem_collision_moves_output_to_withdrawn_dir(spark, clean, out):
    clean({"a.csv": b"a\n1", "b.csv": b"b\n2"}, resume=True)
    (out / "theirs_clean.csv").write_bytes(b"not written by the library")
    assert (
        clean({"a.xlsx": build_xlsx(["a"])}, resume=True)["a.csv"].status == "collision"
    )
    assert to_tuples(CleanFolder(spark, str(out)).records().select("file_path")) == [
        ("b.csv",)
    ]
    assert sorted(read_outputs(out)) == ["b_clean.csv", "theirs_clean.csv"]
    assert read_outputs(out / WITHDRAWN_DIR / "2") == {
        "a_clean.csv": codecs.BOM_UTF8 + b"a\n1\n"
    }


def test_resume_reprocesses_file_when_size_or_options_change(clean, raw, out):
    clean({"a.csv": b"a\tb\n1\t2"}, resume=True)
    clean(resume=True, sniff=True)
    assert read_outputs(out) == {"a_clean.csv": codecs.BOM_UTF8 + b"a,b\n1,2\n"}
    mtime_ns = (raw / "a.csv").stat().st_mtime_ns
    (raw / "a.csv").write_bytes(b"a\tb\n1\t23")
    os.utime(raw / "a.csv", ns=(mtime_ns, mtime_ns))
    clean(resume=True, sniff=True)
    assert read_outputs(out) == {"a_clean.csv": codecs.BOM_UTF8 + b"a,b\n1,23\n"}


@pytest.mark.parametrize("damaged", ["lost", "altered"])
def test_read_fails_on_missing_or_modified_output_unless_filtered_out(
    spark, clean, out, damaged
):
    clean({"lost.csv": b"a\n1", "altered.csv": b"a\n1", "sound.csv": b"b\n2"})
    (out / "lost_clean.csv").rename(out / "elsewhere")
    (out / "altered_clean.csv").write_bytes(b"x,y\n")
    records_df = CleanFolder(spark, str(out)).records()
    with pytest.raises(PySparkException, match=f"{damaged}_clean.csv: missing"):
        records_df.filter(f"file_path = '{damaged}.csv'").collect()
    assert to_tuples(
        records_df.filter("array_contains(headers, 'b')").select("cells")
    ) == [(["2"],)]


def test_worker_batch_size_is_bounded(spark, out, monkeypatch):
    original_write = csv_files._write_partition

    def check_batch_size(batch):
        if batch.nbytes > 2**22:
            raise MemoryError(f"{batch.nbytes} bytes in one batch")
        return batch

    monkeypatch.setattr(
        csv_files,
        "_write_partition",
        lambda batches, **kwargs: original_write(
            map(check_batch_size, batches), **kwargs
        ),
    )
    files_df = spark.range(100, numPartitions=1).selectExpr(
        "concat(id, '.csv') AS file_path",
        "timestamp'2021-12-20' AS modified_at",
        "binary(concat('a;b\\n1;', repeat('x', 60000))) AS file_bytes",
        "string(null) AS charset",
        "60006L AS size",
    )
    report_df = CleanFolder(spark, str(out)).clean(files_df, resume=True)
    assert_rows_equal(report_df.select("status", "rows_out"), [("ok", 1)] * 100)
