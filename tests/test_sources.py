"""Tests for Excel and CSV scans, typed CSV tables and scan error reports, using synthetic files."""

from __future__ import annotations

import codecs

import pytest
from tallyhouse.plans.cleaning import clean_table
from tallyhouse.sinks.csv_files import export_csv
from tallyhouse.sources import scans
from tallyhouse.storage.store import TableStore
from tests import plain_files as plain
from tests.comparing import assert_rows_equal, to_tuples
from tests.made_up import build_xls, build_xlsx_from_xml, write_raw_files


def test_scan_excel_parses_all_cell_types(spark, tmp_path):
    shared_strings_xml = "<si><t>a</t></si><si><r><t>ri</t></r><r><t>ch </t></r><rPh><t>hint</t></rPh></si>"
    rows_xml = (
        '<row><c r="B2" s="1"/></row>'
        '<row><c t="s"><v>0</v></c><c r="C3" t="s"><v>1</v></c><c t="inlineStr"><is><t>d</t></is></c></row>'
        '<row><c r="A9"><f>1+1</f><v>2.50</v></c><c r="D9" t="b"><v>1</v></c><c r="AA9"><v>9</v></c></row>'
    )
    write_raw_files(
        tmp_path, {"a.xlsx": build_xlsx_from_xml(rows_xml, shared_strings_xml)}
    )
    cells_df = scans.scan_excel(spark, str(tmp_path)).drop("file_path")
    assert_rows_equal(
        cells_df,
        [
            (1, 1, "a", "2.50"),
            (1, 2, "", None),
            (1, 3, "rich ", None),
            (1, 4, "d", "1"),
        ],
    )


def test_scan_excel_legacy_parses_valid_files_and_reports_corrupt_files(
    spark, tmp_path
):
    workbook = build_xls(
        [], ["Cœur", "n"], ["é", 3], [None, 230.0, "beyond"], ["", 2.5]
    )
    write_raw_files(
        tmp_path,
        {"a.xls": workbook, "cut.xls": workbook[:-9], "later.xls": b"\xd0\xcf\x11\xe0"},
    )
    cells_df = scans.scan_excel_legacy(spark, str(tmp_path), str(tmp_path / "out"))
    columns = {"Cœur": ["é", None, None], "n": ["3", "230", "2.5"]}
    expected = [
        (header, *cell)
        for header, values in columns.items()
        for cell in enumerate(values, 1)
    ]
    assert_rows_equal(cells_df.select("header", "row_no", "value"), expected)
    report_df = TableStore(spark, str(tmp_path / "out")).read(scans.UNPARSABLE_FILES)
    assert_rows_equal(report_df.select("file_path"), [("cut.xls",), ("later.xls",)])


def test_source_xls_files_contain_election_results(spark, medium):
    cells = (
        scans.scan_excel_legacy(spark, medium)
        .filter("lower(trim(header)) = 'inscrits'")
        .collect()
    )
    assert {cell.file_path for cell in cells} == {
        f.path for f in plain.listed(medium) if f.format == "xls"
    }
    assert any(plain.integer(cell.value) for cell in cells)


def test_large_quoted_field_is_not_truncated(spark, tmp_path):
    value = 'x";\n' * 300_000
    write_raw_files(
        tmp_path,
        {"a.csv": ('a;b\n1;"' + value.replace('"', '""') + '"').encode("utf-16")},
    )
    assert to_tuples(scans.scan_csv_fallback(spark, str(tmp_path)).select("value")) == [
        ("1",),
        (value,),
    ]


def test_unparsable_csv_files_are_reported(spark, hostile, tmp_path):
    scans.scan_csv_fallback(spark, hostile, str(tmp_path))
    reasons = dict(
        to_tuples(TableStore(spark, str(tmp_path)).read(scans.UNPARSABLE_FILES))
    )
    assert set(reasons) == {
        f.path for f in plain.listed(hostile) if f.format == "csv" and not f.rows
    }
    assert reasons["unclosed.csv"] == "unclosed quote"


def test_export_csv_overwrites_previous_export_and_preserves_other_files(
    spark, tmp_path
):
    (tmp_path / "_notes.txt").write_text("mine")
    for df in (spark.range(0, 9, 1, 3), spark.range(20, 22, 1, 1)):
        export_csv(df, str(tmp_path))
        assert_rows_equal(spark.read.csv(str(tmp_path), "id long", header=True), df)
    assert (tmp_path / "_notes.txt").exists()


def test_clean_table_normalizes_and_deduplicates(spark):
    raw_df = spark.createDataFrame(
        [(" é", "n.d."), ("é ", None), ("", "n.d."), ("NA", "")], [" CŒUR ", "N"]
    )
    cleaned_df = clean_table(raw_df, missing_marks=["n.d."])
    assert cleaned_df.columns == ["cœur", "n"]
    assert_rows_equal(cleaned_df, [("é", None), ("NA", None)])
