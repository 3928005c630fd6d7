"""Naive reference implementation of the file jobs, processing one file at a time in plain Python."""

from __future__ import annotations

import csv
import io
import re
import struct
import zipfile
from collections import Counter
from dataclasses import dataclass
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal
from functools import cache
from xml.etree import ElementTree

import pyarrow.parquet as pq

csv.field_size_limit(2**30)

NULL_MARKERS = {"", "NA", "N/A", "NULL", "null", "nan", "NaN", "None"}
Rows = list[list[str]]


def decode(data: bytes, declared_charset: str | None = None) -> tuple[str, str]:
    if data.startswith(b"\xef\xbb\xbf"):
        encoding = "utf-8-sig"
    elif data.startswith((b"\xff\xfe", b"\xfe\xff")):
        encoding = "utf-16"
    elif declared_charset is not None:
        encoding = declared_charset.lower()
    elif data.decode(errors="ignore").encode() == data:
        encoding = "utf-8"
    else:
        encoding = (
            "iso-8859-1"
            if set(data) & {0x81, 0x8D, 0x8F, 0x90, 0x9D}
            else "windows-1252"
        )
    try:
        return encoding, data.decode(encoding, "replace")
    except LookupError:
        return encoding, ""


def _read_csv_rows(text: str, delimiter: str) -> Rows:
    return [
        row
        for row in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter)
        if row
    ]


def choose_delimiter(text: str) -> str:
    return (
        ";" if any(len(header) > 1 for header in _read_csv_rows(text, ";")[:1]) else ","
    )


def sniff_delimiter(text: str) -> str:
    first_line = next((line for line in re.split("[\r\n]", text) if line), "")
    unquoted_text = "".join(first_line.split('"')[::2])
    most_frequent = max(";,\t|", key=unquoted_text.count)
    return most_frequent if most_frequent in unquoted_text else ","


def parse_csv(text: str, delimiter: str) -> Rows | None:
    """An unclosed quote shows by swallowing the line that is added here."""
    *rows, last_row = _read_csv_rows(text + "\nend", delimiter)
    if last_row != ["end"] or not rows or max(map(len, rows)) > len(rows[0]):
        return None
    return [row + [""] * (len(rows[0]) - len(row)) for row in rows]


def _read_xlsx_cells(data: bytes) -> list[dict[int, str]]:
    archive = zipfile.ZipFile(io.BytesIO(data))
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    sheet = parts["xl/workbook.xml"].find(".//{*}sheet")
    rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
    target = (
        parts["xl/_rels/workbook.xml.rels"].find(f"*[@Id='{rel_id}']").get("Target")
    )
    shared_strings = [
        "".join(item.itertext()) for item in parts.get("xl/sharedStrings.xml", [])
    ]
    rows = []
    for row in parts[target[1:] if target[0] == "/" else f"xl/{target}"].findall(
        ".//{*}row"
    ):
        rows.append({})
        for cell in row:
            col_letters, text = cell.get("r").rstrip("0123456789"), "".join(
                cell.itertext()
            )
            col_no = sum(
                (ord(c) - 64) * 26**power
                for power, c in enumerate(reversed(col_letters))
            )
            rows[-1][col_no] = (
                shared_strings[int(text)] if cell.get("t") == "s" else text
            )
    return rows


def _read_xls_cells(data: bytes) -> list[dict[int, str]]:
    stream, rows = io.BytesIO(data), {}
    while (header := struct.unpack("<HH", stream.read(4)))[0] != 0x0A:
        body = stream.read(header[1])
        if header[0] in (2, 3, 4):
            row_index, col_index = struct.unpack("<HH", body[:4])
            (value,) = (
                [body[8:].decode("cp1252")]
                if header[0] == 4
                else struct.unpack("Hd"[header[0] - 2], body[7:])
            )
            is_integral = isinstance(value, float) and value.is_integer()
            rows.setdefault(row_index, {})[col_index + 1] = str(
                int(value) if is_integral else value
            )
    return [rows[row_index] for row_index in sorted(rows)]


def parse_workbook(data: bytes, extension: str) -> Rows | None:
    try:
        cells = _read_xls_cells(data) if extension == "xls" else _read_xlsx_cells(data)
        rows = [row for row in cells if any(row.values())]
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, struct.error):
        return None
    if not rows:
        return None
    num_columns = max(col_no for col_no, text in rows[0].items() if text)
    return [
        [row.get(col_no, "") for col_no in range(1, num_columns + 1)] for row in rows
    ]


def clean_value(text: str) -> str | None:
    text = text.replace("\N{REPLACEMENT CHARACTER}", "").strip()
    return None if text in NULL_MARKERS else text


def number(text: str | None) -> float | None:
    return (
        float(text) if text and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text) else None
    )


def integer(text: str | None) -> int | None:
    if number(text) is None:
        return None
    value = int(Decimal(text).to_integral_value(ROUND_HALF_UP))
    return value if -(2**31) <= value < 2**31 else None


@dataclass
class ParsedFile:
    path: str
    modified_at: datetime
    data: bytes
    collides: bool = False
    charset: str | None = None

    def __post_init__(self) -> None:
        self.stem, self.format = self.path.rsplit(".", 1)
        self.rows = (
            parse_workbook(self.data, self.format) if self.format != "csv" else None
        )
        if self.format == "csv":
            self.encoding, self.text = decode(self.data, self.charset)
            self.delimiter = choose_delimiter(self.text)
            self.rows = parse_csv(self.text, self.delimiter)
        header, *records = self.rows or [[]]
        self.headers = [name.lower().strip() for name in header]
        cleaned = (tuple(map(clean_value, record)) for record in records)
        self.records = [record for record in dict.fromkeys(cleaned) if any(record)]
        is_valid = self.rows and len(set(self.headers)) == len(self.headers)
        self.status_alone = "ok" if is_valid else "failed"

    @property
    def status(self) -> str:
        return "collision" if self.collides else self.status_alone

    def named_records(self) -> list[tuple[int, dict[str, str | None]]]:
        return [
            (row_no, dict(zip(self.headers, record)))
            for row_no, record in enumerate(self.records, 1)
        ]


@cache
def table(source: str, name: str) -> list[dict]:
    return pq.read_table(f"{source}/{name}.parquet").to_pylist()


@cache
def listed(source: str) -> list[ParsedFile]:
    rows = [
        r
        for r in table(source, "raw_files")
        if re.fullmatch(r"[^/]*\.(csv|xlsx?)", r["file_path"])
    ]
    files = [
        ParsedFile(row["file_path"], row["modified_at"], row["file_bytes"])
        for row in rows
    ]
    stem_counts = Counter(file.stem for file in files)
    for file in files:
        file.collides = stem_counts[file.stem] > 1
    return files


def load_valid_files(source: str) -> list[ParsedFile]:
    return [file for file in listed(source) if file.status == "ok"]
