"""Builders for small test inputs. All names, numbers and corrupt bytes in the tests are synthetic."""

from __future__ import annotations

import io
import struct
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources.tables import SCHEMAS

BASE_TIMESTAMP = datetime(2021, 12, 20, 12, tzinfo=UTC)

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def write_table(
    folder: Path, name: str, rows: Sequence[Mapping], schema_ddl: str | None = None
) -> None:
    """Write a source table as Parquet; omitted fields are null."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl or SCHEMAS[name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), folder / f"{name}.parquet")


def write_raw_files(folder: Path, files: Mapping[str, bytes]) -> None:
    """Write the `raw_files` table with modification times one day apart."""
    rows = [
        {
            "file_path": path,
            "modified_at": BASE_TIMESTAMP + timedelta(days=day),
            "file_bytes": data,
        }
        for day, (path, data) in enumerate(files.items())
    ]
    write_table(folder, "raw_files", rows)


def write_folder(folder: Path, files: Mapping[str, bytes]) -> str:
    for name, data in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(data)
    folder.mkdir(exist_ok=True)
    return str(folder)


def build_xlsx_from_xml(rows_xml: str, shared_strings_xml: str = "") -> bytes:
    """Build an .xlsx file whose first sheet has the deliberately misleading name `sheet2.xml`."""

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    def build_sheet_xml(content: str) -> str:
        return f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{content}</sheetData></worksheet>'

    parts = {
        "_rels/.rels": build_relationships_xml(("officeDocument", "xl/workbook.xml")),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><sheets>'
            '<sheet sheetId="2" r:id="r1"/><sheet sheetId="1" r:id="r0"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": build_relationships_xml(
            ("worksheet", "worksheets/sheet1.xml"),
            ("worksheet", "/xl/worksheets/sheet2.xml"),
            ("sharedStrings", "sharedStrings.xml"),
        ),
        "xl/worksheets/sheet1.xml": build_sheet_xml(
            '<row><c r="A1"><v>99</v></c></row>'
        ),
        "xl/worksheets/sheet2.xml": build_sheet_xml(rows_xml),
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def build_xlsx(*rows: Sequence[str | None]) -> bytes:
    """Build an .xlsx file with inline strings, omitting cells whose value is None."""

    def build_cells_xml(row_no: int, row: Sequence[str | None]) -> str:
        return "".join(
            f'<c r="{chr(65 + col_index)}{row_no}" t="inlineStr"><is><t>{escape(text)}</t></is></c>'
            for col_index, text in enumerate(row)
            if text is not None
        )

    return build_xlsx_from_xml(
        "".join(
            f"<row>{build_cells_xml(n, row)}</row>" for n, row in enumerate(rows, 1)
        )
    )


def build_xls(*rows: Sequence[str | int | float | None]) -> bytes:
    """A BIFF2 .xls file in windows-1252."""
    records = [(0x09, b"\x02\x00\x10\x00"), (0x42, struct.pack("<H", 1252))]
    for row_index, row in enumerate(rows):
        for col_index, value in enumerate(row):
            cell_header = struct.pack("<HH3x", row_index, col_index)
            if isinstance(value, str):
                records.append(
                    (4, cell_header + bytes([len(value)]) + value.encode("cp1252"))
                )
            elif isinstance(value, int):
                records.append((2, cell_header + struct.pack("<H", value)))
            elif isinstance(value, float):
                records.append((3, cell_header + struct.pack("<d", value)))
    records.append((0x0A, b""))
    return b"".join(
        struct.pack("<HH", record_type, len(body)) + body
        for record_type, body in records
    )
