"""Read cell values from the first sheet of a legacy binary .xls workbook.

BIFF2, the single-sheet format written by simple exporters, is a flat list of cells and is parsed
directly. Later versions require the optional `xlrd` package on the executors.
"""

from __future__ import annotations

import struct
from collections import defaultdict
from collections.abc import Iterator

# BIFF2 record types.
_INTEGER = 2
_NUMBER = 3
_LABEL = 4
_BOOLEAN = 5
_FORMULA = 6
_FORMULA_TEXT = 7
_BEGIN, _END, _CODE_PAGE = 0x09, 0x0A, 0x42

# Code pages whose Python codec is not named `cp<number>`.
_CODE_PAGES = {367: "ascii", 10000: "mac_roman", 32768: "mac_roman", 32769: "cp1252"}

# Cell record header: row index, column index and three bytes of formatting.
_CELL_HEADER_FORMAT = "<HH3x"


def _format_cell_value(value: float | str) -> str:
    """Format a value as text. Excel stores numbers as doubles but displays integers without `.0`."""
    return repr(value).removesuffix(".0") if isinstance(value, float) else str(value)


def _iter_biff_records(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield (record type, payload) pairs. Raises `struct.error` if the file is truncated before its EOF record."""
    offset = 0
    while (header := struct.unpack_from("<HH", data, offset))[0] != _END:
        record_type, length = header
        yield record_type, data[offset + 4 : offset + 4 + length]
        offset += 4 + length


def _read_single_sheet_file(data: bytes) -> Iterator[dict[int, str]]:
    rows: dict[int, dict[int, str]] = defaultdict(dict)
    encoding, row_index, col_index = "cp1252", 0, 0
    for record_type, payload in _iter_biff_records(data):
        if record_type in (_INTEGER, _NUMBER, _LABEL, _BOOLEAN, _FORMULA):
            row_index, col_index = struct.unpack_from(_CELL_HEADER_FORMAT, payload)
            payload = payload[struct.calcsize(_CELL_HEADER_FORMAT) :]
        if record_type == _CODE_PAGE:
            code_page = int.from_bytes(payload, "little")
            encoding = _CODE_PAGES.get(code_page, f"cp{code_page}")
        elif record_type in (_LABEL, _FORMULA_TEXT):
            rows[row_index][col_index] = payload[1 : 1 + payload[0]].decode(
                encoding, "replace"
            )
        elif record_type == _INTEGER or (record_type == _BOOLEAN and not payload[1]):
            rows[row_index][col_index] = _format_cell_value(
                int.from_bytes(payload, "little")
            )
        elif record_type == _NUMBER or (
            record_type == _FORMULA and payload[6:8] != b"\xff\xff"
        ):
            rows[row_index][col_index] = _format_cell_value(
                *struct.unpack_from("<d", payload)
            )
    return (rows[index] for index in sorted(rows))


def _read_with_xlrd(data: bytes) -> Iterator[dict[int, str]]:
    try:
        import xlrd
    except ImportError:
        raise ValueError(
            "not a BIFF2 sheet, and other versions need the xlrd package"
        ) from None
    sheet = xlrd.open_workbook(file_contents=data, on_demand=True).sheet_by_index(0)
    return (
        dict(enumerate(map(_format_cell_value, sheet.row_values(index))))
        for index in range(sheet.nrows)
    )


def read_first_xls_sheet(data: bytes) -> Iterator[dict[int, str]]:
    """Return each row of the first sheet as a mapping of zero-based column index to cell text."""
    is_single_sheet = int.from_bytes(data[:2], "little") == _BEGIN
    return _read_single_sheet_file(data) if is_single_sheet else _read_with_xlrd(data)
