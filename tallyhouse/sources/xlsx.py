"""Read raw cell values from the first sheet of an .xlsx workbook, ignoring number formats."""

from __future__ import annotations

import posixpath
import re
import zipfile
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree
from xml.etree.ElementTree import Element


def _local_name(name: str) -> str:
    """Strip the namespace from a tag or attribute name, since it varies between OOXML dialects."""
    return name.rpartition("}")[2]


def _iter_elements(archive: zipfile.ZipFile, part: str, tag: str) -> Iterator[Element]:
    """Stream the elements of `part` that match `tag`, to avoid loading a large sheet into memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == tag:
                yield element
                element.clear()


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    rels = {}
    for rel in _iter_elements(
        archive, posixpath.join(folder, "_rels", f"{name}.rels"), "Relationship"
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        rels[rel.attrib["Id"]] = rels[posixpath.basename(rel.attrib["Type"])] = target
    return rels


def _parse_string_item(item: Element) -> str:
    """Return the text of a plain or rich-text string item, excluding phonetic hints."""
    nodes = [
        *item,
        *(node for run in item if _local_name(run.tag) == "r" for node in run),
    ]
    return "".join(node.text or "" for node in nodes if _local_name(node.tag) == "t")


def _cell_text(cell: Element, shared_strings: list[str]) -> str:
    for child in cell:
        if _local_name(child.tag) == "is":
            return _parse_string_item(child)
        if _local_name(child.tag) == "v" and child.text:
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return ""


def _column_index(cell_ref: str) -> int:
    col_number = 0
    for letter in re.match("[A-Z]{1,3}", cell_ref)[0]:
        col_number = col_number * 26 + ord(letter) - ord("A") + 1
    return col_number - 1


def read_first_xlsx_sheet(stream: BinaryIO) -> Iterator[dict[int, str]]:
    """Yield each row of the first sheet in workbook order as a mapping of zero-based column index to cell text."""
    with zipfile.ZipFile(stream) as archive:
        parts = archive.namelist()
        workbook = (
            "xl/workbook.xml"
            if "xl/workbook.xml" in parts
            else _read_relationships(archive, "")["officeDocument"]
        )
        rels = _read_relationships(archive, workbook)
        sheet = next(_iter_elements(archive, workbook, "sheet"))
        rel_id = next(
            value for name, value in sheet.attrib.items() if _local_name(name) == "id"
        )
        strings_part = rels.get("sharedStrings", "xl/sharedStrings.xml")
        shared_strings = (
            [
                _parse_string_item(item)
                for item in _iter_elements(archive, strings_part, "si")
            ]
            if strings_part in parts
            else []
        )
        for row in _iter_elements(archive, rels[rel_id], "row"):
            cells, col_index = {}, -1
            for cell in row:
                col_index = (
                    _column_index(cell.attrib["r"])
                    if "r" in cell.attrib
                    else col_index + 1
                )
                cells[col_index] = _cell_text(cell, shared_strings)
            yield cells
