"""Parse cell values from .xlsx workbooks, which Spark cannot read natively. Runs on executors."""

from __future__ import annotations

import io
import posixpath
from collections.abc import Iterator
from xml.etree.ElementTree import Element, iterparse
from zipfile import ZipFile

_SHARED_STRINGS_PATH = "xl/sharedStrings.xml"


def first_sheet_rows(content: bytes) -> Iterator[list[str]]:
    """Yield each row of the first sheet as a list of strings, omitting trailing empty cells."""
    with ZipFile(io.BytesIO(content)) as workbook:
        has_shared_strings = _SHARED_STRINGS_PATH in workbook.namelist()
        shared_strings = (
            [
                _extract_text(item)
                for item in _iter_elements(workbook, _SHARED_STRINGS_PATH, "si")
            ]
            if has_shared_strings
            else []
        )
        for row in _iter_elements(workbook, _get_first_sheet_path(workbook), "row"):
            values, col_index = {}, -1
            for cell in row:
                col_index = (
                    _parse_column_index(cell.get("r"))
                    if cell.get("r")
                    else col_index + 1
                )
                if value := _get_cell_value(cell, shared_strings):
                    values[col_index] = value
            yield [
                values.get(col_index, "")
                for col_index in range(max(values, default=-1) + 1)
            ]


def _iter_elements(workbook: ZipFile, part_path: str, tag: str) -> Iterator[Element]:
    with workbook.open(part_path) as stream:
        for _, element in iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _get_first_sheet_path(workbook: ZipFile) -> str:
    sheet = next(_iter_elements(workbook, "xl/workbook.xml", "sheet"))
    relationship_id = next(
        value for name, value in sheet.items() if name.endswith("}id")
    )
    relationships = _iter_elements(
        workbook, "xl/_rels/workbook.xml.rels", "Relationship"
    )
    target = next(
        rel.get("Target") for rel in relationships if rel.get("Id") == relationship_id
    )
    return posixpath.join("xl", target).lstrip("/")


def _extract_text(item: Element) -> str:
    return "".join(
        run.text or "" for path in ("{*}t", "{*}r/{*}t") for run in item.iterfind(path)
    )


def _get_cell_value(cell: Element, shared_strings: list[str]) -> str:
    inline_string = cell.find("{*}is")
    raw_value = cell.findtext("{*}v", "")
    if inline_string is not None:
        return _extract_text(inline_string)
    return (
        shared_strings[int(raw_value)]
        if raw_value and cell.get("t") == "s"
        else raw_value
    )


def _parse_column_index(cell_ref: str) -> int:
    """Return the zero-based column index of a cell reference, e.g. 0 for 'A7' and 26 for 'AA7'."""
    letters = reversed(cell_ref.rstrip("0123456789"))
    return (
        sum(
            (ord(letter) - ord("A") + 1) * 26**power
            for power, letter in enumerate(letters)
        )
        - 1
    )
