"""Extract raw cell values from one sheet of an .xlsx file. Type casting is left to Spark."""

import posixpath
import re
import sys
import zlib
from collections.abc import Iterable, Iterator
from io import BytesIO
from itertools import batched
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse
from zipfile import BadZipFile, ZipFile

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RAW_ROW_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "file_date": pa.date32(),
        "problem": pa.string(),
        "row_no": pa.int64(),
        "from_1904": pa.bool_(),
        "cells": pa.list_(pa.struct({"text": pa.string(), "number": pa.string()})),
    }
)
_ROWS_PER_BATCH = 10_000
_CORRUPT_FILE_ERRORS = (
    BadZipFile,
    zlib.error,
    ParseError,
    EOFError,
    LookupError,
    ValueError,
    OSError,
    RuntimeError,
)


def _namespace(element: Element) -> str:
    """Return the element's XML namespace. XLSX has two, and exact lookups are several times faster than wildcards."""
    return element.tag[: element.tag.find("}") + 1]


def _iter_elements(workbook: ZipFile, part: str, tag: str) -> Iterator[Element]:
    with workbook.open(part) as stream:
        for _, element in iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _extract_text(item: Element, namespace: str) -> str:
    """Extract plain or rich text without phonetic hints, decoding `_x000D_`-style escapes of XML-unsafe characters."""
    text = "".join(
        [
            run.findtext(f"{namespace}t", "")
            for run in (item, *item.findall(f"{namespace}r"))
        ]
    )
    if "_x" not in text:
        return text
    code_units = re.sub(
        "_x([0-9A-Fa-f]{4})_", lambda escape: chr(int(escape[1], 16)), text
    )
    return code_units.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _parse_cell(
    cell: Element, namespace: str, shared_strings: list[str]
) -> dict | None:
    cell_type = cell.get("t", "n")
    raw_value = cell.findtext(f"{namespace}v")
    if cell_type == "inlineStr":
        return {
            "text": "".join(
                [
                    _extract_text(item, namespace)
                    for item in cell.findall(f"{namespace}is")
                ]
            )
        }
    if not raw_value:
        return None
    match cell_type:
        case "n":
            return {"number": raw_value}
        case "s":
            return {"text": shared_strings[int(raw_value)]}
        case "b":
            return {"text": "TRUE" if raw_value == "1" else "FALSE"}
        case "d":
            return {"text": raw_value.partition("T")[0]}
        case "e":
            return {}
    return {"text": raw_value}


def _column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789"):
        column_number = column_number * 26 + ord(letter) - ord("A") + 1
    return column_number - 1


def _rows(
    workbook: ZipFile, part: str, shared_strings: list[str], width: int
) -> Iterator[tuple[int, list]]:
    row_no = 0
    for row in _iter_elements(workbook, part, "row"):
        row_no = int(row.get("r", row_no + 1))
        index = -1
        cells = [None] * width
        namespace = _namespace(row)
        for cell in row.findall(f"{namespace}c"):
            index = (
                _column_index(cell_ref) if (cell_ref := cell.get("r")) else index + 1
            )
            if index < width:
                cells[index] = _parse_cell(cell, namespace, shared_strings)
        yield row_no, cells


def _read_sheet(workbook: ZipFile, sheet_name: str, width: int) -> Iterable[dict]:
    workbook_xml = fromstring(workbook.read("xl/workbook.xml"))
    sheet = next(
        (
            s
            for s in workbook_xml.iterfind("{*}sheets/{*}sheet")
            if s.get("name") == sheet_name
        ),
        None,
    )
    if sheet is None:
        return [{"problem": "no_sheet"}]
    rels = fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    parts = {
        rel.get("Id"): posixpath.normpath(posixpath.join("/xl", rel.attrib["Target"]))[
            1:
        ]
        for rel in rels
    }
    string_tables = [
        parts[rel.get("Id")]
        for rel in rels
        if rel.attrib["Type"].endswith("/sharedStrings")
    ]
    shared_strings = [
        _extract_text(item, _namespace(item))
        for table in string_tables
        for item in _iter_elements(workbook, table, "si")
    ]
    from_1904 = any(
        p.get("date1904") in ("1", "true")
        for p in workbook_xml.iterfind("{*}workbookPr")
    )
    [sheet_part] = [
        parts[value] for name, value in sheet.attrib.items() if name.endswith("}id")
    ]
    rows = _rows(workbook, sheet_part, shared_strings, width)
    return (
        {"row_no": row_no, "cells": cells, "from_1904": from_1904}
        for row_no, cells in rows
    )


def _to_record_batches(
    file_metadata: dict, rows: Iterable[dict]
) -> list[pa.RecordBatch]:
    chunks = batched((file_metadata | row for row in rows), _ROWS_PER_BATCH)
    return [pa.RecordBatch.from_pylist(chunk, RAW_ROW_SCHEMA) for chunk in chunks]


def unpack_sheets(
    files: Iterable[pa.RecordBatch], sheet_name: str, width: int
) -> Iterator[pa.RecordBatch]:
    """Yield each file's sheet rows (first `width` cells) or a single `problem` row, never a partial sheet.

    Cells have either `text` or `number` set. Error cells have neither, and missing or empty cells are null.
    """
    for batch in files:
        for file_metadata, content in zip(
            batch.drop_columns("content").to_pylist(), batch["content"], strict=True
        ):
            try:
                with ZipFile(BytesIO(content.as_py())) as workbook:
                    sheet_batches = _to_record_batches(
                        file_metadata, _read_sheet(workbook, sheet_name, width)
                    )
            except _CORRUPT_FILE_ERRORS:
                sheet_batches = _to_record_batches(
                    file_metadata, [{"problem": "unreadable"}]
                )
            yield from sheet_batches
