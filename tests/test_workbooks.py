"""Tests for reading Excel workbooks. The corrupt files are synthetic."""

import re
from datetime import date, timedelta
from io import BytesIO
from xml.dom.minidom import parseString
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
import pytest

from nightledger.plans.queries import load_blacklist_workbooks, load_terminal_workbooks
from nightledger.storage.warehouse import Warehouse
from tests.files import sheet_xml, build_workbook
from tests.support import assert_same_rows, collect_as_strings, write_tables

SHARED_STRINGS_XML = """
    <si><t xml:space="preserve"> padded </t></si>
    <si><r><rPr><b/></rPr><t>bold</t></r><r><t> and plain</t></r><rPh><t>hint</t></rPh></si>
    <si><t>a_x000D_b_x005F_x0041_</t></si>
    <si><t/></si>"""


def write_workbook_tables(tmp_path, **workbooks):
    files = [
        {"file_name": name, "file_date": "2024-04-04", "content": content}
        for name, content in workbooks.items()
    ]
    return write_tables(tmp_path / "data", workbook_files=files)


def test_cells_are_read_as_displayed_text(spark, tmp_path):
    rows_xml = """
        <row r="1"><c r="A1" t="s"><v>0</v></c></row>
        <row r="2"><c r="A2" t="s"><v>0</v></c><c r="C2" t="s"><v>1</v></c><c r="D2" t="s"><v>2</v></c></row>
        <row r="4"><c r="A4"><v>1.2345E+11</v></c><c r="B4"><v>7.0</v></c><c r="C4" t="s"><v>3</v></c></row>
        <row><c t="str"><f>A1</f><v>formula</v></c><c/><c><v>2.5</v></c></row>
        <row r="6"><c r="A6" s="1"/><c r="B6" t="s"><v>3</v></c><c r="AA6"><v>1</v></c></row>"""
    workbook = build_workbook(
        {
            "notes": sheet_xml(["other"]),
            "terminals": rows_xml,
            "Terminals": sheet_xml(["other"]),
        },
        SHARED_STRINGS_XML,
    )
    assert collect_as_strings(
        load_terminal_workbooks(
            spark, write_workbook_tables(tmp_path, terminals=workbook)
        ).drop("file_name")
    ) == [
        ("2", " padded ", None, "bold and plain", "a\rb_x0041_"),
        ("4", "123450000000", "7", None, None),
        ("5", "formula", None, "2.5", None),
    ]


def test_dates_use_workbook_date_system(spark, tmp_path):
    serial_date_xml = '<row r="2"><c r="A2"><v>45352.99</v></c></row>'
    text_dates_xml = sheet_xml(
        ["2024-02-29"],
        ["2023-02-29"],
        ["01.03.2024"],
        [" 2024-03-01"],
        [None, "no date"],
    )
    workbooks = {
        "passport_blacklist_a": build_workbook({"blacklist": serial_date_xml}),
        "passport_blacklist_b": build_workbook(
            {"blacklist": serial_date_xml}, from_1904=True
        ),
        "passport_blacklist_c": build_workbook({"blacklist": text_dates_xml}),
    }
    entries = collect_as_strings(
        load_blacklist_workbooks(spark, write_workbook_tables(tmp_path, **workbooks))
    )
    assert [row[-1] for row in entries] == [
        "2024-03-01",
        "2028-03-02",
        "2024-02-29",
        None,
        None,
        None,
        None,
    ]


def test_unreadable_files_are_reported_without_failing_load(spark, tmp_path):
    valid_workbook = build_workbook({"terminals": sheet_xml(["T1"])})
    data_dir = write_workbook_tables(
        tmp_path,
        terminals_good=valid_workbook,
        Terminals_stray=valid_workbook,
        terminals_empty=b"",
        terminals_cut=valid_workbook[: len(valid_workbook) // 2],
        terminals_half=build_workbook({"terminals": sheet_xml(["T2"]) + "<row>"}),
        terminals_renamed=build_workbook({"TERMINALS": sheet_xml(["T3"])}),
    )
    warehouse = Warehouse(spark)
    load_terminal_workbooks(spark, data_dir, warehouse.uri)
    assert collect_as_strings(warehouse.read("dim_terminals")) == [
        ("T1", None, None, None, None, None)
    ]
    assert dict(collect_as_strings(warehouse.read("unread_terminals_workbooks"))) == {
        "terminals_cut": "unreadable",
        "terminals_empty": "unreadable",
        "terminals_half": "unreadable",
        "terminals_renamed": "no_sheet",
    }


def read_cells_with_dom(content, sheet_name):
    """Return cell values by address and the workbook's serial date epoch, using a naive reference parser."""
    try:
        archive = ZipFile(BytesIO(content))
    except BadZipFile:
        return {}, None

    def find_elements(part, tag):
        return (
            parseString(archive.read(part)).getElementsByTagNameNS("*", tag)
            if part in archive.namelist()
            else []
        )

    def extract_text(node, tag):
        elements = (
            element
            for element in node.getElementsByTagNameNS("*", tag)
            if element.parentNode.localName != "rPh"
        )
        text = "".join(
            child.data for element in elements for child in element.childNodes
        )
        return re.sub("_x([0-9A-F]{4})_", lambda match: chr(int(match[1], 16)), text)

    shared_strings = [
        extract_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    cells = {}
    relationship_ids = [
        sheet.getAttribute("r:id")
        for sheet in find_elements("xl/workbook.xml", "sheet")
        if sheet.getAttribute("name") == sheet_name
    ]
    for relationship in find_elements("xl/_rels/workbook.xml.rels", "Relationship"):
        if relationship.getAttribute("Id") in relationship_ids:
            for cell in find_elements(
                "xl/" + relationship.getAttribute("Target").removeprefix("/xl/"), "c"
            ):
                convert = {
                    "s": lambda index: shared_strings[int(index)],
                    "str": str,
                }.get(cell.getAttribute("t"), float)
                raw_value = extract_text(cell, "v")
                cells[cell.getAttribute("r")] = (
                    convert(raw_value) if raw_value else extract_text(cell, "t")
                )
    uses_1904_epoch = any(
        props.getAttribute("date1904") in ("1", "true")
        for props in find_elements("xl/workbook.xml", "workbookPr")
    )
    return {address: value for address, value in cells.items() if value != ""}, (
        date(1904, 1, 1) if uses_1904_epoch else date(1899, 12, 30)
    )


def as_text(value, day_zero):
    return str(int(value)) if isinstance(value, float) else value


def as_date(value, day_zero):
    if isinstance(value, float):
        return day_zero + timedelta(int(value))
    try:
        return date.fromisoformat(value) if value and len(value) == 10 else None
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("query", "prefix", "sheet", "columns"),
    [
        (
            load_terminal_workbooks,
            "terminals",
            "terminals",
            dict.fromkeys("ABCD", as_text),
        ),
        (
            load_blacklist_workbooks,
            "passport_blacklist",
            "blacklist",
            {"B": as_text, "A": as_date},
        ),
    ],
)
def test_sample_workbooks_match_reference_reader(
    spark, data_root, query, prefix, sheet, columns
):
    expected = []
    for file in pq.read_table(data_root / "sf0.1/workbook_files.parquet").to_pylist():
        if file["file_name"].startswith(prefix):
            cells, day_zero = read_cells_with_dom(file["content"], sheet)
            for row_number in {
                int(address[1:])
                for address in cells
                if address.rstrip("0123456789") in columns
            } - {1}:
                values = (
                    convert(cells.get(f"{letter}{row_number}"), day_zero)
                    for letter, convert in columns.items()
                )
                expected.append((file["file_name"], row_number, *values))
    assert expected
    assert_same_rows(query(spark, str(data_root / "sf0.1")).collect(), expected)
