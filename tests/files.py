"""Helpers for building input files with synthetic test data."""

from io import BytesIO
from xml.sax.saxutils import escape
from zipfile import ZipFile

HEADER = (
    "transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal"
)

# Office Open XML namespaces.
_MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006/relationships"


def line(
    trans_id="1",
    time="2024-03-01 10:00:00",
    amt="10,00",
    card="ann",
    result="SUCCESS",
    terminal="A",
):
    return ";".join([trans_id, time, amt, card, "PURCHASE", result, terminal])


def sheet_xml(*rows):
    """Return the XML for a header followed by rows of inline strings. Cells set to None are omitted."""

    def render_cells(row_number, row):
        cells = (
            (column, escape(text))
            for column, text in zip("ABCDE", row, strict=False)
            if text is not None
        )
        return "".join(
            f'<c r="{column}{row_number}" t="inlineStr"><is><t>{text}</t></is></c>'
            for column, text in cells
        )

    return "".join(
        f'<row r="{n}">{render_cells(n, row)}</row>'
        for n, row in enumerate([("header",), *rows], start=1)
    )


def build_workbook(sheets, shared_strings="", from_1904=False):
    """Return XLSX bytes built from a mapping of sheet names to row XML, plus the shared strings XML."""
    sheet_entries = "".join(
        f'<sheet name="{name}" sheetId="{n}" r:id="r{n}"/>'
        for n, name in enumerate(sheets, start=1)
    )
    # Number the parts in reverse to force the reader to resolve the relationships.
    parts = {
        f"r{n}": f"worksheets/sheet{len(sheets) + 1 - n}.xml"
        for n in range(1, len(sheets) + 1)
    }
    rels = [
        f'<Relationship Id="{id}" Type="{_RELATIONSHIPS_NS}/worksheet" Target="{part}"/>'
        for id, part in parts.items()
    ]
    rels.append(
        f'<Relationship Id="s" Type="{_RELATIONSHIPS_NS}/sharedStrings" Target="/xl/sharedStrings.xml"/>'
    )
    content = BytesIO()
    with ZipFile(content, "w") as workbook:
        workbook.writestr(
            "xl/workbook.xml",
            f'<workbook xmlns="{_MAIN_NS}" xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            f"<sheets>{sheet_entries}</sheets></workbook>",
        )
        workbook.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{_PACKAGE_NS}">{"".join(rels)}</Relationships>',
        )
        workbook.writestr(
            "xl/sharedStrings.xml", f'<sst xmlns="{_MAIN_NS}">{shared_strings}</sst>'
        )
        for part, rows in zip(parts.values(), sheets.values(), strict=True):
            workbook.writestr(
                f"xl/{part}",
                f'<worksheet xmlns="{_MAIN_NS}"><sheetData>{rows}</sheetData></worksheet>',
            )
    return content.getvalue()


def write_delivery(folder, day, lines=None, passports=None, cities=None, office=1):
    """Write the input files for a day in March 2024, skipping kinds set to None. `cities` maps terminal to city."""
    folder.mkdir(parents=True, exist_ok=True)
    suffix = f"{day:02d}032024_{office}"
    if lines is not None:
        (folder / f"transactions_{suffix}.txt").write_text(
            "\n".join([HEADER, *lines, ""])
        )
    if passports is not None:
        rows = sheet_xml(*(("2024-01-01", passport) for passport in passports))
        (folder / f"passport_blacklist_{suffix}.xlsx").write_bytes(
            build_workbook({"blacklist": rows})
        )
    if cities is not None:
        rows = sheet_xml(
            *((terminal, "POS", city, "Main St") for terminal, city in cities.items())
        )
        (folder / f"terminals_{suffix}.xlsx").write_bytes(
            build_workbook({"terminals": rows})
        )


def truncate_file(path):
    """Truncate a file to half its size to simulate an interrupted transfer."""
    path.write_bytes(path.read_bytes()[: path.stat().st_size // 2])


def list_file_names(folder):
    return sorted(path.name for path in folder.glob("*") if path.is_file())
