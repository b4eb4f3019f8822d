"""Helpers for building .xlsx test files from raw XML."""

import io
import zipfile
from xml.sax.saxutils import escape

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
PACKAGE = "http://schemas.openxmlformats.org/package/2006/relationships"
LINKS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _relationships_xml(*relationships):
    entries = "".join(
        f'<Relationship Id="{id_}" Type="{LINKS}/{type_}" Target="{target}"/>'
        for id_, type_, target in relationships
    )
    return f'<Relationships xmlns="{PACKAGE}">{entries}</Relationships>'


def make_xlsx_package(*sheets, settings="", strings="", styles="", namespace=MAIN):
    """Build a workbook from ``<sheetData>`` contents.

    Sheet files are numbered in reverse to catch readers that infer sheet order from file names.
    """
    sheet_ids = range(len(sheets), 0, -1)
    sheet_entries = "".join(
        f'<sheet name="Tab {n}" sheetId="{n}" r:id="tab{n}"/>' for n in sheet_ids
    )
    parts = {
        "_rels/.rels": _relationships_xml(
            ("book", "officeDocument", "xl/workbook.xml")
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{namespace}" xmlns:r="{LINKS}">{settings}<sheets>{sheet_entries}</sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": _relationships_xml(
            *[(f"tab{n}", "worksheet", f"worksheets/sheet{n}.xml") for n in sheet_ids],
            ("texts", "sharedStrings", "/xl/sharedStrings.xml"),
            ("looks", "styles", "styles.xml"),
        ),
        "xl/sharedStrings.xml": f'<sst xmlns="{namespace}">{strings}</sst>',
        "xl/styles.xml": f'<styleSheet xmlns="{namespace}">{styles}</styleSheet>',
    }
    for n, rows_xml in zip(sheet_ids, sheets):
        sheet_xml = f'<worksheet xmlns="{namespace}"><sheetData>{rows_xml}</sheetData></worksheet>'
        parts[f"xl/worksheets/sheet{n}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()


def make_workbook(rows):
    """Build a workbook of text cells from a ``{row_no: cells}`` mapping."""

    def render_cell(text):
        return (
            "<c/>"
            if text is None
            else f'<c t="inlineStr"><is><t>{escape(text, {chr(13): "&#13;"})}</t></is></c>'
        )

    return make_xlsx_package(
        "".join(
            f'<row r="{n}">{"".join(map(render_cell, cells))}</row>'
            for n, cells in sorted(rows.items())
        )
    )


def _sheet(layout, rows):
    data = [[row.get(column.name) for column in layout.columns] for row in rows]
    return make_workbook(dict(enumerate([layout.headers, *data], start=1)))
