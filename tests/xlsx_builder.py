"""Helpers for building small .xlsx files in tests."""

import io
import zipfile
from datetime import datetime, timedelta
from xml.sax.saxutils import escape, quoteattr

SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
DOCUMENT_RELS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"

# Styles: 0 general, 1 built-in date, 2 custom date, 3 number with date format characters in its unit.
STYLES_XML = f"""<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts>
<numFmt numFmtId="164" formatCode="[$-409]yyyy\\-mm\\-dd"/>
<numFmt numFmtId="165" formatCode="[Red]0&quot; days&quot;"/></numFmts>
<cellStyleXfs><xf numFmtId="14"/></cellStyleXfs>
<cellXfs><xf numFmtId="0"/><xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCellXml(str):
    """Verbatim XML for a cell, from after its `r` attribute to the end of the element."""


def build_workbook(
    sheets: dict[str, list[list]], shared: bool = True, from_1904: bool = False
) -> bytes:
    """Build an .xlsx file from a mapping of sheet names to rows.

    Cell values can be strings, numbers, booleans, datetimes or `RawCellXml`. None omits the cell.
    """
    shared_strings: list[str] = []
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def render_cell(value) -> str:
        if isinstance(value, RawCellXml):
            return value
        if isinstance(value, bool):
            return f't="b"><v>{int(value)}</v></c>'
        if isinstance(value, datetime):
            return f's="1"><v>{(value - epoch) / timedelta(days=1):.10f}</v></c>'
        if not isinstance(value, str):
            return f"><v>{value}</v></c>"
        text_xml = f'<t xml:space="preserve">{escape(value, {chr(13): "&#13;"})}</t>'
        if not shared:
            return f't="inlineStr"><is>{text_xml}</is></c>'
        shared_strings.append(f"<si>{text_xml}</si>")
        return f't="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        cells = (
            f'<c r="{_get_column_letters(index)}{row_no}" {render_cell(value)}'
            for index, value in enumerate(values)
            if value is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    parts, sheets_xml = {}, ""
    relationships = {
        "styles": ("styles", "styles.xml"),
        "strings": ("sharedStrings", "/xl/strings.xml"),
    }
    for index, (name, rows) in enumerate(sheets.items()):
        rows_xml = "".join(
            render_row(row_no, values) for row_no, values in enumerate(rows, 1)
        )
        parts[f"xl/tabs/{index}.xml"] = (
            f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{index + 1}" r:id="tab{index}"/>'
        )
        relationships[f"tab{index}"] = "worksheet", f"tabs/{index}.xml"
    parts["_rels/.rels"] = _links({"book": ("officeDocument", "xl/workbook.xml")})
    parts["xl/_rels/workbook.xml.rels"] = _links(relationships)
    parts["xl/styles.xml"] = STYLES_XML
    parts["xl/strings.xml"] = (
        f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{DOCUMENT_RELS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        f"<sheets>{sheets_xml}</sheets></workbook>"
    )
    return build_zip_archive(parts)


def build_zip_archive(parts: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def replace_part(content: bytes, part_name: str, replacement: str) -> bytes:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        return build_zip_archive(
            {n: archive.read(n) for n in archive.namelist()} | {part_name: replacement}
        )


def _links(relationships: dict[str, tuple[str, str]]) -> str:
    entries = "".join(
        f'<Relationship Id="{rel_id}" Type="{DOCUMENT_RELS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    return f'<Relationships xmlns="{PACKAGE_RELS_NS}">{entries}</Relationships>'


def _get_column_letters(index: int) -> str:
    return (_get_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )
