"""Decode the cells of a single .xlsx file (ECMA-376) inside a Spark task."""

import io
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

# Exceptions raised for corrupt archives, malformed XML and missing parts.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    expat.ExpatError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|[\\_*].|\[(?![hms]+\])[^\]]*\]', re.IGNORECASE)
_ESCAPED_CHARACTER = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_UP_TO_LAST_ROW = re.compile(rb".*</(?:\w+:)?row>", re.DOTALL)
_NUMBERED_ROW = re.compile(rb'<row r="\d{1,9}"')
_MAX_COLUMNS = 16_384
_CHUNK_BYTES = 1 << 16

Row = tuple[int, list[str | None], list[str | None]]


class Workbook:
    """Reader for a workbook's sheets. Opening or reading a corrupt file raises one of `DAMAGE`."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook_part = dict(self._links("").values()).get(
            "officeDocument", "xl/workbook.xml"
        )
        root = self._xml(workbook_part)
        namespace = root.tag[: root.tag.index("workbook")]
        self._tags = {
            name: namespace + name for name in ("sheetData", "v", "is", "r", "t")
        }
        relationships = self._links(workbook_part)
        parts = dict(relationships.values())
        self._sheet_parts = {
            sheet.attrib["name"]: relationships[value][1]
            for sheet in _get_section_children(root, "sheets")
            for key, value in sheet.items()
            if key.endswith("}id")
        }
        uses_1904_epoch = any(
            section.get("date1904") in ("1", "true") for section in root
        )
        self._epoch = (
            datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)
        )
        self._strings = [self._text(s) for s in self._xml(parts.get("sharedStrings"))]
        self._date_styles = _date_styles(self._xml(parts.get("styles")))

    @property
    def sheet_names(self) -> list[str]:
        return list(self._sheet_parts)

    def check(self, sheet_name: str) -> None:
        """Check that a sheet's XML is well-formed without decoding its cells."""
        with self._archive.open(self._sheet_parts[sheet_name]) as stream:
            expat.ParserCreate(namespace_separator="}").ParseFile(stream)

    def rows(
        self, sheet_name: str, shard_index: int = 0, num_shards: int = 1
    ) -> Iterator[Row]:
        """Yield the number, cell values and cell types of each non-empty row; empty cells are None.

        A sheet's chunks can be divided among `num_shards` tasks. Every shard reads row 1 and
        validates the entire XML, so all shards agree on whether the file is corrupt.
        """
        builder = ElementTree.TreeBuilder()
        validator = expat.ParserCreate(namespace_separator="}")
        document = builder.start("document", {})
        parser = ElementTree.XMLParser(target=builder)
        row_no = 0
        with self._archive.open(self._sheet_parts[sheet_name]) as stream:
            for index, chunk in enumerate(_iter_xml_chunks(stream)):
                in_shard = index % num_shards == shard_index
                if num_shards > 1:
                    validator.Parse(chunk)
                parser.feed(chunk if in_shard else _strip_cells(chunk))
                parser.flush()
                rows = next(document.iter(self._tags["sheetData"]), [])
                for row in rows:
                    row_no = int(row.get("r", row_no + 1))
                    if (in_shard or row_no == 1) and (cells := self._cells(row)):
                        yield row_no, *cells
                del rows[:]
        parser.close()

    def _cells(self, row: ElementTree.Element) -> tuple[list, list] | None:
        """Return a row's cell values and types, treating malformed and error cells as empty."""
        values, kinds, column = [], [], 0
        for cell in row:
            try:
                address = cell.get("r")
                column = _column_number(address) if address else column + 1
                kind, text = self._value(cell)
            except (LookupError, OverflowError, ValueError):
                continue
            if text:
                padding = [None] * (column - len(values))
                values += padding
                kinds += padding
                values[column - 1], kinds[column - 1] = text, kind
        return (values, kinds) if values else None

    def _value(self, cell: ElementTree.Element) -> tuple[str | None, str | None]:
        cell_type = cell.get("t")
        raw_value = cell.findtext(self._tags["v"])
        if not raw_value:
            inline = cell.find(self._tags["is"])
            return "text", None if inline is None else self._text(inline)
        match cell_type:
            case "s":
                return "text", self._strings[int(raw_value)]
            case None | "n":
                timestamp = cell.get("s", "0") in self._date_styles and self._moment(
                    raw_value
                )
                return (
                    ("date", _format_datetime(timestamp))
                    if timestamp
                    else ("number", raw_value)
                )
            case "b":
                return "boolean", str(raw_value in ("1", "true"))
            case "d":
                timestamp = datetime.fromisoformat(
                    raw_value if "-" in raw_value else f"1899-12-30T{raw_value}"
                )
                return "date", _format_datetime(
                    timestamp.replace(tzinfo=None) + timedelta(microseconds=500)
                )
            case "e":
                return None, None
        return "text", _unescape(raw_value)

    def _moment(self, serial: str) -> datetime | None:
        """Convert an Excel serial date to a datetime, or None if it is invalid or out of range."""
        try:
            days = float(serial)
            # The 1900 date system includes a nonexistent 29 February 1900, which shifts earlier dates.
            days += self._epoch.year == 1899 and 0 < days < 60
            return self._epoch + timedelta(
                milliseconds=math.floor(days * 86_400_000 + 0.5)
            )
        except (OverflowError, ValueError):
            return None

    def _text(self, item: ElementTree.Element) -> str:
        """Extract plain or rich text, excluding phonetic hints."""
        text = item.findtext(self._tags["t"], "")
        for run in item.findall(self._tags["r"]):
            text += run.findtext(self._tags["t"], "")
        return _unescape(text)

    def _xml(self, part: str | None) -> ElementTree.Element:
        return ElementTree.fromstring(
            self._archive.read(part) if part else b"<absent/>"
        )

    def _links(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each relationship ID of `part` to its type and target, skipping missing targets."""
        folder, name = posixpath.split(part)
        rels_path = posixpath.join(folder, "_rels", f"{name}.rels")
        members = self._archive.NameToInfo
        relationships = {}
        for rel in self._xml(rels_path if rels_path in members else None):
            target = posixpath.normpath(
                posixpath.join(folder, rel.attrib["Target"])
            ).lstrip("/")
            if target in members:
                relationships[rel.attrib["Id"]] = (
                    posixpath.basename(rel.attrib["Type"]),
                    target,
                )
        return relationships


def _iter_xml_chunks(stream: IO[bytes]) -> Iterator[bytes]:
    """Split sheet XML at row boundaries until a comment or CDATA, which may contain tag-like text."""
    pending = b""
    while data := stream.read(max(_CHUNK_BYTES, len(pending))):
        pending += data
        if b"<!" not in pending and (rows_match := _UP_TO_LAST_ROW.match(pending)):
            yield rows_match[0]
            pending = pending[rows_match.end() :]
    yield pending


def _strip_cells(chunk: bytes) -> bytes:
    """Reduce a chunk of numbered rows to an empty last row, which preserves the row numbering."""
    row_tags = _NUMBERED_ROW.findall(chunk)
    has_only_rows = chunk.lstrip().startswith(b"<row ") and chunk.endswith(b"</row>")
    can_strip = (
        has_only_rows
        and len(row_tags) == chunk.count(b"<row")
        and b'<row r="1"' not in row_tags
    )
    return row_tags[-1] + b"/>" if can_strip else chunk


def _get_section_children(
    root: ElementTree.Element, section_name: str
) -> list[ElementTree.Element]:
    return [
        child
        for section in root
        if section.tag.rpartition("}")[2] == section_name
        for child in section
    ]


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Return the indexes of cell styles that use a date or time number format."""
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in _get_section_children(styles, "numFmts"):
        symbols = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", "")).lower()
        is_date[int(custom_format.attrib["numFmtId"])] = any(
            letter in symbols for letter in "ymdhs"
        )
    format_ids = (
        int(xf.get("numFmtId", 0)) for xf in _get_section_children(styles, "cellXfs")
    )
    return {
        str(index)
        for index, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _column_number(address: str) -> int:
    if "A" <= address[0] <= "Z" and address[1:].isdigit():
        return ord(address[0]) - ord("A") + 1
    number = 0
    for letter in address.rstrip("0123456789").upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 < number <= _MAX_COLUMNS:
        raise ValueError(f"no such cell: {address}")
    return number


def _format_datetime(timestamp: datetime) -> str:
    return timestamp.isoformat(" ", "milliseconds").removesuffix(".000")


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER.sub(lambda m: chr(int(m[1], 16)), text)
        if "_x" in text
        else text
    )
