"""Streaming reader and writer for the parts of an xlsx file. A sheet is never fully loaded into memory."""

import io
import lzma
import posixpath
import re
import zipfile
import zlib
from array import array
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import lru_cache
from xml.etree import ElementTree
from xml.etree.ElementTree import Element
from xml.sax.saxutils import quoteattr

# Maximum sheet dimensions in the xlsx format.
MAX_ROWS, MAX_COLUMNS = 1_048_576, 16_384
# Cell style indexes used in written files.
DATE_STYLE, TIME_STYLE = 1, 2

# Exceptions that a corrupt archive, or malformed XML inside it, can raise.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
)
CORRUPT_WORKBOOK_ERRORS = (
    *_ARCHIVE_ERRORS,
    ElementTree.ParseError,
    LookupError,
    OverflowError,
    ValueError,
)

_XML_CHUNK_SIZE = 1 << 14
# IDs of the built-in number formats that display a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, 50, 51, 54, 57, 58}
# Matches the literal and non-displayed parts of a custom number format.
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|[\\_*].|\[(?!h+\]|s+\])[^]]*\]|am/pm')

# Office Open XML namespaces and content types.
_SCHEMA_BASE_URL = "http://schemas.openxmlformats.org"
_MAIN = f"{_SCHEMA_BASE_URL}/spreadsheetml/2006/main"
_LINKS = f"{_SCHEMA_BASE_URL}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-"


def column_letters(col_no: int) -> str:
    """Convert a 1-based column number to its letters, e.g. 1 to A and 27 to AA."""
    quotient, remainder = divmod(col_no - 1, 26)
    return (column_letters(quotient) if quotient else "") + chr(ord("A") + remainder)


@lru_cache(MAX_COLUMNS)
def _column_number(letters: str) -> int:
    number = 0
    for letter in letters.upper():
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= MAX_COLUMNS:
        raise ValueError(f"There is no column {letters}.")
    return number


@lru_cache
def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


@lru_cache(1 << 14)
def _serial_to_datetime(serial: float, from_1904: bool) -> datetime | None:
    # The 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30 + (serial < 60))
    )
    in_range = 0 <= serial < (datetime.max - epoch).days + 1
    return (
        epoch + timedelta(milliseconds=round(serial * 86_400_000)) if in_range else None
    )


def _text(element: Element) -> str:
    """Extract the text of a shared or inline string, concatenating any rich text runs."""
    text = ""
    for child in element[:]:
        name = _local_name(child.tag)
        text += (
            (child.text or "") if name == "t" else _text(child) if name == "r" else ""
        )
    return text


def _is_date_format(format_code: str) -> bool:
    """Return whether a custom format displays a date. "m" means minutes only alongside hours or seconds."""
    letters = set(
        _FORMAT_LITERAL_PATTERN.sub("", format_code.lower()).partition(";")[0]
    )
    return bool(letters & {"d", "y"}) or letters & {"h", "m", "s"} == {"m"}


class Workbook:
    """An open xlsx file. ``sheets`` lists each sheet's name and part path; sheets are decompressed on demand."""

    def __init__(self, data: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(data))
        relationships = [
            rel.attrib for rel in self._children("_rels/workbook.xml.rels", "*")
        ]
        targets_by_id = {rel["Id"]: rel["Target"] for rel in relationships}
        targets_by_type = {
            rel["Type"].rpartition("/")[2]: rel["Target"] for rel in relationships
        }
        tree = ElementTree.parse(self._open("workbook.xml"))
        sheet_attrs = (
            {key.rpartition("}")[2]: value for key, value in s.items()}
            for s in tree.findall("{*}sheets/*")
        )
        self.sheets = [
            (sheet["name"], targets_by_id[sheet["id"]]) for sheet in sheet_attrs
        ]
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in tree.findall("{*}workbookPr")
        )
        self._date_styles = (
            self._styles_of_dates(targets_by_type["styles"])
            if "styles" in targets_by_type
            else set()
        )

        # With millions of shared strings, a single buffer plus offsets uses far less memory than a list.
        self._texts = bytearray()
        self._text_bounds = array("q", [0])
        for item in (
            self._children(targets_by_type["sharedStrings"], "*")
            if "sharedStrings" in targets_by_type
            else ()
        ):
            self._texts += _text(item).encode()
            self._text_bounds.append(len(self._texts))

    def rows(self, part: str) -> Iterator[tuple[int, list[tuple]]]:
        """Yield the row number and cells of each non-empty row. Each cell is (column, text, number, timestamp)."""
        row_no = 0
        for row in self._children(part, "*/{*}sheetData"):
            row_no = int(row.get("r", row_no + 1))
            if cells := list(self._cells(row)):
                yield row_no, cells

    def _open(self, part: str):
        return self._archive.open(posixpath.normpath(posixpath.join("/xl", part))[1:])

    def _children(self, part: str, path: str) -> Iterator[Element]:
        """Stream the children of the element at ``path``, removing each from the tree once the next one starts."""
        builder = ElementTree.TreeBuilder()
        root = builder.start("top", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._open(part) as stream:
            while chunk := stream.read(_XML_CHUNK_SIZE):
                parser.feed(chunk)
                for parent in root.findall(path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from root.findall(f"{path}/*")

    def _styles_of_dates(self, part: str) -> set[str]:
        styles = ElementTree.parse(self._open(part))
        custom_formats = {
            entry.get("numFmtId"): entry.get("formatCode", "")
            for entry in styles.findall("{*}numFmts/*")
        }
        format_ids = (
            style.get("numFmtId", "0") for style in styles.findall("{*}cellXfs/*")
        )
        date_flags = (
            (
                _is_date_format(custom_formats[fmt_id])
                if fmt_id in custom_formats
                else int(fmt_id) in _DATE_FORMAT_IDS
            )
            for fmt_id in format_ids
        )
        return {str(index) for index, is_date in enumerate(date_flags) if is_date}

    def _cells(self, row: Element) -> Iterator[tuple]:
        col_no = 0
        # Iterating over a slice is faster than over the element, which ends each iteration by raising an exception.
        for cell in row[:]:
            col_no = (
                _column_number(cell.get("r", "").rstrip("0123456789")) or col_no + 1
            )
            cell_type, value = cell.get("t", "n"), None
            for child in cell[:]:
                if _local_name(child.tag) == (
                    "is" if cell_type == "inlineStr" else "v"
                ):
                    value = _text(child) if cell_type == "inlineStr" else child.text
            if value and cell_type == "s":
                value = self._texts[
                    self._text_bounds[int(value)] : self._text_bounds[int(value) + 1]
                ].decode()
            if not value:
                continue
            if cell_type == "n":
                number = float(value)
                yield col_no, None, number, (
                    self._time(number)
                    if cell.get("s", "0") in self._date_styles
                    else None
                )
            elif cell_type in ("s", "inlineStr", "str"):
                yield col_no, value, None, None
            elif cell_type == "b":
                yield col_no, "FALSE" if value == "0" else "TRUE", None, None
            elif cell_type == "d":
                yield col_no, *self._written_out(value)

    def _time(self, serial: float) -> datetime | None:
        return _serial_to_datetime(serial, self._from_1904)

    def _written_out(self, value: str) -> tuple:
        """Parse an ISO 8601 date into (text, serial number, timestamp). A time without a date remains text."""
        try:
            timestamp = datetime.fromisoformat(value).replace(tzinfo=None)
        except ValueError:
            return value, None, None
        return None, (timestamp - self._time(100)) / timedelta(days=1) + 100, timestamp


def _build_static_parts(sheet_name: str) -> dict[str, str]:
    """Build every part of a single-sheet workbook except the worksheet itself."""

    def build_relationships(**targets: str) -> str:
        entries = (
            f'<Relationship Id="{rel_type}" Type="{_LINKS}/{rel_type}" Target="{target}"/>'
            for rel_type, target in targets.items()
        )
        return f'<Relationships xmlns="{_SCHEMA_BASE_URL}/package/2006/relationships">{"".join(entries)}</Relationships>'

    part_types = {
        "workbook": "sheet.main",
        "styles": "styles",
        "worksheets/sheet1": "worksheet",
    }
    content_types = (
        f'<Default Extension="rels" ContentType="{_CONTENT_TYPE_PREFIX}package.relationships+xml"/>'
        + "".join(
            f'<Override PartName="/xl/{part}.xml" ContentType="{_CONTENT_TYPE_PREFIX}officedocument.spreadsheetml.{part_type}+xml"/>'
            for part, part_type in part_types.items()
        )
    )
    sheet = f'<sheet name={quoteattr(sheet_name)} sheetId="1" r:id="worksheet"/>'
    styles = "".join(
        f'<xf numFmtId="{fmt_id}" xfId="0" applyNumberFormat="1"/>'
        for fmt_id in (0, 14, 22)
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_SCHEMA_BASE_URL}/package/2006/content-types">{content_types}</Types>',
        "_rels/.rels": build_relationships(officeDocument="xl/workbook.xml"),
        "xl/_rels/workbook.xml.rels": build_relationships(
            worksheet="worksheets/sheet1.xml", styles="styles.xml"
        ),
        "xl/workbook.xml": f'<workbook xmlns="{_MAIN}" xmlns:r="{_LINKS}"><sheets>{sheet}</sheets></workbook>',
        "xl/styles.xml": f"""<styleSheet xmlns="{_MAIN}"><fonts><font><sz val="11"/></font></fonts>
            <fills><fill><patternFill patternType="none"/></fill></fills><borders><border/></borders>
            <cellStyleXfs><xf/></cellStyleXfs><cellXfs>{styles}</cellXfs></styleSheet>""",
    }


class _DrainableBuffer(bytearray):
    """A write-only file-like buffer whose contents can be drained incrementally."""

    def write(self, data: bytes) -> int:
        self.extend(data)
        return len(data)

    def flush(self) -> None:
        pass


def workbook_lines(
    sheet_name: str, rows: Iterable[bytes], force_zip64: bool
) -> Iterator[bytes]:
    """Build a single-sheet workbook from row XML, yielding chunks that must each be followed by a newline.

    Spark's text sink appends that newline, so the compressed bytes are split on existing newlines, and the archive
    comment serves as the final one. Set ``force_zip64`` if the sheet's XML may exceed 2 GB.
    """
    buffer = _DrainableBuffer()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1) as archive:
        archive.comment = b"\n"
        for name, text in _build_static_parts(sheet_name).items():
            archive.writestr(name, text)
        with archive.open(
            "xl/worksheets/sheet1.xml", "w", force_zip64=force_zip64
        ) as sheet:
            sheet.write(f'<worksheet xmlns="{_MAIN}"><sheetData>'.encode())
            for row_xml in rows:
                sheet.write(row_xml)
                if (end := buffer.rfind(b"\n")) >= 0:
                    yield bytes(buffer[:end])
                    del buffer[: end + 1]
            sheet.write(b"</sheetData></worksheet>")
    yield bytes(buffer[:-1])
