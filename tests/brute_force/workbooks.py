"""Reference parsers that read survey workbook cells with regular expressions and text dates by trying each format."""

import html
import io
import re
import zipfile
from contextlib import suppress
from datetime import date, datetime, timedelta

DATE_FORMATS = [
    fmt.replace("-", sep)
    for fmt in ("%Y-%m-%d", "%d-%m-%Y", "%m-%d-%Y")
    for sep in "-./"
]
DATE_FORMATS += ["%d %b %Y", "%d %B %Y", "%b %d, %Y", "%B %d, %Y"]
TIME_SUFFIX_PATTERN = r"[ T]([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d)?(Z|[+-]\d\d:\d\d)?$"


def _text(xml: str) -> str:
    return html.unescape("".join(re.findall(r"(?s)<t(?: [^>]*)?>(.*?)</t>", xml)))


def read_survey_cells(data: bytes | None) -> dict[tuple[int, int], str | float | date]:
    if not zipfile.is_zipfile(io.BytesIO(data or b"")):
        return {}
    archive = zipfile.ZipFile(io.BytesIO(data))
    parts = {
        name.removeprefix("xl/"): archive.read(name).decode()
        for name in archive.namelist()
    }
    if not (
        sheet_match := re.search(
            r'name="data cleaned"[^>]*:id="(\w+)"', parts.get("workbook.xml", "")
        )
    ):
        return {}
    sheet_path = re.search(
        rf'Id="{sheet_match[1]}"[^>]*Target="([^"]*)"', parts["_rels/workbook.xml.rels"]
    )[1]
    shared_strings = list(
        map(_text, re.findall("(?s)<si>.*?</si>", parts["sharedStrings.xml"]))
    )
    date_format_ids = {
        "14",
        "22",
        *re.findall(r'(?i)numFmtId="(\d+)" formatCode="[^"]*yy', parts["styles.xml"]),
    }
    style_format_ids = re.findall(
        r'numFmtId="(\d+)"', parts["styles.xml"].partition("<cellXfs")[2]
    )
    epoch = (
        date(1904, 1, 1)
        if 'date1904="1"' in parts["workbook.xml"]
        else date(1899, 12, 30)
    )

    cells = {}
    for column, row, raw_attrs, body in re.findall(
        r'(?s)<c r="([A-Z])(\d+)"([^>/]*)>(.*?)</c>', parts[sheet_path]
    ):
        attrs = dict(re.findall(r'(\w)="(\w+)"', raw_attrs))
        value = "".join(re.findall("(?s)<v.*?>(.*)</v>", body))
        match attrs.get("t"):
            case "s":
                value = shared_strings[int(value)]
            case "inlineStr" | "e":
                value = _text(body)
            case "str":
                value = html.unescape(value)
            case _ if value:
                is_date = style_format_ids[int(attrs.get("s", 0))] in date_format_ids
                value = (
                    epoch + timedelta(int(float(value))) if is_date else float(value)
                )
        if value != "":
            cells[int(row), ord(column) - 64] = value
    return cells


def truncate_to_month(value: str | float | date | None) -> date | None:
    for fmt in DATE_FORMATS if isinstance(value, str) else ():
        with suppress(ValueError):
            return (
                datetime.strptime(re.sub(TIME_SUFFIX_PATTERN, "", value.strip()), fmt)
                .date()
                .replace(day=1)
            )
    return value.replace(day=1) if isinstance(value, date) else None
