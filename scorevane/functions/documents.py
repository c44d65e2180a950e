"""Strict parsers for raw JSON and XML documents, and HTML table extraction."""

import html
import json
from html.entities import html5

from scorevane.functions.sql import literal
from scorevane.functions.text import squeeze

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_XML_OPTIONS = (
    "map('excludeAttribute', 'true', 'columnNameOfCorruptRecord', 'malformed')"
)
_XML_MISC = r"(?>\s+|<!--.*?-->|<[?!][^>]*>)*+"
_XML_WITH_ONE_ROOT = (
    rf"(?s)\A\uFEFF?({_XML_MISC}<([^\s/>]++)(?:[^>]*/>|.*</\2\s*>)){_XML_MISC}\z"
)

_QUOTED_VALUE = r"""=\s*+"[^"]*+"|=\s*+'[^']*+'"""
_ATTRIBUTES = rf"(?![\w-])(?:[^>=]++|{_QUOTED_VALUE}|=)*+>"
_NON_CONTENT = r"(?is)<(?:!--.*?-->|(script|style)\b.*?</\1\s*>)"
_TABLE = rf"(?is)<table{_ATTRIBUTES}(.*?)</table\s*>"
_ROW = rf"(?is)<tr{_ATTRIBUTES}(.*?)(?=</?tr[\s>]|\z)"
_CELL = rf"(?is)(<t[dh]{_ATTRIBUTES})(.*?)(?=</?t[dh][\s/>]|\z)"
_TAG = rf"</?[A-Za-z][\w-]*{_ATTRIBUTES}"

# Character references keyed by the text after the ampersand. Spark map lookups are linear scans, so the
# most common entities come first. Codes 128 to 159 map to Windows-1252 characters.
_ENTITIES = (
    {name: html5[name] for name in ("nbsp;", "amp;", "quot;", "lt;", "gt;")}
    | {f"#{code};": html.unescape(f"&#{code};") for code in range(128, 160)}
    | html5
)


def parse_json_document(body: str, fields: str) -> str:
    """Parse the body into a struct of ``fields``, or null unless it is exactly one complete JSON object.

    Spark's parser stops after the first value, so a sentinel field is appended to the body
    to detect trailing content.
    """
    wrapped = f"""concat('{{"document":', {body}, ',"complete":true}}')"""
    schema = literal(f"document STRUCT<{fields}>, complete BOOLEAN")
    return f"get(filter(array(from_json({wrapped}, {schema}, {_STRICT_JSON_OPTIONS})), d -> d.complete), 0).document"


def parse_xml_document(body: str, fields: str) -> str:
    """Parse the root's children into a struct of ``fields`` plus ``malformed``, which is null for well-formed XML."""
    single_root_xml = f"regexp_extract({body}, {literal(_XML_WITH_ONE_ROOT)}, 1)"
    return f"from_xml({single_root_xml}, {literal(f'{fields}, malformed STRING')}, {_XML_OPTIONS})"


def decode_entities(text: str) -> str:
    """Decode named and numeric HTML character references."""
    entity_pattern = r"#\d{1,7};?|#[xX]\p{XDigit}{1,6};?|[A-Za-z][A-Za-z0-9]*;?"
    tokens = (
        f"regexp_extract_all({text}, {literal(f'&(?:{entity_pattern})|&|[^&]+')}, 0)"
    )
    entity_map = f"from_json({literal(json.dumps(_ENTITIES, ensure_ascii=False))}, 'MAP<STRING, STRING>')"
    digits = r"regexp_extract(piece, r'\p{XDigit}+', 0)"
    code_point = f"int(conv({digits}, IF(piece RLIKE '[xX]', 16, 10), 10))"
    decoded_numeric = f"""IF({code_point} BETWEEN 1 AND {0x10FFFF} AND {code_point} NOT BETWEEN {0xD800} AND {0xDFFF},
                      decode(unhex(lpad(hex({code_point}), 8, '0')), 'UTF-32'), '\ufffd')"""
    decoded = f"""CASE WHEN piece = '&' OR NOT startswith(piece, '&') THEN piece
                       ELSE coalesce(try_element_at({entity_map}, substr(piece, 2)),
                                     IF(startswith(piece, '&#'), {decoded_numeric}, piece)) END"""
    return f"IF(contains({text}, '&'), array_join(transform({tokens}, piece -> {decoded}), ''), {text})"


def escape_markup(text: str) -> str:
    """Escape text for an XML or HTML element, including carriage returns, which parsers would normalize away."""
    for character, reference in (
        ("&", "&amp;"),
        ("<", "&lt;"),
        (">", "&gt;"),
        ("\r", "&#13;"),
    ):
        text = f"replace({text}, {literal(character)}, '{reference}')"
    return text


def _transform_table_rows(body: str, row_expr: str) -> str:
    """Apply ``row_expr`` to each row, bound as ``html_row``, of every table on a page."""
    content = f"regexp_replace({body}, {literal(_NON_CONTENT)}, '')"
    rows = f"transform(regexp_extract_all(html_table, {literal(_ROW)}, 1), html_row -> {row_expr})"
    return f"transform(regexp_extract_all({content}, {literal(_TABLE)}, 1), html_table -> {rows})"


def _extract_cell_texts() -> str:
    cells_without_tags = (
        f"transform(regexp_extract_all(html_row, {literal(_CELL)}, 2), "
        f"html_cell -> regexp_replace(html_cell, {literal(_TAG)}, ''))"
    )
    return f"transform({cells_without_tags}, bare_cell -> {squeeze(decode_entities('bare_cell'))})"


def parse_html_tables(body: str) -> str:
    """Extract a page's cell texts as nested arrays, indexed by table, row and cell.

    Tags are stripped, entities decoded and whitespace collapsed. Spans aren't expanded, and nested
    tables aren't parsed separately.
    """
    return _transform_table_rows(body, _extract_cell_texts())


def parse_html_tables_with_spans(body: str) -> str:
    """Like ``parse_html_tables``, but each cell is a struct of ``text``, ``is_header``, ``rowspan`` and ``colspan``.

    As in browsers, a missing or invalid span defaults to 1, ``colspan`` is clamped to [1, 1000], and a ``rowspan``
    of 0 means all remaining rows.
    """

    def parse_span(attribute: str) -> str:
        pattern = rf"""(?i)\A(?:{_QUOTED_VALUE}|(?!\s{attribute}\s*=)[^>])*+\s{attribute}\s*=\s*["']?\s*0*(\d{{1,6}})"""
        return f"coalesce(try_cast(regexp_extract(tag, {literal(pattern)}) AS INT), 1)"

    cell_struct = f"""named_struct('text', text, 'is_header', lower(left(tag, 3)) = '<th',
        'rowspan', {parse_span("rowspan")}, 'colspan', least(greatest({parse_span("colspan")}, 1), 1000))"""
    tags = f"regexp_extract_all(html_row, {literal(_CELL)}, 1)"
    return _transform_table_rows(
        body, f"zip_with({_extract_cell_texts()}, {tags}, (text, tag) -> {cell_struct})"
    )
