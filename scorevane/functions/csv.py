"""Parse and format RFC 4180 CSV records whose field count may vary between rows."""

from scorevane.functions.sql import literal
from scorevane.functions.text import matches

_UNCLOSED_QUOTED_FIELD = '"(?:[^"]++|"")*+'


def is_valid_separator(text: str) -> bool:
    """Check that a separator is a single character other than a double quote or line break."""
    return len(text) == 1 and text not in '"\r\n'


def _build_csv_patterns(separator: str) -> tuple[str, str]:
    """Return the regex patterns for the separator and for a complete field."""
    if not is_valid_separator(separator):
        raise ValueError(
            f"A separator is one character, and no quote or line break, unlike {separator!r}."
        )
    sep_pattern = rf"\x{{{ord(separator):X}}}"
    return sep_pattern, rf'(?:{_UNCLOSED_QUOTED_FIELD}"|[^{sep_pattern}"\r]*+)'


def format_csv_record(values: str) -> str:
    """Format a string array as a CSV record, quoting only where needed. Null and '' both become an empty field."""
    escaped_field = (
        r"""IF(t RLIKE r'[",\r\n]', '"' || replace(t, '"', '""') || '"', t)"""
    )
    return f"array_join(transform({values}, t -> {escaped_field}), ',', '')"


def parse_csv_fields(record: str, separator: str = ",") -> str:
    """Split a well-formed record into an array of fields. Empty fields become null."""
    sep_pattern, field_pattern = _build_csv_patterns(separator)
    unquoted = """nullif(IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f), '')"""
    fields = f"regexp_extract_all({literal(separator)} || {record}, {literal(f'{sep_pattern}({field_pattern})')})"
    return f"transform({fields}, f -> {unquoted})"


def is_record_start(line: str, separator: str = ",") -> str:
    """Check whether a line is a well-formed record or starts one that continues in a multiline quoted field."""
    sep_pattern, field_pattern = _build_csv_patterns(separator)
    return matches(
        line,
        rf"(?:{field_pattern}{sep_pattern})*+(?:{field_pattern}\r?|{_UNCLOSED_QUOTED_FIELD})",
    )
