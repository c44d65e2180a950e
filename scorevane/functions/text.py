"""String helpers for whitespace, localized numbers, labels and header keywords."""

import re
from collections.abc import Iterable

from scorevane.functions.sql import literal

# Characters with the Unicode White_Space property. Spark's built-in trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
PLAIN_DECIMAL = r"[+-]?\d+(?:\.\d+)?"
DECIMAL = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?"
INTEGER = r"[+-]?\d+"
MAX_LABEL_LENGTH = 120


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def squeeze(text: str) -> str:
    """Trim the text and collapse each run of Unicode whitespace into a single space."""
    return f"trim(regexp_replace({text}, {literal(SPACE + '+')}, ' '))"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"({text} RLIKE {literal(anchored_pattern)})"


def extract_full_match(text: str, pattern: str, group: int = 0) -> str:
    """Extract a regex capture group, or null if the pattern doesn't match the entire text."""
    anchored_pattern = rf"\A(?:{pattern})\z"
    return f"get(regexp_extract_all({text}, {literal(anchored_pattern)}, {group}), 0)"


def number(text: str, pattern: str = DECIMAL, sql_type: str = "DOUBLE") -> str:
    """Cast the text to a number if it matches ``pattern``. A plain cast would also accept 'NaN' or '1d'."""
    return f"try_cast({extract_full_match(text, pattern)} AS {sql_type})"


def localized_number(text: str) -> str:
    """Parse a number formatted like '1 234,56'. Dashes, footnotes and other text become null."""
    return number(
        f"replace(regexp_replace({text}, {literal(SPACE)}, ''), ',', '.')",
        PLAIN_DECIMAL,
    )


def printable_label(text: str) -> str:
    """Sanitize text into a single-line label that is safe as a chart caption or file name."""
    without_slashes = f"regexp_replace({text}, r'[/\\\\]', '÷')"
    return f"left({squeeze(without_slashes)}, {MAX_LABEL_LENGTH})"


def contains_any_keyword(text: str, keywords: Iterable[str]) -> str:
    """Check whether the text contains any of the keywords, ignoring case."""
    return f"({text} RLIKE {literal('(?iu)' + '|'.join(map(re.escape, keywords)))})"
