"""Month keys and parsers for the date formats used by the source feeds.

All parsers return null for unparseable input and are independent of the session time zone.
"""

from datetime import date

from scorevane.functions.sql import literal
from scorevane.functions.text import SPACE, extract_full_match

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_DOTTED_DATE = rf"\d\d\.\d\d\.{_YEAR}"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"

# Month abbreviations used by the news portal, in calendar order.
RUSSIAN_MONTHS = (
    "янв",
    "фев",
    "мар",
    "апр",
    "май",
    "июн",
    "июл",
    "авг",
    "сен",
    "окт",
    "ноя",
    "дек",
)
ENGLISH_MONTHS = "january february march april may june july august september october november december".split()

# Validity predicate and month key for rows with integer ``year`` and ``month`` columns.
VALID_MONTH = "(year BETWEEN 1000 AND 9999 AND month BETWEEN 1 AND 12)"
MONTH_START = f"IF({VALID_MONTH}, make_date(year, month, 1), NULL)"


def _normalise_dotted_date(text: str) -> str:
    """Rewrite a leading dd.MM.yyyy as yyyy-MM-dd so that it can be cast."""
    return rf"regexp_replace({text}, r'\A(\d\d)\.(\d\d)\.(\d+)', '$3-$2-$1')"


def truncate_to_month(timestamp: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc(date({timestamp}), 'month')"


def tile_start(timestamp: str, origin: date, days: int = 7) -> str:
    """Return the start date of the ``days``-day tumbling window for ``timestamp``, before or after ``origin``."""
    window_index = f"floor(datediff(date({timestamp}), {literal(origin)}) / {days})"
    return f"date_add({literal(origin)}, int({window_index} * {days}))"


def epoch_seconds(timestamp: str) -> str:
    """Convert a wall-clock timestamp to epoch seconds. Avoids a cast, which would apply the session time zone."""
    minutes = f"unix_date(date({timestamp})) * 1440L + hour({timestamp}) * 60 + minute({timestamp})"
    return f"(({minutes}) * 60 + extract(SECOND FROM {timestamp}))"


def parse_iso_date(text: str) -> str:
    """Parse a date in strict yyyy-MM-dd format."""
    return f"try_cast({extract_full_match(text, _ISO_DATE)} AS DATE)"


def cell_date(text: str) -> str:
    """Parse a table cell as dd.MM.yyyy, yyyy-MM-dd, MM.yyyy or yyyy-MM. A missing day defaults to the first."""
    matched = extract_full_match(
        text, rf"{_DOTTED_DATE}|{_ISO_DATE}|\d\d\.{_YEAR}|{_YEAR}-\d\d"
    )
    with_day = rf"regexp_replace({matched}, r'\A\d\d\.\d+\z', '01.$0')"
    return f"try_cast({_normalise_dotted_date(with_day)} AS DATE)"


def article_time(text: str) -> str:
    """Parse a news file timestamp: dd.MM.yyyy[ HH:mm], yyyy-MM-dd[ HH:mm:ss] or yyyy-MM-ddTHH:mm:ssZ."""
    pattern = rf"{_DOTTED_DATE}(?: \d\d:\d\d)?|{_ISO_DATE}(?: {_TIME_OF_DAY}|T{_TIME_OF_DAY}Z)?"
    return f"try_cast({_normalise_dotted_date(extract_full_match(text, f'{SPACE}*({pattern}){SPACE}*', 1))} AS TIMESTAMP_NTZ)"


def format_article_time(timestamp: str) -> str:
    """Format a timestamp as dd.MM.yyyy HH:mm, the format used in news files."""
    time_part = f"format_string(' %02d:%02d', hour({timestamp}), minute({timestamp}))"
    return f"concat(date_format(date({timestamp}), 'dd.MM.yyyy'), {time_part})"


def service_time(text: str) -> str:
    """Parse a news service UTC timestamp: yyyy-MM-ddTHH:mm:ss with optional fractional seconds and Z."""
    matched = extract_full_match(text, rf"({_ISO_DATE}T{_TIME_OF_DAY}(?:\.\d+)?)Z?", 1)
    return f"try_cast({matched} AS TIMESTAMP_NTZ)"


def rss_time(text: str) -> str:
    """Parse an RSS timestamp such as 'Wed, 14 Feb 2024 11:39:00 GMT' or '... +0300' and convert it to UTC."""
    pattern = rf"[A-Za-z]{{3}}, (\d\d? [A-Za-z]{{3}} {_YEAR} {_TIME_OF_DAY} (?:GMT|[+-]\d{{4}}))"
    matched = extract_full_match(text, f"{SPACE}*{pattern}{SPACE}*", 1)
    instant = (
        f"try_to_timestamp(replace({matched}, 'GMT', '+0000'), 'd MMM yyyy HH:mm:ss Z')"
    )
    return f"timestampadd(SECOND, unix_seconds({instant}), TIMESTAMP_NTZ'1970-01-01 00:00:00')"


def portal_time(text: str) -> str:
    """Parse the trailing timestamp of a portal caption such as 'Бизнес, 14 фев 2024, 14:39'."""
    pattern = rf"(?s)\A(?:.*, )?(\d\d?) (\S+) ({_YEAR}), (\d\d?:\d\d)\z"
    day, month_name, year, time_part = (
        f"regexp_extract({text}, {literal(pattern)}, {group})" for group in (1, 2, 3, 4)
    )
    letters = "".join(sorted(set("".join(RUSSIAN_MONTHS))))
    month = f"array_position({literal(RUSSIAN_MONTHS)}, translate({month_name}, '{letters.upper()}', '{letters}'))"
    return f"try_cast(concat({year}, '-', {month}, '-', {day}, ' ', {time_part}) AS TIMESTAMP_NTZ)"


def typed_date(text: str, day_first: bool = True) -> str:
    """Parse a manually entered date: 2024-2-14, 14/02/2024, 2.14.2024, 14 Feb 2024 or February 14, 2024.

    ``day_first`` resolves ambiguous day and month order. A valid trailing time is accepted but ignored.
    """
    month_pattern = (
        "(?i:"
        + "|".join(f"{month[:3]}(?:{month[3:]})?" for month in ENGLISH_MONTHS)
        + ")"
    )
    numeric_pattern = "|".join(
        rf"{_YEAR}{sep}\d\d?{sep}\d\d?|\d\d?{sep}\d\d?{sep}{_YEAR}"
        for sep in ("-", r"\.", "/")
    )
    time_pattern = (
        r"[ T](?:[01]?\d|2[0-3])(?::[0-5]\d){1,2}(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?"
    )
    pattern = rf"{SPACE}*({numeric_pattern}|\d\d? {month_pattern} {_YEAR}|{month_pattern} \d\d?, {_YEAR})(?:{time_pattern})?{SPACE}*"

    def parse_parts(year_idx: int, month_idx: int, day_idx: int) -> str:
        month_number = f"nullif(array_position({literal([m[:3] for m in ENGLISH_MONTHS])}, lower(left(p[{month_idx}], 3))), 0)"
        return f"try_cast(concat(p[{year_idx}], '-', coalesce(string({month_number}), p[{month_idx}]), '-', p[{day_idx}]) AS DATE)"

    candidates = [parse_parts(2, 1, 0), parse_parts(2, 0, 1)][:: 1 if day_first else -1]
    parsed_date = rf"IF(p[0] RLIKE r'\d{{4}}', {parse_parts(0, 1, 2)}, coalesce({', '.join(candidates)}))"
    return f"transform(array(split({extract_full_match(text, pattern, 1)}, '[-./, ]+')), p -> {parsed_date})[0]"
