"""SQL expressions that extract URL components. All components are empty for a null URL or one without ``://``."""

import string


def extract_host(url: str) -> str:
    """Return SQL for the host: the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    host = f"regexp_extract(coalesce({url}, ''), '://([^/?#]*)')"
    return f"translate({host}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def extract_path(url: str) -> str:
    """Return SQL for the path: the text after the host up to ``?`` or ``#``."""
    return f"regexp_extract(coalesce({url}, ''), '://[^/?#]*([^?#]*)')"


def extract_query(url: str) -> str:
    """Return SQL for the query string: the text after the ``?`` that ends the path, up to ``#``."""
    return f"regexp_extract(coalesce({url}, ''), '://[^?#]*[?]?([^#]*)')"
