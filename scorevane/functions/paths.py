"""Split object keys into path components and infer the table format from the file extension."""

from scorevane.functions.sql import literal

# Table formats by file extension.
FORMAT_BY_EXTENSION = {
    ".csv": "csv",
    ".parquet": "parquet",
    ".json": "json",
    ".xlsx": "excel",
    ".xls": "excel",
}


def file_name(key: str) -> str:
    """Return the part of the key after the last slash."""
    return f"substring_index({key}, '/', -1)"


def folder(key: str) -> str:
    """Return the part of the key before the last slash, or an empty string if there is no slash."""
    return rf"regexp_extract({key}, r'(?s)\A(.*)/', 1)"


def extension(key: str) -> str:
    """Return the lowercase file extension, including the dot. Leading dots in the file name are ignored."""
    return rf"lower(regexp_extract({file_name(key)}, r'(?s)\A\.*+.*(\.[^.]*)\z', 1))"


def infer_table_format(file_extension: str) -> str:
    """Return the table format for a file extension, or null if it is unknown."""
    branches = " ".join(
        f"WHEN {literal(suffix)} THEN {literal(name)}"
        for suffix, name in FORMAT_BY_EXTENSION.items()
    )
    return f"CASE {file_extension} {branches} END"
