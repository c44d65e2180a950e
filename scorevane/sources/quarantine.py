"""Quarantine documents that cannot be parsed.

Document parsers never fail a job. They add the columns ``parsed`` and ``problem``; the latter is null for a
valid document.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.sources.formats import write_table
from scorevane.workspace import checkpoint, observe_metrics

log = logging.getLogger(__name__)

RAW_COLUMNS = ("body", "workbook")


def report(df: DataFrame, folder: str, label: str) -> int:
    """Write rows that need review to a table in ``folder`` named after ``label``, then log and return the row count."""
    path = f"{folder}/{label.replace(' ', '_')}.parquet"
    df, observation = observe_metrics(df, "count(*) AS n")
    write_table(df, path, "overwrite")
    count = observation.get["n"]
    log.log(
        logging.WARNING if count else logging.INFO,
        "%d %s, listed in %s",
        count,
        label,
        path,
    )
    return count


def materialize_parsed(documents: DataFrame) -> DataFrame:
    """Checkpoint parsed documents for reuse across steps, keeping the raw content only for invalid ones."""
    raw_cols = [name for name in RAW_COLUMNS if name in documents.columns]
    return checkpoint(
        documents.withColumns(
            {name: F.expr(f"IF(problem IS NULL, NULL, {name})") for name in raw_cols}
        )
    )


def unusable(documents: DataFrame) -> DataFrame:
    """Return the invalid documents as ingested, along with their ``problem``."""
    return documents.filter("problem IS NOT NULL").drop("parsed")


def quarantine_invalid(
    documents: DataFrame, folder: str | None = None, label: str = "unreadable documents"
) -> DataFrame:
    """Return the valid documents, writing the invalid ones to ``folder`` if it is given."""
    if folder:
        documents = materialize_parsed(documents)
        report(unusable(documents), folder, label)
    return documents.filter("problem IS NULL")
