"""Extract the money supply from workbooks whose URL and layout change frequently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.dates import cell_date, truncate_to_month
from scorevane.functions.text import (
    localized_number,
    matches,
    contains_any_keyword,
    squeeze,
    strip,
)
from scorevane.operators.selection import first_per_key
from scorevane.plans.macro.documents import filter_by_feeds, read_documents
from scorevane.sources.quarantine import quarantine_invalid
from scorevane.sources.sheets import explode_sheet_rows
from scorevane.sources.workbooks import Sheet, parse_workbooks
from scorevane.workspace import resolve_output_folder

# Header keywords of the date column. The value column's header contains a Cyrillic "м2" or equals a Latin "m2".
DATE_KEYWORDS = ("дата", "period", "месяц", "month", "год", "year")
VALUE_HEADER_CONDITION = f"{contains_any_keyword('c.cell_text', ['м2'])} OR {matches(strip('c.cell_text'), '(?i)m2')}"


def money_supply(documents: DataFrame) -> DataFrame:
    """Return ``m2`` per batch and ``month``, from the first sheet with data among the batch's ranked candidates."""
    sheet_keys = ["batch_id", "seq_no", "document_id", "fetched_at", "sheet_no"]
    workbooks = parse_workbooks(
        filter_by_feeds(documents, ["money_supply"]).filter("workbook IS NOT NULL"),
        Sheet(pattern=".*"),
    )
    rows = workbooks.selectExpr(
        *sheet_keys[:-1],
        "parsed.sheet_no",
        "parsed.rows",
        f"coalesce(array_min(filter(parsed.head, c -> {contains_any_keyword('c.cell_text', DATE_KEYWORDS)}).col_no), 1) date_column",
        f"array_min(filter(parsed.head, c -> {VALUE_HEADER_CONDITION}).col_no) AS value_column",
    ).selectExpr("* EXCEPT (rows)", "inline(rows)")
    date_cell, value_cell = (
        f"get(filter(cells, c -> c.col_no = {column}), 0)"
        for column in ("date_column", "value_column")
    )
    observations = rows.selectExpr(
        *sheet_keys,
        "row_no",
        f"{truncate_to_month(cell_date(squeeze(f'{date_cell}.cell_text')))} AS month",
        f"coalesce({value_cell}.cell_number, {localized_number(f'{value_cell}.cell_text')}) AS m2",
    )
    months = observations.filter("month IS NOT NULL AND m2 IS NOT NULL").groupBy(
        *sheet_keys, "month"
    )
    months = months.agg(F.expr("max_by(m2, row_no) AS m2"))
    # The collected list is bounded: each sheet has at most one entry per calendar month.
    sheets = months.groupBy(*sheet_keys).agg(
        F.expr("collect_list(struct(month, m2)) AS months")
    )
    selected_sheets = first_per_key(
        sheets, ["batch_id"], "seq_no IS NULL, seq_no, document_id, sheet_no"
    )
    return selected_sheets.selectExpr(
        "batch_id", "document_id", "fetched_at", "sheet_no", "inline(months)"
    )


def workbook_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every non-empty cell of every sheet in the ingested workbooks. Unreadable files are quarantined."""
    workbooks = parse_workbooks(
        read_documents(spark, data_dir).filter("workbook IS NOT NULL")
    )
    workbooks = quarantine_invalid(
        workbooks,
        resolve_output_folder(spark, out_dir, "workbook-cells"),
        "unreadable workbooks",
    )
    cells = explode_sheet_rows(workbooks, "document_id").selectExpr(
        "*", "inline(cells)"
    )
    return cells.selectExpr(
        "document_id",
        "sheet_no",
        "row_no",
        "col_no",
        "sheet_name",
        "cell_text",
        "cell_number",
    )


def money_supply_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly money supply for each fetch batch."""
    months = money_supply(read_documents(spark, data_dir))
    return months.selectExpr("batch_id", "month", "document_id", "sheet_no", "m2")
