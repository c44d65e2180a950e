"""Export each uploaded workbook as a separate enriched CSV file."""

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.csv import parse_csv_fields, format_csv_record
from scorevane.functions.sql import literal, evaluate_once, quote
from scorevane.operators.layout import broadcast_if_small
from scorevane.plans.macro.enrich import (
    sheet_month_expr,
    load_or_build_month_table,
    require_date_column,
)
from scorevane.plans.survey.uploads import SURVEY_SHEET, read_survey_sheets
from scorevane.session import run_concurrently
from scorevane.sources import files
from scorevane.sources.csv_records import read_records
from scorevane.sources.quarantine import report
from scorevane.sources.sheets import get_workbook_columns, with_workbook_values
from scorevane.sources.workbooks import Sheet
from scorevane.workspace import checkpoint, resolve_output_folder


def write_enriched_workbooks(rows: DataFrame, months: DataFrame, folder: str) -> str:
    """Write the rows of sheets, which have a ``month``, as ``enriched/workbook_id=<id>/enriched.csv``.

    A file has its workbook's own columns and then those of ``months``. These replace own columns of exactly their
    names, which are reported. Returns the folder of the files.
    """
    columns = checkpoint(get_workbook_columns(rows))
    path = f"{folder}/enriched"
    is_replaced = f"array_contains({literal(months.columns)}, name)"
    report(columns.filter(is_replaced), folder, "replaced columns")
    series_expr = (
        f"array({', '.join(f'string({quote(name)})' for name in months.columns)})"
    )
    rows = with_workbook_values(rows, columns.filter(f"NOT {is_replaced}"))
    records = rows.join(broadcast_if_small(months), "month", "left")
    records = records.selectExpr(
        "workbook_id",
        "row_no",
        f"{format_csv_record(f'own_values || {series_expr}')} AS line",
    )
    header_expr = format_csv_record(f"own_names || {literal(months.columns)}")
    headers = checkpoint(rows.select("workbook_id", "own_names").distinct()).selectExpr(
        "workbook_id", "0", header_expr
    )
    # A sheet has at most 1,048,576 rows, which bounds the size of the file a single task writes.
    lines = (
        records.union(headers)
        .repartition("workbook_id")
        .sortWithinPartitions("workbook_id", "row_no")
    )
    writer = lines.drop("row_no").write.mode("overwrite").option("maxRecordsPerFile", 0)
    writer.partitionBy("workbook_id").text(path, "none", "\r\n")
    partition_dirs = headers.selectExpr(
        "'workbook_id=' || coalesce(string(workbook_id), '__HIVE_DEFAULT_PARTITION__')"
    )
    files.rename_single_part_files(partition_dirs, path, "enriched.csv")
    return path


def read_enriched_workbooks(spark: SparkSession, path: str, n_series: int) -> DataFrame:
    """Read the output of ``write_enriched_workbooks``, with each file's original columns as name and value arrays."""
    records = read_records(spark, path).selectExpr(
        r"bigint(regexp_extract(file_name, r'=(-?\d+)/[^/]*$')) AS workbook_id",
        "int(record_no) AS record_no",
        f"{evaluate_once(parse_csv_fields('record'))} AS fields",
    )
    original_fields = f"slice(fields, 1, size(fields) - {n_series + 1})"
    headers = broadcast_if_small(
        records.filter("record_no = 0").selectExpr(
            "workbook_id", f"{original_fields} AS own_names"
        )
    )
    return (
        records.filter("record_no > 0")
        .join(headers, "workbook_id")
        .selectExpr(
            "workbook_id",
            "record_no",
            "own_names",
            f"{original_fields} AS own_values",
            "date(fields[size(own_names)]) AS month",
            f"size(array_compact(slice(fields, size(own_names) + 2, {n_series}))) AS n_series",
        )
    )


def upload_writeback_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    sheet: str = SURVEY_SHEET,
    skip_rows: int = 0,
    date_column: str = "start_date",
    month_first: bool = False,
    stored_months: str | None = None,
) -> DataFrame:
    """Export each uploaded workbook as a CSV file with its original columns and rows plus the month and series.

    ``source`` points to workbooks to read instead of the uploaded ones; the other options are the same as for
    ``uploaded_file_enrich_job``. Unreadable files, missing sheets and replaced columns are reported. Returns the
    records read back from the written files, each with its count of non-null series values.
    """
    folder = resolve_output_folder(spark, out_dir, "upload-writeback")
    rows, months = run_concurrently(
        spark,
        lambda: read_survey_sheets(
            spark, data_dir, folder, Sheet(sheet, skip_rows), source
        ),
        lambda: load_or_build_month_table(spark, data_dir, folder, stored_months),
    )
    require_date_column(rows, date_column, sheet)
    path = write_enriched_workbooks(
        rows.selectExpr(
            "*", f"{sheet_month_expr(date_column, not month_first)} AS month"
        ),
        months,
        folder,
    )
    return read_enriched_workbooks(spark, path, len(months.columns) - 1)
