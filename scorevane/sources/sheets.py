"""Read workbook sheets as DataFrames: sheet selection, header resolution, type inference and casting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from scorevane.functions.sql import exprs, literal, evaluate_once, quote
from scorevane.functions.text import localized_number
from scorevane.operators.layout import broadcast_if_small
from scorevane.sources.workbooks import (
    XLS_UNSUPPORTED_MESSAGE,
    Sheet,
    parse_workbooks,
    reject_xls_path,
    repartition_by_size,
)
from scorevane.sources.xlsx import MAX_COLUMNS

# Excel serial date epoch, used when the schema expects a date but the cell is a number without a date format.
SERIAL_EPOCH = "TIMESTAMP_NTZ'1899-12-30 00:00:00'"
# 340 decimal places are enough for any double.
_PLAIN_DECIMAL_FORMAT = "'0.' || repeat('#', 340)"
# Bit flags for the cell types, and the number of possible flag combinations.
_TEXT = 1
_NUMBER = 2
_DATE = 4
_TIME = 8
_KINDS = 16


def cell_as_text(cell: str) -> str:
    """Format a cell as a string: text unchanged, a date as yyyy-MM-dd, a number as its shortest plain decimal."""
    number = f"format_number({cell}.cell_number, {_PLAIN_DECIMAL_FORMAT})"
    return f"coalesce({cell}.cell_text, string(date({cell}.cell_time)), {number})"


def cell_type_expr(cell: str) -> str:
    """Return a SQL expression for a cell's type: 'text', 'date' or 'number'."""
    return f"IF({cell}.cell_text IS NOT NULL, 'text', IF({cell}.cell_time IS NULL, 'number', 'date'))"


def cell_as_number(cell: str) -> str:
    """Convert a cell to a number, parsing localized text such as '1 234,5'. Dates and other text become null."""
    number = f"IF(n.cell_time IS NULL, coalesce(n.cell_number, {localized_number('n.cell_text')}), NULL)"
    return f"transform(array({cell}), n -> {number})[0]"


def cell_at(col_no: int | str) -> str:
    """Return a SQL expression for the row's cell in column ``col_no``, or null if it is empty."""
    return f"get(cells, int(array_position(cells.col_no, {col_no})) - 1)"


def column_index_by_header(name: str) -> str:
    """Return a SQL expression for the number of the leftmost column with this exact header, or null if absent."""
    return f"get(header.col_no, int(array_position(header.name, {literal(name)})) - 1)"


def cell_by_header(name: str) -> str:
    """Return a SQL expression for the row's cell in the leftmost column with this exact header."""
    return cell_at(column_index_by_header(name))


def explode_sheet_chunks(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per parsed chunk with ``keep_cols``, ``sheet_no``, ``sheet_name``, ``header`` and ``rows``."""
    header = f"transform(parsed.head, c -> struct(c.col_no, {cell_as_text('c')} AS name)) AS header"
    return files.selectExpr(
        *keep_cols, "parsed.sheet_no", "parsed.sheet_name", header, "parsed.rows"
    )


def explode_sheet_rows(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode parsed files into rows of ``keep_cols``, ``sheet_no``, ``sheet_name``, ``header``, ``row_no``, ``cells``.

    ``header`` is an array of ``col_no`` and ``name``. Every chunk includes it, so no shuffle is needed.
    """
    return explode_sheet_chunks(files, *keep_cols).selectExpr(
        "* EXCEPT (rows)", "inline(rows)"
    )


def get_workbook_columns(rows: DataFrame) -> DataFrame:
    """Return ``workbook_id``, ``col_no`` and ``name`` of each non-empty column. Expects one sheet per workbook.

    Columns without a header are named "Unnamed: <0-based index>", and duplicate names are suffixed ".1", ".2", etc.
    """
    row_layouts = rows.selectExpr(
        "workbook_id", "header", "array_except(cells.col_no, header.col_no) AS bare"
    ).distinct()
    unnamed = (
        "transform(bare, col_no -> struct(col_no, 'Unnamed: ' || (col_no - 1) AS name))"
    )
    columns = row_layouts.selectExpr(
        "workbook_id", f"inline(header || {unnamed})"
    ).distinct()
    duplicate_index = (
        "row_number() OVER (PARTITION BY workbook_id, name ORDER BY col_no) - 1"
    )
    return columns.selectExpr(
        "workbook_id",
        "col_no",
        f"concat_ws('.', name, string(nullif({duplicate_index}, 0))) AS name",
    )


def with_workbook_values(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Add ``own_names`` and ``own_values``: the names from ``get_workbook_columns`` and the row's cells as text."""
    layouts = columns.groupBy("workbook_id").agg(
        F.expr("sort_array(collect_list(struct(col_no, name))) AS layout")
    )
    values = f"transform(transform(layout, own -> {cell_at('own.col_no')}), c -> {cell_as_text('c')})"
    output_cols = (
        "coalesce(layout.name, array()) AS own_names",
        f"coalesce({values}, array()) AS own_values",
    )
    return rows.join(broadcast_if_small(layouts), "workbook_id", "left").selectExpr(
        "* EXCEPT (layout)", *output_cols
    )


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at a path or glob as ``workbook_id`` (a hash of the file path), ``file_name`` and ``workbook``."""
    reject_xls_path(path)
    files = spark.read.format("binaryFile").load(path)
    return files.selectExpr(
        "xxhash64(path) AS workbook_id", "path AS file_name", "content AS workbook"
    )


def _read_chunks_or_fail(spark: SparkSession, path: str, sheet: Sheet) -> DataFrame:
    validity_check = f"""CASE problem WHEN 'not_a_workbook' THEN raise_error(file_name || ' is not a readable xlsx file')
        WHEN 'old_xls_format' THEN raise_error(file_name || ' {XLS_UNSUPPORTED_MESSAGE}') ELSE problem IS NULL END"""
    files = repartition_by_size(read_workbook_files(spark, path))
    return explode_sheet_chunks(
        parse_workbooks(files, sheet).filter(validity_check), "file_name"
    )


def _typed_cell(col_no: int | str, field: StructField) -> str:
    cell = cell_at(col_no)
    dtype = field.dataType.simpleString()
    value = f"{cell}.cell_number"
    if dtype.startswith(("date", "timestamp")):
        value = f"coalesce({cell}.cell_time, timestampadd(SECOND, bigint(round({value} * 86400)), {SERIAL_EPOCH}))"
    elif dtype == "string":
        value = cell_as_text(cell)
    return f"coalesce(try_cast({cell}.cell_text AS {dtype}), try_cast({value} AS {dtype})) AS {quote(field.name)}"


def _typed_cells(schema: StructType | str) -> list[str]:
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return [_typed_cell(col_no, field) for col_no, field in enumerate(fields, 1)]


def read_sheets(
    spark: SparkSession, path: str, schema: StructType | str, skip_rows: int = 0
) -> DataFrame:
    """Read all sheets of the workbooks at ``path`` into one DataFrame of ``sheet``, ``row_no`` and the schema columns.

    Columns are matched by position, and the first ``skip_rows`` rows of each sheet are skipped.
    """
    chunks = _read_chunks_or_fail(
        spark, path, Sheet(skip_rows=skip_rows, pattern=".*", headed=False)
    )
    rows = chunks.selectExpr("sheet_name", "inline(rows)")
    return rows.selectExpr(
        "sheet_name AS sheet", "bigint(row_no) AS row_no", *_typed_cells(schema)
    )


def read_sheet(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    sheet: str | int = 1,
    skip_rows: int = 0,
    with_file_name: bool = False,
) -> DataFrame:
    """Read one sheet, by name or number, from the workbooks at ``path`` as ``row_no`` and a typed column per header.

    With a ``schema``, columns are matched by position. Otherwise ``resolve_sheet_columns`` infers the schema and
    columns are matched by header in each file, regardless of position. Columns missing from a file are null.
    """
    chunks = _read_chunks_or_fail(spark, path, Sheet(sheet, skip_rows))
    metadata_cols = [*["file_name"] * with_file_name, "row_no"]
    if schema:
        return chunks.selectExpr("file_name", "inline(rows)").selectExpr(
            *metadata_cols, *_typed_cells(schema)
        )
    columns = (
        resolve_sheet_columns(chunks, "file_name")
        .sort("first_seen")
        .take(MAX_COLUMNS + 1)
    )
    if not columns:
        raise ValueError(f"Sheet {sheet!r} of {path} is absent or empty.")
    if len(columns) > MAX_COLUMNS:
        raise ValueError(
            f"The files at {path} have over {MAX_COLUMNS} different headers, so they aren't one table."
        )
    keys = literal([column.key for column in columns])
    positions = evaluate_once(
        f"transform({keys}, key -> int(array_position(keys, key)))"
    )
    rows = _with_column_names(chunks).selectExpr(
        "file_name", "rows", f"{positions} AS places"
    )
    fields = StructType.fromDDL(
        ", ".join(f"{quote(column.name)} {column.type}" for column in columns)
    )
    typed_cols = (
        _typed_cell(f"places[{index}]", field) for index, field in enumerate(fields)
    )
    return rows.selectExpr("file_name", "places", "inline(rows)").selectExpr(
        *metadata_cols, *typed_cols
    )


def _with_column_names(chunks: DataFrame) -> DataFrame:
    """Add each chunk's unique column ``names``, starting at column 1, and the lowercase ``keys`` used to match them."""
    width = "greatest(array_max(header.col_no), array_max(flatten(rows.cells).col_no))"
    header_name = "get(header.name, int(array_position(header.col_no, place + 1)) - 1)"
    raw_names = f"transform(array_repeat(0, coalesce({width}, 0)), (zero, place) -> {header_name})"
    is_valid_name = "array_position(keys, keys[place]) = place + 1 AND keys[place] NOT RLIKE '^(row_no|unnamed: [0-9]+)$'"
    names = f"transform(given, (name, place) -> IF({is_valid_name}, name, 'Unnamed: ' || place))"
    chunks = chunks.selectExpr("*", f"{evaluate_once(raw_names)} AS given").withColumn(
        "keys", F.transform("given", F.lower)
    )
    return chunks.selectExpr("*", f"{evaluate_once(names)} AS names").withColumn(
        "keys", F.transform("names", F.lower)
    )


def resolve_sheet_columns(chunks: DataFrame, file_col: str) -> DataFrame:
    """Infer a sheet's merged schema from the output of ``explode_sheet_chunks``, where ``file_col`` identifies files.

    Columns are matched by header, ignoring case. A column whose header is missing, duplicated or ``row_no`` is named
    "Unnamed: <0-based index>". Returns one row per column with its ``name``, ``key``, ``first_seen`` (file and
    position), ``n_files``, position range (``first_col``, ``last_col``) and ``type``: DOUBLE if it holds only numbers,
    DATE if only dates, TIMESTAMP_NTZ if some of those dates have a time of day, and STRING otherwise.
    """
    type_flag = f"""CASE WHEN c.cell_text IS NOT NULL THEN {_TEXT} WHEN c.cell_time IS NULL THEN {_NUMBER}
                    WHEN c.cell_time = date(c.cell_time) THEN {_DATE} ELSE {_TIME} END"""
    # Reduce each chunk to one integer per distinct (column, cell type) pair before exploding it into rows.
    type_codes = f"array_distinct(transform(flatten(rows.cells), c -> c.col_no * {_KINDS} + {type_flag}))"
    exploded_codes = f"explode({type_codes} || transform(names, (name, place) -> (place + 1) * {_KINDS})) AS mark"
    observed_types = _with_column_names(chunks).selectExpr(
        file_col, "names", exploded_codes
    )
    observed_types = observed_types.selectExpr(
        file_col,
        "mark",
        f"int(mark DIV {_KINDS}) AS col_no",
        "names[col_no - 1] AS name",
    )
    data_type = f"""CASE bit_or(mark % {_KINDS}) WHEN {_NUMBER} THEN 'DOUBLE' WHEN {_DATE} THEN 'DATE'
        WHEN {_TIME} THEN 'TIMESTAMP_NTZ' WHEN {_DATE | _TIME} THEN 'TIMESTAMP_NTZ' ELSE 'STRING' END"""
    return observed_types.groupBy(F.lower("name").alias("key")).agg(
        *exprs(
            f"min_by(name, {file_col}) AS name",
            f"min(struct({file_col}, col_no)) AS first_seen",
            f"count(DISTINCT {file_col}) AS n_files",
            "min(col_no) AS first_col",
            "max(col_no) AS last_col",
            f"{data_type} AS type",
        )
    )
