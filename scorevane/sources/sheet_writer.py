"""Write a DataFrame as xlsx files. Spark numbers the rows and serializes them to XML; one task zips each file."""

import itertools
import math
import re
from collections.abc import Collection, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from scorevane.functions.dates import epoch_seconds
from scorevane.functions.documents import escape_markup
from scorevane.functions.sql import literal, quote
from scorevane.operators.ordering import with_running_total
from scorevane.sources import files, xlsx
from scorevane.sources.workbooks import reject_xls_path

# Excel serial date of the Unix epoch, and the magnitude at which spreadsheet numbers lose precision.
UNIX_SERIAL, EXACT_BELOW = 25_569, 10**15
# Sheets with at least this much XML are written as ZIP64, which allows over 2 GB but which a few programs can't open.
LARGE_SHEET_BYTES = 1 << 29


def _text_cell_xml(text: str) -> str:
    sanitized = rf"regexp_replace(nullif({text}, ''), r'[\x00-\x08\x0B\x0C\x0E-\x1F\uFFFE\uFFFF]', '\uFFFD')"
    return f"""' t="inlineStr"><is><t xml:space="preserve">' || {escape_markup(sanitized)} || '</t></is></c>'"""


def _value_cell_xml(value: str, attribute: str = "") -> str:
    return f"'{attribute}><v>' || {value} || '</v></c>'"


def _cell_xml(column: str, dtype: str) -> str:
    """Return a SQL expression for the XML that follows a cell's reference, or null for an empty cell."""
    if dtype == "date":
        return _value_cell_xml(
            f"(unix_date({column}) + {UNIX_SERIAL})", f' s="{xlsx.DATE_STYLE}"'
        )
    if dtype.startswith("timestamp"):
        return _value_cell_xml(
            f"(double({epoch_seconds(column)}) / 86400 + {UNIX_SERIAL})",
            f' s="{xlsx.TIME_STYLE}"',
        )
    if dtype == "boolean":
        return _value_cell_xml(f"int({column})", ' t="b"')
    if dtype in ("float", "double"):
        return _value_cell_xml(f"IF(abs({column}) < double('inf'), {column}, NULL)")
    if dtype.endswith("int") or dtype.startswith("decimal"):
        is_exact = f"abs(double({column})) < {EXACT_BELOW}"
        return f"IF({is_exact}, {_value_cell_xml(column)}, {_text_cell_xml(f'string({column})')})"
    return _text_cell_xml(f"string({column})")


def _row(cells: Sequence[str]) -> str:
    """Return a SQL expression for the XML of row ``row_no``."""
    cell_elements = (
        f"""'<c r="{xlsx.column_letters(col_no)}' || row_no || '"' || {cell}"""
        for col_no, cell in enumerate(cells, 1)
    )
    return f"""binary(concat_ws('', '<row r="' || row_no || '">', {", ".join(cell_elements)}, '</row>'))"""


def write_workbooks(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    order_by: Sequence[str] = (),
    sheet: str = "Sheet1",
    text_cols: Collection[str] = (),
    max_sheet_rows: int = xlsx.MAX_ROWS,
) -> None:
    """Write ``part-00001.xlsx`` and so on to the directory ``path``, each with one sheet of a header and typed rows.

    Rows are sorted by ``order_by`` if given and otherwise keep their order. Each sheet is filled to ``max_sheet_rows``,
    including the header, before the next file starts; an empty DataFrame produces a header-only file. Nulls, NaN,
    infinity and empty strings become empty cells. ``text_cols`` and integers of more than 15 digits are written as
    text. Characters that are invalid in XML are replaced with U+FFFD.
    """
    reject_xls_path(path)
    if not re.fullmatch(r"[^][:*?/\\\x00-\x1f]{1,31}", sheet):
        raise ValueError(
            f"A sheet's name has 1 to 31 characters and none of []:*?/\\, unlike '{sheet}'."
        )
    if not (
        2 <= max_sheet_rows <= xlsx.MAX_ROWS
        and 1 <= len(df.columns) <= xlsx.MAX_COLUMNS
    ):
        raise ValueError(
            f"A sheet holds 2 to {xlsx.MAX_ROWS} rows and 1 to {xlsx.MAX_COLUMNS} columns."
        )
    spark = df.sparkSession
    rows_per_file = max_sheet_rows - 1
    sort_key = f"struct({', '.join([*map(quote, order_by), 'monotonically_increasing_id() AS _place'])}) AS key"
    numbered = with_running_total(
        df.selectExpr("struct(*) AS own", "0 AS whole", sort_key),
        ["whole"],
        ["key"],
        "1",
    )
    n_files = math.ceil((numbered.select("total").first() or [1])[0] / rows_per_file)
    partitioned = numbered.selectExpr(
        "own",
        f"int(before DIV {rows_per_file}) AS part",
        f"before % {rows_per_file} + 2 AS row_no",
    )
    partitioned = partitioned.repartitionById(n_files, "part").sortWithinPartitions(
        "row_no"
    )

    cells = [
        _cell_xml(f"own.{quote(name)}", "string" if name in text_cols else dtype)
        for name, dtype in df.dtypes
    ]
    header_cells = [_text_cell_xml(literal(name)) for name in df.columns]
    header = bytes(
        spark.range(1, 2).toDF("row_no").selectExpr(_row(header_cells)).first()[0]
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for first_batch in filter(len, batches):
            rows = (
                b"".join(batch["xml"].to_pylist())
                for batch in itertools.chain([first_batch], batches)
            )
            use_zip64 = (
                first_batch.nbytes / len(first_batch) * rows_per_file
                >= LARGE_SHEET_BYTES
            )
            for line in xlsx.workbook_lines(
                sheet, itertools.chain([header], rows), use_zip64
            ):
                yield pa.record_batch({"line": [line]})

    lines = partitioned.selectExpr(f"{_row(cells)} AS xml").mapInArrow(
        serialize_partition, "line BINARY"
    )
    lines.selectExpr("string(line)").write.mode(mode).option(
        "maxRecordsPerFile", 0
    ).text(path, "none", "\n")
    files.rename_parts(
        spark, path, lambda partition_id: f"part-{partition_id + 1:05d}.xlsx"
    )
    if not files.total_bytes(spark, f"{path}/part-00001.xlsx"):
        empty_workbook = b"".join(
            line + b"\n" for line in xlsx.workbook_lines(sheet, [header], False)
        )
        files.write_bytes(spark, f"{path}/part-00001.xlsx", empty_workbook)
