"""Test helpers for building input tables and comparing results."""

import io
import random
import zipfile
from datetime import date
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorevane.operators.layout import BROADCAST_LIMIT_SETTING
from scorevane.operators.ordering import WINDOW_LIMIT_SETTING
from scorevane.plain_sql import load_plain_sql
from scorevane.sources.inputs import SCHEMAS

# Columns that are never null.
NON_NULL_COLUMNS = {
    "survey": {"row_id"},
    "territories": {"state", "latitude", "longitude"},
    "household_sheet": {"row_no"},
    "price_sheets": {"sheet", "row_no"},
    "key_rates": {"row_no"},
    "exchange_rates": set(),
    "weather_responses": {
        "response_id",
        "latitude",
        "longitude",
        "start_date",
        "end_date",
        "fetched_at",
    },
    "feature_rows": {"row_id"},
    "macro_documents": {"document_id", "batch_id", "feed", "url", "fetched_at"},
    "news_pages": {
        "page_id",
        "crawl_id",
        "channel",
        "search_term",
        "page_no",
        "fetched_at",
    },
    "news_articles": {"article_id", "loaded_at"},
    "store_objects": {"object_key", "size_bytes", "modified_at"},
    "survey_workbooks": {"workbook_id", "file_name", "uploaded_at"},
    "side_workbooks": {"kind", "workbook_id", "workbook"},
}
SKEW_KEY_COLUMNS = {
    "survey": ["state"],
    "weather_responses": ["latitude", "longitude"],
    "feature_rows": ["state"],
    "macro_documents": ["url"],
    "news_pages": ["crawl_id"],
    "news_articles": ["url"],
}
TABLES_WITH_DUPLICATES = ("exchange_rates", "weather_responses", "news_articles")

# Force the large-data code paths by disabling broadcast joins and other small-DataFrame optimisations.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "0",
    WINDOW_LIMIT_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_reference_sql(data_dir: str, name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(load_plain_sql(name)).to_arrow_table()


def write_dirty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables, adding random nulls, a hot key on a third of the rows and duplicates, then shuffling the rows."""
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        rows = table.to_pylist()
        hot_key = {column: rows[0][column] for column in SKEW_KEY_COLUMNS.get(name, [])}
        for row in rows:
            # Seed by row content so that duplicate rows stay identical.
            rng = random.Random(repr(row))
            row.update(hot_key if rng.random() < 1 / 3 else {})
            row.update(
                {
                    column: None
                    for column in row
                    if column not in non_null_columns and rng.random() < 0.03
                }
            )
        rows += rows[::9] if name in TABLES_WITH_DUPLICATES else []
        random.Random(7).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def write_tables(output_dir: Path, **tables: list[dict | tuple]) -> str:
    """Write input tables as Parquet from tuple or dict rows; omitted columns are null."""
    output_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(build_input_table(name, rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def build_input_table(name: str, rows: list[dict | tuple]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(schema.names, r)) for r in rows], schema
    )


def workbook(from_1904: bool = False, **sheets: list[list]) -> bytes:
    """Build an xlsx file. Strings are shared in the first column and inline elsewhere; None omits the cell.

    Dates are written as serial numbers with a date format, and ``(number, format)`` tuples as formatted numbers.
    """
    shared_strings = []
    formats = ["General"]
    parts = {}

    def render_cell(address: str, value: str | float | date | tuple) -> str:
        if isinstance(value, date):
            value = (
                value - (date(1904, 1, 1) if from_1904 else date(1899, 12, 30))
            ).days, "dd.mm.yyyy"
        if isinstance(value, tuple):
            formats.extend({value[1]} - set(formats))
            return f'<c r="{address}" s="{formats.index(value[1])}"><f>X()</f><v>{value[0]}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not address.startswith("A"):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    workbook_xml = ""
    relationships_xml = (
        '<Relationship Id="s" Type="x/sharedStrings" Target="/xl/texts.xml"/>'
    )
    for sheet_index, (name, rows) in enumerate(sheets.items()):
        rows_xml = ""
        for r, row in enumerate(rows, 1):
            cells_xml = "".join(
                render_cell(f"{chr(65 + c)}{r}", value)
                for c, value in enumerate(row)
                if value is not None
            )
            rows_xml += f'<row r="{r}">{cells_xml}</row>'
        target = f"worksheets/sheet{9 - sheet_index}.xml"
        parts[f"xl/{target}"] = (
            f'<worksheet xmlns="m"><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        workbook_xml += f'<sheet name="{escape(name)}" r:id="r{sheet_index}"/>'
        relationships_xml += (
            f'<Relationship Id="r{sheet_index}" Type="x/worksheet" Target="{target}"/>'
        )
    formats_xml = "".join(
        f'<numFmt numFmtId="{164 + n}" formatCode={quoteattr(code)}/>'
        for n, code in enumerate(formats)
    )
    styles_xml = "".join(f'<xf numFmtId="{164 + n}"/>' for n in range(len(formats)))
    parts["xl/looks.xml"] = (
        f"<styleSheet><numFmts>{formats_xml}</numFmts><cellXfs>{styles_xml}</cellXfs></styleSheet>"
    )
    relationships_xml += '<Relationship Id="f" Type="x/styles" Target="looks.xml"/>'
    workbook_xml = (
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{workbook_xml}</sheets>'
    )
    parts["xl/workbook.xml"] = (
        f'<workbook xmlns="m" xmlns:r="r">{workbook_xml}</workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{relationships_xml}</Relationships>"
    )
    parts["xl/texts.xml"] = f"<sst>{''.join(shared_strings)}</sst>"
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def get_file_stats(directory: Path) -> dict[Path, tuple[int, int]]:
    """Return the size and modification time of every Parquet file under ``directory``."""
    parquet_files = (path for path in directory.rglob("*.parquet") if path.is_file())
    return {
        path: (path.stat().st_size, path.stat().st_mtime_ns) for path in parquet_files
    }


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given column expressions, as tuples sorted with nulls first."""
    rows = map(tuple, (df.selectExpr(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_rows_equal(
    actual: DataFrame,
    expected: pa.Table | list[dict] | DataFrame,
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, ignoring order. Doubles may differ by ``tolerance``; null and NaN are distinct."""
    actual = actual.toArrow()
    if isinstance(expected, DataFrame):
        expected = expected.toArrow()
    if isinstance(expected, list):
        expected = pa.table(
            {
                f.name: pa.array([row[f.name] for row in expected], f.type)
                for f in actual.schema
            }
        )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(scalar_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    for field, actual_column, expected_column in zip(
        actual.schema,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if pa.types.is_floating(field.type):
            assert pc.is_null(actual_column).equals(
                pc.is_null(expected_column)
            ), field.name
            expected_column = expected_column.cast(pa.float64()).to_numpy()
            np.testing.assert_allclose(
                actual_column.to_numpy(),
                expected_column,
                rtol=1e-11,
                atol=tolerance,
                err_msg=field.name,
            )
        elif not actual_column.equals(expected_column.cast(field.type)):
            assert actual_column.to_pylist() == expected_column.to_pylist(), field.name
