"""Parse HTML tables with merged cells and multi-row headers, aligning each value with its column."""

from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from scorevane.functions.dates import cell_date
from scorevane.functions.documents import parse_html_tables_with_spans
from scorevane.functions.sql import exprs, evaluate_once
from scorevane.functions.text import localized_number, contains_any_keyword

TABLE_KEY = ["document_id", "table_no"]
_CELL_AREAS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("top", "bottom", "first", "last"), pa.int32()))
)


def _compute_cell_areas(
    heights: list[list[int]], widths: list[list[int]]
) -> Iterator[tuple[int, int, int, int]]:
    """Yield each cell's 1-based (top row, bottom row, first column, last column) from per-row rowspans and colspans."""
    last_occupied_row = {}
    for top, spans in enumerate(map(zip, heights, widths), 1):
        column = 1
        for height, width in spans:
            while last_occupied_row.get(column, 0) >= top:
                column += 1
            first = column
            bottom = min(top + (height or len(heights)) - 1, len(heights))
            while column < first + width and last_occupied_row.get(column, 0) < top:
                last_occupied_row[column] = bottom
                column += 1
            yield top, bottom, first, column - 1


def _compute_table_layouts(
    pages: DataFrame, header_rows: int | None, *keep_cols: str
) -> DataFrame:
    """Return one row per table with its ``cells`` and their areas, ``header_rows`` count and column ``names``."""

    @F.arrow_udf(from_arrow_type(_CELL_AREAS_TYPE))
    def cell_areas_udf(heights: pa.Array, widths: pa.Array) -> pa.Array:
        return pa.array(
            [
                list(areas)
                for areas in map(
                    _compute_cell_areas, heights.to_pylist(), widths.to_pylist()
                )
            ],
            _CELL_AREAS_TYPE,
        )

    tables = pages.selectExpr(
        "document_id",
        *keep_cols,
        f"posexplode({parse_html_tables_with_spans('body')}) AS (t, grid)",
    )
    spans = exprs("transform(grid, r -> r.rowspan)", "transform(grid, r -> r.colspan)")
    cells = "zip_with(flatten(grid), areas, (c, a) -> struct(c.text, c.is_header, a.top, a.bottom, a.first, a.last))"
    tables = tables.withColumn("areas", cell_areas_udf(*spans)).selectExpr(
        "*", f"{evaluate_once(cells)} AS cells"
    )
    # The corner header cell is often an empty <td>, and a table with only <th> cells still has data rows.
    rows_before_data = (
        "array_min(filter(cells, c -> NOT c.is_header AND c.text != '').top) - 1"
    )
    candidate_depth = f"greatest({rows_before_data}, array_max(filter(cells, c -> c.top = 1).bottom), 1)"
    last_header_row = "coalesce(array_max(filter(cells, c -> (c.is_header OR c.top = 1) AND c.top <= n).bottom), 1)"
    header_depth = (
        header_rows
        if header_rows is not None
        else f"transform(array({candidate_depth}), n -> least(n, {last_header_row}))[0]"
    )
    tables = tables.selectExpr(
        "*", f"{evaluate_once(header_depth)} AS header_rows"
    ).where("size(cells) > 0")
    joined_header = (
        "array_join(filter(heads, c -> n BETWEEN c.first AND c.last).text, ' / ')"
    )
    header_cells = "array(filter(cells, c -> c.top <= header_rows AND c.text != ''))"
    names = f"explode(transform({header_cells}, heads -> transform(sequence(1, array_max(cells.last)), n -> {joined_header})))"
    return tables.selectExpr(
        "document_id",
        *keep_cols,
        "t + 1 AS table_no",
        "cells",
        "header_rows",
        f"{names} AS names",
    )


def _explode_grid_positions(tables: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per occupied grid position below the header."""
    cells = tables.selectExpr(
        *TABLE_KEY,
        *keep_cols,
        "header_rows",
        "inline(filter(cells, c -> c.bottom > header_rows))",
    )
    typed_cols = (
        f"{localized_number('text')} AS cell_number",
        f"{cell_date('text')} AS cell_date",
    )
    row_no_expr = "explode(sequence(greatest(top - header_rows, 1), bottom - header_rows)) AS row_no"
    return (
        cells.selectExpr("*", *typed_cols)
        .selectExpr("*", row_no_expr)
        .selectExpr("*", "explode(sequence(first, last)) col_no")
    )


def extract_grid_cells(pages: DataFrame, header_rows: int | None = None) -> DataFrame:
    """Return one row per occupied data position of the tables in each ``document_id``'s HTML ``body``.

    A cell starts at the leftmost free column of its row and fills every position it spans, stopping at the end of
    the table or at a cell spanning from above. ``merged`` is true if it fills more than one. ``column_name`` joins
    the column's header texts from top to bottom with " / ". If ``header_rows`` is not given, the header is the
    leading rows of ``th`` cells and includes at least every row the first row spans. Requires no shuffle.
    """
    return _explode_grid_positions(
        _compute_table_layouts(pages, header_rows), "names"
    ).selectExpr(
        *TABLE_KEY,
        "row_no",
        "col_no",
        "names[col_no - 1] AS column_name",
        "text AS cell_text",
        "cell_number",
        "cell_date",
        "top < bottom OR first < last AS merged",
    )


def may_have_spans(body: str) -> str:
    """Return a SQL predicate for pages that mention a rowspan or colspan. Other pages can skip span expansion."""
    return rf"({body} RLIKE r'(?i)(?:row|col)span\s*=') IS TRUE"


def expand_merged_cells(pages: DataFrame, *keep_cols: str) -> DataFrame:
    """Return ``document_id``, ``keep_cols`` and the unmerged tables as ``grids`` for each page with a data cell.

    The grids have the format of ``parse_html_tables``, with a single header row holding the column names from
    ``extract_grid_cells``. A merged cell's text is repeated in every position it spans, and unoccupied positions are
    null. Whole pages are shuffled once.
    """
    positions = _explode_grid_positions(
        _compute_table_layouts(pages.repartition("document_id"), None, *keep_cols),
        *keep_cols,
        "names",
    )
    texts = F.expr("map_from_entries(collect_list(struct(col_no, text))) AS texts")
    rows = positions.groupBy(*TABLE_KEY, *keep_cols, "row_no").agg(
        texts, F.first("names").alias("names")
    )
    row_struct = "struct(row_no, transform(names, (name, place) -> try_element_at(texts, place + 1)) AS cells)"
    grid = F.expr(
        f"array(first(names)) || sort_array(collect_list({row_struct})).cells AS grid"
    )
    grids = F.expr("sort_array(collect_list(struct(table_no, grid))).grid AS grids")
    return (
        rows.groupBy(*TABLE_KEY, *keep_cols)
        .agg(grid)
        .groupBy("document_id", *keep_cols)
        .agg(grids)
    )


def extract_keyword_series(
    pages: DataFrame,
    date_keywords: Collection[str],
    value_keywords: Collection[str],
    header_rows: int | None = None,
) -> DataFrame:
    """Extract time series from HTML tables by matching keywords against the column names of ``extract_grid_cells``.

    ``day`` comes from the first column whose name contains one of ``date_keywords``, and ``value`` from the first
    other column matching ``value_keywords``. Tables missing either column and rows missing either value are dropped.
    """

    def first_matching_column(predicate: str) -> str:
        return (
            f"int(array_position(transform(names, (name, place) -> {predicate}), true))"
        )

    date_col_no = first_matching_column(contains_any_keyword("name", date_keywords))
    value_col_no = first_matching_column(
        f"{contains_any_keyword('name', value_keywords)} AND place + 1 != dates"
    )
    tables = (
        _compute_table_layouts(pages, header_rows)
        .selectExpr("*", f"{date_col_no} AS dates")
        .selectExpr("*", f"{value_col_no} AS numbers")
    )
    tables = tables.where("dates > 0 AND numbers > 0").selectExpr(
        "*", "names[numbers - 1] AS column_name"
    )
    positions = _explode_grid_positions(
        tables, "dates", "numbers", "column_name"
    ).where("col_no IN (dates, numbers)")
    agg_exprs = (
        "max(IF(col_no = dates, cell_date, NULL)) AS day",
        "max(IF(col_no = numbers, cell_number, NULL)) AS value",
    )
    return (
        positions.groupBy(*TABLE_KEY, "row_no", "column_name")
        .agg(*exprs(*agg_exprs))
        .dropna()
    )
