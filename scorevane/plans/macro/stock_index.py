"""Extract stock index history from cursor-paginated JSON responses."""

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.dates import parse_iso_date
from scorevane.functions.documents import parse_json_document
from scorevane.functions.sql import evaluate_once
from scorevane.functions.text import PLAIN_DECIMAL, number
from scorevane.operators.chains import find_reachable_nodes
from scorevane.operators.selection import last_per_key
from scorevane.plans.macro.documents import filter_by_feeds, read_documents
from scorevane.workspace import checkpoint

_BLOCK_SCHEMA = "STRUCT<columns: ARRAY<STRING>, data: ARRAY<ARRAY<VARIANT>>>"


def _block_field_expr(block: str, row: str, column_name: str) -> str:
    """Return SQL for the value of ``column_name`` in a block's ``row``."""
    return f"get({row}, int(array_position({block}.columns, '{column_name}')) - 1)"


def parse_pages(documents: DataFrame) -> DataFrame:
    """Return the latest page per batch and offset with its ``quotes`` and any ``next`` offset, dropping empty pages."""
    cursor = "page.`history.cursor`"
    range_end, total = (
        f"try_cast({_block_field_expr(cursor, f'get({cursor}.data, 0)', name)} AS BIGINT)"
        for name in ("RANGE_TO", "TOTAL")
    )
    trade_date, close = (
        _block_field_expr("page.history", "fields", name)
        for name in ("TRADEDATE", "CLOSE")
    )
    quotes_expr = f"""transform(page.history.data, fields -> named_struct(
        'trade_date', {parse_iso_date(f"string({trade_date})")},
        'close', coalesce({number(f"to_json({close})")}, {number(f"string({close})", PLAIN_DECIMAL)})))"""
    page_expr = parse_json_document(
        "body", f"history: {_BLOCK_SCHEMA}, `history.cursor`: {_BLOCK_SCHEMA}"
    )
    parsed = (
        filter_by_feeds(documents, ["index_history"])
        .filter("seq_no >= 0")
        .selectExpr("*", f"{evaluate_once(page_expr)} AS page")
    )
    pages = parsed.selectExpr(
        "batch_id",
        "seq_no",
        "document_id",
        "fetched_at",
        f"IF({range_end} >= seq_no AND try_add({range_end}, 1) < {total}, {range_end} + 1, NULL) AS next",
        f"{quotes_expr} AS quotes",
    )
    return last_per_key(pages, ["batch_id", "seq_no"], "document_id").filter(
        "size(quotes) > 0"
    )


def extract_index_closes(documents: DataFrame) -> DataFrame:
    """Return the trade dates and closing prices from the pages reachable from offset 0 in each batch."""
    pages = checkpoint(parse_pages(documents))
    reachable = find_reachable_nodes(
        pages.selectExpr("batch_id AS chain", "seq_no AS node", "next")
    )
    pages = pages.join(
        reachable.selectExpr("chain AS batch_id", "node AS seq_no"),
        ["batch_id", "seq_no"],
        "left_semi",
    )
    rows = pages.selectExpr("*", "posexplode(quotes) AS (place, quote)")
    rows = rows.selectExpr(
        "batch_id",
        "seq_no",
        "place + 1 AS position",
        "document_id",
        "fetched_at",
        "quote.*",
    )
    return rows.filter("trade_date IS NOT NULL AND close IS NOT NULL")


def index_cursor_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble each paginated download of index history by following its cursor."""
    return extract_index_closes(read_documents(spark, data_dir)).drop("fetched_at")
