"""Tests for decoding raw documents and parsing tables with merged cells. Edge-case and malformed inputs are synthetic."""

import codecs
import itertools
import random
from datetime import date, datetime
from html import escape

import pytest

from scorevane.operators.layout import create_small_df
from scorevane.plans.macro.currency import fx_daily_rates
from scorevane.plans.macro.enrich import macro_enrich_job
from scorevane.plans.macro.pages import (
    PAGE_FEEDS,
    PERIOD_KEYWORDS,
    SERIES_KEYWORDS,
    html_keyword_series,
    html_merged_tables,
    html_table_cells,
    extract_page_series,
)
from scorevane.plans.macro.raw_feeds import parse_raw_feeds, raw_feed_parse_job
from scorevane.plans.news.collectors import rss_articles
from scorevane.sources.charsets import decode_documents
from scorevane.sources.html_grids import extract_grid_cells
from scorevane.sources.inputs import read_input
from tests.brute_force.macro import HtmlTableParser, parse_date, parse_number, headed
from tests.tables import (
    assert_rows_equal,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)

TRADE_HTML = """<table><thead><tr><td rowspan=2><th rowspan="2">Дата<th title='colspan=9' COLSPAN = '2'>Торговля
    <tr><th>Импорт<th>Экспорт</thead>
    <tr><th rowspan=0>2024<td>01.2024<td>1,5<td>2 000
    <tr><td>02.2024<td colspan=2>7</table>"""


def test_charset_detection_prefers_bom_then_declaration_then_utf8(spark):
    xml = "<?xml version='1.0' encoding='{}'?><a>я</a>".format
    meta = "<head><META Charset={}>я".format
    http_equiv = '<meta http-equiv="Content-Type" content="text/html; charset=KOI8-R">я'
    ignored_declarations = (
        f"<!-- {meta('koi8-r')} --><rss><![CDATA[{meta('koi8-r')}]]></rss>"
    )
    texts = [
        (xml("Windows-1251"), "windows-1251"),
        (meta("cp1251"), "windows-1251"),
        (http_equiv, "koi8-r"),
        (xml("windows-1251"), "utf-16"),
        (xml("utf-16"), "utf-16be"),
        (xml("utf-16"), "utf-8"),
        ("я😀", "utf-32"),
        (ignored_declarations, "utf-8"),
        (" " * 1024 + meta("koi8-r"), "utf-8"),
        ("", "utf-8"),
    ]
    cases = [(text.encode(charset), charset, text, None) for text, charset in texts] + [
        (codecs.BOM_UTF8 + xml("koi8-r").encode(), "utf-8", xml("koi8-r"), None),
        (codecs.BOM_UTF16_BE + "я".encode("utf-16be"), "utf-16", "я", None),
        ("я".encode("windows-1251"), "utf-8", None, "undecodable"),
        ("я".encode("utf-16")[:-1], "utf-16", None, "undecodable"),
        (meta("zip").encode(), "zip", None, "unknown_charset"),
        (None, None, None, None),
    ]
    raw_df = create_small_df(
        spark, [(n, case[0]) for n, case in enumerate(cases)], "n INT, body BINARY"
    )
    assert [row[1:] for row in collect_sorted_tuples(decode_documents(raw_df))] == cases


def test_windows_1251_feeds_parse_to_same_rows(spark, small, tmp_path):
    def encode_body(row: dict) -> dict:
        text = (
            (row["body"] or "")
            .replace('"UTF-8"', '"windows-1251"')
            .replace('"utf-8"', '"windows-1251"')
        )
        text = text.replace("<html>", '<html><meta charset="windows-1251">')
        needs_utf16 = "CDATA" in text and "?" in set(
            text.replace("?", "").encode("cp1251", "replace").decode("cp1251")
        )
        return row | {
            "body": text.encode(
                "utf-16" if needs_utf16 else "windows-1251", "xmlcharrefreplace"
            )
        }

    pages = [
        encode_body(row)
        for row in read_rows(small, "news_pages")
        if row["channel"] == "rss"
    ]
    pages += [pages[0] | {"page_id": -1, "body": b"<rss>\xff</rss>"}]
    documents = list(map(encode_body, read_rows(small, "macro_documents")))
    data_dir = write_tables(
        tmp_path, raw_news_pages=pages, raw_macro_documents=documents
    )
    output_dir = f"{tmp_path}/out"
    feeds = parse_raw_feeds(
        *(
            read_input(spark, data_dir, f"raw_{name}")
            for name in ("news_pages", "macro_documents")
        ),
        output_dir,
    )
    for parsed_df, job in (
        (feeds.articles, rss_articles),
        (feeds.rates, fx_daily_rates),
        (feeds.cells, html_table_cells),
    ):
        assert_rows_equal(parsed_df.drop("charset"), job(spark, small))
    assert set(
        collect_sorted_tuples(feeds.rates, "charset")
        + collect_sorted_tuples(feeds.cells, "charset")
    ) == {("windows-1251",)}
    rejected_df = spark.read.parquet(f"{output_dir}/undecodable_news_pages.parquet")
    assert collect_sorted_tuples(rejected_df, "page_id", "raw_body") == [
        (-1, b"<rss>\xff</rss>")
    ]
    assert_rows_equal(
        html_table_cells(spark, output_dir), html_table_cells(spark, small)
    )
    assert (
        raw_feed_parse_job(spark, data_dir, only="rates").columns == feeds.rates.columns
    )


def test_values_align_with_merged_headers(spark, tmp_path):
    (tmp_path / "trade.html").write_bytes(
        f"<meta charset=koi8-r>{TRADE_HTML}".encode("koi8-r")
    )
    cells_df = html_merged_tables(spark, "", f"{tmp_path}/trade.html")
    assert collect_sorted_tuples(
        cells_df,
        "row_no",
        "col_no",
        "column_name",
        "cell_text",
        "cell_number",
        "merged",
    ) == [
        (1, 1, "", "2024", 2024, True),
        (1, 2, "Дата", "01.2024", 1.2024, False),
        (1, 3, "Торговля / Импорт", "1,5", 1.5, False),
        (1, 4, "Торговля / Экспорт", "2 000", 2000, False),
        (2, 1, "", "2024", 2024, True),
        (2, 2, "Дата", "02.2024", 2.2024, False),
        (2, 3, "Торговля / Импорт", "7", 7, True),
        (2, 4, "Торговля / Экспорт", "7", 7, True),
    ]
    series_df = html_keyword_series(
        spark, "", f"{tmp_path}/trade.html", value_words=["экспорт"]
    )
    assert collect_sorted_tuples(series_df, "day", "value") == [
        (date(2024, 1, 1), 2000),
        (date(2024, 2, 1), 7),
    ]


@pytest.mark.parametrize("header_rows", [0, 3])
def test_random_cell_spans_expand_to_expected_grid(spark, header_rows):
    rng, pages, expected = random.Random(2), [], []
    for document_id in range(40):
        height, width, grid, html = (
            rng.randint(4, 9),
            rng.randint(1, 6),
            {},
            "<table></table><table>",
        )
        for row, column in itertools.product(range(height), range(width)):
            html += "<tr>" * (column == 0)
            if (row, column) not in grid:
                max_colspan = (
                    next(
                        c
                        for c in range(column, width + 1)
                        if c == width or (row, c) in grid
                    )
                    - column
                )
                rowspan = min(rng.randint(1, 3), height - row)
                colspan = rng.randint(1, min(max_colspan, 3))
                positions = list(
                    itertools.product(
                        range(row, row + rowspan), range(column, column + colspan)
                    )
                )
                grid |= dict.fromkeys(
                    positions, (f"r{row}c{column}", len(positions) > 1)
                )
                html += (
                    f'<td rowspan="{rowspan}" colspan={colspan}>r{row}c{column}</td>'
                )
        pages.append((document_id, html + "</table>"))
        for (row, column), cell in grid.items():
            column_name = " / ".join(
                dict.fromkeys(
                    grid[header_row, column][0] for header_row in range(header_rows)
                )
            )
            expected += [
                (document_id, 2, row - header_rows + 1, column + 1, column_name, *cell)
            ] * (row >= header_rows)
    cells_df = extract_grid_cells(
        create_small_df(spark, pages, "document_id BIGINT, body STRING"), header_rows
    )
    assert collect_sorted_tuples(cells_df.drop("cell_number", "cell_date")) == sorted(
        expected
    )


def test_grid_extraction_handles_invalid_spans_and_empty_pages(spark):
    overlapping_html = "<table><tr><td>h<tr><td colspan=x>a<td rowspan=99>b<tr><td colspan=3>c<td colspan=0>d</table>"
    bodies = [
        overlapping_html,
        "<table><tr><th>h<tr><th>a</table>",
        "<table><tr></tr></table>",
        "",
        None,
    ]
    cells_df = extract_grid_cells(
        create_small_df(spark, enumerate(bodies), "document_id BIGINT, body STRING")
    )
    actual = collect_sorted_tuples(
        cells_df, "document_id", "row_no", "col_no", "column_name || cell_text"
    )
    assert actual == [
        (0, 1, 1, "ha"),
        (0, 1, 2, "b"),
        (0, 2, 1, "hc"),
        (0, 2, 2, "b"),
        (0, 2, 3, "d"),
        (1, 1, 1, "ha"),
    ]


def test_keyword_series_match_brute_force(spark, tables):
    expected = []
    for page in read_rows(tables, "macro_documents"):
        for table_no, grid in enumerate(HtmlTableParser(page["body"]).grids, 1):
            date_cols = headed(grid, PERIOD_KEYWORDS)[:1]
            for date_col, value_col in zip(
                date_cols,
                (col for col in headed(grid, SERIES_KEYWORDS) if col not in date_cols),
            ):
                rows = (
                    (n, row)
                    for n, row in enumerate(grid[1:], 1)
                    if len(row) > max(date_col, value_col)
                )
                parsed_rows = (
                    (
                        n,
                        grid[0][value_col],
                        parse_date(row[date_col]),
                        parse_number(row[value_col]),
                    )
                    for n, row in rows
                )
                expected += [
                    (page["document_id"], table_no, *row)
                    for row in parsed_rows
                    if None not in row
                ]
    assert expected and collect_sorted_tuples(
        html_keyword_series(spark, tables)
    ) == sorted(expected)


def test_enrichment_reads_columns_under_merged_header(spark, tmp_path):
    merged_html = """<table><tr><th rowspan=2>Месяц<th colspan=2>Торговля<tr><th>Импорт<th>Экспорт
        <tr><td>01.2024<td rowspan=2>1,5<td>2 000<tr><td>02.2024<td>7<tr><td>03.2024<td>3</table>"""
    unmerged_html = "<table><tr><th>Месяц<th>Безработица<tr><td>02.2024<td>2,9</table>"
    feeds = [("trade", merged_html), ("unemployment", unmerged_html), ("trade", None)]
    fetched_at = datetime(2024, 4, 1)
    pages = [
        dict(document_id=n, feed=feed, fetched_at=fetched_at, body=body)
        for n, (feed, body) in enumerate(feeds)
    ]
    articles = [
        {"article_id": month, "date_text": f"15.0{month}.2024"} for month in (1, 2, 3)
    ]
    data_dir = write_tables(tmp_path, macro_documents=pages, news_articles=articles)
    enriched_df = macro_enrich_job(spark, data_dir, merged_cells=True)
    actual = collect_sorted_tuples(
        enriched_df, "article_id", "trade_import", "trade_export", "unemp_rate"
    )
    assert actual == [(1, 1.5, 2000, None), (2, 1.5, 7, 2.9), (3, 3, None, None)]


def test_full_width_title_row_does_not_change_series(spark, small, tmp_path):
    def render_row(texts: list[str], tag: str) -> str:
        return "<tr>" + "".join(f"<{tag}>{escape(text)}</{tag}>" for text in texts)

    def render_titled_table(header: list[str], *rows: list[str]) -> str:
        body = "".join(render_row(texts, "td") for texts in rows)
        return f"<table><tr><th colspan={len(header)}>Сводка</th>{render_row(header, 'th')}{body}</table>"

    pages = [
        page
        for page in read_rows(small, "macro_documents")
        if page["feed"] in PAGE_FEEDS
    ]
    pages = [
        page
        | {
            "body": "".join(
                render_titled_table(*grid)
                for grid in HtmlTableParser(page["body"]).grids
            )
        }
        for page in pages
    ]
    documents_df = read_input(
        spark, write_tables(tmp_path, macro_documents=pages), "macro_documents"
    )
    expected_df = extract_page_series(read_input(spark, small, "macro_documents"))
    assert_rows_equal(extract_page_series(documents_df, merged_cells=True), expected_df)
    assert extract_page_series(documents_df).count() < expected_df.count()
