import json
import logging
from datetime import date, datetime

import pandas as pd
import pytest

from scorevane.plans.macro import (
    currency,
    enrich,
    money_supply,
    month_table,
    pages,
    stock_index,
)
from scorevane.plans.macro.documents import response_cache_index
from scorevane.sources.formats import read_table
from tests.brute_force import macro as brute_force
from tests.brute_force.news import FILE_TIMESTAMP_FORMATS, parse_timestamp
from tests.tables import (
    assert_rows_equal,
    read_rows,
    collect_sorted_tuples,
    workbook,
    write_tables,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
# Tolerate a difference of one in the last decimal place, since a mean on a rounding tie may go either way.
FOUR_DECIMALS, SIX_DECIMALS = 1.001e-4, 1.001e-6


@pytest.mark.parametrize(
    "job, tolerance",
    [
        (pages.html_table_cells, 0),
        (pages.daily_series_monthly, FOUR_DECIMALS),
        (pages.statistics_monthly, 0),
        (pages.pmi_monthly, 0),
        (currency.fx_daily_rates, 0),
        (currency.fx_monthly_wide, SIX_DECIMALS),
        (stock_index.index_cursor_walk, 0),
        (money_supply.workbook_cells, 0),
        (money_supply.money_supply_monthly, 0),
        (month_table.macro_month_table, FOUR_DECIMALS),
    ],
)
def test_feed_matches_brute_force(spark, tables, job, tolerance):
    expected = list(
        getattr(brute_force, job.__name__)(read_rows(tables, "macro_documents"))
    )
    assert expected
    assert_rows_equal(job(spark, tables), expected, tolerance)


def test_enriched_news_matches_brute_force(spark, tables, tmp_path):
    macro_by_month = {
        row["month"]: row
        for row in brute_force.macro_month_table(read_rows(tables, "macro_documents"))
    }
    enriched_df = enrich.macro_enrich_job(spark, tables, str(tmp_path))
    expected = []
    for article in read_rows(tables, "news_articles"):
        timestamp = parse_timestamp(
            (article["date_text"] or "").strip(), *FILE_TIMESTAMP_FORMATS
        )
        month = timestamp and timestamp.date().replace(day=1)
        expected.append(
            dict.fromkeys(enriched_df.columns)
            | article
            | macro_by_month.get(month, {})
            | {"month": month}
        )
    assert_rows_equal(enriched_df, expected, FOUR_DECIMALS)
    output_df = read_table(spark, f"{tmp_path}/enriched.csv")
    assert output_df.count() == len(expected)
    assert {"title", "tone_label", "month", "m2"} <= set(
        output_df.columns
    ) and "tone_scores" not in output_df.columns


def test_series_coverage_matches_brute_force(spark, rough):
    months = brute_force.macro_month_table(read_rows(rough, "macro_documents"))
    coverage = month_table.macro_series_coverage(spark, rough, ["USD", "GBP"]).collect()
    assert len(coverage) == 14
    for row in coverage:
        observed = sorted(
            month["month"] for month in months if month[row.series] is not None
        )
        month_range = (
            pd.period_range(observed[0], observed[-1], freq="M") if observed else []
        )
        assert (row.first_month, row.last_month) == (
            min(observed, default=None),
            max(observed, default=None),
        )
        assert (row.n_months, row.n_gaps) == (
            len(observed),
            len(month_range) - len(observed),
        )


def write_macro_documents(data_dir, *documents: dict) -> str:
    """Write a synthetic macro_documents table with increasing fetch timestamps."""
    defaults = [
        {
            "document_id": n,
            "batch_id": 1,
            "url": "https://feed.example",
            "fetched_at": datetime(2025, 1, 1, 0, n),
        }
        for n in range(len(documents))
    ]
    return write_tables(
        data_dir,
        macro_documents=[
            base | overrides for base, overrides in zip(defaults, documents)
        ],
    )


def table(*rows: str) -> str:
    return (
        "<table>"
        + "".join(f"<tr><td>{row.replace('|', '</td><td>')}</td></tr>" for row in rows)
        + "</table>"
    )


def test_cell_parsing_tolerates_malformed_html(spark, tmp_path):
    # Synthetic, intentionally malformed HTML.
    body = """<!-- <table><tr><td>hidden</td></tr></table> --><script>"<table>"</script>
        <table></table><TABLE border=1><thead><TR><TH title="a > b">a&nbsp;&lt;b&gt; &amp;amp; c<th></thead>
        <tr></tr><tr><td colspan='2'>1&thinsp;234,5<br></td><td>2 < 3 &#8212; &#x1F600;&unknown;<td>02.2024</table>"""
    cells_df = pages.html_table_cells(
        spark,
        write_macro_documents(
            tmp_path, {"feed": "other", "body": body}, {"feed": "trade"}
        ),
    )
    assert collect_sorted_tuples(cells_df, "* EXCEPT (document_id)") == [
        (2, 1, 1, "a <b> &amp; c", None, None),
        (2, 1, 2, "", None, None),
        (2, 3, 1, "1 234,5", 1234.5, None),
        (2, 3, 2, "2 < 3 — 😀&unknown;", None, None),
        (2, 3, 3, "02.2024", 2.2024, FEBRUARY),
    ]


def test_daily_series_fall_back_to_first_table_and_outer_columns(spark, tmp_path):
    unmatched_table = table(
        "день|объём|итог",
        "31.01.2024|5|1",
        "31.01.2024|5|2",
        "02.01.2024|5|6",
        "01.02.2024|5",
    )
    keyword_table = table("Значение|Дата", "7|15.01.2024")
    data_dir = write_macro_documents(
        tmp_path,
        {"feed": "overnight_rate", "body": unmatched_table + keyword_table},
        {"feed": "interbank_rate", "body": unmatched_table + keyword_table},
        {"feed": "reserves", "body": unmatched_table + keyword_table},
        {"feed": "reserves", "body": "<table></table>" + keyword_table},
    )
    assert collect_sorted_tuples(
        pages.daily_series_monthly(spark, data_dir), "document_id", "month", "value"
    ) == [
        (0, JANUARY, 3.0),
        (1, JANUARY, 7.0),
        (2, JANUARY, 2.0),
    ]


def rates(day: int, *entries: str, end: str = "</ValCurs>") -> dict:
    body = "".join(f"<Valute><CharCode>{entry}</Valute>" for entry in entries).replace(
        ":", "</CharCode>"
    )
    return {
        "feed": "fx_daily",
        "request_date": date(2024, 1, day),
        "body": f"<ValCurs>{body}{end}",
    }


def test_fx_rates_use_latest_valid_document(spark, tmp_path):
    # The last five documents are intentionally invalid or empty.
    data_dir = write_macro_documents(
        tmp_path,
        rates(1, "USD:<Value>1</Value>", "EUR:<Value>2</Value>"),
        rates(
            1,
            "USD:<Value>3</Value>",
            " USD :<Nominal>10</Nominal><Value>45,0</Value>",
            "USD:<Nominal>0</Nominal>",
        ),
        rates(2, "usd:"),
        rates(1, "USD:<Value>5</Value>", "EUR:<Value/>"),
        rates(1, "USD:<Value>6</Value>", end=""),
        rates(1, "USD:<Value>7</Value>", end="</ValCurs> and more"),
        rates(1, "USD:<Nominal>0</Nominal><Value>8</Value>"),
        rates(1),
    )
    rates_df = currency.fx_daily_rates(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_tuples(rates_df) == [
        (JANUARY, "USD", 4.5, 1),
        (date(2024, 1, 2), "usd", 0.0, 2),
    ]
    problems = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/unreadable_documents.parquet"),
        "document_id",
        "problem",
    )
    assert problems == [
        (3, "bad_number"),
        (4, "malformed"),
        (5, "malformed"),
        (6, "no_rates"),
        (7, "no_rates"),
    ]
    wide_df = currency.fx_monthly_wide(spark, data_dir, ["GBP", "USD"])
    assert wide_df.columns == [
        "month",
        "n_days",
        "gbp_avg_month_cbr",
        "usd_avg_month_cbr",
    ]
    assert collect_sorted_tuples(wide_df) == [(JANUARY, 2, None, 4.5)]


def make_index_page(batch_id: int, offset: int, range_to: int | None, *closes) -> dict:
    body = {
        "history": {
            "columns": ["CLOSE", "TRADEDATE"],
            "data": [[close, "2024-01-05"] for close in closes],
        }
    }
    if range_to is not None:
        body["history.cursor"] = {
            "columns": ["TOTAL", "RANGE_TO"],
            "data": [[100, range_to]],
        }
    return {
        "feed": "index_history",
        "batch_id": batch_id,
        "seq_no": offset,
        "body": json.dumps(body),
    }


def test_cursor_pagination_honors_download_stop_conditions(spark, tmp_path):
    data_dir = write_macro_documents(
        tmp_path,
        *(
            make_index_page(1, 0, 4, 9),
            make_index_page(1, 0, 19, 1e22, "1e3", "2.5", None),
            make_index_page(1, 5, 19, 9),
        ),
        *(make_index_page(1, 20, 99, 3), make_index_page(1, 100, None, 9)),
        *(
            make_index_page(2, 0, 9, 4),
            make_index_page(2, 10, 4, 5),
            make_index_page(2, 5, None, 9),
        ),
        *(
            make_index_page(3, 0, 9),
            make_index_page(3, 10, None, 9),
            make_index_page(4, 10, None, 9),
        ),
    )
    assert collect_sorted_tuples(
        stock_index.index_cursor_walk(spark, data_dir),
        "batch_id",
        "seq_no",
        "position",
        "close",
    ) == [
        (1, 0, 1, 1e22),
        (1, 0, 3, 2.5),
        (1, 20, 1, 3.0),
        (2, 0, 1, 4.0),
        (2, 10, 1, 5.0),
    ]


def test_money_supply_uses_only_first_valid_sheet(spark, tmp_path):
    valid_workbook = workbook(
        notes=[["М2"], ["see next"]],
        data=[["x", "Period", " m2 "], [1, " 01.2024", "1 000,5"]],
    )
    later_workbook = workbook(data=[["Дата", "М2"], ["01.2024", 7], ["02.2024", 8]])
    data_dir = write_macro_documents(
        tmp_path,
        {"feed": "money_supply", "seq_no": None, "workbook": later_workbook},
        {"feed": "money_supply", "seq_no": 1, "workbook": valid_workbook[:-30]},
        {"feed": "money_supply", "seq_no": 3, "workbook": later_workbook},
        {"feed": "money_supply", "seq_no": 2, "workbook": valid_workbook},
    )
    assert collect_sorted_tuples(
        money_supply.money_supply_monthly(spark, data_dir)
    ) == [(1, JANUARY, 3, 2, 1000.5)]
    money_supply.workbook_cells(spark, data_dir, f"{tmp_path}/out")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/unreadable_workbooks.parquet"),
        "document_id",
    ) == [(1,)]


def test_empty_response_does_not_overwrite_cache_entry(spark, tmp_path):
    data_dir = write_macro_documents(
        tmp_path,
        {"feed": "pmi", "body": "old"},
        {"feed": "pmi", "body": "new"},
        {"feed": "pmi", "body": ""},
    )
    (entry,) = response_cache_index(spark, data_dir, f"{tmp_path}/out").collect()
    cache_df = spark.read.parquet(f"{tmp_path}/out/response_cache.parquet")
    assert (entry.n_fetches, entry.n_empty) == (3, 1)
    assert collect_sorted_tuples(cache_df, "cache_key", "body") == [
        (entry.cache_key, "new")
    ]


def test_enrichment_skips_unavailable_feeds_and_reuses_stored_months(
    spark, tmp_path, caplog
):
    data_dir = write_macro_documents(
        tmp_path,
        rates(1, "USD:<Value>90</Value>"),
        {"feed": "index_history", "seq_no": 0, "body": "{"},
    )
    (tmp_path / "news.csv").write_text(
        "date,title\n05.01.2024 10:00,first\nyesterday,second\n"
    )
    options = {"source": f"{tmp_path}/news.csv", "date_column": "date"}
    with caplog.at_level(logging.INFO, "scorevane"):
        first_run_df = enrich.macro_enrich_job(
            spark, data_dir, f"{tmp_path}/out", **options
        )
    assert collect_sorted_tuples(first_run_df, "month", "usd_avg_month_cbr", "m2") == [
        (None, None, None),
        (JANUARY, 90.0, None),
    ]
    assert (
        "Feed fx_daily: added" in caplog.text
        and "Feed index_history: unavailable" in caplog.text
    )
    assert (
        "1 dates were unreadable; the months run from 2024-01-01 to 2024-01-01"
        in caplog.text
    )

    months_path = f"{tmp_path}/out/macro_months.parquet"
    assert_rows_equal(
        enrich.macro_enrich_job(spark, "nowhere", stored_months=months_path, **options),
        first_run_df,
    )
    assert enrich.macro_enrich_job(
        spark, "nowhere", month_only=True, **options
    ).columns == ["date", "month"]
    with pytest.raises(ValueError, match="no date column 'date_text'"):
        enrich.macro_enrich_job(spark, data_dir, source=options["source"])
