"""Tests on small synthetic tables with hand-computed results, covering ties and nulls."""

import json
from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from scorevane.plans.news import articles
from scorevane.plans.store.roundtrips import (
    article_csv_roundtrip,
    table_format_roundtrip,
)
from scorevane.plans.survey.scores import nps_region_trend
from scorevane.plans.weather import regions
from scorevane.plans.weather.days import MEASURES, weather_days
from scorevane.sources import formats
from tests.tables import collect_sorted_tuples, write_tables

EARLY = datetime(2024, 6, 1)
LATE = datetime(2024, 6, 2)


def make_weather_response(
    response_id: int, fetched_at: datetime, days: dict[str, tuple]
) -> dict:
    """Build an API response for location (1, 2). `days` maps MM-DD in 2024 to (max temperature, weather code)."""
    daily = {"time": [f"2024-{day}" for day in days]} | dict.fromkeys(
        MEASURES.values(), [1] * len(days)
    )
    daily["temperature_2m_max"], daily["weathercode"] = zip(*days.values())
    request = {"latitude": 1.0, "longitude": 2.0, "http_status": 200}
    return request | {
        "response_id": response_id,
        "fetched_at": fetched_at,
        "body": json.dumps({"daily": daily}),
    }


@pytest.fixture(scope="module")
def region(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("region"),
        territories=[("A", 1.0, 2.0, "Alias", None), ("B", 5.0, 5.0, None, None)],
        weather_responses=[
            make_weather_response(9, EARLY, {"01-31": (99, 71), "03-01": (40, None)}),
            make_weather_response(
                1, LATE, {"01-31": (10, 0), "02-01": (99, 71), "02-29": (99, 71)}
            ),
            make_weather_response(2, LATE, {"02-01": (20, 95), "02-29": ("n/a", 63)}),
        ],
        survey=[
            (1, date(2024, 1, 31), 2024, 2, "A", "7", 4.0),
            (2, date(2024, 1, 31), 2024, 2, "A", None, 6.0),
            (3, date(2024, 2, 1), 2024, 1, "A", None, 2.0),
            (4, date(2024, 2, 29), 2024, 13, "A", None, 9.0),
            (5, date(2024, 3, 1), 2023, 1, "A", None, 1.0),
            (6, None, 2024, 2, "B", None, float("nan")),
            (7, None, 2024, 2, "a", None, 3.0),
            (8, None, 2024, 4, "A", None, 4.0),
        ],
        price_sheets=[
            ("02(2024)", n, str(n), name, f"{n},5")
            for n, name in ((7, "A"), (3, "Alias"), (2, " Alias"))
        ],
        key_rates=[(2, "2.2024", 16.0), (1, "2.2024", 15.0)],
        exchange_rates=[
            (date(2024, 2, day), usd)
            for day, usd in ((1, 90.0), (2, 92.0), (3, float("nan")))
        ],
    )


def test_weather_days_keeps_latest_response_and_nulls_malformed_values(spark, region):
    actual = collect_sorted_tuples(
        weather_days(spark, region),
        "dayofyear(day)",
        "response_id",
        "temp_max",
        "weathercode",
    )
    assert actual == [
        (31, 1, 10, 0),
        (32, 2, 20, 95),
        (60, 2, None, 63),
        (61, 9, 40, None),
    ]


def test_responses_expand_to_days_of_survey_month(spark, region):
    actual = collect_sorted_tuples(
        regions.survey_daily_weather_job(spark, region),
        "row_id",
        "dayofyear(day)",
        "nps",
        "temp_max",
    )
    assert actual == [
        (1, 32, 4, 20),
        (1, 60, 4, None),
        (2, 32, 6, 20),
        (2, 60, 6, None),
        (3, 31, 2, 10),
    ]


def test_expansion_parallelism_scales_with_response_count(
    spark, region, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(regions, "EXPANDED_PER_TASK", 100, raising=False)
    num_responses = 400 * spark.sparkContext.defaultParallelism
    for name in ("territories", "weather_responses"):
        spark.read.parquet(f"{region}/{name}.parquet").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    columns = (
        "id AS row_id",
        "2024 AS year",
        "2 AS month",
        "IF(id < 0, NULL, 'A') AS state",
        "5D AS nps",
    )
    spark.range(-3, num_responses, 1, 1).selectExpr(*columns).write.parquet(
        f"{tmp_path}/survey.parquet"
    )
    with caplog.at_level("INFO", regions.log.name):
        expanded_df = regions.survey_daily_weather_job(spark, str(tmp_path))
    actual = collect_sorted_tuples(
        expanded_df, "row_id", "dayofyear(day)", "spark_partition_id()"
    )
    assert sorted(row[:2] for row in actual) == [
        (row_id, day) for row_id in range(num_responses) for day in (32, 60)
    ]
    assert (
        max(
            Counter(
                partition_id for _, day, partition_id in actual if day == 32
            ).values()
        )
        < 200
    )
    assert any(
        message.startswith("3 responses could not be expanded")
        for message in caplog.messages
    )


def test_fetch_plan(spark, region):
    columns = (
        "state",
        "string(start_date)",
        "string(end_date)",
        "missing_days",
        "responses",
    )
    assert collect_sorted_tuples(
        regions.weather_fetch_plan(spark, region), *columns
    ) == [
        ("A", "2022-12-01", "2023-01-31", 62, 1),
        ("A", "2023-12-01", "2024-01-31", 61, 1),
        ("A", "2024-01-01", "2024-02-29", 57, 2),
        ("A", "2024-03-01", "2024-04-30", 60, 1),
        ("B", "2024-01-01", "2024-02-29", 60, 1),
    ]


def test_nps_is_grouped_by_start_date_weather(spark, region):
    expected = [("A", "calm", 2, 1, 5), ("A", "disruptive", 1, 1, 9)]
    expected += [("A", "storm", 1, 1, 2), ("A", "unknown", 2, 1, 2.5)]
    assert collect_sorted_tuples(regions.nps_by_day_weather(spark, region)) == expected


def test_trend_weights_months_equally_and_skips_missing_months(spark, region):
    # The regression points for region A are (0, 2), (1, 5) and (3, 4).
    expected = [
        ("A", 3, 4, pytest.approx(0.5), pytest.approx(3)),
        ("a", 1, 1, None, None),
    ]
    assert collect_sorted_tuples(nps_region_trend(spark, region)) == expected


@pytest.fixture(scope="module")
def news(spark, tmp_path_factory):
    article_rows = [
        (1, LATE, "02.01.2024", "s", "late", "u"),
        *[(3, EARLY, "02.01.2024", "s", "late", "u")] * 2,
        (2, EARLY, " 2024-03-04 ", None, "first", "u"),
        (4, EARLY, "31.02.2024", "s", "", "U"),
        (5, LATE, "02.01.2024", "s", "too late to count", "U"),
        (6, EARLY, "31.12.2023", "s", None, "old"),
        (7, EARLY, "02.01.2024", "s", "no link", ""),
    ]
    survey_rows = [(1, None, 2024, 1), (2, None, 2024, 0), (3, None, None, 1)]
    return write_tables(
        tmp_path_factory.mktemp("news"), news_articles=article_rows, survey=survey_rows
    )


def test_keeps_earliest_record_per_url(spark, news):
    actual = collect_sorted_tuples(
        articles.article_first_seen(spark, news),
        "url",
        "article_id",
        "published_at",
        "source",
        "sightings",
    )
    expected = [("U", 4, None, "s", 2), ("old", 6, datetime(2023, 12, 31), "s", 1)]
    expected += [("u", 2, datetime(2024, 3, 4), None, 3)]
    assert actual == expected


def test_deduplicates_and_counts_complete_records(spark, news):
    actual = collect_sorted_tuples(
        articles.complete_distinct_articles(spark, news), "title", "url", "copies"
    )
    assert actual == [
        ("", "U", 1),
        ("late", "u", 3),
        ("no link", "", 1),
        ("too late to count", "U", 1),
    ]


def test_month_coverage_fills_gaps_and_matches_undated_rows(spark, news):
    actual = collect_sorted_tuples(
        articles.month_coverage(spark, news),
        "left(string(month), 7)",
        "responses",
        "articles",
    )
    assert actual == [
        (None, 2, 1),
        ("2023-12", 0, 1),
        ("2024-01", 1, 4),
        ("2024-02", 0, 0),
        ("2024-03", 0, 1),
    ]


def test_weekly_cap(spark, news, tmp_path):
    first_seen_df = articles.weekly_article_cap(spark, news)
    assert collect_sorted_tuples(first_seen_df, "tile_start", "rank", "article_id") == [
        (date(2024, 3, 4), 1, 2)
    ]
    over_cap_rows = [
        (
            n,
            LATE if n < 3 else EARLY,
            f"0{7 + n // 23}.01.2024 23:59",
            "s",
            "t",
            f"u{n}",
        )
        for n in range(24)
    ]
    capped_df = articles.weekly_article_cap(
        spark,
        write_tables(tmp_path, news_articles=over_cap_rows[:4] + over_cap_rows[5:]),
    )
    first_week = [(1, rank, n) for rank, n in enumerate([3, *range(5, 23), 0], 1)]
    assert collect_sorted_tuples(
        capped_df, "day(tile_start)", "rank", "article_id"
    ) == [*first_week, (8, 1, 23)]


def test_roundtrip_preserves_empty_strings_whitespace_and_leading_zeros(
    spark, tmp_path
):
    full_row = (1, date(2024, 2, 29), 2024, 13, " Ёж\t", "007", 0.1)
    blank_row = (2, None, None, None, "", None)
    data_dir = write_tables(tmp_path, survey=[full_row, (*blank_row, float("nan"))])
    expected = [
        (fmt, *row)
        for fmt in ("csv", "json", "parquet")
        for row in (full_row, (*blank_row, None))
    ]
    assert collect_sorted_tuples(table_format_roundtrip(spark, data_dir)) == expected


def test_roundtrip_scans_survey_once_for_all_formats(
    spark, region, tmp_path, monkeypatch
):
    scanned_files = []
    original_write = formats.write_table

    def spy_write_table(df, *args):
        scanned_files.extend(df.inputFiles())
        original_write(df, *args)

    monkeypatch.setattr(formats, "write_table", spy_write_table)
    written_files = table_format_roundtrip(spark, region, str(tmp_path)).inputFiles()
    assert sum(path.endswith(f"{region}/survey.parquet") for path in scanned_files) == 1
    assert {path.split("/")[-2] for path in written_files} == {
        "survey.csv",
        "survey.json",
        "survey.parquet",
    }


# Synthetic edge cases: an exact duplicate, an ID shared by two different rows, and an all-null row.
EDGE_CASE_RESPONSES = [
    (None,) * 7,
    *[(1, date(1500, 1, 1), -1, 0, 'a,"b"\nc', "", float("inf"))] * 2,
    (1, date(2024, 1, 1), 2024, 1, None, "00", 1e-300),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_RESPONSES, []], ids=["odd", "empty"])
def test_roundtrip_does_not_drop_or_add_rows(spark, tmp_path, rows):
    expected = [(fmt, *row) for fmt in ("csv", "json", "parquet") for row in rows]
    assert (
        collect_sorted_tuples(
            table_format_roundtrip(spark, write_tables(tmp_path, survey=rows))
        )
        == expected
    )


def test_article_csv_roundtrip_preserves_multiline_records(spark, tmp_path):
    edge_case_fields = (
        "1.1.2024",
        " a, b ",
        'say "no" \\',
        "u",
        'one\r\narticle_id,date_text\n"😀\r',
    )
    data_dir = write_tables(
        tmp_path,
        news_articles=[
            (1, EARLY, *edge_case_fields),
            (1, EARLY, *edge_case_fields),
            (2, LATE, "", None, "t"),
        ],
    )
    assert collect_sorted_tuples(article_csv_roundtrip(spark, data_dir)) == [
        (1, *edge_case_fields)
    ] * 2 + [(2, None, None, "t", None, None)]
