"""Tests that streams interrupted mid-batch and restarted with more input still match the batch result."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from scorevane.plans.macro.currency import fx_monthly_wide
from scorevane.plans.survey.scores import nps_by_region_month
from scorevane.plans.weather.days import parse_responses
from scorevane.sources.inputs import read_input
from scorevane.sources.quarantine import unusable
from scorevane.streaming import feeds, news, runner, survey
from tests.tables import (
    assert_rows_equal,
    run_reference_sql,
    read_rows,
    collect_sorted_tuples,
)


def run_with_simulated_crash(
    spark, data_dir: str, table_name: str, sort_column: str, start, folder: Path
):
    """Stream a table as three files, descending by `sort_column`. The second batch is written but left uncommitted."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet").sort_by(
        [(sort_column, "descending")]
    )
    input_dir = folder / "inbox"
    rows_per_file = -(-len(table) // 3)
    input_dir.mkdir()

    def write_files_and_run(*parts: int):
        for part in parts:
            pq.write_table(
                table.slice(part * rows_per_file, rows_per_file),
                input_dir / f"{part}.parquet",
            )
        reader = spark.readStream.schema(
            read_input(spark, data_dir, table_name).schema
        ).option("maxFilesPerTrigger", 1)
        return start(reader.parquet(str(input_dir)), str(folder)).result()

    write_files_and_run(0, 1)
    commit_files = list(folder.glob("*.progress/commits/*1*"))
    assert commit_files
    for file in commit_files:
        file.unlink()
    return write_files_and_run(2)


@pytest.mark.parametrize(
    "start, name, newest_first, expected",
    [
        (survey.start_monthly_scores, "survey", "nps", "nps_by_region_month"),
        (news.start_weekly_counts, "news_articles", "title", "stream_weekly_counts"),
        (news.start_monthly_tone, "news_articles", "loaded_at", "stream_news_tone"),
    ],
)
def test_aggregation_recovers_from_crash(
    spark, rough, tmp_path, start, name, newest_first, expected
):
    assert_rows_equal(
        run_with_simulated_crash(spark, rough, name, newest_first, start, tmp_path),
        run_reference_sql(rough, expected),
    )


def test_weather_upsert_keeps_latest_and_quarantines_invalid_responses(
    spark, medium, tmp_path
):
    days_df = run_with_simulated_crash(
        spark,
        medium,
        "weather_responses",
        "fetched_at",
        feeds.start_weather_days,
        tmp_path,
    )
    assert_rows_equal(days_df, run_reference_sql(medium, "stream_weather_upsert"))
    responses_df = read_input(spark, medium, "weather_responses")
    quarantined_df = feeds.open_weather_quarantine(responses_df, str(tmp_path)).read()
    assert_rows_equal(
        quarantined_df, unusable(parse_responses(responses_df)).distinct()
    )
    assert len(set(collect_sorted_tuples(quarantined_df, "problem"))) > 1


def test_late_currency_documents_do_not_overwrite_newer_rates(spark, medium, tmp_path):
    months_df = run_with_simulated_crash(
        spark,
        medium,
        "macro_documents",
        "fetched_at",
        feeds.start_currency_months,
        tmp_path,
    )
    assert_rows_equal(months_df, fx_monthly_wide(spark, medium), 1.001e-6)


def assert_one_record_per_url(links_df, data_dir: str) -> None:
    source_records = {
        tuple(row[name] for name in links_df.columns)
        for row in read_rows(data_dir, "news_articles")
        if row["url"]
    }
    emitted = collect_sorted_tuples(links_df)
    assert set(emitted) <= source_records
    assert [url for url, *_ in emitted] == sorted({url for url, *_ in source_records})


def test_url_is_emitted_exactly_once_across_crash(spark, rough, tmp_path):
    links_df = run_with_simulated_crash(
        spark, rough, "news_articles", "title", news.start_new_links, tmp_path
    )
    assert_one_record_per_url(links_df, rough)


def test_backfills_match_batch_jobs(spark, tables):
    assert_one_record_per_url(news.stream_url_dedup(spark, tables), tables)
    assert_rows_equal(
        survey.stream_nps_monthly(spark, tables), nps_by_region_month(spark, tables)
    )
    assert_rows_equal(
        feeds.stream_fx_monthly(spark, tables), fx_monthly_wide(spark, tables), 1.001e-6
    )


def count_committed_batches(folder: Path) -> int:
    return len(list(folder.glob("out/*.progress/commits/[0-9]")))


def test_restart_processes_new_files_in_bounded_batches(
    spark, small, tmp_path, monkeypatch
):
    rows = pq.read_table(f"{small}/survey.parquet")
    table_dir = tmp_path / "survey.parquet"
    table_dir.mkdir()
    pq.write_table(rows[:1000], table_dir / "first.parquet")
    survey.stream_nps_monthly(spark, str(tmp_path), f"{tmp_path}/out")
    for part in range(4):
        pq.write_table(
            rows.take(list(range(1000 + part, len(rows), 4))),
            table_dir / f"{part}.parquet",
        )
    monkeypatch.setattr(runner, "BATCH_BYTES", 100)
    scores_df = survey.stream_nps_monthly(
        spark, str(tmp_path), f"{tmp_path}/out", batches=1
    )
    assert_rows_equal(scores_df, nps_by_region_month(spark, small))
    assert count_committed_batches(tmp_path) == 5


def test_single_file_source_is_batched_once_and_rejected_if_replaced(
    spark, small, tmp_path
):
    rows = pq.read_table(f"{small}/survey.parquet")
    pq.write_table(rows, tmp_path / "survey.parquet")
    for _ in range(2):
        scores_df = survey.stream_nps_monthly(spark, str(tmp_path), f"{tmp_path}/out")
    assert_rows_equal(scores_df, nps_by_region_month(spark, small))
    assert count_committed_batches(tmp_path) == 3
    pq.write_table(rows[:10], tmp_path / "survey.parquet")
    with pytest.raises(ValueError, match="was replaced"):
        survey.stream_nps_monthly(spark, str(tmp_path), f"{tmp_path}/out")
