"""Tests for watermarked streams: state eviction, rejected records and checkpoint recovery."""

import itertools
from collections import defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest

from scorevane.sources.inputs import SCHEMAS
from scorevane.streaming import replay, runner
from scorevane.streaming.event_time import (
    reconcile_weekly_counts,
    start_closed_weeks,
    start_fresh_links,
    stream_fresh_links,
)
from tests.tables import (
    run_reference_sql,
    get_file_stats,
    build_input_table,
    read_rows,
    collect_sorted_tuples,
)

# The test session's time zone has a daylight saving transition a few days after this date.
START = datetime(2024, 3, 4)
HORIZON = timedelta(14)


def article(
    article_id: int, name: str | None, offset_days: float, delay: float = 0
) -> dict:
    """Build a record published ``offset_days`` days after ``START`` and loaded ``delay`` days later."""
    published_at = START + timedelta(offset_days)
    time_fields = {
        "date_text": f"{published_at:%Y-%m-%d %H:%M:%S}",
        "loaded_at": published_at + timedelta(delay),
    }
    return {"article_id": article_id, "url": name, "source": name} | time_fields


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes any given rows to one input file, restarts the stream and waits for it to catch up."""
    (tmp_path / "inbox").mkdir()
    file_counter = itertools.count()

    def run_stream(start_stream, *rows: dict):
        if rows:
            pq.write_table(
                build_input_table("news_articles", rows),
                tmp_path / f"inbox/{next(file_counter)}.parquet",
            )
        job = start_stream(
            spark.readStream.schema(SCHEMAS["news_articles"]).parquet(
                f"{tmp_path}/inbox"
            ),
            str(tmp_path),
        )
        job.result()
        return job

    return run_stream


def test_link_state_is_evicted_after_two_horizons_across_restarts(
    spark, deliver, tmp_path
):
    invalid_rows = [
        article(4, "c", 0, delay=14),
        article(5, "c", 900, delay=-900),
        article(6, "", 0),
        article(7, None, 0),
    ]
    job = deliver(
        start_fresh_links,
        *[article(1, "a", 0)] * 2,
        article(2, "b", 1),
        article(3, "d", 0),
        *invalid_rows,
    )
    assert job.state_reports()[-1].remembered == 3
    assert collect_sorted_tuples(job.read_rejected(), "article_id", "problem") == [
        (4, "too_late"),
        (5, "dated_ahead"),
    ]

    job = deliver(
        start_fresh_links,
        article(8, "a", 27.9),
        article(9, "b", 20, delay=8),
        article(10, "b", 28),
    )
    assert [
        (report.remembered, report.forgotten) for report in job.state_reports()
    ] == [(3, 0), (1, 2)]

    # The last record was loaded on time, but its file arrives out of order.
    job = deliver(
        start_fresh_links,
        article(11, "a", 15, delay=13.5),
        article(12, "b", 28.5),
        article(13, "e", 2),
    )
    assert collect_sorted_tuples(job.read(), "url", "article_id") == [
        ("a", 1),
        ("a", 11),
        ("b", 2),
        ("d", 3),
    ]
    assert sum(report.behind_watermark for report in job.state_reports()) == 1
    stream_fresh_links(spark, "", str(tmp_path), inbox=f"{tmp_path}/inbox", audit=True)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/missed_links.parquet"), "url", "article_id"
    ) == [("e", 13)]


def test_weekly_window_is_written_once_after_watermark_passes(spark, deliver, tmp_path):
    start_stream = partial(start_closed_weeks, start=date(2024, 3, 11), wait_days=3)
    one_second = 1 / 86_400
    week_rows = [
        *[article(1, "a", 0)] * 2,
        article(2, None, 3),
        article(3, "a", 1, delay=3),
        article(4, "a", 99, delay=-93),
    ]
    near_cutoff_row = article(5, "b", 10 - 2 * one_second)
    job = deliver(
        start_stream, article(0, "a", -one_second), *week_rows, near_cutoff_row
    )
    assert collect_sorted_tuples(job.read()) == [(date(2024, 2, 26), "a", 1)]
    initial_file_stats = get_file_stats(tmp_path / "closed_weeks")

    deliver(
        start_stream,
        article(6, "a", 7 - one_second, delay=3 - one_second),
        near_cutoff_row,
        article(7, "b", 10),
    )
    # Simulate a crash just after writing the batch that advanced the watermark: that batch and the next are rerun.
    for file in [
        *tmp_path.glob("closed*/commits/*[23]*"),
        *tmp_path.glob("closed*/offsets/*3*"),
    ]:
        file.unlink()
    job = deliver(start_stream)
    closed_counts = [
        (date(2024, 2, 26), "a", 1),
        (START.date(), None, 1),
        (START.date(), "a", 2),
    ]
    assert collect_sorted_tuples(job.read()) == closed_counts and [
        report.batch_no for report in job.state_reports()
    ] == [2, 3]
    # Only two articles and one count for the open week remain in the state store.
    assert job.state_reports()[-1].remembered == 3

    job = deliver(start_stream, article(8, "a", 1), article(9, "b", 17))
    assert collect_sorted_tuples(job.read()) == [
        *closed_counts,
        (date(2024, 3, 11), "b", 2),
    ]
    assert collect_sorted_tuples(job.read_rejected(), "article_id") == [(3,), (4,)]
    assert (
        initial_file_stats.items() <= get_file_stats(tmp_path / "closed_weeks").items()
    )

    # Of the five "a" articles in the first full week, two were rejected and one arrived after the window closed.
    job = deliver(start_stream, article(10, "a", 2, delay=-1))
    input_df = spark.read.parquet(f"{tmp_path}/inbox")
    assert collect_sorted_tuples(
        reconcile_weekly_counts(job.read(), input_df, date(2024, 3, 11), 3)
    ) == [
        (date(2024, 2, 26), "a", 1, 1, 0, 0, 0),
        (START.date(), None, 1, 1, 0, 0, 0),
        (START.date(), "a", 5, 2, 1, 1, 1),
        (date(2024, 3, 11), "b", 2, 2, 0, 0, 0),
    ]
    assert (
        collect_sorted_tuples(
            reconcile_weekly_counts(job.read().limit(0), input_df.limit(0))
        )
        == []
    )


def test_fresh_links_match_reference_replay(spark, tables, rough):
    published_at_by_id = {
        row["article_id"]: row["published_at"]
        for row in run_reference_sql(tables, "article_dates").to_pylist()
    }
    batches = defaultdict(lambda: defaultdict(set))
    rejected_ids = defaultdict(set)
    for row in read_rows(tables, "news_articles"):
        if row["url"] and (event_time := published_at_by_id[row["article_id"]]):
            batch = batches[(row["loaded_at"] - datetime(1970, 1, 1)).days // 31]
            (
                batch
                if event_time <= row["loaded_at"] < event_time + HORIZON
                else rejected_ids
            )[row["url"]].add(row["article_id"])

    result = {row.url: row for row in stream_fresh_links(spark, tables).collect()}
    assert result.keys() == set(rejected_ids).union(*batches.values())
    emitted_ids, state, max_event_time = (
        {url: list(row.passed_ids) for url, row in result.items()},
        {},
        datetime.min,
    )
    for _, batch in sorted(batches.items()):
        for url in batch.keys() - state.keys():
            assert emitted_ids[url][0] in batch[url]
            state[url] = published_at_by_id[emitted_ids[url].pop(0)]
        state = {
            url: event_time
            for url, event_time in state.items()
            if event_time + 2 * HORIZON > max_event_time
        }
        max_event_time = max(
            [
                max_event_time,
                *(
                    published_at_by_id[article_id]
                    for ids in batch.values()
                    for article_id in ids
                ),
            ]
        )
    assert not any(emitted_ids.values())
    # Only the hot-key URL in the dirty dataset (`rough`) is guaranteed to be republished after its state is evicted.
    assert tables != rough or any(len(row.passed_ids) > 1 for row in result.values())
    assert all(row.n_set_aside == len(rejected_ids[url]) for url, row in result.items())


def test_large_table_is_replayed_in_order_with_multiple_files_per_batch(
    spark, medium, tmp_path, monkeypatch
):
    monkeypatch.setattr(replay, "FILE_BYTES", 8000)
    monkeypatch.setattr(runner, "BATCH_BYTES", 80_000)
    batch_stats = []
    replay_dir = f"{tmp_path}/a folder"
    stream_df = replay.read_ordered_stream(
        spark, medium, "news_articles", replay_dir, "loaded_at", 150
    )

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.selectExpr(
                "min(loaded_at) AS first", "max(loaded_at) AS last", "count(*) AS rows"
            ).first()
        )

    runner.start_foreach_batch(
        stream_df, f"{tmp_path}/noted", record_batch_stats, runner.AVAILABLE_NOW_TRIGGER
    ).awaitTermination()
    assert sum(batch.rows for batch in batch_stats) == len(
        read_rows(medium, "news_articles")
    )
    assert all(
        earlier.last <= later.first
        for earlier, later in itertools.pairwise(batch_stats)
    )
    assert all(batch.last - batch.first < timedelta(150) for batch in batch_stats)
    assert 2 * len(batch_stats) <= len(get_file_stats(tmp_path)) + 1
