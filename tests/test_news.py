import csv
import logging
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from scorevane.functions.tone import TONES
from scorevane.plans.news import archive, articles, collectors, tone
from scorevane.sources.link_tables import VisitedSet
from tests.brute_force import news as brute_force
from tests.tables import (
    assert_rows_equal,
    read_rows,
    collect_sorted_tuples,
    write_tables,
)

FETCHED_AT = datetime(2024, 2, 15, 12)


def read_csv_output(output_dir) -> list[dict]:
    """Read CSV part files with the standard library, as a non-Spark consumer would."""
    records = []
    for part_path in sorted(output_dir.glob("*.csv")):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            records += csv.DictReader(csv_file)
    return records


@pytest.mark.parametrize(
    "job", [collectors.api_articles, collectors.rss_articles, collectors.portal_results]
)
def test_records_match_brute_force(spark, tables, job):
    expected = list(getattr(brute_force, job.__name__)(read_rows(tables, "news_pages")))
    assert expected
    assert_rows_equal(job(spark, tables), expected)


@pytest.mark.parametrize(
    "job, file, header",
    [
        (
            collectors.news_combined_job,
            "combined_news.csv",
            ["date", "source", "title", "url"],
        ),
        (collectors.portal_news_job, "portal_news.csv", ["title", "url", "date"]),
        (collectors.search_dump_job, "search_news.csv", ["title", "url", "date"]),
    ],
)
def test_news_csv_matches_brute_force(spark, tables, tmp_path, job, file, header):
    expected = list(getattr(brute_force, job.__name__)(read_rows(tables, "news_pages")))
    assert_rows_equal(job(spark, tables, str(tmp_path)), expected)
    csv_rows = read_csv_output(tmp_path / file)
    assert list(csv_rows[0]) == header
    assert sorted((r["title"], r["date"]) for r in csv_rows) == sorted(
        (r["title"] or "", r["date_text"] or "") for r in expected
    )


@pytest.mark.parametrize("job", [archive.new_urls, archive.news_archive_merge])
def test_links_match_brute_force(spark, tables, job):
    inputs = read_rows(tables, "news_pages"), read_rows(tables, "news_articles")
    assert_rows_equal(
        job(spark, tables), list(getattr(brute_force, job.__name__)(*inputs))
    )


def test_logs_saved_article_count(spark, small, caplog):
    with caplog.at_level(logging.INFO, "scorevane"):
        saved_df = collectors.portal_news_job(spark, small, per_week=2)
    assert (
        f"Saved {saved_df.count()} articles" in caplog.text
        and collect_sorted_tuples(saved_df, "max(rank)") == [(2,)]
    )


def test_failed_upsert_leaves_archive_intact_and_rerun_is_idempotent(
    spark, small, tmp_path
):
    merged_rows = collect_sorted_tuples(
        archive.news_archive_merge(spark, small, str(tmp_path))
    )
    archive_table = archive.open_archive(spark, str(tmp_path))
    failing_df = archive_table.read().withColumn("url", F.expr("url || '/new'"))
    failing_df = failing_df.withColumn("title", F.expr("string(raise_error('lost'))"))
    with pytest.raises(Exception, match="lost"):
        archive.upsert_links(archive_table, failing_df)
    assert collect_sorted_tuples(archive_table.read()) == merged_rows
    assert (
        collect_sorted_tuples(archive.news_archive_merge(spark, small, str(tmp_path)))
        == merged_rows
    )


def test_visited_set_matches_anti_join_and_is_not_shuffled(spark, rough, tmp_path):
    first_run_rows = collect_sorted_tuples(
        archive.visited_links_job(spark, rough, str(tmp_path), buckets=3)
    )
    new_session = spark.newSession()
    visited = VisitedSet(new_session, str(tmp_path))
    new_session.sql(f"DROP TABLE {visited.name}")
    assert (
        collect_sorted_tuples(
            archive.visited_links_job(new_session, rough, str(tmp_path))
        )
        == first_run_rows
        and visited.buckets == 3
    )
    assert_rows_equal(
        archive.new_urls(spark, rough, str(tmp_path)), archive.new_urls(spark, rough)
    )

    candidates_df = new_session.createDataFrame(
        [(first_run_rows[0][0],), ("x://new",), ("x://new",), (None,)], "url STRING"
    )
    plan = (
        visited.unvisited(candidates_df)._jdf.queryExecution().executedPlan().toString()
    )
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan
    assert collect_sorted_tuples(visited.unvisited(candidates_df)) == [
        (None,),
        ("x://new",),
        ("x://new",),
    ]
    with pytest.raises(FileNotFoundError, match="no visited set"):
        archive.new_urls(spark, rough, f"{tmp_path}/absent")


def write_news_pages(data_dir, channel: str, *bodies: str | None) -> str:
    """Write a synthetic news_pages table with one row per page body."""
    rows = [
        (n, 1, channel, "term", date(2024, 2, 12), 1, FETCHED_AT, body)
        for n, body in enumerate(bodies)
    ]
    return write_tables(data_dir, news_pages=rows)


def test_api_articles_skip_malformed_and_failed_responses(spark, tmp_path):
    valid_body = """{"status": "ok", "articles": [
        {"title": " a ", "source": null, "publishedAt": "2024-02-14T11:39:00.25Z"}, null,
        {"publishedAt": "2024-02-14T11:39:00+03:00"}]}"""
    # All pages except the first are intentionally invalid.
    data_dir = write_news_pages(
        tmp_path,
        "api",
        valid_body,
        valid_body[:-1],
        valid_body + "x",
        valid_body.replace('"', "'"),
        valid_body.replace("ok", "no"),
        None,
    )
    assert collect_sorted_tuples(
        collectors.api_articles(spark, data_dir, f"{tmp_path}/out")
    ) == [
        (0, 1, datetime(2024, 2, 14, 11, 39, 0, 250000), None, " a ", None),
        (0, 2, None, None, None, None),
        (0, 3, None, None, None, None),
    ]
    rejected_df = spark.read.parquet(f"{tmp_path}/out/unusable_service_pages.parquet")
    problems = [
        problem
        for _, problem in collect_sorted_tuples(rejected_df, "page_id", "problem")
    ]
    assert problems == 3 * ["malformed"] + ["failed", "malformed"]


def test_rss_age_limit_is_inclusive(spark, tmp_path):
    feed = """<?xml version="1.0" encoding="windows-1251"?><rss><channel>
        <item><pubDate>Thu, 01 Feb 2024 14:59:59 +0300</pubDate></item><item/>
        <item><pubDate>Thu, 01 Feb 2024 15:00:00 +0300</pubDate><title><![CDATA[ я <б> ]]>&amp;\xa0</title></item>
        <item><pubDate>Fri, 16 Feb 2024 00:00:00 GMT</pubDate><source url="u"/><link> l </link></item>
        </channel></rss><!-- end -->"""
    assert collect_sorted_tuples(
        collectors.rss_articles(
            spark, write_news_pages(tmp_path, "rss", feed, feed[:-20])
        )
    ) == [
        (0, 3, datetime(2024, 2, 1, 12), "Google News", "я <б> &", None),
        (0, 4, datetime(2024, 2, 16), "", None, "l"),
    ]


def test_malformed_api_article_does_not_affect_other_articles(spark, tmp_path):
    # Synthetic pages with intentional schema mismatches.
    page = '{"status": "ok", "articles": [{"title": "a"}, 5, {"source": "x", "title": "b"}, [1], {"url": "c"}]}'
    data_dir = write_news_pages(
        tmp_path,
        "api",
        page,
        '{"status": "ok", "articles": 5}',
        '{"status": "ok", "articles": []}',
    )
    actual = collect_sorted_tuples(
        collectors.api_articles(spark, data_dir, f"{tmp_path}/out"),
        "position",
        "title",
        "url",
    )
    assert actual == [
        (1, "a", None),
        (2, None, None),
        (3, "b", None),
        (4, None, None),
        (5, None, "c"),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/unusable_service_pages.parquet"), "page_id"
    ) == [(1,)]


def test_rss_items_are_parsed_regardless_of_nesting(spark, tmp_path):
    # Synthetic feeds; the last one is intentionally truncated.
    item = "<item><media:title>no</media:title><title>{}</title><pubDate>Thu, 15 Feb 2024 00:00:00 GMT</pubDate></item>"
    feeds = [
        f'<!DOCTYPE rss [<!ENTITY e "é">]><rss><channel>{item.format("a <b>bold</b> &e;")}</channel></rss>',
        f'\ufeff<rdf:RDF xmlns:rdf="r" xmlns="one"><channel/>{item.format("beside")}</rdf:RDF>',
        f"<rss><channel>{item.format('first')}</channel><channel>{item.format('second')}</channel></rss>",
        f"<rss>{item.format('cut off')}",
    ]
    articles_df = collectors.rss_articles(
        spark, write_news_pages(tmp_path, "rss", *feeds), f"{tmp_path}/out"
    )
    expected = [(0, 1, "a bold é"), (1, 1, "beside"), (2, 1, "first"), (2, 2, "second")]
    assert (
        collect_sorted_tuples(articles_df, "page_id", "position", "title") == expected
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/malformed_feeds.parquet"), "page_id"
    ) == [(3,)]


def test_portal_results_respect_html_nesting(spark, tmp_path):
    # Synthetic, intentionally malformed HTML.
    page = """<div class="search-item__wrap"><span class="x search-item__category">Бизнес, 4 ФЕВ 2024, 9:05</span>
        <div><img src=a><A CLASS=search-item__link HREF='u?a=1&amp;b=2'><span class="search-item__title">
        one <span>two</span>&nbsp;three</span></A></p></div></div>
        <a class="search-item__link"><span class="search-item__title">no address</span></a>
        <a class="search-item__link-more" href="x"><span class="search-item__title">another class</span></a>
        <a class="search-item__link" href="v"><span class="search-item__title"></span></a>
        <span class="search-item__category">5 фев 2024, 10:00</span>"""
    results_df = collectors.portal_results(
        spark, write_news_pages(tmp_path, "portal", page, None)
    )
    assert collect_sorted_tuples(
        results_df, "position", "url", "title", "published_at"
    ) == [
        (1, "u?a=1&b=2", "one two three", datetime(2024, 2, 4, 9, 5)),
        (3, "v", "", None),
    ]


def test_search_result_title_falls_back_to_link_text(spark, tmp_path):
    page = """<section><span class="OSrXXb"> today </span><p><a class="WlydOe" href="u"><i>by</i>
        <div class="MBeuO">a<div>b</div>\nc</div></a></p></section><a class="WlydOe"> bare\n<b>link"""
    results_df = collectors.search_dump_job(
        spark, write_news_pages(tmp_path, "search", page)
    )
    actual = collect_sorted_tuples(results_df, "position", "title", "url", "date_text")
    assert actual == [(1, "ab\nc", "u", "today"), (2, "bare\nlink", None, "")]


def test_weekly_window_and_recency_boundaries(spark, tmp_path):
    date_texts = [
        "31.12.2023 23:59",
        "08.01.2024",
        "2024-01-23T23:59:59Z",
        "2024-01-24",
        "soon",
    ]
    data_dir = write_tables(
        tmp_path,
        news_articles=[
            (n, FETCHED_AT, text, "s", "t", "u") for n, text in enumerate(date_texts)
        ],
    )
    assert collect_sorted_tuples(
        articles.weekly_tiles(spark, data_dir),
        "day(tile_start)",
        "day(tile_end)",
        "n_articles",
        "n_urls",
    ) == [
        (1, 7, 0, 0),
        (8, 14, 1, 1),
        (15, 21, 0, 0),
        (22, 24, 2, 1),
    ]
    assert collect_sorted_tuples(
        articles.recent_articles(spark, data_dir, datetime(2024, 1, 26), 2),
        "article_id",
    ) == [(3,)]


def test_custom_classifier_can_replace_stored_scores(spark, tmp_path):
    def score_by_length(df):
        scores_expr = (
            "array(struct('POSITIVE' AS label, length(model_text) / 10 AS score))"
        )
        return df.withColumn("tone_scores", F.expr(scores_expr))

    news_df = spark.createDataFrame(
        [("a", " b "), (None, None)], "title STRING, desc STRING"
    )
    assert collect_sorted_tuples(
        tone.write_scored_news(news_df, str(tmp_path), score_by_length)
    ) == [("", 0.0), ("a. b", 0.4)]
    assert {"title": "a", "desc": " b ", "positivity": "0.4"} in read_csv_output(
        tmp_path / "scored_news.csv"
    )
    with pytest.raises(ValueError, match="classifier is needed"):
        tone.with_positivity(news_df)


def test_tone_classifier_generalizes_to_held_out_articles(spark, medium):
    scored_pdf = tone.tone_classifier(spark, medium).toPandas().set_index("article_id")
    labels = {
        row["article_id"]: row["tone_label"]
        for row in read_rows(medium, "news_articles")
    }
    probabilities = scored_pdf[[f"p_{name}" for name in TONES]]
    assert sorted(scored_pdf.index) == sorted(labels)
    assert probabilities.sum(axis=1).to_numpy() == pytest.approx(1) and (
        probabilities >= 0
    ).all(axis=None)
    assert not (scored_pdf.held_out & ~scored_pdf.labelled).any()
    assert 0.15 <= scored_pdf.held_out.sum() / scored_pdf.labelled.sum() <= 0.25
    predictions = (
        probabilities[scored_pdf.held_out].idxmax(axis=1).str.removeprefix("p_")
    )
    assert (predictions == predictions.index.map(labels)).mean() >= 0.6


def test_tone_classifier_returns_uniform_probabilities_without_valid_labels(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        news_articles=[{"article_id": 1, "title": "word", "tone_label": "Positive"}],
    )
    assert collect_sorted_tuples(tone.tone_classifier(spark, data_dir)) == [
        pytest.approx((1, False, False, 1 / 3, 1 / 3, 1 / 3, 0))
    ]
