"""Tests for job execution: physical plans, the shared folder and the CLI."""

import re
from datetime import datetime
from unittest.mock import Mock

import pytest

from scorevane import cli
from scorevane.operators.layout import (
    broadcast_if_small,
    repartition_if_underparallelized,
)
from scorevane.session import session_settings
from scorevane.sources.formats import read_table
from scorevane.workspace import checkpoint, resolve_shared_folder
from tests.tables import LARGE_DATA_SETTINGS, assert_rows_equal, run_reference_sql

JOBS = cli.get_default_jobs()


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's physical plan, with auto-broadcast disabled to mimic large inputs."""

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings):
        yield explain


@pytest.mark.parametrize("name", ["survey_weather_features"])
def test_feature_join_avoids_shuffle(spark, small, plan_of, name):
    plan = plan_of(JOBS[name](spark, small))
    assert "BroadcastHashJoin" in plan and not re.search(
        r"\bExchange|NestedLoop|Cartesian", plan
    )


@pytest.mark.parametrize(
    "name, parser",
    [("fx_monthly_wide", "from_xml("), ("pmi_monthly", "<table")],
)
def test_documents_are_parsed_once_without_python_udfs(
    spark, small, plan_of, name, parser
):
    plan = plan_of(JOBS[name](spark, small))
    assert plan.count(parser) == 1 and "Python" not in plan


def test_scans_prune_columns_and_push_down_filters(spark, small, plan_of):
    assert "content" not in plan_of(JOBS["store_listing"](spark, small))
    assert "EqualTo(year,2024)" in plan_of(JOBS["nps_region_trend"](spark, small))
    assert "struct<article_id:bigint,date_text:string>" in plan_of(
        JOBS["article_dates"](spark, small)
    )


def test_weekly_cap_is_applied_before_shuffle(spark, small, plan_of):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(JOBS["weekly_article_cap"](spark, small))
    )


def test_broadcasts_only_below_size_threshold(spark, plan_of):
    def get_join_plan(num_rows: int) -> str:
        lookup_df = broadcast_if_small(
            spark.range(num_rows).selectExpr("id", "repeat('x', 100) AS text")
        )
        return plan_of(spark.range(10**9).join(lookup_df, "id"))

    with session_settings(spark, {"spark.scorevane.broadcastBytes": "10000"}):
        assert "BroadcastHashJoin" in get_join_plan(
            50
        ) and "Broadcast" not in get_join_plan(100)


def test_repartitions_only_underparallelized_input(spark):
    partitioned_df = spark.range(0, 10, 1, 1000)
    assert repartition_if_underparallelized(partitioned_df, "id") is partitioned_df
    assert (
        repartition_if_underparallelized(
            spark.range(0, 10, 1, 1), "id"
        ).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("name", ["regional_drivers", "curve_elasticity"])
def test_large_data_code_paths_match_reference_sql(spark, rough, name):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        assert_rows_equal(JOBS[name](spark, rough), run_reference_sql(rough, name))


def test_checkpoints_use_shared_folder(spark):
    checkpoint(spark.range(3))
    assert resolve_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert resolve_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        resolve_shared_folder(session)


def test_cli_options_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    options = parse_args(
        "macro_enrich_job --out-dir out --currencies USD GBP --month-only".split()
    )
    assert (options.out_dir, options.currencies) == ("out", ["USD", "GBP"])
    assert options.month_only and options.source is None
    assert parse_args(
        "recent_articles --as-of 2024-05-01T10:00".split()
    ).as_of == datetime(2024, 5, 1, 10)
    assert parse_args("split_job --test-share 0.3".split()).test_share == 0.3
    assert "driver_analysis_job" in cli.build_parser().format_help()


def test_cli_writes_result_and_reports_validation_error(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    cli.main(
        [
            "survey_head",
            "--data-dir",
            small,
            "--rows",
            "7",
            "--result",
            f"{tmp_path}/head.json",
        ]
    )
    assert read_table(spark, f"{tmp_path}/head.json").count() == 7
    with pytest.raises(SystemExit, match="no target column 'churn'"):
        cli.main(["driver_analysis_job", "--data-dir", small, "--target", "churn"])
