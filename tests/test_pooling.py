"""Tests for random forests trained on pre-aggregated cell counts, as used for large tables. All data is synthetic."""

import re

import numpy as np
import pytest
from scorevane.plans.training import experiments
from scorevane.streaming.survey import stream_forest_scoring

STEP_TARGET_EXPR = (
    "double(IF(a > 3, 5, 0) + IF(b > 1 AND a <= 3, 2, 0) + IF(a > 5, 1, 0)) AS nps"
)


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(0, 6000, 1, 2).selectExpr(
        "id AS row_id", "id % 7 AS a", "id % 11 / 4 AS b", "id % 2 AS c"
    )
    return features_df.selectExpr("*", STEP_TARGET_EXPR)


def test_weather_experiment_meets_min_r2_on_large_survey(spark, medium, tmp_path):
    (result,) = experiments.weather_experiment_job(
        spark, medium, str(tmp_path), trees=4
    ).collect()
    assert result.r2 >= 0.03
