"""Tests for the random forest jobs on synthetic data with as many columns as the feature table."""

import re

import pytest
from scorevane.operators.columns import columns_with_missing_values
from scorevane.session import session_settings
from scorevane.sources.inputs import read_input

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
JIT_METHOD_LIMIT_BYTES = 8000
MISSING_VALUE_EXPRS = {
    0: "NULL",
    15: "double('NaN')",
    16: "NULL",
    32: "double('NaN')",
    56: "NULL",
}


def get_huge_method_limit(spark) -> int:
    return int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))


@pytest.fixture(scope="module")
def wide(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("wide"))
    feature_exprs = (
        f"IF(id = 7, {MISSING_VALUE_EXPRS.get(n, 1)}, double(id % {2 if n == 1 else 3})) AS x{n}"
        for n in range(57)
    )
    df = spark.range(0, 200, 1, 2).selectExpr(
        "id AS row_id", "double(id % 2) AS nps", *feature_exprs
    )
    df.write.parquet(f"{data_dir}/feature_rows.parquet")
    return data_dir


def test_missing_value_check_codegen_stays_under_jit_limit(
    spark, wide, monkeypatch, capsys
):
    features_df = read_input(spark, wide, "feature_rows").drop("row_id", "nps")
    monkeypatch.setattr(
        type(features_df), "first", lambda df: df.explain("codegen") or df.head()
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert columns_with_missing_values(features_df) == [
            f"x{n}" for n in MISSING_VALUE_EXPRS
        ]
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < JIT_METHOD_LIMIT_BYTES
    )
