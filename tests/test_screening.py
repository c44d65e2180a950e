"""Tests for profiling and correlation analysis of the feature table."""

from datetime import date

import pandas as pd
import pytest

from scorevane.models.significance import correlation_p_value
from scorevane.plans.analysis import correlations, drivers, profile
from scorevane.plans.macro.month_table import series_by_feed
from tests.brute_force import statistics as brute_force
from tests.brute_force.macro import macro_month_table
from tests.brute_force.news import FILE_TIMESTAMP_FORMATS, parse_timestamp
from tests.tables import assert_rows_equal, read_rows


def test_profile_matches_pandas(spark, tables):
    pdf = pd.read_parquet(f"{tables}/feature_rows.parquet")
    candidates = brute_force.candidates(brute_force.read_labeled_rows(tables))
    expected = [
        {
            "column_name": name,
            "n_rows": len(pdf),
            "n_missing": is_missing.sum(),
            "n_distinct": pdf[name].nunique(),
        }
        | {
            "any_missing": is_missing.any(),
            "all_missing": is_missing.all(),
            "candidate": name in candidates,
        }
        for name, is_missing in pdf.isna().items()
    ]
    assert_rows_equal(profile.feature_profile(spark, tables), expected)


def test_approx_profile_is_within_tolerance(spark, tables):
    pdf = pd.read_parquet(f"{tables}/feature_rows.parquet")
    approx_profile = profile.feature_profile_approx(spark, tables).collect()
    assert sorted(row.feature for row in approx_profile) == sorted(pdf.columns[6:])
    for row in approx_profile:
        values = pdf[row.feature].dropna()
        assert (row.n_present, row.varies) == (len(values), values.nunique() > 1)
        assert row.distinct_estimate == pytest.approx(values.nunique(), rel=0.1)
        if values.empty:
            assert row.median_estimate is None
        else:
            assert max(
                (values < row.median_estimate).sum(),
                (values > row.median_estimate).sum(),
            ) <= 0.51 * len(values)


def test_one_hot_as_separate_columns(spark, rough):
    pdf = pd.read_parquet(f"{rough}/feature_rows.parquet", columns=["row_id", "state"])
    encoded_df = profile.state_one_hot(spark, rough, separate_columns=True)
    expected = pd.get_dummies(pdf, dtype=int)
    assert encoded_df.columns == list(expected.columns)
    assert_rows_equal(encoded_df, expected.to_dict("records"))


@pytest.mark.parametrize("top", [10, 1000])
def test_pearson_matches_numpy(spark, tables, top):
    pdf = brute_force.read_labeled_rows(tables)
    features = pd.get_dummies(pdf.drop(columns=["start_date", "nps"]), dtype=int)
    corrs = {
        name: r
        for name in features
        if (r := brute_force.pearson(features[name], pdf.nps)) is not None
    }
    top_features = sorted(corrs, key=lambda name: (-round(abs(corrs[name]), 9), name))[
        :top
    ]
    expected = [
        {
            "feature": f,
            "rank": rank,
            "n": features[f].count(),
            "pearson": corrs[f],
            "abs_pearson": abs(corrs[f]),
        }
        for rank, f in enumerate(top_features, 1)
    ]
    assert_rows_equal(correlations.pearson_top_features(spark, tables, top), expected)


def test_spearman_ranking_matches_pandas(spark, tables):
    pdf = brute_force.read_labeled_rows(tables)
    expected = brute_force.spearman_ranking(pdf)
    ranking = drivers.spearman_ranking(spark, tables).sort("rank").collect()
    assert [row.feature for row in ranking] == list(expected.index)
    for rank, row in enumerate(ranking, 1):
        assert (row.n, row.rank, row.selected) == (
            pdf[row.feature].count(),
            rank,
            rank <= 50,
        )
        assert (row.spearman, row.abs_spearman) == pytest.approx(
            (expected[row.feature], abs(row.spearman)), abs=1e-12
        )
        assert row.spearman_p == pytest.approx(
            brute_force.p_value(row.spearman, row.n), rel=1e-8, abs=0
        )


@pytest.mark.parametrize("n", [2, 3, 4, 31, 57_200, 1_999_000, 2_001_000])
@pytest.mark.parametrize("r", [0.0, 1e-6, -0.0012, 0.007, 0.02, 0.5, -0.999])
def test_p_value_matches_numerical_integration(r, n):
    assert correlation_p_value(r, n) == pytest.approx(
        brute_force.p_value(r, n), rel=1e-7, abs=0
    )


def test_p_value_edge_cases():
    assert correlation_p_value(1.0, 10) == 0
    assert correlation_p_value(1.959963984540054e-6, 10**12) == pytest.approx(0.05)


def test_approx_spearman_is_within_tolerance(spark, tables):
    pdf = brute_force.read_labeled_rows(tables)
    ranking = (
        correlations.spearman_ranking_approx(spark, tables)
        .sort("rank")
        .toPandas()
        .set_index("feature")
    )
    assert ranking.spearman_estimate.to_dict() == pytest.approx(
        brute_force.spearman_ranking(pdf).to_dict(), abs=0.003
    )
    assert ranking.n.to_dict() == pdf[ranking.index].count().to_dict()
    assert ranking.spearman_estimate.abs().is_monotonic_decreasing


def test_spearman_matrix_matches_pandas(spark, tables):
    matrix = (
        brute_force.prepare_model_inputs(brute_force.read_labeled_rows(tables))
        .rank()
        .corr()
        .stack()
    )
    expected = [
        {"feature_a": a, "feature_b": b, "spearman": value}
        for (a, b), value in matrix.items()
    ]
    assert_rows_equal(drivers.spearman_matrix(spark, tables), expected)


def test_series_correlations_match_pandas(spark, tables):
    names = [name for feed_series in series_by_feed().values() for name in feed_series]
    month_rows = macro_month_table(read_rows(tables, "macro_documents"))
    macro = pd.DataFrame(
        {row["month"]: {name: row[name] for name in names} for row in month_rows},
        dtype=float,
    ).T

    tones = {}
    for article in read_rows(tables, "news_articles"):
        entries = [
            s
            for s in article["tone_scores"] or []
            if s and s["label"] and pd.notna(s["score"])
        ]
        scores = {"positive": 0, "negative": 0} | {
            s["label"].lower(): s["score"] for s in entries
        }
        if published_at := parse_timestamp(
            (article["date_text"] or "").strip(), *FILE_TIMESTAMP_FORMATS
        ):
            tones[article["article_id"]] = published_at.date().replace(day=1), round(
                scores["positive"] - scores["negative"], 4
            )
    news = (
        pd.DataFrame(tones.values())
        .groupby(0)[1]
        .agg(news_count="count", news_positivity="mean")
    )

    survey = (
        pd.read_parquet(f"{tables}/survey.parquet")
        .dropna(subset=["year", "nps"])
        .query("1 <= month <= 12")
    )
    month = pd.Series(
        [date(int(y), int(m), 1) for y, m in zip(survey.year, survey.month)],
        survey.index,
    )
    expected = []
    for name, monthly_values in pd.concat([macro, news], axis=1).items():
        x = month.map(monthly_values)
        corrs = {
            "pearson": brute_force.pearson(x, survey.nps),
            "spearman": brute_force.spearman(x, survey.nps),
        }
        expected.append(
            {"series": name, "n": x.count(), "n_months": month[x.notna()].nunique()}
            | corrs
        )
    assert_rows_equal(
        correlations.tone_and_macro_drivers(spark, tables), expected, 1e-5
    )
