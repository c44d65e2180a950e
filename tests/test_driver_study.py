"""Tests for the additive model and driver ranking."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scorevane.models import additive, permutation
from scorevane.models.additive import SplineBasis
from scorevane.plans.analysis import drivers
from scorevane.plans.analysis.study import (
    DriverStudy,
    resolve_target_column,
    with_driver_score,
)
from scorevane.session import session_settings
from scorevane.sources.inputs import read_input
from tests.brute_force import statistics as brute_force
from tests.tables import LARGE_DATA_SETTINGS, assert_rows_equal, collect_sorted_tuples


@pytest.fixture(scope="module")
def study(spark, tables):
    return DriverStudy(read_input(spark, tables, "feature_rows"))


def test_spline_basis_matches_recursive_definition():
    x = np.r_[np.random.default_rng(1).uniform(3, 8, 50), 3, 8]
    assert SplineBasis(np.array([3.0]), np.array([8.0])).design(
        x[:, None]
    ) == pytest.approx(brute_force.build_spline_basis(x))


@pytest.mark.parametrize("repeating", [[], [1], [0, 2], [0, 1, 2]])
def test_grouping_repeated_values_preserves_cross_products(repeating):
    values, target = np.hsplit(np.random.default_rng(2).uniform(size=(500, 4)), [3])
    values[:, repeating] = values[:, repeating].round(1)
    basis = SplineBasis(np.array([0.0, 0.1, 0.2]), np.array([1.0, 0.9, 0.2]))
    design = np.hstack([basis.design(values), target, np.ones_like(target)])
    assert basis.cross_products(values, target.ravel()) == pytest.approx(
        design.T @ design
    )


def test_fit_matches_dense_least_squares(study, tables):
    rows = brute_force.read_labeled_rows(tables)
    predictions = study.predictions().toPandas().set_index("row_id").sort_index()
    is_train = predictions.split == "train"
    best_trial = study.fit.chosen
    assert (
        predictions.nps.equals(rows.nps) and np.isfinite(predictions.prediction).all()
    )
    assert (~is_train).sum() == -(-len(rows) // 5)

    fitted, edof = brute_force.fit_penalized_regression(
        brute_force.prepare_model_inputs(rows)[is_train],
        rows.nps[is_train],
        best_trial.penalty,
    )
    assert predictions.prediction[is_train].to_numpy() == pytest.approx(
        fitted, abs=1e-6
    )
    residuals = predictions.nps - predictions.prediction
    assert residuals[is_train].mean() == pytest.approx(0, abs=1e-9)
    assert (best_trial.n_train, best_trial.rss, best_trial.edof) == pytest.approx(
        (is_train.sum(), (residuals[is_train] ** 2).sum(), edof)
    )
    for r2, mask in ((best_trial.r2_train, is_train), (best_trial.r2_valid, ~is_train)):
        assert r2 == pytest.approx(
            1 - (residuals[mask] ** 2).mean() / rows.nps[mask].var(ddof=0)
        )


def test_penalty_search_is_monotonic_and_minimizes_gcv(study):
    trials = study.trials().sort("step").toPandas()
    assert trials.penalty.to_numpy() == pytest.approx(np.logspace(-2, 2, 6))
    assert trials.rss.is_monotonic_increasing and trials.edof.is_monotonic_decreasing
    assert trials.gcv.to_numpy() == pytest.approx(
        trials.eval("n_train * rss / (n_train - 1.4 * edof) ** 2").to_numpy()
    )
    assert list(trials.step[trials.chosen]) == [trials.gcv.idxmin()]


def test_effect_curves_match_model_terms(study):
    model = study.fit.model
    curves = study.curves().toPandas().sort_values("point_no")
    assert len(curves) == 100 * len(model.features) and curves.notna().all(axis=None)
    assert (curves.band_high - curves.effect).to_numpy() == pytest.approx(
        (curves.effect - curves.band_low).to_numpy()
    )
    assert (curves.band_high > curves.band_low).all()
    for feature_index, name in enumerate(model.features):
        curve = curves[curves.feature == name]
        rows = np.tile(model.basis.low, (100, 1))
        rows[:, feature_index] = curve.x
        assert np.diff(model.effects(rows).sum(axis=1)) == pytest.approx(
            np.diff(curve.effect), abs=1e-9
        )
        assert curve.slope.to_numpy() == pytest.approx(
            np.gradient(curve.effect) / np.gradient(curve.x)
        )


def test_confidence_bands_have_nominal_coverage(spark):
    rng = np.random.default_rng(6)
    features = pd.DataFrame(rng.uniform(size=(4000, 30))).add_prefix("x")
    terms = np.sin(4 * features)
    rows = features.assign(y=terms.sum(axis=1) + rng.normal(size=4000), split="train")
    curves = (
        additive.fit_additive(
            spark.createDataFrame(pa.table(rows)), list(features), "y"
        )
        .curves(100)
        .to_pandas()
    )
    true_effects = np.sin(4 * curves.x) - curves.feature.map(terms.mean())
    assert 0.92 < true_effects.between(curves.band_low, curves.band_high).mean() < 0.99


@pytest.mark.parametrize("count", [1, 2, 255, 257, 20_000])
def test_each_repeat_is_an_independent_permutation(count):
    indices = np.arange(count)
    first, second = (
        permutation.permute_indices(indices, count, 42, repeat) for repeat in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(indices)
    if count > 10_000:
        for left, right in (
            (indices, first),
            (first, second),
            (first, np.roll(first, 1)),
        ):
            joint_counts = np.histogram2d(left, right, bins=10)[0]
            assert 140 < joint_counts.min() and joint_counts.max() < 260


def test_permutation_r2_drops_match_full_column_shuffle(spark):
    df = spark.range(12_000).selectExpr(
        "id * 3 AS row_id", "sin(id) AS a", "id / 12000 AS b", "'train' AS split"
    )
    df = df.selectExpr("*", "a + 2 * b + cos(row_id * 7) AS y")
    model = additive.fit_additive(df, ["a", "b"], "y").model
    pdf = df.toPandas().sort_values("row_id")

    def compute_r2(inputs: pd.DataFrame) -> float:
        predictions = model.intercept + model.effects(
            inputs[["a", "b"]].to_numpy()
        ).sum(axis=1)
        return 1 - ((pdf.y - predictions) ** 2).mean() / pdf.y.var(ddof=0)

    with session_settings(spark, LARGE_DATA_SETTINGS):
        drops = permutation.compute_permutation_r2_drops(
            df, len(pdf), model, "y", "row_id", 3, 42
        ).collect()
    assert len(drops) == 6
    for drop in drops:
        source_indices = permutation.permute_indices(
            np.arange(len(pdf)), len(pdf), 42, drop.repeat_no
        ).argsort()
        shuffled_pdf = pdf.assign(
            **{drop.feature: pdf[drop.feature].to_numpy()[source_indices]}
        )
        assert drop.r2_drop == pytest.approx(compute_r2(pdf) - compute_r2(shuffled_pdf))


def test_permutation_r2_drops_match_expected_value(study):
    validation_pdf = study.model_rows.where("split = 'valid'").toPandas()
    effects = study.fit.model.effects(validation_pdf[study.features].to_numpy())
    residuals = (
        validation_pdf.nps.to_numpy() - study.fit.model.intercept - effects.sum(axis=1)
    )
    covariances = residuals @ (effects - effects.mean(axis=0)) / len(validation_pdf)
    expected = 2 * (effects.var(axis=0) + covariances) / validation_pdf.nps.var(ddof=0)

    drops = study.permutations().toPandas()
    assert (drops.n_valid == len(validation_pdf)).all()
    assert drops.r2_base.to_numpy() == pytest.approx(study.fit.chosen.r2_valid)
    for name, expected_mean in zip(study.features, expected):
        feature_drops = drops[drops.feature == name]
        assert sorted(feature_drops.repeat_no) == list(range(1, 31))
        assert feature_drops.perm_importance_mean.to_numpy() == pytest.approx(
            feature_drops.r2_drop.mean()
        )
        assert feature_drops.perm_importance_std.to_numpy() == pytest.approx(
            feature_drops.r2_drop.std(ddof=0)
        )
        assert (
            abs(feature_drops.r2_drop.mean() - expected_mean)
            < 5 * feature_drops.r2_drop.sem()
        )


def test_results_do_not_depend_on_order_or_partitioning(spark, small):
    df = read_input(spark, small, "feature_rows")
    shuffled_study = DriverStudy(
        df.repartition(11, "state").sortWithinPartitions("cpi")
    )
    assert_rows_equal(
        shuffled_study.permutations(),
        drivers.permutation_importance(spark, small),
        1e-5,
    )


def test_analysis_recovers_and_reports_known_drivers(spark, medium, tmp_path):
    result_df = drivers.driver_analysis_job(spark, medium, str(tmp_path))
    summary = result_df.toPandas().set_index("feature").sort_values("rank")
    assert (
        list(summary["rank"]) == list(range(1, 51))
        and summary.driver_score.is_monotonic_decreasing
    )
    assert {"cpi", "news_tone"} <= set(summary.index[:8])
    assert summary.median_elasticity["cpi"] < 0 < summary.median_elasticity["news_tone"]
    assert (summary.perm_importance_mean[["cpi", "news_tone"]] > 0.05).all()

    (part_file,) = (tmp_path / "drivers_summary.csv").glob("*.csv")
    assert list(pd.read_csv(part_file).feature) == list(summary.index)
    report = (tmp_path / "report.txt").read_text()
    assert [line.split()[-1] for line in report.splitlines()[-15:]] == list(
        summary.index[:15]
    )
    assert float(report.split("R² on validation: ")[1].split()[0]) >= 0.25

    rankings = drivers.rank_top_features(result_df).toPandas().sort_values("rank")
    assert rankings.measure.nunique() == 4
    for measure, top_features in rankings.groupby("measure"):
        assert list(top_features.feature) == list(
            summary[measure].round(9).sort_index().nlargest(15).index
        )
        assert list(top_features.direction) == list(
            np.sign(summary.median_elasticity[top_features.feature])
        )


def test_analysis_accepts_arbitrary_csv_source(spark, tmp_path):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(
        rng.uniform(size=(400, 3)), columns=[" - rate, % p.a.", "noise `1`", "day"]
    )
    target = 5 - 3 * pdf.iloc[:, 0] + rng.normal(0, 0.05, 400)
    pdf["target"] = target.astype(object).where(pdf.day > 0.1, "?")
    pdf.assign(constant=1, note="text").to_csv(tmp_path / "table.csv", index=False)
    summary_df = drivers.driver_analysis_job(
        spark, "", source=f"{tmp_path}/table.csv", date_columns=["day"]
    )
    actual = collect_sorted_tuples(
        summary_df, "rank", "feature", "round(median_elasticity)"
    )
    assert actual == [(1, " - rate, % p.a.", -3), (2, "noise `1`", 0)]


def test_constant_target_yields_zero_driver_score(spark):
    summary_df = DriverStudy(
        spark.range(40).selectExpr("id AS row_id", "id % 7 AS x", "3 AS nps")
    ).summary()
    assert collect_sorted_tuples(
        summary_df, "feature", "spearman", "spearman_p", "driver_score"
    ) == [("x", 0, 1, 0)]


def test_rejects_table_without_target_or_features(spark):
    assert (
        resolve_target_column(["target", "nps"]) == "nps"
        and resolve_target_column(["target", "y"], "y") == "y"
    )
    with pytest.raises(ValueError, match="no target column 'y'"):
        resolve_target_column(["nps"], "y")
    with pytest.raises(ValueError, match="No numeric column varies"):
        DriverStudy(
            spark.range(9).selectExpr(
                "id AS nps", "1 AS constant", "string(id) AS text"
            )
        ).summary()


def test_driver_score_is_weighted_sum_of_scaled_measures(spark):
    schema = "feature STRING, abs_spearman DOUBLE, avg_abs_elasticity DOUBLE, perm_importance_mean DOUBLE"
    scored_df = with_driver_score(
        spark.createDataFrame([("a", 0.2, 0.0, -4.0), ("b", 0.1, 0.0, 1.0)], schema)
    )
    assert collect_sorted_tuples(
        scored_df, "rank", "feature", "round(driver_score, 9)"
    ) == [(1, "b", 0.2), (2, "a", -0.2)]
