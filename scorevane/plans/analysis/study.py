"""Driver analysis pipeline: select features by Spearman correlation, fit an additive model and interpret it."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs, is_present, quote
from scorevane.models.additive import AdditiveFit, fit_additive, with_prediction
from scorevane.models.permutation import compute_permutation_r2_drops
from scorevane.models.significance import correlation_p_value
from scorevane.operators.columns import fill_missing, numeric_columns
from scorevane.operators.correlation import (
    pair_counts,
    rank_correlation_matrix,
    spearman,
)
from scorevane.operators.layout import (
    create_small_df,
    repartition_if_underparallelized,
    repartition_for_melt,
)
from scorevane.operators.split import with_row_id, with_split
from scorevane.session import run_concurrently
from scorevane.sources.inputs import KEY, TARGET
from scorevane.workspace import checkpoint

log = logging.getLogger(__name__)

DEFAULT_TARGETS = (TARGET, "target")
CURVE_POINTS = 100

# Weight of each metric in ``driver_score``.
SCORE_WEIGHTS = {
    "abs_spearman": 0.2,
    "avg_abs_elasticity": 0.4,
    "perm_importance_mean": 0.4,
}


@dataclass(frozen=True)
class StudySettings:
    """Configuration for the target column, feature selection and model validation."""

    target: str | None = None
    date_columns: Sequence[str] = ("start_date", "date", "month")
    max_features: int = 50
    valid_share: float = 0.2
    seed: int = 42
    repeats: int = 30


@dataclass(frozen=True)
class CandidateFeature:
    """A non-constant numeric column and its Spearman correlation with the target."""

    feature: str
    n: int
    spearman: float
    median: float


def resolve_target_column(columns: Sequence[str], target: str | None = None) -> str:
    """Return ``target`` if given, otherwise the first of ``DEFAULT_TARGETS`` present in ``columns``."""
    names = [target] if target else DEFAULT_TARGETS
    for name in names:
        if name in columns:
            return name
    raise ValueError(
        f"There is no target column {' or '.join(map(repr, names))}; name one of the table's columns."
    )


def with_driver_score(metrics_df: DataFrame) -> DataFrame:
    """Add the ``_norm`` columns, ``driver_score`` and ``rank`` to a DataFrame with one row per model feature."""
    norm_exprs = (
        f"coalesce(try_divide({m}, max(abs({m})) OVER ()), 0) AS {m}_norm"
        for m in SCORE_WEIGHTS
    )
    score_expr = " + ".join(
        f"{weight}D * {metric}_norm" for metric, weight in SCORE_WEIGHTS.items()
    )
    scored_df = metrics_df.selectExpr("*", *norm_exprs).selectExpr(
        "*", f"{score_expr} AS driver_score"
    )
    return scored_df.selectExpr(
        "*", "row_number() OVER (ORDER BY driver_score DESC, feature) AS rank"
    )


class DriverStudy:
    """Driver analysis for one DataFrame. Shared stages are evaluated lazily and cached.

    Only per-column statistics and model-sized results are collected to the Spark driver. A ``row_id``
    is added if absent, and non-numeric target values are treated as missing.
    """

    def __init__(self, df: DataFrame, settings: StudySettings = StudySettings()):
        self.spark = df.sparkSession
        self.settings = settings
        self.target = resolve_target_column(df.columns, settings.target)
        df = with_row_id(df)
        quoted_target = quote(self.target)
        self.rows = df.withColumn(
            self.target, F.expr(f"try_cast({quoted_target} AS DOUBLE)")
        ).filter(is_present(quoted_target))

    @cached_property
    def candidates(self) -> list[CandidateFeature]:
        """All candidate features, sorted by descending absolute Spearman correlation."""
        numeric_cols = numeric_columns(
            self.rows, (KEY, self.target, *self.settings.date_columns)
        )
        pairs_df = pair_counts(
            repartition_for_melt(self.rows, KEY), numeric_cols, self.target
        )
        results = spearman(pairs_df, ["feature_no"]).filter("x_varies").collect()
        results = [
            CandidateFeature(
                numeric_cols[row.feature_no], row.n, row.spearman or 0.0, row.x_median
            )
            for row in results
        ]
        return sorted(
            results,
            key=lambda candidate: (
                -round(abs(candidate.spearman), 9),
                candidate.feature,
            ),
        )

    @cached_property
    def features(self) -> list[str]:
        """The names of the features selected for the model."""
        if not self.candidates:
            raise ValueError(
                "No numeric column varies among the rows that have a target."
            )
        return [
            candidate.feature
            for candidate in self.candidates[: self.settings.max_features]
        ]

    def _imputed(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        projected_df = df.selectExpr(*map(quote, (KEY, *extra_cols, *self.features)))
        return fill_missing(
            repartition_if_underparallelized(projected_df, KEY),
            {c.feature: c.median for c in self.candidates},
        )

    @cached_property
    def model_rows(self) -> DataFrame:
        """The model input: ``row_id``, the target, ``split`` and the median-imputed selected features."""
        split_df, _ = run_concurrently(
            self.spark,
            lambda: with_split(
                self.rows, self.settings.seed, self.settings.valid_share, "valid"
            ),
            lambda: self.features,
        )
        return checkpoint(self._imputed(split_df, self.target, "split"))

    @cached_property
    def fit(self) -> AdditiveFit:
        """The additive model fitted with the best of six smoothing penalties."""
        fit = fit_additive(self.model_rows, self.features, self.target)
        log.info(
            "Penalty %(penalty)g: R² is %(r2_train)s on train and %(r2_valid)s on valid",
            asdict(fit.chosen),
        )
        return fit

    def ranking(self) -> DataFrame:
        """Return all candidates with their p-value, ``rank`` and ``selected`` flag."""
        limit = self.settings.max_features
        rows = [
            (
                c.feature,
                c.n,
                c.spearman,
                abs(c.spearman),
                correlation_p_value(c.spearman, c.n),
                rank,
                rank <= limit,
            )
            for rank, c in enumerate(self.candidates, 1)
        ]
        schema = "feature STRING, n BIGINT, spearman DOUBLE, abs_spearman DOUBLE, spearman_p DOUBLE"
        return create_small_df(
            self.spark, rows, f"{schema}, rank INT, selected BOOLEAN"
        )

    def matrix(self) -> DataFrame:
        """Return the Spearman correlation of every ordered pair of selected features, after imputation."""
        matrix = rank_correlation_matrix(
            self._imputed(self.rows), self.features, KEY
        ).tolist()
        cells = [
            (a, b, value)
            for a, row in zip(self.features, matrix)
            for b, value in zip(self.features, row)
        ]
        return create_small_df(
            self.spark, cells, "feature_a STRING, feature_b STRING, spearman DOUBLE"
        )

    def trials(self) -> DataFrame:
        """Return one row of fit metrics per evaluated penalty."""
        rows = [
            (*asdict(trial).values(), trial is self.fit.chosen)
            for trial in self.fit.trials
        ]
        schema = "step INT, penalty DOUBLE, n_train BIGINT, rss DOUBLE, edof DOUBLE, gcv DOUBLE"
        return create_small_df(
            self.spark,
            rows,
            f"{schema}, r2_train DOUBLE, r2_valid DOUBLE, chosen BOOLEAN",
        )

    def predictions(self) -> DataFrame:
        """Return the target, split and prediction for every row."""
        predictions_df = with_prediction(self.model_rows, self.fit.model)
        return predictions_df.selectExpr(KEY, quote(self.target), "split", "prediction")

    def curves(self) -> DataFrame:
        """Return each feature's partial dependence on a uniform grid, with its 95% confidence band and slope."""

        def central_difference(column: str) -> str:
            lead_expr, lag_expr = (
                f"coalesce({window_fn}({column}) OVER (PARTITION BY feature ORDER BY point_no), {column})"
                for window_fn in ("lead", "lag")
            )
            return f"{lead_expr} - {lag_expr}"

        points_df = self.spark.createDataFrame(self.fit.curves(CURVE_POINTS))
        return points_df.selectExpr(
            "*",
            f"coalesce(try_divide({central_difference('effect')}, {central_difference('x')}), 0) AS slope",
        )

    def permutations(self) -> DataFrame:
        """Return the drop in validation R-squared per permuted feature and repeat, with its mean and stddev."""
        fit, settings = self.fit, self.settings
        validation_df = self.model_rows.filter("split = 'valid'")
        r2_drops_df = compute_permutation_r2_drops(
            validation_df,
            fit.n_valid,
            fit.model,
            self.target,
            KEY,
            settings.repeats,
            settings.seed,
        )
        return r2_drops_df.selectExpr(
            "*",
            "avg(r2_drop) OVER (PARTITION BY feature) AS perm_importance_mean",
            "stddev_pop(r2_drop) OVER (PARTITION BY feature) AS perm_importance_std",
        )

    def summary(self) -> DataFrame:
        """Return one row per selected feature with all metrics, the weighted ``driver_score`` and its ``rank``."""
        corr_df = (
            self.ranking()
            .filter("selected")
            .selectExpr("feature", "abs_spearman", "spearman", "spearman_p")
        )
        slopes_df = self.curves().groupBy("feature")
        slopes_df = slopes_df.agg(
            *exprs(
                "avg(abs(slope)) AS avg_abs_elasticity",
                "median(slope) AS median_elasticity",
            )
        )
        importance_df = self.permutations().filter("repeat_no = 1")
        importance_df = importance_df.selectExpr(
            "feature", "perm_importance_mean", "perm_importance_std"
        )
        return with_driver_score(
            corr_df.join(slopes_df, "feature")
            .join(importance_df, "feature", "left")
            .fillna(0)
        )
