"""An additive model with one penalized cubic spline per feature (P-splines, Eilers and Marx 1996).

Spark sums the cross-products of the spline bases in a single pass. The fit, residuals, degrees of
freedom and confidence bands for every penalty are derived from that matrix, whose size depends only
on the number of features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import quote
from scorevane.operators.matrices import sum_over_rows

NUM_SPLINES = 20
PENALTIES = tuple(10 ** (0.8 * step - 2) for step in range(6))
# Multiplier on the degrees of freedom in generalized cross-validation (GCV), which reduces overfitting.
GCV_WEIGHT = 1.4
# Linear effects with an eigenvalue below this fraction of the largest one are treated as collinear.
RANK_TOLERANCE = 1e-10
Z_SCORE_95 = 1.959963984540054
# A feature is low-cardinality if it averages at least this many rows per distinct value.
REPEATS = 3


@dataclass(frozen=True)
class SplineBasis:
    """Cubic B-splines spaced evenly from ``low`` to ``high`` per feature. Values outside that range are clipped."""

    low: np.ndarray
    high: np.ndarray

    def active(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and weights of each value's four active splines, shaped (rows, features, 4)."""
        span = np.where(self.high > self.low, self.high - self.low, np.inf)
        position = np.clip((values - self.low) / span, 0, 1) * (NUM_SPLINES - 3)
        interval = np.minimum(position.astype(np.intp), NUM_SPLINES - 4)
        t = position - interval
        u = interval + 1 - position
        weights = (
            np.stack(
                [
                    u * u * u,
                    4 - 3 * t * t * (1 + u),
                    4 - 3 * u * u * (1 + t),
                    t * t * t,
                ],
                axis=-1,
            )
            / 6
        )
        return (interval + NUM_SPLINES * np.arange(len(self.low)))[
            ..., None
        ] + np.arange(4), weights

    def design(self, values: np.ndarray, spare_columns: int = 0) -> np.ndarray:
        """Build the design matrix for all features, with ``spare_columns`` zero columns appended."""
        columns, weights = self.active(values)
        design = np.zeros((len(values), NUM_SPLINES * len(self.low) + spare_columns))
        design[np.arange(len(values))[:, None, None], columns] = weights
        return design

    def cross_products(self, values: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Compute the cross-product matrix of the columns [basis, target, 1] for a batch of rows.

        Most features describe a month or a region, so they have few distinct combinations. Their part of
        the basis is built and multiplied once per combination instead of once per row.
        """
        is_grouped = np.array(
            [len(np.unique(column)) * REPEATS <= len(values) for column in values.T]
        )
        order = (
            np.lexsort(values[:, is_grouped].T)
            if is_grouped.any()
            else np.arange(len(values))
        )
        group_values = values[order][:, is_grouped]
        row_values = values[order][:, ~is_grouped]
        group_starts = np.flatnonzero(
            np.r_[True, (group_values[1:] != group_values[:-1]).any(axis=1)]
        )

        group_design = SplineBasis(self.low[is_grouped], self.high[is_grouped]).design(
            group_values[group_starts]
        )
        row_design = SplineBasis(self.low[~is_grouped], self.high[~is_grouped]).design(
            row_values, spare_columns=2
        )
        row_design[:, -2], row_design[:, -1] = target[order], 1
        group_sums = np.add.reduceat(row_design, group_starts)
        weighted = group_design * np.sqrt(group_sums[:, -1:])
        off_diagonal = group_design.T @ group_sums
        products = np.block(
            [
                [weighted.T @ weighted, off_diagonal],
                [off_diagonal.T, row_design.T @ row_design],
            ]
        )

        column_order = np.argsort(
            np.r_[np.repeat(~is_grouped, NUM_SPLINES), True, True], kind="stable"
        )
        inverse_order = np.argsort(column_order)
        return products[inverse_order].take(inverse_order, axis=1)


@dataclass(frozen=True)
class AdditiveModel:
    """An intercept and one term per feature. Each term has zero mean over the training rows."""

    features: Sequence[str]
    basis: SplineBasis
    intercept: float
    coefficients: np.ndarray

    def effects(self, values: np.ndarray) -> np.ndarray:
        """Evaluate each feature's term at the given values, returning an array of shape (rows, features)."""
        columns, weights = self.basis.active(values)
        return np.einsum("rfk,rfk->rf", self.coefficients[columns], weights)


@dataclass(frozen=True)
class PenaltyTrial:
    """Fit metrics for one candidate penalty."""

    step: int
    penalty: float
    n_train: int
    rss: float
    edof: float
    gcv: float
    r2_train: float
    r2_valid: float | None


@dataclass(frozen=True)
class AdditiveFit:
    """All trials, the one with the lowest GCV, its model and the sampling covariance of its coefficients."""

    trials: Sequence[PenaltyTrial]
    chosen: PenaltyTrial
    n_valid: int
    model: AdditiveModel
    covariance: np.ndarray

    def curves(self, n_points: int) -> pa.Table:
        """Evaluate each term on a uniform grid over its training range, with a pointwise 95% confidence band."""
        model = self.model
        n_features = len(self.model.features)
        grid = np.linspace(model.basis.low, model.basis.high, n_points)
        effect = model.effects(grid)
        columns, weights = model.basis.active(grid)
        covariance = self.covariance[columns[..., :, None], columns[..., None, :]]
        margin = Z_SCORE_95 * np.sqrt(
            np.maximum(np.einsum("rfa,rfab,rfb->rf", weights, covariance, weights), 0)
        )
        return pa.table(
            {
                "feature": list(model.features) * n_points,
                "point_no": np.repeat(
                    np.arange(1, n_points + 1, dtype=np.int32), n_features
                ),
                "x": grid.ravel(),
                "effect": effect.ravel(),
                "band_low": (effect - margin).ravel(),
                "band_high": (effect + margin).ravel(),
            }
        )


def fit_additive(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    penalties: Sequence[float] = PENALTIES,
) -> AdditiveFit:
    """Fit on the rows whose ``split`` is 'train' and validate on the rest. The input must have no missing values."""
    bound_exprs = (
        f"array(double(min({quote(name)})), double(max({quote(name)})))"
        for name in (*features, target)
    )
    n_train, *bounds = (
        df.filter("split = 'train'").selectExpr("count(*)", *bound_exprs).first()
    )
    if not n_train:
        raise ValueError("There are no training rows.")
    basis = SplineBasis(*np.transpose(bounds[:-1]))
    target_offset = np.mean(bounds[-1])
    n_columns = NUM_SPLINES * len(features) + 2

    def compute_cross_products(batch: np.ndarray) -> np.ndarray:
        sums = np.zeros((2, n_columns, n_columns))
        for is_holdout in (0, 1):
            split_rows = batch[batch[:, -1] == is_holdout]
            if len(split_rows):
                sums[is_holdout] = basis.cross_products(
                    split_rows[:, :-2], split_rows[:, -2] - target_offset
                )
        return sums

    numeric_df = df.selectExpr(
        *map(quote, features), f"double({quote(target)})", "double(split != 'train')"
    )
    train_sums, valid_sums = sum_over_rows(
        numeric_df, compute_cross_products, (2, n_columns, n_columns)
    )
    return _search_penalties(
        train_sums, valid_sums, features, basis, target_offset, penalties
    )


def _center_cross_products(sums: np.ndarray) -> np.ndarray:
    """Mean-center a raw cross-product matrix whose last column is the constant term."""
    return sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / sums[-1, -1]


def _diagonalize_gram_and_penalty(
    gram: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Simultaneously diagonalize the Gram matrix and the penalty matrix.

    Returns the directions in coefficient space as columns, the Gram diagonal and the penalty diagonal. The
    unpenalized linear directions come first; collinear ones, e.g. from proportional features, are dropped.
    """
    identity = np.eye(len(gram) // NUM_SPLINES)
    linear = np.kron(identity, np.linspace(-1, 1, NUM_SPLINES)[:, None])
    eigvals, eigvecs = np.linalg.eigh(linear.T @ gram @ linear)
    is_identifiable = eigvals > RANK_TOLERANCE * max(eigvals[-1], 1)
    linear = linear @ eigvecs[:, is_identifiable] / np.sqrt(eigvals[is_identifiable])

    nonlinear = np.kron(
        identity, np.linalg.pinv(np.diff(np.eye(NUM_SPLINES), 2, axis=0))
    )
    nonlinear -= linear @ (linear.T @ gram @ nonlinear)
    eigvals, eigvecs = np.linalg.eigh(nonlinear.T @ gram @ nonlinear)
    ones = np.ones(linear.shape[1])
    return (
        np.hstack([linear, nonlinear @ eigvecs]),
        np.r_[ones, eigvals.clip(0)],
        np.r_[0 * ones, np.ones(len(eigvals))],
    )


def _r2(rss: float, sums: np.ndarray) -> float:
    tss = sums[-2, -2] - sums[-1, -2] ** 2 / sums[-1, -1]
    return (
        float(1 - rss / tss)
        if tss > 1e-12 * sums[-2, -2]
        else float(rss <= 1e-12 * sums[-2, -2])
    )


def _search_penalties(
    train_sums: np.ndarray,
    valid_sums: np.ndarray,
    features: Sequence[str],
    basis: SplineBasis,
    target_offset: float,
    penalties: Sequence[float],
) -> AdditiveFit:
    """Select the penalty with the lowest GCV, given the cross-products of [basis, target - target_offset, 1]."""
    n = int(train_sums[-1, -1])
    centered = _center_cross_products(train_sums)
    basis_means = train_sums[-1, :-2] / n
    target_mean = train_sums[-1, -2] / n
    directions, gram_diag, penalty_diag = _diagonalize_gram_and_penalty(
        centered[:-1, :-1]
    )
    # A term's splines sum to one, so subtracting its mean from every coefficient centers the term.
    term_directions = directions.reshape(len(features), NUM_SPLINES, -1)
    term_means = np.einsum(
        "fs,fsd->fd", basis_means.reshape(len(features), NUM_SPLINES), term_directions
    )
    directions = (term_directions - term_means[:, None, :]).reshape(directions.shape)
    projection = directions.T @ centered[:-1, -1]

    trials = []
    for step, penalty in enumerate(penalties):
        shrinkage = 1 / (gram_diag + penalty * penalty_diag)
        rss = max(
            float(
                centered[-1, -1]
                - np.sum(projection**2 * shrinkage * (2 - gram_diag * shrinkage))
            ),
            0.0,
        )
        edof = float(1 + gram_diag @ shrinkage)
        residual_coefs = np.r_[-directions @ (projection * shrinkage), 1, -target_mean]
        r2_valid = (
            _r2(residual_coefs @ valid_sums @ residual_coefs, valid_sums)
            if valid_sums[-1, -1]
            else None
        )
        gcv = (
            n * rss / (n - GCV_WEIGHT * edof) ** 2
            if n != GCV_WEIGHT * edof
            else math.inf
        )
        trials.append(
            PenaltyTrial(
                step, penalty, n, rss, edof, gcv, _r2(rss, train_sums), r2_valid
            )
        )

    best_trial = min(trials, key=lambda trial: trial.gcv)
    shrinkage = 1 / (gram_diag + best_trial.penalty * penalty_diag)
    model = AdditiveModel(
        list(features),
        basis,
        float(target_offset + target_mean),
        directions @ (projection * shrinkage),
    )
    residual_variance = best_trial.rss / max(n - best_trial.edof, 1)
    covariance = (
        residual_variance * (directions * gram_diag * shrinkage**2) @ directions.T
    )
    return AdditiveFit(trials, best_trial, int(valid_sums[-1, -1]), model, covariance)


def with_prediction(df: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add the model's ``prediction`` column. The feature columns must have no missing values."""

    @F.arrow_udf("double")
    def predict(*columns: pa.Array) -> pa.Array:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
        ).T
        return pa.array(model.intercept + model.effects(values).sum(axis=1))

    return df.withColumn("prediction", predict(*map(quote, model.features)))
