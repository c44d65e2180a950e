"""Reference implementations of the correlations and the additive model, using pandas and dense NumPy arrays."""

import math

import numpy as np
import pandas as pd


def read_labeled_rows(data_dir: str) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{data_dir}/feature_rows.parquet")
        .dropna(subset="nps")
        .set_index("row_id")
        .sort_index()
    )


def candidates(df: pd.DataFrame) -> list[str]:
    numeric_df = df.select_dtypes("number").drop(columns=["month", "nps"])
    return [name for name in numeric_df if numeric_df[name].nunique() > 1]


def pearson(x: pd.Series, y: pd.Series) -> float | None:
    x, y = x.dropna(), y[x.notna()]
    return (
        float(np.corrcoef(x, y)[0, 1]) if x.nunique() > 1 and y.nunique() > 1 else None
    )


def spearman(x: pd.Series, y: pd.Series) -> float | None:
    return pearson(x.dropna().rank(), y[x.notna()].rank())


def p_value(r: float, n: int) -> float:
    """Return the two-sided p-value of correlation ``r`` by numerically integrating the density of its arcsine."""
    if n < 3 or r == 0:
        return 1.0
    nodes, weights = np.polynomial.legendre.leggauss(40)
    edges = np.linspace(math.asin(abs(r)), math.pi / 2, 20_001)
    half_width = (edges[1] - edges[0]) / 2
    angles = edges[:-1, None] + half_width * (nodes + 1)
    log_scale = math.lgamma((n - 1) / 2) - math.lgamma((n - 2) / 2) - math.lgamma(0.5)
    p = float(
        2
        * half_width
        * (np.exp(log_scale + (n - 3) * np.log(np.cos(angles))) @ weights).sum()
    )
    return p if p >= 1e-300 else 0.0


def spearman_ranking(df: pd.DataFrame) -> pd.Series:
    correlations = {name: spearman(df[name], df.nps) or 0.0 for name in candidates(df)}
    return pd.Series(
        dict(
            sorted(
                correlations.items(),
                key=lambda item: (-round(abs(item[1]), 9), item[0]),
            )
        )
    )


def prepare_model_inputs(df: pd.DataFrame) -> pd.DataFrame:
    selected_df = df[spearman_ranking(df).index[:50]]
    return selected_df.fillna(selected_df.median())


def build_spline_basis(x: np.ndarray) -> np.ndarray:
    """Evaluate 20 cubic B-splines over the range of ``x`` using the Cox-de Boor recursion."""
    knot_offsets = ((x - x.min()) / (x.max() - x.min()) * 17)[:, None] - np.arange(
        -3, 20
    )
    basis = ((knot_offsets >= 0) & (knot_offsets < 1)).astype(float)
    for degree in (1, 2, 3):
        knot_offsets = knot_offsets[:, :-1]
        basis = (
            knot_offsets * basis[:, :-1] + (degree + 1 - knot_offsets) * basis[:, 1:]
        ) / degree
    return basis


def fit_penalized_regression(
    features: pd.DataFrame, y: pd.Series, penalty: float
) -> tuple[np.ndarray, float]:
    """Return fitted values and degrees of freedom by projecting onto the penalty-augmented design matrix."""
    design = np.hstack(
        [build_spline_basis(features[name].to_numpy(float)) for name in features]
    )
    penalty_matrix = np.kron(np.eye(features.shape[1]), np.diff(np.eye(20), 2, axis=0))
    u, singular_values, _ = np.linalg.svd(
        np.vstack([design, math.sqrt(penalty) * penalty_matrix]), full_matrices=False
    )
    u = u[: len(y), singular_values > 1e-9 * singular_values[0]]
    return u @ (u.T @ y.to_numpy()), float((u**2).sum())
