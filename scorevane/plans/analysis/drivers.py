"""Entry points for score driver analysis on the modelling table, one function per result.

Each function runs only the stages it needs. To reuse one fit across several results, use ``DriverStudy``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from scorevane.functions.text import printable_label
from scorevane.operators.selection import top_per_group
from scorevane.plans.analysis.study import SCORE_WEIGHTS, DriverStudy, StudySettings
from scorevane.sources import files
from scorevane.sources.formats import write_table
from scorevane.sources.inputs import read_input
from scorevane.workspace import checkpoint, resolve_output_folder

NUM_TOP_DRIVERS = 15


def _load_study(spark: SparkSession, data_dir: str) -> DriverStudy:
    return DriverStudy(read_input(spark, data_dir, "feature_rows"))


def spearman_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidate drivers by Spearman correlation with the score, with p-values; the top 50 are selected."""
    return _load_study(spark, data_dir).ranking()


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise Spearman correlations among the selected drivers, to reveal collinearity."""
    return _load_study(spark, data_dir).matrix()


def additive_penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate six smoothing penalties for the additive model and flag the best by generalized cross-validation."""
    return _load_study(spark, data_dir).trials()


def additive_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the additive model's prediction and the split label for every scored row."""
    return _load_study(spark, data_dir).predictions()


def partial_dependence_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's partial dependence curve, with its 95% confidence band and slope."""
    return _load_study(spark, data_dir).curves()


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's permutation importance in the additive model, over 30 repeats."""
    return _load_study(spark, data_dir).permutations()


def rank_top_features(summary_df: DataFrame, top_n: int = NUM_TOP_DRIVERS) -> DataFrame:
    """Return the top features of a summary for each metric, with the ``direction`` of their effect."""
    metrics = ["driver_score", *SCORE_WEIGHTS]
    unpivot_expr = f"stack({len(metrics)}, {', '.join(f'{name!r}, {name}' for name in metrics)}) AS (measure, value)"
    long_df = summary_df.selectExpr(
        "feature", "int(sign(median_elasticity)) AS direction", unpivot_expr
    )
    top_df = top_per_group(long_df, ["measure"], "round(value, 9) DESC, feature", top_n)
    return top_df.selectExpr("measure", "rank", "feature", "value", "direction")


def driver_top_lists(
    spark: SparkSession, data_dir: str, top_n: int = NUM_TOP_DRIVERS
) -> DataFrame:
    """Return the top drivers for each metric, with the direction of their effect."""
    return rank_top_features(_load_study(spark, data_dir).summary(), top_n)


def format_report(study: DriverStudy, top_drivers: Sequence[Row]) -> str:
    """Format the study results as plain text. ``top_drivers`` are summary rows with a printable ``label``."""
    best_trial = study.fit.chosen
    lines = [
        f"Drivers of {study.target}",
        "",
        f"Rows: {best_trial.n_train + study.fit.n_valid}",
        f"Features in the model: {len(study.features)}",
        f"R² on train: {best_trial.r2_train:.4f}",
        f"R² on validation: {'none held out' if best_trial.r2_valid is None else f'{best_trial.r2_valid:.4f}'}",
        f"Chosen penalty: {best_trial.penalty:g}",
        "",
        "Rank  Score  Mean |slope|  Permutation loss   Spearman   p-value  Feature",
    ]
    lines += [
        f"{row.rank:4d} {row.driver_score:6.3f} {row.avg_abs_elasticity:13.4f} {row.perm_importance_mean:8.4f}"
        f" ± {row.perm_importance_std:6.4f} {row.spearman:10.3f} {row.spearman_p:9.3g}  {row.label}"
        for row in top_drivers
    ]
    return "\n".join(lines) + "\n"


def driver_analysis_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    target: str | None = None,
    date_columns: Sequence[str] = StudySettings.date_columns,
    max_features: int = StudySettings.max_features,
    valid_share: float = StudySettings.valid_share,
    seed: int = StudySettings.seed,
) -> DataFrame:
    """Rank the drivers of the score, and write ``drivers_summary.csv`` and ``report.txt``.

    ``source`` is a file to study in place of the modelling table.
    """
    output_path = resolve_output_folder(spark, out_dir, "driver-analysis")
    settings = StudySettings(target, date_columns, max_features, valid_share, seed)
    study = DriverStudy(read_input(spark, data_dir, "feature_rows", source), settings)
    summary_df = checkpoint(study.summary().sort("rank"))
    write_table(summary_df, f"{output_path}/drivers_summary.csv", "overwrite")
    top_drivers = (
        summary_df.selectExpr("*", f"{printable_label('feature')} AS label")
        .sort("rank")
        .take(NUM_TOP_DRIVERS)
    )
    files.write_text(
        spark, f"{output_path}/report.txt", format_report(study, top_drivers)
    )
    return summary_df
