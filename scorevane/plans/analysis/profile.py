"""Profiling and preprocessing of the modelling table."""

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.sql import is_present, literal
from scorevane.operators import columns
from scorevane.operators.layout import repartition_for_melt
from scorevane.operators.ranks import column_medians
from scorevane.operators.split import with_row_id
from scorevane.sources.inputs import KEY, TARGET, read_input

# Numeric columns that aren't predictors: the row ID, the month number and the target itself.
NON_FEATURE_COLUMNS = (KEY, "month", TARGET)


def read_feature_rows(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Read the modelling table, or ``source`` if given, partitioned so that a melt uses all cores."""
    return repartition_for_melt(
        with_row_id(read_input(spark, data_dir, "feature_rows", source)), KEY
    )


def read_scored_rows(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Read the rows of the modelling table that have a non-missing score."""
    return read_feature_rows(spark, data_dir, source).filter(is_present(TARGET))


def _float_feature_columns(df: DataFrame) -> list[str]:
    return [
        name
        for name, dtype in df.dtypes
        if dtype in columns.FLOATING_TYPES and name != TARGET
    ]


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing and distinct value counts per column, and whether it is a ``candidate`` driver of the score."""
    df = read_feature_rows(spark, data_dir)
    eligible_cols_expr = f"CAST({literal(columns.numeric_columns(df, NON_FEATURE_COLUMNS))} AS ARRAY<STRING>)"
    return columns.profile_columns(df, is_present(TARGET)).selectExpr(
        "* EXCEPT (varies)",
        "n_missing > 0 AS any_missing",
        "n_missing = n_rows AS all_missing",
        f"varies AND array_contains({eligible_cols_expr}, column_name) AS candidate",
    )


def feature_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and medians of all features using sketches, in one scan without shuffling values."""
    df = read_feature_rows(spark, data_dir)
    return columns.profile_columns_approx(df, _float_feature_columns(df))


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored rows with each feature's missing values imputed with its exact median."""
    scored_df = read_scored_rows(spark, data_dir)
    features = _float_feature_columns(scored_df)
    imputed_df = columns.fill_missing(scored_df, column_medians(scored_df, features))
    return imputed_df.drop(
        *(name for name in scored_df.columns if name not in (KEY, TARGET, *features))
    )


def state_one_hot(
    spark: SparkSession, data_dir: str, separate_columns: bool = False
) -> DataFrame:
    """One-hot encode the regions in the data, as an array or as columns named ``state_<name>``."""
    df = read_input(spark, data_dir, "feature_rows").selectExpr(KEY, "state")
    if separate_columns:
        return columns.one_hot_encode(df, "state")
    indicators_expr = columns.indicator_array(
        "state", columns.collect_levels(df, "state")
    )
    return df.selectExpr(
        KEY, "'state_' || state AS state_column", f"{indicators_expr} AS indicators"
    )
