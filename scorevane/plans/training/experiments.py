"""Random forest experiments trained directly on the raw survey."""

from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession

from scorevane.models.forest import Forest, ForestInputs, ForestSettings
from scorevane.models.tracking import tracked_run
from scorevane.operators.columns import numeric_columns
from scorevane.operators.layout import (
    broadcast_if_small,
    create_small_df,
    repartition_if_underparallelized,
)
from scorevane.operators.split import with_split
from scorevane.plans.survey.features import read_feature_table
from scorevane.plans.survey.scores import HAS_SCORE, survey_head
from scorevane.plans.training.forest import report_test
from scorevane.plans.weather.regions import read_weather_by_month
from scorevane.plans.weather.windows import WEATHER_FEATURES
from scorevane.sources.inputs import read_input
from scorevane.workspace import checkpoint, resolve_output_folder, stored

EXAMPLE_ROWS = 5


def fit_by_context(
    responses: DataFrame,
    contexts: DataFrame,
    inputs: ForestInputs,
    settings: ForestSettings,
    split_seed: int,
) -> tuple[Forest, Row]:
    """Split the responses whose ``context`` has a feature row in ``contexts``, then train and evaluate a forest.

    Training responses are sampled individually. Test predictions are computed once per context and joined back.
    """
    contexts = broadcast_if_small(
        contexts.selectExpr("*", "monotonically_increasing_id() AS context_no")
    )
    rows = (
        repartition_if_underparallelized(responses, "row_id")
        .join(contexts, "context")
        .select("context_no", "row_id", "nps")
    )
    rows = with_split(stored(rows), split_seed)
    train = rows.filter("split = 'train'")
    label_counts = stored(
        train.groupBy("context_no", "nps").count().withColumnRenamed("count", "n")
    )
    forest = Forest.fit(
        train.join(contexts, "context_no"),
        inputs,
        settings,
        label_counts.join(contexts, "context_no"),
    )
    predictions = broadcast_if_small(
        forest.score(contexts).select("context_no", "prediction")
    )
    return forest, report_test(
        rows.filter("split = 'test'").join(predictions, "context_no")
    )


def survey_to_model_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    split_seed: int = 42,
    trees: int = ForestSettings.n_estimators,
    max_depth: int = ForestSettings.max_depth,
) -> DataFrame:
    """Train a forest from the raw responses and side sources, save it as ``model`` and return its test metrics."""
    folder = resolve_output_folder(spark, out_dir, "survey-to-model")
    table = read_feature_table(spark, data_dir, folder)
    inputs = ForestInputs(numeric_columns(table.contexts), table.states)
    settings = ForestSettings(trees, max_depth)
    forest, metrics = fit_by_context(
        table.responses, table.contexts, inputs, settings, split_seed
    )
    forest.save(spark, f"{folder}/model")
    result = (
        forest.n_train,
        metrics.n_rows,
        len(inputs.names),
        metrics.mse,
        metrics.mae,
        metrics.r2,
    )
    schema = "n_train BIGINT, n_test BIGINT, n_features INT, mse DOUBLE, mae DOUBLE, r2 DOUBLE"
    return create_small_df(spark, [result], schema)


def weather_experiment_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    experiment: str = "weather_only",
    first_rows: int | None = None,
    trees: int = ForestSettings.n_estimators,
    max_depth: int = ForestSettings.max_depth,
) -> DataFrame:
    """Measure how much score variance weather alone explains, and append the run to the run log in ``out_dir``.

    Uses all responses by default. Set ``first_rows`` for a quick trial on the first rows of the export.
    """
    inputs = ForestInputs(WEATHER_FEATURES)
    settings = ForestSettings(trees, max_depth)
    context_expr = "struct(state, year, month) AS context"
    weather = checkpoint(
        read_weather_by_month(spark, data_dir)
        .dropna()
        .selectExpr(context_expr, *WEATHER_FEATURES)
    )
    survey = (
        survey_head(spark, data_dir, first_rows)
        if first_rows
        else read_input(spark, data_dir, "survey")
    )
    responses = survey.filter(HAS_SCORE).selectExpr(context_expr, "row_id", "nps")
    with tracked_run(
        spark,
        resolve_output_folder(spark, out_dir, "weather-experiment"),
        experiment,
        "forest",
    ) as run:
        forest, metrics = fit_by_context(
            responses, weather, inputs, settings, settings.random_state
        )
        run.log_params(
            asdict(forest.settings) | {"model_type": "RandomForestRegressor"}
        )
        run.log_metrics({"rmse": metrics.rmse, "r2": metrics.r2})
        forest.save(spark, f"{run.artifacts}/model")
        examples = weather.drop("context")
        run.log_json(
            "model/signature",
            {"inputs": dict(examples.dtypes), "outputs": {"prediction": "double"}},
        )
        run.log_json(
            "model/input_example", [row.asDict() for row in examples.take(EXAMPLE_ROWS)]
        )
    result = (forest.n_train, metrics.n_rows, metrics.rmse, metrics.r2)
    return create_small_df(
        spark, [result], "n_train BIGINT, n_test BIGINT, rmse DOUBLE, r2 DOUBLE"
    )
