"""Streaming jobs for survey responses and feature rows."""

from pyspark.sql import DataFrame, SparkSession

from scorevane.models.forest import Forest
from scorevane.plans.survey.features import SIDE_FEATURES, SideSources
from scorevane.plans.survey.scores import REGION_MONTH_KEY, monthly_scores
from scorevane.plans.survey.validation import accepted, rejected, with_verdict
from scorevane.plans.training.forest import saved_forest
from scorevane.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    Trigger,
    start_append_sink,
    read_stream,
    start_upsert_sink,
)
from scorevane.workspace import resolve_output_folder


def start_survey_features(
    responses: DataFrame,
    side_sources: SideSources,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamJob:
    """Append valid responses with their features to ``features``, and rejected responses to ``quarantine``."""
    validated = with_verdict(responses, side_sources.prices)
    enriched = side_sources.add_rates_and_weather(accepted(validated)).selectExpr(
        "row_id", *REGION_MONTH_KEY, "nps", *SIDE_FEATURES
    )
    features_job = start_append_sink(enriched, f"{folder}/features", trigger)
    quarantine_job = start_append_sink(
        rejected(validated), f"{folder}/quarantine", trigger
    )
    return StreamJob(
        [*features_job.queries, *quarantine_job.queries], features_job.read
    )


def start_monthly_scores(
    responses: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamJob:
    """Upsert aggregated scores into ``monthly_scores``. The state holds one row per region and month."""
    return start_upsert_sink(
        monthly_scores(responses), f"{folder}/monthly_scores", REGION_MONTH_KEY, trigger
    )


def start_scoring(
    feature_rows: DataFrame,
    forest: Forest,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamJob:
    """Append the forest's prediction for each feature row to ``predictions``."""
    predictions = forest.score(feature_rows).selectExpr(
        "row_id", "scorable", "prediction"
    )
    return start_append_sink(predictions, f"{folder}/predictions", trigger)


def stream_survey_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Validate and enrich the survey as a stream, and return the feature table."""
    folder = resolve_output_folder(spark, out_dir, "stream-survey-features")
    responses = read_stream(spark, data_dir, "survey", folder, batches)
    return start_survey_features(
        responses, SideSources.read(spark, data_dir), folder
    ).result()


def stream_nps_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the survey into the mean score per region and month, and return the stored table."""
    folder = resolve_output_folder(spark, out_dir, "stream-nps-monthly")
    return start_monthly_scores(
        read_stream(spark, data_dir, "survey", folder, batches), folder
    ).result()


def stream_forest_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Score the feature rows as a stream with the saved forest model, and return the stored predictions."""
    folder = resolve_output_folder(spark, out_dir, "stream-forest-scoring")
    forest = saved_forest(spark, data_dir, model_dir)
    feature_rows = read_stream(
        spark, data_dir, "feature_rows", folder, batches, spread_by="row_id"
    )
    return start_scoring(feature_rows, forest, folder).result()
