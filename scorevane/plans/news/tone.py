"""News sentiment (tone), expressed as a positivity score between -1 and 1."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.sql import is_in
from scorevane.functions.tone import TONES, model_text, positivity
from scorevane.models.tone import Classifier, LearnedClassifier, PretrainedClassifier
from scorevane.operators.layout import repartition_if_underparallelized
from scorevane.sources.formats import select_csv_compatible_columns, write_table
from scorevane.sources.inputs import read_input
from scorevane.workspace import checkpoint, resolve_output_folder

HOLDOUT_MODULUS = 5


def with_model_text(articles: DataFrame) -> DataFrame:
    """Add ``model_text``, built from whichever title and body columns are present."""
    return articles.withColumn("model_text", F.expr(model_text(articles.columns)))


def with_positivity(
    articles: DataFrame, classifier: Classifier | None = None
) -> DataFrame:
    """Add ``model_text`` and ``positivity``, using ``classifier`` if given and the stored ``tone_scores`` otherwise."""
    scored = (
        classifier(with_model_text(articles))
        if classifier
        else with_model_text(articles)
    )
    if "tone_scores" not in scored.columns:
        raise ValueError(
            "The articles have no tone_scores column, so a classifier is needed."
        )
    return scored.withColumn("positivity", F.expr(positivity("tone_scores")))


def write_scored_news(
    articles: DataFrame, folder: str, classifier: Classifier | None = None
) -> DataFrame:
    """Write the articles with their positivity as ``scored_news.csv``; return ids, links, texts and scores."""
    scored = with_positivity(articles, classifier)
    if classifier:
        scored = checkpoint(scored.drop("tone_scores"))
    write_table(
        select_csv_compatible_columns(scored.drop("model_text")),
        f"{folder}/scored_news.csv",
        "overwrite",
    )
    return scored.selectExpr(
        *(
            c
            for c in ("article_id", "url", "model_text", "positivity")
            if c in scored.columns
        )
    )


def news_positivity_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score every article and write the results.

    ``source`` is a news file to score instead of the articles table. If ``model_dir`` is given, its pretrained
    ONNX model classifies the texts; otherwise the stored class probabilities are used.
    """
    articles = read_input(spark, data_dir, "news_articles", source)
    folder = resolve_output_folder(spark, out_dir, "news-positivity")
    if model_dir:
        return write_scored_news(
            repartition_if_underparallelized(articles),
            folder,
            PretrainedClassifier(model_dir),
        )
    return write_scored_news(articles, folder)


def tone_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Train a tone classifier on 80% of the labelled articles and predict class probabilities for all articles."""
    is_labelled = f"coalesce({is_in('tone_label', TONES)}, false)"
    texts = with_model_text(read_input(spark, data_dir, "news_articles"))
    texts = repartition_if_underparallelized(
        texts.select("article_id", "tone_label", "model_text")
    ).selectExpr(
        "*",
        f"{is_labelled} AS labelled",
        f"{is_labelled} AND pmod(xxhash64({seed}L, article_id), {HOLDOUT_MODULUS}) = 0 AS held_out",
    )
    classifier = LearnedClassifier.fit(
        texts.filter("labelled AND NOT held_out").distinct()
    )
    probabilities = (
        f"tone_scores[{i}].score AS p_{tone}" for i, tone in enumerate(TONES)
    )
    # Duplicates get identical scores, so deduplicate after scoring to keep the text out of the shuffle.
    scored = (
        classifier(texts)
        .selectExpr("article_id", "labelled", "held_out", *probabilities)
        .distinct()
    )
    return scored.selectExpr("*", "bround(p_positive - p_negative, 4) AS positivity")
