"""Round-trip exports that verify each file format is lossless."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from scorevane.operators.columns import replace_nan_with_null
from scorevane.operators.layout import repartition_if_underparallelized
from scorevane.session import run_concurrently
from scorevane.sources.formats import publish
from scorevane.sources.inputs import read_input
from scorevane.workspace import resolve_output_folder

NEWS_TEXT_COLUMNS = ("date_text", "source", "title", "url", "text")


def table_format_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the survey as CSV, Parquet and JSON, inferring the format from the extension, and read all three back.

    The survey is read, repartitioned and cleaned once, for Parquet. The text formats are written from that exact copy.
    """
    folder = resolve_output_folder(spark, out_dir, "table-formats")
    survey = replace_nan_with_null(
        repartition_if_underparallelized(
            read_input(spark, data_dir, "survey"), "row_id"
        )
    )
    parquet = publish(survey, folder, "survey.parquet")
    csv, json = run_concurrently(
        spark,
        *(
            partial(publish, parquet, folder, f"survey.{ext}")
            for ext in ("csv", "json")
        ),
    )
    by_format = {"csv": csv, "parquet": parquet, "json": json}
    return reduce(
        DataFrame.union,
        (
            df.selectExpr(f"'{fmt}' AS file_format", "*")
            for fmt, df in by_format.items()
        ),
    )


def article_csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the articles as CSV and read them back. Empty strings become null; all other values are unchanged."""
    articles = read_input(spark, data_dir, "news_articles")
    news = articles.selectExpr(
        "article_id", *(f"nullif({name}, '') AS {name}" for name in NEWS_TEXT_COLUMNS)
    )
    return publish(news, resolve_output_folder(spark, out_dir, "news-csv"), "news.csv")
