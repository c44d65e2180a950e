"""Schemas and readers for the study's input tables, each a Parquet file or directory ``<data_dir>/<name>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.tone import TONE_SCORES_SCHEMA
from scorevane.sources.formats import read_table

# Primary key of a survey response and the target column (satisfaction score).
KEY, TARGET = "row_id", "nps"

# ``household_sheet`` and ``feature_rows`` gain columns over time, so their schemas are inferred from the files.
SCHEMAS = {
    "survey": "row_id BIGINT, start_date DATE, year INT, month INT, state STRING, code STRING, nps DOUBLE",
    "territories": "state STRING, latitude DOUBLE, longitude DOUBLE, price_name STRING, price_name_2025 STRING",
    "household_sheet": None,
    "price_sheets": """sheet STRING, row_no BIGINT, code STRING, region_name STRING,
        cpi STRING, food STRING, nonfood STRING, services STRING""",
    "key_rates": "row_no BIGINT, month_text STRING, key_rate DOUBLE",
    "exchange_rates": "quote_date DATE, usd DOUBLE, yen DOUBLE, eur DOUBLE, cny DOUBLE",
    "weather_responses": """response_id BIGINT, latitude DOUBLE, longitude DOUBLE, start_date DATE,
        end_date DATE, fetched_at TIMESTAMP_NTZ, http_status INT, body STRING""",
    "feature_rows": None,
    "macro_documents": """document_id BIGINT, batch_id BIGINT, feed STRING, url STRING, seq_no INT,
        request_date DATE, fetched_at TIMESTAMP_NTZ, body STRING, workbook BINARY""",
    "news_pages": """page_id BIGINT, crawl_id BIGINT, channel STRING, search_term STRING, window_start DATE,
        page_no INT, fetched_at TIMESTAMP_NTZ, body STRING""",
    "news_articles": f"""article_id BIGINT, loaded_at TIMESTAMP_NTZ, date_text STRING, source STRING,
        title STRING, url STRING, text STRING, snippet STRING, descr STRING, description STRING,
        tone_scores {TONE_SCORES_SCHEMA}, tone_label STRING""",
    "store_objects": "object_key STRING, size_bytes BIGINT, modified_at TIMESTAMP_NTZ, content STRING",
    "survey_workbooks": "workbook_id BIGINT, file_name STRING, uploaded_at TIMESTAMP_NTZ, workbook BINARY",
    "side_workbooks": "kind STRING, workbook_id BIGINT, workbook BINARY",
}
# Raw variants of these tables hold the response body as undecoded bytes.
for _name in ("news_pages", "macro_documents"):
    SCHEMAS[f"raw_{_name}"] = SCHEMAS[_name].replace("body STRING", "body BINARY")


def input_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(
    spark: SparkSession, data_dir: str, name: str, source: str | None = None
) -> DataFrame:
    """Read the named input table or, if given, the ``source`` file in any format ``read_table`` supports.

    A workbook path may specify the sheet and the number of rows to skip before the header: ``prices.xlsx#01(2024)#6``.
    """
    if match := re.fullmatch(r"(?is)(.+\.xlsx?)#(.+?)(?:#(\d+))?", source or ""):
        return _cast_start_date(
            read_table(spark, match[1], sheet=match[2], skip_rows=int(match[3] or 0))
        )
    if source:
        return _cast_start_date(read_table(spark, source))
    return read_table(spark, input_path(data_dir, name), SCHEMAS[name])


def _cast_start_date(df: DataFrame) -> DataFrame:
    """Cast a timestamp ``start_date`` to the date the study expects, since a sheet may include the time of day."""
    is_timestamp = ("start_date", "timestamp_ntz") in df.dtypes
    return df.withColumn("start_date", F.to_date("start_date")) if is_timestamp else df
