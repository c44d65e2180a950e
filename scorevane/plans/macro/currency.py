"""Official exchange rates, published as one XML document per day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.dates import truncate_to_month
from scorevane.functions.documents import parse_xml_document
from scorevane.functions.sql import exprs, literal, evaluate_once, quote
from scorevane.functions.text import number, strip
from scorevane.operators.selection import last_per_key
from scorevane.plans.macro.documents import FETCH_ORDER, filter_by_feeds, read_documents
from scorevane.sources.quarantine import quarantine_invalid
from scorevane.workspace import resolve_output_folder

CURRENCIES = ("USD", "EUR", "CNY")


def mean_column(currency: str) -> str:
    """Return the column name for a currency's monthly mean rate."""
    return f"{currency.lower()}_avg_month_cbr"


def parse_rate_documents(documents_df: DataFrame) -> DataFrame:
    """Parse dated ``fx_daily`` documents, adding ``parsed`` (``code``/``rate`` structs) and a ``problem`` error code."""

    def parse_amount(field: str, default: int) -> str:
        return number(
            f"replace({strip(f'''coalesce(entry.{field}, '{default}')''')}, ',', '.')"
        )

    xml_expr = parse_xml_document(
        "body", "Valute ARRAY<STRUCT<CharCode: STRING, Nominal: STRING, Value: STRING>>"
    )
    entries_expr = f"""transform(xml.Valute, entry -> named_struct(
        'code', {strip("coalesce(entry.CharCode, '')")},
        'units', {parse_amount("Nominal", 1)},
        'price', {parse_amount("Value", 0)}))"""
    dated_df = filter_by_feeds(documents_df, ["fx_daily"]).filter(
        "request_date IS NOT NULL"
    )
    entries_df = dated_df.selectExpr(
        "*", f"{evaluate_once(xml_expr)} AS xml"
    ).selectExpr("*", f"{evaluate_once(entries_expr)} AS entries")
    return entries_df.selectExpr(
        *documents_df.columns,
        """transform(filter(entries, e -> e.units != 0),
                     e -> named_struct('code', e.code, 'rate', e.price / e.units)) AS parsed""",
        """CASE WHEN xml IS NULL OR xml.malformed IS NOT NULL THEN 'malformed'
                WHEN exists(entries, e -> e.units IS NULL OR e.price IS NULL) THEN 'bad_number'
                WHEN exists(entries, e -> e.units != 0) IS NOT TRUE THEN 'no_rates' END AS problem""",
    )


def get_latest_per_day(parsed_df: DataFrame) -> DataFrame:
    """Return the latest valid document for each ``request_date``. It fully supersedes earlier documents."""
    return last_per_key(
        parsed_df.selectExpr("request_date", "document_id", "fetched_at", "parsed"),
        ["request_date"],
        FETCH_ORDER,
    )


def extract_daily_rates(latest_df: DataFrame) -> DataFrame:
    """Explode ``get_latest_per_day`` output to one ``rate`` per day and ``code``, keeping the last of any duplicates."""
    entries_df = latest_df.selectExpr(
        "request_date", "document_id", "posexplode(parsed) AS (position, entry)"
    )
    grouped = entries_df.groupBy(*exprs("request_date", "entry.code AS code"))
    return grouped.agg(
        *exprs(
            "max_by(entry.rate, position) AS rate", "max(document_id) AS document_id"
        )
    )


def compute_monthly_means(
    rates_df: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Aggregate ``extract_daily_rates`` output by ``month``: ``n_days`` and each currency's mean rate to 6 decimals."""
    mean_exprs = (
        f"bround(avg(IF(code = {literal(code)}, rate, NULL)), 6) AS {quote(mean_column(code))}"
        for code in currencies
    )
    day_count_expr = "bit_count(bit_or(shiftleft(1L, day(request_date)))) AS n_days"
    return rates_df.groupBy(
        F.expr(f"{truncate_to_month('request_date')} AS month")
    ).agg(*exprs(day_count_expr, *mean_exprs))


def currency_months(
    documents_df: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Compute monthly mean rates from the raw documents. See ``compute_monthly_means``."""
    return compute_monthly_means(
        extract_daily_rates(
            get_latest_per_day(quarantine_invalid(parse_rate_documents(documents_df)))
        ),
        currencies,
    )


def fx_daily_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the per-unit rate for each currency and day, quarantining invalid documents."""
    parsed_df = parse_rate_documents(read_documents(spark, data_dir))
    return extract_daily_rates(
        get_latest_per_day(
            quarantine_invalid(
                parsed_df, resolve_output_folder(spark, out_dir, "fx-daily-rates")
            )
        )
    )


def fx_monthly_wide(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Return monthly mean rates with one column per currency."""
    return currency_months(read_documents(spark, data_dir), currencies)
