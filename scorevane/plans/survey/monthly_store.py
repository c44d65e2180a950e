"""Typed feature store in Parquet, partitioned by month. A refresh overwrites only partitions with new responses.

A sync also picks up changes that a refresh doesn't detect: corrected and withdrawn responses, and revised side sources.
"""

import json
import logging
import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scorevane.functions.sql import exprs, is_in, literal, quote
from scorevane.operators.columns import deduplicate_column_names
from scorevane.operators.layout import create_small_df, repartition_if_underparallelized
from scorevane.plans.survey.features import SIDE_FEATURES, SideSources
from scorevane.plans.survey.households import household_series, households_by_month
from scorevane.plans.survey.validation import (
    accepted,
    quarantine_rejected,
    with_verdict,
)
from scorevane.session import run_concurrently, session_settings
from scorevane.sources import files
from scorevane.sources.growing_tables import SnapshotTable
from scorevane.sources.inputs import read_input
from scorevane.workspace import resolve_output_folder

log = logging.getLogger(__name__)

MONTH_COLUMNS = ["year", "month"]
BACKFILL_BEFORE = date(2024, 12, 16)
# Column metadata key that holds a household column's indicator name.
INDICATOR = "indicator"
# Responses with the same values in these columns have the same features.
FEATURE_KEY = [*MONTH_COLUMNS, "state", "code"]
CHANGES_SCHEMA = "month DATE, n_added BIGINT, n_withdrawn BIGINT, n_corrected BIGINT, revised_features ARRAY<STRING>"
# Relative tolerance: a recomputed mean can differ by this much from summation order alone.
FLOAT_TOLERANCE = 1e-12
# Maximum month partitions a task writes concurrently, and their total buffer size (one default Parquet row group).
OPEN_MONTHS = 24
BUFFERED_BYTES = 128 * 1024 * 1024
# Target number of responses per task when a run writes more than OPEN_MONTHS partitions.
RESPONSES_PER_TASK = 250_000


def _month_partition_filter(months: Iterable[date]) -> str:
    """Build a predicate on ``year`` and ``month`` that supports partition pruning and Parquet pushdown."""
    by_year = {}
    for month in months:
        by_year.setdefault(month.year, []).append(month.month)
    return (
        " OR ".join(
            f"year = {year} AND {is_in('month', month_nums)}"
            for year, month_nums in by_year.items()
        )
        or "false"
    )


@dataclass(frozen=True)
class Features:
    """Lookup tables that enrich responses with features, prepared once and reused across refreshes."""

    sides: SideSources
    balances: DataFrame
    indicators: dict[str, str]

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, survey: DataFrame) -> "Features":
        """Build the lookups from the input tables for the months in ``survey``."""
        side_sources, households = run_concurrently(
            spark,
            lambda: SideSources.read(spark, data_dir),
            lambda: households_by_month(survey, household_series(spark, data_dir)),
        )
        return cls(side_sources, *households)

    def accepted(self, survey: DataFrame) -> DataFrame:
        """Return the responses that pass validation and can be enriched with features."""
        return accepted(with_verdict(survey, self.sides.prices))

    def table(self, survey: DataFrame) -> DataFrame:
        """Return the accepted responses with a column named after each household indicator, plus the other features."""
        enriched = self.sides.add_rates_and_weather(self.accepted(survey)).join(
            self.balances, MONTH_COLUMNS, "left"
        )
        names = deduplicate_column_names(
            self.indicators.values(), [*survey.columns, *SIDE_FEATURES, "run_no"]
        )
        household_columns = (
            F.col(column).alias(name, metadata={INDICATOR: indicator})
            for name, (column, indicator) in zip(names, self.indicators.items())
        )
        return enriched.select(*survey.columns, *household_columns, *SIDE_FEATURES)


class MonthlyStore:
    """A folder holding ``features`` partitioned by ``year`` and ``month``, their schema, the quarantine and run log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self._runs = SnapshotTable(
            spark, f"{folder}/runs", "run_no INT, month DATE, n_rows BIGINT"
        )

    def read(self, months: Iterable[date] | None = None) -> DataFrame:
        """Read the stored rows with the ``run_no`` that wrote each. Given ``months``, scan only those partitions."""
        if not (schema := self._schema()):
            raise FileNotFoundError(f"There is no feature store in {self.folder}.")
        path = f"{self.folder}/features"
        rows = self.spark.read.schema(schema).parquet(
            *[path] * files.exists(self.spark, path)
        )
        rows = rows.filter(
            "true" if months is None else _month_partition_filter(months)
        )
        return rows.filter(f"NOT ({_month_partition_filter(self._emptied())})").select(
            *map(quote, schema.names)
        )

    def runs(self) -> DataFrame:
        """Return each ``month`` written by a completed run, with its ``n_rows``."""
        return self._runs.read_all()

    def refresh(
        self, survey: DataFrame, features: Features, months: Sequence[date] = ()
    ) -> list[date]:
        """Overwrite the partitions for ``months`` or, by default, those with an accepted response not yet stored.

        ``survey`` must hold all responses to date; the rejected ones overwrite the quarantine. Other partitions are
        left untouched. The run is recorded last, so the next run completes an interrupted one under the same run
        number. Returns the months written.
        """
        responses = features.accepted(survey).select(*MONTH_COLUMNS, "row_id")
        source_stats, stored_stats, _ = run_concurrently(
            self.spark,
            lambda: _compute_month_checksums(responses),
            lambda: _compute_month_checksums(self.read()) if self._schema() else {},
            lambda: quarantine_rejected(survey, features.sides.prices, self.folder),
        )
        requested = {month.replace(day=1) for month in months}
        to_write = sorted(
            requested & source_stats.keys()
            if months
            else self._gaining(responses, source_stats, stored_stats)
        )
        self._write(
            survey, features, {month: source_stats[month][0] for month in to_write}
        )
        return to_write

    def changes(self, survey: DataFrame, features: Features) -> DataFrame:
        """Return each ``month`` in which the store differs from a full rebuild, without writing anything.

        ``n_added``, ``n_withdrawn`` and ``n_corrected`` count responses by ``row_id``; one that is no longer accepted
        or has moved to another month counts as withdrawn. ``revised_features`` lists the features whose side source
        values have changed for a state and code that has both stored and current responses.

        Responses are shuffled only for months whose checksums differ, and without their feature columns.
        """
        current = features.accepted(survey).select(*survey.columns)
        stored = self.read()
        source_stats, stored_stats, revised = run_concurrently(
            self.spark,
            lambda: _compute_month_checksums(current, survey.columns),
            lambda: _compute_month_checksums(stored, survey.columns),
            lambda: _find_revised_features(
                stored,
                features.table(current.dropDuplicates(FEATURE_KEY)),
                survey.columns,
            ),
        )
        changed_filter = _month_partition_filter(
            month
            for month in source_stats.keys() | stored_stats.keys()
            if source_stats.get(month) != stored_stats.get(month)
        )
        counts = _count_response_changes(
            stored.select(*survey.columns).filter(changed_filter),
            current.filter(changed_filter),
        )
        rows = (
            (month, *counts.get(month, (0, 0, 0)), revised.get(month, []))
            for month in sorted(counts | revised)
        )
        return create_small_df(self.spark, rows, CHANGES_SCHEMA)

    def sync(self, survey: DataFrame, features: Features) -> DataFrame:
        """Overwrite the months reported by ``changes`` and return the changes. The store then matches a full rebuild.

        A month with no remaining responses is soft-deleted: it is recorded with 0 rows and excluded from reads, but
        its files are left in place. An interrupted sync is completed by the next one.
        """
        changes = self.changes(survey, features)
        to_write = [row.month for row in changes.collect()]
        source_stats, _ = run_concurrently(
            self.spark,
            lambda: _compute_month_checksums(
                features.accepted(survey.filter(_month_partition_filter(to_write)))
            ),
            lambda: quarantine_rejected(survey, features.sides.prices, self.folder),
        )
        self._write(
            survey,
            features,
            {month: source_stats.get(month, [0])[0] for month in to_write},
        )
        return changes

    def _write(
        self, survey: DataFrame, features: Features, row_counts: dict[date, int]
    ) -> None:
        """Write the months in ``row_counts``, then record the run with those counts."""
        run_no = self._runs.last_number() + 1
        responses = repartition_if_underparallelized(
            survey.filter(_month_partition_filter(row_counts)), *MONTH_COLUMNS
        )
        if (
            len(row_counts) > OPEN_MONTHS
            and (n_tasks := math.ceil(sum(row_counts.values()) / RESPONSES_PER_TASK))
            > 1
        ):
            # Range-partition before features widen the rows: a task gets a few adjacent months or part of a large one.
            responses = responses.repartitionByRange(n_tasks, *MONTH_COLUMNS, "row_id")
        table = features.table(responses).withColumn("run_no", F.lit(run_no))
        self._extend_schema(table.schema)
        if any(row_counts.values()):
            _overwrite_month_partitions(
                table, f"{self.folder}/features", min(len(row_counts), OPEN_MONTHS)
            )
        run_records = [(run_no, month, n_rows) for month, n_rows in row_counts.items()]
        self._runs.write(
            create_small_df(self.spark, run_records, self._runs.schema).coalesce(1)
        )
        log.info(
            "Run %d of the feature store wrote the months %s.",
            run_no,
            [f"{month:%Y-%m}" for month in row_counts],
        )

    def _emptied(self) -> list[date]:
        """Return the months whose latest recorded row count is zero."""
        latest_counts = (
            self.runs()
            .coalesce(1)
            .groupBy("month")
            .agg(F.max_by("n_rows", "run_no").alias("n_rows"))
        )
        return [row.month for row in latest_counts.filter("n_rows = 0").collect()]

    def _gaining(
        self, responses: DataFrame, source_stats: dict, stored_stats: dict
    ) -> set[date]:
        """Return the months with new responses. Anti-join on ids only where counts and checksums are inconclusive."""
        grown_months = {
            month
            for month in source_stats
            if source_stats[month][0] > stored_stats.get(month, [0])[0]
        }
        if ambiguous := [
            month
            for month in source_stats.keys() - grown_months
            if source_stats[month] != stored_stats[month]
        ]:
            new_rows = responses.filter(_month_partition_filter(ambiguous)).join(
                self.read(ambiguous), responses.columns, "left_anti"
            )
            return grown_months | _compute_month_checksums(new_rows).keys()
        return grown_months

    def _schema(self) -> StructType:
        path = f"{self.folder}/schema.json"
        text = (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )
        return StructType.fromJson(json.loads(text)) if text else StructType()

    def _extend_schema(self, schema: StructType) -> None:
        """Merge ``schema`` into the stored schema. Added or dropped indicators are null in months that lack them."""
        existing = self._schema()
        names = {name.lower() for name in schema.names}
        merged = StructType(
            [
                *schema.toNullable(),
                *(field for field in existing if field.name.lower() not in names),
            ]
        )
        if merged != existing:
            files.write_text(self.spark, f"{self.folder}/schema.json", merged.json())


def _overwrite_month_partitions(
    table: DataFrame, path: str, max_open_files: int
) -> None:
    """Overwrite the month partitions in ``table``. Each task keeps one file open per month, up to ``max_open_files``.

    Without concurrent writers, Spark would sort all of a task's wide rows by month. Sorting before the joins doesn't
    avoid that, because the optimizer removes a sort below a join.
    """
    options = {
        "partitionOverwriteMode": "dynamic",
        "parquet.block.size": BUFFERED_BYTES // max_open_files,
    }
    # Spark falls back to sorting as soon as this many files are open.
    with session_settings(
        table.sparkSession,
        {"spark.sql.maxConcurrentOutputFileWriters": str(max_open_files + 1)},
    ):
        table.write.options(**options).parquet(path, "overwrite", MONTH_COLUMNS)


def _checksum(columns: Sequence[str]) -> str:
    # xxhash64 skips nulls, so hash null flags too; otherwise a value moving to an adjacent null column goes undetected.
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(quote, columns))})"


def _compute_month_checksums(
    rows: DataFrame, columns: Sequence[str] = ("row_id",)
) -> dict[date, tuple[int, int]]:
    """Return the row count and a checksum of ``columns`` for each month."""
    stats = rows.groupBy(*MONTH_COLUMNS).agg(
        *exprs("count(*)", f"bit_xor({_checksum(columns)})")
    )
    return {
        date(year, month, 1): (count, checksum)
        for year, month, count, checksum in stats.collect()
    }


def _count_response_changes(
    stored: DataFrame, current: DataFrame
) -> dict[date, list[int]]:
    """Count the added, withdrawn and corrected responses in each month."""
    keys = [*MONTH_COLUMNS, "row_id"]
    checksum = _checksum(current.columns)
    old = stored.selectExpr(*keys, f"{checksum} AS old")
    new = current.selectExpr(*keys, f"{checksum} AS new")
    count_exprs = exprs(
        "count_if(old IS NULL)", "count_if(new IS NULL)", "count_if(old != new)"
    )
    by_month = old.join(new, keys, "full").groupBy(*MONTH_COLUMNS).agg(*count_exprs)
    return {date(year, month, 1): counts for year, month, *counts in by_month.collect()}


def _find_revised_features(
    stored: DataFrame, current: DataFrame, survey_columns: Sequence[str]
) -> dict[date, list[str]]:
    """Return, per month, the features that differ for any feature key. ``survey_columns`` are not compared."""
    stored = stored.unionByName(current.limit(0), allowMissingColumns=True)
    current = current.unionByName(stored.limit(0), allowMissingColumns=True)
    names = [name for name in stored.columns if name not in (*survey_columns, "run_no")]

    def pack_features(rows: DataFrame, alias: str) -> DataFrame:
        values = ", ".join(f"double({quote(name)})" for name in names)
        distinct = rows.select(*FEATURE_KEY, *map(quote, names)).distinct()
        return distinct.selectExpr(
            f"struct({', '.join(FEATURE_KEY)}) AS key", f"array({values}) AS {alias}"
        )

    is_close = f"old[n] <=> new[n] OR abs(old[n] - new[n]) <= {FLOAT_TOLERANCE} * (1 + least(abs(old[n]), abs(new[n])))"
    changed_names = f"explode(filter({literal(names)}, (name, n) -> ({is_close}) IS NOT TRUE)) AS name"
    revised = (
        pack_features(stored, "old")
        .join(pack_features(current, "new"), "key")
        .selectExpr("key.*", changed_names)
    )
    by_month = revised.groupBy(*MONTH_COLUMNS).agg(F.collect_set("name"))
    return {
        date(year, month, 1): sorted(revised_names)
        for year, month, revised_names in by_month.collect()
    }


def _summarize_rows(rows: DataFrame) -> DataFrame:
    """Replace the household columns with their sum, so the output has a fixed schema."""
    household_columns = [
        field.name for field in rows.schema if INDICATOR in field.metadata
    ]
    sum_expr = " + ".join(
        ["0D", *(f"coalesce({quote(name)}, 0)" for name in household_columns)]
    )
    other_columns = (
        quote(name)
        for name in rows.columns
        if name not in (*household_columns, "run_no")
    )
    return rows.selectExpr(*other_columns, f"{sum_expr} AS household_sum", "run_no")


def _filter_started_before(survey: DataFrame, day: date) -> DataFrame:
    return survey.filter(f"(start_date >= {literal(day)}) IS NOT TRUE")


def feature_store_refresh_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[date] = (),
    backfill_before: date = BACKFILL_BEFORE,
) -> DataFrame:
    """Refresh the typed feature store in ``out_dir`` for the given ``months`` or, by default, those with new responses.

    A new store is first backfilled with the responses that started before ``backfill_before`` or have no start date.
    Returns the store as read back, with the household columns summed.
    """
    store = MonthlyStore(
        spark, resolve_output_folder(spark, out_dir, "monthly-features")
    )
    survey = read_input(spark, data_dir, "survey")
    features = Features.read(spark, data_dir, survey)
    if not months and store.runs().isEmpty():
        store.refresh(_filter_started_before(survey, backfill_before), features)
    store.refresh(survey, features, months)
    return _summarize_rows(store.read())


def feature_store_sync_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    dry_run: bool = False,
    backfill_before: date = BACKFILL_BEFORE,
) -> DataFrame:
    """Overwrite the month partitions of the feature store in ``out_dir`` whose responses or side sources have changed.

    Returns, per changed month, the counts of added, withdrawn and corrected responses and of revised features. The
    revised feature names are logged. A ``dry_run`` only reports changes and requires an existing store. Otherwise a
    new store is first backfilled as in ``feature_store_refresh_job``.
    """
    store = MonthlyStore(
        spark, resolve_output_folder(spark, out_dir, "monthly-features")
    )
    survey = read_input(spark, data_dir, "survey")
    features = Features.read(spark, data_dir, survey)
    if not dry_run and store.runs().isEmpty():
        store.refresh(_filter_started_before(survey, backfill_before), features)
    changes = (
        store.changes(survey, features) if dry_run else store.sync(survey, features)
    )
    for row in changes.filter("size(revised_features) > 0").collect():
        log.info(
            "Revised features of %s: %s", f"{row.month:%Y-%m}", row.revised_features
        )
    return changes.selectExpr(
        "* EXCEPT (revised_features)", "size(revised_features) AS n_revised_features"
    )
