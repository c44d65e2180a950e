"""Tests for refreshing and syncing the typed feature store."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from scorevane.plans.survey import monthly_store
from scorevane.plans.survey.monthly_store import (
    Features,
    MonthlyStore,
    feature_store_refresh_job,
    feature_store_sync_job,
)
from scorevane.sources.growing_tables import SnapshotTable
from scorevane.sources.inputs import read_input
from tests.tables import assert_rows_equal, get_file_stats, collect_sorted_tuples

MARCH, MAY = date(2024, 3, 1), date(2024, 5, 1)


@pytest.fixture(scope="module")
def survey(spark, small):
    return read_input(spark, small, "survey")


@pytest.fixture(scope="module")
def features(spark, small, survey):
    return Features.read(spark, small, survey)


def test_rerun_completes_failed_refresh(
    spark, small, survey, features, tmp_path, monkeypatch
):
    store = MonthlyStore(spark, str(tmp_path))
    early_months_df = survey.filter("month < 6")
    store.refresh(early_months_df, features)
    rows_before = collect_sorted_tuples(store.read(), "row_id", "run_no")
    failing_balances_df = features.balances.withColumn(
        "household_0", F.expr("IF(month = 9, raise_error('lost'), 0D)")
    )
    with pytest.raises(Exception, match="lost"):
        store.refresh(
            survey, Features(features.sides, failing_balances_df, features.indicators)
        )
    assert collect_sorted_tuples(store.read(), "row_id", "run_no") == rows_before

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(SnapshotTable, "write", lambda *_: 1 / 0)
        store.refresh(survey, features, [date(2024, 7, 1)])
    rerun_df = feature_store_refresh_job(spark, small, str(tmp_path))
    assert collect_sorted_tuples(rerun_df, "row_id", "run_no") == collect_sorted_tuples(
        features.accepted(survey), "row_id", "IF(month < 6, 1, 2)"
    )


def test_store_is_empty_without_accepted_responses(spark, survey, features, tmp_path):
    store = MonthlyStore(spark, str(tmp_path))
    assert store.refresh(survey.filter("nps IS NULL"), features) == []
    assert store.read().count() == 0 and "cpi" in store.read().columns


def test_partitioned_write_does_not_sort_wide_rows(
    spark, survey, features, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, mode=None, partitions=None, **options):
        if partitions:
            writer._df.limit(0).write.saveAsTable(
                "like_the_store", partitionBy=partitions, path=f"{tmp_path}/like"
            )
            explain_sql = (
                "EXPLAIN INSERT INTO like_the_store BY NAME SELECT * FROM {rows}"
            )
            plans.append(spark.sql(explain_sql, rows=writer._df).first().plan)
            spark.sql("DROP TABLE like_the_store")
        original_write(writer, path, mode, partitions, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    original_conf = spark.conf.getAll
    MonthlyStore(spark, f"{tmp_path}/store").refresh(survey, features)
    assert len(plans) == 1 and "WriteFiles" in plans[0] and "Sort" not in plans[0]
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("open_months", [13, 2])
def test_refresh_preserves_unsorted_rows_with_skew_nulls_and_duplicates(
    spark, survey, features, tmp_path, monkeypatch, open_months
):
    monkeypatch.setattr(monthly_store, "OPEN_MONTHS", open_months, raising=False)
    monkeypatch.setattr(monthly_store, "RESPONSES_PER_TASK", 800, raising=False)
    # Synthetic edge cases: half of the responses skewed into March, some null regions and years, and some duplicates.
    overrides = {
        "month": F.expr("IF(row_id % 2 = 0, 3, month)"),
        "state": F.expr("IF(row_id % 31 = 0, NULL, state)"),
        "year": F.expr("IF(row_id % 37 = 0, NULL, year)"),
    }
    dirty_df = (
        survey.union(survey.filter("row_id % 9 = 0"))
        .withColumns(overrides)
        .repartition(2, "row_id")
    )
    store = MonthlyStore(spark, str(tmp_path))
    assert len(store.refresh(dirty_df, features)) == 13

    expected_df = features.table(dirty_df)
    aliases = [f"c{i}" for i in range(len(expected_df.columns))]
    assert_rows_equal(
        store.read().drop("run_no").toDF(*aliases), expected_df.toDF(*aliases)
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine.parquet").select(
        "row_id"
    )
    assert_rows_equal(
        quarantined_df.union(store.read().select("row_id")), dirty_df.select("row_id")
    )
    if open_months < 13:
        march_row_counts = [
            pq.read_metadata(path).num_rows
            for path in get_file_stats(tmp_path / "features/year=2024/month=3")
        ]
        assert max(march_row_counts) < 1200 < sum(march_row_counts)


def test_sync_applies_updates_deletes_and_source_revisions(
    spark, small, survey, features, tmp_path
):
    store = MonthlyStore(spark, str(tmp_path))
    accepted_df = features.accepted(survey)
    store.refresh(survey, features)
    corrected_id, moved_id, invalid_id = (
        row.row_id for row in accepted_df.filter("month = 3").take(3)
    )
    overrides = {
        "nps": F.expr(
            f"CASE row_id WHEN {corrected_id} THEN nps / 2 + 0.01 WHEN {invalid_id} THEN NULL ELSE nps END"
        ),
        "month": F.expr(f"IF(row_id = {moved_id}, 5, month)"),
    }
    updated_df = survey.filter("NOT month <=> 7").withColumns(overrides)
    # Revise September's balance. Other months differ only by floating-point noise, as from a different summation order.
    balance = F.expr("IF(month = 9, -1.5D, household_0 * (1 + 1e-15))")
    revised_features = Features(
        features.sides,
        features.balances.withColumn("household_0", balance),
        features.indicators,
    )

    files_before = get_file_stats(tmp_path / "features")
    july_count = accepted_df.filter("month = 7").count()
    assert [
        tuple(row) for row in store.sync(updated_df, revised_features).collect()
    ] == [
        (MARCH, 0, 2, 1, []),
        (MAY, 1, 0, 0, []),
        (date(2024, 7, 1), 0, july_count, 0, []),
        (date(2024, 9, 1), 0, 0, 0, [features.indicators["household_0"]]),
    ]
    files_after = get_file_stats(tmp_path / "features")
    assert {
        path.parent.name for path, _ in files_before.items() ^ files_after.items()
    } == {"month=3", "month=5", "month=9"}
    expected_df = revised_features.table(updated_df)
    aliases = [f"c{i}" for i in range(len(expected_df.columns))]
    assert_rows_equal(
        store.read().drop("run_no").toDF(*aliases), expected_df.toDF(*aliases)
    )
    assert store.changes(updated_df, revised_features).isEmpty()

    dry_run_df = feature_store_sync_job(spark, small, str(tmp_path), dry_run=True)
    assert [row[1:] for row in collect_sorted_tuples(dry_run_df)] == [
        (2, 0, 1, 0),
        (0, 1, 0, 0),
        (july_count, 0, 0, 0),
        (0, 0, 0, 1),
    ]
    assert get_file_stats(tmp_path / "features") == files_after
    store.refresh(survey, features)
    assert store.read([date(2024, 7, 1)]).count() == july_count
