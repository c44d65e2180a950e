"""Tests for file formats, merge-on-read and snapshot tables, and the object store."""

from datetime import date, datetime

import pytest
from scorevane.operators.layout import create_small_df
from scorevane.plans.store import objects
from scorevane.sources import files
from scorevane.sources.formats import resolve_format, read_table, write_table
from scorevane.sources.growing_tables import SnapshotTable, MergeOnReadTable
from tests.tables import get_file_stats, collect_sorted_tuples, workbook, write_tables

# Synthetic strings that cover serialization edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a\rb",
    "a\r\nb",
    "\n",
    '"',
    '""',
    "a\\",
    '\\"',
    "#x",
    " a,b ",
    "\\N",
    "null",
]
EDGE_CASE_TEXTS += ["😀и\u0306", "x" * 10**6]


@pytest.mark.parametrize("name", ["table.CSV", "table.parquet", "table.Json"])
def test_format_roundtrip_is_lossless(spark, tmp_path, name):
    rows = [
        (text, n, n / 7, datetime(2024, 3, 10, 2, 30, 0, n), date(1999, 1, 2))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    df = create_small_df(
        spark, rows, "text STRING, n INT, x DOUBLE, time TIMESTAMP_NTZ, day DATE"
    )
    write_table(df, f"{tmp_path}/{name}")
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/{name}", df.schema)
    ) == collect_sorted_tuples(df)
    with pytest.raises(Exception, match="already exists"):
        write_table(df, f"{tmp_path}/{name}")


def test_reads_external_csv_with_bom_and_crlf(spark, tmp_path):
    (tmp_path / "table.csv").write_bytes(
        '\ufefftitle,x,flag\r\n"a\nb",1.5,True\r\nc,,False\r\n'.encode()
    )
    df = read_table(spark, f"{tmp_path}/table.csv")
    assert df.columns == ["title", "x", "flag"]
    assert collect_sorted_tuples(df) == [("a\nb", 1.5, True), ("c", None, False)]


def test_rejects_unsupported_formats():
    assert (
        resolve_format("s3a://bucket/rows.txt", "CSV") == "csv"
        and resolve_format("old.XLS") == "excel"
    )
    for path in ("rows.csv.gz", "folder/.json"):
        with pytest.raises(ValueError, match="Unsupported extension"):
            resolve_format(path)


def test_reads_workbook_sheet_as_table(spark, tmp_path):
    rows = [
        ["Export"],
        ["start_date", None, "nps, 0-10"],
        [45352, "a", 7],
        [],
        [None, 5, 8.5],
    ]
    (tmp_path / "book.xlsx").write_bytes(workbook(cover=[["Title"]], cleaned=rows))
    inferred_df = read_table(
        spark, f"{tmp_path}/book.xlsx", sheet="cleaned", skip_rows=1
    )
    assert inferred_df.dtypes == [
        ("start_date", "double"),
        ("Unnamed: 1", "string"),
        ("nps, 0-10", "double"),
    ]
    typed_df = read_table(
        spark,
        f"{tmp_path}/book.xlsx",
        "day DATE, code STRING, nps DOUBLE",
        sheet=2,
        skip_rows=1,
    )
    assert collect_sorted_tuples(typed_df) == [
        (None, "5", 8.5),
        (date(2024, 3, 1), "a", 7),
    ]
    with pytest.raises(ValueError, match="absent or empty"):
        read_table(spark, f"{tmp_path}/book.xlsx", sheet="other")


def test_merge_on_read_returns_latest_revision_without_rewriting_files(spark, tmp_path):
    schema = "key STRING, revision INT, value INT"
    table = MergeOnReadTable(
        spark, f"{tmp_path}/table", schema, ["key"], "revision", "ascii(key)"
    )
    assert collect_sorted_tuples(table.read()) == []
    batches = [
        [("a", 5, 0), (None, 1, 0)],
        [("a", 4, 1), ("b", 1, 1)],
        [(None, 2, 2)],
        *[[("b", 2, None)]] * 2,
        [],
    ]
    for rows in batches:
        stats_before = get_file_stats(tmp_path)
        table.append(create_small_df(spark, rows, schema))
        assert stats_before.items() <= get_file_stats(tmp_path).items()
    assert collect_sorted_tuples(table.read()) == [
        (None, 2, 2),
        ("a", 5, 0),
        ("b", 2, None),
    ]

    keys_df = create_small_df(spark, [("b",), ("b",)], "key STRING")
    (partition,) = keys_df.selectExpr(table.part).first()
    # Corrupt the other partitions to verify that a key lookup prunes them.
    other_files = [
        path
        for path in get_file_stats(tmp_path)
        if path.parent.name != f"part={partition}"
    ]
    assert [path.write_bytes(b"lost") for path in other_files]
    assert (
        collect_sorted_tuples(table.read(only=keys_df)) == [("b", 2, None)]
        and collect_sorted_tuples(table.read(only=keys_df.limit(0))) == []
    )


def test_snapshot_writes_are_atomic_and_idempotent(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), "id BIGINT")
    assert (table.last_number(), collect_sorted_tuples(table.read())) == (0, [])
    table.write(spark.range(2))
    with pytest.raises(Exception, match="lost"):
        table.write(
            spark.range(0, 9, 1, 3).selectExpr(
                "IF(id = 8, raise_error('lost'), id) AS id"
            )
        )
    assert (table.last_number(), collect_sorted_tuples(table.read())) == (
        1,
        [(0,), (1,)],
    )
    table.write(spark.range(5, 6), 2)
    table.write(spark.range(7, 8), 2)
    assert (
        collect_sorted_tuples(table.read()),
        collect_sorted_tuples(table.read_all()),
    ) == ([(5,)], [(0,), (1,), (5,)])


def stored(folder, contents: dict[str, str | None]) -> str:
    return write_tables(
        folder,
        store_objects=[
            (key, 1, datetime(2025, 2, 1), text) for key, text in contents.items()
        ],
    )


def test_manifest_fetch_writes_found_and_reports_missing(spark, tmp_path):
    data_dir = stored(
        tmp_path,
        {
            "manifests/m": " # note\r\n//a/x\r\n\na/x\nA/x",
            "data/a/x": "1",
            "data/y": "2",
        },
    )
    options = {"prefix": "data/", "keys": ["y"]}
    dry_run_df = objects.manifest_fetch_job(
        spark, data_dir, f"{tmp_path}/out", dry_run=True, **options
    )
    assert collect_sorted_tuples(dry_run_df, "line_no", "found") == [
        (None, True),
        (2, True),
        (4, True),
        (5, False),
    ]
    assert not (tmp_path / "out").exists()
    for flatten, path in ((False, "a/x"), (True, "x")):
        objects.manifest_fetch_job(
            spark, data_dir, f"{tmp_path}/out", flatten=flatten, **options
        )
        fetched_df = spark.read.parquet(f"{tmp_path}/out/fetched.parquet")
        assert collect_sorted_tuples(fetched_df, "target_path", "content") == [
            (path, "1"),
            ("y", "2"),
        ]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/missing_objects.parquet"), "object_key"
    ) == [("data/A/x",)]
