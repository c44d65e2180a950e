"""Tests for reading one CSV file in parallel. The edge-case and malformed files are synthetic."""

import csv
import io
import random

import pytest
from scorevane.session import session_settings
from scorevane.sources.csv_records import MalformedCsvError, read_records
from scorevane.sources.formats import read_table
from tests.tables import assert_rows_equal, read_rows, collect_sorted_tuples

FIELD_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\n\n",
    " ",
    "\\",
    "я",
    "😀",
    "word",
    '",\n"',
    "#",
]


def format_csv_rows(rows: list, line_terminator: str = "\r\n") -> list[str]:
    def format_row(row) -> str:
        buffer = io.StringIO()
        csv.writer(buffer).writerow(row)
        return buffer.getvalue().removesuffix("\r\n") + line_terminator

    return list(map(format_row, rows))


def test_parallel_read_of_large_file_matches_single_task_read(spark, small, tmp_path):
    columns = ["article_id", "loaded_at", "source", "title", "text"]
    rows = [
        [row[name] for name in columns] + [len(row["title"] or "") / 7]
        for row in read_rows(small, "news_articles")
    ]
    (tmp_path / "news.csv").write_bytes(
        "".join(
            [*format_csv_rows([[*columns, ""], *rows], "\n"), '1,,"",,,\n']
        ).encode()
    )
    expected_df = read_table(spark, f"{tmp_path}/news.csv")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8000"}):
        inferred_df, typed_df = (
            read_table(spark, f"{tmp_path}/news.csv", schema)
            for schema in (None, expected_df.schema)
        )
    assert (
        expected_df.rdd.getNumPartitions() == 1
        and inferred_df.rdd.getNumPartitions() > 2
    )
    assert inferred_df.dtypes == expected_df.dtypes and {"timestamp", "double"} <= set(
        dict(expected_df.dtypes).values()
    )
    assert_rows_equal(inferred_df, expected_df)
    assert_rows_equal(typed_df, expected_df)


@pytest.mark.parametrize("bad", ['3,a 5" disk', '3,"closed" early', '3,"never closed'])
def test_misplaced_quote_error_reports_line_number(spark, tmp_path, bad):
    (tmp_path / "bad.csv").write_text(f'n,text\n1,"two\nlines"\n2,fine\n{bad}\n')
    with pytest.raises(MalformedCsvError, match="Line 5 of"):
        read_records(spark, f"{tmp_path}/bad.csv", 16)


def test_large_file_among_small_files_is_split_across_partitions(spark, tmp_path):
    rows = [(n, f"line\nof {n}") for n in range(3000)]
    n_small_files = 2 * spark.sparkContext.defaultParallelism
    (tmp_path / "many.csv").mkdir()
    for file_no, file_rows in enumerate(
        [*([row] for row in rows[:n_small_files]), rows[n_small_files:]]
    ):
        (tmp_path / f"many.csv/{file_no}.csv").write_text(
            "".join(format_csv_rows([("n", "text"), *file_rows], "\n"))
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "8000",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        df = read_table(spark, f"{tmp_path}/many.csv")
        partition_counts = (
            df.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
            .collect()
        )
    assert (
        collect_sorted_tuples(df) == rows
        and max(count for _, count in partition_counts) < len(rows) / 2
    )


def test_large_partitioned_file_keeps_partition_column(spark, tmp_path):
    (tmp_path / "parted.csv/year=2024").mkdir(parents=True)
    (tmp_path / "parted.csv/year=2024/one.csv").write_text(
        "".join(format_csv_rows([["n"], *zip(range(50))], "\n"))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/parted.csv")) == [
            (n, 2024) for n in range(50)
        ]


def test_read_table_tolerates_unescaped_quotes(spark, tmp_path):
    (tmp_path / "loose.csv").write_text('n,text\n1,a 5" disk\n2,fine\n')
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "16"}):
        assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/loose.csv")) == [
            (1, 'a 5" disk'),
            (2, "fine"),
        ]


def test_large_semicolon_delimited_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "one.csv").write_text(
        "n;text\n" + "".join(f'{n};"a;\nb,{n}"\n' for n in range(40))
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        df = read_table(spark, f"{tmp_path}/one.csv", sep=";")
    assert df.columns == ["n", "text"] and df.rdd.getNumPartitions() > 1
    assert collect_sorted_tuples(df) == [(n, f"a;\nb,{n}") for n in range(40)]


@pytest.mark.parametrize("charset", ["utf-8", "windows-1251"])
def test_decoding_error_reports_line_number(spark, tmp_path, charset):
    (tmp_path / "bad.csv").write_bytes(b'n,text\n1,fine\n2,"\x98\nmore"\n')
    with pytest.raises(MalformedCsvError, match=f"Line 3 of .* is not {charset}"):
        read_records(spark, f"{tmp_path}/bad.csv", 12, charset=charset)


def test_rejects_non_splittable_dialects(spark, tmp_path):
    (tmp_path / "one.csv").write_text("n\n")
    for options in (
        {"charset": "utf-16"},
        {"charset": "shift_jis"},
        {"separator": '"'},
        {"separator": "::"},
    ):
        with pytest.raises(ValueError, match="single-byte|one character"):
            read_records(spark, f"{tmp_path}/one.csv", **options)
