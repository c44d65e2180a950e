"""Tests for chunked reads and writes of arbitrarily large sheets, and for upload writeback."""

import csv
import io
import subprocess
import sys
import zipfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.etree import ElementTree

import numpy as np
import pytest

from scorevane.operators.layout import create_small_df
from scorevane.plans.macro.enrich import uploaded_file_enrich_job
from scorevane.plans.macro.writeback import upload_writeback_job
from scorevane.sources.formats import read_table, write_table
from scorevane.sources.sheets import explode_sheet_rows
from scorevane.sources.workbooks import XLS_SIGNATURE, Sheet, parse_workbooks
from scorevane.sources.xlsx import Workbook, column_letters
from tests.brute_force.workbooks import truncate_to_month, read_survey_cells
from tests.tables import assert_rows_equal, read_rows, collect_sorted_tuples, workbook

DAY = date(2024, 2, 14)

# Writes a large sheet, reads it the way a Spark task does, and prints the row count and peak memory growth in MB.
ROUND_TRIP_MEMORY_SCRIPT = """
from scorevane.sources import workbooks, xlsx
def peak():
    return int(open("/proc/self/status").read().partition("VmHWM:")[2].split()[0]) // 1024
def sheet(n_rows):
    cells = '<c><v>{0}</v></c><c t="inlineStr"><is><t>text {0}</t></is></c>' * 3
    rows = (f"<row>{cells.format(n)}</row>".encode() for n in range(n_rows))
    return b"".join(line + b"\\n" for line in xlsx.workbook_lines("a", rows, False))
def count(data):
    return sum(len(piece[0]["rows"]) for piece in workbooks._checked_pieces(data, workbooks.ALL_ROWS)[0])
count(sheet(10))
before = peak()
print(count(sheet(200_000)), peak() - before)
"""


def replace_in_workbook_part(
    workbook_bytes: bytes, part: str, old: bytes, new: bytes
) -> bytes:
    source_archive = zipfile.ZipFile(io.BytesIO(workbook_bytes))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in source_archive.namelist():
            archive.writestr(
                name,
                (
                    source_archive.read(name).replace(old, new)
                    if name.endswith(part)
                    else source_archive.read(name)
                ),
            )
    return buffer.getvalue()


@pytest.mark.skipif(sys.platform != "linux", reason="reads the peak memory from /proc")
def test_peak_memory_is_bounded_for_large_sheet():
    command = [sys.executable, "-c", ROUND_TRIP_MEMORY_SCRIPT]
    n_rows, peak_growth_mb = map(
        int, subprocess.check_output(command, cwd=Path(__file__).parents[1]).split()
    )
    assert n_rows == 200_000 and peak_growth_mb < 100


def test_large_sheet_is_read_in_chunks_and_other_sheets_are_skipped(spark):
    workbook_bytes = workbook(
        other=[["x"]], data=[["n", "text"], *([n, f"t{n}"] for n in range(10_000))]
    )
    # Both copies are deliberately corrupted: one in the unselected sheet, the other at the very end of the selected one.
    corrupt_workbooks = [
        replace_in_workbook_part(
            workbook_bytes, f"sheet{sheet_no}.xml", b"</worksheet>", b""
        )
        for sheet_no in (9, 8)
    ]
    parsed_df = parse_workbooks(
        create_small_df(spark, enumerate(corrupt_workbooks), "id INT, workbook BINARY"),
        Sheet("data"),
    )
    chunks = collect_sorted_tuples(
        parsed_df, "id", "size(parsed.rows) < 5000", "problem", "workbook IS NULL"
    )
    assert chunks == [*[(0, True, None, True)] * 3, (1, None, "not_a_workbook", False)]
    rows = collect_sorted_tuples(
        explode_sheet_rows(parsed_df), "row_no", "header.name", "cells[1].cell_text"
    )
    assert rows == [(n + 2, ["n", "text"], f"t{n}") for n in range(10_000)]


def test_reads_boolean_and_iso_date_cells():
    cells = b'<c t="b"><v>0</v></c><c t="d"><v>2024-02-14T06:00:00Z</v></c><c t="d"><v>06:00</v></c>'
    book = Workbook(
        replace_in_workbook_part(
            workbook(a=[[7]]), "sheet9.xml", b'<c r="A1"><v>7</v></c>', cells
        )
    )
    expected = [
        (1, "FALSE", None, None),
        (2, None, 45336.25, datetime(2024, 2, 14, 6)),
        (3, "06:00", None, None),
    ]
    assert list(book.rows(book.sheets[0][1])) == [(1, expected)]
    assert list(map(column_letters, (1, 26, 27, 702, 703, 16_384))) == [
        "A",
        "Z",
        "AA",
        "ZZ",
        "AAA",
        "XFD",
    ]


def test_all_types_round_trip_through_xlsx(spark, tmp_path):
    schema = "`a.b <c>` STRING, n BIGINT, x DOUBLE, d DECIMAL(5, 2), flag BOOLEAN, day DATE, time TIMESTAMP_NTZ"
    rows = [
        (
            " a\r\n<&>\t😀и\u0306 ",
            2**63 - 1,
            1e-300,
            Decimal("-1.50"),
            False,
            DAY,
            datetime(2024, 3, 10, 2, 30),
        )
    ]
    rows += [
        ("007", -5, 0.1 + 0.2, None, True, date(1900, 3, 1), None),
        ("\0", None, float("inf"), *[None] * 4),
    ]
    df = create_small_df(spark, rows, schema)
    path = f"{tmp_path}/table.xlsx"
    write_table(df, path, sheet="R&D")
    assert read_table(spark, path, schema, sheet="R&D").collect() == [
        *rows[:2],
        ("\ufffd", *[None] * 6),
    ]
    assert read_table(spark, path).columns == df.columns

    archive = zipfile.ZipFile(f"{path}/part-00001.xlsx")
    parts = {
        name: ElementTree.fromstring(archive.read(name)) for name in archive.namelist()
    }
    declared_parts = {
        entry.get("PartName", "/_rels/.rels")[1:]
        for entry in parts["[Content_Types].xml"]
    }
    assert archive.testzip() is None and declared_parts <= parts.keys()


def test_rejects_legacy_xls_and_invalid_sheet_names(spark, tmp_path):
    (tmp_path / "renamed.xlsx").write_bytes(XLS_SIGNATURE + bytes(500))
    for name in ("old.XLS", "renamed.xlsx"):
        with pytest.raises(Exception, match="old .xls format"):
            read_table(spark, f"{tmp_path}/{name}")
    with pytest.raises(ValueError, match="old .xls format"):
        write_table(spark.range(1), f"{tmp_path}/new.xls")
    with pytest.raises(ValueError, match="sheet's name"):
        write_table(spark.range(1), f"{tmp_path}/new.xlsx", sheet="a/b")


def test_writeback_preserves_columns_per_upload(spark, tmp_path):
    months_path = f"{tmp_path}/months.parquet"
    output_dir = tmp_path / "out"
    create_small_df(
        spark, [(date(2024, 2, 1), 5.5)], "month DATE, m2 DOUBLE"
    ).write.parquet(months_path)
    first_upload = [
        ["published", "month", None, "month", "empty"],
        [DAY, 9, 1e-7, 'a,"b"\n'],
        [],
        ["x", None, 1e21, 2.0],
    ]
    uploads = [
        first_upload,
        [["Title", "title", "amount"], [" a ", "b", 0.25]],
        [["published"]],
    ]
    (tmp_path / "in").mkdir()
    for file_no, rows in enumerate(uploads):
        (tmp_path / f"in/{file_no}.xlsx").write_bytes(workbook(news=rows))
    options = {
        "source": f"{tmp_path}/in/*.xlsx",
        "sheet": "news",
        "date_column": "published",
        "stored_months": months_path,
    }
    for _ in range(2):
        records_df = upload_writeback_job(spark, "", str(output_dir), **options)
    assert sorted(
        file.read_bytes().decode()
        for file in output_dir.glob("enriched/*/enriched.csv")
    ) == [
        "Title,title,amount,month,m2\r\n a ,b,0.25,,\r\n",
        'published,Unnamed: 2,month.1,empty,month,m2\r\n2024-02-14,0.0000001,"a,""b""\n",,2024-02-01,5.5\r\n'
        f"x,{10**21},2,,,\r\n",
    ]
    assert collect_sorted_tuples(
        records_df, "record_no", "size(own_values)", "n_series"
    ) == [(1, 3, 0), (1, 4, 1), (2, 4, 0)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output_dir}/replaced_columns.parquet"), "col_no", "name"
    ) == [(2, "month")]

    uploaded_file_enrich_job(spark, "", str(output_dir), **options)
    combined_rows = [
        row
        for part_file in output_dir.glob("enriched.csv/*.csv")
        for row in csv.DictReader(part_file.open(newline=""))
    ]
    assert {
        "published",
        "survey_month",
        "Unnamed: 2",
        "month.1",
        "empty",
        "Title",
        "title (2)",
    } <= combined_rows[0].keys()
    assert sorted(row["amount"] + row["m2"] for row in combined_rows) == [
        "",
        "0.25",
        "5.5",
    ]


def test_upload_writeback_matches_brute_force(spark, tables, tmp_path):
    def format_cell(value) -> str | None:
        return (
            np.format_float_positional(value, trim="-")
            if isinstance(value, float)
            else value and str(value)
        )

    result_df = upload_writeback_job(spark, tables, str(tmp_path))
    expected = []
    month_rows = map(dict.values, read_rows(tmp_path, "macro_months"))
    n_series_by_month = {
        month: len(values) - values.count(None) for month, *values in month_rows
    }
    for upload in read_rows(tables, "survey_workbooks"):
        cells, name_counts, columns = (
            read_survey_cells(upload["workbook"]),
            Counter(),
            {},
        )
        for column in sorted({column for _, column in cells}):
            name = format_cell(cells.get((1, column), f"Unnamed: {column - 1}"))
            columns[f"{name}.{name_counts[name]}" if name_counts[name] else name] = (
                column
            )
            name_counts[name] += 1
        retained_columns = [name for name in columns if name != "month"]
        for record_no, row in enumerate(sorted({row for row, _ in cells} - {1}), 1):
            values = [
                format_cell(cells.get((row, columns[name])))
                for name in retained_columns
            ]
            month = truncate_to_month(cells.get((row, columns.get("start_date"))))
            expected.append(
                (
                    upload["workbook_id"],
                    record_no,
                    retained_columns,
                    values,
                    month,
                    n_series_by_month.get(month, 0),
                )
            )
    assert_rows_equal(
        result_df, [dict(zip(result_df.columns, row)) for row in expected]
    )
