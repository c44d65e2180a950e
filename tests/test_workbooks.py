"""Tests for uploaded workbooks: schema inference, date parsing and enrichment."""

import re
from datetime import date, datetime

import pandas as pd
import pytest

from scorevane.functions.dates import typed_date
from scorevane.operators.layout import create_small_df
from scorevane.plans.macro.enrich import macro_enrich_job, uploaded_file_enrich_job
from scorevane.sources.inputs import read_input
from scorevane.sources.sheets import read_sheet
from tests.tables import collect_sorted_tuples, workbook, write_tables

DAY = date(2024, 2, 14)


def write_workbook_tables(
    folder, *survey_workbooks: bytes | None, **side_workbooks: bytes
) -> str:
    survey_rows = [
        {"workbook_id": workbook_id, "workbook": content}
        for workbook_id, content in enumerate(survey_workbooks)
    ]
    side_rows = [(kind, 0, content) for kind, content in side_workbooks.items()]
    return write_tables(folder, survey_workbooks=survey_rows, side_workbooks=side_rows)


def make_survey_workbook(*rows: list, from_1904: bool = False) -> bytes:
    return workbook(from_1904, notes=[["x"], ["y"]], **{"data cleaned": list(rows)})


def test_reads_named_sheet_with_inferred_schema(spark, tmp_path):
    (tmp_path / "book.xlsx").write_bytes(
        make_survey_workbook(["Title"], ["day", DAY, "DAY"], [], [DAY, 1.5, "x"])
    )
    df = read_sheet(spark, f"{tmp_path}/book.xlsx", sheet="data cleaned", skip_rows=1)
    assert df.dtypes == [
        ("row_no", "int"),
        ("day", "date"),
        ("2024-02-14", "double"),
        ("Unnamed: 2", "string"),
    ]
    assert collect_sorted_tuples(df) == [(4, DAY, 1.5, "x")]
    assert collect_sorted_tuples(
        read_input(spark, "", "survey", f"{tmp_path}/book.xlsx#data cleaned#1")
    ) == [(DAY, 1.5, "x")]


def test_merges_workbook_schemas_by_header(spark, tmp_path):
    noon_cell = (45336.5, "dd.mm.yyyy hh:mm")
    (tmp_path / "a.xlsx").write_bytes(
        make_survey_workbook(["start_date", "amount", "note"], [DAY, 1, "x"])
    )
    (tmp_path / "b.xlsx").write_bytes(
        make_survey_workbook(
            ["Amount", "a.b `c`", "start_date"], [2, 7, noon_cell, "bare"]
        )
    )
    (tmp_path / "c.xlsx").write_bytes(
        make_survey_workbook(["note", "Unnamed: 3", "row_no"], [5, 6, 8])
    )
    df = read_sheet(spark, f"{tmp_path}/*.xlsx", sheet="data cleaned").drop("row_no")
    assert df.columns == [
        "start_date",
        "amount",
        "note",
        "a.b `c`",
        "Unnamed: 3",
        "Unnamed: 1",
        "Unnamed: 2",
    ]
    assert {tuple(row) for row in df.collect()} == {
        (datetime(2024, 2, 14), 1, "x", None, None, None, None),
        (datetime(2024, 2, 14, 12), 2, None, 7, "bare", None, None),
        (None, None, "5", None, None, 6, 8),
    }
    assert "Exchange" not in df._jdf.queryExecution().executedPlan().toString()
    assert collect_sorted_tuples(
        read_input(spark, "", "survey", f"{tmp_path}/b.xlsx#data cleaned"), "start_date"
    ) == [(DAY,)]


def test_parses_manually_entered_dates(spark):
    valid = [
        "2024-2-14",
        "\xa014/02/2024\n",
        "2.14.2024",
        "14 FEB 2024 9:05",
        "February 14, 2024T23:59:59-03:00",
    ]
    invalid = [
        "14/02-2024",
        "2024-14-02",
        "30.02.2024",
        "14 Febr 2024",
        "14.02.24",
        "14.02.2024 24:00",
        "45336",
        "",
        None,
    ]
    df = create_small_df(
        spark, enumerate([*valid, *invalid, "03/04/2024"]), "n INT, text STRING"
    )
    actual = [
        row[1:]
        for row in collect_sorted_tuples(
            df, "n", typed_date("text"), typed_date("text", day_first=False)
        )
    ]
    assert actual == [(DAY, DAY)] * len(valid) + [(None, None)] * len(invalid) + [
        (date(2024, 4, 3), date(2024, 3, 4))
    ]


def test_uploads_are_joined_to_macro_series_by_month(spark, tmp_path):
    february = date(2024, 2, 1)
    months_path = f"{tmp_path}/months.parquet"
    create_small_df(spark, [(february, 5.0)], "month DATE, m2 DOUBLE").write.parquet(
        months_path
    )
    workbook_bytes = make_survey_workbook(
        ["month", "start_date", "start_date"],
        [9, DAY],
        [9, "2/3/2024", DAY],
        [9, 45336],
        ["total"],
    )
    data_dir = write_workbook_tables(
        tmp_path, workbook_bytes, make_survey_workbook(["nps"], [1]), None
    )
    enriched_df = uploaded_file_enrich_job(
        spark, data_dir, f"{tmp_path}/out", stored_months=months_path
    )
    dated_rows = [(0, 2, february, 5), (0, 3, date(2024, 3, 1), None)]
    assert collect_sorted_tuples(enriched_df) == [
        *dated_rows,
        (0, 4, None, None),
        (0, 5, None, None),
        (1, 2, None, None),
    ]
    output_pdf = pd.concat(
        pd.read_csv(part, dtype=str) for part in tmp_path.glob("out/enriched.csv/*.csv")
    )
    assert (
        len(output_pdf) == 5
        and list(output_pdf)[-4:] == ["code", "nps", "month", "m2"]
        and "survey_month" in output_pdf
    )
    with pytest.raises(ValueError, match="date column 'day'"):
        uploaded_file_enrich_job(spark, data_dir, date_column="day")

    (tmp_path / "own.csv").write_text("day\n02/03/2024\n")
    options = {
        "source": f"{tmp_path}/own.csv",
        "date_column": "day",
        "stored_months": months_path,
    }
    assert collect_sorted_tuples(
        uploaded_file_enrich_job(spark, "", month_first=True, **options)
    ) == [("02/03/2024", february, 5)]
    assert collect_sorted_tuples(macro_enrich_job(spark, "", **options), "month") == [
        (date(2024, 3, 1),)
    ]
