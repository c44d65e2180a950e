"""Table-driven tests for scalar functions."""

import html
from datetime import date, datetime

import pytest

from scorevane.functions import dates, documents, paths, text, tone
from scorevane.functions.sql import literal, nan_to_null, quote
from scorevane.operators.layout import create_small_df

CASES = {
    text.strip: {"\xa0\n a  b\u2009\r": "a  b", "\u200ba": "\u200ba", " \t": ""},
    text.squeeze: {"\n a \xa0\tb ": "a b"},
    text.printable_label: {" in/out\\\n total ": "in÷out÷ total", "я" * 130: "я" * 120},
    text.localized_number: {
        "1\xa0234,56": 1234.56,
        " -1\u2009000 ": -1000,
        "+12.5": 12.5,
    }
    | dict.fromkeys(["", "—", "1e3", "NaN", "1,2,3", "5.", ".5", "1d", "٣"]),
    documents.decode_entities: {
        sample: html.unescape(sample)
        for sample in [
            "&amp;lt;&apos;&hairsp;",
            "&#151;&#x42f;&#128512",
            "&#0;&#xD800;&#9999999;",
            "a&b & &; &lt b",
        ]
    },
    dates.cell_date: {
        "29.02.2024": date(2024, 2, 29),
        "03.2024": date(2024, 3, 1),
        "2024-03": date(2024, 3, 1),
    }
    | dict.fromkeys(
        ["29.02.2023", "3.2024", "13.2024", "2024", "2024-03-01\n", "01.01.0000"]
    ),
    dates.article_time: {
        " 10.03.2024 02:30\xa0": datetime(2024, 3, 10, 2, 30),
        "01.02.2024": datetime(2024, 2, 1),
        "2024-02-01 23:59:59": datetime(2024, 2, 1, 23, 59, 59),
        "2024-02-01T00:00:01Z": datetime(2024, 2, 1, 0, 0, 1),
    }
    | dict.fromkeys(
        [
            "01.02.2024 ~",
            "1.02.2024",
            "31.04.2024",
            "01.02.2024 24:00",
            "2024-02-01T00:00:01",
            "",
        ]
    )
    | dict.fromkeys(["2024-02-01 10:00", "2024-02-01 10:00:60", "3 дн. тому"]),
    dates.service_time: {
        "2024-02-01T10:00:00.123456789": datetime(2024, 2, 1, 10, 0, 0, 123456)
    }
    | dict.fromkeys(["2024-02-01 10:00:00", "2024-02-30T10:00:00Z"]),
    dates.rss_time: {"Sun, 10 Mar 2024 01:00:00 -0130": datetime(2024, 3, 10, 2, 30)}
    | dict.fromkeys(
        ["Fri, 30 Feb 2024 01:00:00 GMT", "Sun, 10 Foo 2024 01:00:00 GMT", "недавно"]
    ),
    dates.portal_time: {
        "А, Б, 4 Дек 2024, 9:05": datetime(2024, 12, 4, 9, 5),
        "01 май 2024, 23:00": datetime(2024, 5, 1, 23),
    }
    | dict.fromkeys(
        [
            "4 мая 2024, 9:05",
            "4 дек, 9:05",
            "31 ноя 2024, 9:05",
            "с 4 дек 2024, 9:05",
            "",
        ]
    ),
    paths.extension: {
        "a/rows.CSV.GZ": ".gz",
        "a.b/.json": "",
        "a.b/name": "",
        "..x.y": ".y",
        "end.": ".",
        "a/": "",
    },
    paths.folder: {"a/b/c": "a/b", "c": ""},
}


def evaluate(spark, expression: str, values, data_type: str = "STRING") -> list:
    return [
        value
        for (value,) in create_small_df(spark, zip(values), f"v {data_type}")
        .selectExpr(expression)
        .collect()
    ]


@pytest.mark.parametrize("function", CASES)
def test_string_function_returns_expected_values(spark, function):
    cases = CASES[function] | {None: None}
    assert dict(zip(cases, evaluate(spark, function("v"), cases))) == cases


def test_literals_and_quoted_identifiers_round_trip(spark):
    strings = ["it's \\ \n ${env:HOME} \\u0041 %_", ""]
    values = [
        *strings,
        0.1,
        float("-inf"),
        -(2**63),
        True,
        date(2024, 2, 29),
        None,
        [1, 2],
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert (
        spark.range(1).toDF("a.`b`\n, %").selectExpr(quote("a.`b`\n, %")).first()[0]
        == 0
    )


def test_nan_becomes_null(spark):
    assert evaluate(spark, nan_to_null("v"), [float("nan"), None, 1.5], "DOUBLE") == [
        None,
        None,
        1.5,
    ]


def test_tumbling_windows_align_before_and_after_origin(spark):
    days = [date(2023, 12, 24), date(2023, 12, 31), date(2024, 1, 7), date(2024, 1, 8)]
    window_starts = [
        date(2023, 12, 18),
        date(2023, 12, 25),
        date(2024, 1, 1),
        date(2024, 1, 8),
    ]
    assert (
        evaluate(spark, dates.tile_start("v", date(2024, 1, 1)), days, "DATE")
        == window_starts
    )


def test_timestamp_in_dst_gap_is_formatted_unchanged(spark):
    timestamps = [datetime(2024, 3, 10, 2, 30, 59), None]
    assert evaluate(
        spark, dates.format_article_time("v"), timestamps, "TIMESTAMP_NTZ"
    ) == ["10.03.2024 02:30", None]


def test_positivity_uses_last_valid_entry_and_rounds_half_to_even(spark):
    tone_scores = [
        [
            ("positive", 0.9),
            ("POSITIVE", 0.5),
            ("positive", float("nan")),
            (None, 1.0),
            None,
            ("Negative", 0.125),
        ],
        [("negative", 0.03125), ("positive ", 1.0)],
        [],
        None,
    ]
    assert evaluate(
        spark, tone.positivity("v"), tone_scores, tone.TONE_SCORES_SCHEMA
    ) == [0.375, -0.0312, 0, 0]
