"""Fuzz tests: corrupted copies of valid documents must not fail any job or change other documents' rows."""

import io
import random
import zipfile

import pytest

from scorevane.cli import get_default_jobs
from scorevane.operators.layout import create_small_df
from scorevane.sources.workbooks import parse_workbooks
from tests.tables import assert_rows_equal, read_rows, workbook, write_tables

JOBS = get_default_jobs()
FIRST_CORRUPT_ID = 10**9
CORRUPT_ROWS_PER_TABLE = 3000

# Synthetic tokens injected into the documents to corrupt them.
JUNK_TOKENS = [
    *"<>&\"'[]{},\\\0-",
    "null",
    "1e999",
    "9" * 30,
    "ZZZZZZZZ",
    "\\ud800",
    "[[]]",
    "{}",
]
JUNK_TOKENS += [
    "<![x",
    "<!--",
    "<?p?>",
    "<b/>",
    "<b>x</b>",
    "&#0;",
    "&#" + "9" * 5000,
    "<table>",
    "</tr>",
    "<item>",
]


def corrupt_text(text: str, rng: random.Random) -> str:
    for _ in range(rng.randint(1, 3)):
        offset = rng.randint(0, len(text))
        text = (
            text[:offset]
            + rng.choice(JUNK_TOKENS)
            + text[offset + rng.choice([0, 0, 1, 5, 10**6]) :]
        )
    return text


def corrupt_workbook(data: bytes, rng: random.Random) -> bytes:
    if rng.random() < 0.5 or not zipfile.is_zipfile(io.BytesIO(data)):
        return bytes(
            rng.randrange(256) if rng.random() < 0.002 else byte for byte in data
        )
    source_archive = zipfile.ZipFile(io.BytesIO(data))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in source_archive.namelist():
            text = source_archive.read(name).decode()
            archive.writestr(
                name, corrupt_text(text, rng) if rng.random() < 0.3 else text
            )
    return buffer.getvalue()


@pytest.fixture(scope="module")
def damaged(small, tmp_path_factory):
    rng, tables = random.Random(9), {}
    key_columns_by_table = {
        "macro_documents": ["document_id", "batch_id"],
        "news_pages": ["page_id"],
        "weather_responses": ["response_id", "latitude"],
    }
    for name, key_columns in key_columns_by_table.items():
        tables[name] = read_rows(small, name)
        for corrupt_id, row in enumerate(
            rng.choices(tables[name], k=CORRUPT_ROWS_PER_TABLE), FIRST_CORRUPT_ID
        ):
            corrupt_fields = {"body": corrupt_text(row["body"] or "", rng)}
            if row.get("workbook"):
                corrupt_fields["workbook"] = corrupt_workbook(row["workbook"], rng)
            tables[name].append(
                row | dict.fromkeys(key_columns, corrupt_id) | corrupt_fields
            )
    return write_tables(tmp_path_factory.mktemp("damaged"), **tables)


@pytest.mark.parametrize(
    "name, key",
    [
        ("weather_days", "response_id"),
        *(
            (name, "page_id")
            for name in ("news_combined_job", "portal_results", "search_dump_job")
        ),
        *(
            (name, "document_id")
            for name in ("html_table_cells", "workbook_cells", "index_cursor_walk")
        ),
    ],
)
def test_corrupt_documents_do_not_affect_valid_rows(spark, small, damaged, name, key):
    rows = JOBS[name](spark, damaged).toArrow()
    valid_rows = rows.filter(rows[key].to_numpy() < FIRST_CORRUPT_ID)
    assert len(valid_rows) < len(rows)
    assert_rows_equal(JOBS[name](spark, small), valid_rows)


def test_invalid_cell_reference_marks_workbook_unreadable(spark):
    source_archive = zipfile.ZipFile(io.BytesIO(workbook(data=[[1]])))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name in source_archive.namelist():
            archive.writestr(
                name, source_archive.read(name).replace(b'"A1"', b'"ZZZZZZZZ1"')
            )
    parsed_df = parse_workbooks(
        create_small_df(spark, [(buffer.getvalue(),)], "workbook BINARY")
    )
    assert parsed_df.first().problem == "not_a_workbook"


def test_month_table_builds_despite_corrupt_documents(spark, small, damaged):
    assert (
        JOBS["macro_month_table"](spark, damaged).count()
        >= JOBS["macro_month_table"](spark, small).count()
    )
