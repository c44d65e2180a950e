"""Parse xlsx workbooks, which Spark has no data source for. Python workers decode the files; Spark does the rest."""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from scorevane.operators.layout import repartition_if_underparallelized
from scorevane.sources.xlsx import CORRUPT_WORKBOOK_ERRORS, Workbook

_CELL_TYPE = pa.struct(
    {
        "col_no": pa.int32(),
        "cell_text": pa.string(),
        "cell_number": pa.float64(),
        "cell_time": pa.timestamp("us"),
    }
)
_ROWS_TYPE = pa.list_(pa.struct({"row_no": pa.int32(), "cells": pa.list_(_CELL_TYPE)}))
_SHEET_CHUNK_TYPE = pa.struct(
    {
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "head": pa.list_(_CELL_TYPE),
        "rows": _ROWS_TYPE,
    }
)

# Estimated size at which a sheet chunk is flushed. Each cell counts as its text length plus ``CELL_WEIGHT`` overhead.
PIECE_WEIGHT, CELL_WEIGHT = 1 << 19, 64
# Compressed workbook bytes per task, kept small because workbooks expand many times over when parsed.
TARGET_BYTES_PER_TASK = 4 << 20
# Magic bytes of the legacy binary .xls format.
XLS_SIGNATURE = bytes.fromhex("D0CF11E0")
XLS_UNSUPPORTED_MESSAGE = "is in the old .xls format, which is not supported; use .xlsx"


@dataclass(frozen=True)
class Sheet:
    """Selects the sheets to read by exact ``name``, by 1-based number, or by a regex ``pattern`` on their names.

    If ``headed`` is true, the first row after ``skip_rows`` is the header, even when it is empty.
    """

    name: str | int = 1
    skip_rows: int = 0
    pattern: str | None = None
    headed: bool = True

    def chooses(self, sheet_no: int, name: str) -> bool:
        """Return whether the given sheet matches this selector."""
        if self.pattern:
            return re.fullmatch(self.pattern, name, re.ASCII | re.DOTALL) is not None
        return self.name in (sheet_no, name)


ALL_ROWS = Sheet(pattern=".*", headed=False)


def reject_xls_path(path: str) -> None:
    """Raise ``ValueError`` if the path has an .xls extension."""
    if path.rstrip("/").lower().endswith(".xls"):
        raise ValueError(f"{path} {XLS_UNSUPPORTED_MESSAGE}.")


def repartition_by_size(
    files: DataFrame, ensure_parallelism: bool = False
) -> DataFrame:
    """Repartition workbooks by ``workbook_id`` into partitions of about ``TARGET_BYTES_PER_TASK``.

    Input that already has enough partitions is returned unchanged, or passed to ``repartition_if_underparallelized``
    if ``ensure_parallelism`` is set.
    """
    n_files, total_bytes = files.selectExpr(
        "count(*)", "coalesce(sum(octet_length(workbook)), 0)"
    ).first()
    n_tasks = math.ceil(total_bytes / TARGET_BYTES_PER_TASK)
    n_cores = files.sparkSession.sparkContext.defaultParallelism
    if min(n_tasks, n_files) <= files.rdd.getNumPartitions():
        return repartition_if_underparallelized(files) if ensure_parallelism else files
    return files.repartition(max(n_tasks, n_cores), "workbook_id").sortWithinPartitions(
        "workbook_id"
    )


def parse_workbooks(
    files: DataFrame, sheet: Sheet | Mapping[str, Sheet] = ALL_ROWS
) -> DataFrame:
    """Parse the selected sheets of the binary ``workbook`` column. A ``sheet`` mapping is keyed by the ``kind`` column.

    Returns one row per size-limited sheet chunk. Its ``parsed`` struct holds ``sheet_no``, ``sheet_name``, the header
    cells in ``head``, and the non-empty ``rows`` of ``row_no`` and ``cells``. A cell has ``col_no`` and either
    ``cell_text`` or ``cell_number``, plus ``cell_time`` if it is formatted as a date. Other sheets are not opened.

    A file that is corrupt or lacks the sheet yields a single row with ``problem`` set. Only these rows keep the bytes.
    """
    schema = files.schema.toNullable().add(
        "parsed", from_arrow_type(_SHEET_CHUNK_TYPE, prefer_timestamp_ntz=True)
    )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (
            batch[index : index + 1] for batch in batches for index in range(len(batch))
        ):
            selector = (
                sheet if isinstance(sheet, Sheet) else sheet[file["kind"][0].as_py()]
            )
            chunks, problem = _checked_pieces(
                file["workbook"][0].as_py() or b"", selector
            )
            columns = dict(zip(file.schema.names, file.columns))
            if not problem:
                columns["workbook"] = pa.nulls(1, file["workbook"].type)
            for chunk in chunks:
                yield pa.record_batch(
                    columns
                    | {"parsed": chunk, "problem": pa.array([problem], pa.string())}
                )

    return files.mapInArrow(parse_partition, schema.add("problem", "string"))


def _checked_pieces(data: bytes, sheet: Sheet) -> tuple[Iterator[pa.Array], str | None]:
    """Return a file's chunks, or a single null chunk and an error code.

    Corruption may only surface late, so chunks are buffered in compressed form until parsing completes.
    """
    buffer = pa.BufferOutputStream()
    schema = pa.schema({"piece": _SHEET_CHUNK_TYPE})
    problem = "sheet_absent_or_empty"
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    try:
        with pa.ipc.new_stream(buffer, schema, options=write_options) as writer:
            for chunk in _iter_sheet_chunks(Workbook(data), sheet):
                writer.write(
                    pa.record_batch([pa.array([chunk], _SHEET_CHUNK_TYPE)], schema)
                )
                problem = None
    except CORRUPT_WORKBOOK_ERRORS:
        problem = (
            "old_xls_format" if data.startswith(XLS_SIGNATURE) else "not_a_workbook"
        )
    if problem:
        return iter([pa.array([None], _SHEET_CHUNK_TYPE)]), problem
    read_options = pa.ipc.IpcReadOptions(use_threads=False)
    return (
        batch["piece"]
        for batch in pa.ipc.open_stream(buffer.getvalue(), options=read_options)
    ), None


def _iter_sheet_chunks(workbook: Workbook, sheet: Sheet) -> Iterator[tuple]:
    for sheet_no, (name, part) in enumerate(workbook.sheets, 1):
        header = []
        rows = []
        chunk_size = 0
        is_empty = True
        for row_no, cells in (
            workbook.rows(part) if sheet.chooses(sheet_no, name) else ()
        ):
            is_empty = False
            if chunk_size >= PIECE_WEIGHT:
                yield sheet_no, name, header, rows
                rows, chunk_size = [], 0
            if row_no > sheet.skip_rows + sheet.headed:
                rows.append((row_no, cells))
                chunk_size += CELL_WEIGHT * len(cells) + sum(
                    [len(cell[1]) for cell in cells if cell[1]]
                )
            elif row_no > sheet.skip_rows:
                header = cells
        if not is_empty:
            yield sheet_no, name, header, rows
