"""Read spreadsheet files into one DataFrame of sheet rows. Files are not splittable, so parallelism is per file."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from salesloom.schemas import REPORT_ROWS
from salesloom.sources import xlsx
from salesloom.sources.files import read_files
from salesloom.sources.scratch import materialize

# Pickle the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

WORKBOOK_FILES = {"pathGlobFilter": "*.[xX][lL][sS][xXmM]", "recursiveFileLookup": True}
DECODED = StructType(
    [
        *REPORT_ROWS.schema,
        StructField("sheet_name", StringType()),
        StructField("problem", StringType()),
    ]
)
ROWS_PER_BATCH = 2_000


class Sheets(NamedTuple):
    """``rows`` has file_name, sheet_name, row_no and cells. ``failures`` has file_name and problem."""

    rows: DataFrame
    failures: DataFrame


def read_workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all workbooks under a path as ``file_name``, ``content`` (null for empty files) and ``received_at``."""
    files = read_files(spark, path, **WORKBOOK_FILES)
    return files.selectExpr(
        "path AS file_name", "content", "modificationTime AS received_at"
    )


def repartition_workbooks(files: DataFrame) -> DataFrame:
    """Rebalance workbooks read from a table across tasks, since they are fast to read but slow to decode.

    Workbooks read from a folder do not need this shuffle because Spark already partitions the files by size.
    """
    return files.hint("rebalance", "file_name")


def read_sheets(files: DataFrame, sheet_name: str | None = None) -> Sheets:
    """Decode the named sheet of each file, defaulting to the active sheet.

    A file that fails as ``unreadable`` or ``missing_sheet`` contributes no rows, even if it was partially decoded.
    Decoding is expensive, so the result is materialized once as Parquet for downstream steps to filter and prune.
    """
    schema = to_arrow_schema(DECODED)

    def decode_file(file_name: str, content: bytes | None) -> Iterator[dict]:
        try:
            sheet = xlsx.Sheet(content or b"", sheet_name)
            for row_no, cells in sheet.rows():
                yield {
                    "file_name": file_name,
                    "sheet_name": sheet.name,
                    "row_no": row_no,
                    "cells": cells,
                }
        except xlsx.MissingSheet:
            yield {"file_name": file_name, "problem": "missing_sheet"}
        except xlsx.DECODE_ERRORS:
            yield {"file_name": file_name, "problem": "unreadable"}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file_name, content in zip(
                batch["file_name"], batch["content"], strict=True
            )
            for row in decode_file(file_name.as_py(), content.as_py())
        )
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    decoded = materialize(
        files.select("file_name", "content").mapInArrow(decode_batches, DECODED),
        "sheets",
    )
    failures = decoded.where(F.isnotnull("problem")).select("file_name", "problem")
    rows = decoded.join(failures, "file_name", "left_anti").select(
        "file_name", "sheet_name", "row_no", "cells"
    )
    return Sheets(rows, failures)
