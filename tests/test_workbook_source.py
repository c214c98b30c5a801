import os
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.datasource import EqualTo, In, Not, StringStartsWith

from salesloom.operators.sheets import catalog_sheets
from salesloom.plans.reports import scan_workbook_cells
from salesloom.sources.workbook_source import (
    WorkbookSource,
    read_workbook_cells,
    watch_workbook_cells,
)
from tests.support import collect_multiset, sheet_xml, make_workbook

SECOND_IS_ACTIVE = '<bookViews><workbookView activeTab="1"/></bookViews>'
SHEETS = {
    " Notes": "",
    "Sales": sheet_xml(["a", None, 2.5], [], [date(2026, 4, 5), date(2026, 4, 1)]),
}
FILES = {
    "a b%.xlsx": make_workbook(SHEETS, SECOND_IS_ACTIVE),
    "north/copy.XLSM": make_workbook(SHEETS, SECOND_IS_ACTIVE),
    "half.xlsx": make_workbook({"Sound": sheet_xml(["a"]), "Broken": "<row>"}),
    "empty.xlsx": b"",
    "notes.txt": b"no workbook",
}


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in box" / "north").mkdir(parents=True)
    for name, content in FILES.items():
        (tmp_path / "in box" / name).write_bytes(content)
    return tmp_path / "in box"


def test_catalog_lists_all_sheets_and_unreadable_files(spark, folder):
    expected_sheets = [
        (1, "read", " Notes", False, 0, None, None, 0, 0, 0, None, None),
        (
            2,
            "read",
            "Sales",
            True,
            2,
            3,
            3,
            1,
            1,
            2,
            datetime(2026, 4, 1),
            datetime(2026, 4, 5),
        ),
    ]
    assert collect_multiset(
        catalog_sheets(read_workbook_cells(spark, str(folder)))
    ) == Counter(
        [
            (name, *sheet)
            for name in ("a b%.xlsx", "north/copy.XLSM")
            for sheet in expected_sheets
        ]
        + [
            (name, None, "unreadable", *[None] * 10)
            for name in ("half.xlsx", "empty.xlsx")
        ]
    )


def test_active_sheet_cells_match_table_scan(spark, data_root, tmp_path):
    for row in pq.read_table(data_root / "sf0.001" / "workbooks.parquet").to_pylist():
        (tmp_path / row["file_name"]).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / row["file_name"]).write_bytes(row["content"] or b"")
    expected_df = scan_workbook_cells(spark, str(data_root / "sf0.001"))
    active_df = read_workbook_cells(spark, str(tmp_path), pattern="*").filter(
        "is_active IS NOT FALSE AND kind != 'empty'"
    )
    assert collect_multiset(active_df, *expected_df.columns) == collect_multiset(
        expected_df
    )


@pytest.mark.parametrize(
    ("filters", "opened"),
    [
        ([EqualTo(("file_name",), "half.xlsx")], {"half.xlsx"}),
        (
            [
                In(
                    ("file_name",),
                    (
                        "empty.xlsx",
                        "gone.xlsx",
                        "north/../half.xlsx",
                        "notes.txt",
                        None,
                    ),
                )
            ],
            {"empty.xlsx"},
        ),
        (
            [StringStartsWith(("file_name",), "north/"), EqualTo(("kind",), "date")],
            {"north/copy.XLSM"},
        ),
        ([Not(EqualTo(("file_name",), "half.xlsx"))], FILES.keys() - {"notes.txt"}),
    ],
)
def test_filter_pushdown_prunes_files_from_partitions(folder, filters, opened):
    reader = WorkbookSource({"path": str(folder)}).reader(None)
    reader.pushFilters(filters)
    assert {
        name for partition in reader.partitions() for name in partition.value
    } == opened


def test_file_filter_is_pushed_down_without_leaking_into_reused_dataframe(
    spark, folder
):
    pushdown_df = read_workbook_cells(
        spark, str(folder), "file_name = 'half.xlsx'", partition_bytes=1
    )
    assert pushdown_df.rdd.getNumPartitions() == 1
    cells_df = read_workbook_cells(spark, str(folder), partition_bytes=1)
    filtered_df = cells_df.filter("file_name = 'half.xlsx'")
    assert filtered_df.count() == 1
    assert cells_df.rdd.getNumPartitions() == 4 and cells_df.count() == 12
    assert filtered_df.union(cells_df.filter("file_name = 'empty.xlsx'")).count() == 2


def test_stream_processes_each_file_exactly_once_across_restarts(
    spark, folder, tmp_path
):
    def process_available_files():
        writer = watch_workbook_cells(
            spark, str(folder), str(tmp_path / "ledger")
        ).writeStream
        query = writer.start(
            str(tmp_path / "cells"),
            "parquet",
            checkpointLocation=str(tmp_path / "progress"),
        )
        query.processAllAvailable()
        query.stop()

    process_available_files()
    (folder / "_late.xlsx").write_bytes(make_workbook({"Late": sheet_xml([1])}))
    os.utime(folder / "_late.xlsx", (0, 0))
    process_available_files()
    streamed_rows = collect_multiset(spark.read.parquet(str(tmp_path / "cells")))
    assert (
        streamed_rows == collect_multiset(read_workbook_cells(spark, str(folder)))
        and streamed_rows.total() == 13
    )
