"""Check that task input size stays bounded as the sales table grows, since a task sorts or groups its whole input."""

from datetime import date, datetime
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salesloom.jobs.dashboard import publish_dashboard
from salesloom.jobs.reports import land_reports
from salesloom.jobs.sales import (
    delete_upload,
    reload_periods,
    upload_reports,
    upload_workbooks,
)
from salesloom.jobs.upkeep import compact
from salesloom.operators.keyed import summarize
from salesloom.operators.performance import team_sales
from salesloom.operators.teams import index_teams
from salesloom.plans.uploads import reload_sales_period
from salesloom.schemas import CLUBBING, EMPLOYEES, MAPPING, REPORT_ROWS, SALES, TARGETS
from salesloom.sources.lookup_store import write_lookup_store
from tests.support import (
    SALES_HEADER,
    make_arrow_table,
    collect_multiset,
    make_cell,
    make_df,
    collect_by_key,
    org,
    make_report,
    sheet_xml,
    table,
    make_workbook,
)

LINES = 24_000
APRIL_REPORT = SALES_HEADER, [date(2026, 4, 2), "S", "P", 1, 5]
UPLOAD = "E2", datetime(2027, 1, 1)


@pytest.fixture(scope="module")
def history():
    """Return about 24 MB of synthetic sales for one period, padded with long random HQ names."""
    rng = Random(0)
    base_row = {
        "period_year": 2026,
        "period_month": 2,
        "stockist_code": "S",
        "quantity": 1,
        "amount": 1,
    }
    timestamps = [datetime(2026, 5, 1), *[datetime(2026, 5, 2)] * (LINES - 1)]
    return make_arrow_table(
        SALES,
        [
            base_row | {"hq_name": rng.randbytes(500).hex(), "uploaded_at": ts}
            for ts in timestamps
        ],
    )


@pytest.fixture
def as_if_on_one_core(spark):
    """Prevent Spark from splitting a file just to use all cores, matching its behavior on large inputs."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def stocked(warehouse, history, as_if_on_one_core):
    Path(warehouse.path).mkdir()
    pq.write_table(
        history, warehouse.location(SALES), row_group_size=1_000, compression="none"
    )
    return warehouse


def assert_team_sales_split_across_tasks(warehouse, index_type):
    sales = warehouse.read(SALES).withColumn("task", F.spark_partition_id())
    mapping = table(MAPPING, {"stockist_code": "S", "be_emp_id_1": "rep"})
    totals_df = team_sales(
        sales, mapping, index_teams(org(boss=None, rep="boss"), index_type), ["task"]
    )
    row_counts = collect_by_key(
        totals_df.filter("emp_id = 'boss'"), "task", "quantity"
    ).values()
    assert sum(row_counts) == LINES and max(row_counts) < LINES / 2


def test_team_sales_by_range_are_split_across_tasks(stocked):
    assert_team_sales_split_across_tasks(stocked, "ranges")


def test_compaction_uses_one_task_per_output_file(spark, warehouse):
    df = spark.range(0, 48, numPartitions=2).selectExpr("id", "int(id % 24) AS month")
    stored_table = warehouse.derived("months", ["month"])
    stored_table.replace(df, bulk=True)
    compacted_df = compact(stored_table).read()
    task_ids = [Path(file).name.split("-")[1] for file in compacted_df.inputFiles()]
    assert len(task_ids) == len(set(task_ids)) == 24 and collect_multiset(
        compacted_df
    ) == collect_multiset(df)


def assert_write_split_across_files(stored_table, expected_count):
    row_counts = collect_by_key(
        stored_table.read()
        .select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count(),
        "file",
        "count",
    )
    assert (
        sum(row_counts.values()) == expected_count
        and max(row_counts.values()) < LINES / 2
    )


def test_delete_upload_splits_rewritten_period_across_files(stocked):
    assert_write_split_across_files(
        delete_upload(stocked, "2026-05-01 00:00"), LINES - 1
    )


def test_reload_splits_history_across_files(stocked):
    assert_write_split_across_files(
        reload_periods(stocked, make_report(*APRIL_REPORT), [(2026, 1)], *UPLOAD),
        LINES + 1,
    )


def test_workbook_upload_splits_history_across_files(stocked):
    files_df = make_df(
        file_name=["april.xlsx"],
        content=[make_workbook({"Sales": sheet_xml(*APRIL_REPORT)})],
    )
    upload_workbooks(stocked, files_df, *UPLOAD)
    assert_write_split_across_files(stocked.stored(SALES), LINES + 1)


def test_report_upload_splits_history_across_files(stocked):
    assert_write_split_across_files(
        upload_reports(stocked, make_report(*APRIL_REPORT), *UPLOAD), LINES + 1
    )


def test_team_sales_by_chain_are_split_across_tasks(stocked):
    assert_team_sales_split_across_tasks(stocked, "chains")


def test_sales_bucketing_is_split_across_tasks(stocked, tmp_path):
    sales = stocked.read(SALES).withColumn("task", F.spark_partition_id())
    store = write_lookup_store(
        sales, table(MAPPING), str(tmp_path / "store"), buckets=2
    )
    row_counts = collect_multiset(store.sales(), "task").values()
    assert sum(row_counts) == LINES and max(row_counts) < LINES / 2


def test_dashboard_splits_hot_key_across_files_when_mapping_is_not_broadcast(
    stocked, configure
):
    stocked.stored(MAPPING).replace(
        table(MAPPING, {"stockist_code": "S", "be_emp_id_1": "rep"})
    )
    stocked.stored(EMPLOYEES).replace(org(rep=None))
    for spec in (CLUBBING, TARGETS):
        stocked.stored(spec).replace(table(spec))
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    publish_dashboard(stocked, stocked, 2026, 2)
    assert_write_split_across_files(stocked.derived("sales_attributed"), LINES)


def test_unsplittable_input_is_written_incrementally(spark, warehouse, configure):
    def with_read_timestamp(df):
        now = F.expr("bigint(reflect('java.lang.System', 'currentTimeMillis'))")
        return df.coalesce(1).withColumn("read_at", now)

    def assert_first_file_written_before_last_row_read():
        written_df = stored_table.read()
        earliest_mtime = min(
            Path(file.removeprefix("file:")).stat().st_mtime
            for file in written_df.inputFiles()
        )
        assert earliest_mtime * 1_000 < written_df.agg(F.max("read_at")).first()[0]
        assert collect_multiset(written_df, "id", "month") == collect_multiset(df)

    configure({"spark.sql.files.maxRecordsPerFile": "100"})
    df = spark.range(1_200).selectExpr("id", "int(id % 3) AS month")
    stored_table = warehouse.derived("months", ["month"])
    stored_table.replace(with_read_timestamp(df), bulk=True)
    assert_first_file_written_before_last_row_read()
    stored_table.rewrite_partitions([(0,), (1,), (2,)], with_read_timestamp)
    assert_first_file_written_before_last_row_read()


@pytest.mark.parametrize("broadcast_up_to", ["10m", "-1"])
def test_report_parsing_is_split_across_tasks(
    spark, as_if_on_one_core, configure, tmp_path, broadcast_up_to
):
    # Pad the synthetic rows with long random product codes.
    rng, rows = Random(0), []
    for i in range(LINES // 100):
        lines = [
            [date(2026, 4, 2), "S", rng.randbytes(500).hex(), 1, 5] for _ in range(100)
        ]
        for row_no, values in enumerate([SALES_HEADER, *lines], start=1):
            rows.append(
                {
                    "file_name": f"{i}.xlsx",
                    "row_no": row_no,
                    "cells": [make_cell(value) for value in values],
                }
            )
    pq.write_table(
        make_arrow_table(REPORT_ROWS, rows),
        tmp_path / "reports",
        row_group_size=1_000,
        compression="none",
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to})
    configure({"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"})
    landed_reports = land_reports(
        spark.read.parquet(str(tmp_path / "reports")), str(tmp_path / "landed")
    )
    row_counts = collect_multiset(
        landed_reports.lines.select(F.input_file_name())
    ).values()
    assert sum(row_counts) == LINES and max(row_counts) < LINES / 2


def test_reload_stockist_count_is_split_across_tasks(stocked, monkeypatch):
    def summarize_by_task(df, keys, **measures):
        return summarize(
            df.withColumn("task", F.spark_partition_id()), [*keys, "task"], **measures
        )

    monkeypatch.setattr("salesloom.plans.uploads.summarize", summarize_by_task)
    stocked.stored(REPORT_ROWS).replace(make_report(*APRIL_REPORT))
    row_counts = [
        row.row_count
        for row in reload_sales_period(stocked.spark, stocked.path).collect()
    ]
    assert sum(row_counts) == LINES + 1 and max(row_counts) < LINES / 2


def test_workbook_upload_parallelism_scales_with_row_count(
    warehouse, configure, monkeypatch
):
    monkeypatch.setattr("salesloom.tuning.TASK_ROWS", 4)
    configure(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    names = [f"{i}.xlsx" for i in range(16)]
    content = make_workbook({"Sales": sheet_xml(*APRIL_REPORT)})
    files_df = make_df(file_name=names, content=[content] * 16).selectExpr(
        "*", "2025 AS period_year", "11 AS period_month"
    )
    lines_df = upload_workbooks(warehouse, files_df, *UPLOAD)
    assert collect_by_key(
        lines_df, "file_name", "period_year", "period_month"
    ) == dict.fromkeys(names, (2025, 11))
    # Each task allocates IDs from its own range of 2**33 values.
    assert (
        len({row.id >> 33 for row in lines_df.collect()}) > 1
        and len(collect_multiset(lines_df.select(F.spark_partition_id()))) > 1
    )
