"""Streaming job tests. Recovery tests feed two micro-batches, fail partway through the second, and restart."""

from collections import Counter
from datetime import date
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from salesloom.jobs.edits import apply_edit_log
from salesloom.schemas import (
    CLUBBING,
    EDIT_LOG,
    MAPPING,
    MASTER,
    SALES,
    STOCK_ITEMS,
    TARGETS,
)
from salesloom.streaming import sales as live
from salesloom.streaming import workbooks
from salesloom.streaming.edits import apply_arriving_edits
from salesloom.streaming.inbox import (
    files_of_batch,
    replay_in_order,
    watch_inbox,
    watch_workbooks,
)
from salesloom.streaming.inbox import start as start_query
from salesloom.streaming.mapping import (
    get_credited_totals_table,
    follow_mapping_updates,
)
from tests.support import (
    SALES_HEADER,
    make_arrow_table,
    collect_multiset,
    collect_by_key,
    org,
    sheet_xml,
    parse_timestamp,
    table,
    make_workbook,
)


def make_sale(sale_id: int, stockist_code: str, amount: int, time: str | None) -> dict:
    base_row = {
        "period_year": 2026,
        "period_month": 1,
        "uploaded_at": time and parse_timestamp(f"2026-03-08 {time}"),
    }
    return base_row | {
        "id": sale_id,
        "stockist_code": stockist_code,
        "hq_code": f"H{sale_id}",
        "amount": amount,
    }


SALES_BATCHES = (
    [make_sale(5, "S", 10, "02:30:10"), make_sale(6, "U", 1, "02:30:20")],
    [
        make_sale(1, " U", 2, "02:30:05"),
        make_sale(2, "S", 20, "00:00:00"),
        make_sale(3, "V", 4, None),
    ],
)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def arriving(spark, inbox):
    return watch_inbox(spark, str(inbox), SALES.schema)


@pytest.fixture(scope="module")
def mapping():
    return table(
        MAPPING, {"stockist_code": "S", "be_emp_id_1": "a", "be_emp_id_2": "b"}
    )


@pytest.fixture
def run_with_restarts(inbox, warehouse, stop_before):
    def run(
        start, failing_table: str | None, spec=SALES, batches=SALES_BATCHES
    ) -> None:
        pq.write_table(make_arrow_table(spec, batches[0]), inbox / "first.parquet")
        start().awaitTermination()
        pq.write_table(make_arrow_table(spec, batches[1]), inbox / "second.parquet")
        if failing_table:
            stop_before(failing_table)
            with pytest.raises(StreamingQueryException):
                start().awaitTermination()
        start().awaitTermination()
        # Delete the checkpoint commit file so Spark replays the batch, simulating a crash just before the commit.
        for commit_file in Path(warehouse.path).glob("progress/*/commits/*1*"):
            commit_file.unlink()
        replay_query = start()
        replay_query.awaitTermination()
        assert (
            sum(progress.numInputRows for progress in replay_query.recentProgress)
            or failing_table is None
        )

    return run


def test_streamed_sales_are_credited_exactly_once(
    arriving, mapping, warehouse, run_with_restarts
):
    run_with_restarts(
        lambda: live.credit_arriving_sales(
            arriving, mapping, table(CLUBBING), warehouse
        ),
        None,
    )
    assert collect_multiset(
        live.read_credited_sales(warehouse), "sale_id", "be_emp_id", "amount"
    ) == Counter(
        [
            (5, "a", 5),
            (5, "b", 5),
            (2, "a", 10),
            (2, "b", 10),
            (6, None, 1),
            (1, None, 2),
            (3, None, 4),
        ]
    )
    assert all(
        "/period_year=2026/period_month=1/" in path
        for path in live.read_credited_sales(warehouse).inputFiles()
    )


def test_upload_list_merges_same_minute_across_batches_and_keeps_late_rows(
    arriving, warehouse, run_with_restarts
):
    run_with_restarts(lambda: live.track_uploads(arriving, warehouse), "upload_list")
    assert collect_by_key(
        live.upload_list(warehouse).read(),
        "upload_group_id",
        "row_count",
        "total_amount",
        "uploaded_at",
    ) == {
        "2026-03-08 02:30": (3, 13, parse_timestamp("2026-03-08 02:30:05")),
        "2026-03-08 00:00": (1, 20, parse_timestamp("2026-03-08 00:00")),
    }


def test_team_progress_counts_each_batch_once(
    arriving, mapping, warehouse, run_with_restarts
):
    targets = table(
        TARGETS,
        {"emp_id": "a", "year": 2026, "month_num": 1, "val_target_per_be": "0.0006"},
    )
    employees = org(boss=None, a="boss", b="boss")
    run_with_restarts(
        lambda: live.track_achievement(
            arriving, mapping, targets, employees, warehouse
        ),
        "team_progress",
    )
    last_uploaded_at = parse_timestamp("2026-03-08 02:30:10")
    assert collect_by_key(
        live.team_progress(warehouse).read(),
        "emp_id",
        "sales",
        "achievement_pct",
        "last_uploaded_at",
    ) == {
        "a": (15, 25, last_uploaded_at),
        "b": (15, None, last_uploaded_at),
        "boss": (30, 50, last_uploaded_at),
    }


def test_batch_rewrites_only_affected_month_and_bucket(
    inbox, arriving, mapping, warehouse
):
    sinks = (live.team_progress(warehouse), live.get_watch_list_table(warehouse))
    files_by_batch = []
    for month, unmapped_code in ((1, "U"), (2, "W")):
        rows = [
            make_sale(month, code, 1, None) | {"period_month": month}
            for code in ("S", unmapped_code)
        ]
        pq.write_table(make_arrow_table(SALES, rows), inbox / f"{month}.parquet")
        live.track_achievement(
            arriving, mapping, table(TARGETS), org(a=None), warehouse
        ).awaitTermination()
        live.track_unmapped(arriving, mapping, warehouse).awaitTermination()
        files_by_batch.append(
            {path for sink in sinks for path in sink.read().inputFiles()}
        )
    assert len(files_by_batch[0]) == 2 and files_by_batch[0] < files_by_batch[1]


def test_unmapped_stockist_triggers_one_alert(
    arriving, mapping, warehouse, run_with_restarts
):
    run_with_restarts(
        lambda: live.track_unmapped(arriving, mapping, warehouse), "unmapped_watch_list"
    )
    watch_list = collect_by_key(
        live.get_watch_list_table(warehouse).read(),
        "stockist_code",
        "hq_code",
        "line_count",
        "total_amount",
    )
    assert watch_list == {"U": ("H1", 2, 3), "V": ("H3", 1, 4)}
    assert collect_by_key(
        live.get_unmapped_alerts_table(warehouse).read(), "stockist_code", "batch_id"
    ) == {"U": 0, "V": 1}


def test_stockist_is_removed_from_watch_list_once_mapped(
    inbox, arriving, mapping, warehouse
):
    pq.write_table(make_arrow_table(SALES, SALES_BATCHES[1]), inbox / "sales.parquet")
    for current_mapping in (
        mapping,
        mapping.union(table(MAPPING, {"stockist_code": "U"})),
    ):
        live.track_unmapped(arriving, current_mapping, warehouse).awaitTermination()
    assert collect_by_key(
        live.get_watch_list_table(warehouse).read(), "stockist_code", "line_count"
    ) == {"V": 1}


def test_late_edit_does_not_override_newer_upsert_or_delete(
    spark, inbox, warehouse, run_with_restarts
):
    key = {
        "scope_emp_id": "E",
        "period_year": 2026,
        "period_month": 1,
        "stockist_code": "S",
    }

    def make_edit(edit_id: int, action: str, product: str, day: int) -> dict:
        values = key | {"product_code": product, "opening_units": Decimal(edit_id)}
        metadata = {
            "edit_id": edit_id,
            "edited_at": parse_timestamp(f"2027-01-0{day}"),
            "table_name": STOCK_ITEMS.name,
        }
        return metadata | {"action": action, "stock": values}

    initial_values = {"brand": "Alpha", "uploaded_at": parse_timestamp("2026-05-01")}
    seed_rows = [
        key | initial_values | {"product_code": product}
        for product in ("gone", "idle", "back", "back early")
    ]
    warehouse.stored(STOCK_ITEMS).replace(table(STOCK_ITEMS, *seed_rows))
    batch_warehouse = warehouse.sandbox(STOCK_ITEMS)
    invalid = make_edit(4, "draft", "idle", 1)
    batches = (
        [
            make_edit(1, "delete", "gone", 5),
            make_edit(2, "upsert", "kept", 5),
            make_edit(3, "delete", "back", 1),
            invalid,
        ],
        [
            make_edit(5, "upsert", "gone", 2),
            make_edit(6, "upsert", "kept", 2),
            make_edit(7, "upsert", "back", 2),
            invalid,
        ],
    )
    batches[0].extend(
        [make_edit(9, "upsert", "back early", 2), make_edit(10, "upsert", "new", 1)]
    )
    batches[1].extend(
        [make_edit(8, "delete", "back early", 1), make_edit(11, "upsert", "new", 2)]
    )
    start = partial(
        apply_arriving_edits,
        watch_inbox(spark, str(inbox), EDIT_LOG.schema),
        STOCK_ITEMS,
        warehouse,
    )
    run_with_restarts(start, STOCK_ITEMS.name, EDIT_LOG, batches)
    items_df = warehouse.read(STOCK_ITEMS)
    expected_opening_units = {
        "idle": None,
        "kept": 2,
        "back": 7,
        "back early": 9,
        "new": 11,
    }
    assert (
        collect_by_key(items_df, "product_code", "opening_units")
        == expected_opening_units
    )
    assert collect_by_key(items_df.filter("brand = 'Alpha'"), "product_code", "id") == {
        "idle": 2,
        "back": 3,
        "back early": 4,
    }
    single_batch_df = apply_edit_log(
        batch_warehouse, STOCK_ITEMS, table(EDIT_LOG, *batches[0], *batches[1])
    ).read()
    assert collect_multiset(items_df.drop("id")) == collect_multiset(
        single_batch_df.drop("id")
    )
    assert collect_multiset(
        warehouse.derived("stock_statement_items_rejected_edits").read(), "edit_id"
    ) == Counter([(4,)])


def test_workbooks_are_deduplicated_by_content(inbox, warehouse, stop_before):
    def make_xlsx(amount: int) -> bytes:
        row = [date(2026, 4, 5), "S", "P", 1, amount]
        return make_workbook({"Sales": sheet_xml(SALES_HEADER, row, row, ["Total"])})

    def ingest_files(**files: bytes) -> None:
        for name, content in files.items():
            (inbox / f"{name}.xlsx").write_bytes(content)
        workbooks.ingest_folder(str(inbox), warehouse).awaitTermination()

    # Truncate a workbook to simulate a corrupt file.
    ingest_files(april=make_xlsx(1), april_copy=make_xlsx(1), damaged=make_xlsx(1)[:80])
    stop_before("seen_workbooks")
    with pytest.raises(StreamingQueryException):
        ingest_files(
            april_again=make_xlsx(1),
            may=make_xlsx(2),
            notes=make_workbook({"Notes": sheet_xml(["Hello"])}),
        )
    ingest_files(empty=b"", also_empty=b"")
    empty_files = collect_by_key(
        workbooks.get_empty_workbooks_table(warehouse).read(),
        "file_name",
        "reject_reason",
    )
    assert empty_files == {
        f"file:{inbox}/{name}.xlsx": "unreadable" for name in ("empty", "also_empty")
    }
    lines_df = workbooks.get_workbook_lines_table(warehouse).read()
    assert collect_multiset(lines_df, "row_no", "amount") == Counter(
        [(2, 1), (3, 1), (2, 2), (3, 2)]
    )
    reject_reasons = collect_multiset(
        workbooks.get_quarantine_table(warehouse).read(), "reject_reason"
    )
    assert reject_reasons == {("bad_date",): 2, ("unreadable",): 1, ("no_header",): 1}


def test_batch_lists_only_its_own_files_after_source_log_compaction(
    spark, inbox, warehouse
):
    files = [inbox / f"report {i} + 5%.xlsx" for i in range(11)]
    for i, file in enumerate(files):
        file.write_bytes(b"x" * (i % 2))
    files_by_batch = []

    def record_batch_files(batch_df, batch_id: int) -> None:
        files_by_batch.append(
            [path for (path,) in files_of_batch(warehouse, "names", batch_id).collect()]
        )

    writer = watch_workbooks(
        spark, str(inbox), files_per_batch=1
    ).writeStream.foreachBatch(record_batch_files)
    start_query(writer, warehouse, "names", None).awaitTermination()
    assert Path(warehouse.path, "progress/names/sources/0/9.compact").exists()
    assert sorted(files_by_batch) == sorted([f"file:{file}"] for file in files)


def test_replay_is_ordered_by_event_time_so_watermark_drops_no_rows(warehouse):
    timestamps = [
        parse_timestamp(f"2026-03-{n * 11 % 28 + 1:02d} 10:00") for n in range(28)
    ]
    sales = table(SALES, {}, *[{"uploaded_at": ts} for ts in timestamps])
    snapshots = []

    def start_job(stream_df):
        snapshots.append(
            sorted(
                ts
                for (ts,) in collect_multiset(
                    live.upload_list(warehouse).read(), "uploaded_at"
                )
            )
        )
        return live.track_uploads(stream_df, warehouse, lateness="1 minute", stores=2)

    replay_in_order(sales, "uploaded_at", start_job)
    assert (
        0 < len(snapshots[1]) < len(snapshots[2]) < 28
        and snapshots[2] == sorted(timestamps)[: len(snapshots[2])]
    )
    assert collect_by_key(
        live.upload_list(warehouse).read(), "uploaded_at", "row_count"
    ) == dict.fromkeys(timestamps, 1)


def test_latest_mapping_update_reattributes_sales_history_exactly_once(
    spark, inbox, warehouse, run_with_restarts
):
    unchanged_row = {"stockist_code": "twice", "asm_emp_id": "boss"}
    old_rows = [{"stockist_code": code, "be_emp_id_1": "old"} for code in ("S", " S")]
    warehouse.stored(MAPPING).replace(
        table(MAPPING, *old_rows, unchanged_row, unchanged_row)
    )
    sales = table(
        SALES,
        *[
            make_sale(n, code, 10, None)
            for n, code in enumerate(["S", " S", "twice", "new"])
        ],
    )
    latest_update = {
        "row_no": 5,
        "stockist_code": "S\t",
        "be_id_1": "a",
        "be_id_2": "b",
        "be_id_3": "b",
    }
    stale_update = {"row_no": 4, "stockist_code": "S", "be_id_1": "late"}
    batches = (
        [latest_update, {"row_no": 9}],
        [
            stale_update,
            latest_update,
            {"row_no": 1, "stockist_code": "new", "be_id_1": "a"},
        ],
    )
    start = partial(
        follow_mapping_updates,
        watch_inbox(spark, str(inbox), MASTER.schema),
        sales,
        warehouse,
    )
    run_with_restarts(start, MAPPING.name, MASTER, batches)
    assert collect_by_key(
        get_credited_totals_table(warehouse).read(), "be_emp_id", "row_count", "amount"
    ) == {
        "a": (2, Decimal("13.3333")),
        "b": (2, Decimal("6.6667")),
        "boss": (2, 20),
        None: (1, 10),
    }


def test_mapping_update_rewrites_one_bucket_and_other_writers_preserve_bucketing(
    spark, inbox, warehouse
):
    mapping_table = warehouse.stored(MAPPING)
    codes = [f"S{i}" for i in range(40)]
    mapping_table.replace(
        table(
            MAPPING, *[{"stockist_code": code, "be_emp_id_1": "old"} for code in codes]
        )
    )
    start = partial(
        follow_mapping_updates,
        watch_inbox(spark, str(inbox), MASTER.schema),
        table(SALES),
        warehouse,
    )
    start().awaitTermination()
    mapping_table.append(
        table(MAPPING, {"stockist_code": "\xa0S7 ", "be_emp_id_1": "padded"})
    )
    files_before = set(mapping_table.read().inputFiles())

    update = {"row_no": 1, "stockist_code": "S7", "be_id_1": "new"}
    pq.write_table(make_arrow_table(MASTER, [update]), inbox / "update.parquet")
    start().awaitTermination()
    mapping = warehouse.read(MAPPING)
    assert (
        len(files_before) > 10
        and len(
            {
                Path(path).parent.name
                for path in files_before ^ set(mapping.inputFiles())
            }
        )
        == 1
    )
    assert mapping.columns == MAPPING.schema.names
    assert collect_multiset(mapping, "stockist_code", "be_emp_id_1") == Counter(
        (c, "new" if c == "S7" else "old") for c in codes
    )
