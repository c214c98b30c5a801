from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salesloom.jobs import sales as jobs
from salesloom.operators.attribution import build_rep_code_crosswalk
from salesloom.schemas import SALES
from tests.support import (
    SALES_HEADER,
    collect_multiset,
    collect_by_key,
    make_report,
    count_rows_read,
    parse_timestamp,
    table,
)

NOON = parse_timestamp("2027-01-07 12:00")


def make_sale(month: int | None, upload_time: str | None, amount: int = 1) -> dict:
    uploaded_at = upload_time and parse_timestamp(f"2026-06-01 {upload_time}")
    return {
        "period_year": 2026,
        "period_month": month,
        "amount": amount,
        "uploaded_at": uploaded_at,
    }


@pytest.fixture
def stocked(warehouse):
    lines = [
        make_sale(1, "10:00:05"),
        make_sale(2, "10:00:59"),
        make_sale(2, "10:01:00", 2),
        make_sale(None, None),
    ]
    warehouse.stored(SALES).replace(table(SALES, *lines))
    return warehouse


@pytest.fixture(scope="module")
def rows():
    lines = [
        [date(2026, 4, 5), "S", "P", 1, 40],
        [date(2026, 6, 5), "S", "P", 1, 60],
        ["Total", None, None, 2, 100],
    ]
    return make_report(SALES_HEADER, *lines).union(make_report(["Notes"], name="other"))


@pytest.mark.parametrize("stopped_at", [jobs.REJECTED_REPORT_ROWS, SALES.name])
def test_upload_is_idempotent_after_interruption(
    stocked, rows, stop_before, stopped_at
):
    stop_before(stopped_at)
    with pytest.raises(InterruptedError):
        jobs.upload_reports(stocked, rows, "admin", NOON)
    for _ in range(2):
        sales = jobs.upload_reports(stocked, rows, "admin", NOON).read()
    appended = sales.filter("uploaded_by = 'admin'")
    assert collect_by_key(appended, "period_month", "amount", "uploaded_at") == {
        1: (40, NOON),
        3: (60, NOON),
    }
    assert len(collect_by_key(sales, "id", "amount")) == 6
    quarantine = stocked.derived(jobs.REJECTED_REPORT_ROWS).read()
    assert collect_by_key(quarantine, "file_name", "reject_reason") == {
        "report.xlsx": "bad_date",
        "other": "no_header",
    }


def test_reload_overwrites_requested_periods_and_clears_those_without_rows(
    stocked, rows, stop_before
):
    stop_before(SALES.name)
    with pytest.raises(InterruptedError):
        jobs.reload_periods(stocked, rows, [(2026, 1), (2026, 2)], "admin", NOON)
    assert stocked.read(SALES).count() == 4
    for _ in range(2):
        sales = jobs.reload_periods(
            stocked, rows, [(2026, 1), (2026, 2)], "admin", NOON
        ).read()
        assert collect_by_key(sales, "period_month", "amount") == {1: 40, None: 1}


def test_delete_by_upload_minute_removes_rows_from_all_periods(stocked, stop_before):
    stop_before(SALES.name)
    with pytest.raises(InterruptedError):
        jobs.delete_upload(stocked, "2026-06-01 10:00")
    sales = jobs.delete_upload(stocked, "2026-06-01 10:00")
    assert collect_by_key(sales.read(), "period_month", "amount") == {2: 2, None: 1}
    files = Path(sales.path).rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in files) == 2
    assert sales.version() == jobs.delete_upload(stocked, "2026-06-01 10:00").version()


@pytest.mark.parametrize("stopped_at", [jobs.REMOVED_SALES, SALES.name])
def test_only_duplicates_from_later_upload_minutes_move_to_removed_sales(
    warehouse, stop_before, stopped_at
):
    lines = [
        make_sale(1, "10:00:01"),
        make_sale(1, "10:00:59"),
        make_sale(1, "10:01:00"),
        make_sale(1, None),
        make_sale(1, "10:02:00", 2),
    ]
    warehouse.stored(SALES).replace(table(SALES, *lines))
    stop_before(stopped_at)
    with pytest.raises(InterruptedError):
        jobs.remove_reuploads(warehouse)
    for _ in range(2):
        deduplicated, removed = jobs.remove_reuploads(warehouse)
        assert collect_multiset(deduplicated.read(), "id") == Counter(
            [(1,), (2,), (4,), (5,)]
        )
        assert collect_multiset(removed.read(), "id") == Counter([(3,)])


def test_remove_reuploads_scans_sales_twice(warehouse, tmp_path):
    unique_sales = [make_sale(1, "10:00:00", amount) for amount in range(1_000)]
    warehouse.stored(SALES).replace(
        table(SALES, make_sale(2, "10:00:00"), make_sale(2, "10:01:00"), *unique_sales)
    )
    assert (
        2_000
        <= count_rows_read(lambda: jobs.remove_reuploads(warehouse), tmp_path / "log")
        < 2_100
    )
    assert collect_multiset(warehouse.derived(jobs.REMOVED_SALES).read(), "id") == {
        (2,): 1
    }
    assert warehouse.read(SALES).count() == 1_001


def test_deduplication_is_null_safe_distinguishes_empty_strings_and_allows_shared_ids(
    warehouse, as_if_large
):
    original, reupload = (
        {"id": 1, "uploaded_at": parse_timestamp(f"2026-06-01 {time}")}
        for time in ("10:00", "10:01")
    )
    retained_rows = [original, original, reupload | {"id": 2, "mr_name": ""}, {"id": 1}]
    warehouse.stored(SALES).replace(table(SALES, *retained_rows, reupload, reupload))
    deduplicated, removed = jobs.remove_reuploads(warehouse)
    assert collect_multiset(deduplicated.read()) == collect_multiset(
        table(SALES, *retained_rows)
    )
    assert collect_multiset(removed.read(), *SALES.columns) == collect_multiset(
        table(SALES, reupload, reupload)
    )


@pytest.mark.parametrize(
    "lines", [[], [make_sale(1, None), make_sale(1, None), make_sale(1, "10:00:00")]]
)
def test_sales_without_reuploads_are_not_rewritten(warehouse, lines):
    warehouse.stored(SALES).replace(table(SALES, *lines))
    deduplicated, removed = jobs.remove_reuploads(warehouse)
    assert deduplicated.version().number == 1 and removed.read().isEmpty()
