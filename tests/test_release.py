from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest

from salesloom.jobs.release import RELEASE_TABLES, Uploads, run_release
from salesloom.jobs.sales import REJECTED_REPORT_ROWS
from salesloom.plans.defaults import UPLOAD_TIME
from salesloom.plans.definitions import load_sql_definition
from salesloom.schemas import (
    CLUBBING,
    EDIT_LOG,
    EMPLOYEES,
    MASTER,
    REPORT_ROWS,
    SALES,
    TARGET_SHEET,
    SchemaError,
)
from salesloom.sources.warehouse import Warehouse, read_tables
from tests.support import assert_same_rows, collect_multiset, connect_duckdb


@pytest.fixture
def uploads(spark, awkward_dir):
    return Uploads(
        *read_tables(spark, awkward_dir, EDIT_LOG, MASTER, TARGET_SHEET, REPORT_ROWS),
        2026,
        [(2026, 1)],
    )


def query_totals_after_each_swap(source, updated):
    """Yield expected team totals and deltas by replacing one table at a time and rerunning the reference SQL."""
    connection = duckdb.connect()
    totals_by_key = defaultdict(lambda: [(0, 0)] * 5)
    for spec in (*RELEASE_TABLES, CLUBBING):
        connection.register(spec.name, source.read(spec).toArrow())
    for step, spec in enumerate([None, *RELEASE_TABLES]):
        if spec:
            connection.register(spec.name, updated.read(spec).toArrow())
        for *key, sales_sixths, target in connection.sql(
            load_sql_definition("team_sales_and_targets")
        ).fetchall():
            totals_by_key[tuple(key)][step] = sales_sixths, target
    for key, step_totals in totals_by_key.items():
        s, t = zip(*step_totals, strict=True)
        sales = [
            Decimal(sales_sixths) / 6
            for sales_sixths in (s[0], s[1] - s[0], s[2] - s[1], s[4] - s[3], s[4])
        ]
        unrounded = [*sales, *map(Decimal, (t[0], t[1] - t[0], t[3] - t[2], t[4]))]
        yield *key, *(
            value.quantize(Decimal("0.0001"), ROUND_HALF_UP) for value in unrounded
        )


def test_interrupted_release_publishes_nothing_and_retry_reconciles_all_changes(
    spark, awkward_dir, uploads, stop_before
):
    source = Warehouse(spark, awkward_dir)
    updated = source.sandbox(*RELEASE_TABLES)
    output = source.sandbox()
    stop_before(SALES.name)
    with pytest.raises(InterruptedError):
        run_release(updated, uploads, output, "E2", UPLOAD_TIME)
    assert not output.derived("team_figures").exists()

    team_metrics = run_release(updated, uploads, output, "E2", UPLOAD_TIME).read()
    assert collect_multiset(team_metrics) == Counter(
        query_totals_after_each_swap(source, updated)
    )
    assert [updated.stored(spec).version().number for spec in RELEASE_TABLES] == [2] * 4
    expected_employees = (
        connect_duckdb(awkward_dir)
        .sql(load_sql_definition("upsert_employees"))
        .to_arrow_table()
    )
    assert_same_rows(updated.read(EMPLOYEES).toArrow(), expected_employees)
    for quarantine_table in ("employees_rejected_edits", REJECTED_REPORT_ROWS):
        assert updated.derived(quarantine_table).version().number == 1


def test_release_fails_before_writing_when_upload_is_missing_column(warehouse, uploads):
    invalid_uploads = uploads._replace(report_rows=uploads.report_rows.drop("cells"))
    with pytest.raises(SchemaError, match="cells"):
        run_release(warehouse, invalid_uploads, warehouse, "E2", UPLOAD_TIME)
    assert not any(map(warehouse.has, RELEASE_TABLES))
