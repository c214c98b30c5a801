"""End-to-end CLI tests covering the monthly warehouse workflow."""

import os
import shutil
from datetime import date
from pathlib import Path

import pytest

from salesloom.cli import main
from salesloom.functions.fiscal import MONTH_NAMES
from salesloom.operators.sheets import (
    MASTER_HEADINGS,
    TARGET_HEADINGS,
    TARGET_SHEET_NAME,
)
from salesloom.plans.catalog import QUERIES
from salesloom.plans.definitions import load_sql_definition
from salesloom.schemas import EMPLOYEES, MAPPING, SALES, SchemaError
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming.sales import get_watch_list_table
from tests.support import (
    SALES_HEADER,
    assert_same_rows,
    connect_duckdb,
    collect_by_key,
    sheet_xml,
    make_workbook,
)


@pytest.fixture
def run(warehouse, configure):
    # The CLI sets its own session time zone; this restores the test time zone on teardown.
    configure({"spark.sql.session.timeZone": "UTC"})
    return lambda *args: main(["--warehouse", warehouse.path, *map(str, args)])


@pytest.fixture
def files(tmp_path):
    master_row = {"stockist_code": "S1", "be_id_1": "rep"}
    target_row = {
        "hq_code": "H",
        "hq": "North",
        "emp_id_1": "rep",
        "emp_id_2": "VACANT",
        "manager_emp_id": "boss",
    }
    month_headings = [
        f"{name} {kind} TGT" for name in MONTH_NAMES for kind in ("VAL", "UNIT")
    ]
    target_sheet = sheet_xml(
        ["Plan"],
        [*TARGET_HEADINGS.values(), *month_headings],
        [*map(target_row.get, TARGET_HEADINGS), 0.004, 10],
    )
    sales_sheet = sheet_xml(
        SALES_HEADER,
        [date(2026, 4, 5), "S1", "P", 1, 100],
        [date(2026, 4, 6), "S2", "P", 1, 300],
    )
    contents = {
        "employees.csv": b"emp_id,manager_emp_id\nboss,\nrep,boss\n",
        "clubbing.csv": b"raw_product_code,canonical_brand\nP,Alpha\n",
        "master.xlsx": make_workbook(
            {
                "Master": sheet_xml(
                    MASTER_HEADINGS.values(), map(master_row.get, MASTER_HEADINGS)
                )
            }
        ),
        "plan.xlsx": make_workbook({TARGET_SHEET_NAME: target_sheet}),
        "april.xlsx": make_workbook({"Sales": sales_sheet}),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    return tmp_path


def test_ingests_files_and_publishes_dashboard(spark, warehouse, run, files, capsys):
    run("import-csv", "--table", "employees", "--path", files / "employees.csv")
    run("import-csv", "--table", "product_clubbing", "--path", files / "clubbing.csv")
    run("refresh-mapping", "--workbook", files / "master.xlsx")
    run("refresh-targets", "--year", 2026, "--workbook", files / "plan.xlsx")

    run("audit", "--workbooks", files / "april.xlsx", "--output", files / "audit")
    assert "75.0" in capsys.readouterr().out

    run(
        "upload",
        "--workbooks",
        files / "april.xlsx",
        "--by",
        "boss",
        "--at",
        "2026-05-03T14:07:30",
    )
    run("publish", "--output", files / "site", "--year", 2026, "--month", 1)
    dashboard = Warehouse(spark, str(files / "site")).derived("dashboard").read()
    assert collect_by_key(dashboard, "emp_id", "month_sales", "month_target") == {
        "rep": (100, 200),
        "boss": (100, 400),
    }

    run(
        "query",
        "downline",
        "--root",
        "boss",
        "--save-to",
        files / "team",
        "--format",
        "json",
    )
    assert collect_by_key(spark.read.json(str(files / "team")), "emp_id", "depth") == {
        "boss": 0,
        "rep": 1,
    }

    run("delete-upload", "--minute", "2026-05-03 14:07")
    assert warehouse.read(SALES).isEmpty()


def test_refresh_mapping_rejects_workbook_with_missing_columns(run, files):
    with pytest.raises(SchemaError, match="missing_columns"):
        run("refresh-mapping", "--workbook", files / "april.xlsx")


def test_refresh_mapping_keeps_latest_row_across_master_workbooks(
    warehouse, run, tmp_path
):
    (tmp_path / "masters").mkdir()
    for age, (name, codes) in enumerate(
        {"a newer": ["S3", "S2"], "b older": ["S1", "S2"]}.items()
    ):
        rows = [
            map({"stockist_code": code, "be_id_1": name}.get, MASTER_HEADINGS)
            for code in codes
        ]
        path = tmp_path / "masters" / f"{name}.xlsx"
        path.write_bytes(
            make_workbook({"Master": sheet_xml(MASTER_HEADINGS.values(), *rows)})
        )
        os.utime(path, (10**9, 10**9 - age))
    run("refresh-mapping", "--workbook", tmp_path / "masters")
    mapping = collect_by_key(
        warehouse.read(MAPPING), "id", "stockist_code", "be_emp_id_1"
    )
    assert sorted(mapping.values()) == [
        ("S1", "b older"),
        ("S2", "a newer"),
        ("S3", "a newer"),
    ]


@pytest.fixture
def stocked(awkward_dir, warehouse):
    shutil.copytree(awkward_dir, warehouse.path)
    return warehouse


@pytest.mark.parametrize(
    ("command", "spec", "definition"),
    [
        ("apply-edits", EMPLOYEES, "upsert_employees"),
        ("repair-staffing", MAPPING, "apply_no_rep_repairs"),
    ],
)
def test_job_matches_preview_query_without_modifying_input_file(
    stocked, run, command, spec, definition
):
    original_bytes = Path(stocked.path, f"{spec.name}.parquet").read_bytes()
    run(command)
    expected = (
        connect_duckdb(stocked.path)
        .sql(load_sql_definition(definition))
        .to_arrow_table()
    )
    assert_same_rows(stocked.read(spec).toArrow(), expected)
    assert Path(stocked.path, f"{spec.name}.parquet").read_bytes() == original_bytes


def test_queries_reflect_job_writes(spark, stocked, run):
    run("repair-mapping")
    assert QUERIES["unmapped_sales"](spark, stocked.path).isEmpty()
    run("remove-reuploads")
    assert QUERIES["duplicate_upload_batches"](spark, stocked.path).isEmpty()


def test_unused_folders_lists_only_unreferenced_partitions(stocked, run, capsys):
    run(
        "reload",
        "--year",
        2026,
        "--months",
        1,
        2,
        "--by",
        "admin",
        "--at",
        "2027-01-07",
    )
    run("unused-folders", "--table", SALES.name)
    unused = capsys.readouterr().out.split()
    assert [folder.rpartition("/")[2] for folder in unused] == [
        "period_month=1",
        "period_month=2",
    ]
    assert not [
        path
        for path in stocked.read(SALES).inputFiles()
        for folder in unused
        if f"{folder}/" in path
    ]


def test_watch_processes_available_files(stocked, run, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{stocked.path}/{SALES.name}.parquet", tmp_path / "inbox")
    run("watch", "--job", "unmapped", "--inbox", tmp_path / "inbox")
    expected = (
        connect_duckdb(stocked.path)
        .sql(load_sql_definition("stream_unmapped_stockists"))
        .to_arrow_table()
    )
    assert_same_rows(
        get_watch_list_table(stocked).read().drop("first_id", "bucket").toArrow(),
        expected,
    )


def test_import_validation_and_lookup_commands(warehouse, run, files, capsys):
    (files / "sent").mkdir()
    (files / "sent" / "north.csv").write_text("stockist_code,amount\nS1,5\nS1,5\n")
    run("refresh-mapping", "--workbook", files / "master.xlsx")
    run(
        "import-delivery",
        "--path",
        files / "sent",
        "--by",
        "E2",
        "--at",
        "2027-01-07T09:00",
    )
    run("store-for-lookup", "--store", files / "store", "--buckets", 2)

    def run_and_capture(*args):
        run(*args)
        return capsys.readouterr().out

    assert "10.0000" in run_and_capture(
        "look-up", "--store", files / "store", "--by", "stockist", "--code", "S1"
    )
    assert "2027-01-07 09:00" in run_and_capture(
        "sql", "--statement", "SELECT upload_group_id FROM get_uploaded_files()"
    )
    assert SALES.name not in run_and_capture("check-keys", "--output", files / "keys")
    assert TARGET_SHEET_NAME in run_and_capture(
        "catalog-sheets", "--workbooks", files, "--output", files / "catalogue"
    )
