"""Queries for allocating targets and auditing the stored targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.fiscal import target_fiscal_year
from salesloom.functions.money import SHARE_SUM_TYPE, total
from salesloom.jobs import targets as jobs
from salesloom.operators import allocation, target_audit
from salesloom.operators.hierarchy import scope_to_downline
from salesloom.operators.keyed import project, summarize
from salesloom.plans.defaults import FISCAL_YEAR, TOP_MANAGER
from salesloom.schemas import EMPLOYEES, TARGET_SHEET, TARGETS, WORKBOOKS
from salesloom.sources.scratch import output_folder
from salesloom.sources.warehouse import Warehouse, read_tables
from salesloom.sources.workbooks import repartition_workbooks


def rebuild_targets(
    spark: SparkSession,
    data_dir: str,
    year: int = FISCAL_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Rebuild monthly targets per employee from the target sheet and export them with a run summary."""
    source = Warehouse(spark, data_dir)
    target_sheet = source.read_as_found(TARGET_SHEET)
    employees = source.read(EMPLOYEES)
    return jobs.rebuild_targets(
        target_sheet, employees, year, output_folder(spark, output, "targets")
    )


def rebuild_targets_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the target rebuild counters to JSON and read them back."""
    target_sheet, employees = read_tables(spark, data_dir, TARGET_SHEET, EMPLOYEES)
    unplanned_hqs = allocation.hqs_without_targets(employees, target_sheet)
    return jobs.write_counters(
        target_sheet, unplanned_hqs, output_folder(spark, output, "targets")
    )


def unpivot_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide target sheet to one row per sheet row and month, before allocation to employees."""
    monthly_targets = allocation.unpivot_months(
        allocation.classify_slots(*read_tables(spark, data_dir, TARGET_SHEET))
    )
    return monthly_targets.select(
        "row_no",
        "hq_code",
        "brand",
        "product_code",
        "month_num",
        "month_name",
        "val_target",
        "unit_target",
    )


def classify_target_staffing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reps, vacancies and allocation divisor for each target row."""
    staffing = allocation.classify_slots(*read_tables(spark, data_dir, TARGET_SHEET))
    count_columns = ("declared", "listed", "vacant", "no_of_be")
    return project(
        staffing,
        "row_no",
        "hq_code",
        *count_columns,
        emp_ids=F.array_join("filled", ", "),
    )


def round_target_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each slot's monthly targets to whole units and four-decimal values, preserving monthly and annual totals."""
    source = Warehouse(spark, data_dir)
    return jobs.store_rounded_shares(
        source.sandbox(), source.read_as_found(TARGET_SHEET)
    ).read()


def vacancy_targets(
    spark: SparkSession, data_dir: str, year: int = FISCAL_YEAR
) -> DataFrame:
    """Return the monthly targets allocated to managers for vacant rep slots."""
    targets = allocation.allocate_targets(
        *read_tables(spark, data_dir, TARGET_SHEET, EMPLOYEES), year
    )
    return allocation.with_unrounded_shares(targets.filter("is_vacancy"))


def slot_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find territories that list more reps than their declared headcount."""
    return allocation.find_slot_mismatches(*read_tables(spark, data_dir, TARGET_SHEET))


def hqs_without_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the staffed territories missing from the target sheet to JSON and read them back."""
    target_sheet, employees = read_tables(spark, data_dir, TARGET_SHEET, EMPLOYEES)
    return jobs.write_unplanned_hqs(
        target_sheet, employees, output_folder(spark, output, "targets")
    )


def target_allocation_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each territory's target into rep, manager and unallocated amounts."""
    return allocation.compute_allocation_balance(
        *read_tables(spark, data_dir, TARGET_SHEET)
    )


def ingest_target_workbooks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the regional planning workbooks as monthly rows."""
    workbooks = Warehouse(spark, data_dir).read(WORKBOOKS).filter("folder = 'targets'")
    return jobs.ingest_target_drafts(
        repartition_workbooks(workbooks), output_folder(spark, output, "target-drafts")
    )


def rebuild_targets_from_workbooks(
    spark: SparkSession,
    data_dir: str,
    year: int = FISCAL_YEAR,
    output: str | None = None,
) -> DataFrame:
    """Rebuild monthly targets per employee from the planning workbooks, listing rejected files with reasons."""
    workbooks, employees = read_tables(spark, data_dir, WORKBOOKS, EMPLOYEES)
    target_workbooks = repartition_workbooks(workbooks.filter("folder = 'targets'"))
    return jobs.allocate_workbooks(
        target_workbooks, employees, year, output_folder(spark, output, "targets")
    )


def refresh_targets(
    spark: SparkSession, data_dir: str, year: int = FISCAL_YEAR
) -> DataFrame:
    """Compare each employee's annual target before and after overwriting the fiscal year from the target sheet."""
    source = Warehouse(spark, data_dir)
    target_sheet = source.read_as_found(TARGET_SHEET)
    employees = source.read(EMPLOYEES)
    targets_before = source.read(TARGETS)
    targets_after = jobs.refresh_targets(
        source.sandbox(TARGETS), target_sheet, employees, year
    ).read()
    combined_targets = targets_before.withColumn("is_new", F.lit(False)).union(
        targets_after.withColumn("is_new", F.lit(True))
    )
    is_new = F.col("is_new")
    return summarize(
        combined_targets.withColumn("fiscal_year", target_fiscal_year()),
        ["emp_id", "fiscal_year"],
        rows_before=F.count_if(~is_new),
        rows_after=F.count_if(is_new),
        value_before=total("val_target_per_be", ~is_new).cast(SHARE_SUM_TYPE),
        value_after=total("val_target_per_be", is_new).cast(SHARE_SUM_TYPE),
    )


def target_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the stored value targets in three ways to detect double counting."""
    return target_audit.target_totals(*read_tables(spark, data_dir, TARGETS))


def target_reconciliation(
    spark: SparkSession, data_dir: str, root: str = TOP_MANAGER
) -> DataFrame:
    """Reconcile the company target with the portion allocated to a manager's team."""
    return target_audit.reconcile_targets(
        *read_tables(spark, data_dir, TARGETS, EMPLOYEES), root
    )


def target_holder_audit(
    spark: SparkSession, data_dir: str, root: str = TOP_MANAGER
) -> DataFrame:
    """Find target holders who are outside a manager's team or missing from the employees table."""
    return target_audit.audit_target_holders(
        *read_tables(spark, data_dir, TARGETS, EMPLOYEES), root
    )


def downline_targets(
    spark: SparkSession, data_dir: str, root: str = TOP_MANAGER
) -> DataFrame:
    """Return the stored target rows for a manager's team."""
    return scope_to_downline(*read_tables(spark, data_dir, TARGETS, EMPLOYEES), root)
