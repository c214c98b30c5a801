"""Queries for mapping coverage gaps and mapping repairs based on the master sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.fiscal import period_sort_order
from salesloom.jobs import mapping as jobs
from salesloom.operators import coverage, master, names, reports
from salesloom.schemas import (
    MAPPING,
    MAPPING_COLUMNS,
    MASTER,
    MASTER_WORKBOOKS,
    REPORT_ROWS,
    SALES,
)
from salesloom.sources.extracts import write_csv
from salesloom.sources.scratch import checkpoint, output_folder
from salesloom.sources.warehouse import Warehouse, read_tables
from salesloom.sources.workbooks import repartition_workbooks


def coverage_gap_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize mapped and unmapped warehouse sales by month and year."""
    return coverage.compute_coverage_gap(
        *read_tables(spark, data_dir, SALES, MAPPING)
    ).orderBy(period_sort_order())


def missing_stockists_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmapped stockists for each month."""
    return coverage.find_unmapped_by_month(
        *read_tables(spark, data_dir, SALES, MAPPING)
    )


def missing_stockist_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank unmapped stockists by sales in descending order."""
    return coverage.rank_unmapped_stockists(
        coverage.find_unmapped_in_sales(*read_tables(spark, data_dir, SALES, MAPPING))
    )


def unmapped_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual sales lines whose stockist has no mapping row."""
    return coverage.filter_unmapped(*read_tables(spark, data_dir, SALES, MAPPING))


def master_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each unmapped stockist in the master sheet and return its matching row, if any."""
    sales, mapping, master_sheet = read_tables(spark, data_dir, SALES, MAPPING, MASTER)
    return master.master_lookup(
        coverage.filter_unmapped(
            sales.select("stockist_code").distinct(), mapping
        ).distinct(),
        master_sheet,
    )


def suggest_missing_mappings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest a mapping row for each unmapped stockist and export the suggestions as CSV for review."""
    sales, mapping, master_sheet = read_tables(spark, data_dir, SALES, MAPPING, MASTER)
    suggestions = checkpoint(
        master.suggest_mappings(
            coverage.find_unmapped_in_sales(sales, mapping), master_sheet
        )
    )
    write_csv(
        suggestions,
        f"{output_folder(spark, output, 'repair')}/proposed_mappings",
        MAPPING_COLUMNS,
    )
    return suggestions


def append_missing_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the monthly coverage gap and unattributed sales before and after appending suggested mappings."""
    sales, mapping_before, master_sheet = read_tables(
        spark, data_dir, SALES, MAPPING, MASTER
    )
    mapping_after = jobs.repair_missing_mappings(
        Warehouse(spark, data_dir).sandbox(MAPPING), sales, master_sheet
    ).read()
    return coverage.compare_mapping_coverage(sales, mapping_before, mapping_after)


def refresh_stockist_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the mapping from the master sheet and return the resulting table."""
    source = Warehouse(spark, data_dir)
    table = jobs.refresh_mapping(source.sandbox(MAPPING), source.read_as_found(MASTER))
    return table.read().withColumnRenamed("id", "master_row_no")


def ingest_master_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all offices' master workbooks into one mapping, keeping the last row per stockist."""
    source = Warehouse(spark, data_dir)
    return jobs.ingest_masters(
        source.sandbox(), repartition_workbooks(source.read(MASTER_WORKBOOKS))
    ).read()


def no_rep_stockists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockists that have a mapping row with no rep assigned."""
    return coverage.no_rep_stockists(*read_tables(spark, data_dir, MAPPING))


def no_rep_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales register lines for stockists without a rep, with subtotals."""
    report_rows, mapping = read_tables(spark, data_dir, REPORT_ROWS, MAPPING)
    summary = coverage.summarize_no_rep_sales(
        reports.extract_report_lines(report_rows, reports.REGISTER_PROFILE), mapping
    )
    return summary.orderBy(
        *period_sort_order(),
        F.isnull("stockist_code"),
        F.desc("amount"),
        "stockist_code",
    )


def active_no_rep_stockists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stockists with no rep and positive net reported sales, sorted by net amount descending."""
    report_rows, mapping = read_tables(spark, data_dir, REPORT_ROWS, MAPPING)
    active_stockists = coverage.active_no_rep_stockists(
        reports.extract_report_lines(report_rows, reports.UNDATED_REGISTER_PROFILE),
        mapping,
    )
    return active_stockists.orderBy(F.desc("net_amount"), "stockist_code")


def repair_no_rep_stockists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest staffing for active stockists without a rep and export unresolved ones for manual assignment."""
    unassigned_stockists = active_no_rep_stockists(spark, data_dir)
    staffing = checkpoint(
        master.suggest_staffing(
            unassigned_stockists, *read_tables(spark, data_dir, MASTER)
        )
    )
    write_csv(
        staffing.filter("basis = 'unresolved'"),
        f"{output_folder(spark, output, 'repair')}/unresolved_stockists",
        unassigned_stockists.columns,
        order_by=[F.desc("net_amount"), "stockist_code"],
    )
    return staffing


def apply_no_rep_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the suggested staffing and return the mapping, with one row for each stockist that was assigned a rep."""
    source = Warehouse(spark, data_dir)
    staffing = master.suggest_staffing(
        active_no_rep_stockists(spark, data_dir), source.read(MASTER)
    )
    return jobs.apply_staffing(source.sandbox(MAPPING), staffing).read()


def hq_assignment_patterns(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the first ``count`` employee combinations per territory in the master sheet."""
    return master.find_assignment_patterns(*read_tables(spark, data_dir, MASTER), count)


def mapping_master_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect drift between the mapping and the master sheet."""
    return master.detect_mapping_drift(*read_tables(spark, data_dir, MAPPING, MASTER))


def similar_stockist_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate stockists by name similarity."""
    return names.find_similar_stockists(*read_tables(spark, data_dir, MASTER))
