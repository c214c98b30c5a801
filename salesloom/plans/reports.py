"""Queries for parsing raw sales reports and workbooks and auditing them before upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.jobs.reports import (
    audit_reports,
    audit_workbooks,
    land_reports,
    write_cells,
)
from salesloom.operators import coverage, reports
from salesloom.schemas import MAPPING, REPORT_ROWS, WORKBOOKS
from salesloom.sources.scratch import output_folder
from salesloom.sources.warehouse import read_tables
from salesloom.sources.workbooks import repartition_workbooks


def scan_workbook_cells(
    spark: SparkSession,
    data_dir: str,
    sheet_name: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract typed cells from the active or named sheet of each workbook."""
    workbooks = repartition_workbooks(*read_tables(spark, data_dir, WORKBOOKS))
    return write_cells(workbooks, output_folder(spark, output, "cells"), sheet_name)


def report_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header row and column positions of each report."""
    return reports.detect_report_layouts(*read_tables(spark, data_dir, REPORT_ROWS))


def normalize_sales_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse each row below a report header into a typed line or a rejection reason."""
    landed_reports = land_reports(
        *read_tables(spark, data_dir, REPORT_ROWS),
        output_folder(spark, output, "reports"),
    )
    data_rows = landed_reports.parsed.filter(
        F.col("status").isin(*reports.LINE_STATUSES)
    )
    return data_rows.select("file_name", "row_no", "status", *reports.LINE_COLUMNS)


def report_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingestion status of each report file and its rows."""
    return reports.build_ingest_audit(
        reports.parse_reports(*read_tables(spark, data_dir, REPORT_ROWS))
    )


def workbook_gap_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the incoming sales workbooks for unmapped sales."""
    workbooks, mapping = read_tables(spark, data_dir, WORKBOOKS, MAPPING)
    return audit_workbooks(
        repartition_workbooks(workbooks.filter("folder = 'sales'")),
        mapping,
        output_folder(spark, output, "audit"),
    )


def report_coverage_gap(
    spark: SparkSession,
    data_dir: str,
    profile: str = "standard",
    output: str | None = None,
) -> DataFrame:
    """Audit the raw reports for unmapped sales using the given report profile."""
    report_rows, mapping = read_tables(spark, data_dir, REPORT_ROWS, MAPPING)
    return audit_reports(
        report_rows,
        mapping,
        output_folder(spark, output, "audit"),
        reports.PROFILES[profile],
    )


def monthly_report_gap_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the raw reports for unmapped sales, parsing them as monthly files."""
    return report_coverage_gap(spark, data_dir, "monthly", output)


def multi_month_report_gap_audit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Audit the raw reports with the fixed multi-month layout for unmapped sales."""
    return report_coverage_gap(spark, data_dir, "multi-month", output)


def report_missing_stockists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stockists to map before uploading the reports, ranked by sales in descending order."""
    report_rows, mapping = read_tables(spark, data_dir, REPORT_ROWS, MAPPING)
    return coverage.rank_unmapped_stockists(
        coverage.find_unmapped_in_reports(
            reports.extract_report_lines(report_rows), mapping
        )
    )


def missing_stockist_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months with sales for each unmapped stockist in the raw reports."""
    report_rows, mapping = read_tables(spark, data_dir, REPORT_ROWS, MAPPING)
    return coverage.build_unmapped_timeline(
        reports.extract_report_lines(report_rows), mapping
    )
