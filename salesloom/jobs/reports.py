"""Land raw sales reports and audit them against the mapping before upload."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.fiscal import period_sort_order
from salesloom.operators import coverage, reports
from salesloom.operators.reports import STANDARD_PROFILE, ReportProfile
from salesloom.operators.sheets import extract_sheet_cells
from salesloom.parallel import run_concurrently
from salesloom.sources.extracts import write_csv
from salesloom.sources.scratch import save_parquet
from salesloom.sources.workbooks import read_sheets
from salesloom.tuning import limit_task_size, use_concurrent_writers

# Approximate memory footprint of a sheet row with all its cells, relative to a sales row.
SHEET_ROW_WEIGHT = 5


@dataclass(frozen=True)
class LandedReports:
    """Parsed reports in storage: ``part=lines`` holds the typed lines and ``part=quarantine`` the rejected rows."""

    parsed: DataFrame

    @property
    def lines(self) -> DataFrame:
        return reports.get_accepted_lines(self.parsed.filter("part = 'lines'"))

    @property
    def quarantine(self) -> DataFrame:
        return reports.get_rejected_rows(self.parsed.filter("part = 'quarantine'"))


def land_reports(
    rows: DataFrame, output_dir: str, profile: ReportProfile = STANDARD_PROFILE
) -> LandedReports:
    """Parse sheet rows once and write accepted lines, quarantined rows and headings as partitions of ``output_dir/rows``.

    The task count scales with the input, even when there are too many layouts to broadcast and rows are sorted by file.
    """
    part = (
        F.when(reports.is_rejected(), "quarantine")
        .when(F.col("status") == "heading", "headings")
        .otherwise("lines")
    )
    with limit_task_size(
        rows.sparkSession, rows.count() * SHEET_ROW_WEIGHT
    ), use_concurrent_writers(rows.sparkSession):
        parsed = reports.parse_reports(rows, profile).withColumn("part", part)
        return LandedReports(
            save_parquet(parsed, f"{output_dir}/rows", partition_by=["part"])
        )


def audit_reports(
    rows: DataFrame,
    mapping: DataFrame,
    output_dir: str,
    profile: ReportProfile = STANDARD_PROFILE,
    failures: DataFrame | None = None,
) -> DataFrame:
    """Audit sheet rows against the mapping and return the coverage gap per period.

    Writes to ``output_dir``: ``rows`` (the landed rows), ``files`` (outcome and line counts per file, including upstream
    failures), ``missing_stockists`` (CSV, by descending amount) and ``gap``.
    """
    landed = land_reports(rows, output_dir, profile)
    file_audit = reports.build_ingest_audit(landed.parsed)
    if failures is not None:
        file_audit = file_audit.unionByName(
            failures.withColumnRenamed("problem", "outcome"), allowMissingColumns=True
        )
    unmapped = coverage.find_unmapped_in_reports(landed.lines, mapping)
    export_columns = [name for name in unmapped.columns if name != "first_seen"]
    gap, *_ = run_concurrently(
        rows.sparkSession,
        lambda: save_parquet(
            coverage.compute_report_gap(landed.lines, mapping).orderBy(
                period_sort_order()
            ),
            f"{output_dir}/gap",
        ),
        lambda: save_parquet(file_audit, f"{output_dir}/files"),
        lambda: write_csv(
            unmapped,
            f"{output_dir}/missing_stockists",
            export_columns,
            [F.desc("total_amount"), "first_seen"],
        ),
    )
    return gap


def audit_workbooks(
    files: DataFrame,
    mapping: DataFrame,
    output_dir: str,
    profile: ReportProfile = STANDARD_PROFILE,
) -> DataFrame:
    """Run ``audit_reports`` on the active sheet of each workbook, e.g. as loaded by ``read_workbook_files``."""
    sheets = read_sheets(files)
    return audit_reports(sheets.rows, mapping, output_dir, profile, sheets.failures)


def write_cells(
    files: DataFrame, output_dir: str, sheet_name: str | None = None
) -> DataFrame:
    """Write the workbooks' typed cells to ``output_dir/cells`` and return them."""
    return save_parquet(
        extract_sheet_cells(*read_sheets(files, sheet_name)), f"{output_dir}/cells"
    )
