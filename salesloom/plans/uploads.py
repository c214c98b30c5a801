"""Plans for loading sales and for detecting and rolling back bad uploads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.fiscal import PERIOD_COLUMNS
from salesloom.functions.money import AMOUNT_SUM_TYPE, total
from salesloom.jobs import sales as jobs
from salesloom.jobs.imports import import_sales
from salesloom.operators import uploads
from salesloom.operators.attribution import PARTS_PER_SALE, canonicalize_products
from salesloom.operators.keyed import summarize
from salesloom.plans.defaults import ADMIN, FISCAL_YEAR, UPLOAD_TIME
from salesloom.schemas import CLUBBING, REPORT_ROWS, SALES, WORKBOOKS
from salesloom.sources.extracts import write_csv
from salesloom.sources.scratch import materialize
from salesloom.sources.warehouse import Warehouse, read_tables
from salesloom.sources.workbooks import repartition_workbooks
from salesloom.sql import offer_shares, offer_teams, offer_uploads
from salesloom.tuning import limit_task_size

# Pre-aggregate sales by stockist and then by employee, so only the aggregates fan out in the hierarchy join.
TEAM_UPLOADS_SQL = f"""
    WITH sold AS (
        SELECT stockist_code, left(string(uploaded_at), 16) AS upload_group_id, period_year, period_month,
               count(*) AS lines, coalesce(sum(amount), 0) AS amount
        FROM primary_sales GROUP BY ALL
    ), personal AS (
        SELECT emp_id, upload_group_id, period_year, period_month,
               sum(lines * shares) AS credited_rows, sum(amount * parts) AS amount_parts
        FROM sold JOIN stockist_shares ON sold.stockist_code <=> stockist_shares.stockist_code GROUP BY ALL
    ), teams AS (
        SELECT leader.emp_id, upload_group_id, period_year, period_month, sum(credited_rows) AS team_rows,
               CAST(round(sum(amount_parts) / {PARTS_PER_SALE}, 4) AS DECIMAL(28, 4)) AS team_amount
        FROM employees leader
        JOIN LATERAL downline(leader.emp_id) member
        JOIN personal ON personal.emp_id = member.emp_id
        GROUP BY ALL
    )
    SELECT t.*, u.row_count AS upload_rows, u.total_amount AS upload_amount, u.uploaded_by
    FROM teams t JOIN get_uploaded_files() u
        ON u.upload_group_id <=> t.upload_group_id
        AND u.period_year <=> t.period_year AND u.period_month <=> t.period_month
"""


def import_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export sales to CSV, import the extract into a new warehouse and return the imported rows."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()
    extract_path = f"{sandbox.path}/extracts/{SALES.name}"
    write_csv(source.read(SALES), extract_path, SALES.columns)
    return import_sales(sandbox, extract_path).read()


def upload_sales_reports(
    spark: SparkSession, data_dir: str, uploaded_by: str = ADMIN
) -> DataFrame:
    """Upload the raw reports and return the resulting sales totals by period and brand."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(SALES)
    previous_max_id = sandbox.table(SALES).version().last_id
    table = jobs.upload_reports(
        sandbox, source.read(REPORT_ROWS), uploaded_by, UPLOAD_TIME
    )
    return summarize(
        canonicalize_products(table.read(), source.read(CLUBBING)),
        [*PERIOD_COLUMNS, "brand"],
        row_count=F.count("*"),
        added_rows=F.count_if(F.col("id") > previous_max_id),
        quantity=_sum("quantity"),
        amount=_sum("amount"),
    )


def upload_for_selected_period(
    spark: SparkSession, data_dir: str, uploaded_by: str = ADMIN
) -> DataFrame:
    """Upload the sales workbooks and return the inserted rows. The period comes from the file name, or else the bill dates."""
    source = Warehouse(spark, data_dir)
    workbooks_df = uploads.with_named_period(
        repartition_workbooks(source.read(WORKBOOKS).filter("folder = 'sales'"))
    )
    return jobs.upload_workbooks(
        source.sandbox(SALES), workbooks_df, uploaded_by, UPLOAD_TIME
    )


def reload_sales_period(
    spark: SparkSession, data_dir: str, year: int = FISCAL_YEAR, month: int = 1
) -> DataFrame:
    """Reload one month from the raw reports and return the resulting sales totals by period."""
    source = Warehouse(spark, data_dir)
    table = jobs.reload_periods(
        source.sandbox(SALES),
        source.read(REPORT_ROWS),
        [(year, month)],
        ADMIN,
        UPLOAD_TIME,
    )
    sales_df = table.read()
    totals_df = summarize(
        sales_df,
        PERIOD_COLUMNS,
        row_count=F.count("*"),
        stockists=F.count_distinct("stockist_code"),
        quantity=_sum("quantity"),
        amount=_sum("amount"),
    )
    # The distinct count makes each task keep an aggregation buffer for every stockist and period in its input.
    with limit_task_size(spark, sales_df.count()):
        return materialize(totals_df, "period-totals")


def list_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upload batches in the sales table, newest first."""
    return uploads.upload_batches(*read_tables(spark, data_dir, SALES))


def sql_team_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each upload added to each team's sales, asked in SQL through downline() and get_uploaded_files()."""
    for register in (offer_teams, offer_uploads, offer_shares):
        register(Warehouse(spark, data_dir))
    return spark.sql(TEAM_UPLOADS_SQL)


def delete_upload_batch(
    spark: SparkSession, data_dir: str, upload_group_id: str | None = None
) -> DataFrame:
    """Delete an upload batch (the largest by default) and summarize the deleted and remaining rows by period."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox(SALES)
    original_df = source.read(SALES)
    if upload_group_id := upload_group_id or uploads.largest_upload(original_df):
        jobs.delete_upload(sandbox, upload_group_id)
    is_kept = F.col("kept")
    return summarize(
        _union_with_kept_flag(original_df, sandbox.read(SALES)),
        PERIOD_COLUMNS,
        upload_group_id=F.lit(upload_group_id).cast("string"),
        deleted_rows=F.count_if(~is_kept) - F.count_if(is_kept),
        remaining_rows=F.count_if(is_kept),
        remaining_amount=_sum("amount", is_kept),
    )


def duplicate_upload_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload batches that mostly duplicate earlier ones."""
    return uploads.duplicate_loads(*read_tables(spark, data_dir, SALES))


def remove_reuploaded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate re-uploaded sales and summarize the kept and removed rows by period."""
    deduplicated_table, removed_table = jobs.remove_reuploads(
        Warehouse(spark, data_dir).sandbox(SALES)
    )
    is_kept = F.col("kept")
    return summarize(
        _union_with_kept_flag(removed_table.read(), deduplicated_table.read()),
        PERIOD_COLUMNS,
        kept_rows=F.count_if(is_kept),
        removed_rows=F.count_if(~is_kept),
        kept_amount=_sum("amount", is_kept),
        removed_amount=_sum("amount", ~is_kept),
    )


def misfiled_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upload batches whose period does not match their bill dates."""
    return uploads.misfiled_periods(*read_tables(spark, data_dir, SALES))


def _union_with_kept_flag(other_df: DataFrame, kept: DataFrame) -> DataFrame:
    return other_df.selectExpr(*PERIOD_COLUMNS, "amount", "false AS kept").union(
        kept.selectExpr(*PERIOD_COLUMNS, "amount", "true")
    )


def _sum(column: str, where: Column | None = None) -> Column:
    return total(column, where).cast(AMOUNT_SUM_TYPE)
