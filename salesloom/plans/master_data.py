"""Queries for importing, upserting and validating master data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.jobs.edits import apply_edit_log
from salesloom.jobs.imports import import_master
from salesloom.operators import quality
from salesloom.operators.keyed import summarize
from salesloom.parallel import run_concurrently
from salesloom.schemas import CLUBBING, EDIT_LOG, EMPLOYEES, MAPPING, TARGETS, TableSpec
from salesloom.sources.extracts import write_csv
from salesloom.sources.scratch import output_folder, save_parquet
from salesloom.sources.warehouse import Warehouse, read_tables

MASTER_TABLES = (EMPLOYEES, MAPPING, CLUBBING, TARGETS)


def import_master_csvs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the master tables to a new warehouse via CSV extracts and profile the imported columns."""
    source = Warehouse(spark, data_dir)
    sandbox = source.sandbox()

    def migrate_table(spec: TableSpec) -> tuple[str, DataFrame]:
        extract_path = f"{sandbox.path}/extracts/{spec.name}"
        write_csv(
            source.read(spec),
            extract_path,
            [name for name in spec.columns if name not in ("id", *spec.defaults)],
        )
        return spec.name, import_master(sandbox, spec, extract_path).read()

    return quality.profile_columns(
        dict(
            run_concurrently(
                spark, *[partial(migrate_table, spec) for spec in MASTER_TABLES]
            )
        )
    )


def upsert_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the edit log to the employees table and return the result."""
    source = Warehouse(spark, data_dir)
    return apply_edit_log(
        source.sandbox(EMPLOYEES), EMPLOYEES, source.read(EDIT_LOG)
    ).read()


def constraint_violations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the rows that violate an integrity rule to Parquet and count them by rule and value."""
    violations = quality.check_master_data(
        *read_tables(spark, data_dir, EMPLOYEES, MAPPING, EDIT_LOG)
    )
    saved_violations = save_parquet(
        violations, f"{output_folder(spark, output, 'rules')}/offending_rows"
    )
    return summarize(saved_violations, ["rule", "value"], row_count=F.count("*"))
