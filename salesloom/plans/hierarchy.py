"""Queries for the reporting hierarchy and its consistency with territories and the mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.money import SHARE_SUM_TYPE, to_currency, null_to_zero, total
from salesloom.jobs.employees import apply_reporting_lines, repair_reporting_lines
from salesloom.operators import hierarchy, teams, territories
from salesloom.operators.arborescence import find_candidate_managers
from salesloom.operators.attribution import attribute_measures, from_parts_rounded
from salesloom.operators.keyed import project
from salesloom.parallel import run_concurrently
from salesloom.plans.defaults import TOP_MANAGER
from salesloom.schemas import EMPLOYEES, MAPPING, SALES, TARGET_SHEET, TARGETS
from salesloom.sources.scratch import output_folder, save_parquet
from salesloom.sources.warehouse import Warehouse, read_tables


def build_hierarchy(
    spark: SparkSession,
    data_dir: str,
    top: str = TOP_MANAGER,
    output: str | None = None,
) -> DataFrame:
    """Derive reporting lines from the target sheet and the mapping, and write them to Parquet."""
    reporting_lines = hierarchy.build_hierarchy(
        *read_tables(spark, data_dir, TARGET_SHEET, MAPPING), top
    )
    return save_parquet(
        reporting_lines, f"{output_folder(spark, output, 'hierarchy')}/reporting_lines"
    )


def apply_hierarchy(
    spark: SparkSession, data_dir: str, top: str = TOP_MANAGER
) -> DataFrame:
    """Compare each employee's manager and chain status before and after merging the derived reporting lines."""
    target_sheet, mapping, employees = read_tables(
        spark, data_dir, TARGET_SHEET, MAPPING, EMPLOYEES
    )
    sandbox = Warehouse(spark, data_dir).sandbox(EMPLOYEES)
    assignments = apply_reporting_lines(
        sandbox, hierarchy.build_hierarchy(target_sheet, mapping, top), top
    )

    def get_chain_status(employees_df: DataFrame, suffix: str) -> DataFrame:
        columns = {
            f"manager_{suffix}": "manager_emp_id",
            f"status_{suffix}": "status",
            f"links_{suffix}": "links",
        }
        return project(
            employees_df.join(hierarchy.find_chain_ends(employees_df, top), "emp_id"),
            "emp_id",
            **columns,
        )

    updated_employees = sandbox.read(EMPLOYEES)
    before, after = run_concurrently(
        spark,
        lambda: get_chain_status(employees, "before"),
        lambda: get_chain_status(updated_employees, "after"),
    )
    comparison = assignments.join(before, "emp_id").join(after, "emp_id")
    health_columns = [
        f"{name}_{suffix}"
        for suffix in ("before", "after")
        for name in ("status", "links")
    ]
    return comparison.select(
        "emp_id", "manager_before", "manager_after", "basis", *health_columns
    )


def repair_hierarchy(
    spark: SparkSession, data_dir: str, top: str = TOP_MANAGER
) -> DataFrame:
    """Return each employee's manager after breaking all reporting cycles, minimizing the cost of overridden evidence."""
    candidates = find_candidate_managers(
        *read_tables(spark, data_dir, EMPLOYEES, TARGET_SHEET, MAPPING), top
    )
    reporting_lines = repair_reporting_lines(
        Warehouse(spark, data_dir).sandbox(EMPLOYEES), candidates, top
    )
    (total_cost,) = reporting_lines.agg(total("cost")).first()
    return reporting_lines.fillna({"basis": "top", "cost": 0}).select(
        *(
            "emp_id",
            F.col("first_choice").alias("derived_manager"),
            "manager_emp_id",
            "basis",
            "cost",
            "links",
        ),
        F.lit(total_cost).cast("long").alias("total_cost"),
    )


def team_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each employee's team to Parquet as a position range, then sum sales and targets over each range."""
    employees, sales, mapping, targets = read_tables(
        spark, data_dir, EMPLOYEES, SALES, MAPPING, TARGETS
    )
    sorted_ranges = teams.team_ranges(employees).orderBy("position")
    ranges = save_parquet(
        sorted_ranges, f"{output_folder(spark, output, 'teams')}/team_ranges"
    )
    target_values = targets.select("emp_id", "val_target_per_be")
    measures = attribute_measures(sales, mapping, []).unionByName(
        target_values, allowMissingColumns=True
    )
    return project(
        ranges.join(
            teams.sum_over_team_ranges(
                measures, ranges, ["amount", "val_target_per_be"]
            ),
            "emp_id",
            "left",
        ),
        *ranges.columns,
        team_sales=from_parts_rounded(null_to_zero("amount")),
        team_target=to_currency(null_to_zero("val_target_per_be").cast(SHARE_SUM_TYPE)),
    )


def hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transitive closure of the reporting hierarchy, with depths."""
    return hierarchy.build_hierarchy_closure(
        hierarchy.management_chains(*read_tables(spark, data_dir, EMPLOYEES))
    )


def downline(spark: SparkSession, data_dir: str, root: str = TOP_MANAGER) -> DataFrame:
    """Return all employees in the subtree rooted at ``root``, with depths."""
    return hierarchy.get_downline(*read_tables(spark, data_dir, EMPLOYEES), root)


def hierarchy_health(
    spark: SparkSession, data_dir: str, top: str = TOP_MANAGER
) -> DataFrame:
    """Check whether each employee's management chain reaches ``top``, and report where it breaks if not."""
    return hierarchy.check_hierarchy_health(
        *read_tables(spark, data_dir, EMPLOYEES), top
    )


def mapping_chain_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapping rows whose managers are not in their reps' management chains."""
    mapping, employees = read_tables(spark, data_dir, MAPPING, EMPLOYEES)
    return territories.find_hierarchy_conflicts(
        mapping, hierarchy.management_chains(employees)
    )


def multi_rep_hqs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find territories with more than one rep."""
    return territories.multi_rep_hqs(*read_tables(spark, data_dir, EMPLOYEES))


def multi_rep_hq_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rep combinations in the mapping for territories with more than one rep."""
    return territories.multi_rep_hq_mappings(
        *read_tables(spark, data_dir, EMPLOYEES, MAPPING)
    )


def shared_territory_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reps that are connected through shared stockists."""
    return territories.find_shared_territory_groups(
        *read_tables(spark, data_dir, MAPPING)
    )


def search_hq_names(
    spark: SparkSession, data_dir: str, text: str = "mald"
) -> DataFrame:
    """Return all codes and name variants of the territories whose name contains ``text``."""
    return territories.search_hqs(_read_hq_tables(spark, data_dir), text)


def hq_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group territory codes that are connected through shared names."""
    return territories.find_hq_identity_groups(_read_hq_tables(spark, data_dir))


def _read_hq_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    specs = (TARGETS, EMPLOYEES, MAPPING)
    return {
        spec.name: df
        for spec, df in zip(specs, read_tables(spark, data_dir, *specs), strict=True)
    }
