"""Merge derived reporting lines into the employees table and repair the hierarchy so every employee reaches the root."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators.arborescence import find_min_cost_hierarchy
from salesloom.operators.hierarchy import (
    find_chain_ends,
    validate_reporting_lines,
    choose_managers,
)
from salesloom.operators.keyed import first_per_key, skew_safe_join, project
from salesloom.schemas import EMPLOYEES
from salesloom.sources.scratch import materialize
from salesloom.sources.stored import StoredTable
from salesloom.sources.warehouse import Warehouse

UNAPPLIED_LINES = "unapplied_reporting_lines"
OVERRULED_LINES = "overruled_reporting_lines"


def apply_reporting_lines(
    warehouse: Warehouse, lines: DataFrame, root_id: str
) -> DataFrame:
    """Update managers by applying ``choose_managers`` to the lines from ``build_hierarchy``, and return the assignments.

    No employees are added or removed, and no other column changes. Lines that reference an unknown employee are written
    to ``unapplied_reporting_lines``. The employees table is updated last and atomically, and only if a manager changed.
    """
    table = warehouse.table(EMPLOYEES)
    employees = table.read()
    validated = materialize(
        validate_reporting_lines(lines, employees), "reporting-lines"
    )
    warehouse.derived(UNAPPLIED_LINES).replace(validated.filter("problem IS NOT NULL"))
    assignments = materialize(
        choose_managers(employees, validated, root_id), "managers"
    )
    _set_managers(table, assignments)
    return assignments


def repair_reporting_lines(
    warehouse: Warehouse, candidates: DataFrame, root_id: str
) -> DataFrame:
    """Store the minimum-cost hierarchy built from the candidate edges (``emp_id``, ``manager_emp_id``, ``cost``).

    Returns each employee's selected edge, their individually cheapest manager (``first_choice``) and their depth in the
    stored hierarchy (``links``). Edges that override the first choice are appended to ``overruled_reporting_lines``.
    The root need not be an employee. If any employee cannot reach it, nothing changes. The employees table is updated
    last and atomically.
    """
    table = warehouse.table(EMPLOYEES)
    emp_ids = table.read().select("emp_id")
    # The left join keeps employees without candidates, so they are detected as unreachable.
    edges = materialize(emp_ids.join(candidates, "emp_id", "left"), "offers")
    selected = emp_ids.join(find_min_cost_hierarchy(edges, root_id), "emp_id", "left")
    valid_edges = edges.filter(
        (F.col("emp_id") != root_id)
        & F.expr("manager_emp_id != emp_id AND cost IS NOT NULL")
    )
    cheapest = first_per_key(
        valid_edges, ["emp_id"], F.struct("cost", "manager_emp_id")
    )
    lines = selected.join(
        project(cheapest, "emp_id", first_choice="manager_emp_id", first_cost="cost"),
        "emp_id",
        "left",
    )
    first_choice = F.expr("if(first_cost < cost, first_choice, manager_emp_id)")
    lines = materialize(
        lines.withColumn("first_choice", first_choice), "repaired-lines"
    )

    overruled = lines.filter("first_cost < cost").selectExpr(
        "emp_id",
        "first_choice AS overruled_manager",
        "manager_emp_id",
        "cost - first_cost AS added_cost",
    )
    overruled_table = warehouse.derived(OVERRULED_LINES, schema=overruled.schema)
    overruled_table.append(
        skew_safe_join(
            overruled, overruled_table.read(), overruled.columns, "left_anti"
        )
    )
    _set_managers(table, project(lines, "emp_id", new_manager="manager_emp_id"))

    root_df = warehouse.spark.range(0, 1, numPartitions=1).select(
        F.lit(root_id).alias("emp_id")
    )
    stored = (
        table.read()
        .filter(F.col("emp_id") != root_id)
        .unionByName(root_df, allowMissingColumns=True)
    )
    chain_ends = find_chain_ends(stored, root_id)
    if disconnected := chain_ends.filter("status != 'connected'").first():
        raise RuntimeError(
            f"as stored, {disconnected.emp_id} does not reach {root_id}: {disconnected.status}"
        )
    return lines.drop("first_cost").join(chain_ends.select("emp_id", "links"), "emp_id")


def _set_managers(table: StoredTable, assignments: DataFrame) -> None:
    merged = table.read().join(assignments, "emp_id")
    if not merged.filter("NOT manager_emp_id <=> new_manager").isEmpty():
        table.replace(merged.withColumn("manager_emp_id", F.col("new_manager")))
