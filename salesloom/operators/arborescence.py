"""Find the reporting lines that connect every employee to the root, as a minimum-cost spanning arborescence.

Uses the algorithm of Chu and Liu (1965) and Edmonds (1967), contracting all cycles at once. In each iteration, every
*group* of employees (supernode) selects its cheapest outgoing edge. Groups whose selected edges lead to the root are
merged into it. Each cycle is contracted into one group, and each of its outgoing edges has its cost reduced by that of
the selected edge it would replace. An iteration therefore processes only groups still disconnected from the root, and
the iteration count follows the cycle nesting depth. Every step is a join or an aggregation, and no group's members or
edges are collected into a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.operators.hierarchy import (
    build_hierarchy,
    find_chain_ends_and_cycles,
    validate_reporting_lines,
    choose_managers,
    extract_manager_links,
)
from salesloom.operators.keyed import first_per_key, skew_safe_join, project
from salesloom.sources.scratch import materialize

EDGE_COLUMNS = ["emp_id", "manager_emp_id"]
# Evidence sources for a reporting line, strongest first. An edge's cost is the index of its source.
EVIDENCE_SOURCES = ("kept", "sheet", "mapping", "stored", "default")


def find_candidate_managers(
    employees: DataFrame, sheet: DataFrame, mapping: DataFrame, root_id: str
) -> DataFrame:
    """Return every candidate manager for each employee, with its evidence source (``basis``) and ``cost``.

    The manager from ``choose_managers`` has basis ``kept`` and zero cost. In increasing cost, the other candidates come
    from the target sheet, the mapping, the stored manager and finally the root, which is the fallback for everyone.
    """
    chosen_managers = choose_managers(
        employees,
        validate_reporting_lines(build_hierarchy(sheet, mapping, root_id), employees),
        root_id,
    )
    source_edges = (
        extract_manager_links(sheet, mapping)
        .select(*EDGE_COLUMNS, "basis")
        .distinct()
        .join(employees, "emp_id", "left_semi")
    )
    candidates = (
        project(
            chosen_managers, "emp_id", manager_emp_id="new_manager", basis=F.lit("kept")
        )
        .union(source_edges)
        .union(project(employees, *EDGE_COLUMNS, basis=F.lit("stored")))
        .union(
            project(
                employees,
                "emp_id",
                manager_emp_id=F.lit(root_id),
                basis=F.lit("default"),
            )
        )
    )
    return candidates.withColumn(
        "cost",
        (F.array_position(F.lit(list(EVIDENCE_SOURCES)), F.col("basis")) - 1).cast(
            "int"
        ),
    )


def find_min_cost_hierarchy(candidates: DataFrame, root_id: str) -> DataFrame:
    """Select one candidate (``emp_id``, ``manager_emp_id``, ``cost``) per non-root employee, minimizing total cost.

    Ignores self-loops, edges with a null cost and edges to non-root employees without candidates. Ties are broken by
    id, so the result is deterministic. Raises ``ValueError`` if an employee has no path to the root.
    """
    candidate_edges = materialize(
        candidates.filter(F.col("emp_id") != root_id), "candidate-links"
    )
    groups = project(candidate_edges, group="emp_id").distinct()
    valid_edges = candidate_edges.filter(
        "cost IS NOT NULL AND manager_emp_id != emp_id"
    )
    unique_edges = first_per_key(
        valid_edges, EDGE_COLUMNS, F.struct("cost", F.struct(*candidate_edges.columns))
    )
    edges = project(
        unique_edges,
        *EDGE_COLUMNS,
        group="emp_id",
        onto="manager_emp_id",
        extra=F.col("cost") + F.lit(0).cast("long"),
    )
    non_root_edges = skew_safe_join(
        edges, project(groups, onto="group"), ["onto"], "left_semi"
    )
    edges = non_root_edges.union(edges.filter(F.col("onto") == root_id))
    iterations = []

    while not groups.isEmpty():
        edges = materialize(edges, "open-links")
        sort_key = F.struct(
            "extra", (F.col("onto") != root_id).alias("is_unsettled"), *EDGE_COLUMNS
        )
        min_edges = materialize(first_per_key(edges, ["group"], sort_key), "picks")
        if disconnected := groups.join(min_edges, "group", "left_anti").first():
            raise ValueError(
                f"no candidate links lead from {disconnected.group} to {root_id}"
            )
        iterations.append((edges, min_edges))
        cyclic_groups = materialize(_find_cyclic_groups(min_edges), "cut-off")
        edges = _contract_cycles(edges, cyclic_groups, root_id)
        groups = project(cyclic_groups, group="merged").distinct()

    # Expand each cycle, keeping all its edges except the one replaced by an outgoing edge from a later iteration.
    selected_edges = candidate_edges.select(*EDGE_COLUMNS).limit(0)
    for edges, min_edges in reversed(iterations):
        replacement_edges = edges.join(selected_edges, EDGE_COLUMNS, "left_semi")
        selected_edges = materialize(
            selected_edges.union(
                min_edges.join(replacement_edges, "group", "left_anti").select(
                    *EDGE_COLUMNS
                )
            ),
            "chosen-links",
        )
    return unique_edges.join(selected_edges, EDGE_COLUMNS, "left_semi").select(
        *candidates.columns
    )


def _find_cyclic_groups(min_edges: DataFrame) -> DataFrame:
    """Return each ``group`` leading into a cycle, with its contracted id (``merged``) and cost reduction (``paid``)."""
    chain_ends = find_chain_ends_and_cycles(
        project(min_edges, emp_id="group", manager_emp_id="onto")
    ).filter("status = 'cycle'")
    return min_edges.join(
        chain_ends.withColumnRenamed("emp_id", "group"), "group"
    ).selectExpr(
        "group",
        "if(on_cycle, end_emp_id, group) AS merged",
        "if(on_cycle, extra, 0) AS paid",
    )


def _contract_cycles(
    edges: DataFrame, cyclic_groups: DataFrame, root_id: str
) -> DataFrame:
    with_source = skew_safe_join(edges, cyclic_groups, ["group"])
    with_target = skew_safe_join(
        with_source,
        project(cyclic_groups, onto="group", merged_onto="merged"),
        ["onto"],
        "left",
    )
    target_group = F.coalesce("merged_onto", F.lit(root_id))
    return project(
        with_target,
        *EDGE_COLUMNS,
        group="merged",
        onto=target_group,
        extra=F.expr("extra - paid"),
    ).filter("group != onto")
