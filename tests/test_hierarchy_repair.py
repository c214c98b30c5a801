from collections import Counter
from itertools import product
from random import Random

import pytest

from salesloom.jobs.employees import OVERRULED_LINES, repair_reporting_lines
from salesloom.operators.arborescence import (
    EVIDENCE_SOURCES,
    find_candidate_managers,
    find_min_cost_hierarchy,
)
from salesloom.plans.definitions import load_sql_definition
from salesloom.plans.hierarchy import repair_hierarchy
from salesloom.schemas import EMPLOYEES, MAPPING, TARGET_SHEET
from tests.support import (
    collect_multiset,
    connect_duckdb,
    make_df,
    collect_by_key,
    org,
    table,
)


def make_candidate_edges(*edges):
    return make_df(
        **dict(
            zip(
                ("emp_id", "manager_emp_id", "cost"),
                zip(*edges, strict=True),
                strict=True,
            )
        )
    )


def distance_to_root(managers, emp_id, root="top"):
    for distance in range(len(managers) + 1):
        if emp_id == root:
            return distance
        emp_id = managers.get(emp_id)
    return None


def brute_force_min_cost(edges):
    """Return the minimum cost of a valid hierarchy by trying every assignment of managers."""
    edges_per_employee = [
        [edge for edge in edges if edge[0] == emp_id]
        for emp_id in {edge[0] for edge in edges}
    ]
    costs = []
    for assignment in product(*edges_per_employee):
        managers = {emp_id: manager for emp_id, manager, _ in assignment}
        if all(distance_to_root(managers, emp_id) for emp_id in managers):
            costs.append(sum(cost for *_, cost in assignment))
    return min(costs)


def test_min_cost_hierarchy_matches_brute_force_on_random_graphs():
    rng, graphs = Random(0), []
    for graph_id in range(80):
        emp_ids = [f"{graph_id}-{n}" for n in range(5)]
        edges = [
            (emp_id, "top", rng.randint(4, 12))
            for emp_id in emp_ids
            if rng.random() < 0.6
        ]
        edges += [
            (emp_id, manager, rng.randint(-1, 5))
            for emp_id in emp_ids
            for manager in rng.sample(emp_ids, 3)
        ]
        graphs.append(
            edges + list(zip(emp_ids, ["top", *emp_ids], [9] * 5, strict=False))
        )
    invalid_edges = [
        ("0-1", "nobody", -9),
        ("0-1", None, -9),
        ("0-1", "top", None),
        ("top", "0-1", -9),
        (None, "top", 0),
    ]
    selected_edges = collect_by_key(
        find_min_cost_hierarchy(
            make_candidate_edges(*sum(graphs, invalid_edges)), "top"
        ),
        "emp_id",
        "manager_emp_id",
        "cost",
    )
    assert len(selected_edges) == 400
    for edges in graphs:
        tree = {emp_id: selected_edges[emp_id] for emp_id, _, _ in edges}
        assert all((emp_id, *edge) in edges for emp_id, edge in tree.items())
        assert all(
            distance_to_root({emp_id: edge[0] for emp_id, edge in tree.items()}, emp_id)
            for emp_id in tree
        )
        assert sum(cost for _, cost in tree.values()) == brute_force_min_cost(edges)


def test_rejects_cycle_disconnected_from_root_without_writing(warehouse):
    warehouse.stored(EMPLOYEES).replace(org(a="b", b="a", c="a"))
    with pytest.raises(ValueError, match="from a to top"):
        repair_reporting_lines(
            warehouse,
            make_candidate_edges(("a", "b", 0), ("b", "a", 0), ("c", "top", 0)),
            "top",
        )
    assert warehouse.stored(EMPLOYEES).version().number == 1


def test_retried_repair_breaks_cycle_at_min_cost_and_records_override_once(
    warehouse, stop_before
):
    # The sheet has a cycle between a and b, plus a second candidate manager for b. The root is not an employee.
    employees = org(a=None, b=None, c="gone", d="a")
    sheet = [
        {"hq_code": "H", "emp_id_1": e, "manager_emp_id": m}
        for e, m in ("ab", "ba", "bc", "xa")
    ]
    mapping = table(MAPPING, {"asm_emp_id": "a", "zm_emp_id": "c"})
    candidates = find_candidate_managers(
        employees, table(TARGET_SHEET, *sheet), mapping, "top"
    )
    warehouse.stored(EMPLOYEES).replace(employees)
    stop_before(EMPLOYEES.name)
    with pytest.raises(InterruptedError):
        repair_reporting_lines(warehouse, candidates, "top")
    reporting_lines = repair_reporting_lines(warehouse, candidates, "top")
    assert collect_by_key(
        reporting_lines,
        "emp_id",
        "first_choice",
        "manager_emp_id",
        "basis",
        "cost",
        "links",
    ) == {
        "a": ("b", "b", "kept", 0, 3),
        "b": ("a", "c", "sheet", 1, 2),
        "c": ("top", "top", "kept", 0, 1),
        "d": ("a", "a", "kept", 0, 4),
    }
    assert collect_multiset(warehouse.read(EMPLOYEES)) == collect_multiset(
        org(a="b", b="c", c="top", d="a")
    )
    assert collect_multiset(warehouse.derived(OVERRULED_LINES).read()) == Counter(
        [("b", "a", "c", 1)]
    )


def test_repair_reassigns_only_employees_disconnected_by_cycles(spark, awkward_dir):
    derived = (
        connect_duckdb(awkward_dir)
        .sql(load_sql_definition("apply_hierarchy"))
        .to_arrow_table()
        .to_pylist()
    )
    repaired = {
        row.emp_id: row for row in repair_hierarchy(spark, awkward_dir).collect()
    }
    managers = {emp_id: row.manager_emp_id for emp_id, row in repaired.items()}
    assert len(repaired) == len(derived)
    for derived_row in derived:
        row = repaired[derived_row["emp_id"]]
        assert row.derived_manager == derived_row[
            "manager_after"
        ] and row.links == distance_to_root(managers, row.emp_id, "E1")
        assert (
            row.manager_emp_id == row.derived_manager
            or derived_row["status_after"] == "cycle"
        )
        assert row.basis == (
            "top" if row.emp_id == "E1" else EVIDENCE_SOURCES[row.cost]
        )
        assert row.total_cost == sum(employee.cost for employee in repaired.values())
