from collections import Counter
from random import Random

import pytest

from salesloom.operators import hierarchy
from salesloom.schemas import MAPPING, TARGET_SHEET
from tests.support import collect_multiset, collect_by_key, org, table


def walk_manager_chain(
    managers: dict, start: str, root: str | None = None
) -> list[str]:
    path = [start]
    while (
        path[-1] != root
        and managers[path[-1]] in managers
        and managers[path[-1]] not in path
    ):
        path.append(managers[path[-1]])
    return path


def expected_chain_end(managers: dict, start: str, root: str) -> tuple:
    path = walk_manager_chain(managers, start, root)
    next_manager = managers[path[-1]]
    if path[-1] != root and next_manager in path:
        return "cycle", min(path[path.index(next_manager) :]), None
    status = (
        "connected"
        if path[-1] == root
        else "no_manager" if next_manager is None else "missing_manager"
    )
    return status, path[-1], len(path) - 1


def make_random_hierarchy(seed: int) -> dict:
    rng = Random(seed)
    emp_ids = [f"E{i}" for i in range(60)]
    return {emp_id: rng.choice([*emp_ids, None, "GONE"]) for emp_id in emp_ids}


def make_cycle_with_long_tail() -> dict:
    """Build a chain leading into a cycle. The smallest IDs are on the chain and must not be reported as cycle IDs."""
    tail = {f"A{i:03}": f"A{i + 1:03}" for i in range(150)} | {"A150": "C40"}
    return tail | {f"C{i}": f"C{(i + 1) % 70}" for i in range(70)}


def make_linear_hierarchy() -> dict:
    return {f"E{i}": f"E{i - 1}" for i in range(1, 130)}


ORGS = [
    make_random_hierarchy(1),
    make_random_hierarchy(2),
    make_cycle_with_long_tail(),
    make_linear_hierarchy(),
    {},
]


@pytest.mark.parametrize("managers", ORGS)
def test_closure_matches_naive_traversal(managers):
    expected = [
        (root, emp_id, depth)
        for emp_id in managers
        for depth, root in enumerate(walk_manager_chain(managers, emp_id))
    ]
    assert collect_multiset(
        hierarchy.build_hierarchy_closure(hierarchy.management_chains(org(**managers)))
    ) == Counter(expected)


@pytest.mark.parametrize("managers", ORGS)
def test_chain_ends_match_naive_traversal(managers):
    chain_ends = collect_by_key(
        hierarchy.find_chain_ends(org(**managers), "E1"),
        "emp_id",
        "status",
        "end_emp_id",
        "links",
    )
    assert chain_ends == {
        emp_id: expected_chain_end(managers, emp_id, "E1") for emp_id in managers
    }


@pytest.mark.parametrize(
    ("root", "team"),
    [("A", {"A": 0, "B": 1, "leaf": 2}), ("leaf", {"leaf": 0}), ("no employee", {})],
)
def test_downline_handles_cyclic_leaf_and_unknown_roots(root, team):
    employees = org(A="B", B="A", leaf="B", orphan="no employee")
    assert (
        collect_by_key(hierarchy.get_downline(employees, root), "emp_id", "depth")
        == team
    )


def test_build_hierarchy_prefers_sheet_over_mapping_and_defaults_to_root():
    sheet = table(
        TARGET_SHEET,
        {"emp_id_1": "rep", "manager_emp_id": "only on a subtotal row"},
        {
            "hq_code": "H",
            "emp_id_1": " rep",
            "emp_id_2": "vacant",
            "emp_id_3": "asm",
            "manager_emp_id": "asm",
        },
        {"hq_code": "H", "emp_id_1": "rep", "emp_id_2": "asm", "manager_emp_id": "zm"},
    )
    mapping = table(
        MAPPING, {"asm_emp_id": "asm", "rsm_emp_id": "rsm", "vp_emp_id": "top"}
    )
    reporting_lines = hierarchy.build_hierarchy(sheet, mapping, "top")
    assert collect_by_key(
        reporting_lines, "emp_id", "manager_emp_id", "basis", "candidates"
    ) == {
        "rep": ("asm", "sheet", 2),
        "asm": ("zm", "sheet", 2),
        "rsm": ("top", "mapping", 1),
        "zm": ("top", "default", 0),
        "top": (None, "top", 0),
    }
