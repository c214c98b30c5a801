from collections import Counter
from decimal import Decimal
from random import Random

import pytest

from salesloom.operators.hierarchy import build_hierarchy_closure, management_chains
from salesloom.operators.teams import scope_to_team, team_ranges, sum_over_team_ranges
from salesloom.sources.scratch import materialize
from tests.support import collect_multiset, make_df, collect_by_key, org
from tests.test_hierarchy import (
    make_cycle_with_long_tail,
    make_random_hierarchy,
    walk_manager_chain,
)

MANAGERS = (
    make_random_hierarchy(1)
    | make_cycle_with_long_tail()
    | {"self": "self", "é": "self", "Z": "self"}
)
MANAGERS |= {f"R{i}": "E7" for i in range(150)}


@pytest.fixture(scope="module")
def ranges():
    return materialize(team_ranges(org(**MANAGERS)), "ranges")


def test_team_ranges_match_hierarchy_closure(ranges):
    spans = collect_by_key(ranges, "emp_id", "position", "team_first", "team_last")
    pairs = [
        (root, e)
        for root, (_, first, last) in spans.items()
        for e in spans
        if first <= spans[e][0] <= last
    ]
    assert Counter(pairs) == collect_multiset(
        build_hierarchy_closure(management_chains(org(**MANAGERS))),
        "root_emp_id",
        "emp_id",
    )


def test_positions_match_preorder_traversal(ranges):
    def is_root(emp_id):
        chain = walk_manager_chain(MANAGERS, emp_id)
        return MANAGERS[emp_id] not in MANAGERS or MANAGERS[chain[-1]] == emp_id == min(
            chain
        )

    def walk_preorder(emp_id, root, depth):
        yield emp_id, root, depth
        for child in sorted(
            e for e, manager in MANAGERS.items() if manager == emp_id and not is_root(e)
        ):
            yield from walk_preorder(child, root, depth + 1)

    expected = [
        entry
        for root in sorted(filter(is_root, MANAGERS))
        for entry in walk_preorder(root, root, 0)
    ]
    assert collect_by_key(ranges, "position", "emp_id", "head_emp_id", "depth") == dict(
        enumerate(expected, start=1)
    )


def test_grouped_sums_are_exact_and_omit_teams_without_data(ranges, as_if_large):
    rng = Random(0)
    values = [
        None,
        Decimal("0.00000001"),
        Decimal("-0.00000001"),
        Decimal("9999999999.99999999"),
    ]
    emp_ids = [*MANAGERS, None, "GONE"]
    rows = [
        (rng.choice(emp_ids), rng.choice([1, 1, 2, None]), rng.choice(values))
        for _ in range(300)
    ]
    sums, contributor_counts = Counter(), Counter()
    for emp_id, month, value in rows:
        sums.update(
            {(root, month): value or 0 for root in walk_manager_chain(MANAGERS, emp_id)}
            if emp_id in MANAGERS
            else {}
        )
    for emp_id, month in {row[:2] for row in rows if row[0] in MANAGERS}:
        contributor_counts.update(
            (root, month) for root in walk_manager_chain(MANAGERS, emp_id)
        )
    measures_df = make_df(
        **dict(zip(("emp_id", "month", "value"), zip(*rows, strict=True), strict=True))
    )
    totals_df = sum_over_team_ranges(measures_df, ranges, ["value"], by=["month"])
    assert collect_multiset(totals_df) == Counter(
        (*key, sums[key], count) for key, count in contributor_counts.items()
    )


@pytest.mark.parametrize("root", ["E7", "C9", "GONE"])
def test_scope_to_team_keeps_only_team_rows(ranges, root):
    df = make_df(owner=[*MANAGERS, *MANAGERS, None, "GONE"])
    expected = {
        (emp_id,): 2
        for emp_id in MANAGERS
        if root in walk_manager_chain(MANAGERS, emp_id)
    }
    assert collect_multiset(scope_to_team(df, ranges, root, "owner")) == expected


def test_rollup_scales_to_100k_level_hierarchy(spark):
    employees = spark.range(100_000).selectExpr(
        "string(id) AS emp_id", "string(id - 1) AS manager_emp_id", "2 AS sold"
    )
    totals_df = sum_over_team_ranges(
        employees, materialize(team_ranges(employees), "ranges"), ["sold"]
    )
    assert (
        totals_df.filter(
            "holders = 100000 - int(emp_id) AND sold = 2 * holders"
        ).count()
        == 100_000
    )


def test_empty_hierarchy_returns_no_teams():
    assert sum_over_team_ranges(
        make_df(emp_id=["a"], sold=[1]), team_ranges(org()), ["sold"]
    ).isEmpty()
