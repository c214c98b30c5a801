"""Nested-set encoding of teams: one position range per employee, regardless of hierarchy depth.

In a preorder traversal of the hierarchy, every team occupies a contiguous range. Positions come from an Euler tour,
which enters and exits each employee once. Each tour stop's successor depends only on its neighbours in the hierarchy,
and pointer jumping ranks the stops in a logarithmic number of passes (Tarjan and Vishkin, "An Efficient Parallel
Biconnectivity Algorithm", 1985). Team membership is then a range check, and a team's total is the difference of two
prefix sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesloom.functions.money import total
from salesloom.operators.hierarchy import (
    find_chain_ends_and_cycles,
    follow_pointers,
    management_chains,
    roll_up,
)
from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.operators.ranking import with_running_totals, with_position
from salesloom.sources.scratch import materialize

# Positions per block. Binning ranges and positions turns the range join into an equi-join instead of a cross join.
BLOCK_SIZE = 32

TeamIndexType = Literal["chains", "ranges"]


def index_teams(employees: DataFrame, index_type: TeamIndexType) -> DataFrame:
    """Precompute a hierarchy index in one of the two formats that ``sum_over_teams`` accepts.

    ``chains`` are faster to build for shallow hierarchies, but store every ancestor of each employee. ``ranges`` use
    one fixed-width row per employee at any depth.
    """
    if index_type == "chains":
        return management_chains(employees)
    if index_type == "ranges":
        return materialize(team_ranges(employees), "team-ranges")
    raise ValueError(f"teams are kept as chains or ranges, not as {index_type}")


def is_range_index(team_index: DataFrame) -> bool:
    """Return whether an index built by ``index_teams`` uses the ``ranges`` format."""
    return "team_first" in team_index.columns


def sum_over_teams(
    metrics: DataFrame,
    team_index: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum per-employee metrics by team, treating nulls as 0. Both ``index_teams`` formats give the same result."""
    if is_range_index(team_index):
        return sum_over_team_ranges(metrics, team_index, measures, by).select(
            "emp_id", *by, *measures
        )
    return roll_up(metrics, team_index, by, **{name: total(name) for name in measures})


def team_ranges(employees: DataFrame) -> DataFrame:
    """Return each ``emp_id`` with its 1-based preorder ``position`` and its team range, ``team_first`` to ``team_last``.

    Traversal starts at the roots: employees whose manager is not an employee, and the smallest id in each cycle. Roots and
    siblings are ordered by id. ``head_emp_id`` is the root, ``depth`` levels up. Cycle members share their root's team.
    """
    with_chain_ends = employees.join(find_chain_ends_and_cycles(employees), "emp_id")
    parent = F.when(F.col("emp_id") != F.col("end_emp_id"), F.col("manager_emp_id"))
    forest = project(
        with_chain_ends, "emp_id", "on_cycle", head_emp_id="end_emp_id", parent=parent
    )
    numbered = with_position(materialize(forest, "forest"), [], ["parent", "emp_id"])
    nodes = materialize(numbered.withColumnRenamed("position", "number"), "people")

    count_updates = {
        name: f"{name} + coalesce(ahead.{name}, 0)" for name in ("entries", "exits")
    }
    suffix_counts = follow_pointers(
        _build_euler_tour(nodes),
        count_updates | {"next_id": "ahead.next_id"},
        "next_id IS NOT NULL",
        "stop",
    )
    node_count = nodes.count()
    subtree_ranges = summarize(
        suffix_counts.withColumn("number", F.expr("stop DIV 2")),
        ["number"],
        depth=F.expr("int(min(exits - entries))"),
        position=node_count + 1 - F.max("entries"),
        last=node_count - F.min("entries"),
    )
    node_ranges = nodes.join(subtree_ranges, "number")
    cycle_ranges = project(
        node_ranges.filter("on_cycle AND depth = 0"),
        "head_emp_id",
        cycle=F.struct("position", "last"),
    )
    team_range = F.when(F.col("on_cycle"), F.col("cycle")).otherwise(
        F.struct("position", "last")
    )
    return project(
        skew_safe_join(node_ranges, cycle_ranges, ["head_emp_id"], "left"),
        *("emp_id", "head_emp_id", "depth", "position"),
        team_first=team_range["position"],
        team_last=team_range["last"],
    )


def scope_to_team(
    df: DataFrame, ranges: DataFrame, root: str, owner_col: str = "emp_id"
) -> DataFrame:
    """Return rows whose owner is in the team of ``root``. Filtering stored ranges by position enables Parquet data skipping."""
    first, last = ranges.filter(F.col("emp_id") == root).select(
        "team_first", "team_last"
    ).first() or (1, 0)
    members = project(
        ranges.filter(F.col("position").between(first, last)), **{owner_col: "emp_id"}
    )
    return df.join(materialize(members, "team"), owner_col, "left_semi").select(
        *df.columns
    )


def sum_over_team_ranges(
    metrics: DataFrame,
    ranges: DataFrame,
    measures: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum metrics keyed by ``emp_id`` for each team that has any, and count the contributing members as ``holders``.

    Nulls are treated as 0. Measures should be integers or decimals so that subtraction is exact. Every manager is looked
    up in every group, so ``by`` is best suited to low-cardinality columns such as period and brand.
    """
    aggs = {
        **{name: total(name) for name in measures},
        "holders": F.lit(1).cast("long"),
    }
    employee_totals = materialize(
        skew_safe_join(summarize(metrics, ["emp_id", *by], **aggs), ranges, ["emp_id"]),
        "personal-figures",
    )
    prefix_sums = with_running_totals(
        employee_totals,
        by,
        ["position"],
        **{f"running_{name}": F.col(name) for name in aggs},
    )
    prefix_sums = materialize(
        project(prefix_sums, *by, "position", **{n: f"running_{n}" for n in aggs}),
        "running-sums",
    )

    # Each prefix sum is valid from its own position until just before the next employee with metrics.
    interval_ends = project(
        prefix_sums, *by, holders=F.col("holders") - 1, until=F.col("position") - 1
    )
    intervals = skew_safe_join(
        prefix_sums, interval_ends, [*by, "holders"], "left"
    ).fillna({"until": ranges.count()})
    boundaries = ranges.filter("team_first < team_last").selectExpr(
        "emp_id",
        "stack(2, team_last, true, team_first - 1, false) AS (boundary, is_end)",
    )
    join_condition = F.expr(
        f"block = boundary DIV {BLOCK_SIZE} AND boundary BETWEEN position AND until"
    )
    boundary_sums = intervals.selectExpr(
        "*", explode_blocks_sql("position", "until")
    ).join(boundaries, join_condition)
    team_totals = summarize(
        boundary_sums,
        ["emp_id", *by],
        **{name: F.expr(f"sum(if(is_end, {name}, -{name}))") for name in aggs},
    )
    return team_totals.filter("holders > 0").union(
        employee_totals.filter("team_first = team_last").select(*team_totals.columns)
    )


def explode_blocks_sql(first: str, last: str) -> str:
    """Return a SQL expression that explodes a position range into one row per ``block`` it overlaps."""
    return (
        f"explode(sequence({first} DIV {BLOCK_SIZE}, {last} DIV {BLOCK_SIZE})) AS block"
    )


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Return each Euler tour ``stop`` with its successor. Node ``n`` is entered at stop ``2n`` and exited at ``2n + 1``.

    Siblings are numbered consecutively, so the successor defaults to ``stop + 1``. The tour only jumps to enter a
    parent's first child and to exit the parent after its last child.
    """
    child_ranges = summarize(
        nodes, ["parent"], first=F.min("number"), last=F.max("number")
    )
    jumps = child_ranges.join(
        project(nodes, "number", parent="emp_id"), "parent", "left"
    ).selectExpr(
        "stack(2, 2 * number, 2 * first, 2 * last + 1, 2 * number + 1) AS (turn_at, turn_to)"
    )
    stops = nodes.selectExpr(
        "stack(2, 2 * number, 1L, 0L, 2 * number + 1, 0L, 1L) AS (stop, entries, exits)"
    )
    stops_with_jumps = stops.join(jumps, F.expr("stop = turn_at"), "left")
    return stops_with_jumps.selectExpr(
        "stop", "entries", "exits", "if(turn_at IS NULL, stop + 1, turn_to) AS next_id"
    )
