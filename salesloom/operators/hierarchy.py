"""Build and traverse the management hierarchy, handling arbitrary depth and cycles.

Each employee has one manager, so all upward paths are traversed in parallel by pointer jumping: each pass self-joins
the paths and quadruples their length. A chain of length *n* takes about log4(*n*) passes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.text import ascii_upper, strip_to_null
from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.schemas import MANAGER_SLOTS, SHEET_SLOTS
from salesloom.sources.scratch import iterate_until, materialize

REP_DESIGNATION = "BE"
VACANT = "VACANT"
JUMPS_PER_PASS = 3


def select_reps(employees: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return the front-line sales reps, including inactive ones."""
    designation = ascii_upper("designation") if ignore_case else F.col("designation")
    return employees.filter(designation == REP_DESIGNATION)


def select_managers(employees: DataFrame) -> DataFrame:
    """Return the ``emp_id`` of everyone with a direct report other than themselves."""
    reports = employees.filter(F.col("manager_emp_id") != F.col("emp_id"))
    return project(reports, emp_id="manager_emp_id").distinct()


def management_chains(employees: DataFrame) -> DataFrame:
    """Return each ``emp_id`` with its ``chain``: the employee, then each successive manager, without duplicates."""
    paths = project(
        employees, "emp_id", chain=F.array("emp_id"), next_id="manager_emp_id"
    )
    update_exprs = {
        "chain": "coalesce(array_union(chain, ahead.chain), chain)",
        "next_id": "if(arrays_overlap(chain, ahead.chain), NULL, ahead.next_id)",
    }
    return follow_pointers(
        paths, update_exprs, unfinished="next_id IS NOT NULL"
    ).select("emp_id", "chain")


def build_hierarchy_closure(chains: DataFrame) -> DataFrame:
    """Build the closure table: one row per team leader (``root_emp_id``) and member (``emp_id``), with ``depth``."""
    pairs = chains.select("emp_id", F.posexplode("chain").alias("depth", "root_emp_id"))
    return pairs.select("root_emp_id", "emp_id", "depth")


def expand_to_teams(employee_metrics: DataFrame, chains: DataFrame) -> DataFrame:
    """Explode each row into one per team containing its ``emp_id``, replacing that id with the team leader's.

    ``depth`` is 0 in the employee's own team. Pass metrics already aggregated per employee: everyone is in the top
    manager's team, so raw facts would fan out by the depth and be skewed onto one key.
    """
    value_cols = [name for name in employee_metrics.columns if name != "emp_id"]
    return employee_metrics.join(chains, "emp_id").select(
        F.posexplode("chain").alias("depth", "emp_id"), *value_cols
    )


def roll_up(
    employee_metrics: DataFrame,
    chains: DataFrame,
    by: Sequence[str],
    **measures: Column,
) -> DataFrame:
    """Aggregate per-employee metrics over each employee's whole team."""
    return summarize(
        expand_to_teams(employee_metrics, chains), ["emp_id", *by], **measures
    )


def find_chain_ends(employees: DataFrame, root_id: str) -> DataFrame:
    """Return where each employee's management chain ends: ``status``, ``end_emp_id`` and the hop count ``links``.

    The status is ``connected`` if it reaches the root, else ``no_manager``, ``missing_manager`` or ``cycle``. A cycle
    is identified by its minimum id. The state per path has a fixed size, regardless of chain length.
    """
    return _extract_chain_ends(_traverse_hierarchy(employees, root_id))


def find_chain_ends_and_cycles(employees: DataFrame) -> DataFrame:
    """Like ``find_chain_ends`` without a root. ``on_cycle`` flags cycle members, not those who only report into one."""
    paths = _traverse_hierarchy(employees, None)
    # Cyclic paths all have the same length, so their next_id values are exactly the cycle members.
    cycle_members = project(
        paths.dropna(subset="next_id"), emp_id="next_id", on_cycle=F.lit(True)
    ).distinct()
    return (
        _extract_chain_ends(paths)
        .join(cycle_members, "emp_id", "left")
        .fillna({"on_cycle": False})
    )


def _traverse_hierarchy(employees: DataFrame, root_id: str | None) -> DataFrame:
    is_root = F.col("emp_id").eqNullSafe(root_id)
    paths = project(
        employees,
        "emp_id",
        status=F.when(is_root, "connected").when(
            F.isnull("manager_emp_id"), "no_manager"
        ),
        end_emp_id="emp_id",
        links=F.lit(0).cast("long"),
        next_id=F.when(~is_root, F.col("manager_emp_id")),
        least_id="emp_id",
        least_of_last_jump="emp_id",
        circling=F.lit(False),
    )
    # Once every unfinished path sees the same minimum id on consecutive jumps, each is in a cycle with that minimum.
    update_exprs = {
        "status": "coalesce(status, if(ahead IS NULL, 'missing_manager', ahead.status))",
        "end_emp_id": "coalesce(ahead.end_emp_id, end_emp_id)",
        "links": "if(next_id IS NULL OR ahead IS NULL, links, links + 1 + ahead.links)",
        "next_id": "ahead.next_id",
        "least_id": "least(least_id, ahead.least_id)",
        "least_of_last_jump": "ahead.least_id",
        "circling": "least_of_last_jump <=> ahead.least_id",
    }
    return follow_pointers(
        paths, update_exprs, unfinished="next_id IS NOT NULL AND NOT circling"
    )


def _extract_chain_ends(paths: DataFrame) -> DataFrame:
    is_terminated = F.isnull("next_id")
    return project(
        paths,
        "emp_id",
        status=F.coalesce("status", F.lit("cycle")),
        end_emp_id=F.when(is_terminated, F.col("end_emp_id")).otherwise(
            F.col("least_of_last_jump")
        ),
        links=F.when(is_terminated, F.col("links")).cast("int"),
    )


def get_downline(employees: DataFrame, root_id: str) -> DataFrame:
    """Return the ``emp_id`` and ``depth`` of the root and its descendants; empty if the root is not an employee."""
    return project(
        find_chain_ends(employees, root_id).filter(F.col("status") == "connected"),
        "emp_id",
        depth="links",
    )


def scope_to_downline(
    df: DataFrame, employees: DataFrame, root_id: str, owner_col: str = "emp_id"
) -> DataFrame:
    """Filter to the rows visible to a manager: those whose owner is in the manager's team."""
    team = materialize(
        project(get_downline(employees, root_id), **{owner_col: "emp_id"}), "team"
    )
    return df.join(team, owner_col, "left_semi").select(*df.columns)


def check_hierarchy_health(employees: DataFrame, root_id: str) -> DataFrame:
    """Return the result of ``find_chain_ends`` with each employee's number of ``direct_reports``."""
    reports = employees.filter(F.col("manager_emp_id") != F.col("emp_id"))
    report_counts = summarize(
        project(reports, emp_id="manager_emp_id"),
        ["emp_id"],
        direct_reports=F.count("*"),
    )
    return (
        find_chain_ends(employees, root_id)
        .join(report_counts, "emp_id", "left")
        .fillna({"direct_reports": 0})
    )


def build_hierarchy(sheet: DataFrame, mapping: DataFrame, root_id: str) -> DataFrame:
    """Derive each person's manager from the target sheet, falling back to the mapping's manager slots, then the root.

    Within a source, the earliest row takes precedence. ``candidates`` counts distinct managers to expose conflicts.
    """
    links = extract_manager_links(sheet, mapping)
    root_row = sheet.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(root_id).alias("emp_id")
    )
    candidate = F.struct("source", "position", "slot", "manager_emp_id", "basis")
    candidates = summarize(
        links.unionByName(root_row, allowMissingColumns=True),
        ["emp_id", "manager_emp_id"],
        offer=F.min(F.when(F.isnotnull("manager_emp_id"), candidate)),
    )
    best_candidates = summarize(
        candidates,
        ["emp_id"],
        offer=F.min("offer"),
        candidates=F.count("manager_emp_id"),
    )
    is_root = F.col("emp_id") == root_id
    return project(
        best_candidates,
        "emp_id",
        manager_emp_id=F.when(
            ~is_root, F.coalesce("offer.manager_emp_id", F.lit(root_id))
        ),
        basis=F.when(is_root, "top").otherwise(
            F.coalesce("offer.basis", F.lit("default"))
        ),
        candidates="candidates",
    )


def validate_reporting_lines(
    reporting_lines: DataFrame, employees: DataFrame
) -> DataFrame:
    """Return the sheet and mapping lines from ``build_hierarchy``, with a ``problem`` if either employee is unknown."""
    explicit_lines = reporting_lines.filter(F.col("basis").isin("sheet", "mapping"))
    flagged = _flag_known_employees(explicit_lines, employees, "emp_id", "is_employee")
    flagged = _flag_known_employees(flagged, employees, "manager_emp_id", "has_manager")
    problem = F.when(F.isnull("is_employee"), "unknown_person").when(
        F.isnull("has_manager"), "unknown_manager"
    )
    return project(flagged, "emp_id", "manager_emp_id", "basis", problem=problem)


def choose_managers(
    employees: DataFrame, validated_lines: DataFrame, root_id: str
) -> DataFrame:
    """Resolve each employee's ``new_manager`` and ``basis``: a valid derived line, else the stored manager, else the root.

    A stored manager is used only if they are another known employee. The root has no manager.
    """
    derived = project(
        validated_lines.filter("problem IS NULL"),
        "emp_id",
        derived="manager_emp_id",
        source="basis",
    )
    candidates = _flag_known_employees(
        employees, employees, "manager_emp_id", "has_manager"
    ).join(derived, "emp_id", "left")
    stored_manager = F.when(F.col("has_manager"), F.nullif("manager_emp_id", "emp_id"))
    is_root = F.col("emp_id") == root_id
    return project(
        candidates,
        "emp_id",
        new_manager=F.when(
            ~is_root, F.coalesce("derived", stored_manager, F.lit(root_id))
        ),
        basis=F.coalesce(
            F.when(is_root, "top"),
            "source",
            F.when(stored_manager.isNotNull(), "stored"),
            F.lit("default"),
        ),
    )


def _flag_known_employees(
    df: DataFrame, employees: DataFrame, id_col: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true where ``id_col`` matches an employee and null otherwise."""
    return skew_safe_join(
        df,
        project(employees, **{id_col: "emp_id", flag_col: F.lit(True)}),
        [id_col],
        "left",
    )


def extract_manager_links(sheet: DataFrame, mapping: DataFrame) -> DataFrame:
    """Extract every employee id in either source, with the manager its row assigns, if any, and the row's precedence."""

    def clean_emp_id(column: str) -> Column:
        cleaned = strip_to_null(column)
        return F.when(ascii_upper(cleaned) != VACANT, cleaned)

    def make_link(child: Column, parent: Column, slot: Column) -> Column:
        return F.struct(
            child.alias("emp_id"),
            F.nullif(parent, child).alias("manager_emp_id"),
            slot.alias("slot"),
        )

    id_cols = (*SHEET_SLOTS, "manager_emp_id")
    sheet_links = (
        project(
            sheet.filter(F.isnotnull("hq_code")),
            "row_no",
            **{name: clean_emp_id(name) for name in id_cols},
        )
        .withColumn(
            "links",
            F.transform(
                F.array(*id_cols),
                lambda child, i: make_link(child, F.col("manager_emp_id"), i),
            ),
        )
        .selectExpr(
            "inline(links)", "'sheet' AS basis", "1 AS source", "row_no AS position"
        )
    )
    mapping_links = (
        project(
            mapping,
            "id",
            ladder=F.array_compact(F.array(*map(clean_emp_id, MANAGER_SLOTS))),
        )
        .withColumn(
            "links",
            F.transform(
                "ladder", lambda child, i: make_link(child, F.get("ladder", i + 1), i)
            ),
        )
        .selectExpr(
            "inline(links)", "'mapping' AS basis", "2 AS source", "id AS position"
        )
    )
    return sheet_links.union(mapping_links).filter(F.isnotnull("emp_id"))


def follow_pointers(
    initial_paths: DataFrame,
    update_exprs: Mapping[str, str],
    unfinished: str,
    key: str = "emp_id",
) -> DataFrame:
    """Extend each path with the one starting at its ``next_id`` (aliased ``ahead``) until none matches ``unfinished``."""
    # Finished paths use their own id as the join key, without ever matching, to avoid skew on null keys.
    join_condition = F.expr(
        f"coalesce(next_id, {key}) = start_id AND next_id IS NOT NULL"
    )
    select_exprs = [
        f"{expression} AS {name}" for name, expression in update_exprs.items()
    ]

    def extend_paths(paths: DataFrame) -> DataFrame:
        successors = paths.selectExpr(f"{key} AS start_id", "struct(*) AS ahead")
        for _ in range(JUMPS_PER_PASS):
            paths = paths.join(successors, join_condition, "left").selectExpr(
                key, *select_exprs
            )
        return paths

    return iterate_until(
        initial_paths,
        extend_paths,
        done=lambda paths: paths.filter(unfinished).isEmpty(),
    )
