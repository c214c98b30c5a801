"""Consistency checks for territories and their assignments across targets, employees and the stockist mapping."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.text import (
    ascii_upper,
    contains_any_pattern,
    matches,
    strip_to_null,
)
from salesloom.operators.allocation import VACANCY_LABEL
from salesloom.operators.components import find_connected_components
from salesloom.operators.hierarchy import select_reps
from salesloom.operators.keyed import project, summarize
from salesloom.schemas import MANAGER_SLOTS, REP_SLOTS


def get_hq_name_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's distinct ``hq_code`` and ``hq_name`` pairs, with the table name in ``source``."""
    pairs = [
        df.select(F.lit(name).alias("source"), "hq_code", "hq_name")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.union, pairs).distinct()


def search_hqs(tables: Mapping[str, DataFrame], text: str) -> DataFrame:
    """Return the HQ name variants that contain ``text``, ignoring case."""
    return get_hq_name_variants(tables).filter(
        matches("hq_name", contains_any_pattern(text))
    )


def find_hq_identity_groups(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Group territory codes into connected components by shared name, ignoring case and vacancy labels."""
    pairs = project(
        get_hq_name_variants(tables),
        hq_code=strip_to_null("hq_code"),
        hq_name=ascii_upper(
            strip_to_null(F.substring_index("hq_name", VACANCY_LABEL, 1))
        ),
    )
    groups = find_connected_components(pairs.dropna(), "hq_code", "hq_name")
    return groups.withColumnsRenamed({"members": "group_codes", "links": "group_names"})


def find_shared_territory_groups(mapping: DataFrame) -> DataFrame:
    """Group reps into connected components by shared stockist, so their attribution can be reviewed together."""
    assignments = project(
        mapping,
        stockist_code=strip_to_null("stockist_code"),
        emp_id=F.explode(_rep_ids()),
    )
    groups = find_connected_components(assignments.dropna(), "emp_id", "stockist_code")
    return groups.withColumnsRenamed(
        {"members": "group_reps", "links": "group_stockists"}
    )


def multi_rep_hqs(employees: DataFrame) -> DataFrame:
    """Return territory names with multiple reps. ``rep_ids`` is one concatenated string, so it grows with the rep count."""
    reps_by_hq = summarize(
        select_reps(employees, ignore_case=False),
        ["hq_name"],
        rep_count=F.count("*"),
        rep_ids=F.array_join(F.sort_array(F.collect_list("emp_id")), ", "),
    )
    return reps_by_hq.filter(F.col("rep_count") > 1)


def multi_rep_hq_mappings(employees: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the distinct rep combinations mapped to each multi-rep territory, or one unmapped row if there are none."""
    named_mappings = mapping.filter(F.col("hq_name") != "")
    rep_combinations = named_mappings.select(
        "hq_name", F.lit(True).alias("mapped"), *REP_SLOTS
    ).distinct()
    return (
        multi_rep_hqs(employees)
        .join(rep_combinations, "hq_name", "left")
        .fillna({"mapped": False})
    )


def find_hierarchy_conflicts(mapping: DataFrame, chains: DataFrame) -> DataFrame:
    """Return rep-manager pairs in the mapping that conflict with the hierarchy, with the reason in ``problem``."""
    managers = {slot: strip_to_null(slot) for slot in MANAGER_SLOTS}
    cleaned = project(
        mapping, "stockist_code", mapping_id="id", reps=_rep_ids(), **managers
    )
    unpivoted = cleaned.unpivot(
        ["mapping_id", "stockist_code", "reps"],
        list(MANAGER_SLOTS),
        "slot",
        "manager_emp_id",
    )
    pairs = (
        unpivoted.filter(F.isnotnull("manager_emp_id"))
        .join(
            project(chains, manager_emp_id="emp_id", manager_known=F.lit(True)),
            "manager_emp_id",
            "left",
        )
        .withColumn("rep_emp_id", F.explode("reps"))
        .join(chains.withColumnRenamed("emp_id", "rep_emp_id"), "rep_emp_id", "left")
    )
    conflict_reason = (
        F.when(F.isnull("chain"), "unknown_rep")
        .when(F.isnull("manager_known"), "unknown_manager")
        .when(~F.array_contains("chain", F.col("manager_emp_id")), "not_above")
    )
    output_columns = (
        "mapping_id",
        "stockist_code",
        "rep_emp_id",
        "slot",
        "manager_emp_id",
    )
    return project(pairs, *output_columns, problem=conflict_reason).filter(
        F.isnotnull("problem")
    )


def _rep_ids() -> Column:
    return F.array_distinct(F.array_compact(F.array(*map(strip_to_null, REP_SLOTS))))
