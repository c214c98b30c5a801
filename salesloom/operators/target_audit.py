"""Checks that stored targets reconcile and roll up to the right employees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.money import LAKH, SHARE_SUM_TYPE, TARGET_SUM_TYPE, to_currency
from salesloom.operators.hierarchy import find_chain_ends, get_downline
from salesloom.operators.keyed import summarize

TARGET_PERIOD_COLUMNS = ("year", "month_num")


def target_totals(targets: DataFrame, target_scale: int = LAKH) -> DataFrame:
    """Compare three ways of aggregating each month's value target.

    Only the sum of per-rep shares is correct. The territory total is repeated on every slot's row, so summing it
    overcounts, while taking one value per territory name ignores the product dimension.
    """
    hq_totals = summarize(
        targets,
        [*TARGET_PERIOD_COLUMNS, "hq_name"],
        repeated=F.sum("val_target_total"),
        shares=F.sum("val_target_per_be"),
        largest=F.max("val_target_total"),
    )
    return summarize(
        hq_totals,
        TARGET_PERIOD_COLUMNS,
        total_lakh=F.sum("repeated").cast(TARGET_SUM_TYPE),
        per_be_lakh=F.sum("shares").cast(SHARE_SUM_TYPE),
        total_amount=to_currency(F.sum("repeated"), target_scale),
        per_be_amount=to_currency(F.sum("shares"), target_scale),
        unique_hq_amount=to_currency(F.sum("largest"), target_scale),
    )


def reconcile_targets(
    targets: DataFrame, employees: DataFrame, root: str, target_scale: int = LAKH
) -> DataFrame:
    """Split each month's company target into the amounts assigned inside and outside the downline of ``root``."""
    employee_targets = summarize(
        targets, [*TARGET_PERIOD_COLUMNS, "emp_id"], value=F.sum("val_target_per_be")
    )

    def sum_target_where(condition: Column) -> Column:
        return to_currency(F.sum(F.when(condition, F.col("value"))), target_scale)

    return summarize(
        employee_targets.join(get_downline(employees, root), "emp_id", "left"),
        TARGET_PERIOD_COLUMNS,
        company_target=to_currency(F.sum("value"), target_scale),
        reachable_target=sum_target_where(F.isnotnull("depth")),
        lost_target=sum_target_where(F.isnull("depth")),
    )


def audit_target_holders(
    targets: DataFrame, employees: DataFrame, root: str
) -> DataFrame:
    """Return each month's target holders flagged as ``outside_downline`` of ``root`` or as ``not_an_employee``.

    Following SQL ``NOT IN`` semantics, a null holder is outside the downline only when the team is empty.
    """
    holders = (
        targets.select(*TARGET_PERIOD_COLUMNS, "emp_id")
        .distinct()
        .join(find_chain_ends(employees, root), "emp_id", "left")
    )
    team_is_empty = (
        employees.filter(F.col("emp_id") == root).select(F.count("*") == 0).scalar()
    )
    is_outside_downline = ~F.col("status").eqNullSafe("connected") & (
        F.isnotnull("emp_id") | team_is_empty
    )
    findings = F.array(
        F.when(is_outside_downline, "outside_downline"),
        F.when(F.isnull("status"), "not_an_employee"),
    )
    return holders.withColumn("findings", findings).selectExpr(
        *TARGET_PERIOD_COLUMNS, "emp_id", "explode(array_compact(findings)) AS finding"
    )
