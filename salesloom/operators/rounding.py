"""Controlled rounding of targets to whole units and four-decimal values, preserving totals over slots and months.

Within a sheet row, each share, monthly total, slot total and the grand total is its exact value rounded down or up.
That is a network flow problem in general (Cox and Ernst, "Controlled Rounding", 1982), but the listed slots have equal
shares, which reduces it to two stages:

1. For each month, round the listed slots' combined share and the unlisted remainder so as to minimize the largest
   cumulative error of either part or their sum. Some choice always keeps all three errors under one rounding step.
2. Distribute the listed share to the slots round-robin, with each month resuming where the previous one stopped.

All of it is integer arithmetic within one row, so it needs no shuffle and the result is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.money import null_to_zero
from salesloom.functions.text import ascii_upper, strip_to_null
from salesloom.operators.allocation import (
    MEASURE_COLUMNS,
    classify_slots,
    unpivot_months,
)
from salesloom.operators.hierarchy import VACANT
from salesloom.operators.keyed import project
from salesloom.schemas import MONTH_COLUMNS, PLANNED, SHEET_SLOTS, require_columns

SHARE_KEY = ["row_no", "slot", "month_num"]
INTEGER_DECIMAL_TYPE = "decimal(38,0)"
# Sheet values are integer counts of ticks (the smallest decimal increment). Each measure has a rounding step in ticks.
TICKS_PER_UNIT = 10**PLANNED.scale
STEP_TICKS = {"val": 1, "unit": TICKS_PER_UNIT}


def round_shares(sheet: DataFrame) -> DataFrame:
    """Compute the rounded ``unit_share`` and ``val_share`` per sheet row (``row_no``), ``slot`` and ``month_num``.

    Slots 1 to 3 are the sheet's columns, and vacant ones are assigned to the manager. Slot 0, with a null ``emp_id``,
    gets the remainder when a row lists no employees or fewer than it declares. Negative values are rounded the same way.
    """
    require_columns(sheet, MEASURE_COLUMNS, "the target sheet")
    columns_by_measure = dict(
        zip(("val", "unit"), zip(*MONTH_COLUMNS, strict=True), strict=True)
    )
    rounded_months = F.arrays_zip(
        *(
            _round_monthly_targets(columns_by_measure[name], step).alias(name)
            for name, step in STEP_TICKS.items()
        )
    )
    monthly_rows = _with_divisor_and_holders(sheet).select(
        "*", F.posexplode(rounded_months).alias("month_index", "month")
    )
    return project(
        monthly_rows.select("*", F.inline("holders")),
        "row_no",
        "slot",
        month_num=F.col("month_index") + 1,
        emp_id="emp_id",
        hq_code="hq_code",
        product_code="product_code",
        unit_share=_allocate_holder_steps("month.unit"),
        val_share=(
            _allocate_holder_steps("month.val").cast("decimal(20,0)") / TICKS_PER_UNIT
        ).cast(PLANNED),
    )


def find_rounding_violations(shares: DataFrame, sheet: DataFrame) -> DataFrame:
    """Find shares and totals that are missing, not in the sheet, or at least one rounding step from the exact value.

    A null ``slot`` denotes the total over a row's slots, and a null ``month_num`` the total over its year.
    """
    expected = unpivot_months(
        _with_divisor_and_holders(sheet).select(
            "row_no", "divisor", *MEASURE_COLUMNS, F.inline("holders")
        )
    )
    joined = expected.drop("emp_id").join(shares, SHARE_KEY, "full")

    def is_violation(measure: str) -> Column:
        share, target = (
            (F.col(f"{measure}_{suffix}") * TICKS_PER_UNIT).cast(INTEGER_DECIMAL_TYPE)
            for suffix in ("share", "target")
        )
        error = share * F.col("divisor") - target * F.col("weight")
        return F.bool_or(error.isNull()) | (
            F.abs(F.sum(error)) >= F.max("divisor") * STEP_TICKS[measure]
        )

    grouping_sets = [SHARE_KEY, ["row_no", "slot"], ["row_no", "month_num"], ["row_no"]]
    checked = joined.groupingSets(grouping_sets, *SHARE_KEY).agg(
        (is_violation("val") | is_violation("unit")).alias("is_off")
    )
    return checked.filter("is_off").drop("is_off")


def _with_divisor_and_holders(sheet: DataFrame) -> DataFrame:
    """Add each row's ``divisor`` and ``holders``, each with a round-robin index (``seat``) and a share ``weight``."""
    cells = [
        F.struct(F.lit(n).alias("slot"), strip_to_null(name).alias("id"))
        for n, name in enumerate(SHEET_SLOTS, 1)
    ]

    def build_holder(cell: Column, index: Column) -> Column:
        emp_id = F.when(
            ascii_upper(cell["id"]) == VACANT, F.col("manager_emp_id")
        ).otherwise(cell["id"])
        weight = F.lit(1).cast(INTEGER_DECIMAL_TYPE)
        return F.struct(
            cell["slot"].alias("slot"),
            emp_id.alias("emp_id"),
            index.alias("seat"),
            weight.alias("weight"),
        )

    listed_holders = F.transform(
        F.filter(F.array(*cells), lambda cell: cell["id"].isNotNull()), build_holder
    )
    remainder_holder = F.expr(
        "struct(0 AS slot, string(NULL) AS emp_id, 0 AS seat, divisor - listed AS weight)"
    )
    df = classify_slots(sheet).withColumn(
        "divisor", F.greatest("no_of_be", F.lit(1)).cast(INTEGER_DECIMAL_TYPE)
    )
    return df.withColumn(
        "holders",
        F.filter(
            F.concat(listed_holders, F.array(remainder_holder)),
            lambda holder: holder["weight"] > 0,
        ),
    )


def _round_monthly_targets(columns: Sequence[str], step_ticks: int) -> Column:
    """Compute each month's step counts for the ``listed`` slots and the ``rest``, and its round-robin offset ``turn``."""
    listed_count = F.col("listed")
    divisor = F.col("divisor")
    weights = {"listed": listed_count, "rest": divisor - listed_count}
    # Scale ticks by the divisor so that every share is an integer.
    step = divisor * step_ticks

    def max_abs_error(listed_error: Column, remainder_error: Column) -> Column:
        return F.greatest(
            F.abs(listed_error),
            F.abs(remainder_error),
            F.abs(listed_error + remainder_error),
        )

    def append_month(acc: Column, ticks: Column) -> Column:
        previous = F.element_at(acc, -1)

        def build_candidate(round_up_flags: Column) -> Column:
            errors = {
                name: F.pmod(ticks * weights[name], step) - round_up_flags[n] * step
                for n, name in enumerate(weights)
            }
            cumulative_errors = {
                name: previous[f"owed_{name}"] + errors[name] for name in weights
            }
            month = F.struct(
                *(
                    F.call_function(
                        "div", ticks * weights[name] - errors[name], step
                    ).alias(name)
                    for name in weights
                ),
                *(cumulative_errors[name].alias(f"owed_{name}") for name in weights),
                F.pmod(
                    previous["turn"] + previous["listed"],
                    F.greatest(listed_count, F.lit(1)),
                ).alias("turn"),
            )
            is_out_of_tolerance = max_abs_error(*errors.values()) >= step
            return F.struct(
                is_out_of_tolerance.alias("is_too_far"),
                max_abs_error(*cumulative_errors.values()).alias("debt"),
                month.alias("month"),
            )

        rounding_options = F.lit([[0, 0], [0, 1], [1, 0], [1, 1]])
        return F.concat(
            acc,
            F.array(
                F.array_min(F.transform(rounding_options, build_candidate))["month"]
            ),
        )

    # Seed the round-robin offset with the row number, so the first slot is not favored for every product.
    initial_errors_sql = ", ".join(
        f"CAST(0 AS {INTEGER_DECIMAL_TYPE}) AS owed_{name}" for name in weights
    )
    initial_state = F.expr(
        f"array(struct(0L AS listed, 0L AS rest, {initial_errors_sql}, bigint(row_no) AS turn))"
    )
    month_schema = f"listed: long, rest: long, owed_listed: {INTEGER_DECIMAL_TYPE}, owed_rest: {INTEGER_DECIMAL_TYPE}, turn: long"
    monthly_ticks = F.array(
        *(
            (null_to_zero(name) * TICKS_PER_UNIT).cast(INTEGER_DECIMAL_TYPE)
            for name in columns
        )
    )
    return F.slice(
        F.aggregate(
            monthly_ticks,
            initial_state.cast(f"array<struct<{month_schema}>>"),
            append_month,
        ),
        2,
        len(columns),
    )


def _allocate_holder_steps(month_col: str) -> Column:
    """Return a holder's step count for a rounded month, distributing leftover steps round-robin."""
    leftover_sql = f"pmod({month_col}.listed, listed)"
    share_sql = f"({month_col}.listed - {leftover_sql}) DIV listed + int(pmod(seat - {month_col}.turn, listed) < {leftover_sql})"
    return F.expr(f"if(slot = 0, {month_col}.rest, {share_sql})")
