"""Allocate monthly targets to employees from the wide-format territory target sheet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.fiscal import FISCAL_JANUARY, MONTH_NAMES
from salesloom.functions.money import TARGET_SUM_TYPE, total
from salesloom.functions.text import ascii_upper, strip, strip_to_empty, strip_to_null
from salesloom.operators.hierarchy import VACANT, select_reps
from salesloom.operators.keyed import (
    first_per_key,
    last_per_key,
    skew_safe_join,
    project,
    summarize,
)
from salesloom.schemas import (
    MONTH_COLUMNS,
    SHARE,
    SHEET_SLOTS,
    TARGETS,
    require_columns,
)

TARGET_COLUMNS = tuple(name for name in TARGETS.columns if name != "id")
MEASURE_COLUMNS = tuple(name for pair in MONTH_COLUMNS for name in pair)
REP_ATTRIBUTES = ("hq_name", "state", "region")

# Downstream consumers of the exports match on the exact text of the vacancy label and the no-targets note.
VACANCY_LABEL = " (Vacant BE"
NO_TARGETS_NOTE = (
    "No source target rows exist in the HQ wise target workbook for this HQ."
)


def classify_slots(sheet: DataFrame) -> DataFrame:
    """Trim the sheet's text columns and classify its rep slots. Subtotal rows have no territory code and are dropped.

    ``filled`` holds the rep ids, ``vacant`` counts the vacancies and ``listed`` counts both. ``declared`` is the row's
    stated headcount. ``no_of_be``, the greater of ``listed`` and ``declared``, is the divisor for the row's targets.
    """
    text_columns = (
        "hq_code",
        "hq",
        "brand",
        "product_code",
        "manager_emp_id",
        "state",
        "region",
    )
    slots = F.array_compact(F.array(*map(strip_to_null, SHEET_SLOTS)))
    territory_rows = sheet.filter(F.isnotnull("hq_code")).withColumns(
        {
            **{name: strip(name) for name in text_columns},
            "filled": F.filter(slots, lambda slot: ascii_upper(slot) != VACANT),
            "listed": F.size(slots).cast("long"),
            "declared": F.expr("coalesce(bigint(no_of_bes), 0)"),
        }
    )
    return territory_rows.selectExpr(
        "*", "listed - size(filled) AS vacant", "greatest(listed, declared) AS no_of_be"
    )


def unpivot_months(df: DataFrame) -> DataFrame:
    """Unpivot the twelve value and unit column pairs into twelve rows, replacing nulls with 0."""
    stack_args = ", ".join(
        f"{number}, '{name}', coalesce({value}, 0), coalesce({units}, 0)"
        for number, (name, (value, units)) in enumerate(
            zip(MONTH_NAMES, MONTH_COLUMNS, strict=True), start=1
        )
    )
    id_columns = [name for name in df.columns if name not in MEASURE_COLUMNS]
    return df.selectExpr(
        *id_columns,
        f"stack(12, {stack_args}) AS (month_num, month_name, val_target, unit_target)",
    )


def allocate_targets(
    sheet: DataFrame, employees: DataFrame, fiscal_year: int
) -> DataFrame:
    """Return one target row per sheet row, listed slot and month; ``is_vacancy`` flags the vacant slots.

    A filled slot's share goes to its rep, with the rep's own territory name, state and region where known. A vacancy's
    share goes to the manager under a labelled territory name. Declared but unlisted shares remain unallocated.
    """
    require_columns(sheet, MEASURE_COLUMNS, "the target sheet")
    slots = classify_slots(sheet).selectExpr(
        "*",
        "posexplode(concat(filled, array_repeat(string(NULL), int(vacant)))) AS (slot_index, rep_id)",
    )
    is_vacancy = F.isnull("rep_id")
    vacancy_number = F.expr(
        "if(vacant > 1, concat(' ', string(slot_index - size(filled) + 1)), '')"
    )
    vacancy_name = F.concat("hq", F.lit(VACANCY_LABEL), vacancy_number, F.lit(")"))
    assignments = project(
        skew_safe_join(slots, _get_unique_reps(employees), ["rep_id"], "left"),
        *("hq_code", "brand", "product_code", "no_of_be", *MEASURE_COLUMNS),
        emp_id=F.coalesce("rep_id", "manager_emp_id"),
        hq_name=F.when(is_vacancy, vacancy_name).otherwise(
            F.coalesce("rep_hq_name", "hq")
        ),
        state=F.coalesce("rep_state", "state"),
        region=F.coalesce("rep_region", "region"),
        is_vacancy=is_vacancy,
    )
    monthly_targets = unpivot_months(assignments).withColumns(
        {
            "year": (F.col("month_num") >= FISCAL_JANUARY).cast("int") + fiscal_year,
            "val_target_total": F.col("val_target"),
            "unit_target_total": F.col("unit_target"),
            "val_target_per_be": F.expr("val_target / no_of_be").cast(SHARE),
            "unit_target_per_be": F.expr("unit_target / no_of_be").cast(SHARE),
        }
    )
    return monthly_targets.select(*TARGET_COLUMNS, "is_vacancy")


def with_unrounded_shares(targets: DataFrame) -> DataFrame:
    """Recompute allocated targets as doubles, without rounding shares to the stored table's eight decimal places."""
    columns = {}
    for measure in ("val_target", "unit_target"):
        columns[f"{measure}_total"] = F.expr(f"double({measure}_total)")
        columns[f"{measure}_per_be"] = F.expr(f"double({measure}_total) / no_of_be")
    return targets.withColumns(columns).select(*TARGET_COLUMNS)


def find_slot_mismatches(sheet: DataFrame) -> DataFrame:
    """Return the last mismatched row for each territory that lists more slots than its declared headcount."""
    mismatches = classify_slots(sheet).filter("listed > greatest(declared, 0)")
    counts = project(
        mismatches,
        "hq_code",
        "row_no",
        source_no_of_be="declared",
        effective_slots="listed",
    )
    return last_per_key(counts, ["hq_code"], "row_no").drop("row_no")


def hqs_without_targets(employees: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return territories that have reps but no row in the sheet, with their reps ordered by id."""
    reps = project(
        select_reps(employees),
        stored_id="emp_id",
        name=F.coalesce("name", F.lit("")),
        **{
            name: strip_to_empty(name)
            for name in ("emp_id", "hq_code", *REP_ATTRIBUTES)
        },
    )
    hqs_with_targets = project(sheet, hq_code=strip("hq_code")).distinct()
    # The output lists a territory's reps in one field, so collect_list is needed; anti-join first to limit its input.
    rosters = summarize(
        skew_safe_join(reps, hqs_with_targets, ["hq_code"], "left_anti"),
        ["hq_code"],
        roster=F.sort_array(
            F.collect_list(F.struct("emp_id", "stored_id", "name", *REP_ATTRIBUTES))
        ),
    )
    return project(
        rosters,
        "hq_code",
        **{name: F.expr(f"roster[0].{name}") for name in REP_ATTRIBUTES},
        emp_ids=F.array_join("roster.emp_id", ", "),
        emp_names=F.array_join("roster.name", ", "),
        note=F.lit(NO_TARGETS_NOTE),
    )


def summarize_allocation(sheet: DataFrame, hqs_without_targets: DataFrame) -> DataFrame:
    """Return one row of allocation metrics, computed from the sheet without unpivoting its months."""
    num_months = len(MONTH_NAMES)
    assignments = classify_slots(sheet).selectExpr(
        "listed",
        "vacant",
        "posexplode(array_append(filled, if(vacant > 0, manager_emp_id, NULL))) AS (holder_index, emp_id)",
    )
    is_first_assignment = F.col("holder_index") == 0
    metrics = summarize(
        assignments,
        [],
        source_rows=F.count_if(is_first_assignment),
        generated_source_rows=F.count_if(is_first_assignment),
        output_rows=total("listed", is_first_assignment) * num_months,
        unique_output_emp_ids=F.count_distinct("emp_id"),
        vacancy_source_rows=F.count_if(is_first_assignment & (F.col("vacant") > 0)),
        manager_allocations=total("vacant", is_first_assignment) * num_months,
    )
    return metrics.withColumn(
        "unmapped_hq_count", hqs_without_targets.select(F.count("*")).scalar()
    )


def compute_allocation_balance(sheet: DataFrame) -> DataFrame:
    """Split the value target for each territory and month into rep, manager and unallocated amounts."""
    staffing_keys = ("hq_code", "listed", "vacant", "no_of_be")
    target_totals = summarize(
        classify_slots(sheet),
        staffing_keys,
        **{name: F.sum(name) for name in MEASURE_COLUMNS},
    )

    def sum_shares(slot_count_sql: str) -> Column:
        return F.expr(
            f"sum(double(val_target) * ({slot_count_sql}) / greatest(no_of_be, 1))"
        )

    return summarize(
        unpivot_months(target_totals),
        ["hq_code", "month_num"],
        sheet_value=F.sum("val_target").cast(TARGET_SUM_TYPE),
        to_reps=sum_shares("listed - vacant"),
        to_managers=sum_shares("vacant"),
        unallocated=sum_shares("greatest(no_of_be, 1) - listed"),
    )


def _get_unique_reps(employees: DataFrame) -> DataFrame:
    reps = project(
        select_reps(employees),
        stored_id="emp_id",
        rep_id=strip("emp_id"),
        **{f"rep_{name}": strip_to_null(name) for name in REP_ATTRIBUTES},
    )
    return first_per_key(reps, ["rep_id"], "stored_id")
