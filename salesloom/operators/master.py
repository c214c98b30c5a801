"""Clean the manually maintained mapping master, compare it with the live mapping, and suggest mapping fixes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.text import strip_to_empty, strip_to_null
from salesloom.operators.coverage import STOCKIST_DETAILS
from salesloom.operators.keyed import (
    first_per_key,
    last_per_key,
    skew_safe_join,
    project,
    summarize,
    top_per_key,
)
from salesloom.operators.ranking import with_position
from salesloom.schemas import (
    MANAGER_SLOTS,
    MAPPING_COLUMNS,
    MAPPING_FROM_MASTER,
    REP_SLOTS,
    require_columns,
)
from salesloom.sources.scratch import materialize

ASSIGNMENT_COLUMNS = ("be_id_1", "be_id_2", "be_id_3", "asm_emp_id", "rsm_code")
COMPARED_FIELDS = ("distributor_code", "hq_code", "reps", *MANAGER_SLOTS)


def clean_master(master: DataFrame, *extra_cols: str) -> DataFrame:
    """Strip master values and rename columns to the mapping schema, keeping ``master_row_no`` and ``extra_cols``."""
    require_columns(
        master, ["row_no", *MAPPING_FROM_MASTER.values()], "the mapping master"
    )
    cleaned_cols = {
        name: strip_to_null(source) for name, source in MAPPING_FROM_MASTER.items()
    }
    return project(master, *extra_cols, master_row_no="row_no", **cleaned_cols)


def get_latest_master_rows(master: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest cleaned master row for each stockist. Later rows supersede earlier ones."""
    return _last_per_stockist(clean_master(master, *extra_cols), "master_row_no")


def merge_sheets_by_receipt(sheets: DataFrame, files: DataFrame) -> DataFrame:
    """Merge master sheets into one master, with ``row_no`` ordered by ``received_at``, file name and sheet row.

    Each row's original number is preserved as ``sheet_row_no``.
    """
    timestamped = skew_safe_join(
        sheets,
        materialize(files.select("file_name", "received_at"), "receipts"),
        ["file_name"],
    )
    numbered = with_position(timestamped, [], ["received_at", "file_name", "row_no"])
    return numbered.withColumnRenamed("row_no", "sheet_row_no").withColumnRenamed(
        "position", "row_no"
    )


def master_lookup(stockists: DataFrame, master: DataFrame) -> DataFrame:
    """Look up the latest master row for each ``stockist_code``, with a ``found`` flag."""
    joined = stockists.select("stockist_code").join(
        get_latest_master_rows(master), "stockist_code", "left"
    )
    return joined.withColumn("found", F.isnotnull("master_row_no"))


def with_proposal(stockists: DataFrame, master: DataFrame) -> DataFrame:
    """Add the master row to use as each stockist's template, as the struct ``proposal``, and its ``basis``.

    Uses the stockist's latest row (``stockist``), else the first row of its territory (``hq``), else null
    (``unresolved``). All fields come from a single row; nulls are never filled from another.
    """
    cleaned = clean_master(master).select(
        "master_row_no", "stockist_code", "hq_code", F.struct("*").alias("row")
    )
    stockist_lookup = project(
        _last_per_stockist(cleaned, "master_row_no"), "stockist_code", own="row"
    )
    first_per_hq = first_per_key(
        cleaned.filter(F.isnotnull("hq_code")), ["hq_code"], "master_row_no"
    )
    hq_lookup = project(first_per_hq, "hq_code", local="row")
    joined = skew_safe_join(
        stockists.join(stockist_lookup, "stockist_code", "left"),
        hq_lookup,
        ["hq_code"],
        "left",
    )
    basis = (
        F.when(F.isnotnull("own"), "stockist")
        .when(F.isnotnull("local"), "hq")
        .otherwise("unresolved")
    )
    return project(
        joined, *stockists.columns, basis=basis, proposal=F.coalesce("own", "local")
    )


def suggest_mappings(unmapped: DataFrame, master: DataFrame) -> DataFrame:
    """Suggest a full mapping row for each unmapped stockist. Those absent from the master keep their reported details."""
    reported_cols = ("stockist_code", *STOCKIST_DETAILS)
    proposals = with_proposal(
        project(unmapped, **{name: strip_to_null(name) for name in reported_cols}),
        master,
    )
    select_exprs = [
        (
            f"if(basis = 'stockist', proposal.{name}, {name}) AS {name}"
            if name in reported_cols
            else f"proposal.{name}"
        )
        for name in MAPPING_COLUMNS
    ]
    return proposals.selectExpr(*select_exprs, "basis", "proposal.master_row_no")


def suggest_staffing(no_rep_stockists: DataFrame, master: DataFrame) -> DataFrame:
    """Suggest reps and managers for each active stockist that has no rep."""
    cleaned = no_rep_stockists.withColumns(
        {name: strip_to_null(name) for name in ("stockist_name", "hq_code")}
    )
    staffing_cols = [
        f"proposal.{name}" for name in ("master_row_no", *REP_SLOTS, *MANAGER_SLOTS)
    ]
    return with_proposal(cleaned, master).select(
        *no_rep_stockists.columns, "basis", *staffing_cols
    )


def find_assignment_patterns(master: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rep and manager combinations per territory, as a guide for assigning new stockists."""
    cleaned = project(
        master,
        **{name: strip_to_empty(name) for name in ("hq_code", *ASSIGNMENT_COLUMNS)},
    ).filter("hq_code != ''")
    patterns = summarize(
        cleaned, ["hq_code", *ASSIGNMENT_COLUMNS], row_count=F.count("*")
    )
    pattern_counts = summarize(patterns, ["hq_code"], pattern_count=F.count("*"))
    first_patterns = top_per_key(patterns, ["hq_code"], ASSIGNMENT_COLUMNS, limit).join(
        pattern_counts, "hq_code"
    )
    return first_patterns.select(
        "hq_code", "position", *ASSIGNMENT_COLUMNS, "row_count", "pattern_count"
    )


def detect_mapping_drift(mapping: DataFrame, master: DataFrame) -> DataFrame:
    """Return stockists that are ``only_live``, ``only_master`` or ``changed``. Reps are compared as a set."""

    def build_comparison_struct() -> Column:
        reps = F.sort_array(F.array_distinct(F.array_compact(F.array(*REP_SLOTS))))
        return F.struct(
            *[reps.alias(name) if name == "reps" else name for name in COMPARED_FIELDS]
        )

    input_cols = (
        "stockist_code",
        "distributor_code",
        "hq_code",
        *REP_SLOTS,
        *MANAGER_SLOTS,
    )
    live = _last_per_stockist(
        project(mapping, "id", **{name: strip_to_null(name) for name in input_cols}),
        "id",
    )
    joined = project(
        live, "stockist_code", mapping_id="id", live=build_comparison_struct()
    ).join(
        project(
            get_latest_master_rows(master),
            "stockist_code",
            "master_row_no",
            kept=build_comparison_struct(),
        ),
        "stockist_code",
        "full",
    )
    status = (
        F.when(F.isnull("kept"), "only_live")
        .when(F.isnull("live"), "only_master")
        .otherwise("changed")
    )
    changed_fields = [
        F.when(F.expr(f"NOT live.{name} <=> kept.{name}"), name)
        for name in COMPARED_FIELDS
    ]
    return project(
        joined.filter("NOT live <=> kept"),
        "stockist_code",
        status=status,
        changed_fields=F.when(status == "changed", F.concat_ws(",", *changed_fields)),
        mapping_id="mapping_id",
        master_row_no="master_row_no",
    )


def _last_per_stockist(df: DataFrame, order_by: str) -> DataFrame:
    return last_per_key(
        df.filter(F.isnotnull("stockist_code")), ["stockist_code"], order_by
    )
