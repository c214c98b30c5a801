"""Parse decoded spreadsheets into tables: individual cells, the wide target sheet and the mapping master."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StringType

from salesloom.functions.cells import as_code
from salesloom.functions.fiscal import MONTH_NAMES
from salesloom.functions.text import (
    contains_all_pattern,
    stripped_equals_pattern,
    equals_pattern,
    strip_to_null,
)
from salesloom.operators.allocation import MEASURE_COLUMNS, unpivot_months
from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.operators.layouts import ColumnLocator, detect_headers
from salesloom.schemas import (
    MAPPING_FROM_MASTER,
    MASTER,
    MONTH_COLUMNS,
    TARGET_SHEET,
    TableSpec,
)
from salesloom.sources.scratch import checkpoint

# Sheet name and column headers of the target sheet.
TARGET_SHEET_NAME = "HQ wise Month wise"
TARGET_HEADINGS = {
    "hq_code": "HQ Code",
    "hq": "HQ",
    "brand": "Brand",
    "product_code": "Product Code",
    "emp_id_1": "EMP Id - 1",
    "emp_id_2": "EMP Id - 2",
    "emp_id_3": "EMP Id - 3",
    "manager_emp_id": "Manager EMP Id",
    "manager_name": "Name of Manager",
    "state": "State",
    "region": "Region",
    "no_of_bes": "No. of BEs",
}
OPTIONAL_TARGET_COLUMNS = ("manager_name", "state", "region")
TARGET_HEADER_ROW = 2

# Column headers of the manually maintained mapping master.
MASTER_HEADINGS = {
    "distributor_code": "Distributor Code",
    "distributorname": "Distributorname",
    "distributorcity": "Distributorcity",
    "stockist_code": "Stockist Code",
    "stockist_name": "Stockist Name",
    "hq_code": "HQ Code",
    "hq": "HQ",
    "area_name": "Area Name",
    "region_name": "Region Name",
    "zone_name": "Zone Name",
    "be_id_1": "BE Id - 1",
    "be_id_2": "BE Id - 2",
    "be_id_3": "BE Id - 3",
    "asm_emp_id": "ASM EMP id",
    "rsm_code": "RSM Code",
    "zm_code": "ZM Code",
    "vp_code": "VP Code",
    "gst_no": "Gst No",
    "place_of_supply": "Place Of Supply",
    "remarks": "Remarks",
}


class SheetTable(NamedTuple):
    """Parsed sheets: typed ``rows`` with file_name and row_no, ``rejected`` files with the rejection reason, and
    ``absent``, with one row per optional column missing from an accepted file."""

    rows: DataFrame
    rejected: DataFrame
    absent: DataFrame


def extract_sheet_cells(rows: DataFrame, failures: DataFrame) -> DataFrame:
    """Return one typed row per non-empty cell, plus one row per failed file with the failure reason in ``kind``."""
    exploded = rows.select(
        "file_name",
        "sheet_name",
        "row_no",
        F.posexplode("cells").alias("index", "cell"),
    )
    kind = F.col("cell.kind")
    text = F.col("cell.text")
    values = project(
        exploded.filter(kind != "empty"),
        *("file_name", "sheet_name", "row_no"),
        col_no=F.col("index") + 1,
        kind=kind,
        text_value=F.when(kind == "text", text),
        number_value=F.when(kind == "number", text.try_cast("double")),
        date_value=F.when(kind == "date", text.try_cast("timestamp_ntz")),
    )
    return values.unionByName(
        failures.withColumnRenamed("problem", "kind"), allowMissingColumns=True
    )


def catalog_sheets(cells: DataFrame) -> DataFrame:
    """Summarize cells from the ``workbooks`` source into one row per sheet and one per ``unreadable`` file."""
    kind = F.col("kind")
    measures = {
        "filled_rows": F.count_distinct("row_no"),
        "last_row": F.max("row_no"),
        "last_col": F.max("col_no"),
        **{
            f"{name}_cells": F.count_if(kind == name)
            for name in ("text", "number", "date")
        },
        "first_date": F.min("date_value"),
        "last_date": F.max("date_value"),
    }
    return summarize(
        cells.withColumn(
            "status", F.when(kind == "unreadable", kind).otherwise("read")
        ),
        ["file_name", "sheet_no", "status", "sheet_name", "is_active"],
        **{
            name: F.when(F.col("status") == "read", measure)
            for name, measure in measures.items()
        },
    )


def parse_sheet_table(
    rows: DataFrame,
    header_row: int,
    locators: Mapping[str, ColumnLocator],
    types: Mapping[str, DataType],
    required: Sequence[str],
) -> SheetTable:
    """Parse the columns in ``types`` from the rows below a fixed header row, rejecting files missing a required column.

    Text is preserved verbatim. In numeric columns, non-numeric cells become null.
    """
    headers = detect_headers(rows, range(header_row, header_row + 1))
    # Use one map instead of a column per field: the cost of optimizing a filter doubles with each computed column in it.
    column_map = F.map_from_arrays(
        F.lit(list(types)),
        F.array(*[locators[name].position_in("headings") for name in types]),
    )
    header_positions = project(headers, "file_name", columns=column_map)
    layouts = (
        rows.select("file_name").distinct().join(header_positions, "file_name", "left")
    )
    missing_required = F.filter(
        F.lit(list(required)), lambda name: F.isnull(F.try_element_at("columns", name))
    )
    files = checkpoint(
        layouts.withColumn("lacking", F.array_join(missing_required, ", "))
    )
    rejected = files.filter("lacking != ''").selectExpr(
        "file_name", "'missing_columns: ' || lacking AS problem"
    )

    def parse_column(name: str) -> Column:
        cell = f"try_element_at(cells, columns['{name}'])"
        if types[name] == StringType():
            return F.expr(f"{cell}.text")
        return F.expr(
            f"try_cast(if({cell}.kind = 'number', {cell}.text, NULL) AS {types[name].simpleString()})"
        )

    valid_files = files.filter("lacking = ''")
    missing_optional = valid_files.selectExpr(
        "file_name", "explode(columns) AS (column, position)"
    ).filter("position IS NULL")
    data_rows = skew_safe_join(
        rows.filter(F.col("row_no") > header_row), valid_files, ["file_name"]
    )
    typed_rows = project(
        data_rows, "file_name", "row_no", **{name: parse_column(name) for name in types}
    )
    return SheetTable(typed_rows, rejected, missing_optional.drop("position"))


def read_target_sheet(rows: DataFrame) -> SheetTable:
    """Parse target sheets into the ``target_sheet`` schema for allocation."""
    types = _get_column_types(TARGET_SHEET)
    required = [name for name in types if name not in OPTIONAL_TARGET_COLUMNS]
    return parse_sheet_table(
        rows, TARGET_HEADER_ROW, _build_target_fields(), types, required
    )


def read_target_drafts(rows: DataFrame) -> SheetTable:
    """Parse draft target sheets and unpivot each territory row by month. Employee columns are not required."""
    keys = ("hq_code", "brand", "product_code")
    types = {
        **dict.fromkeys(keys, StringType()),
        **dict.fromkeys(MEASURE_COLUMNS, DoubleType()),
    }
    wide = parse_sheet_table(
        rows, TARGET_HEADER_ROW, _build_target_fields(), types, list(types)
    )
    cleaned = wide.rows.withColumns({name: strip_to_null(name) for name in keys})
    unpivoted = unpivot_months(cleaned.filter(F.isnotnull("hq_code")))
    return wide._replace(
        rows=unpivoted.select(
            "file_name",
            "row_no",
            "month_num",
            "month_name",
            *keys,
            "val_target",
            "unit_target",
        )
    )


def read_master_sheet(
    rows: DataFrame, required: Sequence[str] = tuple(MAPPING_FROM_MASTER.values())
) -> SheetTable:
    """Parse master sheets into the ``mapping_master`` schema. For duplicate headers, the last column is used."""
    locators = {
        name: ColumnLocator(stripped_equals_pattern(header), pick="last")
        for name, header in MASTER_HEADINGS.items()
    }
    normalized = rows.withColumn("cells", F.transform("cells", as_code))
    return parse_sheet_table(
        normalized, 1, locators, _get_column_types(MASTER), required
    )


def _build_target_fields() -> dict[str, ColumnLocator]:
    locators = {
        name: ColumnLocator(equals_pattern(header))
        for name, header in TARGET_HEADINGS.items()
    }
    for month, (value_col, units_col) in zip(MONTH_NAMES, MONTH_COLUMNS, strict=True):
        locators[value_col] = ColumnLocator(contains_all_pattern(month, "VAL", "TGT"))
        locators[units_col] = ColumnLocator(contains_all_pattern(month, "UNIT", "TGT"))
    return locators


def _get_column_types(spec: TableSpec) -> dict[str, DataType]:
    return {
        column.name: column.dataType
        for column in spec.schema
        if column.name != "row_no"
    }
