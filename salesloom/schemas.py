"""Table definitions: schemas, default values, keys and partitioning."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from salesloom.functions.fiscal import MONTH_NAMES, PERIOD_COLUMNS

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
FLAG = BooleanType()
STAMP = TimestampNTZType()
NUMBER = DecimalType(18, 2)
PLANNED = DecimalType(18, 4)
SHARE = DecimalType(18, 8)

REP_SLOTS = ("be_emp_id_1", "be_emp_id_2", "be_emp_id_3")
MANAGER_SLOTS = ("asm_emp_id", "rsm_emp_id", "zm_emp_id", "vp_emp_id")
SHEET_SLOTS = ("emp_id_1", "emp_id_2", "emp_id_3")

# The target sheet's (value, unit) column names for each fiscal month.
MONTH_COLUMNS = tuple(
    (f"{name.lower()}_val_tgt", f"{name.lower()}_unit_tgt") for name in MONTH_NAMES
)

# Mapping table column -> source column in the master sheet.
MAPPING_FROM_MASTER = {
    "distributor_code": "distributor_code",
    "distributor_name": "distributorname",
    "distributor_city": "distributorcity",
    "stockist_code": "stockist_code",
    "stockist_name": "stockist_name",
    "hq_code": "hq_code",
    "hq_name": "hq",
    "area": "area_name",
    "region": "region_name",
    "zone": "zone_name",
    "be_emp_id_1": "be_id_1",
    "be_emp_id_2": "be_id_2",
    "be_emp_id_3": "be_id_3",
    "asm_emp_id": "asm_emp_id",
    "rsm_emp_id": "rsm_code",
    "zm_emp_id": "zm_code",
    "vp_emp_id": "vp_code",
}
MAPPING_COLUMNS = tuple(MAPPING_FROM_MASTER)


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema, natural key, partition columns and default values for missing columns."""

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def check(self, df: DataFrame) -> DataFrame:
        """Validate that the DataFrame has every declared column with the expected type, and return it unchanged."""
        require_columns(df, self.columns, self.name)
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{column.name} is {actual_types[column.name]}, not {column.dataType.simpleString()}"
            for column in self.schema
            if actual_types[column.name] != column.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")
        return df


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source_name: str
) -> None:
    """Raise a ``SchemaError`` listing all missing required columns, if there are any."""
    actual_columns = set(df.columns)
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise SchemaError(f"{source_name} lacks the columns {', '.join(missing)}")


def _struct(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_fields(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, TEXT)


SALES = TableSpec(
    "primary_sales",
    _struct(
        id=LONG,
        period_year=INT,
        period_month=INT,
        bill_date=DateType(),
        **_string_fields(
            "distributor_code", "stockist_code", "stockist_name", "hq_code", "hq_name"
        ),
        **_string_fields(
            "mr_emp_id", "mr_name", "raw_product_code", "raw_product_name"
        ),
        quantity=NUMBER,
        amount=NUMBER,
        uploaded_at=STAMP,
        uploaded_by=TEXT,
    ),
    partition_by=PERIOD_COLUMNS,
)

MAPPING = TableSpec(
    "stockist_mapping", _struct(id=LONG, **_string_fields(*MAPPING_COLUMNS))
)

EMPLOYEES = TableSpec(
    "employees",
    _struct(
        **_string_fields(
            "emp_id",
            "name",
            "designation",
            "hq_code",
            "hq_name",
            "manager_emp_id",
            "state",
            "region",
        ),
        is_admin=FLAG,
        active=FLAG,
    ),
    key=("emp_id",),
    defaults={"is_admin": False, "active": True},
)

CLUBBING = TableSpec(
    "product_clubbing",
    _struct(
        **_string_fields(
            "raw_product_code", "canonical_brand", "canonical_product_code"
        )
    ),
    key=("raw_product_code",),
)

TARGETS = TableSpec(
    "targets",
    _struct(
        id=LONG,
        **_string_fields(
            "emp_id", "hq_code", "hq_name", "brand", "product_code", "state", "region"
        ),
        no_of_be=NUMBER,
        month_num=INT,
        month_name=TEXT,
        year=INT,
        val_target_total=PLANNED,
        unit_target_total=PLANNED,
        val_target_per_be=SHARE,
        unit_target_per_be=SHARE,
    ),
    partition_by=("year", "month_num"),
)

TARGET_SHEET = TableSpec(
    "target_sheet",
    _struct(
        row_no=LONG,
        **_string_fields("hq_code", "hq", "brand", "product_code", *SHEET_SLOTS),
        **_string_fields("manager_emp_id", "manager_name", "state", "region"),
        no_of_bes=NUMBER,
        **{name: PLANNED for pair in MONTH_COLUMNS for name in pair},
    ),
)

MASTER = TableSpec(
    "mapping_master",
    _struct(
        row_no=LONG,
        **_string_fields(
            *MAPPING_FROM_MASTER.values(), "gst_no", "place_of_supply", "remarks"
        ),
    ),
)

CELL = _struct(kind=TEXT, text=TEXT)
REPORT_ROWS = TableSpec(
    "report_rows", _struct(file_name=TEXT, row_no=LONG, cells=ArrayType(CELL))
)

WORKBOOKS = TableSpec(
    "workbooks",
    _struct(file_name=TEXT, folder=TEXT, content=BinaryType(), received_at=STAMP),
)
MASTER_WORKBOOKS = TableSpec(
    "master_workbooks", _struct(file_name=TEXT, content=BinaryType(), received_at=STAMP)
)

STOCK_STATEMENTS = TableSpec(
    "stock_statements",
    _struct(
        id=LONG,
        scope_emp_id=TEXT,
        period_year=INT,
        period_month=INT,
        opening_units=NUMBER,
        secondary_units=NUMBER,
        updated_by=TEXT,
        uploaded_at=STAMP,
        updated_at=STAMP,
    ),
    key=("scope_emp_id", *PERIOD_COLUMNS),
    partition_by=PERIOD_COLUMNS,
)

STOCK_ITEMS = TableSpec(
    "stock_statement_items",
    _struct(
        id=LONG,
        scope_emp_id=TEXT,
        period_year=INT,
        period_month=INT,
        **_string_fields(
            "stockist_code", "stockist_name", "product_code", "product_name", "brand"
        ),
        opening_units=NUMBER,
        secondary_units=NUMBER,
        sale_rate=NUMBER,
        updated_by=TEXT,
        uploaded_at=STAMP,
        updated_at=STAMP,
    ),
    key=("scope_emp_id", *PERIOD_COLUMNS, "stockist_code", "product_code"),
    partition_by=PERIOD_COLUMNS,
)

EDIT_LOG = TableSpec(
    "edit_log",
    _struct(
        edit_id=LONG,
        edited_at=STAMP,
        **_string_fields("edited_by", "table_name", "action"),
        employee=EMPLOYEES.schema,
        stock=StructType(
            [
                STOCK_ITEMS.schema[name]
                for name in (
                    *STOCK_ITEMS.key,
                    "opening_units",
                    "secondary_units",
                    "sale_rate",
                )
            ]
        ),
    ),
)

TABLES = {
    spec.name: spec
    for spec in (
        SALES,
        MAPPING,
        EMPLOYEES,
        CLUBBING,
        TARGETS,
        TARGET_SHEET,
        MASTER,
        REPORT_ROWS,
        WORKBOOKS,
        MASTER_WORKBOOKS,
        STOCK_STATEMENTS,
        STOCK_ITEMS,
        EDIT_LOG,
    )
}
