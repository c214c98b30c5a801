"""Validate the key constraints of stored tables, which are not enforced outside the source database."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from salesloom.operators.keyed import summarize
from salesloom.operators.quality import find_key_violations
from salesloom.schemas import (
    CLUBBING,
    SALES,
    STOCK_ITEMS,
    STOCK_STATEMENTS,
    TABLES,
    TEXT,
    require_columns,
)
from salesloom.sources.scratch import save_parquet
from salesloom.sources.stored import StoredTable

# Key columns by table name and key kind.
KEYS = {
    SALES.name: {"primary": ("id",)},
    CLUBBING.name: {"primary": CLUBBING.key},
    STOCK_STATEMENTS.name: {"primary": ("id",), "natural": STOCK_STATEMENTS.key},
    STOCK_ITEMS.name: {"primary": ("id",), "natural": STOCK_ITEMS.key},
}
KEY_FIELDS = {
    name: TABLES[table].schema[name]
    for table, keys in KEYS.items()
    for key in keys.values()
    for name in key
}
VIOLATION_COLUMNS = ("table_name", "key_kind", *KEY_FIELDS, "fault")
OFFENDING_ROWS_SCHEMA = StructType(
    [
        KEY_FIELDS.get(name, StructField(name, TEXT))
        for name in (*VIOLATION_COLUMNS, "row")
    ]
)


def check_stored_keys(
    spark: SparkSession, table_paths: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Check tables for key violations without modifying them.

    ``table_paths`` maps each table name to the path of a stored table or plain Parquet. Violating rows are written in
    full to ``offending_rows`` under ``output_dir``. Returns the ``row_count`` per violating key value, with the key
    columns under their original names.
    """
    violation_dfs = []
    for name, path in table_paths.items():
        table = StoredTable(spark, path)
        df = table.read() if table.exists() else spark.read.parquet(path)
        for kind, key in KEYS[name].items():
            require_columns(df, key, path)
            violation_dfs.append(
                find_key_violations(df, key).withColumns(
                    {"table_name": F.lit(name), "key_kind": F.lit(kind)}
                )
            )
    violations = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), violation_dfs
    )
    saved_violations = save_parquet(
        violations.to(OFFENDING_ROWS_SCHEMA), f"{output_dir}/offending_rows"
    )
    return summarize(saved_violations, VIOLATION_COLUMNS, row_count=F.count("*"))
