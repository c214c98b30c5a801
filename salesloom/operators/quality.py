"""Data quality checks for database-style integrity constraints on any table, and column profiling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from salesloom.functions.money import total
from salesloom.operators.edits import PAYLOAD_COLUMNS
from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.schemas import EDIT_LOG, EMPLOYEES, MAPPING, TABLES
from salesloom.sources.scratch import materialize

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Rule:
    """A named constraint on one or more columns of a table."""

    name: str
    table: str
    columns: Sequence[str]

    def offenders(self, tables: Tables) -> DataFrame:
        """Return one row per violation: ``rule``, ``table_name``, the invalid ``value`` and the ``row`` as JSON."""
        raise NotImplementedError

    def _report(self, df: DataFrame, value: Column | None = None) -> DataFrame:
        if value is None:
            value = F.concat_ws(
                ", ", *[F.col(name).cast("string") for name in self.columns]
            )
        row_json = F.to_json(F.struct("*"))
        return project(
            df,
            rule=F.lit(self.name),
            table_name=F.lit(self.table),
            value=value,
            row=row_json,
        )


@dataclass(frozen=True)
class NotNull(Rule):
    """The columns must not be null. Each null is a separate violation, with the column name as its value."""

    def offenders(self, tables: Tables) -> DataFrame:
        null_columns = F.array(
            *[F.when(F.isnull(name), f"{self.table}.{name}") for name in self.columns]
        )
        return self._report(
            tables[self.table], F.explode(F.array_compact(null_columns))
        )


@dataclass(frozen=True)
class Unique(Rule):
    """The combination of columns must be unique. As in SQL, rows with a null in any of them are exempt."""

    def offenders(self, tables: Tables) -> DataFrame:
        df = tables[self.table].dropna(subset=list(self.columns))
        duplicate_keys = summarize(df, self.columns, copies=F.count("*")).filter(
            F.col("copies") > 1
        )
        return self._report(
            skew_safe_join(df, duplicate_keys, self.columns, "left_semi")
        )


@dataclass(frozen=True)
class PrimaryKey(Rule):
    """The columns must be non-null and unique."""

    def offenders(self, tables: Tables) -> DataFrame:
        return check_rules(
            tables,
            [
                rule_cls(self.name, self.table, self.columns)
                for rule_cls in (NotNull, Unique)
            ],
        )


@dataclass(frozen=True)
class ForeignKey(Rule):
    """The columns must match a row of the parent table, unless any of them is null."""

    parent: str
    parent_columns: Sequence[str]

    def offenders(self, tables: Tables) -> DataFrame:
        parent_keys = (
            tables[self.parent]
            .select(*self.parent_columns)
            .toDF(*self.columns)
            .distinct()
        )
        df = tables[self.table].dropna(subset=list(self.columns))
        return self._report(skew_safe_join(df, parent_keys, self.columns, "left_anti"))


def check_rules(tables: Tables, rules: Iterable[Rule]) -> DataFrame:
    """Return the violations of all the rules."""
    return reduce(DataFrame.union, [rule.offenders(tables) for rule in rules])


def check_master_data(
    employees: DataFrame, mapping: DataFrame, edit_log: DataFrame
) -> DataFrame:
    """Check for duplicate employees, stockists and edits, unknown managers, and null employee or edit payload keys."""
    stored_tables = {
        EMPLOYEES.name: employees,
        MAPPING.name: mapping,
        EDIT_LOG.name: edit_log,
    }
    stored_rules = [
        PrimaryKey("employee_key", EMPLOYEES.name, EMPLOYEES.key),
        ForeignKey(
            "unknown_manager",
            EMPLOYEES.name,
            ["manager_emp_id"],
            EMPLOYEES.name,
            EMPLOYEES.key,
        ),
        Unique("repeated_stockist", MAPPING.name, ["stockist_code"]),
        Unique("repeated_edit", EDIT_LOG.name, ["edit_id"]),
    ]
    payload_tables = {
        table: edit_log.filter(F.col("table_name") == table).select(
            "edit_id", "action", f"{payload}.*"
        )
        for table, payload in PAYLOAD_COLUMNS.items()
    }
    payload_rules = [
        NotNull("null_key", table, TABLES[table].key) for table in payload_tables
    ]
    return check_rules(stored_tables, stored_rules).union(
        check_rules(payload_tables, payload_rules)
    )


def find_key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key, ``fault`` and ``row`` as JSON for each row with a null key column or a duplicate non-null key."""
    key_counts = summarize(df.dropna(subset=list(keys)), keys, copies=F.count("*"))
    # Materializing gives Spark the size of the duplicate keys, so it can broadcast a small set and avoid a shuffle.
    duplicate_keys = materialize(
        key_counts.filter("copies > 1").drop("copies"), "repeated-keys"
    )
    violations = {
        "null_key": df.filter(reduce(or_, map(F.isnull, keys))),
        "repeated": skew_safe_join(
            df.dropna(subset=list(keys)), duplicate_keys, keys, "left_semi"
        ),
    }
    row_json = F.to_json(F.struct(*df.columns))
    return DataFrame.union(
        *(
            project(invalid_rows, *keys, fault=F.lit(fault), row=row_json)
            for fault, invalid_rows in violations.items()
        )
    )


def profile_columns(tables: Tables) -> DataFrame:
    """Compute the row count, null count, exact distinct count and maximum string length per table and column."""
    unpivoted = reduce(
        DataFrame.union, [_unpivot_columns(name, df) for name, df in tables.items()]
    )
    group_keys = ["table_name", "column_name"]
    return summarize(
        summarize(unpivoted, [*group_keys, "is_text", "value"], rows=F.sum("rows")),
        group_keys,
        row_count=F.sum("rows"),
        null_count=total("rows", F.isnull("value")),
        distinct_count=F.count("value"),
        max_length=F.max(F.when(F.col("is_text"), F.length("value"))),
    )


def _unpivot_columns(table: str, df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell. An all-null row of weight 0 keeps the columns of an empty table in the profile."""
    placeholder_row = df.sparkSession.range(0, 1, numPartitions=1).selectExpr(
        "0 AS rows"
    )
    weighted = df.selectExpr("struct(*) AS cells", "1 AS rows").unionByName(
        placeholder_row, allowMissingColumns=True
    )
    stack_args = ", ".join(
        f"'{f.name}', {f.dataType == StringType()}, string(cells.`{f.name}`)"
        for f in df.schema
    )
    stacked = weighted.selectExpr(
        "rows",
        f"stack({len(df.schema)}, {stack_args}) AS (column_name, is_text, value)",
    )
    return stacked.withColumn("table_name", F.lit(table))
