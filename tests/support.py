"""Test data builders and assertion helpers."""

from __future__ import annotations

import io
import json
import zipfile
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import DecimalType

from salesloom.schemas import EMPLOYEES, REPORT_ROWS, TABLES, TableSpec

SALES_HEADER = ["Bill Date", "Stockist Code", "Product Code", "Qty", "Net Value"]


def make_arrow_table(spec: TableSpec, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the spec's schema. Missing IDs and row numbers auto-increment; others are null."""
    decimal_columns = {
        column.name
        for column in spec.schema
        if isinstance(column.dataType, DecimalType)
    }

    def cast_decimals(row: Mapping) -> dict:
        return {
            **row,
            **{
                name: Decimal(str(row[name]))
                for name in decimal_columns
                if row.get(name) is not None
            },
        }

    records = [
        {"id": n, "row_no": n, "edit_id": n} | cast_decimals(row)
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(spec.schema))


def table(spec: TableSpec, *rows: Mapping) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(spec, rows), spec.schema
    )


def make_df(**columns: Sequence) -> DataFrame:
    arrow_table = pa.table(columns)
    return SparkSession.active().createDataFrame(
        arrow_table, from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    )


def org(**managers: str | None) -> DataFrame:
    """Build a DataFrame of active employees from a mapping of employee ID to manager ID."""
    return table(
        EMPLOYEES,
        *[
            {"emp_id": e, "manager_emp_id": m, "active": True}
            for e, m in managers.items()
        ],
    )


def make_cell(value) -> dict:
    if value is None:
        return {"kind": "empty", "text": None}
    if isinstance(value, date):
        return {"kind": "date", "text": f"{value} 00:00:00"}
    return {"kind": "text" if isinstance(value, str) else "number", "text": str(value)}


def make_report(*rows: Sequence, name: str = "report.xlsx") -> DataFrame:
    """Build a DataFrame of worksheet rows for a single report file from Python values."""
    return table(
        REPORT_ROWS,
        *[
            {"file_name": name, "cells": [make_cell(value) for value in row]}
            for row in rows
        ],
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect a dict mapping each key to its value, or to a tuple for multiple columns. Keys must be unique."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def count_rows_read(job: Callable[[], object], log_dir: Path) -> int:
    """Run a job and return the number of rows its tasks read from files. Creates `log_dir` for the Spark event log."""
    log_dir.mkdir()
    spark = SparkSession.active()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_bytes().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [f.name for f in actual.schema if pa.types.is_floating(f.type)]
    sort_keys = [
        f'"{name}"' for name in actual.column_names if name not in float_columns
    ] + [f'round("{n}", 6)' for n in float_columns]
    actual, expected = (
        duckdb.from_arrow(rows).order(", ".join(sort_keys)).to_arrow_table()
        for rows in (actual, expected)
    )
    assert (
        actual.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(),
            expected[name].to_numpy(),
            1e-11,
            1e-11,
            err_msg=name,
        )


SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def sheet_xml(*rows: Sequence) -> str:
    """Serialize rows of Python values to worksheet XML, omitting cell references. Style 1 is a built-in date format."""

    def encode_cell(value) -> str:
        if value is None:
            return "<c/>"
        if isinstance(value, str):
            return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        if isinstance(value, date):
            return f'<c s="1"><v>{(value - date(1899, 12, 30)).days}</v></c>'
        return f"<c><v>{value}</v></c>"

    return "".join(f"<row>{''.join(map(encode_cell, row))}</row>" for row in rows)


def make_workbook(
    sheets: Mapping[str, str], settings: str = "", shared_strings: str = ""
) -> bytes:
    """Build an XLSX file from named sheets. Style 2 is a custom date format; 3 is a number format with letters."""
    parts = {
        f"sheet{n}": ("worksheet", f"<sheetData>{rows}</sheetData>")
        for n, rows in enumerate(sheets.values())
    }
    parts["text"] = ("sharedStrings", shared_strings)
    parts["looks"] = (
        "styles",
        '<numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;days&quot;"/></numFmts>'
        '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>',
    )
    sheet_elements = "".join(
        f'<sheet name="{name}" r:id="sheet{n}"/>' for n, name in enumerate(sheets)
    )
    relationships = "".join(
        f'<Relationship Id="{name}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{name}.xml"/>'
        for name, (kind, _) in parts.items()
    )
    files = {
        "workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">{settings}<sheets>{sheet_elements}</sheets></workbook>',
        "_rels/workbook.xml.rels": f"<Relationships>{relationships}</Relationships>",
        **{
            f"{name}.xml": f'<{kind} xmlns="{SPREADSHEET_NS}">{body}</{kind}>'
            for name, (kind, body) in parts.items()
        },
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in files.items():
            archive.writestr(zipfile.ZipInfo(f"xl/{name}"), text)
    return buffer.getvalue()


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)
