"""The ``workbooks`` Spark data source, for batch and streaming reads of a folder of workbooks::

    register_workbook_source(spark)
    spark.read.format("workbooks").load(folder).where("file_name = 'april/north.xlsx' AND is_active")
    spark.readStream.format("workbooks").option("ledger", progress_folder).load(folder)

The source emits one row per non-empty cell in every sheet. ``file_name`` is relative to the folder. An empty sheet
produces one row of kind ``empty``, and a corrupt or zero-byte file produces only one row of kind ``unreadable``.
Planning lists only file names and sizes; executors open and decode the files.

Options: ``pattern`` is a case-insensitive file name glob; ``partition_bytes`` is the target input size per task; and
``ledger`` is the folder in which a single stream logs the files it has discovered.

Spark 4.1 retains the filters last pushed down to a loaded Python source and applies them to every other use of that
DataFrame. Reload the source for each filter on ``file_name``, or use ``read_workbook_cells``, which avoids the problem.
"""

from __future__ import annotations

import json
import posixpath
import sys
from collections.abc import Iterable, Iterator
from datetime import datetime
from fnmatch import fnmatchcase
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    EqualTo,
    Filter,
    In,
    InputPartition,
    StringContains,
    StringEndsWith,
    StringStartsWith,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from salesloom.sources import xlsx
from salesloom.sources.task_files import resolve_filesystem

# Pickle the source and the decoder by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(xlsx)

FORMAT = "workbooks"
PATTERN = "*.xls[xm]"
# Workbooks are zipped XML, so a few megabytes are enough per task. Each file also adds a fixed open cost in bytes.
PARTITION_BYTES = 2 << 20
OPEN_COST_BYTES = 32 << 10
CELLS_PER_BATCH = 20_000
CELLS = pa.schema(
    {
        "file_name": pa.string(),
        "sheet_no": pa.int32(),
        "sheet_name": pa.string(),
        "is_active": pa.bool_(),
        "row_no": pa.int64(),
        "col_no": pa.int32(),
        "kind": pa.string(),
        "text_value": pa.string(),
        "number_value": pa.float64(),
        "date_value": pa.timestamp("us"),
    }
)
FILE_NAME_PREDICATES = {
    StringStartsWith: str.startswith,
    StringEndsWith: str.endswith,
    StringContains: str.__contains__,
}

# Maps file name to size in bytes.
Files = dict[str, int]


def register_workbook_source(spark: SparkSession) -> None:
    """Register the data source with a session and enable filter pushdown for Python sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WorkbookSource)


def read_workbook_cells(
    spark: SparkSession, folder: str, where: Column | str = "true", **options
) -> DataFrame:
    """Read the cells that match a predicate from a folder of workbooks. Files pruned by name are not opened."""
    register_workbook_source(spark)
    # The nondeterministic filter blocks pushdown of later filters, so the result is safe to reuse.
    return (
        spark.read.load(folder, FORMAT, **options)
        .where(where)
        .where("monotonically_increasing_id() >= 0")
    )


def watch_workbook_cells(
    spark: SparkSession, folder: str, ledger: str, **options
) -> DataFrame:
    """Stream workbook cells, ingesting each file name once. Files must be moved into the folder atomically."""
    register_workbook_source(spark)
    return spark.readStream.load(folder, FORMAT, ledger=ledger, **options)


class WorkbookSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> StructType:
        return from_arrow_schema(CELLS, prefer_timestamp_ntz=True)

    def reader(self, schema: StructType) -> DataSourceReader:
        return _BatchReader(self.options)

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _StreamReader(self.options)


class _FolderReader:
    """File listing, partition planning and decoding shared by the batch and stream readers."""

    def __init__(self, options: dict[str, str]):
        self._folder = options["path"].rstrip("/")
        self._pattern = options.get("pattern", PATTERN).lower()
        self._partition_bytes = int(options.get("partition_bytes", PARTITION_BYTES))

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(self._folder)
        for name in partition.value:
            # A storage error does not mean the file is corrupt, so let the task fail and Spark retry it.
            with fs.open_input_file(f"{root}/{name}") as file:
                content = file.read()
            yield from _decode(name, content)

    def _list(self, names: Iterable[str] | None = None) -> Files:
        """List the files matching the pattern. If ``names`` is given, look those up without listing the folder."""
        fs, root = resolve_filesystem(self._folder)
        targets = (
            FileSelector(root, recursive=True)
            if names is None
            else [f"{root}/{name}" for name in names]
        )
        file_sizes = {
            file.path[len(root) + 1 :]: file.size
            for file in fs.get_file_info(targets)
            if file.is_file
        }
        return {
            name: size
            for name, size in file_sizes.items()
            if fnmatchcase(name.lower(), self._pattern)
        }

    def _divide(self, files: Files) -> list[InputPartition]:
        """Bin-pack files into partitions of similar size, largest first to avoid straggler tasks."""
        partitions = [InputPartition([])]
        current_bytes = 0
        for name in sorted(files, key=lambda name: (-files[name], name)):
            if current_bytes >= self._partition_bytes:
                partitions.append(InputPartition([]))
                current_bytes = 0
            partitions[-1].value.append(name)
            current_bytes += files[name] + OPEN_COST_BYTES
        return partitions


class _BatchReader(_FolderReader, DataSourceReader):
    _filters: tuple[Filter, ...] = ()

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        supported_types = (EqualTo, In, *FILE_NAME_PREDICATES)
        self._filters = tuple(
            f
            for f in filters
            if isinstance(f, supported_types) and f.attribute == ("file_name",)
        )
        return filters

    def partitions(self) -> list[InputPartition]:
        name_sets = [{f.value} for f in self._filters if isinstance(f, EqualTo)]
        name_sets += [set(f.value) for f in self._filters if isinstance(f, In)]
        files = self._list(
            filter(_is_safe_file_name, set.intersection(*name_sets))
            if name_sets
            else None
        )
        for f in self._filters:
            if predicate := FILE_NAME_PREDICATES.get(type(f)):
                files = {
                    name: size
                    for name, size in files.items()
                    if predicate(name, f.value)
                }
        return self._divide(files)


class _StreamReader(_FolderReader, DataSourceStreamReader):
    """Stream reader whose offset is the number of ledger entries. Each entry lists the new files found by one poll.

    This keeps offsets small and replays deterministic, and no file is treated as late because of its name or timestamp.
    """

    def __init__(self, options: dict[str, str]):
        super().__init__(options)
        if "ledger" not in options:
            raise ValueError(
                "a stream of workbooks needs the option ledger, a folder beside its checkpoint"
            )
        self._ledger = options["ledger"]
        self._arrivals = 0
        self._seen = set()

    def initialOffset(self) -> dict:
        return {"arrivals": 0}

    def latestOffset(self) -> dict:
        fs, ledger = resolve_filesystem(self._ledger)
        while fs.get_file_info(
            next_entry_path := f"{ledger}/{self._arrivals}.json"
        ).is_file:
            self._seen.update(self._arrival(self._arrivals))
            self._arrivals += 1
        if new_files := {
            name: size for name, size in self._list().items() if name not in self._seen
        }:
            fs.create_dir(ledger)
            with fs.open_output_stream(f"{next_entry_path}.draft") as temp_file:
                temp_file.write(json.dumps(new_files).encode())
            fs.move(f"{next_entry_path}.draft", next_entry_path)
        return {"arrivals": self._arrivals + bool(new_files)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        entries = map(self._arrival, range(start["arrivals"], end["arrivals"]))
        return self._divide(
            {name: size for files in entries for name, size in files.items()}
        )

    def _arrival(self, entry_index: int) -> Files:
        fs, ledger = resolve_filesystem(self._ledger)
        with fs.open_input_file(f"{ledger}/{entry_index}.json") as entry:
            return json.load(entry)


def _is_safe_file_name(name: str | None) -> bool:
    """Return whether the name is a normalized relative path. Others, such as ``../x.xlsx``, must not be looked up."""
    return bool(name) and posixpath.normpath(f"/folder/{name}") == f"/folder/{name}"


def _decode(file_name: str, content: bytes) -> list[pa.RecordBatch]:
    """Decode a file into record batches, buffering all sheets so that a corrupt file emits no partial output."""
    try:
        cells = _iter_cells(file_name, xlsx.Workbook(content))
        return [
            pa.RecordBatch.from_pylist(list(chunk), CELLS)
            for chunk in batched(cells, CELLS_PER_BATCH)
        ]
    except xlsx.DECODE_ERRORS:
        return [
            pa.RecordBatch.from_pylist(
                [{"file_name": file_name, "kind": "unreadable"}], CELLS
            )
        ]


def _iter_cells(file_name: str, workbook: xlsx.Workbook) -> Iterator[dict]:
    parsers = {"text": str, "number": float, "date": datetime.fromisoformat}
    for index, name in enumerate(workbook.names):
        sheet = {
            "file_name": file_name,
            "sheet_no": index + 1,
            "sheet_name": name,
            "is_active": index == workbook.active,
        }
        records = (
            sheet
            | {
                "row_no": row_no,
                "col_no": col_no,
                "kind": kind,
                f"{kind}_value": parsers[kind](text),
            }
            for row_no, cells in workbook.rows(index)
            for col_no, (kind, text) in enumerate(cells, start=1)
            if kind != "empty"
        )
        yield next(records, sheet | {"kind": "empty"})
        yield from records
