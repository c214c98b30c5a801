"""Bucketed sales and mapping tables for fast history lookups and attribution by stockist or territory.

Both are bucketed and sorted by ``stockist_key``, so Spark joins them without a shuffle, and a filter on the key prunes
the scan to one bucket. A second copy of the sales, bucketed by ``hq_key``, does the same for territories.

Each key combines a code with a salt (``lane``). To prevent bucket skew, a code with more rows than the average bucket
gets several salt values, which spread it across buckets. Its mapping rows are replicated for each salt value.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.operators.keyed import project, summarize
from salesloom.parallel import run_concurrently
from salesloom.sources.files import Folder, OwnedFolder
from salesloom.sources.scratch import save_parquet
from salesloom.tuning import TASK_ROWS, limit_task_size

KEY_COLUMNS = {"stockist_code": "stockist_key", "hq_code": "hq_key"}
LAYOUT_FILE = "layout.json"
# Each bucket is sorted by a single task.
ROWS_PER_BUCKET = TASK_ROWS
# The upper bound is Spark's default bucket limit.
MIN_BUCKETS, MAX_BUCKETS = 32, 100_000


class LookupStore:
    """Reader for a store written by ``write_lookup_store`` in any session. Its tables include the salted key columns."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        if not self._folder.exists(LAYOUT_FILE):
            raise FileNotFoundError(f"no lookup store was finished at {path}")
        self._layout = json.loads(self._folder.read_text(LAYOUT_FILE))
        self._data = f"{self._folder.address}/{self._layout['folder']}"

    def sales(self) -> DataFrame:
        return self._table("sales_by_stockist")

    def stockist_sales(self, stockist_code: str) -> DataFrame:
        """Return sales with this exact stockist code, scanning only the buckets for its salted keys."""
        return self._with_code(self.sales(), "stockist_code", stockist_code)

    def territory_sales(self, hq_code: str) -> DataFrame:
        """Return sales with this exact HQ code, scanning only the buckets for its salted keys."""
        return self._with_code(self._table("sales_by_hq"), "hq_code", hq_code)

    def mapping_by_lane(self) -> DataFrame:
        """Return the mapping replicated for each salt value (``lane``), for joining to sales on ``stockist_key``."""
        return self._table("mapping")

    def mapping(self) -> DataFrame:
        """Return the original, unsalted mapping."""
        return self.mapping_by_lane().filter("lane = 0").drop("lane", "stockist_key")

    def _with_code(self, sales_df: DataFrame, column: str, code: str) -> DataFrame:
        salt_info = (
            self._spark.read.parquet(f"{self._data}/lanes_by_{column}")
            .filter(F.col(column) == code)
            .first()
        )
        salted_keys = [
            f"{salt}:{code}" for salt in range(salt_info.lanes if salt_info else 1)
        ]
        return sales_df.filter(
            F.col(KEY_COLUMNS[column]).isin(salted_keys) & (F.col(column) == code)
        )

    def _table(self, name: str) -> DataFrame:
        table = self._layout["tables"][name]
        location = f"{self._data}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_catalog_table(self._spark) as temp_table:
            self._spark.sql(f"""
                CREATE TABLE {temp_table} ({table["columns"]}) USING parquet
                CLUSTERED BY ({table["key"]}) SORTED BY ({table["key"]}) INTO {self._layout["buckets"]} BUCKETS
                LOCATION '{location}'
            """)
            return self._spark.table(temp_table)


def write_lookup_store(
    sales_df: DataFrame, mapping_df: DataFrame, path: str, buckets: int | None = None
) -> LookupStore:
    """Write sales and mapping to a new lookup store. The commit is atomic, so an interrupted run restarts from scratch.

    A committed store is never overwritten. By default, the bucket count is derived from the sales row count.
    """
    spark = sales_df.sparkSession
    folder = Folder(sales_df.sparkSession, path)
    if folder.exists(LAYOUT_FILE):
        raise FileExistsError(f"{path} holds a lookup store already; name a new folder")
    n_sales = sales_df.count()
    data_folder = OwnedFolder(spark, path, "data-")
    buckets = buckets or min(
        max(math.ceil(n_sales / ROWS_PER_BUCKET), MIN_BUCKETS), MAX_BUCKETS
    )

    def compute_salt_counts(column: str) -> DataFrame:
        counts_df = summarize(
            sales_df,
            [column],
            lanes=F.ceil(F.count("*") * buckets / max(n_sales, 1)).cast("int"),
        )
        # Safe to broadcast: each hot key has more rows than the average bucket, so there are fewer hot keys than buckets.
        return F.broadcast(
            save_parquet(
                counts_df.filter("lanes > 1"),
                f"{data_folder.address}/lanes_by_{column}",
            )
        )

    salt_counts = {column: compute_salt_counts(column) for column in KEY_COLUMNS}
    salted_df = sales_df
    for column, key in KEY_COLUMNS.items():
        n_salts = F.when(F.isnull(column), buckets).otherwise(
            F.coalesce("lanes", F.lit(1))
        )
        salt = F.pmod(F.xxhash64(*sales_df.columns), n_salts)
        salted_df = project(
            salted_df.join(salt_counts[column], column, "left"),
            *salted_df.columns,
            **{key: _join_key(salt, column, "sale")},
        )
    replicated_df = mapping_df.join(
        salt_counts["stockist_code"], "stockist_code", "left"
    )
    replicated_df = project(
        replicated_df,
        *mapping_df.columns,
        lane=F.expr("explode(sequence(0, coalesce(lanes, 1) - 1))"),
    )
    salt = F.when(F.isnull("stockist_code"), F.hash(*mapping_df.columns)).otherwise(
        F.col("lane")
    )
    tables = {
        "sales_by_stockist": (salted_df.drop("hq_key"), "stockist_key"),
        "sales_by_hq": (salted_df, "hq_key"),
        "mapping": (
            replicated_df.withColumn(
                "stockist_key", _join_key(salt, "stockist_code", "mapping")
            ),
            "stockist_key",
        ),
    }

    def write_bucketed_table(name: str, df: DataFrame, key: str) -> tuple[str, dict]:
        # Repartitioning and bucketing use the same hash, so each task writes one bucket as a single sorted file.
        writer = df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        with _temporary_catalog_table(spark) as temp_table:
            writer.saveAsTable(
                temp_table, "parquet", path=f"{data_folder.address}/{name}"
            )
        return name, {
            "key": key,
            "columns": ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes),
        }

    # Above 200 buckets, Spark's shuffle also buffers each task's entire input in memory to sort it by bucket.
    with limit_task_size(spark):
        table_metadata = run_concurrently(
            spark,
            *(
                partial(write_bucketed_table, name, *table)
                for name, table in tables.items()
            ),
        )
    folder.publish_text(
        LAYOUT_FILE,
        json.dumps(
            {
                "folder": data_folder.name,
                "buckets": buckets,
                "tables": dict(table_metadata),
            }
        ),
    )
    return LookupStore(spark, path)


def _join_key(salt: Column, column: str, side: str) -> Column:
    """Build a salted join key. Null codes get a side-specific suffix so they never match in a join."""
    return F.concat(
        salt.cast("string"), F.coalesce(F.concat(F.lit(":"), column), F.lit(f" {side}"))
    )


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique catalog table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog. The table is external, so dropping it preserves its files.
    """
    name = f"lookup_store_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
