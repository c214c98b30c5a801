"""Incremental sales attribution over streams of sales and stockist mapping updates.

The two streams share one small state row per stockist, holding its latest mapping update, if any. Each micro-batch
attributes its sales to the current owners. For a remapped stockist, it also retracts the stored totals and reattributes
the underlying sales. Totals are partitioned by fiscal year and stockist hash bucket, so an upload rewrites only its
year and a remap only its stockist's bucket.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesloom.functions.fiscal import PERIOD_COLUMNS
from salesloom.functions.money import AMOUNT_TYPE, null_to_zero
from salesloom.functions.text import strip_to_empty
from salesloom.operators.attribution import (
    UNOWNED_SHARE,
    build_attributed_sums,
    aggregate_owner_shares,
    from_parts_rounded,
)
from salesloom.operators.keyed import project, summarize
from salesloom.operators.master import clean_master
from salesloom.operators.teams import sum_over_teams
from salesloom.schemas import MANAGER_SLOTS, REP_SLOTS
from salesloom.sources.scratch import materialize, scratch_folder, short_lived_scratch
from salesloom.sources.stored import JobStep, StoredTable
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming import accounts
from salesloom.streaming.inbox import start, state_partitions
from salesloom.tuning import TASK_ROWS

# Pickle the accounts module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(accounts)

BUCKETS = 16
# The sales columns that the job reads.
LIVE_INPUT = ("stockist_code", *PERIOD_COLUMNS, "quantity", "amount")
TOTALS_KEY = ("be_emp_id", "stockist_code", *PERIOD_COLUMNS)
# Columns of the totals table that are internal to the job.
INTERNAL_COLUMNS = ("quantity_parts", "amount_parts", "parts", "shares", "bucket")


def live_credit(warehouse: Warehouse) -> StoredTable:
    """Return the totals table maintained by ``start_live_credit_stream``.

    The ``*_parts`` columns hold the exact sums from which the rounded measures are derived. ``parts`` and ``shares``
    are the owner's allocation per sale, so the original sales totals can be recovered from any row.
    """
    schema_ddl = (
        "be_emp_id string, stockist_code string, period_year int, period_month int, row_count bigint, "
        "quantity decimal(28,4), amount decimal(28,4), quantity_parts decimal(38,2), amount_parts decimal(38,2), "
        "parts bigint, shares bigint, bucket int"
    )
    return warehouse.derived(
        "live_credit",
        ["period_year", "bucket"],
        StructType.fromDDL(schema_ddl),
        gather=False,
    )


def start_live_credit_stream(
    sales: DataFrame,
    updates: DataFrame,
    mapping: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that maintains attributed totals per owner, stockist and period from sales and master row streams.

    After each batch, the totals reflect all sales so far under the latest mapping, regardless of arrival order. The
    update with the highest ``row_no`` wins for each stockist. The initial ``mapping`` is snapshotted on the first run,
    and restarts reuse that snapshot. Writes are idempotent, so a replayed batch is not double-counted.
    """
    spark = warehouse.spark
    totals = live_credit(warehouse)
    initial_shares = _load_initial_shares(mapping, warehouse)

    @short_lived_scratch()
    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Fully evaluate the batch even if it was already applied; otherwise its state would not be committed.
        staging_path = f"{scratch_folder(spark, 'credit-events')}/rows"
        batch.write.parquet(staging_path)
        # The streaming session plans without adaptive query execution, so continue in the caller's session.
        _apply_events(
            spark.read.schema(batch.schema).parquet(staging_path),
            initial_shares,
            totals,
            JobStep("credit live", batch_id),
        )

    writer = (
        _build_events(sales, updates)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    with state_partitions(spark, spark.sparkContext.defaultParallelism):
        return start(writer, warehouse, "live_credit", every)


def get_live_team_sales(warehouse: Warehouse, teams: DataFrame) -> DataFrame:
    """Return each team's ``quantity`` and ``amount`` per period, as of the last completed micro-batch.

    Reads the totals stored by ``start_live_credit_stream`` rather than the sales, so it is safe to call while the
    stream runs. ``teams`` is the output of ``index_teams``. A remap moves a stockist's history between teams, and an
    employee transfer does not require restarting the stream.
    """
    measures = ["quantity", "amount"]
    owner_totals = (
        live_credit(warehouse)
        .read()
        .dropna(subset="be_emp_id")
        .withColumnRenamed("be_emp_id", "emp_id")
    )
    employee_totals = summarize(
        owner_totals,
        ["emp_id", *PERIOD_COLUMNS],
        **{name: F.sum(f"{name}_parts") for name in measures},
    )
    return sum_over_teams(employee_totals, teams, measures, PERIOD_COLUMNS).withColumns(
        {name: from_parts_rounded(name) for name in measures}
    )


def _load_initial_shares(mapping: DataFrame, warehouse: Warehouse) -> DataFrame:
    table = warehouse.derived("live_credit_opening_owners")
    if not table.exists():
        table.replace(aggregate_owner_shares(mapping))
    elif "parts" not in table.read().columns:
        raise ValueError(
            f"{warehouse.path} holds live credit in an earlier layout; start over in a new warehouse"
        )
    return table.read()


def _build_events(sales: DataFrame, updates: DataFrame) -> DataFrame:
    """Union partial sales sums, each update's ``row_no``, and each affected stockist's latest update (``deciding``)."""
    measures = {
        name: null_to_zero(name).cast(AMOUNT_TYPE) for name in ("quantity", "amount")
    }
    periods = {name: F.col(name).cast("int") for name in PERIOD_COLUMNS}
    sales_lines = project(
        sales, "stockist_code", **periods, lines=F.expr("1L"), **measures
    )
    partial_sums = sales_lines.mapInArrow(
        accounts.sum_by_account, f"{accounts.KEY_COLUMNS}, {accounts.SUM_COLUMNS}"
    )
    # Spark uses a sort-based aggregation to find the latest update, so deduplicate stockist codes in each task first.
    stockist_codes = sales.select("stockist_code").mapInArrow(
        accounts.sum_by_account, "stockist_code string"
    )

    valid_updates = clean_master(updates).dropna(
        subset=["stockist_code", "master_row_no"]
    )
    candidates = project(
        valid_updates,
        stockist=_stockist_key(),
        update=F.struct("master_row_no", *REP_SLOTS, *MANAGER_SLOTS),
    )
    stockist_events = candidates.unionByName(
        project(stockist_codes, stockist=_stockist_key()), allowMissingColumns=True
    )
    latest_updates = summarize(stockist_events, ["stockist"], deciding=F.max("update"))
    update_keys = project(
        valid_updates, stockist=_stockist_key(), row_no="master_row_no"
    )
    return latest_updates.unionByName(
        update_keys, allowMissingColumns=True
    ).unionByName(partial_sums, allowMissingColumns=True)


def _apply_events(
    events: DataFrame, initial_shares: DataFrame, totals: StoredTable, step: JobStep
) -> None:
    """Merge a micro-batch from ``_build_events`` into the totals table."""
    latest_updates = events.filter("deciding IS NOT NULL").select(
        "stockist", "deciding.*"
    )
    update_keys = project(
        events.filter("row_no IS NOT NULL"), "stockist", master_row_no="row_no"
    )
    remapped = materialize(
        latest_updates.join(update_keys, update_keys.columns, "left_semi").select(
            "stockist"
        ),
        "remapped",
    )
    same_stockist = _stockist_key() == F.col("stockist")

    account_sales = events.filter("lines IS NOT NULL").select(
        "stockist_code", *PERIOD_COLUMNS, *accounts.SUMS
    )
    if buckets := [
        bucket
        for (bucket,) in remapped.select(_bucket(F.col("stockist")))
        .distinct()
        .collect()
    ]:
        retracted_totals = (
            totals.read()
            .filter(F.col("bucket").isin(buckets))
            .join(remapped, same_stockist, "left_semi")
        )
        account_sales = account_sales.unionByName(
            _recover_account_totals(retracted_totals)
        )
    account_sales = materialize(
        account_sales.withColumn("bucket", _bucket(_stockist_key())), "credit-changes"
    )
    if not (affected_partitions := totals.partitions_of(account_sales)):
        return

    # An update applies to sales with the trimmed code and drops the mapping rows of whitespace-padded variants.
    updated_shares = aggregate_owner_shares(
        latest_updates.withColumnRenamed("stockist", "stockist_code")
    )
    shares = initial_shares.join(
        latest_updates, same_stockist, "left_anti"
    ).unionByName(updated_shares)
    attributed = (
        account_sales.join(shares, "stockist_code", "left")
        .fillna(UNOWNED_SHARE)
        .withColumnRenamed("emp_id", "be_emp_id")
    )
    key_cols = [*TOTALS_KEY, "parts", "shares", "bucket"]
    increments = attributed.selectExpr(
        *key_cols,
        "lines * shares AS row_count",
        "quantity * parts AS quantity_parts",
        "amount * parts AS amount_parts",
    )
    existing_totals = totals.read(affected_partitions)
    retained_totals = existing_totals.join(remapped, same_stockist, "left_anti").select(
        *increments.columns
    )
    repartitioned = _repartition_for_write(
        retained_totals.union(increments),
        existing_totals.count() + account_sales.count(),
        len({bucket for _, bucket in affected_partitions}),
    )
    merged_totals = summarize(
        repartitioned,
        [*key_cols, "piece"],
        **{name: F.sum(name) for name in build_attributed_sums()},
    )
    rounded_measures = {
        name: from_parts_rounded(f"{name}_parts") for name in ("quantity", "amount")
    }
    totals.replace_partitions(
        merged_totals.withColumns(rounded_measures).drop("piece"),
        affected_partitions,
        step,
    )


def _repartition_for_write(
    totals: DataFrame, num_rows: int, num_buckets: int
) -> DataFrame:
    """Split each bucket into partitions of about ``TASK_ROWS`` rows, so the aggregation and write share one shuffle."""
    splits_per_bucket = math.ceil(num_rows / (num_buckets * TASK_ROWS))
    partition_id = F.col("bucket") * splits_per_bucket + F.pmod(
        F.xxhash64("stockist_code"), F.lit(splits_per_bucket)
    )
    return totals.withColumn("piece", partition_id.cast("int")).repartitionById(
        BUCKETS * splits_per_bucket, "piece"
    )


def _recover_account_totals(totals: DataFrame) -> DataFrame:
    """Recover each account's pre-attribution totals. Every owner's row gives the same values, so deduplicate them."""
    measures = [
        f"CAST({name}_parts / parts AS decimal(38,2)) AS {name}"
        for name in ("quantity", "amount")
    ]
    return totals.selectExpr(
        "stockist_code", *PERIOD_COLUMNS, "row_count DIV shares AS lines", *measures
    ).distinct()


def _stockist_key() -> Column:
    return strip_to_empty("stockist_code")


def _bucket(stockist: Column) -> Column:
    return F.pmod(F.hash(stockist), F.lit(BUCKETS))
