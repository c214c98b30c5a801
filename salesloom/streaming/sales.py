"""Streaming jobs that maintain tables derived from uploaded sales rows.

Each query uses a snapshot of the master data taken at startup. Only the batch operators reattribute historical sales
after a master data correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from salesloom.functions.fiscal import (
    PERIOD_COLUMNS,
    has_period,
    since_year_one,
    upload_group_id,
)
from salesloom.functions.money import null_to_zero, total
from salesloom.operators.attribution import (
    SALE_CONTEXT_COLUMNS,
    attribute_sales,
    compute_team_parts,
)
from salesloom.operators.coverage import filter_unmapped
from salesloom.operators.hierarchy import management_chains
from salesloom.operators.keyed import skew_safe_join, summarize
from salesloom.operators.performance import (
    build_achievement_columns,
    aggregate_team_targets,
)
from salesloom.operators.uploads import batch_measures
from salesloom.sources.scratch import checkpoint, materialize
from salesloom.sources.stored import JobStep, StoredTable
from salesloom.sources.warehouse import Warehouse
from salesloom.streaming.inbox import start, state_partitions

CREDITED_SALES = "credited_sales"
WATCH_LIST_BUCKETS = 32

# The sales columns that each job reads.
CREDIT_INPUT = ("id", *SALE_CONTEXT_COLUMNS, "raw_product_code", "quantity", "amount")
UPLOADS_INPUT = (*PERIOD_COLUMNS, "amount", "uploaded_at", "uploaded_by")
ACHIEVEMENT_INPUT = (*PERIOD_COLUMNS, "stockist_code", "amount", "uploaded_at")
UNMAPPED_INPUT = ("id", "stockist_code", "hq_code", "amount", "uploaded_at")


def credit_arriving_sales(
    sales: DataFrame,
    mapping: DataFrame,
    clubbing: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Append attributed sales to the ``credited_sales`` Parquet sink exactly once, partitioned by period."""
    writer = (
        attribute_sales(sales, mapping, clubbing)
        .writeStream.format("parquet")
        .partitionBy(*PERIOD_COLUMNS)
    )
    return start(
        writer.option("path", f"{warehouse.path}/{CREDITED_SALES}"),
        warehouse,
        CREDITED_SALES,
        every,
    )


def read_credited_sales(warehouse: Warehouse) -> DataFrame:
    """Read the attributed sales written by ``credit_arriving_sales``."""
    schema = StructType.fromDDL(
        "sale_id bigint, period_year int, period_month int, bill_date date, stockist_code string, hq_code string, "
        "hq_name string, brand string, canonical_product_code string, be_emp_id string, quantity double, amount double"
    )
    return (
        warehouse.spark.read.schema(schema)
        .parquet(f"{warehouse.path}/{CREDITED_SALES}")
        .select(*schema.names)
    )


def upload_list(warehouse: Warehouse) -> StoredTable:
    """Return the output table of ``track_uploads``."""
    schema_ddl = (
        "upload_group_id string, period_year int, period_month int, row_count bigint, total_amount decimal(28,2), "
        "uploaded_at timestamp_ntz, uploaded_by string"
    )
    return warehouse.derived(
        "upload_list", ["period_year"], StructType.fromDDL(schema_ddl)
    )


def track_uploads(
    sales: DataFrame,
    warehouse: Warehouse,
    lateness: str | None = None,
    every: str | None = None,
    stores: int = 4,
) -> StreamingQuery:
    """Maintain one row per upload minute and period, using a tumbling window on the upload timestamp.

    If the maximum arrival delay is known, pass it as ``lateness`` to set a watermark so that Spark can evict state for
    closed windows. Bill dates are ignored, so backfilled periods are counted in full.

    Rows are partially aggregated before the shuffle, and state grows with the time span rather than the sales volume,
    so a few state ``stores`` are usually enough. Their number is fixed when the query first starts.
    """
    # Watermarks need an event time after 1970. Seconds since year 1 provide one for any timestamp in any time zone.
    event_time = F.timestamp_seconds(since_year_one("uploaded_at").cast("long"))
    events = sales.filter(F.isnotnull("uploaded_at")).withColumn("instant", event_time)
    if lateness:
        events = events.withWatermark("instant", lateness)
    measures = [measure.alias(name) for name, measure in batch_measures().items()]
    windowed = events.groupBy(F.window("instant", "1 minute"), *PERIOD_COLUMNS).agg(
        *measures
    )
    table = upload_list(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = checkpoint(batch_df)
        if affected_partitions := table.partitions_of(batch_df):
            unchanged = skew_safe_join(
                table.read(affected_partitions),
                batch_df,
                ["upload_group_id", *PERIOD_COLUMNS],
                "left_anti",
            )
            table.replace_partitions(
                unchanged.unionByName(batch_df),
                affected_partitions,
                JobStep("track uploads", batch_id),
            )

    uploads = windowed.withColumn(
        "upload_group_id", upload_group_id("uploaded_at")
    ).drop("window")
    with state_partitions(sales.sparkSession, stores):
        return start(
            uploads.writeStream.outputMode("update").foreachBatch(upsert_batch),
            warehouse,
            "upload_list",
            every,
        )


def team_progress(warehouse: Warehouse) -> StoredTable:
    """Return the output table of ``track_achievement``. ``amount`` is the exact running ``sales`` total, in parts."""
    schema_ddl = (
        "emp_id string, period_year int, period_month int, sales double, target double, achievement_pct double, "
        "last_uploaded_at timestamp_ntz, amount decimal(38,2)"
    )
    return warehouse.derived(
        "team_progress", PERIOD_COLUMNS, StructType.fromDDL(schema_ddl)
    )


def track_achievement(
    sales: DataFrame,
    mapping: DataFrame,
    targets: DataFrame,
    employees: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain each team's monthly sales and achievement against target.

    Uploads can arrive for any past month, so streaming state could never expire. Instead, each micro-batch is
    aggregated by team and merged into the stored totals. Writes record the batch ID, making replays idempotent.
    """
    table = team_progress(warehouse)
    key_columns = ["emp_id", *PERIOD_COLUMNS]
    chains = management_chains(employees)
    team_shares = compute_team_parts(mapping, chains)
    team_targets = materialize(
        aggregate_team_targets(targets, chains).select(*key_columns, "val_target"),
        "team-targets",
    )
    aggs = {"amount": total("amount"), "last_uploaded_at": F.max("last_uploaded_at")}
    achievement_columns = build_achievement_columns(
        F.col("amount"), null_to_zero("val_target")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        stockist_sales = summarize(batch_df, ["stockist_code", *PERIOD_COLUMNS], **aggs)
        credited = skew_safe_join(
            stockist_sales, team_shares, ["stockist_code"]
        ).withColumn("amount", F.expr("amount * parts"))
        batch_totals = checkpoint(summarize(credited, key_columns, **aggs))
        affected_partitions = table.partitions_of(batch_totals)
        totals = summarize(
            table.read(affected_partitions)
            .select(*batch_totals.columns)
            .union(batch_totals),
            key_columns,
            **aggs,
        )
        progress = totals.join(team_targets, key_columns, "left").withColumns(
            achievement_columns
        )
        table.replace_partitions(
            progress, affected_partitions, JobStep("track achievement", batch_id)
        )

    input_df = (
        sales.filter(has_period())
        .select(*ACHIEVEMENT_INPUT)
        .withColumnRenamed("uploaded_at", "last_uploaded_at")
    )
    return start(
        input_df.writeStream.foreachBatch(merge_batch),
        warehouse,
        "team_progress",
        every,
    )


def get_watch_list_table(warehouse: Warehouse) -> StoredTable:
    """Return the output table of ``track_unmapped``. ``first_id`` identifies the sale that supplied ``hq_code``."""
    schema_ddl = (
        "stockist_code string, hq_code string, line_count bigint, total_amount decimal(28,2), "
        "first_uploaded_at timestamp_ntz, last_uploaded_at timestamp_ntz, first_id bigint, bucket int"
    )
    return warehouse.derived(
        "unmapped_watch_list", ["bucket"], StructType.fromDDL(schema_ddl)
    )


def get_unmapped_alerts_table(warehouse: Warehouse) -> StoredTable:
    """Return the alerts table: one row per watch list stockist, as of the batch in which it first appeared."""
    return warehouse.derived("unmapped_alerts")


def track_unmapped(
    sales: DataFrame, mapping: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain a watch list of stockists that have sales but no mapping row, and emit one alert for each.

    The list is bucketed by stockist code, and each micro-batch rewrites only the affected buckets. Stockists mapped
    since the last run are removed when the query starts.
    """
    watch_list_table = get_watch_list_table(warehouse)
    alerts_table = get_unmapped_alerts_table(warehouse)
    if watch_list_table.exists():
        _drop_mapped(watch_list_table, mapping)
    batch_aggs = {
        "line_count": F.count("*"),
        "total_amount": total("amount"),
        "first_uploaded_at": F.min("uploaded_at"),
        "last_uploaded_at": F.max("uploaded_at"),
        "first_id": F.min("id"),
    }
    merge_aggs = {
        "hq_code": F.min_by("hq_code", "first_id"),
        "line_count": F.sum("line_count"),
        "total_amount": F.sum("total_amount"),
        "first_uploaded_at": F.min("first_uploaded_at"),
        "last_uploaded_at": F.max("last_uploaded_at"),
        "first_id": F.min("first_id"),
    }

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        unmapped = filter_unmapped(
            summarize(batch_df, ["stockist_code", "hq_code"], **batch_aggs), mapping
        )
        bucket = F.pmod(F.hash("stockist_code"), F.lit(WATCH_LIST_BUCKETS))
        batch_totals = checkpoint(
            summarize(unmapped, ["stockist_code"], **merge_aggs, bucket=bucket)
        )
        affected_partitions = watch_list_table.partitions_of(batch_totals)
        existing = watch_list_table.read(affected_partitions)
        step = JobStep("track unmapped", batch_id)
        # Write alerts first: once a code is on the watch list, a retry cannot tell that it was new.
        new_stockists = batch_totals.join(existing, "stockist_code", "left_anti").drop(
            "bucket"
        )
        alerts_table.append(new_stockists.withColumn("batch_id", F.lit(batch_id)), step)
        totals = summarize(
            existing.unionByName(batch_totals),
            ["stockist_code", "bucket"],
            **merge_aggs,
        )
        watch_list_table.replace_partitions(totals, affected_partitions, step)

    return start(
        sales.select(*UNMAPPED_INPUT).writeStream.foreachBatch(merge_batch),
        warehouse,
        "unmapped_watch_list",
        every,
    )


def _drop_mapped(table: StoredTable, mapping: DataFrame) -> None:
    watch_list = table.read()
    still_unmapped = filter_unmapped(watch_list, mapping)
    if still_unmapped.count() < watch_list.count():
        table.replace(still_unmapped)
