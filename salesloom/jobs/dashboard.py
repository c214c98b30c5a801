"""Refresh the three dashboard tables from the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salesloom.functions.fiscal import PERIOD_COLUMNS
from salesloom.functions.money import LAKH
from salesloom.operators.attribution import attribute_sales
from salesloom.operators.hierarchy import build_hierarchy_closure
from salesloom.operators.keyed import summarize
from salesloom.operators.performance import build_dashboard
from salesloom.operators.teams import TeamIndexType, index_teams
from salesloom.parallel import run_concurrently
from salesloom.schemas import CLUBBING, EMPLOYEES, MAPPING, SALES, TARGETS
from salesloom.sources.scratch import checkpoint
from salesloom.sources.stored import JobStep, StoredTable
from salesloom.sources.warehouse import Warehouse
from salesloom.tuning import limit_task_size

# Team membership table name for each team index type.
MEMBERSHIP_TABLES = {"chains": "team_members", "ranges": "team_ranges"}


def publish_dashboard(
    source: Warehouse,
    output: Warehouse,
    year: int,
    month: int,
    target_scale: int = LAKH,
    teams_as: TeamIndexType = "chains",
) -> StoredTable:
    """Publish ``sales_attributed``, ``team_members`` and ``dashboard``, and return the ``dashboard`` table.

    Each table is committed atomically, ``dashboard`` last, so an interrupted run leaves the previous metrics in place.

    ``team_members`` has one row per leader-member pair, which is quadratic in hierarchy depth. ``teams_as="ranges"``
    publishes ``team_ranges`` instead, with one row per employee and identical metrics. An output cannot switch index
    types, because the stale membership table would keep granting access to former teams.
    """
    if not 1 <= month <= 12:
        raise ValueError(
            f"a fiscal month runs from 1 (April) to 12 (March), not {month}"
        )
    if teams_as not in MEMBERSHIP_TABLES:
        raise ValueError(f"teams are published as chains or ranges, not as {teams_as}")
    for index_type, table_name in MEMBERSHIP_TABLES.items():
        if index_type != teams_as and output.derived(table_name).exists():
            raise ValueError(
                f"the output has its teams as {index_type}; publish {teams_as} to a new folder"
            )
    sales, mapping, clubbing, targets, employees = (
        spec.check(source.read_as_found(spec))
        for spec in (SALES, MAPPING, CLUBBING, TARGETS, EMPLOYEES)
    )

    def publish_teams_and_build_metrics() -> DataFrame:
        teams = index_teams(employees, teams_as)
        output.derived(MEMBERSHIP_TABLES[teams_as]).replace(
            build_hierarchy_closure(teams) if teams_as == "chains" else teams
        )
        return checkpoint(
            build_dashboard(
                sales, mapping, targets, employees, teams, year, month, target_scale
            )
        )

    with limit_task_size(source.spark, max(sales.count(), targets.count())):
        _, metrics = run_concurrently(
            source.spark,
            lambda: _publish_attributed_sales(sales, mapping, clubbing, output),
            publish_teams_and_build_metrics,
        )
    dashboard_table = output.derived("dashboard")
    dashboard_table.replace(metrics)
    return dashboard_table


def _publish_attributed_sales(
    sales: DataFrame, mapping: DataFrame, clubbing: DataFrame, output: Warehouse
) -> None:
    """Rewrite the attributed sales partitions whose sources changed. A master data change rewrites all partitions."""
    attributed_table = output.derived("sales_attributed", PERIOD_COLUMNS)
    schema = StructType.fromDDL("period_year int, period_month int, sources bigint")
    fingerprint_table = output.derived("sales_attributed_sources", schema=schema)
    # Fingerprints are committed after the data, tagged with its version. A failure in between forces a full refresh.
    if fingerprint_table.version().includes(
        JobStep("publish", attributed_table.version().number)
    ):
        fingerprints = checkpoint(_fingerprint_period_sources(sales, mapping, clubbing))
        fingerprint_diff = (
            fingerprints.union(fingerprint_table.read())
            .groupBy(*schema.names)
            .count()
            .filter("count = 1")
        )
        if changed_partitions := attributed_table.partitions_of(fingerprint_diff):
            partition_filter = F.array(*PERIOD_COLUMNS).isin(
                [F.lit(list(period)) for period in changed_partitions]
            )
            attributed_table.rewrite_partitions(
                changed_partitions,
                lambda _: attribute_sales(
                    sales.filter(partition_filter), mapping, clubbing
                ),
            )
    else:
        fingerprints, _ = run_concurrently(
            output.spark,
            lambda: checkpoint(_fingerprint_period_sources(sales, mapping, clubbing)),
            lambda: attributed_table.replace(
                attribute_sales(sales, mapping, clubbing), bulk=True
            ),
        )
    fingerprint_table.replace(
        fingerprints, JobStep("publish", attributed_table.version().number)
    )


def _fingerprint_period_sources(
    sales: DataFrame, mapping: DataFrame, clubbing: DataFrame
) -> DataFrame:
    """Compute a fingerprint per period from its sales file metadata and all master data rows."""

    def sum_row_hashes(*columns: str | Column) -> Column:
        return F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(38,0)"))

    master_hashes = str(
        [df.agg(sum_row_hashes(*df.columns)).first()[0] for df in (mapping, clubbing)]
    )
    # An empty table may have no backing files, and therefore no _metadata column.
    metadata_columns = (
        []
        if sales.isEmpty()
        else [
            f"_metadata.file_{name}" for name in ("path", "size", "modification_time")
        ]
    )
    files = sales.select(*PERIOD_COLUMNS, *metadata_columns).distinct()
    return summarize(
        files,
        PERIOD_COLUMNS,
        sources=F.xxhash64(sum_row_hashes(*files.columns), F.lit(master_hashes)),
    )
