"""Sales attribution queries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.operators import attribution
from salesloom.operators.master import get_latest_master_rows
from salesloom.plans.defaults import HQ_CODE, STOCKIST_CODE, TOP_MANAGER
from salesloom.schemas import CLUBBING, EMPLOYEES, MAPPING, MASTER, SALES
from salesloom.sources.lookup_store import write_lookup_store
from salesloom.sources.scratch import output_folder
from salesloom.sources.warehouse import Warehouse, read_tables


def attribute_sales(
    spark: SparkSession, data_dir: str, view: str = "sales_attributed"
) -> DataFrame:
    """Split each sale among its owners, keeping unattributed sales, and register a view that reflects the current mapping."""
    table_names = Warehouse(spark, data_dir).expose(SALES, MAPPING, CLUBBING)
    return attribution.create_attribution_view(spark, view, *table_names)


def attribute_sales_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each sale among its owners, dropping unattributed sales."""
    return attribution.attribute_sales_strict(
        *read_tables(spark, data_dir, SALES, MAPPING, CLUBBING)
    )


def stockist_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the employees credited by each mapping row."""
    return attribution.explode_stockist_owners(*read_tables(spark, data_dir, MAPPING))


def downline_sales_extract(
    spark: SparkSession, data_dir: str, root: str = TOP_MANAGER
) -> DataFrame:
    """Return the sales lines attributed to a manager's team."""
    return attribution.get_team_sales_lines(
        *read_tables(spark, data_dir, SALES, MAPPING, CLUBBING, EMPLOYEES), root
    )


def sales_visibility_bridge(
    spark: SparkSession, data_dir: str, top: str = TOP_MANAGER
) -> DataFrame:
    """Reconcile the top manager's monthly total with booked sales."""
    return attribution.reconcile_visible_sales(
        *read_tables(spark, data_dir, SALES, MAPPING, EMPLOYEES), top
    )


def reattribution_after_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each employee's attributed sales history would change if the master sheet replaced the mapping."""
    sales, mapping, master = read_tables(spark, data_dir, SALES, MAPPING, MASTER)
    return attribution.compare_mappings(
        sales,
        mapping,
        get_latest_master_rows(master).withColumnRenamed("master_row_no", "id"),
    )


def mr_code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each rep code used in the reports to an employee."""
    return attribution.build_rep_code_crosswalk(
        *read_tables(spark, data_dir, SALES, MAPPING)
    )


def store_sales_for_lookup(
    spark: SparkSession,
    data_dir: str,
    stockist: str = STOCKIST_CODE,
    hq: str = HQ_CODE,
    output: str | None = None,
) -> DataFrame:
    """Write a bucketed lookup store and return the attribution history for all sales, one stockist and one territory."""
    store = write_lookup_store(
        *read_tables(spark, data_dir, SALES, MAPPING),
        output_folder(spark, output, "lookups"),
    )
    lookups = {
        "all": store.sales(),
        "stockist": store.stockist_sales(stockist),
        "hq": store.territory_sales(hq),
    }

    def summarize_lookup(name: str) -> DataFrame:
        history = attribution.summarize_attribution_history(
            lookups[name], store.mapping_by_lane(), "stockist_key"
        )
        return history.select(F.lit(name).alias("lookup"), "*")

    return reduce(DataFrame.union, map(summarize_lookup, lookups))
