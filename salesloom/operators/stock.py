"""Stock and sales statements.

Opening stock and secondary sales (sales by stockists) are entered manually. Primary sales (purchases by stockists) come
from the sales attributed to the statement's scope, an employee and their team. Closing stock is derived from all three.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.fiscal import PERIOD_COLUMNS, has_valid_period, period_index
from salesloom.functions.money import AMOUNT_TYPE, AMOUNT_SUM_TYPE, null_to_zero, total
from salesloom.operators.attribution import (
    PARTS_PER_SALE,
    canonicalize_products,
    from_parts,
    aggregate_personal_sales,
    compute_team_parts,
)
from salesloom.operators.hierarchy import roll_up
from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.schemas import STOCK_ITEMS, STOCK_STATEMENTS

ENTERED_UNITS = ("opening_units", "secondary_units")
ITEM_FIGURES = (
    "primary_units",
    "primary_value",
    "sale_rate",
    "total_units",
    "secondary_value",
    "closing_units",
    "closing_value",
)
TOTAL_PARTS = f"coalesce(opening_units, 0) * {PARTS_PER_SALE} + bought_units"
CLOSING_PARTS = f"{TOTAL_PARTS} - coalesce(secondary_units, 0) * {PARTS_PER_SALE}"


def compute_scope_statements(
    statements: DataFrame, sales: DataFrame, mapping: DataFrame, chains: DataFrame
) -> DataFrame:
    """Compute ``primary_units`` and ``closing_units`` for each monthly statement. Null units are treated as 0."""
    personal_sales = aggregate_personal_sales(
        _filter_to_entry_periods(sales, statements),
        mapping,
        PERIOD_COLUMNS,
        ["quantity"],
    )
    team_sales = roll_up(
        personal_sales, chains, PERIOD_COLUMNS, quantity=F.sum("quantity")
    ).withColumnRenamed("emp_id", "scope_emp_id")
    return project(
        statements.join(team_sales, list(STOCK_STATEMENTS.key), "left").withColumn(
            "bought_units", null_to_zero("quantity")
        ),
        *STOCK_STATEMENTS.key,
        opening_units=null_to_zero("opening_units").cast(AMOUNT_TYPE),
        primary_units=from_parts("bought_units"),
        secondary_units=null_to_zero("secondary_units").cast(AMOUNT_TYPE),
        closing_units=from_parts(F.expr(CLOSING_PARTS)),
    )


def compute_item_statements(
    items: DataFrame,
    sales: DataFrame,
    mapping: DataFrame,
    clubbing: DataFrame,
    chains: DataFrame,
) -> DataFrame:
    """Add the ``ITEM_FIGURES`` columns to the line items. A null rate defaults to the month's average purchase price.

    A scope's share of a stockist is constant across products and months, so the shares are rolled up the hierarchy
    instead of the sales.
    """
    shares = compute_team_parts(mapping, chains).withColumnRenamed(
        "emp_id", "scope_emp_id"
    )
    canonical_sales = canonicalize_products(
        _filter_to_entry_periods(sales, items), clubbing
    )
    purchase_keys = [*PERIOD_COLUMNS, "stockist_code", "product_code"]
    purchases = summarize(
        canonical_sales.withColumnRenamed("canonical_product_code", "product_code"),
        purchase_keys,
        quantity=F.sum("quantity"),
        amount=F.sum("amount"),
    )
    items_with_shares = skew_safe_join(
        items, shares, ["scope_emp_id", "stockist_code"], "left"
    )
    items_with_purchases = skew_safe_join(
        items_with_shares, purchases, purchase_keys, "left"
    ).selectExpr(
        *items.columns,
        "coalesce(quantity * parts, 0) AS bought_units",
        "coalesce(amount * parts, 0) AS bought_value",
    )
    rate = F.expr(
        "coalesce(double(sale_rate), try_divide(double(bought_value), double(bought_units)))"
    )
    closing_units = from_parts(F.expr(CLOSING_PARTS))
    derived_columns = {
        "primary_units": from_parts("bought_units"),
        "primary_value": from_parts("bought_value"),
        "sale_rate": rate,
        "total_units": from_parts(F.expr(TOTAL_PARTS)),
        "secondary_value": null_to_zero("secondary_units").cast("double") * rate,
        "closing_units": closing_units,
        "closing_value": closing_units * rate,
    }
    return items_with_purchases.withColumns(derived_columns).drop(
        "bought_units", "bought_value"
    )


def find_carry_forward_mismatches(
    item_statements: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Return line items whose opening stock differs from the closing stock of the immediately preceding month."""
    window = Window.partitionBy(
        "scope_emp_id", "stockist_code", "product_code"
    ).orderBy("month")
    is_consecutive = F.lag("month").over(window) == F.col("month") - 1
    monthly_items = item_statements.filter(has_valid_period()).withColumn(
        "month", period_index()
    )
    with_prior_closing = project(
        monthly_items,
        *STOCK_ITEMS.key,
        "opening_units",
        prior_closing_units=F.when(is_consecutive, F.lag("closing_units").over(window)),
    )
    differences = with_prior_closing.selectExpr(
        "*", "double(opening_units) - prior_closing_units AS difference"
    )
    return differences.filter(F.abs("difference") > tolerance)


def reconcile_headers(statements: DataFrame, items: DataFrame) -> DataFrame:
    """Reconcile each statement by subtracting its line item sums from its header totals."""
    key = STOCK_STATEMENTS.key
    signed_units = project(
        statements, *key, *ENTERED_UNITS, is_item=F.lit(False)
    ).union(
        project(
            items,
            *key,
            **{name: F.negative(name) for name in ENTERED_UNITS},
            is_item=F.lit(True),
        )
    )
    differences = summarize(
        signed_units,
        key,
        only_items=F.bool_and("is_item"),
        item_count=F.count_if("is_item"),
        opening_difference=total("opening_units").cast(AMOUNT_SUM_TYPE),
        secondary_difference=total("secondary_units").cast(AMOUNT_SUM_TYPE),
    )
    status = (
        F.when(F.col("item_count") == 0, "no_items")
        .when(F.col("only_items"), "no_statement")
        .when(F.expr("opening_difference = 0 AND secondary_difference = 0"), "agrees")
        .otherwise("differs")
    )
    return differences.select(
        *key,
        status.alias("status"),
        "item_count",
        "opening_difference",
        "secondary_difference",
    )


def _filter_to_entry_periods(sales: DataFrame, entries: DataFrame) -> DataFrame:
    """Filter sales to the period range spanned by ``entries`` to enable partition pruning."""
    bounds = entries.select(
        F.struct(
            F.min(period_index()).alias("first"), F.max(period_index()).alias("last")
        )
    ).scalar()
    return sales.filter(period_index().between(bounds["first"], bounds["last"]))
