"""Sales analysis by product, territory and stockist, independent of employee attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.fiscal import (
    MONTH_NAMES,
    PERIOD_COLUMNS,
    has_valid_period,
    target_period,
)
from salesloom.functions.money import (
    AMOUNT_SUM_TYPE,
    LAKH,
    SHARE_SUM_TYPE,
    TARGET_SUM_TYPE,
    to_currency,
    percent,
    total,
)
from salesloom.functions.text import strip
from salesloom.operators.attribution import canonicalize_products
from salesloom.operators.keyed import last_per_key, skew_safe_join, project, summarize
from salesloom.operators.ranking import compute_exact_median, with_running_totals
from salesloom.sources.scratch import checkpoint, materialize

TERRITORY_COLUMNS = ("zone", "region", "area", "hq_code")
TERRITORY_LEVELS = ("all", "zone", "region", "area", "hq")

# The quantile sketch has a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000

# Prevents floating-point error from flagging a price of exactly three times the median.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-14


def compute_product_totals(sales: DataFrame, clubbing: DataFrame) -> DataFrame:
    """Compute monthly totals per canonical product, with counts of lines whose code was remapped or is unknown."""
    raw_totals = summarize(
        sales,
        [*PERIOD_COLUMNS, "raw_product_code"],
        lines=F.count("*"),
        quantity=F.sum("quantity"),
        amount=F.sum("amount"),
    )
    return summarize(
        canonicalize_products(raw_totals, clubbing),
        [*PERIOD_COLUMNS, "brand", "canonical_product_code"],
        line_count=F.sum("lines"),
        relabelled_lines=total(
            "lines", F.col("canonical_product_code") != F.col("raw_product_code")
        ),
        unknown_lines=total("lines", ~F.col("is_listed")),
        quantity=total("quantity").cast(AMOUNT_SUM_TYPE),
        amount=total("amount").cast(AMOUNT_SUM_TYPE),
    )


def roll_up_territory_sales(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Roll up yearly sales at every ``level`` from territory to company.

    Each stockist is assigned to a single territory by its latest mapping row, so stockist counts are additive.
    """
    territories = mapping.filter(F.isnotnull("stockist_code")).select(
        "id", "stockist_code", *TERRITORY_COLUMNS
    )
    stockist_sales = summarize(
        sales,
        ["period_year", "stockist_code"],
        lines=F.count("*"),
        amount=F.sum("amount"),
    )
    territory_sales = skew_safe_join(
        stockist_sales,
        last_per_key(territories, ["stockist_code"], "id"),
        ["stockist_code"],
        "left",
    )
    grouping_sets = [
        ["period_year", *TERRITORY_COLUMNS[:depth]]
        for depth in range(len(TERRITORY_LEVELS))
    ]
    totals = territory_sales.groupingSets(
        grouping_sets, "period_year", *TERRITORY_COLUMNS
    ).agg(
        F.get(
            F.lit(list(TERRITORY_LEVELS)),
            len(TERRITORY_COLUMNS) - F.bit_count(F.grouping_id()),
        ).alias("level"),
        F.sum("lines").alias("line_count"),
        F.count("stockist_code").alias("stockists"),
        total("amount").cast(AMOUNT_SUM_TYPE).alias("amount"),
    )
    return totals.select(
        "period_year", "level", *TERRITORY_COLUMNS, "line_count", "stockists", "amount"
    )


def compare_plan_to_actual(
    sales: DataFrame, clubbing: DataFrame, targets: DataFrame, target_scale: int = LAKH
) -> DataFrame:
    """Compare sales to targets per territory, product and fiscal year, with one variance column per month."""
    month_keys = ["hq_code", "product_code", *PERIOD_COLUMNS]
    canonical_sales = canonicalize_products(sales, clubbing).withColumnRenamed(
        "canonical_product_code", "product_code"
    )
    actuals = summarize(
        canonical_sales.filter(has_valid_period()),
        month_keys,
        quantity=F.sum("quantity"),
        amount=F.sum("amount"),
    )
    planned = summarize(
        targets.withColumns(target_period()).filter(has_valid_period()),
        month_keys,
        unit_target=F.sum("unit_target_per_be"),
        target=to_currency(F.sum("val_target_per_be"), target_scale),
    )
    monthly_totals = actuals.unionByName(planned, allowMissingColumns=True).selectExpr(
        "*", "coalesce(amount, -target) AS excess"
    )
    variances = {
        f"{name.lower()}_variance": total(
            "excess", F.expr(f"period_month = {number}")
        ).cast(TARGET_SUM_TYPE)
        for number, name in enumerate(MONTH_NAMES, start=1)
    }
    # Each yearly group has at most 24 rows spread over many tasks, so shuffle before aggregation widens them to 16 sums.
    year_keys = ["hq_code", "product_code", "fiscal_year"]
    return summarize(
        monthly_totals.withColumnRenamed("period_year", "fiscal_year").repartition(
            *year_keys
        ),
        year_keys,
        quantity=total("quantity").cast(AMOUNT_SUM_TYPE),
        unit_target=total("unit_target").cast(SHARE_SUM_TYPE),
        amount=total("amount").cast(AMOUNT_SUM_TYPE),
        target=total("target").cast(TARGET_SUM_TYPE),
        **variances,
    )


def assign_abc_classes(
    sales: DataFrame, a_share: int = 80, b_share: int = 95
) -> DataFrame:
    """Assign yearly ABC classes to stockists with positive net sales, by the cumulative share of those ranked above them."""
    cleaned = sales.withColumn("stockist_code", strip("stockist_code"))
    stockist_sales = summarize(
        cleaned, ["period_year", "stockist_code"], amount=F.sum("amount")
    )
    buyers = stockist_sales.filter(
        "period_year IS NOT NULL AND stockist_code != '' AND amount > 0"
    )
    ranked = with_running_totals(
        buyers,
        ["period_year"],
        [F.desc("amount"), "stockist_code"],
        position=F.lit(1),
        so_far=F.col("amount"),
    )
    prior_total_x100 = (F.col("so_far") - F.col("amount")) * 100
    year_total = F.col("whole")
    return project(
        skew_safe_join(
            ranked,
            summarize(ranked, ["period_year"], whole=F.sum("amount")),
            ["period_year"],
        ),
        *("period_year", "stockist_code", "amount", "position"),
        cumulative_pct=percent(F.col("so_far"), year_total),
        abc_class=F.when(prior_total_x100 < year_total * a_share, "A")
        .when(prior_total_x100 < year_total * b_share, "B")
        .otherwise("C"),
    )


def filter_purchases(sales: DataFrame) -> DataFrame:
    """Trim stockist codes and keep sales with a positive amount and a non-empty code."""
    return sales.withColumn("stockist_code", strip("stockist_code")).filter(
        "amount > 0 AND stockist_code != ''"
    )


def compute_monthly_retention(sales: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed stockists per territory and calendar month."""
    purchases = project(
        filter_purchases(sales),
        "stockist_code",
        hq_code=strip("hq_code"),
        month=F.trunc("bill_date", "month"),
    )
    active_months = purchases.filter("hq_code != '' AND month IS NOT NULL").distinct()
    window = Window.partitionBy("hq_code", "stockist_code").orderBy("month")
    previous_active_month = F.lag("month").over(window)
    next_month = F.add_months("month", 1)
    classified = project(
        active_months,
        *("hq_code", "month"),
        kind=F.when(previous_active_month.isNull(), "first_time")
        .when(previous_active_month == F.add_months("month", -1), "retained")
        .otherwise("returned"),
        lapses_in=F.when(
            ~F.lead("month").over(window).eqNullSafe(next_month), next_month
        ),
    )
    events = classified.selectExpr(
        "hq_code", "stack(2, month, kind, lapses_in, 'lapsed') AS (month_start, kind)"
    )
    counts = summarize(
        events.filter(F.isnotnull("month_start")),
        ["hq_code", "month_start"],
        active=F.count_if(F.col("kind") != "lapsed"),
        **{
            kind: F.count_if(F.col("kind") == kind)
            for kind in ("first_time", "retained", "returned", "lapsed")
        },
    ).transform(checkpoint)
    return counts.filter(
        F.col("month_start")
        <= counts.filter("active > 0").select(F.max("month_start")).scalar()
    )


def find_price_outliers(
    sales: DataFrame, clubbing: DataFrame, factor: float = 3
) -> DataFrame:
    """Return sales lines priced more than ``factor`` times above or below the exact median for their product and year."""
    valid_sales = sales.filter(
        "quantity > 0 AND amount > 0 AND raw_product_code IS NOT NULL AND period_year IS NOT NULL"
    )
    prices = canonicalize_products(valid_sales, clubbing).selectExpr(
        "id AS sale_id",
        "period_year",
        "canonical_product_code AS product_code",
        "double(amount) / double(quantity) AS unit_price",
    )
    group_keys = ["period_year", "product_code"]
    medians = materialize(
        compute_exact_median(prices, group_keys, "unit_price"), "median-prices"
    )
    price = F.col("unit_price")
    median = F.col("median")
    max_ratio = factor * ROUNDING_TOLERANCE_FACTOR
    outliers = skew_safe_join(prices, medians, group_keys).filter(
        (price > median * max_ratio) | (price * max_ratio < median)
    )
    return outliers.withColumnRenamed("median", "median_price")


def estimate_amount_quantiles(sales: DataFrame, clubbing: DataFrame) -> DataFrame:
    """Compute the min, max and approximate p50, p90 and p99 of line amounts per brand and fiscal year."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return summarize(
        canonicalize_products(sales.filter(F.isnotnull("amount")), clubbing),
        ["brand", "period_year"],
        line_count=F.count("*"),
        min_amount=F.min("amount"),
        p50=quantiles[0],
        p90=quantiles[1],
        p99=quantiles[2],
        max_amount=F.max("amount"),
    )
