"""Dashboard measures: team sales, team targets, achievement, growth and rankings.

A team is an employee plus all direct and indirect reports. ``teams`` is the result of ``index_teams`` in either form,
computed once by the caller and shared by all measures. Unlike sums, stockist rankings and sketches cannot be subtracted,
so they require the ``chains`` form. ``target_scale`` is the number of currency units in one unit of value target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.functions.fiscal import (
    PERIOD_COLUMNS,
    has_period,
    in_periods,
    target_period,
)
from salesloom.functions.money import (
    LAKH,
    SHARE_SUM_TYPE,
    to_currency,
    null_to_zero,
    percent,
    rounded_percent,
    total,
)
from salesloom.operators.attribution import (
    PARTS_PER_SALE,
    canonicalize_products,
    attribute_measures,
    from_parts,
    compute_owner_parts,
    aggregate_personal_sales,
    from_parts_rounded,
    compute_team_parts,
)
from salesloom.operators.hierarchy import (
    expand_to_teams,
    roll_up,
    select_managers,
    select_reps,
)
from salesloom.operators.keyed import skew_safe_join, project, summarize, top_per_key
from salesloom.operators.ranking import with_rank
from salesloom.operators.teams import is_range_index, sum_over_teams
from salesloom.sources.scratch import checkpoint, materialize
from salesloom.tuning import limit_task_size

# 2**13 registers give a standard error of about 1.1%.
HLL_PRECISION = 13
# Hundredths are split by this divisor into high and low integer sums: as exact as wide decimals, and much faster.
BILLION = 10**9


def team_sales(
    sales: DataFrame,
    mapping: DataFrame,
    teams: DataFrame,
    by: Sequence[str] = PERIOD_COLUMNS,
) -> DataFrame:
    """Aggregate each team's ``quantity`` and ``amount``, and the leader's ``own_amount``, by any sales columns.

    Use chains for high-cardinality groupings: aggregating per employee barely reduces the row count, so the ownership
    shares are rolled up instead. Ranges look up every manager in every group, which suits deep hierarchies and
    low-cardinality groupings.

    There can be nearly as many groups as sales rows. The result is materialized eagerly, in tasks of bounded size, so
    filter the input sales rather than the result.
    """
    aggregate_fn = (
        _sum_team_sales_by_range if is_range_index(teams) else _sum_team_sales_by_chain
    )
    with limit_task_size(sales.sparkSession, sales.count()):
        return materialize(aggregate_fn(sales, mapping, teams, by), "team-sales")


def aggregate_personal_targets(
    targets: DataFrame, by: Sequence[str] = PERIOD_COLUMNS
) -> DataFrame:
    """Sum each employee's ``val_target`` and ``unit_target`` per group, using fiscal periods to match the sales."""
    return summarize(
        targets.withColumns(target_period()).filter(has_period()),
        ["emp_id", *by],
        val_target=total("val_target_per_be"),
        unit_target=total("unit_target_per_be"),
    )


def aggregate_team_targets(targets: DataFrame, teams: DataFrame) -> DataFrame:
    """Sum each team's ``val_target`` and ``unit_target`` per fiscal period, and count the target ``holders``."""
    personal_targets = aggregate_personal_targets(targets).withColumn(
        "people", F.lit(1)
    )
    return project(
        sum_over_teams(
            personal_targets,
            teams,
            ["val_target", "unit_target", "people"],
            PERIOD_COLUMNS,
        ),
        *("emp_id", *PERIOD_COLUMNS),
        val_target=F.col("val_target").cast(SHARE_SUM_TYPE),
        unit_target=F.col("unit_target").cast(SHARE_SUM_TYPE),
        holders="people",
    )


def build_achievement_columns(
    amount: Column, val_target: Column, target_scale: int = LAKH, prefix: str = ""
) -> dict[str, Column]:
    """Build the ``sales``, ``target`` and ``achievement_pct`` columns from an amount in parts and a value target."""
    sales = from_parts(amount)
    target = (val_target.cast(SHARE_SUM_TYPE) * target_scale).cast("double")
    return {
        f"{prefix}sales": sales,
        f"{prefix}target": target,
        f"{prefix}achievement_pct": percent(sales, target),
    }


def target_achievement(
    sales: DataFrame,
    mapping: DataFrame,
    targets: DataFrame,
    teams: DataFrame,
    target_scale: int = LAKH,
) -> DataFrame:
    """Compare team sales with team targets per fiscal month and year to date."""
    monthly_totals = sum_over_teams(
        _union_sales_and_targets(sales, mapping, targets),
        teams,
        ["amount", "val_target"],
        PERIOD_COLUMNS,
    )
    ytd_window = Window.partitionBy("emp_id", "period_year").orderBy("period_month")
    return project(
        monthly_totals,
        "emp_id",
        *PERIOD_COLUMNS,
        **build_achievement_columns(F.col("amount"), F.col("val_target"), target_scale),
        **build_achievement_columns(
            F.sum("amount").over(ytd_window),
            F.sum("val_target").over(ytd_window),
            target_scale,
            "ytd_",
        ),
    )


def compute_monthly_team_totals(
    sales: DataFrame,
    mapping: DataFrame,
    targets: DataFrame,
    teams: DataFrame,
    target_scale: int = LAKH,
) -> DataFrame:
    """Return each team's monthly ``sales`` and ``target`` as decimals. With ranges, cost is independent of depth."""
    return project(
        sum_over_teams(
            _union_sales_and_targets(sales, mapping, targets),
            teams,
            ["amount", "val_target"],
            PERIOD_COLUMNS,
        ),
        *("emp_id", *PERIOD_COLUMNS),
        sales=from_parts_rounded("amount"),
        target=to_currency(F.col("val_target").cast(SHARE_SUM_TYPE), target_scale),
    )


def product_achievement(
    sales: DataFrame,
    mapping: DataFrame,
    clubbing: DataFrame,
    targets: DataFrame,
    teams: DataFrame,
    target_scale: int = LAKH,
) -> DataFrame:
    """Compute each team's yearly target achievement per canonical product, in units and in value."""
    by = ["period_year", "product_code"]
    canonical_sales = canonicalize_products(sales, clubbing).withColumnRenamed(
        "canonical_product_code", "product_code"
    )
    personal_sales = aggregate_personal_sales(
        canonical_sales.filter(has_period()), mapping, by, ["quantity", "amount"]
    )
    sales_and_targets = personal_sales.unionByName(
        aggregate_personal_targets(targets, by), allowMissingColumns=True
    )
    return project(
        sum_over_teams(
            sales_and_targets,
            teams,
            ["quantity", "amount", "unit_target", "val_target"],
            by,
        ),
        *("emp_id", *by),
        units=from_parts("quantity"),
        unit_target=F.col("unit_target").cast("double"),
        unit_achievement_pct=percent(from_parts("quantity"), F.col("unit_target")),
        **build_achievement_columns(F.col("amount"), F.col("val_target"), target_scale),
    )


def yoy_growth(sales: DataFrame, mapping: DataFrame, teams: DataFrame) -> DataFrame:
    """Compute each team's monthly year-over-year growth; null where the prior-year month has no sales."""
    monthly_totals = sum_over_teams(
        aggregate_personal_sales(sales.filter(has_period()), mapping, PERIOD_COLUMNS),
        teams,
        ["amount"],
        PERIOD_COLUMNS,
    )
    year_window = Window.partitionBy("emp_id", "period_month").orderBy(
        F.col("period_year").cast("long")
    )
    return project(
        monthly_totals.withColumn(
            "prior", F.max("amount").over(year_window.rangeBetween(-1, -1))
        ),
        "emp_id",
        *PERIOD_COLUMNS,
        amount=from_parts("amount"),
        prior_amount=from_parts("prior"),
        growth_pct=_growth_pct("amount", "prior"),
    )


def build_dashboard(
    sales: DataFrame,
    mapping: DataFrame,
    targets: DataFrame,
    employees: DataFrame,
    teams: DataFrame,
    year: int,
    month: int,
    target_scale: int = LAKH,
) -> DataFrame:
    """Build the landing-page metrics of every active employee for one fiscal month."""
    is_report_year = F.col("period_year") == year
    is_report_month = is_report_year & (F.col("period_month") == month)
    aggregations = {
        "month_amount": total("amount", is_report_month),
        "month_planned": total("val_target", is_report_month),
        "ytd_amount": total("amount", is_report_year),
        "ytd_planned": total("val_target", is_report_year),
        "prior_amount": total("amount", ~is_report_year),
    }
    sales_and_targets = _union_sales_and_targets(sales, mapping, targets).filter(
        in_periods([year - 1, year], range(1, month + 1))
    )
    personal_totals = employees.select("emp_id").join(
        summarize(sales_and_targets, ["emp_id"], **aggregations), "emp_id", "left"
    )
    team_totals = sum_over_teams(
        personal_totals.withColumn("team_size", F.lit(1)),
        teams,
        ["team_size", *aggregations],
    )
    month_columns = build_achievement_columns(
        F.col("month_amount"), F.col("month_planned"), target_scale
    )
    ytd_columns = build_achievement_columns(
        F.col("ytd_amount"), F.col("ytd_planned"), target_scale
    )
    return project(
        employees.filter("active").join(team_totals, "emp_id"),
        *("emp_id", "designation", "team_size"),
        month_sales=month_columns["sales"],
        month_target=month_columns["target"],
        ytd_sales=ytd_columns["sales"],
        ytd_target=ytd_columns["target"],
        achievement_pct=ytd_columns["achievement_pct"],
        prior_ytd_sales=from_parts("prior_amount"),
        growth_pct=_growth_pct("ytd_amount", "prior_amount"),
    )


def build_rep_leaderboard(
    sales: DataFrame,
    mapping: DataFrame,
    targets: DataFrame,
    employees: DataFrame,
    target_scale: int = LAKH,
) -> DataFrame:
    """Rank reps with a positive target by personal monthly achievement, nationally and within their region."""
    monthly_totals = summarize(
        _union_sales_and_targets(sales, mapping, targets),
        ["emp_id", *PERIOD_COLUMNS],
        amount=total("amount").cast("decimal(26,2)"),
        target=to_currency(total("val_target"), target_scale),
    )
    reps = monthly_totals.filter(F.col("target") > 0).join(
        select_reps(employees), "emp_id"
    )
    scored = project(
        reps,
        *("emp_id", *PERIOD_COLUMNS, "region"),
        sales=from_parts("amount"),
        target="target",
        achievement_pct=rounded_percent(
            F.col("amount"), F.col("target") * PARTS_PER_SALE
        ),
    )
    return with_rank(
        checkpoint(scored),
        "achievement_pct",
        national_rank=PERIOD_COLUMNS,
        region_rank=[*PERIOD_COLUMNS, "region"],
    )


def get_top_stockists(
    sales: DataFrame,
    mapping: DataFrame,
    employees: DataFrame,
    chains: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return each manager's top stockists per fiscal year, with their share of the team total if it is positive."""
    team_year_keys = ["emp_id", "period_year"]
    attributed_sales = attribute_measures(
        sales.filter(F.isnotnull("period_year")), mapping, ["period_year"]
    )
    manager_sales = skew_safe_join(
        expand_to_teams(attributed_sales, chains),
        select_managers(employees),
        ["emp_id"],
        "left_semi",
    )
    stockist_totals = summarize(
        manager_sales, [*team_year_keys, "stockist_code"], amount=F.sum("amount")
    )
    top_stockists = top_per_key(
        stockist_totals, team_year_keys, [F.desc("amount"), "stockist_code"], top_n
    )
    return project(
        top_stockists.join(
            summarize(stockist_totals, team_year_keys, whole=F.sum("amount")),
            team_year_keys,
        ),
        *(*team_year_keys, "position", "stockist_code"),
        amount=from_parts("amount"),
        share_pct=F.when(F.col("whole") > 0, percent(F.col("amount"), F.col("whole"))),
    )


def estimate_team_reach(
    sales: DataFrame, mapping: DataFrame, clubbing: DataFrame, chains: DataFrame
) -> DataFrame:
    """Estimate how many distinct stockists and stockist-product pairs each team sold to per fiscal year.

    Distinct counts are not additive, but HyperLogLog sketches are mergeable, so each employee is sketched only once.
    """
    positive_sales = canonicalize_products(
        sales.filter((F.col("amount") > 0) & F.isnotnull("period_year")), clubbing
    )
    pairs = positive_sales.select(
        "stockist_code", "period_year", "canonical_product_code"
    ).distinct()
    attributed_pairs = skew_safe_join(
        pairs,
        compute_owner_parts(mapping).filter(F.isnotnull("emp_id")),
        ["stockist_code"],
    )
    key_hashes = {
        "stockists": F.xxhash64("stockist_code"),
        "stockist_products": F.when(
            F.isnotnull("canonical_product_code"),
            F.xxhash64("stockist_code", "canonical_product_code"),
        ),
    }
    sketches = {
        name: F.hll_sketch_agg(key_hash, HLL_PRECISION)
        for name, key_hash in key_hashes.items()
    }
    estimates = {
        name: F.hll_sketch_estimate(F.hll_union_agg(name)) for name in key_hashes
    }
    return roll_up(
        summarize(attributed_pairs, ["emp_id", "period_year"], **sketches),
        chains,
        ["period_year"],
        **estimates,
    )


def _sum_team_sales_by_chain(
    sales: DataFrame, mapping: DataFrame, chains: DataFrame, by: Sequence[str]
) -> DataFrame:
    split_sums = {}
    for name in ("quantity", "amount"):
        split_sums[f"{name}_high"] = F.expr(f"sum(bigint({name} * 100) DIV {BILLION})")
        split_sums[f"{name}_low"] = F.expr(f"sum(bigint({name} * 100) % {BILLION})")

    def weighted_sum(name: str, parts_col: str) -> Column:
        high, low = (
            total(F.expr(f"{name}_{half} * {parts_col}")) for half in ("high", "low")
        )
        combined = F.when(high == 0, low.cast("double")).otherwise(
            high.cast("decimal(20,0)") * BILLION + low
        )
        return combined / (100 * PARTS_PER_SALE)

    stockist_totals = summarize(
        sales,
        ["stockist_code", *(name for name in by if name != "stockist_code")],
        **split_sums,
    )
    return summarize(
        skew_safe_join(
            stockist_totals, compute_team_parts(mapping, chains), ["stockist_code"]
        ),
        ["emp_id", *by],
        quantity=weighted_sum("quantity", "parts"),
        amount=weighted_sum("amount", "parts"),
        own_amount=weighted_sum("amount", "own_parts"),
    )


def _sum_team_sales_by_range(
    sales: DataFrame, mapping: DataFrame, ranges: DataFrame, by: Sequence[str]
) -> DataFrame:
    measures = ["quantity", "amount"]
    join_keys = ["emp_id", *by]
    personal_sales = materialize(
        aggregate_personal_sales(sales, mapping, by, measures), "personal-sales"
    )
    return project(
        skew_safe_join(
            sum_over_teams(personal_sales, ranges, measures, by),
            project(personal_sales, *join_keys, own_amount="amount"),
            join_keys,
            "left",
        ),
        *join_keys,
        **{name: from_parts(null_to_zero(name)) for name in (*measures, "own_amount")},
    )


def _union_sales_and_targets(
    sales: DataFrame, mapping: DataFrame, targets: DataFrame
) -> DataFrame:
    """Union personal sales and targets per period, so that one aggregation combines them without an outer join."""
    personal_sales = aggregate_personal_sales(
        sales.filter(has_period()), mapping, PERIOD_COLUMNS
    )
    return personal_sales.unionByName(
        aggregate_personal_targets(targets).drop("unit_target"),
        allowMissingColumns=True,
    )


def _growth_pct(current: str, prior: str) -> Column:
    return percent(F.col(current) - F.col(prior), F.col(prior))
