"""Coverage audits for sales whose stockist is unmapped or has no rep assigned.

These audits join on stripped codes, whereas attribution joins on exact codes; ``reconcile_visible_sales`` reports what
attribution itself drops. Sales are aggregated per stockist before they are joined to the mapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesloom.functions.fiscal import PERIOD_COLUMNS, has_valid_period, month_label
from salesloom.functions.money import (
    AMOUNT_SUM_TYPE,
    LAKH,
    null_to_zero,
    percent,
    total,
)
from salesloom.functions.text import strip, strip_to_empty
from salesloom.operators.attribution import PARTS_PER_SALE, compute_owner_parts
from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.operators.ranking import with_position
from salesloom.schemas import REP_SLOTS

STOCKIST_DETAILS = ("stockist_name", "distributor_code", "hq_code", "hq_name")


def get_mapped_codes(mapping: DataFrame) -> DataFrame:
    """Return the mapping's distinct stripped stockist codes, treating null as an empty string."""
    return project(mapping, stockist_code=strip_to_empty("stockist_code")).distinct()


def filter_unmapped(df: DataFrame, mapping: DataFrame) -> DataFrame:
    """Strip stockist codes and return the rows whose code is non-empty and absent from the mapping."""
    with_code = df.withColumn("stockist_code", strip("stockist_code")).filter(
        F.col("stockist_code") != ""
    )
    return skew_safe_join(
        with_code, get_mapped_codes(mapping), ["stockist_code"], "left_anti"
    )


def compute_coverage_gap(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute matched and unmatched stored sales per month, plus yearly totals with a null month.

    Sales without a code count towards the gap. Months that net to 0 are excluded, and a negative month shows 0%.
    """
    monthly = summarize(
        _aggregate_stockist_months(sales, mapping),
        PERIOD_COLUMNS,
        amount=F.sum("amount"),
        matched=total("amount", F.col("is_mapped")),
    ).filter(F.col("amount") != 0)
    # Unlike grouping sets, a union lets a year filter on the result be pushed down to the scan.
    yearly = summarize(
        monthly, ["period_year"], amount=F.sum("amount"), matched=F.sum("matched")
    )
    totals = monthly.unionByName(yearly, allowMissingColumns=True)
    amount = F.col("amount")
    gap = F.col("amount") - F.col("matched")
    return project(
        totals,
        *PERIOD_COLUMNS,
        total_amount=amount.cast(AMOUNT_SUM_TYPE),
        matched_amount=F.col("matched").cast(AMOUNT_SUM_TYPE),
        gap_amount=gap.cast(AMOUNT_SUM_TYPE),
        gap_pct=null_to_zero(
            F.when((amount > 0) | F.isnull("period_month"), percent(gap, amount))
        ),
    )


def find_unmapped_by_month(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the unmapped stockists for each month of ``compute_coverage_gap``, ranked by descending amount."""
    stockists = _aggregate_stockist_months(sales, mapping)
    nonzero_months = summarize(stockists, PERIOD_COLUMNS, net=F.sum("amount")).filter(
        F.col("net") != 0
    )
    unmapped = skew_safe_join(
        stockists.filter(~F.col("is_mapped")),
        nonzero_months,
        PERIOD_COLUMNS,
        "left_semi",
    )
    amounts = project(
        unmapped,
        *PERIOD_COLUMNS,
        "stockist_code",
        amount=F.col("amount").cast(AMOUNT_SUM_TYPE),
    )
    return with_position(amounts, PERIOD_COLUMNS, [F.desc("amount"), "stockist_code"])


def missing_stockists(
    lines: DataFrame, mapping: DataFrame, order_by: Column
) -> DataFrame:
    """Return each unmapped stockist's totals, with the details from its first line by ``order_by``."""
    # Details rarely vary within a code, so adding them to the grouping key pre-aggregates the lines without a sort.
    detail_variants = summarize(
        lines,
        ["stockist_code", *STOCKIST_DETAILS],
        lines=F.count("*"),
        amount=F.sum("amount"),
        first_seen=F.min(order_by),
    )
    stockists = summarize(
        filter_unmapped(detail_variants, mapping),
        ["stockist_code"],
        details=F.min_by(F.struct(*STOCKIST_DETAILS), "first_seen"),
        line_count=F.sum("lines"),
        total_amount=total("amount").cast(AMOUNT_SUM_TYPE),
        first_seen=F.min("first_seen"),
    )
    detail_cols = [
        strip_to_empty(f"details.{name}").alias(name) for name in STOCKIST_DETAILS
    ]
    return stockists.select(
        "stockist_code", *detail_cols, "line_count", "total_amount", "first_seen"
    )


def find_unmapped_in_sales(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply ``missing_stockists`` to the stored sales."""
    return missing_stockists(sales, mapping, F.col("id"))


def find_unmapped_in_reports(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Apply ``missing_stockists`` to parsed report lines."""
    return missing_stockists(lines, mapping, F.struct("file_name", "row_no"))


def rank_unmapped_stockists(unmapped: DataFrame) -> DataFrame:
    """Rank unmapped stockists by descending total amount, breaking ties by first occurrence."""
    return with_position(unmapped, [], [F.desc("total_amount"), "first_seen"]).drop(
        "first_seen"
    )


def compute_report_gap(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute the coverage gap of parsed report lines per period, plus a grand total with a null period.

    A line without a code counts in the total but never in the gap.
    """
    stockists = summarize(
        lines,
        [*PERIOD_COLUMNS, "stockist_code"],
        lines=F.count("*"),
        amount=F.sum("amount"),
    )
    flagged = _flag_mapped(stockists, mapping)
    amount = total("amount")
    gap = total("amount", F.isnotnull("stockist_code") & ~F.col("is_mapped"))
    measures = {
        "line_count": total("lines"),
        "total_amount": amount.cast(AMOUNT_SUM_TYPE),
        "gap_amount": gap.cast(AMOUNT_SUM_TYPE),
        "gap_pct": null_to_zero(percent(gap, amount)),
    }
    by_period = summarize(flagged, PERIOD_COLUMNS, **measures)
    grand_total = summarize(flagged, [], **measures)
    return by_period.unionByName(grand_total, allowMissingColumns=True)


def build_unmapped_timeline(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return the reports' unmapped stockists, with positive months formatted as ``Apr-26:0.12L, Jun-26:1.40L``."""
    detail_cols = ("stockist_name", "hq_code", "distributor_code")
    monthly = summarize(
        lines.withColumn("month", F.trunc("bill_date", "month")),
        ["stockist_code", "month"],
        amount=F.sum("amount"),
        first_line=F.min(F.struct("file_name", "row_no", *detail_cols)),
    )
    entry = F.concat(
        month_label("month"),
        F.lit(":"),
        F.round(F.col("amount") / LAKH, 2).cast("string"),
        F.lit("L"),
    )
    entries = F.collect_list(
        F.when(F.col("amount") > 0, F.struct("month", entry.alias("entry")))
    )
    stockists = summarize(
        filter_unmapped(monthly, mapping),
        ["stockist_code"],
        first_line=F.min("first_line"),
        total_amount=F.sum("amount").cast(AMOUNT_SUM_TYPE),
        timeline=F.array_join(F.sort_array(entries)["entry"], ", "),
    )
    return stockists.select(
        "stockist_code",
        *[f"first_line.{name}" for name in detail_cols],
        "total_amount",
        "timeline",
    )


def compare_mapping_coverage(
    sales: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare unmapped and unattributed sales per period under two mappings."""
    totals = summarize(
        sales, [*PERIOD_COLUMNS, "stockist_code"], amount=F.sum("amount")
    )
    gap_measures, unowned_measures = {}, {}
    for side, mapping in (("before", before), ("after", after)):
        unowned_parts = summarize(
            compute_owner_parts(mapping),
            ["stockist_code"],
            **{side: total("parts", F.isnull("emp_id"))},
        )
        totals = skew_safe_join(totals, unowned_parts, ["stockist_code"], "left")
        unowned_measures[f"unowned_{side}"] = total(
            F.expr(f"amount * coalesce({side} DIV {PARTS_PER_SALE}, 1)")
        ).cast(AMOUNT_SUM_TYPE)
    totals = totals.withColumn("stockist_code", strip_to_empty("stockist_code"))
    for side, mapping in (("before", before), ("after", after)):
        totals = _flag_mapped(totals, mapping).withColumnRenamed(
            "is_mapped", f"mapped_{side}"
        )
        gap_measures[f"gap_{side}"] = total("amount", ~F.col(f"mapped_{side}")).cast(
            AMOUNT_SUM_TYPE
        )
    return summarize(totals, PERIOD_COLUMNS, **gap_measures, **unowned_measures)


def no_rep_stockists(mapping: DataFrame) -> DataFrame:
    """Return stockists that have a mapping row with no rep, with the details from the last such row."""
    flagged = mapping.withColumns(
        {
            "stockist_code": strip_to_empty("stockist_code"),
            "no_rep": strip(F.concat_ws("", *REP_SLOTS)) == "",
        }
    )
    stockists = summarize(
        flagged,
        ["stockist_code"],
        last_row=F.max(
            F.when(
                F.col("no_rep"),
                F.struct(F.col("id").alias("mapping_id"), "stockist_name", "hq_code"),
            )
        ),
        no_rep_rows=F.count_if("no_rep"),
        staffed_rows=F.count_if(~F.col("no_rep")),
    )
    return stockists.filter("no_rep_rows > 0").select(
        "stockist_code", "last_row.*", "no_rep_rows", "staffed_rows"
    )


def summarize_no_rep_sales(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Aggregate the reported sales of stockists without a rep at the ``stockist``, ``month`` and ``total`` levels."""
    normalized = lines.withColumn("stockist_code", strip_to_empty("stockist_code"))
    totals = summarize(
        normalized, [*PERIOD_COLUMNS, "stockist_code"], amount=F.sum("amount")
    )
    no_rep_sales = skew_safe_join(
        totals, no_rep_stockists(mapping), ["stockist_code"], "left_semi"
    )
    by_stockist, by_month, grand_total = (
        summarize(
            no_rep_sales,
            keys,
            level=F.lit(level),
            amount=total("amount").cast(AMOUNT_SUM_TYPE),
        )
        for level, keys in (
            ("stockist", [*PERIOD_COLUMNS, "stockist_code"]),
            ("month", PERIOD_COLUMNS),
            ("total", []),
        )
    )
    levels = by_stockist.unionByName(by_month, allowMissingColumns=True).unionByName(
        grand_total, allowMissingColumns=True
    )
    return levels.select("level", *PERIOD_COLUMNS, "stockist_code", "amount")


def active_no_rep_stockists(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Return stockists without a rep whose net reported sales are positive."""
    normalized = lines.withColumn("stockist_code", strip_to_empty("stockist_code"))
    active = summarize(
        normalized, ["stockist_code"], net_amount=F.sum("amount")
    ).filter(F.col("net_amount") > 0)
    stockists = no_rep_stockists(mapping).join(active, "stockist_code")
    return stockists.select(
        "stockist_code",
        "stockist_name",
        "hq_code",
        F.col("net_amount").cast(AMOUNT_SUM_TYPE),
    )


def _aggregate_stockist_months(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    normalized = sales.filter(has_valid_period()).withColumn(
        "stockist_code", strip_to_empty("stockist_code")
    )
    return _flag_mapped(
        summarize(
            normalized, [*PERIOD_COLUMNS, "stockist_code"], amount=total("amount")
        ),
        mapping,
    )


def _flag_mapped(stockists: DataFrame, mapping: DataFrame) -> DataFrame:
    mapped_codes = get_mapped_codes(mapping).withColumn("is_mapped", F.lit(True))
    return skew_safe_join(
        stockists, mapped_codes, ["stockist_code"], "left"
    ).withColumn("is_mapped", F.isnotnull("is_mapped"))
