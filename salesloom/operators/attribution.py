"""Attribute sales to employees.

Rep codes in source reports are not employee ids, so the stockist code is the join key: every mapping row that matches
it exactly credits the full sale, split evenly among its reps or, if it has none, to its lowest-level manager.

Totals never explode individual sales. They pre-aggregate per stockist, which also mitigates skew, and then count credit
in *parts* (sixths of a unit), so that halves and thirds sum exactly until the final division.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesloom.functions.fiscal import PERIOD_COLUMNS
from salesloom.functions.money import AMOUNT_SUM_TYPE, total
from salesloom.functions.text import ColumnOrName
from salesloom.operators.hierarchy import find_chain_ends, get_downline, roll_up
from salesloom.operators.keyed import skew_safe_join, project, summarize
from salesloom.schemas import MANAGER_SLOTS, REP_SLOTS
from salesloom.sources.scratch import materialize

PARTS_PER_SALE = math.lcm(*range(1, len(REP_SLOTS) + 1))
# An unmapped sale counts as one row, attributed in full to a null owner.
UNOWNED_SHARE = {"parts": PARTS_PER_SALE, "shares": 1}
SALE_CONTEXT_COLUMNS = (
    *PERIOD_COLUMNS,
    "bill_date",
    "stockist_code",
    "hq_code",
    "hq_name",
)
ATTRIBUTED_COLUMNS = (
    "id AS sale_id",
    *SALE_CONTEXT_COLUMNS,
    "brand",
    "canonical_product_code",
    "emp_id AS be_emp_id",
    "double(quantity) / greatest(owner_count, 1) AS quantity",
    "double(amount) / greatest(owner_count, 1) AS amount",
)


def from_parts(parts: ColumnOrName) -> Column:
    """Convert an exact value in parts to its original units, as a double."""
    return (F.col(parts) if isinstance(parts, str) else parts).cast(
        "double"
    ) / PARTS_PER_SALE


def from_parts_rounded(parts: ColumnOrName) -> Column:
    """Convert an exact value in parts to its original units, rounded to four decimal places."""
    return F.round(
        (F.col(parts) if isinstance(parts, str) else parts) / PARTS_PER_SALE, 4
    ).cast("decimal(28,4)")


def canonicalize_products(sales: DataFrame, clubbing: DataFrame) -> DataFrame:
    """Set ``brand``, ``canonical_product_code`` and ``is_listed``. A missing canonical code defaults to the raw code."""
    products = project(
        clubbing,
        "raw_product_code",
        "canonical_product_code",
        brand="canonical_brand",
        is_listed=F.lit(True),
    )
    return (
        sales.drop("brand", "canonical_product_code")
        .join(products, "raw_product_code", "left")
        .withColumns(
            {
                "canonical_product_code": F.coalesce(
                    "canonical_product_code", "raw_product_code"
                ),
                "is_listed": F.isnotnull("is_listed"),
            }
        )
    )


def explode_stockist_owners(mapping: DataFrame) -> DataFrame:
    """Return one row per mapping row and owner; a row without owners yields a null owner and an ``owner_count`` of 0.

    If any rep slot holds an id, every non-empty rep slot gets a share, without deduplication or trimming. Otherwise
    the sole owner is the lowest-level manager listed, with the id trimmed.
    """
    return mapping.selectExpr(
        "id AS mapping_id", "stockist_code", f"{_build_owners_sql()} AS owners"
    ).selectExpr(
        "mapping_id",
        "stockist_code",
        "inline_outer(owners)",
        "size(owners) AS owner_count",
    )


def compute_owner_parts(mapping: DataFrame) -> DataFrame:
    """Compute the ``parts`` of each sale credited per ``stockist_code`` and ``emp_id``; a null id means no owner.

    Duplicate mapping rows are aggregated here, so they never cause fan-out in downstream joins.
    """
    owners = explode_stockist_owners(mapping.filter(F.isnotnull("stockist_code")))
    parts = F.sum(F.expr(f"{PARTS_PER_SALE} DIV greatest(owner_count, 1)"))
    return summarize(owners, ["stockist_code", "emp_id"], parts=parts)


def build_row_shares_sql() -> str:
    """Build SQL for a mapping row's split of a sale: an array of ``emp_id``, ``parts`` and row count (``shares``)."""
    owner_ids_sql = f"if(size({_build_owners_sql()}) = 0, array(string(NULL)), ({_build_owners_sql()}).emp_id)"
    share_sql = f"named_struct('emp_id', owner, 'parts', {PARTS_PER_SALE} DIV size(people), 'shares', 1L)"
    return f"transform(array({owner_ids_sql}), people -> transform(people, owner -> {share_sql}))[0]"


def aggregate_owner_shares(mapping: DataFrame, key: str = "stockist_code") -> DataFrame:
    """Sum the shares from ``build_row_shares_sql`` over all mapping rows, per stockist and ``emp_id``."""
    shares = mapping.dropna(subset=key).selectExpr(
        key, f"inline({build_row_shares_sql()})"
    )
    return summarize(
        shares, [key, "emp_id"], parts=F.sum("parts"), shares=F.sum("shares")
    )


def build_attributed_sums() -> dict[str, Column]:
    """Build exact sum expressions for pre-aggregated sales (``lines``, ``quantity``, ``amount``) joined to shares."""
    return {
        "row_count": F.expr("sum(lines * shares)"),
        "quantity_parts": F.expr("sum(quantity * parts)"),
        "amount_parts": F.expr("sum(amount * parts)"),
    }


def compute_team_parts(mapping: DataFrame, chains: DataFrame) -> DataFrame:
    """Roll up ``compute_owner_parts`` over the team of each ``emp_id``; ``own_parts`` is the leader's share, if any."""
    own_parts = F.sum(F.when(F.col("depth") == 0, F.col("parts")))
    team_parts = roll_up(
        compute_owner_parts(mapping),
        chains,
        ["stockist_code"],
        parts=F.sum("parts"),
        own_parts=own_parts,
    )
    return materialize(team_parts, "team-parts")


def attribute_sales(
    sales: DataFrame, mapping: DataFrame, clubbing: DataFrame
) -> DataFrame:
    """Return one row per sale, mapping row and owner. Unowned sales are kept unsplit, with a null ``be_emp_id``.

    ``sales`` may be a streaming DataFrame.
    """
    return _split_sales_by_owner(
        sales, explode_stockist_owners(mapping), clubbing, "left"
    )


def attribute_sales_strict(
    sales: DataFrame, mapping: DataFrame, clubbing: DataFrame
) -> DataFrame:
    """Attribute sales as in ``attribute_sales``, but drop unowned sales."""
    return _split_sales_by_owner(
        sales,
        explode_stockist_owners(mapping).filter(F.isnotnull("emp_id")),
        clubbing,
        "inner",
    )


def create_attribution_view(
    spark: SparkSession, name: str, sales: str, mapping: str, clubbing: str
) -> DataFrame:
    """Register the equivalent of ``attribute_sales`` as a temporary view over three named tables or views.

    The view stores only its SQL and resolves the names at query time, so it always reflects the current mapping.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY VIEW {name} AS
        WITH clubbed AS (
            SELECT s.*, c.canonical_brand AS brand,
                   coalesce(c.canonical_product_code, s.raw_product_code) AS canonical_product_code
            FROM {sales} s LEFT JOIN {clubbing} c ON c.raw_product_code = s.raw_product_code
        ),
        owners AS (
            SELECT stockist_code, inline_outer(owners), size(owners) AS owner_count
            FROM (SELECT stockist_code, {_build_owners_sql()} AS owners FROM {mapping})
        )
        SELECT {", ".join(ATTRIBUTED_COLUMNS)} FROM clubbed LEFT JOIN owners USING (stockist_code)
    """)
    return spark.table(name)


def get_team_sales_lines(
    sales: DataFrame,
    mapping: DataFrame,
    clubbing: DataFrame,
    employees: DataFrame,
    manager_id: str,
) -> DataFrame:
    """Return the attributed sales lines visible to a manager, with each owner's ``depth`` below that manager."""
    owners = materialize(
        explode_stockist_owners(mapping).join(
            get_downline(employees, manager_id), "emp_id"
        ),
        "team-owners",
    )
    return _split_sales_by_owner(sales, owners, clubbing, "inner", "depth")


def attribute_measures(
    sales: DataFrame,
    mapping: DataFrame,
    by: Sequence[str],
    measures: Sequence[str] = ("amount",),
) -> DataFrame:
    """Return the measures, in parts, per ``stockist_code``, group and owner (``emp_id``), excluding unowned sales."""
    keys = ["stockist_code", *(name for name in by if name != "stockist_code")]
    sales_totals = summarize(sales, keys, **{name: total(name) for name in measures})
    attributed = skew_safe_join(
        sales_totals,
        compute_owner_parts(mapping).filter(F.isnotnull("emp_id")),
        ["stockist_code"],
    )
    return attributed.withColumns(
        {name: F.col(name) * F.col("parts") for name in measures}
    ).drop("parts")


def aggregate_personal_sales(
    sales: DataFrame,
    mapping: DataFrame,
    by: Sequence[str],
    measures: Sequence[str] = ("amount",),
) -> DataFrame:
    """Sum the measures, in parts, attributed directly to each ``emp_id``, per group."""
    return summarize(
        attribute_measures(sales, mapping, by, measures),
        ["emp_id", *by],
        **{name: F.sum(name) for name in measures},
    )


def compute_owner_totals(sales_totals: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute the ``row_count`` of ``attribute_sales`` per ``be_emp_id`` and period, with quantity and amount in parts.

    ``sales_totals`` holds ``lines``, ``quantity`` and ``amount`` per stockist and period.
    """
    attributed = skew_safe_join(
        sales_totals, aggregate_owner_shares(mapping), ["stockist_code"], "left"
    ).fillna(UNOWNED_SHARE)
    return summarize(
        attributed.withColumnRenamed("emp_id", "be_emp_id"),
        ["be_emp_id", *PERIOD_COLUMNS],
        **build_attributed_sums(),
    )


def summarize_attribution_history(
    sales: DataFrame, mapping: DataFrame, join_key: str = "stockist_code"
) -> DataFrame:
    """Return attributed row counts, totals and the bill date range per ``stockist_code``, ``hq_code`` and ``be_emp_id``.

    Both sides are aggregated by ``join_key`` and joined on it alone, so tables bucketed by it are not shuffled.
    """
    sums = {
        "lines": F.count("*"),
        "quantity": total("quantity"),
        "amount": total("amount"),
    }
    by = list(dict.fromkeys([join_key, "stockist_code", "hq_code"]))
    sales_totals = summarize(
        sales,
        by,
        **sums,
        first_bill_date=F.min("bill_date"),
        last_bill_date=F.max("bill_date"),
    )
    attributed = sales_totals.join(
        aggregate_owner_shares(mapping, join_key), join_key, "left"
    ).fillna(UNOWNED_SHARE)
    attributed_sums = build_attributed_sums()
    return summarize(
        attributed.withColumnRenamed("emp_id", "be_emp_id"),
        ["stockist_code", "hq_code", "be_emp_id"],
        row_count=attributed_sums["row_count"],
        quantity=from_parts_rounded(attributed_sums["quantity_parts"]),
        amount=from_parts_rounded(attributed_sums["amount_parts"]),
        first_bill_date=F.min("first_bill_date"),
        last_bill_date=F.max("last_bill_date"),
    )


def reconcile_visible_sales(
    sales: DataFrame, mapping: DataFrame, employees: DataFrame, root_id: str
) -> DataFrame:
    """Reconcile booked sales with the total visible to the root manager, per period.

    ``booked`` plus ``double_counted`` equals the sum of ``unmapped``, ``ownerless``, ``unknown_owner``,
    ``outside_tree`` and ``visible``.
    """
    owners = compute_owner_parts(mapping).join(
        find_chain_ends(employees, root_id), "emp_id", "left"
    )
    category_conditions = {
        "ownerless": F.isnull("emp_id"),
        "unknown_owner": F.isnotnull("emp_id") & F.isnull("status"),
        "outside_tree": F.col("status") != "connected",
        "visible": F.col("status") == "connected",
    }
    per_stockist = summarize(
        owners,
        ["stockist_code"],
        repeats=F.sum("parts") - PARTS_PER_SALE,
        **{
            category: total("parts", condition)
            for category, condition in category_conditions.items()
        },
    )

    def sum_whole_sales(parts_col: str) -> Column:
        return total(F.expr(f"amount * ({parts_col} DIV {PARTS_PER_SALE})")).cast(
            AMOUNT_SUM_TYPE
        )

    def sum_shares(parts_col: str) -> Column:
        return from_parts(total(F.col("amount") * F.col(parts_col)))

    sales_totals = summarize(
        sales, ["stockist_code", *PERIOD_COLUMNS], amount=F.sum("amount")
    )
    return summarize(
        skew_safe_join(sales_totals, per_stockist, ["stockist_code"], "left"),
        PERIOD_COLUMNS,
        booked=total("amount").cast(AMOUNT_SUM_TYPE),
        double_counted=sum_whole_sales("repeats"),
        unmapped=total("amount", F.isnull("repeats")).cast(AMOUNT_SUM_TYPE),
        ownerless=sum_whole_sales("ownerless"),
        unknown_owner=sum_shares("unknown_owner"),
        outside_tree=sum_shares("outside_tree"),
        visible=sum_shares("visible"),
    )


def compare_mappings(
    sales: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Compare attributed sales under two mappings per owner and fiscal year, counting stockists gained and lost."""
    mappings = {"before": before, "after": after}
    sales_totals = summarize(
        sales, ["stockist_code", "period_year"], amount=F.sum("amount")
    )

    def apply_mapping(version: str) -> DataFrame:
        attributed = skew_safe_join(
            sales_totals,
            compute_owner_parts(mappings[version]),
            ["stockist_code"],
            "left",
        )
        share = F.expr(f"coalesce(amount, 0) * coalesce(parts, {PARTS_PER_SALE})")
        return project(
            attributed,
            "stockist_code",
            "period_year",
            be_emp_id="emp_id",
            **{version: share},
        )

    per_stockist = summarize(
        apply_mapping("before").unionByName(
            apply_mapping("after"), allowMissingColumns=True
        ),
        ["be_emp_id", "period_year", "stockist_code"],
        **{version: F.sum(version) for version in mappings},
    )
    has_code = F.isnotnull("stockist_code")
    return summarize(
        per_stockist,
        ["be_emp_id", "period_year"],
        amount_before=from_parts(total("before")),
        amount_after=from_parts(total("after")),
        stockists_gained=F.count_if(has_code & F.isnull("before")),
        stockists_lost=F.count_if(has_code & F.isnull("after")),
    )


def build_rep_code_crosswalk(sales: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map each reported rep code to the employee id credited with the most of its sales lines."""
    line_counts = summarize(
        sales.filter(F.isnotnull("mr_emp_id")),
        ["mr_emp_id", "stockist_code"],
        lines=F.count("*"),
    )
    attributed = skew_safe_join(
        line_counts,
        compute_owner_parts(mapping).filter(F.isnotnull("emp_id")),
        ["stockist_code"],
    )
    best_matches = summarize(
        summarize(attributed, ["mr_emp_id", "emp_id"], support=F.sum("lines")),
        ["mr_emp_id"],
        emp_id=F.min_by("emp_id", F.struct(F.negative("support"), "emp_id")),
        candidates=F.count("*"),
        matched_lines=F.max("support"),
    )
    crosswalk = (
        summarize(line_counts, ["mr_emp_id"], line_count=F.sum("lines"))
        .join(best_matches, "mr_emp_id", "left")
        .fillna(0)
    )
    output_columns = (
        "mr_emp_id",
        "emp_id",
        "line_count",
        "candidates",
        "matched_lines",
    )
    return project(
        crosswalk,
        *output_columns,
        match_pct=F.col("matched_lines") * 100 / F.col("line_count"),
    )


def _split_sales_by_owner(
    sales: DataFrame,
    owners: DataFrame,
    clubbing: DataFrame,
    how: str,
    *extra_columns: str,
) -> DataFrame:
    return (
        canonicalize_products(sales, clubbing)
        .join(owners, "stockist_code", how)
        .selectExpr(*ATTRIBUTED_COLUMNS, *extra_columns)
    )


def _build_owners_sql() -> str:
    """Build SQL for a mapping row's owners, as an array of (slot, id) structs. Returns text so views can embed it."""

    def filled_slots_sql(slots: Sequence[str], value_template: str) -> str:
        entries = ", ".join(
            f"named_struct('slot', '{slot}', 'emp_id', {value_template.format(slot)})"
            for slot in slots
        )
        return f"filter(array({entries}), entry -> entry.emp_id != '')"

    has_rep = f"trim(concat_ws('', {', '.join(REP_SLOTS)})) != ''"
    return f"if({has_rep}, {filled_slots_sql(REP_SLOTS, '{}')}, slice({filled_slots_sql(MANAGER_SLOTS, 'trim({})')}, 1, 1))"
