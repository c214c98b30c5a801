"""Test approximate aggregations against exact results, and models against held-out outcomes and simple baselines."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesloom.models import assignment, forecast, lapse, segments
from salesloom.plans.catalog import QUERIES
from salesloom.plans.definitions import load_sql_definition
from salesloom.schemas import CLUBBING, MAPPING, SALES
from salesloom.sources.warehouse import read_tables
from tests.support import collect_multiset, connect_duckdb, collect_by_key, table

CUTOFF = date(2026, 10, 1)


@pytest.fixture(params=["awkward", "sample"])
def folder(request, awkward_dir, data_root) -> str:
    return awkward_dir if request.param == "awkward" else str(data_root / "sf0.1")


@pytest.fixture
def large(data_root) -> str:
    return str(data_root / "sf0.1")


def test_approx_team_reach_is_close_to_exact_counts(spark, folder):
    exact_counts = connect_duckdb(folder).sql(f"""
        SELECT emp_id, period_year, count(DISTINCT stockist_code) AS stockists,
               count(DISTINCT (stockist_code, canonical_product_code)) FILTER (canonical_product_code IS NOT NULL)
                   AS stockist_products
        FROM ({load_sql_definition("team_lines")}) WHERE amount > 0 AND period_year IS NOT NULL GROUP BY ALL
    """)
    approx_counts = QUERIES["approx_team_stockist_reach"](spark, folder).toPandas()
    expected, actual = (
        pdf.set_index(["emp_id", "period_year"]).sort_index()
        for pdf in (exact_counts.df(), approx_counts)
    )
    assert expected.index.equals(actual.index)
    error = (actual - expected).abs()
    assert ((error <= np.maximum(0.05 * expected, 2)).mean() >= 0.99).all()
    assert (error <= np.maximum(0.15 * expected, 4)).all(axis=None)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sales = (
        connect_duckdb(folder)
        .sql(load_sql_definition("clubbed_sales"))
        .filter("amount IS NOT NULL")
    )
    amounts_by_group = {
        row[:2]: row[2]
        for row in sales.aggregate(
            "brand, period_year, list(amount ORDER BY amount)"
        ).fetchall()
    }
    estimates = QUERIES["approx_line_amount_quantiles"](spark, folder).collect()
    assert len(estimates) == len(amounts_by_group)
    for row in estimates:
        amounts = amounts_by_group[row.brand, row.period_year]
        assert (row.line_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.001 * len(amounts) + 1
            )


def test_forecast_beats_seasonal_naive_baseline(spark, large):
    result = (
        QUERIES["forecast_hq_sales"](spark, large)
        .toPandas()
        .astype({"actual": float, "last_year": float})
    )
    assert (result.forecast - result.actual).abs().sum() < 0.85 * (
        result.last_year - result.actual
    ).abs().sum()


def test_forecast_ignores_future_sales_and_is_finite_and_non_negative(
    spark, awkward_dir
):
    (sales,) = read_tables(spark, awkward_dir, SALES)
    full_data_forecast = forecast.forecast_hq_sales(sales, 2026, 6)
    history_only_forecast = forecast.forecast_hq_sales(
        sales.where("period_year * 12 + period_month <= 2026 * 12 + 6"), 2026, 6
    )
    assert collect_multiset(full_data_forecast.drop("actual")) == collect_multiset(
        history_only_forecast.drop("actual")
    )
    assert all(0 <= row.forecast < float("inf") for row in full_data_forecast.collect())


def test_constant_sales_give_constant_forecast_across_year_boundary():
    constant_sales = [
        {"hq_code": "H", "period_year": year, "period_month": month, "amount": 10}
        for year in (2024, 2025, 2026)
        for month in range(1, 13)
    ]
    new_territory_sale = {
        "hq_code": "no history",
        "period_year": 2026,
        "period_month": 12,
        "amount": 5,
    }
    assert sorted(
        collect_multiset(
            forecast.forecast_hq_sales(
                table(SALES, *constant_sales, new_territory_sale), 2026, 11
            )
        )
    ) == [
        ("H", 2026, 12, 10, 10, 10),
        ("H", 2027, 1, 0, 10, 10),
        ("H", 2027, 2, 0, 10, 10),
    ]


def test_oldest_month_affects_forecast():
    def run_forecast(oldest_amount: int) -> dict:
        months = [
            {"hq_code": "H", "period_year": 2020 + n // 12, "period_month": n % 12 + 1}
            for n in range(72)
        ]
        sales = table(
            SALES,
            months[0] | {"amount": oldest_amount},
            *[month | {"amount": 1000} for month in months[1:]],
        )
        return collect_by_key(
            forecast.forecast_hq_sales(sales, 2025, 12), "period_month", "forecast"
        )

    assert run_forecast(1000) == {1: 1000, 2: 1000, 3: 1000} != run_forecast(2000)
    assert forecast.forecast_hq_sales(table(SALES), 2025, 12).isEmpty()


def test_rep_inference_beats_most_frequent_rep_baseline(spark, large):
    result = QUERIES["infer_stockist_rep"](spark, large).toPandas()
    train = result[result.subset == "train"]
    test = result[result.subset == "test"]
    most_frequent_rep = train.groupby("hq_code").mapped_rep.agg(
        lambda reps: reps.mode().min()
    )
    assert (test.predicted_rep == test.mapped_rep).sum() > (
        test.hq_code.map(most_frequent_rep) == test.mapped_rep
    ).sum()
    assert set(result.predicted_rep.dropna()) <= set(train.mapped_rep)


def test_rep_inference_favors_mr_emp_id_over_territory_without_label_leakage():
    stockists = {
        "S1": ("H", "R1", "common"),
        "S2": ("H", "R1", "common"),
        "S3": ("H", "R2", "rare"),
        "S4": ("H", "R2", "\t"),
        "S6": ("H", None, None),
        "S10": ("elsewhere", "R3", "held out"),
    }
    sales = [
        {"stockist_code": f" {code}", "hq_code": hq, "mr_emp_id": mr}
        for code, (hq, mr, _) in stockists.items()
    ]
    mapping = [
        {"stockist_code": code, "be_emp_id_1": rep}
        for code, (_, _, rep) in stockists.items()
    ]
    result = assignment.infer_reps(
        table(SALES, *sales, {"stockist_code": " "}), table(MAPPING, *mapping)
    )
    assert collect_by_key(
        result.where("subset != 'train'"), "stockist_code", "subset", "predicted_rep"
    ) == {
        "S4": ("open", "rare"),
        "S6": ("open", "common"),
        "S10": ("test", None),
    }


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_lapse_risk_beats_idle_days_and_base_rate_without_data_leakage(spark, large):
    result = QUERIES["predict_stockist_lapse"](spark, large).toPandas()
    assert area_under_curve(result.risk, result.lapsed) > area_under_curve(
        result.idle_days, result.lapsed
    )
    assert ((result.risk - result.lapsed) ** 2).mean() < result.lapsed.var(ddof=0)
    (sales,) = read_tables(spark, large, SALES)
    history_only_result = lapse.predict_lapse_risk(
        sales.where(F.col("bill_date") < CUTOFF.isoformat()).repartition(3), CUTOFF
    )
    assert collect_by_key(history_only_result, "stockist_code", "risk") == dict(
        zip(result.stockist_code, result.risk)
    )


def test_lapse_scoring_eligibility_with_sparse_history():
    day_offsets = {
        "stays": [-1, 91],
        "lapses": [-183, 92],
        "long gone": [-184],
        "only later": [0],
        " ": [-1],
    }
    sales = [
        {"stockist_code": code, "bill_date": CUTOFF + timedelta(offset), "amount": 1}
        for code, offsets in day_offsets.items()
        for offset in offsets
    ]
    refund = {"stockist_code": "lapses", "bill_date": CUTOFF, "amount": -1}
    result = lapse.predict_lapse_risk(table(SALES, *sales, refund), CUTOFF).where(
        "risk BETWEEN 0 AND 1"
    )
    assert collect_by_key(result, "stockist_code", "idle_days", "lapsed") == {
        "stays": (1, False),
        "lapses": (183, True),
    }


def test_segments_converge_with_lower_inertia_than_top_brand_baseline(spark, large):
    result = (
        QUERIES["segment_stockists"](spark, large)
        .toPandas()
        .set_index("stockist_code")
        .sort_index()
    )
    sales = (
        connect_duckdb(large)
        .sql(load_sql_definition("clubbed_sales"))
        .filter("amount > 0")
        .df()
    )
    brand_amounts = sales.pivot_table(
        "amount", sales.stockist_code.str.strip(), "brand", "sum", 0
    ).drop("", errors="ignore")
    brand_shares = brand_amounts.div(brand_amounts.sum(axis=1), axis=0)
    assert result.top_brand.equals(brand_amounts.idxmax(axis=1))
    np.testing.assert_allclose(result.amount.astype(float), brand_amounts.sum(axis=1))

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((brand_shares - brand_shares.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = brand_shares.groupby(result.segment).mean()
    nearest_segment = centroids.apply(
        lambda centroid: ((brand_shares - centroid) ** 2).sum(axis=1), axis=1
    ).idxmin()
    assert (
        list(centroids.index) == list(range(6))
        and (nearest_segment == result.segment).mean() >= 0.97
    )
    assert compute_inertia(result.segment) < 0.9 * compute_inertia(
        brand_amounts[brand_amounts.sum().nlargest(6).index].idxmax(axis=1)
    )


def test_segmentation_handles_20k_brands(spark):
    clubbing = spark.range(20_000).selectExpr(
        "string(id) AS raw_product_code", "string(id) AS canonical_brand"
    )
    purchases = {"a": "7", "b": "7", "c": "19999"}
    sales = table(
        SALES,
        *[
            {"stockist_code": s, "raw_product_code": code, "amount": 1}
            for s, code in purchases.items()
        ],
    )
    labels = collect_by_key(
        segments.segment_stockists(sales, clubbing.to(CLUBBING.schema)),
        "stockist_code",
        "segment",
    )
    assert labels["a"] == labels["b"] != labels["c"]


@pytest.mark.parametrize("codes", [[], ["a"], ["a", "a2", "b"]])
def test_fewer_stockists_than_segments(codes):
    clubbing = table(
        CLUBBING,
        *[{"raw_product_code": brand, "canonical_brand": brand} for brand in "ab"],
    )
    sales = table(
        SALES,
        {},
        *[
            {"stockist_code": code, "raw_product_code": code[0], "amount": 1}
            for code in codes
        ],
    )
    labels = collect_by_key(
        segments.segment_stockists(sales, clubbing), "stockist_code", "segment"
    )
    assert sorted(labels) == codes
    assert all(
        (labels[left] == labels[right]) == (left[0] == right[0])
        for left in codes
        for right in codes
    )
