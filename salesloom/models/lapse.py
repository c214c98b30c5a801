"""Predict lapse (churn) risk: the probability that a recently active stockist buys nothing in the next quarter.

Training examples are snapshots at each earlier quarter start, where the outcome is known. A logistic regression is
fitted on their purchase recency and frequency features. Sales billed on or after the cutoff never leak into the model.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesloom.operators.keyed import project, summarize
from salesloom.operators.trade import filter_purchases
from salesloom.sources.scratch import checkpoint

ACTIVE_MONTHS = 6

# A visit is a day with a purchase. The last feature estimates the number of visits missed since the latest one.
FEATURES = (
    "ln(idle_days)",
    "idle_days / 90",
    "log1p(quarter_visits)",
    "log1p(year_visits)",
    "ln(visits)",
    "ln(known_days + 30)",
    "least(idle_days * visits / (known_days - idle_days + 30), 8)",
)


def predict_lapse_risk(
    sales: DataFrame, cutoff: date, training_quarters: int | None = None
) -> DataFrame:
    """Score stockists with a purchase in the six months before the cutoff; ``lapsed`` is the observed outcome.

    The model is trained on all historical quarters, or only on the latest ``training_quarters`` if given.
    """
    purchase_days = (
        filter_purchases(sales)
        .filter(F.isnotnull("bill_date"))
        .select("stockist_code", "bill_date")
        .distinct()
    )
    # Each window partition has at most one row per calendar day, so the window is safe before exploding by quarter.
    purchase_days = purchase_days.withColumn(
        "first_day", F.min("bill_date").over(Window.partitionBy("stockist_code"))
    )
    cutoff_date = F.lit(cutoff.isoformat()).cast("date")
    quarters = F.least(
        F.floor(F.months_between(cutoff_date, "first_day") / 3),
        F.lit(training_quarters),
    ).cast("int")
    snapshots = purchase_days.filter(quarters >= 0).withColumn(
        "quarters_back", F.explode(F.sequence(F.lit(0), quarters))
    )
    snapshots = snapshots.withColumn(
        "as_of", F.add_months(cutoff_date, F.col("quarters_back") * -3)
    )
    snapshots = snapshots.withColumn("age", F.datediff("as_of", "bill_date"))

    def count_recent_visits(months: int) -> Column:
        return F.expr(
            f"count_if(age > 0 AND bill_date >= add_months(as_of, -{months}))"
        )

    purchase_stats = summarize(
        snapshots,
        ["stockist_code", "quarters_back"],
        idle_days=F.expr("min(age) FILTER (WHERE age > 0)"),
        known_days=F.max("age"),
        visits=F.expr("count_if(age > 0)"),
        quarter_visits=count_recent_visits(3),
        year_visits=count_recent_visits(12),
        is_active=count_recent_visits(ACTIVE_MONTHS) > 0,
        lapsed=F.expr("NOT bool_or(age <= 0 AND bill_date < add_months(as_of, 3))"),
    )
    features = F.expr(f"CAST(array({', '.join(FEATURES)}) AS array<double>)")
    examples = checkpoint(
        purchase_stats.filter("is_active").withColumn("features", features)
    )
    risk = _fit_lapse_model(examples.filter("quarters_back > 0"))
    return project(
        examples.filter("quarters_back = 0"),
        "stockist_code",
        "idle_days",
        "lapsed",
        risk=risk,
    )


def _fit_lapse_model(training_data: DataFrame) -> Column:
    """Return the fitted probability as an expression on ``features``, or the smoothed base rate if a class is missing."""
    example_count, lapse_count = training_data.agg(
        F.count("*"), F.count_if("lapsed")
    ).first()
    if lapse_count in (0, example_count):
        return F.lit((lapse_count + 1) / (example_count + 2))
    examples = project(
        training_data,
        features=array_to_vector(F.col("features")),
        label=F.col("lapsed").cast("double"),
    )
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-4).fit(
        examples
    )
    # Round the coefficients for reproducibility: their low-order bits depend on the order partitions are summed in.
    terms = (
        F.get("features", index) * round(float(weight), 5)
        for index, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, start=F.lit(round(model.intercept, 5)))))
