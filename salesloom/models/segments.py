"""Segment stockists by brand mix using k-means clustering."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from salesloom.functions.money import AMOUNT_SUM_TYPE
from salesloom.operators.attribution import canonicalize_products
from salesloom.operators.keyed import project, summarize
from salesloom.operators.ranking import with_position
from salesloom.operators.trade import filter_purchases
from salesloom.parallel import run_concurrently
from salesloom.sources.scratch import checkpoint, materialize

SEEDS = (1, 2, 3)


def segment_stockists(
    sales: DataFrame, clubbing: DataFrame, num_segments: int = 6
) -> DataFrame:
    """Return each stockist's branded purchase ``amount``, ``top_brand`` and zero-based ``segment``."""
    distinct_brands = project(clubbing, brand="canonical_brand").dropna().distinct()
    brands = materialize(with_position(distinct_brands, [], ["brand"]), "brands")
    brand_totals = summarize(
        canonicalize_products(filter_purchases(sales), clubbing),
        ["stockist_code", "brand"],
        amount=F.sum("amount"),
    )
    stockists = summarize(
        brand_totals.join(brands, "brand"),
        ["stockist_code"],
        amount=F.sum("amount").cast(AMOUNT_SUM_TYPE),
        top_brand=F.min_by("brand", F.struct(F.negative("amount"), "brand")),
        bought=F.sort_array(
            F.collect_list(
                F.struct("position", F.col("amount").cast("double").alias("amount"))
            )
        ),
    )
    brand_mixes = checkpoint(
        project(
            stockists,
            "stockist_code",
            "amount",
            "top_brand",
            features=_build_brand_share_vector(brands.count()),
        )
    )
    # Deduplicate identical feature vectors into weighted points, so initialization cannot pick the same centroid twice.
    points = checkpoint(summarize(brand_mixes, ["features"], weight=F.count("*")))
    if len(points.take(2)) < 2:
        return brand_mixes.drop("features").withColumn("segment", F.lit(0))
    return (
        _fit_best_kmeans(points, num_segments).transform(brand_mixes).drop("features")
    )


def _build_brand_share_vector(num_brands: int) -> Column:
    """Build a sparse vector of brand shares. A JSON round trip is the only way to do so without leaving the JVM."""
    sparse_vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(num_brands).alias("size"),
        F.transform("bought", lambda brand: brand["position"] - 1).alias("indices"),
        F.transform("bought", lambda brand: brand["amount"] / F.col("amount")).alias(
            "values"
        ),
    )
    return F.from_json(F.to_json(F.array(sparse_vector)), ArrayType(VectorUDT()))[0]


def _fit_best_kmeans(points: DataFrame, num_segments: int) -> KMeansModel:
    """Return the lowest-cost model of several random restarts. k-means|| would waste clusters on single-brand buyers."""
    params = {
        "k": num_segments,
        "initMode": "random",
        "solver": "row",
        "maxIter": 50,
        "tol": 1e-3,
    }
    estimators = [
        KMeans(seed=seed, weightCol="weight", predictionCol="segment", **params)
        for seed in SEEDS
    ]
    models = run_concurrently(
        points.sparkSession,
        *[partial(estimator.fit, points) for estimator in estimators],
    )
    return min(models, key=lambda model: model.summary.trainingCost)
