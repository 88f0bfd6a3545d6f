"""Cluster cities into price zones using k-means on the median prices of three fuels."""

import logging
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count,
    lit,
    var_pop,
    when,
)

from forecourt.analytics.questions import Scope
from forecourt.layout import DIESEL_S10, ETHANOL, GASOLINE
from forecourt.operators.quantiles import summarize_histogram, build_price_histogram
from forecourt.workspace import materialize, materialize_with_count

FEATURE_PRODUCTS = {
    "gasoline_median": GASOLINE,
    "ethanol_median": ETHANOL,
    "s10_median": DIESEL_S10,
}
ZONE_FUELS = Scope(tuple(FEATURE_PRODUCTS.values()))
MAX_STARTS = 10
MAX_ITERATIONS = 1000

Point = tuple[float, ...]

log = logging.getLogger(__name__)


class _KMeansResult(NamedTuple):
    """A converged k-means fit with no empty clusters. Fits with a lower within-cluster sum of squares sort first."""

    scatter: float
    centers: list[Point]


def cluster_cities(prices: DataFrame, n_zones: int = 4) -> DataFrame:
    """Return the median prices and ``zone_no`` of each city selling all three fuels. Zone 1 has the cheapest gasoline.

    If there are at most ``n_zones`` distinct points, each gets its own zone. Fits that do not converge or have an empty
    cluster are discarded, and the job fails if no initialization produces a valid fit.
    """
    cities = materialize(_compute_city_medians(prices))
    return cities.withColumn(
        "zone_no", _find_nearest_center(sorted(_find_cluster_centers(cities, n_zones)))
    )


def _compute_city_medians(prices: DataFrame) -> DataFrame:
    keys = ["state", "city", "product"]
    city_prices = prices.filter(ZONE_FUELS.condition()).dropna(subset=["state", "city"])
    median = col("median").cast("double")
    feature_cols = [
        F.max(when(col("product") == product, median)).alias(feature)
        for feature, product in FEATURE_PRODUCTS.items()
    ]
    return (
        summarize_histogram(build_price_histogram(city_prices, keys), keys)
        .groupBy("state", "city")
        .agg(*feature_cols)
        .dropna()
    )


def _find_cluster_centers(cities: DataFrame, n_zones: int) -> list[Point]:
    """Return the centers of the first valid k-means fit to explain at least half the variance, else the best fit's."""
    distinct_points = cities.groupBy(*FEATURE_PRODUCTS).agg(count("*").alias("weight"))
    points, n_points = materialize_with_count(
        distinct_points.withColumn(
            "features", array_to_vector(array(*FEATURE_PRODUCTS))
        )
    )
    if n_points <= n_zones:
        return [tuple(point) for point in points.select(*FEATURE_PRODUCTS).collect()]

    (total_sum_of_squares,) = cities.select(
        count("*") * sum(var_pop(feature) for feature in FEATURE_PRODUCTS)
    ).first()
    fits = []
    for seed in range(MAX_STARTS):
        if fit := _fit_kmeans(points, n_zones, seed):
            if fit.scatter <= total_sum_of_squares / 2:
                return fit.centers
            fits.append(fit)
    if not fits:
        raise ValueError(
            f"None of {MAX_STARTS} runs of k-means settled on {n_zones} zones in {MAX_ITERATIONS} steps."
        )
    log.warning(
        "The best of %d splits into %d zones explains under half of the scatter",
        len(fits),
        n_zones,
    )
    return min(fits).centers


def _fit_kmeans(points: DataFrame, n_zones: int, seed: int) -> _KMeansResult | None:
    kmeans = KMeans(
        k=n_zones,
        seed=seed,
        initSteps=n_zones,
        tol=1e-9,
        maxIter=MAX_ITERATIONS,
        weightCol="weight",
    )
    model = kmeans.fit(points)
    sizes = model.summary.clusterSizes
    centers = [
        tuple(center.tolist())
        for center, size in zip(model.clusterCenters(), sizes)
        if size
    ]
    is_valid = len(centers) == n_zones and model.summary.numIter < MAX_ITERATIONS
    return _KMeansResult(model.summary.trainingCost, centers) if is_valid else None


def _find_nearest_center(centers: list[Point]) -> Column:
    """Return the 1-based index of the center nearest to a city's feature vector."""
    distances = [
        sum(
            F.pow(col(feature) - coord, 2)
            for feature, coord in zip(FEATURE_PRODUCTS, center)
        )
        for center in centers
    ]
    return (
        array_position(array(*distances), array_min(array(*distances))).cast("int")
        if centers
        else lit(1)
    )
