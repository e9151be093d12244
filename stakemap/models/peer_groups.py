"""K-means clustering of companies into peer groups by size, headcount and growth."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, lit, max_by, posexplode, struct

from stakemap.functions.values import is_finite, is_positive_finite
from stakemap.operators.enrich import get_first_row_per_symbol
from stakemap.operators.joins import create_single_row_df
from stakemap.sources.scratch import cached

NUM_PEER_GROUPS = 8

FEATURES = {
    "size": "ln(marketcap)",
    "staff": "ln(fulltimeemployees)",
    "growth": "greatest(-1, least(1, revenuegrowth))",
}
Z_SCORE_COLUMNS = tuple(f"{name}_z" for name in FEATURES)

_MIN_IMPROVEMENT = 0.002


def build_company_features(holdings: DataFrame) -> DataFrame:
    """Build unscaled features for companies with valid values for all three inputs."""
    has_valid_inputs = (
        is_positive_finite("marketcap")
        & is_positive_finite("fulltimeemployees")
        & is_finite("revenuegrowth")
    )
    companies = get_first_row_per_symbol(
        holdings, "marketcap", "fulltimeemployees", "revenuegrowth"
    )
    feature_exprs = [f"{expr} AS {name}" for name, expr in FEATURES.items()]
    return companies.where(has_valid_inputs).selectExpr("symbol", *feature_exprs)


def fit_scaling(features: DataFrame) -> DataFrame:
    """Return one row with each feature's mean and population standard deviation."""
    return features.selectExpr(
        *[f"avg({name}) AS {name}_mean" for name in FEATURES],
        *[f"stddev_pop({name}) AS {name}_deviation" for name in FEATURES],
    )


def standardize(features: DataFrame, scaling_stats: DataFrame) -> DataFrame:
    """Convert features to z-scores, using 0 for features with zero variance."""
    return features.withColumn(
        "fit", scaling_stats.select(struct("*")).scalar()
    ).selectExpr(
        "symbol",
        *[
            f"nvl(try_divide({name} - fit.{name}_mean, fit.{name}_deviation), 0) AS {name}_z"
            for name in FEATURES
        ],
    )


def fit_centers(
    z_scores: DataFrame, num_clusters: int = NUM_PEER_GROUPS
) -> list[list[float]]:
    """Fit the cluster centers and return them in ascending order of company size.

    Each iteration of Lloyd's algorithm is one aggregation over all companies. Empty clusters are
    reseeded, so all clusters are used unless there are too few distinct companies.
    """
    centers, cost = [], math.inf
    means = array([avg(name) for name in Z_SCORE_COLUMNS])
    with cached(z_scores):
        while centers := _seed_centers(z_scores, centers, num_clusters):
            by_cluster = _with_nearest_center(z_scores, centers).groupBy("cluster_no")
            cluster_stats = sorted(
                by_cluster.agg(means.alias("center"), F.sum("distance")).collect()
            )
            previous_cost, cost = cost, sum(
                cluster_cost for *_, cluster_cost in cluster_stats
            )
            if len(cluster_stats) == len(centers) and cost >= previous_cost * (
                1 - _MIN_IMPROVEMENT
            ):
                break
            centers = [cluster.center for cluster in cluster_stats]
    return centers


def _seed_centers(
    z_scores: DataFrame, centers: list[list[float]], num_clusters: int
) -> list[list[float]]:
    """Add missing centers with k-means++, hashing the symbol for deterministic sampling."""
    while len(centers) < num_clusters:
        uniform_draw = (
            f"(pmod(xxhash64(symbol, {len(centers)}), {2**52}) + 0.5D) / {2**52}"
        )
        priority = struct(F.expr(f"nvl(distance, 1) / -ln({uniform_draw})"), "symbol")
        candidates = _with_nearest_center(z_scores, centers).where("NOT distance <=> 0")
        new_center = candidates.agg(max_by(array(*Z_SCORE_COLUMNS), priority)).first()[
            0
        ]
        if new_center is None:
            break
        centers = [*centers, new_center]
    return sorted(centers)


def centers_to_df(spark: SparkSession, centers: list[list[float]]) -> DataFrame:
    """Convert cluster centers to a DataFrame of ``cluster_no`` and z-scores."""
    exploded_centers = posexplode(lit(centers).cast("array<array<double>>")).alias(
        "place", "center"
    )
    z_score_exprs = [
        f"center[{index}] AS {name}" for index, name in enumerate(Z_SCORE_COLUMNS)
    ]
    return create_single_row_df(spark, exploded_centers).selectExpr(
        "place + 1 AS cluster_no", *z_score_exprs
    )


def assign_clusters(z_scores: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Add ``cluster_no``, the 1-based index of each company's nearest center."""
    return _with_nearest_center(z_scores, centers).drop("distance")


def _with_nearest_center(z_scores: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Add the nearest center's ``cluster_no`` and squared ``distance``.

    Ties within floating-point tolerance go to the first center, so results are reproducible.
    """
    squared_distance = " + ".join(
        f"pow({name} - center[{index}], 2)"
        for index, name in enumerate(Z_SCORE_COLUMNS)
    )
    centers_array = lit(centers).cast("array<array<double>>")
    is_nearest = "transform(distances, each -> each <= distance * (1 + 1e-9))"
    return (
        z_scores.withColumn("centers", centers_array)
        .selectExpr(
            "*", f"transform(centers, center -> {squared_distance}) AS distances"
        )
        .selectExpr("*", "array_min(distances) AS distance")
        .selectExpr("*", f"int(array_position({is_nearest}, true)) AS cluster_no")
        .drop("centers", "distances")
    )
