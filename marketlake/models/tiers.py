"""Cluster symbols into tiers by volatility and trading activity."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions.statistics import stable_stddev
from marketlake.schemas import INSTRUMENT_KEY
from marketlake.session import checkpoint, observe_row_count, together

FEATURES = ["log_range", "log_trades"]
MIN_DAYS = 5

# K-means samples initial centroids per partition, so a fixed partitioning keeps the result
# independent of how the input is partitioned.
_NUM_PARTITIONS = 8

# K-means can converge to a poor local optimum, so fit several seeds and keep the best model.
_SEEDS = range(3)


def build_symbol_profiles(klines: DataFrame) -> DataFrame:
    """Compute the log of each symbol's mean daily relative range and mean daily trade count.

    Symbols with fewer than `MIN_DAYS` valid daily candles are excluded.
    """
    relative_range = (F.col("high") - F.col("low")) / F.col("low")
    return (
        klines.where(
            "bar_interval = '1d' AND high > low AND low > 0 AND trade_count > 0"
        )
        .groupBy(INSTRUMENT_KEY)
        .agg(
            F.log(F.avg(relative_range)).alias("log_range"),
            F.log(F.avg("trade_count")).alias("log_trades"),
            F.count("*").alias("days"),
        )
        .where(F.col("days") >= MIN_DAYS)
        .drop("days")
    )


def cluster_symbols(klines: DataFrame, num_tiers: int = 3) -> DataFrame:
    """Cluster symbol profiles by k-means on standardized features; `cluster` 0 is least active."""
    repartitioned = build_symbol_profiles(klines).repartition(
        _NUM_PARTITIONS, *INSTRUMENT_KEY
    )
    observed_df, observation = observe_row_count(
        repartitioned.sortWithinPartitions(INSTRUMENT_KEY),
        *(F.avg(name).alias(f"mean_{name}") for name in FEATURES),
        *(stable_stddev(name).alias(f"deviation_{name}") for name in FEATURES),
    )
    profiles = checkpoint(observed_df)
    stats = observation.get
    if not any(stats[f"deviation_{name}"] for name in FEATURES):
        return profiles.withColumn("cluster", F.lit(0))

    scaled_features = (
        (F.col(name) - stats[f"mean_{name}"]) / (stats[f"deviation_{name}"] or 1.0)
        for name in FEATURES
    )
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = (
        KMeans(k=num_tiers, seed=seed, initSteps=4, maxIter=200, tol=1e-6)
        for seed in _SEEDS
    )
    models = together(
        klines.sparkSession,
        *(partial(kmeans.fit, features_df) for kmeans in estimators),
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    activity = [centroid[-1] for centroid in best_model.clusterCenters()]
    clusters_by_activity = sorted(range(len(activity)), key=activity.__getitem__)
    cluster = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        *profiles.columns, cluster.cast("int").alias("cluster")
    )
