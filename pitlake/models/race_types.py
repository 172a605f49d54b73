"""Race clustering by lap time and pit stop frequency."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count_distinct, lit, stddev_pop

from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.ordering import median_by_counts
from pitlake.session import run_concurrently
from pitlake.sources.exports import Exports, filter_positive_times

NUM_CLUSTERS = 4
# K-means can converge to a poor local optimum, so keep the best of several initialisations.
NUM_INITIALIZATIONS = 3
_FEATURE_COLUMNS = ("median_ms", "stops_per_driver")


def build_race_features(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Compute each race's exact median lap time and its pit stops per driver with timed laps."""
    lap_times = filter_positive_times(laps).select(
        "race_id", "driver_id", "milliseconds"
    )
    driver_counts = lap_times.groupBy("race_id").agg(
        count_distinct("driver_id").alias("drivers")
    )
    medians = median_by_counts(lap_times, ["race_id"], "milliseconds", "median_ms")
    races = medians.join(driver_counts, "race_id")
    return races.join(stops.groupBy("race_id").count(), "race_id", "left").selectExpr(
        "race_id", "median_ms", "coalesce(count, 0) / drivers AS stops_per_driver"
    )


def assign_race_types(race_features: DataFrame) -> DataFrame:
    """Add a ``cluster`` label from k-means on the standardised features."""
    means = {f"mean_{feature}": avg(feature) for feature in _FEATURE_COLUMNS}
    stddevs = {f"spread_{feature}": stddev_pop(feature) for feature in _FEATURE_COLUMNS}
    races = checkpoint(race_features, **means, **stddevs)
    if not races.rows:
        return races.frame.withColumn("cluster", lit(0))

    standardised = [
        (col(feature) - races.figures[f"mean_{feature}"])
        / (races.figures[f"spread_{feature}"] or 1)
        for feature in _FEATURE_COLUMNS
    ]
    train_df = races.frame.withColumn("features", array_to_vector(array(*standardised)))

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=NUM_CLUSTERS, maxIter=100, seed=seed, predictionCol="cluster"
        ).fit(train_df)

    models = run_concurrently(
        race_features.sparkSession, fit, range(NUM_INITIALIZATIONS)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(train_df).drop("features")


def cluster_races(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each race with lap data to one of four clusters of similar races.

    Features are standardised first, so that lap times in milliseconds do not dominate stop counts.
    """
    exports = Exports(spark, sf_dir)
    return assign_race_types(build_race_features(exports.laps(), exports.stops()))
