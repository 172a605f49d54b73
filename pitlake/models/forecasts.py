"""Models that train on earlier seasons and score the latest one."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    exp,
    expr,
    median,
    try_divide,
)

from pitlake.functions.times import lap_time_ms
from pitlake.operators.checkpoints import Checkpoint, checkpoint, prepare_lookup
from pitlake.sources.exports import Exports, join_race_calendar, filter_positive_times
from pitlake.sources.feeds import ENTRY_KEY

# Smoothing pseudo-count: the weight of the prior, in starts, for driver, team and circuit estimates.
PRIOR_STARTS = 10
MIN_LAPS = 5

_PODIUM_FEATURES = (
    "ln(grid)",
    "1 / grid",
    "nvl(driver_id_record, 0)",
    "nvl(constructor_id_record, 0)",
)


def _checkpoint_with_season_stats(examples: DataFrame) -> Checkpoint:
    """Checkpoint the examples, recording the ``newest`` season and whether an ``earlier`` one exists."""
    has_earlier_season = expr("coalesce(min(race_year) < max(race_year), false)")
    return checkpoint(examples, newest=F.max("race_year"), earlier=has_earlier_season)


def _prior_podium_rate(starts: DataFrame, competitor_col: str) -> DataFrame:
    """Compute the smoothed podium rate over all prior seasons, per competitor and season."""
    season_totals = starts.groupBy(competitor_col, "race_year").agg(
        count("*").alias("starts"), count_if("podium").alias("podiums")
    )
    prior_window = Window.partitionBy(competitor_col).orderBy("race_year")
    prior_window = prior_window.rowsBetween(Window.unboundedPreceding, -1)
    podium_rate = F.sum("podiums").over(prior_window) / (
        F.sum("starts").over(prior_window) + PRIOR_STARTS
    )
    return season_totals.select(
        competitor_col, "race_year", podium_rate.alias(f"{competitor_col}_record")
    )


def predict_podium_probabilities(results: DataFrame) -> DataFrame:
    """Return the ``podium`` label and predicted probability for each start in the latest season.

    Fits a logistic regression on grid position and the driver's and team's prior podium rates.
    """
    podium_expr = "coalesce(position BETWEEN 1 AND 3, false) AS podium"
    grid_starts = results.filter("grid >= 1")
    starts = _checkpoint_with_season_stats(
        grid_starts.selectExpr(
            *ENTRY_KEY, "constructor_id", "race_year", "grid", podium_expr
        )
    )
    if not starts.figures["earlier"]:
        return starts.frame.selectExpr(*ENTRY_KEY, "podium", "0D AS probability").limit(
            0
        )

    examples = starts.frame
    for competitor_col in ("driver_id", "constructor_id"):
        podium_rates = prepare_lookup(_prior_podium_rate(starts.frame, competitor_col))
        examples = examples.join(podium_rates, [competitor_col, "race_year"], "left")
    is_latest_season = col("race_year") == starts.figures["newest"]
    train_df = examples.filter(~is_latest_season).select(
        array_to_vector(array(*map(expr, _PODIUM_FEATURES))).alias("features"),
        col("podium").cast("double").alias("label"),
    )
    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4).fit(train_df)

    # Scoring as a column expression stays in codegen and sends only five parameters to executors.
    weighted_features = zip(model.coefficients.toArray().tolist(), _PODIUM_FEATURES)
    log_odds = sum(
        (weight * expr(feature) for weight, feature in weighted_features),
        model.intercept,
    )
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return examples.filter(is_latest_season).select(*ENTRY_KEY, "podium", probability)


def build_pace_examples(
    laps: DataFrame, qualifying: DataFrame, races: DataFrame
) -> DataFrame:
    """Return the median lap time of each entry with a Q1 time and at least ``MIN_LAPS`` timed laps."""
    # Partial median aggregates buffer every value, so shuffling the raw rows first is cheaper.
    pace = (
        filter_positive_times(laps)
        .repartition(*ENTRY_KEY)
        .groupBy(*ENTRY_KEY)
        .agg(count("*").alias("laps"), median("milliseconds").alias("median_ms"))
        .filter(col("laps") >= MIN_LAPS)
    )
    q1_times = qualifying.select(*ENTRY_KEY, lap_time_ms("q1").alias("q1_ms"))
    return join_race_calendar(
        pace.join(q1_times.filter("q1_ms IS NOT NULL"), ENTRY_KEY), races
    )


def race_pace_forecast(examples: DataFrame) -> DataFrame:
    """Return ``median_ms`` and a ``predicted_ms`` based on ``q1_ms`` for each latest-season entry.

    Race pace is modelled as a multiple of qualifying pace. Each circuit uses its median ratio, which
    is robust to outliers such as safety car races, shrunk towards the global median.
    """
    examples = _checkpoint_with_season_stats(examples)
    if not examples.figures["earlier"]:
        return examples.frame.selectExpr(
            *ENTRY_KEY, "median_ms", "0D AS predicted_ms"
        ).limit(0)

    is_latest_season = col("race_year") == examples.figures["newest"]
    train_df = examples.frame.filter(~is_latest_season).withColumn(
        "ratio", try_divide("median_ms", "q1_ms")
    )
    global_medians = train_df.selectExpr(
        "nvl(percentile_approx(ratio, 0.5), 1) AS ratio",
        "percentile_approx(median_ms, 0.5) AS pace",
    ).first()
    weight_expr = f"count(ratio) / (count(ratio) + {PRIOR_STARTS})"
    circuit_offsets = train_df.groupBy("circuit_id").agg(
        expr(
            f"(percentile_approx(ratio, 0.5) - {global_medians.ratio}D) * {weight_expr} AS offset"
        )
    )
    prediction_expr = f"IF(q1_ms > 0, q1_ms * ({global_medians.ratio}D + nvl(offset, 0)), {global_medians.pace}D)"
    test_df = examples.frame.filter(is_latest_season).join(
        prepare_lookup(circuit_offsets), "circuit_id", "left"
    )
    return test_df.selectExpr(
        *ENTRY_KEY, "median_ms", f"{prediction_expr} AS predicted_ms"
    )


def predict_podium(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each starter's podium probability in the latest season, training on earlier seasons.

    The latest season's outcomes are held out, so ``podium`` can be used to evaluate the predictions.
    """
    return predict_podium_probabilities(Exports(spark, sf_dir).season_results())


def predict_race_pace(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each driver's median race lap in the latest season and its forecast from qualifying.

    The forecast uses no race laps from that season, only data available before the race.
    """
    exports = Exports(spark, sf_dir)
    return race_pace_forecast(
        build_pace_examples(exports.laps(), exports.qualifying(), exports.races())
    )
