"""Lap time anomaly detection. Every timed lap is scored.

Lap time is modelled as the product of the driver's race pace, track conditions on that lap
(cautions, fuel, weather), and tyre wear. Opening laps, in-laps and out-laps get an extra allowance:
the typical time loss for that lap type at the circuit, plus any known overrun of the pit stop
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, expr, regr_slope, stddev, when

from pitlake.functions.times import lap_time_ms
from pitlake.operators.checkpoints import checkpoint, prepare_lookup
from pitlake.operators.dedup import latest_per_key, null_safe_join_condition
from pitlake.operators.frames import repartition_by_key
from pitlake.operators.ordering import exact_median
from pitlake.scratch import tidy
from pitlake.sources.exports import Exports, filter_positive_times
from pitlake.sources.feeds import ENTRY_KEY, LAP_KEY

# Laps within this fraction of the expected time are used to fit the model and are never flagged.
NORMAL_LOSS_RATIO = 0.03
MIN_DEVIATIONS = 6

# Minimum sample size for a median to be robust to one outlier.
_MIN_CARS = 3
# Time loss, tyre wear and standard deviation are estimated per circuit and lap type.
_LAP_CONTEXT_KEY = ["circuit_id", "is_start", "is_in_lap", "is_out_lap"]
_IS_RACING_EXPR = "NOT (is_start OR is_in_lap OR is_out_lap) AS racing"
_ALLOWANCE_EXPR = "greatest(likely_loss_ms, stop_ms) AS allowance_ms"


@tidy
def lap_anomalies(laps: DataFrame, stops: DataFrame, races: DataFrame) -> DataFrame:
    """Return laps far from their ``expected_ms``, with a ``score`` in standard deviations.

    ``laps`` requires ``text_ms``, the parsed time string; ``milliseconds`` is optional in
    ``stops``. ``kind`` is 'timing_fault' if the lap is too fast or its time does not match
    ``text_ms``, and 'incident' otherwise.
    """
    with_pace = _with_pace(_with_stops(laps, stops), races)
    median_losses = with_pace.groupBy(*_LAP_CONTEXT_KEY).agg(
        expr(
            "percentile_approx(IF(racing, 0, milliseconds - pace_ms), 0.5) AS usual_loss_ms"
        ),
        expr("percentile_approx(stop_ms, 0.5) AS usual_stop_ms"),
    )
    # Cap the typical start or stop loss at one lap, since circuits with few samples can overstate it.
    with_allowance = _with_context_stats(with_pace, median_losses).selectExpr(
        "*",
        "least(greatest(usual_loss_ms, 0), pace_ms) AS loss_ms",
        "loss_ms + greatest(bigint(stop_ms) - usual_stop_ms, 0) AS likely_loss_ms",
        _ALLOWANCE_EXPR,
        "ln(greatest(milliseconds - allowance_ms, least(milliseconds, pace_ms)) / pace_ms) AS slow",
    )
    features = with_allowance.selectExpr(
        *LAP_KEY,
        *_LAP_CONTEXT_KEY,
        *("milliseconds", "tyre_age", "pace_ms", "likely_loss_ms", "stop_ms"),
        "text_ms != milliseconds AS misprinted",
    )
    # Checkpoint because the result is read twice and is much smaller than the join's shuffle data.
    with_slowdown = checkpoint(
        features.join(
            prepare_lookup(_estimate_track_slowdown(with_allowance)), ["race_id", "lap"]
        )
    ).frame
    residuals = with_slowdown.selectExpr(
        "*",
        _IS_RACING_EXPR,
        _ALLOWANCE_EXPR,
        "ln(milliseconds / (pace_ms * exp(track) + likely_loss_ms)) AS deficit",
        "tyre_age - field_age AS extra_age",
    )
    residual_stats = (
        residuals.filter(f"abs(deficit) <= {NORMAL_LOSS_RATIO}")
        .groupBy(*_LAP_CONTEXT_KEY)
        .agg(
            regr_slope("deficit", "extra_age").alias("wear"),
            stddev("deficit").alias("noise"),
        )
    )
    # With no normal laps to estimate noise from, only the NORMAL_LOSS_RATIO threshold applies.
    noise = f"nvl(nullif(noise, 0), {NORMAL_LOSS_RATIO / MIN_DEVIATIONS}D)"
    scored_laps = _with_context_stats(residuals, residual_stats).selectExpr(
        "*",
        "pace_ms * exp(track + IF(racing, nvl(wear, 0) * extra_age, 0)) AS plain_ms",
        "least(greatest(milliseconds, plain_ms), plain_ms + allowance_ms) AS expected_ms",
        "ln(milliseconds) - ln(expected_ms) AS excess",
        f"excess / {noise} AS score",
    )
    anomalies = scored_laps.filter(
        f"abs(excess) > {NORMAL_LOSS_RATIO} AND abs(score) > {MIN_DEVIATIONS}"
    )
    return anomalies.selectExpr(
        *LAP_KEY,
        "circuit_id",
        "milliseconds",
        "round(expected_ms) AS expected_ms",
        "round(score, 1) AS score",
        "IF(excess < 0 OR misprinted, 'timing_fault', 'incident') AS kind",
    )


def _with_stops(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Add lap type flags, tyre age, and the duration of any pit stop at the lap's start or end."""
    duration = "milliseconds" if "milliseconds" in stops.columns else "int(NULL)"
    stops_by_lap = (
        stops.filter("lap IS NOT NULL")
        .groupBy(*LAP_KEY)
        .agg(expr(f"max({duration}) AS stop_ms"))
    )
    window = "PARTITION BY race_id, driver_id ORDER BY bigint(lap) RANGE BETWEEN"
    return (
        laps.select(*LAP_KEY, "milliseconds", "text_ms")
        .unionByName(
            stops_by_lap.withColumn("stop_lap", col("lap")), allowMissingColumns=True
        )
        .selectExpr(
            *LAP_KEY,
            "milliseconds",
            "text_ms",
            f"max(stop_lap) OVER ({window} UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_stop_lap",
            f"max(stop_ms) OVER ({window} 1 PRECEDING AND CURRENT ROW) AS stop_ms",
            f"count(stop_lap) OVER ({window} CURRENT ROW AND CURRENT ROW) > 0 AS is_in_lap",
        )
        .filter("milliseconds IS NOT NULL")
        .selectExpr(
            "*",
            "lap <= 1 AS is_start",
            "last_stop_lap <=> lap - 1L AS is_out_lap",
            "bigint(lap) - nvl(last_stop_lap, 0) AS tyre_age",
            _IS_RACING_EXPR,
        )
    )


def _with_pace(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Add the circuit and the driver's median racing lap, or the race median if too few laps."""
    racing_ms = "IF(racing, milliseconds, NULL)"
    entry_window = Window.partitionBy(*ENTRY_KEY)
    has_enough_laps = expr(f"count({racing_ms})").over(entry_window) >= _MIN_CARS
    driver_pace = when(has_enough_laps, expr(f"median({racing_ms})").over(entry_window))
    checkpointed = checkpoint(laps.withColumn("own_ms", driver_pace)).frame
    median_expr = f"nvl(percentile_approx({racing_ms}, 0.5), percentile_approx(milliseconds, 0.5))"
    race_medians = checkpointed.groupBy("race_id").agg(
        expr(f"{median_expr} AS race_ms")
    )
    race_lookup = prepare_lookup(
        race_medians.join(races.select("race_id", "circuit_id"), "race_id", "left")
    )
    return checkpointed.join(race_lookup, "race_id").withColumn(
        "pace_ms", coalesce("own_ms", "race_ms")
    )


def _estimate_track_slowdown(laps: DataFrame) -> DataFrame:
    """Estimate the ``track`` slowdown on each lap as the median slowdown across cars.

    With fewer than three cars, each missing observation counts as zero slowdown.
    """
    slowdowns = laps.select("race_id", "lap", "slow", "tyre_age")
    agg_exprs = (
        "count(*) AS cars",
        "min(slow) AS low",
        "max(slow) AS high",
        "avg(tyre_age) AS age",
    )
    stats = exact_median(
        slowdowns, ["race_id", "lap"], "slow", "middle", *map(expr, agg_exprs)
    )
    track_expr = "CASE cars WHEN 1 THEN 0 WHEN 2 THEN greatest(low, least(high, 0)) ELSE middle END"
    return stats.selectExpr(
        "race_id", "lap", f"{track_expr} AS track", "age AS field_age"
    )


def _with_context_stats(laps: DataFrame, stats: DataFrame) -> DataFrame:
    join_condition = null_safe_join_condition("laps", "learned", _LAP_CONTEXT_KEY)
    joined = laps.alias("laps").join(
        prepare_lookup(stats).alias("learned"), join_condition, "left"
    )
    return joined.select("laps.*", *stats.drop(*_LAP_CONTEXT_KEY).columns)


def detect_lap_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect likely incidents and timing faults: laps not explained by stops, cautions or wear.

    Tyre wear, time lost to starts and stops, and normal variation are estimated per circuit from
    the lap data. Each flagged lap includes its expected time for a steward to review.
    """
    exports = Exports(spark, sf_dir)
    raw_laps = exports.table("raw_lap_times").withColumn("text_ms", lap_time_ms("time"))
    laps = filter_positive_times(
        latest_per_key(repartition_by_key(raw_laps.drop("time"), ENTRY_KEY), LAP_KEY)
    )
    return lap_anomalies(laps, exports.stops(), exports.races())
