"""Race-level checks for feed completeness and consistent finishing positions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from pitlake.operators.frames import union
from pitlake.sources.exports import REPORT_DATE, Exports

_FACT_FEEDS = ("results", "qualifying", "lap_times", "pit_stops")


def get_first_delivery_dates(
    races: DataFrame, feeds: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``<feed>_since`` column per feed: the date of its first batch containing the race."""
    deliveries = union(
        df.select("race_id", "file_date", lit(name).alias("feed"))
        for name, df in feeds.items()
    )
    first_date_exprs = [
        F.min(when(col("feed") == name, col("file_date"))).alias(f"{name}_since")
        for name in feeds
    ]
    return races.join(
        deliveries.groupBy("race_id").agg(*first_date_exprs), "race_id", "left"
    )


def find_inconsistent_classifications(results: DataFrame) -> DataFrame:
    """Return races whose finishing positions are not unique and consecutive from 1."""
    return (
        results.groupBy("race_id", expr("IF(position >= 1, position, NULL) AS place"))
        .count()
        .groupBy("race_id")
        .agg(
            F.sum("count").alias("entrants"),
            expr("sum(IF(place = 1, count, 0)) AS winners"),
            expr("count_if(place IS NOT NULL AND count > 1) AS shared_places"),
            expr("coalesce(max(place), 0) - count(place) AS vacant_places"),
        )
        .filter("winners != 1 OR shared_places > 0 OR vacant_places > 0")
    )


def race_feed_coverage(
    spark: SparkSession, sf_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Return every race scheduled before ``today``, with each feed's first delivery date.

    A null date means the race is silently missing from reports built on that feed. Checks driven by
    the fact tables cannot detect this, since there is no row to check.
    """
    exports = Exports(spark, sf_dir)
    past_races = (
        exports.races()
        .filter(col("date") < today)
        .select("race_id", "race_year", "date")
    )
    return get_first_delivery_dates(
        past_races, {feed: exports.table(f"raw_{feed}") for feed in _FACT_FEEDS}
    )


def classification_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return races without exactly one winner, or with duplicate or missing positions.

    Correcting one driver's position should also update others. If those updates never arrive, the
    standings double-count a win or miss it.
    """
    return find_inconsistent_classifications(Exports(spark, sf_dir).results())
