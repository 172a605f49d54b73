"""Load the clubs' weekly fact feeds, atomically per delivery.

A *delivery* is the set of files for one club, feed and date. It is quarantined if any file is
empty, any record is rejected, or two distinct rows share a key.
"""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, expr, isnull, lit, when

from pitlake.lake import Lake
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.dedup import null_key_condition
from pitlake.operators.frames import union
from pitlake.operators.snapshots import collect_batch_dates
from pitlake.plans.ingest import INGESTIONS
from pitlake.scratch import scratch_scope
from pitlake.session import run_concurrently
from pitlake.sources.club_files import CLUB_FEEDS, ORIGIN, parse_records
from pitlake.sources.exports import Exports
from pitlake.tables.merge import SOURCE_NOT_OLDER, MergeSpec

FACT_FEEDS = ("results", "pit_stops", "lap_times", "qualifying")

_DELIVERY_KEY = ["provider", "feed", "file_date"]
_LOG_SCHEMA = """
    provider string, feed string, file_date date, status string,
    inserted bigint, updated bigint, stored_rows bigint
"""


class _FeedLoadResult(NamedTuple):
    log: DataFrame
    quarantined: DataFrame


def load_deliveries(lake: Lake, files: DataFrame, file_date: date) -> None:
    """Validate one date's deliveries and upsert the valid ones in one commit per ``club_<feed>``.

    Statuses and row counts are logged to ``club_deliveries``. Files from rejected deliveries and
    rows with a null key column go to ``club_quarantine`` with the reason. Deliveries that are
    already loaded are skipped, so a date can be rerun after a rejected delivery is resubmitted.
    """
    log_table = lake.table("club_deliveries")
    log_table.create(_LOG_SCHEMA)
    loaded = log_table.read().filter("status = 'loaded'")
    batch_files = files.filter(
        (col("file_date") == file_date) & col("feed").isin(*FACT_FEEDS)
    )
    with scratch_scope(lake.spark):
        pending = checkpoint(
            batch_files.join(loaded, _DELIVERY_KEY, "left_anti"),
            feeds=collect_set("feed"),
        )

        def load(feed: str) -> _FeedLoadResult:
            return _load_feed(
                lake, pending.frame.filter(col("feed") == feed), feed, file_date
            )

        if load_results := run_concurrently(lake.spark, load, pending.figures["feeds"]):
            log_entries, quarantined = map(union, zip(*load_results, strict=True))
            insert_only = MergeSpec(
                quarantined.columns, update=None, match_nulls=True, unique_source=True
            )
            lake.table("club_quarantine").upsert(
                quarantined.distinct(), insert_only, str(file_date)
            )
            log_table.upsert(
                log_entries,
                MergeSpec(_DELIVERY_KEY, unique_source=True),
                str(file_date),
            )


def _load_feed(
    lake: Lake, files: DataFrame, feed_name: str, file_date: date
) -> _FeedLoadResult:
    feed = CLUB_FEEDS[feed_name]
    key = ["provider", *INGESTIONS[feed_name].key]
    has_null_key = expr(null_key_condition(key))
    parsed = parse_records(files, feed)
    records = checkpoint(parsed.withColumn("text", when(has_null_key, col("text"))))
    valid_records = records.frame.filter(isnull("problem") & ~has_null_key)
    rows = valid_records.select("provider", *feed.columns, "file_date").distinct()
    statuses = checkpoint(
        _validate_deliveries(files, records.frame, rows.groupBy(*key).count())
    )
    accepted = statuses.join_side.filter("status = 'loaded'")

    table = lake.table(f"club_{feed_name}")
    merge_spec = MergeSpec(key, update_if=SOURCE_NOT_OLDER, unique_source=True)
    commit = table.upsert(
        rows.join(accepted, "provider", "left_semi"), merge_spec, str(file_date)
    )
    inserted = table.written_by(commit.version, mark_updates="known").filter(
        "NOT known"
    )
    metric_sources = {
        "offered": rows,
        "inserted": inserted,
        "stored_rows": table.read(),
    }
    counts = (
        union(
            df.select("provider", lit(metric).alias("kind"))
            for metric, df in metric_sources.items()
        )
        .groupBy("provider")
        .agg(
            *(
                count_if(col("kind") == metric).alias(metric)
                for metric in metric_sources
            )
        )
    )
    log_entries = statuses.frame.join(counts, "provider", "left").fillna(0)

    rejected_files = files.join(
        statuses.join_side.filter("status != 'loaded'"), _DELIVERY_KEY
    )
    null_key_records = records.frame.filter(has_null_key).join(
        accepted, "provider", "left_semi"
    )
    return _FeedLoadResult(
        log_entries.withColumn(
            "updated", expr("IF(status = 'loaded', offered - inserted, 0)")
        ),
        rejected_files.selectExpr(
            *ORIGIN, "feed", "status AS reason", "body AS text"
        ).union(
            null_key_records.select(*ORIGIN, lit(feed_name), lit("null_key"), "text")
        ),
    )


def _validate_deliveries(
    files: DataFrame, records: DataFrame, rows_per_key: DataFrame
) -> DataFrame:
    """Return the ``status`` of each delivery for one feed and date.

    The status is the first failed check ('empty', 'damaged', then 'conflict'), or else 'loaded'.
    """
    failures = (
        records.filter("problem IS NOT NULL")
        .selectExpr("provider", "true AS damaged")
        .union(rows_per_key.filter("count > 1").selectExpr("provider", "false"))
        .groupBy("provider")
        .agg(expr("IF(bool_or(damaged), 'damaged', 'conflict') AS fault"))
    )
    return (
        files.groupBy(*_DELIVERY_KEY)
        .agg(expr("bool_or(nvl(body, '') = '') AS empty"))
        .join(failures, "provider", "left")
        .selectExpr(
            *_DELIVERY_KEY, "IF(empty, 'empty', nvl(fault, 'loaded')) AS status"
        )
    )


def load_club_deliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load club results, pit stops, lap times and qualifying in date order, and return the log.

    Each delivery is either 'loaded' or quarantined as 'empty', 'damaged' or 'conflict'.
    ``stored_rows`` is the club's row count in that feed's table after the date was processed.
    """
    files = Exports(spark, sf_dir).table("landed_files")
    lake = Lake.scratch(spark)
    log_table = lake.table("club_deliveries")
    log_table.create(_LOG_SCHEMA)
    for file_date in collect_batch_dates(files):
        load_deliveries(lake, files, file_date)
    return log_table.read()
