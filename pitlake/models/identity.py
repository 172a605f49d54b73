"""Entity resolution for driver ids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    max_by,
    struct,
    when,
)

from pitlake.functions.names import normalised_name, full_name
from pitlake.operators.checkpoints import checkpoint, prepare_lookup
from pitlake.operators.frames import union
from pitlake.operators.graph import connected_components
from pitlake.operators.similarity import find_similar_texts
from pitlake.scratch import tidy
from pitlake.sources.exports import Exports
from pitlake.sources.feeds import ENTRY_KEY

# Fuzzy name matching allows one edit per this many letters.
LETTERS_PER_EDIT = 6


@tidy
def resolve_identities(records: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per driver id in ``records`` with its resolved ``person_id``.

    Matching uses every historical name and birth date of an id, applying the closest matches first.
    Ids are merged if they share a birth date and their names match exactly, then approximately. An
    id with no birth date is merged only if its name matches exactly one person who has one. Ids
    that appear in the same race must be different people and are never merged; the ids of the
    person with the higher ``person_id`` are flagged ``kept_apart``.
    """
    records = checkpoint(records.withColumn("text", normalised_name("name"))).frame
    entries = checkpoint(results.select(*ENTRY_KEY, "points")).frame
    aliases = (
        records.filter("text != ''")
        .selectExpr("driver_id", "dob AS block", "text")
        .distinct()
    )
    aliases = checkpoint(aliases).frame

    driver_ids = records.select("driver_id").distinct()
    identities = checkpoint(
        driver_ids.selectExpr("*", "driver_id AS person_id", "false AS kept_apart")
    ).frame
    matches = checkpoint(_match_with_dob(aliases), distances=collect_set("distance"))
    for distance in sorted(matches.figures["distances"]):
        identities = _merge_identities(
            identities, matches.frame.filter(col("distance") == distance), entries
        )
    identities = _merge_identities(
        identities, _match_without_dob(aliases, identities), entries
    )

    with_full_name = records.withColumn("name", full_name("name"))
    latest_details = with_full_name.groupBy("driver_id").agg(
        _latest_non_null("name"), _latest_non_null("dob")
    )
    driver_totals = entries.groupBy("driver_id").agg(
        count("*").alias("entries"), F.sum("points").alias("points")
    )
    drivers = checkpoint(
        identities.join(latest_details, "driver_id").join(
            driver_totals, "driver_id", "left"
        )
    ).frame
    person_totals = drivers.groupBy("person_id").agg(
        count("*").alias("person_ids"),
        expr("coalesce(sum(entries), 0) AS person_entries"),
        expr("coalesce(sum(points), 0) AS person_points"),
    )
    return drivers.join(prepare_lookup(person_totals), "person_id").select(
        "driver_id",
        "person_id",
        "name",
        "dob",
        "kept_apart",
        *person_totals.columns[1:],
    )


def _latest_non_null(column: str) -> Column:
    """Build an aggregate for a column's latest non-null value, taking the greatest on a tie."""
    sort_key = when(isnotnull(column), struct("file_date", column))
    return max_by(column, sort_key).alias(column)


def _match_with_dob(aliases: DataFrame) -> DataFrame:
    """Return edges between ids with matching names, using birth date as the blocking key.

    Exact matches link to the lowest id with that spelling; fuzzy matches link those lowest ids.
    """
    with_dob = aliases.filter("block IS NOT NULL")
    spellings = checkpoint(
        with_dob.groupBy("block", "text").agg(F.min("driver_id").alias("a"))
    )
    exact_matches = with_dob.join(spellings.join_side, ["block", "text"]).selectExpr(
        "a", "driver_id", "0"
    )
    fuzzy_matches = (
        find_similar_texts(spellings.frame)
        .filter(f"distance * {LETTERS_PER_EDIT} <= length(text_b)")
        .join(spellings.frame.toDF("block", "text_a", "a"), ["block", "text_a"])
        .join(spellings.frame.toDF("block", "text_b", "b"), ["block", "text_b"])
    )
    return (
        fuzzy_matches.select("a", "b", "distance").union(exact_matches).filter("a != b")
    )


def _match_without_dob(aliases: DataFrame, identities: DataFrame) -> DataFrame:
    """Return edges for ids with no birth date whose names match exactly one person who has one."""
    ids_without_dob = (
        aliases.groupBy("driver_id")
        .agg(count("block").alias("dates"))
        .filter("dates = 0")
    )
    candidates_by_name = (
        aliases.filter("block IS NOT NULL")
        .join(identities, "driver_id")
        .groupBy("text")
        .agg(F.min("person_id").alias("lowest"), F.max("person_id").alias("highest"))
    )
    return (
        aliases.join(ids_without_dob, "driver_id", "left_semi")
        .join(prepare_lookup(candidates_by_name), "text")
        .groupBy(col("driver_id").alias("b"))
        .agg(F.min("lowest").alias("a"), F.max("highest").alias("highest"))
        .filter("a = highest")
    )


def _merge_identities(
    identities: DataFrame, matches: DataFrame, entries: DataFrame
) -> DataFrame:
    """Merge the identities of matched ids ``a`` and ``b``, unless they appear in the same race."""
    id_mapping = identities.select("driver_id", "person_id")
    edges = checkpoint(
        matches.join(id_mapping.toDF("a", "one"), "a")
        .join(id_mapping.toDF("b", "other"), "b")
        .filter("one != other")
        .selectExpr("least(one, other) AS source", "greatest(one, other) AS target")
        .distinct()
    )
    if not edges.rows:
        return identities
    nodes = edges.frame.selectExpr("explode(array(source, target)) AS node").distinct()
    matched_drivers = id_mapping.toDF("driver_id", "node").join(
        prepare_lookup(nodes), "node"
    )
    starts = checkpoint(
        entries.join(matched_drivers, "driver_id").select("race_id", "node")
    ).frame
    rejected_edges = checkpoint(
        edges.frame.join(starts.toDF("race_id", "target"), "target")
        .join(starts.toDF("race_id", "source"), ["source", "race_id"])
        .select("source", "target")
        .distinct()
    ).frame
    valid_edges = edges.frame.join(rejected_edges, ["source", "target"], "left_anti")
    components = connected_components(nodes, valid_edges)

    # Nodes that share a race may still be connected transitively; exclude the higher id from the merge.
    component_starts = starts.join(components, "node")
    min_nodes = component_starts.groupBy("component", "race_id").agg(
        F.min("node").alias("first")
    )
    conflicts = component_starts.join(
        prepare_lookup(min_nodes), ["component", "race_id"]
    ).filter("node > first")
    conflict_flags = rejected_edges.selectExpr("target", "false").union(
        conflicts.selectExpr("node", "true")
    )
    flagged_nodes = (
        conflict_flags.toDF("node", "leaves")
        .groupBy("node")
        .agg(bool_or("leaves").alias("leaves"))
    )
    updates = components.join(flagged_nodes, "node", "left").withColumnRenamed(
        "node", "person_id"
    )
    return checkpoint(
        identities.join(updates, "person_id", "left").selectExpr(
            "driver_id",
            "IF(leaves, person_id, nvl(component, person_id)) AS person_id",
            "kept_apart OR leaves IS NOT NULL AS kept_apart",
        )
    ).frame


def resolve_driver_identities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each driver id to a person, with that person's id count, total entries and total points.

    The ``person_id`` is the person's lowest driver id. Join results to this table to combine careers
    that were split by duplicate registrations.
    """
    exports = Exports(spark, sf_dir)
    records = union(
        exports.table(table).select("driver_id", "name", "dob", "file_date")
        for table in ("raw_drivers", "driver_updates")
    )
    return resolve_identities(records, exports.results())
