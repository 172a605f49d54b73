"""Publish plain Parquet tables to the catalog for consumers that do not need version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr

from pitlake.files import allocate_run_folder
from pitlake.lake import Lake
from pitlake.operators.frames import union
from pitlake.operators.snapshots import collect_batch_dates
from pitlake.session import run_concurrently
from pitlake.sources.exports import Exports
from pitlake.tables import catalog


def publish_results(results: DataFrame, database: str, location: str) -> str:
    """Publish ``results_managed``, ``results_external`` and ``results_by_team`` in a database.

    Republishing replaces all three. The external table is written to a new folder each time, so
    readers never see a partial overwrite. Returns the path of that folder.
    """
    spark = results.sparkSession
    catalog.create_database(spark, database, location)
    folder = allocate_run_folder(f"{location}/results_external", "copy_")
    write_tasks = [
        lambda: catalog.save_managed(
            results, f"{database}.results_by_team", ["constructor_id"]
        ),
        lambda: catalog.save_managed(results, f"{database}.results_managed"),
        lambda: results.write.parquet(folder),
    ]
    run_concurrently(spark, lambda task: task(), write_tasks)
    catalog.register_external_table(
        spark, f"{database}.results_external", folder, results.schema
    )
    return folder


def publish_results_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the raw results as three tables and return their row counts per team partition.

    The tables are read back by name, and the external table also by path. All four counts for a
    team match if no rows were lost.
    """
    lake = Lake.scratch(spark, in_catalog=True)
    database = f"{lake.name}_published"
    results = Exports(spark, sf_dir).table("raw_results")
    folder = publish_results(results, database, f"{lake.root}/published")

    partitioned_table = f"{database}.results_by_team"
    published_dfs = {
        "managed_rows": spark.table(f"{database}.results_managed"),
        "external_rows": spark.table(f"{database}.results_external"),
        "folder_rows": spark.read.schema(results.schema).parquet(folder),
        "partitioned_rows": catalog.read_partitioned(
            spark, partitioned_table, ["constructor_id"]
        ),
    }
    combined_df = union(
        df.selectExpr("constructor_id AS team", f"'{name}' AS copy")
        for name, df in published_dfs.items()
    )
    count_exprs = [count_if(col("copy") == name).alias(name) for name in published_dfs]
    counts = combined_df.groupBy("team").agg(*count_exprs)
    partitions = catalog.list_partitions(spark, partitioned_table)
    return partitions.join(counts, expr("constructor_id <=> team"), "left").drop("team")


def overwrite_race_partitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load pit stops without a merge key by overwriting the race partitions present in each batch.

    This avoids a join with the target, but is only correct if the source always resends whole
    races: a batch containing a single corrected stop leaves that race with only that stop.
    """
    table_name = (
        f"{Lake.scratch(spark, in_catalog=True).name}_processed.pit_stops_by_race"
    )
    stops = Exports(spark, sf_dir).table("raw_pit_stops")
    batches = [
        stops.filter(col("file_date") == file_date)
        for file_date in collect_batch_dates(stops)
    ]
    for batch in batches or [stops]:
        catalog.overwrite_partitions(batch, table_name, ["race_id"])
    return catalog.read_partitioned(spark, table_name)
