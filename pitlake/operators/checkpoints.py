"""Checkpoints with size metrics, which determine whether to use a broadcast join.

A checkpoint is a Parquet table in the shared folder, so it survives the loss of any executor.
``DataFrame.checkpoint`` would too, but it inherits the size estimate of the plan it replaces, and
in iterative joins that estimate grows until planning takes longer than execution.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructType,
    TimestampType,
)

from pitlake.files import HadoopFileSystem
from pitlake.scratch import scratch_folder

FIELD_BYTES = 8

_FIXED_WIDTH = (NumericType, BooleanType, DateType, TimestampType)
_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether an in-memory size is within the session's broadcast threshold.

    Spark's own check uses compressed file size, which can underestimate id columns by 100x.
    """
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?[0-9]+)([kmgtp]?)b?", threshold).groups()
    return size_bytes <= int(number) * 1024 ** _BYTE_UNITS.index(unit)


@dataclass(frozen=True)
class Checkpoint:
    """A materialised DataFrame and the metrics (``figures``) observed while writing it."""

    frame: DataFrame
    figures: dict[str, Any]
    folder: str

    @property
    def rows(self) -> int:
        return self.figures["rows"]

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.frame.sparkSession, self.figures["size_bytes"])

    @property
    def join_side(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it is small enough, or a sort-merge hint otherwise."""
        return self.frame.hint("broadcast" if self.is_small else "merge")

    def discard(self) -> None:
        """Delete the checkpoint files. Call only after everything that reads them has been computed."""
        HadoopFileSystem(self.frame.sparkSession, self.folder).discard(self.folder)


def checkpoint(frame: DataFrame, **figures: Column) -> Checkpoint:
    """Materialise ``frame``, truncate its lineage, and compute the given aggregates in the same pass."""
    spark = frame.sparkSession
    observation = Observation()
    folder = scratch_folder(spark)
    frame.observe(
        observation,
        expr("count(*) AS rows"),
        expr(f"coalesce(sum({_row_size_expr(frame.schema)}), 0) AS size_bytes"),
        *(metric.alias(name) for name, metric in figures.items()),
    ).write.parquet(folder)
    return Checkpoint(
        spark.read.schema(frame.schema).parquet(folder), observation.get, folder
    )


def prepare_lookup(summary: DataFrame) -> DataFrame:
    """Checkpoint a per-group summary and add a hint for joining it back to the source rows.

    A small summary is broadcast. A large one gets its own shuffle before the join, which adaptive
    query execution needs in order to split skewed partitions: it skips any join that reads
    directly from an aggregate.
    """
    return checkpoint(summary).join_side


def _row_size_expr(schema: StructType, prefix: str = "") -> str:
    """Build a SQL expression that estimates the in-memory bytes of a row or nested struct."""
    terms = [f"{FIELD_BYTES * (len(schema) + 1)}L"]
    for field in schema:
        path = f"{prefix}`{field.name}`"
        if isinstance(field.dataType, StructType):
            terms.append(_row_size_expr(field.dataType, f"{path}."))
        elif not isinstance(field.dataType, _FIXED_WIDTH):
            terms.append(f"coalesce(octet_length(CAST({path} AS string)), 0)")
    return " + ".join(terms)
