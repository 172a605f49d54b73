"""Write accepted and quarantined rows separately in a single pass over the input."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from pitlake.files import HadoopFileSystem


class QuarantineResult(NamedTuple):
    """The accepted and quarantined tables written by ``write_with_quarantine``."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, is_valid: Column, output_dir: str
) -> QuarantineResult:
    """Write rows to ``outcome=accepted`` or ``outcome=quarantined`` under a new directory.

    One job writes both, so the input is parsed once and the two tables are committed together.
    """
    spark = df.sparkSession
    outcome = when(is_valid, "accepted").otherwise("quarantined")
    df.withColumn("outcome", outcome).write.partitionBy("outcome").parquet(output_dir)

    fs = HadoopFileSystem(spark, output_dir)
    tables = []
    for name in QuarantineResult._fields:
        fs.make_folder(f"{output_dir}/outcome={name}")
        tables.append(
            spark.read.schema(df.schema).parquet(f"{output_dir}/outcome={name}")
        )
    return QuarantineResult(*tables)
