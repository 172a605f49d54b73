"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. The first four filter rows and preserve the
schema. Null text is treated as empty: it passes the content filters and is deduplicated to one
document. Repeated rows count as exact duplicates, null ids sort last in every tie-break, and empty
input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitlake.files import HadoopFileSystem, allocate_run_folder
from pitlake.llm.corpus import read_table
from pitlake.llm.decontamination import drop_contaminated
from pitlake.llm.exact_dedup import drop_exact_copies
from pitlake.llm.packing import pack_documents, explode_pieces
from pitlake.llm.queries import fit_toxicity_model
from pitlake.llm.simhash import drop_near_duplicates
from pitlake.llm.toxicity import drop_toxic
from pitlake.scratch import scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, fit_toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_copies(docs, keep="largest")


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per piece with its ids and position."""
    return explode_pieces(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to shared scratch storage.

    A stage's temporary files and materialised input are deleted once its output is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    stage_path = None
    for _, stage in STAGES:
        previous_path = stage_path
        stage_path = scratch_folder(spark)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(stage_path)
        docs = spark.read.schema(result.schema).parquet(stage_path)
        if previous_path:
            HadoopFileSystem(spark, previous_path).discard(previous_path)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's result to ``<output>/<stage name>``.

    Each result is written to a staging directory and renamed when complete. Stages that already
    have a checkpoint are skipped, so repeating the call resumes a failed run. Use a different
    ``output`` for different input data.
    """
    fs = HadoopFileSystem(spark, output)
    output = fs.absolute(output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = f"{output}/{name}"
        if not fs.exists(checkpoint_path):
            staging_path = allocate_run_folder(output, "_draft_")
            try:
                with scratch_scope(spark):
                    stage(spark, docs, sf_dir).write.parquet(staging_path)
                fs.move(staging_path, checkpoint_path)
            finally:
                fs.discard(staging_path)
        docs = spark.read.parquet(checkpoint_path)
    return docs
