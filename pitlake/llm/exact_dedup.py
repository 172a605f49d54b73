"""Exact deduplication using one Patricia (radix) trie per partition.

Each scan task first deduplicates map-side, so even a text that makes up a third of the corpus is
shuffled once per task. Texts are then partitioned by length and hash, and each partition inserts
the full byte strings into a radix trie, so equality never depends on the hash. A task that exceeds
its memory limit spills subtrees to shared storage, and another pass repartitions the spilled rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import sha256
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    isnull,
    length,
    lit,
    lower,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from pitlake.llm.corpus import (
    ascii_lower,
    select_kept_documents,
    text_hash,
    select_texts,
)
from pitlake.llm.radix_trie import ENTRY_BYTES, RadixTrie, Terminal
from pitlake.operators.checkpoints import checkpoint
from pitlake.operators.frames import get_shuffle_partitions
from pitlake.scratch import tidy

MAX_TRIE_BYTES = 96 * 1024 * 1024
_OUTPUT_BATCH_BYTES = 4 * 1024 * 1024

# A member tuple identifies a document. The smallest member of each trie terminal is kept.
_MEMBER_FIELDS = [
    ("unnamed", pa.bool_()),
    ("rank", pa.int64()),
    ("text_hash", pa.int64()),
]
# An *unresolved* row has ``content`` and represents ``copies`` documents. A *merged* row was merged
# in step ``folded_in`` into the unresolved row of rank ``leader``. A *resolved* row has ``kept``.
_ROW_SCHEMA = pa.schema(
    [
        *_MEMBER_FIELDS,
        ("copies", pa.int64()),
        ("content", pa.binary()),
        ("digest", pa.binary()),
        ("leader", pa.int64()),
        ("folded_in", pa.int32()),
        ("kept", pa.bool_()),
    ]
)


@tidy
def exact_groups(
    documents: DataFrame,
    normalise: Callable[[Column], Column] = ascii_lower,
    keep: Literal["smallest", "largest"] = "smallest",
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Group documents whose normalised texts are byte-for-byte identical.

    Returns one row per input row with ``doc_id``, ``text_hash``, the group's ``keep_id``,
    ``group_size`` and ``text_sha256``, and ``kept``, which is true for exactly one row per group,
    even if that row is duplicated. Null and empty texts form one group. A null id is kept only if
    its group has no non-null id. Empty input returns no rows. Each task holds up to ``trie_bytes``
    in memory, or a single text if that is larger.
    """
    rank_fn = {"smallest": col, "largest": bitwise_not}[keep]
    schema = from_arrow_schema(_ROW_SCHEMA)
    entries_df = select_texts(documents).select(
        isnull("doc_id").alias("unnamed"),
        zeroifnull(rank_fn("doc_id")).alias("rank"),
        text_hash(),
        lit(1).alias("copies"),
        normalise(col("text")).cast("binary").alias("content"),
    )
    pending_df = entries_df.mapInArrow(
        partial(_deduplicate_locally, limit=trie_bytes), schema
    )

    pass_dfs = []
    num_partitions = get_shuffle_partitions(documents.sparkSession)
    while num_partitions:
        step = len(pass_dfs) + 1
        content_hash = xxhash64(lit(step), length("content"), "content")
        partition_key = when(isnull("content"), col("rank")).otherwise(content_hash)
        pass_df = pending_df.repartition(num_partitions, partition_key).mapInArrow(
            partial(_resolve_partition, step=step, limit=trie_bytes), schema
        )
        pass_checkpoint = checkpoint(
            pass_df, spilled=F.sum(length("content") + ENTRY_BYTES)
        )
        pass_dfs.append(pass_checkpoint.frame)
        pending_df = pass_checkpoint.frame.where("content IS NOT NULL")
        num_partitions = -(-2 * (pass_checkpoint.figures["spilled"] or 0) // trie_bytes)

    return _merge_pass_results(pass_dfs).select(
        when(~col("unnamed"), rank_fn("rank")).alias("doc_id"),
        "text_hash",
        rank_fn("leader").alias("keep_id"),
        col("copies").alias("group_size"),
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


@tidy
def drop_exact_copies(documents: DataFrame, **options) -> DataFrame:
    """Drop exact duplicates, keeping the row chosen by ``exact_groups`` with all its columns."""
    return select_kept_documents(documents, exact_groups(documents, **options))


def _merge_pass_results(pass_dfs: list[DataFrame]) -> DataFrame:
    """Union the resolved rows of all passes and propagate group results to the merged rows."""
    member_cols = [name for name, _ in _MEMBER_FIELDS]
    result_cols = [*member_cols, "digest", "leader", "copies", "kept"]

    def add_merged_rows(
        resolved_df: DataFrame, pass_df: DataFrame, step: int
    ) -> DataFrame:
        merged_df = pass_df.where(col("folded_in") == step)
        if merged_df.isEmpty():
            return resolved_df
        duplicates_df = resolved_df.where("copies > 1")
        leaders_df = duplicates_df.selectExpr(
            "rank AS via", "digest", "leader", "copies"
        )
        members_df = merged_df.selectExpr(
            *member_cols, "digest", "leader AS via", "false AS kept"
        )
        return resolved_df.union(
            members_df.join(leaders_df.distinct(), ["via", "digest"]).select(
                result_cols
            )
        )

    resolved_by_pass = [
        df.where("kept IS NOT NULL").select(result_cols) for df in pass_dfs
    ]
    resolved_df = resolved_by_pass.pop()
    for step in range(len(resolved_by_pass), 0, -1):
        resolved_df = checkpoint(
            add_merged_rows(resolved_df, pass_dfs[step - 1], step).union(
                resolved_by_pass.pop()
            )
        ).frame
    return add_merged_rows(resolved_df, pass_dfs[0], step=0)


def _deduplicate_locally(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Merge duplicates map-side, flushing the trie whenever it exceeds ``limit`` bytes."""

    def generate_rows() -> Iterator[tuple]:
        trie = RadixTrie()
        for batch in batches:
            for content, member, copies in _entries(batch):
                trie.insert(content, member, copies)
                if trie.size > limit:
                    yield from _emit_unresolved_rows(trie.items(), step=0)
                    trie = RadixTrie()
        yield from _emit_unresolved_rows(trie.items(), step=0)

    return _to_record_batches(generate_rows())


def _resolve_partition(
    batches: Iterable[pa.RecordBatch], step: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Resolve the rows whose subtree stays in memory, and forward all other rows."""
    trie = RadixTrie()

    def insert_and_spill(batch: pa.RecordBatch) -> Iterator[tuple]:
        for content, member, copies in _entries(batch):
            if not trie.insert(content, member, copies):
                yield from _emit_unresolved_rows(
                    [(content, Terminal(member, copies))], step
                )
            while trie.size > limit and (subtree := trie.spill()):
                yield from _emit_unresolved_rows(subtree, step)

    for batch in batches:
        yield batch.filter(batch["content"].is_null()).cast(_ROW_SCHEMA)
        yield from _to_record_batches(insert_and_spill(batch))
    yield from _to_record_batches(_emit_resolved_rows(trie.items()))


def _entries(batch: pa.RecordBatch) -> Iterator[tuple[bytes, tuple, int]]:
    """Yield ``(content, member, copies)`` for each unresolved row."""
    members = zip(*(batch[name].to_pylist() for name, _ in _MEMBER_FIELDS), strict=True)
    rows = zip(batch["content"], members, batch["copies"].to_pylist(), strict=True)
    return ((content.as_py(), *rest) for content, *rest in rows if content.is_valid)


def _emit_unresolved_rows(
    groups: Iterable[tuple[bytes, Terminal]], step: int
) -> Iterator[tuple]:
    for content, group in groups:
        yield *group.smallest, group.copies, content, None, None, None, None
        if len(group.members) > 1:
            digest, (_, leader_rank, _) = sha256(content).digest(), group.smallest
            for member in sorted(group.members)[1:]:
                yield *member, None, None, digest, leader_rank, step, None


def _emit_resolved_rows(groups: Iterable[tuple[bytes, Terminal]]) -> Iterator[tuple]:
    for content, group in groups:
        digest, (has_null_id, rank, _) = sha256(content).digest(), group.smallest
        for i, member in enumerate(sorted(group.members)):
            yield *member, group.copies, None, digest, (
                None if has_null_id else rank
            ), None, i == 0


def _to_record_batches(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    content_index = _ROW_SCHEMA.get_field_index("content")
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += ENTRY_BYTES + len(row[content_index] or b"")
        if buffer_bytes >= _OUTPUT_BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema=_ROW_SCHEMA)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer, strict=True)), schema=_ROW_SCHEMA)
