"""Score documents with a hierarchical Pitman-Yor bigram model (Teh, ACL 2006).

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. Each table adds a customer to the root restaurant, the parent shared by all
contexts. Gibbs sweeps resample the seating at both levels in turn, and a token's probability is
averaged over the samples after burn-in.

The model is never collected on one node: words and bigrams are hash-partitioned into a number of
shards that scales with the corpus, and each text block pre-aggregates its counts before shuffling.
See ``bigram_steps`` for the per-task logic and ``restaurants`` for the mathematics.
"""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, zeroifnull

from pitlake.files import HadoopFileSystem
from pitlake.llm import bigram_steps as steps
from pitlake.llm.corpus import select_texts
from pitlake.llm.parcels import FAN_OUT, MESSAGE_SCHEMA, MessageRouter, totals
from pitlake.llm.restaurants import PitmanYorLevel
from pitlake.operators.checkpoints import Checkpoint, checkpoint
from pitlake.operators.frames import get_shuffle_partitions, union
from pitlake.scratch import scratch_folder
from pitlake.session import default_settings

SHARD_BYTES = 8 * 1024 * 1024
MIN_SHARDS = 8

_SCORE_SCHEMA = """doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double,
    score double"""
# Every step writes its output to storage, so its shuffle files are never read again.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Messages are already compressed, and a single message can fill a Parquet page.
_MESSAGE_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


def score_documents(
    documents: DataFrame,
    is_training: Column,
    burn_in: int = 2,
    samples: int = 2,
    strength: float = 1.0,
    seed: int = 0,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Train on the rows where ``is_training`` is true, then score the full text of every row.

    Texts are split on whitespace, ASCII-lowercased and given one end token. Returns one row per
    input row with ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``score`` (log10 probability), ``perplexity`` and ``base_score`` (a smoothed
    unigram baseline). ``fan_out`` only affects message routing.

    A null or empty text consists of just the end token. Duplicate rows are each counted and get
    the same score. Null ids pass through, and a null ``is_training`` is treated as false. With no
    training rows, every token is out of vocabulary and scores 0. Empty input returns no rows.
    """
    if samples < 1 or strength <= 0 or fan_out < 2:
        raise ValueError(
            "samples and strength must be positive, and fan_out at least 2"
        )
    texts_df = select_texts(documents, is_training.eqNullSafe(True).alias("training"))
    (total_bytes,) = texts_df.agg(zeroifnull(F.sum(octet_length("text")))).first()
    num_shards = max(MIN_SHARDS, total_bytes // SHARD_BYTES)
    router = MessageRouter(num_shards, fan_out)
    is_block_address = col("address") >= num_shards

    with ExitStack() as cleanup:
        cleanup.enter_context(
            default_settings(texts_df.sparkSession, _SHUFFLE_CLEANUP_CONFIG)
        )
        store = _MessageStore(cleanup)
        # Sort so that block boundaries are deterministic across task retries.
        sorted_df = texts_df.sortWithinPartitions("doc_id", "text", "training")
        split_df = sorted_df.mapInArrow(
            partial(steps.split_blocks, post=router), MESSAGE_SCHEMA
        )
        blocks_df, _ = store.hold(router.relayed(split_df))
        tokens_df = blocks_df.filter(is_block_address)
        word_ids_df = router.deliver(
            steps.number_words, blocks_df.filter(~is_block_address)
        )
        ranks_df, word_stats = store.hold(
            word_ids_df, "tokens", "words", "once", "twice"
        )
        bigrams_df, _ = store.hold(
            router.deliver(
                partial(steps.list_pairs, shards=num_shards),
                tokens_df,
                ranks_df.filter(is_block_address),
            )
        )
        counts_df, bigram_stats = store.hold(
            router.deliver(partial(steps.merge_pairs, shards=num_shards), bigrams_df),
            "once",
            "twice",
        )
        model = steps.ModelParams(
            shards=num_shards,
            root=PitmanYorLevel.estimated(
                word_stats["once"], word_stats["twice"], strength
            ),
            contexts=PitmanYorLevel.estimated(
                bigram_stats["once"], bigram_stats["twice"], strength
            ),
            train_tokens=word_stats["tokens"],
            train_words=word_stats["words"],
            seed=seed,
        )

        seatings_df, root_totals = _sample_seatings(
            router, store, counts_df, model, burn_in, samples
        )
        describe_fn = partial(steps.describe_words, samples=list(root_totals))
        word_params_df = router.deliver(
            describe_fn,
            counts_df,
            seatings_df.union(ranks_df.filter("kind = 'counts'")),
        )
        predict_fn = partial(steps.predict_pairs, model=model, roots=root_totals)
        context_tables_df = seatings_df.filter("kind LIKE 'further %'")
        predictions_df = router.deliver(
            predict_fn, bigrams_df, word_params_df.union(context_tables_df)
        )
        score_inputs_df = predictions_df.union(ranks_df.filter(is_block_address))
        aggregate_fn = partial(steps.sum_documents, model=model)
        scores = checkpoint(
            router.tabulate(aggregate_fn, tokens_df, score_inputs_df, _SCORE_SCHEMA)
        )

    return scores.frame.withColumns(
        {
            "train_tokens": lit(model.train_tokens).cast("bigint"),
            "perplexity": F.pow(10.0, -col("score") / col("n_tokens")),
        }
    )


class _MessageStore:
    """Persists messages until the job ends and aggregates their metrics."""

    def __init__(self, cleanup: ExitStack):
        self._cleanup = cleanup

    def hold(
        self, messages_df: DataFrame, *metrics: str
    ) -> tuple[DataFrame, dict[str, int]]:
        """Shuffle large messages once into a table bucketed by address, for reuse across steps.

        The messages are larger than the corpus, so caching would fill every executor's heap. A
        bucketed table uses no memory and can also be grouped without another shuffle.
        """
        spark = messages_df.sparkSession
        num_buckets = get_shuffle_partitions(spark)
        scratch_dir = scratch_folder(spark)
        name = scratch_dir.rpartition("/")[2]
        fs = HadoopFileSystem(spark, scratch_dir)
        self._cleanup.callback(fs.discard, scratch_dir)
        self._cleanup.callback(spark.sql, f"DROP TABLE IF EXISTS {name}")
        writer = messages_df.repartition(num_buckets, "address").write.bucketBy(
            num_buckets, "address"
        )
        writer.saveAsTable(
            name,
            format="parquet",
            path=fs.absolute(scratch_dir),
            **_MESSAGE_WRITE_OPTIONS,
        )
        bucketed_df = spark.table(name)
        return (
            bucketed_df,
            bucketed_df.agg(count("*"), *totals(*metrics).values()).first().asDict(),
        )

    def save(self, messages_df: DataFrame, *metrics: str) -> Checkpoint:
        """Checkpoint a sweep's messages to shared storage to truncate the lineage."""
        sweep_checkpoint = checkpoint(messages_df, **totals(*metrics))
        self._cleanup.callback(sweep_checkpoint.discard)
        return sweep_checkpoint


def _sample_seatings(
    post: MessageRouter,
    store: _MessageStore,
    counts_df: DataFrame,
    model: steps.ModelParams,
    burn_in: int,
    samples: int,
) -> tuple[DataFrame, dict[int, dict[str, int]]]:
    """Run the Gibbs sampler and return the seatings and root totals of each sweep after burn-in."""

    def sample_root(
        sweep: int, num_tables: int, context_tables_df: DataFrame | None
    ) -> Checkpoint:
        rate = model.root.opening_rates(num_tables, model.random(sweep))
        step_fn = partial(steps.seat_root, model=model, sweep=sweep, root_rate=rate)
        return store.save(
            post.deliver(step_fn, counts_df, context_tables_df), "customers", "tables"
        )

    def filter_by_kind(sweep_checkpoint: Checkpoint, kind: str) -> DataFrame:
        return sweep_checkpoint.frame.filter(col("kind") == kind)

    seating_dfs, root_totals = [], {}
    root = sample_root(0, model.train_words, None)
    for sweep in range(1, burn_in + samples + 1):
        num_customers = root.figures["customers"]
        step_fn = partial(
            steps.seat_contexts, model=model, sweep=sweep, root_customers=num_customers
        )
        contexts = store.save(
            post.deliver(step_fn, counts_df, filter_by_kind(root, "rates"))
        )
        root = sample_root(
            sweep, root.figures["tables"], filter_by_kind(contexts, "further")
        )
        if sweep > burn_in:
            seating_dfs += [
                filter_by_kind(root, f"root {sweep}"),
                filter_by_kind(contexts, f"further {sweep}"),
            ]
            root_totals[sweep] = root.figures
    return union(seating_dfs), root_totals
