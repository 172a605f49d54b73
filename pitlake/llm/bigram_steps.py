"""Task-level functions for the stages of ``language_model``, in execution order.

Messages are routed between three kinds of partition. A *block* holds a few megabytes of documents.
An *owner* holds a hash partition of the vocabulary: each word's counts in the root restaurant, and
the totals of its own context restaurant. A *shard* holds a hash partition of the bigrams, so even a
skewed context such as "the" is spread over all shards. A word's id is
``owner + rank * num_owners``, where ``rank`` is its rank within that owner.
Owners and shards share the lowest addresses, and blocks use the higher ones.

Restaurants, customers and tables are the usual Chinese restaurant process terms.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from pitlake.llm.arrays import hash_rows
from pitlake.llm.parcels import Mailbox, MessageRouter
from pitlake.llm.restaurants import PitmanYorLevel
from pitlake.llm.words import WHITESPACE_TRANSLATION, blocks, hash_words, tokenize

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1
# The empty token marks the end of each document and is the context of its first word.
_BOUNDARY = pa.array([b""], pa.large_binary())
_MAX_BLOCKS_PER_TASK = 1 << 24


@dataclass(frozen=True)
class ModelParams:
    """Model parameters shared by all tasks."""

    shards: int
    root: PitmanYorLevel
    contexts: PitmanYorLevel
    train_tokens: int
    train_words: int
    seed: int

    @property
    def uniform(self) -> float:
        """The root's base probability: uniform over the training vocabulary plus an unknown word."""
        return 1 / (self.train_words + 1)

    def random(self, *stream_keys: int) -> np.random.Generator:
        """Return a deterministically seeded generator, so a retried task gets the same draws."""
        return np.random.default_rng([self.seed, len(stream_keys), *stream_keys])


def split_blocks(
    batches: Iterable[pa.RecordBatch], post: MessageRouter
) -> Iterator[pa.RecordBatch]:
    """Block: tokenize, store the tokens, and send each distinct word's training count to its owner."""
    first_address = post.size + TaskContext.get().partitionId() * _MAX_BLOCKS_PER_TASK
    for address, block in enumerate(blocks(batches), first_address):
        box = Mailbox(post, address)
        words, ids, offsets = tokenize(block["text"], WHITESPACE_TRANSLATION)
        words = pa.concat_arrays([_BOUNDARY, words])
        tokens = np.insert(ids + 1, offsets[1:], 0)
        lengths = np.diff(offsets) + 1
        is_training = block["training"].to_numpy()
        counts = np.bincount(
            tokens[np.repeat(is_training, lengths)], minlength=len(words)
        )
        owners = hash_words(words) % post.size
        doc_ids = block["doc_id"].cast(pa.string()).fill_null("").combine_chunks()
        box.keep("tokens", tokens, owners, lengths, is_training, doc_ids)
        box.send(owners, "words", words, counts)
        yield from box.sent().to_batches()


def number_words(box: Mailbox) -> None:
    """Owner: aggregate word counts, and reply to each block with frequency ranks and totals."""
    senders, words, partial_counts = box.read("words")
    word_idx = words.dictionary_encode().indices.to_numpy()
    counts = _sum_by_index(word_idx, partial_counts)
    order = np.argsort(-counts, stable=True)
    box.keep("counts", counts[order])
    box.send(senders, "ranks", np.argsort(order)[word_idx], counts[word_idx])
    box.count(
        tokens=counts.sum(), words=np.count_nonzero(counts), **_count_rare(counts)
    )


def list_pairs(box: Mailbox, shards: int) -> None:
    """Block: send each distinct bigram's training count to its shard."""
    block = _Block(box, shards)
    train_mask = np.repeat(block.training, block.lengths)
    counts = np.bincount(block.pair_of_token[train_mask], minlength=len(block.contexts))
    box.send(block.shard_of_pair, "pairs", block.contexts, block.dishes, counts)


def merge_pairs(box: Mailbox, shards: int) -> None:
    """Shard: report one initial table per training bigram to the owners, and store repeated bigrams.

    A bigram seen once always has one table, so sweeps only involve repeated bigrams and their words.
    """
    shard = _Shard(box, shards)
    seen = shard.customers > 0
    repeated = shard.customers > 1
    active = np.zeros(len(shard.owners), bool)
    active[shard.words[:, repeated]] = True
    reindexed = (np.cumsum(active) - 1)[shard.words[:, repeated]]
    box.keep("repeated", *reindexed, shard.customers[repeated])
    context_tables, word_tables = (
        np.bincount(idx[seen], minlength=len(active)) for idx in shard.words
    )
    box.send(shard.owners, "census", shard.ranks, context_tables, word_tables, active)
    box.count(**_count_rare(shard.customers))


def seat_root(box: Mailbox, model: ModelParams, sweep: int, root_rate: float) -> None:
    """Owner: resample the root's table counts, and send updated rates to the shards.

    Each table in a context restaurant is a customer in the root restaurant.
    """
    if not (word_stats := box.read("census")):
        return
    shards, ranks, *initial_tables, active = word_stats
    active_ranks = ranks[active > 0]
    tables = np.array([_sum_by_index(ranks, counts) for counts in initial_tables])
    for total, counts in zip(tables, box.read("further")[1:], strict=False):
        total += _sum_by_index(active_ranks, counts, len(total))
    context_tables, customers = tables

    rng = model.random(sweep, box.address)
    root_tables = model.root.seat(
        customers, np.full(len(customers), root_rate * model.uniform), rng
    )
    box.keep(f"root {sweep}", context_tables, customers, root_tables)
    box.count(customers=customers.sum(), tables=root_tables.sum())

    # An unnormalized sample of the root distribution, conditional on its seating arrangement.
    masses = rng.gamma(
        customers - model.root.discount * root_tables + root_rate * model.uniform
    )
    draws = np.array(
        [model.contexts.opening_rates(context_tables, rng), masses], np.float32
    )
    box.send(shards[active > 0], "rates", *draws[:, active_ranks])


def seat_contexts(
    box: Mailbox, model: ModelParams, sweep: int, root_customers: int
) -> None:
    """Shard: resample repeated bigrams' table counts, and report tables beyond the first to the owners."""
    if not (messages := box.read("rates")):
        return
    owners, new_table_rates, masses = messages
    context_idx, word_idx, customers = box.recall("repeated")
    rates = (
        new_table_rates[context_idx].astype(float)
        * masses[word_idx]
        / (model.root.strength + root_customers)
    )
    extra_tables = (
        model.contexts.seat(customers, rates, model.random(sweep, box.address, 0)) - 1
    )
    box.keep(f"further {sweep}", extra_tables)
    box.send(
        owners,
        "further",
        *(
            _sum_by_index(idx, extra_tables, len(owners))
            for idx in (context_idx, word_idx)
        ),
    )


def describe_words(box: Mailbox, samples: Sequence[int]) -> None:
    """Owner: send each shard its words' training counts and per-sample customer and table counts."""
    if word_stats := box.read("census"):
        shards, ranks, *_ = word_stats
        root_samples = [box.recall(f"root {sweep}") for sweep in samples]
        box.send(
            shards,
            "totals",
            *np.concatenate([box.recall("counts"), *root_samples])[:, ranks],
        )


def predict_pairs(
    box: Mailbox, model: ModelParams, roots: Mapping[int, Mapping[str, int]]
) -> None:
    """Shard: average each bigram's predictive probability over the samples, and send blocks its log10."""
    shard = _Shard(box, model.shards)
    context_idx, word_idx = shard.words
    _, word_counts, *sample_stats = box.read("totals")
    weights = np.zeros(len(word_idx))
    for i, (sweep, root) in enumerate(roots.items()):
        context_tables, customers, root_tables = sample_stats[3 * i : 3 * i + 3]
        root_probs = model.root.weight(
            customers, root_tables, root["tables"], model.uniform
        )
        root_probs /= model.root.strength + root["customers"]
        tables = np.minimum(shard.customers, 1)
        if extra_tables := box.recall(f"further {sweep}"):
            tables[shard.customers > 1] += extra_tables[0]
        weights += model.contexts.weight(
            shard.customers, tables, context_tables[context_idx], root_probs[word_idx]
        )
    probs = weights / (
        len(roots) * (model.contexts.strength + word_counts[context_idx])
    )
    box.send(
        shard.askers,
        "scores",
        np.log10(probs).astype(np.float32)[shard.pair_of_question],
    )


def sum_documents(box: Mailbox, model: ModelParams) -> pa.Table:
    """Block: sum token log probabilities per document for the bigram model and unigram baseline."""
    block = _Block(box, model.shards)
    (scores,) = _restore_request_order(box.read("scores"), block.shard_of_pair)
    starts = np.cumsum(block.lengths) - block.lengths
    normalizer = model.train_tokens + BASE_SMOOTHING * (model.train_words + 1)
    base_scores = np.log10((block.counts + BASE_SMOOTHING) / normalizer)
    doc_ids = [int(doc_id) if doc_id else None for doc_id in block.names.to_pylist()]
    return pa.table(
        {
            "doc_id": pa.array(doc_ids, pa.int64()),
            "training": block.training,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(np.sign(block.counts)[block.tokens], starts),
            "base_score": np.add.reduceat(base_scores[block.tokens], starts),
            "score": np.add.reduceat(scores[block.pair_of_token], starts, dtype=float),
        }
    )


class _Block:
    """A block's tokens, per-word training ``counts``, and distinct bigrams as pairs of word ids."""

    def __init__(self, box: Mailbox, shards: int):
        self.tokens, owners, self.lengths, is_training, self.names = box.recall(
            "tokens"
        )
        self.training = is_training > 0
        ranks, self.counts = _restore_request_order(box.read("ranks"), owners)
        ids, inverse = np.unique(ranks * shards + owners, return_inverse=True)
        word_idx = inverse[self.tokens]
        bigram_keys, self.pair_of_token = _unique_with_inverse(
            np.roll(word_idx, 1) * len(ids) + word_idx
        )
        self.contexts = ids[bigram_keys // len(ids)]
        self.dishes = ids[bigram_keys % len(ids)]
        self.shard_of_pair = hash_rows(self.contexts, self.dishes) % shards


class _Shard:
    """A shard's distinct bigrams, as two rows of indices in ``words``, assigned by owner and rank."""

    def __init__(self, box: Mailbox, shards: int):
        self.askers, *id_columns, counts = box.read("pairs")
        ids, inverse = _unique_with_inverse(np.concatenate(id_columns))
        owner_order = np.argsort(ids % shards, stable=True)
        self.ranks, self.owners = np.divmod(ids[owner_order], shards)
        context_idx, word_idx = np.argsort(owner_order)[inverse].reshape(2, -1)
        bigram_keys, self.pair_of_question = _unique_with_inverse(
            context_idx * len(ids) + word_idx
        )
        self.words = np.array(np.divmod(bigram_keys, len(ids)))
        self.customers = _sum_by_index(self.pair_of_question, counts)


def _unique_with_inverse(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(values, return_inverse=True)


def _restore_request_order(
    responses: Sequence[np.ndarray], request_addresses: np.ndarray
) -> np.ndarray:
    """Reorder responses, which arrive grouped by responder address, to match the request order."""
    grouped = np.array(responses[1:])
    ordered = np.empty_like(grouped)
    ordered[:, np.argsort(request_addresses, stable=True)] = grouped
    return ordered


def _sum_by_index(index: np.ndarray, values: np.ndarray, size: int = 0) -> np.ndarray:
    return np.bincount(index, values, size).astype(np.int64)


def _count_rare(counts: np.ndarray) -> dict[str, int]:
    return {
        "once": np.count_nonzero(counts == 1),
        "twice": np.count_nonzero(counts == 2),
    }
