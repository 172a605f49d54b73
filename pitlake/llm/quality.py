"""Document quality scoring with a factorisation machine (Rendle, ICDM 2010).

Features are hashed words, structural text statistics and optional metadata columns. Each feature
has a linear weight and a latent vector, and pairwise interactions are dot products of those
vectors. The sum over all pairs equals half of (square of the sum - sum of the squares), so scoring
is linear in document length.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, pmod, xxhash64

from pitlake.llm.arrays import (
    lengths_to_offsets,
    flatten_strings,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from pitlake.llm.corpus import select_texts, text_or_empty
from pitlake.llm.training import (
    MAX_ROWS_PER_CLASS,
    MAX_SAMPLE_BYTES,
    fit_on_sample,
    score_column,
    sigmoid,
)
from pitlake.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    hash_words,
    tokenize,
)

HASH_BUCKETS = 1 << 17
RANK = 8

# Each character class contributes one statistic, based on its fraction of the text.
_CHARACTER_CLASSES = (
    ascii_uppercase,
    digits,
    ".,",
    "!?",
    "".join(set(punctuation).difference(".,!?")),
    "\n",
)
_NUM_STATISTICS = len(_CHARACTER_CLASSES) + 6
# Encode each statistic as this many piecewise-linear ramps so its effect can be non-linear.
_NUM_RAMPS = 6
_BIAS_INDEX = HASH_BUCKETS + _NUM_STATISTICS * _NUM_RAMPS

_BATCH_ROWS = 32
_TRAINING_STEPS = 1_000
_LEARNING_RATE = 0.1
_REGULARISATION = 1e-4


class FeatureRows(NamedTuple):
    """CSR feature matrix: row ``i`` spans ``bounds[i]:bounds[i + 1]`` of ``index`` and ``value``."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray

    def take(self, row_indices: np.ndarray) -> FeatureRows:
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entries = concat_ranges(self.bounds[row_indices], lengths)
        return FeatureRows(
            self.index[entries], self.value[entries], lengths_to_offsets(lengths)
        )


@dataclass(frozen=True)
class FactorisationMachine:
    """Model parameters: one entry of ``weights`` and one column of ``factors`` per feature."""

    weights: np.ndarray
    factors: np.ndarray

    def forward(self, rows: FeatureRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's logit and the weighted sum of its latent vectors."""
        starts = rows.bounds[:-1]
        vectors = self.factors[:, rows.index] * rows.value
        sums = np.add.reduceat(vectors, starts, axis=1, dtype=float)
        unary = self.weights[rows.index] * rows.value - 0.5 * (vectors * vectors).sum(
            axis=0
        )
        return (
            np.add.reduceat(unary, starts, dtype=float)
            + 0.5 * (sums * sums).sum(axis=0),
            sums,
        )

    def predict(self, texts: pa.Array, *metadata: pa.Array) -> np.ndarray:
        return sigmoid(self.forward(extract_features(texts, metadata))[0])


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the ``metadata`` expressions it uses as features."""

    machine: FactorisationMachine
    metadata: Sequence[Column]

    def score(self) -> Column:
        """Return the probability that each row's full ``text`` is high quality.

        Rows are scored independently, without a shuffle. Null or empty text is scored from its
        metadata and empty-text statistics. Null metadata is treated as an ordinary category. No
        other columns are read, so duplicate rows get the same score.
        """
        return score_column(
            self.machine.predict, text_or_empty(), *_hash_metadata(self.metadata)
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[Column] = (),
    rank: int = RANK,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> QualityModel:
    """Fit a quality model on a sample of the documents labelled good (1) or bad (0).

    ``metadata`` expressions are treated as categorical features. See ``fit_on_sample`` for the
    sampling and its two limits. Scores are corrected to the class prior of the full ``labels``
    table. With no training examples, every document scores 0.5.
    """
    n_good, n_bad = labels.agg(
        *(count_if(col("label") == label) for label in (1, 0))
    ).first()
    fit = partial(_fit, rank=rank, log_odds=float(np.log((n_good + 1) / (n_bad + 1))))
    inputs = select_texts(documents, *_hash_metadata(metadata))
    parameters = fit_on_sample(inputs, labels, fit, max_rows_per_class, max_bytes)
    return QualityModel(FactorisationMachine(*parameters), metadata)


def extract_features(texts: pa.Array, metadata: Sequence[pa.Array]) -> FeatureRows:
    """Build sparse features: L2-normalised words, statistic ramps, a bias and hashed metadata."""
    words = tokenize(texts, WHITESPACE_TRANSLATION)
    buckets = hash_words(words.vocabulary) % HASH_BUCKETS
    keys = np.sort(
        offsets_to_parent_indices(words.bounds) * HASH_BUCKETS + buckets[words.ids]
    )
    run_starts = find_run_starts(keys)
    row_ids, feature_ids = np.divmod(keys[run_starts], HASH_BUCKETS)
    term_freqs = np.diff(run_starts, append=len(keys)) / np.diff(words.bounds)[row_ids]

    statistics = _compute_text_statistics(texts, words, row_ids, term_freqs)
    ramps = (
        np.clip(_NUM_RAMPS * statistics[:, :, None] - np.arange(_NUM_RAMPS), 0, 1) - 0.5
    )
    dense_ids = np.tile(np.arange(HASH_BUCKETS, _BIAS_INDEX + 1), (len(texts), 1))
    dense_ids = np.column_stack(
        [dense_ids, *(column.to_numpy() for column in metadata)]
    )
    dense_values = np.ones(dense_ids.shape)
    dense_values[:, : _NUM_STATISTICS * _NUM_RAMPS] = ramps.reshape(
        len(texts), _NUM_STATISTICS * _NUM_RAMPS
    )

    word_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    insert_positions = np.repeat(word_offsets[1:], dense_ids.shape[1])
    return FeatureRows(
        np.insert(feature_ids, insert_positions, dense_ids.ravel()),
        np.insert(np.sqrt(term_freqs), insert_positions, dense_values.ravel()).astype(
            np.float32
        ),
        word_offsets + dense_ids.shape[1] * np.arange(len(word_offsets)),
    )


def _hash_metadata(metadata: Sequence[Column]) -> list[Column]:
    return [
        pmod(xxhash64(lit(i), column), HASH_BUCKETS).alias(f"metadata_{i}")
        for i, column in enumerate(metadata)
    ]


def _compute_text_statistics(
    texts: pa.Array, words: TokenizedTexts, row_ids: np.ndarray, term_freqs: np.ndarray
) -> np.ndarray:
    """Compute per-text statistics in [0, 1]; ``row_ids`` maps each term frequency to its text."""
    data, offsets = flatten_strings(texts)
    n_bytes = np.maximum(1, np.diff(offsets))
    n_words = np.maximum(1, np.diff(words.bounds))
    class_lookup = np.zeros(256, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES, start=1):
        class_lookup[list(characters.encode())] = class_id
    byte_classes = np.frombuffer(
        data.tobytes().translate(class_lookup.tobytes()), np.uint8
    )

    def count_per_row(mask: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), row_offsets))

    is_repeat = words.ids == np.roll(words.ids, 1)
    is_repeat[words.bounds[words.bounds < len(is_repeat)]] = False
    is_short = (np.diff(flatten_strings(words.vocabulary)[1]) <= 3)[words.ids]
    return np.column_stack(
        [
            *(
                np.sqrt(count_per_row(byte_classes == i + 1, offsets) / n_bytes)
                for i in range(class_lookup.max())
            ),
            np.sqrt(count_per_row(is_repeat, words.bounds) / n_words),
            count_per_row(is_short, words.bounds) / n_words,
            np.bincount(row_ids, minlength=len(texts)) / n_words,
            np.sqrt(np.bincount(row_ids, term_freqs * term_freqs, len(texts))),
            np.sqrt(np.diff(words.bounds) / n_bytes),
            np.log(n_words) / (np.log(n_words) + 5),
        ]
    )


def _fit(sample: pa.Table, rank: int, log_odds: float) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the logistic loss with AdaGrad. Row 0 of the parameters holds the linear weights."""
    parameters = np.zeros((1 + rank, _BIAS_INDEX + 1), np.float32)
    model = FactorisationMachine(parameters[0], parameters[1:])
    if not len(sample):
        return model.weights, model.factors
    metadata = [
        sample[name] for name in sample.column_names if name.startswith("metadata_")
    ]
    features = extract_features(sample["text"], metadata)
    labels = sample["label"].to_numpy()

    rng = np.random.default_rng(0)
    seen_ids = np.flatnonzero(np.bincount(features.index))
    model.factors[:, seen_ids] = rng.normal(0, 0.01, (rank, len(seen_ids)))
    learning_rates = _LEARNING_RATE * np.append(1, np.full(rank, 1 / rank))[:, None]
    grad_sq_sums = np.full(parameters.shape, 1e-4, np.float32)
    for batch_indices in rng.integers(len(labels), size=(_TRAINING_STEPS, _BATCH_ROWS)):
        batch = features.take(batch_indices)
        logits, sums = model.forward(batch)
        row_ids = offsets_to_parent_indices(batch.bounds)
        error = (
            (sigmoid(logits) - labels[batch_indices])[row_ids]
            * batch.value
            / _BATCH_ROWS
        )
        other_sums = sums[:, row_ids] - model.factors[:, batch.index] * batch.value
        active_ids, inverse = np.unique(batch.index, return_inverse=True)
        gradient = np.array(
            [np.bincount(inverse, term) for term in (error, *(error * other_sums))]
        )
        gradient += _REGULARISATION * parameters[:, active_ids]
        grad_sq_sums[:, active_ids] += gradient * gradient
        parameters[:, active_ids] -= (
            learning_rates * gradient / np.sqrt(grad_sq_sums[:, active_ids])
        )

    model.weights[_BIAS_INDEX] += log_odds - np.log(
        (labels.sum() + 1) / ((1 - labels).sum() + 1)
    )
    return model.weights, model.factors
