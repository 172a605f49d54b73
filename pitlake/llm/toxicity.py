"""Toxicity classification using an SVM with a subsequence kernel and Nyström landmarks.

The kernel between two sentences sums the subsequence kernel over their distinct words. It is
approximated in the span of a few hundred *landmark* words (Williams and Seeger, 2001). A document
is toxic if one sentence clearly is, or if its pooled top sentence scores are high for its length.

Labels may apply to single sentences or whole documents. All sentences of a clean text are treated
as negatives. In a toxic text, the positives are those whose subsequences are rare in clean texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import (
    combinations_with_replacement,
    cycle,
    islice,
    pairwise,
    zip_longest,
)
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from pitlake.llm.arrays import (
    unflatten_strings,
    flatten_strings,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
)
from pitlake.llm.corpus import select_texts, text_or_empty
from pitlake.llm.string_kernel import (
    MAX_SKIPPED,
    MAX_SPAN,
    kernel_matrix,
    kernel_sums,
    plain_letters,
    max_subsequence_log_odds,
)
from pitlake.llm.training import (
    MAX_ROWS_PER_CLASS,
    MAX_SAMPLE_BYTES,
    fit_on_sample,
    score_column,
    sigmoid,
)
from pitlake.llm.words import WHITESPACE_TRANSLATION, encode_words, split_words

THRESHOLD = 0.5
NUM_LANDMARKS = 768
# Longer sentences are split so that surrounding words do not dilute a single toxic word.
SENTENCE_WORDS = 6
PENALTY = 10.0
POOLED_SENTENCES = 3
CLEAR_MARGIN = 0.5

# Fraction of toxic texts that may be mislabelled or too subtle to set the threshold for positives.
_DOUBTFUL_SHARE = 0.15
# Augment with obfuscations of words that reach this fraction of the median toxic text's top score.
_PLAIN_SHARE = 0.8
_OBFUSCATION_WEIGHT = 20.0
# Cap the total weight of obfuscated examples so that they do not outweigh the clean sentences.
_TOTAL_OBFUSCATION_WEIGHT = 1024 * _OBFUSCATION_WEIGHT
# Landmarks and examples use different rare letters, so the model learns the gap, not the letter.
_LANDMARK_LETTER, _EXAMPLE_LETTER = "ᚠᚢ"
_SENTENCE_ENDS = b".!?"
_CLAUSE_ENDS = _SENTENCE_ENDS + b",;:"
# Byte length of a UTF-8 character, indexed by its leading byte.
_CHARACTER_BYTES = np.digitize(np.arange(256), [0, 0xC0, 0xE0, 0xF0])
_TRAINING_ROUNDS = 3
_EXAMPLES_PER_ROUND = 4096
_NEWTON_STEPS = 20
_BATCH_ROWS = 1024
_ODDS_PER_MARGIN = 4.0


class Sentences(NamedTuple):
    """The distinct word ids (``words``) of each sentence, with sentence and text offsets."""

    vocabulary: pa.Array
    words: np.ndarray
    word_bounds: np.ndarray
    text_bounds: np.ndarray

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.words], self.word_bounds[:-1])

    def highest(self, scores: np.ndarray, k: int) -> np.ndarray:
        """Return the indices of each text's top ``k`` sentences by score, padded with -1."""
        sorted_idx = np.append(
            np.lexsort((scores, offsets_to_parent_indices(self.text_bounds))), -1
        )
        positions = self.text_bounds[1:, None] - 1 - np.arange(k)
        return sorted_idx[
            np.where(positions >= self.text_bounds[:-1, None], positions, -1)
        ]


class TrainingExamples(NamedTuple):
    """Feature ``rows`` of toxic (``sign`` 1) or clean (-1) sentences, with their sample weight."""

    rows: np.ndarray
    sign: int
    weight: float = 1.0


@dataclass(frozen=True)
class KernelSVM:
    """A decision function: the ``bias`` plus a weighted sum of kernels with the ``landmarks``."""

    landmarks: pa.Array
    coefficients: np.ndarray
    bias: float

    def margins(self, sentences: Sentences) -> np.ndarray:
        word_scores = kernel_sums(
            sentences.vocabulary, self.landmarks, self.coefficients
        )
        return sentences.sums(word_scores) + self.bias

    def evidence(self, sentences: Sentences) -> np.ndarray:
        """Return per-text features: top sentence margins, log sentence count and an intercept."""
        margins = self.margins(sentences)
        top_margins = np.append(margins, self.bias)[
            sentences.highest(margins, POOLED_SENTENCES)
        ]
        log_len = np.log1p(np.diff(sentences.text_bounds))
        return np.column_stack(
            [np.maximum(top_margins, self.bias), log_len, np.ones(len(log_len))]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sentence-level SVM (``machine``) and ``pooling`` weights that yield per-text log odds."""

    machine: KernelSVM
    pooling: np.ndarray

    def predict(self, batch: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1. One clearly toxic sentence flags a text of any length."""
        sentences = split_sentences(batch)
        features = self.machine.evidence(sentences)
        top_sentence_logits = _ODDS_PER_MARGIN * (features[:, 0] - CLEAR_MARGIN)
        scores = sigmoid(np.maximum(features @ self.pooling, top_sentence_logits))
        return np.where(np.diff(sentences.text_bounds) > 0, scores, 0.0)

    def score(self) -> Column:
        """Return a column that scores each row's full ``text`` independently, without a shuffle.

        Null or empty text scores 0. No other column is read, so duplicate rows get the same score.
        """
        return score_column(self.predict, text_or_empty())


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    landmarks: int = NUM_LANDMARKS,
    max_rows_per_class: int = MAX_ROWS_PER_CLASS,
    max_bytes: int = MAX_SAMPLE_BYTES,
) -> ToxicityModel:
    """Fit a model on a sample of the documents that ``labels`` marks toxic (1) or clean (0).

    See ``fit_on_sample`` for the sampling method and its row and byte limits. Unless the sample
    contains both classes, the model classifies every text as clean.
    """
    fit = partial(_fit, landmark_count=landmarks)
    data, offsets, coefficients, bias, pooling = fit_on_sample(
        select_texts(documents), labels, fit, max_rows_per_class, max_bytes
    )
    return ToxicityModel(
        KernelSVM(unflatten_strings(data, offsets), coefficients, float(bias)), pooling
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all columns."""
    return documents.filter(model.score() < lit(threshold))


def split_sentences(batch: pa.Array) -> Sentences:
    """Split texts into sentences after each word that ends in ``.``, ``!`` or ``?``."""
    vocabulary, ids, offsets = encode_words(
        *_join_spelled_out(*split_words(batch, WHITESPACE_TRANSLATION))
    )
    data, vocab_offsets = flatten_strings(vocabulary)
    is_start = np.roll(
        np.isin(data[vocab_offsets[1:] - 1], list(_SENTENCE_ENDS))[ids], 1
    )
    is_start[offsets[offsets < len(ids)]] = True
    positions = np.arange(len(ids))
    is_start = (
        positions - np.maximum.accumulate(positions * is_start)
    ) % SENTENCE_WORDS == 0

    starts = np.flatnonzero(is_start)
    keys = np.sort((np.cumsum(is_start) - 1) << 32 | ids)
    keys = keys[find_run_starts(keys)]
    word_offsets = np.append(find_run_starts(keys >> 32), len(keys))
    return Sentences(
        vocabulary, keys & 0xFFFFFFFF, word_offsets, np.searchsorted(starts, offsets)
    )


def _join_spelled_out(
    words: pa.Array, text_offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Merge three or more consecutive single characters, as in "f o o l", into one word."""
    data, offsets = flatten_strings(words)
    extra_bytes = np.diff(offsets) - _CHARACTER_BYTES[data[offsets[:-1]]]
    ends_clause = np.isin(data[offsets[1:] - 1], list(_CLAUSE_ENDS))
    can_merge = np.zeros(len(offsets), bool)
    can_merge[1:-1] = (extra_bytes == 0)[:-1] & (extra_bytes <= ends_clause)[1:]
    can_merge[text_offsets] = False
    boundaries = np.flatnonzero(
        ~(can_merge & (np.roll(can_merge, 1) | np.roll(can_merge, -1)))
    )
    return unflatten_strings(data, offsets[boundaries]), np.searchsorted(
        boundaries, text_offsets
    )


def _fit(sample: pa.Table, landmark_count: int) -> tuple[np.ndarray, ...]:
    sentences = split_sentences(sample["text"])
    is_toxic = sample["label"].to_numpy() == 1
    if len(set(is_toxic[np.diff(sentences.text_bounds) > 0])) == 2:
        svm = _fit_svm(sentences, is_toxic, landmark_count)
        pooling = _calibrate(svm.evidence(sentences), is_toxic)
    else:
        svm = KernelSVM(sentences.vocabulary[:0], np.zeros(0), -1.0)
        pooling = np.append(np.zeros(POOLED_SENTENCES + 1), -_ODDS_PER_MARGIN)
    return (
        *flatten_strings(svm.landmarks),
        svm.coefficients,
        np.array(svm.bias),
        pooling,
    )


def _fit_svm(
    sentences: Sentences, text_is_toxic: np.ndarray, landmark_count: int
) -> KernelSVM:
    vocabulary = sentences.vocabulary
    in_toxic_text = text_is_toxic[offsets_to_parent_indices(sentences.text_bounds)]
    clean_words = sentences.words[
        ~in_toxic_text[offsets_to_parent_indices(sentences.word_bounds)]
    ]
    word_scores = _score_word_toxicity(sentences, text_is_toxic)
    sentence_scores = np.maximum.reduceat(
        word_scores[sentences.words], sentences.word_bounds[:-1]
    )
    top_idx = np.setdiff1d(sentences.highest(sentence_scores, 1)[text_is_toxic], -1)
    threshold, median_score = np.quantile(
        sentence_scores[top_idx], [_DOUBTFUL_SHARE, 0.5]
    )
    positives = np.flatnonzero(in_toxic_text & (sentence_scores >= threshold))[
        :_EXAMPLES_PER_ROUND
    ]
    toxic_ids = np.flatnonzero(word_scores >= _PLAIN_SHARE * median_score)
    sorted_ids = toxic_ids[
        np.argsort(-np.bincount(sentences.words)[toxic_ids], stable=True)
    ]
    toxic_words = [
        word.decode(errors="replace")
        for word in vocabulary.take(sorted_ids).to_pylist()
    ]

    obfuscated_quota = landmark_count // 3
    obfuscated_landmarks = pa.array(
        _build_obfuscated_landmarks(toxic_words, obfuscated_quota), vocabulary.type
    )
    vocab_quota = landmark_count - min(obfuscated_quota, len(obfuscated_landmarks))
    vocab_landmarks = _choose_landmarks(
        vocabulary, clean_words, word_scores, vocab_quota
    )
    landmarks = pa.concat_arrays([vocab_landmarks, obfuscated_landmarks])
    eigenvalues, eigenvectors = np.linalg.eigh(
        kernel_matrix(landmarks, landmarks).astype(float)
    )
    whitening = eigenvectors[:, eigenvalues > 1e-3] / np.sqrt(
        eigenvalues[eigenvalues > 1e-3]
    )
    embed = partial(_embed, landmarks=landmarks, whitening=whitening)

    fillers = vocabulary.take(clean_words[:_EXAMPLES_PER_ROUND])
    variants = [
        variant
        for word in toxic_words
        for variant in _generate_obfuscations(word, _EXAMPLE_LETTER)
    ]
    augmented = _build_padded_sentences(variants, fillers)
    examples = [
        TrainingExamples(rows, 1)
        for rows in embed(sentences, np.union1d(top_idx, positives))
    ]
    augmented_features = embed(augmented, np.arange(augmented.text_bounds[-1]))
    sample_weight = min(
        _OBFUSCATION_WEIGHT,
        _TOTAL_OBFUSCATION_WEIGHT / max(1, augmented.text_bounds[-1]),
    )
    examples += [
        TrainingExamples(rows, 1, sample_weight) for rows in augmented_features
    ]

    # Hard negative mining: each round adds the highest-scoring unused clean sentences.
    unused = np.flatnonzero(~in_toxic_text)
    for _ in range(_TRAINING_ROUNDS):
        ranked = unused[np.argsort(-sentence_scores[unused], stable=True)]
        hard_negatives, unused = np.split(ranked, [_EXAMPLES_PER_ROUND])
        examples += [
            TrainingExamples(rows, -1) for rows in embed(sentences, hard_negatives)
        ]
        weights = _fit_linear_svm(examples)
        svm = KernelSVM(landmarks, whitening @ weights[:-1], weights[-1])
        sentence_scores = svm.margins(sentences)
    return svm


def _score_word_toxicity(sentences: Sentences, text_is_toxic: np.ndarray) -> np.ndarray:
    """Score each word by its own toxicity log odds and those of its most predictive subsequence."""
    text_ids = offsets_to_parent_indices(sentences.word_bounds[sentences.text_bounds])
    keys = np.sort(text_ids << 32 | sentences.words)
    text_ids, word_ids = np.divmod(keys[find_run_starts(keys)], 1 << 32)
    n_toxic = np.bincount(word_ids, text_is_toxic[text_ids])
    n_clean = np.bincount(word_ids, ~text_is_toxic[text_ids])
    return (
        max_subsequence_log_odds(sentences.vocabulary, n_toxic, n_clean)
        + np.log((n_toxic + 1) / (n_clean + 1)) / 2
    )


def _generate_obfuscations(word: str, letter: str) -> list[bytes]:
    """Return variants of ``word`` with up to ``MAX_SKIPPED`` copies of ``letter`` inserted.

    No subsequence covers positions more than ``MAX_SPAN`` apart, so those are learned separately.
    """
    split_points = (
        (0, first, *rest, None)
        for n_extra in range(MAX_SKIPPED)
        for first in range(1, len(word))
        for rest in combinations_with_replacement(
            range(first, len(word))[: MAX_SPAN + 1], n_extra
        )
    )
    return [
        letter.join(word[start:end] for start, end in pairwise(offsets)).encode()
        for offsets in split_points
    ]


def _build_obfuscated_landmarks(toxic_words: list[str], count: int) -> list[bytes]:
    """Select ``count`` obfuscations round-robin across the words, or one per word if that is more.

    Each word's single-insertion variants come first, shuffled to spread the insertion positions.
    """
    variants_per_word = []
    for word in dict.fromkeys(map(plain_letters, toxic_words)):
        variants = _generate_obfuscations(word, _LANDMARK_LETTER)
        Random(word).shuffle(variants)
        variants_per_word.append(sorted(variants, key=len))
    interleaved = (
        variant
        for group in zip_longest(*variants_per_word)
        for variant in group
        if variant
    )
    return list(islice(interleaved, max(count, len(variants_per_word))))


def _build_padded_sentences(words: list[bytes], fillers: pa.Array) -> Sentences:
    """Build one sentence per word, padded to ``SENTENCE_WORDS`` with words from ``fillers``."""
    padding = cycle(filler.rstrip(_SENTENCE_ENDS) for filler in fillers.to_pylist())
    texts = [b" ".join([*islice(padding, SENTENCE_WORDS - 1), word]) for word in words]
    return split_sentences(pa.array(texts, pa.binary()))


def _choose_landmarks(
    vocabulary: pa.Array, clean_words: np.ndarray, word_scores: np.ndarray, count: int
) -> pa.Array:
    """Select the most toxic words, the clean words closest to them, and frequent clean words."""
    toxic_ids = np.argsort(-word_scores, stable=True)[: count // 2]
    clean_counts = np.bincount(clean_words, minlength=len(vocabulary))
    frequent_ids = np.argsort(-clean_counts, stable=True)[: count // 8]
    seeds = vocabulary.take(toxic_ids)
    gram = kernel_matrix(seeds, seeds) + np.eye(len(seeds))
    similarity = kernel_sums(
        vocabulary, seeds, np.linalg.solve(gram, word_scores[toxic_ids])
    )
    similar_ids = np.argsort(-similarity * (clean_counts > 0), stable=True)[
        : count * 3 // 8
    ]
    return vocabulary.take(
        np.unique(np.concatenate([toxic_ids, similar_ids, frequent_ids]))
    )


def _embed(
    sentences: Sentences, chosen: np.ndarray, landmarks: pa.Array, whitening: np.ndarray
) -> list[np.ndarray]:
    """Return batches of Nyström features for the ``chosen`` sentences, plus a bias column."""
    batches = []
    for start in range(0, len(chosen), _BATCH_ROWS):
        batch_idx = chosen[start : start + _BATCH_ROWS]
        lengths = np.diff(sentences.word_bounds)[batch_idx]
        word_ids = sentences.words[
            concat_ranges(sentences.word_bounds[batch_idx], lengths)
        ]
        unique_ids, inverse = np.unique(word_ids, return_inverse=True)
        word_kernels = kernel_matrix(sentences.vocabulary.take(unique_ids), landmarks)
        rows = np.split(inverse, np.cumsum(lengths)[:-1])
        features = np.array([word_kernels[row].sum(axis=0) for row in rows]) @ whitening
        batches.append(
            np.pad(features.astype(np.float32), ((0, 0), (0, 1)), constant_values=1)
        )
    return batches


def _fit_linear_svm(examples: list[TrainingExamples]) -> np.ndarray:
    """Fit linear SVM weights using Newton's method on the squared hinge loss."""
    weights = np.zeros(examples[0].rows.shape[1])
    ridge = np.append(np.ones(len(weights) - 1), 1e-3) / (2 * PENALTY)
    for _ in range(_NEWTON_STEPS):
        hessian = np.diag(ridge)
        rhs = np.zeros(len(weights))
        for rows, sign, sample_weight in examples:
            support_vectors = rows[sign * (rows @ weights) < 1].astype(float)
            hessian += sample_weight * (support_vectors.T @ support_vectors)
            rhs += sample_weight * sign * support_vectors.sum(axis=0)
        prev_weights = weights
        weights = np.linalg.solve(hessian, rhs)
        if np.allclose(prev_weights, weights, atol=1e-4):
            break
    return weights


def _calibrate(features: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit multivariate Platt scaling (ridge logistic regression) using Newton's method."""
    weights = np.zeros(features.shape[1])
    ridge = np.append(np.ones(len(weights) - 1), 1e-3)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(features @ weights)
        hessian = (features.T * probs * (1 - probs)) @ features + np.diag(ridge)
        weights += np.linalg.solve(
            hessian, (is_toxic - probs) @ features - ridge * weights
        )
    return weights
