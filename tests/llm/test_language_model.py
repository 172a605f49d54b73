"""Test the Gibbs sampler against exact enumeration, and scores against counts and held-out text.

Customers, tables and dishes are the standard Chinese restaurant process terms.
"""

import random
from collections import Counter
from contextlib import ExitStack
from itertools import pairwise
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pitlake.llm import language_model
from pitlake.llm.language_model import score_documents
from pitlake.llm.parcels import MessageRouter
from pitlake.llm.restaurants import PitmanYorLevel
from pitlake.llm.table_counts import table_odds
from tests.llm.corpora import EDGE_CASE_ROWS, documents, ascii_lower_bytes
from tests.support import get_physical_plan, rows


def tokens(text):
    return [*ascii_lower_bytes(text).split(), b""]


def test_sampled_table_counts_match_enumerated_distribution():
    discount, rate, customers = 0.6, 0.8, 6
    seatings = {(): 1.0}
    for _ in range(customers):
        next_seatings = Counter()
        for sizes, weight in seatings.items():
            next_seatings[*sizes, 1] += weight * rate
            for table, size in enumerate(sizes):
                next_seatings[
                    *sizes[:table], size + 1, *sizes[table + 1 :]
                ] += weight * (size - discount)
        seatings = next_seatings
    expected = np.bincount(list(map(len, seatings)), list(seatings.values()))

    dishes = np.full(100_000, customers), np.full(100_000, rate)
    samples = PitmanYorLevel(discount, 1.0).seat(*dishes, np.random.default_rng(0))
    assert np.bincount(samples) / len(samples) == pytest.approx(
        expected / expected.sum(), abs=0.005
    )


def log_seating_weights(customers, discount):
    """Return the log total seating weight for 1, 2, ... tables, by recurrence over customers."""
    weights = np.zeros(1)
    for num_seated in range(1, customers):
        existing_table_weights = weights + np.log(
            num_seated - discount * np.arange(1, num_seated + 1)
        )
        weights = np.logaddexp(
            np.append(existing_table_weights, -np.inf), np.append(-np.inf, weights)
        )
    return weights


def seating_probabilities(log_weights, rate):
    weights = log_weights + np.log(rate) * np.arange(len(log_weights))
    weights = np.exp(weights - weights.max())
    return weights / weights.sum()


def assert_seating_probabilities(log_weights, discount, rates, tolerance):
    customers = len(log_weights)
    actual = np.zeros((len(rates), customers))
    for dishes, min_tables, weights in table_odds(
        np.full(len(rates), customers), rates, discount
    ):
        actual[dishes, min_tables - 1 : min_tables - 1 + weights.shape[1]] = (
            weights / weights.sum(axis=1)[:, None]
        )
    for rate, probs in zip(rates, actual, strict=True):
        assert (
            np.abs(probs - seating_probabilities(log_weights, rate)).sum() < tolerance
        )


@pytest.mark.parametrize(
    ("customers", "rate"), [(65, 1), (500, 20), (5_000, 0.01), (5_000, 300)]
)
def test_sampled_table_counts_match_exact_cdf_for_many_customers(customers, rate):
    dishes = np.full(4_000, customers), np.full(4_000, rate, float)
    samples = PitmanYorLevel(0.6, 1.0).seat(*dishes, np.random.default_rng(0))
    frequencies = np.bincount(samples - 1, minlength=customers) / len(samples)
    expected = seating_probabilities(log_seating_weights(customers, 0.6), rate)
    assert np.abs(np.cumsum(frequencies - expected)).max() < 0.03


@pytest.mark.parametrize("customers", [300, 1_025, 4_000])
@pytest.mark.parametrize("discount", [1e-6, 0.1, 0.5, 0.8, 0.97, 1 - 1e-5])
def test_table_odds_match_exact_recurrence(customers, discount):
    rates = np.append(np.logspace(-9, 12, 64), customers * np.linspace(0.5, 1.2, 15))
    assert_seating_probabilities(
        log_seating_weights(customers, discount), discount, rates, 1e-7
    )


def test_table_odds_for_a_million_customers_match_closed_form_at_discount_one_half():
    customers = 10**6
    tables = np.arange(1, customers)
    # S(c, t) = (2c - t - 1)! / ((t - 1)! (c - t)! 4 ** (c - t))
    ratios = 4 * (customers - tables) / (tables * (2 * customers - tables - 1))
    assert_seating_probabilities(
        np.cumsum(np.append(0, np.log(ratios))), 0.5, np.logspace(-3, 9, 7), 1e-6
    )


def test_table_count_is_between_one_and_customer_count():
    customers = np.array([0, 1, 2, 64, 65, 66, 5_000, 10**12])
    sample_table_counts = PitmanYorLevel(0.5, 1.0).seat
    rng = np.random.default_rng(0)
    assert (
        sample_table_counts(customers, np.zeros(8), rng).tolist()
        == np.minimum(customers, 1).tolist()
    )
    assert (
        sample_table_counts(customers, np.full(8, 1e30), rng).tolist()
        == customers.tolist()
    )


def test_edge_case_counts_and_base_scores_match_python_reference(odd_documents):
    training_texts = [
        text for doc_id, text in EDGE_CASE_ROWS if doc_id is not None and doc_id > 4
    ]
    counts = Counter(token for text in training_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = Counter(
        (
            doc_id,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            round(
                sum(
                    log10((counts[token] + 0.1) / smoothed_total)
                    for token in doc_tokens
                ),
                5,
            ),
        )
        for doc_id, doc_tokens in (
            (doc_id, tokens(text)) for doc_id, text in EDGE_CASE_ROWS
        )
    )
    scored_rows = score_documents(
        odd_documents, col("doc_id") > 4, burn_in=0, samples=1
    ).collect()
    assert expected == Counter(
        (
            row.doc_id,
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            round(row.base_score, 5),
        )
        for row in scored_rows
    )
    assert all(-np.inf < row.score < 0 for row in scored_rows)


def test_learns_markov_chain_and_text_probabilities_sum_to_one(spark):
    rng = random.Random(0)
    words = "a b c d e f".split()

    def generate_random_walk():
        steps = np.cumsum([rng.randrange(6), *rng.choices([1, 2], k=60)])
        return " ".join(words[step % 6] for step in steps)

    states = [*words, "unseen"]
    probes = [
        "",
        *states,
        *(f"{first} {second}" for first in states for second in states),
    ]
    texts = [generate_random_walk() for _ in range(220)] + probes
    scored_df = score_documents(
        documents(spark, list(enumerate(texts))), col("doc_id") < 200
    )
    scored_rows = scored_df.orderBy("doc_id").collect()

    # Each word has two successors, so perplexity is 2 plus a little for the start and end tokens.
    assert all(
        2 < row.perplexity < 2.4 and row.score > row.base_score
        for row in scored_rows[200:220]
    )
    # Texts of up to two words determine the Markov chain, and so the total probability of all texts.
    empty_prob, *probs = (10**row.score for row in scored_rows[220:])
    one_word_probs = np.array(probs[:7])
    two_word_probs = np.reshape(probs[7:], (7, 7))
    continuation_factors = np.linalg.solve(
        np.eye(7) - two_word_probs / one_word_probs[:, None], np.ones(7)
    )
    assert empty_prob + one_word_probs @ continuation_factors == pytest.approx(
        1, abs=1e-4
    )


def test_multi_hop_routing_does_not_change_scores(odd_documents):
    direct, relayed = (
        rows(
            score_documents(
                odd_documents, lit(True), burn_in=0, samples=1, fan_out=fan_out
            )
        )
        for fan_out in (8, 3)
    )
    assert direct == relayed


def test_routing_respects_fan_out_at_every_hop_for_large_corpus():
    router = MessageRouter(1_000_000, fan_out=100)
    rng = np.random.default_rng(0)
    addresses = rng.integers(router.size, size=300_000)
    senders = rng.integers(3, size=300_000)
    nodes_by_hop = [
        senders,
        *(router.stops(hop, addresses, senders) for hop in (1, 2, 3)),
    ]
    assert (nodes_by_hop[-1] == addresses).all()
    for sources, destinations in pairwise(nodes_by_hop):
        message_counts = Counter(
            source for source, _ in set(zip(sources, destinations, strict=True))
        )
        assert max(message_counts.values()) <= router.fan_out


def test_score_is_zero_without_training_rows(spark):
    scored_df = score_documents(
        documents(spark, [(1, "a b")]), lit(False), burn_in=0, samples=1
    )
    assert (scored_df.first().score, scored_df.first().n_known) == (0, 0)


def test_stored_messages_are_not_cached_in_memory_or_reshuffled(spark):
    messages_df = spark.range(9).selectExpr(
        "id % 4 AS address", "'words' AS kind", "id AS amount"
    )
    initial_table_count = spark.sql("SHOW TABLES").count()
    with ExitStack() as cleanup:
        stored_df, metrics = language_model._MessageStore(cleanup).hold(
            messages_df, "words"
        )
        plan = get_physical_plan(stored_df.groupBy("address").count())
        assert "InMemoryTableScan" not in plan and "Exchange" not in plan
        assert metrics["words"] == 36 and rows(stored_df) == rows(messages_df)
    assert spark.sql("SHOW TABLES").count() == initial_table_count
