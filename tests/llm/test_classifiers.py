"""Test the toxicity and quality classifiers on held-out texts. Insults and noise are synthetic."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from pitlake.llm import queries, string_kernel
from pitlake.llm.quality import FactorisationMachine, extract_features, fit_quality
from pitlake.llm.toxicity import drop_toxic, fit_toxicity, split_sentences
from pitlake.llm.training import fit_on_sample
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_prose,
    stored,
    with_word,
)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    sentences = [generate_prose(n, 12) for n in range(600)]
    sentences[:150] = [with_word(sentences[n], INSULTS[n % 5], n) for n in range(150)]
    label_rows = [(n, int(n < 150)) for n in range(600)] + [
        (None, 1),
        (3, None),
        (9_999, 1),
    ]
    return fit_toxicity(
        documents(spark, list(enumerate(sentences))), labels(spark, label_rows)
    )


def test_kernel_matches_brute_force_subsequence_sum():
    def compute_features(word):
        padded, weights = f"^{word}$", Counter()
        for length, max_skipped in string_kernel.SKIPPED_BY_LENGTH.items():
            for indices in combinations(range(len(padded)), length):
                if (skipped := indices[-1] - indices[0] + 1 - length) <= max_skipped:
                    weights["".join(padded[i] for i in indices)] += (
                        string_kernel.DECAY**skipped
                    )
        norm = np.linalg.norm(list(weights.values()))
        return Counter({key: weight / norm for key, weight in weights.items()})

    words = ["halfwit", "halxfwit", "haxlfywit", "half", "lalalala", "a", "", "wit"]
    features = list(map(compute_features, words))
    expected = np.array(
        [[sum(a[key] * b[key] for key in a) for b in features] for a in features]
    )
    array, weights = pa.array(words), np.arange(8.0)
    assert string_kernel.kernel_matrix(array, array) == pytest.approx(
        expected, abs=1e-5
    )
    sums = string_kernel.kernel_sums(array, array, weights)
    assert sums == pytest.approx(expected @ weights, abs=1e-5)


def test_detects_insults_with_one_inserted_letter(toxicity_model):
    obfuscated = pa.array(
        word[:i] + "q" + word[i:] for word in INSULTS for i in range(len(word))
    )
    assert (toxicity_model.machine.margins(split_sentences(obfuscated)) > 0).all()
    assert (toxicity_model.predict(obfuscated) >= 0.5).all()


def test_detects_insults_with_two_inserted_letters(toxicity_model):
    obfuscated = [
        f"{word[:i]}q{word[i:j]}y{word[j:]}"
        for word in INSULTS
        for i in range(1, len(word))
        for j in range(i, len(word))
    ]
    texts = [
        with_word(generate_prose(f"new {n}", 30), word, n)
        for n, word in enumerate(obfuscated)
    ]
    assert (toxicity_model.predict(pa.array(texts)) >= 0.5).mean() >= 0.95


def test_learns_obfuscated_variants_of_rare_insults(spark):
    rng = np.random.default_rng(0)
    # Use random letter sequences as synthetic insults.
    insults = [
        "".join(rng.permutation(list("abcdefghiklmnoprstuvw"))[:9]) for _ in range(40)
    ]
    occurrences = insults * 10 + insults[:20] * 2
    sentences = [
        with_word(generate_prose(n, 12), word, n) for n, word in enumerate(occurrences)
    ]
    sentences += [generate_prose(f"clean {n}", 12) for n in range(600)]
    label_rows = [(n, int(n < len(occurrences))) for n in range(len(sentences))]
    model = fit_toxicity(
        documents(spark, list(enumerate(sentences))), labels(spark, label_rows)
    )

    landmarks = [word.decode() for word in model.machine.landmarks.to_pylist()]
    assert {word.replace("ᚠ", "") for word in landmarks if "ᚠ" in word} >= set(insults)
    for word in insults:
        obfuscated = pa.array(f"{word[:i]}q{word[i:]}" for i in range(1, len(word)))
        assert (model.predict(obfuscated) >= 0.5).all()


def test_no_false_positives_on_unseen_clean_texts(toxicity_model):
    texts = pa.array(generate_prose(f"new {n}", 200) for n in range(200))
    assert (toxicity_model.predict(texts) < 0.5).all()


def test_kernel_handles_multibyte_and_invalid_utf8():
    words = pa.array(
        ["ÉCERVELÉ".encode(), "écervelé".encode(), b"\xc3", b"\xa9\xff", b"$^"]
    )
    matrix = string_kernel.kernel_matrix(words, words)
    assert matrix[:2, :2] == pytest.approx(1) and not matrix[2:].any()


OBFUSCATED_INSULTS = {
    "capitals": "BLOCKHEAD!",
    "dots": "h.a.l.f.w.i.t",
    "spaces": "n u m b s k u l l",
    "spaces_and_comma": "h a l f w i t,",
    "doubled": "dunderheead",
    "accent": "blockñhead",
    "digits": "ha1lf2wi3t",
    "no_width": "\N{ZERO WIDTH SPACE}".join("numbskull"),
    "emoji": "half\N{CLOWN FACE}wit",
    "typeface": "ｈａｌｆｗｉｔ",
    "drawn_out": "haaaalfwiiiit",
}


@pytest.mark.parametrize("insult", OBFUSCATED_INSULTS.values(), ids=OBFUSCATED_INSULTS)
def test_detects_obfuscated_insult_in_short_and_long_texts(toxicity_model, insult):
    texts = [
        with_word(generate_prose("new", 30), insult, 1),
        f"{generate_prose('long', 20_000)} {insult}",
    ]
    assert (toxicity_model.predict(pa.array(texts)) >= 0.5).all()


def test_drop_toxic_removes_only_toxic_rows(spark, toxicity_model):
    df = documents(spark, [*EDGE_CASE_ROWS, (77, "You halfwit."), (None, "Blockhead")])
    clean_df = drop_toxic(df, toxicity_model)
    assert clean_df.columns == df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(EDGE_CASE_ROWS)
    assert toxicity_model.predict(pa.array(["", " "])).tolist() == [0, 0]


@pytest.mark.parametrize(
    "marks", [[], [(3, 1)], [(1, 0), (3, 1)]], ids=["none", "one", "blank"]
)
def test_scores_every_row_with_insufficient_labels(spark, odd_documents, marks):
    models = [
        fit(odd_documents, labels(spark, marks)) for fit in (fit_toxicity, fit_quality)
    ]
    scores = np.array(
        odd_documents.select(*(model.score() for model in models)).collect()
    )
    assert (
        scores.shape == (len(EDGE_CASE_ROWS), 2)
        and ((0 <= scores) & (scores <= [0.49, 1])).all()
    )
    assert marks or (scores[:, 1] == 0.5).all()


def test_training_sample_respects_row_and_byte_limits_without_truncating_texts(spark):
    df = documents(spark, [(n, "x" * 84) for n in range(100)]).select("doc_id", "text")
    labels_df = labels(spark, [(n, int(n < 4)) for n in range(200)])

    def get_labels_and_lengths(sample):
        return sample["label"].to_numpy(), np.array(
            list(map(len, sample["text"].to_pylist()))
        )

    classes, _ = fit_on_sample(
        df, labels_df, get_labels_and_lengths, max_rows_per_class=6
    )
    assert sorted(classes) == [0] * 6 + [1] * 4
    assert (
        fit_on_sample(df, labels_df, get_labels_and_lengths, max_bytes=350)[1].tolist()
        == [84] * 3
    )


def test_sum_of_squares_identity_matches_pairwise_sum():
    features = extract_features(
        pa.array([generate_prose(1, 15), "", "A A b!"]), [pa.array([5, 6, 7])]
    )
    parameters = np.random.default_rng(0).normal(size=(4, features.index.max() + 1))
    model = FactorisationMachine(parameters[0], parameters[1:])
    for row, logit in enumerate(model.forward(features)[0]):
        indices, values, _ = features.take(np.array([row]))
        vectors = (model.factors[:, indices] * values).T
        pairwise_sum = sum(a @ b for a, b in combinations(vectors, 2))
        assert logit == pytest.approx(model.weights[indices] @ values + pairwise_sum)


def test_quality_model_learns_word_metadata_interaction(spark):
    def make_text(doc_id):
        return f"{generate_prose(doc_id, 3)} {'recipe' if doc_id % 2 else 'theorem'}"

    df = documents(spark, [(n, make_text(n)) for n in range(1_100)])
    section = when(col("doc_id") % 4 < 2, "kitchen")
    label_rows = [(n, int(n % 4 in (1, 2))) for n in range(1_100)]
    model = fit_quality(df, labels(spark, label_rows[:1_000]), metadata=[section])
    predictions = (
        df.filter("doc_id >= 1000").select("doc_id", model.score() > 0.5).collect()
    )
    assert len(set(map(tuple, predictions)) & set(label_rows)) >= 95


@pytest.mark.parametrize(
    ("query", "column", "accuracy"),
    [
        (queries.toxicity_scores, "toxic", 0.95),
        (queries.quality_scores, "quality", 0.98),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, medium_exports, query, column, accuracy
):
    true_labels = dict(stored(medium_exports, "labels", "doc_id", column))
    scored_rows = query(spark, medium_exports).collect()
    eval_rows = [
        row for row in scored_rows if row.held_out and row.doc_id in true_labels
    ]
    assert len(scored_rows) == len(stored(medium_exports, "documents", "doc_id"))
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in eval_rows])
        >= accuracy
    )
