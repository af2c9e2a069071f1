import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tastemill.llm import toxicity
from tastemill.llm.kernels.convnet import TrainingConfig, train, word_features
from tastemill.llm.kernels.words import Words
from tastemill.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.helpers import make_df, collect_dict
from tests.llm.samples import EDGE_CASE_DOCS, documents, generate_text

# Synthetic toxic words, one stem per language.
TOXIC_STEMS = {"de": "grunz", "en": "blarg", "fr": "zorbl"}
FAST_TRAINING = TrainingConfig(steps=120)


def generate_toxic_text(language, seed=0):
    return " ".join(
        TOXIC_STEMS[language] + suffix
        for suffix in random.Random(seed).sample("aeiouy", 3)
    )


def example(number):
    language = list(TOXIC_STEMS)[number % 3]
    toxic = int(number % 4 == 0)
    parts = [
        generate_text(number, 20, language),
        generate_toxic_text(language, number) * toxic,
        generate_text(-number, 9),
    ]
    return " ".join(parts), toxic


def make_labelled_docs(spark, doc_ids, extra_labels=()):
    labels = [(doc_id, example(doc_id)[1]) for doc_id in doc_ids] + list(extra_labels)
    docs = documents(
        spark, [(doc_id, example(doc_id)[0]) for doc_id in doc_ids] + EDGE_CASE_DOCS[:3]
    )
    return docs, make_df(spark, labels, "doc_id long, toxic int")


def scores(spark, model, docs):
    return collect_dict(
        score_toxicity(documents(spark, docs), model).select("doc_id", "score", "toxic")
    )


def extract_features(texts):
    words = Words.of_letters([text.encode() for text in texts])
    return word_features(words), words.counts


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (101, None), (104, 0), (1, 1), (2, 0), (-7, 1)]
    return fit_toxicity(
        *make_labelled_docs(spark, range(100, 400), edge_case_labels),
        training=FAST_TRAINING,
    )


def test_classifies_unseen_texts_in_every_language(spark, model):
    actual = scores(
        spark, model, [(doc_id, example(doc_id)[0]) for doc_id in range(1000, 1200)]
    )
    assert all(toxic == example(doc_id)[1] for doc_id, (_, toxic) in actual.items())
    assert set(TOXIC_STEMS) <= set(model.thresholds)


def test_detects_uppercase_toxic_words_at_end_of_long_text(spark, model):
    long_text = generate_text(0, 150_000)
    actual = scores(
        spark,
        model,
        [(1, long_text), (2, f"{long_text} “{generate_toxic_text('en').upper()}”!")],
    )
    assert (actual[1][1], actual[2][1]) == (False, True)


def test_batched_logits_exactly_match_unbatched_logits(model):
    texts = [example(i)[0] for i in range(60)]
    unbatched_logits = [
        model.net.logits(*extract_features([text]))[0] for text in texts
    ]
    assert model.net.logits(*extract_features(texts)).tolist() == unbatched_logits


def test_applies_per_language_threshold(spark, model):
    lenient_model = ToxicityModel(model.net, {"de": 100.0}, model.default_threshold)
    docs = [
        (doc_id, f"{generate_text(0, 20, language)} {generate_toxic_text('en')}")
        for doc_id, language in enumerate(TOXIC_STEMS)
    ]
    assert [toxic for _, toxic in scores(spark, lenient_model, docs).values()] == [
        False,
        True,
        True,
    ]


def test_threshold_moves_from_prior_only_with_enough_examples():
    def select_threshold(count):
        histogram = pd.DataFrame({"logit": [2.0, 4.0], "label": [0, 1], "count": count})
        return toxicity._select_threshold(histogram, centre=0.0)

    assert (
        select_threshold(1) == pytest.approx(0, abs=0.1)
        and 2.5 < select_threshold(1000) < 3.5
    )


def test_training_sample_respects_row_and_byte_limits(spark):
    docs, labels = make_labelled_docs(spark, range(100, 400))
    training_labels = labels.withColumnRenamed("toxic", "label")
    assert len(toxicity._sample_training_data(docs, training_labels, 10, 10**6)) == 20
    texts = toxicity._sample_training_data(docs, training_labels, 100, 1000)[
        "text"
    ].to_pylist()
    assert 1000 < sum(len(text.encode()) for text in texts) <= 2000


def test_scores_every_edge_case_row(spark, model):
    rows = score_toxicity(documents(spark, EDGE_CASE_DOCS), model).collect()
    assert Counter(row[:2] for row in rows) == Counter(EDGE_CASE_DOCS)
    assert all(
        0 <= row.score < 0.5 and row.toxic is False and row.box == "extra"
        for row in rows
    )
    assert {row.score for row in rows if row.doc_id in (1, 2, 3)} == {0}


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    untrained_model = fit_toxicity(
        documents(spark, []), make_labelled_docs(spark, [])[1]
    )
    assert (
        scores(spark, untrained_model, [(1, generate_toxic_text("en"))])[1][1] is False
    )
    assert scores(spark, untrained_model, []) == {}


def test_wide_filters_learn_word_order():
    def make_texts(seeds):
        bigrams = ("not bad", "bad not")
        return [
            f"{generate_text(seed, 3)} {bigrams[seed % 2]} {generate_text(-seed, 3)}"
            for seed in seeds
        ]

    config = TrainingConfig(embedding_rate=0.1, filters_per_width=6, steps=300)
    examples = [extract_features([text])[0] for text in make_texts(range(600))]
    net = train(examples, np.arange(600) % 2, config)
    is_correct = (
        net.logits(*extract_features(make_texts(range(600, 700)))) > 0
    ) == np.arange(100) % 2
    assert is_correct.mean() > 0.95


def test_gradients_match_finite_differences_and_logits_are_batch_invariant():
    texts = ["one", *(example(i)[0] for i in range(3))]
    labels = np.array([0, 1, 0, 0])
    net = train(
        [extract_features([text])[0] for text in texts], labels, TrainingConfig(steps=2)
    )
    net.embeddings, net.taps = net.embeddings.astype(float), [
        tap.astype(float) for tap in net.taps
    ]
    features, counts = extract_features(texts)
    unbatched_logits = [net.logits(*extract_features([text]))[0] for text in texts]
    assert net.logits(features, counts) == pytest.approx(unbatched_logits)

    def compute_loss():
        return np.logaddexp(0, net.logits(features, counts) * (1 - 2 * labels)).mean()

    base_loss, (gradients, _) = compute_loss(), net.gradients(
        net.embed(features), counts, labels
    )
    for weights, gradient in zip(net.dense_weights, gradients, strict=True):
        weights.flat[0] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradient.flat[0], abs=1e-4
        )
        weights.flat[0] -= 1e-7


def test_logits_match_reference_forward_pass():
    texts, labels = zip(*map(example, range(40)))
    net = train(
        [extract_features([text])[0] for text in texts], np.array(labels), FAST_TRAINING
    )

    def forward(text):
        vectors = [
            sum(net.embeddings[feature_id] for feature_id in word)
            for word in extract_features([text])[0].T
        ]
        logit = net.offset[0]
        for filter_idx, bias in enumerate(net.biases):
            taps = [tap[filter_idx] for tap in net.taps if filter_idx < len(tap)]
            responses = [
                sum(map(np.dot, taps, vectors[start:])) for start in range(len(vectors))
            ]
            for weight in net.output[:, filter_idx]:
                max_response = max(responses, default=-np.inf)
                logit += weight * max(max_response + bias, 0)
                responses = [
                    response for response in responses if response < max_response - 1e-4
                ]
        return logit

    eval_texts = [*(example(i)[0] for i in range(100, 112)), "one", "two two"]
    np.testing.assert_allclose(
        net.logits(*extract_features(eval_texts)),
        [*map(forward, eval_texts)],
        1e-5,
        1e-5,
    )


def test_detects_toxic_word_in_text_without_spaces():
    def make_text(number):
        characters = random.Random(number).choices(
            [chr(0x4E00 + n) for n in range(200)], k=60
        )
        return "".join([*characters[:30], "龘靐齉" * (number % 2), *characters[30:]])

    net = train(
        [extract_features([make_text(n)])[0] for n in range(200)],
        np.arange(200) % 2,
        FAST_TRAINING,
    )
    predictions = (
        net.logits(*extract_features([make_text(n) for n in range(200, 300)])) > 0
    )
    assert np.mean(predictions == np.arange(100) % 2) >= 0.95
