import random
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col

from tastemill.llm import language
from tastemill.llm.kernels.languages import sum_weights
from tastemill.llm.language import (
    EvidenceWeights,
    declared_language,
    fit_text_model,
    identify_languages,
)
from tests.helpers import make_df, collect_dict
from tests.llm.samples import (
    EDGE_CASE_DOCS,
    documents,
    generate_text,
    add_conflicting_columns,
)

LANGUAGES = ("de", "en", "fr")
LABELLED_SCHEMA = "lang string, text string"

# This word is equally frequent in every language, so the prediction depends on the other evidence.
AMBIGUOUS_TEXT = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, f"{generate_text(n, 99, lang)} {AMBIGUOUS_TEXT}")
        for lang in LANGUAGES
        for n in range(20)
    ]
    rows += [(None, "unlabelled"), ("", "unlabelled"), ("en", None)]
    return fit_text_model(
        add_conflicting_columns(make_df(spark, rows, "lang string, text string"))
    )


def identify(spark, model, rows, **options):
    pages_df = make_df(
        spark, rows, "doc_id string, text string, url string, declared string"
    )
    evidence = {"address": col("url"), "declared": col("declared")}
    return collect_dict(identify_languages(pages_df, model, **evidence, **options))


def make_site_pages(url, lang, n_pages):
    return [
        (f"{url} {n}", generate_text(100 + n, 40, lang), url, None)
        for n in range(n_pages)
    ]


def test_each_signal_resolves_ambiguous_text_without_overriding_clear_text(
    spark, model, any_scale
):
    site_pages = make_site_pages("http://big.example.com/", "en", 60) + make_site_pages(
        "http://a.petit.co.za/", "fr", 25
    )
    site_pages += make_site_pages("https://de.example.com", "de", 20)
    cases = {
        "markup": (AMBIGUOUS_TEXT, "http://new.org/", "de"),
        "suffix": (AMBIGUOUS_TEXT, "http://neu.de/", None),
        "host": (AMBIGUOUS_TEXT, "HTTP://user@DE.example.com:8080/page", None),
        "domain": (AMBIGUOUS_TEXT, "http://b.petit.co.za/", None),
        "corpus": (AMBIGUOUS_TEXT, None, "xx"),
        "clear text": (generate_text(1000, 30, "fr"), "https://de.example.com/", "de"),
    }
    results = identify(
        spark, model, site_pages + [(name, *case) for name, case in cases.items()]
    )
    assert [results[name][0] for name in cases] == ["de", "de", "de", "fr", "en", "fr"]
    assert Counter(results[row[0]][0] for row in site_pages) == {
        "en": 60,
        "fr": 25,
        "de": 20,
    }


def test_posterior_is_normalized_product_of_evidence(spark, model):
    rows = [
        *make_site_pages("http://one.fr/", "de", 4),
        ("asked", AMBIGUOUS_TEXT, "http://one.fr/", "en"),
    ]
    weights = EvidenceWeights(declared_odds=3, suffix_odds=2, smoothing=4, doubt=0)
    lang, confidence, _ = identify(spark, model, rows, trust=weights)["asked"]
    # The prior is 4 + 1 for German and 1 for the others, multiplied by the markup and suffix odds.
    assert (lang, confidence) == ("de", pytest.approx(5 / (5 + 3 + 2), abs=0.01))


def test_hierarchical_fusion_matches_reference_implementation(spark, model):
    rng = random.Random(0)
    labels = np.array([*LANGUAGES, "und"])
    weights = EvidenceWeights()
    texts = [
        generate_text(n, rng.choice([0, 1, 1, 9]), rng.choice(LANGUAGES))
        for n in range(120)
    ]
    host_paths = [
        tuple(map(rng.choice, (["com", "de", "fr"], "ab", "xyz"))) for _ in texts
    ]
    declared = [rng.choice([None, None, *LANGUAGES]) for _ in texts]
    urls = [f"http://{'.'.join(reversed(path))}/" for path in host_paths]
    actual = identify(
        spark, model, list(zip(map(str, range(120)), texts, urls, declared))
    )

    def normalize(values):
        return values / values.sum()

    log_scores, has_words = sum_weights(
        [text.encode() for text in texts], model.weights
    )
    declared_odds = (
        np.where(labels == tag, weights.declared_odds, 1) for tag in declared
    )
    doc_probs = [
        normalize(np.exp(scores) * odds)
        for scores, odds in zip(log_scores, declared_odds)
    ]
    doc_paths = [(*path, i) for i, path in enumerate(host_paths)]
    for i, doc_path in enumerate(doc_paths):
        prior = np.full(4, 1 / 4)
        for depth in range(4):
            group = (other for other in doc_paths if other[:depth] == doc_path[:depth])
            sibling_doc_ids = (
                other[-1] for other in group if other[depth] != doc_path[depth]
            )
            prior = normalize(
                sum(doc_probs[n] * has_words[n] for n in sibling_doc_ids)
                + weights.smoothing * prior
            )
        suffix_odds = np.where(labels == doc_path[0], weights.suffix_odds, 1)
        posterior = normalize(
            doc_probs[i]
            * suffix_odds
            * ((1 - weights.doubt) * prior + weights.doubt / 4)
        )
        assert actual[str(i)][:2] == (
            labels[posterior.argmax()],
            pytest.approx(posterior.max()),
        )


def held_out_accuracy(spark, texts):
    """Hold out the last three texts per language, train on the rest and return test accuracy."""
    train_df, test_df = (
        make_df(
            spark,
            [(lang, text) for lang in texts for text in texts[lang][split]],
            LABELLED_SCHEMA,
        )
        for split in (slice(-3), slice(-3, None))
    )
    rows = identify_languages(test_df, fit_text_model(train_df), ["lang"]).collect()
    return np.mean([row.accepted and row.language == row.lang for row in rows])


def test_learns_seventy_languages_and_enforces_max_languages(spark):
    def make_synthetic_texts(seed):
        rng = random.Random(seed)
        words = ["".join(rng.choices(ascii_lowercase, k=6)) for _ in range(30)]
        return [" ".join(rng.choices(words, k=60)) for _ in range(4 + seed % 3)]

    assert (
        held_out_accuracy(
            spark, {f"x{seed}": make_synthetic_texts(seed) for seed in range(70)}
        )
        == 1
    )
    with pytest.raises(ValueError, match="max_languages"):
        fit_text_model(
            make_df(spark, ["ax", "bx"], "lang string, text string"), max_languages=1
        )


def test_distinguishes_scripts_without_spaces(spark):
    def make_synthetic_texts(first_codepoint, n_characters):
        rng = random.Random(first_codepoint)
        characters = [chr(first_codepoint + n) for n in range(n_characters)]
        return [
            "".join(rng.choices([*characters, "，"], k=80)) + "。" for _ in range(60)
        ]

    scripts = {
        "ja": (0x3041, 80),
        "th": (0x0E01, 46),
        "zh": (0x4E00, 2000),
        "yue": (0x7000, 2000),
    }
    assert (
        held_out_accuracy(
            spark, {lang: make_synthetic_texts(*scripts[lang]) for lang in scripts}
        )
        == 1
    )


def test_tie_resolves_to_first_language_and_output_overwrites_key_columns(spark, model):
    df = make_df(spark, [("mine", "123")], "language string, text string")
    assert tuple(identify_languages(df, model, ["language"]).first()) == (
        "de",
        0.25,
        False,
    )


def test_rejects_unknown_languages_and_non_alphabetic_text(spark, model):
    rows = [
        (
            "foreign",
            "Это текст на языке, которого модель никогда не видела раньше",
            None,
            "en",
        ),
        ("digits", "12 345 … 6.78 €", "http://x.de", "de"),
    ]
    results = {
        name: (row[0], row[2]) for name, row in identify(spark, model, rows).items()
    }
    assert results == {"foreign": ("und", False), "digits": ("de", False)}


def test_returns_one_row_per_edge_case_document(spark, model):
    rows = identify_languages(documents(spark, EDGE_CASE_DOCS), model).collect()
    assert Counter(row.doc_id for row in rows) == Counter(
        doc_id for doc_id, _ in EDGE_CASE_DOCS
    )
    assert not any(row.accepted for row in rows if row.doc_id in (1, 2, 3))
    assert {row.language for row in rows if row.doc_id == 7} == {"de", "fr"}
    assert all(row.accepted for row in rows if row.doc_id in (5, EDGE_CASE_DOCS[-1][0]))


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = fit_text_model(make_df(spark, [], "lang string, text string"))
    assert identify(spark, empty_model, [("one", "a text", None, None)]) == {
        "one": ("und", 1, False)
    }


def test_extracts_declared_language_from_html(spark):
    cases = {
        '<!DOCTYPE html><HTML class="x" LANG="pt-BR">': "pt",
        "<html xml:lang=DE>": "de",
        "<html><meta content='fr, en' http-equiv='Content-Language'>": "fr",
        '<html data-lang="en" lang="english"><p lang="es">': None,
        None: None,
    }
    pages_df = make_df(spark, [(html,) for html in cases], "html string")
    assert collect_dict(pages_df.select("html", declared_language("html"))) == cases


def test_arrow_batch_size_is_bounded_for_large_partitions(spark, monkeypatch):
    max_bytes = 4 << 20
    text_blocks = language.text_blocks
    count_features = language.count_features

    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    def checked_count_features(batches, n_languages):
        return count_features(map(check_batch_size, batches), n_languages)

    monkeypatch.setattr(
        language, "text_blocks", lambda texts: text_blocks(check_batch_size(texts))
    )
    monkeypatch.setattr(language, "count_features", checked_count_features)
    text_expr = "concat(repeat('something ', 1000), id) AS text"
    docs_df = spark.range(0, 1000, 1, 1).selectExpr(
        "id AS doc_id", "'en' AS lang", text_expr
    )
    assert (
        identify_languages(docs_df, fit_text_model(docs_df))
        .filter("language = 'en'")
        .count()
        == 1000
    )
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
