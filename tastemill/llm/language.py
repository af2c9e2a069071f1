"""Language identification combining text, HTML language tags, URL and per-host priors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
    zip_with,
)

from tastemill.functions.kernels.batches import to_vectors
from tastemill.functions.numbers import array_literal
from tastemill.llm.addresses import extract_domain, extract_host, extract_tld
from tastemill.llm.frames import limit_arrow_batch_size, unnest_input_columns
from tastemill.llm.kernels.languages import (
    count_features,
    sum_weights,
    weights_from_counts,
)
from tastemill.llm.kernels.words import text_blocks
from tastemill.operators.joins import Lookup
from tastemill.sources.scratch import materialize

UNDETERMINED = "und"

# Country-code TLDs, grouped by their predominant language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

# Patterns for HTML language declarations, in order of precedence.
_PRIMARY_TAG = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_DECLARATIONS = (
    r"(?i)<html\b[^<>]*?[\s:]lang" + _PRIMARY_TAG,
    r"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent" + _PRIMARY_TAG,
)


@dataclass(frozen=True)
class TextModel:
    """Naive Bayes model over hashed words, prefixes and suffixes, with one weight row per language.

    Each weight is a log-likelihood ratio against a uniform background model for unknown languages.
    """

    languages: tuple[str, ...]
    weights: np.ndarray


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights for the non-text signals used in language identification."""

    # Likelihood ratio of a page declaring its true language versus any single other language.
    declared_odds: float = 30.0
    # The equivalent ratio for a page being hosted under that language's country-code TLD.
    suffix_odds: float = 5.0
    # Pseudo-count, in documents, given to the parent level in a TLD, domain or host prior.
    smoothing: float = 10.0
    # Fraction of each prior that is uniform, so no host gives a language zero probability.
    doubt: float = 0.02


def fit_text_model(
    docs: DataFrame, label_col: str = "lang", max_languages: int = 512
) -> TextModel:
    """Fit the model on word counts from every labelled ``text``, including rare languages.

    The model uses 512 KiB per language, so more than ``max_languages`` labels is treated as a
    mistake and raises ``ValueError``. Rows with a null or empty label or text do not contribute to
    training. If there are no other rows, the model recognizes no language.
    """
    labelled_df = docs.select(col(label_col).alias("label"), "text")
    labels_df = (
        labelled_df.filter(~col("label").isin("", UNDETERMINED))
        .select("label")
        .distinct()
    )
    languages = sorted(row.label for row in labels_df.take(max_languages + 1))
    if len(languages) > max_languages:
        raise ValueError(
            f"{label_col} has more than {max_languages} values; raise max_languages"
        )
    language_index = (
        array_position(array_literal(languages, "array<string>"), col("label")) - 1
    )

    def count_partition_features(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield count_features(batches, len(languages))

    counts_df = (
        labelled_df.select(language_index.alias("language"), "text")
        .filter("language >= 0")
        .mapInArrow(count_partition_features, "cell long, count long")
        .groupBy("cell")
        .sum("count")
    )
    with limit_arrow_batch_size(docs):
        cells, totals = (column.to_numpy() for column in counts_df.toArrow().columns)
    return TextModel(
        tuple(languages), weights_from_counts(cells, totals, len(languages))
    )


def declared_language(html: Column | str) -> Column:
    """Extract the primary language subtag declared in a page's HTML, or null if there is none."""
    matches = (
        nullif(regexp_extract(html, pattern, 1), lit("")) for pattern in _DECLARATIONS
    )
    return lower(coalesce(*matches))


def identify_languages(
    docs: DataFrame,
    model: TextModel,
    keys: Sequence[str] = ("doc_id",),
    address: Column | None = None,
    declared: Column | None = None,
    trust: EvidenceWeights = EvidenceWeights(),
    min_confidence: float = 0.5,
) -> DataFrame:
    """Return each row's ``keys``, most likely ``language``, ``confidence`` and ``accepted`` flag.

    The posterior multiplies the likelihoods of the full ``text``, the ``declared`` tag and the TLD
    of ``address`` (a URL or source name) by a leave-one-out prior from the host's other documents.
    The prior is smoothed hierarchically towards the domain's other hosts, then the TLD's other
    domains, then the rest of the corpus, so no document is counted twice.

    Text that matches none of the model's languages is labelled ``und``. A row is accepted if it has
    words and a known language with at least ``min_confidence``. Text that is null or has no letters
    is never accepted, but is still assigned a language from the other signals. Null or unknown
    declarations are ignored, and rows without an address are treated as a single host. Ties are
    broken alphabetically by language. Duplicate rows and null keys are preserved, and empty input
    gives an empty result. An output column overwrites a key column of the same name. In scripts
    without spaces, each character counts as a word.
    """
    languages = [*model.languages, UNDETERMINED]
    language_array = array_literal(languages, "array<string>")
    null_string = lit(None).cast("string")
    signals_df = docs.select(
        struct(*keys).alias("box"),
        extract_host(null_string if address is None else address).alias("host"),
        (null_string if declared is None else declared).alias("declared"),
        _text_likelihoods(docs, model).alias("likelihoods"),
    )
    likelihoods = coalesce("likelihoods", array_repeat(lit(1.0), len(languages)))
    doc_probs = _normalize_weights(
        _boost_language(
            likelihoods, language_array, col("declared"), trust.declared_odds
        )
    )
    has_words = col("likelihoods").isNotNull().alias("has_words")
    with limit_arrow_batch_size(docs):
        scored_df = materialize(
            signals_df.select("box", "host", has_words, doc_probs.alias("belief"))
        )

    soft_counts = transform("belief", lambda prob: prob * col("has_words").cast("int"))
    host_priors = _host_priors(
        scored_df.withColumn("texts", soft_counts), len(languages), trust.smoothing
    )
    prior = _smoothed_prior(col("texts"), soft_counts, col("prior"), trust.smoothing)
    prior_floor = trust.doubt / len(languages)
    joint = zip_with(
        "belief", prior, lambda b, p: b * ((1 - trust.doubt) * p + prior_floor)
    )
    posterior = _normalize_weights(
        _boost_language(
            joint, language_array, col("suffix_language"), trust.suffix_odds
        )
    )
    posterior_df = host_priors.attach(scored_df, ["host"]).withColumn(
        "posterior", posterior
    )

    confidence = array_max("posterior")
    language = language_array[array_position("posterior", confidence) - 1]
    accepted = (
        col("has_words") & (language != UNDETERMINED) & (confidence >= min_confidence)
    )
    return unnest_input_columns(
        posterior_df, language=language, confidence=confidence, accepted=accepted
    )


def _text_likelihoods(docs: DataFrame, model: TextModel) -> Column:
    """Return per-language ``text`` likelihoods scaled to a max of 1, or null if it has no words."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def compute_likelihoods(texts):
        chunks = []
        for block in text_blocks(texts):
            log_ratios, has_words = sum_weights(block, broadcast_weights.value)
            likelihoods = to_vectors(
                np.exp(log_ratios - log_ratios.max(axis=1, keepdims=True))
            )
            chunks.append(
                likelihoods.take(pa.array(np.arange(len(block)), mask=~has_words))
            )
        return pa.chunked_array(chunks, pa.list_(pa.float64())).combine_chunks()

    return arrow_udf(compute_likelihoods, "array<double>")("text")


def _host_priors(df: DataFrame, n_languages: int, smoothing: float) -> Lookup:
    """Map each ``host`` to its expected ``texts`` per language and a ``prior`` from other hosts."""
    doc_counts = array(*(F.sum(col("texts")[k]) for k in range(n_languages))).alias(
        "texts"
    )
    hosts_df = materialize(
        df.groupBy("host")
        .agg(doc_counts)
        .withColumns(
            {
                "domain": extract_domain("host"),
                "suffix": extract_tld("host"),
                "corpus": lit(0),
            }
        )
    )
    uniform_prior = array_repeat(lit(1 / n_languages), n_languages)
    level_df = hosts_df.groupBy("corpus").agg(doc_counts, uniform_prior.alias("prior"))
    join_keys = ["corpus"]
    for level_col in ("suffix", "domain", "host"):
        parent_lookup = Lookup.of(level_df.withColumnRenamed("texts", "texts_above"))
        children_df = parent_lookup.attach(
            hosts_df.groupBy(*join_keys, level_col).agg(doc_counts), join_keys
        )
        prior = _smoothed_prior(
            col("texts_above"), col("texts"), col("prior"), smoothing
        )
        join_keys = [*join_keys, level_col]
        level_df = children_df.select(*join_keys, "texts", prior.alias("prior"))
    language_by_tld = {
        tld: language for language, tlds in COUNTRY_SUFFIXES.items() for tld in tlds
    }
    tld_language = array_literal(language_by_tld, "map<string, string>")[col("suffix")]
    return Lookup.of(
        level_df.select("host", "texts", "prior", tld_language.alias("suffix_language"))
    )


def _smoothed_prior(
    group: Column, member: Column, prior: Column, smoothing: float
) -> Column:
    """Return the group's language distribution excluding ``member``, smoothed towards ``prior``."""
    other_counts = zip_with(
        group, member, lambda total, count: greatest(total - count, lit(0.0))
    )
    return _normalize_weights(
        zip_with(other_counts, prior, lambda count, prob: count + smoothing * prob)
    )


def _boost_language(
    weights: Column, languages: Column, target_language: Column, odds: float
) -> Column:
    def apply_boost(weight: Column, language: Column) -> Column:
        return when(language == target_language, weight * odds).otherwise(weight)

    return zip_with(weights, languages, apply_boost)


def _normalize_weights(weights: Column) -> Column:
    def divide_by_total(total: Column) -> Column:
        return transform(weights, lambda weight: weight / total)

    return aggregate(
        weights, lit(0.0), lambda acc, weight: acc + weight, divide_by_total
    )
