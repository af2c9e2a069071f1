"""Toxicity scores from a convolutional classifier, with a threshold calibrated per language."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    greatest,
    least,
    lit,
    octet_length,
    rint,
    xxhash64,
)

from tastemill.functions.numbers import array_literal, hash_bucket
from tastemill.llm.frames import nest_input_columns, unnest_input_columns
from tastemill.llm.kernels.convnet import (
    ConvNet,
    TrainingConfig,
    sigmoid,
    train,
    word_features,
)
from tastemill.llm.kernels.languages import guess_languages
from tastemill.llm.kernels.words import Words, text_blocks
from tastemill.operators.joins import Lookup
from tastemill.sources.scratch import materialize

# One in this many labelled documents is held out of training, to leave data for calibration.
HOLDOUT_ONE_IN = 6

# Bin width and maximum absolute value of the logit histogram used for calibration.
_LOGIT_STEP, _LOGIT_RANGE = 1 / 16, 16.0

# Logits this close to a threshold count as partial errors, which centres the threshold in a gap.
_ERROR_SMOOTHING = 0.25

_PREDICTION_TYPE = pa.struct({"logit": pa.float64(), "language": pa.string()})


@dataclass(frozen=True)
class ToxicityModel:
    """A fixed-size network and the logit thresholds at which a text is classified as toxic."""

    net: ConvNet
    thresholds: Mapping[str, float]
    default_threshold: float


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 6000,
    max_bytes: int = 32 << 20,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the ``doc_id, text`` rows that ``labels_df`` marks as ``toxic`` (1) or not (0).

    The network is trained in one process on a sample of full texts, selected by a hash of the id.
    The sample is capped at ``max_examples`` texts and ``max_bytes``, half for each class. Spark
    then scores all other labelled texts, and each language gets the threshold that minimizes errors
    on them. Languages with few examples stay close to the global threshold.

    Null labels, null ids and texts without words are ignored. Duplicate labels resolve to the
    maximum. With only one class, every text with words is assigned that class; with no labels, no
    text is classified as toxic.
    """
    valid_labels_df = labels_df.select(
        "doc_id", col("toxic").cast("int").alias("label")
    ).dropna()
    valid_labels_df = (
        valid_labels_df.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sample = _sample_training_data(
        docs_df, valid_labels_df, max_examples // 2, max_bytes // 2
    )
    net = train(*_featurize_sample(sample), training)

    spark = docs_df.sparkSession
    training_ids_df = broadcast(spark.createDataFrame(sample.select(["doc_id"])))
    holdout_lookup = Lookup.of(valid_labels_df.join(training_ids_df, "doc_id", "anti"))
    logit = least(greatest("reading.logit", lit(-_LOGIT_RANGE)), lit(_LOGIT_RANGE))
    logit = (rint(logit / _LOGIT_STEP) * _LOGIT_STEP).alias("logit")
    histogram = (
        holdout_lookup.attach(docs_df.select("doc_id", "text"), ["doc_id"])
        .select("label", _predict_logit_and_language(spark, net).alias("reading"))
        .groupBy("reading.language", "label", logit)
        .count()
        .toArrow()
        .to_pandas()
    )
    global_threshold = _select_threshold(histogram, 0.0)
    thresholds = {
        lang: _select_threshold(group, global_threshold)
        for lang, group in histogram.groupby("language")
    }
    return ToxicityModel(net, thresholds, global_threshold)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 for each full ``text``, and a ``toxic`` flag for scores >= 0.5.

    The score is shifted so that 0.5 corresponds to the threshold for the text's language. The
    language is detected from function words, so the score depends only on the text. A null text, or
    one without letters, scores 0. Returns one row per input row, without a shuffle.
    """
    predictions_df = nest_input_columns(
        docs_df, reading=_predict_logit_and_language(docs_df.sparkSession, model.net)
    )
    language_threshold = array_literal(dict(model.thresholds), "map<string, double>")[
        col("reading.language")
    ]
    threshold = coalesce(language_threshold, lit(model.default_threshold))
    score = 1 / (1 + exp(threshold - col("reading.logit")))
    return unnest_input_columns(predictions_df, score=score, toxic=score >= 0.5)


def _sample_training_data(
    docs_df: DataFrame, labels_df: DataFrame, rows_per_class: int, bytes_per_class: int
) -> pa.Table:
    """Sample ``doc_id, label, text`` within the per-class row and byte limits, sorted by id."""
    eligible_df = labels_df.where(
        hash_bucket(HOLDOUT_ONE_IN, "doc_id", lit("reserve")) != 0
    )
    hash_order = [xxhash64("doc_id"), "doc_id"]
    non_toxic_df, toxic_df = (
        eligible_df.where(col("label") == label)
        .orderBy(*hash_order)
        .limit(rows_per_class)
        for label in (0, 1)
    )
    texts_df = materialize(
        docs_df.select("doc_id", "text")
        .join(broadcast(non_toxic_df.union(toxic_df)), "doc_id")
        .where(octet_length("text") <= bytes_per_class)
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )
    # Each label's running total is computed in a single task, so shuffle only the sizes.
    sizes_df = texts_df.select("doc_id", "label", octet_length("text").alias("size"))
    running_size = F.sum("size").over(Window.partitionBy("label").orderBy(*hash_order))
    within_limit_df = sizes_df.withColumn("so_far", running_size).where(
        col("so_far") <= bytes_per_class
    )
    return (
        texts_df.join(broadcast(within_limit_df), "doc_id", "semi")
        .toArrow()
        .sort_by("doc_id")
    )


def _featurize_sample(sample: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Return word features and labels for the sampled texts, skipping texts without words."""
    doc_features = []
    for block in text_blocks(sample["text"]):
        words = Words.of_letters(block)
        doc_features += np.hsplit(
            word_features(words).astype(np.int32), words.firsts[1:-1]
        )
    nonempty_indices = [i for i, features in enumerate(doc_features) if features.size]
    return [doc_features[i] for i in nonempty_indices], sample["label"].to_numpy()[
        nonempty_indices
    ]


def _predict_logit_and_language(spark: SparkSession, net: ConvNet) -> Column:
    """Predict the logit for ``text`` and detect the language used to select its threshold."""
    weights = spark.sparkContext.broadcast(vars(net))

    def predict(texts):
        network, blocks = ConvNet(**weights.value), []
        for block in text_blocks(texts):
            words = Words.of_letters(block)
            columns = [
                network.logits(word_features(words), words.counts),
                guess_languages(words),
            ]
            blocks.append(pa.StructArray.from_arrays(columns, type=_PREDICTION_TYPE))
        return pa.chunked_array(blocks, _PREDICTION_TYPE).combine_chunks()

    return arrow_udf(predict, "logit double, language string")("text")


def _select_threshold(histogram: pd.DataFrame, centre: float) -> float:
    """Return the threshold minimizing smoothed error count plus squared distance from ``centre``."""
    candidates = np.arange(-_LOGIT_RANGE, _LOGIT_RANGE, _LOGIT_STEP)
    logits, labels, counts = (
        histogram[name].to_numpy() for name in ("logit", "label", "count")
    )
    error_margins = (candidates[:, None] - logits) * (2 * labels - 1)
    cost = (
        sigmoid(error_margins / _ERROR_SMOOTHING) @ counts + (candidates - centre) ** 2
    )
    return float(candidates[cost.argmin()])
