"""Locate tokenizer files and broadcast them to executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from tastemill.llm.kernels.tokens import splits_at_word_boundaries


def tokenizer_file(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a local ``tokenizers`` JSON file, whose size is determined by its vocabulary."""
    definition = Path(path).read_text(encoding="utf-8")
    splits_by_word = splits_at_word_boundaries(definition)
    return spark.sparkContext.broadcast(
        {"definition": definition, "by_words": splits_by_word}
    )
