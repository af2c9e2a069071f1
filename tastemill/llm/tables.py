"""The corpus tables, each a Parquet file or directory named ``<table>.parquet``.

documents   doc_id, text, lang, source
labels      doc_id, toxic (0 or 1)
benchmark   item_id, text
pages       page_id, url, html
embeddings  vec_id, embedding (an array of floats)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
