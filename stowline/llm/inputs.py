"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stowline.sources.tables import repartition_small_file, get_table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_MODEL = "byte_bpe_50k.json"
# The token id appended after each document in a training sequence.
END_OF_DOCUMENT = 1


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents`` or ``pages`` table from ``data_dir``."""
    path = get_table_path(data_dir, name)
    return repartition_small_file(spark.read.parquet(path), path)


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    The file doesn't need to be available on executors.
    """
    return str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name)
