"""Turn raw documents into packed training data: ``python corpus_pipeline.py DATA OUTPUT``.

Each stage reads the full output of the previous one and is written as Parquet to the shared
checkpoint directory before the next starts, so losing an executor only recomputes part of a stage.

Every stage except the last returns the ``documents`` columns and drops any others. Null ``lang``,
``source`` and ``n_chars`` values pass through, texts are never truncated on read, and empty input
produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm import (
    exact_dedup,
    jaccard_join,
    language_id,
    packing,
    substring_dedup,
)
from stowline.llm.inputs import (
    BYTE_PAIR_MODEL,
    DOCUMENT_COLUMNS,
    END_OF_DOCUMENT,
    SENTENCEPIECE_MODEL,
    read_corpus_table,
    get_tokenizer_path,
)
from stowline.session import build_session
from stowline.sources.scratch import materialize_final_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit language profiles on ``lang`` and drop documents that don't clearly match one.

    Null texts and texts with no letters are dropped. Duplicate rows are kept or dropped together.
    """
    profiles = language_id.fit(docs, get_tokenizer_path(SENTENCEPIECE_MODEL))
    return language_id.filter_identified(docs.select(*DOCUMENT_COLUMNS), profiles)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the highest id.

    Null text is treated as empty. Rows with a null id are dropped.
    """
    return exact_dedup.drop_exact_duplicates(docs.select(*DOCUMENT_COLUMNS))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the rows with the lowest id in each cluster.

    Documents are linked at 80% Jaccard similarity of their five-word shingles. Texts with no words
    match nothing and are kept. Rows with a null id are dropped.
    """
    return jaccard_join.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove spans that also occur in a lower-id document, and drop documents this leaves empty.

    ``n_chars`` is recomputed for modified texts. All other rows are unchanged.
    """
    deduped_df = substring_dedup.remove_duplicate_spans(docs.select(*DOCUMENT_COLUMNS))
    return (
        deduped_df.filter("words_removed = 0 OR text <> ''")
        .withColumn("n_chars", F.expr("if(words_removed = 0, n_chars, length(text))"))
        .select(*DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize every row into segments of token ids, each with a sequence position and checksum."""
    segments_df = packing.pack_documents(
        docs, get_tokenizer_path(BYTE_PAIR_MODEL), END_OF_DOCUMENT
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``data_dir``."""
    df = read_corpus_table(spark, data_dir)
    for _, stage in STAGES:
        df = materialize_final_result(spark, partial(stage, spark, df, data_dir))
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args()
    segments_df = run(build_session("corpus"), args.data)
    packing.assemble_sequences(segments_df, pad_id=END_OF_DOCUMENT).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
