"""Queries that run each corpus operator with production settings on a table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm import (
    exact_dedup,
    html_extraction,
    jaccard_join,
    language_id,
    language_model,
    licenses,
    merge_dropout,
    packing,
    quality,
    substring_dedup,
)
from stowline.llm.inputs import (
    BYTE_PAIR_MODEL,
    END_OF_DOCUMENT,
    SENTENCEPIECE_MODEL,
    read_corpus_table,
    get_tokenizer_path,
)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that already occur in an earlier document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return substring_dedup.remove_duplicate_spans(docs).withColumn(
        "changed", F.col("words_removed") > 0
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over four-word shingles."""
    return jaccard_join.cluster_similar_documents(
        read_corpus_table(spark, data_dir), width=4, percent=85
    )


def dropout_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with 10% merge dropout and verify the round trip."""
    docs = read_corpus_table(spark, data_dir)
    encoded = merge_dropout.encode(
        docs, get_tokenizer_path(SENTENCEPIECE_MODEL), verify=True
    )
    return encoded.withColumn("n_tokens", F.array_size("ids").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of them to measure accuracy."""
    docs = read_corpus_table(spark, data_dir).withColumn(
        "held_out", _is_held_out(folds=4)
    )
    profiles = language_id.fit(
        docs.filter("NOT held_out"), get_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a corpus trigram model, holding out a seventh."""
    return language_model.score_documents(
        read_corpus_table(spark, data_dir), ~_is_held_out(folds=7)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir)
    pieces = packing.pack_documents(
        docs, get_tokenizer_path(BYTE_PAIR_MODEL), END_OF_DOCUMENT
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document's quality metrics against the thresholds for its language and source."""
    assessed = quality.assess_quality(read_corpus_table(spark, data_dir))
    return assessed.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and mark the document to keep from each group."""
    return exact_dedup.deduplicate(read_corpus_table(spark, data_dir))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document declares."""
    return licenses.detect_licenses(read_corpus_table(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights learned from pages labelled by their markup."""
    pages = read_corpus_table(spark, data_dir, "pages")
    labelled = html_extraction.label_from_markup(html_extraction.sample_pages(pages))
    extracted = html_extraction.extract(pages, html_extraction.learn_weights(labelled))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _is_held_out(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == 2
