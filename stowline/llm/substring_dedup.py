"""Substring deduplication: remove text that already appears in an earlier document.

*Paragraphs* (the lines of a text) use fuzzy matching: MinHash LSH generates candidate pairs, exact
Jaccard similarity verifies them, and each connected component is kept only in its first document.

Paragraph similarity misses text that was pasted into the middle of a paragraph or spans several
short ones, so these *passages* are also deduplicated by exact word-sequence matching.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm import linking
from stowline.llm.arrays import sizes_to_offsets, concat_ranges
from stowline.llm.batches import LARGE_ROW_PARQUET_OPTIONS, Columns, arrow_schema
from stowline.llm.blocks import Block, BlockAggregates, WordBlocks
from stowline.llm.minhash import Banding
from stowline.llm.words import windows
from stowline.operators.joins import lookup_join
from stowline.sources.scratch import materialize, materialize_final_result

_WHITESPACE_PATTERN = re.compile(r"([ \t-\r]+)")

# A run is a span of consecutive words. The text hash distinguishes different rows with the same id.
_TEXT_KEY = ["doc_id", "text_hash"]
_RUN_SCHEMA = "doc_id long, text_hash long, first_word long, n_words long"
_PARAGRAPH_SCHEMA = f"{_RUN_SCHEMA}, {linking.SET_COLUMNS}, shingles array<long>"
_REMOVAL_SCHEMA = (
    "text string, removed array<struct<start: long, end: long>>, words_removed long"
)


@dataclass(frozen=True)
class DedupConfig:
    """Thresholds for duplicate detection.

    Paragraphs and passages must have at least ``min_words`` words. Paragraphs match if their sets
    of ``width``-word shingles have a Jaccard similarity of at least ``percent`` / 100. A pair at
    the threshold is detected with probability ``recall``; more similar pairs have higher recall.
    """

    min_words: int = 50
    width: int = 5
    percent: int = 80
    recall: float = 0.999

    def __post_init__(self) -> None:
        if not 1 <= self.width <= self.min_words or not 0 < self.percent <= 100:
            raise ValueError(
                "width must be between 1 and min_words, percent between 1 and 100"
            )

    @cached_property
    def banding(self) -> Banding:
        return Banding.tuned(self.percent / 100, self.recall)


def remove_duplicate_spans(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Remove spans from each row's ``text`` that also appear in a document with a lower ``doc_id``.

    Adds ``removed`` (the code point ranges removed from the original text) and ``words_removed``,
    overwriting input columns with those names. Other columns pass through. Matching ignores ASCII
    case and whitespace type. Repetition within a single document is kept.

    No rows are dropped. A text without duplicates, including a null or empty one, is unchanged; a
    fully duplicated text becomes empty. Long texts are never truncated. Rows that share a
    ``doc_id`` are not deduplicated against each other, and rows with a null ``doc_id`` are excluded
    from matching and returned unchanged. Empty input produces an empty result.
    """
    keyed_df = docs.selectExpr(
        "bigint(doc_id)", "xxhash64(text) AS text_hash", "struct(*) AS row"
    )
    texts_df = keyed_df.select(*_TEXT_KEY, "row.text").filter("doc_id IS NOT NULL")
    runs_df = materialize_final_result(
        docs.sparkSession, lambda: _find_duplicate_runs(texts_df, config)
    )
    result_type = pa.struct(arrow_schema(_REMOVAL_SCHEMA))

    @F.arrow_udf(_REMOVAL_SCHEMA)
    def remove_runs_udf(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = (
            _remove_runs(text.as_py(), text_runs)
            for text, text_runs in zip(texts, runs.to_pylist())
        )
        return pa.array(rows, result_type)

    affected_text = F.when(F.col("runs").isNotNull(), F.col("row.text"))
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField("removed", F.col("cut.removed"))
        .withField("words_removed", F.col("cut.words_removed"))
    )
    joined_df = lookup_join(keyed_df, runs_df, _TEXT_KEY).withColumn(
        "cut", remove_runs_udf(affected_text, "runs")
    )
    return joined_df.select(updated_row.alias("row")).select("row.*")


def _find_duplicate_runs(texts_df: DataFrame, config: DedupConfig) -> DataFrame:
    blocks = WordBlocks(texts_df)
    passages_df = materialize_final_result(
        texts_df.sparkSession, lambda: _find_duplicate_passages(blocks, config)
    )
    return (
        _find_duplicate_paragraphs(blocks, config)
        .unionByName(passages_df)
        .groupBy(*_TEXT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.array("first_word", "n_words"))).alias("runs")
        )
    )


def _find_duplicate_paragraphs(blocks: WordBlocks, config: DedupConfig) -> DataFrame:
    band_counts = blocks.tally(partial(_compute_band_keys, config))
    find_candidates = partial(
        _find_candidate_paragraphs, config, arrow_schema(_PARAGRAPH_SCHEMA).names
    )
    candidates_df = blocks.map([band_counts], find_candidates, _PARAGRAPH_SCHEMA)
    paragraphs_df = materialize(
        candidates_df.withColumn("item", F.monotonically_increasing_id()),
        options=LARGE_ROW_PARQUET_OPTIONS,
    )

    def verify_pairs(pairs_df: DataFrame) -> DataFrame:
        shingles_df = paragraphs_df.select("item", "shingles")
        with_src_df = lookup_join(
            pairs_df, shingles_df.toDF("src", "ours"), "src", "inner"
        )
        with_both_df = lookup_join(
            with_src_df, shingles_df.toDF("dst", "theirs"), "dst", "inner"
        )
        return with_both_df.filter("size(array_intersect(ours, theirs)) >= needed")

    return (
        paragraphs_df.join(
            linking.find_first_documents(paragraphs_df, verify_pairs, config.percent),
            "item",
        )
        .filter("doc_id > first_doc")
        .select(*_TEXT_KEY, "first_word", "n_words")
    )


def _extract_paragraph_shingles(
    config: DedupConfig, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    has_min_words = block.per_line >= config.min_words
    word_hashes = block.words[np.repeat(has_min_words, block.per_line)]
    return windows(word_hashes, block.per_line[has_min_words], config.width)


def _compute_band_keys(
    config: DedupConfig, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    keys = config.banding.keys(*_extract_paragraph_shingles(config, block)).ravel()
    return keys, np.ones(len(keys), np.int64)


def _find_candidate_paragraphs(
    config: DedupConfig, columns: list[str], block: Block, bands: BlockAggregates
) -> Columns:
    keys, bucket_sizes = (values.reshape(-1, config.banding.bands) for values in bands)
    candidate_indices = np.flatnonzero((bucket_sizes > 1).any(axis=1))
    shingles, counts = _extract_paragraph_shingles(config, block)
    offsets = sizes_to_offsets(counts)
    rows = []
    for i in candidate_indices:
        sorted_shingles = np.sort(shingles[offsets[i] : offsets[i + 1]].view(np.int64))
        unique_shingles = sorted_shingles[
            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        ]
        rows.append(
            linking.summarize_set(unique_shingles, unique_shingles)
            | {
                "buckets": keys[i][bucket_sizes[i] > 1].view(np.int64),
                "leading": config.banding.bands,
                "centrality": bucket_sizes[i].sum(),
                "shingles": unique_shingles,
            }
        )
    line_indices = np.flatnonzero(block.per_line >= config.min_words)[candidate_indices]
    runs = _locate_runs(
        block,
        sizes_to_offsets(block.per_line)[line_indices],
        block.per_line[line_indices],
    )
    return {
        name: [row[name] for row in rows] for name in columns if name not in runs
    } | runs


def _find_duplicate_passages(blocks: WordBlocks, config: DedupConfig) -> DataFrame:
    extract_doc_ids = partial(_extract_passage_doc_ids, config.min_words)
    first_doc_ids = blocks.tally(extract_doc_ids, np.minimum, waves=2)
    return blocks.map(
        [first_doc_ids],
        partial(_merge_duplicate_windows, config.min_words),
        _RUN_SCHEMA,
    )


def _extract_passage_doc_ids(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    passage_hashes, counts = windows(block.words, block.counts, width)
    return passage_hashes, np.repeat(block.column("doc_id"), counts)


def _merge_duplicate_windows(
    width: int, block: Block, first_doc_ids: BlockAggregates
) -> Columns:
    """Merge consecutive windows that appear in an earlier document into runs."""
    counts = (block.counts - width + 1).clip(min=0)
    is_duplicate = first_doc_ids.totals < np.repeat(block.column("doc_id"), counts)
    text_starts = sizes_to_offsets(block.counts)[:-1]
    starts = concat_ranges(text_starts, counts)[is_duplicate]
    run_boundaries = np.flatnonzero(
        (np.diff(starts, prepend=-2) > 1) | np.isin(starts, text_starts)
    )
    return _locate_runs(
        block,
        starts[run_boundaries],
        np.diff(run_boundaries, append=len(starts)) + width - 1,
    )


def _locate_runs(
    block: Block, starts: np.ndarray, lengths: np.ndarray
) -> dict[str, np.ndarray]:
    """Map block-relative word runs to document keys and document-relative offsets."""
    offsets = sizes_to_offsets(block.counts)
    doc_indices = np.searchsorted(offsets, starts, "right") - 1
    key_columns = {name: block.column(name)[doc_indices] for name in _TEXT_KEY}
    return key_columns | {
        "first_word": starts - offsets[doc_indices],
        "n_words": lengths,
    }


def _remove_runs(
    text: str | None, runs: list[list[int]] | None
) -> tuple[str | None, list, int]:
    """Remove sorted, possibly overlapping runs, keeping a newline if a run had or bordered one."""
    if runs is None:
        return None, [], 0
    merged_runs: list[list[int]] = []
    for start, length in runs:
        if merged_runs and start <= merged_runs[-1][1]:
            merged_runs[-1][1] = max(merged_runs[-1][1], start + length)
        else:
            merged_runs.append([start, start + length])
    # Pad both ends with a space so that there is a gap before each word and after the last one.
    boundaries = (
        np.cumsum(list(map(len, _WHITESPACE_PATTERN.split(f" {text} ")[:-1]))) - 1
    )
    gaps = boundaries.clip(0, len(text)).reshape(-1, 2)
    segments, position = [], 0
    for start, end in merged_runs:
        segments.append(text[position : gaps[start, 0]])
        position = gaps[end, 1]
        if start > 0 and end < len(gaps) - 1:
            segments.append("\n" if "\n" in text[gaps[start, 0] : position] else " ")
    removed_ranges = [(gaps[start, 1], gaps[end, 0]) for start, end in merged_runs]
    return (
        "".join([*segments, text[position:]]),
        removed_ranges,
        sum(end - start for start, end in merged_runs),
    )
