"""A word n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of a uniform distribution and the maximum-likelihood estimates
of every order. The mixture weights depend on the token's *bucket*: the counts of its contexts,
binned by powers of four. They are learned by expectation-maximisation (EM) on leave-one-out
counts, where each training document in turn is held out and predicted from the others.

No n-grams are pruned. The counts stay distributed; only the weights are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.arrays import (
    HashGroups,
    combine_hashes,
    sizes_to_offsets,
    get_row_indices,
    row_sums,
)
from stowline.llm.batches import Columns
from stowline.llm.blocks import Block, BlockAggregates, WordBlocks
from stowline.llm.words import windows
from stowline.sources.scratch import materialize, materialize_final_result

MAX_ORDER = 5

# Sentinel word hashes for the start-of-text padding and the end-of-text token.
_START, _END = 0, 1

_CLASS_BITS = 4
# Held-out tokens are aggregated by their estimates, quantised to half a bit on a log2 scale. The
# highest level represents an estimate of 0.
_LEVEL_BITS = 7
_ZERO_PROBABILITY_LEVEL = (1 << _LEVEL_BITS) - 1

_MAX_ITERATIONS = 200
_TOLERANCE = 1e-6

_SCORE_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class _CorpusStats(NamedTuple):
    """Training token count and vocabulary size (distinct tokens plus one for unknown words)."""

    tokens: int
    vocabulary: int


def score_documents(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Train a model on the rows where ``training`` is true, and score every row with it.

    Tokens are the words, after lower-casing A-Z, followed by an end token. Each output row has:

    - ``doc_id``, and ``held_out``: whether the row was excluded from training;
    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens`` (corpus total);
    - ``base_score``: the text's log10 probability under an add-one unigram baseline;
    - ``score``: its log10 probability under the model, and the per-token ``perplexity``.

    A null text is treated as empty and has only the end token. Texts are never truncated.
    Duplicate rows are each counted and scored, a null ``doc_id`` passes through, and a null
    ``training`` is treated as false. With no training rows, every word maps to the unknown token
    and both scores are 0. Other columns are ignored, and empty input gives an empty result.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 1 and {MAX_ORDER}")
    flagged_docs = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(training, F.lit(False)).alias("training"),
        "text",
    )
    scores = materialize_final_result(
        docs.sparkSession, lambda: _train_and_score(flagged_docs, order)
    )
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))


def fit_mixture_weights(estimates: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit the mixture weights that maximise the likelihood of held-out tokens, using EM.

    ``estimates`` has a row per component and a column per token group, and ``counts`` holds the
    size of each group. A pseudocount of one per component keeps every weight above 0.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_MAX_ITERATIONS):
        expected_counts = weights * (estimates @ (counts / (weights @ estimates))) + 1
        prev_weights = weights
        weights = expected_counts / expected_counts.sum()
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights


def _train_and_score(docs: DataFrame, order: int) -> DataFrame:
    blocks = WordBlocks(docs)
    ngram_counts = [
        blocks.tally(partial(_extract_ngrams, width)) for width in range(order, 0, -1)
    ][::-1]
    train_tokens = (
        blocks.documents()
        .filter("training")
        .agg(F.sum(F.col("n_words") + 1))
        .first()[0]
    )
    corpus = _CorpusStats(train_tokens or 0, ngram_counts[0].distinct + 1)

    def fit(histogram: pa.Table) -> pa.Table:
        return _fit_bucket(histogram.sort_by("levels"), corpus, order)

    bucket_weights = materialize(
        blocks.map(
            ngram_counts,
            partial(_count_held_out_tokens, corpus),
            "bucket long, levels long, n long",
        )
        .groupBy("bucket", "levels")
        .agg(F.sum("n").alias("n"))
        .groupBy("bucket")
        .applyInArrow(fit, "bucket long, weights array<double>")
    )
    return blocks.map(
        ngram_counts,
        partial(_score_block, corpus, dict(bucket_weights.collect())),
        _SCORE_SCHEMA,
    )


def _extract_ngrams(width: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token, with a count of 1 in training documents, else 0."""
    lengths = block.counts + 1
    tokens = np.insert(block.words, np.cumsum(block.counts), _END)
    padded = np.insert(
        tokens, np.repeat(sizes_to_offsets(lengths)[:-1], width - 1), _START
    )
    ngrams, _ = windows(padded, lengths + width - 1, width)
    return ngrams, np.repeat(block.column("training").astype(np.int64), lengths)


def _compute_estimates(
    counts: Sequence[np.ndarray], lengths: np.ndarray, train_tokens: np.ndarray | int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each token's bucket and its maximum-likelihood estimate for every order.

    Every n-gram that does not end a text is followed by a token, so a context's count equals that
    of the (n-1)-gram ending one token earlier. The start-of-text count equals the end token count.
    """
    offsets = sizes_to_offsets(lengths)
    end_token_counts = counts[0][offsets[1:] - 1]
    buckets = np.zeros(offsets[-1], np.int64)
    estimates = [counts[0] / np.maximum(train_tokens, 1)]
    for lower_order_counts, ngram_counts in pairwise(counts):
        context_counts = np.roll(lower_order_counts, 1)
        context_counts[offsets[:-1]] = end_token_counts
        frequency_classes = ((np.frexp(context_counts)[1] + 1) >> 1).clip(
            max=(1 << _CLASS_BITS) - 1
        )
        buckets = buckets << _CLASS_BITS | frequency_classes
        estimates.append(ngram_counts / context_counts.clip(min=1))
    return buckets, estimates


def _count_held_out_tokens(
    corpus: _CorpusStats, block: Block, *orders: BlockAggregates
) -> Columns:
    lengths = block.counts + 1
    doc_indices = get_row_indices(lengths).view(np.uint64)
    leave_one_out_counts = []
    for ngrams in orders:
        doc_ngram_groups = HashGroups(combine_hashes(ngrams.keys, doc_indices))
        leave_one_out_counts.append(
            ngrams.totals - doc_ngram_groups.spread(doc_ngram_groups.sizes)
        )
    is_training_doc = block.column("training")
    is_training_token = np.repeat(is_training_doc, lengths)
    lengths = lengths[is_training_doc]
    packed_keys, estimates = _compute_estimates(
        [counts[is_training_token] for counts in leave_one_out_counts],
        lengths,
        np.repeat(corpus.tokens - lengths, lengths),
    )
    for estimate in estimates:
        with np.errstate(divide="ignore"):
            levels = np.rint(-2 * np.log2(estimate, dtype=np.float32)).clip(
                max=_ZERO_PROBABILITY_LEVEL
            )
        packed_keys = packed_keys << _LEVEL_BITS | levels.astype(np.int64)
    packed_keys, counts = np.unique(packed_keys, return_counts=True)
    buckets, levels = np.divmod(packed_keys, 1 << _LEVEL_BITS * len(orders))
    return {"bucket": buckets, "levels": levels, "n": counts}


def _get_valid_component_mask(
    buckets: np.ndarray, corpus: _CorpusStats, order: int
) -> np.ndarray:
    """Return a per-bucket mask of components that are valid distributions (context was seen)."""
    frequency_classes = buckets[:, None] >> _CLASS_BITS * np.arange(order - 1)[::-1]
    low_order_mask = np.tile([True, corpus.tokens > 0], (len(buckets), 1))
    return np.hstack([low_order_mask, frequency_classes % (1 << _CLASS_BITS) > 0])


def _fit_bucket(histogram: pa.Table, corpus: _CorpusStats, order: int) -> pa.Table:
    bucket = histogram["bucket"].to_numpy()[:1]
    levels = (
        histogram["levels"].to_numpy() >> _LEVEL_BITS * np.arange(order)[::-1, None]
        & _ZERO_PROBABILITY_LEVEL
    )
    uniform = np.full(len(histogram), 1 / corpus.vocabulary)
    estimates = np.vstack(
        [uniform, np.where(levels == _ZERO_PROBABILITY_LEVEL, 0, 2 ** (-levels / 2))]
    )
    valid_mask = _get_valid_component_mask(bucket, corpus, order)[0]
    weights = np.zeros(order + 1)
    weights[valid_mask] = fit_mixture_weights(
        estimates[valid_mask], histogram["n"].to_numpy()
    )
    return pa.table({"bucket": bucket, "weights": [weights]})


def _score_block(
    corpus: _CorpusStats,
    bucket_weights: dict[int, list[float]],
    block: Block,
    *orders: BlockAggregates,
) -> Columns:
    lengths = block.counts + 1
    unigram_counts = orders[0].totals
    buckets, estimates = _compute_estimates(
        [ngrams.totals for ngrams in orders], lengths, corpus.tokens
    )
    valid_mask = _get_valid_component_mask(
        np.arange(1 << _CLASS_BITS * (len(orders) - 1)), corpus, len(orders)
    )
    weights = valid_mask / valid_mask.sum(axis=1, keepdims=True)
    for bucket, fitted_weights in bucket_weights.items():
        weights[bucket] = fitted_weights
    components = zip(weights.T, [1 / corpus.vocabulary, *estimates])
    interpolated_probs = sum(
        weight[buckets] * estimate for weight, estimate in components
    )
    add_one_probs = (unigram_counts + 1) / (corpus.tokens + corpus.vocabulary)
    return {
        "doc_id": block.docs["doc_id"],
        "held_out": ~block.column("training"),
        "n_tokens": lengths,
        "n_known": row_sums(unigram_counts > 0, lengths),
        "train_tokens": np.full(len(lengths), corpus.tokens),
        "base_score": row_sums(np.log10(add_one_probs), lengths),
        "score": row_sums(np.log10(interpolated_probs), lengths),
    }
