"""Tests for the interpolated n-gram language model against an in-memory reference model."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stowline.llm import queries
from stowline.llm.language_model import fit_mixture_weights, score_documents
from tests.llm.support import documents, lowered_words, make_numbered_text
from tests.support import collect_by_key, records, collect_tuples

END = " end"


def extract_trigrams(text):
    tokens = [" start", " start", *lowered_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def count_ngrams(texts):
    """Count n-grams and their contexts; context counts are keyed by ``(*context, None)``."""
    ngrams = [
        trigram[offset:]
        for text in texts
        for trigram in extract_trigrams(text)
        for offset in range(3)
    ]
    return Counter(ngrams) + Counter((*ngram[:-1], None) for ngram in ngrams)


def get_interpolation_components(trigram, counts, vocab_size):
    """Return a trigram's bucket and its probability estimates, skipping unseen contexts."""
    count_pairs = [
        (counts[trigram[offset:]], counts[(*trigram[offset:-1], None)])
        for offset in (2, 1, 0)
    ]
    bucket = tuple(
        (context_count.bit_length() + 1) // 2 for _, context_count in count_pairs[1:]
    )
    return bucket, [
        1 / vocab_size,
        *(
            count / context_count
            for count, context_count in count_pairs
            if context_count
        ),
    ]


def compute_reference_scores(training_texts, texts):
    counts = count_ngrams(training_texts)
    vocab_size = (
        len(
            {
                trigram[2]
                for text in training_texts
                for trigram in extract_trigrams(text)
            }
        )
        + 1
    )
    estimates_by_bucket = defaultdict(list)
    for text in training_texts:
        leave_one_out_counts = counts - count_ngrams([text])
        for trigram in extract_trigrams(text):
            bucket, estimates = get_interpolation_components(
                trigram, leave_one_out_counts, vocab_size
            )
            estimates_by_bucket[bucket].append(estimates)
    weights = {
        bucket: fit_mixture_weights(np.array(rows).T, np.ones(len(rows)))
        for bucket, rows in estimates_by_bucket.items()
    }

    def log_probability(trigram):
        bucket, estimates = get_interpolation_components(trigram, counts, vocab_size)
        return math.log10(np.average(estimates, weights=weights.get(bucket)))

    return {
        doc_id: sum(map(log_probability, extract_trigrams(text)))
        for doc_id, text in texts.items()
    }


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_texts(
    spark, data_dir, texts
):
    rows = collect_by_key(queries.trigram_scores(spark, data_dir), "doc_id")
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    tokens = {doc_id: [*lowered_words(text), END] for doc_id, text in texts.items()}
    counts = Counter(
        token for doc_id in texts.keys() - held_out for token in tokens[doc_id]
    )
    total = counts.total()
    assert rows.keys() == texts.keys()
    for doc_id, row in rows.items():
        token_counts = [counts[token] for token in tokens[doc_id]]
        assert (row["held_out"], row["train_tokens"]) == (doc_id in held_out, total)
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        unigram_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1))
            for count in token_counts
        )
        assert row["base_score"] == pytest.approx(unigram_score)
    assert (
        sum(rows[doc_id]["score"] - rows[doc_id]["base_score"] for doc_id in held_out)
        > 0
    )


def test_scores_match_reference_deleted_interpolation(spark):
    rng = Random(5)
    phrases = [" ".join(rng.choices("abcdefghijklmnop", k=3)) for _ in range(25)]
    texts = {
        doc_id: " ".join(rng.choices(phrases, k=rng.randrange(12)))
        for doc_id in range(80)
    }
    expected = compute_reference_scores(
        [text for doc_id, text in texts.items() if doc_id < 70], texts
    )
    result = score_documents(
        documents(spark, texts).repartition(3), F.col("doc_id") < 70
    )
    assert collect_by_key(result, "doc_id", "score") == pytest.approx(
        expected, rel=0.03
    )


def test_fit_mixture_weights_recovers_known_mixture():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.2, 0.7]])
    counts = 1e6 * (0.25 * components[0] + 0.75 * components[1])
    assert fit_mixture_weights(components, counts) == pytest.approx(
        [0.25, 0.75], abs=1e-3
    )


def test_handles_edge_cases_without_leaking_held_out_rows(spark):
    training_rows = [(1, "A b"), (1, "A b"), (2, None), (3, "")]
    held_out_rows = [(None, "a new"), (9, make_numbered_text("w", 150_000))]
    training_result, combined_result = (
        records(
            score_documents(
                documents(spark, rows, clashing=True), F.col("doc_id") < 5, 2
            )
        )
        for rows in (training_rows, training_rows + held_out_rows)
    )
    assert Counter(
        collect_tuples(
            combined_result, "doc_id", "held_out", "n_tokens", "n_known", "train_tokens"
        )
    ) == {
        (1, False, 3, 3, 8): 2,
        (2, False, 1, 1, 8): 1,
        (3, False, 1, 1, 8): 1,
        (None, True, 3, 2, 8): 1,
        (9, True, 150_001, 1, 8): 1,
    }
    assert all(-math.inf < row["score"] < 0 for row in combined_result)
    assert collect_tuples(training_result) == collect_tuples(
        row for row in combined_result if not row["held_out"]
    )


def test_handles_empty_training_set(spark):
    result = score_documents(documents(spark, {1: "a b"}), F.lit(False), order=1)
    assert collect_tuples(result, "train_tokens", "base_score", "score") == [(0, 0, 0)]
    assert score_documents(documents(spark), F.lit(True)).isEmpty()
