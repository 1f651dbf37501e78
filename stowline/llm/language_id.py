"""Language identification with unigram models that marginalise over all segmentations of a text.

Each language assigns a probability to every piece of a fixed, public vocabulary. The likelihood
of a text under a language is summed over all of its segmentations with the forward algorithm. The
probabilities are learned from labelled documents by expectation-maximisation (EM).

A background model represents all languages absent from training, so a text in an unknown script
gets a low score instead of being confidently assigned to the closest trained language.

Texts are lower-cased and each word is prefixed with a space. No piece spans two words, so the
likelihood factorises over words and each distinct word in a batch is scored only once. A run of
more than 1,024 bytes without whitespace is split into several words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.llm.arrays import iter_chunk_slices, row_sums
from stowline.llm.batches import CHUNK_BYTES, Columns, map_chunks, configure_workers
from stowline.llm.lattice import Lattice, Vocabulary
from stowline.llm.merge_dropout import get_piece_bytes
from stowline.llm.words import Words
from stowline.sources.scratch import materialize, short_lived_scratch

UNDETERMINED = "und"

# Caps the size of the broadcast model: 65 MB for a vocabulary of 32,000 pieces.
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly over all pieces.
_SMOOTHING = 0.01
# Background model weights: for pieces common to all trained languages, and for a uniform term.
_OTHER_COMMON, _OTHER_EVEN = 0.1, 0.05
_MAX_WORD_BYTES = 1024
# Size budget per lattice: bytes of distinct words times the number of languages.
_LATTICE_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageProfiles:
    """Trained unigram models, one per language.

    ``probabilities`` has a row per piece of ``vocabulary`` and a column per language. ``other`` is
    the equivalent column for the background model.
    """

    languages: list[str]
    vocabulary: Vocabulary
    probabilities: np.ndarray
    other: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return each text's natural log-likelihood per language, with the background model last."""
        models = np.column_stack([self.probabilities, self.other])
        words, word_indices, word_counts = _distinct_words(texts)
        word_log_probs = np.empty((models.shape[1], len(words)))
        for chunk in iter_chunk_slices(words, _LATTICE_BYTES // len(word_log_probs)):
            word_log_probs[:, chunk] = (
                Lattice(self.vocabulary, words[chunk]).log_likelihoods(models).T
            )
        return np.column_stack(
            [
                row_sums(log_probs[word_indices], word_counts)
                for log_probs in word_log_probs
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and its posterior probability, ``score``, for each text."""
        best_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
        is_scorable = has_letter.to_numpy(zero_copy_only=False)
        if self.languages and is_scorable.any():
            parts = [
                self.log_likelihoods(texts[chunk])
                for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
            ]
            log_probs = np.concatenate(parts)[is_scorable]
            odds = np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
            best_index[is_scorable] = log_probs[:, :-1].argmax(axis=1)
            score[is_scorable] = odds[:, :-1].max(axis=1) / odds.sum(axis=1)
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_index)
        return pa.StructArray.from_arrays(
            [labels, pa.array(score)], ["lang_pred", "score"]
        )


def fit(
    labelled: DataFrame, model_file: str, sample_size: int = 5000, iterations: int = 3
) -> LanguageProfiles:
    """Train language profiles on ``text`` and ``lang``, using a SentencePiece model's vocabulary.

    Languages with more than ``sample_size`` rows are downsampled to about that many, by a hash of
    ``doc_id``. Rows with a null ``lang`` or without words are ignored, and duplicate rows are each
    counted. With no usable training data, the profiles have no languages.
    """
    spark = labelled.sparkSession
    processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
    vocabulary = Vocabulary(get_piece_bytes(processor))
    vocab_size = len(vocabulary.pieces)
    broadcast_vocabulary = spark.sparkContext.broadcast(vocabulary)
    with short_lived_scratch(spark):
        sample = _sample_training_docs(labelled.filter("lang IS NOT NULL"), sample_size)
        count_per_language = partial(_apply_per_language, _count_words)
        partial_counts = map_chunks(
            sample, "text", count_per_language, "lang string, word binary, n long"
        )
        word_counts = materialize(
            partial_counts.groupBy("lang", "word").agg(F.sum("n").alias("n"))
        )
        words_per_language = dict(word_counts.groupBy("lang").sum("n").collect())
        languages = sorted(words_per_language)
        models = {
            language: np.full(vocab_size, 1 / vocab_size) for language in languages
        }
        for _ in range(iterations):
            models = _run_em_step(word_counts, broadcast_vocabulary, models)
    probabilities = np.array([models[language] for language in languages]).reshape(
        -1, vocab_size
    )
    background = _build_background_model(
        probabilities, min(words_per_language.values(), default=0)
    )
    return LanguageProfiles(languages, vocabulary, probabilities.T.copy(), background)


def prediction(
    spark: SparkSession, profiles: LanguageProfiles, text: str = "text"
) -> Column:
    """Return a struct column: the most likely language, ``lang_pred``, and its ``score``.

    ``score`` is the posterior probability under a uniform prior. Ties go to the first language by
    name, and texts are never truncated. A text that is null or has no letters gets ``und`` with
    score 0, as does every text if the profiles have no languages. A text made up mostly of pieces
    unseen in training still gets its most likely language, but with a low score.
    """
    configure_workers(spark)
    broadcast_profiles = spark.sparkContext.broadcast(profiles)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return broadcast_profiles.value.predict(texts)

    return predict(text)


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the two fields of :func:`prediction` to every row of ``docs``, including duplicates.

    Input columns with the same names are replaced; all others pass through, including nulls. Empty
    input gives an empty result.
    """
    predicted = prediction(docs.sparkSession, profiles)
    return docs.withColumns({name: predicted[name] for name in ("lang_pred", "score")})


def filter_identified(
    docs: DataFrame, profiles: LanguageProfiles, min_score: float = 0.9
) -> DataFrame:
    """Keep, unchanged, the rows whose language is identified with probability >= ``min_score``.

    Profiles without languages cannot score texts, so only texts with no letters are dropped.
    """
    if not profiles.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    score = prediction(docs.sparkSession, profiles)["score"]
    return docs.filter((score > 0) & (score >= min_score))


def _sample_training_docs(labelled: DataFrame, sample_size: int) -> DataFrame:
    counts = labelled.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The documents are labelled with more than {MAX_LANGUAGES} languages"
        )
    if counts:
        lang_row_count = F.create_map(
            *(F.lit(value) for pair in counts for value in pair)
        )[F.col("lang")]
        labelled = labelled.filter(
            F.pmod(F.xxhash64("doc_id"), lang_row_count) < sample_size
        )
    return labelled.select("lang", "text")


def _build_background_model(models: np.ndarray, min_word_count: int) -> np.ndarray:
    """Return weights that outscore each language on unseen pieces, but not on its own pieces.

    An unseen piece is weak evidence against a language with little training data, so the weights
    scale up as the training word count grows relative to the vocabulary size.
    """
    vocab_size = models.shape[1]
    scale = min_word_count / (min_word_count + vocab_size)
    return scale * (
        _OTHER_COMMON * models.min(axis=0, initial=1) + _OTHER_EVEN / vocab_size
    )


def _distinct_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, each occurrence's index into them, and the word count per text."""
    words, counts = Words(pc.utf8_lower(texts)).spellings(_MAX_WORD_BYTES)
    encoded = words.dictionary_encode()
    prefixed_words = pc.binary_join_element_wise(b"", encoded.dictionary, b" ")
    return prefixed_words, encoded.indices.to_numpy(), counts


def _apply_per_language(
    function: Callable[[pa.RecordBatch], Columns], batch: pa.RecordBatch
) -> Columns:
    """Apply ``function`` to each language's rows, and label the results with their ``lang``."""
    parts = []
    for language in batch["lang"].unique():
        part = pa.record_batch(
            function(batch.filter(pc.equal(batch["lang"], language)))
        )
        parts.append(part.append_column("lang", pa.repeat(language, len(part))))
    combined = pa.concat_batches(parts)
    return dict(zip(combined.column_names, combined.columns))


def _count_words(rows: pa.RecordBatch) -> Columns:
    words, word_indices, _ = _distinct_words(rows["text"])
    return {"word": words, "n": np.bincount(word_indices)}


def _run_em_step(
    word_counts: DataFrame,
    vocabulary: Broadcast[Vocabulary],
    models: dict[str, np.ndarray],
) -> dict[str, np.ndarray]:
    """Run one EM iteration, collecting an expected count per language and piece to the driver."""
    broadcast_models = word_counts.sparkSession.sparkContext.broadcast(models)

    def run_e_step(rows: pa.RecordBatch) -> Columns:
        model = broadcast_models.value[rows["lang"][0].as_py()]
        piece_counts = Lattice(vocabulary.value, rows["word"]).expected_counts(
            model, rows["n"].to_numpy()
        )
        return {
            "piece": np.flatnonzero(piece_counts),
            "uses": piece_counts[piece_counts > 0],
        }

    schema = "lang string, piece long, uses double"
    expected_counts = (
        map_chunks(
            word_counts,
            "word",
            partial(_apply_per_language, run_e_step),
            schema,
            _LATTICE_BYTES,
        )
        .groupBy("lang", "piece")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    updated_models = {}
    for language, prev_model in models.items():
        lang_counts = expected_counts.filter(pc.field("lang") == language)
        piece_counts = np.bincount(
            lang_counts["piece"].to_numpy(),
            lang_counts["uses"].to_numpy(),
            len(prev_model),
        )
        updated_models[language] = (
            1 - _SMOOTHING
        ) * piece_counts / piece_counts.sum() + _SMOOTHING / len(prev_model)
    return updated_models
