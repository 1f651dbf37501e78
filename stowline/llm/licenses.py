"""Licence detection by sentence matching (German, Manabe and Inoue, 2010).

Each text is split into sentences, which are normalised and mapped to the id of a known licence
sentence or to an unmatched placeholder. Rules are then matched, in order, against that sequence.
A passing mention of a licence, or its sentences in the wrong order, does not match.

A line break may end a notice or merely wrap it, so the text is split both ways. All logic is
row-level Spark SQL expressions: there is no shuffle, and no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.llm.license_catalog import KEYWORDS, RULES, SENTENCES, LicenseRule

# Sentence boundaries: punctuation followed by whitespace (except in "v. 2.0"), a line without
# words, or the comma before the version clause in a GNU notice.
_SENTENCE_END = (
    r"""[.!?:;](?<!\bv\.)["')\]]*\s|\n[^\p{L}\p{N}\n]*\n|,(?=\W{1,9}either\W+version)"""
)
_UNMATCHED_SENTENCE_ID = "?"

_SPDX_TAG = "spdx-license-identifier:"
# Matches a licence name and its trailing operator, directly after the tag or the previous match.
_SPDX_OPERAND = rf"({_SPDX_TAG}|\G(?!\A))[ (]*([\w.+-]+)[ )]+(?:or|and|with) "


def detect_licenses(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
    max_gap: int = 2,
) -> DataFrame:
    """Return ``(doc_id, license, category, licenses, sentence_ids)`` for each row of ``docs``.

    ``licenses`` lists all matches in the order of ``rules``; ``license`` and ``category`` come
    from the first match, or are null. ``sentence_ids`` lists the known sentences found, as
    evidence. Up to ``max_gap`` unmatched sentences may separate consecutive sentences of a rule.
    Only texts containing one of the ``keywords`` are split into sentences, so each rule needs a
    sentence that contains one; empty ``keywords`` disables this prefilter. An SPDX expression such
    as "MIT OR Apache-2.0" matches every licence it names.

    A null or empty text has no licence. Texts are never truncated. Duplicate rows get the same
    result, and a null ``doc_id`` passes through. Other columns are ignored, and empty input gives
    an empty result.
    """
    text = F.col("text")
    expanded_text = _expand_spdx_expressions(text)
    segmentations = F.array(
        *(
            F.split(expanded_text, delimiter)
            for delimiter in (_SENTENCE_END, _SENTENCE_END + r"|\n")
        )
    )
    id_sequences = F.transform(
        segmentations, lambda segmentation: _identify_sentences(segmentation, sentences)
    )
    passes_prefilter = reduce(or_, map(text.contains, keywords), F.lit(not keywords))
    parsed_docs = docs.select("doc_id", F.lower("text").alias("text")).select(
        "doc_id",
        F.when(passes_prefilter, id_sequences).otherwise(F.array()).alias("readings"),
    )
    encoded_docs = parsed_docs.selectExpr(
        "doc_id",
        "concat_ws('|', transform(readings, ids -> concat_ws(' ', '', ids, ''))) AS ids",
        f"array_remove(array_distinct(flatten(readings)), '{_UNMATCHED_SENTENCE_ID}') AS sentence_ids",
    )
    matches = F.array_compact(F.array(*(_match_rule(rule, max_gap) for rule in rules)))
    distinct_matches = F.when(
        F.size("sentence_ids") > 0, F.array_distinct(matches)
    ).otherwise(F.array())
    return encoded_docs.withColumn("found", distinct_matches).selectExpr(
        "doc_id",
        "get(found, 0).license AS license",
        "get(found, 0).category AS category",
        "found.license AS licenses",
        "sentence_ids",
    )


def _expand_spdx_expressions(text: Column) -> Column:
    """Expand an SPDX expression into one tag line per licence, so each is matched separately."""
    expanded = F.regexp_replace(text, _SPDX_OPERAND, f"$1 $2\n{_SPDX_TAG} ")
    return F.when(text.contains(_SPDX_TAG), expanded).otherwise(text)


def _identify_sentences(segmentation: Column, sentences: Mapping[str, str]) -> Column:
    """Map each sentence to its id, skipping those without letters, such as the list marker "1."."""
    combined_pattern = "|".join(sentences.values())

    def normalise(sentence: Column) -> Column:
        cleaned = F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))
        return F.replace(cleaned, F.lit("licence"), F.lit("license"))

    def get_sentence_id(sentence: Column) -> Column:
        case_expr = F.when(
            ~sentence.rlike(f"^(?:{combined_pattern})$"), _UNMATCHED_SENTENCE_ID
        )
        for sentence_id, pattern in sentences.items():
            case_expr = case_expr.when(sentence.rlike(f"^(?:{pattern})$"), sentence_id)
        return case_expr

    sentences_with_letters = F.filter(
        segmentation, lambda sentence: sentence.rlike(r"\p{L}")
    )
    return F.transform(F.transform(sentences_with_letters, normalise), get_sentence_id)


def _match_rule(rule: LicenseRule, max_gap: int) -> Column:
    gap_pattern = f" (?:{re.escape(_UNMATCHED_SENTENCE_ID)} ){{0,{max_gap}}}"
    license_struct = F.struct(
        F.lit(rule.license).alias("license"), F.lit(rule.category).alias("category")
    )
    return F.when(
        F.col("ids").rlike(f" {gap_pattern.join(map(re.escape, rule.sentences))} "),
        license_struct,
    )
