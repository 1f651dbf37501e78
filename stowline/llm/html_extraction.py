"""Extract a page's main text by maximum subsequence segmentation (Pasternack and Roth, 2009).

Prose words score above zero and tags below, based on the log odds of each token kind occurring
inside the main text of labelled pages. Articles consist of many words and few, low-cost tags, so
the article is the contiguous run of tokens with the highest sum, which is found in a single pass.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.llm.batches import Columns, map_chunks
from stowline.llm.html_tokens import (
    BLOCK_TAGS,
    FURNITURE,
    INLINE_TAGS,
    LINK,
    PROSE,
    Token,
    tokens,
)
from stowline.sources.scratch import materialize, short_lived_scratch

Weights = Mapping[str, float]

_MIN_WORD_SCORE = 0.5
_MIN_TAG_COST = 0.01
# Words in the same block aren't independent, so their log odds may need to be scaled down.
_WORD_SCALES = (1, 1 / 2, 1 / 4, 1 / 8, 1 / 16)

# Tags expected in body text. They get a low cost even if no labelled page contains them.
_TEXT_TAGS = INLINE_TAGS | frozenset("p br h1 h2 h3 h4 h5 h6 blockquote pre".split())
_TAGS = [
    prefix + name
    for name in sorted(BLOCK_TAGS | INLINE_TAGS | {"other"})
    for prefix in ("", "/")
]
# Prior pseudocounts (inside, outside the main text) for expected tags and for all other tags.
_EXPECTED, _UNEXPECTED = (1.0, 1.0), (0.1, 1.0)


class _Block(NamedTuple):
    text: str
    first: int
    end: int


def sample_pages(pages: DataFrame, size: int = 5000) -> DataFrame:
    """Sample about ``size`` training pages by ``page_id`` hash, or all if there are fewer."""
    return pages.filter(
        F.pmod(F.xxhash64("page_id"), F.lit(max(pages.count(), 1))) < size
    )


def label_from_markup(pages: DataFrame) -> DataFrame:
    """Return ``(html, text)`` for pages that mark up their main content, e.g. with ``<article>``.

    These can replace hand-labelled pages when learning weights for pages without such markup.
    """

    def extract_marked_text(page: str | None) -> str:
        marked_tokens = [
            token for token in tokens(page or "") if token.in_main or not token.text
        ]
        return "\n".join(block.text for block in _iter_blocks(marked_tokens))

    def label_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "html": batch["html"],
            "text": list(map(extract_marked_text, batch["html"].to_pylist())),
        }

    labelled_df = map_chunks(
        pages.select("html"), "html", label_batch, "html string, text string"
    )
    return labelled_df.filter("text <> ''")


def learn_weights(labelled_df: DataFrame) -> Weights:
    """Learn a weight for each token kind from pages' ``html`` and their main ``text``.

    A page's main region runs from the first to the last block that matches a line of its text.
    Pages with no matching block are skipped. With no training pages, a word scores 0.5 and a tag
    that isn't expected in body text costs about as much as five words.
    """
    with short_lived_scratch(labelled_df.sparkSession):
        training_df = materialize(labelled_df.select("html", "text"))
        log_odds = _compute_log_odds(_count_tokens(training_df))
        return _select_best_weights(
            training_df,
            [_scale_word_weights(log_odds, scale) for scale in _WORD_SCALES],
        )


def extract(pages: DataFrame, weights: Weights) -> DataFrame:
    """Return ``(page_id, url, text)`` for each row of ``pages``, using :func:`main_text`.

    Null or empty ``html`` gives an empty text, and pages of any length and depth are fully parsed.
    Duplicate rows get the same text, and a null ``page_id`` or ``url`` passes through. Other
    columns are ignored, and empty input gives an empty result.
    """

    def extract_batch(batch: pa.RecordBatch) -> Columns:
        texts = [main_text(page or "", weights) for page in batch["html"].to_pylist()]
        return {"page_id": batch["page_id"], "url": batch["url"], "text": texts}

    input_df = pages.selectExpr("bigint(page_id)", "url", "html")
    return map_chunks(
        input_df, "html", extract_batch, "page_id long, url string, text string"
    )


def main_text(page: str, weights: Weights) -> str:
    """Return the full text of every block that overlaps the best region, one block per line.

    Whitespace is collapsed. Boilerplate inside the region, such as an ad between two paragraphs,
    is excluded.
    """
    page_tokens = tokens(page)
    start, end = _find_token_region(page_tokens, weights)
    return "\n".join(
        text
        for text, block_start, block_end in _iter_blocks(page_tokens)
        if block_start < end and start < block_end
    )


def find_best_region(scores: Iterable[float]) -> tuple[int, int]:
    """Return the half-open range with the maximum sum, using Kadane's algorithm.

    Ties go to the earliest range. The range is empty if no score is positive.
    """
    best_sum, best_region = 0.0, (0, 0)
    running_sum, start = 0.0, 0
    for end, score in enumerate(scores, 1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, end
        elif running_sum > best_sum:
            best_sum, best_region = running_sum, (start, end)
    return best_region


def _find_token_region(
    page_tokens: Sequence[Token], weights: Weights
) -> tuple[int, int]:
    return find_best_region(
        weights[_get_token_kind(token)] * _size(token) for token in page_tokens
    )


def _get_token_kind(token: Token) -> str:
    """Return the key used to look up the token's weight.

    Tags and links in marked-up main content have separate weights, as a list there isn't a menu.
    """
    use_main_weight = token.in_main and token.kind not in (PROSE, FURNITURE)
    return f"main {token.kind}" if use_main_weight else token.kind


def _size(token: Token) -> int:
    return len(token.text.split()) if token.text else 1


def _iter_blocks(page_tokens: Sequence[Token]) -> Iterator[_Block]:
    text_indices: list[int] = []
    for i, token in enumerate([*page_tokens, Token("/body", "", False)]):
        if token.text and token.kind != FURNITURE:
            text_indices.append(i)
        elif text_indices and token.kind.removeprefix("/") in BLOCK_TAGS:
            if words := "".join(page_tokens[j].text for j in text_indices).split():
                yield _Block(" ".join(words), text_indices[0], text_indices[-1] + 1)
            text_indices = []


def _iter_main_regions(batch: pa.RecordBatch) -> Iterator[tuple[list[Token], range]]:
    for page, text in zip(batch["html"].to_pylist(), batch["text"].to_pylist()):
        page_tokens = tokens(page or "")
        lines = {" ".join(line.split()) for line in (text or "").split("\n")}
        if main_blocks := [
            block for block in _iter_blocks(page_tokens) if block.text in lines
        ]:
            yield page_tokens, range(main_blocks[0].first, main_blocks[-1].end)


def _count_tokens(labelled_df: DataFrame) -> Counter[tuple[str, bool]]:
    """Count the occurrences of each token kind inside and outside the main regions."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        counts: Counter[tuple[str, bool]] = Counter()
        for page_tokens, region in _iter_main_regions(batch):
            for i, token in enumerate(page_tokens):
                counts[_get_token_kind(token), i in region] += _size(token)
        return {
            "kind": [kind for kind, _ in counts],
            "inside": [inside for _, inside in counts],
            "n": list(counts.values()),
        }

    counts_df = map_chunks(
        labelled_df, "html", count_batch, "kind string, inside boolean, n long"
    )
    totals = counts_df.groupBy("kind", "inside").sum("n").collect()
    return Counter({(kind, inside): n for kind, inside, n in totals})


def _select_best_weights(
    labelled_df: DataFrame, candidates: Sequence[Weights]
) -> Weights:
    """Return the candidate that misclassifies the fewest words. Ties go to the first."""

    def count_errors(batch: pa.RecordBatch) -> Columns:
        errors = [0] * len(candidates)
        for page_tokens, region in _iter_main_regions(batch):
            for candidate_index, weights in enumerate(candidates):
                misclassified = (
                    page_tokens[i]
                    for i in set(region)
                    ^ set(range(*_find_token_region(page_tokens, weights)))
                )
                errors[candidate_index] += sum(
                    _size(token)
                    for token in misclassified
                    if token.kind in (PROSE, LINK)
                )
        return {"number": range(len(candidates)), "errors": errors}

    errors_df = map_chunks(
        labelled_df, "html", count_errors, "number long, errors long"
    )
    totals_df = errors_df.groupBy("number").agg(F.sum("errors").alias("errors"))
    return candidates[
        min(totals_df.select("errors", "number").collect(), default=(0, 0))[1]
    ]


def _scale_word_weights(weights: Weights, scale: float) -> Weights:
    return {
        **weights,
        **{kind: scale * weights[kind] for kind in (PROSE, LINK, f"main {LINK}")},
    }


def _compute_log_odds(counts: Counter[tuple[str, bool]]) -> Weights:
    """Compute the log odds of being in the main region, clamped so prose > 0 and tags < 0.

    Boilerplate words count against the prose odds, since other pages don't mark their boilerplate.
    Detected boilerplate is never part of the extracted text and scores 0.
    """

    def log_odds(kind: str, prior: tuple[float, float]) -> float:
        return math.log(
            (counts[kind, True] + prior[0]) / (counts[kind, False] + prior[1])
        )

    word_score = max(
        log_odds(PROSE, (1, 1 + counts[FURNITURE, False])), _MIN_WORD_SCORE
    )
    weights = {PROSE: word_score, FURNITURE: 0.0}
    for prefix in ("", "main "):
        weights[prefix + LINK] = min(log_odds(prefix + LINK, _EXPECTED), word_score)
        for tag in _TAGS:
            prior = (
                _EXPECTED
                if prefix or tag.removeprefix("/") in _TEXT_TAGS
                else _UNEXPECTED
            )
            weights[prefix + tag] = min(log_odds(prefix + tag, prior), -_MIN_TAG_COST)
    return weights
