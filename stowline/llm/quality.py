"""Quality rules with thresholds derived from the corpus, per language and source.

Typical word lengths and symbol ratios differ between German and English, or between a forum and a
code site. Each *signal* is therefore summarised per group in a mergeable quantile sketch (KLL),
and a document fails a rule only if it is an outlier within its group. Unlike a fixed percentile
cutoff, this removes nothing from a group in which all documents are fine.

Everything here is a Spark SQL expression; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stowline.functions.binding import bind_sql
from stowline.operators.joins import lookup_join
from stowline.sources.scratch import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# A sketch is exact up to this many values. Beyond that, its rank error is below 0.1%.
_SKETCH_SIZE = 4096
_WHITESPACE_CHARS = r" \\t-\\r"


class Rule(NamedTuple):
    """An outlier rule on ``signal``, a SQL expression over the count columns.

    ``below`` and ``above`` set the bounds as multiples of the interquartile range (IQR) beyond the
    nearer quartile; ``None`` disables a bound. The IQR is floored at ``least_spread`` because the
    signal may be exactly 0 for most documents.
    """

    name: str
    signal: str
    least_spread: float
    below: float | None = None
    above: float | None = None


RULES = (
    Rule("length", "ln(n_words)", 0.5, below=3),
    Rule("word_length", "word_chars / n_words", 0.75, below=3, above=3),
    Rule("symbols", "n_symbols / n_words", 0.05, above=3),
    Rule("repeated_lines", "n_dup_lines / n_words", 0.01, above=3),
    Rule("repeated_words", "n_repeat_words / n_words", 0.06, above=3),
)


def compute_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the counts and ``base_failed`` in a single scan.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters ``#*$%&|<>``,
    ``n_dup_lines`` non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    inside any five-word window that occurs more than once. ``base_failed`` flags documents that
    fail regardless of group: fewer than ten words, or more than 20% of words in such windows.
    """
    text_sql = "coalesce(text, '')"
    tokenized = docs.selectExpr(
        "doc_id",
        "lang",
        "source",
        f"array_remove(split({text_sql}, '[{_WHITESPACE_CHARS}]'), '') AS words",
        f"filter(split({text_sql}, '\\n'), line -> line RLIKE '[^{_WHITESPACE_CHARS}]') AS lines",
        f"bigint(regexp_count({text_sql}, '[#*$%&|<>]')) AS n_symbols",
    )
    metrics = tokenized.selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "n_symbols",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"bigint({_count_repeated_words_sql('words')}) AS n_repeat_words",
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return metrics.withColumn("base_failed", F.expr(base_failed_sql))


def sketch(metrics: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Aggregate ``n_docs`` and one KLL sketch per rule by ``lang`` and ``source``.

    Only documents that pass the base rules are included. Sketches can be persisted and combined
    across batches with :func:`merge`.
    """
    signals = {rule.name: F.expr(rule.signal).cast("double") for rule in rules}
    return (
        metrics.filter("NOT base_failed")
        .groupBy("lang", "source")
        .agg(
            F.count("*").alias("n_docs"),
            *(
                F.kll_sketch_agg_double(x, _SKETCH_SIZE).alias(name)
                for name, x in signals.items()
            ),
        )
    )


def merge(
    sketches: DataFrame, keys: Sequence[str], rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Merge sketches grouped by ``keys``, without rescanning the documents."""
    return sketches.groupBy(*keys).agg(
        F.sum("n_docs").alias("n_docs"),
        *(
            F.kll_merge_agg_double(rule.name, _SKETCH_SIZE).alias(rule.name)
            for rule in rules
        ),
    )


def compute_thresholds(
    sketches: DataFrame, rules: Sequence[Rule] = RULES, min_docs: int = 50
) -> DataFrame:
    """Return ``(lang, source, bounds)``, where ``bounds`` has a ``low`` and ``high`` per rule.

    A group with fewer than ``min_docs`` documents falls back to the bounds of its language. If the
    language also has too few documents, ``bounds`` is null.
    """
    iqr_bounds = F.struct(
        *(_compute_iqr_bounds(rule).alias(rule.name) for rule in rules)
    )
    bounds = F.when(F.col("n_docs") >= min_docs, iqr_bounds)
    join_key = F.array("lang").alias("key")
    group_sketches = merge(sketches, ["lang", "source"], rules)
    group_bounds = group_sketches.select(
        join_key, "lang", "source", bounds.alias("own")
    )
    lang_bounds = merge(group_sketches, ["lang"], rules).select(
        join_key, bounds.alias("wider")
    )
    return lookup_join(group_bounds, lang_bounds, "key").selectExpr(
        "lang", "source", "nvl(own, wider) AS bounds"
    )


def apply_thresholds(
    metrics: DataFrame, thresholds: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Join metrics to the :func:`compute_thresholds` output, adding ``failed_rules`` and ``kept``."""
    join_key = F.array("lang", "source").alias("key")
    joined = lookup_join(
        metrics.select("*", join_key), thresholds.select(join_key, "bounds"), "key"
    )
    failures = []
    for rule in rules:
        signal = F.when(~F.col("base_failed"), F.expr(rule.signal))
        bounds = F.col("bounds")[rule.name]
        failures.append(
            F.when((signal < bounds["low"]) | (signal > bounds["high"]), rule.name)
        )
    failed_rules = F.array_compact(F.array(*failures)).alias("failed_rules")
    is_kept = F.expr("NOT base_failed AND size(failed_rules) = 0")
    return joined.select(*metrics.columns, failed_rules).withColumn("kept", is_kept)


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_docs: int = 50
) -> DataFrame:
    """Compute metrics, derive thresholds from them and apply them, returning one row per input row.

    Null or empty text has no words and fails the base rules. Texts are never truncated. A null
    ``lang`` or ``source`` forms its own group, and a null ``doc_id`` passes through. Bounds are
    inclusive, and duplicate rows are counted separately and get the same result. Other columns are
    ignored, and empty input yields an empty result.
    """
    metrics = materialize(compute_metrics(docs))
    thresholds = materialize(
        compute_thresholds(materialize(sketch(metrics, rules)), rules, min_docs)
    )
    return apply_thresholds(metrics, thresholds, rules)


def _compute_iqr_bounds(rule: Rule) -> Column:
    q1, q3 = (
        F.kll_sketch_get_quantile_double(rule.name, F.lit(q)) for q in (0.25, 0.75)
    )
    iqr = F.greatest(q3 - q1, F.lit(rule.least_spread))
    below, above = (
        F.lit(multiplier).cast("double") for multiplier in (rule.below, rule.above)
    )
    return F.struct((q1 - below * iqr).alias("low"), (q3 + above * iqr).alias("high"))


def _count_repeated_words_sql(words_col: str) -> str:
    """Build a per-row SQL expression that counts the words in repeated windows in O(n log n).

    Windows are hashed and sorted so that duplicates are adjacent. In text order, each repeated
    window then contributes the words that the previous one didn't cover.
    """
    width = REPEAT_WINDOW
    next_hashes = ", ".join(f"hashes[pos + {offset}]" for offset in range(1, width))
    window_hashes = bind_sql(
        f"transform({words_col}, word -> xxhash64(word))",
        f"hashes -> transform(slice(hashes, 1, greatest(size(hashes) - {width - 1}, 0)),"
        f" (opening, pos) -> xxhash64(opening, {next_hashes}))",
    )
    repeated_positions = bind_sql(
        "sort_array(transform(windows, (hash, pos) -> named_struct('hash', hash, 'pos', pos)))",
        "ranked -> filter(ranked, (one, place) ->"
        " one.hash = get(ranked, place - 1).hash OR one.hash = get(ranked, place + 1).hash).pos",
    )
    covered_count = bind_sql(
        f"sort_array({repeated_positions})",
        "starts -> aggregate("
        f"transform(starts, (pos, place) -> least(pos - get(starts, place - 1), {width})),"
        " 0, (total, added) -> total + added)",
    )
    return bind_sql(
        window_hashes,
        f"windows -> if(size(array_distinct(windows)) = size(windows), 0, {covered_count})",
    )
