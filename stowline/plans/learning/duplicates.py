"""Entity resolution for storages with name variants, trained on existing duplicate marks.

Candidate pairs are generated by blocking. Within an organization, storages form a block if they
share a name token, or the whole name ignoring case and punctuation. ``is_duplicate_of`` points
from a duplicate to the older original, so each storage is compared only with the oldest member of
each of its blocks. This keeps the cost linear in the number of tokens, regardless of block size.

The oldest storage with a given token may be unrelated, so narrower blocking keys are also used:
a token combined with capacity, DNS name or configuration, and each of the last two on its own.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions.numbers import valid_size_or_null
from stowline.operators.joins import lookup_join
from stowline.plans.inventory.upkeep import resolve_duplicates
from stowline.plans.learning import evidence
from stowline.plans.storage.names import NAME
from stowline.sources.scratch import materialize, materialize_measured

THRESHOLD = 0.5

_COMPARED = [
    "capacity",
    "dns_name",
    "lun",
    "pool",
    "storage_type",
    "file_system",
    "used_for",
]
_FACTS = [*NAME, "words", "spelling", "device", "is_duplicate_of", *_COMPARED]
_BLOCKS = f"""
    flatten(transform(array_union(words, array(spelling)), word -> array(
        xxhash64('word', word),
        if(capacity IS NULL, NULL, xxhash64('capacity', word, capacity)),
        if(dns_name IS NULL, NULL, xxhash64('host', word, dns_name)),
        xxhash64('configuration', word, {", ".join(_COMPARED[2:])}))))
    || array(if(dns_name IS NULL, NULL, xxhash64(dns_name)),
             if(capacity IS NULL, NULL, xxhash64({", ".join(_COMPARED)})))"""
_SIMILARITIES = {
    "rarity": "1 / ceil(log2(block_size))",
    "shared_words": "size(array_intersect(this.words, that.words))",
    "word_overlap": "shared_words / size(array_union(this.words, that.words))",
    "word_containment": "shared_words / least(size(this.words), size(that.words))",
    "same_spelling": "int(this.spelling = that.spelling)",
    **{f"same_{column}": f"int(this.{column} = that.{column})" for column in _COMPARED},
}


def build_candidate_pairs(inventory: DataFrame) -> DataFrame:
    """Pair storages with candidate originals, adding similarity features and a ``linked`` label."""
    regex_matches = F.regexp_extract_all(
        F.lower("identifier"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    tokens = F.when(F.size(regex_matches) > 0, regex_matches).otherwise(
        F.array(F.trim("identifier"))
    )
    canonical_ids = resolve_duplicates(inventory).select("entity_id", "canonical_id")
    storages = materialize(
        inventory.dropna(subset=NAME)
        .join(canonical_ids, "entity_id", "left")
        .withColumns(
            {
                "words": F.array_distinct(tokens),
                "spelling": F.array_join(tokens, ""),
                "capacity": valid_size_or_null(F.col("disk_size_capacity_bytes")),
                "device": F.coalesce("canonical_id", "entity_id"),
            }
        )
        .select("entity_id", *_FACTS)
    )
    block_members = storages.selectExpr(
        "entity_id", "organization_id", f"explode(array_compact({_BLOCKS})) AS block"
    )
    blocks = (
        block_members.groupBy("organization_id", "block")
        .agg(F.min("entity_id").alias("original_id"), F.count("*").alias("block_size"))
        .filter("block_size > 1")
    )
    pairs = (
        lookup_join(block_members, blocks, ["organization_id", "block"], "inner")
        .filter("entity_id <> original_id")
        .groupBy("entity_id", "original_id")
        .agg(F.min("block_size").alias("block_size"))
    )
    attributes = storages.select("entity_id", F.struct(*_FACTS))
    enriched_pairs = lookup_join(
        pairs.join(attributes.toDF("entity_id", "this"), "entity_id"),
        attributes.toDF("original_id", "that"),
        "original_id",
        "inner",
    )
    return materialize(
        enriched_pairs.withColumn("held_out", evidence.is_held_out()).selectExpr(
            "this.organization_id",
            "entity_id",
            "this.identifier",
            "original_id",
            "that.identifier AS original_identifier",
            "held_out",
            "this.is_duplicate_of IS NOT NULL AS marked",
            "this.device = that.device OR this.is_duplicate_of <=> original_id AS linked",
            *(f"{expr} AS {name}" for name, expr in _SIMILARITIES.items()),
        )
    )


def train(pairs: DataFrame, folder: str) -> None:
    """Fit a logistic regression predicting ``linked`` for :func:`build_candidate_pairs` output.

    Pairs with identical features and label are aggregated into one weighted row, so the cost of
    each iteration doesn't grow with the inventory.
    """
    weighted_examples, positive_count = materialize_measured(
        pairs.filter("NOT held_out").groupBy("linked", *_SIMILARITIES).count(),
        F.count_if("linked"),
    )
    if positive_count:
        training_df = _add_features(weighted_examples).withColumn(
            "label", F.col("linked").cast("double")
        )
        estimator = LogisticRegression(
            weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
        )
        estimator.fit(training_df).save(evidence.get_model_path(folder))


def predict(pairs: DataFrame, folder: str) -> DataFrame:
    """Add ``score``, the predicted probability that a pair is linked, or 0 if no model exists."""
    if not evidence.has_model(pairs.sparkSession, folder):
        return pairs.withColumn("score", F.lit(0.0))
    scored = LogisticRegressionModel.load(evidence.get_model_path(folder)).transform(
        _add_features(pairs)
    )
    return scored.select(
        *pairs.columns, vector_to_array("probability")[1].alias("score")
    )


def scores(predictions: DataFrame, inventory: DataFrame) -> dict[str, Any]:
    """Compute held-out recall and precision. Unmarked duplicates count as false positives.

    Recall covers all held-out storages marked as duplicates, even those with no candidate pair.
    """
    predicted_matches = predictions.filter(
        F.col("held_out") & (F.col("score") >= THRESHOLD)
    )
    true_positives, precision = predicted_matches.selectExpr(
        "count(DISTINCT entity_id) FILTER (WHERE linked AND marked)", "avg(int(linked))"
    ).first()
    marked_count = inventory.filter(
        evidence.is_held_out() & F.isnotnull("is_duplicate_of")
    ).count()
    return {
        "marks": marked_count,
        "recall": true_positives / marked_count if marked_count else None,
        "precision": precision,
    }


def propose_duplicates(predictions: DataFrame) -> DataFrame:
    """Return unlinked predicted matches whose newer storage is not yet marked as a duplicate."""
    predicted_matches = predictions.filter(F.col("score") >= THRESHOLD)
    return predicted_matches.filter("NOT marked AND NOT linked").select(
        "organization_id",
        "entity_id",
        "identifier",
        "original_id",
        "original_identifier",
        "score",
    )


def _add_features(pairs: DataFrame) -> DataFrame:
    return evidence.with_features(pairs, [F.col(name) for name in _SIMILARITIES])
