"""Tests for quality metrics and adaptive thresholds."""

import numpy as np

from stowline.llm import quality, queries, sql
from tests.llm.support import documents, make_numbered_text
from tests.support import assert_df_equal, collect_by_key, collect_tuples


def make_prose(seed, symbols=0):
    return make_numbered_text("word", 100 + seed % 40, start=100) + "#" * symbols


def test_query_matches_sql_and_labels(spark, data_dir, corpus_sql, sample):
    result = queries.quality_verdicts(spark, data_dir)
    assert_df_equal(result.drop("kept", "failed_rules"), corpus_sql(sql.QUALITY_COUNTS))
    rows = collect_by_key(result, "doc_id")
    assert not any(row["kept"] for row in rows.values() if row["base_failed"])
    labeled_rows = [
        (label["quality"], rows[label["doc_id"]]) for label in sample("labels")
    ]
    assert (
        np.mean(
            [
                row["kept"]
                for is_good, row in labeled_rows
                if is_good and not row["base_failed"]
            ]
        )
        > 0.99
    )
    assert np.mean([row["kept"] for is_good, row in labeled_rows if is_good == 0]) < 0.2


def test_counts_for_known_inputs_and_edge_cases(spark):
    rows = [
        (1, "a b c d e f x a b c d e f"),
        (2, "é🙂 <b>\n\n \né🙂 <b>\n \né🙂 <b> "),
        (3, None),
        (3, None),
        (4, "z z z z z z"),
        (5, f"v w x y z {make_numbered_text('n', 40, 10)} v w x y z"),
        (6, "ab " * 200_000),
        (None, ""),
    ]
    result = quality.assess_quality(documents(spark, rows, clashing=True)).fillna(
        {"doc_id": 7}
    )
    assert collect_tuples(
        result, "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept"
    ) == [
        (1, 13, 13, 0, 0, 12, True, False),
        (2, 6, 15, 6, 1, 0, True, False),
        (3, 0, 0, 0, 0, 0, True, False),
        (3, 0, 0, 0, 0, 0, True, False),
        (4, 6, 6, 0, 0, 6, True, False),
        (5, 50, 130, 0, 0, 10, False, True),
        (6, 200_000, 400_000, 0, 0, 200_000, True, False),
        (7, 0, 0, 0, 0, 0, True, False),
    ]


def test_thresholds_depend_on_language_and_source_group(spark):
    rows = [(n, make_prose(n), "en", "news") for n in range(400)]
    rows += [
        (n, make_prose(n, symbols=40 + n % 20), "en", "code") for n in range(400, 460)
    ]
    rows += [(n, make_prose(n), None, None) for n in range(460, 520)]
    groups = [
        ("en", "code"),
        ("en", "news"),
        ("en", "tiny"),
        (None, None),
        ("rare", "tiny"),
    ]
    rows += [
        (1000 + n, make_prose(0, symbols=50), *group) for n, group in enumerate(groups)
    ]
    failed_rules = collect_by_key(
        quality.assess_quality(documents(spark, rows)), "doc_id", "failed_rules"
    )
    assert {doc_id: rules for doc_id, rules in failed_rules.items() if rules} == {
        1001: ["symbols"],
        1002: ["symbols"],
        1003: ["symbols"],
    }


def test_merged_batch_sketches_match_full_dataset_thresholds(spark):
    metrics_df = quality.compute_metrics(
        documents(spark, [(n, make_prose(n), "en", "a") for n in range(80)])
    )
    sketches = [
        quality.sketch(metrics_df.filter(f"doc_id % 2 = {parity}")) for parity in (0, 1)
    ]
    expected = quality.compute_thresholds(quality.sketch(metrics_df)).first()
    assert quality.compute_thresholds(sketches[0].union(sketches[1])).collect() == [
        expected
    ]
    assert (
        expected.bounds
        and quality.compute_thresholds(sketches[0]).first().bounds is None
    )


def test_empty_table(spark):
    assert quality.assess_quality(documents(spark)).isEmpty()
