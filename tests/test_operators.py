"""Tests for the generic operators, checked against brute-force reference results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stowline.operators import (
    bloom,
    changes,
    claims,
    comparison,
    labels,
    numbering,
)
from stowline.operators.claims import find_rejected_requests
from stowline.operators.components import connected_components
from stowline.operators.columns import nan_to_null
from stowline.operators.joins import lookup_join, range_pruned_join, salted_join
from tests.support import (
    collect_by_key,
    create_df,
    get_physical_plan,
    records,
    settings,
    collect_tuples,
)

NO_PARTITION_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize(
    "known", [[], [None], [0], [3, 5, 5, None], [-(2**63), 2**63 - 1]]
)
def test_range_pruned_join_matches_left_join(spark, known):
    keys = [None, -1, 0, 1, 3, 3, 4, 5, 6, 6, 2**63 - 1]
    df = create_df(spark, "place int, id bigint", list(enumerate(keys)))
    lookup_df = create_df(spark, "found int, id bigint", list(enumerate(known)))
    assert collect_tuples(range_pruned_join(df, lookup_df, "id")) == collect_tuples(
        df.join(lookup_df, "id", "left")
    )


@pytest.mark.parametrize("partitions", [1, 13])
def test_row_numbers_are_dense_and_ordered_under_any_partitioning(spark, partitions):
    df = spark.range(0, 3000, 3, partitions).orderBy(F.desc("id"))
    with settings(
        spark, {**NO_PARTITION_COALESCING, "spark.sql.shuffle.partitions": partitions}
    ):
        numbered_df, count = numbering.number_rows(df, "number", after=2**40)
    assert count == 1000
    assert collect_by_key(numbered_df, "id", "number") == {
        3 * i: 2**40 + 1000 - i for i in range(1000)
    }


def test_number_rows_handles_empty_partitions_and_empty_input(spark):
    sparse_df = spark.range(0, 100, 1, 10).filter("id IN (25, 26, 91)")
    assert collect_tuples(numbering.number_rows(sparse_df, "number").rows) == [
        (25, 1),
        (26, 2),
        (91, 3),
    ]
    assert numbering.number_rows(sparse_df.limit(0), "number").size == 0


def test_number_rows_where_numbers_only_matching_rows(spark):
    with settings(spark, NO_PARTITION_COALESCING):
        numbered_df, count = numbering.number_rows_where(
            spark.range(99), F.expr("id % 3 = 1"), ["id"], "n"
        )
    assert count == 33
    assert collect_tuples(numbered_df) == [
        (i, i // 3 + 1 if i % 3 == 1 else None) for i in range(99)
    ]


def test_running_sum_spans_range_partitions(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aaab"), position, rng.random() < 0.5) for position in range(1, 200)
    ]
    df = create_df(spark, "key string, position bigint, counts boolean", rows)
    with settings(spark, NO_PARTITION_COALESCING):
        partitioned_df = numbering.materialize_range_partitions(df, "position")
    assert partitioned_df.select("stretch").distinct().count() > 3
    running_sum_df = numbering.with_exclusive_running_sum(
        partitioned_df, ["key"], "position", F.expr("int(counts)"), "n"
    )
    expected = {
        position: sum(c for k, p, c in rows if k == key and p < position)
        for key, position, _ in rows
    }
    assert collect_by_key(running_sum_df, "position", "n") == expected


def test_lookup_join_allows_aqe_skew_handling_with_aggregated_table(spark):
    skewed_df = spark.range(0, 90_000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(90_000).groupBy(F.col("id").alias("key")).count()
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, skew_join_conf):
        totals_df = (
            lookup_join(skewed_df, lookup_df, "key")
            .groupBy("key")
            .agg(F.sum("count"), F.max("id"))
        )
        assert len(totals_df.collect()) == 60_001
    assert "skew=true" in get_physical_plan(totals_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = spark.range(300).selectExpr(
        "id", "nullif(if(id % 3 = 0, 0, id % 7), 6) AS key"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "id * 10 AS value")
    salted_df = salted_join(skewed_df, lookup_df, "key", [0, 5], F.col("id"), how)
    assert collect_tuples(salted_df) == collect_tuples(
        skewed_df.join(lookup_df, "key", how)
    )


def test_lookup_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup_join(create_df(spark, "key int"), create_df(spark, "key bigint"), "key")


def reference_rejected_claims(claim_rows):
    claimed_names, rejected = set(), []
    for request_id in sorted({row[0] for row in claim_rows}):
        request_rows = [row for row in claim_rows if row[0] == request_id]
        if any(
            must_be_unclaimed and name in claimed_names
            for _, name, must_be_unclaimed, _ in request_rows
        ):
            rejected.append((request_id,))
        else:
            claimed_names.update(
                name for _, name, _, claims_name in request_rows if claims_name
            )
    return rejected


def generate_random_claims():
    rng = random.Random(3)
    return [
        (request_id, str(name), rng.random() < 0.8, rng.random() < 0.8)
        for request_id in range(300)
        for name in rng.sample(
            range(request_id // 2, request_id // 2 + 12), rng.randint(1, 3)
        )
    ]


@pytest.mark.parametrize(
    "bids, block_rows",
    [
        (
            [
                (request_id, str(request_id + offset), True, True)
                for request_id in range(1001)
                for offset in (0, 1)
            ],
            700,
        ),
        ([(request_id, "hot", True, True) for request_id in range(500)], 50),
        (generate_random_claims(), 60),
        ([], 10),
    ],
    ids=["long chain", "hot name", "random", "none"],
)
def test_claims_match_serial_reference_across_blocks(spark, bids, block_rows):
    claims_df = create_df(
        spark, "request bigint, name string, needs boolean, claims boolean", bids
    )
    assert collect_tuples(
        find_rejected_requests(claims_df, "request", ["name"], block_rows)
    ) == reference_rejected_claims(bids)


def test_chained_claims_are_resolved_in_one_pass_per_block(spark, monkeypatch):
    calls = []
    original_settle_block = claims._settle_block
    monkeypatch.setattr(
        claims,
        "_settle_block",
        lambda block: calls.append(1) or original_settle_block(block),
    )
    claim_rows = [
        (request_id, f"n{request_id + offset}", True, True)
        for request_id in range(40)
        for offset in (0, 1)
    ]
    claims_df = create_df(
        spark, "request bigint, name string, needs boolean, claims boolean", claim_rows
    )
    rejected_df = find_rejected_requests(claims_df, "request", ["name"], block_rows=20)
    assert (
        collect_tuples(rejected_df) == [(request_id,) for request_id in range(1, 40, 2)]
        and len(calls) == 4
    )


@pytest.mark.parametrize("task_edges", [0, 10, 1000])
def test_connected_components_are_independent_of_single_task_threshold(
    spark, task_edges
):
    edges_df = spark.range(60).selectExpr("id AS src", "id + 3 AS dst")
    by_component = connected_components(edges_df, task_edges).groupBy("component")
    members = collect_tuples(
        by_component.agg(F.sort_array(F.collect_list("node")).alias("nodes")), "nodes"
    )
    assert members == [(list(range(start, 63, 3)),) for start in range(3)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(40_000).selectExpr(
        "string(id) AS key", "id < 20000 AS member"
    )
    word_count = bloom.optimal_word_count(20_000)
    bloom_filter = bloom.build(keys_df.filter("member"), ["key"], word_count)
    confusion_matrix = Counter(
        collect_tuples(
            bloom.probe(keys_df, ["key"], bloom_filter, word_count, "maybe"),
            "member",
            "maybe",
        )
    )
    assert confusion_matrix[True, True] == 20_000
    assert confusion_matrix[False, True] < 200


def test_statements_apply_in_order_and_skip_null_conditions(spark, store):
    df = create_df(spark, "a int, b int", [(1, 2), (3, 4), (None, 5)])
    statements = [
        changes.Update(F.col("a") == 1, {"a": F.col("b"), "b": F.col("a")}),
        changes.Delete(F.col("a") > 2),
        changes.Update(F.col("a") > 0, {"a": None}),
        changes.Delete(F.lit(False)),
    ]
    assert changes.apply_and_publish(df, statements, store, "table") == [1, 1, 1, 0]
    assert collect_tuples(store.read("table")) == [(None, 1), (None, 5)]


def test_insert_generates_keys_and_leaves_omitted_columns_null(spark, store):
    store.commit(
        replace={"table": create_df(spark, "id bigint, name string, note string")}
    )
    for names in (["b", "a"], ["c"]):
        df = create_df(spark, "name string", [(name,) for name in names]).orderBy(
            "name"
        )
        changes.insert(df, store, "table", key="id")
    assert collect_tuples(store.read("table")) == [
        (1, "a", None),
        (2, "b", None),
        (3, "c", None),
    ]


def test_label_order_survives_table_round_trip(spark):
    domains = labels.add_label({"raid": ("5", "10"), "gone": ("x",)}, "raid", "0")
    domains = labels.remove_domain(labels.add_label(domains, "raid", "5"), "gone")
    assert labels.from_table(labels.to_table(spark, domains)) == {
        "raid": ("5", "10", "0")
    }
    assert labels.remove_label(domains, "raid", "10") == {"raid": ("5", "0")}


def test_nan_becomes_null_in_floating_point_columns_only(spark):
    df = create_df(
        spark,
        "a double, `b.c` float, d string",
        [(math.nan, math.nan, "NaN"), (math.inf,)],
    )
    assert collect_tuples(nan_to_null(df, "n")) == [
        (None, None, "NaN", 2),
        (math.inf, None, None, 0),
    ]


def test_comparison_counts_duplicates_and_distinguishes_null_positions(spark):
    schema = "a string, b string, c array<int>, d double"
    common_rows = [("x", "x", [], math.nan), (None, None, None, None)]
    left_df = create_df(
        spark,
        schema,
        [*common_rows, common_rows[0], ("y", None), ("z", "z", [1, None])],
    )
    right_df = create_df(
        spark, schema, [*common_rows, (None, "y"), ("z", "z", [None, 1])]
    )
    diff_counts_df = comparison.differing_rows(
        {"same": left_df, "other": left_df}, {"same": left_df, "other": right_df}
    )
    assert collect_tuples(diff_counts_df) == [("other", 5), ("same", 0)]
    empty_profile = records(comparison.profile_columns({"empty": left_df.limit(0)}))
    assert [(row["column_name"], row["row_count"]) for row in empty_profile] == [
        (c, 0) for c in "abcd"
    ]
