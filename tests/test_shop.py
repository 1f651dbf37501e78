"""Tests for the shop and lending library plans, using hand-computed expected results."""

import json
import math
from decimal import Decimal

import pytest

from stowline.plans.shop import customers, lending, queries
from stowline.sources import catalog
from tests.support import create_df, collect_tuples, write_data_folder


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Write two same-name customers tied for most purchases, one with none, and orphaned purchases."""
    return write_data_folder(
        tmp_path_factory.mktemp("shop"),
        customer=[(1, 'A "é"', 0, 0, ""), (2, 'A "é"'), (3, "Idle")],
        orders=[(10, 1), (20, 2), (30, None), (40, 9)],
        part=[(1, "pen", 1.005), (2, "pen", None), (3, None, math.inf)],
        lineitem=[
            (10, 1, 1, 2.9),
            (10, 1, 1, 2.9),
            (10, 9, 2, 1.9),
            (20, 2, 1, 3e9),
            (20, 3, 1, math.nan),
        ]
        + [(20, None), (30, 1, 1, 6.0), (99, 1)],
    )


def test_reports(spark, shop):
    name = 'A "é"'
    assert collect_tuples(queries.spend_per_customer(spark, shop)) == [
        (1, name, 2, Decimal("2.02")),
        (2, name, 2, None),
    ]
    assert collect_tuples(
        queries.sales_per_item(spark, shop), "sort_pos", "item_id", "revenue"
    ) == [
        (1, 2, None),
        (2, 3, None),
        (3, 1, Decimal("4.04")),
    ]
    ((customer_id, count, _, _, reply),) = collect_tuples(
        queries.top_customer_json(spark, shop)
    )
    assert (customer_id, count, json.loads(reply)) == (
        1,
        3,
        {"status": "success", "result": name},
    )
    assert collect_tuples(queries.json_orders_report(spark, shop)) == [
        (None, "null", "pen", "6"),
        *[(name, '"A \\"é\\""', "pen", "2")] * 2,
    ]


def test_totals_are_exact_when_cents_exceed_int64(spark, tmp_path):
    input_dir = write_data_folder(
        tmp_path,
        customer=[(1, "A")],
        orders=[(1, 1)],
        part=[(1, "dear", 9e15), (2, "refund", -1234567.89)],
        lineitem=[(1, 1)] * 100 + [(1, 2)],
    )
    expected = Decimal(9 * 10**17) - Decimal("1234567.89")
    assert collect_tuples(queries.spend_per_customer(spark, input_dir), "total") == [
        (expected,)
    ]


def test_full_name_is_callable_from_sql(spark, shop):
    rows = collect_tuples(queries.customer_name_lookup(spark, shop))
    assert [name for *_, name in rows] == ['A "é" ', None, None, None]
    assert collect_tuples(spark.sql("SELECT customer_full_name(1)")) == [('A "é" ',)]


def test_add_customers_requires_first_and_last_name(spark, store):
    store.commit(replace={"customer": create_df(spark, "customer", [(7, "Old")])})
    rows = [(5, " ", "B"), (1, "", None), (2, "A", None), (3, "A", "B")]
    requests_df = create_df(
        spark, "request_id bigint, first_name string, last_name string", rows
    )
    replies = collect_tuples(
        customers.add_customers(requests_df, store),
        "request_id",
        "customer_id",
        "reply",
    )
    assert [(customer_id, json.loads(reply)) for _, customer_id, reply in replies] == [
        (None, {"status": "Fail", "details": "First name is null or empty"}),
        (None, {"status": "Fail", "details": "Last name is null or empty"}),
        (8, {"status": "Success", "data": {"first_name": "A", "last_name": "B"}}),
        (9, {"status": "Success", "data": {"first_name": " ", "last_name": "B"}}),
    ]
    assert collect_tuples(store.read("customer"), "c_custkey", "c_name") == [
        (7, "Old"),
        (8, "A B"),
        (9, "  B"),
    ]


def test_library_load_is_idempotent(spark, tmp_path):
    padded_name = "Ann" + " " * 200
    students = [
        (1, padded_name, "", None),
        (2, padded_name, "", None),
        (3, "x" * 192, "", 1),
        (4, "Bo", None, 1),
    ]
    loans = [(1, 1), (1, 1), (2, 1), (2, 2), (3, 1), (6, 1), (None, 1)]
    source_dfs = [
        create_df(spark, "id bigint, name string, address string, grade int", students),
        create_df(spark, "id bigint, book_name string", [(1, "Tides"), (2, None)]),
        create_df(spark, "student_id bigint, book_id bigint", loans),
    ]
    with catalog.temporary_database(spark, "library") as database:
        for _ in range(2):
            lending.load(*source_dfs, database, str(tmp_path))
            issued_books = collect_tuples(lending.books_issued(spark, database))
            assert issued_books == [
                (padded_name[:191], None, "", 1),
                (padded_name[:191], None, "", 2),
            ]
        assert (
            len(set(collect_tuples(spark.table(f"{database}.student_book"), "id"))) == 3
        )
        assert collect_tuples(
            spark.table(f"{database}.student_book_refused"), "problem", "problem_column"
        ) == [
            ("null", "student_id"),
            ("orphan", "book_id"),
            *[("orphan", "student_id")] * 2,
        ]
