"""Customer inserts and a SQL function for customer name lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stowline.functions import json_text
from stowline.functions.rules import first_failure
from stowline.operators.changes import insert
from stowline.sources.store import TableStore


def add_customers(requests: DataFrame, store: TableStore) -> DataFrame:
    """Insert valid requests into the ``customer`` table and return a response for every request.

    A request is ``(request_id, first_name, last_name)`` and is valid if both names are non-empty.
    New ids are consecutive, in request order. Names are neither trimmed nor deduplicated.
    """
    validation_error = first_failure(
        {
            "First name is null or empty": F.expr(
                "coalesce(char_length(first_name), 0) = 0"
            ),
            "Last name is null or empty": F.expr(
                "coalesce(char_length(last_name), 0) = 0"
            ),
        }
    )
    validated = requests.withColumn("details", validation_error)
    accepted = (
        validated.filter("details IS NULL")
        .withColumn("c_name", F.expr("first_name || ' ' || last_name"))
        .orderBy("request_id")
    )
    inserted = (
        insert(accepted, store, "customer", key="c_custkey")
        .withColumn("status", F.lit("Success"))
        .withColumn(
            "reply",
            json_text.document(
                "status", F.struct("first_name", "last_name").alias("data")
            ),
        )
    )
    rejected = (
        validated.filter("details IS NOT NULL")
        .withColumn("status", F.lit("Fail"))
        .withColumn("reply", json_text.document("status", "details"))
    )
    return inserted.unionByName(rejected, allowMissingColumns=True).selectExpr(
        *requests.columns, "status", "details", "c_custkey AS customer_id", "reply"
    )


def register_full_name(customers: DataFrame) -> None:
    """Register the SQL function ``customer_full_name(id)`` over ``(id, first_name, last_name)``.

    It returns null for an unknown id or a missing name. Spark plans its calls as a single join.
    """
    customers.createOrReplaceTempView("customer_names")
    customers.sparkSession.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION customer_full_name(wanted BIGINT)
        RETURNS STRING
        RETURN (SELECT max(first_name || ' ' || last_name) FROM customer_names WHERE id = wanted)
    """)
