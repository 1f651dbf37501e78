"""Search and deduplicate user accounts, and parse their settings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions import json_records
from stowline.functions.numbers import parse_int
from stowline.functions.rules import first_failure
from stowline.operators.columns import with_columns_evaluated_once
from stowline.operators.groups import keep_first

_USER_SEARCH_SQL = """
    SELECT id AS user_id, name, email, status, sign_in_count
    FROM {users}
    WHERE name LIKE :pattern
      AND array_contains(CAST(:statuses AS array<string>), status)
      AND sign_in_count > :min_sign_ins
      AND is_mirrored_user = :mirrored
      AND email IS NOT NULL
      AND (failed_attempts <= :max_failures OR locked_at IS NOT NULL)
"""


def search(
    users: DataFrame,
    *,
    pattern: str,
    statuses: Sequence[str],
    min_sign_ins: int,
    max_failures: int,
    mirrored: bool,
) -> DataFrame:
    """Filter users by name pattern, status and activity using a parameterized query.

    Values are bound as parameters, never interpolated into the SQL. ``%`` and ``_`` are the only
    special characters in ``pattern``. Users with more than ``max_failures`` failed attempts are
    returned only if they have been locked.
    """
    params = {
        "pattern": pattern.replace("\\", "\\\\"),
        "statuses": list(statuses),
        "min_sign_ins": min_sign_ins,
        "max_failures": max_failures,
        "mirrored": mirrored,
    }
    return users.sparkSession.sql(_USER_SEARCH_SQL, args=params, users=users)


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Keep the lowest-id row per organization and email, with the number of duplicates dropped."""
    duplicate_count = (F.count("*") - 1).alias("dropped")
    return keep_first(
        users,
        ["organization_id", "email"],
        "id",
        duplicate_count,
        F.max("id").alias("last_id"),
    )


def register_add_integers(spark: SparkSession) -> None:
    """Register the SQL UDF ``add_integers(a, b)``, a 32-bit sum that returns null on overflow."""
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION add_integers(a INT, b INT)
        RETURNS INT RETURN try_add(a, b)
    """)


def parse_dashboard_layouts(settings_df: DataFrame) -> DataFrame:
    """Parse the title and layout of every saved dashboard.

    ``problem`` is ``malformed`` if the document isn't a JSON object, and ``not_an_integer`` if its
    column count is present but can't be parsed as an integer.
    """
    dashboards_df = settings_df.filter(
        "setting_group = 'dashboard' AND settings IS NOT NULL"
    )
    schema = {"title": "text", "layout": {"widget": "text", "columns": "text"}}
    validation_error = first_failure(
        {
            "malformed": F.isnull("document"),
            "not_an_integer": F.expr(
                "columns_text IS NOT NULL AND column_count IS NULL"
            ),
        }
    )
    fields = {
        "title": F.col("document.title"),
        "widget": F.col("document.layout.widget"),
        "columns_text": F.col("document.layout.columns"),
        "column_count": parse_int(F.col("document.layout.columns")),
    }
    return (
        with_columns_evaluated_once(
            dashboards_df, document=json_records.record("settings", schema)
        )
        .withColumns(fields)
        .select("seq", "resource_id", *fields, validation_error.alias("problem"))
    )
