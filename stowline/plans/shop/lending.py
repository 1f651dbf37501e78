"""Load lending library data into catalog tables, enforcing relational constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions import json_text
from stowline.operators.constraints import Constraints, flag
from stowline.operators.joins import lookup_join
from stowline.operators.numbering import number_rows
from stowline.session import run_concurrently
from stowline.sources import catalog
from stowline.sources.scratch import materialize

_MAX_TEXT_LENGTH = 191
_VARCHAR_TYPE = f"varchar({_MAX_TEXT_LENGTH})"
_SCHEMAS = {
    "student": f"id bigint, name {_VARCHAR_TYPE}, address {_VARCHAR_TYPE}, grade int",
    "book": f"id bigint, book_name {_VARCHAR_TYPE}",
    "student_book": "id bigint, student_id bigint, book_id bigint",
}
_REJECTED_SCHEMA = "problem string, problem_column string, refused_row string"


def load(
    students: DataFrame, books: DataFrame, loans: DataFrame, database: str, folder: str
) -> None:
    """Recreate and load the three library tables, generating surrogate keys for loans.

    Rows that violate a constraint are quarantined in ``<table>_refused``; valid rows still load.
    """
    spark = students.sparkSession

    def load_table(table: str, df: DataFrame, constraints: Constraints) -> None:
        qualified_name = f"{database}.{table}"
        catalog.recreate_table(spark, qualified_name, _SCHEMAS[table], folder)
        catalog.recreate_table(
            spark, f"{qualified_name}_refused", _REJECTED_SCHEMA, folder
        )
        flagged_df = materialize(flag(df, constraints))
        valid_df = flagged_df.filter("problem IS NULL").select(
            *spark.table(qualified_name).columns
        )
        rejected_df = flagged_df.filter("problem IS NOT NULL").select(
            "problem", "problem_column", json_text.document(*df.columns)
        )
        run_concurrently(
            spark,
            [
                lambda: valid_df.write.insertInto(qualified_name),
                lambda: rejected_df.write.insertInto(f"{qualified_name}_refused"),
            ],
        )

    def build_constraints(*text_columns: str) -> Constraints:
        return Constraints(
            text_columns,
            dict.fromkeys(text_columns, _MAX_TEXT_LENGTH),
            primary_key=["id"],
        )

    _, _, numbered_loans = run_concurrently(
        spark,
        [
            lambda: load_table(
                "student", students, build_constraints("name", "address")
            ),
            lambda: load_table("book", books, build_constraints("book_name")),
            lambda: number_rows(loans, "id"),
        ],
    )
    parent_keys = {
        f"{t}_id": spark.table(f"{database}.{t}").select("id")
        for t in ("student", "book")
    }
    load_table(
        "student_book",
        numbered_loans.rows,
        Constraints(not_null=list(parent_keys), foreign_keys=parent_keys),
    )


def books_issued(spark: SparkSession, database: str) -> DataFrame:
    """Count loans for each student who has any. Students sharing a name stay in separate rows."""
    books = spark.table(f"{database}.book").selectExpr("id AS book_id")
    loan_counts = (
        lookup_join(spark.table(f"{database}.student_book"), books, "book_id", "inner")
        .groupBy(F.col("student_id").alias("id"))
        .agg(F.count("*").alias("books_issued"))
    )
    students = spark.table(f"{database}.student")
    return students.join(loan_counts, "id").select(
        "name", "grade", "address", "books_issued"
    )
