"""Read and write JSON keyed by id. Two layouts are supported.

*Lines*: each line is ``{"id": 7, "body": ...}``. This layout is splittable and is the one this
library writes. A long entry can optionally span several lines, with each continuation line carrying
the ``offset`` of its first item.

*Single object*: the whole file is ``{"7": ..., "8": ...}``, as in legacy exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stowline.functions import json_text
from stowline.functions.rules import first_failure
from stowline.functions.text import strip
from stowline.operators.columns import with_columns_evaluated_once
from stowline.operators.joins import lookup_join
from stowline.sources.json_lines import read_lines
from stowline.sources.large_objects import read_in_pieces
from stowline.sources.scratch import materialize

_ENTRY_PREFIX_PATTERN = r'\A\{"id": ?(-?[0-9]+), ?(?:"offset": ?([0-9]+), ?)?"body": ?'


def write_entries(entries_df: DataFrame, path: str) -> None:
    """Write rows of ``id``, ``body`` (JSON text) and optionally ``offset`` to a new directory."""
    fields = {"id": F.col("id").cast("string")}
    if "offset" in entries_df.columns:
        fields["offset"] = F.expr("string(nullif(offset, 0))")
    # In valid JSON, a raw line break can only be whitespace, so it is safe to replace.
    fields["body"] = F.expr(r"replace(replace(body, '\n', ' '), '\r', ' ')")
    entries_df.select(json_text.build_json_object(fields)).write.text(path)


def read_records(spark: SparkSession, path: str, body_type: str) -> DataFrame:
    """Read ``(id, offset, body)``, parsing the body as ``body_type``. Malformed lines raise."""
    reader = spark.read.schema(f"id bigint, offset bigint, body {body_type}")
    return reader.json(path, mode="FAILFAST").fillna(0, "offset")


def read_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(id, offset, body)``, leaving the body as an unparsed string.

    A truncated line keeps its id, so the data loss can be traced to an entry. A line without a
    valid entry prefix gets a null ``id`` and the whole line as its body.
    """
    prefix = F.regexp_extract("line", _ENTRY_PREFIX_PATTERN, 0)
    id_and_offset = [
        F.regexp_extract("head", _ENTRY_PREFIX_PATTERN, group).try_cast("bigint")
        for group in (1, 2)
    ]
    lines_df = read_lines(spark, path).select(strip("line").alias("line"))
    return with_columns_evaluated_once(lines_df, head=prefix).select(
        id_and_offset[0].alias("id"),
        F.coalesce(id_and_offset[1], F.lit(0)).alias("offset"),
        F.expr(
            "if(head = '', line, substr(line, len(head) + 1, len(line) - len(head) - 1)) body"
        ),
    )


def read_single_objects(spark: SparkSession, path: str) -> DataFrame:
    """Read single-object files as one ``(file_name, key, id, body, problem)`` row per entry.

    Duplicate keys within a file keep the last value. A file that isn't a single JSON object yields
    one row with ``problem`` set to ``malformed_file``; a key that isn't an id gets ``bad_key``.
    """
    entries_df = materialize(
        with_columns_evaluated_once(
            read_in_pieces(spark, path), entries=json_text.members("content")
        )
        .filter("entries IS NULL OR size(entries) > 0")
        .select("file_name", "piece", F.explode_outer("entries").alias("key", "body"))
    )
    malformed_df = (
        entries_df.filter("key IS NULL").select("file_name", "key", "body").distinct()
    )
    entry_id = F.col("key").try_cast("bigint")
    problem = first_failure(
        {"malformed_file": F.isnull("key"), "bad_key": F.isnull(entry_id)}
    )
    return (
        lookup_join(
            entries_df, malformed_df.select("file_name"), "file_name", "left_anti"
        )
        .groupBy("file_name", "key")
        .agg(F.max_by("body", "piece").alias("body"))
        .union(malformed_df)
        .select(
            "file_name", "key", entry_id.alias("id"), "body", problem.alias("problem")
        )
    )
