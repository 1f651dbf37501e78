"""Read JSON Lines files without dropping or silently repairing malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from stowline.functions import json_records
from stowline.operators.columns import with_columns_evaluated_once


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List a directory's files as ``(file_name, size, modified, pattern)`` without opening them.

    ``pattern`` is the path with glob characters escaped, so it is safe to pass to a reader.
    """
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("length").alias("size"),
        F.col("modificationTime").alias("modified"),
        F.regexp_replace("path", r"[\\*?\[\]{}]", r"\\$0").alias("pattern"),
    )


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a text file or directory as ``(file_name, line)``, splitting on line feeds only."""
    lines_df = spark.read.text(path, lineSep="\n")
    return lines_df.selectExpr("_metadata.file_path AS file_name", "value AS line")


def read_json_lines(
    spark: SparkSession, path: str | list[str], schema: str
) -> DataFrame:
    """Return one row per line with ``file_name``, the raw ``line`` and the fields of ``schema``.

    All fields are null if the line isn't a single JSON object; a field that fails to cast is null.
    ``spark.read.json`` would skip blank lines, unwrap arrays and ignore trailing text.
    """
    struct_type = StructType.fromDDL(schema)
    raw_values = F.col("_texts")
    fields = [
        (
            F.from_json(raw_values[field.name], field.dataType).alias(field.name)
            if isinstance(field.dataType, (ArrayType, MapType, StructType))
            else raw_values[field.name].try_cast(field.dataType).alias(field.name)
        )
        for field in struct_type
    ]
    parsed_df = with_columns_evaluated_once(
        read_lines(spark, path), _texts=json_records.texts("line", struct_type.names)
    )
    return parsed_df.select("file_name", "line", *fields)
