"""Helpers for running NumPy code over a DataFrame in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowline.llm.arrays import iter_chunk_slices
from stowline.sources.shipping import ship_library

CHUNK_BYTES = 3 << 20
_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Parquet options for rows with large binary values. By default the writer checks the page size
# only every 100 rows and attempts dictionary encoding.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

Columns = Mapping[str, Any]


def configure_workers(spark: SparkSession) -> None:
    """Ship this library to the Python workers and cap the Arrow batch size, unless already set.

    Spark's default batches hold 10,000 documents, and both the JVM and Python keep off-heap copies.
    """
    ship_library(spark)
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, CHUNK_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def map_chunks(
    df: DataFrame,
    size_col: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of whole rows that hold about ``size`` bytes in ``size_col``.

    ``func`` returns the columns of ``schema`` keyed by name, with any number of rows.
    """
    configure_workers(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch[size_col], size):
                yield pa.RecordBatch.from_pydict(
                    func(batch[chunk_slice]), output_schema
                )

    return df.mapInArrow(process_batches, schema)
