"""Stream files from a landing directory and commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stowline.sources.scratch import short_lived_scratch
from stowline.sources.store import TableStore
from stowline.sources.tables import SCHEMAS


def read_stream(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir, recursiveFileLookup=True)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task. An aggregation
    combines duplicates map-side instead; a row is new if all its occurrences have the same batch
    timestamp.
    """
    return (
        stream_df.withColumn("_seen", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_seen") == F.max("_seen")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def start(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    commit_batch: Callable[[DataFrame, str], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``commit_batch(batch_df, batch_name)`` per micro-batch.

    The checkpoint is kept inside the store, so a restart resumes where the last run stopped. A
    replayed micro-batch keeps its name, which lets the store skip it. The query stops once all
    available data is processed, unless ``every`` sets a trigger interval such as ``1 minute``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(store.spark):
            commit_batch(batch_df, f"{name}/{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
