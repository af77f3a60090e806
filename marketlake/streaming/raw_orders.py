"""Incremental landing of order files into the raw orders table with Structured Streaming.

The file source records which files each micro-batch consumed, and the
Parquet file sink commits each batch's files in its own log, both under
one checkpoint folder. A query stopped at any point and started again
resumes after the last committed batch, so every landed row is present
exactly once (exact copies in the source stay copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def start_raw_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    schema=None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_pattern: str | None = None,
) -> StreamingQuery:
    """Start appending new landing files under ``source`` to the Parquet table at ``table_path``.

    ``source`` is a landing folder, or a pattern of files and folders;
    ``file_pattern`` restricts it to matching file names. ``schema`` defaults to the schema of the files already
    landed. Columns and values are kept unchanged: nothing is filtered,
    typed or deduplicated.
    """
    batch = spark.read.option("pathGlobFilter", file_pattern) if file_pattern else spark.read
    schema = schema or batch.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_raw_orders(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None, file_pattern: str | None = None) -> DataFrame:
    """Consume every landing file available now, then return the raw orders table.

    Reading the sink folder goes through the sink's commit log, so files of
    a batch that was interrupted before its commit are never visible.
    """
    query = start_raw_stream(spark, source, table_path, checkpoint,
                             max_files_per_trigger=max_files_per_trigger, file_pattern=file_pattern)
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return spark.read.parquet(table_path)
