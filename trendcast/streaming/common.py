"""Shared plumbing of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendcast.sources.tables import SCHEMAS


def table_path(table_dir: str, table: str) -> str:
    """A pattern for the Parquet file or folder of part files that ``table`` is.

    A file stream takes a single file only by a pattern, so the last letter is written as one.
    """
    return f"{table_dir.rstrip('/')}/{table}.parque[t]"


def read_stream(
    spark: SparkSession, source_dir: str, table: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Parquet files of ``table`` landing in ``source_dir``, as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source_dir)


def run(stream: DataFrame, apply, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` with ``apply(batch, batch_id)`` per micro-batch."""
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
