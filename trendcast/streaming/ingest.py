"""Continuous ingest of landed export lines into the merged price table.

Each micro-batch of landed lines is split into rejected lines, written to a
quarantine folder under the batch id, and cleaned data lines, upserted into the
price table.  The upsert is the order-independent, idempotent max-merge of
``merge_clean_lines``, so a late file never overrides a newer export and a
replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendcast.operators import quotes
from trendcast.sources.prices import PriceTable
from trendcast.streaming.common import read_stream, run, table_path
from trendcast.workspace import new_workspace


def start_quote_ingest(
    spark: SparkSession,
    source_dir: str,
    prices_path: str,
    quarantine_path: str,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the ingest stream over landed-line Parquet files in ``source_dir``."""
    table = PriceTable(spark, prices_path)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            quotes.rejected_quote_lines(batch).write.mode("overwrite").parquet(
                f"{quarantine_path.rstrip('/')}/batch={batch_id}"
            )
            table.upsert(quotes.clean_quote_lines(batch, keep=("exported_at", "landed_at")))
        finally:
            batch.unpersist()

    stream = read_stream(spark, source_dir, "quote_lines", glob, max_files)
    return run(stream, apply, checkpoint, available_now)


def stream_quote_ingest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ingest the landed lines as a stream and return the resulting price table."""
    root = new_workspace(spark, "quote_ingest")
    query = start_quote_ingest(
        spark, table_path(table_dir, "quote_lines"), f"{root}/prices", f"{root}/quarantine", f"{root}/checkpoint"
    )
    query.awaitTermination()
    table = PriceTable(spark, f"{root}/prices").read()
    return table.select("symbol", "date", "close", "volume", "exported_at")
