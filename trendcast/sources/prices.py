"""The clean price table as files: CSV with a header, and a merged table kept as snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendcast.operators.quotes import merge_clean_lines
from trendcast.sources.snapshots import Snapshots

CLEAN_PRICE_SCHEMA = "symbol string, date date, close double, volume double"
MERGED_PRICE_SCHEMA = (
    "symbol string, date date, close double, volume double, exported_at timestamp, "
    "landed_at timestamp, line_id bigint"
)


def write_prices(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV parts: a header line, ISO dates, dot decimals."""
    df.write.mode("overwrite").option("header", True).option("dateFormat", "yyyy-MM-dd").csv(path)


def scan_prices(spark: SparkSession, path: str, schema: str = CLEAN_PRICE_SCHEMA) -> DataFrame:
    """Read a clean price CSV folder written by ``write_prices`` with a declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("mode", "FAILFAST")
        .csv(path)
    )


class PriceTable:
    """A price table keyed by ``(symbol, date)`` that cleaned lines are upserted into.

    Each merge writes a complete new snapshot (see ``Snapshots``).  The merge is
    the max-struct reduction of ``merge_clean_lines``: order-independent and
    idempotent, so re-applying lines after a restart changes nothing and a file
    that lands late never overrides a newer export.
    """

    COLUMNS = ("symbol", "date", "close", "volume", "exported_at", "landed_at", "line_id")

    def __init__(self, spark: SparkSession, path: str):
        self.snapshots = Snapshots(spark, path, MERGED_PRICE_SCHEMA)

    def read(self) -> DataFrame | None:
        """The current table, or None before the first merge."""
        return self.snapshots.read()

    def upsert(self, clean: DataFrame) -> DataFrame:
        """Merge cleaned lines (with ``exported_at``, ``landed_at``, ``line_id``) into the newest snapshot.

        Batch jobs and streams may take turns on one table.  A streaming batch that is
        replayed merges the same lines once more, which changes nothing.
        """
        target = self.snapshots.next_version()
        incoming = clean.select(*self.COLUMNS)
        base = self.snapshots.read()
        if base is not None:
            incoming = base.select(*self.COLUMNS).unionByName(incoming)
        return self.snapshots.write(merge_clean_lines(incoming), target)
