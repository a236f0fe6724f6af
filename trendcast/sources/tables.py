"""Declared schemas of the tables the jobs read, and a reader for a table folder.

Every table is read with its schema declared, never inferred, so a scan costs no
extra pass and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # One row per text line of a landed history export.
    "quote_lines": (
        "line_id bigint, symbol string, file_path string, line_no int, text string, "
        "exported_at timestamp, landed_at timestamp"
    ),
    # Clean daily prices as an upstream cleaner wrote them (not unique per key).
    "price_history": "symbol string, date date, close double, volume double",
    # Model configurations of a forecasting experiment.
    "forecast_runs": (
        "run_id bigint, experiment string, model string, model_pos int, start_date date, "
        "features array<string>, scaling string, "
        "params struct<trees: int, depth: int, rate: double, neighbours: int, c: double>, "
        "test_rows int, created_at timestamp, notes string"
    ),
    # Probabilities that the next close is higher, per run, symbol and date.
    "forecasts": (
        "forecast_id bigint, run_id bigint, symbol string, date date, p_up double, "
        "scored_at timestamp"
    ),
}


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{table_dir.rstrip('/')}/{name}.parquet")
