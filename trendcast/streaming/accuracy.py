"""Per-run forecast accuracy kept current while scores stream in.

The latest score per ``(run_id, symbol, date)`` is state: each batch merges its
rows into the previous snapshot with the same max-struct reduction as the batch
job (so a re-score replaces the earlier score and a replay is harmless), and
the accuracy snapshot is recomputed from it against labels that were derived
once from the static price table and checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trendcast.operators import forecasts, metrics
from trendcast.sources.snapshots import Snapshots
from trendcast.sources.tables import SCHEMAS, read_table
from trendcast.streaming.common import read_stream, run, table_path
from trendcast.workspace import checkpoint_root, new_workspace

ACCURACY_SCHEMA = "run_id bigint, n_scored bigint, n_correct bigint, accuracy double, n_unscored bigint"
FORECAST_COLUMNS = ("forecast_id", "run_id", "symbol", "date", "p_up", "scored_at")


def start_forecast_accuracy(
    spark: SparkSession,
    source_dir: str,
    labels: DataFrame,
    state_path: str,
    checkpoint: str,
    threshold: float = forecasts.DEFAULT_THRESHOLD,
    glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the accuracy stream over forecast Parquet files in ``source_dir``."""
    latest_store = Snapshots(spark, f"{state_path}/latest", SCHEMAS["forecasts"])
    accuracy_store = Snapshots(spark, f"{state_path}/accuracy", ACCURACY_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*FORECAST_COLUMNS)
        base = latest_store.read_before(batch_id)
        if base is not None:
            rows = base.select(*FORECAST_COLUMNS).unionByName(rows)
        latest = latest_store.write(forecasts.latest_forecasts(rows).select(*FORECAST_COLUMNS), batch_id)
        summary = metrics.accuracy_summary(forecasts.attach_labels(latest, labels, threshold))
        accuracy_store.write(summary, batch_id)

    stream = read_stream(spark, source_dir, "forecasts", glob, max_files)
    return run(stream, apply, checkpoint, available_now)


def read_accuracy(spark: SparkSession, state_path: str) -> DataFrame | None:
    return Snapshots(spark, f"{state_path}/accuracy", ACCURACY_SCHEMA).read()


def stream_forecast_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the forecast log and return the per-run accuracy after the last batch."""
    checkpoint_root(spark)
    root = new_workspace(spark, "forecast_accuracy")
    labels = forecasts.series_labels(read_table(spark, table_dir, "price_history")).checkpoint(eager=True)
    query = start_forecast_accuracy(
        spark, table_path(table_dir, "forecasts"), labels, f"{root}/state", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return read_accuracy(spark, f"{root}/state")
