"""Reader for the tables of a folder, and for sorted rows by whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read ``<table_dir>/<name>.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{table_dir.rstrip('/')}/{name}.parquet")


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same rows, sorted by their first column, in tables that end where a group does."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            groups = batch.column(0).to_numpy()
            last = int(np.searchsorted(groups, groups[-1]))
            if held and (last or held[-1].column(0)[0].as_py() != groups[0]):
                yield pa.Table.from_batches([*held, batch.slice(0, last)]).combine_chunks()
                held = []
            elif last:
                yield pa.Table.from_batches([batch.slice(0, last)])
            held.append(batch.slice(last))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
