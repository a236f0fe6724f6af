"""Tables in several part files, price tables shared by batches and streams, and written outputs."""

from pathlib import Path

import pytest

from tests.oracle import records
from trendcast.plans import forecast_log, forecasting, quotes
from trendcast.sources.prices import PriceTable, scan_prices
from trendcast.streaming.accuracy import stream_forecast_accuracy
from trendcast.streaming.features import stream_feature_updates
from trendcast.streaming.ingest import start_quote_ingest, stream_quote_ingest

TABLES = ("quote_lines", "price_history", "forecast_runs", "forecasts")


@pytest.fixture(scope="module")
def parts(spark, sf0001, tmp_path_factory):
    """The smallest tables again, each as a folder of three part files."""
    root = tmp_path_factory.mktemp("parts")
    for table in TABLES:
        spark.read.parquet(f"{sf0001}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    return str(root)


def rows(df):
    return sorted(map(str, records(df.toPandas(), df.columns)))


def test_streams_read_folders_of_part_files(spark, sf0001, parts):
    assert rows(stream_quote_ingest(spark, parts)) == rows(quotes.merge_quote_exports(spark, sf0001))
    assert stream_feature_updates(spark, parts).count() == stream_feature_updates(spark, sf0001).count() > 0
    assert stream_forecast_accuracy(spark, parts).count() == forecast_log.forecast_accuracy(spark, sf0001).count()


def test_batches_and_streams_share_a_price_table(spark, sf0001, tmp_path):
    table, lines = f"{tmp_path}/prices", quotes.load_lines(spark, sf0001)
    for half in (0, 1):
        lines.where(f"line_id % 2 = {half}").write.parquet(f"{tmp_path}/{half}/quote_lines.parquet")
    quotes.merge_quote_exports(spark, f"{tmp_path}/0", table)
    for _ in range(2):  # the second run finds nothing new
        start_quote_ingest(
            spark, f"{tmp_path}/1/quote_lines.parquet", table, f"{tmp_path}/rejected", f"{tmp_path}/checkpoint"
        ).awaitTermination()
    wanted = rows(quotes.merged_prices(spark, sf0001))
    assert rows(PriceTable(spark, table).read()) == wanted
    quotes.merge_quote_exports(spark, f"{tmp_path}/0", table)
    assert rows(PriceTable(spark, table).read()) == wanted


def test_clean_prices_are_written_with_four_columns(spark, sf0001, tmp_path):
    clean = quotes.clean_quote_exports(spark, sf0001, f"{tmp_path}/clean")
    part = next(p for p in Path(tmp_path, "clean").glob("part-*") if p.stat().st_size)
    assert part.read_text().splitlines()[0] == "symbol,date,close,volume"
    assert rows(scan_prices(spark, f"{tmp_path}/clean")) == rows(clean.drop("line_id"))


def test_flagship_writes_its_reports(spark, sf0001, tmp_path):
    scored = forecasting.forecast_logistic(spark, sf0001, str(tmp_path))
    matrix = spark.read.parquet(f"{tmp_path}/confusion_matrix").toPandas()
    assert matrix["n"].sum() == scored.where("label is not null and prediction is not null").count()
    assert spark.read.parquet(f"{tmp_path}/accuracy").count() == 1
    assert spark.read.parquet(f"{tmp_path}/classification_report").count() > 2
