"""Upserting cleaned lines: order-independent, idempotent, newest export wins."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import records
from trendcast.operators import quotes
from trendcast.sources.prices import MERGED_PRICE_SCHEMA, PriceTable
from trendcast.sources.tables import read_table

COLS = ["symbol", "date", "close", "volume", "exported_at"]


def _rows(df):
    return sorted(records(df.select(*COLS).toPandas(), COLS), key=lambda r: (r[0], str(r[1])))


def test_merge_in_any_order_and_again(spark):
    lines = read_table(spark, os.path.join(data_root(), "odd"), "quote_lines")
    clean = quotes.clean_quote_lines(lines, keep=("exported_at", "landed_at"))
    whole = PriceTable(spark, tempfile.mkdtemp(prefix="prices-")).upsert(clean)

    # Newer deliveries first, then the older ones: the table must not care.
    table = PriceTable(spark, tempfile.mkdtemp(prefix="prices-"))
    cut = clean.agg(F.percentile_approx("landed_at", 0.5)).first()[0]
    table.upsert(clean.where(F.col("landed_at") >= cut))
    halves = table.upsert(clean.where(F.col("landed_at") < cut))
    assert _rows(halves) == _rows(whole)

    again = table.upsert(clean)
    assert _rows(again) == _rows(whole)
    assert table.snapshots.versions() == [0, 1, 2]


def test_versions_give_the_table_of_any_moment(spark, sf0001):
    lines = read_table(spark, sf0001, "quote_lines")
    clean = quotes.clean_quote_lines(lines, keep=("exported_at", "landed_at"))
    versions = quotes.price_versions(clean).cache()
    landings = sorted(r[0] for r in lines.select("landed_at").distinct().collect())
    for when in (landings[0], landings[len(landings) // 2], landings[-1]):
        then = quotes.merge_clean_lines(clean.where(F.col("landed_at") <= F.lit(when))).select("symbol", "date", "close", "volume")
        assert sorted(quotes.prices_at(versions, when).collect()) == sorted(then.collect())
    versions.unpersist()


def test_values_that_come_back_are_a_new_version(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    # (exported, landed, close): a revision, a late older export, the same again, and the first value back.
    lines = [(1, 1, 5.0), (3, 3, 6.0), (2, 4, 9.0), (5, 5, 6.0), (6, 6, 5.0)]
    rows = [("A", dt.date(2023, 12, 1), c, 1.0, day(e), day(landed), i) for i, (e, landed, c) in enumerate(lines)]
    clean = spark.createDataFrame(rows, MERGED_PRICE_SCHEMA)
    got = [(r.valid_from, r.valid_to, r.close) for r in quotes.price_versions(clean).orderBy("valid_from").collect()]
    assert got == [(day(1), day(3), 5.0), (day(3), day(6), 6.0), (day(6), None, 5.0)]
