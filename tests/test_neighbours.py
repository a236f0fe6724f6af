"""The approximate pooled search against brute force, and the daily report's shape."""

import datetime as dt
import os

import numpy as np
import pytest

from tests.conftest import data_root
from trendcast.operators import neighbours

D0 = dt.date(2024, 1, 1)


def test_wide_window_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    train = [(f"S{i % 3}", D0 + dt.timedelta(days=i), *map(float, rng.normal(size=2)), int(rng.integers(0, 2))) for i in range(120)]
    test = [(f"S{i % 3}", D0 + dt.timedelta(days=500 + i), *map(float, rng.normal(size=2)), 0) for i in range(30)]
    # Two test rows equal to training rows, so exact ties and zero distances occur.
    test.append(("S9", D0 + dt.timedelta(days=900), train[5][2], train[5][3], 0))
    test.append(("S9", D0 + dt.timedelta(days=901), train[7][2], train[7][3], 0))
    schema = "symbol string, date date, a double, b double, label int"
    tr, te = spark.createDataFrame(train, schema), spark.createDataFrame(test, schema)
    got = {(r.symbol, r.date): r.p_up for r in neighbours.approx_knn_direction(tr, te, ["a", "b"], k=5, width=200).collect()}

    x = np.array([[r[2], r[3]] for r in train])
    y = np.array([r[4] for r in train], dtype=float)
    order_key = [(r[1], r[0]) for r in train]
    for sym, day, a, b, _ in test:
        d = (x[:, 0] - a) ** 2 + (x[:, 1] - b) ** 2
        idx = sorted(range(len(train)), key=lambda i: (d[i], order_key[i]))[:5]
        assert got[(sym, day)] == pytest.approx(y[idx].mean())


def test_partition_edges_change_nothing(spark):
    rng = np.random.default_rng(12)
    rows = [("S", D0 + dt.timedelta(days=i), *map(float, rng.normal(size=2)), int(rng.integers(0, 2))) for i in range(400)]
    table = spark.createDataFrame(rows, "symbol string, date date, a double, b double, label int")
    train, test = table.where("day(date) % 3 > 0"), table.where("day(date) % 3 = 0")

    def search(size):
        found = neighbours.approx_knn_direction(train, test, ["a", "b"], width=8, rotations=1, rows_per_partition=size)
        return {r.date: r.p_up for r in found.collect()}

    assert search(10) == search(1000)


def test_daily_report_shape(spark):
    from trendcast.plans import daily

    rows = daily.quote_to_trend_report(spark, os.path.join(data_root(), "sf0.001")).collect()
    assert rows
    by_symbol = {}
    for r in rows:
        by_symbol.setdefault(r.symbol, []).append(r)
        assert r.real in ("↑ ALTA", "↓ BAIXA") and r.predicted in ("↑ ALTA", "↓ BAIXA")
        assert r.date_text == r.date.strftime("%d/%m/%Y")
    for group in by_symbol.values():
        assert sorted(r.rank for r in group) == list(range(1, len(group) + 1)) and len(group) <= 5
