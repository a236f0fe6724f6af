"""Hand-derived cases for parsing, indicators, scaling, metrics and the search bookkeeping."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendcast.functions import parsing
from trendcast.functions.formatting import percent_text
from trendcast.operators import indicators, metrics, models, quotes, scaling, search, series

D0 = dt.date(2024, 1, 1)


def _series(spark, closes, symbol="AAA"):
    rows = [(symbol, D0 + dt.timedelta(days=i), float(c) if c is not None else None, 1.0) for i, c in enumerate(closes)]
    return spark.createDataFrame(rows, "symbol string, date date, close double, volume double")


def _col(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


@pytest.mark.parametrize(
    "text,price,volume,suffix",
    [
        ("161.092", 161092.0, 161.092, None),
        ("1.234,56", 1234.56, 0.0, None),
        ("-7,5", -7.5, -7.5, None),
        ("1e3", 1000.0, 1000.0, None),
        ("8,43B", 0.0, 8430000000.0, "B"),
        ("9,87m", 0.0, 9870000.0, "M"),
        ("512,3K", 0.0, 512.3 * 1000, "K"),
        ("1.234,5M", 0.0, 0.0, "M"),
        ("B5", 0.0, 5000000000.0, None),
        ("1MB", 0.0, 0.0, "B"),
        ("1d", 0.0, 0.0, "D"),
        ("-", 0.0, 0.0, "NO_VOLUME"),
        ("", 0.0, 0.0, None),
        ("nan", 0.0, 0.0, "N"),
    ],
)
def test_number_parsing(spark, text, price, volume, suffix):
    row = spark.createDataFrame([(text,)], "t string").select(
        parsing.parse_price("t").alias("p"), parsing.parse_volume("t").alias("v"), parsing.volume_suffix("t").alias("s")
    ).first()
    assert row["p"] == price
    assert row["v"] == volume
    assert row["s"] == suffix


def test_line_validation(spark):
    # Invented export lines covering the kept and dropped shapes.
    lines = [
        (1, '"02.12.2025","161.092","x","x","x","8,43B","x"'),
        (2, '"2.1.2025","100","x","x","x","1K"'),
        (3, '"03.12.2025","100","x","x","x"'),
        (4, '"04.12.2025","100"'),
        (5, '"2025-12-05","100","x","x","x","1K"'),
        (6, '"31.02.2025","100","x","x","x","1K"'),
        (7, "06.12.2025,100,x,x,x,1K"),
        (8, '﻿"Data","Fech.","Abert.","Max.","Min.","Vol.","Var.%"'),
        (9, "   \r"),
    ]
    df = spark.createDataFrame(
        [(i, " aaa3 ", "f.csv", i, t, dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)) for i, t in lines],
        "line_id bigint, symbol string, file_path string, line_no int, text string, exported_at timestamp, landed_at timestamp",
    )
    clean = {r.line_id: r for r in quotes.clean_quote_lines(df).collect()}
    assert sorted(clean) == [1, 2]
    assert clean[1].symbol == "AAA3" and clean[1].date == dt.date(2025, 12, 2)
    assert clean[1].close == 161092.0 and clean[1].volume == 8430000000.0
    assert clean[2].date == dt.date(2025, 1, 2)
    reasons = {r.line_id: r.reason for r in quotes.rejected_quote_lines(df).collect()}
    assert reasons == {3: "short", 4: "short", 5: "bad_date", 6: "bad_date", 7: "short", 8: "header", 9: "empty"}


def test_series_cases(spark):
    df = indicators.add_indicators(
        _series(spark, [100, 110, 99, 99, 120]), ["ret", "sma_5", "momentum_3", "label", "delta"]
    )
    assert _col(df, "ret")[0] is None
    assert _col(df, "ret")[1:] == pytest.approx([0.1, -0.1, 0.0, 0.2121212121])
    assert _col(df, "sma_5") == [None, None, None, None, pytest.approx(105.6)]
    assert _col(df, "momentum_3")[3:] == pytest.approx([0.99, 1.0909090909])
    assert _col(df, "label") == [1, 0, 0, 1, 0]


def test_zero_close_returns(spark):
    df = indicators.add_indicators(_series(spark, [100, 0, 50]), ["ret"])
    assert _col(df, "ret") == [None, -1.0, None]


def test_rsi_cases(spark):
    rising = indicators.add_indicators(_series(spark, range(1, 61)), ["rsi_14", "volatility_5"])
    rsi = _col(rising, "rsi_14")
    assert rsi[:13] == [None] * 13 and all(v == 100.0 for v in rsi[13:])
    vol = _col(rising, "volatility_5")
    assert vol[:5] == [None] * 5 and vol[5] is not None
    falling = indicators.add_indicators(_series(spark, range(60, 0, -1)), ["rsi_14", "label"])
    assert all(v == 0.0 for v in _col(falling, "rsi_14")[13:])
    assert set(_col(falling, "label")) == {0}
    flat = indicators.add_indicators(_series(spark, [5.0] * 60), ["rsi_14"])
    assert set(_col(flat, "rsi_14")) == {None}
    closes = [100.0]
    for i in range(20):
        closes.append(closes[-1] + (2 if i % 2 == 0 else -1))
    alt = _col(indicators.add_indicators(_series(spark, closes), ["rsi_14"]), "rsi_14")
    assert alt[13] == pytest.approx(70.0) and alt[14] == pytest.approx(66.6666667)


def test_symbols_do_not_affect_each_other(spark):
    a = _series(spark, [1, 2, 3, 5, 4, 6, 7], "A")
    b = _series(spark, [9, 3, 4, 4, 8, 1, 2], "B")
    both = indicators.add_indicators(a.unionByName(b), ["ret", "sma_5", "label"]).where("symbol = 'A'")
    alone = indicators.add_indicators(a, ["ret", "sma_5", "label"])
    assert both.orderBy("date").collect() == alone.orderBy("date").collect()


def test_scaling_cases(spark):
    df = spark.createDataFrame([(1.0, "train"), (3.0, "train"), (5.0, "test")], "x double, split string")
    train = sorted(r.z_x for r in scaling.standardize_train(df, ["x"]).collect())
    assert train == pytest.approx([-1.0, 1.0, 3.0])
    every = sorted(r.z_x for r in scaling.standardize_all(df, ["x"]).collect())
    assert every == pytest.approx([-1.224745, 0.0, 1.224745], rel=1e-6)


def _scored(spark):
    rows = [(1, 0.9), (1, 0.44), (1, 0.43), (0, 0.5), (0, 0.1)]
    df = spark.createDataFrame([(7, y, p) for y, p in rows], "run_id bigint, label int, p_up double")
    return df.withColumn("prediction", F.when(F.col("p_up") >= 0.44, 1).otherwise(0))


def test_confusion_and_report(spark):
    scored = _scored(spark)
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(scored).collect()}
    assert cells == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    report = {r.row: r for r in metrics.classification_report(scored).collect()}
    assert report["0"].f1 == pytest.approx(0.5) and report["1"].precision == pytest.approx(2 / 3)
    assert report["macro avg"].f1 == pytest.approx(0.583333, rel=1e-5)
    assert report["weighted avg"].f1 == pytest.approx(0.6)
    assert report["accuracy"].precision == pytest.approx(0.6) and report["accuracy"].support == 5


def test_percent_text_rounds_half_even(spark):
    df = spark.createDataFrame([(23, 30), (1, 1), (1, 8), (3, 8), (0, 0)], "c long, n long")
    got = [r.t for r in df.select(percent_text("c", "n").alias("t")).collect()]
    assert got == ["76.67%", "100.00%", "12.50%", "37.50%", None]


def test_search_records_and_best(spark):
    accs = [0.0, 0.5, 0.5, 0.7, 0.6, 0.7]
    df = spark.createDataFrame(
        [(i, D0, "m", 0, 0.40 + 0.02 * i, a) for i, a in enumerate(accs)],
        "run_id bigint, start_date date, model string, model_pos int, threshold double, accuracy double",
    )
    assert sorted(r.run_id for r in search.search_records(df).collect()) == [1, 3]
    assert [r.run_id for r in search.best_configuration(df).collect()] == [3]
    zeros = df.withColumn("accuracy", F.lit(0.0))
    assert search.best_configuration(zeros).count() == 0


def test_logistic_matches_newton_solve(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(400, 3))
    y = (x @ np.array([1.5, -2.0, 0.5]) + rng.normal(size=400) > 0).astype(int)
    df = spark.createDataFrame([(*map(float, r), int(t)) for r, t in zip(x, y)], "a double, b double, c double, label int")
    model = models.fit_logistic(df, ["a", "b", "c"])
    # Newton's method on sum(log-loss) + |w|^2 / 2 with an unpenalised intercept.
    xb = np.hstack([x, np.ones((400, 1))])
    w = np.zeros(4)
    reg = np.diag([1.0, 1.0, 1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) + reg @ w
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        w -= np.linalg.solve(hess, grad)
    got = [c for _, c in models.logistic_terms(model, ["a", "b", "c"])]
    assert got == pytest.approx(list(w), abs=1e-6)


def test_no_training_rows_fails_clearly(spark):
    empty = spark.createDataFrame([], "a double, label int")
    with pytest.raises(ValueError, match="no training rows"):
        models.fit_logistic(empty, ["a"])


def test_knn_learns_a_planted_pattern(spark):
    rng = np.random.default_rng(3)
    pts = rng.uniform(-1, 1, size=(300, 2))
    lab = (pts[:, 0] ** 2 + pts[:, 1] ** 2 < 0.5).astype(int)
    rows = [("S", D0 + dt.timedelta(days=i), float(a), float(b), int(t)) for i, ((a, b), t) in enumerate(zip(pts, lab))]
    df = spark.createDataFrame(rows, "symbol string, date date, a double, b double, label int")
    train = df.where(F.col("date") < D0 + dt.timedelta(days=250))
    test = df.where(F.col("date") >= D0 + dt.timedelta(days=250))
    scored = models.knn_direction(train, test, ["a", "b"], 5).join(test, ["symbol", "date"])
    acc = scored.select(F.avg(((F.col("p_up") >= 0.5).cast("int") == F.col("label")).cast("int"))).first()[0]
    assert acc > 0.85


def test_flat_stretches(spark):
    df = _series(spark, [1.0] + [2.0] * 14 + [None] + [2.0] * 13 + [3.0])
    runs = series.flat_stretches(df).collect()
    assert [(r.n_rows, r.close) for r in runs] == [(14, 2.0)]
