"""Flagship models kept in tables: the coming session, past years, single series.  Changed prices are made up."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from trendcast.operators.logistic import fit_logistic_groups, fit_logistic_series, score_logistic
from trendcast.plans import features, forecasting, signals

FEATURES = list(features.FLAGSHIP_FEATURES)


def newton(x, y):
    """The optimum by plain Newton steps on scaled features; returns a scoring function."""
    mean, sd = x.mean(0), x.std(0)
    design = lambda v: np.column_stack([(v - mean) / sd, np.ones(len(v))])
    w, penalty = np.zeros(x.shape[1] + 1), np.diag([1.0] * x.shape[1] + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design(x) @ w))
        hessian = (design(x) * (p * (1 - p))[:, None]).T @ design(x) + penalty
        w = w - np.linalg.solve(hessian, design(x).T @ (p - y) + penalty @ w)
    return lambda v: 1 / (1 + np.exp(-design(v) @ w))


@pytest.fixture(scope="module")
def rows(spark, sf001):
    """Complete feature rows with the day of their next close."""
    frame = features.flagship_feature_rows(spark, sf001).toPandas()
    series = signals.flagship_series(spark, sf001).toPandas().sort_values(["symbol", "date"])
    series["next_date"] = series.groupby("symbol")["date"].shift(-1)
    return frame.merge(series[["symbol", "date", "next_date"]], on=["symbol", "date"]).sort_values(["symbol", "date"])


def test_walk_forward_equals_separate_fits(spark, sf001, rows, tmp_path):
    got = signals.walk_forward_forecasts(spark, sf001, str(tmp_path)).toPandas()
    got["year"] = pd.to_datetime(got["date"]).dt.year
    years = sorted({d.year for d in rows["date"]} - {2020})
    assert sorted(set(got["year"])) == years
    for year in years:
        train = rows[rows["next_date"] < dt.date(year, 1, 1)]
        test = rows[[d.year == year for d in rows["date"]]]
        wanted = newton(train[FEATURES].to_numpy(), train["label"].to_numpy())(test[FEATURES].to_numpy())
        part = got[got["year"] == year].sort_values(["symbol", "date"])
        assert set(part["n_train"]) == {len(train)}
        assert list(part["date"]) == list(test["date"]) and list(part["label"]) == list(test["label"])
        np.testing.assert_allclose(part["p_up"], wanted, atol=1e-8)
        assert list(part["prediction"]) == list((part["p_up"] >= 0.44).astype(int))
    assert spark.read.parquet(f"{tmp_path}/accuracy").count() == len(years)


def test_later_prices_never_change_an_earlier_model(spark, sf001, tmp_path):
    prices = spark.read.parquet(f"{sf001}/price_history.parquet")
    later = F.when(F.col("date") >= "2023-01-01", F.col("close") * F.rand(3)).otherwise(F.col("close"))
    prices.withColumn("close", later).write.parquet(f"{tmp_path}/price_history.parquet")
    early = lambda folder: signals.walk_forward_forecasts(spark, folder).where("date < '2022-12-01'")
    both = early(sf001).join(early(str(tmp_path)).select("symbol", "date", F.col("p_up").alias("again")), ["symbol", "date"])
    assert both.count() == early(sf001).count() > 0
    assert both.where("abs(p_up - again) > 1e-9").count() == 0


def test_next_session_uses_the_flagship_model(spark, sf001, tmp_path):
    got = signals.next_session_signals(spark, sf001, str(tmp_path / "model")).toPandas().set_index("symbol")
    days = signals.flagship_series(spark, sf001).toPandas().sort_values("date").groupby("symbol").last()
    assert dict(got["date"]) == dict(days["date"])
    assert set(got["signal"].dropna()) <= {"↑ ALTA", "↓ BAIXA"}
    # The kept model gives the flagship's own scores on the flagship's test rows.
    test = features.flagship_feature_rows(spark, sf001)
    scored = score_logistic(test, spark.read.parquet(str(tmp_path / "model")), FEATURES).select("symbol", "date", "p_up")
    flagship = forecasting.forecast_logistic(spark, sf001).withColumnRenamed("p_up", "wanted")
    both = scored.join(flagship, ["symbol", "date"])
    assert both.count() == flagship.count() > 0
    assert both.where("abs(p_up - wanted) > 1e-6").count() == 0


def prices(spark, tmp_path, closes):
    """A price table with the given closes of each symbol on days from 2020 on."""
    rows = [
        (symbol, dt.date(2020, 1, 1) + dt.timedelta(days=i), c, 1.0)
        for symbol, series in closes.items()
        for i, c in enumerate(series)
    ]
    spark.createDataFrame(rows, "symbol string, date date, close double, volume double").write.parquet(
        f"{tmp_path}/price_history.parquet"
    )
    return str(tmp_path)


def walk(days, seed):
    return np.round(100 * np.exp(np.random.default_rng(seed).normal(0, 0.02, days).cumsum()), 2).tolist()


def test_newest_days_without_features_get_no_call(spark, tmp_path):
    table = prices(spark, tmp_path, {"A": walk(200, 1), "NEW": [1.0, 2.0], "GAP": [*walk(99, 2), None]})
    got = {r["symbol"]: r for r in signals.next_session_signals(spark, table).collect()}
    assert got["A"]["p_up"] is not None and got["A"]["prediction"] in (0, 1)
    for symbol in ("NEW", "GAP"):
        assert got[symbol]["p_up"] is got[symbol]["prediction"] is got[symbol]["signal"] is None
    assert got["GAP"]["close"] is None


def test_no_training_rows_stop_the_job(spark, tmp_path):
    with pytest.raises(ValueError, match="no training rows"):
        signals.next_session_signals(spark, prices(spark, tmp_path, {"A": walk(45, 1)}))


def test_each_series_has_its_own_model(spark, tmp_path):
    closes = {"A": walk(300, 1), "a ": walk(300, 2), "UP": [float(i) for i in range(1, 200)], "NEW": walk(30, 4)}
    table = prices(spark, tmp_path / "all", closes)
    got = signals.series_forecasts(spark, table, str(tmp_path / "out")).toPandas()
    assert set(got["symbol"]) == {"A", "a "}
    unfitted = {r["symbol"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/out/unfitted").collect()}
    assert unfitted == {"UP": "all training rows have the same label", "NEW": "no training rows"}
    alone = forecasting.forecast_logistic(spark, prices(spark, tmp_path / "one", {"A": closes["A"]})).toPandas()
    both = got[got["symbol"] == "A"].merge(alone, on="date")
    assert len(both) == 30
    np.testing.assert_allclose(both["p_up_x"], both["p_up_y"], atol=1e-6)


def test_separable_and_constant_features_have_an_optimum(spark):
    rows = [("g", float(i > 5) * 100, 7.0, int(i > 5)) for i in range(12)]
    train = spark.createDataFrame(rows, "g string, x double, k double, label int")
    for models in (fit_logistic_groups(train, ["x", "k"], ["g"]), fit_logistic_series(train, ["x", "k"], "g")):
        (model,) = models.collect()
        assert model["n_train"] == 12 and model["weights"][1] == 0 and model["deviations"][1] == 1
        p = [r["p_up"] for r in score_logistic(train, models, ["x", "k"], ["g"]).orderBy("x").collect()]
        # At the optimum the weight equals the summed errors on the scaled feature, which is -1 or 1 here.
        assert model["weights"][0] == pytest.approx(sum(p[:6]) + sum(1 - v for v in p[6:]), abs=1e-6)
