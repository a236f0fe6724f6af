"""Model jobs on table rows and on made-up prices that follow a pattern."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendcast.operators import hinge, models
from trendcast.plans import features, forecasting, search
from trendcast.plans.prices import load_series

GRID = "run_id bigint, experiment string, model string, model_pos int, start_date date, features array<string>, " \
       "scaling string, params struct<trees int, depth int, rate double, neighbours int, c double>, test_rows int"


def newton(x, y):
    w, penalty = np.zeros(x.shape[1] + 1), np.diag([1.0] * x.shape[1] + [0.0])
    design = np.column_stack([x, np.ones(len(x))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ w))
        w = w - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + penalty, design.T @ (p - y) + penalty @ w)
    return w


def test_flagship_weights_match_a_newton_solve(spark, sf001):
    labels = features.flagship_feature_rows(spark, sf001).select("symbol", "date", "label")
    rows = features.standardize_train(spark, sf001).where("split = 'train'").join(labels, ["symbol", "date"]).toPandas()
    wanted = newton(rows[[f"z_{f}" for f in features.FLAGSHIP_FEATURES]].to_numpy(), rows["label"].to_numpy())
    got = {r["term"]: r for r in forecasting.logistic_coefficients(spark, sf001).collect()}
    assert {r["n_train"] for r in got.values()} == {len(rows)}
    assert [got[t]["coefficient"] for t in (*features.FLAGSHIP_FEATURES, "intercept")] == pytest.approx(list(wanted), abs=1e-6)


def test_recent_model_matches_a_newton_solve(spark, sf001):
    exp = forecasting.RECENT
    rows = forecasting.split_rows(load_series(spark, sf001), exp).toPandas()
    x = rows[list(exp.features)].to_numpy(float)
    rows["p"] = 0.0
    x = (x - x.mean(0)) / x.std(0)
    train = (rows["split"] == "train").to_numpy()
    w = newton(x[train], rows["label"].to_numpy()[train])
    rows["p"] = 1 / (1 + np.exp(-(x @ w[:-1] + w[-1])))
    got = forecasting.forecast_recent(spark, sf001).toPandas().merge(rows[~train], on=["symbol", "date"])
    assert len(got) == (~train).sum() > 0
    np.testing.assert_allclose(got["p_up"], got["p"], atol=1e-6)


@pytest.fixture(scope="module")
def waves(spark, tmp_path_factory):
    """Closes of five symbols that swing evenly, so that the next direction follows from the last days."""
    folder = tmp_path_factory.mktemp("waves")
    rows = [
        (f"W{s}", dt.date(2022, 1, 1) + dt.timedelta(days=i), 100 + 10 * math.sin(i * 2 * math.pi / 16 + s) + 0.01 * s, 1e6 + i)
        for s in range(5) for i in range(500)
    ]
    prices = spark.createDataFrame(rows, "symbol string, date date, close double, volume double")
    prices.write.parquet(f"{folder}/price_history.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "job",
    [
        forecasting.forecast_logistic, forecasting.forecast_recent, forecasting.forecast_forest_volume,
        forecasting.forecast_forest_momentum, forecasting.forecast_boosted_lags, forecasting.kernel_svm_direction,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_learn_the_swing(spark, waves, job):
    scored = job(spark, waves).toPandas()
    assert len(scored) == 5 * 30 and set(scored["prediction"]) == {0, 1}
    assert (scored["label"] == scored["prediction"]).mean() > 0.9


def test_kernel_svm_learns_a_ring(spark):
    x = np.random.default_rng(4).uniform(-1, 1, (900, 2))
    rows = [
        ("A", dt.date(2020, 1, 1) + dt.timedelta(days=i), float(a), float(b), int(a * a + b * b < 0.6))
        for i, (a, b) in enumerate(x)
    ]
    table = spark.createDataFrame(rows, "symbol string, date date, a double, b double, label int")
    model = models.fit_kernel_svm(table.where("date < '2022-01-01'"), ["a", "b"])
    scored = model.score(table.where("date >= '2022-01-01'"))
    assert scored.where("p_up between 0 and 1 and prediction = label").count() > 0.9 * scored.count() > 0


def test_svm_keeps_only_inputs_and_leaves_parts_out(spark):
    rng = np.random.default_rng(5)
    x, part = rng.normal(size=(600, 2)), np.arange(600) % 3
    y = (x[:, 0] + rng.normal(size=600) > 0).astype(int)
    rows = [(float(a), float(b), int(label), int(p)) for (a, b), label, p in zip(x, y, part)]
    table = spark.createDataFrame(rows, "a double, b double, label int, part int")
    sums = hinge.FourierSums(rng.normal(size=(2, 20)), rng.uniform(0, 6, 20))
    pack = lambda rows: hinge.pack_rows(rows, ["a", "b"], F.col("label"), F.col("part"))
    blocks = pack(table).persist()
    assert sum(len(r[0]) for r in blocks.collect()) == 600 * 4 * 4  # two inputs, label and part, not 20 features
    whole, without = (hinge.fit_hinge(blocks, sums, [left_out], 1.0)[0] for left_out in (hinge.NONE, 2))
    np.testing.assert_allclose(without, hinge.fit_hinge(pack(table.where("part != 2")), sums, [hinge.NONE], 1.0)[0], atol=1e-3)
    features = math.sqrt(2 / 20) * np.cos(x @ sums.weights + sums.offsets)
    loss = lambda w: np.maximum(0, 1 - (2 * y - 1) * (features @ w[:-1] + w[-1])).sum() + w[:-1] @ w[:-1] / 2
    assert all(loss(whole) < loss(whole + step) for step in rng.normal(size=(200, 21)))
    blocks.unpersist()


def test_random_features_are_the_stated_function(spark):
    weights, offsets = np.array([[0.5, -1.0, 2.0], [1.5, 0.0, 1.0]]), np.array([0.1, 0.2, 0.3])
    table = spark.createDataFrame([(1.0, 2.0), (-3.0, 0.5)], "a double, b double")
    got = [r[0] for r in table.select(models.fourier_features(["a", "b"], weights, offsets)).collect()]
    np.testing.assert_allclose(got, math.sqrt(2 / 3) * np.cos(np.array([[1.0, 2.0], [-3.0, 0.5]]) @ weights + offsets))


def grid(*rows):
    """Grid rows of (model, start, features, scaling, params, test_rows)."""
    return [(i, "grid", m, i, start, f, scaling, p, n) for i, (m, start, f, scaling, p, n) in enumerate(rows)]


def test_search_obeys_every_setting_of_its_grid(spark, waves, tmp_path):
    day, both = dt.date(2022, 6, 1), ["ret", "momentum_3"]
    runs = grid(
        ("logistic", day, both, "all", None, 30),
        ("logistic", day, both, "train", None, 30),
        ("logistic", day, both, None, None, 30),
        ("logistic", day, ["above_sma_5"], "all", None, 30),
        ("logistic", None, both, "all", None, 30),
        ("logistic", day, both, "all", (None, None, None, None, 0.01), 30),
        ("logistic", day, both, "all", None, 7),
        ("knn", day, both, "all", (None, None, None, 3, None), 30),
        ("forest_small", day, both, "all", (5, 2, None, None, None), 30),
        ("boosting", day, both, "all", (5, 2, 0.05, None, None), 30),
    )
    spark.read.parquet(f"{waves}/price_history.parquet").write.parquet(f"{tmp_path}/price_history.parquet")
    spark.createDataFrame(runs, GRID).write.parquet(f"{tmp_path}/forecast_runs.parquet")
    scored, _ = search.search_scores(spark, str(tmp_path))
    scored = scored.toPandas()
    sizes = scored.groupby("run_id").size().to_dict()
    assert sizes == {i: 35 if i == 6 else 150 for i in range(len(runs))}
    digests = scored.groupby("run_id")["p_up"].apply(lambda p: tuple(np.round(np.sort(p), 9)))
    assert len(set(digests)) == len(runs)

    # The first row is a plain logistic fit on features scaled over all rows from the start on.
    holdout = search.Holdout(day, tuple(both), "all", 30)
    rows = search.holdout_rows(load_series(spark, waves), [holdout]).toPandas()
    x = np.stack(rows["x"].to_numpy())
    x, train = (x - x.mean(0)) / x.std(0), (rows["split"] == "train").to_numpy()
    w = newton(x[train], rows["label"].to_numpy()[train])
    np.testing.assert_allclose(digests[0], np.sort(1 / (1 + np.exp(-(x[~train] @ w[:-1] + w[-1])))), atol=1e-7)


def test_search_flags_records_and_the_winner(spark, waves, tmp_path):
    runs = grid(*[("logistic", dt.date(2022, m, 1), ["ret", "momentum_3"], "all", None, 30) for m in (1, 4, 7)])
    spark.read.parquet(f"{waves}/price_history.parquet").write.parquet(f"{tmp_path}/price_history.parquet")
    spark.createDataFrame(runs, GRID).write.parquet(f"{tmp_path}/forecast_runs.parquet")
    found = search.model_search(spark, str(tmp_path)).orderBy("search_pos").collect()
    assert [r["search_pos"] for r in found] == list(range(1, 34))
    best = 0.0
    for r in found:
        assert r["is_record"] == (r["accuracy"] > best)
        best = max(best, r["accuracy"])
    assert [r["search_pos"] for r in found if r["is_best"]] == [r["search_pos"] for r in found if r["is_record"]][-1:]


def test_an_unknown_model_stops_the_search(spark):
    runs = spark.createDataFrame(grid(("oracle", None, None, None, None, None)), GRID)
    with pytest.raises(ValueError, match="unknown model 'oracle'"):
        search.grid_cells(runs)
