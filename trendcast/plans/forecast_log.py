"""Jobs over the forecast log: latest scores, labels, metrics, search records, reports.

Forecast rows are scored per run, symbol and date; labels follow from the
price series.  Every job starts from the same labelled view, so in one Spark
session the scan, de-duplication and label windows are planned the same way and
Spark's exchange reuse applies within a plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators import forecasts, metrics, reports, search
from trendcast.operators.forecasts import DEFAULT_THRESHOLD
from trendcast.plans.prices import SERIES_CTE, load_prices
from trendcast.sources.tables import read_table


def load_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "forecasts")


def load_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "forecast_runs")


def labelled(spark: SparkSession, table_dir: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    return forecasts.labelled_forecasts(
        load_forecasts(spark, table_dir), load_prices(spark, table_dir), threshold
    )


def latest_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    """One forecast per run, symbol and date: the most recent score."""
    return forecasts.latest_forecasts(load_forecasts(spark, table_dir))


LATEST_CTE = """
latest AS (
    SELECT run_id, symbol, date,
           arg_max(forecast_id, (scored_at, forecast_id)) AS forecast_id,
           arg_max(p_up, (scored_at, forecast_id)) AS p_up,
           max(scored_at) AS scored_at
    FROM forecasts
    GROUP BY run_id, symbol, date
)"""

LATEST_FORECASTS_SQL = f"WITH {LATEST_CTE} SELECT run_id, symbol, date, forecast_id, p_up, scored_at FROM latest"

LABELLED_CTE = f"""{SERIES_CTE},{LATEST_CTE},
labels AS (
    SELECT symbol, date, close,
           CASE WHEN lead(close) OVER w > close THEN 1 ELSE 0 END AS label,
           lead(date) OVER w AS next_date
    FROM series
    WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
labelled AS (
    SELECT l.run_id, l.symbol, l.date, s.close, s.label, l.p_up,
           CASE WHEN l.p_up >= 0.44 THEN 1 WHEN l.p_up < 0.44 THEN 0 END AS prediction
    FROM latest l JOIN labels s ON l.symbol = s.symbol AND l.date = s.date
    WHERE s.next_date IS NOT NULL
),
scored AS (SELECT * FROM labelled WHERE p_up IS NOT NULL)"""


def labelled_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every latest forecast with the real next-day direction and the predicted one."""
    return labelled(spark, table_dir)


LABELLED_FORECASTS_SQL = f"""
WITH {LABELLED_CTE}
SELECT run_id, symbol, date, close, label, p_up, prediction, prediction = label AS hit FROM labelled
"""


def forecast_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run, the share of correctly called directions at threshold 0.44."""
    return metrics.accuracy_summary(labelled(spark, table_dir))


FORECAST_ACCURACY_SQL = f"""
WITH {LABELLED_CTE}
SELECT run_id,
       count(p_up) AS n_scored,
       count(*) FILTER (WHERE prediction = label) AS n_correct,
       CASE WHEN count(p_up) > 0
            THEN (count(*) FILTER (WHERE prediction = label)) / count(p_up) END AS accuracy,
       count(*) FILTER (WHERE p_up IS NULL) AS n_unscored
FROM labelled
GROUP BY run_id
"""


def confusion_matrix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run, counts of real versus predicted direction; all four cells always present."""
    return metrics.confusion_matrix(labelled(spark, table_dir)).select(
        "run_id", F.col("label").cast("int"), F.col("prediction").cast("int"), "n"
    )


CONFUSION_MATRIX_SQL = f"""
WITH {LABELLED_CTE},
runs AS (SELECT DISTINCT run_id FROM scored),
cells(label, prediction) AS (VALUES (0, 0), (0, 1), (1, 0), (1, 1))
SELECT r.run_id, c.label, c.prediction,
       (SELECT count(*) FROM scored s
        WHERE s.run_id = r.run_id AND s.label = c.label AND s.prediction = c.prediction) AS n
FROM runs r CROSS JOIN cells c
"""


def classification_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run, precision, recall, F1 and support per class, plus accuracy and averages."""
    return metrics.classification_report(labelled(spark, table_dir))


CLASSIFICATION_REPORT_SQL = f"""
WITH {LABELLED_CTE},
counts AS (
    SELECT run_id,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
    FROM scored GROUP BY run_id
),
classes AS (
    SELECT run_id, '0' AS row, tn AS t, fn AS f_p, fp AS f_n, tn + fp AS support,
           tn + fp + fn > 0 AS present, tn + fp + fn + tp AS total
    FROM counts
    UNION ALL
    SELECT run_id, '1', tp, fp, fn, tp + fn, tp + fn + fp > 0, tn + fp + fn + tp FROM counts
),
per_class AS (
    SELECT run_id, row, support, present, total,
           coalesce(t / nullif(t + f_p, 0), 0) AS precision,
           coalesce(t / nullif(t + f_n, 0), 0) AS recall
    FROM classes
),
with_f1 AS (
    SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1
    FROM per_class WHERE present
)
SELECT run_id, row, precision, recall, f1, support FROM with_f1
UNION ALL
SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), any_value(total)
FROM with_f1 GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg',
       coalesce(sum(precision * support) / nullif(any_value(total), 0), 0),
       coalesce(sum(recall * support) / nullif(any_value(total), 0), 0),
       coalesce(sum(f1 * support) / nullif(any_value(total), 0), 0),
       any_value(total)
FROM with_f1 GROUP BY run_id
UNION ALL
SELECT run_id, 'accuracy', (tn + tp) / (tn + fp + fn + tp), (tn + tp) / (tn + fp + fn + tp),
       (tn + tp) / (tn + fp + fn + tp), tn + fp + fn + tp
FROM counts
"""


def threshold_sweep(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run, accuracy at the eleven thresholds 0.40, 0.42, ..., 0.60."""
    return metrics.threshold_sweep(labelled(spark, table_dir)).select("run_id", "threshold", "n", "accuracy")


SWEEP_CTE = f"""{LABELLED_CTE},
thresholds(threshold) AS (VALUES {", ".join(f"({t:.2f}::DOUBLE)" for t in metrics.SWEEP_THRESHOLDS)}),
sweep AS (
    SELECT s.run_id, t.threshold, count(*) AS n,
           avg(CASE WHEN (CASE WHEN s.p_up >= t.threshold THEN 1 ELSE 0 END) = s.label
                    THEN 1.0 ELSE 0.0 END) AS accuracy
    FROM scored s CROSS JOIN thresholds t
    GROUP BY s.run_id, t.threshold
),
candidates AS (
    SELECT w.run_id, r.start_date, r.model, r.model_pos, w.threshold, w.accuracy
    FROM sweep w JOIN forecast_runs r USING (run_id)
    WHERE r.experiment = 'grid'
)"""

THRESHOLD_SWEEP_SQL = f"WITH {SWEEP_CTE} SELECT run_id, threshold, n, accuracy FROM sweep"


def grid_candidates(spark: SparkSession, table_dir: str) -> DataFrame:
    sweep = metrics.threshold_sweep(labelled(spark, table_dir))
    return search.grid_candidates(sweep, load_runs(spark, table_dir))


def search_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Grid candidates that set a new accuracy record in search order."""
    return search.search_records(grid_candidates(spark, table_dir))


SEARCH_RECORDS_SQL = f"""
WITH {SWEEP_CTE}
SELECT run_id, start_date, model, model_pos, threshold, accuracy FROM (
    SELECT *, max(accuracy) OVER (ORDER BY start_date NULLS FIRST, model_pos NULLS LAST, threshold, run_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM candidates)
WHERE accuracy > coalesce(best_before, 0)
"""


def best_configuration(spark: SparkSession, table_dir: str) -> DataFrame:
    """The single best grid candidate; ties to earliest start, first model, lowest threshold."""
    return search.best_configuration(grid_candidates(spark, table_dir))


BEST_CONFIGURATION_SQL = f"""
WITH {SWEEP_CTE}
SELECT run_id, start_date, model, model_pos, threshold, accuracy FROM candidates
WHERE accuracy > 0
ORDER BY accuracy DESC, start_date NULLS FIRST, model_pos NULLS LAST, threshold, run_id
LIMIT 1
"""


def per_symbol_accuracy(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run and symbol, the hit rate of direction calls and the share of up days."""
    return metrics.hit_rate(labelled(spark, table_dir), ["run_id", "symbol"]).select(
        "run_id", "symbol", "n", "n_correct", "accuracy", "up_share"
    )


PER_SYMBOL_ACCURACY_SQL = f"""
WITH {LABELLED_CTE}
SELECT run_id, symbol, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
       (count(*) FILTER (WHERE prediction = label)) / count(*) AS accuracy,
       avg(label) AS up_share
FROM scored GROUP BY run_id, symbol
"""


def daily_hit_rate(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run and forecast date, the share of symbols called correctly."""
    return metrics.hit_rate(labelled(spark, table_dir), ["run_id", "date"]).select(
        "run_id", "date", "n", "n_correct", "accuracy", "up_share", "predicted_up_share"
    )


DAILY_HIT_RATE_SQL = f"""
WITH {LABELLED_CTE}
SELECT run_id, date, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS n_correct,
       (count(*) FILTER (WHERE prediction = label)) / count(*) AS accuracy,
       avg(label) AS up_share, avg(prediction) AS predicted_up_share
FROM scored GROUP BY run_id, date
"""


def trend_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run and symbol, the last five forecast days with arrows for the desk."""
    return reports.trend_report(labelled(spark, table_dir)).select(
        "run_id", "symbol", "date", F.col("rank").cast("int"), "date_text", "real", "predicted"
    )


TREND_REPORT_SQL = f"""
WITH {LABELLED_CTE}
SELECT * FROM (
    SELECT run_id, symbol, date,
           CAST(row_number() OVER (PARTITION BY run_id, symbol ORDER BY date DESC) AS INTEGER) AS rank,
           strftime(date, '%d/%m/%Y') AS date_text,
           CASE label WHEN 1 THEN '↑ ALTA' WHEN 0 THEN '↓ BAIXA' END AS real,
           CASE prediction WHEN 1 THEN '↑ ALTA' WHEN 0 THEN '↓ BAIXA' END AS predicted
    FROM labelled)
WHERE rank <= 5
"""


def signal_scorecard(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per forecast: date, real close, real and predicted arrows, hit or miss."""
    return reports.signal_scorecard(labelled(spark, table_dir))


SIGNAL_SCORECARD_SQL = f"""
WITH {LABELLED_CTE}
SELECT run_id, symbol, date, strftime(date, '%d/%m/%Y') AS date_text, close,
       CASE label WHEN 1 THEN '↑ ALTA' WHEN 0 THEN '↓ BAIXA' END AS real,
       CASE prediction WHEN 1 THEN '↑ ALTA' WHEN 0 THEN '↓ BAIXA' END AS predicted,
       CASE WHEN prediction IS NULL THEN NULL WHEN prediction = label THEN '✅' ELSE '❌' END AS result
FROM labelled
"""


def format_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run, accuracy at 0.44 as percentage text and the threshold as text."""
    summary = metrics.accuracy_summary(labelled(spark, table_dir))
    return reports.format_metrics(summary, DEFAULT_THRESHOLD)


FORMAT_METRICS_SQL = f"""
WITH {LABELLED_CTE},
acc AS (
    SELECT run_id, count(*) AS n, count(*) FILTER (WHERE prediction = label) AS c FROM scored GROUP BY run_id
)
SELECT run_id, c / n AS accuracy,
       printf('%.2f%%', round_even(CAST(c AS DECIMAL(38, 10)) * 100 / n, 2)) AS accuracy_text,
       '0.44' AS threshold_text
FROM acc
"""


def orphan_forecasts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Forecasts whose run or priced trading day does not exist, with the reason."""
    return forecasts.orphan_forecasts(
        load_forecasts(spark, table_dir), load_runs(spark, table_dir), load_prices(spark, table_dir)
    )


ORPHAN_FORECASTS_SQL = """
WITH days AS (
    SELECT symbol, date, max(date) OVER (PARTITION BY symbol) AS last_date
    FROM (SELECT DISTINCT symbol, date FROM price_history)
)
SELECT * FROM (
    SELECT f.forecast_id, f.run_id, f.symbol, f.date,
           CASE WHEN r.run_id IS NULL THEN 'unknown_run'
                WHEN d.date IS NULL THEN 'unknown_day'
                WHEN r.start_date IS NOT NULL AND f.date < r.start_date THEN 'before_start'
                WHEN f.date >= d.last_date THEN 'no_next_day' END AS reason
    FROM forecasts f
    LEFT JOIN forecast_runs r ON f.run_id = r.run_id
    LEFT JOIN days d ON f.symbol = d.symbol AND f.date = d.date)
WHERE reason IS NOT NULL
"""


def signal_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per run and day, the return of following the calls at threshold 0.44, against holding every scored symbol."""
    return forecasts.signal_returns(latest_forecasts(spark, table_dir), load_prices(spark, table_dir))


SIGNAL_RETURNS_SQL = f"""
WITH {SERIES_CTE},{LATEST_CTE},
gains AS (
    SELECT symbol, date, close, lead(close) OVER (PARTITION BY symbol ORDER BY date) AS next_close FROM series
),
daily AS (
    SELECT run_id, date, count(*) AS n, count(*) FILTER (WHERE p_up >= 0.44) AS n_long,
           coalesce(avg(next_close / close - 1) FILTER (WHERE p_up >= 0.44), 0) AS strategy_ret,
           avg(next_close / close - 1) AS market_ret
    FROM latest JOIN gains USING (symbol, date)
    WHERE p_up IS NOT NULL AND close > 0 AND next_close > 0
    GROUP BY run_id, date
),
valued AS (
    SELECT *, product(1 + strategy_ret) OVER w AS strategy_value, product(1 + market_ret) OVER w AS market_value
    FROM daily WINDOW w AS (PARTITION BY run_id ORDER BY date ROWS UNBOUNDED PRECEDING)
)
SELECT *, strategy_value / greatest(1, max(strategy_value) OVER (
           PARTITION BY run_id ORDER BY date ROWS UNBOUNDED PRECEDING)) AS value_to_peak
FROM valued
"""
