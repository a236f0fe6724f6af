"""Every job that has a DuckDB statement of its result matches it on the test tables."""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same
from trendcast.plans import features, forecast_log, indicators, prices

CASES = [
    (prices.dedupe_price_history, prices.DEDUPE_PRICE_HISTORY_SQL, ["symbol", "date"]),
    (prices.chronological_index, prices.CHRONOLOGICAL_INDEX_SQL, ["symbol", "date"]),
    (prices.earliest_rows, prices.EARLIEST_ROWS_SQL, ["symbol", "date"]),
    (prices.latest_rows, prices.LATEST_ROWS_SQL, ["symbol", "date"]),
    (prices.prices_since, prices.PRICES_SINCE_SQL, ["symbol", "date"]),
    (prices.flat_stretches, prices.FLAT_STRETCHES_SQL, ["symbol", "first_date"]),
    (prices.price_table_profile, prices.PRICE_TABLE_PROFILE_SQL, ["column"]),
    (prices.price_quality_report, prices.PRICE_QUALITY_REPORT_SQL, ["symbol"]),
    (indicators.price_change, indicators.PRICE_CHANGE_SQL, ["symbol", "date"]),
    (indicators.simple_returns, indicators.SIMPLE_RETURNS_SQL, ["symbol", "date"]),
    (indicators.lagged_returns, indicators.LAGGED_RETURNS_SQL, ["symbol", "date"]),
    (indicators.moving_averages, indicators.MOVING_AVERAGES_SQL, ["symbol", "date"]),
    (indicators.rolling_volatility, indicators.ROLLING_VOLATILITY_SQL, ["symbol", "date"]),
    (indicators.rsi_14, indicators.RSI_14_SQL, ["symbol", "date"]),
    (indicators.momentum, indicators.MOMENTUM_SQL, ["symbol", "date"]),
    (indicators.price_vs_average, indicators.PRICE_VS_AVERAGE_SQL, ["symbol", "date"]),
    (indicators.next_day_label, indicators.NEXT_DAY_LABEL_SQL, ["symbol", "date"]),
    (indicators.indicator_snapshot, indicators.INDICATOR_SNAPSHOT_SQL, ["symbol"]),
    (features.feature_table, features.FEATURE_TABLE_SQL, ["symbol", "date"]),
    (features.feature_table_tail, features.FEATURE_TABLE_TAIL_SQL, ["symbol", "date"]),
    (features.class_balance, features.CLASS_BALANCE_SQL, ["symbol", "label"]),
    (features.flagship_feature_rows, features.FLAGSHIP_FEATURE_ROWS_SQL, ["symbol", "date"]),
    (features.holdout_split, features.HOLDOUT_SPLIT_SQL, ["symbol", "date"]),
    (features.split_row_counts, features.SPLIT_ROW_COUNTS_SQL, ["symbol", "split"]),
    (features.standardize_train, features.STANDARDIZE_TRAIN_SQL, ["symbol", "date"]),
    (features.standardize_all, features.STANDARDIZE_ALL_SQL, ["symbol", "date"]),
    (features.search_holdouts, features.SEARCH_HOLDOUTS_SQL, ["start_date", "symbol", "date"]),
    (forecast_log.latest_forecasts, forecast_log.LATEST_FORECASTS_SQL, ["run_id", "symbol", "date"]),
    (forecast_log.labelled_forecasts, forecast_log.LABELLED_FORECASTS_SQL, ["run_id", "symbol", "date"]),
    (forecast_log.forecast_accuracy, forecast_log.FORECAST_ACCURACY_SQL, ["run_id"]),
    (forecast_log.confusion_matrix, forecast_log.CONFUSION_MATRIX_SQL, ["run_id", "label", "prediction"]),
    (forecast_log.classification_report, forecast_log.CLASSIFICATION_REPORT_SQL, ["run_id", "row"]),
    (forecast_log.threshold_sweep, forecast_log.THRESHOLD_SWEEP_SQL, ["run_id", "threshold"]),
    (forecast_log.search_records, forecast_log.SEARCH_RECORDS_SQL, ["run_id", "threshold"]),
    (forecast_log.best_configuration, forecast_log.BEST_CONFIGURATION_SQL, None),
    (forecast_log.per_symbol_accuracy, forecast_log.PER_SYMBOL_ACCURACY_SQL, ["run_id", "symbol"]),
    (forecast_log.daily_hit_rate, forecast_log.DAILY_HIT_RATE_SQL, ["run_id", "date"]),
    (forecast_log.trend_report, forecast_log.TREND_REPORT_SQL, ["run_id", "symbol", "date"]),
    (forecast_log.signal_scorecard, forecast_log.SIGNAL_SCORECARD_SQL, ["run_id", "symbol", "date"]),
    (forecast_log.format_metrics, forecast_log.FORMAT_METRICS_SQL, ["run_id"]),
    (forecast_log.signal_returns, forecast_log.SIGNAL_RETURNS_SQL, ["run_id", "date"]),
    (forecast_log.orphan_forecasts, forecast_log.ORPHAN_FORECASTS_SQL, ["forecast_id"]),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, folder, job, sql, key):
    table_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, table_dir), table_dir, sql, key)


from trendcast.plans import quotes

QUOTE_CASES = [
    (quotes.clean_quote_exports, quotes.CLEAN_QUOTE_EXPORTS_SQL, ["line_id"]),
    (quotes.rejected_quote_lines, quotes.REJECTED_QUOTE_LINES_SQL, ["line_id"]),
    (quotes.merge_quote_exports, quotes.MERGE_QUOTE_EXPORTS_SQL, ["symbol", "date"]),
    (quotes.export_revisions, quotes.EXPORT_REVISIONS_SQL, ["symbol", "date"]),
    (quotes.price_versions, quotes.PRICE_VERSIONS_SQL, ["symbol", "date", "valid_from"]),
    (quotes.volume_suffixes, quotes.VOLUME_SUFFIXES_SQL, ["suffix"]),
    (quotes.landing_file_profile, quotes.LANDING_FILE_PROFILE_SQL, ["file_path", "landed_at"]),
    (quotes.export_file_coverage, quotes.EXPORT_FILE_COVERAGE_SQL, ["file_path"]),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql,key", QUOTE_CASES, ids=[c[0].__name__ for c in QUOTE_CASES])
def test_quote_jobs_match_duckdb(spark, folder, job, sql, key):
    table_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, table_dir), table_dir, sql, key)


def test_knn_direction_matches_duckdb(spark):
    from trendcast.plans import forecasting

    table_dir = os.path.join(data_root(), "sf0.01")
    assert_same(forecasting.knn_direction(spark, table_dir), table_dir, forecasting.KNN_DIRECTION_SQL, ["symbol", "date"])
