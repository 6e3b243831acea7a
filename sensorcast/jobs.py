"""Every job by name, for the command-line runner."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sensorcast.plans import dashboard, feature_view, ingest, lag_forecast, models, monitoring, refits, renewal, training
from sensorcast.sources import payloads, prediction_files, sensor_csv, stations, stores
from sensorcast.streaming import alerts
from sensorcast.streaming import ingest as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # ingest
    "request_plan": ingest.request_plan,
    "backfill_window": ingest.backfill_window,
    "first_valid_payload": payloads.first_valid_payload,
    "payload_rejects": payloads.payload_rejects,
    "decode_hourly": payloads.decode_hourly,
    "hourly_join": payloads.hourly_join,
    "daily_feature_rollup": ingest.daily_feature_rollup,
    "backfill_feature_tables": ingest.backfill_feature_tables,
    "decode_current_reading": payloads.decode_current_reading,
    "decode_daily_weather": payloads.decode_daily_weather,
    "daily_increment": ingest.daily_increment,
    "daily_run_rejects": ingest.daily_run_rejects,
    "incremental_ingest_stream": streaming.incremental_ingest_stream,
    "refetch_ranges": ingest.refetch_ranges,
    "band_change_alerts": alerts.band_change_alerts,
    # sensor files and stations
    "sensor_daily_labels": sensor_csv.sensor_daily_labels,
    "sensor_file_status": sensor_csv.sensor_file_status,
    "sensor_line_quarantine": sensor_csv.sensor_line_quarantine,
    "sensor_site_spread": sensor_csv.sensor_site_spread,
    "station_registry": stations.station_registry,
    # stored tables
    "current_feature_rows": stores.current_feature_rows,
    "current_label_rows": stores.current_label_rows,
    "compact_stores": stores.compact_stores,
    "upsert_daily_features": ingest.upsert_daily_features,
    "upsert_daily_labels": ingest.upsert_daily_labels,
    "store_coverage": training.store_coverage,
    "date_spine": training.date_spine,
    # training frames
    "training_set": training.training_set,
    "lag_features": training.lag_features,
    "training_eligibility": training.training_eligibility,
    "last_n_dates": training.last_n_dates,
    "feature_view_rows": feature_view.feature_view_rows,
    # models
    "train_station_forests": models.train_station_forests,
    "train_via_feature_view": feature_view.train_via_feature_view,
    "fit_station_forests": models.fit_station_forests,
    "fit_forests_grouped": models.fit_forests_grouped,
    "fit_lag_forests": models.fit_lag_forests,
    "score_stations": models.score_stations,
    "scoring_window": models.scoring_window,
    "truth_window": models.truth_window,
    "forecast_stations": models.forecast_stations,
    "forecast_report": models.forecast_report,
    "retrain_after_backfill": renewal.retrain_after_backfill,
    "refresh_forecasts": renewal.refresh_forecasts,
    "forecast_error_by_lead": monitoring.forecast_error_by_lead,
    "station_drift": monitoring.station_drift,
    "rolling_refit_backtest": refits.rolling_refit_backtest,
    "train_with_live_readings": refits.train_with_live_readings,
    "forecast_unmodelled_stations": refits.forecast_unmodelled_stations,
    "lag_forecast_recursive": lag_forecast.lag_forecast_recursive,
    "backtest_station_models": models.backtest_station_models,
    "lag_vs_baseline_report": models.lag_vs_baseline_report,
    "lag_report_skips": models.lag_report_skips,
    "lag_gain_same_days": models.lag_gain_same_days,
    "reconcile_features": models.reconcile_features,
    "stations_with_model": models.stations_with_model,
    "empty_station_report": models.empty_station_report,
    # earlier predictions and dashboards
    "parse_prediction_files": prediction_files.parse_prediction_files,
    "prediction_file_status": prediction_files.prediction_file_status,
    "split_horizon": dashboard.split_horizon,
    "horizon_counts": dashboard.horizon_counts,
    "hindcast_mae": dashboard.hindcast_mae,
    "forecast_head": dashboard.forecast_head,
    "hindcast_tail": dashboard.hindcast_tail,
    "aqi_band_counts": dashboard.aqi_band_counts,
    "station_dashboard_summary": dashboard.station_dashboard_summary,
    "chart_series": dashboard.chart_series,
    "format_summary": dashboard.format_summary,
}
