"""Tests that the built-in queries match their reference SQL and handle empty tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from hazeline.plans import (
    anomalies,
    forecasts,
    ingest,
    network,
    quality,
    streams,
    summaries,
)
from hazeline.plans.catalog import discover_queries
from tests.support import assert_same_rows, run_sql, require_sample_dir, to_arrow_table

REFERENCE_SQL_BY_QUERY = {
    ingest.read_csv_feed: ingest.TYPED_FEED_SQL,
    ingest.csv_feed_quarantine: ingest.REJECTED_LINES_SQL,
    ingest.read_json_uploads: ingest.TYPED_UPLOADS_SQL,
    ingest.load_station_register: ingest.REGISTER_PROBLEMS_SQL,
    ingest.validate_edges: ingest.EDGE_PAIRS_SQL,
    quality.clean_readings: quality.CLEAN_READINGS_SQL,
    quality.clean_prefer_complete: quality.MOST_COMPLETE_COPIES_SQL,
    quality.time_features: quality.CALENDAR_FEATURES_SQL,
    quality.cleaning_audit: quality.CLEANING_AUDIT_SQL,
    quality.duplicate_conflicts: quality.CONFLICTING_COPIES_SQL,
    quality.late_arrival_report: quality.ARRIVAL_DELAYS_SQL,
    quality.reporting_gaps: quality.OUTAGES_SQL,
    quality.stuck_sensor_runs: quality.STUCK_RUNS_SQL,
    quality.implausible_values: quality.IMPLAUSIBLE_VALUES_SQL,
    summaries.line_stats: summaries.LINE_STATISTICS_SQL,
    summaries.hourly_peaks_top200: summaries.HOURLY_PEAKS_SQL,
    summaries.station_peak_profile: summaries.PEAK_PROFILES_SQL,
    summaries.weekly_profile: summaries.TYPICAL_WEEK_SQL,
    summaries.zone_transport_stats: summaries.ZONE_STATISTICS_SQL,
    summaries.event_holiday_effect: summaries.OCCASION_EFFECTS_SQL,
    summaries.daily_worst_stations: summaries.DUSTIEST_PER_DAY_SQL,
    summaries.passenger_exposure: summaries.DAILY_EXPOSURE_SQL,
    summaries.daily_limit_exceedances: summaries.LIMIT_EXCEEDANCES_SQL,
    summaries.traffic_pollution_fit: summaries.TRAFFIC_FITS_SQL,
    summaries.pollution_map_grid: summaries.MAP_GRID_SQL,
    summaries.pollution_rose: summaries.DUST_BY_DIRECTION_SQL,
    summaries.latest_snapshot: summaries.LATEST_SNAPSHOT_SQL,
    summaries.hourly_series: summaries.BRIDGED_SERIES_SQL,
    summaries.next_hour_features: summaries.NEXT_HOUR_EXAMPLES_SQL,
    anomalies.station_pollution_index: anomalies.POLLUTION_INDEX_SQL,
    anomalies.zscore_anomalies: anomalies.ANOMALY_SCORES_SQL,
    anomalies.anomaly_report: anomalies.FLAGGED_READINGS_SQL,
    anomalies.anomaly_counts: anomalies.FLAGS_PER_STATION_SQL,
    anomalies.anomaly_episodes: anomalies.EPISODES_SQL,
    anomalies.anomaly_flag_revisions: anomalies.FLAG_REVISIONS_SQL,
    anomalies.window_scores_backfill: anomalies.WINDOW_SCORES_SQL,
    anomalies.trailing_anomalies: anomalies.TRAILING_SCORES_SQL,
    anomalies.hour_of_day_anomalies: anomalies.UNUSUAL_FOR_THE_HOUR_SQL,
    network.station_degrees: network.DEGREES_SQL,
    network.network_components: network.COMPONENTS_SQL,
    network.pollution_propagation: network.LATEST_PROPAGATION_SQL,
    network.passenger_flow_propagation: network.TRAFFIC_PROPAGATION_SQL,
    network.daily_propagation: network.DAILY_PROPAGATION_SQL,
    network.wind_propagation: network.WIND_PROPAGATION_SQL,
    network.linked_anomalies: network.LINKED_ANOMALIES_SQL,
    network.link_lag_correlation: network.LAGGED_CORRELATIONS_SQL,
    forecasts.supervised_table: forecasts.SUPERVISED_EXAMPLES_SQL,
    forecasts.feature_vectors: forecasts.ONE_HOT_EXAMPLES_SQL,
    forecasts.persistence_metrics: forecasts.BASELINE_ERRORS_SQL,
    streams.stream_monitor_job: streams.MONITORED_READINGS_SQL,
    streams.stream_monitor_restart: streams.MONITORED_WINDOWS_SQL,
    streams.stream_window_stats: streams.WINDOW_STATISTICS_SQL,
    streams.stream_anomaly_alerts: streams.WINDOW_ALERTS_SQL,
    streams.stream_late_readings: streams.LATE_LINES_SQL,
    streams.stream_latest_state: streams.LATEST_STATE_SQL,
    streams.stream_history_scores: streams.INSTANT_SCORES_SQL,
    streams.stream_zone_trend: streams.ZONE_TREND_SQL,
    streams.stream_silent_stations: streams.SILENCES_SQL,
    streams.stream_hourly_propagation: streams.HOURLY_PROPAGATION_SQL,
}


@pytest.fixture(scope="module")
def folder_of(odd_dir, empty_dir) -> Callable[[str], str]:
    return lambda tables: {"odd": odd_dir, "empty": empty_dir}.get(
        tables
    ) or require_sample_dir("sf0.001")


@pytest.fixture(scope="module")
def results(request, new_session, folder_of) -> Iterator[dict[tuple, Future]]:
    """Run the selected test cases concurrently, since one small Spark job leaves most cores idle."""

    def run_query(query, tables: str):
        session = new_session(as_on_large_data=tables == "odd")
        return to_arrow_table(query(session, folder_of(tables)))

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("query", list(REFERENCE_SQL_BY_QUERY))
def test_query_matches_reference_sql(results, folder_of, query, tables):
    expected = run_sql(REFERENCE_SQL_BY_QUERY[query], folder_of(tables))
    assert expected.num_rows > 0 or tables == "sample"
    assert_same_rows(results[query, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("query", list(discover_queries().values()))
def test_query_handles_empty_tables(results, query, tables):
    one_row_per_model = query is forecasts.forecast_train_eval
    assert results[query, tables].result().num_rows == (2 if one_row_per_model else 0)
