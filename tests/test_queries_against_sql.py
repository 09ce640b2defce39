"""Every query with a SQL equivalent returns the same rows, columns and types as DuckDB."""

import pytest

from lanewatch.queries import (
    deliveries,
    deliveries_sql,
    footage,
    footage_sql,
    history,
    history_sql,
    live,
    live_sql,
    models,
    monitoring,
    monitoring_sql,
    tracks,
    tracks_sql,
)
from tests.support import assert_same_table, run_sql

QUERY_SQL_PAIRS = [
    (footage.frame_clock, footage_sql.FRAME_TIMES),
    (footage.vehicle_boxes, footage_sql.VEHICLE_BOXES),
    (footage.vehicle_boxes_by_frame, footage_sql.VEHICLE_BOXES_BY_FRAME),
    (footage.detection_class_mix, footage_sql.DETECTION_CLASS_MIX),
    (footage.stitch_track_fragments, footage_sql.STITCHED_VEHICLES),
    (tracks.traffic_timeseries, tracks_sql.TRAFFIC_TIMESERIES),
    (tracks.multi_resolution_timeseries, tracks_sql.MULTI_RESOLUTION_TIMESERIES),
    (tracks.tracks_to_risk_windows, history_sql.RISK_WINDOWS_OF_TRACKS),
    (tracks.filter_roi, tracks_sql.ROWS_IN_ROI),
    (tracks.track_steps, tracks_sql.TRACK_STEPS),
    (tracks.line_crossings, tracks_sql.LINE_CROSSINGS),
    (tracks.flow_events, tracks_sql.FLOW_EVENTS),
    (tracks.instant_speeds, tracks_sql.INSTANT_SPEEDS),
    (tracks.frame_box_area, tracks_sql.FRAME_BOX_AREA),
    (tracks.frame_occupancy, tracks_sql.FRAME_OCCUPANCY),
    (tracks.window_flow, tracks_sql.WINDOW_FLOW),
    (tracks.window_speed, tracks_sql.WINDOW_SPEED),
    (tracks.window_occupancy, tracks_sql.WINDOW_OCCUPANCY),
    (tracks.merge_indicators, tracks_sql.TRAFFIC_TIMESERIES),
    (tracks.directional_flow, tracks_sql.DIRECTIONAL_FLOW),
    (tracks.vehicle_passages, tracks_sql.VEHICLE_PASSAGES),
    (tracks.counting_line_sweep, tracks_sql.COUNTING_LINE_SWEEP),
    (tracks.track_quality_audit, tracks_sql.TRACK_QUALITY_AUDIT),
    (history.risk_windows, history_sql.RISK_WINDOWS),
    (history.feature_matrix_from_files, history_sql.FEATURE_MATRIX),
    (history.label_risky_windows, history_sql.LABELLED_WINDOWS),
    (history.window_features, history_sql.WINDOW_FEATURES),
    (history.preview, history_sql.FIRST_RISK_WINDOWS),
    (history.multi_lead_labels, history_sql.MULTI_LEAD_LABELS),
    (history.forward_labels, history_sql.FORWARD_LABELS),
    (history.dataset_summary, history_sql.DATASET_SUMMARY),
    (history.nearest_window, history_sql.REQUESTED_READINGS),
    (history.latest_window, history_sql.LATEST_WINDOW),
    (history.sharp_changes, history_sql.SHARP_CHANGES),
    (history.sharp_change_outcomes, history_sql.SHARP_CHANGE_OUTCOMES),
    (history.series_gaps, history_sql.SERIES_GAPS),
    (history.congestion_episodes, history_sql.CONGESTION_EPISODES),
    (history.pre_accident_profile, history_sql.PRE_ACCIDENT_PROFILE),
    (history.hourly_traffic_profile, history_sql.HOURLY_TRAFFIC_PROFILE),
    (history.camera_accident_rates, history_sql.CAMERA_ACCIDENT_RATES),
    (deliveries.validate_recordings, deliveries_sql.RECORDING_VALIDATION),
    (deliveries.load_camera_configs, deliveries_sql.CALIBRATION_FILES),
    (deliveries.upsert_camera_configs, deliveries_sql.MERGED_CALIBRATIONS),
    (deliveries.recalibrate_timeseries, deliveries_sql.RECALIBRATED_TIMESERIES),
    (deliveries.merge_late_tracks, deliveries_sql.TIMESERIES_WITH_LATE_TRACKS),
    (models.balanced_weights, history_sql.CLASS_WEIGHTS),
    (monitoring.score_with_stored_forest, monitoring_sql.STORED_FOREST_SCORES),
    (monitoring.stored_forest_report, monitoring_sql.STORED_FOREST_REPORT),
    (monitoring.alert_episodes, monitoring_sql.ALERT_EPISODES),
    (monitoring.accident_warning_times, monitoring_sql.ACCIDENT_WARNING_TIMES),
    (monitoring.alert_threshold_sweep, monitoring_sql.ALERT_THRESHOLD_SWEEP),
    (monitoring.risk_calibration, monitoring_sql.RISK_CALIBRATION),
    (monitoring.patrol_ranking, monitoring_sql.PATROL_RANKING),
    (live.stream_track_events, live_sql.ON_TIME_TRACK_EVENTS),
    (live.stream_timeseries, live_sql.ON_TIME_TIMESERIES),
    (live.stream_rolling_features, live_sql.ON_TIME_WINDOW_FEATURES),
    (live.stream_tracks_to_alerts, live_sql.ON_TIME_TRACK_ALERTS),
    (live.stream_camera_status, history_sql.CAMERA_STATUS),
]
parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    QUERY_SQL_PAIRS,
    ids=[query.__name__ for query, _ in QUERY_SQL_PAIRS],
)


@parametrize_queries
def test_matches_sql_on_sample_data(spark, sample_dir, query, sql):
    assert_same_table(query(spark, sample_dir), run_sql(sample_dir, sql))


@parametrize_queries
def test_matches_sql_on_edge_case_data(spark, odd_dir, query, sql):
    assert_same_table(query(spark, odd_dir), run_sql(odd_dir, sql))


@pytest.mark.usefixtures("nothing_is_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        tracks.merge_indicators,
        history.forward_labels,
        deliveries.merge_late_tracks,
        models.balanced_weights,
        live.stream_track_events,
    ],
)
def test_matches_sql_with_salted_lookup_joins(spark, odd_dir, query):
    assert_same_table(
        query(spark, odd_dir), run_sql(odd_dir, dict(QUERY_SQL_PAIRS)[query])
    )
