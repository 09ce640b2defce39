"""DuckDB SQL queries for the expected output of the streaming services after all input is processed."""

from lanewatch.queries.history_sql import DISTINCT_WINDOWS, FEATURES_CTE
from lanewatch.queries.monitoring_sql import SCORING_CTES
from lanewatch.queries.tracks_sql import ON_TIME_TRACKS_CTES

ON_TIME_TIMESERIES = f"WITH {ON_TIME_TRACKS_CTES} SELECT * FROM series"

ON_TIME_TRACK_EVENTS = f"""
WITH {ON_TIME_TRACKS_CTES}
SELECT camera_id, video_path, track_id, frame_idx, time_sec, speed_mps,
    crosses AND row_number()
        OVER (PARTITION BY camera_id, video_path, track_id, crosses ORDER BY time_sec, frame_idx) = 1
        AS first_crossing
FROM steps
"""

ON_TIME_WINDOW_FEATURES = f"""
WITH on_time AS (
    SELECT traffic_windows.* FROM traffic_windows JOIN videos USING (video_path)
    WHERE (epoch_us(sent_at) - epoch_us(started_at)) / 1e6 - window_start_sec BETWEEN 0 AND 600
),
series AS ({DISTINCT_WINDOWS} FROM on_time), {FEATURES_CTE}
SELECT * FROM featured
"""

ON_TIME_TRACK_ALERTS = f"""
WITH RECURSIVE {ON_TIME_TRACKS_CTES}, {SCORING_CTES}
SELECT s.camera_id, video_path, window_start_sec,
    make_timestamp(epoch_us(started_at) + window_start_sec * 1000000) AS window_time,
    flow_t, speed_t, occ_t, risk_prob, risk_class
FROM scored s JOIN videos USING (video_path) WHERE risk_prob >= 0.4
"""
