"""DuckDB SQL queries over the traffic indicator history."""

from lanewatch.queries.tracks_sql import TRAFFIC_TIMESERIES
from lanewatch.schemas import (
    FEATURE_COLUMNS,
    MEASURE_COLUMNS,
    ROLLING_COLUMNS,
    SIGNAL_NAMES,
    SIGNAL_COLUMNS,
)

DISTINCT_WINDOWS = """
SELECT DISTINCT camera_id, video_path, window_start_sec, flow_count,
    if(isnan(speed_mean_mps), NULL, speed_mean_mps) AS speed_mean_mps,
    if(isnan(occupancy_mean), NULL, occupancy_mean) AS occupancy_mean,
    if(isnan(speed_mean_kmh), NULL, speed_mean_kmh) AS speed_mean_kmh
"""
HISTORY_CTE = f"series AS ({DISTINCT_WINDOWS} FROM traffic_windows)"

# Common table expressions over ``series``.
LABELLED_CTE = """
labelled AS (
    SELECT *, EXISTS (
        SELECT 1 FROM accidents a
        WHERE a.camera_id = s.camera_id AND a.video_path = s.video_path
          AND accident_time_sec BETWEEN s.window_start_sec AND s.window_start_sec + 300
    )::INT AS risk_label
    FROM series s
)
"""
_ROLLING_STATS_SQL = ", ".join(
    f"""avg({name}_t) OVER recent AS {name}_mean_3, stddev_samp({name}_t) OVER recent AS {name}_std_3,
    {name}_std_3 / nullif({name}_mean_3, 0) AS {name}_cv_3, {name}_t - lag({name}_t) OVER recent AS {name}_delta_1"""
    for name in SIGNAL_NAMES
)
FEATURES_CTE = f"""
featured AS (
    SELECT camera_id, video_path, window_start_sec, {", ".join(f"coalesce({name}, 0) AS {name}" for name in FEATURE_COLUMNS)}
    FROM (
        SELECT *, {_ROLLING_STATS_SQL}
        FROM (SELECT *, flow_count::DOUBLE AS flow_t, speed_mean_kmh AS speed_t, occupancy_mean AS occ_t FROM series)
        WINDOW recent AS (PARTITION BY camera_id, video_path ORDER BY window_start_sec ROWS 2 PRECEDING)
    )
)
"""
_RISK_CTES = f"""{LABELLED_CTE}, {FEATURES_CTE},
risk AS (
    SELECT camera_id, video_path, window_start_sec, {", ".join(f"f.{name}" for name in MEASURE_COLUMNS)}, risk_label,
        {", ".join((*SIGNAL_COLUMNS, *ROLLING_COLUMNS))}
    FROM featured f JOIN labelled USING (camera_id, video_path, window_start_sec)
)
"""
_DELTAS_CTE = """
changes AS (
    SELECT *, speed_mean_kmh - lag(speed_mean_kmh) OVER recording AS speed_delta_1,
        flow_count - lag(flow_count) OVER recording AS flow_delta_1,
        speed_delta_1 <= -20 OR abs(flow_delta_1) >= 8 AS sharp
    FROM labelled WINDOW recording AS (PARTITION BY camera_id, video_path ORDER BY window_start_sec)
)
"""
ACCIDENT_TIMES_CTE = """
accident_times AS (
    SELECT DISTINCT camera_id, video_path, accident_time_sec FROM accidents WHERE isfinite(accident_time_sec)
)
"""

LABELLED_WINDOWS = f"WITH {HISTORY_CTE}, {LABELLED_CTE} SELECT * FROM labelled"
WINDOW_FEATURES = f"WITH {HISTORY_CTE}, {FEATURES_CTE} SELECT * FROM featured"
RISK_WINDOWS = f"WITH {HISTORY_CTE}, {_RISK_CTES} SELECT * FROM risk"
FIRST_RISK_WINDOWS = (
    f"{RISK_WINDOWS} ORDER BY camera_id, video_path, window_start_sec LIMIT 5"
)
RISK_WINDOWS_OF_TRACKS = (
    f"WITH series AS ({TRAFFIC_TIMESERIES}), {_RISK_CTES} SELECT * FROM risk"
)

FEATURE_MATRIX = f"""
SELECT camera_id, video_path, window_start_sec, risk_label, [{", ".join(FEATURE_COLUMNS)}]::DOUBLE[] AS features
FROM ({RISK_WINDOWS})
"""

DATASET_SUMMARY = f"""
SELECT feature, position::INT AS position, count(*) AS samples, count(*) FILTER (risk_label = 1) AS positives,
    min(value) AS min_value, max(value) AS max_value, avg(value) FILTER (risk_label = 0) AS mean_safe,
    avg(value) FILTER (risk_label = 1) AS mean_risky
FROM (
    SELECT risk_label, unnest({list(FEATURE_COLUMNS)}) AS feature, generate_subscripts(features, 1) AS position,
        unnest(features) AS value
    FROM ({FEATURE_MATRIX})
)
GROUP BY ALL
"""

CLASS_WEIGHTS = f"""
WITH {HISTORY_CTE}, {LABELLED_CTE},
sizes AS (
    SELECT risk_label, count(*) AS m, sum(m) OVER () AS n, (n * 3 + 9) // 10 AS t FROM labelled GROUP BY risk_label
),
held AS (
    SELECT *, t * m % n > 0 AND row_number() OVER (ORDER BY t * m % n DESC, risk_label) = 1 AS gets_spare,
        t * m // n + gets_spare::INT AS held_out
    FROM sizes
)
SELECT risk_label, (m - held_out)::BIGINT AS train_rows, held_out::BIGINT AS test_rows,
    (n - t) / (2 * train_rows) AS weight
FROM held
"""

MULTI_LEAD_LABELS = f"""
WITH {HISTORY_CTE},
waits AS (
    SELECT camera_id, video_path, window_start_sec,
        min(accident_time_sec - window_start_sec)
            FILTER (isfinite(accident_time_sec) AND accident_time_sec >= window_start_sec) AS seconds_to_accident
    FROM series LEFT JOIN accidents USING (camera_id, video_path) GROUP BY ALL
)
SELECT *, coalesce(seconds_to_accident <= 60, false)::INT AS label_60,
    coalesce(seconds_to_accident <= 300, false)::INT AS label_300,
    coalesce(seconds_to_accident <= 900, false)::INT AS label_900
FROM waits
"""

FORWARD_LABELS = f"""
WITH {HISTORY_CTE}, {ACCIDENT_TIMES_CTE},
closed AS (
    SELECT s.camera_id, video_path, window_start_sec, window_start_sec + time_window_sec AS window_end_sec,
        CASE WHEN isfinite(fps) AND fps > 0 THEN frame_count / fps END AS filmed_sec
    FROM series s JOIN camera_config USING (camera_id) LEFT JOIN videos USING (video_path) WHERE time_window_sec > 0
)
SELECT camera_id, video_path, window_start_sec, window_end_sec,
    count(*) FILTER (accident_time_sec >= window_start_sec AND accident_time_sec < window_end_sec) > 0 AS has_accident,
    CASE WHEN bool_or(accident_time_sec BETWEEN window_end_sec AND window_end_sec + 300) THEN 1
         WHEN bool_or(filmed_sec >= window_end_sec + 300) THEN 0 END AS forward_label
FROM closed LEFT JOIN accident_times USING (camera_id, video_path) GROUP BY ALL
"""

REQUESTED_READINGS = f"""
WITH {HISTORY_CTE},
chosen AS (
    SELECT * FROM risk_requests JOIN series USING (camera_id, video_path)
    QUALIFY row_number() OVER (
        PARTITION BY request_id
        ORDER BY CASE WHEN isfinite(target_sec) THEN abs(window_start_sec - target_sec) ELSE -window_start_sec END,
            window_start_sec
    ) = 1
),
shown AS (
    SELECT request_id, window_start_sec,
        printf('%02d:%02d', floor(window_start_sec / 60)::BIGINT, (window_start_sec % 60 + 60) % 60) AS mmss,
        printf('%.2f', coalesce(flow_count, 0)::DOUBLE) AS flow_text,
        printf('%.2f', coalesce(speed_mean_kmh, 0)) AS speed_text,
        printf('%.3f', coalesce(occupancy_mean, 0)) AS occ_text
    FROM chosen
)
SELECT * FROM (SELECT request_id FROM risk_requests) LEFT JOIN shown USING (request_id)
"""

CAMERA_STATUS = f"""
WITH {HISTORY_CTE}
SELECT s.camera_id, video_path, window_start_sec,
    make_timestamp(epoch_us(started_at) + window_start_sec * 1000000) AS window_time, {", ".join(MEASURE_COLUMNS)},
    count(*) OVER camera AS windows, (sum(coalesce(flow_count, 0)) OVER camera)::BIGINT AS vehicles
FROM series s JOIN videos USING (video_path)
WINDOW camera AS (PARTITION BY s.camera_id)
QUALIFY row_number() OVER (PARTITION BY s.camera_id ORDER BY window_time DESC, video_path DESC) = 1
"""
LATEST_WINDOW = f"SELECT * EXCLUDE (windows, vehicles) FROM ({CAMERA_STATUS})"

SHARP_CHANGES = f"""
WITH {HISTORY_CTE}, {LABELLED_CTE}, {_DELTAS_CTE}
SELECT camera_id, video_path, window_start_sec, speed_delta_1, flow_delta_1,
    row_number()
        OVER (PARTITION BY camera_id, video_path ORDER BY speed_delta_1 NULLS LAST, window_start_sec) AS drop_rank
FROM changes WHERE sharp
"""

SHARP_CHANGE_OUTCOMES = f"""
WITH {HISTORY_CTE}, {LABELLED_CTE}, {_DELTAS_CTE}
SELECT camera_id, count(*) AS windows, count(*) FILTER (sharp) AS flagged, count(*) FILTER (risk_label = 1) AS risky,
    count(*) FILTER (sharp AND risk_label = 1) AS hits, coalesce(hits / nullif(flagged, 0), 0) AS "precision",
    coalesce(hits / nullif(risky, 0), 0) AS recall
FROM changes GROUP BY camera_id
"""

SERIES_GAPS = f"""
WITH {HISTORY_CTE}
SELECT camera_id, video_path,
    lag(window_start_sec) OVER (PARTITION BY camera_id, video_path ORDER BY window_start_sec) + time_window_sec
        AS gap_start_sec,
    window_start_sec AS gap_end_sec, ceil((gap_end_sec - gap_start_sec) / time_window_sec)::BIGINT AS missing_windows
FROM series JOIN camera_config USING (camera_id) WHERE time_window_sec > 0
QUALIFY gap_end_sec > gap_start_sec
"""

CONGESTION_EPISODES = f"""
WITH {HISTORY_CTE}, {ACCIDENT_TIMES_CTE},
rated AS (
    SELECT *, coalesce(speed_mean_mps < 15, true) AS slow
    FROM series JOIN camera_config USING (camera_id) WHERE time_window_sec > 0
),
joined AS (
    SELECT *, lag(slow) OVER recording AND lag(window_start_sec) OVER recording + time_window_sec = window_start_sec
        AS continues
    FROM rated WINDOW recording AS (PARTITION BY camera_id, video_path ORDER BY window_start_sec)
),
numbered AS (
    SELECT *, count(*) FILTER (continues IS NOT true)
        OVER (PARTITION BY camera_id, video_path ORDER BY window_start_sec) AS episode
    FROM joined WHERE slow
),
episodes AS (
    SELECT camera_id, video_path, min(window_start_sec) AS start_sec,
        max(window_start_sec + time_window_sec) AS end_sec,
        count(*) AS windows, min(speed_mean_mps) AS speed_min_mps
    FROM numbered GROUP BY camera_id, video_path, episode
)
SELECT episodes.*, count(*) FILTER (accident_time_sec >= start_sec AND accident_time_sec < end_sec) AS accidents
FROM episodes LEFT JOIN accident_times USING (camera_id, video_path) GROUP BY ALL
"""

PRE_ACCIDENT_PROFILE = f"""
WITH {HISTORY_CTE}, {ACCIDENT_TIMES_CTE}
SELECT floor((window_start_sec - accident_time_sec) / 60)::INT AS minute_offset, count(*) AS pairs,
    count(DISTINCT (camera_id, video_path, accident_time_sec)) AS accidents, avg(flow_count) AS flow_mean,
    avg(speed_mean_kmh) AS speed_mean_kmh, avg(occupancy_mean) AS occupancy_mean
FROM accident_times JOIN series USING (camera_id, video_path)
WHERE floor((window_start_sec - accident_time_sec) / 60) BETWEEN -15 AND 9 GROUP BY ALL
"""

HOURLY_TRAFFIC_PROFILE = f"""
WITH {HISTORY_CTE}, {LABELLED_CTE}
SELECT l.camera_id, hour(make_timestamp(epoch_us(started_at) + window_start_sec * 1000000))::INT AS hour_utc,
    count(*) AS windows, avg(coalesce(flow_count, 0) * 60 / time_window_sec) AS flow_per_min,
    avg(speed_mean_kmh) AS speed_mean_kmh, avg(occupancy_mean) AS occupancy_mean, avg(risk_label) AS risky_share
FROM labelled l JOIN camera_config USING (camera_id) JOIN videos USING (video_path)
WHERE time_window_sec > 0 GROUP BY ALL
"""

CAMERA_ACCIDENT_RATES = f"""
WITH {HISTORY_CTE},
traffic AS (SELECT camera_id, coalesce(sum(flow_count), 0)::BIGINT AS vehicles FROM series GROUP BY ALL),
graded AS (
    SELECT camera_id, max(CASE lower(trim(severity, ' ')) WHEN 'high' THEN 3 WHEN 'medium' THEN 2 WHEN 'low' THEN 1
        ELSE 0 END) AS grade
    FROM accidents SEMI JOIN series USING (camera_id, video_path)
    WHERE isfinite(accident_time_sec) AND accident_time_sec >= 0 GROUP BY camera_id, video_path, accident_time_sec
)
SELECT camera_id, vehicles, count(grade) AS accidents, count(*) FILTER (grade = 3) AS high_count,
    count(*) FILTER (grade = 2) AS medium_count, count(*) FILTER (grade = 1) AS low_count,
    count(*) FILTER (grade = 0) AS unknown_count, count(grade) * 10000 / nullif(vehicles, 0) AS per_10k_vehicles
FROM traffic LEFT JOIN graded USING (camera_id) GROUP BY camera_id, vehicles
"""
