"""DuckDB SQL queries over vehicle tracks."""

# Common table expressions over ``used_tracks`` and ``used_config``, which each statement defines first.
INDICATOR_CTES = """
cameras AS (
    SELECT camera_id, roi.*, meters_per_pixel_y, counting_line_y, time_window_sec FROM used_config
    WHERE roi.x_max > roi.x_min AND roi.y_max > roi.y_min AND time_window_sec > 0
      AND NOT isnan(roi.x_min + roi.x_max + roi.y_min + roi.y_max + meters_per_pixel_y + counting_line_y)
),
calibrated AS (SELECT DISTINCT * FROM used_tracks JOIN cameras USING (camera_id)),
kept AS (
    SELECT * REPLACE (if(isnan(width), NULL, width) AS width, if(isnan(height), NULL, height) AS height) FROM calibrated
    WHERE isfinite(time_sec) AND x_center BETWEEN x_min AND x_max AND y_center BETWEEN y_min AND y_max
),
paired AS (
    SELECT *, lag(y_center) OVER track AS prev_y, lag(time_sec) OVER track AS prev_t FROM kept
    WINDOW track AS (PARTITION BY camera_id, video_path, track_id ORDER BY time_sec, frame_idx)
),
steps AS (
    SELECT *, floor(time_sec / time_window_sec)::BIGINT * time_window_sec AS window_start_sec,
        abs(y_center - prev_y) * meters_per_pixel_y / nullif(time_sec - prev_t, 0) AS raw_speed,
        CASE WHEN raw_speed > 0 AND raw_speed < 60 THEN raw_speed END AS speed_mps,
        coalesce(prev_y > counting_line_y AND counting_line_y >= y_center, false) AS crosses
    FROM paired
),
first_crossings AS (
    SELECT camera_id, video_path, track_id, time_window_sec, min(time_sec) AS cross_time_sec
    FROM steps WHERE crosses GROUP BY ALL
),
occupied AS (
    SELECT camera_id, video_path, frame_idx, time_window_sec, avg(time_sec) AS time_sec,
        sum(coalesce(width * height, 0)) AS bbox_area,
        sum(coalesce(width * height, 0)) / any_value((x_max - x_min) * (y_max - y_min)) AS occupancy_ratio
    FROM kept GROUP BY ALL
),
flow AS (
    SELECT camera_id, video_path, floor(cross_time_sec / time_window_sec)::BIGINT * time_window_sec AS window_start_sec,
        count(DISTINCT track_id) AS flow_count
    FROM first_crossings GROUP BY ALL
),
speed AS (
    SELECT camera_id, video_path, window_start_sec, avg(speed_mps) AS speed_mean_mps
    FROM steps WHERE speed_mps IS NOT NULL GROUP BY ALL
),
occupancy AS (
    SELECT camera_id, video_path, floor(time_sec / time_window_sec)::BIGINT * time_window_sec AS window_start_sec,
        avg(occupancy_ratio) AS occupancy_mean
    FROM occupied GROUP BY ALL
),
series AS (
    SELECT *, speed_mean_mps * 3.6 AS speed_mean_kmh
    FROM flow FULL JOIN speed USING (camera_id, video_path, window_start_sec)
        FULL JOIN occupancy USING (camera_id, video_path, window_start_sec)
)
"""

_WITH_ALL_TRACKS = f"WITH used_tracks AS (FROM tracks), used_config AS (FROM camera_config), {INDICATOR_CTES}"

ON_TIME_TRACKS_CTES = f"""
used_tracks AS (
    SELECT tracks.* FROM tracks JOIN videos USING (video_path)
    WHERE (epoch_us(sent_at) - epoch_us(started_at)) / 1e6 - time_sec BETWEEN 0 AND 120
),
used_config AS (FROM camera_config), {INDICATOR_CTES}
"""

TRAFFIC_TIMESERIES = f"{_WITH_ALL_TRACKS} SELECT * FROM series"
WINDOW_FLOW = f"{_WITH_ALL_TRACKS} SELECT * FROM flow"
WINDOW_SPEED = f"{_WITH_ALL_TRACKS} SELECT * FROM speed"
WINDOW_OCCUPANCY = f"{_WITH_ALL_TRACKS} SELECT * FROM occupancy"
FLOW_EVENTS = f"{_WITH_ALL_TRACKS} SELECT camera_id, video_path, track_id, cross_time_sec FROM first_crossings"
FRAME_BOX_AREA = f"{_WITH_ALL_TRACKS} SELECT camera_id, video_path, frame_idx, bbox_area, time_sec FROM occupied"
FRAME_OCCUPANCY = f"{_WITH_ALL_TRACKS} SELECT camera_id, video_path, frame_idx, time_sec, occupancy_ratio FROM occupied"

ROWS_IN_ROI = f"""{_WITH_ALL_TRACKS}
SELECT camera_id, video_path, frame_idx, time_sec, track_id, x_center, y_center, width, height FROM kept
"""

TRACK_STEPS = f"""{_WITH_ALL_TRACKS}
SELECT camera_id, video_path, track_id, frame_idx, time_sec, y_center, prev_y, prev_t FROM steps
"""

LINE_CROSSINGS = f"""{_WITH_ALL_TRACKS}
SELECT camera_id, video_path, track_id, frame_idx, time_sec, prev_y, y_center FROM steps WHERE crosses
"""

INSTANT_SPEEDS = f"""{_WITH_ALL_TRACKS}
SELECT camera_id, video_path, track_id, frame_idx, time_sec, speed_mps FROM steps WHERE speed_mps IS NOT NULL
"""

MULTI_RESOLUTION_TIMESERIES = " UNION ALL ".join(f"""(
    WITH used_tracks AS (FROM tracks),
    used_config AS (
        SELECT * REPLACE ({length}::BIGINT AS time_window_sec) FROM camera_config WHERE time_window_sec > 0
    ), {INDICATOR_CTES}
    SELECT camera_id, video_path, {length}::BIGINT AS time_window_sec, * EXCLUDE (camera_id, video_path) FROM series
    )""" for length in (10, 60, 300))

DIRECTIONAL_FLOW = f"""{_WITH_ALL_TRACKS},
moves AS (
    SELECT *, CASE WHEN y_center < prev_y THEN 'up' ELSE 'down' END AS direction,
        crosses OR (prev_y < counting_line_y AND counting_line_y <= y_center) AS passes
    FROM steps WHERE y_center <> prev_y
),
counted AS (
    SELECT *, passes AND row_number() OVER (
        PARTITION BY camera_id, video_path, track_id, direction, passes ORDER BY time_sec, frame_idx
    ) = 1 AS counts
    FROM moves
)
SELECT camera_id, video_path, window_start_sec, direction, count(*) FILTER (counts) AS flow_count,
    count(speed_mps) AS speed_samples, avg(speed_mps) * 3.6 AS speed_mean_kmh
FROM counted WHERE counts OR speed_mps IS NOT NULL GROUP BY ALL
"""

VEHICLE_PASSAGES = f"""{_WITH_ALL_TRACKS}
SELECT camera_id, video_path, track_id, count(*) AS observations, min(time_sec) AS first_sec,
    max(time_sec) AS last_sec, min(time_sec) FILTER (crosses) AS cross_time_sec,
    avg(speed_mps) * 3.6 AS speed_mean_kmh, max(speed_mps) * 3.6 AS speed_max_kmh,
    coalesce(sum(time_sec - prev_t) FILTER (y_center = prev_y), 0) AS stopped_sec
FROM steps GROUP BY ALL
"""

COUNTING_LINE_SWEEP = f"""{_WITH_ALL_TRACKS},
tried AS (SELECT *, unnest([1, 2, 3, 4, 5, 6, 7]) AS position FROM steps),
lines AS (SELECT *, y_min + position * (y_max - y_min) / 8 AS line_y FROM tried),
caught AS (
    SELECT camera_id, position, line_y,
        count(DISTINCT (video_path, track_id)) FILTER (prev_y > line_y AND line_y >= y_center) AS vehicles,
        count(DISTINCT (video_path, track_id)) FILTER (crosses) AS current_vehicles
    FROM lines GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY camera_id ORDER BY vehicles DESC, position) = 1 AS is_best FROM caught
"""

TRACK_QUALITY_AUDIT = f"""{_WITH_ALL_TRACKS},
raw AS (SELECT camera_id, video_path, count(*) AS raw_rows FROM tracks GROUP BY ALL),
different AS (
    SELECT camera_id, video_path, count(*) AS distinct_rows,
        count(*) FILTER (isfinite(time_sec) AND NOT isnan(x_center) AND NOT isnan(y_center)) AS usable_rows
    FROM calibrated GROUP BY ALL
)
SELECT camera_id, video_path, raw_rows, raw_rows - distinct_rows AS repeated_rows,
    distinct_rows - usable_rows AS unusable_rows, usable_rows - count(track_id) AS outside_rows,
    count(track_id) AS kept_rows, count(*) FILTER (time_sec = prev_t) AS zero_time_pairs,
    count(*) FILTER (raw_speed <= 0) AS still_pairs, count(*) FILTER (raw_speed >= 60) AS too_fast_pairs,
    count(speed_mps) AS speed_samples,
    count(*) FILTER (crosses) - count(DISTINCT track_id) FILTER (crosses) AS recrossings
FROM raw JOIN different USING (camera_id, video_path) LEFT JOIN steps USING (camera_id, video_path)
GROUP BY camera_id, video_path, raw_rows, distinct_rows, usable_rows
"""
