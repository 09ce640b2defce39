"""DuckDB reference SQL for the delivery queries. Coverage is partial because DuckDB cannot parse CSV from a column."""

from lanewatch.queries.tracks_sql import (
    INDICATOR_CTES,
    ON_TIME_TRACKS_CTES,
    TRAFFIC_TIMESERIES,
)

RECORDING_VALIDATION = """
WITH named AS (
    SELECT camera_id, video_path, 'videos' AS source, NULL::DOUBLE AS seconds FROM videos
    UNION ALL SELECT camera_id, video_path, 'tracks', NULL FROM tracks
    UNION ALL SELECT camera_id, video_path, 'windows', NULL FROM traffic_windows
    UNION ALL SELECT camera_id, video_path, 'accidents', accident_time_sec FROM accidents
),
calibrations AS (
    SELECT camera_id, CASE
        WHEN isnan(roi.x_min + roi.x_max + roi.y_min + roi.y_max + meters_per_pixel_y + counting_line_y
            + time_window_sec) IS NOT false THEN 'incomplete'
        WHEN roi.x_max <= roi.x_min OR roi.y_max <= roi.y_min THEN 'bad_roi'
        WHEN time_window_sec <= 0 THEN 'bad_window' ELSE 'ok' END AS calibration
    FROM camera_config
),
catalogue AS (
    SELECT *, if(fps > 0 AND NOT isnan(fps) AND frame_count > 0 AND frame_width > 0, 'ok', 'unreadable') AS video
    FROM videos
)
SELECT camera_id, video_path, coalesce(calibration, 'missing') AS config_status,
    coalesce(video, 'missing') AS video_status, count(*) FILTER (source = 'tracks') AS track_rows,
    count(*) FILTER (source = 'windows') AS window_rows, count(*) FILTER (source = 'accidents') AS accident_rows,
    count(*) FILTER (
        source = 'accidents'
        AND (seconds IS NULL OR isnan(seconds) OR seconds < 0 OR (video = 'ok' AND seconds > frame_count / fps))
    ) AS stray_accidents
FROM named LEFT JOIN calibrations USING (camera_id) LEFT JOIN catalogue USING (camera_id, video_path) GROUP BY ALL
"""

_CALIBRATION_FILES_CTE = """
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body ELSE 'null' END AS document,
        ['$.roi.x_min', '$.roi.x_max', '$.roi.y_min', '$.roi.y_max', '$.meters_per_pixel_y', '$.counting_line_y',
         '$.time_window_sec'] AS paths
    FROM config_files
),
judged AS (
    SELECT file_path, camera_id, saved_at, [json_type(document, path) FOR path IN paths] AS types,
        [TRY_CAST(document ->> path AS DOUBLE) FOR path IN paths] AS numbers,
        CASE WHEN json_type(document) <> 'OBJECT' OR json_type(document, '$.roi') NOT IN ('OBJECT', 'NULL')
               OR list_has_any(types, ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT']) OR types[7] = 'DOUBLE' THEN 'malformed'
             WHEN list_count(numbers) < 7 THEN 'missing_key'
             WHEN numbers[2] <= numbers[1] OR numbers[4] <= numbers[3] THEN 'bad_roi'
             WHEN numbers[7] <= 0 THEN 'bad_window' ELSE 'ok' END AS status,
        CASE WHEN status = 'ok' THEN numbers END AS good
    FROM documents
),
files AS (
    SELECT file_path, camera_id, saved_at, status, good[1] AS x_min, good[2] AS x_max, good[3] AS y_min,
        good[4] AS y_max,
        good[5] AS meters_per_pixel_y, good[6] AS counting_line_y, good[7]::BIGINT AS time_window_sec
    FROM judged
)
"""
CALIBRATION_FILES = (
    f"WITH {_CALIBRATION_FILES_CTE} SELECT * EXCLUDE (saved_at) FROM files"
)

MERGED_CALIBRATIONS = f"""
WITH {_CALIBRATION_FILES_CTE},
newest AS (
    FROM files WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY camera_id ORDER BY saved_at DESC, file_path DESC) = 1
)
SELECT * EXCLUDE (file_path, saved_at, status), file_path AS source_file,
    CASE WHEN camera_id IN (SELECT camera_id FROM camera_config) THEN 'updated' ELSE 'inserted' END AS action
FROM newest
UNION ALL
SELECT camera_id, roi.*, meters_per_pixel_y, counting_line_y, time_window_sec, NULL, 'kept'
FROM camera_config ANTI JOIN newest USING (camera_id)
"""

RECALIBRATED_TIMESERIES = f"""
WITH used_tracks AS (FROM tracks),
used_config AS (
    SELECT *, struct_pack(x_min, x_max, y_min, y_max) AS roi FROM ({MERGED_CALIBRATIONS})
), {INDICATOR_CTES}
SELECT series.*, time_window_sec, action <> 'kept' AS recalibrated FROM series JOIN used_config USING (camera_id)
"""

TIMESERIES_WITH_LATE_TRACKS = f"""
SELECT whole.*, early.camera_id IS NULL AS is_new, early.flow_count AS old_flow_count,
    early.speed_mean_mps AS old_speed_mean_mps
FROM ({TRAFFIC_TIMESERIES}) whole
LEFT JOIN (WITH {ON_TIME_TRACKS_CTES} FROM series) early USING (camera_id, video_path, window_start_sec)
"""
