"""DuckDB reference SQL for the frame and detection queries that can be expressed in SQL."""

_READABLE_VIDEOS_CTE = "readable AS (FROM videos WHERE fps > 0 AND NOT isnan(fps) AND frame_count > 0 AND frame_width > 0)"

FRAME_TIMES = f"""
WITH {_READABLE_VIDEOS_CTE}
SELECT DISTINCT camera_id, video_path, frame_idx, frame_idx / fps AS time_sec
FROM frames JOIN readable USING (video_path) WHERE frame_idx BETWEEN 1 AND frame_count
"""

VEHICLE_BOXES = f"""
WITH {_READABLE_VIDEOS_CTE}
SELECT DISTINCT detection_id, video_path, frame_idx, frame_idx / fps AS time_sec, x1, y1, x2 - x1 AS width,
    y2 - y1 AS height, class_id, if(isnan(confidence), NULL, confidence) AS confidence
FROM detections JOIN readable USING (video_path)
WHERE frame_idx BETWEEN 1 AND frame_count AND class_id IN (2, 3, 5, 7) AND isfinite(x1 + y1 + x2 + y2)
  AND x2 > x1 AND y2 > y1
"""

VEHICLE_BOXES_BY_FRAME = f"""
WITH {_READABLE_VIDEOS_CTE},
grid AS (
    SELECT *, unnest(generate_series(1, frame_count)) AS frame_idx FROM readable SEMI JOIN detections USING (video_path)
),
filled AS (
    SELECT video_path, frame_idx,
        list(struct_pack(detection_id, x1, y1, width, height, confidence, class_id) ORDER BY detection_id) AS boxes
    FROM ({VEHICLE_BOXES}) GROUP BY ALL
)
SELECT camera_id, video_path, frame_idx, frame_idx / fps AS time_sec, coalesce(boxes, []) AS boxes
FROM grid LEFT JOIN filled USING (video_path, frame_idx)
"""

DETECTION_CLASS_MIX = """
WITH classes AS (
    SELECT camera_id,
        CASE class_id WHEN 2 THEN 'car' WHEN 3 THEN 'motorcycle' WHEN 5 THEN 'bus' WHEN 7 THEN 'truck' ELSE 'other' END
            AS vehicle_class,
        count(*) AS detections, avg(if(isnan(confidence), NULL, confidence)) AS confidence_mean
    FROM (SELECT DISTINCT * FROM detections) JOIN videos USING (video_path) GROUP BY ALL
)
SELECT camera_id, vehicle_class, detections, detections / sum(detections) OVER (PARTITION BY camera_id) AS share,
    confidence_mean
FROM classes
"""

STITCHED_VEHICLES = """
WITH RECURSIVE ends AS (
    SELECT camera_id, video_path, track_id,
        min({f: frame_idx, x: x_center, y: y_center, w: width, h: height}) AS head,
        max({f: frame_idx, x: x_center, y: y_center, w: width, h: height}) AS tail
    FROM tracks WHERE isfinite(x_center + y_center + width + height) AND width > 0 AND height > 0 GROUP BY ALL
),
candidates AS (
    SELECT camera_id, video_path, a.track_id AS lost, b.track_id AS found, b.head.f - a.tail.f AS gap,
        a.tail.x + coalesce((a.tail.x - a.head.x) / nullif(a.tail.f - a.head.f, 0), 0) * gap AS x,
        a.tail.y + coalesce((a.tail.y - a.head.y) / nullif(a.tail.f - a.head.f, 0), 0) * gap AS y,
        least(x + a.tail.w / 2, b.head.x + b.head.w / 2) - greatest(x - a.tail.w / 2, b.head.x - b.head.w / 2) AS wide,
        least(y + a.tail.h / 2, b.head.y + b.head.h / 2) - greatest(y - a.tail.h / 2, b.head.y - b.head.h / 2) AS high,
        greatest(wide, 0) * greatest(high, 0) AS shared,
        shared / (a.tail.w * a.tail.h + b.head.w * b.head.h - shared) AS iou
    FROM ends a JOIN ends b USING (camera_id, video_path) WHERE b.head.f - a.tail.f BETWEEN 1 AND 30
),
links AS MATERIALIZED (
    SELECT camera_id, video_path, unnest([lost, found]) AS track_id, unnest([found, lost]) AS other
    FROM candidates WHERE iou >= 0.3
),
reach AS (
    SELECT camera_id, video_path, track_id, track_id AS origin FROM ends
    UNION
    SELECT camera_id, video_path, other, origin FROM reach JOIN links USING (camera_id, video_path, track_id)
),
vehicles AS (SELECT camera_id, video_path, track_id, min(origin) AS vehicle_id FROM reach GROUP BY ALL)
SELECT *, count(*) OVER (PARTITION BY camera_id, video_path, vehicle_id) AS fragments FROM vehicles
"""
