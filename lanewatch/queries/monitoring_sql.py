"""DuckDB SQL queries for monitoring the production forest."""

from lanewatch.queries.history_sql import (
    ACCIDENT_TIMES_CTE,
    FEATURES_CTE,
    HISTORY_CTE,
    LABELLED_CTE,
)
from lanewatch.schemas import FEATURE_COLUMNS

_SPLIT_FEATURE_VALUE = (
    "CASE feature "
    + " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURE_COLUMNS)
    + " END"
)

# Common table expressions over ``series``; the statement must begin WITH RECURSIVE.
SCORING_CTES = f"""{FEATURES_CTE},
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS n FROM featured),
walk AS (
    SELECT n, unnest((SELECT list(node_id) FROM forest_nodes WHERE is_root)) AS node_id FROM numbered
    UNION ALL
    SELECT n, if({_SPLIT_FEATURE_VALUE} <= threshold, left_id, right_id)
    FROM walk JOIN forest_nodes USING (node_id) JOIN numbered USING (n) WHERE feature IS NOT NULL
),
votes AS (
    SELECT n, avg(leaf_prob) AS risk_prob FROM walk JOIN forest_nodes USING (node_id) WHERE feature IS NULL GROUP BY n
),
scored AS (
    SELECT *, (risk_prob > 0.5)::INT AS prediction,
        CASE WHEN risk_prob >= 0.8 THEN 'High' WHEN risk_prob >= 0.4 THEN 'Medium' ELSE 'Low' END AS risk_class
    FROM numbered JOIN votes USING (n)
)
"""
_WITH_LABELLED_SCORES = f"""
WITH RECURSIVE {HISTORY_CTE}, {SCORING_CTES}, {LABELLED_CTE},
judged AS (SELECT scored.*, risk_label FROM scored JOIN labelled USING (camera_id, video_path, window_start_sec))
"""

STORED_FOREST_SCORES = f"""{_WITH_LABELLED_SCORES}
SELECT camera_id, video_path, window_start_sec, risk_prob, prediction, risk_class FROM scored
"""

STORED_FOREST_REPORT = f"""{_WITH_LABELLED_SCORES},
classes AS (
    SELECT camera_id, c::VARCHAR AS label, count(*) FILTER (risk_label = c) AS support,
        count(*) FILTER (prediction = c) AS predicted, count(*) FILTER (risk_label = c AND prediction = c) AS hits,
        coalesce(hits / nullif(predicted, 0), 0) AS p, coalesce(hits / nullif(support, 0), 0) AS r,
        coalesce(2 * p * r / nullif(p + r, 0), 0) AS f
    FROM (SELECT *, unnest([0, 1]) AS c FROM judged) GROUP BY camera_id, c HAVING support + predicted > 0
),
overall AS (
    SELECT camera_id, sum(support)::BIGINT AS windows, sum(hits) / windows AS accuracy,
        [avg(p), avg(r), avg(f)] AS plain, [sum(p * support), sum(r * support), sum(f * support)] AS weighted
    FROM classes GROUP BY camera_id
)
SELECT camera_id, label, p AS "precision", r AS recall, f AS f1, support FROM classes
UNION ALL SELECT camera_id, 'accuracy', accuracy, accuracy, accuracy, windows FROM overall
UNION ALL SELECT camera_id, 'macro avg', plain[1], plain[2], plain[3], windows FROM overall
UNION ALL SELECT camera_id, 'weighted avg', weighted[1] / windows, weighted[2] / windows, weighted[3] / windows, windows
FROM overall
"""

ALERT_EPISODES = f"""{_WITH_LABELLED_SCORES},
placed AS (
    SELECT *, row_number() OVER (PARTITION BY camera_id, video_path ORDER BY window_start_sec) AS place FROM judged
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY camera_id, video_path ORDER BY place) AS run
    FROM placed WHERE risk_prob >= 0.4
)
SELECT camera_id, video_path, min(window_start_sec) AS first_window_sec, max(window_start_sec) AS last_window_sec,
    count(*) AS windows, max(risk_prob) AS peak_prob, min(window_start_sec) FILTER (risk_prob >= 0.8) AS first_high_sec,
    bool_or(risk_label = 1) AS borne_out
FROM runs GROUP BY camera_id, video_path, run
"""

ACCIDENT_WARNING_TIMES = f"""{_WITH_LABELLED_SCORES}, {ACCIDENT_TIMES_CTE},
pairs AS (
    SELECT *, accident_time_sec - (window_start_sec + time_window_sec) AS lead_sec,
        lead_sec >= 0 AND accident_time_sec - window_start_sec <= 300 AS warns
    FROM accident_times JOIN scored USING (camera_id, video_path) JOIN camera_config USING (camera_id)
    WHERE time_window_sec > 0
)
SELECT camera_id, video_path, accident_time_sec, count(*) FILTER (warns) AS windows,
    max(risk_prob) FILTER (warns) AS peak_prob, max(lead_sec) FILTER (warns AND risk_prob >= 0.4) AS medium_lead_sec,
    max(lead_sec) FILTER (warns AND risk_prob >= 0.8) AS high_lead_sec
FROM pairs GROUP BY ALL
"""

ALERT_THRESHOLD_SWEEP = f"""{_WITH_LABELLED_SCORES},
tried AS (SELECT risk_prob, risk_label, unnest(range(1, 100))::INT AS threshold_pct FROM judged),
decided AS (SELECT *, risk_prob >= threshold_pct / 100 AS alerts FROM tried)
SELECT threshold_pct, count(*) FILTER (alerts AND risk_label = 1) AS true_alerts,
    count(*) FILTER (alerts AND risk_label = 0) AS false_alerts,
        count(*) FILTER (NOT alerts AND risk_label = 1) AS missed,
    count(*) FILTER (NOT alerts AND risk_label = 0) AS quiet,
    coalesce(true_alerts / nullif(true_alerts + false_alerts, 0), 0) AS "precision",
    coalesce(true_alerts / nullif(true_alerts + missed, 0), 0) AS recall,
    coalesce(false_alerts / nullif(false_alerts + quiet, 0), 0) AS false_alarm_rate
FROM decided GROUP BY threshold_pct
"""

RISK_CALIBRATION = f"""{_WITH_LABELLED_SCORES}
SELECT least(floor(10 * risk_prob), 9)::INT AS bucket, min(risk_class) AS risk_class, count(*) AS windows,
    count(*) FILTER (risk_label = 1) AS positives, avg(risk_prob) AS mean_prob, avg(risk_label) AS positive_rate,
    avg((risk_prob - risk_label) ** 2) AS brier
FROM judged GROUP BY bucket
"""

PATROL_RANKING = f"""{_WITH_LABELLED_SCORES},
hours AS (
    SELECT date_trunc('hour', make_timestamp(epoch_us(started_at) + window_start_sec * 1000000)) AS hour_start,
        s.camera_id, count(*) FILTER (risk_class = 'High') AS high_windows,
        count(*) FILTER (risk_class = 'Medium') AS medium_windows, max(risk_prob) AS peak_prob
    FROM scored s JOIN videos USING (video_path) GROUP BY ALL
)
SELECT hour_start,
    (row_number()
        OVER (PARTITION BY hour_start ORDER BY high_windows DESC, medium_windows DESC, camera_id))::INT AS rank,
    camera_id, high_windows, medium_windows, peak_prob
FROM hours WHERE high_windows + medium_windows > 0 QUALIFY rank <= 5
"""
