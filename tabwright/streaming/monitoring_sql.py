"""The final tables of :mod:`tabwright.streaming.monitoring`, stated in DuckDB SQL."""

from tabwright.plans.shared_sql import (
    NUMERIC_COLUMNS_EXPR,
    LABELLED_PREDICTIONS,
    TRAINING_STATISTICS,
    unpivot_numeric_columns,
)

STREAM_FEATURE_DRIFT = f"""
WITH readings AS (
    SELECT DISTINCT event_id AS id, scraped_at::DATE AS scraped_day, {NUMERIC_COLUMNS_EXPR} FROM listing_feed
)
SELECT scraped_day, column_name, count(*) AS n_events, count(*) - count(value) AS n_missing,
       avg(value) AS mean,
       avg(value - training.mean) / nullif(any_value(std_population), 0) AS mean_shift
FROM {unpivot_numeric_columns("readings")}
JOIN readings USING (id)
JOIN {TRAINING_STATISTICS} training USING (column_name)
GROUP BY scraped_day, column_name
"""

STREAM_RUN_METRICS = f"""
SELECT run_name, scored_at::DATE AS scored_day,
       count(*) FILTER (y = 1 AND p > 0.5) AS tp, count(*) FILTER (y = 0 AND p > 0.5) AS fp,
       count(*) FILTER (y = 1) - tp AS fn, count(*) FILTER (y = 0) - fp AS tn,
       (tp + tn) / count(*) AS accuracy, avg((y - p) ** 2) AS mse
FROM {LABELLED_PREDICTIONS} GROUP BY run_name, scored_day
"""
