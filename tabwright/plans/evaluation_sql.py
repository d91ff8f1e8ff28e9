"""The results of :mod:`tabwright.plans.evaluation`, stated in DuckDB SQL."""

from tabwright.plans.shared_sql import LABELLED_PREDICTIONS, PREDICTIONS, roc_auc_sql
from tabwright.plans.validation_sql import KFOLD_ASSIGN

TOP_K_PREDICTIONS = f"""
SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY p DESC, id)::INT AS position,
       id, p AS expensive
FROM {PREDICTIONS} WHERE p IS NOT NULL QUALIFY position <= 100
"""

HEAD_ROWS = f"""
SELECT run_name, row_number() OVER (PARTITION BY run_name ORDER BY id)::INT AS position,
       id, p AS expensive
FROM {PREDICTIONS} QUALIFY position <= 5
"""

ATTACH_COLUMNS = f"""
SELECT id, p AS prediction, host_id, room_type, accommodates, expensive,
       CASE WHEN run_name IS NULL THEN 'listings' WHEN expensive IS NULL THEN 'predictions'
            ELSE 'both' END AS found_in
FROM (FROM {PREDICTIONS} WHERE run_name = 'run_a') FULL JOIN train_listings USING (id)
"""

TABLES_CLOSE = f"""
SELECT id, a.p AS value_a, b.p AS value_b,
       CASE WHEN b.run_name IS NULL THEN 'only_a' WHEN a.run_name IS NULL THEN 'only_b'
            WHEN a.p IS NULL OR b.p IS NULL THEN 'missing'
            WHEN abs(a.p - b.p) <= 1e-8 + 1e-5 * abs(b.p) THEN 'close' ELSE 'different'
       END AS status
FROM (FROM {PREDICTIONS} WHERE run_name = 'run_a') a
FULL JOIN (FROM {PREDICTIONS} WHERE run_name = 'run_b') b USING (id)
"""

MEAN_SQUARED_ERROR = f"""
SELECT run_name, count(expensive - p) AS n_rows, count(*) - count(expensive) AS n_unknown,
       count(expensive) - n_rows AS n_missing, avg((expensive - p) ** 2) AS mse
FROM {PREDICTIONS} LEFT JOIN train_listings USING (id) GROUP BY run_name
"""

LOG_LOSS = f"""
SELECT run_name, count(*) FILTER (usable) AS n_rows, count(*) - n_rows AS n_invalid,
       avg(-ln(greatest(q, 1e-15))) FILTER (usable) AS log_loss,
       avg(-ln(if(q > 0, q, 1))) FILTER (usable) AS lenient_log_loss
FROM (SELECT *, p BETWEEN 0 AND 1 AS usable, if(y = 1, p, 1 - p) AS q FROM {LABELLED_PREDICTIONS})
GROUP BY run_name
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT run_name, class, count(*) FILTER (y = class) AS support,
           count(*) FILTER (y = class AND guess = class) AS hits,
           coalesce(hits / nullif(count(*) FILTER (guess = class), 0), 0) AS precise,
           coalesce(hits / nullif(support, 0), 0) AS recall,
           coalesce(2 * precise * recall / nullif(precise + recall, 0), 0) AS f1,
           avg((y = guess)::INT) AS accuracy
    FROM (SELECT *, (p > 0.5)::INT AS guess, unnest([0, 1]) AS class FROM {LABELLED_PREDICTIONS})
    GROUP BY run_name, class HAVING bool_or(class IN (y, guess))
)
SELECT run_name, class::VARCHAR AS class_name, precise AS "precision", recall, f1, support, accuracy
FROM classes
UNION ALL
SELECT run_name, 'macro', avg(precise), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_name
UNION ALL
SELECT run_name, 'weighted', weighted_avg(precise, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_name
"""

THRESHOLD_SWEEP = f"""
SELECT run_name, threshold_pct,
       count(*) FILTER (y = 1 AND p > threshold_pct / 100) AS tp,
       count(*) FILTER (y = 0 AND p > threshold_pct / 100) AS fp,
       count(*) FILTER (y = 1) - tp AS fn, count(*) FILTER (y = 0) - fp AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(fp / nullif(fp + tn, 0), 0) AS false_positive_rate
FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM {LABELLED_PREDICTIONS})
GROUP BY run_name, threshold_pct
"""

ROC_AUC = f"""
SELECT scores.*, decisions.auc AS auc_hard
FROM {roc_auc_sql(LABELLED_PREDICTIONS, "run_name")} scores
JOIN {roc_auc_sql(LABELLED_PREDICTIONS, "run_name", score="p > 0.5")} decisions USING (run_name)
"""

ROC_AUC_BY_HOST = f"FROM {roc_auc_sql(LABELLED_PREDICTIONS, 'run_name, host_id')} WHERE host_id IS NOT NULL"

SCORE_SUMMARY = f"""
WITH folded AS (FROM {LABELLED_PREDICTIONS} JOIN ({KFOLD_ASSIGN}) USING (id))
SELECT run_name, count(auc)::INT AS n_folds, avg(auc) AS mean_auc, stddev_pop(auc) AS std_auc,
       min(auc) AS min_auc, max(auc) AS max_auc
FROM {roc_auc_sql("folded", "run_name, fold")} GROUP BY run_name
"""
