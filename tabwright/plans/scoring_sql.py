"""What the stored models predict in :mod:`tabwright.plans.scoring`, stated in DuckDB SQL."""

from tabwright.plans.shared_sql import term_values_sql

LINEAR_PREDICT = f"""
SELECT model_name, id, sum(weight * x) AS prediction
FROM {term_values_sql("score_listings")} WHERE kind = 'linear' GROUP BY ALL
"""

PREDICT_PROBA = f"""
SELECT model_name, id, greatest(-500, least(500, sum(weight * x))) AS margin,
       1 / (1 + exp(-margin)) AS probability, (probability > 0.5)::INT AS predicted
FROM {term_values_sql("score_listings")} WHERE kind = 'logistic' GROUP BY model_name, id
"""
