"""The stored models' gradients in :mod:`tabwright.plans.training`, stated in DuckDB SQL."""

from tabwright.plans.shared_sql import term_values_sql

LOSS_GRADIENT = f"""
SELECT model_name, term,
       avg((if(kind = 'linear', s, 1 / (1 + exp(least(-s, 700)))) - expensive) * x) AS gradient
FROM (
    SELECT *, sum(weight * x) OVER (PARTITION BY model_name, id) AS s
    FROM {term_values_sql("train_listings")}
) JOIN train_listings USING (id)
GROUP BY ALL
"""
