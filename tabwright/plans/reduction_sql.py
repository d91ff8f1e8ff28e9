"""The feature scores of :mod:`tabwright.plans.reduction`, stated in DuckDB SQL."""

from tabwright.plans.shared_sql import (
    TRAINING_STATISTICS,
    unpivot_numeric_columns,
    parse_list_sql,
)

_F_SCORE = """CASE WHEN r IS NULL THEN 0 WHEN r * r > 1 - 1e-14 THEN 'inf'::DOUBLE
                   ELSE (n - 2) * r * r / (1 - r * r) END AS f_score"""

F_SCORES = f"""
SELECT column_name, r AS correlation, {_F_SCORE}
FROM (
    SELECT column_name, count(*) AS n,
           nullif(corr(coalesce(value, median), expensive) FILTER (low < high), 'NaN') AS r
    FROM {unpivot_numeric_columns("train_listings")}
    JOIN {TRAINING_STATISTICS} USING (column_name)
    JOIN train_listings USING (id)
    GROUP BY column_name
)
"""

AMENITY_F_SCORES = f"""
WITH listings AS (
    SELECT expensive, list_distinct({parse_list_sql("amenities")}) AS items,
           count(*) OVER () AS n, avg(expensive) OVER () AS base_rate
    FROM train_listings
), counts AS (
    SELECT amenity, n, count(*) AS n_listings, count(*) FILTER (expensive = 1) AS n_expensive,
           (n_expensive - n_listings * base_rate)
               / nullif(sqrt(n_listings * (n - n_listings) * base_rate * (1 - base_rate)), 0) AS r
    FROM (SELECT *, unnest(items) AS amenity FROM listings) GROUP BY amenity, n, base_rate
)
SELECT amenity, n_listings, n_expensive, {_F_SCORE} FROM counts
"""
