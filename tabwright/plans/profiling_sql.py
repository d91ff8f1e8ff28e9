"""The results of :mod:`tabwright.plans.profiling`, stated in DuckDB SQL."""

from tabwright.plans.shared_sql import (
    TRAINING_STATISTICS,
    blank,
    first_tokens_sql,
    unpivot_numeric_columns,
    column_statistics_sql,
    unpivot_text_columns,
)


def _profile_query(table: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, column_name, if(value.is_text, 'text', 'number') AS kind,
           count(*) AS n_rows, (count(*) OVER ())::INT AS n_columns,
           count(*) FILTER (value.shown IS NULL OR NOT value.is_text AND value.shown LIKE '%nan')
               AS n_missing,
           count(value.shown) FILTER ({blank("value.shown")}) AS n_blank
    FROM (
        UNPIVOT (
            SELECT {{'is_text': typeof(COLUMNS(*)) = 'VARCHAR', 'shown': COLUMNS(*)::VARCHAR}}
            FROM {table}
        ) ON COLUMNS(*) INTO NAME column_name VALUE value
    )
    GROUP BY column_name, kind
    """


TABLE_PROFILE = (
    f"{_profile_query('train_listings')} UNION ALL {_profile_query('score_listings')}"
)

COLUMN_MOMENTS = f"""
SELECT column_name, n_values, mean, std_sample, std_population, low AS min_value, high AS max_value
FROM {TRAINING_STATISTICS}
"""

COLUMN_MEDIAN = f"SELECT column_name, n_values, median FROM {TRAINING_STATISTICS}"

COLUMN_MODE = f"""
SELECT column_name, value AS mode_value, count(value) AS frequency
FROM {unpivot_text_columns("train_listings")}
GROUP BY column_name, value
QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) = 1
"""

DISTINCT_VALUES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY min(id))::INT AS position,
       value, min(id) AS first_id, count(*) AS n_rows
FROM {unpivot_text_columns("train_listings")}
WHERE column_name IN ('host_response_time', 'property_type', 'room_type', 'bathrooms_text')
GROUP BY column_name, value
"""

FIRST_K_DISTINCT = f"""
SELECT 'train_listings' AS table_name, * FROM {first_tokens_sql("train_listings")}
UNION ALL
SELECT 'score_listings', * FROM {first_tokens_sql("score_listings")}
"""

DETECT_FLAGS = f"""
SELECT column_name, count(*) FILTER (value = 't') AS n_t, count(*) FILTER (value = 'f') AS n_f,
       count(*) FILTER (value IS NULL) AS n_null, count(*) - n_t - n_f - n_null AS n_other,
       n_t > 0 AND n_f > 0 AND n_t + n_f = count(*) AS is_flag
FROM {unpivot_text_columns("train_listings")} GROUP BY column_name
"""

SIGMA_OUTLIERS = f"""
WITH cells AS (
    FROM {unpivot_numeric_columns("train_listings")}
    UNION ALL SELECT id, 'expensive', expensive FROM train_listings
)
SELECT id, column_name, value,
       mean - 3 * std_sample AS lower_bound, mean + 3 * std_sample AS upper_bound
FROM cells JOIN {column_statistics_sql("cells")} USING (column_name)
WHERE value NOT BETWEEN lower_bound AND upper_bound
"""

CORRELATION_MATRIX = f"""
WITH filled AS (
    SELECT id, column_name, coalesce(value, median, 0) AS x, low < high AS varies
    FROM {unpivot_numeric_columns("train_listings")} JOIN {TRAINING_STATISTICS} USING (column_name)
)
SELECT a.column_name AS column_a, b.column_name AS column_b,
       corr(a.x, b.x) FILTER (a.varies AND b.varies) AS correlation
FROM filled a JOIN filled b USING (id) GROUP BY ALL
"""

TRAIN_SCORE_DRIFT = f"""
SELECT column_name,
       1 - t.n_values / t.n_rows AS train_missing, 1 - s.n_values / s.n_rows AS score_missing,
       t.median AS train_median, s.median AS score_median,
       (s.mean - t.mean) / nullif(t.std_population, 0) AS mean_shift,
       s.std_population / nullif(t.std_population, 0) AS std_ratio
FROM {TRAINING_STATISTICS} t JOIN {column_statistics_sql(unpivot_numeric_columns("score_listings"))} s USING (column_name)
"""
