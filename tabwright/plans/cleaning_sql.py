"""The results of :mod:`tabwright.plans.cleaning`, stated in DuckDB SQL."""

from tabwright.plans.shared_sql import (
    NUMERIC_COLUMNS_EXPR,
    TRAINING_STATISTICS,
    first_tokens_sql,
    known,
    unpivot_numeric_columns,
    parse_list_sql,
    unpivot_text_columns,
)

_BOTH_TABLES = f"""(
    SELECT true AS training, id, {known(NUMERIC_COLUMNS_EXPR)} FROM train_listings
    UNION ALL SELECT false, id, {known(NUMERIC_COLUMNS_EXPR)} FROM score_listings
)"""


def _training_aggregate(agg_func: str) -> str:
    return f"{agg_func}({NUMERIC_COLUMNS_EXPR}) FILTER (training) OVER ()"


def _impute_mode_sql(column: str) -> str:
    return f"""coalesce({column}, (
        SELECT {column} FROM train_listings WHERE {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1
    )) AS {column}"""


ASSEMBLE_FEATURES = f"""
SELECT id, list_value(*{NUMERIC_COLUMNS_EXPR}) AS features, expensive AS label
FROM train_listings WHERE {known(NUMERIC_COLUMNS_EXPR)} IS NOT NULL
"""

IMPUTE_CONSTANT = f"""
SELECT id, coalesce(host_response_time, 'No Response') AS host_response_time,
       coalesce(COLUMNS('_rate$'), '0%'),
       coalesce(host_verifications, '[]') AS host_verifications,
       coalesce(host_identity_verified, 'f') AS host_identity_verified,
       coalesce(license, 'No License') AS license,
       coalesce({known("COLUMNS('^bed')")}, 0),
       coalesce(COLUMNS('_review$'), 'No Review'),
       coalesce({known("COLUMNS('review_scores_rating|reviews_per_month')")}, 0)
FROM train_listings
"""

IMPUTE_MEDIAN = f"""
SELECT id, coalesce({NUMERIC_COLUMNS_EXPR}, {_training_aggregate("median")}) FROM {_BOTH_TABLES} QUALIFY NOT training
"""

IMPUTE_MODE = f"""
SELECT id, {_impute_mode_sql("host_is_superhost")}, {_impute_mode_sql("host_has_profile_pic")},
       {_impute_mode_sql("instant_bookable")}, {_impute_mode_sql("bathrooms_text")}
FROM score_listings
"""

_FLAG_FILLS = f"""* REPLACE (
    {_impute_mode_sql("host_is_superhost")},
    coalesce(host_identity_verified, 'f') AS host_identity_verified
)"""

ENCODE_FLAGS = f"""
WITH train AS (SELECT {_FLAG_FILLS} FROM train_listings),
     score AS (SELECT {_FLAG_FILLS} FROM score_listings)
SELECT id, column_name, CASE value WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS flag
FROM {unpivot_text_columns("score")}
WHERE column_name IN (
    SELECT column_name FROM {unpivot_text_columns("train")} GROUP BY column_name
    HAVING count(DISTINCT value) = 2 AND count(*) FILTER (value IN ('t', 'f')) = count(*)
)
"""

ONE_HOT = f"""
WITH vocabulary AS (
    SELECT column_name,
           coalesce(list(DISTINCT value ORDER BY value) FILTER (value IS NOT NULL), []) AS levels
    FROM {unpivot_text_columns("train_listings")}
    WHERE column_name IN ('room_type', 'property_type') GROUP BY column_name
)
SELECT id, column_name,
       if(list_contains(levels, value), column_name || '_' || value, NULL) AS feature,
       [if(level = value, 1, 0) FOR level IN levels] AS indicators
FROM {unpivot_text_columns("score_listings")} JOIN vocabulary USING (column_name)
"""

MULTI_HOT = f"""
SELECT id, 'host_verification_' || token AS feature,
       if(list_contains({parse_list_sql("host_verifications")}, token), 1, 0) AS as_element,
       if(contains(host_verifications, token), 1, 0) AS as_substring
FROM (
    SELECT id, host_verifications,
           unnest((SELECT list(token) FROM {first_tokens_sql("train_listings")})) AS token
    FROM score_listings
)
"""

MINMAX_SCALE = f"""
SELECT id, ({NUMERIC_COLUMNS_EXPR} - {_training_aggregate("min")})
           / coalesce(nullif({_training_aggregate("max")} - {_training_aggregate("min")}, 0), 'inf') + 0
FROM {_BOTH_TABLES} QUALIFY NOT training
"""

STANDARD_SCALE = f"""
SELECT id, column_name,
       (value - mean) / if(low = high, 'inf', std_population) + 0 AS z_population,
       (value - mean) / if(low = high, 'inf', std_sample) + 0 AS z_sample
FROM {unpivot_numeric_columns("score_listings")} JOIN {TRAINING_STATISTICS} USING (column_name)
"""

REPLACE_OUTLIERS = f"""
WITH replaced AS (
    SELECT id, if(abs({NUMERIC_COLUMNS_EXPR} - avg({NUMERIC_COLUMNS_EXPR}) OVER ()) > 3 * stddev_samp({NUMERIC_COLUMNS_EXPR}) OVER (),
                  median({NUMERIC_COLUMNS_EXPR}) OVER (), {NUMERIC_COLUMNS_EXPR})
    FROM {_BOTH_TABLES} WHERE training
), counted AS (
    SELECT id, (count(*) FILTER (abs(value - mean) > 3 * std_sample))::INT AS n_replaced
    FROM {unpivot_numeric_columns("train_listings")} JOIN {TRAINING_STATISTICS} USING (column_name)
    GROUP BY id
)
FROM replaced JOIN counted USING (id)
"""
