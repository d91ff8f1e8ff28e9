"""Shared SQL fragments for the ``*_sql`` modules, which define the jobs' DuckDB reference queries.

Each query is an independent implementation of a job and reads views named after the input tables.
The queries share no code with the Spark jobs, and the tests compare the results of the two.
"""

from __future__ import annotations

NUMERIC_COLUMNS_EXPR = (
    "COLUMNS('^(host_(total_)?listings_count|latitude|longitude|accommodates|bedrooms|beds"
    "|.*_nights.*|availability_.*|number_of_reviews.*|review_scores_.*|calculated_.*"
    "|reviews_per_month)$')"
)
TEXT_COLUMNS_EXPR = (
    "COLUMNS('^(host_(since|response_.*|acceptance_rate|is_superhost|verifications"
    "|has_profile_pic|identity_verified)|.*_type|bathrooms_text|amenities|has_availability"
    "|(first|last)_review|license|instant_bookable)$')"
)

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def known(expr: str) -> str:
    """Return SQL that replaces NaN with null in a numeric expression.

    The check uses the string representation, because DuckDB infers from Parquet min/max statistics
    that the column has no NaN and optimises a direct check away.
    """
    return f"if({expr}::VARCHAR LIKE '%nan', NULL, {expr})"


# Deduplicated predictions (p) for each run and listing, with NaN replaced by null.
PREDICTIONS = f"""(
    SELECT DISTINCT run_name, id, scored_at, {known("expensive")} AS p FROM run_predictions
)"""

# Non-null predictions joined to their labels (y) for evaluation.
LABELLED_PREDICTIONS = f"""(
    SELECT run_name, id, scored_at, host_id, p, expensive AS y
    FROM {PREDICTIONS} JOIN train_listings USING (id) WHERE p IS NOT NULL
)"""


def unpivot_numeric_columns(table: str) -> str:
    """Return SQL that unpivots numeric columns to ``(id, column_name, value)``, with NaN as null."""
    return f"""(
        FROM (SELECT id, {known(NUMERIC_COLUMNS_EXPR)} FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
    )"""


def unpivot_text_columns(table: str) -> str:
    """Return SQL that unpivots text columns to ``(id, column_name, value)``."""
    return f"""(
        FROM (SELECT id, {TEXT_COLUMNS_EXPR} FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE id)))
    )"""


def column_statistics_sql(unpivoted_table: str) -> str:
    """Return SQL for each column's counts, median, min, max, mean and standard deviations."""
    return f"""(
        SELECT column_name, count(*) AS n_rows, count(value) AS n_values, median(value) AS median,
               min(value) AS low, max(value) AS high, if(low = high, low, avg(value)) AS mean,
               if(low = high AND n_values > 1, 0, stddev_samp(value)) AS std_sample,
               if(low = high, 0, stddev_pop(value)) AS std_population
        FROM {unpivoted_table} GROUP BY column_name
    )"""


TRAINING_STATISTICS = column_statistics_sql(unpivot_numeric_columns("train_listings"))


def blank(expr: str) -> str:
    """Return a SQL predicate that is true for null, empty or whitespace-only strings."""
    return rf"coalesce(regexp_full_match({expr}, '[\t-\r\x{{85}}\pZ]*'), true)"


def parse_list_sql(expr: str) -> str:
    """Return SQL that parses a list literal into a string array (empty if null, null if malformed)."""
    item_pattern = r"""(?:"(?:[^"\\]|\\.)*"|''(?:[^''\\]|\\.)*'')"""
    json_expr = (
        r"""if(item[1] = '"', item, '"' || replace(item[2:-2], '"', '\"') || '"')"""
    )
    return rf"""CASE
        WHEN {expr} IS NULL THEN []::VARCHAR[]
        WHEN regexp_full_match({expr}, '\s*\[\s*({item_pattern}\s*(,\s*{item_pattern}\s*)*)?\]\s*')
        THEN [json_extract_string({json_expr}, '$') FOR item IN regexp_extract_all({expr}, '{item_pattern}')]
    END"""


def first_tokens_sql(table: str) -> str:
    """Return SQL for ``(position, token, first_id)`` of the first three verification tokens."""
    return f"""(
        SELECT row_number() OVER (ORDER BY min([id, place]))::INT AS position,
               token, min(id) AS first_id
        FROM (
            SELECT id, unnest(items) AS token, generate_subscripts(items, 1) AS place
            FROM (SELECT id, {parse_list_sql("host_verifications")} AS items FROM {table})
        )
        GROUP BY token QUALIFY position <= 3
    )"""


def shuffled_index_sql(seed: int) -> str:
    """Return SQL for a row's zero-based index when ordered by a seeded hash of its id."""
    return f"(row_number() OVER (ORDER BY md5('{seed}:' || id), id) - 1)"


def roc_auc_sql(table: str, by: str, score: str = "p") -> str:
    """Return SQL for each group's class counts and ROC AUC, using the rank-sum formula."""
    return f"""(
        SELECT {by}, count(*) FILTER (y = 1) AS n_positive, count(*) FILTER (y = 0) AS n_negative,
               (sum(mean_rank * y) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc
        FROM (
            SELECT *, rank() OVER (PARTITION BY {by} ORDER BY {score})
                      + (count(*) OVER (PARTITION BY {by}, {score}) - 1) / 2 AS mean_rank
            FROM {table}
        )
        GROUP BY {by}
    )"""


def term_values_sql(table: str) -> str:
    """Return SQL that joins ``model_terms`` to each listing's imputed feature values (``x``)."""
    return f"""(
        SELECT model_name, kind, term, weight, id, coalesce(value, fill_value) AS x
        FROM model_terms JOIN (
            FROM {unpivot_numeric_columns(table)} UNION ALL SELECT id, 'intercept', 1 FROM {table}
        ) ON term = column_name
    )"""
