"""The splits of :mod:`tabwright.plans.validation`, stated in DuckDB SQL."""

from tabwright.plans.shared_sql import shuffled_index_sql

HOLDOUT_SPLIT = f"""
SELECT id, 5 * {shuffled_index_sql(42)} < count(*) OVER () AS is_test FROM train_listings
"""

APPROX_HOLDOUT_SPLIT = """
SELECT id, md5('42:' || id) <= repeat('3', 32) AS is_test FROM train_listings
"""

KFOLD_ASSIGN = (
    f"SELECT id, ({shuffled_index_sql(2023)} % 10)::INT AS fold FROM train_listings"
)
