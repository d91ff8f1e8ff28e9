"""Scoring and diagnostics for models stored as a table of terms.

The table has columns ``model_name``, ``kind``, ``term``, ``weight`` and ``fill_value``. Its size
depends on the models rather than the data, so it is compiled into expressions: scoring needs no
join, and all models share one scan.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, struct

from tabwright import settings
from tabwright.functions import sigmoid, sql
from tabwright.models.linear import INTERCEPT, LinearModel
from tabwright.operators.columns import require_columns


def read_models(
    terms_df: DataFrame, max_terms: int | None = None
) -> dict[str, LinearModel]:
    """Load all models from a terms table, keyed by name.

    Raises ``ValueError`` if there are more than ``max_terms`` terms (default:
    ``settings.MAX_TERMS``).
    """
    limit_name = "max_terms" if max_terms else settings.MAX_TERMS.name
    max_terms = max_terms or settings.MAX_TERMS.of(terms_df.sparkSession)
    rows = terms_df.orderBy("model_name", "term").limit(max_terms + 1).collect()
    if len(rows) > max_terms:
        raise ValueError(
            f"the models have more than {max_terms} terms; raise {limit_name}"
        )
    rows_by_model = defaultdict(dict)
    for row in rows:
        rows_by_model[row.model_name][row.term] = row

    models = {}
    for name, rows_by_term in rows_by_model.items():
        kinds = {row.kind for row in rows_by_term.values()}
        if kinds not in ({"linear"}, {"logistic"}):
            raise ValueError(f"model {name} must be either linear or logistic")
        intercept = rows_by_term.pop(INTERCEPT, None)
        models[name] = LinearModel(
            weights={term: row.weight for term, row in rows_by_term.items()},
            intercept=intercept.weight if intercept else None,
            kind=kinds.pop(),
            fills={term: row.fill_value for term, row in rows_by_term.items()},
        )
    return models


def read_model(terms_df: DataFrame, name: str) -> LinearModel:
    """Load a single model by name from a terms table."""
    models = read_models(terms_df.filter(col("model_name") == name))
    if name not in models:
        raise ValueError(f"there is no stored model named {name}")
    return models[name]


def compute_margins(
    df: DataFrame, models: Mapping[str, LinearModel], key: str
) -> DataFrame:
    """Return ``model_name``, key and ``margin`` (the weighted sum) for each model and row."""
    _require_term_columns(df, models)
    margins = [
        struct(lit(name).alias("model_name"), model.margin().alias("margin"))
        for name, model in models.items()
    ]
    margin_array = array(*margins).cast(
        "array<struct<model_name: string, margin: double>>"
    )
    return df.select(key, inline(margin_array)).select("model_name", key, "margin")


def loss_gradient(
    df: DataFrame, models: Mapping[str, LinearModel], label: str
) -> DataFrame:
    """Compute each ``term``'s ``gradient``: the mean over all rows of its value times the residual.

    This is the gradient of the log loss for a logistic model, and of half the squared error for a
    linear model.
    """
    _require_term_columns(df, models)
    require_columns(df, [label])
    residuals, gradients = [], []
    for index, (name, model) in enumerate(models.items()):
        prediction = (
            sigmoid(model.margin()) if model.kind == "logistic" else model.margin()
        )
        residuals.append(
            (prediction - expr(sql.number(label))).alias(f"_residual{index}")
        )
        term_exprs = model.inputs() | {INTERCEPT: "1D"}
        for term in model.terms():
            mean = (
                f"sum(_residual{index} * {term_exprs[term]}) / count(_residual{index})"
            )
            gradients.append(
                f"struct({sql.literal(name)}, {sql.literal(term)}, {mean})"
            )
    schema = "ARRAY<STRUCT<model_name: STRING, term: STRING, gradient: DOUBLE>>"
    return (
        df.select("*", *residuals)
        .agg(expr(f"CAST(array({', '.join(gradients)}) AS {schema}) AS gradients"))
        .select(inline("gradients"))
    )


def _require_term_columns(df: DataFrame, models: Mapping[str, LinearModel]) -> None:
    for name, model in models.items():
        require_columns(df, model.weights, f"the input of model {name}")
