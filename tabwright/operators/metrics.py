"""Binary classification metrics, computed over a whole DataFrame or per group.

Each metric takes a DataFrame with a 0/1 label column and a score column, skips rows where either
is missing, and returns the ``by`` columns followed by the metric columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_if, lit, log, when

from tabwright.functions import safe_log, sql
from tabwright.operators.columns import drop_null_rows
from tabwright.operators.sorted_scans import merge_tallies
from tabwright.runtime import partition_group_key

ACCURACY = "try_divide(tp + tn, tp + fp + fn + tn)"
_TIED_PAIR_CREDIT = "0.5D * positives * negatives"


def mean_squared_error(
    df: DataFrame, label: str, score: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``mse`` over ``n_rows`` rows. ``n_unlabelled`` and ``n_unscored`` count the rest."""
    y, p = sql.number(label), sql.number(score)
    return _aggregate(
        df,
        by,
        n_rows=f"count({y} - {p})",
        n_unlabelled=f"count_if({y} IS NULL)",
        n_unscored=f"count_if({y} IS NOT NULL AND {p} IS NULL)",
        mse=f"avg(({y} - {p}) * ({y} - {p}))",
    )


def log_loss(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), eps: float = 1e-15
) -> DataFrame:
    """Compute mean cross-entropy over ``n_rows`` rows, skipping ``n_invalid`` scores not in [0, 1].

    ``log_loss`` clips the true class probability to a minimum of ``eps``. ``lenient_log_loss``
    treats log(0) as 0, so it does not penalize a fully confident wrong prediction.
    """
    true_class_prob = F.expr("CASE WHEN p BETWEEN 0 AND 1 THEN if(y = 1, p, 1 - p) END")
    return (
        _select_label_score_pairs(df, label, score, by)
        .groupBy(*by)
        .agg(
            count(true_class_prob).alias("n_rows"),
            count_if(true_class_prob.isNull()).alias("n_invalid"),
            avg(
                -log(when(true_class_prob < eps, eps).otherwise(true_class_prob))
            ).alias("log_loss"),
            avg(-safe_log(true_class_prob)).alias("lenient_log_loss"),
        )
    )


def confusion_counts(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute ``tp``, ``fp``, ``fn``, ``tn`` and ``squared_error``.

    Scores above ``threshold`` are predicted positive. All five metrics are sums, so they are
    additive across batches.
    """
    predicted_positive = f"p > {sql.literal(threshold)}"
    return _aggregate(
        _select_label_score_pairs(df, label, score, by),
        by,
        tp=f"count_if(y = 1 AND {predicted_positive})",
        fp=f"count_if(y = 0 AND {predicted_positive})",
        fn=f"count_if(y = 1 AND NOT {predicted_positive})",
        tn=f"count_if(y = 0 AND NOT {predicted_positive})",
        squared_error="sum((y - p) * (y - p))",
    )


def classification_report(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute precision, recall, F1 and support per ``class_name``, plus the overall accuracy.

    Returns one row for each class that occurs as a label or a prediction, and one each for the
    ``macro`` and ``weighted`` averages. The accuracy is repeated on every row.
    """
    class_counts_df = confusion_counts(df, label, score, by, threshold).selectExpr(
        *by,
        f"{ACCURACY} AS accuracy",
        """stack(2, '0', tn, tn + fn, tn + fp, '1', tp, tp + fp, tp + fn)
           AS (class, hits, predicted, support)""",
    )
    # Every output row is a weighted mean: over a single class, or over all classes with equal
    # (macro) or support-based (weighted) weights.
    weighted_df = class_counts_df.filter("predicted + support > 0").selectExpr(
        "*",
        "stack(3, class, 1L, 'macro', 1L, 'weighted', support) AS (class_name, weight)",
    )
    metric_exprs = {
        "precision": sql.safe_divide("hits", "predicted"),
        "recall": sql.safe_divide("hits", "support"),
        "f1": sql.safe_divide("2 * hits", "predicted + support"),
    }
    return _aggregate(
        weighted_df,
        [*by, "class_name"],
        **{
            name: f"sum(weight * {expr}) / sum(weight)"
            for name, expr in metric_exprs.items()
        },
        support="sum(support)",
        accuracy="max(accuracy)",
    )


def threshold_sweep(
    df: DataFrame, label: str, score: str, by: Sequence[str] = (), steps: int = 100
) -> DataFrame:
    """Compute confusion counts and rates for each ``step``, using threshold ``step / steps``.

    Scores above the threshold are predicted positive. Rows are bucketed by the number of
    thresholds their score exceeds, so each row is counted only once.
    """
    nearest_step = f"int(least(greatest(p, 0D), 1D) * {steps} + 0.5D)"
    bucketed_df = _select_label_score_pairs(df, label, score, by).selectExpr(
        *by, "y", f"{nearest_step} + int(p > {nearest_step} / {steps}D) AS exceeded"
    )
    counts_df = _aggregate(
        _count_classes(bucketed_df, [*by, "exceeded"]).selectExpr(
            "*", f"explode(sequence(0, {steps})) AS step"
        ),
        [*by, "step"],
        tp="sum(if(step < exceeded, positives, 0))",
        fp="sum(if(step < exceeded, negatives, 0))",
        fn="sum(if(step < exceeded, 0, positives))",
        tn="sum(if(step < exceeded, 0, negatives))",
    )
    return counts_df.selectExpr(
        "*",
        f"{sql.safe_divide('tp', 'tp + fp')} AS precision",
        f"{sql.safe_divide('tp', 'tp + fn')} AS recall",
        f"{sql.safe_divide('fp', 'fp + tn')} AS false_positive_rate",
    )


def roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Compute the class counts and the exact ROC AUC, giving half credit to ties.

    ``auc`` uses the raw scores and ``auc_hard`` uses the thresholded 0/1 predictions. Both are
    null if either class is absent.

    To avoid processing a whole group in one task, rows are aggregated by score and then range
    partitioned. Concordant pairs (a positive scored above a negative) are counted within each
    partition, and cross-partition pairs are derived from the partition totals.
    """
    score_counts_df = _count_classes(
        _select_label_score_pairs(df, label, score, by), [*by, "p"]
    )
    predicted_positive = f"p > {sql.literal(threshold)}"
    sorted_df = (
        score_counts_df.repartitionByRange(*by, "p")
        .sortWithinPartitions(*by, "p")
        .selectExpr(
            "*",
            f"double({_TIED_PAIR_CREDIT}) AS wins_within",
            f"if({predicted_positive}, positives, 0) AS tp",
            f"if({predicted_positive}, 0, negatives) AS tn",
        )
    )
    range_totals_df = sorted_df.mapInArrow(
        partial(merge_tallies, by=by), sorted_df.schema
    )
    return _aggregate(
        _add_concordant_pairs(range_totals_df, by),
        by,
        n_positive="coalesce(sum(positives), 0)",
        n_negative="coalesce(sum(negatives), 0)",
        auc="try_divide(sum(wins + wins_within), double(sum(positives)) * sum(negatives))",
        auc_hard="(try_divide(sum(tp), sum(positives)) + try_divide(sum(tn), sum(negatives))) / 2",
    )


def approx_roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    max_error: float = 0.004,
) -> DataFrame:
    """Compute exact class counts and ``approx_auc`` within ``max_error``, without sorting the rows.

    Input partitions are grouped so that no single task merges all the quantile sketches. Within
    each partition group, a class's scores are approximated by evenly spaced quantiles weighted by
    its row count. This shifts the class's CDF by at most half the quantile spacing plus the
    sketch's rank error, regardless of the score distribution.
    """
    num_quantiles = math.ceil(1.5 / max_error)
    probabilities = sql.array(
        (index + 0.5) / num_quantiles for index in range(num_quantiles)
    )
    sketches_df = _aggregate(
        _select_label_score_pairs(df, label, score, by).withColumn(
            "_lot", partition_group_key()
        ),
        [*by, "y", "_lot"],
        size="count(*)",
        quantiles=f"percentile_approx(p, {probabilities}, {math.ceil(20 / max_error)})",
    )
    score_counts_df = _aggregate(
        sketches_df.selectExpr(*by, "y", "size", "explode(quantiles) AS p"),
        [*by, "p"],
        positives="sum(if(y = 1, size, 0))",
        negatives="sum(if(y = 0, size, 0))",
    )
    return _aggregate(
        _add_concordant_pairs(score_counts_df, by),
        by,
        n_positive=f"coalesce(sum(positives) DIV {num_quantiles}, 0)",
        n_negative=f"coalesce(sum(negatives) DIV {num_quantiles}, 0)",
        approx_auc=f"try_divide(sum(wins + {_TIED_PAIR_CREDIT}), double(sum(positives)) * sum(negatives))",
    )


def score_summary(df: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the count, mean, population standard deviation, min and max of per-fold scores."""
    score_expr = sql.number(score)
    agg_functions = {"mean": "avg", "std": "stddev_pop", "min": "min", "max": "max"}
    return _aggregate(
        df,
        by,
        n_folds=f"int(count({score_expr}))",
        **{
            f"{name}_{score}": f"{function}({score_expr})"
            for name, function in agg_functions.items()
        },
    )


def _select_label_score_pairs(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    return drop_null_rows(df, [label, score]).selectExpr(
        *by, f"int({sql.name(label)}) AS y", f"double({sql.name(score)}) AS p"
    )


def _aggregate(df: DataFrame, by: Sequence[str], /, **aggregates: str) -> DataFrame:
    return df.groupBy(*by).agg(
        *[F.expr(f"{expr} AS {sql.name(name)}") for name, expr in aggregates.items()]
    )


def _count_classes(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return _aggregate(df, by, positives="count_if(y = 1)", negatives="count_if(y = 0)")


def _add_concordant_pairs(score_counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``wins``: each row's positive count times the lower-scored negatives in its group."""
    preceding_window = (
        Window.partitionBy(*by).orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    )
    negatives_below = coalesce(F.sum("negatives").over(preceding_window), lit(0))
    return score_counts_df.withColumn(
        "wins", F.expr("double(positives)") * negatives_below
    )
