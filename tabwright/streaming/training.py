"""Incremental least-squares training in a single pass over a stream of listings."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tabwright.functions import sql
from tabwright.models.linear import INTERCEPT, least_squares
from tabwright.models.summary import Comoments
from tabwright.operators.columns import drop_null_rows
from tabwright.plans.training import BASELINE_COLUMNS
from tabwright.runtime import new_scratch_path, create_small_dataframe
from tabwright.sources.files import require_disjoint_paths
from tabwright.sources.listings import LABEL, listing_schema, table_path
from tabwright.streaming.schedule import CATCH_UP, Schedule
from tabwright.streaming.sinks import BatchFolders


def start_ols_refresh(
    spark: SparkSession,
    train_path: str,
    folder: str,
    schedule: Schedule = CATCH_UP,
    columns: Sequence[str] = BASELINE_COLUMNS,
) -> StreamingQuery:
    """After each batch, publish a least-squares fit over all rows seen so far that have no nulls.

    The streaming state is a single row of running means and covariances.
    """
    require_disjoint_paths(spark, [train_path], [folder])
    variables = [*columns, LABEL]
    listings_df = schedule.read_parquet(
        spark, train_path, listing_schema(variables), folder
    )
    terms_table = BatchFolders(spark, f"{folder}/terms")

    def refit(batch_df: DataFrame, batch_id: int) -> None:
        (stats,) = batch_df.collect()
        weights = (
            least_squares(_build_comoments(stats, columns)).terms()
            if stats.rows
            else {}
        )
        rows = [(term, weights.get(term), stats.rows) for term in [*columns, INTERCEPT]]
        terms_df = create_small_dataframe(
            spark, rows, "term string, weight double, n_rows bigint"
        )
        terms_table.publish(terms_df.coalesce(1), batch_id)

    stats_df = _aggregate_running_statistics(drop_null_rows(listings_df), variables)
    return schedule.start(stats_df, folder, refit, output_mode="complete")


def read_ols_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest model terms published by :func:`start_ols_refresh`."""
    return BatchFolders(spark, f"{folder}/terms").read_latest()


def stream_ols_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline regression on a stream of labelled listings and return its final weights."""
    folder = new_scratch_path(spark, "ols-stream")
    start_ols_refresh(
        spark, table_path(data_dir, "train_listings"), folder
    ).awaitTermination()
    return read_ols_terms(spark, folder)


def _aggregate_running_statistics(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    names = list(map(sql.name, variables))
    index_pairs = zip(*np.triu_indices(len(names)), strict=True)
    aggregates = {
        "means": [f"avg({name})" for name in names],
        "varies": [f"min({name}) < max({name})" for name in names],
        "covariances": [f"covar_pop({names[i]}, {names[j]})" for i, j in index_pairs],
    }
    return df.selectExpr(
        "count(*) AS rows",
        *[f"array({', '.join(exprs)}) AS {name}" for name, exprs in aggregates.items()],
    )


def _build_comoments(stats: Row, columns: Sequence[str]) -> Comoments:
    size = len(stats.means)
    covariance = np.zeros((size, size))
    upper_indices = np.triu_indices(size)
    covariance[upper_indices] = covariance.T[upper_indices] = stats.covariances
    means = np.array(stats.means)
    varies = np.array(stats.varies)
    return Comoments.of_joint(columns, stats.rows, means, covariance, varies)
