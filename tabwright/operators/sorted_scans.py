"""Single-pass scans over sorted partitions that avoid the extra shuffle of a window function.

This module is pickled by value for the workers, so it must not import anything from the package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def first_distinct_rows(
    batches: Iterable[pa.RecordBatch], k: int, by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield the first ``k`` distinct rows of each group. Duplicate rows must be adjacent."""
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        rows = rows.take(_find_run_starts(rows, rows.column_names))
        starts = _find_run_starts(rows, by)
        in_top_k = (
            np.arange(len(rows)) - np.repeat(starts, np.diff(starts, append=len(rows)))
            < k
        )
        # Buffer the last group, since it may continue in the next batch.
        yield rows[: starts[-1]].filter(in_top_k[: starts[-1]])
        pending = [rows.slice(starts[-1], k)]
    yield from pending


def merge_tallies(
    batches: Iterable[pa.RecordBatch], by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Merge each group's partial counts, sorted by ascending score ``p``, into a single row.

    The merged row keeps the group's lowest score and sums all other columns. ``wins_within`` is
    also incremented by each row's ``positives`` times the ``negatives`` of the preceding rows.
    """
    pending = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        starts = _find_run_starts(rows, by)
        count_columns = rows.drop_columns([*by, "p"])
        counts = {
            name: count_columns[name].to_numpy() for name in count_columns.column_names
        }
        prior_negatives = counts["negatives"].cumsum() - counts["negatives"]
        prior_negatives -= np.repeat(
            prior_negatives[starts], np.diff(starts, append=len(rows))
        )
        counts["wins_within"] = counts["wins_within"] + counts[
            "positives"
        ] * prior_negatives.astype(float)
        merged = {name: rows[name].take(starts) for name in [*by, "p"]}
        merged |= {
            name: np.add.reduceat(column, starts) for name, column in counts.items()
        }
        groups = pa.record_batch(merged, schema=rows.schema)
        yield groups[:-1]
        pending = [groups[-1:]]
    yield from pending


def _find_run_starts(rows: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal values in ``columns``."""
    is_run_start = np.arange(len(rows)) == 0
    for name in columns:
        codes = rows[name].dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_run_start[1:] |= codes[1:] != codes[:-1]
    return np.flatnonzero(is_run_start)
