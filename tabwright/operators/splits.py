"""Seeded, reproducible holdout and k-fold splits.

Rows are ordered pseudo-randomly by the MD5 digest of ``<seed>:<key>``, so a split depends only on
the keys and not on row order, partitioning or the engine. Keys must be unique and not null.
Digests are uniformly distributed, so their prefixes form balanced range buckets without sampling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, row_number

from tabwright.functions import sql
from tabwright.operators.columns import require_columns
from tabwright.runtime import estimate_task_count

# Each scan for the cutoff digest extends its known prefix by this many hexadecimal digits, until
# at most _SORTABLE_ROWS rows share the prefix.
_DIGITS_PER_SCAN = 3
_SORTABLE_ROWS = 100_000

# Use several range buckets per task, since a task buffers one bucket at a time.
_SLICES_PER_TASK = 8
_MAX_SLICES = 2**17


@dataclass(frozen=True)
class Holdout:
    """A train/test split in which rows with a digest up to ``cutoff`` form the test set.

    Applying it is a projection and needs no shuffle.
    """

    key: str
    seed: int
    cutoff: str

    @classmethod
    def exact(
        cls, df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42
    ) -> Holdout:
        """Split ``n`` rows with exactly ``ceil(test_size * n)`` test rows. Reads only the key."""
        test_fraction = _to_fraction(test_size)
        require_columns(df, [key])
        digests = df.selectExpr(f"{_digest(key, seed)} AS digest")
        prefix = ""
        bucket_counts = _count_digests_by_prefix(digests, "")
        cutoff_rank = math.ceil(test_fraction * int(bucket_counts.sum()))
        if not cutoff_rank:
            return cls(key, seed, "")
        while True:
            cutoff_bucket = int(np.searchsorted(bucket_counts.cumsum(), cutoff_rank))
            cutoff_rank -= int(bucket_counts[:cutoff_bucket].sum())
            prefix += f"{cutoff_bucket:0{_DIGITS_PER_SCAN}x}"
            if bucket_counts[cutoff_bucket] <= _SORTABLE_ROWS:
                break
            if len(prefix) + _DIGITS_PER_SCAN > 32:
                raise ValueError(f"{key} is not unique, so it cannot be split exactly")
            bucket_counts = _count_digests_by_prefix(digests, prefix)
        candidates_df = digests.filter(col("digest").startswith(prefix)).orderBy(
            "digest"
        )
        return cls(key, seed, candidates_df.offset(cutoff_rank - 1).first().digest)

    @classmethod
    def approximate(cls, key: str, test_size: float = 0.2, seed: int = 42) -> Holdout:
        """Hold out about ``test_size`` of the rows. Assignments stay stable as the table grows."""
        return cls(key, seed, f"{int(_to_fraction(test_size) * 16**32):032x}")

    def is_test(self) -> Column:
        """Return a boolean expression that is true for the test rows."""
        return expr(f"{_digest(self.key, self.seed)} <= {sql.literal(self.cutoff)}")

    def assign(self, df: DataFrame, name: str = "is_test") -> DataFrame:
        """Add a column that is true for the test rows."""
        return df.withColumn(name, self.is_test())


@dataclass(frozen=True)
class KFold:
    """Assigns rows to folds round-robin in digest order, so fold sizes differ by at most one.

    The digests are split into range buckets that ``tasks`` tasks process independently.
    ``openers`` holds the fold of the first row in each bucket.
    """

    key: str
    seed: int
    folds: int
    openers: Sequence[int]
    tasks: int

    @classmethod
    def exact(cls, df: DataFrame, key: str, folds: int = 10, seed: int = 2023) -> KFold:
        """Build the split by counting the rows in each range bucket. Reads only the key."""
        if folds < 2:
            raise ValueError("there must be at least two folds")
        require_columns(df, [key])
        num_tasks = min(
            _MAX_SLICES, max(2, estimate_task_count(df.sparkSession, df.count()))
        )
        num_buckets = num_tasks * min(_SLICES_PER_TASK, _MAX_SLICES // num_tasks)
        counts = _count_by(df, _slice(_digest(key, seed), num_buckets), num_buckets)
        return cls(
            key, seed, folds, ((counts.cumsum() - counts) % folds).tolist(), num_tasks
        )

    def assign(self, df: DataFrame, name: str = "fold") -> DataFrame:
        """Add each row's 0-based fold. ``df`` must have exactly the keys that were counted."""
        bucketed_df = (
            df.selectExpr("*", f"{_digest(self.key, self.seed)} AS _digest")
            .selectExpr("*", f"{_slice('_digest', len(self.openers))} AS _slice")
            .repartitionById(self.tasks, "_slice")
        )
        window = Window.partitionBy("_slice").orderBy("_digest", sql.name(self.key))
        fold_expr = f"({sql.array(self.openers)}[_slice] + _place - 1) % {self.folds}"
        return bucketed_df.withColumn("_place", row_number().over(window)).selectExpr(
            *map(sql.name, df.columns), f"{fold_expr} AS {sql.name(name)}"
        )


def assign_approx_fold(key: str, folds: int = 10, seed: int = 2023) -> Column:
    """Return a fold based only on the row's key. Fold sizes are only approximately equal."""
    return expr(_slice(_digest(key, seed), folds))


def _digest(key: str, seed: int) -> str:
    return f"md5(concat('{int(seed)}:', string({sql.name(key)})))"


def _slice(digest_expr: str, num_buckets: int) -> str:
    """Return SQL that maps a digest to one of ``num_buckets`` equal-width range buckets."""
    return f"int(shiftright(bigint(conv(substr({digest_expr}, 1, 8), 16, 10)) * {num_buckets}, 32))"


def _to_fraction(test_size: float) -> Fraction:
    if not 0 < test_size < 1:
        raise ValueError("test_size must lie between 0 and 1")
    # In floating point 0.2 * 15 exceeds 3, which would round up to an extra test row.
    return Fraction(test_size).limit_denominator(10**9)


def _count_digests_by_prefix(digests: DataFrame, prefix: str) -> np.ndarray:
    bucket_expr = (
        f"int(conv(substr(digest, {len(prefix) + 1}, {_DIGITS_PER_SCAN}), 16, 10))"
    )
    matching_df = (
        digests.filter(col("digest").startswith(prefix)) if prefix else digests
    )
    return _count_by(matching_df, bucket_expr, 16**_DIGITS_PER_SCAN)


def _count_by(df: DataFrame, index: str, size: int) -> np.ndarray:
    """Count the rows for each value of the SQL expression ``index``, which is in ``[0, size)``."""
    counts_table = df.groupBy(expr(f"{index} AS index")).count().toArrow()
    if counts_table["index"].null_count:
        raise ValueError("rows with a null key cannot be split")
    counts = np.zeros(size, dtype=np.int64)
    counts[counts_table["index"].to_numpy()] = counts_table["count"].to_numpy()
    return counts
