"""Earliest-deadline-first scheduling of unit-length jobs, using window functions instead of a loop.

A job never waits for a lower-priority job. The slots used by the higher-priority half of the jobs
therefore depend only on that half's queue length, which is a running sum, and the other half gets
the remaining slots. Bisecting recursively gives each job the same slot as a sequential scheduler.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, getbit, greatest, lit, shiftright, when

from tabwright.llm.support.frames import materialise

# Each window partition covers 2**_WINDOW_BITS slots or jobs. The value does not affect results.
_WINDOW_BITS = 12


def add_rank_by_key(
    rows: DataFrame,
    key: str,
    range_id: Column,
    order: Sequence[str],
    size: Column | int = 1,
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its key, without moving a whole key to one task.

    ``range_id`` must be non-decreasing in the sort order. A row's rank is its rank within its range
    plus the row count of all preceding ranges. Each row is weighted by ``size``.
    """
    rows = rows.withColumn("range", range_id)
    size = lit(size)
    counts = rows.groupBy(key, "range").agg(F.sum(size).alias("count"))
    preceding_count = F.sum("count").over(
        Window.partitionBy(key).orderBy("range")
    ) - col("count")
    range_offsets = counts.select(key, "range", preceding_count.alias("start"))
    window = Window.partitionBy(key, "range").orderBy(*order)
    running_size = F.sum(size).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = rows.withColumn("within", running_size).join(range_offsets, [key, "range"])
    rank = col("start") + col("within") - size
    return joined.withColumn("rank", rank).drop("range", "start", "within")


def schedule_earliest_deadline_first(jobs: DataFrame, ties: Sequence[str]) -> DataFrame:
    """Assign each job a ``slot`` based on its ``release`` and ``deadline``.

    Each slot goes to the released job with the earliest deadline, and stays idle if there is none.
    The ``ties`` columns must break all ties between jobs with the same deadline.
    """
    jobs = jobs.withColumn("part", lit(0))
    range_id = shiftright("deadline", _WINDOW_BITS)
    jobs = materialise(
        add_rank_by_key(jobs, "part", range_id, ["deadline", *ties]), "jobs"
    )
    rank_bits = max(0, jobs.count() - 1).bit_length()

    # The set of busy slots does not depend on job order, so compute it in release order.
    time = col("release").alias("time")
    is_slot = lit(False).alias("is_slot")
    releases = jobs.select("part", "rank", time, is_slot)
    busy_slots = _add_clamped_running_sum_by_range(releases, lit(1), col("time"))
    slots = busy_slots.select("part", lit(0), "running", lit(True))

    # Resolve the rank of each slot's job one bit at a time, most significant bit first.
    events = releases.union(slots)
    for bit in reversed(range(_WINDOW_BITS, rank_bits)):
        events = events.withColumn("part", shiftright("rank", bit + 1))
        events = _add_clamped_running_sum_by_range(
            events, _compute_queue_delta(bit), _compute_queue_delta(bit)
        )
        events = materialise(_reassign_idle_slots(events, bit).drop("part"), "slots")
    events = events.withColumn("group", shiftright("rank", _WINDOW_BITS)).repartition(
        "group"
    )
    for bit in reversed(range(min(rank_bits, _WINDOW_BITS))):
        events = events.withColumn("part", shiftright("rank", bit + 1))
        events = _add_clamped_running_sum(
            events,
            ["group", "part"],
            _compute_queue_delta(bit),
            _compute_queue_delta(bit),
        )
        events = _reassign_idle_slots(events, bit)
    slots = events.filter("is_slot").select("rank", col("time").alias("slot"))
    return jobs.join(slots, "rank").drop("part", "rank")


def _compute_queue_delta(bit: int) -> Column:
    """Return each event's change to the higher-priority queue (ranks with ``bit`` unset)."""
    return when(col("is_slot"), -1).otherwise(1 - getbit("rank", lit(bit)))


def _reassign_idle_slots(events: DataFrame, bit: int) -> DataFrame:
    """Reassign a slot to the lower-priority half if the higher-priority queue is empty."""
    rank = col("rank") + when(col("running") < 0, 1 << bit).otherwise(0)
    return events.withColumn("rank", rank).drop("total", "running")


def _add_clamped_running_sum(
    events: DataFrame, keys: Sequence[str], delta: Column, lower_bound: Column
) -> DataFrame:
    """Add ``running = max(previous + delta, lower_bound)`` and unclamped ``total``, by time."""
    window = Window.partitionBy(*keys).orderBy("time", "is_slot", "rank")
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = col("total")
    events = events.withColumn("total", F.sum(delta).over(window))
    return events.withColumn("running", total + F.max(lower_bound - total).over(window))


def _add_clamped_running_sum_by_range(
    events: DataFrame, delta: Column, lower_bound: Column
) -> DataFrame:
    """Compute the clamped running sum for a large ``part`` within time ranges, then across them."""
    keys, total = ["part", "range"], col("total")
    events = events.withColumn("range", shiftright("time", _WINDOW_BITS))
    events = _add_clamped_running_sum(events, keys, delta, lower_bound)
    range_stats = events.groupBy(*keys).agg(
        F.sum(delta).alias("sum"), F.max(lower_bound - total).alias("peak")
    )
    preceding_window = (
        Window.partitionBy("part")
        .orderBy("range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    range_stats = range_stats.withColumn(
        "total", coalesce(F.sum("sum").over(preceding_window), lit(0))
    )
    carries = range_stats.select(
        *keys,
        (total + F.max(col("peak") - total).over(preceding_window)).alias("carry"),
    )
    running_sum = greatest("running", col("carry") + total)
    return (
        events.join(carries, keys)
        .withColumn("running", running_sum)
        .drop("range", "carry")
    )
