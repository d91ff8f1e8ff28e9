"""Interleave sources in target proportions using Pfair scheduling (Baruah et al., 1996).

Each source's documents are shuffled and split into blocks. Block j of a source with weight w has
release time ``floor(j / w)`` and must be scheduled before its deadline, ``ceil((j + 1) / w)``. Each
slot is assigned to the released block with the earliest deadline. After any t slots, every source's
block count therefore differs from ``w * t`` by less than one.

Source sizes, weights and the schedule are DataFrames, so the number of sources is unbounded.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    sequence,
    shiftright,
    when,
    xxhash64,
)

from tabwright.llm.support.frames import column, get_shuffle_partitions, materialise
from tabwright.llm.support.scheduling import (
    schedule_earliest_deadline_first,
    add_rank_by_key,
)
from tabwright.runtime import create_small_dataframe

BLOCK_SIZE = 4
_BIG_INTEGER_TYPE = "decimal(38, 0)"


def compute_temperature_weights(
    docs: DataFrame,
    source_col: str = "source",
    exponent: float = 0.5,
    max_boost: float = 1.5,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(source, weight)``: each source's share of the rows, smoothed by ``exponent``.

    Weights are capped at ``max_boost`` times the source's share, so that a small source does not
    end the mix early. For the cap, the share is rounded up to whole blocks, since even a single row
    needs a full slot before the mix ends. Rows with a null source are treated as one source.
    """
    source_counts = docs.groupBy(
        column(source_col).cast("string").alias("source")
    ).count()
    source_counts = materialise(source_counts, "sources")
    total_rows = source_counts.agg(F.sum("count")).first()[0] or 1
    smoothed_share = (col("count") / total_rows) ** exponent
    # Sum as decimals so that the result does not depend on summation order.
    smoothed_total = float(
        source_counts.agg(F.sum(smoothed_share.cast("decimal(38, 24)"))).first()[0] or 1
    )
    max_weight = max_boost * block_size * _count_blocks(block_size) / total_rows
    return source_counts.select(
        "source", least(smoothed_share / smoothed_total, max_weight).alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    id_col: str = "doc_id",
    source_col: str = "source",
    block_size: int = BLOCK_SIZE,
    seed: int = 0,
    max_exhausted: float = 0.01,
) -> DataFrame:
    """Assign each row a position in a weighted mix of blocks of ``block_size`` documents.

    ``weights`` is a DataFrame with one ``(source, weight)`` row per source, or a mapping. In a
    mapping, the weight for None is shared by all unlisted sources, including null. The result has
    the input columns plus the following, which overwrite any columns of the same name:

    - ``weight``: the source's share of the slots. Sources without rows get no share.
    - ``block``, ``release``, ``deadline``, ``slot``: the row's block index within its source, the
      range ``[release, deadline)`` of slots allowed for that block, and its assigned slot.
    - ``position``: a unique sort key for the rows.
    - ``in_mix``: whether the slot precedes the cutoff, where exhausted sources first account for
      more than ``max_exhausted`` of the weight. This stops a rare source from ending the whole
      mix. At 0, the mix ends as soon as any source is exhausted.

    Each source stays within one block of its target share until it is exhausted. After that, some
    slots are left empty.

    If a row's source has no positive weight, ``in_mix`` is false and the other added columns are
    null. Deadline ties are broken by source name. Duplicate rows and rows with null ids each get
    their own position. Document text is not inspected. Empty input returns an empty DataFrame.
    """
    if block_size < 1 or not 0 <= max_exhausted <= 1:
        raise ValueError("need block_size >= 1 and 0 <= max_exhausted <= 1")
    source = column(source_col).cast("string")
    if isinstance(weights, Mapping):
        source = when(
            source.isin([name for name in weights if name is not None]), source
        )
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = create_small_dataframe(
            docs.sparkSession, weight_rows, "source string, weight double"
        )
    alias_to_name = {f"carried_{i}": name for i, name in enumerate(docs.columns)}
    rows = docs.select(
        "*",
        _build_source_key(source),
        xxhash64(lit(seed), column(id_col)),
        column(id_col),
    )
    rows = rows.toDF(*alias_to_name, "lane", "lot", "id")

    blocks = _build_block_deadlines(rows.groupBy("lane").count(), weights, block_size)
    schedule = materialise(
        schedule_earliest_deadline_first(blocks, ["is_missing", "lane"]), "schedule"
    )
    cutoff_slot = _find_cutoff_slot(schedule, max_exhausted)

    bucket_bits = (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    rows = add_rank_by_key(
        rows, "lane", shiftright("lot", 64 - bucket_bits), ["lot", "id"]
    )
    rows = rows.withColumn("block", _floor_divide(col("rank"), block_size))
    scheduled_rows = rows.join(schedule, ["lane", "block"], "left")
    slot = col("slot")
    added_cols = {
        "weight": col("weight"),
        "block": when(slot.isNotNull(), col("block")),
        "release": col("release"),
        "deadline": col("deadline"),
        "slot": slot,
        "position": slot * block_size + col("rank") % block_size,
        "in_mix": coalesce(slot < cutoff_slot, lit(False)),
    }
    input_cols = [
        col(alias).alias(name)
        for alias, name in alias_to_name.items()
        if name.lower() not in added_cols
    ]
    return scheduled_rows.select(
        *input_cols, *(expr.alias(name) for name, expr in added_cols.items())
    )


def _build_source_key(source: Column) -> Column:
    """Build a non-null join key (``lane``) that sorts by source name, with nulls last."""
    return coalesce(concat(lit("0"), source), lit("1")).alias("lane")


def _floor_divide(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _count_blocks(block_size: int) -> Column:
    return _floor_divide(col("count") + block_size - 1, block_size)


def _find_cutoff_slot(schedule: DataFrame, max_exhausted: float) -> int:
    """Return the first slot at which the weight of exhausted sources exceeds ``max_exhausted``."""
    weight_scale = 2.0**60
    end_markers = schedule.filter("is_missing")
    slot_bucket = shiftright("slot", 12)
    scaled_weight = ceil(col("weight") * weight_scale)
    end_markers = add_rank_by_key(
        end_markers, "is_missing", slot_bucket, ["slot"], scaled_weight
    )
    return (
        end_markers.filter(col("rank") <= max_exhausted * weight_scale)
        .agg(F.max("slot"))
        .first()[0]
        or 0
    )


def _build_block_deadlines(
    source_counts: DataFrame, weights: DataFrame, block_size: int
) -> DataFrame:
    """Compute the release time and deadline of each source's blocks.

    Each source also gets one extra block, flagged ``is_missing``, that marks where it is exhausted.
    """
    weight, block, share, num_blocks = map(col, ["weight", "block", "share", "missing"])
    weights = weights.select(
        _build_source_key(col("source").cast("string")), weight.cast("double")
    )
    is_invalid = bool_or((weight < 0) | (weight >= math.inf)) | (count("*") > 1)
    if (
        not weights.groupBy("lane")
        .agg(is_invalid.alias("invalid"))
        .filter("invalid")
        .isEmpty()
    ):
        raise ValueError("need one finite weight per source, none negative")
    source_counts = source_counts.withColumn("missing", _count_blocks(block_size))
    sources = materialise(
        source_counts.join(weights.filter(weight > 0), "lane"), "lanes"
    )
    schedule_length = F.max((num_blocks + 1) / weight) * F.sum(weight)
    min_weight, num_slots = sources.agg(F.min(weight), schedule_length).first()
    if (num_slots or 0) * block_size >= 2**63:
        raise ValueError("the weights are too far apart for 64-bit positions")

    # Convert weights to integer shares to keep the arithmetic exact. The scale preserves ten digits
    # of the smallest weight, and makes percentages, thirds and eighths whole numbers.
    weight_scale = 3600 * 10.0 ** (6 - math.floor(math.log10(min_weight or 1)))
    sources = sources.withColumn(
        "share", (weight * weight_scale).cast(_BIG_INTEGER_TYPE)
    )
    period = lit(sources.agg(F.sum(share)).first()[0] or 1).cast(_BIG_INTEGER_TYPE)

    # Generate block indices in chunks so that a large source is spread across many tasks.
    chunk_size, chunk_start = 1024, col("first")
    chunks = sources.withColumn(
        "first", explode(sequence(lit(0), num_blocks, lit(chunk_size)))
    )
    chunks = chunks.repartition(
        get_shuffle_partitions(source_counts.sparkSession), "lane", "first"
    )
    block_indices = explode(
        sequence(chunk_start, least(chunk_start + chunk_size - 1, num_blocks))
    )
    return chunks.withColumn("block", block_indices).select(
        "lane",
        "block",
        (share.cast("double") / period.cast("double")).alias("weight"),
        _floor_divide(block * period, share).alias("release"),
        _floor_divide((block + 1) * period + share - 1, share).alias("deadline"),
        (block == num_blocks).alias("is_missing"),
    )
