import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from tabwright.llm.mixing import mix_sources, compute_temperature_weights
from tabwright.llm.support import scheduling
from tests.support.compare import get_physical_plan

SCHEMA = "doc_id long, source string"


def earliest_deadline_first(weights, num_slots):
    block_counts = Counter()
    for slot in range(num_slots):
        released = [
            name
            for name, w in weights.items()
            if math.floor(block_counts[name] / w) <= slot
        ]
        next_source = min(
            released,
            key=lambda name: (
                math.ceil((block_counts[name] + 1) / weights[name]),
                name,
            ),
        )
        block_counts[next_source] += 1
        yield next_source


@pytest.mark.parametrize(
    "percents", [(50, 30, 20), (60, 5, 5, 5, 5, 5, 5, 5, 5), (97, 2, 1), (100,)]
)
def test_every_prefix_is_within_one_block_of_target_weights(docs, percents):
    weights = {f"s{n}": Fraction(percent, 100) for n, percent in enumerate(percents)}
    sources = [
        name
        for name, w in weights.items()
        for _ in range(int(w * 8000) + 2 * len(name))
    ]
    target_weights = {name: float(w) for name, w in weights.items()}
    mixed = mix_sources(
        docs(enumerate(sources), SCHEMA), target_weights, block_size=2
    ).toPandas()
    assert sorted(mixed.doc_id) == list(range(len(sources)))
    assert mixed.position.is_unique
    assert ((mixed.release <= mixed.slot) & (mixed.slot < mixed.deadline)).all()

    blocks = mixed[mixed.in_mix].groupby("slot").source.agg(list)
    assert blocks.index.tolist() == list(range(len(blocks))) and len(blocks) >= 4000
    assert blocks.tolist() == [
        [name] * 2 for name in earliest_deadline_first(weights, len(blocks))
    ]
    block_counts = Counter()
    for prefix_length, (name, _) in enumerate(blocks, 1):
        block_counts[name] += 1
        assert all(
            abs(block_counts[source] - w * prefix_length) < 1
            for source, w in weights.items()
        )


def test_order_depends_on_seed_but_not_on_partitioning(docs, setting):
    rows = [(n, "ab"[n % 3 == 0]) for n in range(300)]

    def collect_ordered_ids(num_partitions, seed):
        setting("spark.sql.shuffle.partitions", str(num_partitions))
        mixed_df = mix_sources(
            docs(rows, SCHEMA, num_partitions), {"a": 2, "b": 1}, seed=seed
        )
        assert not any(
            name in get_physical_plan(mixed_df)
            for name in ("Python", "Arrow", "Pandas")
        )
        return [row.doc_id for row in mixed_df.orderBy("position").collect()]

    assert (
        collect_ordered_ids(2, seed=1)
        == collect_ordered_ids(7, seed=1)
        != collect_ordered_ids(7, seed=2)
    )


def test_handles_edge_case_rows_and_weights(docs):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "unnamed"), (4, "unwanted")]
    weights = {"a": 1, None: 1, "unwanted": 0, "absent": 5}
    mixed_df = mix_sources(docs(rows, SCHEMA), weights, block_size=1)
    assert (
        len(mixed_df.columns) == len(set(mixed_df.columns))
        and mixed_df.first()["rank"] == "rank"
    )
    actual = [
        (r.source == "a", r.weight, r.slot, r.in_mix)
        for r in mixed_df.orderBy("slot").collect()
    ]
    assert actual == [
        (False, None, None, False),
        *((n % 2 == 0, 0.5, n, True) for n in range(5)),
    ]
    assert not any(row.in_mix for row in mix_sources(docs(rows, SCHEMA), {}).collect())
    assert mix_sources(docs([], SCHEMA), weights).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(docs(rows, SCHEMA), {"a": -1})


def test_temperature_weights_flatten_source_distribution(docs):
    rows = list(enumerate(["big"] * 64 + ["mid"] * 32 + ["x", "y", "z", None]))
    weights = dict(compute_temperature_weights(docs(rows, SCHEMA)).collect())
    total = 0.8 + 0.32**0.5 + 0.4
    rare_weights = dict.fromkeys(["x", "y", "z", None], 0.1 / total)
    assert weights == pytest.approx(
        {"big": 0.8 / total, "mid": 0.32**0.5 / total, **rare_weights}
    )
    full_block_weights = dict(
        compute_temperature_weights(docs(rows * 4, SCHEMA)).collect()
    )
    assert full_block_weights == pytest.approx(
        weights | dict.fromkeys(rare_weights, 0.015)
    )
    assert compute_temperature_weights(docs([], SCHEMA)).collect() == []


def test_long_tail_sources_keep_individual_weights(docs):
    df = docs(enumerate(["hot"] * 4000 + [f"s{n}" for n in range(1000)] * 8), SCHEMA)
    mixed = mix_sources(df, compute_temperature_weights(df)).toPandas()
    sqrt_counts = mixed.source.value_counts() ** 0.5
    assert mixed.weight.tolist() == pytest.approx(
        (sqrt_counts / sqrt_counts.sum())[mixed.source].tolist()
    )
    assert len(mixed) == 12_000 and mixed.position.is_unique
    assert ((mixed.release <= mixed.slot) & (mixed.slot < mixed.deadline)).all()
    assert mixed[mixed.source != "hot"].in_mix.all()

    blocks = mixed[mixed.in_mix].drop_duplicates("slot")
    assert sorted(blocks.slot) == list(range(len(blocks)))
    assert (blocks.source == "hot").mean() == pytest.approx(0.022, abs=0.001)
    for offset in (0, 1):
        assert (
            abs(blocks.block + offset - blocks.weight * (blocks.slot + offset)) < 1
        ).all()


def test_multi_window_schedule_matches_sequential_reference(table, monkeypatch):
    monkeypatch.setattr(scheduling, "_WINDOW_BITS", 5)
    rng = random.Random(0)
    releases = [rng.randrange(420) for _ in range(400)]
    jobs = [
        (release + rng.randint(1, 150), n, release)
        for n, release in enumerate(releases)
    ]
    pending, expected = sorted(jobs), {}
    for slot in range(820):
        if job := next((job for job in pending if job[2] <= slot), None):
            pending.remove(job)
            expected[job[1]] = slot
    jobs_df = table(jobs, "deadline long, name long, release long")
    scheduled_df = scheduling.schedule_earliest_deadline_first(jobs_df, ["name"])
    assert dict(scheduled_df["name", "slot"].collect()) == expected
