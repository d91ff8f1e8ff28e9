import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from tabwright.llm import hash_arrays
from tabwright.llm.hash_arrays import ShardedHashTable, write_shard
from tabwright.llm.support import shared_files
from tabwright.llm.support.blocks import (
    BLOCK_SCHEMA,
    Router,
    concat_blocks,
    pack_columns,
    assign_shards,
    unpack_columns,
)
from tabwright.llm.support.components import connected_components
from tabwright.llm.support.frames import group_by_shard, salted_join
from tabwright.llm.support.texts import (
    ALPHANUMERIC_BYTE_TABLE,
    compute_shingle_sets,
    iter_slice_bounds,
    split_words,
    hash_words,
)
from tests.support.compare import get_physical_plan

TEXTS = st.lists(
    st.none() | st.text("aAbÉé \t\n\x0b\x1c\xa0\0.,9字") | st.text(), max_size=6
)


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


@settings(deadline=None)
@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    array = pa.array(["left out", *texts], pa.string())[1:]
    for tokenized, pattern in [
        (split_words(array), r"[^\x20\x09-\x0D]+"),
        (
            split_words(array, ALPHANUMERIC_BYTE_TABLE),
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        ),
    ]:
        words = tokenized.vocabulary.take(tokenized.codes).to_pylist()
        actual = [
            words[a:b]
            for a, b in zip(tokenized.offsets, tokenized.offsets[1:], strict=False)
        ]
        assert actual == [re.findall(pattern, lowercase_ascii(text)) for text in texts]


@settings(deadline=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_preserve_intersection_sizes(texts, width):
    hashes, offsets = compute_shingle_sets(pa.array(texts, pa.string()), width)
    actual = [set(hashes[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
    word_lists = [lowercase_ascii(text).encode().split() for text in texts]
    expected = [
        {tuple(w[i : i + width]) for i in range(max(len(w) - width, 0) + bool(w))}
        for w in word_lists
    ]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_long_word_hash_depends_on_every_byte():
    words = ["a" * size for size in range(1, 41)] + [
        "a" * i + "b" + "a" * (39 - i) for i in range(40)
    ]
    hashes, offsets = hash_words(pa.array([" ".join(words), "\n".join(words).upper()]))
    assert offsets.tolist() == [0, 80, 160]
    assert len(set(hashes)) == 80 and np.array_equal(hashes[:80], hashes[80:])


@settings(deadline=None)
@given(st.lists(st.tuples(*[st.integers(-(2**63), 2**63 - 1)] * 2, st.integers(0, 3))))
def test_pack_unpack_round_trip(records):
    columns = np.array(records, np.int64).reshape(-1, 3).T
    assert np.array_equal(unpack_columns(pack_columns(columns)), columns)


def test_slices_respect_size_limit_without_splitting_long_texts():
    texts = pa.array(["aaaa", None, "bbbb", "c" * 50, "dd"])
    assert [(bounds.start, bounds.stop) for bounds in iter_slice_bounds(texts, 8)] == [
        (0, 3),
        (3, 4),
        (4, 5),
    ]


@pytest.mark.parametrize("kept_mappings", [1, 3])
def test_sharded_hash_table_finds_exactly_the_stored_keys(
    tmp_path, monkeypatch, kept_mappings
):
    monkeypatch.setattr(hash_arrays, "_KEPT_MAPPINGS", kept_mappings)
    rng = np.random.default_rng(0)
    base_uri = f"file:{tmp_path}"
    keys, missing_keys = rng.integers(0, 2**64, (2, 50_000), np.uint64)
    values = rng.integers(1, 40, (2, len(keys))) * np.array([[1], [10**12]])
    shards = assign_shards(keys, 3)
    files = [
        write_shard(base_uri, keys[shards == n], values[:, shards == n])
        for n in range(3)
    ]
    hash_table = ShardedHashTable(base_uri, files, 2)
    assert np.array_equal(hash_table.look_up(keys), values.T)
    assert not hash_table.look_up(missing_keys).any()
    assert len(hash_table._mapped) == kept_mappings


def test_memory_map_downloads_remote_file_only_once(tmp_path, monkeypatch):
    remote_dir = tmp_path / "store"
    cache_dir = tmp_path / "cache"
    remote_dir.mkdir(), cache_dir.mkdir()
    remote_fs = fs.SubTreeFileSystem(str(remote_dir), fs.LocalFileSystem())
    original_resolve = shared_files._resolve
    monkeypatch.setattr(
        shared_files.SparkFiles, "getRootDirectory", lambda: str(cache_dir)
    )
    monkeypatch.setattr(
        shared_files,
        "_resolve",
        lambda uri: (
            (remote_fs, uri.removeprefix("far:/"))
            if uri.startswith("far:")
            else original_resolve(uri)
        ),
    )
    filename = shared_files.write_unique_file("far:", ".bin", b"first")
    assert shared_files.memory_map("far:", filename).to_pybytes() == b"first"
    (remote_dir / filename).write_bytes(b"later")
    assert shared_files.memory_map("far:", filename).to_pybytes() == b"first"


@pytest.mark.parametrize("links_per_task", [60, 1_000_000])
def test_connected_components_of_path_star_and_degenerate_edges(table, links_per_task):
    path = random.Random(0).sample(range(100, 160), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((900, leaf) for leaf in range(500, 580)),
    ]
    edges += [(7, 7), (-3, 2), (2, -3), (None, 4)]
    components_df = connected_components(
        table(edges, "a long, b long", 4), links_per_task
    )
    expected = [(node, 100) for node in range(101, 160)] + [(2, -3), (900, 500)]
    expected += [(leaf, 500) for leaf in range(501, 580)]
    assert sorted(map(tuple, components_df.collect())) == sorted(expected)


def test_salted_join_distributes_hot_key_and_preserves_rows(table, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = ["hot"] * 800 + ["cold", "unknown", None]
    skewed_df = table(enumerate(keys), "id long, key string", 2)
    lookup_df = table([("hot", 1), ("cold", 2)], "key string, value int")
    joined_df = salted_join(skewed_df, lookup_df, "key", spread_by="id", how="left")
    actual = joined_df.selectExpr(
        "id", "value", "spark_partition_id() AS task"
    ).toPandas()
    assert actual.sort_values("id").value.fillna(0).tolist() == [1] * 800 + [2, 0, 0]
    assert actual.task.value_counts().max() < 500


@pytest.mark.parametrize(("shards", "tasks"), [(20, 8), (80, 20)])
def test_group_by_shard_scales_partition_count_with_single_shuffle(
    spark, setting, shards, tasks
):
    setting("spark.sql.adaptive.enabled", "false")
    df = spark.range(3 * shards).selectExpr(f"id % {shards} AS shard")
    first_rows_df = group_by_shard(df, shards, "shard").applyInArrow(
        lambda group: group[:1], df.schema
    )
    assert first_rows_df.rdd.getNumPartitions() == tasks
    assert get_physical_plan(first_rows_df).count("hashpartitioning") == 1
    assert sorted(row.shard for row in first_rows_df.collect()) == list(range(shards))


@pytest.mark.parametrize(("fan_out", "hops"), [(64, 1), (8, 2), (4, 3)])
def test_router_delivers_records_to_shards_for_any_hop_count(
    spark, table, fan_out, hops
):
    router = Router(50, fan_out, relay_bytes=200)

    def partition_batches(batches):
        for batch in batches:
            values = batch["id"].to_numpy()
            yield router.deal(values % 50, [values, -values])

    def unpack_shard(group: pa.Table) -> pa.Table:
        values, negated = concat_blocks(group["block"].drop_null())
        notes = [group["note"].drop_null().to_pylist()] * len(values)
        shards = [group["shard"][0].as_py()] * len(values)
        return pa.table([shards, values, negated, list(map(len, notes))], list("abcd"))

    blocks_df = spark.range(1000, numPartitions=3).mapInArrow(
        partition_batches, BLOCK_SCHEMA
    )
    df = blocks_df.unionByName(table([(7, "aside")], "shard int, note string"), True)
    actual = (
        router.deliver(df)
        .applyInArrow(unpack_shard, "a long, b long, c long, d long")
        .collect()
    )
    assert (
        len(router.spans) == hops
        and len(router.deal(np.arange(50), [np.arange(50)])) <= fan_out
    )
    assert sorted(actual) == sorted((n % 50, n, -n, n % 50 == 7) for n in range(1000))
