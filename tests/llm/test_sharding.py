"""Test that shard assignment exactly matches a greedy single-heap reference implementation."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from bankloom.llm import jobs, sharding
from tests.comparing import assert_rows_equal
from tests.llm import made_up
from tests.made_up import create_df

WEIGHTED_DOCS_SCHEMA = "doc_id bigint, family string, weight bigint"


def assign_shards_with_heap(rows, num_shards):
    sizes = Counter()
    for _, group, size in rows:
        sizes[group] += size
    heap = [(0, shard) for shard in range(num_shards)]
    shard_by_group = {}
    for group in sorted(sizes, key=lambda group: (-sizes[group], group)):
        load, shard_by_group[group] = heapq.heappop(heap)
        heapq.heappush(heap, (load + sizes[group], shard_by_group[group]))
    next_slot = Counter()
    for row in sorted(rows):
        shard = shard_by_group[row[1]]
        yield *row, shard, next_slot[shard]
        next_slot[shard] += 1


@given(
    loads=st.lists(st.integers(0, 300), min_size=1, max_size=6),
    size=st.integers(0, 40),
    count=st.integers(0, 90),
)
def test_bulk_adding_equal_groups_matches_adding_sequentially(loads, size, count):
    bulk_heap, sequential_heap = (
        sorted(zip(loads, range(len(loads)))) for _ in range(2)
    )
    sharding._add_equal_groups(bulk_heap, size, count)
    for _ in range(count):
        sharding._add_group(sequential_heap, size)
    assert sorted(bulk_heap) == sorted(sequential_heap)


@pytest.mark.usefixtures("no_broadcast")
def test_matches_heap_reference_with_ties_duplicates_and_skew(spark, settings):
    rng = random.Random(1)
    rows = [
        (n, f"g{rng.randrange(900)}", rng.choice([5, 5, 5, 80, 400]))
        for n in range(2000)
    ]
    rows += [(n, "hot", 1) for n in range(2000, 3000)] + rows[:50]
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sharded_df = sharding.assign_shards(
            create_df(spark, WEIGHTED_DOCS_SCHEMA, rows), 7, "family", "weight"
        )
        assert_rows_equal(sharded_df, assign_shards_with_heap(rows, 7))


def test_handles_nulls_colliding_columns_and_empty_input(spark):
    df = create_df(
        spark,
        WEIGHTED_DOCS_SCHEMA,
        [(None, None, None), (None, None, 3), (1, "a", -9), (2, "b", 2)],
    )
    df = made_up.with_colliding_columns(df, "shard", "running_total")
    sharded_df = sharding.assign_shards(df, 2, "family", "weight")
    assert made_up.preserves_colliding_columns(sharded_df)
    expected = [(None, 0, 0), (3, 0, 1), (-9, 1, 0), (2, 1, 1)]
    assert_rows_equal(sharded_df.select("weight", "shard", "slot"), expected)
    assert sharding.assign_shards(df.limit(0), 2, "family", "weight").isEmpty()


def test_edge_case_texts_are_sized_and_written_in_slot_order(spark, tmp_path):
    texts = [None, "", "é", "é", "銀" * 1_000_000]
    df = made_up.documents(spark, texts)
    assignments_df = jobs.shard_documents(
        spark, made_up.write_tables(tmp_path, documents=df), shards=2
    )
    encoded = [(text or "").encode() for text in texts]
    expected = [
        (n, len(text) + 16, zlib.crc32(text), int(n < 4))
        for n, text in enumerate(encoded)
    ]
    assert_rows_equal(
        assignments_df.select("doc_id", "size", "text_crc32", "shard"), expected
    )

    sharding.write_shards(df.join(assignments_df, "doc_id"), f"{tmp_path}/shards")
    written_rows = spark.read.parquet(f"{tmp_path}/shards/shard=1").collect()
    assert [row.text for row in written_rows] == texts[:4]


def test_sample_shards_are_balanced_and_colocate_identical_texts(spark, sample_dir):
    loads = Counter()
    slots_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in jobs.shard_documents(spark, sample_dir).collect():
        loads[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
        shards_by_text[row.size, row.text_crc32].add(row.shard)
    assert sorted(loads) == list(range(40)) and max(loads.values()) < 1.01 * min(
        loads.values()
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_text.values())
