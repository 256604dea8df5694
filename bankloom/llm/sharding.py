"""Balance shard sizes with longest-processing-time scheduling (Graham, 1969).

Groups of rows that must be co-located are processed largest first, and each is assigned to the
least-loaded shard using a min-heap. The algorithm is sequential, but no single process sees all
groups. The sorted groups are range-partitioned into blocks. The shard loads at the start of a block
depend only on how many groups of each size precede it, so they are computed from a histogram; each
block then runs its own heap. The result matches a single global heap, regardless of partitioning.
"""

import heapq
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bankloom.functions import ColumnOrName, as_column
from bankloom.llm.rows import pack_rows, unpack_rows
from bankloom.operators.ordering import running_total
from bankloom.operators.skew import salted_join
from bankloom.storage.scratch import materialize

ROW_OVERHEAD_BYTES = 16

# Min-heap of (load, shard number) pairs.
Heap = list[tuple[int, int]]


def estimate_stored_size(text: ColumnOrName = "text") -> Column:
    """Estimate a document's stored size as its UTF-8 byte length (0 if null) plus row overhead."""
    return (
        F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    )


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: ColumnOrName,
    size: ColumnOrName,
    order_by: Sequence[ColumnOrName] = ("doc_id",),
) -> DataFrame:
    """Add each row's `shard` and its position in that shard, `slot`; both are contiguous from 0.

    Rows with the same `group`, including null, share a shard, so shard sizes differ by at most the
    largest group. A null or negative `size` counts as 0. Equal-sized groups are assigned in `group`
    order, and ties on load go to the lowest shard number. Slots are ordered by `order_by`, nulls
    first, then `group` and `size`; rows tied on all three get adjacent slots. Empty input produces
    empty output. Skewed groups are pre-aggregated before the shuffle and numbered across many tasks.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    packed = pack_rows(
        df,
        group=F.struct(as_column(group).alias("value")),
        size=F.greatest(as_column(size).cast("bigint"), F.lit(0)),
        order=F.struct(*order_by),
    )
    # Materialize so that the row IDs stay stable and distinguish duplicate rows in later steps.
    packed = materialize(
        packed.withColumn("serial", F.monotonically_increasing_id()), "unsharded"
    )
    groups = packed.groupBy("group").agg(F.sum("size").alias("size"))
    assigned = salted_join(
        packed, _assign_groups_to_shards(groups, num_shards), ["group"], ["serial"]
    )
    numbered = running_total(
        assigned, F.lit(1), ["shard"], ["order", "group", "size", "serial"]
    )
    return unpack_rows(numbered, shard="shard", slot=F.col("running_total") - 1)


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write `assign_shards` output to a new folder, partitioned as `shard=<n>` and sorted by slot.

    Large shards are written by multiple tasks.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)


def _assign_groups_to_shards(groups: DataFrame, num_shards: int) -> DataFrame:
    """Return the `shard` of each `group`."""
    largest_first = [F.desc("size"), F.col("group")]
    blocks = groups.repartitionByRange(*largest_first).withColumn(
        "block", F.spark_partition_id()
    )
    blocks = materialize(blocks, "group_blocks")

    # Sizes that sum to S have at most sqrt(2 S) distinct values, which are streamed to the driver.
    # Only one heap per shuffle partition is held in memory and broadcast.
    size_histogram = (
        blocks.groupBy("block", "size").count().orderBy("block", F.desc("size"))
    )
    initial_heaps = _build_initial_heaps(
        size_histogram.toLocalIterator(prefetchPartitions=True), num_shards
    )
    broadcast_heaps = groups.sparkSession.sparkContext.broadcast(initial_heaps)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_block, heap = None, []
        for batch in batches:
            shard_ids = []
            for block, size in zip(
                batch["block"].to_pylist(), batch["size"].to_pylist()
            ):
                if block != current_block:
                    current_block = block
                    heap = list(broadcast_heaps.value[block])
                shard_ids.append(_add_group(heap, size))
            yield batch.select(["group"]).append_column(
                "shard", pa.array(shard_ids, pa.int32())
            )

    schema = blocks.select("group", F.col("block").alias("shard")).schema
    sorted_blocks = blocks.repartition("block").sortWithinPartitions(
        "block", *largest_first
    )
    return sorted_blocks.mapInArrow(assign_partition, schema)


def _build_initial_heaps(
    size_histogram: Iterable[tuple[int, int, int]], num_shards: int
) -> dict[int, Heap]:
    heap = [(0, shard) for shard in range(num_shards)]
    initial_heaps = {}
    for block, size, count in size_histogram:
        if block not in initial_heaps:
            initial_heaps[block] = list(heap)
        _add_equal_groups(heap, size, count)
    return initial_heaps


def _add_group(heap: Heap, size: int) -> int:
    load, shard = heap[0]
    heapq.heapreplace(heap, (load + size, shard))
    return shard


def _add_equal_groups(heap: Heap, size: int, count: int) -> None:
    """Apply the equivalent of `count` calls to `_add_group`, in time independent of `count`.

    The heap raises every shard to a given load before adding to any shard at or above it. Most
    groups can therefore be assigned in bulk by water-filling, and only the last few individually.
    """
    if size == 0:
        return
    if count > len(heap):
        bulk_load = (count - len(heap)) * size
        prefix_sums = accumulate(sorted(load for load, _ in heap))
        fill_level = min(
            (total + bulk_load) // n for n, total in enumerate(prefix_sums, start=1)
        )
        for i, (load, shard) in enumerate(heap):
            num_assigned = max(0, (fill_level - load + size - 1) // size)
            heap[i] = (load + num_assigned * size, shard)
            count -= num_assigned
        heapq.heapify(heap)
    for _ in range(count):
        _add_group(heap, size)
