"""Block-based shuffle for data with one entry per corpus word, packing many entries into each row.

Shuffling one Spark row per n-gram would use several times the corpus size on disk. Instead, each
task packs the entries for a shard into a compressed block, and Spark shuffles the blocks.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from martwright.llm.arrays import find_runs
from martwright.llm.tasks import Batches, map_batches
from martwright.session import get_shuffle_partitions

BLOCK_SCHEMA = "shard long, block binary"

# Number of entries a task holds in memory, at roughly 100 bytes per entry.
SHARD_ENTRIES = 1_200_000
_SMALL_ENTRY_COUNT = 200_000


def pack_block(columns: Sequence[np.ndarray]) -> bytes:
    """Serialize integer columns as an entry count followed by run-length encoded, byte-shuffled, compressed data."""
    parts = []
    for column in columns:
        starts, lengths = find_runs(column)
        parts.append(len(starts).to_bytes(8, "little"))
        for array in (column[starts], lengths):
            parts.append(
                array.astype("<i8", copy=False)
                .view(np.uint8)
                .reshape(-1, 8)
                .T.tobytes()
            )
    return len(columns[0]).to_bytes(8, "little") + zstandard.compress(
        b"".join(parts), 1
    )


def unpack_blocks(blocks: Iterable[bytes]) -> list[np.ndarray]:
    """Decode one or more blocks and concatenate them column by column."""
    return [
        np.concatenate(arrays)
        for arrays in zip(*[list(_decode_columns(block)) for block in blocks])
    ]


def unpack_in_chunks(blocks: Iterable[bytes]) -> Iterator[list[np.ndarray]]:
    """Yield decoded columns in chunks that fit in memory, regardless of the blocks' compression ratio."""
    buffer, num_entries = [], 0
    for block in blocks:
        buffer.append(block)
        if (
            num_entries := num_entries + int.from_bytes(block[:8], "little")
        ) >= SHARD_ENTRIES // 2:
            yield unpack_blocks(buffer)
            buffer, num_entries = [], 0
    if buffer:
        yield unpack_blocks(buffer)


def unpack_by_shard(batches: Batches) -> Iterator[list[np.ndarray]]:
    """Apply :func:`unpack_in_chunks` to rows sorted by shard. A chunk never spans two shards."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, shard_rows in itertools.groupby(rows, lambda row: row["shard"]):
        yield from unpack_in_chunks(row["block"] for row in shard_rows)


def _decode_columns(block: bytes) -> Iterator[np.ndarray]:
    data = np.frombuffer(zstandard.decompress(block[8:]), np.uint8)
    while len(data):
        num_runs = int.from_bytes(data[:8], "little")
        byte_planes = data[8 : 8 + 16 * num_runs]
        data = data[8 + 16 * num_runs :]
        values, lengths = (
            byte_planes.reshape(2, 8, num_runs)
            .transpose(0, 2, 1)
            .ravel()
            .view("<i8")
            .reshape(2, num_runs)
        )
        yield values if lengths.sum() == num_runs else np.repeat(values, lengths)


@dataclass(frozen=True)
class Sharding:
    """Partitions entries across ``count`` shards.

    A batch is split into at most ``fan_out`` blocks, since smaller blocks are not worth the overhead.
    If there are more shards than that, entries are partitioned by shard range first and then
    repartitioned within each range.
    """

    count: int
    fan_out: int = 1024

    @classmethod
    def for_entries(
        cls,
        spark: SparkSession,
        num_entries: int,
        entries_per_shard: int = SHARD_ENTRIES,
    ) -> Sharding:
        """Choose enough shards for each to fit in memory and to use the session's parallelism."""
        parallelism = min(
            get_shuffle_partitions(spark), num_entries // _SMALL_ENTRY_COUNT
        )
        return cls(max(1, parallelism, math.ceil(num_entries / entries_per_shard)))

    def deal(self, shard_ids: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Partition entries into blocks by target shard, preserving their order within each block."""
        return _partition_entries(self._first_range(), shard_ids, *columns)

    def route(self, blocks_df: DataFrame) -> DataFrame:
        """Repartition the blocks from :meth:`deal` until each belongs to a single shard."""
        width = self._first_range()
        while width > 1:
            width //= self.fan_out
            shuffled_df = blocks_df.hint("rebalance", "shard").sortWithinPartitions(
                "shard"
            )
            blocks_df = map_batches(
                shuffled_df, partial(_repartition_blocks, width), BLOCK_SCHEMA
            )
        return blocks_df

    def apply(
        self, blocks_df: DataFrame, func: Callable[..., pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Call ``func(shard, *columns)`` once per non-empty shard, passing all of its entries."""

        def process_shard(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            return pa.table(
                func(key[0].as_py(), *unpack_blocks(table["block"].to_pylist()))
            )

        return (
            self.route(blocks_df).groupBy("shard").applyInArrow(process_shard, schema)
        )

    def _first_range(self) -> int:
        width = 1
        while width * self.fan_out < self.count:
            width *= self.fan_out
        return width


def _partition_entries(
    width: int, shard_ids: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    range_ids = shard_ids // width
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    columns = [
        column[order] for column in ((shard_ids, *columns) if width > 1 else columns)
    ]
    starts, lengths = find_runs(range_ids := range_ids[order])
    blocks = [
        pack_block([column[start : start + length] for column in columns])
        for start, length in zip(starts, lengths)
    ]
    return pa.record_batch(
        {
            "shard": range_ids[starts].astype(np.int64),
            "block": pa.array(blocks, pa.binary()),
        }
    )


def _repartition_blocks(width: int, batches: Batches) -> Batches:
    return (_partition_entries(width, *columns) for columns in unpack_by_shard(batches))
