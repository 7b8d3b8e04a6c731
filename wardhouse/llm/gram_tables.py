"""Aggregation and lookup by 64-bit fingerprint, for tables with about as many entries as a corpus has words.

One row per n-gram would make shuffles several times larger than the corpus. Instead, each Spark row (a "part")
holds the sorted, compressed keys of one document block for one shard of the key range, and a stored table has one
row per shard. Keys are distinct within a block and fingerprints are uniform, so frequent n-grams cause no skew.

With thousands of shards, each part would hold only a few keys. A block therefore partitions its keys into a bounded
number of coarse ranges, and intermediate groups ("relays") merge parts from many blocks and split them more finely.
"""

import math
import struct
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, xxhash64

from wardhouse.llm import arrays
from wardhouse.operators.summaries import union_all
from wardhouse.sources.storage import materialize

TABLE_SCHEMA = "shard long, keys binary, values binary"
PARTS_SCHEMA = f"block long, {TABLE_SCHEMA}"

_RESPONSE_SCHEMA = "block long, shard long, values binary"
_HEADER = struct.Struct("<II")


def compress(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress an array. Grouping bytes by significance makes leading zeros compress well."""
    return zstandard.compress(
        values.ravel().view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def decompress(cell: pa.BinaryScalar | memoryview, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(cell), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(list(byte_planes), axis=1).view(dtype).ravel()


def compress_keys(keys: np.ndarray) -> bytes:
    return compress(np.diff(keys, prepend=np.uint64(0)))


def decompress_keys(cell: pa.BinaryScalar) -> np.ndarray:
    return np.cumsum(decompress(cell, np.uint64))


def compress_values(*rows: np.ndarray) -> bytes:
    """Compress values as a bitmap plus the nonzero entries, since many values are 0."""
    values = np.array(rows, np.float64).ravel()
    nonzero_bitmap = zstandard.compress(np.packbits(values != 0).tobytes(), 1)
    return (
        _HEADER.pack(len(values), len(nonzero_bitmap))
        + nonzero_bitmap
        + compress(values[values != 0])
    )


def decompress_values(cells: Iterable[pa.BinaryScalar], width: int = 1) -> np.ndarray:
    """Decompress the cells into one matrix with ``width`` rows and one column per key."""

    def decode_cell(cell: memoryview) -> np.ndarray:
        size, bitmap_size = _HEADER.unpack_from(cell)
        body = cell[_HEADER.size :]
        values = np.zeros(size)
        values[
            np.unpackbits(decompress(body[:bitmap_size], np.uint8), count=size).view(
                bool
            )
        ] = decompress(body[bitmap_size:], np.float64)
        return values.reshape(width, -1)

    return np.hstack([decode_cell(memoryview(cell)) for cell in cells])


def _concat_keys(parts: pa.Table) -> np.ndarray:
    return np.concatenate(list(map(decompress_keys, parts["keys"])))


def _sum_by_key(parts: pa.Table, width: int) -> tuple[np.ndarray, ...]:
    """Return the distinct keys and their sums, accumulated in block order so that shuffle order has no effect."""
    parts = parts.sort_by("block")
    keys, inverse = np.unique(_concat_keys(parts), return_inverse=True)
    return keys, *[
        np.bincount(inverse, values)
        for values in decompress_values(parts["values"], width)
    ]


def _build_shard_row(
    shard_parts: pa.Table, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "shard": shard_parts["shard"][:1],
            "keys": [compress_keys(keys)],
            "values": [compress_values(values)],
        }
    )


def _build_responses(
    requests: pa.Table,
    width: int,
    table_data: Iterable[tuple[int, np.ndarray, np.ndarray]],
) -> pa.Table:
    """Build one response per request from the (index, sorted keys, values) of each table with keys in the range."""
    responses, table_data = [], list(table_data)
    for requested_keys in map(decompress_keys, requests["keys"]):
        results = np.zeros((width, len(requested_keys)))
        for table_index, keys, values in table_data:
            positions = np.minimum(np.searchsorted(keys, requested_keys), len(keys) - 1)
            results[table_index] = np.where(
                keys[positions] == requested_keys, values[positions], 0
            )
        responses.append(compress_values(*results))
    return requests.select(["block", "shard"]).append_column(
        "values", pa.array(responses, pa.binary())
    )


def merge_responses(responses: pa.Table, width: int) -> np.ndarray:
    """Merge one block's responses into a matrix with one row per table and one column per requested key."""
    return decompress_values(responses.sort_by("shard")["values"], width)


def _route_relay_responses(
    relays: GroupedData, responses: DataFrame, width: int
) -> DataFrame:
    """Split each relay's responses into responses for the original parts that it merged."""

    def route_responses(requests: pa.Table, relay_responses: pa.Table) -> pa.Table:
        keys = arrays.distinct(_concat_keys(requests))
        return _build_responses(
            requests,
            width,
            [
                (i, keys, values)
                for i, values in enumerate(merge_responses(relay_responses, width))
            ],
        )

    return relays.cogroup(responses.groupBy("block")).applyInArrow(
        route_responses, _RESPONSE_SCHEMA
    )


@dataclass(frozen=True)
class Layout:
    """Range partitioning of the keys with fan-out ``fan`` at each of ``levels`` levels. The leaf ranges are the shards."""

    fan: int
    levels: int

    @classmethod
    def with_shards(cls, n_shards: int, max_fan: int) -> "Layout":
        levels = next(
            levels for levels in count(1) if max(max_fan, 2) ** levels >= n_shards
        )
        return cls(math.ceil(n_shards ** (1 / levels)), levels)

    def parts(
        self, block_id: int, keys: np.ndarray, *values: np.ndarray, level: int = 1
    ) -> pa.RecordBatch:
        """Partition a block's sorted, distinct keys and optional values into one row per non-empty key range."""
        range_size = (2**64 // self.fan**self.levels + 1) * self.fan ** (
            self.levels - level
        )
        range_ids = (
            range(int(keys[0]) // range_size, int(keys[-1]) // range_size + 1)
            if len(keys)
            else range(0)
        )
        starts = np.searchsorted(
            keys, np.array([range_id * range_size for range_id in range_ids], np.uint64)
        )
        spans = {
            range_id: slice(start, end)
            for range_id, (start, end) in zip(range_ids, pairwise([*starts, len(keys)]))
            if start < end
        }
        compressed_values = [
            compress_values(*(row[span] for row in values)) if values else None
            for span in spans.values()
        ]
        columns = {
            "block": pa.array([block_id] * len(spans), pa.int64()),
            "shard": pa.array(list(spans), pa.int64()),
            "keys": pa.array(
                [compress_keys(keys[span]) for span in spans.values()], pa.binary()
            ),
            "values": pa.array(compressed_values, pa.binary()),
        }
        return pa.record_batch(columns)

    def _relays(self, parts: DataFrame, n_blocks: int, level: int) -> GroupedData:
        """Group each range's parts into relays of about one block's size. Relays act as the next level's blocks."""
        relays_per_range = n_blocks // self.fan**level + 1
        relay_id = col("shard") * relays_per_range + pmod(
            xxhash64("block"), lit(relays_per_range)
        )
        return parts.withColumn("relay", relay_id).groupBy("relay")

    def _subtotals(self, relays: GroupedData, width: int, level: int) -> DataFrame:
        """Compute each relay's partial sums and return them as parts for the next level."""

        def aggregate_relay(relay_parts: pa.Table) -> pa.Table:
            return pa.table(
                self.parts(
                    relay_parts["relay"][0].as_py(),
                    *_sum_by_key(relay_parts, width),
                    level=level + 1,
                )
            )

        return relays.applyInArrow(aggregate_relay, PARTS_SCHEMA)

    def summed(
        self,
        parts: DataFrame,
        n_blocks: int,
        width: int,
        finalize: Callable,
        level: int = 1,
    ) -> DataFrame:
        """Build a table by summing ``width`` values per key across all parts and applying ``finalize`` to the sums."""

        def aggregate_shard(shard_parts: pa.Table) -> pa.Table:
            keys, *sums = _sum_by_key(shard_parts, width)
            return _build_shard_row(shard_parts, keys, finalize(*sums))

        if level == self.levels:
            return parts.groupBy("shard").applyInArrow(aggregate_shard, TABLE_SCHEMA)
        partial_sums = self._subtotals(
            self._relays(parts, n_blocks, level), width, level
        )
        return self.summed(partial_sums, n_blocks, width, finalize, level + 1)

    def summed_and_looked_up(
        self, parts: DataFrame, n_blocks: int, level: int = 1
    ) -> tuple[DataFrame, DataFrame]:
        """Return the table of per-key sums and the ``looked_up`` responses for the same parts, backed by scratch space.

        Each shard builds the responses while aggregating, which avoids shuffling the parts or the table again.
        """

        def aggregate_and_respond(shard_parts: pa.Table) -> pa.Table:
            keys, sums = _sum_by_key(shard_parts, 1)
            outputs = [
                _build_shard_row(shard_parts, keys, sums),
                _build_responses(shard_parts, 1, [(0, keys, sums)]),
            ]
            return pa.concat_tables(outputs, promote_options="default")

        if level == self.levels:
            combined = materialize(
                parts.groupBy("shard").applyInArrow(
                    aggregate_and_respond, PARTS_SCHEMA
                ),
                "sums",
            )
            return combined.filter(isnull("block")).drop("block"), combined.filter(
                isnotnull("block")
            ).drop("keys")
        relays = self._relays(parts, n_blocks, level)
        table, responses = self.summed_and_looked_up(
            self._subtotals(relays, 1, level), n_blocks, level + 1
        )
        return table, _route_relay_responses(relays, responses, 1)

    def looked_up(
        self,
        requests: DataFrame,
        n_blocks: int,
        tables: Sequence[DataFrame],
        level: int = 1,
    ) -> DataFrame:
        """Look up the keys of each request in every table, returning 0 for missing keys."""
        width = len(tables)

        def merge_requests(relay_requests: pa.Table) -> pa.Table:
            return pa.table(
                self.parts(
                    relay_requests["relay"][0].as_py(),
                    arrays.distinct(_concat_keys(relay_requests)),
                    level=level + 1,
                )
            )

        def lookup_in_shard(shard_requests: pa.Table, shard_rows: pa.Table) -> pa.Table:
            values = (decompress_values([cell])[0] for cell in shard_rows["values"])
            return _build_responses(
                shard_requests,
                width,
                zip(
                    shard_rows["table"].to_pylist(),
                    map(decompress_keys, shard_rows["keys"]),
                    values,
                ),
            )

        if level == self.levels:
            shards = union_all(
                table.withColumn("table", lit(table_index))
                for table_index, table in enumerate(tables)
            )
            return (
                requests.groupBy("shard")
                .cogroup(shards.groupBy("shard"))
                .applyInArrow(lookup_in_shard, _RESPONSE_SCHEMA)
            )
        relays = self._relays(requests, n_blocks, level)
        responses = self.looked_up(
            relays.applyInArrow(merge_requests, PARTS_SCHEMA),
            n_blocks,
            tables,
            level + 1,
        )
        return _route_relay_responses(relays, materialize(responses, "answers"), width)
