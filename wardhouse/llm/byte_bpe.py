"""Byte-level BPE encoding and decoding based on a merge ranks file.

``pretokenizer`` splits texts into slices (pre-tokens). Each distinct slice is merged once and then cached. Token
ids are stored in a binary column as four little-endian bytes each, the format that training jobs read.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from wardhouse.llm import arrays
from wardhouse.llm.pretokenizer import pretokenize
from wardhouse.llm.rows import sanitize_text, with_struct_fields
from wardhouse.llm.slice_cache import TOKEN_ID, SliceCache
from wardhouse.llm.workers import prepare_workers

_CHUNK_BYTES = 2 * 2**20
_NO_MERGE = 2**31 - 1

# Vectorized merging is quadratic in slice length, so longer slices are merged individually with a heap.
_MAX_VECTORIZED_BYTES = 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file. Each line holds a base64-encoded token and its rank, which is also its id."""
    with open(path, "rb") as file:
        return {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, file))
        }


class _Vocabulary:
    """BPE merge ranks, plus lookup tables that each worker builds lazily."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = dict(ranks)

    @cached_property
    def tokens(self) -> pa.Array:
        """Token bytes indexed by id, with null for unused ids."""
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """An index of mergeable id pairs, and the merged tokens' ranks followed by a ``_NO_MERGE`` sentinel."""
        ranks = self.ranks
        pair_to_rank = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(np.fromiter(pair_to_rank, np.int64)), np.array(
            [*pair_to_rank.values(), _NO_MERGE]
        )

    @cached_property
    def _cache(self) -> SliceCache:
        return SliceCache(self._merge, max_bytes=8 * 2**20)

    def _merge_in_lockstep(self, slices: pa.Array) -> pa.Array:
        """Apply vectorized BPE: each iteration merges the leftmost lowest-rank pair in every unfinished slice."""
        pair_index, pair_ranks = self._pairs
        data, offsets = arrays.to_byte_buffer(slices)
        ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])[data]
        active_indices = np.arange(len(ids))
        lengths = np.diff(offsets)
        while active_indices.size:
            active_ids = ids[active_indices]
            active_offsets = arrays.lengths_to_offsets(lengths)
            ranks = pair_ranks[
                pair_index.get_indexer(active_ids << 32 | np.roll(active_ids, -1))
            ]
            ranks[active_offsets[1:] - 1] = _NO_MERGE
            best_rank, best_pos = np.divmod(
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(ranks)), active_offsets[:-1]
                ),
                2**32,
            )
            can_merge = best_rank != _NO_MERGE
            left_pos = best_pos[can_merge]
            ids[active_indices[left_pos]], ids[active_indices[left_pos + 1]] = (
                best_rank[can_merge],
                -1,
            )
            still_active = np.repeat(can_merge, lengths)
            still_active[left_pos + 1] = False
            active_indices = active_indices[still_active]
            lengths = lengths[can_merge] - 1
        is_valid = ids >= 0
        return arrays.to_binary_array(
            ids[is_valid].astype(TOKEN_ID), arrays.lengths_to_offsets(is_valid)[offsets]
        )

    def _merge_with_heap(self, data: bytes) -> bytes:
        size, ranks = len(data), self.ranks
        end_by_start = {i: i + 1 for i in range(size)}
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(start: int) -> None:
            end = end_by_start.get(middle := end_by_start.get(start))
            if end and (rank := ranks.get(data[start:end])) is not None:
                heapq.heappush(heap, (rank, start, middle, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_by_start.get(start) == middle and end_by_start.get(middle) == end:
                end_by_start[start], prev_start[end] = end_by_start.pop(middle), start
                push_candidate(prev_start[start])
                push_candidate(start)
        return np.array(
            [ranks[data[start:end]] for start, end in end_by_start.items()], TOKEN_ID
        ).tobytes()

    def _merge(self, slices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode slices as token ids. A slice in the vocabulary maps to its id even if no merges would produce it."""
        slice_bytes = slices.to_numpy(False)
        exact_match_ids = np.array([self.ranks.get(data, -1) for data in slice_bytes])
        is_token = exact_match_ids >= 0
        is_long = ~is_token & (
            np.diff(arrays.to_byte_buffer(slices)[1]) > _MAX_VECTORIZED_BYTES
        )
        index_groups = token_idx, long_idx, short_idx = [
            np.flatnonzero(mask) for mask in (is_token, is_long, ~is_token & ~is_long)
        ]
        encoded = [
            arrays.to_binary_array(
                exact_match_ids[token_idx].astype(TOKEN_ID),
                np.arange(len(token_idx) + 1),
            ),
            pa.array(
                map(self._merge_with_heap, slice_bytes[long_idx]), pa.large_binary()
            ),
            self._merge_in_lockstep(slices.take(short_idx)),
        ]
        data, offsets = arrays.to_byte_buffer(
            pa.concat_arrays(encoded).take(np.argsort(np.concatenate(index_groups)))
        )
        return data.view(TOKEN_ID), offsets // TOKEN_ID.itemsize

    def encode(self, texts: pa.Array) -> list[pa.BinaryArray]:
        """Return the token ids of each text and the byte offset at which each token starts."""
        slices, slice_offsets = pretokenize(texts)
        ids, id_offsets = self._cache(slices)
        offsets = id_offsets[slice_offsets]
        token_starts = arrays.lengths_to_offsets(
            np.diff(arrays.to_byte_buffer(self.tokens)[1]).take(ids)
        )
        token_starts = token_starts[:-1] - np.repeat(
            token_starts[offsets[:-1]], np.diff(offsets)
        )
        return [
            arrays.to_binary_array(values, offsets).cast(pa.binary())
            for values in (ids, token_starts.astype(TOKEN_ID))
        ]

    def decode(self, token_ids: pa.Array) -> pa.BinaryArray:
        id_bytes, offsets = arrays.to_byte_buffer(token_ids)
        if (offsets % TOKEN_ID.itemsize).any():
            raise ValueError("token ids must have four bytes each")
        tokens = self.tokens.take(id_bytes.view(TOKEN_ID))
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        data, token_offsets = arrays.to_byte_buffer(tokens)
        return arrays.to_binary_array(
            data, token_offsets[offsets // TOKEN_ID.itemsize]
        ).cast(pa.binary())


class ByteBpe:
    """Byte-level BPE tokenizer without special tokens. The ranks are broadcast, as they don't grow with the data."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        prepare_workers(spark)
        self._vocabulary = spark.sparkContext.broadcast(_Vocabulary(ranks))

    def encode(self, documents_df: DataFrame, and_decode: bool = False) -> DataFrame:
        """Tokenize the full ``text``, adding ``token_ids`` and ``token_offsets`` (the start byte of each token).

        Both columns hold packed 32-bit integers and overwrite existing columns of the same name. Null or empty
        text yields no tokens. Each row is encoded independently of its other columns, and duplicates are kept.

        If ``and_decode`` is set, the ids are also decoded in the same UDF, which avoids a second Python worker.
        """
        vocabulary = self._vocabulary
        field_names = ["token_ids", "token_offsets"] + (
            ["decoded"] if and_decode else []
        )

        def encode_chunk(texts: pa.Array) -> pa.StructArray:
            ids, offsets = vocabulary.value.encode(texts)
            decoded = [vocabulary.value.decode(ids)] if and_decode else []
            return pa.StructArray.from_arrays([ids, offsets, *decoded], field_names)

        @arrow_udf(", ".join(f"{name} binary" for name in field_names))
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                yield pa.concat_arrays(
                    list(map(encode_chunk, arrays.chunks(texts, _CHUNK_BYTES)))
                )

        return with_struct_fields(
            documents_df, encode_udf(sanitize_text("text")), field_names
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``token_ids`` into a ``decoded`` column. Null is treated as empty, and unknown ids raise an error.

        The column is binary rather than string because a partial token sequence can end mid-character.
        """
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(vocabulary.value.decode, batches)

        return encoded_df.withColumn(
            "decoded", decode_udf(coalesce("token_ids", lit(b"")))
        )
