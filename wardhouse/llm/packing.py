"""Pack tokenised documents into training sequences using sum-of-squares bin packing.

The algorithm (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing") counts the open windows (bins)
at each fill level and places each document so as to minimise the sum of the squared counts. This keeps gaps of
nearly every size available, so most windows are closed by an exact fit.

The algorithm is online, so each partition is tokenised and packed as a single stream, without a shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import batched, chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from wardhouse.llm import arrays
from wardhouse.llm.rows import sanitize_text
from wardhouse.llm.slice_cache import TOKEN_ID, Encode
from wardhouse.llm.workers import prepare_workers

_CHUNK_BYTES = 4 * 2**20
_OUTPUT_TOKENS = 2**20
_SEQUENCE_BITS = 32

_PIECES_SCHEMA = pa.schema(
    [
        *[
            (name, pa.int64())
            for name in (
                "doc_id",
                "start",
                "length",
                "doc_tokens",
                "sequence_id",
                "offset",
            )
        ],
        ("token_ids", pa.binary()),
    ]
)


class Piece(NamedTuple):
    """A contiguous run of token ids at offset ``start`` in a document of ``doc_tokens`` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


Window = list[Piece]


def find_best_fill_level(open_counts: np.ndarray, size: int) -> int:
    """Return the fill level at which adding a piece minimises the sum of squares, or 0 for a new window.

    Ties go to the fullest level. ``open_counts`` holds the number of open windows at each level from 0 to the
    capacity. Empty and full windows are not counted.
    """
    source_counts = open_counts[: len(open_counts) - size]
    target_counts = open_counts[size:]
    cost_delta = 2 * (target_counts - source_counts) + 2
    cost_delta[0] -= 1
    cost_delta[-1] -= 1
    np.putmask(cost_delta[1:], source_counts[1:] == 0, np.iinfo(cost_delta.dtype).max)
    return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())


def pack_stream(
    pieces: Iterable[Piece], capacity: int, max_open: int
) -> Iterator[Window]:
    """Pack pieces into windows, yielding each as it closes. If over ``max_open`` are open, the fullest closes early.

    Once the input is exhausted, no new pieces can fill the remaining gaps. The pieces in open windows are then
    repacked once, longest first, so that the short ones come last and fill the gaps.
    """
    open_counts = np.zeros(capacity + 1, np.int32)
    windows_by_level: dict[int, list[Window]] = defaultdict(list)

    def pop_window(level: int) -> Window:
        open_counts[level] -= 1
        return windows_by_level[level].pop()

    def drain_windows() -> list[Window]:
        return [
            pop_window(level)
            for level in np.flatnonzero(open_counts)
            for _ in range(open_counts[level])
        ]

    def pack_pieces(incoming: Iterable[Piece]) -> Iterator[Window]:
        for piece in incoming:
            level = find_best_fill_level(open_counts, len(piece.ids))
            window = pop_window(level) if level else []
            new_level = level + len(piece.ids)
            window.append(piece)
            if new_level == capacity:
                yield window
                continue
            open_counts[new_level] += 1
            windows_by_level[new_level].append(window)
            if not level and open_counts.sum() > max_open:
                yield pop_window(np.flatnonzero(open_counts)[-1])

    yield from pack_pieces(pieces)
    yield from pack_pieces(
        sorted(chain.from_iterable(drain_windows()), key=lambda piece: -len(piece.ids))
    )
    yield from drain_windows()


def _split_into_pieces(
    batches: arrays.Batches, encode: Encode, capacity: int, end_id: int
) -> Iterator[Piece]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for texts in arrays.chunks(batch["text"], _CHUNK_BYTES):
            ids, offsets = encode(texts)
            terminated_ids = np.insert(
                ids.astype(TOKEN_ID, copy=False), offsets[1:], end_id
            )
            for document, doc_id in zip(
                np.split(terminated_ids, offsets[1:-1] + np.arange(1, len(texts))),
                doc_ids,
            ):
                for start in range(0, len(document), capacity):
                    # Copy the slice: a view held by an open window would keep the whole chunk's ids in memory.
                    yield Piece(
                        doc_id,
                        start,
                        len(document),
                        document[start : start + capacity].copy(),
                    )


def _window_to_rows(sequence_id: int, window: Window) -> Iterator[tuple]:
    offset = 0
    for doc_id, start, doc_tokens, ids in window:
        yield doc_id, start, len(ids), doc_tokens, sequence_id, offset, ids.tobytes()
        offset += len(ids)


def pack_documents(
    documents: DataFrame,
    encode: Encode,
    capacity: int,
    end_id: int,
    max_open: int = 2048,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    Each document's full ``text`` is tokenised and terminated with ``end_id``. A document is split only if it exceeds
    the capacity, into full sequences plus a remainder. Each row has the ``doc_id``, the piece's ``start`` within the
    document's ``doc_tokens``, its ``length``, its ``offset`` in sequence ``sequence_id``, and its ``token_ids`` as
    little-endian 32-bit integers. Sequence ids are unique but not consecutive. Each task holds at most ``max_open``
    unfinished sequences.

    A null or empty text produces only ``end_id``. Duplicate rows and rows with a null id are packed like any other
    row. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    prepare_workers(documents.sparkSession)
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encode)

    def pack_partition(batches: arrays.Batches) -> arrays.Batches:
        windows = pack_stream(
            _split_into_pieces(batches, broadcast_encoder.value, capacity, end_id),
            capacity,
            max_open,
        )
        windows_with_ids = enumerate(
            windows, TaskContext.get().partitionId() << _SEQUENCE_BITS
        )
        for sequences in batched(windows_with_ids, max(_OUTPUT_TOKENS // capacity, 1)):
            rows = [row for sequence in sequences for row in _window_to_rows(*sequence)]
            yield pa.record_batch(list(map(list, zip(*rows))), _PIECES_SCHEMA)

    # Sort so that a retried task produces the same sequences. Sorting by hash also mixes document sizes.
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )
    sorted_texts = texts.sortWithinPartitions(xxhash64("doc_id"), "text")
    return sorted_texts.mapInArrow(pack_partition, from_arrow_schema(_PIECES_SCHEMA))


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``token_ids`` padded to ``capacity`` and its ``piece_lengths``."""
    grouped = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "length", "token_ids"))).alias(
            "pieces"
        )
    )
    concatenated = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    padded = rpad(
        concatenated,
        capacity * TOKEN_ID.itemsize,
        lit(np.array(pad_id, TOKEN_ID).tobytes()),
    )
    return grouped.select(
        "sequence_id",
        padded.alias("token_ids"),
        col("pieces.length").alias("piece_lengths"),
    )
