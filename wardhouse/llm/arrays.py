"""Helpers for processing strings and lists within a task as ragged arrays: flat NumPy values plus offsets.

Row ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

OTHER, LETTER, NUMBER, BLANK = range(4)

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
_SURROGATES = slice(0xD800, 0xE000)

Batches = Iterator[pa.RecordBatch]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def places(offsets: np.ndarray) -> np.ndarray:
    """Return the position of each value within its row."""
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to 0."""
    is_non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(is_non_empty), np.result_type(values, 0))
    totals[is_non_empty] = np.add.reduceat(
        values, offsets[:-1][is_non_empty], dtype=totals.dtype
    )
    return totals


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Much faster than ``np.unique`` for mostly distinct integers."""
    sorted_values = np.sort(values, axis=None)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom permutation of the unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(earlier: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Hash each sequence by combining the hash of its prefix with the hash of its last element."""
    return splitmix64(earlier * np.uint64(0xD1342543DE82EF95) + last)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of a string or binary array without nulls, and the row offsets."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Wrap a ragged array as an Arrow binary array with one element per row, without copying the values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunks(texts: pa.Array, max_bytes: int, max_rows: int = 4096) -> Iterator[pa.Array]:
    """Yield consecutive chunks of bounded size. Texts are never split, so an oversized one gets its own chunk."""
    _, offsets = to_byte_buffer(texts)
    start = 0
    while start < len(texts):
        max_end = np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield texts[start:end]
        start = end


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, _ = to_byte_buffer(texts)
    codes = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return codes, lengths_to_offsets(pc.utf8_length(texts).to_numpy())


@cache
def character_classes() -> np.ndarray:
    """Build a lookup table from Unicode code point to class: ``LETTER``, ``NUMBER``, ``BLANK`` or ``OTHER``."""
    codes = np.arange(sys.maxunicode + 1, dtype="<u4")
    codes[_SURROGATES] = 0
    data = np.frombuffer(str(codes, "utf-32-le").encode(), np.uint8)
    characters = to_binary_array(data, character_offsets(data)).cast(pa.large_string())
    classes = np.full(len(codes), OTHER, np.uint8)
    classes[pc.utf8_is_alpha(characters).to_numpy(False)] = LETTER
    classes[pc.utf8_is_numeric(characters).to_numpy(False)] = NUMBER
    classes[_WHITE_SPACE] = BLANK
    return classes


def character_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the character boundaries in a UTF-8 buffer."""
    return np.flatnonzero(np.append((data & 0xC0) != 0x80, True))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning a flat array of words and each text's offsets into it."""
    data, offsets = to_byte_buffer(texts)
    is_word_byte = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    follows_boundary = np.append(True, ~is_word_byte)
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    words = to_binary_array(
        data[is_word_byte], np.flatnonzero(np.append(is_word_start[is_word_byte], True))
    )
    return words, np.searchsorted(np.flatnonzero(is_word_start), offsets)


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode the ASCII-lowercased words from ``split_words``. Return word ids, offsets and vocabulary."""
    words, offsets = split_words(pc.ascii_lower(texts))
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(), offsets, encoded.dictionary


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = to_byte_buffer(strings)
    return sums(
        splitmix64(places(offsets).astype(np.uint64) << np.uint64(8) | data), offsets
    )


def to_dense_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Stack numeric lists into a float64 matrix, truncated or zero-padded to ``width`` (default: the longest list)."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :width]
