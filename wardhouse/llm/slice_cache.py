"""Token id cache for short text slices, most of which recur frequently."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardhouse.llm import arrays

TOKEN_ID = np.dtype("<u4")

# Maps UTF-8 byte slices to a flat array of token ids and per-slice offsets into it.
Encode = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class SliceCache:
    """Memoizing wrapper around an ``Encode`` function, which is called only for cache misses.

    When the cache exceeds ``max_bytes``, the newer half is evicted, since frequent slices tend to appear early.
    """

    def __init__(self, encode: Encode, max_bytes: int = 32 * 2**20):
        self._encode = encode
        self._max_bytes = max_bytes
        self._slices = self._ids = pa.array([], pa.large_binary())

    def __call__(self, slices: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        dict_encoded = slices.dictionary_encode()
        buffer, offsets = arrays.to_byte_buffer(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        while (
            len(self._slices)
            and self._slices.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._slices) // 2
            self._slices, self._ids = self._slices[:half], self._ids[:half]
        return buffer.view(TOKEN_ID), offsets // TOKEN_ID.itemsize

    def _ids_of(self, distinct_slices: pa.Array) -> pa.Array:
        """Look up the token ids of distinct slices, encoding and caching any misses.

        The hash table is built on the requested slices because there are fewer of them than cached ones.
        """
        matches = pc.index_in(self._slices, distinct_slices).fill_null(-1).to_numpy()
        hits = np.flatnonzero(matches >= 0)
        cache_indices = np.full(len(distinct_slices), -1)
        cache_indices[matches[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        if misses.size:
            cache_indices[misses] = len(self._slices) + np.arange(misses.size)
            new_slices = distinct_slices.take(misses)
            ids, offsets = self._encode(new_slices)
            self._ids = pa.concat_arrays(
                [self._ids, arrays.to_binary_array(ids.astype(TOKEN_ID), offsets)]
            )
            self._slices = pa.concat_arrays([self._slices, new_slices])
        return self._ids.take(cache_indices)
