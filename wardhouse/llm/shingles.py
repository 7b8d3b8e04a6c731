"""Task-local word shingling: MinHash half-keys and exact Jaccard comparison of shingle sets.

Texts are split on ASCII whitespace and A-Z is lowercased. A text shorter than the shingle width yields a single
shingle containing all its words, and a text with no words yields none.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa

from wardhouse.llm import arrays

_CHUNK_BYTES = 2**19


def _fold_shingles(
    words: np.ndarray, offsets: np.ndarray, width: int, combine: Callable
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce each shingle to one value and return the values with per-text offsets. Word 0 is reserved for padding."""
    lengths = np.diff(offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    words = np.insert(words, np.repeat(offsets[1:], padding), 0)
    lengths = lengths + padding
    shingle_offsets = arrays.lengths_to_offsets(np.maximum(lengths - width + 1, 0))
    starts = np.repeat(
        arrays.lengths_to_offsets(lengths)[:-1] - shingle_offsets[:-1],
        np.diff(shingle_offsets),
    )
    starts += np.arange(len(starts))
    shingles = words[starts]
    for shift in range(1, width):
        shingles = combine(shingles, words[shift:][starts])
    return shingles, shingle_offsets


def _exact_shingle_sets(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as collision-free integer ids, with per-text offsets."""

    def factorize_pairs(prefixes: np.ndarray, last_words: np.ndarray) -> np.ndarray:
        return pd.factorize(
            arrays.splitmix64((prefixes << 32 | last_words).view(np.uint64))
        )[0]

    shingles, offsets = _fold_shingles(
        words + np.int64(1), offsets, width, factorize_pairs
    )
    packed_pairs = arrays.distinct(arrays.parent_indices(offsets) << 32 | shingles)
    return packed_pairs & (2**32 - 1), np.searchsorted(
        packed_pairs, np.arange(len(offsets)) << 32
    )


@dataclass(frozen=True)
class Similarity:
    """MinHash LSH matching of texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` words long. A half-key combines ``hashes_per_half`` MinHash values, and each
    pair of half-keys forms the key of one LSH table. ``m`` halves therefore give ``m (m - 1) / 2`` tables, so the
    hashing cost grows with the square root of the table count. ``m`` is chosen so that two texts exactly at the
    threshold collide in at least one table, with a false negative probability of at most ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    hashes_per_half: int = 4
    miss_chance: float = 1e-4

    def __post_init__(self):
        if (
            min(self.shingle_words, self.hashes_per_half) < 1
            or not 0 < self.threshold <= 1
            or self.miss_chance <= 0
        ):
            raise ValueError(f"impossible parameters: {self}")

    @cached_property
    def halves(self) -> int:
        p_match = self.threshold**self.hashes_per_half
        return next(
            m
            for m in count(2)
            if (1 - p_match) ** (m - 1) * (1 + (m - 1) * p_match) <= self.miss_chance
        )

    def _half_keys(self, word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of half-keys per text. Each column has its own seed, so keys differ across columns."""
        shingles, offsets = _fold_shingles(
            word_hashes, offsets, self.shingle_words, arrays.combine_hashes
        )
        shingles = (shingles >> np.uint64(32)).astype(np.uint32)
        non_empty = np.diff(offsets) > 0
        seeds = arrays.splitmix64(
            np.arange(self.halves * self.hashes_per_half, dtype=np.uint64)
        )
        keys = np.zeros((len(non_empty), self.halves), np.uint64)
        starts = offsets[:-1][non_empty]
        permuted = np.empty_like(shingles)
        for half, half_seeds in enumerate(seeds.reshape(self.halves, -1)):
            key = np.full(len(starts), half_seeds[0])
            for factor in half_seeds.astype(np.uint32) | np.uint32(1):
                key = arrays.combine_hashes(
                    key,
                    np.minimum.reduceat(
                        np.multiply(shingles, factor, out=permuted), starts
                    ),
                )
            keys[non_empty, half] = key
        return keys.view(np.int64)

    def _describe(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the half-keys, the exact shingle sets and the set offsets."""
        words, offsets, vocabulary = arrays.encode_words(texts)
        half_keys = self._half_keys(arrays.hash_strings(vocabulary)[words], offsets)
        return half_keys, *_exact_shingle_sets(words, offsets, self.shingle_words)

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute ``n_shingles`` and ``half_keys`` for each text."""
        sketches = []
        for half_keys, _, offsets in map(
            self._describe, arrays.chunks(texts, _CHUNK_BYTES)
        ):
            key_lists = pa.ListArray.from_arrays(
                np.arange(len(offsets)) * self.halves, half_keys.ravel()
            )
            sketches.append(
                pa.StructArray.from_arrays(
                    [np.diff(offsets), key_lists], ["n_shingles", "half_keys"]
                )
            )
        return pa.concat_arrays(sketches)

    def merge_labels(self, texts: pa.Array, labels: np.ndarray) -> np.ndarray:
        """Merge the labels of texts that share an LSH table key and pass the exact Jaccard check.

        Pairs that already share a label are skipped. Pairs are also pruned when too many of their shingles occur
        in no other input text, which eliminates most texts that only share a template.
        """
        half_keys, shingles, offsets = self._describe(texts)
        shingle_sets = np.split(shingles, offsets[1:-1])
        sizes = np.diff(offsets)
        doc_freq = np.bincount(shingles)
        max_overlap = arrays.sums(doc_freq[shingles] > 1, offsets)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )

        def filter_similar(
            i: int, candidates: np.ndarray, overlap: np.ndarray
        ) -> np.ndarray:
            return candidates[
                denominator * overlap
                >= numerator * (sizes[i] + sizes[candidates] - overlap)
            ]

        labels = labels.copy()
        shingle_mask = np.zeros(len(doc_freq), bool)
        for i in range(len(labels)):
            candidates = i + np.flatnonzero(labels[i:] != labels[i])
            candidates = filter_similar(
                i, candidates, np.minimum(max_overlap[i], max_overlap[candidates])
            )
            candidates = candidates[
                (half_keys[candidates] == half_keys[i]).sum(axis=1) >= 2
            ]
            if candidates.size:
                shingle_mask[shingle_sets[i]] = True
                is_shared = shingle_mask[
                    np.concatenate([shingle_sets[j] for j in candidates])
                ]
                shingle_mask[shingle_sets[i]] = False
                matches = filter_similar(
                    i,
                    candidates,
                    arrays.sums(
                        is_shared, arrays.lengths_to_offsets(sizes[candidates])
                    ),
                )
                labels[np.isin(labels, labels[matches])] = labels[i]
        return labels
