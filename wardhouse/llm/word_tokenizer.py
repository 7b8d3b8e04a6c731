"""Tokenization with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words."""

from collections.abc import Callable
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from wardhouse.llm import arrays
from wardhouse.llm.slice_cache import TOKEN_ID, SliceCache

# Synthetic text used to detect whether case, whitespace or neighbouring words affect a tokenizer's ids.
_PROBE_TEXT = " One two,  three\tFOUR.\n\nIt's 12 3 -- (é) A one, The end.\r\n"


def _is_between(byte_values: np.ndarray, first: str, last: str) -> np.ndarray:
    return (byte_values >= ord(first)) & (byte_values <= ord(last))


def _normalize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into normalized words and return them with per-text offsets.

    Normalization removes the most common variants, which would otherwise double the vocabulary. A leading A-Z is
    lowercased unless a combining mark might follow. A trailing period or comma after a-z becomes a separate word.
    """
    words, offsets = arrays.split_words(texts)
    buffer, byte_offsets = arrays.to_byte_buffer(words)
    buffer = buffer.copy()
    first = byte_offsets[:-1]
    last = byte_offsets[1:] - 1
    capitals = first[_is_between(buffer[first], "A", "Z")]
    buffer[capitals[buffer.take(capitals + 1, mode="clip") < 0x80]] += ord("a") - ord(
        "A"
    )
    split_idx = np.flatnonzero(
        np.isin(buffer[last], list(b".,"), kind="sort") & (last > first)
    )
    split_idx = split_idx[_is_between(buffer[last[split_idx] - 1], "a", "z")]
    return arrays.to_binary_array(
        buffer, np.insert(byte_offsets, split_idx + 1, last[split_idx])
    ), offsets + split_idx.searchsorted(offsets)


def _encode_each(
    texts: pa.Array, encode: Callable[[str], list[int]]
) -> tuple[np.ndarray, np.ndarray]:
    ids = list(map(encode, texts.cast(pa.large_string()).to_numpy(False)))
    return np.fromiter(chain.from_iterable(ids), TOKEN_ID), arrays.lengths_to_offsets(
        np.fromiter(map(len, ids), int)
    )


class WordTokenizer:
    """Broadcastable wrapper around a tokenizer file.

    An uncased tokenizer that discards whitespace encodes each word independently, so token ids can be cached per
    word. Other tokenizers fall back to encoding whole texts, which is several times slower.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _word_cache(self) -> SliceCache | None:
        probe = pa.array([_PROBE_TEXT])
        (text_ids, _), (word_ids, _) = self._encode_texts(probe), self._encode_words(
            _normalize_words(probe)[0]
        )
        return (
            SliceCache(self._encode_words)
            if np.array_equal(text_ids, word_ids)
            else None
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _encode_each(texts, self._ids_of)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word. Words of only a-z need no normalization or pre-tokenization and go directly to the model."""
        tokenize = self._tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            is_ascii_lowercase = word.isascii() and word.isalpha() and word.islower()
            return (
                [token.id for token in tokenize(word)]
                if is_ascii_lowercase
                else self._ids_of(word)
            )

        return _encode_each(words, encode_word)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, with no special tokens added, and per-text offsets."""
        if self._word_cache is None:
            return self._encode_texts(texts)
        words, word_offsets = _normalize_words(texts)
        ids, id_offsets = self._word_cache(words)
        return ids, id_offsets[word_offsets]
