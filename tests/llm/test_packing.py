"""Test sum-of-squares bin packing against its definition, and packed token IDs against the tokenizers library."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    to_sorted_tuples,
    lines,
    make_partitioned_df,
    with_conflicting_columns,
)
from wardhouse.llm.packing import (
    Piece,
    assemble_sequences,
    find_best_fill_level,
    pack_documents,
    pack_stream,
)
from wardhouse.llm.queries import packed_sequences
from wardhouse.llm.recipes import read_corpus_table, resolve_tokenizer_file
from wardhouse.llm.word_tokenizer import WordTokenizer

UNCASED = "word_bpe_49k.json"
CASED = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2


@pytest.fixture(scope="module")
def tokenizers():
    paths = {name: resolve_tokenizer_file(name) for name in (UNCASED, CASED)}
    return {
        name: (WordTokenizer(path), Tokenizer.from_file(path))
        for name, path in paths.items()
    }


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def get_sequence_lengths(pieces, capacity: int) -> list[int]:
    """Return the token count of each sequence, asserting that its pieces are contiguous and within capacity."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@given(st.lists(st.integers(0, 3), min_size=11, max_size=11), st.integers(1, 12))
def test_best_fill_level_minimizes_sum_of_squares(partial_bin_counts, size):
    open_bin_counts = np.array([0, *partial_bin_counts, 0], np.int32)

    def sum_of_squares_after(level: int) -> int:
        counts = open_bin_counts.copy()
        counts[[level, level + size]] += [-1, 1]
        return (counts[1:-1] ** 2).sum()

    feasible_levels = [
        level
        for level in range(len(open_bin_counts) - size)
        if level == 0 or open_bin_counts[level]
    ]
    assert find_best_fill_level(open_bin_counts, size) == min(
        reversed(feasible_levels), key=sum_of_squares_after
    )


def test_pack_stream_limits_open_sequences():
    pieces = iter([Piece(n, 0, 7, np.zeros(7)) for n in range(100)])
    next(pack_stream(pieces, capacity=10, max_open=5))
    assert len(list(pieces)) == 94


@pytest.mark.parametrize("name", [UNCASED, CASED])
@settings(deadline=None, max_examples=200)
@given(
    texts=st.lists(
        st.text("aAbJs'.,1 \n\x0b\x1f\xa0é̌Σ")
        | st.text()
        | st.sampled_from(EDGE_CASE_TEXTS[1:])
    )
)
def test_cached_word_tokenizer_matches_reference_tokenizer(tokenizers, name, texts):
    word_tokenizer, reference_tokenizer = tokenizers[name]
    ids, offsets = word_tokenizer(pa.array(texts, pa.string()))
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        reference_token_ids(reference_tokenizer, text) for text in texts
    ]


def test_pieces_and_sequences_contain_each_token_exactly_once(spark, tokenizers):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            " ".join(lines(rng, count))
            for count in [3000, *rng.choices(range(1, 9), k=200)]
        ],
    ]
    corpus = with_conflicting_columns(
        documents(spark, texts), "start", "offset", "sequence_id"
    )
    packed_df = pack_documents(
        corpus, WordTokenizer(resolve_tokenizer_file(UNCASED)), 256, EOS_TOKEN_ID
    )
    pieces = packed_df.collect()
    token_ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(token_ids_by_doc[piece.doc_id])
        assert piece.length == piece.doc_tokens or piece.doc_tokens > 256
        token_ids_by_doc[piece.doc_id] += unpack_token_ids(piece.token_ids)
    assert token_ids_by_doc == {
        n: [*reference_token_ids(tokenizers[UNCASED][1], text), EOS_TOKEN_ID]
        for n, text in enumerate(texts)
    }
    assert np.mean(get_sequence_lengths(pieces, 256)) > 0.97 * 256

    expected = defaultdict(lambda: [9] * 256)
    for piece in pieces:
        expected[piece.sequence_id][piece.offset : piece.offset + piece.length] = (
            unpack_token_ids(piece.token_ids)
        )
    assert {
        row.sequence_id: unpack_token_ids(row.token_ids)
        for row in assemble_sequences(packed_df, 256, 9).collect()
    } == expected


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    tokenizer = WordTokenizer(resolve_tokenizer_file(UNCASED))
    pieces = pack_documents(
        make_partitioned_df(spark, [(1, "a"), (1, "a"), (None, None)]),
        tokenizer,
        8,
        EOS_TOKEN_ID,
    ).collect()
    assert to_sorted_tuples((piece.doc_id, piece.length) for piece in pieces) == [
        (1, 2),
        (1, 2),
        (None, 1),
    ]
    assert (
        pack_documents(documents(spark, []), tokenizer, 8, EOS_TOKEN_ID).collect() == []
    )


def test_packs_corpus_with_little_padding(spark, data_dir, tokenizers):
    pieces = packed_sequences(spark, data_dir).collect()
    corpus = read_corpus_table(spark, data_dir, "documents").collect()
    token_ids_by_doc = {
        row.doc_id: np.array(
            [*reference_token_ids(tokenizers[UNCASED][1], row.text), EOS_TOKEN_ID],
            "<u4",
        )
        for row in corpus
    }
    assert sum(piece.length for piece in pieces) == sum(
        map(len, token_ids_by_doc.values())
    )
    assert all(
        zlib.crc32(token_ids_by_doc[row.doc_id][row.start : row.start + row.length])
        == row.ids_crc32
        for row in pieces
    )
    assert np.mean(get_sequence_lengths(pieces, 4096)) > 0.97 * 4096
