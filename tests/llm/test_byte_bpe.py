"""Test the scanning pre-tokenizer against the reference regex, and the BPE merges against tiktoken."""

import hashlib
import random
import sys
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    unpack_token_ids,
    lines,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import as_tuples
from wardhouse.llm import arrays
from wardhouse.llm.byte_bpe import ByteBpe, read_ranks
from wardhouse.llm.pretokenizer import pretokenize
from wardhouse.llm.queries import token_round_trip
from wardhouse.llm.recipes import read_corpus_table, resolve_tokenizer_file
from wardhouse.llm.slice_cache import SliceCache

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer(spark, ranks):
    return ByteBpe(spark, ranks)


def assert_pretokenization_matches_regex(texts: list[str]) -> None:
    slices, offsets = pretokenize(pa.array(texts, pa.string()))
    actual = slices.cast(pa.large_string()).to_pylist()
    assert [actual[start:end] for start, end in zip(offsets, offsets[1:])] == [
        regex.findall(PRETOKENIZER_PATTERN, text) for text in texts
    ]


def test_pretokenizer_matches_regex_on_all_short_texts():
    assert_pretokenization_matches_regex(
        [
            "".join(chars)
            for length in range(6)
            for chars in product("'sl1! \n", repeat=length)
        ]
    )


@settings(deadline=None)
@given(st.lists(st.text("'stmdrevlSé漢7²!🙂 \t\n\xa0 \x1ć")))
def test_pretokenizer_matches_regex_on_longer_texts(texts):
    assert_pretokenization_matches_regex(texts)


def test_full_cache_returns_correct_results_and_deduplicates_encode_requests():
    encode_calls = []

    def encode(slices: pa.Array):
        encode_calls.append(slices.to_pylist())
        return arrays.to_byte_buffer(slices)

    cache = SliceCache(encode, max_bytes=300)
    rng = random.Random(1)
    for _ in range(30):
        slices = [b"first", *(b"%d" % rng.randrange(60) for _ in range(20))]
        assert cache(pa.array(slices, pa.large_binary()))[0].tolist() == list(
            b"".join(slices)
        )
    assert all(len(set(call)) == len(call) for call in encode_calls)
    assert sum(b"first" in call for call in encode_calls) == 1


def test_ids_offsets_and_decoding_match_tiktoken(spark, tokenizer, library):
    rng = random.Random(2)
    characters = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "".join(rng.choices("aab el'  \n1=é", k=rng.randrange(200)))
            for _ in range(300)
        ],
        *["".join(rng.choices("etaoin", k=length)) for length in (63, 64, 65, 20_000)],
        " " * 3000 + "=" * 3000,
        "a".join(characters[:0x32000:3] + characters[::997]),
        "\n".join(lines(rng, 30_000, "east")),
    ]
    rows = [(i % 5 or None, text) for i, text in enumerate(texts)] + [(1, "twice")] * 2
    corpus_df = with_conflicting_columns(
        make_partitioned_df(spark, rows), "token_ids", "decoded"
    )
    results = tokenizer.decode(tokenizer.encode(corpus_df)).collect()
    assert len(results) == len(rows)
    for row in results:
        expected = library.encode_ordinary(row.text or "")
        assert unpack_token_ids(row.token_ids) == expected
        assert (
            unpack_token_ids(row.token_offsets)
            == [0, *accumulate(map(len, library.decode_tokens_bytes(expected)))][:-1]
        )
        assert row.decoded == (row.text or "").encode()


def test_decode_returns_empty_bytes_for_null_ids_and_rejects_unknown_ids(
    spark, tokenizer
):
    df = documents(spark, [""])
    assert (
        tokenizer.decode(df.withColumn("token_ids", lit(None).cast("binary")))
        .first()
        .decoded
        == b""
    )
    with pytest.raises(Exception, match="IndexError"):
        tokenizer.decode(df.withColumn("token_ids", lit(b"\xff\xff\xff\x00"))).collect()


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_corpus_round_trip_digests_match_tiktoken(spark, data_dir, library):
    def compute_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(token_ids),
            hashlib.sha256(token_ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    corpus_rows = as_tuples(
        read_corpus_table(spark, data_dir, "documents").fillna(""), "doc_id", "text"
    )
    assert as_tuples(token_round_trip(spark, data_dir)) == [
        compute_expected_row(*row) for row in corpus_rows
    ]
