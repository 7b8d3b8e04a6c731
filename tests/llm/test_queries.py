"""Test the predefined corpus queries against SQL and Python references, using the corpus and edge-case data."""

import math
import random
import zlib
from collections import Counter

import duckdb
import pytest

from tests.builders import write_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_TEXTS,
    lines,
    reference_tokenize,
)
from tests.support import as_tuples, assert_same_rows
from wardhouse.llm import expected_sql, queries
from wardhouse.llm.recipes import read_corpus_table


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("odd-corpus")
    texts = EDGE_CASE_TEXTS * 2 + [" ".join(lines(rng, 3)) for _ in range(20)]
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(texts)]
    write_parquet(path / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    vectors = [None, [0.0] * 3, [1.0, None, 1.0], [math.nan] * 3, [math.inf] * 3]
    vectors += [[float(rng.randint(-1, 2)) for _ in range(3)] for _ in range(100)]
    rows = [
        {"vec_id": 50 * n, "embedding": vector, "label": n % 3 or None}
        for n, vector in enumerate(vectors * 2)
    ]
    write_parquet(path / "embeddings.parquet", rows, EMBEDDINGS_SCHEMA)
    return str(path)


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_documents, expected_sql.NEAR_DUPLICATE_DOCUMENTS),
        (queries.near_duplicate_embeddings, expected_sql.NEAR_DUPLICATE_EMBEDDINGS),
        (queries.nearest_embeddings, expected_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["documents", "embeddings", "nearest"],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    assert_same_rows(query(spark, folder), connection.sql(sql))


def test_shard_manifest_describes_each_document_without_python_udfs(spark, folder):
    texts = as_tuples(
        read_corpus_table(spark, folder, "documents").fillna(""), "doc_id", "text"
    )
    manifest = queries.mixed_shards(spark, folder)
    expected = [
        (n, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows", None)
        for n, text in texts
    ]
    assert (
        as_tuples(manifest, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert "Python" not in manifest._jdf.queryExecution().toString()


def test_language_model_excludes_held_out_documents_from_training(spark, folder):
    texts = as_tuples(read_corpus_table(spark, folder, "documents"), "doc_id", "text")
    tokens_by_doc = {n: [*reference_tokenize(text), None] for n, text in texts}
    held_out_ids = {n for n in tokens_by_doc if zlib.crc32(str(n).encode()) % 7 == 2}
    train_counts = Counter(
        token for n in tokens_by_doc.keys() - held_out_ids for token in tokens_by_doc[n]
    )
    total = train_counts.total()
    scores = queries.language_model_scores(spark, folder).collect()
    assert sorted(row.doc_id for row in scores) == list(tokens_by_doc)
    for row in scores:
        token_counts = [train_counts[token] for token in tokens_by_doc[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(
                math.log10((c + 1) / (total + len(train_counts) + 1))
                for c in token_counts
            )
        )
        assert -math.inf < row.score < 0
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0
