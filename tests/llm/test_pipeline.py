"""Test that each corpus pipeline stage removes only the test data it is meant to remove."""

import random

import pytest

import corpus_pipeline
from tests.builders import write_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lines,
    make_partitioned_df,
    with_conflicting_columns,
    words,
)
from tests.support import as_tuples
from wardhouse.llm.recipes import read_corpus_table
from wardhouse.sources.storage import materialize

# Documents with lower IDs are non-toxic.
TOXIC_DOC_IDS = range(200, 260)
WITHOUT_LETTERS, NULL_TEXT, COPY, QUOTING, ORIGINAL, NEAR_COPY = range(260, 266)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(1)
    path = tmp_path_factory.mktemp("corpus")
    langs = ["north", "south"] * 130 + [None] * 6
    texts = ["\n".join(lines(rng, 20, lang)) for lang in langs[: TOXIC_DOC_IDS.stop]]
    # Use a made-up word as the insult.
    texts[TOXIC_DOC_IDS.start :] = [
        text.replace(" ", " gnaxx ", 1) for text in texts[TOXIC_DOC_IDS.start :]
    ]
    original_words = words(rng, 300)
    quoting_text = "\n".join([*lines(rng, 20), texts[2], *lines(rng, 20)])
    texts += [
        "12 34",
        None,
        texts[0],
        quoting_text,
        " ".join(original_words),
        " ".join(replace_random_words(rng, original_words, 2)),
    ]
    rows = [
        (n, text, lang, "web", text and len(text))
        for n, (text, lang) in enumerate(zip(texts, langs))
    ]
    write_parquet(
        path / "documents.parquet",
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    write_parquet(
        path / "labels.parquet",
        [{"doc_id": n, "toxic": int(n in TOXIC_DOC_IDS)} for n in range(250)],
        LABELS_SCHEMA,
    )
    return str(path)


def run_stages(spark, docs, data_dir: str) -> list:
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        results.append(docs)
    return results


def test_each_stage_processes_previous_stage_output(spark, folder, tmp_path):
    corpus = read_corpus_table(spark, folder, "documents")
    results = run_stages(spark, corpus, folder)
    retained_ids = [
        {row.doc_id for row in result.collect()} for result in [corpus, *results]
    ]
    dropped_ids = [
        before - after for before, after in zip(retained_ids, retained_ids[1:])
    ]
    assert dropped_ids == [
        set(TOXIC_DOC_IDS),
        {WITHOUT_LETTERS, NULL_TEXT},
        {COPY},
        {NEAR_COPY},
        set(),
    ]
    assert all(result.dtypes == corpus.dtypes for result in results[:-1])

    (modified_row,) = set(results[-2].collect()) - set(corpus.collect())
    assert (modified_row.doc_id, modified_row.n_chars) == (
        QUOTING,
        len(modified_row.text),
    )

    corpus_pipeline.main([folder, str(tmp_path)])
    pieces, sequences = (
        spark.read.parquet(str(tmp_path / name)) for name in ("pieces", "sequences")
    )
    assert set(as_tuples(pieces, "doc_id", "ids_crc32")) == set(
        as_tuples(results[-1], "doc_id", "ids_crc32")
    )
    assert {row.sequence_id: len(row.token_ids) for row in sequences.collect()} == {
        piece.sequence_id: 4 * 4096 for piece in pieces.collect()
    }


def test_handles_edge_case_rows_and_preserves_conflicting_columns(spark, folder):
    rows = [(n % 3 or None, text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    corpus = with_conflicting_columns(
        make_partitioned_df(spark, rows),
        "toxicity",
        "lang_score",
        "removed_lines",
        "kept",
        "offset",
    )
    *filtered_dfs, pieces = run_stages(spark, corpus, folder)
    assert all(result.dtypes == corpus.dtypes for result in filtered_dfs)
    retained_rows = filtered_dfs[-1].collect()
    assert sorted(row.text for row in retained_rows) == sorted(
        text for text in EDGE_CASE_TEXTS[3:] if text != EDGE_CASE_TEXTS[4]
    )
    assert {
        value for row in retained_rows for value in row[len(DOCUMENTS_SCHEMA) :]
    } == {"own"}
    assert pieces.filter("start = 0").count() == len(retained_rows)


def test_empty_input_returns_no_rows(spark, folder):
    assert all(
        result.isEmpty() for result in run_stages(spark, documents(spark, []), folder)
    )
