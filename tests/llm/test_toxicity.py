"""Test that the model learns to locate toxic sentences from document-level labels. The insults are made-up words."""

import math
import random

import pytest

from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    lines,
    make_partitioned_df,
    sentence,
    with_conflicting_columns,
)
from tests.support import as_tuples
from wardhouse.llm.queries import toxicity_scores
from wardhouse.llm.recipes import read_corpus_table
from wardhouse.llm.toxicity import fit_toxicity_model

INSULTS = ("zorblat", "zorblaten", "zorblatig", "zorblatos", "gnaxx")


def make_toxic_sentence(rng: random.Random, insult: str | None = None) -> str:
    return sentence(rng).replace(" ", f" {insult or rng.choice(INSULTS)} ", 1)


def generate_labelled_examples(
    rng: random.Random, count: int
) -> list[tuple[str, str | None]]:
    """Return (text, toxic sentence) pairs, where the sentence is None for non-toxic texts."""
    examples = []
    for n in range(count):
        toxic_sentence = make_toxic_sentence(rng) if n % 5 == 0 else None
        sentences = lines(rng, rng.randint(1, 25)) + [toxic_sentence] * bool(
            toxic_sentence
        )
        examples.append(
            (
                rng.choice(" \n").join(rng.sample(sentences, len(sentences))),
                toxic_sentence,
            )
        )
    return examples


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_sentences = zip(*generate_labelled_examples(random.Random(1), 1000))
    labels = [
        (n, int(bool(toxic_sentence)))
        for n, toxic_sentence in enumerate(toxic_sentences)
    ]
    edge_case_labels = [(None, 1), (0, 0), (1, None), (5000, 1), (1000, 1), (1001, 1)]
    corpus = with_conflicting_columns(documents(spark, [*texts, None, "..."]), "toxic")
    return fit_toxicity_model(
        corpus,
        with_conflicting_columns(
            make_partitioned_df(spark, labels * 2 + edge_case_labels, LABELS_SCHEMA),
            "text",
        ),
        max_rows=900,
    )


def test_classifies_held_out_documents_and_locates_toxic_sentences(spark, model):
    held_out = generate_labelled_examples(random.Random(2), 200)
    scored = as_tuples(
        model.score(documents(spark, dict(held_out))),
        "doc_id",
        "toxicity",
        "offending_sentences",
    )
    for (text, toxic_sentence), (_, toxicity, spans) in zip(
        held_out, scored, strict=True
    ):
        assert (toxicity >= 0.3) == bool(toxic_sentence)
        assert [text[span.start : span.end] for span in spans] == [
            toxic_sentence
        ] * bool(toxic_sentence)


def test_sentence_scores_combine_by_noisy_or(spark, model):
    text = "Ñá gnaxx! Ri sto? 3.5 ven\nhul。dag"
    (row,) = model.score(documents(spark, [text]), sentence_threshold=0).collect()
    spans = row.offending_sentences
    assert [text[span.start : span.end] for span in spans] == [
        "Ñá gnaxx!",
        "Ri sto?",
        "3.5 ven\n",
        "hul。",
        "dag",
    ]
    assert 1 - row.toxicity == pytest.approx(
        math.prod(1 - span.score for span in spans)
    )


def test_long_text_is_flagged_only_when_it_contains_unseen_insult_inflection(
    spark, model
):
    rng = random.Random(3)
    long_text = " ".join(lines(rng, 20_000))
    scored = model.score(
        documents(
            spark, [long_text, f"{long_text} {make_toxic_sentence(rng, 'ZORBLATUN')}"]
        )
    )
    assert [
        toxicity >= 0.3 for _, toxicity in as_tuples(scored, "doc_id", "toxicity")
    ] == [False, True]


def test_learns_rare_class_from_small_sample_and_preserves_class_prior(spark):
    rng, size = random.Random(4), 20_000
    # One in 250 documents is labelled toxic, and half of those contain no insult.
    texts = [
        make_toxic_sentence(rng, "gnaxx") if n % 500 == 0 else sentence(rng)
        for n in range(size)
    ]
    labels = make_partitioned_df(
        spark, [(n, int(n % 250 == 0)) for n in range(size)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(documents(spark, texts), labels, max_rows=300)
    scored = model.score(documents(spark, [make_toxic_sentence(rng, "gnaxx"), "Zzz."]))
    (_, toxic_score), (_, clean_score) = as_tuples(scored, "doc_id", "toxicity")
    assert toxic_score >= 0.3 and clean_score < 0.005


def test_scores_all_edge_case_and_duplicate_rows(spark, model):
    rows = [(n % 3 or None, text) for n, text in enumerate(EDGE_CASE_TEXTS)] * 2
    scored = model.score(
        with_conflicting_columns(make_partitioned_df(spark, rows), "toxicity")
    ).collect()
    assert to_sorted_tuples(row[:2] for row in scored) == to_sorted_tuples(rows)
    assert all(
        0 <= row.toxicity < 0.01
        and (row.toxicity > 0) == bool((row.text or "").strip())
        for row in scored
    )


@pytest.mark.parametrize(
    "labels", [[], [(0, 0)], [(0, 1)]], ids=["none", "clean", "toxic"]
)
def test_empty_or_single_class_labels_produce_constant_scores(spark, labels):
    corpus = documents(spark, ["Gnaxx.", "Ka."])
    constant_model = fit_toxicity_model(
        corpus, make_partitioned_df(spark, labels, LABELS_SCHEMA)
    )
    assert len({row.toxicity for row in constant_model.score(corpus).collect()}) == 1
    assert constant_model.score(documents(spark, [])).collect() == []


def test_held_out_corpus_meets_recall_and_false_positive_rate_thresholds(
    spark, data_dir
):
    predictions_df = toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        predictions_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] >= 0.6
    assert positive_rate_by_label[0] <= 0.05
