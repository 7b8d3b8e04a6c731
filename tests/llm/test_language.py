"""Test the string kernel against character n-gram sets, and the language classifier on held-out texts."""

import math
import random

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    to_sorted_tuples,
    lines,
    make_partitioned_df,
    sentence,
    with_conflicting_columns,
)
from tests.support import as_tuples
from wardhouse.llm.language import fit_language_model, extract_ngram_features
from wardhouse.llm.queries import predicted_languages
from wardhouse.llm.recipes import read_corpus_table


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    langs = ["north"] * 400 + ["south"] * 40 + ["east"] * 10
    rows = [
        (doc_id, " ".join(lines(rng, 2, lang)), lang)
        for doc_id, lang in enumerate(langs)
    ]
    invalid_rows = [
        (None, None, "north"),
        (1, "123", "digits"),
        (2, sentence(rng), None),
    ]
    duplicate_rows = rows[-1:] * 20_000
    return fit_language_model(
        with_conflicting_columns(
            make_partitioned_df(spark, rows + duplicate_rows + invalid_rows), "draw"
        ),
        rows_per_language=200,
    )


def test_kernel_matches_cosine_similarity_of_ngram_sets():
    def extract_char_ngrams(text: str) -> set[str]:
        padded = f"   {text.lower()}   "
        return {
            padded[start : start + size]
            for start in range(len(padded) - 3)
            for size in range(1, 5)
        }

    texts = ["banana", "Bandana band", "жук", "banana banana"]
    presence = extract_ngram_features(pa.array(texts)).presence
    ngram_sets = list(map(extract_char_ngrams, texts))
    expected = [
        len(a & b) / math.sqrt(len(a) * len(b)) for a in ngram_sets for b in ngram_sets
    ]
    assert (presence @ presence.T).ravel() == pytest.approx(expected, abs=1e-6)


def test_classifies_unseen_sentences_including_rare_language(spark, model):
    rng = random.Random(2)
    langs = list(SYLLABLES) * 40
    predictions_df = model.predict(
        documents(spark, [sentence(rng, lang) for lang in langs])
    )
    assert model.languages == ("east", "north", "south")
    assert as_tuples(predictions_df, "doc_id", "lang_pred") == list(enumerate(langs))


def test_long_text_is_not_truncated(spark, model):
    text = "1 2 3 " * 200_000 + " ".join(lines(random.Random(3), 3, "south"))
    assert model.predict(documents(spark, [text])).first().lang_pred == "south"


def test_predicts_majority_language_of_repetitive_text_with_foreign_quote(spark, model):
    rng = random.Random(4)
    text = " ".join(lines(rng, 30, "south") + lines(rng, 2, "north") * 40)
    assert model.predict(documents(spark, [text])).first().lang_pred == "north"


@pytest.mark.parametrize("learnt", [["north"], ["north", "south"]])
def test_unknown_script_has_low_confidence_with_few_training_languages(spark, learnt):
    rng = random.Random(5)
    rows = [
        (doc_id, " ".join(lines(rng, 3, lang)), lang)
        for doc_id, lang in enumerate(learnt * 40)
    ]
    eval_df = documents(spark, [sentence(rng, "north"), sentence(rng, "east")])
    predictions_df = fit_language_model(make_partitioned_df(spark, rows)).predict(
        eval_df
    )
    (_, known_score), (_, unknown_score) = as_tuples(
        predictions_df, "doc_id", "lang_score"
    )
    assert known_score > 0.9 and unknown_score < 0.2


def test_texts_without_letters_are_undetermined_and_all_rows_are_preserved(
    spark, model
):
    rows = [(i % 3 or None, text) for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    predictions = model.predict(
        with_conflicting_columns(
            make_partitioned_df(spark, rows), "lang_pred", "lang_score"
        )
    ).collect()
    assert to_sorted_tuples(row[:2] for row in predictions) == to_sorted_tuples(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letter == (0 < row.lang_score <= 1)


def test_fit_and_predict_handle_empty_input(spark, model):
    empty_model = fit_language_model(documents(spark, []))
    assert as_tuples(
        empty_model.predict(documents(spark, ["word"])), "lang_pred", "lang_score"
    ) == [("und", 0.0)]
    assert model.predict(documents(spark, [])).collect() == []


def test_accuracy_on_held_out_corpus_documents(spark, data_dir):
    eval_df = predicted_languages(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )
    assert (
        eval_df.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0]
        >= 0.99
    )
