"""Test the partitioned Katz backoff model against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache
from unittest import mock

import pytest

from tests.builders import write_parquet
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    to_sorted_tuples,
    reference_tokenize,
    make_partitioned_df,
    with_conflicting_columns,
)
from tests.support import as_tuples
from wardhouse.llm.gram_tables import Layout, decompress_keys
from wardhouse.llm.katz import MAX_DISCOUNTED, RESERVED_MASS, KatzModel, fit_katz_model
from wardhouse.llm.queries import language_model_scores
from wardhouse.llm.recipes import held_out

END_TOKEN = " "


class ReferenceKatzModel:
    def __init__(self, texts: list[str], order: int, unseen_words: int):
        self.order = order
        self.unseen_words = unseen_words
        self.after = defaultdict(Counter)
        for history, word in (ngram for text in texts for ngram in self.events(text)):
            for start in range(len(history) + 1):
                self.after[history[start:]][word] += 1
        self.with_count = Counter(
            (len(history), count)
            for history, word_counts in self.after.items()
            for count in word_counts.values()
        )
        self.backoff = cache(self.backoff)

    def events(self, text: str | None) -> list[tuple[tuple[str, ...], str]]:
        tokens = (END_TOKEN, *reference_tokenize(text), END_TOKEN)
        return [
            (tokens[max(i - self.order + 1, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def discount(self, history_length: int, count: int) -> float:
        count_of_counts = [
            self.with_count[history_length, c] for c in range(MAX_DISCOUNTED + 2)
        ]
        if count > MAX_DISCOUNTED:
            return 1
        cutoff_correction = (
            (MAX_DISCOUNTED + 1) * count_of_counts[-1] / count_of_counts[1]
        )
        ratio = (
            (count + 1) * count_of_counts[count + 1] / (count * count_of_counts[count])
            - cutoff_correction
        ) / (1 - cutoff_correction)
        return ratio if 0 < ratio <= 1 else 1

    def backoff(self, history: tuple[str, ...]) -> float:
        remaining_mass = 1 - math.fsum(
            self.chance(history, word) for word in self.after[history]
        )
        if not history:
            return remaining_mass / self.unseen_words
        return remaining_mass / (
            1
            - math.fsum(self.chance(history[1:], word) for word in self.after[history])
        )

    def chance(self, history: tuple[str, ...], word: str) -> float:
        if count := self.after[history][word]:
            return (
                self.discount(len(history), count)
                * count
                / (self.after[history].total() + RESERVED_MASS)
            )
        return self.backoff(history) * (
            self.chance(history[1:], word) if history else 1
        )

    def score(self, text: str | None) -> float:
        return sum(math.log10(self.chance(*ngram)) for ngram in self.events(text))


def generate_zipf_texts(
    rng: random.Random, count: int, max_words: int = 60
) -> list[str]:
    def sample_word() -> str:
        return f"{rng.choice('wW')}{int(rng.paretovariate(0.45))}"

    return [
        " ".join(sample_word() for _ in range(rng.randrange(max_words)))
        for _ in range(count)
    ]


@pytest.mark.parametrize(
    ("order", "max_fan", "levels"), [(1, 99, 1), (2, 99, 1), (3, 3, 3), (4, 8, 2)]
)
def test_scores_match_reference_across_blocks_fanout_levels_and_shards(
    spark, order, max_fan, levels
):
    rng = random.Random(order)
    train_texts = [
        *generate_zipf_texts(rng, 300),
        *EDGE_CASE_TEXTS[:7],
        *["always follows"] * 9,
    ]
    eval_texts = [
        *generate_zipf_texts(rng, 60),
        *train_texts[:20],
        *EDGE_CASE_TEXTS,
        "always differs",
        " ".join(generate_zipf_texts(rng, 200)),
    ]
    model = fit_katz_model(
        documents(spark, train_texts), order, block_tokens=2000, max_fan=max_fan
    )
    reference_model = ReferenceKatzModel(
        train_texts, order, model.smoothing.unseen_words
    )
    eval_scores = as_tuples(
        model.score(documents(spark, eval_texts), block_tokens=1000), "doc_id", "score"
    )
    assert model.layout.levels == levels
    assert model.smoothing.freed[1:, 1].all()
    assert [score for _, score in eval_scores] == pytest.approx(
        list(map(reference_model.score, eval_texts)), rel=1e-9
    )
    train_scores = as_tuples(model.training_scores(), "doc_id", "score")
    assert [score for _, score in train_scores] == pytest.approx(
        list(map(reference_model.score, train_texts)), rel=1e-9
    )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceKatzModel(
        generate_zipf_texts(random.Random(5), 100), order=3, unseen_words=50
    )
    for history in [*list(model.after)[:40], ("never", "seen"), ("never", "w1")]:
        in_vocab_mass = sum(model.chance(history, word) for word in model.after[()])
        assert in_vocab_mass + 50 * model.chance(history, "unseen") == pytest.approx(1)


def test_saved_model_counts_and_scores_duplicate_rows_and_null_ids(spark, tmp_path):
    corpus_df = with_conflicting_columns(
        make_partitioned_df(spark, [(1, "a b"), (1, "a b"), (None, None)]),
        "score",
        "block",
    )
    fit_katz_model(corpus_df, path=str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    assert (model.smoothing.tokens, model.smoothing.vocabulary) == (7, 3)
    assert to_sorted_tuples(row[:3] for row in model.score(corpus_df).collect()) == [
        (1, 3, 3),
        (1, 3, 3),
        (None, 1, 1),
    ]


def test_only_held_out_texts_trigger_lookups_and_scores_match_full_lookup(
    spark, tmp_path
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS * 3, *generate_zipf_texts(random.Random(6), 60)]),
        (None, "no id"),
        (None, None),
    ] * 2
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    corpus_df = spark.read.parquet(
        write_parquet(tmp_path / "documents.parquet", records, DOCUMENTS_SCHEMA)
    )
    original_lookup = Layout.looked_up
    keys_per_lookup = []

    def lookup_spy(layout, requests_df, *args):
        keys_per_lookup.append(
            sum(len(decompress_keys(keys)) for keys in requests_df.toArrow()["keys"])
        )
        return original_lookup(layout, requests_df, *args)

    with mock.patch.object(Layout, "looked_up", lookup_spy):
        scores_df = language_model_scores(spark, str(tmp_path))
    expected_df = fit_katz_model(corpus_df.filter(~held_out(7))).score(corpus_df)
    assert to_sorted_tuples(
        scores_df.select(*expected_df.columns).collect()
    ) == to_sorted_tuples(expected_df.collect())
    held_out_model = ReferenceKatzModel(
        [row.text for row in corpus_df.filter(held_out(7)).collect()],
        order=2,
        unseen_words=1,
    )
    assert keys_per_lookup == [held_out_model.with_count.total()]


def test_empty_model_scores_zero_and_preserves_session_config(spark):
    model = fit_katz_model(documents(spark, []))
    original_conf = spark.conf.getAll
    assert as_tuples(model.score(documents(spark, ["a b"]))) == [(0, 3, 0, 0.0, 0.0)]
    assert model.score(documents(spark, [])).collect() == []
    assert model.training_scores().collect() == []
    assert spark.conf.getAll == original_conf
