"""Toxicity classification by multiple-instance learning: trains on document labels and scores sentences.

A logistic model gives each sentence a probability of being toxic from the cues (features) it contains, and a
document is toxic if any of its sentences is (noisy-OR). Training maximises the likelihood of the document labels
under this model, so it can identify offending sentences without sentence-level labels.

Cues are words and word prefixes; prefixes let the model match unseen inflections. They are selected in Spark
by their document frequency in toxic and clean documents. Each document is then reduced to its sentence count
and sparse cue occurrences, and only these are collected to the driver for fitting.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    lit,
    log,
    octet_length,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from wardhouse.llm import arrays
from wardhouse.llm.rows import sanitize_text, with_struct_fields
from wardhouse.llm.workers import prepare_workers
from wardhouse.sources.storage import materialize, scratch_scope

_CHUNK_BYTES = 2**20
_STEM_LENGTHS = range(3, 8)

# The first set ends a sentence only when followed by whitespace; the second set always does.
_TERMINATORS_BEFORE_SPACE = [ord(char) for char in ".!?"]
_SENTENCE_TERMINATORS = [ord(char) for char in "\n。！？"]

# Cue selection thresholds: minimum lift (rate in toxic documents over rate in clean ones) and minimum G statistic.
_MIN_LIFT = 4.0
_MIN_G_STATISTIC = 7.0

_STEPS = 400
_LEARNING_RATE = 0.3
_PRIOR_BIAS = -12.0


class _Sentences:
    """Sentence segmentation of a batch of texts. Words are alphanumeric runs, and each sentence has at least one."""

    def __init__(self, texts: pa.Array):
        code_points, offsets = arrays.code_points(texts)
        classes = arrays.character_classes().take(code_points)
        in_word = (classes == arrays.LETTER) | (classes == arrays.NUMBER)
        continues_word = np.append(False, in_word) & np.append(in_word, False)
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

        is_terminator = np.isin(code_points, _SENTENCE_TERMINATORS, kind="sort")
        is_terminator[:-1] |= np.isin(
            code_points[:-1], _TERMINATORS_BEFORE_SPACE, kind="sort"
        ) & (classes[1:] == arrays.BLANK)
        boundaries = arrays.distinct(
            np.concatenate([np.flatnonzero(is_terminator) + 1, offsets])
        )
        words_before = np.searchsorted(starts, boundaries)
        has_words = np.diff(words_before) > 0
        first_words = words_before[:-1][has_words]

        self.offsets = np.searchsorted(starts[first_words], offsets)
        self.text = arrays.parent_indices(self.offsets)
        self.start = starts[first_words] - offsets[self.text]
        self.end = boundaries[1:][has_words] - offsets[self.text]
        self._sentence_of_word = arrays.parent_indices(
            np.append(first_words, len(starts))
        )

        buffer, _ = arrays.to_byte_buffer(texts)
        byte_offsets = arrays.character_offsets(buffer)[
            np.append(0, np.column_stack([starts, ends]))
        ]
        words = (
            arrays.to_binary_array(buffer, byte_offsets)
            .take(np.arange(1, len(byte_offsets), 2))
            .dictionary_encode()
        )
        self._words = words.indices.to_numpy()
        self._vocabulary = pc.utf8_lower(words.dictionary.cast(pa.string()))

    def _terms(self) -> list[pa.Array]:
        """Return each distinct word with a trailing space as an end-of-word marker, plus its prefixes."""
        terminated = pc.binary_join_element_wise(self._vocabulary, "", " ")
        return [
            terminated,
            *[
                pc.utf8_slice_codeunits(terminated, 0, length)
                for length in _STEM_LENGTHS
            ],
        ]

    def texts_per_term(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct terms and their document frequencies."""
        terms = pa.concat_arrays(self._terms()).dictionary_encode()
        terms_by_word = terms.indices.to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
        text_idx, word_idx = np.divmod(
            arrays.distinct(self.text[self._sentence_of_word] << 32 | self._words),
            2**32,
        )
        term_idx = arrays.distinct(text_idx << 32 | terms_by_word[:, word_idx]) & (
            2**32 - 1
        )
        return terms.dictionary, np.bincount(term_idx, minlength=len(terms.dictionary))

    def occurrences(self, cues: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence, cue) index pairs, sorted by sentence."""
        cues_by_word = (
            pc.index_in(pa.concat_arrays(self._terms()), cues).fill_null(-1).to_numpy()
        )
        cues_by_word = cues_by_word.reshape(len(_STEM_LENGTHS) + 1, -1)
        matched_words = np.flatnonzero((cues_by_word >= 0).any(axis=0)[self._words])
        cue_idx = cues_by_word[:, self._words[matched_words]]
        return np.divmod(
            arrays.distinct(
                (self._sentence_of_word[matched_words] << 32 | cue_idx)[cue_idx >= 0]
            ),
            2**32,
        )


def _logit_to_hazard(logit: np.ndarray) -> np.ndarray:
    """Convert a logit to the hazard ``-log(1 - p)``. Hazards are additive under noisy-OR."""
    return np.logaddexp(0, logit)


def _hazard_to_probability(hazard: np.ndarray) -> np.ndarray:
    return -np.expm1(-hazard)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model in which a sentence's log-odds are ``bias`` plus the ``weights`` of the ``cues`` it contains."""

    cues: pa.Array
    weights: np.ndarray
    bias: float

    def _judge(self, texts: pa.Array, sentence_threshold: float) -> pa.StructArray:
        sentences = _Sentences(texts)
        sentence_idx, cue_idx = sentences.occurrences(self.cues)
        hazards = _logit_to_hazard(
            self.bias
            + np.bincount(sentence_idx, self.weights[cue_idx], len(sentences.text))
        )
        probs = _hazard_to_probability(hazards)
        flagged = np.flatnonzero(probs >= sentence_threshold)
        spans = pa.StructArray.from_arrays(
            [sentences.start[flagged], sentences.end[flagged], probs[flagged]],
            ["start", "end", "score"],
        )
        offending = pa.ListArray.from_arrays(
            np.searchsorted(flagged, sentences.offsets), spans
        )
        toxicity = _hazard_to_probability(arrays.sums(hazards, sentences.offsets))
        return pa.StructArray.from_arrays(
            [toxicity, offending], ["toxicity", "offending_sentences"]
        )

    def score(self, documents: DataFrame, sentence_threshold: float = 0.3) -> DataFrame:
        """Add ``toxicity``, the probability that any sentence in the full ``text`` is toxic, and ``offending_sentences``.

        ``offending_sentences`` lists the sentences whose ``score`` is at least the threshold, with zero-based
        ``start`` and exclusive ``end`` character offsets. A text that is null or has no words scores 0. Each row
        is scored on its text alone, and existing columns with these two names are replaced.
        """
        prepare_workers(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        @arrow_udf(
            "toxicity double, offending_sentences array<struct<start: long, end: long, score: double>>"
        )
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                chunks = arrays.chunks(texts, _CHUNK_BYTES)
                yield pa.concat_arrays(
                    [
                        broadcast_model.value._judge(chunk, sentence_threshold)
                        for chunk in chunks
                    ]
                )

        return with_struct_fields(
            documents,
            score_udf(sanitize_text("text")),
            ["toxicity", "offending_sentences"],
        )


def _sample_labels(labels: DataFrame, max_rows: int) -> tuple[DataFrame, float]:
    """Return up to ``max_rows`` ``(doc_id, toxic)`` rows and the clean class weight (toxic over clean sampling rate).

    The minority class gets up to half of the sample, since uniform sampling would leave too few examples of it.
    """
    valid_labels = labels.select(
        "doc_id", (col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    is_toxic = col("toxic")
    n_toxic, n_clean = deduplicated.agg(count_if(is_toxic), count_if(~is_toxic)).first()
    toxic_quota = min(n_toxic, max(max_rows // 2, max_rows - n_clean))
    clean_quota = min(n_clean, max_rows - toxic_quota)

    def sample_class(class_filter: Column, quota: int) -> DataFrame:
        return (
            deduplicated.filter(class_filter)
            .orderBy(xxhash64("doc_id"), "doc_id")
            .limit(quota)
        )

    clean_weight = (
        n_clean * toxic_quota / (n_toxic * clean_quota)
        if toxic_quota and clean_quota
        else 1.0
    )
    return (
        sample_class(is_toxic, toxic_quota).union(sample_class(~is_toxic, clean_quota)),
        clean_weight,
    )


def _sample_texts(
    documents: DataFrame, sampled_labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Return distinct ``(text, toxic)`` rows for the sampled labels, which are small enough for a broadcast join."""
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    deduplicated = texts.select(sanitize_text("text").alias("text"), "toxic").distinct()
    sample = materialize(deduplicated, "toxicity-sample")
    total_bytes = sample.agg(F.sum(octet_length("text"))).first()[0] or 1
    return sample.filter(pmod(xxhash64("text"), lit(total_bytes)) < max_bytes)


def _g_statistic(
    toxic_freq: Column, clean_freq: Column, n_toxic: int, n_clean: int
) -> Column:
    pooled_rate = (toxic_freq + clean_freq) / (n_toxic + n_clean)
    cells = [
        (toxic_freq, pooled_rate * n_toxic),
        (clean_freq, pooled_rate * n_clean),
        (n_toxic - toxic_freq, (1 - pooled_rate) * n_toxic),
        (n_clean - clean_freq, (1 - pooled_rate) * n_clean),
    ]
    return 2 * sum(
        when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(0)
        for observed, expected in cells
    )


def _select_cues(sample: DataFrame, max_cues: int) -> pa.Table:
    """Return ``term`` and ``evidence`` (the G statistic) for the terms most strongly associated with toxicity."""

    def count_terms(batches: arrays.Batches) -> arrays.Batches:
        for batch in batches:
            for label in (False, True):
                for texts in arrays.chunks(
                    batch["text"].filter(pc.equal(batch["toxic"], label)),
                    2 * _CHUNK_BYTES,
                ):
                    terms, counts = _Sentences(texts).texts_per_term()
                    yield pa.record_batch(
                        {
                            "term": terms,
                            "toxic": counts * label,
                            "clean": counts * (not label),
                        }
                    )

    n_toxic, n_clean = sample.agg(count_if("toxic"), count_if(~col("toxic"))).first()
    partial_counts = sample.mapInArrow(
        count_terms, "term string, toxic long, clean long"
    )
    term_counts = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    high_lift = term_counts.filter(
        col("toxic") * n_clean >= col("clean") * n_toxic * _MIN_LIFT
    )
    scored = high_lift.select(
        "term",
        _g_statistic(col("toxic"), col("clean"), n_toxic, n_clean).alias("evidence"),
    )
    significant = scored.filter(col("evidence") >= _MIN_G_STATISTIC).orderBy(
        desc("evidence"), "term"
    )
    return _drop_redundant_stems(significant.limit(max_cues).toArrow())


def _drop_redundant_stems(cues: pa.Table) -> pa.Table:
    """Drop stems that match no more documents than a longer cue, since they would only add false positives."""
    scored_terms = list(zip(cues["term"].to_pylist(), cues["evidence"].to_pylist()))
    redundant = {
        (term[:length], evidence)
        for term, evidence in scored_terms
        for length in _STEM_LENGTHS
        if length < len(term)
    }
    return cues.filter(
        pa.array([cue not in redundant for cue in scored_terms], pa.bool_())
    )


class _SentenceBags(NamedTuple):
    """Documents as bags of sentences. Sentences with no cues are stored only as a per-document count, ``plain``."""

    toxic: np.ndarray
    plain: np.ndarray
    bag_of_sentence: np.ndarray
    sentence: np.ndarray
    cue: np.ndarray


def _build_sentence_bags(sample: DataFrame, cues: pa.Array) -> _SentenceBags:
    def featurize(texts: pa.Array) -> pa.StructArray:
        sentences = _Sentences(texts)
        sentence_idx, cue_idx = sentences.occurrences(cues)
        offsets = np.searchsorted(sentence_idx, sentences.offsets)
        positions = arrays.places(sentences.offsets)[sentence_idx]
        list_arrays = [
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (positions, cue_idx)
        ]
        return pa.StructArray.from_arrays(
            [np.diff(sentences.offsets), *list_arrays], ["size", "places", "cues"]
        )

    @arrow_udf("size long, places array<int>, cues array<int>")
    def featurize_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            list(map(featurize, arrays.chunks(texts, _CHUNK_BYTES)))
        )

    features = sample.select(
        "toxic",
        xxhash64("text", "toxic").alias("order"),
        featurize_udf("text").alias("bag"),
    )
    table = (
        features.select("toxic", "order", "bag.*")
        .toArrow()
        .filter(pc.field("size") > 0)
        .sort_by("order")
    )
    bag_idx = np.repeat(
        np.arange(len(table)), pc.list_value_length(table["cues"]).to_numpy()
    )
    sentence_keys, sentence_idx = np.unique(
        bag_idx << 32 | pc.list_flatten(table["places"]).to_numpy(), return_inverse=True
    )
    plain_counts = table["size"].to_numpy() - np.bincount(
        sentence_keys >> 32, minlength=len(table)
    )
    return _SentenceBags(
        table["toxic"].to_numpy(),
        plain_counts,
        sentence_keys >> 32,
        sentence_idx,
        pc.list_flatten(table["cues"]).to_numpy(),
    )


def _gradient(
    bags: _SentenceBags, clean_weight: float, weights: np.ndarray, bias: float
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood with respect to the weights, followed by the bias."""
    hazards = _logit_to_hazard(bias + np.bincount(bags.sentence, weights[bags.cue]))
    plain_hazard = _logit_to_hazard(bias)
    bag_hazards = bags.plain * plain_hazard + np.bincount(
        bags.bag_of_sentence, hazards, len(bags.toxic)
    )
    grad_hazard = np.where(
        bags.toxic, 1 - 1 / _hazard_to_probability(bag_hazards), clean_weight
    )
    grad_logit = grad_hazard[bags.bag_of_sentence] * _hazard_to_probability(hazards)
    grad_bias = grad_logit.sum() + (
        grad_hazard * bags.plain
    ).sum() * _hazard_to_probability(plain_hazard)
    return np.append(
        np.bincount(bags.cue, grad_logit[bags.sentence], len(weights)), grad_bias
    )


def _maximise_likelihood(
    bags: _SentenceBags, clean_weight: float, penalties: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit with Adam and a ridge penalty. Weights are kept non-negative so that benign words can't offset toxic ones."""
    parameters = np.append(np.zeros(len(penalties)), _PRIOR_BIAS)
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        gradient = _gradient(bags, clean_weight, weights, bias) + np.append(
            penalties * weights, bias - _PRIOR_BIAS
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.95**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / _STEPS) * direction
        np.maximum(weights, 0, out=weights)
    return parameters[:-1], float(parameters[-1])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    max_bytes: int = 128 * 2**20,
    max_cues: int = 20_000,
    ridge: float = 10.0,
) -> ToxicityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``toxic`` label (0 or 1) in ``labels``.

    Training uses the full texts of at most ``max_rows`` labelled documents, downsampled to about ``max_bytes``.
    Sampling favours the minority class and reweights to compensate, so scores reflect the true class distribution.

    The model has at most ``max_cues`` cues. Null ids, null labels, texts with no words and other columns are
    ignored. Duplicates count once, and an id with conflicting labels is treated as toxic. If either class has
    no examples, no cues are learned and all sentences get the same score.
    """
    prepare_workers(documents.sparkSession)
    sampled_labels, clean_weight = _sample_labels(labels, max_rows)
    with scratch_scope(documents.sparkSession):
        sample = _sample_texts(documents, sampled_labels, max_bytes)
        candidates = _select_cues(sample, max_cues)
        cues = candidates["term"].combine_chunks()
        bags = _build_sentence_bags(sample, cues)
    # Cues with weaker evidence are regularized more strongly.
    weights, bias = _maximise_likelihood(
        bags, clean_weight, ridge / candidates["evidence"].to_numpy() ** 2
    )
    return ToxicityModel(cues.filter(weights > 0), weights[weights > 0], bias)
