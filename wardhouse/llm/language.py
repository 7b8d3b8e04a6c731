"""Language identification with a string kernel.

The blended-spectrum presence kernel counts the character n-grams of length up to four that two texts share,
normalized so that each text's self-similarity is 1. A one-vs-rest kernel ridge regression is fitted for each
language. With the Nystroem approximation, each solution is a weighted sum of kernels against a few hundred
landmarks, so tasks only need to accumulate small normal equations.

The kernel is an inner product of presence vectors, so the landmark side is precomputed as a weight matrix.
Scoring a batch of texts then takes a single multiplication of its presence matrix by those weights.

Presence features ignore frequency: a short quotation adds as many new n-grams as pages of the main language. The
kernel therefore compares passages of a few hundred bytes, and a text's outputs are averaged over its passages.

The outputs only rank the trained languages, and with just one or two of them the top one always has a wide margin.
The confidence is therefore the top softmax probability times the fraction of the text's letters found in the landmarks.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from wardhouse.llm import arrays
from wardhouse.llm.rows import sanitize_text, with_struct_fields
from wardhouse.llm.workers import prepare_workers
from wardhouse.sources.storage import materialize, scratch_scope

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 18
_NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PASSAGE_BYTES = 400
_PASSAGES_PER_BATCH = 128
_SAMPLING_BUCKETS = 2**40

# Regression targets are 0 and 1. At this softmax scale, a margin of 0.3 makes a language 20 times more likely.
_LOGIT_SCALE = 10.0


@dataclass(frozen=True)
class NgramFeatures:
    """The L2-normalized presence matrix of a batch of texts, restricted to the hashed ``grams`` that occur in it.

    ``letters`` holds each text's letter count, and ``letter_grams`` holds the hashes of all letters, concatenated.
    """

    presence: np.ndarray
    grams: np.ndarray
    letters: np.ndarray
    letter_grams: np.ndarray


def extract_ngram_features(texts: pa.Array) -> NgramFeatures:
    """Extract hashed n-grams after lowercasing, replacing non-letters with spaces and padding each text with spaces."""
    code_points, offsets = arrays.code_points(pc.utf8_lower(texts))
    is_letter = arrays.character_classes().take(code_points) == arrays.LETTER
    padding = _MAX_NGRAM_LENGTH - 1
    padded_chars = np.insert(
        np.where(is_letter, code_points, np.uint32(ord(" "))),
        np.repeat(offsets, padding),
        ord(" "),
    )
    lengths = np.diff(offsets) + padding

    ngram_hashes = np.empty((_MAX_NGRAM_LENGTH, len(padded_chars) - padding), np.int32)
    rolling_hash = np.zeros(ngram_hashes.shape[1], np.uint32)
    for shift, hashes in enumerate(ngram_hashes):
        rolling_hash ^= rolling_hash >> np.uint32(15)
        rolling_hash += padded_chars[shift : shift + len(rolling_hash)]
        rolling_hash *= _NGRAM_HASH_MULTIPLIER
        hashes[:] = rolling_hash >> np.uint32(32 - _NGRAM_HASH_BITS)

    is_observed = np.zeros(2**_NGRAM_HASH_BITS, bool)
    is_observed[ngram_hashes] = True
    observed_hashes = np.flatnonzero(is_observed)
    hash_to_column = np.empty(len(is_observed), np.int32)
    hash_to_column[observed_hashes] = np.arange(len(observed_hashes))
    is_present = np.zeros((len(texts), len(observed_hashes)), bool)
    row_starts = np.repeat(np.arange(len(texts)) * len(observed_hashes), lengths)
    for hashes in ngram_hashes:
        is_present.ravel()[row_starts + hash_to_column.take(hashes)] = True
    presence = is_present.astype(np.float32)
    presence /= np.sqrt(presence.sum(axis=1, keepdims=True))
    return NgramFeatures(
        presence,
        observed_hashes,
        arrays.sums(is_letter, offsets),
        ngram_hashes[0][padded_chars[:-padding] != ord(" ")],
    )


def _split_passages(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split each text at character boundaries into one or more similarly sized passages, and return them with offsets."""
    buffer, byte_offsets = arrays.to_byte_buffer(texts)
    sizes = np.diff(byte_offsets)
    passage_counts = sizes // _PASSAGE_BYTES + 1
    offsets = arrays.lengths_to_offsets(passage_counts)
    text_idx = arrays.parent_indices(offsets)
    split_points = np.append(
        byte_offsets[text_idx]
        + arrays.places(offsets) * sizes[text_idx] // passage_counts[text_idx],
        len(buffer),
    )
    char_offsets = arrays.character_offsets(buffer)
    return (
        arrays.to_binary_array(
            buffer, char_offsets[char_offsets.searchsorted(split_points)]
        ).cast(pa.large_string()),
        offsets,
    )


def _iter_feature_batches(passages: pa.Array) -> Iterator[NgramFeatures]:
    for start in range(0, len(passages), _PASSAGES_PER_BATCH):
        yield extract_ngram_features(passages.slice(start, _PASSAGES_PER_BATCH))


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier whose ``weights`` have one row per hashed n-gram and one column per language."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @cached_property
    def _is_known(self) -> np.ndarray:
        return self.weights.any(axis=1)

    def _evidence(
        self, features: NgramFeatures
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's outputs weighted by letter count, its letter count, and its count of known letters."""
        outputs = features.presence @ self.weights[features.grams]
        known_counts = arrays.sums(
            self._is_known.take(features.letter_grams),
            arrays.lengths_to_offsets(features.letters),
        )
        return outputs * features.letters[:, None], features.letters, known_counts

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        passages, offsets = _split_passages(texts)
        passage_stats = zip(*map(self._evidence, _iter_feature_batches(passages)))
        totals, letter_counts, known_counts = (
            np.add.reduceat(np.concatenate(values), offsets[:-1])
            for values in passage_stats
        )
        label_idx = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            means = totals[letter_counts > 0] / letter_counts[letter_counts > 0, None]
            exp_logits = np.exp(
                _LOGIT_SCALE * (means - means.max(axis=1, keepdims=True))
            )
            label_idx[letter_counts > 0], confidence[letter_counts > 0] = means.argmax(
                axis=1
            ), 1 / exp_logits.sum(axis=1)
            confidence *= (known_counts + 1) / (letter_counts + 1)
        labels = pa.array([*self.languages, UNDETERMINED])
        return pa.StructArray.from_arrays(
            [labels.take(label_idx), confidence], ["lang_pred", "lang_score"]
        )

    def predict(self, documents: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and its confidence ``lang_score`` (0 to 1), based only on the full ``text``.

        Null text and text without letters get ``und`` and 0, as does every row if the model has no languages.
        Text in a script not seen in training scores near 0. Ties are broken alphabetically by language. Rows are
        classified independently, and existing columns with these two names are overwritten.
        """
        prepare_workers(documents.sparkSession)
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        @arrow_udf("lang_pred string, lang_score double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(broadcast_model.value._judge, batches)

        return with_struct_fields(
            documents,
            predict_language(sanitize_text("text")),
            ["lang_pred", "lang_score"],
        )


def _sample_per_language(labeled: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample about ``rows_per_language`` distinct texts per language by content hash, dropping those without letters."""
    bucketed = labeled.withColumn(
        "draw", pmod(xxhash64("text"), lit(_SAMPLING_BUCKETS))
    )
    distinct_counts = (
        bucketed.groupBy("lang").agg(approx_count_distinct("draw")).collect()
    )
    thresholds = [
        lit(item)
        for lang, n_texts in distinct_counts
        for item in (lang, _SAMPLING_BUCKETS * rows_per_language / n_texts)
    ]
    is_sampled = (
        col("draw") < create_map(*thresholds)[col("lang")]
        if distinct_counts
        else lit(False)
    )
    return bucketed.filter(is_sampled & col("text").rlike(r"\p{L}")).distinct()


def _select_landmarks(
    sample: DataFrame, landmarks_per_language: int
) -> list[np.ndarray]:
    """For each language's first texts, return the hashed n-grams of the passage with the most distinct n-grams."""

    def get_largest_ngram_set(text: pa.Array) -> np.ndarray:
        return max(
            (
                features.grams[row > 0]
                for features in _iter_feature_batches(_split_passages(text)[0])
                for row in features.presence
            ),
            key=len,
        )

    @arrow_udf("array<int>")
    def extract_landmark_ngrams(texts: pa.Array) -> pa.Array:
        return pa.array(
            [get_largest_ngram_set(texts.slice(row, 1)) for row in range(len(texts))],
            pa.list_(pa.int32()),
        )

    ranked = sample.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    )
    landmarks = ranked.filter(col("rank") <= landmarks_per_language).select(
        "lang", "rank", extract_landmark_ngrams("text").alias("grams")
    )
    sorted_landmarks = landmarks.toArrow().sort_by(
        [("lang", "ascending"), ("rank", "ascending")]
    )
    return [landmark.values.to_numpy() for landmark in sorted_landmarks["grams"]]


def _build_landmark_matrix(
    landmarks: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Return a bit-packed n-gram by landmark presence matrix and each landmark's L2 normalization factor."""
    landmark_bits = np.zeros((2**_NGRAM_HASH_BITS, (len(landmarks) + 7) // 8), np.uint8)
    for i, ngrams in enumerate(landmarks):
        landmark_bits[ngrams, i // 8] |= 0x80 >> i % 8
    return landmark_bits, np.array([len(ngrams) for ngrams in landmarks]) ** -0.5


def _build_normal_equations(
    sample: DataFrame,
    languages: Sequence[str],
    landmark_bits: np.ndarray,
    scale: np.ndarray,
) -> np.ndarray:
    """Compute ``K'[K Y]``, where ``K`` is the sample-to-landmark kernel matrix and ``Y`` holds one-hot language labels."""
    broadcast_bits = sample.sparkSession.sparkContext.broadcast(landmark_bits)

    def compute_partial_sums(batches: arrays.Batches) -> arrays.Batches:
        total = np.zeros((len(scale), len(scale) + len(languages)))
        for batch in batches:
            passages, offsets = _split_passages(batch["text"])
            overlaps = [
                features.presence
                @ np.unpackbits(
                    broadcast_bits.value[features.grams], axis=1, count=len(scale)
                )
                for features in _iter_feature_batches(passages)
            ]
            kernel = np.vstack(overlaps) * scale
            label_idx = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            targets = np.eye(len(languages))[label_idx[arrays.parent_indices(offsets)]]
            total += kernel.T @ np.hstack([kernel, targets])
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_idx, "amount": total.ravel()[nonzero_idx]}
        )

    partial_sums = sample.select("lang", "text").mapInArrow(
        compute_partial_sums, "cell long, amount double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    equations = np.zeros((len(scale), len(scale) + len(languages)))
    equations.ravel()[totals["cell"].to_numpy()] = totals["amount"].to_numpy()
    return equations


def fit_language_model(
    documents: DataFrame,
    rows_per_language: int = 4000,
    landmarks_per_language: int = 48,
    ridge: float = 0.1,
) -> LanguageModel:
    """Fit a classifier that predicts ``lang`` from ``text``.

    Training uses a sample of about ``rows_per_language`` full texts per language. Rows with a null ``lang``
    or no letters are skipped, duplicates count once, and other columns are ignored. The model takes one
    megabyte per language, regardless of corpus size.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    labeled = documents.select(
        col("lang").cast("string").alias("lang"), sanitize_text("text").alias("text")
    ).dropna()
    with scratch_scope(spark):
        sample = materialize(
            _sample_per_language(labeled, rows_per_language), "language-sample"
        )
        languages = tuple(
            sorted(lang for lang, in sample.select("lang").distinct().collect())
        )
        weights = np.zeros((2**_NGRAM_HASH_BITS, len(languages)))
        if not languages:
            return LanguageModel(languages, weights)
        landmarks = _select_landmarks(sample, landmarks_per_language)
        landmark_bits, scale = _build_landmark_matrix(landmarks)
        gram_matrix, targets = np.hsplit(
            _build_normal_equations(sample, languages, landmark_bits, scale),
            [len(landmarks)],
        )

    overlaps = [
        np.unpackbits(landmark_bits[ngrams], axis=1, count=len(landmarks)).sum(axis=0)
        for ngrams in landmarks
    ]
    landmark_kernel = np.array(overlaps) * np.outer(scale, scale)
    coefficients = np.linalg.lstsq(
        gram_matrix + ridge * landmark_kernel, targets, rcond=1e-10
    )[0]
    for ngrams, coefficient in zip(landmarks, coefficients * scale[:, None]):
        weights[ngrams] += coefficient
    return LanguageModel(languages, weights.astype(np.float32))
