"""An n-gram language model with Katz backoff, whose tables stay partitioned regardless of corpus size.

    P(w | h) = discounted count(h w) / count(h)        if "h w" was seen
             = backoff(h) * P(w | h without its first word)   otherwise

Counts of up to five use Good-Turing discounting. ``backoff(h)`` is the probability mass freed after ``h``, divided
by the mass that the shorter history assigns to words never seen after ``h``, so each distribution sums to 1.

Text is split on ASCII whitespace, with A to Z lowercased, and followed by an end token, which also serves as
the history of the first word. N-grams are identified by 61-bit fingerprints and are never pruned.
Documents are processed in blocks, each of which looks up its distinct n-grams in the tables.
During training, the lookup is combined with count aggregation and the blocks are scored as part of the fit.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from wardhouse.llm import arrays, gram_tables
from wardhouse.llm.gram_tables import Layout
from wardhouse.llm.rows import sanitize_text
from wardhouse.llm.workers import prepare_workers
from wardhouse.operators.summaries import union_all
from wardhouse.schema import DOUBLE, INT, LONG, columns
from wardhouse.session import create_small_dataframe
from wardhouse.sources.storage import (
    materialize,
    materialize_with_cleanup,
    new_scratch_dir,
    scratch_scope,
)

BLOCK_TOKENS = 1_500_000
MAX_DISCOUNTED = 5

# Added to the count of every history. Without it, a history whose continuations are all too frequent to be
# discounted would free no mass and assign zero probability to unseen words.
RESERVED_MASS = 0.1

# Lookup requests are the largest shuffle, so they run in passes and only one pass's requests are on disk at a time.
# Each pass reshuffles the tables, so a corpus no larger than one pass of the training text uses a single pass.
_LOOKUP_PASSES = 2

_SUMMARY_SCHEMA = columns(
    order=INT,
    fan=INT,
    levels=INT,
    tokens=LONG,
    grams_with_count=ArrayType(ArrayType(DOUBLE)),
)
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

_END_TOKEN = np.uint64(0)
_ORDER_MASK = np.uint64(7)
_CHUNK_BYTES = 2**20
_BATCH_TOKENS = 2**16
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Smoothing:
    """Global smoothing parameters of the model.

    ``freed[n, c]`` is the Good-Turing discount subtracted from an n-gram with count ``c``; the last column covers
    all higher counts and is 0. The freed unigram mass is spread evenly over ``unseen_words`` hypothetical words.
    """

    tokens: int
    vocabulary: int
    freed: np.ndarray
    unseen_mass: float
    unseen_words: int

    @classmethod
    def estimate(cls, n_tokens: int, count_of_counts: np.ndarray) -> "Smoothing":
        """Estimate the parameters, skipping discounts that are undefined or outside (0, 1], as on tiny corpora."""
        counts = np.arange(1, MAX_DISCOUNTED + 1)
        mass = count_of_counts * np.arange(count_of_counts.shape[1])
        with np.errstate(divide="ignore", invalid="ignore"):
            cutoff_ratio = mass[:, [MAX_DISCOUNTED + 1]] / mass[:, [1]]
            discounts = (mass[:, counts + 1] / mass[:, counts] - cutoff_ratio) / (
                1 - cutoff_ratio
            )
        freed = np.zeros((len(mass), MAX_DISCOUNTED + 2))
        freed[:, counts] = counts * (
            1 - np.where((discounts > 0) & (discounts <= 1), discounts, 1)
        )

        vocabulary_size = int(count_of_counts[1].sum())
        leftover_mass = RESERVED_MASS + freed[1, counts] @ count_of_counts[1, counts]
        # Use the vocabulary size, increased if needed so that an unseen word is no more likely than a word seen once.
        unseen_words = max(
            vocabulary_size, math.ceil(leftover_mass / (1 - freed[1, 1]))
        )
        return cls(
            n_tokens,
            vocabulary_size,
            freed,
            leftover_mass / (n_tokens + RESERVED_MASS),
            unseen_words,
        )

    def taken_from(self, order: int, counts: np.ndarray) -> np.ndarray:
        return self.freed[order].take(counts.astype(np.int64), mode="clip")

    def chance(
        self, order: int, counts: np.ndarray, history_counts: np.ndarray | int
    ) -> np.ndarray:
        """Return the discounted probability of each seen n-gram's last word given its history."""
        return (counts - self.taken_from(order, counts)) / (
            history_counts + RESERVED_MASS
        )


def _ngram_end_positions(offsets: np.ndarray, order: int) -> np.ndarray | slice:
    """Select the tokens at which an n-gram of this order ends. Histories never extend past the previous end token."""
    return slice(None) if order <= 2 else arrays.places(offsets) >= order - 2


class _DocumentBatch(NamedTuple):
    """A batch of a block's documents. ``entries[n - 1]`` maps each token to its n-gram's index in the block's keys."""

    offsets: np.ndarray
    entries: np.ndarray

    def grams(self, order: int) -> tuple[np.ndarray | slice, np.ndarray, np.ndarray]:
        """Return the n-grams' end positions, their key indices, and the key indices of their histories."""
        ends = _ngram_end_positions(self.offsets, order)
        return (
            ends,
            self.entries[order - 1, ends],
            np.roll(self.entries[order - 2], 1)[ends],
        )


class _Block:
    """A block of tokenized documents, deserialized from one row of the blocks table."""

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int):
        self.number = row["block"][0].as_py()
        self.order = order
        self.doc_ids = row["doc_ids"][0].values
        self.offsets = arrays.lengths_to_offsets(row["lengths"][0].values.to_numpy())
        self._vocabulary = gram_tables.decompress_keys(row["vocabulary"][0])
        self._words = gram_tables.decompress(row["words"][0], np.uint32)

    def _keys(self) -> Iterator[np.ndarray]:
        """Yield the keys of the distinct words, then the keys of all n-gram occurrences for each higher order."""
        yield self._vocabulary & ~_ORDER_MASK | np.uint64(1)
        ngram_hashes = word_hashes = self._vocabulary[self._words]
        for order in range(2, self.order + 1):
            ngram_hashes = arrays.combine_hashes(np.roll(ngram_hashes, 1), word_hashes)
            yield ngram_hashes[
                _ngram_end_positions(self.offsets, order)
            ] & ~_ORDER_MASK | np.uint64(order)

    def distinct_keys(self) -> np.ndarray:
        return arrays.distinct(np.concatenate(list(self._keys())))

    def counted_keys(self) -> tuple[np.ndarray, np.ndarray]:
        unigram_keys, *higher_order_keys = self._keys()
        return np.unique(
            np.concatenate([unigram_keys[self._words], *higher_order_keys]),
            return_counts=True,
        )

    def _numbered_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct keys and inverse indices, like ``np.unique`` but using half the memory."""
        keys = np.concatenate(list(self._keys()))
        sort_indices = keys.argsort().astype(np.int32)
        keys = keys[sort_indices]
        is_new = np.append(True, keys[1:] != keys[:-1])
        inverse = np.empty_like(sort_indices)
        inverse[sort_indices] = is_new.cumsum(dtype=np.int32) - 1
        return keys[is_new], inverse

    @cached_property
    def texts(self) -> tuple[np.ndarray, list[_DocumentBatch]]:
        """The distinct keys, and the documents split into batches small enough to process."""
        keys, inverse = self._numbered_keys()
        entries = np.zeros((self.order, len(self._words)), np.int32)
        entries[0], start = inverse[self._words], len(self._vocabulary)
        for order in range(2, self.order + 1):
            ends = _ngram_end_positions(self.offsets, order)
            n_ngrams = len(self._words[ends])
            entries[order - 1, ends], start = (
                inverse[start : start + n_ngrams],
                start + n_ngrams,
            )
        boundaries = self.offsets.searchsorted(
            [*range(0, len(self._words), _BATCH_TOKENS), len(self._words)]
        )
        batch_offsets = (
            self.offsets[first : last + 1]
            for first, last in pairwise(arrays.distinct(boundaries))
        )
        return keys, [
            _DocumentBatch(offsets - offsets[0], entries[:, offsets[0] : offsets[-1]])
            for offsets in batch_offsets
        ]


def _serialize_block(
    chunks: Sequence[tuple[pa.Array, np.ndarray, np.ndarray]],
) -> pa.RecordBatch:
    doc_ids, lengths, tokens = zip(*chunks)
    word_ids, vocabulary = pd.factorize(np.concatenate(tokens), sort=True)
    list_offsets = [0, sum(map(len, doc_ids))]
    fields = {
        "doc_ids": pa.ListArray.from_arrays(list_offsets, pa.concat_arrays(doc_ids)),
        "lengths": pa.ListArray.from_arrays(list_offsets, np.concatenate(lengths)),
        "tokens": [len(word_ids)],
        "vocabulary": [gram_tables.compress_keys(vocabulary)],
        "words": [gram_tables.compress(word_ids.astype(np.uint32))],
    }
    return pa.record_batch(fields)


def _build_blocks(documents: DataFrame, block_tokens: int) -> DataFrame:
    """Tokenize the corpus into blocks, materialized so that block IDs and contents are stable across task retries."""

    def tokenize(batches: arrays.Batches) -> arrays.Batches:
        buffer, buffered_tokens = [], 0
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in arrays.chunks(batch["text"], min(_CHUNK_BYTES, block_tokens)):
                word_ids, offsets, vocabulary = arrays.encode_words(texts)
                word_hashes = arrays.hash_strings(vocabulary)[word_ids]
                chunk_doc_ids = doc_ids.take(np.arange(len(texts)))
                doc_ids = doc_ids[len(texts) :]
                buffer.append(
                    (
                        chunk_doc_ids,
                        np.diff(offsets) + 1,
                        np.insert(word_hashes, offsets[1:], _END_TOKEN),
                    )
                )
                buffered_tokens += len(word_hashes) + len(texts)
                if buffered_tokens >= block_tokens:
                    yield _serialize_block(buffer)
                    buffer, buffered_tokens = [], 0
        if buffer:
            yield _serialize_block(buffer)

    prepare_workers(documents.sparkSession)
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text("text").alias("text")
    )
    schema = "doc_ids array<long>, lengths array<long>, tokens long, vocabulary binary, words binary"
    blocks = texts.mapInArrow(tokenize, schema).withColumn(
        "block", monotonically_increasing_id()
    )
    return materialize(blocks, "token-blocks")


def _size(blocks: DataFrame) -> tuple[int, int]:
    """Return the number of blocks and the total number of tokens."""
    return blocks.agg(count("*"), zeroifnull(F.sum("tokens"))).first()


def _split_blocks_by_shard(
    blocks: DataFrame,
    order: int,
    layout: Layout,
    extract_entries: Callable[[_Block], Sequence],
) -> DataFrame:
    def split_blocks(batches: arrays.Batches) -> arrays.Batches:
        for batch in batches:
            for row in range(len(batch)):
                block = _Block(batch.slice(row, 1), order)
                yield layout.parts(block.number, *extract_entries(block))

    return blocks.mapInArrow(split_blocks, gram_tables.PARTS_SCHEMA)


def _lookup_ngrams(
    blocks: DataFrame,
    order: int,
    layout: Layout,
    tables: Sequence[DataFrame],
    at_once: int,
) -> DataFrame:
    """Look up each block's distinct keys in every table. Inputs of up to ``at_once`` tokens use a single pass."""
    n_blocks, n_tokens = _size(blocks)
    n_passes = 1 if n_tokens <= at_once else _LOOKUP_PASSES

    def run_lookup_pass(pass_index: int) -> DataFrame:
        pass_blocks = blocks.where(pmod(F.hash("block"), lit(n_passes)) == pass_index)
        requests = _split_blocks_by_shard(
            pass_blocks, order, layout, lambda block: [block.distinct_keys()]
        )
        return layout.looked_up(requests, n_blocks // n_passes, tables)

    lookup_passes = (
        partial(run_lookup_pass, pass_index) for pass_index in range(n_passes)
    )
    return union_all(
        materialize_with_cleanup(blocks.sparkSession, lookup_pass, "answers")
        for lookup_pass in lookup_passes
    )


def _map_blocks_with_responses(
    blocks: DataFrame,
    order: int,
    responses: DataFrame,
    n_tables: int,
    map_func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_func`` to each block and its lookup results from each of the ``n_tables`` tables."""

    def process_block(row: pa.Table, block_responses: pa.Table) -> pa.Table:
        return map_func(
            _Block(row, order), *gram_tables.merge_responses(block_responses, n_tables)
        )

    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(process_block, schema)
    )


def _count_of_counts(counts: DataFrame, order: int) -> np.ndarray:
    """Return a histogram of n-gram counts for each order. The last column covers all higher counts."""
    shape = (order + 1, MAX_DISCOUNTED + 3)

    def compute_shard_histograms(batches: arrays.Batches) -> arrays.Batches:
        for batch in batches:
            for keys, values in zip(batch["keys"], batch["values"]):
                orders = (gram_tables.decompress_keys(keys) & _ORDER_MASK).astype(int)
                capped_counts = np.minimum(
                    gram_tables.decompress_values([values])[0], shape[1] - 1
                ).astype(int)
                shard_histogram = np.bincount(orders * shape[1] + capped_counts)
                yield pa.record_batch(
                    {"cell": np.arange(len(shard_histogram)), "grams": shard_histogram}
                )

    histogram = np.zeros(shape)
    for flat_index, n_ngrams in (
        counts.mapInArrow(compute_shard_histograms, "cell long, grams long")
        .groupBy("cell")
        .sum("grams")
        .collect()
    ):
        histogram.flat[flat_index] = n_ngrams
    return histogram


def _sum_history_mass(
    block: _Block, counts: np.ndarray, smoothing: Smoothing
) -> tuple[np.ndarray, ...]:
    """Compute the block's contribution to each history's freed mass and to the lower-order mass of its continuations.

    Each of an n-gram's ``c`` occurrences in the corpus contributes ``1 / c`` of the n-gram's term to these sums.
    """
    keys, batches = block.texts
    freed_mass, lower_order_mass = np.zeros((2, len(keys)))
    for batch in batches:
        lower_order_probs = smoothing.chance(
            1, counts[batch.entries[0]], smoothing.tokens
        )
        for order in range(2, block.order + 1):
            ends, ngram_idx, history_idx = batch.grams(order)
            ngram_counts = counts[ngram_idx]
            history_counts = counts[history_idx]
            np.add.at(
                freed_mass,
                history_idx,
                (
                    smoothing.taken_from(order, ngram_counts) / ngram_counts
                    + RESERVED_MASS / history_counts
                )
                / (history_counts + RESERVED_MASS),
            )
            np.add.at(
                lower_order_mass, history_idx, lower_order_probs[ends] / ngram_counts
            )
            lower_order_probs[ends] = smoothing.chance(
                order, ngram_counts, history_counts
            )
    is_history = freed_mass > 0
    return keys[is_history], freed_mass[is_history], lower_order_mass[is_history]


def _score_block(
    block: _Block, counts: np.ndarray, backoffs: np.ndarray, smoothing: Smoothing
) -> pa.Table:
    def compute_log_probs(batch: _DocumentBatch, order: int) -> np.ndarray:
        if order == 1:
            unigram_counts = counts[batch.entries[0]]
            unseen_prob = smoothing.unseen_mass / smoothing.unseen_words
            return np.log10(
                np.where(
                    unigram_counts > 0,
                    smoothing.chance(1, unigram_counts, smoothing.tokens),
                    unseen_prob,
                )
            )
        log_probs, (ends, ngram_idx, history_idx) = compute_log_probs(
            batch, order - 1
        ), batch.grams(order)
        ngram_counts = counts[ngram_idx]
        backoff_log_probs = backoffs[history_idx] + log_probs[ends]
        log_probs[ends] = np.log10(
            smoothing.chance(order, ngram_counts, counts[history_idx]),
            out=backoff_log_probs,
            where=ngram_counts > 0,
        )
        return log_probs

    def score_batch(batch: _DocumentBatch) -> list[np.ndarray]:
        unigram_counts = counts[batch.entries[0]]
        add_one_log_probs = np.log10(
            (unigram_counts + 1) / (smoothing.tokens + smoothing.vocabulary + 1)
        )
        return [
            arrays.sums(values, batch.offsets)
            for values in (
                unigram_counts > 0,
                add_one_log_probs,
                compute_log_probs(batch, block.order),
            )
        ]

    fields = [
        block.doc_ids,
        np.diff(block.offsets),
        *map(np.concatenate, zip(*map(score_batch, block.texts[1]))),
    ]
    return pa.table(fields, ["doc_id", "n_tokens", "n_known", "base_score", "score"])


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files eagerly so they don't accumulate. This is safe because each step materializes its output."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


@dataclass(frozen=True)
class KatzModel:
    """A fitted model with n-gram ``counts`` and log10 ``backoffs`` per history, as tables with one row per shard."""

    order: int
    layout: Layout
    smoothing: Smoothing
    counts: DataFrame
    backoffs: DataFrame
    path: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        """Load a model that ``fit_katz_model`` saved to ``path``."""
        summary = spark.read.schema(_SUMMARY_SCHEMA).parquet(f"{path}/summary").first()
        smoothing = Smoothing.estimate(
            summary.tokens, np.array(summary.grams_with_count)
        )
        tables = (
            spark.read.schema(gram_tables.TABLE_SCHEMA).parquet(f"{path}/{name}")
            for name in ("counts", "backoffs")
        )
        return cls(
            summary.order, Layout(summary.fan, summary.levels), smoothing, *tables, path
        )

    def training_scores(self) -> DataFrame:
        """Read the scores saved during fitting, which match the output of ``score`` on the training rows."""
        return self.counts.sparkSession.read.schema(_SCORES_SCHEMA).parquet(
            f"{self.path}/training_scores"
        )

    def score(
        self, documents: DataFrame, block_tokens: int = BLOCK_TOKENS
    ) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the log10 probability of its entire ``text``.

        ``n_known`` is how many of its ``n_tokens`` were seen in training. ``base_score`` is a baseline: the log10
        probability under a unigram model with add-one smoothing. Null or empty text consists of the end token only.
        Duplicate rows and rows with a null ID are scored normally, and other columns are ignored. A model fitted on
        an empty corpus scores every row 0.
        """
        smoothing = self.smoothing
        tables = [self.counts, self.backoffs]

        def compute_scores() -> DataFrame:
            blocks = _build_blocks(documents, block_tokens)
            responses = _lookup_ngrams(
                blocks,
                self.order,
                self.layout,
                tables,
                at_once=smoothing.tokens // _LOOKUP_PASSES,
            )
            return _map_blocks_with_responses(
                blocks,
                self.order,
                responses,
                len(tables),
                partial(_score_block, smoothing=smoothing),
                _SCORES_SCHEMA,
            )

        with _eager_shuffle_cleanup(documents.sparkSession):
            return materialize_with_cleanup(
                documents.sparkSession, compute_scores, "scores"
            )


def fit_katz_model(
    documents: DataFrame,
    order: int = 2,
    path: str | None = None,
    block_tokens: int = BLOCK_TOKENS,
    max_fan: int = 512,
) -> KatzModel:
    """Fit a model on all n-grams of up to ``order`` tokens in the ``text`` column, including duplicate rows.

    The model is saved to the new directory ``path``, or to scratch space by default. Blocks and shards hold about
    ``block_tokens`` tokens or keys, which bounds task memory, and each block is split into at most ``max_fan``
    parts. Neither setting affects the scores. Disk usage and runtime grow with the order.
    """
    if not 1 <= order <= _ORDER_MASK:
        raise ValueError(f"the order must be from 1 to {_ORDER_MASK}")
    spark = documents.sparkSession
    model_dir = path or new_scratch_dir(spark, "katz-model")
    with _eager_shuffle_cleanup(spark), scratch_scope(spark):
        blocks = _build_blocks(documents, block_tokens)
        n_blocks, n_tokens = _size(blocks)
        layout = Layout.with_shards(n_tokens * order // block_tokens + 1, max_fan)
        counts, responses = layout.summed_and_looked_up(
            _split_blocks_by_shard(blocks, order, layout, _Block.counted_keys), n_blocks
        )
        count_of_counts = _count_of_counts(counts, order)
        smoothing = Smoothing.estimate(n_tokens, count_of_counts)

        def build_history_parts(block: _Block, ngram_counts: np.ndarray) -> pa.Table:
            return pa.table(
                layout.parts(
                    block.number, *_sum_history_mass(block, ngram_counts, smoothing)
                )
            )

        def compute_histories_and_scores(
            block: _Block, ngram_counts: np.ndarray
        ) -> pa.Table:
            """Return history parts and scores. Every training n-gram was seen, so scoring needs no backoff weights."""
            outputs = [
                build_history_parts(block, ngram_counts),
                _score_block(
                    block, ngram_counts, np.zeros(len(ngram_counts)), smoothing
                ),
            ]
            return pa.concat_tables(outputs, promote_options="default")

        schema = f"{gram_tables.PARTS_SCHEMA}, {_SCORES_SCHEMA}"
        histories_and_scores = materialize(
            _map_blocks_with_responses(
                blocks, order, responses, 1, compute_histories_and_scores, schema
            ),
            "learnt",
        )
        histories = histories_and_scores.where(isnotnull("block")).select(
            "block", "shard", "keys", "values"
        )
        backoffs = layout.summed(
            histories,
            n_blocks,
            2,
            lambda freed_mass, lower_order_mass: np.log10(
                freed_mass / (1 - lower_order_mass)
            ),
        )
        backoffs.write.parquet(f"{model_dir}/backoffs")
        counts.write.parquet(f"{model_dir}/counts")
        histories_and_scores.where(isnull("block")).drop(
            *histories.columns
        ).write.parquet(f"{model_dir}/training_scores")
    summary = create_small_dataframe(
        spark,
        [(order, layout.fan, layout.levels, n_tokens, count_of_counts.tolist())],
        _SUMMARY_SCHEMA,
    )
    summary.write.parquet(f"{model_dir}/summary")
    return KatzModel.load(spark, model_dir)
