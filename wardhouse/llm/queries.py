"""Predefined queries that apply each operator to the full ``documents`` or ``embeddings`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2

from wardhouse.llm import recipes
from wardhouse.llm.byte_bpe import ByteBpe, read_ranks
from wardhouse.llm.katz import fit_katz_model
from wardhouse.llm.line_chunks import remove_repeated_chunks
from wardhouse.llm.minhash import near_duplicate_groups
from wardhouse.llm.pivot_index import near_duplicate_vectors
from wardhouse.llm.recipes import CLASSIFIER_FOLDS, held_out, read_corpus_table
from wardhouse.llm.sharding import assign_shards
from wardhouse.llm.shingles import Similarity
from wardhouse.llm.slice_cache import TOKEN_ID
from wardhouse.llm.top_k import top_inner_products

_LANGUAGE_MODEL_FOLDS = 7


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove line chunks that occur earlier in the corpus from each document, and report what was removed."""
    deduplicated = remove_repeated_chunks(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select("doc_id", "text", "removed_lines", "removed_chunks")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language from its text, using a model trained without the held-out quarter."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = recipes.train_language_model(documents).predict(documents)
    return predictions.select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        "lang_pred",
        col("lang_score").alias("score"),
    )


def mixed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards with equal row counts, stratified by source.

    ``size`` is the text's length in bytes plus 8 for the id. ``law`` records that shards are balanced by row count.
    ``grown_shard`` is always null, because changing the number of shards would reassign all rows.
    """
    sharded = assign_shards(read_corpus_table(spark, data_dir, "documents"), shards=24)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharded.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in 4,096-token training sequences, with a checksum of its token ids."""
    return recipes.build_training_pieces(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("token_ids")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and SHA-256 digests of its token ids and decoded bytes."""
    tokenizer = ByteBpe(
        spark,
        read_ranks(
            recipes.resolve_tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
        ),
    )
    return tokenizer.encode(
        read_corpus_table(spark, data_dir, "documents"), and_decode=True
    ).select(
        "doc_id",
        (length("token_ids") / TOKEN_ID.itemsize).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and are connected by a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and offending sentences. Training excludes the held-out labels."""
    scored = recipes.train_toxicity_model(spark, data_dir).score(
        read_corpus_table(spark, data_dir, "documents")
    )
    return scored.select(
        "doc_id",
        held_out(CLASSIFIER_FOLDS).alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= recipes.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "offending_sentences",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Katz backoff model trained without the held-out seventh."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(_LANGUAGE_MODEL_FOLDS)
    model = fit_katz_model(documents.filter(~is_held_out))
    train_tokens = lit(model.smoothing.tokens).cast("long").alias("train_tokens")
    scores = model.training_scores().unionByName(
        model.score(documents.filter(is_held_out))
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are connected by sharing at least 85% of their three-word shingles."""
    similarity = Similarity(shingle_words=3, threshold=0.85)
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), similarity
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other vectors by inner product for each vector whose id is divisible by 100."""
    return top_inner_products(
        read_corpus_table(spark, data_dir, "embeddings"), col("vec_id") % 100 == 0, k=10
    )
