"""Operator configurations shared by the predefined queries and the corpus pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from wardhouse.functions.numbers import null_to_false
from wardhouse.llm.language import LanguageModel, fit_language_model
from wardhouse.llm.packing import pack_documents
from wardhouse.llm.toxicity import ToxicityModel, fit_toxicity_model
from wardhouse.llm.word_tokenizer import WordTokenizer
from wardhouse.sources import storage
from wardhouse.sources.inputs import table_path

CLASSIFIER_FOLDS = 4
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096
END_ID = 2

_HELD_OUT_FOLD = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        storage.require_path(spark, table_path(data_dir, name), "table")
    )


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the fold held out from training. False for a null ``doc_id``."""
    return null_to_false(
        crc32(col("doc_id").cast("string")) % num_folds == _HELD_OUT_FOLD
    )


def train_language_model(documents: DataFrame) -> LanguageModel:
    return fit_language_model(documents.filter(~held_out(CLASSIFIER_FOLDS)))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_corpus_table(spark, data_dir, "labels").filter(
        ~held_out(CLASSIFIER_FOLDS)
    )
    return fit_toxicity_model(read_corpus_table(spark, data_dir, "documents"), labels)


def build_training_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack the documents, adding ``ids_crc32``, a checksum of each piece's ``token_ids``."""
    tokenizer = WordTokenizer(
        resolve_tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    )
    pieces = pack_documents(documents, tokenizer, SEQUENCE_TOKENS, END_ID)
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )
