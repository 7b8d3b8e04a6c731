"""Build packed training sequences from raw documents.

The stages are toxicity filtering, language filtering, line deduplication, near-duplicate removal and packing.
Each takes a Spark session, the previous stage's output and the data directory. All but the last preserve
the input columns, regardless of their names. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from wardhouse.llm import recipes
from wardhouse.llm.line_chunks import remove_repeated_chunks
from wardhouse.llm.minhash import drop_near_duplicates
from wardhouse.llm.packing import assemble_sequences
from wardhouse.llm.rows import unwrap_rows
from wardhouse.session import build_session
from wardhouse.sources.outputs import OutputFolder
from wardhouse.sources.storage import materialize_with_cleanup, scratch_scope

MIN_LANGUAGE_CONFIDENCE = 0.5


def _select_with_row_struct(docs: DataFrame, *column_names: str) -> DataFrame:
    """Select an operator's input columns plus a ``row`` struct that protects all columns from name collisions."""
    return docs.select(*column_names, struct("*").alias("row"))


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled data. Null and empty texts are kept."""
    scored_df = recipes.train_toxicity_model(spark, sf_dir).score(
        _select_with_row_struct(docs, "text")
    )
    return unwrap_rows(scored_df.filter(col("toxicity") < recipes.TOXICITY_THRESHOLD))


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or cannot be confidently assigned to a corpus language.

    A null ``lang`` alone does not exclude a document. If every ``lang`` is null, there are no labels to train on,
    so all texts that contain a letter are kept.
    """
    model = recipes.train_language_model(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return unwrap_rows(
        model.predict(_select_with_row_struct(docs, "text")).filter(
            col("lang_score") >= MIN_LANGUAGE_CONFIDENCE
        )
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines and recompute ``n_chars`` for the modified documents.

    Documents left blank by deduplication are dropped. Those that were already null or empty are kept.
    """
    deduped_df = remove_repeated_chunks(_select_with_row_struct(docs, "doc_id", "text"))
    is_unchanged = col("removed_lines") == 0
    column_updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unwrap_rows(
        deduped_df.filter(is_unchanged | col("text").rlike(r"\S")), **column_updates
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard similarity on five-word shingles).

    Texts without words are always kept.
    """
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences and return the pieces with their token IDs.

    A null text is encoded as just the end token.
    """
    return recipes.build_training_pieces(docs)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("language_id", filter_by_language),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet and deleted once the next stage has written its own.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return recipes.read_corpus_table(spark, sf_dir, "documents")
        stage_name, stage_fn = STAGES[num_stages - 1]
        return materialize_with_cleanup(
            spark,
            lambda: stage_fn(spark, run_stages(num_stages - 1), sf_dir),
            stage_name,
        )

    return run_stages(len(STAGES))


def main(arguments: list[str] | None = None) -> None:
    """Write ``sequences``, padded with the end token, and ``pieces``, which maps them to their source documents."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the two tables")
    args = parser.parse_args(arguments)
    spark = build_session()
    with scratch_scope(spark):
        pieces_df = run(spark, args.data_dir)
        outputs = OutputFolder(spark, args.output)
        outputs.parquet("pieces", pieces_df.drop("token_ids"))
        outputs.parquet(
            "sequences",
            assemble_sequences(pieces_df, recipes.SEQUENCE_TOKENS, recipes.END_ID),
        )


if __name__ == "__main__":
    main()
