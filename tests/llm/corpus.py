"""Helpers for building small test corpora. All texts, including toxic ones, are generated from random syllables."""

import random
import re
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from tests.support import find_connected_components
from wardhouse.schema import DOUBLE, INT, LONG, TEXT, columns
from wardhouse.session import create_small_dataframe

DOCUMENTS_SCHEMA = columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
EMBEDDINGS_SCHEMA = columns(vec_id=LONG, embedding=ArrayType(DOUBLE), label=INT)
LABELS_SCHEMA = columns(doc_id=LONG, toxic=INT)

SYLLABLES = {
    "north": "ka ri sto ven hul dag mor skj el un bra tig".split(),
    "south": "lo ña que mi ció ra be tú so vi an che".split(),
    "east": "жа ро ви ст на ле ку мы до пе ш ют".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "x",
    "12 345 ... !!",
    "nul\x00inside and\x1c separators\x85\xa0 here",
    "İstanbul ΟΔΟΣ J̌ é ǅ 漢字。🙂👩‍👧",
    "It's we'll 'S ''s <|endoftext|> A<|startoftext|>b <|ENDOFTEXT|>",
    "a" * 5000,
    "word, Word. WORD.. x., .\n" * 3,
]


def words(rng: random.Random, count: int, lang: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def sentence(rng: random.Random, lang: str = "north") -> str:
    return " ".join(words(rng, rng.randint(5, 12), lang)).capitalize() + "."


def lines(rng: random.Random, count: int, lang: str = "north") -> list[str]:
    return [sentence(rng, lang) for _ in range(count)]


def replace_random_words(
    rng: random.Random, original: Sequence[str], num_replacements: int
) -> list[str]:
    """Return a copy of ``original`` with ``num_replacements`` randomly chosen words replaced by unique ones."""
    replaced_indices = set(rng.sample(range(len(original)), num_replacements))
    return [
        f"w{rng.getrandbits(40)}" if i in replaced_indices else word
        for i, word in enumerate(original)
    ]


def make_partitioned_df(
    spark: SparkSession, rows: Iterable[Sequence], schema=DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions. Rows may omit trailing columns."""
    return create_small_dataframe(spark, rows, schema).repartition(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_partitioned_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with intermediate and output columns, plus one with a dot in its name."""
    return df.withColumns(
        dict.fromkeys(
            ["key", "row", "node", "size", "group_size", "a.b", *column_names],
            lit("own"),
        )
    )


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def reference_component_ids(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    return {node: node for node in node_ids} | {
        node: min(component)
        for component in find_connected_components(edges)
        for node in component
    }


def to_sorted_tuples(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
