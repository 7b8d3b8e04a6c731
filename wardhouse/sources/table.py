"""Parquet tables with atomic appends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, max_by, struct
from pyspark.sql.types import StructField, StructType

from wardhouse.schema import TEXT
from wardhouse.sources import storage

COMMIT_COLUMN = "commit"

_PADDING_DIGITS = 9
_ROLL_UP = "rollup"
_PART_COLUMN = "staged_part"


def _number(commit_name: str) -> int:
    return int(commit_name[:_PADDING_DIGITS] or 0)


def newest(history_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the most recently committed row per key. The input must include the commit column."""
    latest_row = max_by(struct(*history_df.drop(COMMIT_COLUMN).columns), COMMIT_COLUMN)
    return history_df.groupBy(*keys).agg(latest_row.alias("newest")).select("newest.*")


class Table:
    """A Parquet table with one partition directory per append, named ``commit=<number>-<label>``.

    Rows are staged under ``_pending``, which readers ignore, and then renamed into place, so an append is
    atomic even if the writer crashes. The table is readable with a plain ``spark.read.parquet`` and supports
    only one writer at a time. Each file is sorted by ``sort_by``, so filters on those columns can skip most
    row groups and pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.sort_by = sort_by

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        storage.make_dir(self.spark, self.path)
        return self

    def commits(self) -> list[str]:
        """Return the commit names, oldest first."""
        return [
            entry.removeprefix(f"{COMMIT_COLUMN}=")
            for entry in storage.entries(self.spark, self.path)
        ]

    def last_commit(self, label: str = "*") -> str:
        """Return the latest commit name, optionally filtered by label, or an empty string if there is none."""
        return storage.last_glob_match(
            self.spark, f"{self.path}/{COMMIT_COLUMN}={'?' * _PADDING_DIGITS}-{label}"
        ).partition("=")[2]

    def has(self, label: str) -> bool:
        """Check whether a commit with this label exists. Restarted jobs use this to skip completed writes."""
        return bool(self.last_commit(label))

    def history(self) -> DataFrame:
        """Return a snapshot of all committed rows with their commit name. Later commits are not visible in it."""
        return self.spark.read.schema(
            StructType([*self.schema, StructField(COMMIT_COLUMN, TEXT)])
        ).parquet(self.path)

    def read(self) -> DataFrame:
        return self.history().drop(COMMIT_COLUMN)

    def without(self, label: str) -> DataFrame:
        """Return the history excluding this label's commit, so a retry sees the same rows as the first attempt."""
        return self.history().filter(col(COMMIT_COLUMN) != self.last_commit(label))

    def latest(self, keys: Sequence[str]) -> DataFrame:
        """Return the most recently committed row per key, treating appends as upserts."""
        return newest(
            self.history().filter(col(COMMIT_COLUMN) >= self.last_commit(_ROLL_UP)),
            keys,
        )

    def roll_up(self, keys: Sequence[str], every: int = 200) -> None:
        """Commit a compacted snapshot once ``every`` commits have accumulated, so ``latest`` can skip older ones."""
        if _number(self.last_commit()) - _number(self.last_commit(_ROLL_UP)) >= every:
            self.append(self.latest(keys), _ROLL_UP)

    def _write_pending(self, df: DataFrame, *partition_by: str) -> str:
        staging_path = f"{self.path}/_pending/{storage.unique_name('rows')}"
        sort_cols = [*partition_by, *self.sort_by]
        (df.sortWithinPartitions(*sort_cols) if sort_cols else df).write.partitionBy(
            *partition_by
        ).parquet(staging_path)
        return staging_path

    def stage(self, df: DataFrame) -> str:
        """Write rows to a staging path hidden from readers, and return the path to pass to ``commit``."""
        return self._write_pending(df.to(self.schema))

    def stage_parts(self, df: DataFrame, partition_col: str) -> dict[int, str]:
        """Stage rows partitioned by an integer column in one pass. Return each value's path, in ascending order."""
        staging_path = self._write_pending(
            df.to(self.schema).withColumn(_PART_COLUMN, col(partition_col)),
            _PART_COLUMN,
        )
        values = sorted(
            int(entry.removeprefix(f"{_PART_COLUMN}="))
            for entry in storage.entries(self.spark, staging_path)
        )
        return {value: f"{staging_path}/{_PART_COLUMN}={value}" for value in values}

    def commit(self, staging_path: str, label: str) -> None:
        commit_number = _number(self.last_commit()) + 1
        storage.move(
            self.spark,
            staging_path,
            f"{self.path}/{COMMIT_COLUMN}={commit_number:0{_PADDING_DIGITS}d}-{label}",
        )

    def append(self, df: DataFrame, label: str) -> None:
        self.commit(self.stage(df), label)

    def append_once(self, df: DataFrame, label: str) -> None:
        """Append idempotently: skip the write if a commit with this label already exists."""
        if not self.has(label):
            self.append(df, label)

    def insert(self, df: DataFrame, label: str) -> int:
        """Append rows that must be unique on the table's first column, and return the number written.

        Nothing is committed if the input is empty. Duplicate keys in the staged rows raise ``ValueError``
        before the commit.
        """
        staging_path = self.stage(df)
        key_col = self.schema.names[0]
        staged_df = self.spark.read.schema(self.schema).parquet(staging_path)
        row_count, key_count = staged_df.agg(
            count("*"), count_distinct(key_col)
        ).first()
        if key_count < row_count:
            raise ValueError(
                f"{row_count - key_count} rows for {self.path} repeat their {key_col}; is a file in the input twice?"
            )
        if row_count:
            self.commit(staging_path, label)
        return row_count
