"""Output directory where a job publishes its tables and reports."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from wardhouse.session import run_concurrently
from wardhouse.sources import storage

# RFC 4180 CSV: quotes are escaped by doubling, and whitespace and line breaks in values are preserved.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

# Multiline CSV files are not splittable across tasks, so cap the file size.
_CSV_ROWS_PER_FILE = 500_000

_SIDE_OUTPUT_DIR = "_aside"


def _to_markdown_table(summary: DataFrame) -> str:
    rows = [summary.columns, ["---"] * len(summary.columns), *summary.collect()]
    cells = [
        ["" if value is None else str(value).replace("|", "\\|") for value in row]
        for row in rows
    ]
    return "\n".join(f"| {' | '.join(row)} |" for row in cells)


class OutputFolder:
    """A directory of named outputs that are overwritten on each run.

    Each output is written to a staging path and swapped in once complete, so a failed run leaves the previous
    version readable. The swap takes two renames. If a run crashes between them, the next run first restores the
    previous version from its backup. Nothing is deleted: replaced versions are archived in ``_replaced``. The
    table write methods return a DataFrame that reads the published output.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "OutputFolder":
        return cls(spark, storage.new_scratch_dir(spark, purpose))

    def path_of(self, name: str) -> str:
        return f"{self.path.rstrip('/')}/{name}"

    def subfolder(self, name: str) -> "OutputFolder":
        return OutputFolder(self.spark, self.path_of(name))

    def parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        target_path = self._publish(name, df.write.partitionBy(*partition_by).parquet)
        return (
            self.spark.read.schema(df.schema).parquet(target_path).select(*df.columns)
        )

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        writer = df.write.options(**CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
        return (
            self.spark.read.schema(df.schema)
            .options(**CSV_OPTIONS)
            .csv(self._publish(name, writer.csv))
        )

    def json(self, name: str, df: DataFrame) -> DataFrame:
        writer = df.write.option("ignoreNullFields", "false")
        return self.spark.read.schema(df.schema).json(self._publish(name, writer.json))

    def markdown(
        self, name: str, title: str, sections: Mapping[str, DataFrame]
    ) -> None:
        """Write a Markdown report with one table per section. Rows are collected, so pass only fixed-size summaries."""
        tables = run_concurrently(
            self.spark, [partial(_to_markdown_table, df) for df in sections.values()]
        )
        parts = [
            f"# {title}",
            *(f"## {heading}\n\n{table}" for heading, table in zip(sections, tables)),
        ]
        self._publish(
            name,
            lambda path: storage.write_text(
                self.spark, path, "\n\n".join(parts) + "\n"
            ),
        )

    def partitions(self, df: DataFrame, partition_col: str) -> DataFrame:
        """Treat this directory as a partitioned table and overwrite only the partitions present in ``df``."""
        self.recover()
        staging_path = self._pending()
        df.write.partitionBy(partition_col).parquet(staging_path)
        for partition in storage.entries(self.spark, staging_path):
            self._swap_in(f"{staging_path}/{partition}", partition)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def recover(self) -> None:
        """Restore all outputs that a crashed run had backed up but not yet replaced."""
        for entry in storage.entries(self.spark, self.path_of(_SIDE_OUTPUT_DIR)):
            self._settle(unquote(entry))

    def _pending(self) -> str:
        return self.path_of(f"_pending/{storage.unique_name('output')}")

    def _aside(self, name: str) -> str:
        return self.path_of(f"{_SIDE_OUTPUT_DIR}/{quote(name, safe='')}")

    def _settle(self, name: str) -> None:
        """Archive an output's backup if the new version is in place; otherwise restore it."""
        if storage.exists(self.spark, self._aside(name)):
            target_path = self.path_of(name)
            archive_path = self.path_of(
                f"_replaced/{storage.unique_name('output')}/{name}"
            )
            storage.move(
                self.spark,
                self._aside(name),
                (
                    archive_path
                    if storage.exists(self.spark, target_path)
                    else target_path
                ),
            )

    def _publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        self._settle(name)
        staging_path = self._pending()
        write_fn(staging_path)
        return self._swap_in(staging_path, name)

    def _swap_in(self, staging_path: str, name: str) -> str:
        target_path = self.path_of(name)
        if storage.exists(self.spark, target_path):
            storage.move(self.spark, target_path, self._aside(name))
        storage.move(self.spark, staging_path, target_path)
        self._settle(name)
        return target_path
