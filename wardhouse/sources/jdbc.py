"""Insert-only table replication over JDBC to a relational database, such as one backing a BI tool."""

import logging
import os
from collections.abc import Collection, Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, StructType

from wardhouse import schema
from wardhouse.operators.ordering import number_rows
from wardhouse.sources import storage

logger = logging.getLogger(__name__)

# Spark config keys with this prefix are JDBC connection properties, such as user and password.
_CONF_PREFIX = "spark.wardhouse.jdbc."
URL_CONF_KEY = f"{_CONF_PREFIX}url"

_SQL_TYPES = {
    schema.TEXT: "VARCHAR(4000)",
    schema.INT: "INTEGER",
    schema.LONG: "BIGINT",
    schema.MONEY: "DECIMAL(12, 2)",
    schema.BOOLEAN: "BOOLEAN",
    schema.DATE: "DATE",
    schema.TIMESTAMP: "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """A JDBC database that executors access with at most ``connections`` concurrent connections.

    Each transaction inserts about ``rows_per_commit`` rows from a contiguous key range.
    """

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 2000
    rows_per_commit: int = 250_000
    attempts: int = 3

    @contextmanager
    def _connection(self) -> Iterator:
        properties = self.spark._jvm.java.util.Properties()
        properties.update(self.properties)
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection

    def _execute(self, sql: str) -> int:
        with self._connection() as connection:
            return connection.createStatement().executeLargeUpdate(sql)

    def _numbers(self, sql: str) -> list[int]:
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(sql)
            result_set.next()
            return [
                result_set.getLong(index + 1)
                for index in range(result_set.getMetaData().getColumnCount())
            ]

    def _declaration(self, data_type: DataType, is_required: bool) -> str:
        """Return a column's DDL type. On Derby, Spark binds null strings as CLOB, which VARCHAR columns reject."""
        if is_required:
            return f"{_SQL_TYPES[data_type]} NOT NULL"
        return (
            "CLOB"
            if data_type == schema.TEXT and self.url.startswith("jdbc:derby:")
            else _SQL_TYPES[data_type]
        )

    def _create(
        self,
        table: str,
        table_schema: StructType,
        required: Collection[str],
        unique: Collection[str],
    ) -> None:
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            if metadata.getTables(
                None, connection.getSchema(), stored_name, None
            ).next():
                return
        ddl_clauses = [
            *(
                f'"{column.name}" {self._declaration(column.dataType, column.name in required)}'
                for column in table_schema
            ),
            f'PRIMARY KEY ("{table_schema.names[0]}")',
            *(f'UNIQUE ("{name}")' for name in unique),
        ]
        self._execute(f"CREATE TABLE {table} ({', '.join(ddl_clauses)})")

    def row_count(self, table: str) -> int:
        return self._numbers(f"SELECT COUNT(*) FROM {table}")[0]

    def read(
        self, table: str, key: str, key_range: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read a table in parallel, partitioned on its numeric key and optionally limited to ``key_range``."""
        min_key, max_key = key_range or self._numbers(
            f'SELECT MIN("{key}"), MAX("{key}") FROM {table}'
        )
        num_partitions = min(self.connections, max(max_key - min_key, 1))
        df = self.spark.read.jdbc(
            self.url,
            table,
            key,
            min_key,
            max_key,
            num_partitions,
            properties=dict(self.properties),
        )
        return df.filter(col(key).between(min_key, max_key))

    def _send_missing(
        self, table: str, df: DataFrame, key_range: tuple[int, int]
    ) -> None:
        """Append rows with new keys. They are materialized first so no task reads the table while others insert."""
        key = df.columns[0]
        with storage.scratch_scope(self.spark):
            existing_keys_df = self.read(table, key, key_range).select(key)
            new_rows_df = storage.materialize(
                df.join(existing_keys_df, key, "left_anti"), "missing"
            )
            partitioned_df = new_rows_df.repartitionByRange(
                self.connections, key
            ).dropDuplicates([key])
            writer = partitioned_df.write.option("batchsize", self.batch_size)
            writer.jdbc(self.url, table, "append", dict(self.properties))

    def _insert_range(self, table: str, df: DataFrame) -> int:
        """Insert one key range with retries and return the number of rows added.

        A task that is rerun after committing violates the primary key; the next attempt skips its rows.
        """
        key = df.columns[0]
        min_key, max_key = df.agg(F.min(key), F.max(key)).first()
        count_sql = f'SELECT COUNT(*) FROM {table} WHERE "{key}" BETWEEN {min_key} AND {max_key}'
        (count_before,) = self._numbers(count_sql)
        for attempts_left in reversed(range(self.attempts)):
            try:
                self._send_missing(table, df, (min_key, max_key))
                break
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise
                logger.warning(
                    "inserting the keys %d to %d into %s failed; trying what is left",
                    min_key,
                    max_key,
                    table,
                )
        return self._numbers(count_sql)[0] - count_before

    def insert_new(
        self,
        table: str,
        df: DataFrame,
        required: Collection[str] = (),
        unique: Collection[str] = (),
    ) -> int:
        """Create the table if it doesn't exist, insert rows with new keys, and return the number inserted.

        The first column is the primary key. Rows load one key range at a time, reading only that range's existing keys.
        Each connection commits its partition independently. The load is idempotent, so it can be rerun after a failure.
        """
        self._create(table, df.schema, required, unique)
        with storage.scratch_scope(self.spark):
            numbered_df = number_rows(df, df.columns[:1], "_number", start=0)
            range_size = self.connections * self.rows_per_commit
            range_filters = (
                col("_number").between(start, start + range_size - 1)
                for start in range(0, numbered_df.count(), range_size)
            )
            return sum(
                self._insert_range(table, numbered_df.filter(in_range).drop("_number"))
                for in_range in range_filters
            )


@contextmanager
def open_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured in the Spark session.

    If no URL is set, local mode falls back to an embedded Derby database in scratch space, with no server or open
    port. It is only accessible in-process, so a cluster must be configured with an external database.
    """
    conf_items = spark.conf.getAll.items()
    jdbc_properties = {
        key.removeprefix(_CONF_PREFIX): value
        for key, value in conf_items
        if key.startswith(_CONF_PREFIX)
    }
    if url := jdbc_properties.pop("url", None):
        yield Database(spark, url, jdbc_properties)
        return
    if not storage.is_local_mode(spark):
        raise RuntimeError(
            f"set {URL_CONF_KEY} to a database that every executor can reach"
        )
    scratch_uri = urlparse(storage.new_scratch_dir(spark, "database"))
    derby_url = f"jdbc:derby:{'directory' if scratch_uri.scheme in ('', 'file') else 'memory'}:{scratch_uri.path}"
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)
    try:
        yield Database(spark, f"{derby_url};create=true")
    finally:
        # Derby reports a successful shutdown as an error.
        with suppress(Py4JJavaError):
            spark._jvm.java.sql.DriverManager.getConnection(
                f"{derby_url};shutdown=true"
            )
