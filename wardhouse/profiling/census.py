"""Value counts for all columns, computed in one scan. Every single-column profile can be derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    date_from_unix_date,
    isnotnull,
    isnull,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    unix_date,
    when,
    zeroifnull,
)
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from wardhouse.functions.numbers import percent_half_even
from wardhouse.operators.summaries import record, union_all
from wardhouse.schema import DATE, DOUBLE, FIELDS, INT, TEXT
from wardhouse.sources.outputs import OutputFolder

# A column with more distinct values than this doesn't make a useful dimension.
MAX_DIMENSION_VALUES = 20
SAMPLE_VALUES = 5


def _to_common_type(column: StructField) -> Column:
    """Convert a column to a ``(value, number)`` struct so that all columns can be counted in one aggregation."""
    null_text = lit(None).cast(TEXT)
    null_number = lit(None).cast(DOUBLE)
    if column.dataType == DATE:
        return record(value=null_text, number=unix_date(column.name).cast(DOUBLE))
    if isinstance(column.dataType, NumericType):
        return record(value=null_text, number=col(column.name).cast(DOUBLE))
    return record(value=col(column.name).cast(TEXT), number=null_number)


def _epoch_day_to_date(col_name: str) -> Column:
    return date_from_unix_date(col(col_name).cast(INT))


@dataclass(frozen=True)
class Census:
    """Value counts for a set of columns.

    ``table`` holds ``value_count`` and ``first_position``, keyed by column index ``pos`` and ``value`` or ``number``.
    """

    columns: StructType
    table: DataFrame
    is_stored: bool = False

    @classmethod
    def of(cls, df: DataFrame, col_names: Sequence[str] = FIELDS) -> "Census":
        schema = df.select(*col_names).schema
        unpivoted_df = df.select(
            "source_row", posexplode(array(*map(_to_common_type, schema)))
        )
        counts_df = unpivoted_df.groupBy("pos", "col.value", "col.number").agg(
            count("*").alias("value_count"), F.min("source_row").alias("first_position")
        )
        return cls(schema, counts_df)

    def stored(self) -> "Census":
        """Materialize the counts partitioned by column index, so that each profile reads only its own partitions."""
        scratch = OutputFolder.scratch(self.table.sparkSession, "census")
        return replace(
            self,
            table=scratch.parquet("values", self.table, partition_by=["pos"]),
            is_stored=True,
        )

    def _only(self, col_names: Sequence[str]) -> DataFrame:
        return self.table.filter(
            col("pos").isin(*map(self.columns.names.index, col_names))
        )

    def _name(self) -> Column:
        return lit(self.columns.names)[col("pos")].alias("column_name")

    def counts(self, *col_names: str) -> DataFrame:
        """Return the counts for the given text columns, in the same format as ``value_counts``."""
        return self._only(col_names).select(
            self._name(), "value", "value_count", "first_position"
        )

    def values(self, *col_names: str) -> DataFrame:
        """Return the values of the given numeric or date columns with their ``value_count``.

        Each row populates one of the columns and leaves the others null.
        """

        def value_column(name: str) -> Column:
            value = (
                _epoch_day_to_date("number")
                if self.columns[name].dataType == DATE
                else col("number")
            )
            return when(col("pos") == self.columns.names.index(name), value).alias(name)

        return self._only(col_names).select(
            *map(value_column, col_names), "value_count"
        )

    def _contents(self) -> DataFrame:
        """Compute each column's distinct count, min, max, first sample values, null count and row count.

        If the counts are not materialized, the statistics and samples share one shuffle. Spark reuses an exchange only
        between branches that use the same columns of it, which is why the samples also sort by ``value_count``.
        If they are materialized, sampling reads only the text columns, as other columns have no samples.
        """
        is_null = isnull("value") & isnull("number")
        stats_df = self.table.groupBy("pos").agg(
            count(when(~is_null, col("first_position"))).alias("unique_values"),
            F.sum(when(is_null, col("value_count"))).alias("null_count"),
            F.sum("value_count").alias("rows"),
            F.min("number").alias("low"),
            F.max("number").alias("high"),
        )
        sample_window = Window.partitionBy("pos").orderBy(
            is_null, "first_position", "value_count"
        )
        text_cols = [
            column.name
            for column in self.columns
            if not isinstance(column.dataType, NumericType | DateType)
        ]
        sample_source_df = self._only(text_cols) if self.is_stored else self.table
        samples_df = (
            sample_source_df.withColumn("nth", row_number().over(sample_window))
            .filter((col("nth") <= SAMPLE_VALUES) & isnotnull("value"))
            .groupBy("pos")
            .agg(
                array_join(
                    sort_array(collect_list(struct("nth", "value")))["value"], ", "
                ).alias("samples")
            )
        )
        positions_df = self.table.sparkSession.range(len(self.columns), numPartitions=1)
        combined_df = union_all(
            [
                stats_df,
                samples_df,
                positions_df.select(col("id").cast(INT).alias("pos")),
            ]
        )
        return combined_df.groupBy("pos").agg(
            *[F.max(stat).alias(stat) for stat in combined_df.drop("pos").columns]
        )

    def dictionary(self) -> DataFrame:
        """Build the data dictionary: each column's type, exact cardinality, null count, analytical role and samples.

        The ``rows`` column holds the table's row count.
        """
        dtypes = [column.dataType for column in self.columns]
        data_type = lit([dtype.simpleString() for dtype in dtypes])[col("pos")]
        is_date = data_type == "date"
        is_numeric = lit([isinstance(dtype, NumericType) for dtype in dtypes])[
            col("pos")
        ]
        unique_values = zeroifnull("unique_values")
        role = (
            when(is_date, "Temporal dimension")
            .when(unique_values <= MAX_DIMENSION_VALUES, "Dimension")
            .when(is_numeric, "Metric")
            .otherwise("High-cardinality attribute")
        )
        date_range = concat(
            _epoch_day_to_date("low").cast(TEXT),
            lit(" to "),
            _epoch_day_to_date("high").cast(TEXT),
        )
        return (
            self._contents()
            .sortWithinPartitions("pos")
            .select(
                self._name(),
                data_type.alias("data_type"),
                unique_values.alias("unique_values"),
                percent_half_even(unique_values, col("rows")).alias("unique_pct"),
                zeroifnull("null_count").alias("null_count"),
                role.alias("role"),
                when(is_date, date_range)
                .otherwise(col("samples"))
                .alias("sample_values"),
                when(is_numeric, col("low")).alias("min_value"),
                when(is_numeric, col("high")).alias("max_value"),
                "rows",
            )
        )
