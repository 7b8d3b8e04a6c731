"""Line-level CSV ingestion that accounts for every input line.

Spark's CSV reader provides no line numbers, can't distinguish short lines from malformed ones, and supports only
one null token. Files are therefore read as text, and only well-formed lines are passed to the CSV parser.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    from_csv,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    replace,
    spark_partition_id,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from wardhouse.domain import MISSING_VALUE_TOKENS
from wardhouse.functions.dates import parse_date
from wardhouse.functions.numbers import finite_or_null
from wardhouse.operators.ordering import running_totals
from wardhouse.operators.summaries import aggregate_pairs
from wardhouse.schema import DATE, DATE_FIELDS, DOUBLE, FIELD_TYPES, FIELDS, INT, TEXT
from wardhouse.session import run_concurrently
from wardhouse.sources import storage
from wardhouse.sources.outputs import OutputFolder

TYPED_TABLE = "admissions"

# A quoted field must end with a quote and escape inner quotes by doubling them. In unquoted fields, quotes are literal.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_INTEGER_PATTERN = r"\A-?\d+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

_TYPE_NAMES = {INT: "integer", DOUBLE: "float", DATE: "date", TEXT: "text"}

# At 128 MB per block, this covers about 250 TB of text and broadcasts about 150 MB of offsets.
_MAX_BROADCAST_BLOCKS = 2_000_000


def _block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute the offsets per ``block`` that convert a line's ``sequence`` to its per-file and global line numbers."""
    blocks_df = lines_df.groupBy("file", "start", "block").agg(
        count("*").alias("size"), F.max("sequence").alias("last")
    )
    blocks_df = blocks_df.withColumn(
        "in_file", F.sum("size").over(Window.partitionBy("file").orderBy("start"))
    )
    offsets_df = running_totals(
        blocks_df, ["file", "start"], {"in_all": col("size")}
    ).select(
        "block",
        *[
            (col(total_col) - col("last")).alias(total_col)
            for total_col in ("in_file", "in_all")
        ],
    )
    return (
        broadcast(offsets_df)
        if offsets_df.count() <= _MAX_BROADCAST_BLOCKS
        else offsets_df
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a UTF-8 file or directory, with a per-file ``line_no`` and a global ``source_row``.

    Each task reads a file block sequentially, so only the per-block counts need sorting, not the lines.
    """
    text_df = spark.read.text(storage.require_path(spark, path, "CSV input"))
    file_path = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    indexed_df = text_df.select(
        file_path.alias("file"),
        block_start.alias("start"),
        struct(spark_partition_id(), xxhash64(file_path, block_start)).alias("block"),
        monotonically_increasing_id().alias("sequence"),
        col("value").alias("line_text"),
    )
    lines_df = storage.materialize(indexed_df, "lines")
    encoded_name = replace(substring_index("file", "/", -1), lit("+"), lit("%2B"))
    return lines_df.join(_block_offsets(lines_df), "block").select(
        (col("sequence") + col("in_all")).alias("source_row"),
        url_decode(encoded_name).alias("file_name"),
        (col("sequence") + col("in_file")).alias("line_no"),
        "line_text",
    )


def nullify_missing(value: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~value.isin(*MISSING_VALUE_TOKENS), value)


def is_complete_record(line: Column) -> Column:
    """Check that a line closes all its quoted fields and has no embedded CR or LF."""
    return line.rlike(rf"\A(?=[^\r\n]*+\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z")


def skip_reason() -> Column:
    """Return the reason a line is skipped without parsing (``header`` or ``empty``), or null for data lines."""
    return when(col("line_no") == 1, "header").when(col("line_text") == "", "empty")


def _is_skipped() -> Column:
    return skip_reason().isNotNull()


def _has_at_most_n_fields(max_fields: int) -> Column:
    """Check that the line closes all its quoted fields and has at most ``max_fields`` fields."""
    line = col("line_text")
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    matches_pattern = line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{0,{max_fields - 1}}}+\z"
    )
    return when(line.contains('"'), matches_pattern).otherwise(comma_count < max_fields)


def _is_valid_row() -> Column:
    return ~_is_skipped() & _has_at_most_n_fields(len(FIELDS))


def _split_fields() -> Column:
    """Parse a well-formed line into a struct of strings. Short lines are padded with nulls."""
    return from_csv(
        "line_text", ", ".join(f"{field} STRING" for field in FIELDS), {"escape": '"'}
    )


def _cast_field(field: str) -> Column:
    """Cast a field to its declared type. Missing or unparseable values become null."""
    raw_value = col("cells")[field]
    data_type = FIELD_TYPES[field]
    if data_type == INT:
        return when(raw_value.rlike(_INTEGER_PATTERN), raw_value.try_cast(INT))
    if data_type == DOUBLE:
        return when(
            raw_value.rlike(_DECIMAL_PATTERN),
            finite_or_null(raw_value.try_cast(DOUBLE)),
        )
    return parse_date(raw_value) if data_type == DATE else nullify_missing(raw_value)


def _with_typed_fields(split_df: DataFrame) -> DataFrame:
    """Add the 15 typed admission columns from the ``cells`` struct."""
    return split_df.withColumns({field: _cast_field(field) for field in FIELDS})


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse valid lines into typed admissions, keeping ``source_row``, ``file_name`` and ``line_no``."""
    split_df = lines_df.filter(_is_valid_row()).withColumn("cells", _split_fields())
    return _with_typed_fields(split_df).select(
        "source_row", "file_name", "line_no", *FIELDS
    )


def malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that can't be parsed, with their raw text and the error reason in ``fault``."""
    has_valid_quoting = col("line_text").rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )
    error_reason = when(has_valid_quoting, "too many fields").otherwise(
        "unclosed quote"
    )
    return lines_df.filter(
        ~_is_skipped() & ~_has_at_most_n_fields(len(FIELDS))
    ).withColumn("fault", error_reason)


@dataclass(frozen=True)
class IngestResult:
    rows: DataFrame
    quarantine: DataFrame
    unreadable_dates: DataFrame


def ingest(lines_df: DataFrame, outputs: OutputFolder) -> IngestResult:
    """Write the typed admissions, the quarantined lines and the count of missing or unparseable dates per column."""
    admissions_df, quarantine_df = run_concurrently(
        lines_df.sparkSession,
        [
            lambda: outputs.parquet(TYPED_TABLE, parse_lines(lines_df)),
            lambda: outputs.parquet("quarantine", malformed_lines(lines_df)),
        ],
    )
    null_counts = {field: count_if(isnull(field)) for field in DATE_FIELDS}
    null_counts_df = aggregate_pairs(
        admissions_df, null_counts, "column_name", "unreadable_dates"
    )
    return IngestResult(
        admissions_df, quarantine_df, outputs.csv("unreadable_dates", null_counts_df)
    )


def file_manifest(lines_df: DataFrame) -> DataFrame:
    """Return each file's line counts by parse outcome and its admission date range."""
    parsed_df = _with_typed_fields(
        lines_df.withColumn("cells", when(_is_valid_row(), _split_fields()))
    )
    is_parsed = isnotnull("cells")
    return parsed_df.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_if(_is_skipped()).alias("skipped_lines"),
        count_if(~_is_skipped() & ~is_parsed).alias("malformed_lines"),
        count_if(is_parsed).alias("row_count"),
        count_if(
            is_parsed & isnull(FIELDS[-1]) & _has_at_most_n_fields(len(FIELDS) - 1)
        ).alias("short_rows"),
        count_if(is_parsed & isnull("date_of_admission")).alias("bad_admission_dates"),
        count_if(is_parsed & isnull("discharge_date")).alias("bad_discharge_dates"),
        F.min("date_of_admission").alias("first_admission"),
        F.max("date_of_admission").alias("last_admission"),
    )


def column_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and count the values that don't match the declared type."""
    cells_df = (
        lines_df.select(
            "file_name", when(_is_valid_row(), _split_fields()).alias("cells")
        )
        .select(
            "file_name", posexplode(array(*[col("cells")[field] for field in FIELDS]))
        )
        .withColumn("value", nullify_missing(col("col")))
    )
    # Digits, signs and the decimal point all sort before ":", so this prefilter lets most text skip the three checks.
    value = col("value")
    numeric_candidate = when(value < ":", value)
    type_counts_df = cells_df.groupBy("file_name", "pos").agg(
        count_if(numeric_candidate.rlike(_INTEGER_PATTERN)).alias("integer"),
        count_if(numeric_candidate.rlike(_DECIMAL_PATTERN)).alias("float"),
        count(parse_date(numeric_candidate)).alias("date"),
        count(value).alias("text"),
    )
    value_count = col("text")
    expected_type = lit([_TYPE_NAMES[FIELD_TYPES[field]] for field in FIELDS])[
        col("pos")
    ]
    narrowest_type = coalesce(
        *[when(col(name) == value_count, name) for name in _TYPE_NAMES.values()]
    )
    match_count = coalesce(
        *[when(expected_type == name, col(name)) for name in _TYPE_NAMES.values()]
    )
    return type_counts_df.select(
        "file_name",
        lit(list(FIELDS))[col("pos")].alias("column_name"),
        value_count.alias("value_count"),
        when(value_count == 0, "empty")
        .otherwise(narrowest_type)
        .alias("inferred_type"),
        expected_type.alias("expected_type"),
        (value_count - match_count).alias("misfit_count"),
    )
