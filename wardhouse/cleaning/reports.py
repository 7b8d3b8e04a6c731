"""Cleaning reports: rows affected per rule, quality metrics before and after, and records flagged for review."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    expr,
    greatest,
    inline,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from wardhouse.cleaning import rules
from wardhouse.cleaning.records import clean_records, distinct_records
from wardhouse.functions import admission
from wardhouse.functions.numbers import decimal_places
from wardhouse.functions.text import is_title_case, concat_matching_names
from wardhouse.operators.ordering import number_rows
from wardhouse.operators.summaries import record, count_duplicates
from wardhouse.schema import (
    CLEAN_SCHEMA,
    EXPORT_SCHEMA,
    FIELDS,
    INT,
    LONG,
    TEXT,
    TEXT_FIELDS,
    columns,
)
from wardhouse.session import create_small_dataframe

_DUPLICATES_METRIC = "Exact duplicates"
_EMBEDDED_CREDENTIAL_PATTERN = r"(?iU)\s(MD|DVM|PhD)\s*\z"


class _RuleEvent(NamedTuple):
    rule: str
    column_name: str
    counter: str
    detail: str


# Rule log entries in output order. Each counter is a SQL aggregate over the clean rows.
_RULE_EVENTS = (
    _RuleEvent(
        "R1_DEDUP", "all fields", "sum(copies - 1)", "Later copies of a record removed"
    ),
    _RuleEvent("R2_PK", "admission_id", "count(*)", "Records numbered in source order"),
    _RuleEvent("R3_NAME", "name", "count_if(name_changed)", "Patient names restyled"),
    _RuleEvent(
        "R3_PREFIX", "name_prefix", "count(name_prefix)", "Courtesy titles set apart"
    ),
    _RuleEvent(
        "R3_SUFFIX",
        "name_suffix",
        "count(name_suffix)",
        "Generational suffixes set apart",
    ),
    _RuleEvent(
        "R4_DOCTOR", "doctor", "count_if(doctor_changed)", "Doctors' names restyled"
    ),
    _RuleEvent(
        "R4_TITLE", "doctor_title", "count(doctor_title)", "Credentials set apart"
    ),
    _RuleEvent(
        "R5_HOSPITAL",
        "hospital",
        "count_if(hospital_changed)",
        "Hospital names freed of debris and restyled",
    ),
    _RuleEvent(
        "R6_BILLING", "billing_amount", "count(*)", "Amounts brought to whole cents"
    ),
    _RuleEvent(
        "R7_NEG_BILLING",
        "is_billing_negative",
        "count_if(is_billing_negative)",
        "Amounts below zero",
    ),
    _RuleEvent(
        "R8_LOW_BILLING",
        "is_billing_low",
        "count_if(is_billing_low)",
        "Amounts close to zero",
    ),
    _RuleEvent(
        "R9_DATE",
        "date_of_admission",
        "count_if(date_of_admission IS NULL)",
        "Missing or unreadable",
    ),
    _RuleEvent(
        "R9_DATE",
        "discharge_date",
        "count_if(discharge_date IS NULL)",
        "Missing or unreadable",
    ),
    _RuleEvent(
        "R9_COHERENCE",
        "date_quality_flag",
        "count(date_quality_flag)",
        "Discharged before being admitted",
    ),
    _RuleEvent(
        "R10_WHITESPACE",
        "all text fields",
        "sum(changed_cells)",
        "Cells with surplus white space",
    ),
    _RuleEvent(
        "D1_STAY", "stay_duration_days", "count(*)", "Days from admission to discharge"
    ),
    _RuleEvent("D2_AGE_GROUP", "age_group", "count(*)", "Age in six bands"),
    _RuleEvent(
        "D3_PEDIATRIC",
        "is_pediatric",
        "count_if(is_pediatric)",
        "Patients who are minors",
    ),
    _RuleEvent(
        "D4_BILLING_RANGE",
        "billing_range",
        "count(*)",
        "Amount in four bands, cut at the quartiles",
    ),
    _RuleEvent("D5_ADM_MONTH", "admission_month", "count(*)", "Month of admission"),
    _RuleEvent("D6_ADM_YEAR", "admission_year", "count(*)", "Year of admission"),
    _RuleEvent(
        "D7_ADM_QUARTER", "admission_quarter", "count(*)", "Quarter of admission"
    ),
    _RuleEvent(
        "D8_ABNORMAL",
        "abnormal_test_flag",
        "count_if(abnormal_test_flag)",
        "Abnormal test results",
    ),
    _RuleEvent(
        "D9_LONG_STAY",
        "is_long_stay",
        "count_if(is_long_stay)",
        "Stays above the 75th percentile",
    ),
    _RuleEvent(
        "D10_NEG_OUTCOME",
        "negative_outcome_flag",
        "count_if(negative_outcome_flag)",
        "Abnormal and refunded",
    ),
)

# Rationale and residual risk for each rule.
_RULE_RATIONALES = {
    "R1": (
        "Rows equal in all 15 fields were sent twice",
        "A copy with one changed detail stays",
    ),
    "R2": (
        "No field identifies an admission",
        "A new extract gives the same admission another id",
    ),
    "R3": (
        "Case and titles don't tell people apart",
        "A name such as McNeil loses its inner capital",
    ),
    "R4": (
        "One doctor should have one spelling",
        "Credentials that aren't on the list stay in the name",
    ),
    "R5": (
        "Debris would split a hospital's figures",
        "Misspelt or reordered names still count apart",
    ),
    "R6": ("Money is kept in cents", "Totals may be off by half a cent per row"),
    "R7": ("These may be refunds, so they are kept", "A mistyped sign looks the same"),
    "R8": ("Hardly any stay costs so little", "The limit is a convention"),
    "R9": (
        "Only real days written yyyy-MM-dd are trusted",
        "A wrong date that is plausible passes",
    ),
    "R10": (
        "Values that look alike should be equal",
        "A single tab or no-break space between words stays",
    ),
}
_DERIVED_COLUMN_RATIONALE = (
    "Computed once, so that all reports agree",
    "It goes stale if its fields are edited by hand",
)


def rule_log_entries() -> Column:
    """Return an aggregate that builds the rule log as an array. Requires clean rows with their lineage columns."""

    def build_entry(position: int, event: _RuleEvent) -> Column:
        criteria, residual_risk = _RULE_RATIONALES.get(
            event.rule.partition("_")[0], _DERIVED_COLUMN_RATIONALE
        )
        return record(
            position=position,
            rule=event.rule,
            column_name=event.column_name,
            rows_affected=zeroifnull(expr(event.counter)),
            detail=event.detail,
            criteria=criteria,
            residual_risk=residual_risk,
        )

    return array(
        *[
            build_entry(position, event)
            for position, event in enumerate(_RULE_EVENTS, start=1)
        ]
    )


def build_rule_log(lineage_df: DataFrame) -> DataFrame:
    """Count the rows affected by each rule in a single scan."""
    return lineage_df.agg(rule_log_entries().alias("log")).select(inline("log"))


def added_columns(spark: SparkSession) -> DataFrame:
    """Return the data dictionary for the columns added by cleaning."""
    dictionary_rows = [
        (
            event.column_name,
            CLEAN_SCHEMA[event.column_name].dataType.simpleString(),
            event.rule,
            event.detail,
        )
        for event in _RULE_EVENTS
        if event.column_name in CLEAN_SCHEMA.names and event.column_name not in FIELDS
    ]
    return create_small_dataframe(
        spark,
        dictionary_rows,
        columns(column_name=TEXT, data_type=TEXT, rule=TEXT, meaning=TEXT),
    )


def row_quality_flags() -> Column:
    """Return the per-row inputs to the quality metrics as a low-cardinality struct."""
    return record(
        miscased=~is_title_case(col("name")),
        comma=col("hospital").endswith(","),
        negative=admission.is_negative_billing(),
        low=admission.is_low_billing(),
        decimals=decimal_places(col("billing_amount")),
        credential=col("doctor").rlike(_EMBEDDED_CREDENTIAL_PATTERN),
    )


def _quality(faults: Column, row_weight: Column, column_count: int) -> Column:
    """Aggregate ``row_quality_flags`` structs into an array of metrics, counting each row ``row_weight`` times.

    ``trend`` is the multiplier for the before/after delta: null where the delta is not meaningful, and 0
    for the amounts that cleaning flags but deliberately keeps.
    """

    def weighted_count_if(condition: Column) -> Column:
        return F.sum(when(condition, row_weight))

    metric_specs = [
        ("Total rows", F.sum(row_weight), 1),
        (_DUPLICATES_METRIC, F.sum(row_weight - 1), None),
        ("Total columns", lit(column_count), 1),
        ("Names not Title Case", weighted_count_if(faults["miscased"]), 1),
        ("Hospitals ending with comma", weighted_count_if(faults["comma"]), 1),
        ("Negative billing amounts", weighted_count_if(faults["negative"]), 0),
        ("Low billing (|<$100|)", weighted_count_if(faults["low"]), 0),
        (
            "Max billing decimal places",
            greatest(F.max(faults["decimals"]), lit(1)),
            None,
        ),
        (
            "Doctors with embedded professional titles",
            weighted_count_if(faults["credential"]),
            1,
        ),
    ]
    metric_structs = [
        record(
            metric=metric,
            value=zeroifnull(value).cast(LONG),
            trend=lit(trend).cast(INT),
        )
        for metric, value, trend in metric_specs
    ]
    return array(*metric_structs)


def clean_quality_metrics() -> Column:
    """Return the aggregate over clean rows that ``compare_quality_metrics`` compares with the raw records."""
    return _quality(row_quality_flags(), lit(1), len(CLEAN_SCHEMA))


def compare_quality_metrics(
    records_df: DataFrame,
    clean_metrics_df: DataFrame,
    candidates_df: DataFrame,
    faults: Column | None = None,
) -> DataFrame:
    """Compare nine data quality metrics of the distinct raw records before and after cleaning.

    ``clean_metrics_df`` is the scalar result of ``clean_quality_metrics``. ``candidates_df`` holds clean rows and must
    include all duplicates. If ``records_df`` is pre-aggregated by ``row_quality_flags``, pass that column as ``faults``.
    """
    faults = row_quality_flags() if faults is None else faults
    comparison_df = records_df.sparkSession.range(1, numPartitions=1).select(
        records_df.agg(_quality(faults, col("copies"), len(FIELDS)))
        .scalar()
        .alias("before"),
        clean_metrics_df.scalar().alias("after"),
        count_duplicates(candidates_df, FIELDS).scalar().alias("duplicates"),
    )
    after_value = when(
        col("after.metric") == _DUPLICATES_METRIC, col("duplicates")
    ).otherwise(col("after.value"))
    return comparison_df.select(
        "duplicates", inline(arrays_zip("before", "after"))
    ).select(
        "before.metric",
        col("before.value").alias("before_value"),
        after_value.alias("after_value"),
        ((after_value - col("before.value")) * col("before.trend")).alias("delta"),
    )


def is_flagged() -> Column:
    return (
        col("is_billing_negative")
        | col("is_billing_low")
        | isnotnull("date_quality_flag")
    )


def get_flagged_records(clean_df: DataFrame) -> DataFrame:
    """Return the clean rows that have a quality flag, with all applicable reasons in ``flag_reason``."""
    is_negative = col("is_billing_negative")
    is_low = col("is_billing_low")
    is_reversed = isnotnull("date_quality_flag")
    reasons = concat_matching_names(
        {
            "negative_billing;": is_negative,
            "low_billing;": is_low,
            "date_incoherence;": is_reversed,
        },
        "",
    )
    return clean_df.filter(is_flagged()).select(
        *EXPORT_SCHEMA.names, reasons.alias("flag_reason")
    )


def get_flagged_records_from_extract(raw_df: DataFrame) -> DataFrame:
    """Clean a raw extract and return its flagged records, as ``get_flagged_records`` does.

    All records are needed to compute IDs and thresholds, but the text fields of unflagged records are set to null
    to reduce the cost of the sort and the rules.
    """
    records_df = (
        distinct_records(raw_df)
        .transform(rules.round_billing)
        .transform(rules.flag_billing)
    )
    has_flag = (
        col("is_billing_negative")
        | col("is_billing_low")
        | admission.is_reversed_stay()
    )
    pruned_df = records_df.withColumns(
        {field: when(has_flag, col(field)) for field in TEXT_FIELDS}
    )
    return get_flagged_records(
        clean_records(number_rows(pruned_df, ["source_row"], "admission_id"))
    )
