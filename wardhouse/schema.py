"""Table schemas and groupings of the admission columns by role."""

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
MONEY = DecimalType(12, 2)
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The 15 admission fields, in source file order.
FIELD_TYPES = {
    "name": TEXT,
    "age": INT,
    "gender": TEXT,
    "blood_type": TEXT,
    "medical_condition": TEXT,
    "date_of_admission": DATE,
    "doctor": TEXT,
    "hospital": TEXT,
    "insurance_provider": TEXT,
    "billing_amount": DOUBLE,
    "room_number": INT,
    "admission_type": TEXT,
    "discharge_date": DATE,
    "medication": TEXT,
    "test_results": TEXT,
}
FIELDS = tuple(FIELD_TYPES)
TEXT_FIELDS = tuple(field for field in FIELDS if FIELD_TYPES[field] == TEXT)
DATE_FIELDS = tuple(field for field in FIELDS if FIELD_TYPES[field] == DATE)
NUMERIC_FIELDS = tuple(field for field in FIELDS if FIELD_TYPES[field] in (INT, DOUBLE))
NAME_FIELDS = ("name", "doctor", "hospital")
CATEGORY_FIELDS = tuple(field for field in TEXT_FIELDS if field not in NAME_FIELDS)

# Rows that match on these four columns very likely describe the same visit.
VISIT_KEY_FIELDS = ("name", "date_of_admission", "doctor", "hospital")

# Metadata columns that the feed adds to each admission.
ENVELOPE_TYPES = {"source_row": LONG, "batch_no": INT, "received_at": TIMESTAMP}

_RAW_FIELD_TYPES = FIELD_TYPES | dict.fromkeys(DATE_FIELDS, TEXT)
RAW_SCHEMA = columns(source_row=LONG, **_RAW_FIELD_TYPES)
FEED_SCHEMA = columns(**ENVELOPE_TYPES, **_RAW_FIELD_TYPES)
LINES_SCHEMA = columns(source_row=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT)

DERIVED_TYPES = {
    "stay_duration_days": INT,
    "age_group": TEXT,
    "is_pediatric": BOOLEAN,
    "billing_range": TEXT,
    "admission_month": TEXT,
    "admission_year": INT,
    "admission_quarter": INT,
    "abnormal_test_flag": BOOLEAN,
    "is_long_stay": BOOLEAN,
    "negative_outcome_flag": BOOLEAN,
}
CLEAN_TYPES = {
    "admission_id": LONG,
    **FIELD_TYPES,
    "name_prefix": TEXT,
    "name_suffix": TEXT,
    "doctor_title": TEXT,
    "is_billing_negative": BOOLEAN,
    "is_billing_low": BOOLEAN,
    "date_quality_flag": TEXT,
    **DERIVED_TYPES,
}
CLEAN_SCHEMA = columns(**CLEAN_TYPES)

# Output of the cleaning job and input to the load job: clean rows with their source row number.
EXPORT_SCHEMA = columns(source_row=LONG, **CLEAN_TYPES)

FACT_TABLE = "fact_admissions"
FACT_SCHEMA = columns(
    admission_id=LONG,
    admission_date_id=LONG,
    discharge_date_id=LONG,
    condition_id=LONG,
    admission_type_id=LONG,
    insurance_id=LONG,
    medication_id=LONG,
    test_result_id=LONG,
    patient_name=TEXT,
    name_prefix=TEXT,
    name_suffix=TEXT,
    doctor_name=TEXT,
    doctor_title=TEXT,
    hospital_name=TEXT,
    gender=TEXT,
    blood_type=TEXT,
    age=INT,
    room_number=INT,
    billing_amount=MONEY,
    stay_duration_days=INT,
    age_group=TEXT,
    billing_range=TEXT,
    is_pediatric=BOOLEAN,
    is_billing_negative=BOOLEAN,
    is_billing_low=BOOLEAN,
    is_long_stay=BOOLEAN,
    abnormal_test_flag=BOOLEAN,
    negative_outcome_flag=BOOLEAN,
)

# Source columns that are renamed in the fact table.
FACT_COLUMN_RENAMES = {
    "name": "patient_name",
    "doctor": "doctor_name",
    "hospital": "hospital_name",
}

CALENDAR_TABLE = "dim_date"
CALENDAR_SCHEMA = columns(
    date_id=LONG,
    full_date=DATE,
    year=INT,
    quarter=INT,
    month=INT,
    month_name=TEXT,
    day=INT,
    day_of_week=INT,
    day_name=TEXT,
    is_weekend=BOOLEAN,
)

# The fact table's two foreign keys to the date dimension, mapped to their source columns.
DATE_KEYS = {
    "admission_date_id": "date_of_admission",
    "discharge_date_id": "discharge_date",
}

AUDIT_TABLE = "load_audit"
AUDIT_SCHEMA = columns(
    load_id=LONG,
    loaded_at=TIMESTAMP,
    source_file=TEXT,
    table_name=TEXT,
    rows_loaded=LONG,
    status=TEXT,
    detail=TEXT,
)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with a unique surrogate key and a unique label for each value of a categorical column."""

    table: str
    key: str
    label: str
    field: str
    max_label_length: int

    @property
    def schema(self) -> StructType:
        return columns(**{self.key: LONG, self.label: TEXT})


CONDITION = Dimension(
    "dim_medical_condition", "condition_id", "condition_name", "medical_condition", 50
)
ADMISSION_TYPE = Dimension(
    "dim_admission_type",
    "admission_type_id",
    "admission_type_name",
    "admission_type",
    20,
)
INSURER = Dimension(
    "dim_insurance", "insurance_id", "provider_name", "insurance_provider", 50
)
MEDICATION = Dimension(
    "dim_medication", "medication_id", "medication_name", "medication", 50
)
TEST_RESULT = Dimension(
    "dim_test_result", "test_result_id", "result_name", "test_results", 20
)
DIMENSIONS = (CONDITION, ADMISSION_TYPE, INSURER, MEDICATION, TEST_RESULT)

# In load order: each table comes after the tables it references.
STAR_SCHEMAS = {
    CALENDAR_TABLE: CALENDAR_SCHEMA,
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    FACT_TABLE: FACT_SCHEMA,
}
WAREHOUSE_SCHEMAS = {**STAR_SCHEMAS, AUDIT_TABLE: AUDIT_SCHEMA}
