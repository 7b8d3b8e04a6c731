"""Business constants shared by profiling, cleaning, validation and loading."""

from collections.abc import Mapping
from dataclasses import dataclass, field

# Allowed values for each categorical column (case-sensitive).
KNOWN_VALUES = {
    "gender": ("Female", "Male"),
    "blood_type": ("A+", "A-", "B+", "B-", "AB+", "AB-", "O+", "O-"),
    "medical_condition": (
        "Arthritis",
        "Asthma",
        "Cancer",
        "Diabetes",
        "Hypertension",
        "Obesity",
    ),
    "insurance_provider": (
        "Aetna",
        "Blue Cross",
        "Cigna",
        "Medicare",
        "UnitedHealthcare",
    ),
    "admission_type": ("Elective", "Emergency", "Urgent"),
    "medication": ("Aspirin", "Ibuprofen", "Lipitor", "Paracetamol", "Penicillin"),
    "test_results": ("Abnormal", "Inconclusive", "Normal"),
}

# Placeholders that source systems use for a missing value in a CSV field.
MISSING_VALUE_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Age bands in ascending order, with inclusive upper bounds. The first and last cover more than their labels say.
AGE_BANDS = {
    "13-17": 17,
    "18-30": 30,
    "31-45": 45,
    "46-60": 60,
    "61-75": 75,
    "76-89": 100,
}

# Billing bands in ascending order. The boundaries are the quartiles of the billing amount.
BILLING_BANDS = ("Low", "Medium", "High", "Very High")
QUARTILES = (0.25, 0.5, 0.75)

# A stay is long if its length exceeds this quantile of all stay lengths.
LONG_STAY_QUANTILE = 0.75

ADULT_AGE = 18
VALID_AGE_RANGE = (0, 120)
MIN_STAY_DAYS = 1
LOW_BILLING_THRESHOLD = 100
ABNORMAL_RESULT = "Abnormal"

# Null severity is HIGH when the average number of null cells per row exceeds this threshold.
NULL_CELLS_PER_ROW_THRESHOLD = 0.05

# Minimum expected row count for each dimension table.
MIN_DIMENSION_ROWS = {
    "dim_date": 1800,
    "dim_medical_condition": 6,
    "dim_admission_type": 3,
    "dim_insurance": 5,
    "dim_medication": 5,
    "dim_test_result": 3,
}


@dataclass(frozen=True)
class VolumeExpectations:
    """Minimum volumes that an export or warehouse needs to pass the completeness checks."""

    min_admissions: int = 54_000
    min_mean_billing: float = 10_000
    min_dimension_rows: Mapping[str, int] = field(
        default_factory=MIN_DIMENSION_ROWS.copy
    )
