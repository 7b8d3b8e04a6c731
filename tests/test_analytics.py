"""Test analytics queries on six fact rows against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.builders import make_calendar_row, write_data_folder
from wardhouse.analytics import queries
from wardhouse.schema import ADMISSION_TYPE, CONDITION, DIMENSIONS, INSURER

# Fields: ID, admission date, stay in days, condition ID, insurer ID, hospital, patient, age, amount, abnormal test flag. The last row is a refund.
FACTS = [
    (1, date(2019, 3, 1), 1, 1, 1, "North", "Ada", 15, "100.00", True),
    (2, date(2020, 3, 1), 2, 1, 1, "North", "Ada", 16, "200.01", False),
    (3, date(2020, 3, 2), 10, 1, 2, "North", "Bo", 40, "600.00", False),
    (4, date(2020, 3, 2), 4, 2, 1, "South", "Cy", 40, "1000.00", True),
    (5, date(2020, 4, 1), 5, 2, 2, "South", "Di", 40, "3000.00", False),
    (6, date(2020, 4, 1), 8, 1, 1, "South", "Ed", 40, "-50.00", False),
]


def fact(
    admission_id,
    admission_date,
    stay_days,
    condition_id,
    insurer_id,
    hospital,
    patient,
    age,
    amount,
    is_abnormal,
) -> dict:
    return dict.fromkeys((dimension.key for dimension in DIMENSIONS), 1) | {
        "admission_id": admission_id,
        "admission_date_id": int(f"{admission_date:%Y%m%d}"),
        "discharge_date_id": int(
            f"{admission_date + timedelta(days=stay_days):%Y%m%d}"
        ),
        "condition_id": condition_id,
        "insurance_id": insurer_id,
        "patient_name": patient,
        "doctor_name": "Ulmo Dorn",
        "hospital_name": hospital,
        "gender": "Female",
        "age": age,
        "room_number": 200 - 2 * stay_days,
        "billing_amount": Decimal(amount),
        "stay_duration_days": stay_days,
        "age_group": "13-17" if age < 18 else "31-45",
        "billing_range": "Low",
        "is_pediatric": age < 18,
        "is_billing_negative": amount.startswith("-"),
        "is_long_stay": stay_days > 7,
        "abnormal_test_flag": is_abnormal,
    }


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    members_by_dimension = {
        CONDITION: ["Asthma", "Cancer"],
        INSURER: ["Aetna", "Cigna"],
        ADMISSION_TYPE: ["Urgent"],
    }
    dimensions = {
        dimension.table: [
            {dimension.key: n, dimension.label: name}
            for n, name in enumerate(members, start=1)
        ]
        for dimension, members in members_by_dimension.items()
    }
    calendar_rows = [
        make_calendar_row(date(2019, 3, 1) + timedelta(days=n)) for n in range(420)
    ]
    facts = [fact(*row) for row in FACTS]
    return write_data_folder(
        tmp_path_factory.mktemp("six-facts"),
        fact_admissions=facts,
        dim_date=calendar_rows,
        **dimensions,
    )


def test_bed_census_includes_admission_day_and_excludes_discharge_day(spark, folder):
    census = (
        queries.daily_bed_census(spark, folder)
        .filter("condition_name = 'Asthma'")
        .collect()
    )
    beds_by_date = {
        row.full_date: (row.occupied_beds, row.long_stay_beds) for row in census
    }
    assert [beds_by_date[date(2020, 3, day)] for day in (1, 2, 3, 11, 12)] == [
        (1, 0),
        (2, 1),
        (1, 1),
        (1, 1),
        (0, 0),
    ]
