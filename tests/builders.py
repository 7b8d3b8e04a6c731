"""Builders for small test tables. All people and hospitals in the tests are fictional."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardhouse import schema
from wardhouse.domain import KNOWN_VALUES
from wardhouse.sources.inputs import TABLE_SCHEMAS, parse_fields

CSV_HEADER = ",".join(field.replace("_", " ").title() for field in schema.FIELDS)


def admission(**overrides) -> dict:
    """Return the 15 raw fields of a valid admission, with any overrides applied."""
    return {
        "name": "Ada Vesk",
        "age": 40,
        "gender": "Female",
        "blood_type": "A+",
        "medical_condition": "Asthma",
        "date_of_admission": "2020-03-02",
        "doctor": "Ulmo Dorn",
        "hospital": "Tarn Clinic",
        "insurance_provider": "Aetna",
        "billing_amount": 20000.0,
        "room_number": 101,
        "admission_type": "Urgent",
        "discharge_date": "2020-03-05",
        "medication": "Aspirin",
        "test_results": "Normal",
    } | overrides


def make_varied_admission(index: int) -> dict:
    """Return a valid admission from a series that covers all known categories. The first 100 span five years."""
    admission_date = date(2015, 1, 1) + timedelta(days=19 * index)
    return admission(
        **{
            field: values[index % len(values)] for field, values in KNOWN_VALUES.items()
        },
        age=13 + index % 70,
        date_of_admission=str(admission_date),
        discharge_date=str(admission_date + timedelta(days=1 + index % 20)),
        billing_amount=15000 + 101.37 * index,
    )


def make_feed_message(source_row: int, batch_no: int = 1, **overrides) -> dict:
    return (
        admission(
            source_row=source_row,
            batch_no=batch_no,
            received_at=datetime(2020, 4, batch_no, 8),
        )
        | overrides
    )


def staged(source_row: int, admission_id: int, **overrides) -> dict:
    """Return a clean export row that satisfies every constraint, with any overrides applied."""
    flags = {
        name: False
        for name, data_type in schema.CLEAN_TYPES.items()
        if data_type == schema.BOOLEAN
    }
    return (
        admission(
            **flags,
            source_row=source_row,
            admission_id=admission_id,
            date_of_admission=date(2020, 3, 2),
            discharge_date=date(2020, 3, 5),
            stay_duration_days=3,
            age_group="31-45",
            billing_range="Medium",
            admission_month="2020-03",
            admission_year=2020,
            admission_quarter=1,
        )
        | overrides
    )


def make_calendar_row(day: date) -> dict:
    values = (
        int(f"{day:%Y%m%d}"),
        day,
        day.year,
        (day.month + 2) // 3,
        day.month,
        f"{day:%B}",
        day.day,
        day.weekday(),
        f"{day:%A}",
        day.weekday() >= 5,
    )
    return dict(zip(schema.CALENDAR_SCHEMA.names, values))


def make_arrow_table(rows: Iterable[dict], table_schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def frame(
    spark: SparkSession, rows: Iterable[dict], table_schema: StructType
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, table_schema), table_schema)


def add_source_row_numbers(rows: Iterable[dict]) -> list[dict]:
    return [
        {"source_row": row_number} | row for row_number, row in enumerate(rows, start=1)
    ]


def extract(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Return a DataFrame of parsed admissions with ``source_row`` numbered from 1."""
    return parse_fields(frame(spark, add_source_row_numbers(rows), schema.RAW_SCHEMA))


def write_parquet(path: Path, rows: Iterable[dict], table_schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, table_schema), path)
    return str(path)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write the given tables to ``folder`` as Parquet. Tables that are not provided are written empty."""
    for table_name, table_schema in TABLE_SCHEMAS.items():
        write_parquet(
            folder / f"{table_name}.parquet", tables.get(table_name, []), table_schema
        )
    return str(folder)
