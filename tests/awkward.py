"""Generate a small test dataset in which nearly every row is an edge case.

All data is synthetic, and the text is deliberately corrupted. Values are sampled from short lists so that
ties, duplicates and chains of near-duplicates are common.
"""

import math
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.builders import CSV_HEADER, admission, make_calendar_row, staged
from wardhouse import schema
from wardhouse.domain import AGE_BANDS, BILLING_BANDS, KNOWN_VALUES

CALENDAR_START_DATE = date(2018, 12, 20)
CALENDAR_DAYS = 800
LARGE_ID = 2**62

EDGE_CASE_FIELD_VALUES = {
    "name": [
        "",
        "  ",
        "mR. o'dorn-VESK iv",
        "Mr. Jr.",
        " Dr. Ada",
        "Ada Vesk Jr. ",
        "MRS\xa0ada\tvesk\u2003SR",
        "Missy Iv",
        "Dr.No",
        "ada  vesk",
        "ÉLVA ørm-žel",
        "анна ВЕСК",
        "Ada 3rd",
        'Ada "Bo" Vesk',
        "x" * 101,
        "NA",
        "Miss",
        "a, b,c",
    ],
    "age": [-1, 0, 1, 17, 18, 30, 31, 45, 46, 60, 61, 75, 76, 100, 101, 120, 121],
    "date_of_admission": [
        "2020-02-29",
        "2019-02-29",
        "2020-3-02",
        "2020-03-02 ",
        "02/03/2020",
        "0000-00-00",
        "2020-03-02T00",
        "",
        "2019-11-30",
        "2020-03-05",
        "2020-13-01",
        "2020",
    ],
    "doctor": [
        "DR ulmo VESK MD PhD",
        "Ulmo Dorn md",
        "Ulmo Dorn MD ",
        "Dr. Ulmo Dorn",
        "MD",
        " ",
        "Ulmo\xa0\xa0Dorn dvm",
    ],
    "hospital": [
        "and X, and",
        "A,, B",
        "and and X",
        "x-y 3rd LLC",
        "X and ",
        "Tarn Clinic,",
        "Tarn Clinic, ,",
        "AND",
        "and and",
        "Clinic Tarn",
        "Tar Clinic",
        "Tar Clinc",
        "Ta Clinc",
        "TarnClinic",
        ",",
        "Tarn and Clinic",
        "A,,, B",
        "Ørm, \xa0",
    ],
    "billing_amount": [
        0.125,
        0.285,
        -0.004,
        -0.0,
        0.0,
        -20.0,
        99.996,
        99.99,
        100.0,
        -100.0,
        1.25e-7,
        25539316.09,
        3e10,
        500.005,
        math.nan,
        math.inf,
        1234.5678,
        40000.0,
    ],
    "room_number": [-1, 0, 500, 9999],
    "discharge_date": [
        "2020-03-02",
        "2020-03-01",
        "2020-04-30",
        "2020-04-31",
        "pending",
        "2020-03-09",
    ],
    **{
        field: [
            *valid_values,
            valid_values[0].lower(),
            f" {valid_values[0]}",
            f"{valid_values[-1]}\xa0",
            "",
            "Úlcera",
            "Two  Words",
        ]
        for field, valid_values in KNOWN_VALUES.items()
    },
}

EDGE_CASE_EXPORT_VALUES = EDGE_CASE_FIELD_VALUES | {
    "name": [
        *EDGE_CASE_FIELD_VALUES["name"],
        "é" * 100,
        "Line\nBreak",
        "Carriage\r\nReturn\r",
        "Back\\slash\\",
        '"',
        "#1",
    ],
    "date_of_admission": [date(2018, 11, 30), date(2020, 3, 6), date(2021, 3, 31)],
    "discharge_date": [date(2020, 3, 1), date(2021, 4, 2)],
    "billing_amount": [
        *EDGE_CASE_FIELD_VALUES["billing_amount"],
        1.005,
        -2.675,
        9999999999.994,
        9999999999.995,
        -1e10,
        1e300,
    ],
    "stay_duration_days": [-1, 0, 1, 59],
    "age_group": [*AGE_BANDS, "90+"],
    "billing_range": [*BILLING_BANDS, "low"],
    "name_prefix": ["Mr.", "Her Excellency", ""],
    "doctor_title": ["MD", " PhD", "MD PhD DVM MBA"],
    "admission_month": ["2020-3", "None"],
    "admission_year": [1999],
    "admission_quarter": [4],
    **{
        name: [True]
        for name, data_type in schema.CLEAN_TYPES.items()
        if data_type == schema.BOOLEAN
    },
}

EDGE_CASE_CSV_CELLS = [
    "NA",
    '"NULL"',
    "",
    '""',
    "#N/A",
    "forty",
    "+5",
    "-7",
    "1e3",
    ".5",
    "5.",
    "99999999999",
    " 12",
    '5" disk',
    "1e999",
]


def _random_overrides(rng: random.Random, edge_case_values: dict[str, list]) -> dict:
    """Return edge-case values or nulls for a random subset of columns."""
    column_names = rng.sample(
        sorted(edge_case_values), rng.choice([0, 1, 1, 2, 2, 3, 8])
    )
    return {name: rng.choice([*edge_case_values[name], None]) for name in column_names}


def _generate_source_row_ids(rng: random.Random, count: int) -> list[int]:
    """Sample distinct 64-bit IDs, including negative ones, from dense, widely separated ranges."""
    range_starts = (-LARGE_ID, -200, 2**16 - 100, 2**40, LARGE_ID)
    return rng.sample(
        [start + offset for start in range_starts for offset in range(400)], count
    )


def _generate_edge_case_overrides(
    rng: random.Random, edge_case_values: dict[str, list], num_random: int
) -> list[dict]:
    single_column_overrides = [
        {name: value} for name, values in edge_case_values.items() for value in values
    ]
    return single_column_overrides + [
        _random_overrides(rng, edge_case_values) for _ in range(num_random)
    ]


def _generate_raw_rows(rng: random.Random) -> list[dict]:
    overrides = _generate_edge_case_overrides(rng, EDGE_CASE_FIELD_VALUES, 600)
    return [
        admission(source_row=row_id, **override)
        for row_id, override in zip(
            _generate_source_row_ids(rng, len(overrides)), overrides
        )
    ]


def _generate_feed_messages(rng: random.Random) -> list[dict]:
    messages = [
        admission(
            source_row=row_id,
            batch_no=rng.choice([1, 2, 7]),
            received_at=datetime(2020, 4, 1, 23, 59, 59, 999999)
            + timedelta(hours=rng.randrange(3000)),
            **_random_overrides(rng, EDGE_CASE_FIELD_VALUES),
        )
        for row_id in _generate_source_row_ids(rng, 500)
    ]
    return messages + rng.choices(messages, k=60)


def _generate_csv_line(rng: random.Random) -> str:
    cells = [
        "" if value is None else str(value)
        for value in admission(
            **_random_overrides(rng, EDGE_CASE_FIELD_VALUES)
        ).values()
    ]
    quote_all = rng.random() < 0.3
    cells = [
        (
            '"' + cell.replace('"', '""') + '"'
            if quote_all or set(cell) & set(',"')
            else cell
        )
        for cell in cells
    ]
    cells[rng.choice([0, 1, 1, 9, 9, 10, 14])] = rng.choice(EDGE_CASE_CSV_CELLS)
    malformed_rows = [
        cells[:6],
        cells[:14],
        [*cells, ""],
        [*cells[:7], '"Tarn'],
        [*cells[:14], '"a""'],
        [],
        [" "],
    ]
    output_cells = rng.choice([cells] * 8 + malformed_rows)
    return ",".join(output_cells)


def _generate_line_rows(rng: random.Random) -> list[dict]:
    files = {
        "big.csv": [
            f"\ufeff{CSV_HEADER}",
            *(_generate_csv_line(rng) for _ in range(400)),
        ],
        "header_only.csv": [CSV_HEADER],
        "numbers.csv": [CSV_HEADER, "1,2.5,2020-01-01", "2,3,2020-01-02"],
    }
    rows = [
        (file_name, line_no, line)
        for file_name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return [
        dict(zip(schema.LINES_SCHEMA.names, (row_id, *row)))
        for row_id, row in enumerate(rows)
    ]


def _generate_staged_rows(rng: random.Random) -> list[dict]:
    overrides = _generate_edge_case_overrides(rng, EDGE_CASE_EXPORT_VALUES, 400)
    admission_ids = [
        LARGE_ID + i if rng.random() < 0.8 else rng.randrange(1, 700)
        for i in range(len(overrides))
    ]
    row_ids = sorted(_generate_source_row_ids(rng, len(overrides)))
    return [
        staged(row_id, admission_id, **override)
        for row_id, admission_id, override in zip(row_ids, admission_ids, overrides)
    ]


def _generate_fact_row(rng: random.Random, admission_id: int) -> dict:
    admission_date = rng.choice(
        [
            date(2020, 3, 2),
            CALENDAR_START_DATE + timedelta(days=rng.randrange(-10, CALENDAR_DAYS, 9)),
        ]
    )
    stay_days = rng.choice([3, 3, 3, 1, 2, 30, 0, -2])
    amount = Decimal(
        rng.choice(
            ["20000", "20000", "0.01", "0.02", "-20", "0", "12345.67", "9999999999.99"]
        )
    )
    return {
        "admission_id": admission_id,
        "admission_date_id": int(f"{admission_date:%Y%m%d}"),
        "discharge_date_id": int(
            f"{admission_date + timedelta(days=stay_days):%Y%m%d}"
        ),
        **{
            dimension.key: rng.choice([3, 3, 6, 6, 9, 12, 15, 99, 404])
            for dimension in schema.DIMENSIONS
        },
        "patient_name": rng.choice(
            ["Ada Vesk", "Ada Vesk", "ada vesk", "Unidentified"]
        ),
        "doctor_name": rng.choice(
            ["Ulmo Dorn"] * 9 + [f"Doctor {rng.randrange(40)}"] * 6
        ),
        "doctor_title": rng.choice([None, None, "MD", "md", "PhD", ""]),
        "hospital_name": rng.choice(
            ["Tarn Clinic"] * 3 + ["Ørm", f"Ward {rng.randrange(30)}"]
        ),
        "gender": rng.choice(KNOWN_VALUES["gender"]),
        "blood_type": "A+",
        "age": rng.choice([40, 40, 40, 13, 89]),
        "room_number": 101,
        "billing_amount": amount,
        "stay_duration_days": stay_days,
        "age_group": rng.choice([*AGE_BANDS, "0-12", "90+"]),
        "billing_range": rng.choice(BILLING_BANDS),
        **{
            column.name: rng.random() < 0.3
            for column in schema.FACT_SCHEMA
            if column.dataType == schema.BOOLEAN
        },
    }


def _generate_audit_row(rng: random.Random, load_id: int) -> dict:
    values = (
        load_id,
        datetime(2020, 1, rng.choice([1, 2])),
        rng.choice(["a.csv", "A.csv", f"{load_id % 9}.csv"]),
        rng.choice([schema.FACT_TABLE, schema.CALENDAR_TABLE]),
        rng.choice([5, 5, 5, 2**40]),
        "SUCCESS",
        None,
    )
    return dict(zip(schema.AUDIT_SCHEMA.names, values))


def tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    dimension_tables = {
        dimension.table: [
            *(
                {dimension.key: 3 * i, dimension.label: label}
                for i, label in enumerate(KNOWN_VALUES[dimension.field], 1)
            ),
            {dimension.key: 99, dimension.label: "Other"},
        ]
        for dimension in schema.DIMENSIONS
    }
    return dimension_tables | {
        "admissions_raw": _generate_raw_rows(rng),
        "admission_feed": _generate_feed_messages(rng),
        "extract_lines": _generate_line_rows(rng),
        "admissions_staged": _generate_staged_rows(rng),
        "fact_admissions": [
            _generate_fact_row(rng, admission_id) for admission_id in range(1, 600)
        ],
        "dim_date": [
            make_calendar_row(CALENDAR_START_DATE + timedelta(days=offset))
            for offset in range(CALENDAR_DAYS)
            if offset % 50 != 17
        ],
        "load_audit": [
            _generate_audit_row(rng, 2**33 + load_id) for load_id in range(0, 120, 2)
        ],
    }
