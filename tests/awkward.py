"""Edge-case warehouse and delivery data with nulls, boundary values, ties and hot keys.

All people and values are synthetic, and the text is deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

from wardlight.schema import (
    CITIES,
    DEPARTMENTS,
    DIAGNOSES,
    INSURERS,
    PATIENTS,
    PROCEDURES,
    PROVIDERS,
    TABLES,
    VISITS,
    Table,
)

WALK_IN_PATIENT_ID = 2**40
INT_MAX = 2**31 - 1
NAMES = [
    None,
    "",
    " ",
    "N/A",
    "Ward",
    "ward",
    "Ward ",
    'say "ah"',
    "Caf\u00e9",
    "Cafe\u0301",
]
NAMES += ["\uff5e", "\U0001f3e5", "O'Hara", "Ward", "back\\slash"]
AGES = [None, -1, 0, 17, 29, 30, 39, 40, 49, 50, 59, 60, 150, INT_MAX]

_choose = random.Random(1).choice
DIMENSIONS = {
    CITIES: [(city, _choose(NAMES), _choose(NAMES[:6])) for city in range(20)],
    DEPARTMENTS: list(enumerate([*NAMES[:7], "Ward", "Unvisited"])),
    DIAGNOSES: list(enumerate(NAMES, -2)),
    PROCEDURES: list(enumerate(NAMES)),
    INSURERS: list(enumerate([None, "Alder", "Alder", "Birch"])),
    PROVIDERS: [
        (provider, _choose(NAMES), _choose(NAMES), _choose(NAMES), _choose(AGES), None)
        for provider in range(-3, 40)
    ],
    PATIENTS: [
        (
            patient,
            _choose(NAMES),
            _choose(NAMES),
            _choose(AGES),
            _choose([None, *range(23)]),
            name,
        )
        for patient in [WALK_IN_PATIENT_ID, *range(-5, 400)]
        for name in [_choose(NAMES)]
    ],
}


def visits() -> list[dict]:
    """Generate skewed visits: over a third use the walk-in ID, and one has 2,100 duplicates."""
    rng = random.Random(2)

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.08 else value

    def generate_visit() -> dict:
        visit_date = date(2024, 6, 1) + timedelta(
            rng.choice([0, -900, *range(0, 640, 3)])
        )
        admitted = visit_date + timedelta(rng.choice([0, 0, 0, 1, -1]))
        patient_id = rng.randrange(-8, 420)
        costs = [0, 1, -40, 249, 250, 499, 500, 749, 750, 999, rng.randrange(1200)]
        extreme_costs = [INT_MAX, -INT_MAX - 1, 70_000, 140_000]
        values = {
            "date_of_visit": visit_date,
            "patient_id": WALK_IN_PATIENT_ID if rng.random() < 0.6 else patient_id,
            "provider_id": patient_id % 16 * 3 + rng.randrange(-4, -1),
            "department_id": rng.choice([*range(8), 90, 91]),
            "diagnosis_id": rng.choice(
                [0, 0, 0, 0, *range(-3, 14), rng.randrange(100, 400)]
            ),
            "procedure_id": rng.randrange(17),
            "insurance_id": rng.randrange(6),
            "service_type": rng.choice(
                ["Inpatient", "Outpatient", "Emergency", "inpatient", ""]
            ),
            "treatment_cost": rng.choice(
                extreme_costs if rng.random() < 0.01 else costs
            ),
            "medication_cost": (
                INT_MAX if rng.random() < 0.002 else rng.choice([0, 0, 1])
            ),
            "follow_up_date": visit_date
            + timedelta(rng.choice([-3, 0, 1, 7, 8, 10, 14, 40])),
            "satisfaction_score": rng.choice([*range(12), rng.choice([3, 4, 5, 255])]),
            "referral_source": rng.choice(NAMES),
            "emergency_visit": rng.choice(["Yes", "No", "No", "yes", "Yes "]),
            "payment_status": rng.choice(
                ["Paid", "Paid", "Pending", "Pending ", "PAID"]
            ),
            "admitted_date": admitted,
            "discharge_date": admitted
            + timedelta(rng.choice([-4, -1, 0, 0, 1, 2, 3, 30, 61])),
            "room_type": rng.choice(NAMES[:6]),
            "insurance_coverage": Decimal(
                rng.choice(["0", "-3.33", "100.01", "99999999.99"])
            ),
            "room_daily_charge": rng.choice([0, 35, -5, INT_MAX]),
        }
        return {column: maybe_null(value) for column, value in values.items()}

    rows = [generate_visit() for _ in range(4_800)]
    rows += [rows[0]] * 2_100 + rows[1:30] + [{}, {}]
    rows += [
        {"date_of_visit": date(2023, month, 28), "patient_id": 999} for month in (2, 5)
    ]
    visit_ids = rng.sample(range(-1_000, 50_000), len(rows))
    return [{**row, "visit_id": visit_id} for row, visit_id in zip(rows, visit_ids)]


INTEGERS = [
    "",
    " ",
    "7",
    "07",
    "+7",
    "-0",
    " 12 ",
    "\t3\f",
    "\v4",
    "255",
    "256",
    "-1",
    "40.0",
]
INTEGERS += ["1e3", "1 2", "+", "--1", "0x1F", "1_0"]
INTEGERS += ["\u0663", "\u00a05", "5\x01", "5\u2028", "N/A", "7L"]
INTEGERS += [
    "0" * 30 + "9",
    *(str(2**bits + delta) for bits in (31, 63) for delta in (-1, 0)),
]
INTEGERS += [str(-(2**bits) + delta) for bits in (31, 63) for delta in (-1, 0)]
DECIMALS = [
    "",
    "12.345",
    "-12.345",
    ".5",
    "+.5",
    "5.",
    ".",
    "-0.001",
    "1.004" + "9" * 50,
]
DECIMALS += ["99999999.99", "99999999.995", "100000000"]
DECIMALS += ["1e3", " 7.10 ", "£7", "NaN", "Infinity", "1.2.3"]
DATES = [
    "",
    " ",
    "1/5/2024",
    "01/05/2024",
    " 12/31/2024\t",
    "2/29/2024",
    "2/29/2023",
    "2/30/2024",
]
DATES += [
    "13/1/2024",
    "0/1/2024",
    "1/5/24",
    "2024-01-05",
    "1/5/2024 10:30",
    "001/5/2024",
    "N/A",
]
DATES += [
    "1/1/0000",
    "1/1/0001",
    "10/10/1582",
    "12/31/9999",
    "1/5/20245",
    "+1/5/2024",
    "1/ 5/2024",
]
TEXTS = [*(name or "" for name in NAMES), "n/a", "N/A ", "mid\rline", "x" * 2_000]


def _generate_csv_lines(
    rng: random.Random, table: Table, count: int, unique_ids: bool
) -> list[str]:
    values_by_type = {"string": TEXTS, "date": DATES, "decimal(10,2)": DECIMALS}
    lines = ["\ufeff" + ",".join(table.file_fields)]
    for row_id in rng.sample(range(2 * count), count):
        fields = [
            rng.choice(values_by_type.get(table.columns[column], INTEGERS))
            for column in table.file_fields
        ]
        if unique_ids and table is not VISITS:
            fields[0] = rng.choice(["{}", "0{}", " +{} "]).format(row_id)
        lines.append(",".join(fields) + rng.choice(["", "\r"]))
        if rng.random() < 0.1:
            lines.append(rng.choice(["", "\r", " \t"]))
    return lines


def deliveries() -> dict[int, dict[str, list[str]]]:
    """Generate deliveries by ID. Only -1 and 10 are valid; the rest each have a distinct defect."""
    rng = random.Random(3)

    def generate_delivery(unique_ids: bool = True) -> dict[str, list[str]]:
        return {
            table.file_name: _generate_csv_lines(
                rng, table, 300 if table is VISITS else 25, unique_ids
            )
            for table in TABLES
        }

    first = generate_delivery()
    second = generate_delivery()
    malformed = generate_delivery()
    first["visits.csv"] += first["visits.csv"][1:20]
    second["visits.csv"] += [
        line.rstrip("\r") for line in first["visits.csv"][10:60]
    ] * 3
    second["notes.csv"] = ["not,part,of", "a,delivery"]
    malformed["patients.csv"] = list(second["patients.csv"])
    for lines in malformed.values():
        lines += [lines[1] + ",extra", "cut off", "\f", lines[0]]
    return {
        -1: first,
        10: second,
        11: generate_delivery(unique_ids=False),
        12: malformed,
        13: {
            "visits.csv": ["only a header"],
            "patients.csv": malformed["patients.csv"],
        },
        2**40: {"Cities.csv": ["id,name,region", "1,a,b"]},
    }
