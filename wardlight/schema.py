"""The star schema: the visits fact table, seven dimensions, and their source CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

SCHEMA_NAME = "gold"


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table. ``columns`` maps names to SQL types; the first is the primary key."""

    name: str
    file_name: str
    columns: Mapping[str, str]
    file_order: tuple[str, ...] | None = None

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def attributes(self) -> list[str]:
        """All columns except the primary key."""
        return list(self.columns)[1:]

    @property
    def file_fields(self) -> tuple[str, ...]:
        """The column names in source CSV order."""
        return self.file_order or tuple(self.columns)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


CITIES = Table(
    "dim_cities",
    "cities.csv",
    {"city_id": "bigint", "city": "string", "region": "string"},
)
DEPARTMENTS = Table(
    "dim_departments",
    "departments.csv",
    {"department_id": "bigint", "department": "string"},
)
DIAGNOSES = Table(
    "dim_diagnoses",
    "diagnoses.csv",
    {"diagnosis_id": "bigint", "diagnosis": "string"},
)
PROCEDURES = Table(
    "dim_procedures",
    "procedures.csv",
    {"procedure_id": "bigint", "procedure_name": "string"},
)
INSURERS = Table(
    "dim_insurance",
    "insurance.csv",
    {"insurance_id": "bigint", "insurance_provider": "string"},
)
PROVIDERS = Table(
    "dim_providers",
    "providers.csv",
    {
        "provider_id": "bigint",
        "provider_name": "string",
        "gender": "string",
        "nationality": "string",
        "age": "int",
        "image_url": "string",
    },
)
PATIENTS = Table(
    "dim_patients",
    "patients.csv",
    {
        "patient_id": "bigint",
        "patient_name": "string",
        "gender": "string",
        "age": "int",
        "city_id": "bigint",
        "race": "string",
    },
)
VISITS = Table(
    "fact_visits",
    "visits.csv",
    {
        "visit_id": "bigint",
        "date_of_visit": "date",
        "patient_id": "bigint",
        "provider_id": "bigint",
        "department_id": "bigint",
        "diagnosis_id": "bigint",
        "procedure_id": "bigint",
        "insurance_id": "bigint",
        "service_type": "string",
        "treatment_cost": "int",
        "medication_cost": "int",
        "follow_up_date": "date",
        "satisfaction_score": "smallint",
        "referral_source": "string",
        "emergency_visit": "string",
        "payment_status": "string",
        "admitted_date": "date",
        "discharge_date": "date",
        "room_type": "string",
        "insurance_coverage": "decimal(10,2)",
        "room_daily_charge": "int",
    },
    # The source CSV has no visit_id column, and discharge_date comes before admitted_date.
    file_order=(
        "date_of_visit",
        "patient_id",
        "provider_id",
        "department_id",
        "diagnosis_id",
        "procedure_id",
        "insurance_id",
        "service_type",
        "treatment_cost",
        "medication_cost",
        "follow_up_date",
        "satisfaction_score",
        "referral_source",
        "emergency_visit",
        "payment_status",
        "discharge_date",
        "admitted_date",
        "room_type",
        "insurance_coverage",
        "room_daily_charge",
    ),
)

LOOKUPS = (CITIES, DEPARTMENTS, DIAGNOSES, PROCEDURES, INSURERS)
# In join order: each dimension comes after the table that references it.
DIMENSIONS = (PATIENTS, PROVIDERS, *LOOKUPS)
TABLES = (VISITS, *DIMENSIONS)


def get_referencing_table(dimension: Table) -> Table:
    """Return the table with a foreign key to the dimension: patients for cities, else visits."""
    return PATIENTS if dimension is CITIES else VISITS
