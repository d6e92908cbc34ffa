"""Visit-level predictions: length of stay, non-payment and readmission."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.dates import LAST_YEAR_START, date_literal
from wardlight.functions.measures import HAS_PATIENT, IS_ADMITTED, IS_PENDING, IS_STAY
from wardlight.models.regression import Features, predict_chance, predict_value
from wardlight.operators.ordered import accumulate, position, lag_value, running_min
from wardlight.operators.star import with_attributes
from wardlight.pathways.readmissions import READMISSION_DAYS, with_readmissions
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize
from wardlight.sources.warehouse import Warehouse

# Age in decades, centred on 55 and binned to five years. Null or invalid ages are imputed as 55.
AGE_DECADES = "IF(age BETWEEN 0 AND 110, (age div 5 - 11) / 2, 0)"


def columns(*names: str) -> dict[str, str]:
    """Return feature expressions that use the named visit columns unchanged."""
    return {name: name for name in names}


def log2_bucket(value: str, low: float, high: float) -> str:
    """Return SQL that clamps a skewed value to ``[low, high]`` and bins its log2 in 0.5 steps."""
    return f"floor(2 * log2(least(greatest({value}, {low}), {high}))) / 2"


ADMISSION_FEATURES = Features(
    categories=columns("diagnosis_id", "service_type", "emergency_visit", "room_type"),
    numbers={"age_decades": AGE_DECADES},
)
BILL_FEATURES = Features(
    categories={
        **columns("insurance_id", "service_type", "emergency_visit"),
        "lacks_coverage": "insurance_coverage IS NULL",
        "lacks_cost": "visit_cost IS NULL",
    },
    numbers={"bill_size": log2_bucket("visit_cost", 32, 8192)},
)
DISCHARGE_FEATURES = Features(
    categories={
        **columns("diagnosis_id", "service_type", "emergency_visit"),
        "time_since_last_admission": "floor(log2(1 + datediff(admitted_date, last_admission)))",
    },
    numbers={
        "age_decades": AGE_DECADES,
        "stay_length": log2_bucket("1 + stay_days", 1, 64),
        "admissions_so_far": log2_bucket("admission_no", 1, 128),
        "admissions_per_year": log2_bucket(
            "admission_no / (1 + datediff(admitted_date, first_admission) / 365)",
            0.125,
            64,
        ),
    },
)


def predict_length_of_stay(
    spark: SparkSession, warehouse_dir: PathLike, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Return the predicted and actual days in hospital for admissions on or after ``cutoff``.

    The model is trained on stays that ended before ``cutoff`` and uses only features known at
    admission. The label is log-transformed, so it predicts a typical stay rather than a mean
    inflated by a few very long ones.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    cutoff_sql = date_literal(cutoff)

    def load_admissions(condition: str) -> DataFrame:
        return with_attributes(warehouse, warehouse.visits.filter(condition), "age")

    predictions = predict_value(
        load_admissions(f"{IS_STAY} AND discharge_date < {cutoff_sql}"),
        load_admissions(f"admitted_date >= {cutoff_sql}"),
        ADMISSION_FEATURES,
        label="log1p(stay_days)",
    )
    return predictions.selectExpr(
        "visit_id",
        f"IF({IS_STAY}, stay_days, NULL) AS actual_days",
        "greatest(expm1(prediction), 0) AS predicted_days",
    )


def predict_pending_payment(
    spark: SparkSession, warehouse_dir: PathLike, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Predict non-payment risk for visits on or after ``cutoff``, to prioritise collections.

    The model is trained on earlier visits whose status is exactly Paid or Pending.
    """
    cutoff_sql = date_literal(cutoff)
    visits = Warehouse(spark, warehouse_dir).visits.withColumn(
        "is_pending",
        F.expr(f"IF(payment_status IN ('Paid', 'Pending'), {IS_PENDING}, NULL)"),
    )
    predictions = predict_chance(
        visits.filter(f"date_of_visit < {cutoff_sql} AND is_pending IS NOT NULL"),
        visits.filter(f"date_of_visit >= {cutoff_sql}"),
        BILL_FEATURES,
        label="is_pending",
    )
    return predictions.selectExpr(
        "visit_id", "is_pending", "prediction AS pending_risk"
    )


def predict_readmission(
    spark: SparkSession, warehouse_dir: PathLike, cutoff: date = LAST_YEAR_START
) -> DataFrame:
    """Predict 30-day readmission risk for discharges on or after ``cutoff``.

    The model is trained only on stays whose 30-day window ended before ``cutoff``. To avoid
    leakage, it uses only the stay, the patient's age and their admissions up to this one.
    """
    cutoff_sql = date_literal(cutoff)
    admissions = _build_admission_histories(Warehouse(spark, warehouse_dir))
    training_stays = with_readmissions(
        admissions.filter(f"admitted_date < {cutoff_sql}")
    )
    scoring_stays = with_readmissions(
        admissions.filter(f"greatest(admitted_date, discharge_date) >= {cutoff_sql}")
    )
    predictions = predict_chance(
        training_stays.filter(f"discharge_date < {cutoff_sql} - {READMISSION_DAYS}"),
        scoring_stays,
        DISCHARGE_FEATURES,
        label="readmitted",
    )
    return predictions.selectExpr(
        "visit_id", "readmitted", "prediction AS readmission_risk"
    )


def _build_admission_histories(warehouse: Warehouse) -> DataFrame:
    """Return every admission with the patient's age and a summary of their admissions to date."""
    admissions = warehouse.visits.filter(f"{HAS_PATIENT} AND {IS_ADMITTED}").select(
        "visit_id",
        "patient_id",
        "admitted_date",
        "discharge_date",
        "stay_days",
        "diagnosis_id",
        "service_type",
        "emergency_visit",
    )
    histories = accumulate(
        admissions,
        keys=["patient_id"],
        order=["admitted_date", "visit_id"],
        outputs={
            "admission_no": position(),
            "first_admission": running_min("admitted_date"),
            "last_admission": lag_value("admitted_date"),
        },
    )
    with_age = with_attributes(warehouse, histories, "age", counted=admissions)
    return materialize(with_age, "admissions")
