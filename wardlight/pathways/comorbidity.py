"""Co-occurrence of diagnoses in the same patients."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.measures import HAS_PATIENT
from wardlight.operators.frames import aggregate
from wardlight.operators.matrices import sparse_product
from wardlight.operators.skew import lookup
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize
from wardlight.sources.warehouse import Warehouse

# A patient with more distinct diagnoses than this is *wide*. Their diagnoses are split into blocks
# of about this size.
BLOCK_CODES = 128


def diagnosis_pairs(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Return diagnosis pairs shared by at least two patients, with exact counts and lift.

    A lift of 3 means the diagnoses co-occur three times as often as expected by chance.

    The counts come from a sparse matrix product, which is quadratic in the diagnoses per patient.
    A pair needs two patients, so it is still found if each diagnosis excludes its widest patient
    (the ``spared`` column). A join adds that patient back, which keeps the cost linear for a
    shared record with thousands of codes.
    """
    visits = Warehouse(spark, warehouse_dir).visits.filter(
        f"{HAS_PATIENT} AND diagnosis_id IS NOT NULL"
    )
    patient_diagnoses = materialize(
        visits.select("patient_id", "diagnosis_id").distinct(), "diagnoses-held"
    )
    observation = Observation()
    diagnosis_counts = aggregate(
        patient_diagnoses, ["patient_id"], {"width": "count(*)"}
    )
    wide_patients = materialize(
        diagnosis_counts.observe(observation, F.count("*").alias("patients")).filter(
            f"width > {BLOCK_CODES}"
        ),
        "wide-patients",
    )
    entries = lookup(
        patient_diagnoses, wide_patients, ["patient_id"], row_id="diagnosis_id"
    )
    widest_patient = "max_by(patient_id, width)"
    diagnosis_stats = aggregate(
        entries, ["diagnosis_id"], {"patients": "count(*)", "spared": widest_patient}
    )
    shared_diagnoses = materialize(diagnosis_stats.filter("patients > 1"), "diagnoses")
    entries = lookup(
        entries,
        shared_diagnoses,
        ["diagnosis_id"],
        "patient_id",
        counted=patient_diagnoses,
    )
    pair_counts = materialize(
        sparse_product(_build_tiles(entries), above_diagonal=True), "co-occurrence"
    )

    wide_patient_diagnoses = patient_diagnoses.join(
        wide_patients, "patient_id", "semi"
    ).toDF("spared", "diagnosis_b")
    return (
        pair_counts.toDF("diagnosis_a", "diagnosis_b", "others")
        .join(
            shared_diagnoses.toDF("diagnosis_a", "patients_a", "spared"), "diagnosis_a"
        )
        .join(
            wide_patient_diagnoses.withColumn("itself", F.lit(1)),
            ["spared", "diagnosis_b"],
            "left",
        )
        .withColumn("shared_patients", F.expr("bigint(others) + nvl(itself, 0)"))
        .filter("shared_patients > 1")
        .join(
            shared_diagnoses.drop("spared").toDF("diagnosis_b", "patients_b"),
            "diagnosis_b",
        )
        .selectExpr(
            "diagnosis_a",
            "diagnosis_b",
            "patients_a",
            "patients_b",
            "shared_patients",
            f"{observation.get['patients']}D * shared_patients / patients_a / patients_b AS lift",
        )
    )


def _build_tiles(entries: DataFrame) -> DataFrame:
    """Build tiles for the matrix product by cross-joining each patient's diagnosis blocks.

    ``leads`` omits the diagnoses that exclude this patient, while ``items`` includes them.
    """
    blocks = aggregate(
        entries.filter("patients > 1").selectExpr(
            "*", f"pmod(hash(diagnosis_id), ceil(width / {BLOCK_CODES})) AS block"
        ),
        ["patient_id", "block"],
        {
            "leads": "collect_list(diagnosis_id) FILTER (WHERE NOT patient_id <=> spared)",
            "items": "collect_list(diagnosis_id)",
        },
    )
    split_blocks = blocks.filter("block IS NOT NULL")
    block_pairs = (
        split_blocks.filter("size(leads) > 0")
        .drop("items")
        .join(split_blocks.drop("leads"), "patient_id")
    )
    unsplit_blocks = blocks.filter("block IS NULL AND size(items) > 1").select(
        "leads", "items"
    )
    return unsplit_blocks.union(
        block_pairs.select("leads", "items").hint("rebalance")
    ).selectExpr(
        "*",
        "array_repeat(1D, size(leads)) AS factors",
        "array_repeat(1D, size(items)) AS weights",
    )
