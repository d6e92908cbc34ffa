"""Pseudonymised, k-anonymous visit extracts for external analysts."""

from __future__ import annotations

import hashlib
import logging
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.bands import AGE_GROUPS
from wardlight.operators.frames import aggregate
from wardlight.operators.skew import lookup
from wardlight.schema import CITIES, PATIENTS
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize, materialize_and_measure, release
from wardlight.sources.targets import open_target
from wardlight.sources.versions import VersionedFolder
from wardlight.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

EXTRACT_TABLE = "research_extract"
QUASI_IDENTIFIERS = ["age_group", "gender", "race", "region", "city"]
# Each successive detail level suppresses one more of these columns.
SUPPRESSION_ORDER = ["city", "race", "region"]
VISIT_COLUMNS = [
    "visit_year",
    "department_id",
    "diagnosis_id",
    "service_type",
    "visit_cost",
]
_SHA256_BLOCK_SIZE = 64


def research_extract(
    spark: SparkSession,
    warehouse_dir: PathLike,
    target: PathLike | None = None,
    secret: str | None = None,
    min_group: int = 5,
) -> DataFrame:
    """Publish visits whose quasi-identifiers are shared by at least ``min_group`` patients.

    For smaller groups, city, race and region are suppressed in that order, regrouping the remaining
    patients after each step; ``detail_level`` is the number of suppressed columns. Patients still
    below the threshold are excluded, as are visits without a known patient, and the excluded patient
    and visit counts are logged. The same ``secret`` produces the same pseudonyms in every run. If it
    is omitted, a random secret is used and discarded, so the extract cannot be linked to any other.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    output = VersionedFolder(spark, open_target(spark, target, "research-extract"))
    visit_patient_ids = warehouse.visits.select("patient_id").distinct()
    patients = warehouse.table(PATIENTS)
    demographics, patient_count = materialize_and_measure(
        lookup(patients, warehouse.table(CITIES), ["city_id"], row_id="patient_id")
        .join(visit_patient_ids, "patient_id", "semi")
        .withColumn("age_group", F.expr(AGE_GROUPS.label("age")))
        .select("patient_id", *QUASI_IDENTIFIERS),
        "described",
        "count(*)",
    )
    detail_levels = materialize(
        _assign_detail_levels(demographics, min_group), "detail-levels"
    )
    masked_columns = {
        name: F.expr(f"IF(detail_level <= {level}, {name}, NULL)")
        for level, name in enumerate(SUPPRESSION_ORDER)
    }
    included_patients, included_patient_count = materialize_and_measure(
        lookup(
            demographics,
            detail_levels,
            QUASI_IDENTIFIERS,
            row_id="patient_id",
            match_nulls=True,
        )
        .filter("detail_level IS NOT NULL")
        .withColumns(
            {**masked_columns, "pseudonym": pseudonym(secret or secrets.token_hex())}
        ),
        "released",
        "count(*)",
    )
    extract = (
        lookup(warehouse.visits, included_patients, ["patient_id"], row_id="visit_id")
        .filter("pseudonym IS NOT NULL")
        .select("pseudonym", "detail_level", *QUASI_IDENTIFIERS, *VISIT_COLUMNS)
        # Re-sort so the join's output order does not leak the ordering of patient IDs.
        .sortWithinPartitions("pseudonym")
    )
    published_extract = output.publish({EXTRACT_TABLE: extract}).read(
        EXTRACT_TABLE, extract.schema
    )
    release(demographics, detail_levels, included_patients)
    excluded_visit_count = warehouse.visits.count() - published_extract.count()
    log.info(
        "Left out %d patients and %d visits",
        patient_count - included_patient_count,
        excluded_visit_count,
    )
    return published_extract


def _assign_detail_levels(demographics: DataFrame, min_group: int) -> DataFrame:
    """Assign a ``detail_level`` per quasi-identifier group. Windows run on groups, not patients."""
    groups = aggregate(
        demographics,
        QUASI_IDENTIFIERS,
        {"patients": "count(*)", "detail_level": "int(NULL)"},
    )
    for level in range(len(SUPPRESSION_ORDER) + 1):
        partition_keys = ", ".join(
            name for name in QUASI_IDENTIFIERS if name not in SUPPRESSION_ORDER[:level]
        )
        unassigned_count_expr = f"sum(IF(detail_level IS NULL, patients, 0)) OVER (PARTITION BY {partition_keys})"
        level_expr = f"coalesce(detail_level, IF({unassigned_count_expr} >= {min_group}, {level}, NULL))"
        groups = groups.withColumn("detail_level", F.expr(level_expr))
    return groups.drop("patients")


def pseudonym(secret: str) -> Column:
    """Return the hex HMAC-SHA-256 of ``patient_id`` cast to a string.

    The key is embedded in the query plan, so restrict access to Spark's logs.
    """
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_SIZE else key
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key.ljust(_SHA256_BLOCK_SIZE, b"\0")))
        for pad in (0x36, 0x5C)
    )
    message = F.col("patient_id").cast("string").cast("binary")
    return F.sha2(
        F.concat(outer_key, F.unhex(F.sha2(F.concat(inner_key, message), 256))), 256
    )
