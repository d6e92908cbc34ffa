"""Validate visits and split them into a clean reporting table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.functions.measures import DERIVED_COLUMNS
from wardlight.operators.ordered import accumulate, position
from wardlight.operators.skew import key_hash, lookup
from wardlight.plans.quality import ALLOWED_CODES, VISIT_RULES
from wardlight.schema import DIMENSIONS, VISITS, Table, get_referencing_table
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize, release
from wardlight.sources.targets import open_target
from wardlight.sources.versions import VersionedFolder
from wardlight.sources.warehouse import Warehouse

VALID_TABLE = "vetted_visits"
QUARANTINE_TABLE = "quarantined_visits"
_COST = DERIVED_COLUMNS["visit_cost"]
_REFERENCED_DIMENSIONS = [
    dimension for dimension in DIMENSIONS if get_referencing_table(dimension) is VISITS
]


def vet_visits(
    spark: SparkSession, warehouse_dir: PathLike, target: PathLike | None = None
) -> DataFrame:
    """Publish valid visits, quarantine the rest, and return each visit's ``outcome``.

    Codes that differ from an allowed value only in ASCII case or surrounding spaces are normalised
    first. Each visit then gets the first matching outcome: ``repeat`` (a duplicate of an earlier
    visit), ``unknown_reference``, ``broken_rule`` or ``accepted``. ``vetted_visits`` and
    ``quarantined_visits`` replace the previous run's output atomically, and only if their combined
    row count and billing total reconcile with the warehouse.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    output = VersionedFolder(spark, open_target(spark, target, "vetting"))
    classified = materialize(_judged(warehouse), "judged-visits")
    with output.publishing() as version:
        accepted = classified.filter("outcome = 'accepted'").drop("outcome")
        accepted.write.parquet(version.path(VALID_TABLE))
        classified.filter("outcome != 'accepted'").write.parquet(
            version.path(QUARANTINE_TABLE)
        )
        valid = version.read(VALID_TABLE, accepted.schema).withColumn(
            "outcome", F.lit("accepted")
        )
        written = valid.unionByName(version.read(QUARANTINE_TABLE, classified.schema))
        _reconcile(written, warehouse.table(VISITS))
    release(classified)
    return written.selectExpr(
        "visit_id", "outcome", *ALLOWED_CODES, "was_mended", f"{_COST} AS visit_cost"
    )


def _judged(warehouse: Warehouse) -> DataFrame:
    visits = warehouse.table(VISITS)
    code_exprs = {column: _normalise_code(column) for column in ALLOWED_CODES}
    was_normalised = " OR ".join(
        f"NOT {column} <=> {expr}" for column, expr in code_exprs.items()
    )
    normalised = visits.withColumn("was_mended", F.expr(was_normalised)).withColumns(
        {column: F.expr(expr) for column, expr in code_exprs.items()}
    )
    annotated = accumulate(
        normalised.withColumn("fingerprint", F.expr(key_hash(VISITS.attributes))),
        keys=["fingerprint", *VISITS.attributes],
        order=["visit_id"],
        outputs={"copy_no": position()},
    )
    for dimension in _REFERENCED_DIMENSIONS:
        orphans = _find_orphan_ids(warehouse, dimension)
        annotated = lookup(
            annotated, orphans, [dimension.key], row_id="visit_id", counted=visits
        )
    outcome = f"""CASE
        WHEN copy_no > 1 THEN 'repeat'
        WHEN {" OR ".join(f"unknown_{table.key}" for table in _REFERENCED_DIMENSIONS)} THEN 'unknown_reference'
        WHEN {" OR ".join(f"({expr})" for expr in VISIT_RULES.values())} THEN 'broken_rule'
        ELSE 'accepted'
    END"""
    return annotated.selectExpr(*VISITS.columns, "was_mended", f"{outcome} AS outcome")


def _normalise_code(column: str) -> str:
    allowed = ALLOWED_CODES[column]
    when_clauses = " ".join(
        rf"WHEN {column} RLIKE r'(?i)^ *{code} *\z' THEN '{code}'" for code in allowed
    )
    return f"CASE WHEN {column} IN {allowed} THEN {column} {when_clauses} ELSE {column} END"


def _find_orphan_ids(warehouse: Warehouse, dimension: Table) -> DataFrame:
    """Return the foreign key values in visits that have no match in the dimension.

    Orphan ids are far fewer than valid ids, so checking visits against them rarely needs a shuffle.
    """
    key = dimension.key
    referenced_ids = warehouse.table(VISITS).select(key).distinct()
    orphans = referenced_ids.join(warehouse.table(dimension), key, "anti")
    return materialize(orphans.withColumn(f"unknown_{key}", F.lit(True)), "unknown-ids")


def _reconcile(written: DataFrame, visits: DataFrame) -> None:
    total_exprs = "count(*)", f"sum({_COST})"
    actual, expected = (df.selectExpr(*total_exprs).first() for df in (written, visits))
    if actual != expected:
        raise RuntimeError(
            f"Stored visits and billing are {tuple(actual)}, not {tuple(expected)}"
        )
