"""Record linkage for detecting possible duplicate patient registrations."""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlight.operators.edits import links_within_two_edits
from wardlight.operators.frames import aggregate
from wardlight.operators.graphs import connected_components
from wardlight.operators.skew import lookup
from wardlight.schema import CITIES, PATIENTS
from wardlight.sources.folders import PathLike
from wardlight.sources.scratch import materialize, release
from wardlight.sources.warehouse import Warehouse

# Up to this many long names per block, pairwise comparison is cheaper than generating variants.
MAX_COMPARED_NAMES = 500

_MATCH_KEYS = ["name", "region", "age"]


def link_patient_records(spark: SparkSession, warehouse_dir: PathLike) -> DataFrame:
    """Group possible duplicates, returning each record's group ID (lowest patient ID) and size.

    Two records match if they have the same region, ages at most a year apart, and names within edit
    distance 2, ignoring case, accents and non-letters. Groups are the connected components of the
    match graph. A record with a missing name, age or region forms a singleton group.

    Records are first deduplicated on the match keys, then blocked by region and overlapping two-year
    age bracket. ``links_within_two_edits`` links records within each block. Every matching pair
    shares a block, so no matches are missed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    patients = warehouse.table(PATIENTS)
    cities = warehouse.table(CITIES).drop("city")
    records = materialize(
        lookup(patients, cities, ["city_id"], row_id="patient_id").select(
            "patient_id",
            _normalise_name(F.col("patient_name")).alias("name"),
            "region",
            "age",
        ),
        "records",
    )
    complete_records = records.filter(
        "name != '' AND region IS NOT NULL AND age IS NOT NULL"
    )
    unique_records = materialize(
        aggregate(complete_records, _MATCH_KEYS, {"node": "min(patient_id)"}), "people"
    )
    components = materialize(
        unique_records.join(_find_match_components(unique_records), "node"), "groups"
    )
    assignments = materialize(
        lookup(records, components, _MATCH_KEYS, row_id="patient_id").selectExpr(
            "patient_id", "nvl(component, patient_id) AS group_id"
        ),
        "grouped",
    )
    release(records, unique_records, components)
    group_sizes = aggregate(assignments, ["group_id"], {"members": "count(*)"}).filter(
        "members > 1"
    )
    assignments_with_size = lookup(
        assignments,
        materialize(group_sizes, "sizes"),
        ["group_id"],
        row_id="patient_id",
    )
    return assignments_with_size.selectExpr(
        "patient_id", "group_id", "nvl(members, 1) AS group_size"
    )


def _find_match_components(unique_records: DataFrame) -> DataFrame:
    """Return the connected ``component`` of each ``node`` (one per deduplicated record)."""
    blocked_records = unique_records.selectExpr(
        "*", "explode(array(age, age + 1L)) AS bracket"
    )
    edges = links_within_two_edits(
        blocked_records, ["region", "bracket"], MAX_COMPARED_NAMES
    )
    components = connected_components(unique_records.select("node"), edges)
    release(edges)
    return components


def _normalise_name(name: Column) -> Column:
    """Lowercase a name and strip accents and non-letters.

    Uses a Python UDF because Spark has no built-in function for Unicode decomposition.
    """

    @F.arrow_udf("string")
    def normalise_batch(names: pa.Array) -> pa.Array:
        encoded = names.dictionary_encode()
        decoded = (
            name.decode(errors="replace") for name in encoded.dictionary.to_pylist()
        )
        decomposed = (unicodedata.normalize("NFD", name).lower() for name in decoded)
        normalised = ["".join(filter(str.isalpha, name)) for name in decomposed]
        return pa.array(normalised, pa.string()).take(encoded.indices)

    return normalise_batch(name.cast("binary"))
