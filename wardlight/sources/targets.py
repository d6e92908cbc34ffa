"""Job output folders. Each is owned by one job, so no job can overwrite another's tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardlight.sources.folders import Location, PathLike
from wardlight.sources.scratch import new_scratch_path

OWNER_MARKER = "_OWNER-"


def open_target(spark: SparkSession, target: PathLike | None, job: str) -> Location:
    """Mark ``target`` as owned by ``job``. Without a target, use a temporary scratch folder."""
    folder = Location(spark, target or new_scratch_path(spark, job))
    for marker in folder.children(f"{OWNER_MARKER}*"):
        owner = marker.name.removeprefix(OWNER_MARKER)
        if owner != job:
            raise FileExistsError(
                f"{folder.path} is the target of {owner}, not of {job}"
            )
    (folder / f"{OWNER_MARKER}{job}").touch()
    return folder


def is_target_of(folder: Location, job: str) -> bool:
    return (folder / f"{OWNER_MARKER}{job}").exists()
