"""Directory layout of the storage root.

    generation-000001/
        bronze/  silver/  gold/   each with its tables, rejected rows and checkpoints
        schemas/                  the inferred schema of each landing dataset
        runs/                     one marker file per completed run

A full refresh writes a new generation and leaves the previous one untouched, so readers still see a
complete set of tables until the rebuild has finished.
"""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from kerbside.storage.folder import Folder
from kerbside.storage.tables import Store

BACKFILL_TABLE = "bulk_rides"
TOPIC_TABLE = "rides_raw"
STAGING_TABLE = "stg_rides"
WIDE_TABLE = "silver_obt"

_GENERATION_PREFIX = "generation-"


class Lake:
    """One generation of the bronze, silver and gold layers."""

    def __init__(self, spark: SparkSession, root: str, generation: int):
        path = f"{root}/{_GENERATION_PREFIX}{generation:06d}"
        self.bronze = Store(spark, f"{path}/bronze")
        self.silver = Store(spark, f"{path}/silver")
        self.gold = Store(spark, f"{path}/gold")
        self.schema_dir = f"{path}/schemas"
        self._runs = Folder(spark, f"{path}/runs")

    @classmethod
    def for_writing(cls, spark: SparkSession, root: str, fresh: bool = False) -> "Lake":
        """Open the latest generation, even if incomplete. Start a new one if `fresh` is set or none exists."""
        latest = max(_list_generations(spark, root), default=0)
        return cls(spark, root, latest + 1 if fresh or not latest else latest)

    @classmethod
    def for_reading(cls, spark: SparkSession, root: str) -> "Lake | None":
        """Open the latest generation with a completed run, or return None if there is none."""
        lakes = (
            cls(spark, root, generation)
            for generation in reversed(_list_generations(spark, root))
        )
        return next((lake for lake in lakes if lake.run_number > 1), None)

    @property
    def run_number(self) -> int:
        """The current run number, starting at 1. A failed run resumes with the same number."""
        return len(self._runs.names()) + 1

    def finish_run(self) -> None:
        """Write a marker file recording that all three layers are up to date."""
        self._runs.write_text(
            f"{self.run_number:06d}", f"{datetime.now(UTC).isoformat()}\n"
        )


def _list_generations(spark: SparkSession, root: str) -> list[int]:
    return [
        int(name.removeprefix(_GENERATION_PREFIX))
        for name in Folder(spark, root).names(_GENERATION_PREFIX)
    ]
