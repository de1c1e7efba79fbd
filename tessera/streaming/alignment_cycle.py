"""The daily alignment cycle: waiting owner changes, request sheets, and the owner changes they cause.

Three jobs run one after another over the same folders:

1. the owner queue is drained into a new location snapshot;
2. the alignment batch runs once over all waiting request sheets, on that
   snapshot, and puts its owner changes into the queue folder;
3. the queue is drained again, so a request wins over a waiting file.

Each finished job adds a row to ``<work>/finished_steps``.  A cycle that was
stopped goes on with its first unfinished job, and that job's own checkpoint
keeps it from taking a file twice.  The next cycle continues from the tables
that the last one wrote.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import Tables
from tessera.streaming.files import read_if_written
from tessera.streaming.owner_queue import drain_owner_queue, location_snapshots
from tessera.streaming.request_inbox import ingest_request_files

WAITING_CHANGES, REQUESTS, CAUSED_CHANGES = STEPS = ("waiting owner changes", "request sheets", "caused owner changes")


@dataclass(frozen=True)
class AlignmentCycle:
    """Folders of the cycle.  ``tables`` holds the tables that the first cycle starts from.

    Taken files are moved to ``archive`` if it is given.
    """

    spark: SparkSession
    tables: str
    requests: str
    queue: str
    work: str
    archive: str | None = None

    def _under(self, *names: str) -> str:
        return "/".join([self.work.rstrip("/"), *names])

    def _archive(self, name: str) -> str | None:
        return self.archive and f"{self.archive.rstrip('/')}/{name}"

    def finished(self) -> int:
        """Number of jobs finished so far, over all cycles."""
        steps = read_if_written(self.spark, self._under("finished_steps"))
        return 0 if steps is None else steps.count()

    def locations(self) -> DataFrame:
        """The locations as the last finished job left them."""
        return location_snapshots(self.spark, Tables(self.spark, self.tables).acct_location, self._under("locations")).latest()

    def run_step(self, step: str) -> None:
        if step == REQUESTS:
            ingest_request_files(self.spark, self.requests, self.tables, self._under("requests"), self.queue,
                                 self._under("checkpoints", "requests"), self._archive("requests"), locations=self.locations())
        else:
            start = Tables(self.spark, self.tables)
            drain_owner_queue(self.spark, self.queue, start.acct_location, start.crm_user, self._under("locations"),
                              self._under("checkpoints", "queue"), self._archive("queue"))

    def run(self) -> DataFrame:
        """Finishes the cycle, or the one that was stopped, and returns the locations."""
        for number in range(self.finished() % len(STEPS), len(STEPS)):
            self.run_step(STEPS[number])
            (self.spark.range(1).select(F.lit(STEPS[number]).alias("step"), F.current_timestamp().alias("finished_at"))
             .coalesce(1).write.mode("append").parquet(self._under("finished_steps")))
        return self.locations()
