"""Replay stored deliveries through a stream in arrival order, for backfills and testing."""

from collections.abc import Iterable
from itertools import batched
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from nightledger.session import run_concurrently
from nightledger.storage.folders import Folder
from nightledger.storage.scratch import parquet_writer
from nightledger.streaming.job import StreamJob

DEFAULT_WAVES = 3


class Replay:
    """Exposes a table as a file `stream`, to which `replay` delivers rows by `file_date`.

    `folder` stores the rows already delivered. A later replay adds only the missing rows, even for earlier dates.
    """

    def __init__(self, df: DataFrame, folder: str):
        self._rows = df
        self._folder = Folder(df.sparkSession, folder)
        self._held = f"held-{uuid4().hex}"
        self._folder.make("arrived")
        self.stream = self._arrived(df.sparkSession.readStream)

    def hold_new_rows(self) -> set[str]:
        """Stage undelivered rows outside the stream's input directory and return their dates."""
        pending_df = self._rows
        if self._folder.names("arrived"):
            pending_df = pending_df.exceptAll(
                self._arrived(pending_df.sparkSession.read)
            )
        dated_df = pending_df.selectExpr("*", "string(file_date) as day")
        parquet_writer(dated_df).partitionBy("day").save(
            f"{self._folder.uri}/{self._held}"
        )
        return self._held_days()

    def let_arrive(self, days: Iterable[str]) -> None:
        for day in sorted(self._held_days().intersection(days)):
            self._folder.move(f"{self._held}/day={day}", f"arrived/{day}-{uuid4().hex}")

    def _arrived(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.schema(self._rows.schema).option("recursiveFileLookup", "true")
        return reader.parquet(f"{self._folder.uri}/arrived")

    def _held_days(self) -> set[str]:
        return {
            name.removeprefix("day=")
            for name in self._folder.names(self._held)
            if name.startswith("day=")
        }


def replay(job: StreamJob, *sources: Replay, waves: int = DEFAULT_WAVES) -> None:
    """Deliver pending rows in date order, in at most `waves` groups, restarting the job for each group."""
    days = sorted(
        set().union(
            *run_concurrently(
                job.warehouse.spark, *(source.hold_new_rows for source in sources)
            )
        )
    )
    # Run the job once even without new rows, in case an earlier replay stopped before processing all its input.
    for wave_days in batched(days, ceil(len(days) / waves)) if days else [()]:
        for source in sources:
            source.let_arrive(wave_days)
        job.catch_up()
