"""Base class for streaming jobs: output location, checkpointing and triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from crewtally.policy import DEFAULT_POLICY, Policy
from crewtally.sources.inputs import Sources
from crewtally.sources.table import Table

# Split a large backlog into several micro-batches so that a restart does not lose all progress.
DEFAULT_READ_OPTIONS = {"maxBytesPerTrigger": 256 * 2**30}


class StreamJob(ABC):
    """A streaming job that maintains the table ``<warehouse>/<name>/current``.

    The checkpoint and any state tables are stored alongside it and must be kept together. On
    restart, Spark replays the unfinished batch with the same ID, so :meth:`apply` must be
    idempotent. If given, ``read_options`` replace ``DEFAULT_READ_OPTIONS`` for the source reader.
    """

    name: str
    partition_by: str
    columns: tuple[str, ...]

    def __init__(
        self,
        sources: Sources,
        warehouse: str,
        policy: Policy = DEFAULT_POLICY,
        **read_options: str | int,
    ):
        self.sources = sources
        self.policy = policy
        self.folder = f"{warehouse}/{self.name}"
        self.current = self.table("current", self.partition_by)
        self._read_options = read_options or DEFAULT_READ_OPTIONS

    @abstractmethod
    def arrivals(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to :meth:`apply`."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``'1 minute'``, or ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.arrivals()
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self.apply)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run and return :meth:`result`."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def result(self) -> DataFrame:
        return self.current.read().selectExpr(*self.columns)

    def stream(self, source: str) -> DataFrame:
        return self.sources.stream(source, **self._read_options)

    def table(self, name: str, partition_by: str) -> Table:
        return Table(self.sources.spark, self.folder, name, partition_by)
