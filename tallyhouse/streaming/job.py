"""Base classes for streaming jobs, with checkpointing and exactly-once table writes per micro-batch."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallyhouse import files
from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.session import create_local_df
from tallyhouse.sources.table import Table


class StreamJob(ABC):
    """A job that stores its checkpoint and tables in ``folder``. A new instance on the same folder resumes it.

    Jobs do not use watermarks, because movements can arrive months late and must still be counted. A table
    passed as a DataFrame is a static snapshot, so restart the job to pick up a new catalogue.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation whose output is passed to ``apply``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, step: str) -> None:
        """Write one micro-batch. It may be retried on restart, so use ``Table.at(step)`` for idempotency."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if omitted."""
        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        checkpoint_path = files.join(self.folder, "checkpoint")
        return (
            writer.option("checkpointLocation", checkpoint_path)
            .foreachBatch(self._run_step)
            .start()
        )

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process everything that has arrived since the last run, stop, and return the result."""
        self.start(*streams).awaitTermination()
        return self.result()

    def table(self, name: str, schema_ddl: str, part: str | None = None) -> Table:
        return Table(
            self.spark,
            files.join(self.folder, name),
            StructType.fromDDL(schema_ddl),
            part=part,
        )

    def _run_step(self, batch_df: DataFrame, epoch_id: int) -> None:
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(self.spark):
            # Materialize once and read back in the job's own session, where adaptive query execution is not disabled.
            self.apply(materialize(batch_df, self.spark), f"{query_id[:8]}.{epoch_id}")


class OutOfOrderError(RuntimeError):
    """Raised when a micro-batch contains rows that precede or overlap an already committed micro-batch."""


class OrderedStreamJob(StreamJob):
    """A job that requires ordered input. An out-of-order micro-batch fails the job without being written."""

    # Whether rows with the same ordering key may span multiple micro-batches.
    turns_can_be_split = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._progress = self.table("progress", "turn array<bigint>")

    @abstractmethod
    def turn(self) -> list[Column]:
        """Return the ordering key: integer-valued columns that define the required arrival order."""

    @abstractmethod
    def apply_in_order(self, batch_df: DataFrame, step: str) -> None:
        """Write a micro-batch that has passed the ordering check in ``apply``."""

    def apply(self, batch_df: DataFrame, step: str) -> None:
        progress = self._progress.at(step)
        order_key = array(*[column.cast("bigint") for column in self.turn()])
        min_key, max_key = batch_df.agg(F.min(order_key), F.max(order_key)).first()
        if min_key is None:
            return
        committed = progress.read().first()
        if committed and (
            min_key < committed.turn
            or min_key == committed.turn
            and not self.turns_can_be_split
        ):
            raise OutOfOrderError(
                f"rows of delivery {min_key[0]} came after delivery {committed.turn[0]} had been stored"
            )
        self.apply_in_order(batch_df, step)
        progress.replace(create_local_df(self.spark, [(max_key,)], progress.schema))


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``existing_df`` upserted with ``updates_df``: rows matching on ``keys`` are replaced, others inserted."""
    return (
        existing_df.join(updates_df, list(keys), "left_anti")
        .select(updates_df.columns)
        .union(updates_df)
    )
