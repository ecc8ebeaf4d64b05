"""Track the deliveries a warehouse has processed, so that jobs read only new ones."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.schemas import BIGINT, TEXT, schema
from tallyhouse.session import create_local_df
from tallyhouse.sources.inbox import Delivery
from tallyhouse.sources.table import Table

INGESTED, WITHDRAWN = "ingested", "withdrawn"

# ``run`` orders the entries, and ``products_version`` is the version of the product table before that run.
LOG_COLUMNS = schema(
    feed=TEXT,
    file_name=TEXT,
    modified_ms=BIGINT,
    outcome=TEXT,
    run=BIGINT,
    products_version=BIGINT,
)
DELIVERY_KEY = ["feed", "file_name", "modified_ms"]


@dataclass(frozen=True)
class IngestLog:
    """A log of deliveries keyed by feed, file name and modification time, so a redelivered file counts as new."""

    table: Table

    def unrecorded(
        self, feed: str, deliveries: Sequence[Delivery], outcome: str | None = None
    ) -> list[Delivery]:
        """Return the deliveries that have no log entry, or no entry with ``outcome`` if it is given."""
        if not deliveries or not self.table.exists():
            return list(deliveries)
        log_df = self.table.read()
        log_df = log_df.filter(log_df["outcome"] == outcome) if outcome else log_df
        unrecorded_df = self._keys(feed, deliveries).join(
            log_df, DELIVERY_KEY, "left_anti"
        )
        unrecorded_names = {row.file_name for row in unrecorded_df.collect()}
        return [
            delivery for delivery in deliveries if delivery.name in unrecorded_names
        ]

    def record(
        self,
        feed: str,
        deliveries: Sequence[Delivery],
        outcome: str,
        products_version: int,
    ) -> None:
        if deliveries:
            run_metadata = (outcome, self.table.version() + 1, products_version)
            entries = [
                (feed, delivery.name, delivery.modified_ms, *run_metadata)
                for delivery in deliveries
            ]
            self.table.append(
                create_local_df(self.table.spark, entries, LOG_COLUMNS).coalesce(1)
            )

    def _keys(self, feed: str, deliveries: Sequence[Delivery]) -> DataFrame:
        keys = [(feed, delivery.name, delivery.modified_ms) for delivery in deliveries]
        return create_local_df(self.table.spark, keys, LOG_COLUMNS[: len(DELIVERY_KEY)])
