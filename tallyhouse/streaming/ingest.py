"""Stream both inboxes into the warehouse, ingesting each delivery once and replaying orphans as products arrive."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from tallyhouse import files
from tallyhouse.analytics.stock import with_status
from tallyhouse.contracts import CATALOGUE, MOVEMENT_V1, Registry
from tallyhouse.functions.times import utc_now
from tallyhouse.operators import routing
from tallyhouse.operators.bloom import screened_keys
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.keyed import first_per_new_key
from tallyhouse.operators.queue import flag_replayable, mark_replayed, new_entries
from tallyhouse.operators.validation import (
    select_rejected,
    validate_rows,
    compact_validated_rows,
    select_valid,
)
from tallyhouse.plans.catalogue import ingest_catalogue, store_products
from tallyhouse.plans.movements import ingest_movements, report_rejections
from tallyhouse.plans.replay import replay_rejected
from tallyhouse.plans.report import ledger_totals, report_inventory
from tallyhouse.schemas import ARRIVAL_ORDER, MOVEMENT_COLUMNS
from tallyhouse.scratch import materialize
from tallyhouse.session import run_concurrently
from tallyhouse.sources.inbox import Delivery, Inbox, merge_listings
from tallyhouse.sources.ingest_log import INGESTED, WITHDRAWN
from tallyhouse.sources.reports import write_rejects
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import (
    Warehouse,
    insert,
    get_pending_partitions,
    with_lineage,
)
from tallyhouse.streaming.job import StreamJob

log = logging.getLogger(__name__)

# Sentinel ``batch_id`` for products stored before the current micro-batch.
_ALREADY_KNOWN = -(2**63)


class IncrementalIngest(StreamJob):
    """Ingest deliveries as if processed sequentially, with a replay after each catalogue delivery.

    Each micro-batch is processed as a whole. Ordering only affects the first delivery in which each SKU
    appears, which determines which movements were orphans and when each queued movement was released.
    A backlog of any size therefore needs one scan of the ledger's IDs rather than one per delivery.
    """

    def __init__(
        self,
        catalogue: Inbox,
        movements: Inbox,
        warehouse: Warehouse,
        registry: Registry = CATALOGUE,
        run_time: datetime | None = None,
    ) -> None:
        super().__init__(warehouse.spark, files.join(warehouse.root, "ingest"))
        if catalogue.numbered != movements.numbered:
            raise ValueError(
                "deliveries can be ordered only if both inboxes are numbered, or neither"
            )
        self.catalogue = catalogue
        self.movements = movements
        self.warehouse = warehouse
        self.registry, self.run_time = registry, run_time
        self._inboxes = {"catalogue": catalogue, "movements": movements}
        self._steps = 0

    def prepare(self) -> DataFrame:
        """Stream delivery names rather than rows, because each file must be parsed with its own header."""
        streams = [
            inbox.arrivals().withColumn("feed", lit(feed))
            for feed, inbox in self._inboxes.items()
        ]
        return DataFrame.union(*streams)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        for delivery in (
            [*self._hidden("catalogue"), *self._hidden("movements")] if every else []
        ):
            log.error(
                "a stream cannot see %s; rename it, or take it in with an ingest job",
                delivery.path,
            )
        return super().start(*streams, every=every)

    def apply(self, batch_df: DataFrame, step: str) -> None:
        run_time = self.run_time or utc_now()
        warehouse = self.warehouse
        arrivals = batch_df.distinct().collect()
        listings = [
            warehouse.log.unrecorded(
                feed,
                inbox.named(row.delivery for row in arrivals if row.feed == feed),
                WITHDRAWN,
            )
            for feed, inbox in self._inboxes.items()
        ]
        catalogue, movements = merge_listings(*listings)
        products_version = warehouse.products.version() - (
            step in warehouse.products.steps()
        )

        validated_df = materialize(
            compact_validated_rows(
                validate_rows(
                    self.catalogue.read(catalogue, self.registry), self.registry
                )
            )
        )
        known_skus_df = _get_first_batch_per_sku(
            warehouse.products.at(step).read(), select_valid(validated_df)
        )
        routed_df = materialize(
            compact_validated_rows(
                _route(self.movements.read(movements, MOVEMENT_V1), known_skus_df)
            )
        )

        def write_catalogue() -> None:
            if catalogue:
                write_rejects(
                    select_rejected(validated_df),
                    catalogue,
                    warehouse.rejected_folder("catalogue"),
                )
                store_products(
                    warehouse.products.at(step),
                    select_valid(validated_df),
                    self.registry,
                    run_time,
                )
                warehouse.export_snapshot()

        run_concurrently(
            self.spark,
            write_catalogue,
            lambda: self._store_movements(routed_df, known_skus_df, step, run_time),
            lambda: report_rejections(routed_df, movements, warehouse, run_time),
        )
        report_inventory(warehouse, run_time)
        for feed, deliveries in zip(self._inboxes, (catalogue, movements)):
            warehouse.log.record(feed, deliveries, INGESTED, products_version)
        self._steps += 1

    def drain(self) -> DataFrame:
        """Process all pending deliveries in both inboxes and stop. If there are none, only replay and report.

        Hidden files, which Spark's file stream source skips, are ingested last.
        """
        steps_before = self._steps
        self.start().awaitTermination()
        catalogue, movements = map(self._hidden, self._inboxes)
        if catalogue:
            ingest_catalogue(
                self.catalogue, self.warehouse, catalogue, self.registry, self.run_time
            )
        ingest_movements(
            self.movements, self.warehouse, movements, run_time=self.run_time
        )
        if catalogue or movements or self._steps == steps_before:
            replay_rejected(self.warehouse, self.run_time)
            report_inventory(self.warehouse, self.run_time)
        return self.result()

    def result(self) -> DataFrame:
        """Return the inventory report rows, with each product's movement count."""
        stock_df = ledger_totals(self.warehouse).withColumnRenamed(
            "quantity", "current_stock"
        )
        return with_status(stock_df, self.warehouse.products.read())

    def _hidden(self, feed: str) -> list[Delivery]:
        hidden = [
            delivery
            for delivery in self._inboxes[feed].deliveries()
            if delivery.name.startswith((".", "_"))
        ]
        return self.warehouse.log.unrecorded(feed, hidden)

    def _store_movements(
        self,
        routed_df: DataFrame,
        known_skus_df: DataFrame,
        step: str,
        run_time: datetime,
    ) -> None:
        # Ledger inserts are already deduplicated by ID. Writing on every attempt ensures that the ledger contains
        # every entry closed in the queue, even if another job added products between retries.
        ledger = self.warehouse.ledger
        queue = self.warehouse.queue.at(step)
        pending_partitions = get_pending_partitions(with_lineage(queue))
        new_entries_df = materialize(
            new_entries(routing.orphans(routed_df), queue.read(), run_time)
        )
        flagged_df = flag_replayable(
            pending_partitions.read().unionByName(
                new_entries_df, allowMissingColumns=True
            ),
            known_skus_df,
        )

        insert(
            ledger,
            _select_first_new_movements(
                ledger, routing.accepted(routed_df), flagged_df, known_skus_df
            ),
            run_time,
        )
        if flagged_df.filter("replayable").isEmpty():
            queue.append(new_entries_df)
        else:
            pending_partitions.rewrite(mark_replayed(flagged_df, run_time))


def _get_first_batch_per_sku(
    products_df: DataFrame, valid_products_df: DataFrame
) -> DataFrame:
    """Return the first ``batch_id`` at which each SKU is in the catalogue, as ``known_since``."""
    existing_df = products_df.select("sku", lit(_ALREADY_KNOWN).alias("batch_id"))
    sku_batches_df = existing_df.union(valid_products_df.select("sku", "batch_id"))
    return materialize(
        sku_batches_df.groupBy("sku").agg(F.min("batch_id").alias("known_since"))
    )


def _route(raw_df: DataFrame, known_skus_df: DataFrame) -> DataFrame:
    """Route movements like ``routing.route``, but against the catalogue as of each row's delivery."""
    validated_df = validate_rows(raw_df, MOVEMENT_V1)
    sku_exists = when(col("known_since") <= col("batch_id"), 1).otherwise(0)
    return join_dimension(validated_df, known_skus_df, "sku", spread="row_id").select(
        *validated_df.columns, sku_exists.alias("sku_exists")
    )


def _select_first_new_movements(
    ledger: Table,
    accepted_df: DataFrame,
    flagged_df: DataFrame,
    known_skus_df: DataFrame,
) -> DataFrame:
    """Return the first accepted or replayed row, in processing order, for each ID not yet in the ledger."""
    replayed_df = join_dimension(
        flagged_df.filter("replayable"), known_skus_df, "sku", spread="id", how="inner"
    ).select(
        *MOVEMENT_COLUMNS,
        "batch_id",
        col("id").alias("queue_id"),
        col("known_since").alias("turn")
    )
    direct_df = accepted_df.select(
        *MOVEMENT_COLUMNS, *ARRIVAL_ORDER, col("batch_id").alias("turn")
    )
    # Replayed rows have a null ``row_id``, so they sort before a movement delivery with the same ``turn``.
    candidates_df = direct_df.unionByName(replayed_df, allowMissingColumns=True)
    return first_per_new_key(
        candidates_df,
        screened_keys(ledger, candidates_df, "movement_id"),
        "movement_id",
        ["turn", "row_id", "queue_id"],
    )
