"""Land CSV deliveries in raw string tables for the audits, feed reports and row streams to read."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, bool_or, coalesce, col, lit, when
from pyspark.sql.types import BooleanType, StructType

from tallyhouse import files
from tallyhouse.contracts import CATALOGUE, MOVEMENT_V1
from tallyhouse.functions.cells import present
from tallyhouse.functions.draws import uuid_of
from tallyhouse.operators.joins import join_dimension
from tallyhouse.operators.keyed import with_surrogate_keys
from tallyhouse.operators.ordered import running_count, scan
from tallyhouse.schemas import ARRIVAL_ORDER, DELIVERIES, schema
from tallyhouse.scratch import materialize, materialize_compactly, scratch_scope
from tallyhouse.sources.inbox import Inbox
from tallyhouse.sources.table import Table
from tallyhouse.sources.warehouse import Warehouse

FEEDS = {
    "catalogue": (CATALOGUE, "catalogue_inbox"),
    "movements": (MOVEMENT_V1, "movement_inbox"),
}

# ``lacks_ids`` flags a delivery that has movement records but no ``movement_id`` column.
LISTING = StructType([*DELIVERIES, *schema(lacks_ids=BooleanType())])


def land_deliveries(
    catalogue_inbox: Inbox, movement_inbox: Inbox, warehouse: Warehouse
) -> int:
    """Append new deliveries to the ``catalogue_inbox``, ``movement_inbox`` and ``deliveries`` tables.

    Batch IDs start at 1 and span both feeds, ordered by modification time and file name. Values are stored as
    delivered, except that empty cells become null. Each run writes its batch ID plan first and ``deliveries``
    last, so the next run can resume an interrupted one. Returns the number of deliveries landed.
    """
    if catalogue_inbox.numbered or movement_inbox.numbered:
        raise ValueError(
            "landing numbers deliveries by their arrival, so the inboxes must not be numbered"
        )
    inboxes = {"catalogue": catalogue_inbox, "movements": movement_inbox}
    deliveries_table = warehouse.table("deliveries")
    step = str(deliveries_table.version())
    plan_table = Table(
        warehouse.spark, files.join(warehouse.root, "landing"), DELIVERIES
    )
    is_resuming = step in plan_table.steps()
    if not is_resuming:
        with scratch_scope(warehouse.spark):
            new_deliveries_df = _assign_batch_ids(inboxes, deliveries_table.read())
            if new_deliveries_df.isEmpty():
                return 0
            plan_table.at(step).replace(new_deliveries_df)

    plan_df = plan_table.read()
    with scratch_scope(warehouse.spark):
        landed_by_feed = {
            feed: _land_feed(feed, inbox, plan_df, warehouse, step)
            for feed, inbox in inboxes.items()
        }
        id_flags_df = (
            landed_by_feed["movements"]
            .groupBy("batch_id")
            .agg(bool_or("lacks_ids").alias("lacks_ids"))
        )
        deliveries_table.append(
            plan_df.join(id_flags_df, "batch_id", "left")
            .fillna({"lacks_ids": False})
            .repartition(1)
        )
    return plan_df.count() + (
        land_deliveries(catalogue_inbox, movement_inbox, warehouse)
        if is_resuming
        else 0
    )


def read_landed_movements(warehouse: Warehouse) -> DataFrame:
    """Read the landed movements, generating deterministic IDs for rows whose file had no ID column."""
    movements_df = warehouse.table("movement_inbox").read()
    deliveries_df = warehouse.table("deliveries").with_schema(LISTING).read()
    generated_id = when(
        col("lacks_ids"), uuid_of(col("file_name"), *map(col, ARRIVAL_ORDER))
    )
    joined_df = join_dimension(
        movements_df, deliveries_df, "batch_id", spread="row_id", how="inner"
    )
    return joined_df.withColumn(
        "movement_id", coalesce("movement_id", generated_id)
    ).select(movements_df.columns)


def _assign_batch_ids(inboxes: dict[str, Inbox], deliveries_df: DataFrame) -> DataFrame:
    sort_keys = ["modified_at", "file_name", "feed"]

    def find_new_files(feed: str, inbox: Inbox) -> DataFrame:
        listing_df = inbox.listing().withColumn("feed", lit(feed))
        return inbox.openable_rows(
            materialize_compactly(
                listing_df.join(deliveries_df, sort_keys, "left_anti")
            )
        )

    new_files_df = reduce(
        DataFrame.unionByName,
        [find_new_files(feed, inbox) for feed, inbox in inboxes.items()],
    )
    max_batch_id = deliveries_df.agg(F.max("batch_id")).first()[0] or 0
    numbered_df = scan(new_files_df, [], sort_keys, batch_id=running_count())
    return numbered_df.withColumn("batch_id", col("batch_id") + max_batch_id).select(
        DELIVERIES.names
    )


def _land_feed(
    feed: str, inbox: Inbox, plan_df: DataFrame, warehouse: Warehouse, step: str
) -> DataFrame:
    """Append the rows of a feed's planned deliveries, and return them with ``lacks_ids``."""
    contract = FEEDS[feed][0]
    table = warehouse.table(FEEDS[feed][1]).at(step)
    feed_plan_df = plan_df.filter(col("feed") == feed)
    batch_ids_df = feed_plan_df.select(col("file_name").alias("delivery"), "batch_id")
    raw_df = inbox.read(inbox.listed(feed_plan_df), contract).drop("batch_id")

    def is_in_header(name: str) -> Column:
        return array_contains("original.header", name)

    cells = [
        when(is_in_header(name), present(col(name), missing=[""])).alias(name)
        for name in contract.names
    ]
    joined_df = join_dimension(
        raw_df, batch_ids_df, "delivery", spread="row_id", how="inner"
    )
    landed_df = materialize(
        joined_df.select(
            *ARRIVAL_ORDER, *cells, (~is_in_header("movement_id")).alias("lacks_ids")
        )
    )
    table.append(
        with_surrogate_keys(landed_df, ARRIVAL_ORDER, table.read(), "row_id").select(
            table.schema.names
        )
    )
    return landed_df
