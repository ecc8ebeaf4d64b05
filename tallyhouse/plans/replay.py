"""Queue maintenance jobs: replay eligible entries and clean up the rest."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from tallyhouse.functions.times import utc_now
from tallyhouse.operators import queue
from tallyhouse.operators.bloom import screened_keys
from tallyhouse.scratch import materialize_counting, scratch_scope
from tallyhouse.sources.warehouse import (
    Warehouse,
    insert,
    get_pending_partitions,
    with_lineage,
)


@dataclass(frozen=True)
class ReplayCounts:
    replayed: int
    still_pending: int


def replay_rejected(
    warehouse: Warehouse, run_time: datetime | None = None
) -> ReplayCounts:
    """Replay queued movements whose product now exists into the ledger, without revalidating them.

    Only pending partitions are read and rewritten, so the cost is independent of the number of closed entries.
    The ledger is written before the queue. If the job fails between the two writes, the entries stay pending
    and the next run closes them without inserting duplicates.
    """
    run_time = run_time or utc_now()
    pending_partitions = get_pending_partitions(with_lineage(warehouse.queue))
    is_replayable = col("replayable")
    with scratch_scope(warehouse.spark):
        flagged_df, counts = materialize_counting(
            queue.flag_replayable(pending_partitions.read(), warehouse.products.read()),
            replayed=count_if(is_replayable),
            still_pending=count_if(queue.is_pending() & ~is_replayable),
        )
        if counts["replayed"]:
            existing_ids_df = screened_keys(
                warehouse.ledger, flagged_df.filter(is_replayable), "movement_id"
            )
            insert(
                warehouse.ledger, queue.released(flagged_df, existing_ids_df), run_time
            )
            pending_partitions.rewrite(queue.mark_replayed(flagged_df, run_time))
    return ReplayCounts(**counts)


def clean_queue(warehouse: Warehouse, cutoff: datetime) -> DataFrame:
    """Overwrite the queue with the result of ``operators.queue.clean`` and read it back, including ``copies``."""
    queue_df = with_lineage(warehouse.queue).read()
    cleaned_df = queue.clean(
        queue_df, warehouse.products.read(), warehouse.ledger.read(), cutoff
    )
    warehouse.queue.replace(cleaned_df)
    return warehouse.queue.with_schema(cleaned_df.schema).read()
