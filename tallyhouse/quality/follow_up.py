"""Track whether rejected rows were later resent as valid rows, and how long that took."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitwise_not,
    bool_and,
    bool_or,
    col,
    datediff,
    lit,
    struct,
    when,
)

from tallyhouse.contracts import Contract, Registry
from tallyhouse.functions.cells import present
from tallyhouse.functions.times import day_of
from tallyhouse.operators.joins import join_dimension, prune_stored_keys, join_lookup
from tallyhouse.operators.ordered import running_min, scan
from tallyhouse.operators.validation import validate_rows
from tallyhouse.schemas import ARRIVAL_ORDER
from tallyhouse.scratch import materialize


def reject_follow_up(
    raw_rows: DataFrame,
    contract: Contract | Registry,
    key: str,
    stored: DataFrame,
    deliveries: DataFrame,
) -> DataFrame:
    """Return one row per invalid feed row, with its ``record_key`` (the raw ``key`` value) and an ``outcome``.

    The outcome is the first that applies: ``untraceable`` if the key is missing; ``resent`` if a valid row with the
    key arrives later; ``known`` if one arrived earlier or the key exists in ``stored``; otherwise ``outstanding``.
    For resent rows, ``resent_row_id`` identifies the first valid resend, and ``wait_days`` is the number of calendar
    days between the two deliveries, if both are in ``deliveries``.
    """
    validated = validate_rows(raw_rows, contract).select(
        *ARRIVAL_ORDER, present(col(key)).alias(key), "valid"
    )
    rows = materialize(validated)
    keyed_rows = rows.filter(col(key).isNotNull())
    key_validity = keyed_rows.groupBy(key).agg(
        bool_and("valid").alias("flawless"), bool_or("valid").alias("known")
    )
    rejected_keys = materialize(key_validity.filter("NOT flawless"))
    stored_keys = (
        prune_stored_keys(stored, rejected_keys, key)
        .distinct()
        .withColumn("held", lit(True))
    )
    is_known = col("known") | col("held").isNotNull()
    key_lookup = materialize(
        rejected_keys.join(stored_keys, key, "left").select(
            key, is_known.alias("known")
        )
    )

    # Scan each key in reverse arrival order, so the running minimum of its valid rows is the next one to arrive.
    reverse_order = {f"_{name}": bitwise_not(name) for name in ARRIVAL_ORDER}
    rejected_key_rows = materialize(
        join_lookup(
            keyed_rows, key_lookup, [key], spread="row_id", how="inner"
        ).withColumns(reverse_order)
    )
    with_resend = scan(
        rejected_key_rows,
        [key],
        list(reverse_order),
        resend=running_min(when(col("valid"), struct(*ARRIVAL_ORDER))),
    )
    rejects = with_resend.unionByName(
        rows.filter(col(key).isNull()), allowMissingColumns=True
    ).filter("NOT valid")

    batch_dates = deliveries.select("batch_id", day_of("modified_at"))
    rejects = rejects.withColumn("resent_in", col("resend.batch_id"))
    for batch_col, date_col in (
        ("batch_id", "rejected_on"),
        ("resent_in", "resent_on"),
    ):
        rejects = join_dimension(
            rejects, batch_dates.toDF(batch_col, date_col), batch_col, spread="row_id"
        )
    outcome = when(col(key).isNull(), "untraceable").when(
        col("resend").isNotNull(), "resent"
    )
    return rejects.select(
        "row_id",
        "batch_id",
        col(key).alias("record_key"),
        outcome.when(col("known"), "known").otherwise("outstanding").alias("outcome"),
        col("resend.row_id").alias("resent_row_id"),
        datediff("resent_on", "rejected_on").alias("wait_days"),
    )
