"""Fix formatting errors in rejected movement rows and resubmit those that pass validation."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import btrim, col, lit, regexp_replace, struct, translate

from tallyhouse import files
from tallyhouse.contracts import MOVEMENT_V1
from tallyhouse.operators.validation import validate_rows
from tallyhouse.schemas import ARRIVAL_ORDER
from tallyhouse.scratch import materialize
from tallyhouse.sources.csv_files import publish_csv
from tallyhouse.sources.inbox import Inbox

_DAY_FIRST_TIME = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z"


def repair_rows(df: DataFrame) -> DataFrame:
    """Normalize whitespace, case and day-first timestamps. Quantities, IDs and reasons are never modified."""

    def trim_whitespace(name: str) -> Column:
        return btrim(name, lit(" \t\r\n"))

    def trim_and_uppercase(name: str) -> Column:
        return translate(trim_whitespace(name), ascii_lowercase, ascii_uppercase)

    return df.withColumns(
        {
            "schema_version": trim_whitespace("schema_version"),
            "sku": trim_and_uppercase("sku"),
            "movement_type": trim_and_uppercase("movement_type"),
            "occurred_at": regexp_replace(
                "occurred_at", _DAY_FIRST_TIME, "$3-$2-$1T$4:00"
            ),
        }
    )


def repair_and_resubmit(
    rejected_df: DataFrame, inbox: Inbox, delivery_name: str, rejected_folder: str
) -> DataFrame:
    """Resubmit rows that are valid after repair as ``<delivery_name>.csv``; write the rest unchanged to a reject file.

    Returns all rows with their repaired values and a ``recovered`` flag. Use a unique ``delivery_name`` for each
    set of rows: an existing file is treated as the output of an earlier attempt, which makes reruns idempotent.
    """
    with_input_df = rejected_df.withColumn("input", struct(*rejected_df.columns)).drop(
        "rejection_reason"
    )
    validated_df = validate_rows(repair_rows(with_input_df), MOVEMENT_V1)
    result_df = materialize(
        validated_df.select(*with_input_df.columns, col("valid").alias("recovered"))
    )

    rejects_path = files.join(rejected_folder, f"{delivery_name}_rejected.csv")
    if not files.exists(inbox.spark, rejects_path):
        publish_csv(result_df.filter(~col("recovered")).select("input.*"), rejects_path)
    columns = MOVEMENT_V1.names + (ARRIVAL_ORDER if inbox.numbered else [])
    if not files.exists(inbox.spark, inbox.path_of(delivery_name)):
        inbox.deliver(result_df.filter("recovered").select(columns), delivery_name)
    return result_df.drop("input")
