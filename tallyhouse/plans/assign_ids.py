"""Assign IDs to movements from senders whose files have no ID column."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tallyhouse.contracts import MOVEMENT_V1
from tallyhouse.functions.cells import present
from tallyhouse.sources.csv_text import HeaderBinding, parse_records
from tallyhouse.sources.inbox import field_cell
from tallyhouse.sources.table import Table


def store_with_ids(
    files_df: DataFrame, file_key_col: str, text_col: str, folder: str
) -> Table:
    """Parse movement files (one per input row) and persist their records so generated IDs are stable across reads.

    ``defaulted`` flags records with a generated ID. A blank value in an existing ID column is a sender error
    and stays null. Files already stored, matched on ``file_key_col``, keep their IDs.
    """
    id_components = [lit(uuid.uuid4().hex), col(file_key_col), col("record_no")]
    binding = HeaderBinding(MOVEMENT_V1.names)
    records_df = parse_records(files_df, text_col, binding.per_file).select(
        file_key_col,
        "record_no",
        *[
            present(field_cell(binding, field, *id_components)).alias(field.name)
            for field in MOVEMENT_V1.fields
        ],
        present(binding.cell("movement_id")).alias("given_id"),
        (~binding.has_column("movement_id")).alias("defaulted"),
    )
    table = Table(files_df.sparkSession, folder, records_df.schema)
    table.append(
        records_df.join(
            table.read().select(file_key_col).distinct(), file_key_col, "left_anti"
        )
    )
    return table
