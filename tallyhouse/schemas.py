"""Schemas of the warehouse tables and the staging tables for incoming rows."""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
TIME = TimestampNTZType()


def schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


PRODUCTS = schema(
    sku=TEXT,
    label=TEXT,
    category=TEXT,
    unit=TEXT,
    min_stock=INT,
    supplier_id=TEXT,
    published_at=TIME,
    inserted_at=TIME,
)

_MOVEMENT = dict(
    movement_id=TEXT,
    sku=TEXT,
    movement_type=TEXT,
    quantity=INT,
    reason=TEXT,
    occurred_at=TIME,
)
MOVEMENT_COLUMNS = list(_MOVEMENT)

# Ledger: one row per accepted movement.
MOVEMENTS = schema(**_MOVEMENT, inserted_at=TIME)

# Replay queue: movements that arrived before their product, ordered by ``id``.
REJECTED_MOVEMENTS = schema(
    id=BIGINT, **_MOVEMENT, rejection_reason=TEXT, rejected_at=TIME, status=TEXT
)

# Queue statuses and the rejection reason for queued movements.
PENDING = "PENDING"
REPLAYED = "REPLAYED"
ABANDONED = "ABANDONED"
UNKNOWN_SKU = "unknown_sku"

# Untyped file copy of accepted movements, as written by legacy loaders.
MOVEMENTS_HISTORY = schema(
    movement_id=TEXT,
    schema_version=TEXT,
    sku=TEXT,
    movement_type=TEXT,
    quantity=BIGINT,
    reason=TEXT,
    occurred_at=TEXT,
)

# Sort key for incoming rows: delivery first, then position within the delivery.
ARRIVAL_ORDER = ["batch_id", "row_id"]

DELIVERIES = schema(batch_id=BIGINT, feed=TEXT, file_name=TEXT, modified_at=TIME)

CATALOGUE_INBOX = schema(
    row_id=BIGINT,
    batch_id=BIGINT,
    schema_version=TEXT,
    sku=TEXT,
    label=TEXT,
    category=TEXT,
    unit=TEXT,
    min_stock=TEXT,
    published_at=TEXT,
    supplier_id=TEXT,
)

MOVEMENT_INBOX = schema(
    row_id=BIGINT,
    batch_id=BIGINT,
    schema_version=TEXT,
    **dict.fromkeys(_MOVEMENT, TEXT)
)

CSV_FILES = schema(
    file_id=BIGINT, feed=TEXT, file_name=TEXT, modified_at=TIME, csv_text=TEXT
)

TABLES = {
    "products": PRODUCTS,
    "movements": MOVEMENTS,
    "rejected_movements": REJECTED_MOVEMENTS,
    "movements_history": MOVEMENTS_HISTORY,
    "deliveries": DELIVERIES,
    "catalogue_inbox": CATALOGUE_INBOX,
    "movement_inbox": MOVEMENT_INBOX,
    "csv_files": CSV_FILES,
}
