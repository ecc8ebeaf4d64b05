"""Data contracts for the product catalogue and stock movement feeds."""

from tallyhouse.contracts.model import VERSION_FIELD, Contract, Field, Registry, RowRule

# Allowed values and SKU format for the feeds.
CATEGORIES = ("FOOD", "ELEC", "TOOLS", "CLOTHING", "OTHER")
UNITS = ("PCS", "KG", "L", "BOX")
MOVEMENT_TYPES = ("IN", "OUT", "ADJUST")
SKU_PATTERN = r"SKU-\p{Nd}{5}"

_PRODUCT_FIELDS = (
    Field("sku", pattern=SKU_PATTERN),
    Field("label", min_length=3, max_length=200),
    Field("category", allowed=CATEGORIES),
    Field("unit", allowed=UNITS),
    Field("min_stock", "int", minimum=0),
    Field("published_at", "timestamp_ntz"),
)

CATALOGUE_V1 = Contract(
    "1.0", (Field(VERSION_FIELD, allowed=("1.0",)), *_PRODUCT_FIELDS)
)

# Version 2 only adds an optional column, so it is backward compatible with version 1 rows.
CATALOGUE_V2 = Contract(
    "2.0",
    (
        Field(VERSION_FIELD, allowed=("1.0", "2.0")),
        *_PRODUCT_FIELDS,
        Field("supplier_id", required=False),
    ),
)

CATALOGUE = Registry(CATALOGUE_V1, CATALOGUE_V2)

MOVEMENT_V1 = Contract(
    "1.0",
    (
        Field(VERSION_FIELD, allowed=("1.0",)),
        Field("movement_id", generated=True),
        Field("sku", pattern=SKU_PATTERN),
        Field("movement_type", allowed=MOVEMENT_TYPES),
        Field("quantity", "int"),
        Field("reason", min_length=1, max_length=500),
        Field("occurred_at", "timestamp_ntz"),
    ),
    (
        RowRule("quantity", "quantity_zero", lambda row: row["quantity"] != 0),
        RowRule(
            "quantity",
            "out_positive",
            lambda row: (row["movement_type"] != "OUT") | (row["quantity"] <= 0),
        ),
    ),
)
