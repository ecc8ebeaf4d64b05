"""Versioned data contracts that define the schema and validation rules for feed rows."""

from tallyhouse.contracts.feeds import (
    CATALOGUE,
    CATALOGUE_V1,
    CATALOGUE_V2,
    MOVEMENT_V1,
)
from tallyhouse.contracts.model import VERSION_FIELD, Contract, Field, Registry, RowRule

__all__ = [
    "CATALOGUE",
    "CATALOGUE_V1",
    "CATALOGUE_V2",
    "MOVEMENT_V1",
    "VERSION_FIELD",
    "Contract",
    "Field",
    "Registry",
    "RowRule",
]
