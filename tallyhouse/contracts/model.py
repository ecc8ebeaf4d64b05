"""Declarative data contracts. ``operators.validation`` compiles them into column expressions."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column

from tallyhouse.functions.cells import PARSERS

# The column that declares each row's contract version. It is never stored.
VERSION_FIELD = "schema_version"


@dataclass(frozen=True)
class Field:
    """The type and constraints of one feed column.

    ``pattern`` (a Java regex that must match the whole value) and the length limits (in code points) apply
    to the raw string; ``allowed`` and the bounds apply to the parsed value. All limits are inclusive.
    A ``generated`` field is filled with a new UUID when the column is absent from the file.
    """

    name: str
    type: str = "string"
    required: bool = True
    pattern: str | None = None
    allowed: tuple | None = None
    minimum: float | None = None
    maximum: float | None = None
    min_length: int | None = None
    max_length: int | None = None
    generated: bool = False

    def __post_init__(self) -> None:
        if self.type not in PARSERS:
            raise ValueError(
                f"field {self.name}: type {self.type!r} is not one of {', '.join(PARSERS)}"
            )
        if self.allowed is not None:
            object.__setattr__(self, "allowed", tuple(self.allowed))


@dataclass(frozen=True)
class RowRule:
    """A row-level check on parsed values. Runs after all field checks pass; failures are reported on ``field``."""

    field: str
    name: str
    holds: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class Contract:
    """The fields and row rules of one version of a feed."""

    version: str
    fields: tuple[Field, ...]
    rules: tuple[RowRule, ...] = ()

    def __post_init__(self) -> None:
        object.__setattr__(self, "fields", tuple(self.fields))
        object.__setattr__(self, "rules", tuple(self.rules))
        if not self.fields or len(set(self.names)) != len(self.fields):
            raise ValueError(
                f"contract {self.version} needs at least one field, and each name only once"
            )

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_types(self) -> dict[str, str]:
        """The table schema for this contract, as an ordered mapping of column name to type."""
        return {
            field.name: field.type
            for field in self.fields
            if field.name != VERSION_FIELD
        }


class Registry:
    """All versions of one feed's contract, sorted numerically (10.0 comes after 2.0)."""

    def __init__(self, *contracts: Contract) -> None:
        if (
            len({contract.version for contract in contracts}) != len(contracts)
            or not contracts
        ):
            raise ValueError(
                "a registry needs at least one contract, and each version only once"
            )
        self.contracts = tuple(
            sorted(
                contracts, key=lambda c: [int(part) for part in c.version.split(".")]
            )
        )

    def register(self, contract: Contract) -> "Registry":
        """Return a new registry with this contract version added."""
        return Registry(*self.contracts, contract)

    def __getitem__(self, version: str) -> Contract:
        for contract in self.contracts:
            if contract.version == version:
                return contract
        raise KeyError(
            f"no contract for version {version!r}; known: {[c.version for c in self.contracts]}"
        )

    @property
    def fields(self) -> tuple[Field, ...]:
        """The union of all versions' fields, each as first declared. Later versions cannot drop or retype a field."""
        fields_by_name: dict[str, Field] = {}
        for contract in self.contracts:
            for field in contract.fields:
                fields_by_name.setdefault(field.name, field)
        return tuple(fields_by_name.values())

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def stored_types(self) -> dict[str, str]:
        """The merged table schema for all versions, as an ordered mapping of column name to type."""
        return {
            field.name: field.type
            for field in self.fields
            if field.name != VERSION_FIELD
        }
