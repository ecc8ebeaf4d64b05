"""Find rows that violate relational constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    struct,
    when,
)

from tallyhouse.functions.cells import is_present, present
from tallyhouse.operators.joins import (
    join_dimension,
    prune_stored_keys,
    join_lookup,
    materialize_for_size_estimate,
)

# Maximum length of a movement ID, the ledger's primary key. Sized to fit a UUID.
MAX_ID_LENGTH = 36


@dataclass(frozen=True)
class PrimaryKey:
    """``column`` must be unique among rows with the same ``within`` values and must not already exist in ``stored``."""

    column: str
    within: Sequence[str] = ()
    stored: DataFrame | None = None


@dataclass(frozen=True)
class Constraints:
    """Table constraints. ``foreign_keys`` maps a column to the referenced table, whose key has the same name."""

    not_null: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    primary_key: PrimaryKey | None = None
    foreign_keys: Mapping[str, DataFrame] = field(default_factory=dict)


def product_constraints() -> Constraints:
    """Return the product table's constraints. Products are upserted, so a SKU need only be unique within a batch."""
    return Constraints(
        not_null=("sku", "label", "category", "unit", "min_stock", "published_at"),
        max_lengths={
            "sku": 20,
            "label": 200,
            "category": 20,
            "unit": 10,
            "supplier_id": 50,
        },
        primary_key=PrimaryKey("sku", within=("batch_id",)),
    )


def ledger_constraints(ledger: DataFrame, products: DataFrame) -> Constraints:
    """Return the ledger table's constraints."""
    return Constraints(
        not_null=("movement_id", "sku", "movement_type", "quantity", "occurred_at"),
        max_lengths={"movement_id": MAX_ID_LENGTH, "sku": 20, "movement_type": 10},
        primary_key=PrimaryKey("movement_id", stored=ledger),
        foreign_keys={"sku": products},
    )


def find_violations(
    df: DataFrame, constraints: Constraints, row_key: str = "row_id"
) -> DataFrame:
    """Return one row per ``row_key``, ``column_name`` and violated ``rule``. A missing value violates only not_null."""
    violations = [_find_cell_violations(df, constraints, row_key)]
    if constraints.primary_key:
        conflicts = _find_key_conflicts(df, constraints.primary_key, row_key)
        violations.append(
            conflicts.select(
                row_key,
                _violation_struct(constraints.primary_key.column, "primary_key"),
            )
        )
    for column, referenced_df in constraints.foreign_keys.items():
        keys_df = df.filter(is_present(_cast_to_string(column))).select(row_key, column)
        unmatched_df = join_dimension(
            keys_df,
            referenced_df.select(column),
            column,
            spread=row_key,
            how="left_anti",
        )
        violations.append(
            unmatched_df.select(row_key, _violation_struct(column, "foreign_key"))
        )
    return reduce(DataFrame.union, violations).select(row_key, "violation.*")


def _cast_to_string(column: str) -> Column:
    return col(column).cast("string")


def _violation_struct(column: str, rule: str) -> Column:
    return struct(lit(column).alias("column_name"), lit(rule).alias("rule")).alias(
        "violation"
    )


def _find_cell_violations(
    df: DataFrame, constraints: Constraints, row_key: str
) -> DataFrame:
    checks = [
        when(~is_present(_cast_to_string(name)), _violation_struct(name, "not_null"))
        for name in constraints.not_null
    ]
    for name, max_length in constraints.max_lengths.items():
        checks.append(
            when(
                length(present(_cast_to_string(name))) > max_length,
                _violation_struct(name, "length"),
            )
        )
    violation = explode(
        array(*checks).cast("array<struct<column_name:string,rule:string>>")
    )
    return df.select(row_key, violation.alias("violation")).filter(
        col("violation").isNotNull()
    )


def _find_key_conflicts(
    df: DataFrame, primary_key: PrimaryKey, row_key: str
) -> DataFrame:
    """Return all rows whose key is duplicated or already stored, including the first occurrence."""
    key_cols = [primary_key.column, *primary_key.within]
    keys_df = df.filter(is_present(_cast_to_string(primary_key.column))).select(
        *dict.fromkeys([row_key, *key_cols])
    )
    flagged_keys = keys_df.groupBy(*key_cols).agg((count("*") > 1).alias("clash"))
    if primary_key.stored is not None:
        stored_keys = prune_stored_keys(
            primary_key.stored, keys_df, primary_key.column
        ).withColumn("stored", lit(True))
        flagged_keys = flagged_keys.join(
            stored_keys, primary_key.column, "left"
        ).withColumn("clash", coalesce("stored", "clash"))
    return join_lookup(
        keys_df,
        materialize_for_size_estimate(flagged_keys.filter("clash").select(*key_cols)),
        key_cols,
        row_key,
        "left_semi",
    )
