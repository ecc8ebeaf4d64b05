"""Dry-run validation of incoming rows against their contracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, split, when

from tallyhouse.contracts import (
    CATALOGUE,
    CATALOGUE_V1,
    CATALOGUE_V2,
    MOVEMENT_V1,
    Contract,
    Field,
    RowRule,
)
from tallyhouse.contracts.feeds import MOVEMENT_TYPES
from tallyhouse.operators import validation
from tallyhouse.operators.upsert import align_columns
from tallyhouse.operators.validation import validate_rows
from tallyhouse.sources.dataset import Dataset

# A stricter, consumer-defined movement contract that only accepts rows a handheld scanner could have sent.
SCANNER_CONTRACT = Contract(
    "1.0",
    (
        Field("movement_id", pattern="[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"),
        Field("movement_type", allowed=MOVEMENT_TYPES),
        Field("quantity", "int", minimum=-500, maximum=500),
        Field("reason", required=False, max_length=200),
    ),
    (
        RowRule(
            "quantity",
            "in_positive",
            lambda row: (row["movement_type"] != "IN") | (row["quantity"] > 0),
        ),
    ),
)


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace all missing-value markers in incoming movement rows with null."""
    return validation.normalize_nulls(
        Dataset(spark, data_dir).movement_inbox, MOVEMENT_V1.names
    )


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast all incoming movement rows, valid or not, to the contract's types. Unparseable values become null."""
    return validation.to_typed_rows(
        validate_rows(Dataset(spark, data_dir).movement_inbox, MOVEMENT_V1)
    )


def validate_catalogue_v1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue row's validation result for a consumer pinned to version 1."""
    return _select_validation_results(
        validate_rows(Dataset(spark, data_dir).catalogue_inbox, CATALOGUE_V1)
    )


def validate_catalogue_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalogue row's validation result and supplier for a consumer pinned to version 2."""
    return _select_validation_results(
        validate_rows(Dataset(spark, data_dir).catalogue_inbox, CATALOGUE_V2),
        "supplier_id",
    )


def validate_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each catalogue row against its declared schema version."""
    validated_df = validate_rows(Dataset(spark, data_dir).catalogue_inbox, CATALOGUE)
    return _select_validation_results(
        validated_df, "min_stock", "published_at", "supplier_id"
    )


def validate_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each movement row against field rules first, then business rules."""
    return _select_validation_results(
        validate_rows(Dataset(spark, data_dir).movement_inbox, MOVEMENT_V1),
        "quantity",
        "occurred_at",
    )


def movement_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return well-formed movement rows that violate a business rule: a zero quantity or a positive OUT."""
    validated_df = validate_rows(Dataset(spark, data_dir).movement_inbox, MOVEMENT_V1)
    failed_rule = explode(split("failed_fields", ",")).alias("broken_rule")
    failures_df = validated_df.select(
        "row_id", "typed.movement_type", "typed.quantity", failed_rule
    )
    return failures_df.filter(
        col("broken_rule").isin([rule.name for rule in MOVEMENT_V1.rules])
    )


def split_valid_rejected(
    spark: SparkSession, data_dir: str, contract: Contract = SCANNER_CONTRACT
) -> DataFrame:
    """Split the movement feed using ``contract`` and return the union of valid and rejected rows."""
    valid_df, rejected_df = validation.split_valid_rejected(
        Dataset(spark, data_dir).movement_inbox, contract
    )
    return valid_df.select("row_id", lit(True).alias("valid")).unionByName(
        rejected_df.select("row_id", lit(False).alias("valid"), "rejection_reason"),
        allowMissingColumns=True,
    )


def align_storage_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align valid catalogue rows of all versions to the storage schema."""
    valid_df = validation.validate_and_filter(
        Dataset(spark, data_dir).catalogue_inbox, CATALOGUE
    )
    return align_columns(valid_df, {"row_id": "bigint"} | CATALOGUE.stored_types)


def _select_validation_results(validated_df: DataFrame, *typed: str) -> DataFrame:
    typed_columns = [
        when(col("valid"), col("typed")[name]).alias(name) for name in typed
    ]
    return validated_df.select("row_id", "valid", "failed_fields", *typed_columns)
