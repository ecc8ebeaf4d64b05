from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from tallyhouse.contracts import (
    CATALOGUE,
    CATALOGUE_V1,
    CATALOGUE_V2,
    MOVEMENT_V1,
    Contract,
    Field,
    RowRule,
)
from tallyhouse.functions.cells import to_int, to_time
from tallyhouse.operators.validation import (
    validate_rows,
    normalize_nulls,
    split_valid_rejected,
    validate_and_filter,
)
from tests import by_hand
from tests.awkward import MISSING, EDGE_CASE_INTEGERS, EDGE_CASE_TIMES
from tests.support import create_df, session_settings, collect_sorted_tuples

PRODUCT = dict(
    schema_version="1.0",
    sku="SKU-00042",
    label="Torque wrench",
    category="TOOLS",
    unit="PCS",
    min_stock="4",
    published_at="2024-05-06T07:08:09",
)
MOVEMENT = dict(
    schema_version="1.0",
    movement_id="a",
    sku="SKU-00042",
    movement_type="IN",
    quantity="12",
    reason="dock 3",
    occurred_at="2024-05-07",
)


def create_string_df(spark, base_row, overrides):
    rows = [base_row | override for override in overrides]
    return create_df(
        spark,
        ", ".join(
            f"{name} string" for name in dict.fromkeys(n for row in rows for n in row)
        ),
        rows,
    )


def assert_reasons(spark, base_row, contract, cases):
    results = validate_rows(
        create_string_df(spark, base_row, [override for override, _ in cases]), contract
    ).collect()
    assert [(row.valid, row.rejection_reason) for row in results] == [
        (reason is None, reason) for _, reason in cases
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parsers_match_reference_in_both_ansi_modes(spark, ansi):
    extra = [
        "5\n",
        "-",
        "+",
        ".0",
        "1.0.0",
        "--1",
        "0" * 30 + "1",
        "0000-01-01",
        "0001-01-01",
        "2024-01-01\n",
        "2024",
    ]
    values = EDGE_CASE_INTEGERS + EDGE_CASE_TIMES + MISSING + extra
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_df(spark, "cell string", [(value,) for value in values])
        parsed = df.select("cell", to_int(col("cell")), to_time(col("cell"))).collect()
    assert parsed == [
        (value, by_hand.parse_integer(value), by_hand.parse_timestamp(value))
        for value in values
    ]


def test_null_tokens_are_case_sensitive_and_configurable(spark):
    df = create_df(spark, "a string, b string, c string", [("NA", "na", "?")])
    assert collect_sorted_tuples(normalize_nulls(df, ["a", "b", "c"])) == [
        (None, "na", "?")
    ]
    assert collect_sorted_tuples(
        normalize_nulls(df, ["a", "b", "c"], missing=["?"])
    ) == [("NA", "na", None)]


def test_catalogue_v1_field_validation(spark):
    cases = [
        ({}, None),
        ({"sku": "SKU-٠١٢٣٤", "min_stock": "0", "label": "📦" * 200}, None),
        ({"sku": "WRENCH"}, "sku:pattern"),
        ({"sku": "SKU-00042\n"}, "sku:pattern"),
        ({"label": "ab"}, "label:length"),
        ({"label": "N/A"}, "label:required"),
        ({"category": "tools"}, "category:allowed"),
        ({"min_stock": "-1"}, "min_stock:range"),
        ({"min_stock": "2147483648"}, "min_stock:type"),
        ({"schema_version": "2.0"}, "schema_version:allowed"),
        ({"sku": "SKU-0004X", "min_stock": "-9"}, "sku:pattern; min_stock:range"),
    ]
    assert_reasons(spark, PRODUCT, CATALOGUE_V1, cases)


def test_catalogue_v2_accepts_both_versions_without_supplier_column(spark):
    assert_reasons(
        spark, PRODUCT, CATALOGUE_V2, [({}, None), ({"schema_version": "2.0"}, None)]
    )
    assert (
        validate_and_filter(create_string_df(spark, PRODUCT, [{}]), CATALOGUE_V2)
        .first()
        .supplier_id
        is None
    )


def test_each_row_is_validated_against_its_schema_version(spark):
    versions = [{"schema_version": version} for version in ("1.0", "2.0", "99.0", None)]
    results = validate_rows(
        create_string_df(spark, PRODUCT | {"supplier_id": "S9"}, versions), CATALOGUE
    ).collect()
    assert [row.failed_fields for row in results] == [
        None,
        None,
        "schema_version",
        "schema_version",
    ]
    assert [row.typed.supplier_id for row in results] == [None, "S9", None, None]


def test_registry_looks_up_versions_and_orders_them_numerically():
    assert (CATALOGUE["1.0"], CATALOGUE["2.0"]) == (CATALOGUE_V1, CATALOGUE_V2)
    with pytest.raises(KeyError, match="99.0"):
        CATALOGUE["99.0"]
    with pytest.raises(ValueError, match="only once"):
        CATALOGUE.register(CATALOGUE_V1)
    registry = CATALOGUE.register(Contract("10.0", (Field("z"),))).register(
        Contract("3.0", (Field("y"),))
    )
    assert list(registry.stored_types)[-3:] == ["supplier_id", "y", "z"]


def test_new_schema_version_adds_fields_but_preserves_stored_types(spark):
    fields = [
        replace(f, type="double") if f.name == "min_stock" else f
        for f in CATALOGUE_V1.fields[1:]
    ]
    fields += [
        Field("fragile", "boolean"),
        Field("kg", "double"),
        Field("until", "date"),
        Field("tag", "binary"),
    ]
    registry = CATALOGUE.register(Contract("3.0", tuple(fields)))
    v3_row = dict(
        schema_version="3.0",
        min_stock="2.5",
        fragile="Yes",
        kg="1e-1",
        until="2030-01-31",
        tag="é",
    )
    df = validate_and_filter(
        create_string_df(spark, PRODUCT, [{}, v3_row, v3_row | {"min_stock": "1e99"}]),
        registry,
    )
    assert collect_sorted_tuples(
        df.select("min_stock", "fragile", "kg", "until", "tag")
    ) == [
        (3, True, 0.1, date(2030, 1, 31), "é".encode()),
        (4, None, None, None, None),
    ]


def test_movement_rules_run_only_when_all_fields_pass(spark):
    cases = [
        ({}, None),
        ({"movement_type": "OUT", "quantity": "-3"}, None),
        ({"quantity": "-3"}, None),
        ({"movement_type": "OUT"}, "quantity:out_positive"),
        ({"quantity": "0"}, "quantity:quantity_zero"),
        ({"movement_type": "OUT", "quantity": "-0.0"}, "quantity:quantity_zero"),
        ({"sku": "42", "quantity": "0"}, "sku:pattern"),
        ({"movement_id": ""}, "movement_id:required"),
    ]
    assert_reasons(spark, MOVEMENT, MOVEMENT_V1, cases)


def test_movements_without_an_id_column_get_distinct_ids(spark):
    df = create_string_df(spark, MOVEMENT, [{}, {}]).drop("movement_id")
    assert (
        len(
            {
                row.movement_id
                for _ in range(2)
                for row in validate_and_filter(df, MOVEMENT_V1).collect()
            }
        )
        == 4
    )


def test_row_rule_evaluating_to_null_rejects_row(spark):
    contract = Contract(
        "1.0",
        (Field("n", "int", required=False),),
        (RowRule("n", "big", lambda row: row["n"] > 9),),
    )
    assert_reasons(spark, {"n": "10"}, contract, [({}, None), ({"n": None}, "n:big")])


def test_rejected_rows_keep_raw_values_and_valid_rows_are_cast(spark):
    df = create_string_df(
        spark,
        MOVEMENT | {"site": "north"},
        [{"quantity": "+05.0"}, {"quantity": "NaN"}],
    )
    valid_df, rejected_df = split_valid_rejected(df, MOVEMENT_V1)
    assert collect_sorted_tuples(
        valid_df.select("site", "quantity", "occurred_at")
    ) == [("north", 5, datetime(2024, 5, 7))]
    assert collect_sorted_tuples(
        rejected_df.select("site", "quantity", "rejection_reason")
    ) == [("north", "NaN", "quantity:required")]


def test_value_is_validated_before_cast_to_stored_type(spark):
    fields = [
        replace(f, type="double") if f.name == "min_stock" else f
        for f in CATALOGUE_V1.fields[1:]
    ]
    registry = CATALOGUE.register(Contract("3.0", tuple(fields)))
    cases = [({"min_stock": "-0.4"}, "min_stock:range"), ({"min_stock": "0.4"}, None)]
    cases += [({"min_stock": "1e10"}, "min_stock:type")]
    assert_reasons(spark, PRODUCT | {"schema_version": "3.0"}, registry, cases)


def test_unknown_field_type_raises():
    with pytest.raises(ValueError, match="decimal"):
        Field("price", "decimal")
