"""Validate raw string rows against a data contract in one pass, with no shuffle and no Python UDFs."""

from collections.abc import Mapping, Sequence
from functools import lru_cache, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    inline,
    length,
    lit,
    split,
    struct,
    substring_index,
    transform,
    uuid,
    when,
)

from tallyhouse.contracts import VERSION_FIELD, Contract, Field, Registry, RowRule
from tallyhouse.functions.cells import (
    MISSING_TOKENS,
    PARSERS,
    is_present,
    is_full_match,
    present,
)

VALIDATION_COLUMNS = ("typed", "valid", "failed_fields", "rejection_reason")


def normalize_nulls(
    df: DataFrame, columns: Sequence[str], missing: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in the given string columns."""
    return df.withColumns({name: present(col(name), missing) for name in columns})


def validate_rows(df: DataFrame, contract: Contract | Registry) -> DataFrame:
    """Add validation results to every row, leaving the input columns unchanged.

    With a registry, each row is validated against the version it declares, and an unknown version fails only
    that row. A column absent from ``df`` is treated as missing, except that a generated field gets random
    UUIDs, which are stable only once the rows are materialized. The added columns are:

    - ``valid``;
    - ``typed``: a struct of the stored columns' values, null where the row's version has no such field;
    - ``rejection_reason``: a ``field:rule`` code for each failure, joined by ``"; "``;
    - ``failed_fields``: the failed fields or, if there are none, the failed row rules, joined by commas.
    """
    for field in contract.fields:
        if field.generated and field.name not in df.columns:
            df = df.withColumn(field.name, uuid())
    checks = _compile_checks(
        contract, frozenset(df.columns) & frozenset(contract.names)
    )
    return (
        _with_pushdown_barrier(df, checks.parsed)
        .withColumns(checks.faults)
        .select(*df.columns, *checks.verdict)
    )


def to_typed_rows(validated_df: DataFrame) -> DataFrame:
    """Replace raw contract columns with typed values and drop the validation and version columns. Others are kept."""
    dropped_cols = {
        *validated_df.schema["typed"].dataType.names,
        *VALIDATION_COLUMNS,
        VERSION_FIELD,
    }
    return validated_df.select(
        *[name for name in validated_df.columns if name not in dropped_cols], "typed.*"
    )


def select_valid(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows with typed columns."""
    return to_typed_rows(validated_df.filter("valid"))


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and ``rejection_reason``."""
    return validated_df.filter(~col("valid")).drop("typed", "valid", "failed_fields")


def compact_validated_rows(validated_df: DataFrame) -> DataFrame:
    """Halve storage size by keeping only typed values for valid rows and only raw values for invalid rows."""
    raw_cols = [
        name
        for name in (*validated_df.schema["typed"].dataType.names, "original")
        if name in validated_df.columns
    ]
    raw_if_invalid = {name: when(~col("valid"), col(name)) for name in raw_cols}
    return validated_df.withColumns(
        raw_if_invalid | {"typed": when(col("valid"), col("typed"))}
    ).drop("failed_fields")


def parse_failed_fields(reason: Column, contract: Contract | Registry) -> Column:
    """Reconstruct ``failed_fields`` from a stored ``rejection_reason``."""
    versions = contract.contracts if isinstance(contract, Registry) else (contract,)
    rule_codes = [
        f"{rule.field}:{rule.name}" for version in versions for rule in version.rules
    ]

    def extract_name(code: Column) -> Column:
        return when(code.isin(rule_codes), substring_index(code, ":", -1)).otherwise(
            substring_index(code, ":", 1)
        )

    return array_join(transform(split(reason, "; "), extract_name), ",")


def validate_and_filter(df: DataFrame, contract: Contract | Registry) -> DataFrame:
    """Return the rows that satisfy the contract, with typed columns."""
    return select_valid(validate_rows(df, contract))


def split_valid_rejected(
    df: DataFrame, contract: Contract | Registry
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into typed valid rows and raw rejected rows with their rejection reasons."""
    validated_df = validate_rows(df, contract)
    return select_valid(validated_df), select_rejected(validated_df)


class _Check(NamedTuple):
    """A validation check. ``code`` is null for passing rows; ``name`` appears in ``failed_fields`` for failing rows."""

    name: str
    code: Column


class _CompiledChecks:
    """A contract compiled to three column layers, each built on the previous: ``parsed``, ``faults``, ``verdict``."""

    def __init__(
        self, contract: Contract | Registry, input_cols: frozenset[str]
    ) -> None:
        self._contract, self._given = contract, input_cols
        self._versions = (
            contract.contracts if isinstance(contract, Registry) else (contract,)
        )
        self._values: dict[str, Column] = {}
        self.parsed: dict[str, Column] = {}
        self.faults: dict[str, Column] = {}

        # Versions share most of their fields, so deduplicate to parse and check each distinct field only once.
        distinct_fields = dict.fromkeys(
            field for version in self._versions for field in version.fields
        )
        fields = sorted(
            distinct_fields, key=lambda field: contract.names.index(field.name)
        )
        stages = [
            [self._check_version()] if isinstance(contract, Registry) else [],
            [self._check_field(field) for field in fields],
            [
                self._check_rule(version, rule)
                for version in self._versions
                for rule in version.rules
            ],
        ]
        typed = struct(
            *[self._values[name].alias(name) for name in contract.stored_types]
        )
        self.verdict = [
            typed.alias("typed"),
            *_summarize_checks([stage for stage in stages if stage]),
        ]

    def _check_version(self) -> _Check:
        version_field = Field(
            VERSION_FIELD, allowed=tuple(version.version for version in self._versions)
        )
        return self._add_fault(
            VERSION_FIELD,
            _first_violated_rule(version_field, self._cell(VERSION_FIELD), None, None),
        )

    def _check_field(self, field: Field) -> _Check:
        versions = [version for version in self._versions if field in version.fields]
        raw = self._cell(field.name)
        stored_type = self._contract.stored_types.get(field.name, field.type)
        parsed = (
            None
            if field.type == "string"
            else self._add_value(PARSERS[field.type](raw))
        )
        converted = (
            None
            if field.type == stored_type
            else self._add_value(_cast_to_stored_type(raw, field.type, stored_type))
        )
        value = next(
            column for column in (converted, parsed, present(raw)) if column is not None
        )
        value = self._only_under(versions, value)
        self._values[field.name] = (
            coalesce(self._values[field.name], value)
            if field.name in self._values
            else value
        )
        error_code = _first_violated_rule(field, raw, parsed, converted)
        return self._add_fault(field.name, self._only_under(versions, error_code))

    def _add_value(self, value: Column) -> Column:
        column = f"_value_{len(self.parsed)}"
        self.parsed[column] = value
        return col(column)

    def _check_rule(self, version: Contract, rule: RowRule) -> _Check:
        # A rule that evaluates to null does not prove the row valid, so treat it as a failure.
        error_code = when(
            ~coalesce(rule.holds(self._values), lit(False)), f"{rule.field}:{rule.name}"
        )
        return self._add_fault(rule.name, self._only_under([version], error_code))

    def _add_fault(self, name: str, error_code: Column) -> _Check:
        column = f"_fault_{len(self.faults)}"
        self.faults[column] = error_code
        return _Check(name, col(column))

    def _cell(self, name: str) -> Column:
        return (col(name) if name in self._given else lit(None)).cast("string")

    def _only_under(self, versions: Sequence[Contract], column: Column) -> Column:
        """Return ``column`` for rows of the given versions, and null for the registry's other versions."""
        if len(versions) == len(self._versions):
            return column
        return when(
            self._cell(VERSION_FIELD).isin([contract.version for contract in versions]),
            column,
        )


@lru_cache(maxsize=32)
def _compile_checks(
    contract: Contract | Registry, input_cols: frozenset[str]
) -> _CompiledChecks:
    """Compile the checks. Cached because this takes thousands of JVM calls and streams need them every micro-batch."""
    return _CompiledChecks(contract, input_cols)


def _summarize_checks(stages: Sequence[Sequence[_Check]]) -> list[Column]:
    """Combine the checks into the validation result columns. Only the first stage with a failure is reported."""
    failed_fields = rejection_reason = lit(None)
    for stage in reversed(stages):
        codes = [code for _, code in stage]
        failed_names = [when(code.isNotNull(), name) for name, code in stage]
        has_failure = coalesce(*codes).isNotNull()
        failed_fields = when(has_failure, concat_ws(",", *failed_names)).otherwise(
            failed_fields
        )
        rejection_reason = when(has_failure, concat_ws("; ", *codes)).otherwise(
            rejection_reason
        )
    is_valid = coalesce(*[code for stage in stages for _, code in stage]).isNull()
    return [
        is_valid.alias("valid"),
        failed_fields.alias("failed_fields"),
        rejection_reason.alias("rejection_reason"),
    ]


def _with_pushdown_barrier(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns through a single-row generator to block predicate pushdown.

    A filter on ordinary projected columns is pushed below the projection with their expressions
    inlined, which would re-parse a value for every rule that references it.
    """
    if not columns:
        return df
    return df.select(
        "*", inline(array(struct(*[c.alias(name) for name, c in columns.items()])))
    )


def _cast_to_stored_type(raw: Column, declared_type: str, stored_type: str) -> Column:
    """Parse a raw value as its declared type, then cast it to the stored type set by an earlier contract version."""
    value = PARSERS[declared_type](raw)
    needs_rounding = (declared_type, stored_type) == ("double", "int")
    return (
        F.round(value).try_cast("int")
        if needs_rounding
        else value.cast("string").try_cast(stored_type)
    )


def _is_out_of_range(
    value: Column, minimum: float | None, maximum: float | None
) -> Column | None:
    violations = [value < minimum] if minimum is not None else []
    violations += [value > maximum] if maximum is not None else []
    return reduce(or_, violations) if violations else None


def _first_violated_rule(
    field: Field, raw: Column, parsed: Column | None, converted: Column | None
) -> Column:
    """Return the ``field:rule`` code of the first rule the value violates, or null.

    Rules apply to the ``parsed`` value (``raw`` for string fields), not to the value ``converted`` for storage.
    """
    value = raw if parsed is None else parsed
    type_errors = [
        column.isNull() for column in (parsed, converted) if column is not None
    ]
    violations = {
        "type": reduce(or_, type_errors) if type_errors else None,
        "pattern": (
            ~is_full_match(raw, field.pattern) if field.pattern is not None else None
        ),
        "allowed": ~value.isin(*field.allowed) if field.allowed is not None else None,
        "range": _is_out_of_range(value, field.minimum, field.maximum),
        "length": _is_out_of_range(length(raw), field.min_length, field.max_length),
    }
    error_code = when(
        ~is_present(raw),
        lit(f"{field.name}:required" if field.required else None).cast("string"),
    )
    for rule, violation in violations.items():
        if violation is not None:
            error_code = error_code.when(violation, f"{field.name}:{rule}")
    return error_code
