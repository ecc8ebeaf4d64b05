"""Infer a proposed next contract version from observed feed data.

Feeds contain dirty data, so a constraint is proposed as long as nearly all values satisfy it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    from_json,
    length,
    lit,
    regexp_extract,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
)

from tallyhouse.contracts import VERSION_FIELD, Contract, Field
from tallyhouse.functions.cells import PARSERS, is_full_match, to_double
from tallyhouse.functions.measures import safe_ratio, sum_if
from tallyhouse.operators.joins import join_lookup
from tallyhouse.operators.quantiles import histogram, values_at_ranks
from tallyhouse.quality.profile import PROFILE_KEY
from tallyhouse.scratch import materialize

# Fraction of the tolerance trimmed from each tail for bounds. The rest is reserved for type errors and missing values.
TAIL_FRACTION = 0.1

# Candidate types, from narrowest to widest. The fallback is string.
_TYPES = ("int", "double", "boolean", "date", "timestamp_ntz")
_UUID = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


def infer_feed_contract(counts: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Infer a field definition for each column profiled by ``quality.profile.value_counts``.

    Up to ``tolerance`` of the rows may violate each of ``required``, ``data_type``, ``allowed_values`` and
    ``pattern``. Numeric columns get bounds; string columns with no enum or pattern get length limits.

    Values rarer than ``tolerance`` times the column's typical value frequency are treated as errors. The rest
    form an enum if their cardinality is at most twice the square root of the non-null count, unless they are
    just a large set of codes sharing a pattern.
    """
    counts = materialize(counts)
    non_null_counts = counts.filter(col("value").isNotNull())

    def meets_threshold(match_count: Column) -> Column:
        return (match_count >= (1 - tolerance) * col("filled")) & (col("filled") > 0)

    # Versions look numeric but must stay strings: 1.10 is not 1.1.
    data_type = when(col("column_name") == VERSION_FIELD, "string")
    for type_name in _TYPES:
        data_type = data_type.when(meets_threshold(col(type_name)), type_name)
    is_string = col("data_type") == "string"
    is_numeric = col("data_type").isin("int", "double")

    column_stats = materialize(_compute_column_stats(counts))
    with_stats = join_lookup(
        non_null_counts, column_stats, PROFILE_KEY, spread="value", how="inner"
    )
    frequent = with_stats.filter(
        (col("rows") > 1) & (col("rows") >= tolerance * col("typical_rows"))
    )
    enum_stats = frequent.groupBy(*PROFILE_KEY).agg(
        count("*").alias("members"), F.sum("rows").alias("member_rows")
    )
    has_pattern = coalesce(meets_threshold(col("shape.rows")), lit(False))
    is_low_cardinality = (col("members") <= 2 * sqrt("filled")) & ~(
        has_pattern & (col("members") * tolerance > 1)
    )
    profiles = materialize(
        column_stats.join(enum_stats, PROFILE_KEY, "left")
        .join(_infer_dominant_pattern(non_null_counts), PROFILE_KEY, "left")
        .withColumn("data_type", data_type.otherwise("string"))
        .withColumn(
            "is_list",
            coalesce(
                is_string & is_low_cardinality & meets_threshold(col("member_rows")),
                lit(False),
            ),
        )
    )
    enum_values = join_lookup(
        frequent,
        profiles.filter("is_list").select(PROFILE_KEY),
        PROFILE_KEY,
        spread="value",
        how="inner",
    )
    enums = enum_values.groupBy(*PROFILE_KEY).agg(
        to_json(sort_array(collect_list("value"))).alias("allowed_values")
    )
    is_code, is_free_text = [
        is_string & ~col("is_list") & condition
        for condition in (has_pattern, ~has_pattern)
    ]
    return (
        profiles.join(enums, PROFILE_KEY, "left")
        .join(
            _compute_trimmed_range(
                non_null_counts, to_double(col("value")), tolerance, "bounds"
            ),
            PROFILE_KEY,
            "left",
        )
        .join(
            _compute_trimmed_range(
                non_null_counts, length("value"), tolerance, "lengths"
            ),
            PROFILE_KEY,
            "left",
        )
        .select(
            *PROFILE_KEY,
            "data_type",
            (safe_ratio(col("filled"), col("row_count")) >= 1 - tolerance).alias(
                "required"
            ),
            "allowed_values",
            when(is_code, col("shape.pattern")).alias("pattern"),
            when(is_numeric, col("bounds")[0]).alias("minimum"),
            when(is_numeric, col("bounds")[1]).alias("maximum"),
            when(is_free_text, col("lengths")[0]).alias("min_length"),
            when(is_free_text, col("lengths")[1]).alias("max_length"),
            "row_count",
            safe_ratio(col("row_count") - col("filled"), col("row_count")).alias(
                "missing_share"
            ),
        )
    )


def proposal_to_contract(proposal: DataFrame, feed: str, version: str) -> Contract:
    """Convert one feed's proposed fields to a contract that can be tested with ``operators.validation``."""
    fields = proposal.filter(col("feed") == feed).select(
        col("column_name").alias("name"),
        col("data_type").alias("type"),
        from_json("allowed_values", "array<string>").alias("allowed"),
        *["required", "pattern", "minimum", "maximum", "min_length", "max_length"],
    )
    return Contract(
        version,
        tuple(Field(**row.asDict()) for row in fields.orderBy("name").collect()),
    )


def _compute_column_stats(counts: DataFrame) -> DataFrame:
    value, frequency = col("value"), col("rows")
    non_null_count = sum_if(value.isNotNull(), frequency)
    return counts.groupBy(*PROFILE_KEY).agg(
        F.sum(frequency).alias("row_count"),
        non_null_count.alias("filled"),
        safe_ratio(
            sum_if(value.isNotNull(), F.pow(frequency, 2)), non_null_count
        ).alias("typical_rows"),
        *[
            sum_if(PARSERS[type_name](value).isNotNull(), frequency).alias(type_name)
            for type_name in _TYPES
        ],
    )


def _compute_trimmed_range(
    counts: DataFrame, measure: Column, tolerance: float, output_col: str
) -> DataFrame:
    """Compute the exact min and max of ``measure`` for each column after trimming both tails."""

    def trim_count(row_count: Column) -> Column:
        return floor(row_count * tolerance * TAIL_FRACTION)

    hist = histogram(
        counts.withColumn("measure", measure).dropna(subset="measure"),
        PROFILE_KEY,
        "measure",
        "rows",
    )
    bounds = values_at_ranks(
        hist,
        PROFILE_KEY,
        "measure",
        low=lambda n: trim_count(n) + 1,
        high=lambda n: n - trim_count(n),
    )
    return bounds.select(*PROFILE_KEY, array("low", "high").alias(output_col))


def _infer_dominant_pattern(counts: DataFrame) -> DataFrame:
    """Find each column's most frequent pattern: a UUID, or a fixed prefix followed by a fixed number of digits."""
    value = col("value")
    prefix = regexp_extract(value, r"\A[A-Za-z_/-]*", 0)
    code_regex = concat(prefix, lit("[0-9]{"), length(value) - length(prefix), lit("}"))
    pattern = when(is_full_match(value, _UUID), _UUID).when(
        is_full_match(value, "[A-Za-z_/-]*+[0-9]++"), code_regex
    )
    pattern_counts = counts.groupBy(*PROFILE_KEY, pattern.alias("pattern")).agg(
        F.sum("rows").alias("rows")
    )
    dominant_pattern = F.max(
        when(col("pattern").isNotNull(), struct("rows", "pattern"))
    )
    return pattern_counts.groupBy(*PROFILE_KEY).agg(dominant_pattern.alias("shape"))
