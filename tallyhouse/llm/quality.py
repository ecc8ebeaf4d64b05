"""Quality filtering: two fixed rules, then robust multivariate outlier detection within each document's peer group.

Everything here is a native Spark expression. The statistics of a text are computed within its row, so words are
never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    min_by,
    posexplode,
    regexp_count,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    stored,
    temp_column_name,
    with_document_results,
)
from tallyhouse.llm.robust_covariance import RobustCovariance, chi_square_quantile
from tallyhouse.llm.screening import bloom_might_contain
from tallyhouse.llm.words import WHITESPACE_TOKENIZER
from tallyhouse.operators.joins import join_lookup

SYMBOLS = "#*$%&|<>"

REPEAT_WINDOW = 5

# Outlier detection features. Maps a transform that makes each statistic roughly normal to the minimum spread
# assumed for it within a peer group.
FEATURES = {
    "ln(word_chars / n_words)": 0.04,
    "asin(sqrt(n_symbols / word_chars))": 0.03,
    "asin(sqrt(n_capitals / word_chars))": 0.05,
    "asin(sqrt(n_non_letters / word_chars))": 0.05,
    "asin(sqrt(n_dup_lines / n_lines))": 0.15,
    "asin(sqrt(n_repeat_words / n_words))": 0.15,
}

# The statistics of a text with this many words have twice the variance of those of a long text.
NOISY_WORDS = 50


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A text fails the base rules below ``min_words`` or above ``max_repeat_percent``. Otherwise it
    is rejected if its tail probability under a normal distribution fitted to its peers is below ``outlier_rate``.

    Peers are the documents with the same language and source. With fewer than ``min_peers`` of those, the peer group
    falls back to documents with the same language, and then to all documents.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    outlier_rate: float = 1e-6
    min_peers: int = 50


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return ``doc_id``, the ``text_statistics`` columns, ``base_failed``, ``distance`` and ``kept`` for each row.

    Requires ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. ``distance`` is the Mahalanobis
    distance from the peer group's minimum covariance determinant estimate. It is null for texts that fail the base
    rules, and for all texts if the table has too few peers, in which case none are rejected as outliers.

    A null or empty text has all counts 0 and fails the base rules. Texts are never truncated. A null language or
    source is treated as a regular value. Duplicate rows each count and get the same result, as do ties.
    """
    return _compute_quality_flags(docs, rules).drop(*DOCUMENT_KEY)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``assess_quality`` keeps, with all columns. Most rows bypass the shuffle."""
    rejected = stored(
        _compute_quality_flags(docs, rules)
        .filter(~col("kept"))
        .select(*DOCUMENT_KEY, "kept")
        .distinct()
    )
    maybe_rejected = bloom_might_contain(document_key()[0], rejected, DOCUMENT_KEY[0])
    retained = with_document_results(
        docs.filter(maybe_rejected), rejected, temp_column_name(), how="left_anti"
    )
    return docs.filter(~maybe_rejected).union(retained)


def text_statistics(docs: DataFrame, *passthrough: Column | str) -> DataFrame:
    """Return the ``passthrough`` columns and count statistics for ``text``. Words are split on ASCII whitespace.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts the words inside five-word windows that occur more than once in the text.
    """
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(WHITESPACE_TOKENIZER.pattern)
    )
    tokenized = docs.select(
        struct(*passthrough), text, WHITESPACE_TOKENIZER.split(text), non_blank_lines
    ).toDF("row", "text", "words", "lines")
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count("text", lit(f"[{SYMBOLS}]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_capitals": regexp_count("text", lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(
            "text", lit(rf"[^\p{{L}}\p{{M}}{WHITESPACE_TOKENIZER.separators}]")
        ),
    }
    return tokenized.select(
        "row.*", *[count.cast("bigint").alias(name) for name, count in counts.items()]
    )


def _compute_quality_flags(docs: DataFrame, rules: QualityRules) -> DataFrame:
    group_columns = [col(name).cast("string") for name in ("lang", "source")]
    peer_groups = array(
        to_json(array(*group_columns)), to_json(array(group_columns[0])), lit("[]")
    ).alias("circles")
    statistics = stored(text_statistics(docs, "doc_id", *document_key(), peer_groups))
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    flagged = statistics.withColumn(
        "base_failed", (n_words < max(rules.min_words, 1)) | is_repetitive
    )
    passed = ~col("base_failed")
    scaled_columns = {
        f"x{i}": when(passed, F.expr(expr) / scale)
        for i, (expr, scale) in enumerate(FEATURES.items())
    }
    features = flagged.withColumns(scaled_columns)

    model = RobustCovariance(len(FEATURES))
    estimates = model.fit(
        features.filter(passed).withColumn("group", explode("circles")),
        rules.min_peers,
        "document",
    )
    group_levels = (
        statistics.select("circles")
        .distinct()
        .select("circles", posexplode("circles").alias("level", "group"))
    )
    fitted_levels = join_lookup(
        group_levels, estimates, ["group"], spread="circles", how="inner"
    ).groupBy("circles")
    peer_estimates = stored(
        fitted_levels.agg(min_by("estimate", "level").alias("estimate"))
    )

    distance = sqrt(model.squared_distance() * n_words / (n_words + NOISY_WORDS))
    scored = join_lookup(
        features, peer_estimates, ["circles"], spread="document"
    ).select(*flagged.columns, distance.alias("distance"))
    is_outlier = (
        coalesce("distance", lit(0.0))
        > chi_square_quantile(1 - rules.outlier_rate, len(FEATURES)) ** 0.5
    )
    return scored.drop("circles").withColumn("kept", passed & ~is_outlier)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. Sorting makes duplicates adjacent, so this is O(n log n), not O(n^2)."""
    n_windows = greatest(size(words) - REPEAT_WINDOW + 1, lit(0))
    shifted = [F.slice(words, offset + 1, n_windows) for offset in range(REPEAT_WINDOW)]
    hashes = transform(arrays_zip(*shifted), lambda window: xxhash64(window))

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["hash"] == get(sorted_windows, i - 1)["hash"]) | (
                window["hash"] == get(sorted_windows, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_words(windows: Column) -> Column:
        sorted_windows = sort_array(
            transform(
                windows, lambda value, i: struct(value.alias("hash"), i.alias("start"))
            )
        )
        all_distinct = size(array_distinct(windows)) == size(windows)
        return when(all_distinct, 0).otherwise(
            _let(_let(sorted_windows, find_repeated_starts), count_covered_words)
        )

    return _let(hashes, count_words)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), body)[0]
