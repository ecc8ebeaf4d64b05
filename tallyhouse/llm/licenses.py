"""License detection by diagonal voting, using native Spark operations.

Document word trigrams are joined to template trigrams by hash. The matches from one occurrence of a template share a
diagonal (document position minus template position). Inserted or deleted words shift the remaining matches to a
neighbouring diagonal, so nearby diagonals are merged before a span is verified.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    desc,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    row_number,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import DOCUMENT_KEY, document_key, stored, temp_column_name
from tallyhouse.llm.license_notices import NOTICES, PHRASES
from tallyhouse.llm.words import ALPHANUMERIC_TOKENIZER
from tallyhouse.operators.joins import join_dimension

NGRAM_SIZE = 3

TEMPLATE_COLUMNS = ["template", "label", "exact", "length"]

FINDINGS_SCHEMA = "array<struct<start: bigint, stop: bigint, label: string, template: string, score: double>>"


def standard_templates(spark: SparkSession) -> DataFrame:
    """Build the default template DataFrame for ``scan_licenses``. Phrase templates use the phrase as their name."""
    rows = [(phrase, label, True, phrase) for phrase, label in PHRASES.items()]
    rows += [(f"{label} notice", label, False, text) for label, text in NOTICES.items()]
    inline_rows = inline(array(*[struct(*map(lit, row)) for row in rows]))
    return (
        spark.range(1, numPartitions=1)
        .select(inline_rows)
        .toDF("template", "label", "exact", "text")
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_score: float = 0.7,
    max_shift: int = 6,
) -> DataFrame:
    """Add ``n_words`` and ``licenses``, the spans of ``text`` that match a template, sorted by position.

    Requires ``doc_id`` and ``text`` columns. Templates have a unique ``template`` name, ``label``, ``exact`` and a
    ``text`` of at least three words. Words are split on non-alphanumeric ASCII characters, with A-Z lowercased. Exact
    templates must match word for word, and every occurrence is reported. Fuzzy templates allow up to ``max_shift``
    consecutive inserted or deleted words and must score at least ``min_score``. The score is the number of words
    matched in order, divided by the size of the union of the template and the span. Where fuzzy matches overlap, the
    highest-scoring one is kept, with ties broken by template name.

    Null or empty text has no words and no licenses. Texts are scanned without truncation. Duplicate rows and null
    IDs do not affect the result, and existing output columns are replaced.
    """
    templates = (
        standard_templates(docs.sparkSession) if templates is None else templates
    )
    with_length = templates.withColumn(
        "length", size(ALPHANUMERIC_TOKENIZER.split(col("text")))
    )
    template_ngrams = stored(
        _extract_ngrams(with_length, *TEMPLATE_COLUMNS).withColumnsRenamed(
            {"position": "place", "gram": "expected"}
        )
    )
    hash_matches = join_dimension(
        _extract_ngrams(docs, *document_key()),
        template_ngrams,
        "hash",
        spread="document",
        how="inner",
    )

    match = when(col("gram") == col("expected"), struct("position", "place"))
    diagonal = (col("position") - col("place")).alias("diagonal")
    diagonals = hash_matches.groupBy(*DOCUMENT_KEY, *TEMPLATE_COLUMNS, diagonal).agg(
        collect_set(match).alias("matches")
    )
    spans = _verify_candidates(
        _merge_diagonals(diagonals.repartition(*DOCUMENT_KEY), max_shift)
    )
    spans = _resolve_overlapping_spans(
        spans.filter(col("score") >= when(col("exact"), 1.0).otherwise(min_score))
    )

    finding = struct("start", "stop", "label", "template", "score")
    findings_df = spans.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list(finding)).cast(FINDINGS_SCHEMA)
    )
    *join_keys, licenses_col = [temp_column_name() for _ in findings_df.columns]
    word_count = regexp_count(
        coalesce("text", lit("")), lit(ALPHANUMERIC_TOKENIZER.pattern)
    ).cast("bigint")
    keyed_docs = docs.withColumns(
        {"n_words": word_count, **dict(zip(join_keys, document_key()))}
    )
    joined_df = keyed_docs.join(
        stored(findings_df.toDF(*join_keys, licenses_col)), join_keys, "left"
    )
    return joined_df.withColumn(
        "licenses", coalesce(licenses_col, array().cast(FINDINGS_SCHEMA))
    ).drop(*join_keys, licenses_col)


def _extract_ngrams(df: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    tokenized_df = df.select(
        *passthrough_cols, ALPHANUMERIC_TOKENIZER.split(col("text")).alias("words")
    )
    num_ngrams = greatest(size("words") - NGRAM_SIZE + 1, lit(0))
    ngrams = arrays_zip(
        *[F.slice("words", offset + 1, num_ngrams) for offset in range(NGRAM_SIZE)]
    )
    exploded_df = tokenized_df.select(
        *tokenized_df.columns[:-1], posexplode(ngrams).alias("position", "gram")
    )
    return exploded_df.withColumn("hash", xxhash64("gram"))


def _merge_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Group neighbouring diagonals into runs and collect each run's matches, sorted by position."""
    window = Window.partitionBy(*DOCUMENT_KEY, *TEMPLATE_COLUMNS).orderBy("diagonal")
    is_run_start = col("exact") | (
        col("diagonal") - lag("diagonal").over(window) > max_shift
    )
    runs = diagonals.withColumn("apart", is_run_start).withColumn(
        "run", count_if("apart").over(window)
    )
    matches = sort_array(flatten(collect_list("matches")))
    return runs.groupBy(*DOCUMENT_KEY, *TEMPLATE_COLUMNS, "run").agg(
        matches.alias("matches")
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Score each candidate by chaining the matches that advance in both texts, ignoring hash collisions."""

    def make_state(word_count: Column, match: Column) -> Column:
        return struct(word_count.alias("words"), match.alias("last"))

    def extend_chain(acc: Column, match: Column) -> Column:
        deltas = [match[field] - acc["last"][field] for field in ("position", "place")]
        added_words = least(*deltas, lit(NGRAM_SIZE))
        return when(
            added_words > 0, make_state(acc["words"] + added_words, match)
        ).otherwise(acc)

    first_match = get("matches", 0)
    chains = candidates.filter(size("matches") > 0)
    chains = chains.withColumn(
        "chain",
        aggregate("matches", make_state(lit(NGRAM_SIZE), first_match), extend_chain),
    )
    start = first_match["position"]
    stop = col("chain.last.position") + NGRAM_SIZE
    score = col("chain.words") / (col("length") + stop - start - col("chain.words"))
    return chains.select(
        *DOCUMENT_KEY,
        *TEMPLATE_COLUMNS,
        start.alias("start"),
        stop.alias("stop"),
        score.alias("score"),
    )


def _resolve_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep all exact matches and the highest-scoring fuzzy match in each cluster of overlapping spans.

    Notices in the same license family differ by only a word or two, so each also matches the others' text.
    """
    window = Window.partitionBy(*DOCUMENT_KEY, "exact").orderBy("start", "template")
    is_cluster_start = col("start") >= F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    clustered_df = spans.withColumn("clear", is_cluster_start).withColumn(
        "cluster", count_if("clear").over(window)
    )
    rank_window = Window.partitionBy(*DOCUMENT_KEY, "exact", "cluster").orderBy(
        desc("score"), "template", "start"
    )
    return clustered_df.withColumn("rank", row_number().over(rank_window)).filter(
        col("exact") | (col("rank") == 1)
    )
