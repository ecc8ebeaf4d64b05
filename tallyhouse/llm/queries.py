"""Predefined reports over a directory containing ``documents``, ``labels`` and ``benchmark`` as ``<name>.parquet``.

Each returns one row per document. Long outputs are reported as SHA-256 digests, so two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from tallyhouse import files
from tallyhouse.llm.byte_pairs import BytePairCodec, decode_tokens, encode_texts
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language import identify_language, train_language_model
from tallyhouse.llm.licenses import scan_licenses
from tallyhouse.llm.near_duplicates import LshMatcher, cluster_near_duplicates
from tallyhouse.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.repeated_passages import remove_repeated_passages
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tallyhouse.llm.words import WHITESPACE_TOKENIZER

# The license phrases whose occurrences are counted in the license report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(
        files.escape_glob(files.join(data_dir, f"{name}.parquet"))
    )


def held_out() -> Column:
    """Flag the 20% of documents whose labels are held out from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fluency_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_pseudo_likelihood(docs, train_masked_model(docs))
    return scored.select("doc_id", "n_words", "log_likelihood", "pseudo_perplexity")


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words removed in repeated 35-word windows per document, and a digest of the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = _digest(WHITESPACE_TOKENIZER.split(col("kept_text")), " ")
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, train_language_model(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at a Jaccard similarity threshold of 0.85 over five-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), LshMatcher(threshold=0.85)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of the token IDs and the decoded bytes."""
    codec = BytePairCodec()
    decoded = decode_tokens(
        encode_texts(read_table(spark, data_dir, "documents"), codec), codec
    )
    ids_digest = _digest(col("token_ids").cast("array<string>"), " ")
    return decoded.select(
        "doc_id",
        "n_tokens",
        ids_digest.alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, its distance from its peer group, and whether it is kept."""
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    assessed = assess_quality(read_table(spark, data_dir, "documents"))
    return assessed.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def toxicity_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, labels.filter(~held_out()))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_columns = size("item_ids").cast("bigint").alias("n_items"), _digest(
        col("item_ids"), ","
    ).alias("items_sha256")
    return contamination.select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, base phrase occurrences and best match score."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    all_findings = col("licenses")
    base_findings = col("base")

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings["label"])), ",")

    return scanned.withColumn(
        "base",
        F.filter(all_findings, lambda finding: finding["template"].isin(*BASE_PHRASES)),
    ).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("bigint").alias("n_base"),
        array_min(base_findings["start"]).alias("first_word"),
        array_max(base_findings["start"]).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(all_findings).alias("labels"),
        coalesce(array_max(all_findings["score"]), lit(0.0)).alias("score"),
    )


def _digest(strings: Column, separator: str) -> Column:
    return sha2(array_join(strings, separator), 256)
