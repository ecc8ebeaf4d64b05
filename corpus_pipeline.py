"""Five-stage pipeline that converts raw documents to training tokens.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last return the ``documents`` schema.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from tallyhouse.llm.byte_pairs import BytePairCodec, decode_tokens, encode_texts
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.frames import materialize_step
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import read_table
from tallyhouse.llm.repeated_passages import remove_repeated_passages

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are null, empty, too short, repetitive or outliers within their peer group."""
    return drop_low_quality(docs.select(COLUMNS))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity, keeping the lowest ID per cluster. Documents with no words are always kept."""
    return drop_near_duplicates(docs.select(COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages of 35 or more words, and drop documents that lose all their words as a result."""
    deduplicated = remove_repeated_passages(docs.select(COLUMNS).drop("n_chars"))
    all_words_removed = (col("n_removed") > 0) & (col("n_removed") == col("n_words"))
    return _recompute_n_chars(
        deduplicated.filter(~all_words_removed).withColumn("text", col("kept_text"))
    )


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap, and remove the overlapping text from the rest."""
    return _recompute_n_chars(
        decontaminate(docs.select(COLUMNS), read_table(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs and whether they decode to the original text. Null text is treated as empty."""
    codec = BytePairCodec()
    decoded = decode_tokens(encode_texts(docs.select(COLUMNS), codec), codec)
    round_trip = col("decoded") == coalesce("text", lit("")).cast("binary")
    return decoded.select(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        round_trip.alias("round_trip"),
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", cut_benchmark_text),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the shared checkpoint directory and read back.

    A stage's intermediate tables are released as soon as its result is materialized.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(COLUMNS)
