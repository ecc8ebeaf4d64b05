"""Synthetic document builders and pure-Python reference implementations of the word tokenization rules."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Synthetic texts that are null, blank, very short or very long, or contain non-ASCII and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Ünï cödé K İ 漢字 🙂\x00z\u0085y",
    "x" * 70_000,
]


def make_documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    lang: str = "en",
    source: str = "web",
) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(i, text, lang, source, len(text or "")) for i, text in enumerate(texts)],
    )


def random_words(
    rng: random.Random,
    num_words: int,
    syllables: str = "ka lo mi ren tu sha ve dor pi an es ul",
) -> list[str]:
    """Generate a sequence of synthetic words in which duplicate 5-grams are rare."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def unpunctuated_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def windows(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))
