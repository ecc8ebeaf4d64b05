"""Tests for the language and toxicity classifiers, evaluated on held-out documents."""

import zlib
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tallyhouse.llm import queries
from tallyhouse.llm.language import identify_language, train_language_model
from tallyhouse.llm.sampling import SampleLimits, labelled_sample
from tallyhouse.llm.toxicity import score_toxicity, train_toxicity_model
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
)
from tests.support import create_df, read_rows

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Syllables for two synthetic languages, with one syllable in common.
SYLLABLES = {"aa": "ka lo mi ren tu", "bb": "zü qui ost fy tu"}


def test_sample_respects_limits_and_keeps_rare_labels_regardless_of_partitioning(spark):
    docs = make_documents(spark, [f"text number {doc_id:03d}" for doc_id in range(500)])
    labels = docs.select("doc_id", (col("doc_id") < 5).alias("label"))
    row_limited_sample = labelled_sample(docs, labels, SampleLimits(rows=60))
    assert (len(row_limited_sample), sum(row_limited_sample["label"].to_pylist())) == (
        60,
        5,
    )
    assert (
        labelled_sample(
            docs.repartition(3), labels.repartition(5), SampleLimits(rows=60)
        )
        == row_limited_sample
    )
    assert len(labelled_sample(docs, labels, SampleLimits(text_bytes=310))) == 20


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in true_labels
    }
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out])
    assert accuracy >= 0.98 and np.mean(
        [row.score for row in held_out]
    ) == pytest.approx(accuracy, abs=0.02)
    assert np.mean([row.rejected for row in held_out]) < 0.03


def test_identify_language_rejects_unknown_scripts_and_handles_edge_cases(spark):
    rng = Random(9)
    examples = [
        (" ".join(random_words(rng, 30, syllables)), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(200)
    ]
    examples += [(None, "aa"), ("123", "bb"), ("unlabelled", None)]
    training_docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, "x", "cc"), *[(doc_id, *row) for doc_id, row in enumerate(examples)]],
    )
    model = train_language_model(training_docs.union(training_docs), steps=5_000)

    mixed_language_text = " ".join(
        random_words(rng, 2_000, SYLLABLES["aa"])
        + random_words(rng, 20_000, SYLLABLES["bb"])
    )
    texts = [
        "KALO MIREN LOKA",
        mixed_language_text,
        "это другой язык",
        "12 + 3!",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        identify_language(
            make_documents(spark, texts, lang=None).withColumn("score", lit("mine")),
            model,
        )
    )
    assert model.languages == ("aa", "bb")
    assert [(row.lang_pred, row.rejected) for row in rows[:2]] == [
        ("aa", False),
        ("bb", False),
    ]
    assert rows[2].rejected and rows[2].lang_pred in model.languages
    assert [(row.lang_pred, row.score, row.rejected) for row in rows[3:7]] == [
        ("und", 0.0, True)
    ] * 4
    assert all(
        row.lang_pred in model.languages and 0 <= row.score <= 1 for row in rows[7:]
    )


def test_toxicity_recall_and_precision_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    held_out = queries.toxicity_predictions(spark, data_dir).filter("held_out")
    rows = [row for row in held_out.collect() if row.doc_id in true_labels]
    true_positives = sum(row.predicted and true_labels[row.doc_id] for row in rows)
    assert true_positives >= 0.8 * sum(true_labels[row.doc_id] for row in rows)
    assert true_positives >= 0.95 * sum(row.predicted for row in rows)


def test_sparse_model_learns_skip_gram_and_detects_it_at_any_position(spark):
    rng = Random(10)

    def make_text(is_toxic):
        """Generate a text in which "zib" two words before "zab" is toxic and the reverse order is not."""
        first, second = ("zib", "zab") if is_toxic else ("zab", "zib")
        return " ".join(
            [
                *random_words(rng, 20),
                first,
                *random_words(rng, 1),
                second,
                *random_words(rng, 20),
            ]
        )

    docs = make_documents(
        spark, [*(make_text(doc_id % 4 == 0) for doc_id in range(400)), None]
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(401)] + [
        (None, 1),
        (3, None),
        (0, 1),
    ]
    model = train_toxicity_model(docs, create_df(spark, LABELS_SCHEMA, labels))
    assert len(model.buckets) < 100

    texts = [
        make_text(True),
        " ".join(["filler"] * 50_000 + [make_text(True)]),
        make_text(False),
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_sorted_by_id(
        score_toxicity(
            make_documents(spark, texts, lang=None).withColumn("score", lit("mine")),
            model,
        )
    )
    assert [row.score > 0.5 for row in rows] == [True, True] + [False] * (
        len(texts) - 2
    )


def test_empty_tables(spark):
    empty_docs = make_documents(spark, [])
    single_doc = make_documents(spark, ["some words"])
    language_model = train_language_model(empty_docs)
    toxicity_model = train_toxicity_model(
        empty_docs, create_df(spark, LABELS_SCHEMA, [])
    )
    assert (
        identify_language(empty_docs, language_model).collect()
        == score_toxicity(empty_docs, toxicity_model).collect()
        == []
    )
    assert identify_language(single_doc, language_model).first().lang_pred == "und"
    assert score_toxicity(single_doc, toxicity_model).first().score == 0.5
