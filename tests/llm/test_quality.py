import re
from collections import Counter
from random import Random

import numpy as np
from pyspark.sql.functions import lit

from tallyhouse.llm import queries
from tallyhouse.llm.quality import assess_quality, drop_low_quality, text_statistics
from tallyhouse.llm.robust_covariance import RobustCovariance
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    spaced_words,
    windows,
)
from tests.support import assert_same_rows, create_df, physical_plan, read_rows


def expected_statistics(text):
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    counts = Counter(windows(words, 5))
    repeated_positions = {
        start + n
        for start, ngram in enumerate(windows(words, 5))
        if counts[ngram] > 1
        for n in range(5)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference_implementation(spark):
    rng = Random(4)
    texts = [
        "".join(rng.choices(["a ", "a ", "a\n", "b ", "#é|", "\r\n", "\n"], k=size))
        for size in range(120)
    ]
    long_text = random_words(rng, 60_000)
    texts += [
        *EDGE_CASE_TEXTS,
        "ab c d e f x a bc d e f",
        " ".join(long_text + long_text[:7]),
    ]
    stats_df = text_statistics(make_documents(spark, texts), "doc_id")
    assert [tuple(row[1:6]) for row in collect_sorted_by_id(stats_df)] == [
        expected_statistics(text) for text in texts
    ]
    assert not re.search("Python|Pandas|Arrow|Exchange", physical_plan(stats_df))


def test_robust_covariance_tolerates_one_third_outliers(spark, no_broadcast):
    rng = np.random.default_rng(0)
    covariance = np.array([[400, 150, 0], [150, 100, 0], [0, 0, 0]])
    inliers = rng.multivariate_normal([5, -5, 2], covariance, 4_000)
    values = np.r_[inliers, rng.normal([40, -90, 2], 1, (2_000, 3))]
    rows = [("large", *map(float, point)) for point in values] + [
        ("small", 0.0, 0.0, 0.0)
    ]
    points_df = create_df(spark, "group string, x0 double, x1 double, x2 double", rows)
    ((group, estimate),) = (
        RobustCovariance(3).fit(points_df, min_points=10, spread="x0").collect()
    )

    precision = [
        [estimate[f"p{min(i, j)}_{max(i, j)}"] for j in range(3)] for i in range(3)
    ]
    assert group == "large" and np.allclose(estimate[:3], [5, -5, 2], atol=1)
    assert np.allclose(
        np.linalg.inv(precision), covariance + np.eye(3), rtol=0.15, atol=0.5
    )


def test_quality_is_assessed_per_group(spark):
    rng = Random(5)

    def make_text():
        return " ".join(random_words(rng, 200))

    cases = [(make_text(), "en", "books", True) for _ in range(150)] + [
        (make_text().upper(), "en", "books", False)
    ]
    cases += [(make_text().upper(), "en", None, True) for _ in range(55)] + [
        (make_text(), "en", None, False)
    ]
    cases += [
        (make_text(), None, "rare", True),
        (make_text().replace(" ", "### "), "en", "rare", False),
    ]
    cases += [
        (text, "en", "books", False)
        for text in [*EDGE_CASE_TEXTS, "again and again " * 30]
    ]
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, *case[:3]) for doc_id, case in enumerate(cases)],
    )
    assert [row.kept for row in collect_sorted_by_id(assess_quality(docs))] == [
        case[3] for case in cases
    ]


def test_handles_small_input_with_nulls_duplicates_and_column_name_collisions(spark):
    good_text = " ".join(random_words(Random(6), 10))
    rows = [
        (None, good_text),
        (None, "short"),
        (1, good_text),
        (1, good_text),
        (1, None),
    ]
    colliding_columns = dict.fromkeys(
        ["kept", "words", "document", "group", "row"], lit("mine")
    )
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(colliding_columns)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "text", "kept"),
        [(doc_id, good_text, "mine") for doc_id in (None, 1, 1)],
    )
    assert assess_quality(make_documents(spark, [])).collect() == []


def test_quality_report_agrees_with_labels(spark, sample_dir):
    kept_by_id = {
        row.doc_id: row.kept
        for row in queries.quality_report(spark, sample_dir).collect()
    }
    labels = read_rows(sample_dir, "labels")
    poor_keep_rate, good_keep_rate = [
        np.mean(
            [kept_by_id[row["doc_id"]] for row in labels if row["quality"] == label]
        )
        for label in (0, 1)
    ]
    assert poor_keep_rate < 0.1 and good_keep_rate > 0.9
