from random import Random

from pyspark.sql.functions import lit

from tallyhouse.llm.license_notices import NOTICES, PHRASES
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
    unpunctuated_words,
    windows,
)
from tests.support import assert_same_rows, create_df


def test_finds_all_phrase_occurrences(spark, no_broadcast):
    rng = Random(7)
    fragments = [
        "CC BY-NC",
        "cc by",
        "nc",
        "under the MIT",
        "license",
        "Apache License,",
        "version 2.0",
        "mit license",
    ]
    texts = [" ".join(rng.choices(fragments, k=12)) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 30_000)) + " All rights reserved.",
    ]
    for row, text in zip(
        collect_sorted_by_id(scan_licenses(make_documents(spark, texts))),
        texts,
        strict=True,
    ):
        words = unpunctuated_words(text)
        expected = [
            (start, phrase)
            for phrase in PHRASES
            for start, ngram in enumerate(windows(words, len(phrase.split())))
            if " ".join(ngram) == phrase
        ]
        assert row.n_words == len(words)
        assert [(match.start, match.template) for match in row.licenses] == sorted(
            expected
        )


def test_labels_edited_notices_and_ignores_truncated_or_scrambled_ones(spark):
    rng, cases = Random(8), []
    for label, notice in NOTICES.items():
        words = unpunctuated_words(notice)
        edited = words[:6] + ["quite", "so"] + words[6:-5] + words[-4:]
        scrambled = [
            word
            for start in reversed(range(0, len(words), 3))
            for word in words[start : start + 3]
        ]
        cases += [
            (
                random_words(rng, 20) + edited + random_words(rng, 5),
                [(20, 20 + len(edited), label)],
            ),
            (
                words + words,
                [(0, len(words), label), (len(words), 2 * len(words), label)],
            ),
            (words[: len(words) // 2], []),
            (scrambled, []),
        ]
    rows = collect_sorted_by_id(
        scan_licenses(make_documents(spark, [" ".join(words) for words, _ in cases]))
    )
    notice_spans = [
        [span[:3] for span in row.licenses if span.template.endswith("notice")]
        for row in rows
    ]
    assert notice_spans == [spans for _, spans in cases]


def test_custom_templates_on_edge_case_rows(spark):
    template_schema = "template string, label string, exact boolean, text string"
    templates = create_df(
        spark,
        template_schema,
        [("ours", "private", True, "Staff use only"), ("blank", "none", True, None)],
    )
    rows = [
        (None, "staff use only"),
        (None, "free"),
        (1, "for staff use only"),
        (1, "for staff use only"),
        (1, None),
    ]
    conflicting_columns = dict.fromkeys(
        ["licenses", "hash", "words", "document"], lit("mine")
    )
    scanned = scan_licenses(
        create_df(spark, "doc_id bigint, text string", rows).withColumns(
            conflicting_columns
        ),
        templates,
    )
    expected = [
        (doc_id, starts, "mine")
        for (doc_id, _), starts in zip(rows, [[0], [], [1], [1], []])
    ]
    assert_same_rows(scanned.select("doc_id", "licenses.start", "document"), expected)
    assert scan_licenses(make_documents(spark, [])).collect() == []
    assert (
        scan_licenses(make_documents(spark, ["cc by nc"]), templates.limit(0))
        .first()
        .licenses
        == []
    )
