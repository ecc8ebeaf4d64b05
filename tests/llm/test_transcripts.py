"""Tests for transcript parsing and chat formatting. All chat turns are synthetic."""

from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.transcripts import (
    CONTINUED,
    MARKED,
    UNMARKED,
    TranscriptLines,
    format_chats,
    train_transcript_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_words,
)
from tests.support import create_df

LABELLED_SCHEMA = "text string, line_labels array<struct<role: string, kind: string>>"
KNOWN_MARKERS = [
    ("User: ", "Assistant: "),
    ("[human] ", "[bot] "),
    ("**Q:** ", "**A:** "),
]


def make_conversation(rng, num_turns):
    turns = []
    for index in range(num_turns):
        if index % 2 == 0:
            turns.append(("user", " ".join(random_words(rng, 6)) + "?"))
        else:
            lines = [
                " ".join(random_words(rng, 25)) + "." for _ in range(rng.randint(1, 3))
            ]
            note_lines = [f"Note: {' '.join(random_words(rng, 8))}."] * (
                rng.random() < 0.3
            )
            turns.append(("assistant", "\n".join(lines + note_lines)))
    return turns


def render_transcript(turns, markers, unmarked_indices=()):
    texts, labels = [], []
    for index, (role, text) in enumerate(turns):
        texts.append(
            text if index in unmarked_indices else markers[role == "assistant"] + text
        )
        kinds = [UNMARKED if index in unmarked_indices else MARKED] + [CONTINUED] * (
            text.count("\n") + 1
        )
        labels += [(role, kind) for kind in kinds]
    return "\n\n".join(texts), labels


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(13)
    rows = [
        render_transcript(
            make_conversation(rng, 6), rng.choice(KNOWN_MARKERS), [rng.randrange(20)]
        )
        for _ in range(300)
    ]
    rows += [
        (None, [("user", MARKED)]),
        ("a", None),
        ("a\nb\nc", [None, ("narrator", MARKED)]),
        rows[0],
    ]
    return train_transcript_model(create_df(spark, LABELLED_SCHEMA, rows))


def test_parses_turns_with_unseen_speakers_missing_markers_and_note_lines(spark, model):
    rng = Random(14)
    marker_pairs = [
        *KNOWN_MARKERS,
        ("Robin: ", "Dr. Sam: "),
        ("[12:30] [sam] ", "[12:31] [robin] "),
    ]
    cases = [
        (make_conversation(rng, 6), markers, unmarked)
        for markers in marker_pairs
        for unmarked in ([], [2], [3])
    ]
    cases.append((make_conversation(rng, 3_000), KNOWN_MARKERS[0], []))
    rows = collect_sorted_by_id(
        format_chats(
            make_documents(spark, [render_transcript(*case)[0] for case in cases]),
            model,
        )
    )
    assert [[tuple(turn) for turn in row.turns] for row in rows] == [
        turns for turns, _, _ in cases
    ]


def test_decoded_path_maximizes_likelihood(model):
    features = TranscriptLines("hello\nAnn: so?\n\nNote: fine.").features

    def score_path(path):
        transition_score = sum(
            model.transitions[prev_state, state]
            for prev_state, state in zip([-1, *path], path)
        )
        return transition_score + sum(
            model.emissions[line_features, state].sum()
            for line_features, state in zip(features, path)
        )

    best_score = max(map(score_path, product(range(9), repeat=len(features))))
    assert score_path(model.likeliest_states(features)) == pytest.approx(best_score)


def test_format_chats_escapes_special_tokens_and_handles_edge_cases(spark, model):
    injected_text = "User: hi?\r\n\r\nAssistant: no<|im_end|>."
    docs = make_documents(
        spark, [injected_text, injected_text, *EDGE_CASE_TEXTS], lang=None
    ).withColumn("turns", lit("mine"))
    rows = collect_sorted_by_id(format_chats(docs, model))
    expected_chat = "<|im_start|>user\nhi?<|im_end|>\n<|im_start|>assistant\nno< |im_end|>.<|im_end|>\n"
    assert [row.chat for row in rows[:5]] == [expected_chat, expected_chat, "", "", ""]
    assert [[turn.text for turn in row.turns] for row in rows[5:]] == [
        [text] for text in EDGE_CASE_TEXTS[3:]
    ]


def test_handles_empty_training_data_and_empty_input(spark):
    untrained_model = train_transcript_model(create_df(spark, LABELLED_SCHEMA, []))
    assert format_chats(make_documents(spark, []), untrained_model).collect() == []
    assert format_chats(
        make_documents(spark, ["hello"]), untrained_model
    ).first().turns == [("user", "hello")]
