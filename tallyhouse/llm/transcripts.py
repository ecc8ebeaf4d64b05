"""Parse chat transcripts in any layout into canonical turns, using a hidden Markov model (HMM) over their lines.

A line's hidden state is a role and a kind: it starts a turn with a speaker marker, starts one without, or continues
one. A line such as "Note: ..." inside an answer therefore need not start a turn, and the roles of unknown speakers are
inferred from the order and features of their turns. The model is trained in Spark by counting transitions and
emissions in transcripts with labelled lines.
"""

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    lit,
    regexp_replace,
    transform,
)

from tallyhouse.llm.blocks import map_blocks, with_block_results

KINDS = MARKED, UNMARKED, CONTINUED = ("marked", "unmarked", "continued")

TURNS_SCHEMA = "array<struct<role: string, text: string>>"

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_TIME = r"(?:\[?\d{1,2}:\d\d(?::\d\d)?\]? )?"
_NAME = r"([^\W\d_][\w.'-]{0,23}(?: [\w.'-]{1,24})?)"

# Speaker marker formats: "Ann:", "### Ann", "**Ann:**", "[Ann]" and "<Ann>", each with an optional timestamp prefix.
MARKERS = [
    re.compile(rf"{_TIME}{marker_format}(?: |\Z)")
    for marker_format in (
        rf"{_NAME}:",
        rf"#{{1,4}} {_NAME}(?::|\Z)",
        rf"\*\*{_NAME}(?::\*\*|\*\*:?)",
        rf"\[{_NAME}\]:?",
        rf"<\|?{_NAME}\|?>:?",
    )
]

NAME_BUCKETS = 1 << 14

# Cardinality of each line feature: marker format, speaker name, name recurrence, line length, text length up to the
# next recurring marker or blank line, last character, and type of the previous line.
FEATURE_SIZES = (len(MARKERS) + 1, NAME_BUCKETS, 7, 13, 13, 5, 3)
FEATURE_OFFSETS = np.cumsum([0, *FEATURE_SIZES])

# Pseudocount for additive smoothing.
SMOOTHING = 0.1


class TranscriptLines:
    """A transcript's lines, their ``bodies`` with markers stripped, and one row of ``features`` per line."""

    def __init__(self, transcript: str | None):
        self.texts = (
            re.split(r"\r?\n", transcript)
            if transcript and not transcript.isspace()
            else []
        )
        markers = [_parse_marker(text) for text in self.texts]
        self.bodies = [body for _, _, body in markers]
        name_counts = Counter(name for format_id, name, _ in markers if format_id)
        is_blank = [not text.strip() for text in self.texts]

        remaining_lengths = [0] * (len(markers) + 1)
        for i in reversed(range(len(markers))):
            ends_segment = (
                i + 1 == len(markers)
                or is_blank[i + 1]
                or name_counts[markers[i + 1][1]] > 1
            )
            remaining_lengths[i] = len(self.bodies[i]) + (
                0 if ends_segment else remaining_lengths[i + 1]
            )

        rows, seen_names, last_name = [], set(), None
        for i, (format_id, name, body) in enumerate(markers):
            if not format_id:
                recurrence = 0 if markers[0][0] else 1
            elif name_counts[name] == 1:
                recurrence = 2 if format_id == markers[0][0] else 3
            else:
                recurrence = (
                    4 if name not in seen_names else 5 if name == last_name else 6
                )
                seen_names.add(last_name := name)
            name_bucket = (
                1 + zlib.crc32(name.encode()) % (NAME_BUCKETS - 1) if format_id else 0
            )
            length_bins = [
                min(length.bit_length(), 12)
                for length in (len(body.strip()), remaining_lengths[i])
            ]
            punctuation = ".?!:".find(body.rstrip()[-1:] or " ") + 1
            rows.append(
                [
                    format_id,
                    name_bucket,
                    recurrence,
                    *length_bins,
                    punctuation,
                    is_blank[i - 1] if i else 2,
                ]
            )
        self.features = (
            np.array(rows, np.int64).reshape(-1, len(FEATURE_SIZES))
            + FEATURE_OFFSETS[:-1]
        )


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities, one column per state. The last row of ``transitions`` is the initial distribution."""

    roles: tuple[str, ...]
    transitions: np.ndarray
    emissions: np.ndarray

    def parse(self, transcripts: pa.Array) -> list[list]:
        return [
            [
                self._turns(TranscriptLines(transcript))
                for transcript in transcripts.to_pylist()
            ]
        ]

    def likeliest_states(self, features: np.ndarray) -> list[int]:
        """Return the Viterbi path, breaking ties by the lowest state index."""
        if not len(features):
            return []
        emission_scores = sum(self.emissions[feature] for feature in features.T)
        best_scores = self.transitions[-1] + emission_scores[0]
        backpointers = np.zeros(emission_scores.shape, np.int16)
        for i in range(1, len(emission_scores)):
            path_scores = best_scores[:, None] + self.transitions[:-1]
            best_scores, backpointers[i] = path_scores.max(axis=0) + emission_scores[
                i
            ], path_scores.argmax(axis=0)
        states = [int(best_scores.argmax())]
        for i in range(len(emission_scores) - 1, 0, -1):
            states.append(int(backpointers[i, states[-1]]))
        return states[::-1]

    def _turns(self, lines: TranscriptLines) -> list[dict]:
        turns: list[tuple[str, list[str]]] = []
        for state, text, body in zip(
            self.likeliest_states(lines.features), lines.texts, lines.bodies
        ):
            role, kind = self.roles[state // len(KINDS)], KINDS[state % len(KINDS)]
            if kind != CONTINUED:
                turns.append((role, []))
            turns[-1][1].append(body if kind == MARKED else text)
        return [
            {"role": role, "text": "\n".join(texts).strip()} for role, texts in turns
        ]


def train_transcript_model(
    labelled_df: DataFrame, roles: tuple[str, ...] = ("user", "assistant", "system")
) -> TranscriptModel:
    """Train an HMM on all rows of ``text`` and ``line_labels``, which has a struct of ``role`` and ``kind`` per line.

    Valid kinds are listed in ``KINDS``. Lines with a null, missing or unknown label are ignored. An empty table yields
    a model that is uniform over all allowed outcomes.
    """
    states = [(role, kind) for role in roles for kind in KINDS]
    schema = "event bigint, state bigint, times bigint"
    partial_counts = map_blocks(
        labelled_df.select("text", "line_labels"),
        partial(_count_events, states),
        schema,
    )
    event_ids, state_ids, totals = (
        partial_counts.groupBy("event", "state").agg(F.sum("times")).toArrow().columns
    )
    counts = np.zeros((FEATURE_OFFSETS[-1] + len(states) + 1, len(states)))
    counts[event_ids.to_numpy(), state_ids.to_numpy()] = totals.to_numpy()
    *emission_counts, transitions = np.split(counts, FEATURE_OFFSETS[1:])

    prev_roles = [*(role for role, _ in states), None]
    allowed = np.array(
        [
            [kind != CONTINUED or role == prev_role for role, kind in states]
            for prev_role in prev_roles
        ]
    )
    transitions = (transitions + SMOOTHING) / ((transitions + SMOOTHING) * allowed).sum(
        axis=1, keepdims=True
    )
    emissions = np.concatenate(
        [_to_log_probabilities(feature_counts) for feature_counts in emission_counts]
    )
    # Value 0 of the first feature means "no marker", which a marked state cannot emit.
    emissions[0, [kind == MARKED for _, kind in states]] = -np.inf
    return TranscriptModel(
        roles, np.where(allowed, np.log(transitions), -np.inf), emissions
    )


def format_chats(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Add ``turns``, parsed from the full ``text``, and ``chat``, their canonical rendering.

    Markers and whitespace around each turn are stripped; all other text is preserved. A null or blank text yields no
    turns and an empty chat. Existing columns with either name are replaced. Rows are parsed independently, so
    duplicates and nulls in other columns do not affect the result.
    """
    parsed = with_block_results(transcripts, model.parse, f"turns {TURNS_SCHEMA}")
    return parsed.withColumn("chat", render_turns(col("turns")))


def render_turns(turns: Column) -> Column:
    """Render turns as ChatML. Control tokens inside a text are escaped with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        escaped_text = regexp_replace(turn["text"], r"<(?=\|im_(?:start|end)\|>)", "< ")
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), escaped_text, lit(TURN_END + "\n")
        )

    return array_join(transform(turns, render_turn), "")


def _parse_marker(line: str) -> tuple[int, str | None, str]:
    """Return the 1-based marker format (0 if there is no marker), the speaker name, and the rest of the line."""
    for format_id, pattern in enumerate(MARKERS, start=1):
        if match := pattern.match(line):
            return format_id, match[1].lower(), line[match.end() :]
    return 0, None, line


def _count_events(
    states: list[tuple[str, str]], transcripts: pa.Array, labels: pa.Array
) -> list[np.ndarray]:
    """Count the emissions and incoming transitions of each state."""
    state_to_id = {state: i for i, state in enumerate(states)}
    counts = Counter()
    for transcript, line_labels in zip(transcripts.to_pylist(), labels.to_pylist()):
        prev_state = len(states)
        for features, label in zip(
            TranscriptLines(transcript).features.tolist(), line_labels or []
        ):
            state = state_to_id.get((label["role"], label["kind"])) if label else None
            if state is not None:
                transition = (
                    [] if prev_state is None else [FEATURE_OFFSETS[-1] + prev_state]
                )
                counts.update((event, state) for event in features + transition)
            prev_state = state
    return list(
        np.array([(*pair, count) for pair, count in counts.items()], np.int64)
        .reshape(-1, 3)
        .T
    )


def _to_log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Convert counts to smoothed log probabilities. Unseen values, such as a new speaker name, favour no state."""
    seen = counts.any(axis=1, keepdims=True)
    return seen * np.log(
        (counts + SMOOTHING) / (counts.sum(axis=0) + SMOOTHING * max(seen.sum(), 1))
    )
