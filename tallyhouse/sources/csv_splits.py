"""Assemble the lines of Spark's text scan into CSV records within each read task.

Cells may contain line breaks, so a task that starts mid-file cannot know whether it is inside quotes. A first scan
therefore summarises each split of such files for both starting states, and the summaries determine the actual state.
Lines are neither shuffled nor persisted; only records that span a split boundary are reassembled with a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, groupby, pairwise
from operator import itemgetter
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.scratch import materialize
from tallyhouse.session import create_local_df, register_pickle_by_value

register_pickle_by_value(__name__)

# A file is rejected if a record with an unclosed quote exceeds this size.
MAX_RECORD_BYTES = 16 << 20

# Matches a line that starts outside quotes and ends inside them: complete cells followed by an unclosed one.
_UNCLOSED_QUOTE = r'\A(?:(?:"(?:[^"]|"")*")?(?:[^",][^,]*)?,)*"(?:[^"]|"")*\z'

_SUMMARY_SCHEMA = "file string, block bigint, bytes bigint, header binary, records array<bigint>, open_bytes array<bigint>"
_CHUNK_SCHEMA = "file string, header string, first_no bigint, records array<string>"
_FRAGMENT_SCHEMA = "file string, record_no bigint, block bigint, text string"

Split = tuple[str, int]


class UnclosedQuoteError(ValueError):
    """Raised when an unclosed quote prevents a file from being parsed into records."""


@dataclass(frozen=True)
class _SplitPosition:
    """The position of a split within its file. The defaults describe a single-split file."""

    first_no: int = 0
    offset: int = 0
    starts_open: bool = False
    is_last: bool = True


def parse_record_chunks(
    lines_df: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per chunk: ``file``, its ``header`` and consecutive ``records`` numbered from ``first_no``.

    ``lines_df`` is an LF-delimited text scan. The header is record 0. Raises ``UnclosedQuoteError`` for a file with
    a quote that stays open for more than ``max_record_bytes``.
    """
    spark = lines_df.sparkSession
    # Both scans must produce identical splits, even if the cluster is resized between them.
    if spark.conf.get("spark.sql.files.minPartitionNum", None) is None:
        spark.conf.set(
            "spark.sql.files.minPartitionNum", spark.sparkContext.defaultParallelism
        )
    sql_conf = spark._jsparkSession.sessionState().conf()
    split_threshold = min(
        sql_conf.filesMaxPartitionBytes(),
        sql_conf.filesOpenCostInBytes(),
        max_record_bytes,
    )
    metadata_cols = [
        col(f"_metadata.file_{name}") for name in ("path", "block_start", "size")
    ]
    lines_df = lines_df.select(*metadata_cols, col("value").cast("binary")).toDF(
        "file", "block", "size", "line"
    )

    # Safe to collect: one small row per split, no more than the driver already holds for scheduling.
    summaries_df = _map_splits(
        lines_df.where(col("size") > split_threshold),
        partial(_summarise_split, max_record_bytes),
        _SUMMARY_SCHEMA,
    )
    positions, headers, fragment_splits = _resolve_split_positions(
        summaries_df.collect(), max_record_bytes
    )
    if not fragment_splits:
        return _map_splits(
            lines_df, partial(_iter_complete_records, positions, headers), _CHUNK_SCHEMA
        )

    affected_df = lines_df.where(
        col("file").isin(sorted({file for file, _ in fragment_splits}))
    )
    affected_df = affected_df.where(
        col("block").isin(sorted({block for _, block in fragment_splits}))
    )
    sorted_fragments = sort_array(collect_list(struct("block", "text")))["text"]
    grouped_fragments = _map_splits(
        affected_df, partial(_iter_fragments, positions), _FRAGMENT_SCHEMA
    ).groupBy("file", "record_no")
    assembled_df = materialize(
        grouped_fragments.agg(
            array_join(sorted_fragments, "").alias("record"), count("*").alias("parts")
        )
    )
    headers |= dict(
        assembled_df.where("record_no = 0")
        .select("file", col("record").cast("binary"))
        .collect()
    )
    headers_df = create_local_df(
        spark, headers.items(), StructType.fromDDL("file string, header binary")
    )
    cross_split_df = assembled_df.where("parts > 1").join(headers_df, "file")
    cross_split_df = cross_split_df.select(
        "file", col("header").cast("string"), "record_no", array("record")
    )
    return _map_splits(
        lines_df, partial(_iter_complete_records, positions, headers), _CHUNK_SCHEMA
    ).union(cross_split_df)


def _resolve_split_positions(
    summaries: list, max_record_bytes: int
) -> tuple[dict[Split, _SplitPosition], dict[str, bytes], set[Split]]:
    """Return each split's position, the headers found so far, and the splits with fragments of unresolved records."""
    positions = {}
    headers = {}
    fragment_splits = set()
    for file, splits in groupby(
        sorted(summaries, key=itemgetter(0, 1)), key=itemgetter(0)
    ):
        record_no = offset = open_bytes = 0
        for split, next_split in pairwise([*splits, None]):
            starts_open = int(open_bytes > 0)
            positions[file, split.block] = _SplitPosition(
                record_no, offset, bool(starts_open), next_split is None
            )
            if record_no == 0 and not starts_open and split.header:
                headers[file] = split.header
            open_bytes = split.open_bytes[starts_open] + (
                0 if split.records[starts_open] else open_bytes
            )
            if open_bytes > max_record_bytes:
                raise UnclosedQuoteError(
                    f"{unquote(file)} has a quote that is not closed"
                )
            if starts_open or (
                next_split and (open_bytes or file not in headers and record_no == 0)
            ):
                fragment_splits.add((file, split.block))
            record_no = record_no + split.records[starts_open]
            offset = offset + split.bytes
    return positions, headers, fragment_splits


class _RecordAssembler:
    """Assembles consecutive lines into records. ``open_record`` buffers a partial record that is still inside quotes.

    If the lines start inside quotes, the first record is prefixed with a quote and a line break.
    """

    def __init__(self, starts_open: bool):
        self.open_record = b'"' if starts_open else b""

    def feed(self, lines: pa.Array, has_trailing_newline: bool = True) -> pa.Array:
        """Return the non-empty records completed by these lines, without line terminators."""
        if self.open_record:
            lines = pa.concat_arrays([pa.array([self.open_record]), lines])
        quoted_indices = np.flatnonzero(pc.match_substring(lines, '"'))
        quoted_lines = lines.take(quoted_indices)
        prefixed_lines = pc.binary_join_element_wise(b'"', quoted_lines, b"")
        ends_in_quotes = [
            pc.match_substring_regex(text, _UNCLOSED_QUOTE)
            for text in (quoted_lines, prefixed_lines)
        ]
        transitions = np.column_stack(ends_in_quotes).tolist()
        quote_states = np.fromiter(
            accumulate(
                transitions,
                lambda in_quotes, transition: transition[in_quotes],
                initial=False,
            ),
            bool,
        )
        record_ends = (
            np.flatnonzero(
                ~np.repeat(quote_states, np.diff(np.r_[0, quoted_indices, len(lines)]))
            )
            + 1
        )

        offsets = np.r_[0, record_ends].astype(np.int32)
        self.open_record = b"\n".join(lines[offsets[-1] :].to_pylist())
        records = pc.binary_join(pa.ListArray.from_arrays(offsets, lines), b"\n")
        ends_in_crlf = pc.and_(
            pc.ends_with(records, "\r"),
            (record_ends < len(lines)) | has_trailing_newline,
        )
        records = pc.if_else(ends_in_crlf, pc.binary_slice(records, 0, -1), records)
        return records.filter(pc.greater(pc.binary_length(records), 0))


def _summarise_split(
    max_record_bytes: int, split: Split, size: int, line_batches: Iterable[pa.Array]
) -> Iterator[list]:
    assemblers, record_counts, bytes_read, header = (
        [_RecordAssembler(False), _RecordAssembler(True)],
        [0, 0],
        0,
        None,
    )
    for lines in line_batches:
        bytes_read += _count_bytes_with_newlines(lines)
        for starts_open, assembler in enumerate(assemblers):
            if len(assembler.open_record) <= max_record_bytes:
                records = assembler.feed(lines)
                if not starts_open and not record_counts[starts_open] and len(records):
                    header = records[0].as_py()
                record_counts[starts_open] += len(records)
    yield [
        [value]
        for value in (
            *split,
            bytes_read,
            header,
            record_counts,
            [len(assembler.open_record) for assembler in assemblers],
        )
    ]


def _iter_numbered_records(
    position: _SplitPosition, size: int, line_batches: Iterable[pa.Array]
) -> Iterator[tuple[int, pa.Array, bool]]:
    """Yield a split's records in chunks of (first record number, records, whether they are complete)."""
    assembler = _RecordAssembler(position.starts_open)
    record_no = position.first_no
    offset = position.offset
    for lines, next_lines in pairwise(chain(line_batches, [None])):
        offset += _count_bytes_with_newlines(lines)
        is_eof = next_lines is None and position.is_last
        # The scan strips line breaks and the BOM, so a trailing newline can only be inferred from the file size.
        has_trailing_newline = not is_eof or size - offset in (0, 3)
        records = assembler.feed(lines, has_trailing_newline)
        if is_eof and assembler.open_record:
            records = pa.concat_arrays(
                [
                    records,
                    pa.array([assembler.open_record + b"\n" * has_trailing_newline]),
                ]
            )
        skip = int(
            position.starts_open and record_no == position.first_no and len(records) > 0
        )
        if skip:
            yield record_no, pc.binary_slice(records[:1], 1, size + 2), False
        yield record_no + skip, records[skip:], True
        record_no += len(records)
    if assembler.open_record and not position.is_last:
        yield record_no, pa.array(
            [
                assembler.open_record[
                    position.starts_open and record_no == position.first_no :
                ]
            ]
        ), False


def _iter_complete_records(
    positions: dict[Split, _SplitPosition],
    headers: dict[str, bytes],
    split: Split,
    size: int,
    line_batches: Iterable[pa.Array],
) -> Iterator[list]:
    header = headers.get(split[0])
    for record_no, records, is_complete in _iter_numbered_records(
        _get_split_position(positions, split), size, line_batches
    ):
        if is_complete and len(records):
            header = records[0].as_py() if record_no == 0 else header
            chunk = pa.ListArray.from_arrays(
                [0, len(records)], records.view(pa.string())
            )
            yield [[split[0]], pa.array([header]).view(pa.string()), [record_no], chunk]


def _iter_fragments(
    positions: dict[Split, _SplitPosition],
    split: Split,
    size: int,
    line_batches: Iterable[pa.Array],
) -> Iterator[list]:
    for record_no, records, is_complete in _iter_numbered_records(
        _get_split_position(positions, split), size, line_batches
    ):
        if len(records) and (record_no == 0 or not is_complete):
            yield [[split[0]], [record_no], [split[1]], records[:1].view(pa.string())]


def _get_split_position(
    positions: dict[Split, _SplitPosition], split: Split
) -> _SplitPosition:
    if split[1] and split not in positions:
        raise RuntimeError(
            f"{split[0]} changed, or was split differently, between two scans"
        )
    return positions.get(split, _SplitPosition())


def _count_bytes_with_newlines(lines: pa.Array) -> int:
    return pc.sum(pc.binary_length(lines)).as_py() + len(lines)


def _map_splits(lines_df: DataFrame, func: partial, schema: str) -> DataFrame:
    """Apply ``func(split, file size, line batches)`` to each split. It must yield each batch as a list of columns."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_line_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.Array]]:
        for file, block, size, line in (
            batch.columns for batch in batches if batch.num_rows
        ):
            boundaries = np.flatnonzero(
                pc.or_(
                    pc.not_equal(file[1:], file[:-1]),
                    pc.not_equal(block[1:], block[:-1]),
                )
            )
            for start, stop in pairwise([0, *(boundaries + 1).tolist(), len(line)]):
                yield (
                    (file[start].as_py(), block[start].as_py()),
                    size[start].as_py(),
                ), line[start:stop]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (split, size), split_batches in groupby(
            iter_line_batches(batches), key=itemgetter(0)
        ):
            for columns in func(
                split, size, (lines.cast(pa.binary()) for _, lines in split_batches)
            ):
                yield pa.record_batch(columns, schema=arrow_schema)

    return lines_df.mapInArrow(process_partition, schema)
