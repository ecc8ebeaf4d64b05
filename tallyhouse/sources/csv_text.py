"""Split CSV text into records and cells with column expressions.

Spark's CSV source is unsuitable for these feeds. It applies one file's header to all files, rewrites or
misreads line breaks when LF and CRLF are mixed, cannot distinguish empty cells from missing ones, and must
read each file in a single task in multiline mode.

CSV dialect: commas separate cells, and records end in LF, CRLF or the end of the text. A leading
byte-order mark and empty lines are skipped. A quote opens a quoted cell only at the start of a cell;
quoted cells may contain commas, line breaks and doubled quotes. Backslash is not an escape character.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_remove,
    col,
    concat,
    flatten,
    get,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substr,
    transform,
    transform_values,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED = r'"(?:[^"]++|"")*+(?:"|\z)'
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED}|"|\r(?!\n))++'
_CELL_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*+)"
_QUOTED_CONTENT = r'\A"((?:[^"]++|"")*+)"?'


def strip_bom(text: Column) -> Column:
    """Remove the leading byte-order mark, if present."""
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def split_records(text: Column) -> Column:
    """Split text into non-empty records without line terminators. An unclosed quote consumes the remaining text."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def extract_first_record(text: Column) -> Column:
    """Return ``split_records`` limited to its first element, without scanning the rest of the text."""
    return array_remove(array(regexp_extract(text, _RECORD, 0)), "")


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells."""

    def unquote(cell: Column) -> Column:
        content = replace(
            regexp_replace(cell, _QUOTED_CONTENT, "$1"), lit('""'), lit('"')
        )
        return when(cell.startswith('"'), content).otherwise(cell)

    cells = regexp_extract_all(concat(lit(","), record), lit(_CELL_AFTER_COMMA), 1)
    return when(record.contains('"'), transform(cells, unquote)).otherwise(
        split(record, ",")
    )


def join_cells(cells: Column) -> Column:
    """Format cells as a CSV record, the inverse of ``split_cells``. Nulls are written as empty cells."""

    def quote(cell: Column) -> Column:
        quoted = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
        return when(cell.rlike(f'[,"\r\n{_BYTE_ORDER_MARK}]'), quoted).otherwise(cell)

    return array_join(transform(cells, quote), ",", "")


def parse_header(text: Column) -> Column:
    """Return the column names from the first record, or an empty array for empty text."""
    return flatten(transform(extract_first_record(strip_bom(text)), split_cells))


def parse_records(
    df: DataFrame,
    text_col: str,
    per_text_cols: Mapping[str, Column],
    first_record: int = 1,
) -> DataFrame:
    """Explode each CSV text into one row per record, with the other columns, ``header``, ``record_no`` and ``cells``.

    ``per_text_cols`` are computed once per text. The header is record 0 and is excluded by default.
    """
    with_header_df = df.withColumn("header", parse_header(col(text_col))).withColumns(
        dict(per_text_cols)
    )
    passthrough_cols = [name for name in with_header_df.columns if name != text_col]
    records = posexplode(split_records(strip_bom(col(text_col)))).alias(
        "record_no", "record"
    )
    return (
        with_header_df.select(*passthrough_cols, records)
        .filter(col("record_no") >= first_record)
        .select(
            *passthrough_cols,
            col("record_no").cast("bigint"),
            split_cells(col("record")).alias("cells"),
        )
    )


@dataclass(frozen=True)
class HeaderBinding:
    """Looks up a record's cells by exact header name. Duplicate names resolve to the first occurrence."""

    names: Sequence[str]

    @property
    def per_file(self) -> dict[str, Column]:
        """Columns required by the other methods. Pass them to the reader so each header is searched only once."""

        def find_index(name: Column) -> Column:
            return array_position("header", name).cast("int") - 1

        extra_names = array_except("header", lit(list(self.names)))
        return {
            "_places": transform(lit(list(self.names)), find_index),
            "_others": when(
                size(extra_names) > 0,
                map_from_arrays(extra_names, transform(extra_names, find_index)),
            ),
        }

    def has_column(self, name: str) -> Column:
        return self._place(name) >= 0

    def cell(self, name: str) -> Column:
        """Return the named cell, or null if the header lacks the column or the record is too short."""
        return get("cells", self._place(name)).alias(name)

    def other_cells(self) -> Column:
        """Return a map of extra column names to cells, or null if the header has no extra columns."""
        return transform_values("_others", lambda _, index: get("cells", index)).alias(
            "other_cells"
        )

    def _place(self, name: str) -> Column:
        return get("_places", self.names.index(name))
