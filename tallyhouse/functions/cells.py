"""Parse raw string cells from feeds into typed values.

Every parser returns null for invalid input, regardless of the session's ANSI mode or time zone.
Whitespace is not trimmed. The regexes are needed because Spark's casts alone are too lenient: they accept
``" 5"`` as an integer and ``"2024"`` as a timestamp.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_substr,
    substring,
    substring_index,
    when,
)

# Strings treated as missing values.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Accepted boolean strings (case-insensitive).
TRUE_TOKENS = ("true", "t", "yes", "y", "on", "1")
FALSE_TOKENS = ("false", "f", "no", "n", "off", "0")

_INTEGER = r"[+-]?[0-9]++(?:\.0++)?"
_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME_OF_DAY = rf"[T ]{_HOUR_MINUTE}(?::[0-5][0-9](?:\.[0-9]{{1,6}})?)?"
_ZONE = rf"(?:Z|[+-]{_HOUR_MINUTE})?"
_TIME_BEFORE_ZONE = rf"\A{_DATE}(?:{_TIME_OF_DAY}(?={_ZONE}\z)|\z)"


def is_present(cell: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Check that the cell is neither null nor a ``missing`` token. Never returns null."""
    return cell.isNotNull() & ~cell.isin(*missing)


def present(cell: Column, missing: Sequence[str] = MISSING_TOKENS) -> Column:
    """Replace ``missing`` tokens with null."""
    return when(~cell.isin(*missing), cell)


def is_full_match(cell: Column, pattern: str) -> Column:
    """Check whether the whole cell matches. Unlike ``$``, this does not allow a trailing newline."""
    return cell.rlike(rf"\A(?:{pattern})\z")


def to_int(cell: Column) -> Column:
    """Parse a 32-bit integer. Accepts ``+07`` and ``5.0``, but not ``5.5`` or ``1e3``."""
    return when(
        is_full_match(cell, _INTEGER), substring_index(cell, ".", 1).try_cast("int")
    )


def to_double(cell: Column) -> Column:
    """Parse a decimal number with an optional exponent."""
    return when(is_full_match(cell, _NUMBER), cell.try_cast("double"))


def to_boolean(cell: Column) -> Column:
    """Parse a boolean from ``TRUE_TOKENS`` or ``FALSE_TOKENS``, ignoring case."""
    token = lower(cell)
    return when(token.isin(*TRUE_TOKENS), True).when(token.isin(*FALSE_TOKENS), False)


def to_date(cell: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return when(is_full_match(cell, _DATE), cell.try_cast("date"))


def to_time(cell: Column) -> Column:
    """Parse an ISO 8601 date or datetime as TIMESTAMP_NTZ. Any UTC offset is dropped, not applied."""
    return regexp_substr(cell, lit(_TIME_BEFORE_ZONE)).try_cast("timestamp_ntz")


def to_day(cell: Column) -> Column:
    """Parse only the date part of a value that ``to_time`` accepts. Cheaper than parsing the full timestamp."""
    return when(
        cell.rlike(_TIME_BEFORE_ZONE),
        substring(cell, 1, len("YYYY-MM-DD")).try_cast("date"),
    )


def to_binary(cell: Column) -> Column:
    """Encode the cell as UTF-8 bytes."""
    return present(cell).cast("binary")


# A parser for each type a contract may declare, keyed by Spark type name.
PARSERS: dict[str, Callable[[Column], Column]] = {
    "string": present,
    "int": to_int,
    "double": to_double,
    "boolean": to_boolean,
    "date": to_date,
    "timestamp_ntz": to_time,
    "binary": to_binary,
}
