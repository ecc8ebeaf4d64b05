"""Skew-resistant running aggregates per key.

A window partitioned by SKU sorts a hot SKU's entire history on one core. Here, a key with too many rows
for one task is range-partitioned into slices of consecutive rows, using sampled boundaries.
The window runs within each slice, and the aggregates of the preceding slices are merged in afterwards.
Sampling only affects load balancing: any boundaries give the same exact result.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    greatest,
    least,
    lit,
    row_number,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from tallyhouse.operators.joins import fits_broadcast
from tallyhouse.scratch import materialize
from tallyhouse.session import shuffle_partitions

MIN_SLICE_ROWS = 1_000
MAX_SLICE_ROWS = 4_000_000
# Limits the number of slice boundaries embedded in the query plan, regardless of input size.
MAX_SLICES = 65_536
SAMPLES_PER_SLICE = 16

_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Running:
    """A running aggregate over a key's rows. ``merge`` combines two partial results, either of which may be null."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    includes_row: bool = True
    of_sum: str | None = None

    def before_row(self) -> "Running":
        """Return the same aggregate over the preceding rows only; it is null for a key's first row."""
        return replace(self, includes_row=False)


def running_sum(value: Column) -> Running:
    return Running(
        value, F.sum, lambda left, right: coalesce(left + right, left, right)
    )


def running_count() -> Running:
    """Return the 1-based row number within each key, as a 64-bit integer."""
    return running_sum(lit(1))


def running_min(value: Column) -> Running:
    return Running(value, F.min, least)


def running_max(value: Column) -> Running:
    return Running(value, F.max, greatest)


def running_sum_min(name: str) -> Running:
    """Return the running minimum of the running sum that the same scan computes as ``name``."""
    return Running(col(name), F.min, least, of_sum=name)


class KeyedOrder:
    """An ascending row order per key, with slice boundaries for skewed keys.

    The constructor counts and samples ``rows``, so materialize them first if they are expensive to compute.
    With no keys, all rows form one sequence.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        slice_rows: int | None = None,
    ) -> None:
        self.keys, self.order = list(keys), list(order_by)
        self._key_hash = "xxhash64(0" + "".join(f", `{key}`" for key in keys) + ")"
        self._position = struct(expr(self._key_hash).alias("_key"), *order_by)
        self._position_type = rows.select(self._position).schema[0].dataType
        self._cuts = self._choose_cuts(rows, slice_rows)

    def scan(self, rows: DataFrame, **measures: Running) -> DataFrame:
        """Add a running aggregate column for each measure.

        The result has a ``_slice`` column, null for keys that are not split. Rows of split keys are read once
        eagerly to compute the slice totals, and the result then needs a single window pass.
        """
        if not self._cuts:
            return self._within_slices(
                rows.withColumn("_slice", lit(None).cast("int")), measures
            )

        # Use a SQL string, since ``isin`` would send potentially thousands of keys to the JVM one at a time.
        skewed_keys = ", ".join(
            sorted({str(json.loads(boundary)["_key"]) for boundary in self._cuts})
        )
        is_skewed = expr(f"{self._key_hash} IN ({skewed_keys})")
        if "_slice" not in rows.columns:
            rows = rows.withColumn("_slice", when(is_skewed, self._cuts_passed()))
        offsets = materialize(self._carried(rows.filter(is_skewed), measures))
        join_condition = [
            col(name).eqNullSafe(col(f"_of_{name}")) for name in (*self.keys, "_slice")
        ]
        return (
            self._within_slices(rows, measures)
            .join(
                broadcast(offsets) if fits_broadcast(offsets) else offsets,
                join_condition,
                "left",
            )
            .withColumns(
                {
                    name: m.merge(col(f"_to_{name}"), _apply_slice_offset(name, m))
                    for name, m in measures.items()
                }
            )
            .drop(*offsets.columns)
        )

    def within_slice(self, measure: Running) -> Column:
        """Return a running aggregate that resets in each slice of the ``scan`` output. Needs no extra shuffle."""
        frame_end = Window.currentRow if measure.includes_row else -1
        window = Window.partitionBy(*self.keys, *["_slice"] * bool(self._cuts)).orderBy(
            *self.order
        )
        return measure.aggregate(measure.value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    def _within_slices(
        self, rows: DataFrame, measures: Mapping[str, Running]
    ) -> DataFrame:
        base_df = rows.withColumns(
            {name: self.within_slice(m) for name, m in measures.items() if not m.of_sum}
        )
        return base_df.withColumns(
            {name: self.within_slice(m) for name, m in measures.items() if m.of_sum}
        )

    def _carried(self, rows: DataFrame, measures: Mapping[str, Running]) -> DataFrame:
        """Aggregate each measure over the preceding slices. Returns one row per slice, except each key's first."""
        group_cols = [*self.keys, "_slice"]
        window = Window.partitionBy(*self.keys).orderBy("_slice")
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        sums = {m.of_sum: measures[m.of_sum] for m in measures.values() if m.of_sum}
        aggregates = [
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        ]
        slices = self._within_slices(rows, sums).groupBy(*group_cols).agg(*aggregates)
        for name, measure in sorted(
            measures.items(), key=lambda item: bool(item[1].of_sum)
        ):
            slices = slices.withColumn(
                f"_to_{name}",
                measure.aggregate(_apply_slice_offset(name, measure)).over(preceding),
            )
        offsets = slices.withColumn("_slice_no", row_number().over(window)).filter(
            col("_slice_no") > 1
        )
        return offsets.select(
            *[col(name).alias(f"_of_{name}") for name in group_cols],
            *[f"_to_{n}" for n in measures],
        )

    def _choose_cuts(self, rows: DataFrame, slice_rows: int | None) -> list[str]:
        """Return sorted slice boundaries as JSON, about ``slice_rows`` rows apart within each key above that size."""
        row_count = rows.count()
        if slice_rows is None:
            rows_per_task = row_count // (4 * shuffle_partitions(rows.sparkSession))
            slice_rows = min(max(rows_per_task, MIN_SLICE_ROWS), MAX_SLICE_ROWS)
        slice_rows = max(slice_rows, row_count // MAX_SLICES)
        if row_count <= slice_rows:
            return []
        stride = min(SAMPLES_PER_SLICE, slice_rows)
        sample = rows.select(self._position.alias("at")).sample(
            stride / slice_rows, seed=0
        )
        numbered = sample.withColumn(
            "no", row_number().over(Window.partitionBy("at._key").orderBy("at"))
        )
        # One boundary per ``slice_rows`` rows gives at most about MAX_SLICES boundaries.
        boundaries = (
            numbered.filter(col("no") % stride == 0).orderBy("at").limit(2 * MAX_SLICES)
        )
        return [
            boundary
            for (boundary,) in boundaries.select(to_json("at", _JSON_OPTIONS)).collect()
        ]

    def _cuts_passed(self) -> Column:
        """Count the slice boundaries at or before the row, using binary search."""
        boundaries = from_json(
            lit(f"[{','.join(self._cuts)}]"),
            ArrayType(self._position_type),
            _JSON_OPTIONS,
        )
        strides = array(
            *[lit(1 << bit) for bit in reversed(range(len(self._cuts).bit_length()))]
        )

        def binary_search(position: Column) -> Column:
            def advance(index: Column, stride: Column) -> Column:
                return when(
                    get(boundaries, index + stride - 1) <= position, index + stride
                ).otherwise(index)

            return F.aggregate(strides, lit(0), advance)

        # Pass the position as a lambda argument so it is evaluated once instead of at every step.
        return transform(array(self._position), binary_search)[0]


def _apply_slice_offset(name: str, measure: Running) -> Column:
    """Return the slice-local measure, offsetting a running sum's minimum by the sum of the preceding slices."""
    return (
        col(name) + coalesce(f"_to_{measure.of_sum}", lit(0))
        if measure.of_sum
        else col(name)
    )


def scan(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **measures: Running
) -> DataFrame:
    """Add running aggregates per key, computed in ascending ``order_by`` order."""
    return KeyedOrder(rows, keys, order_by).scan(rows, **measures).drop("_slice")
