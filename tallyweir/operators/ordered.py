"""Skew-tolerant running aggregates and adjacent-row lookups per key.

A window function processes all rows of a key in one task. That is the cheapest plan for regular
keys, but it fails for hot keys such as a topic partition or a very common word. Three scans give
the same result at different costs:

* :func:`scan_whole` uses a plain window function.
* :func:`scan_in_blocks` splits each key by a sequence column, such as a partition's offsets.
* :func:`scan_sorted` generates a sequence column for any ordering, at the cost of a sort.

:func:`apply_with_skew_handling` detects hot keys, so that only their rows need that sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count,
    desc_nulls_first,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tallyweir.functions.arithmetic import floor_div
from tallyweir.functions.columns import ColumnOrName, as_column
from tallyweir.operators.skew import build_hot_key_predicate, with_salt
from tallyweir.session import ROWS_PER_TASK, Setting, freeze, shuffle_partitions

BLOCK_SIZE = Setting("spark.tallyweir.blockSize", 16_384)

# Scan a key's block totals in one window unless their count could exceed this many block sizes.
TOTALS_BLOCK_FACTOR = 64

Scan = Callable[..., DataFrame]


@dataclass(frozen=True)
class RunningAggregate:
    """An ``aggregate`` of ``value`` over a key's rows, from the first to the current one."""

    aggregate: Callable[[Column], Column]
    value: Column
    inclusive: bool = True
    backward: bool = False

    def before(self) -> RunningAggregate:
        """Return a copy that excludes the current row."""
        return replace(self, inclusive=False)

    def from_end(self) -> RunningAggregate:
        """Return a copy that aggregates in reverse, starting at the key's last row."""
        return replace(self, backward=True)


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Return the running sum of ``value``."""
    return RunningAggregate(F.sum, as_column(value))


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Return the running maximum of ``value``."""
    return RunningAggregate(F.max, as_column(value))


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Return the running minimum of ``value``."""
    return RunningAggregate(F.min, as_column(value))


def last_seen(value: ColumnOrName) -> RunningAggregate:
    """Return the most recent non-null ``value``. Wrap the value in a struct to include nulls."""
    return RunningAggregate(_last_non_null, as_column(value))


def apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Apply ``transform(rows, scan)`` separately to regular and hot keys, each with a suitable scan."""
    is_hot_key = build_hot_key_predicate(rows, keys)
    if is_hot_key is None:
        return transform(rows, scan_whole)
    regular_result = transform(rows.filter(~is_hot_key), scan_whole)
    return regular_result.unionByName(transform(rows.filter(is_hot_key), scan_sorted))


def scan_whole(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate ``columns``, partitioned by ``keys`` and sorted by ``order``."""
    return rows.withColumns(
        {
            name: _running_window_aggregate(agg, keys, order)
            for name, agg in columns.items()
        }
    )


def get_value_range(rows: DataFrame, column: ColumnOrName) -> int:
    """Return the maximum minus the minimum of ``column``, or 0 if empty. Only that column is read."""
    min_value, max_value = rows.agg(F.min(column), F.max(column)).first()
    return 0 if min_value is None else max_value - min_value


def scan_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    span: int = 0,
    /,
    **columns: RunningAggregate,
) -> DataFrame:
    """Like :func:`scan_whole`, where ``order`` starts with a sequence column with few ties per key.

    Each block of the sequence is aggregated and receives the total of the preceding blocks as one
    extra carry row. One window then covers a single block, and the other has one row per block.

    A sparse sequence yields nearly as many blocks as rows. Pass its :func:`get_value_range` as
    ``span`` to scan the totals recursively, which bounds every window regardless of gaps.
    """
    spark = rows.sparkSession
    sequence = col(order[0])
    block_col = f"_block_of_{order[0]}"
    block_size = max(2, BLOCK_SIZE.get(spark))
    values = rows.withColumn(block_col, floor_div(sequence, block_size))
    values = values.withColumns({name: agg.value for name, agg in columns.items()})
    columns = {name: replace(agg, value=col(name)) for name, agg in columns.items()}

    totals = values.groupBy(*keys, block_col).agg(
        *(_block_total(agg, order).alias(name) for name, agg in columns.items())
    )
    preceding_aggs = {name: agg.before() for name, agg in columns.items()}
    if span // block_size > TOTALS_BLOCK_FACTOR * block_size:
        carry_rows = scan_in_blocks(
            freeze(totals), keys, [block_col], span // block_size, **preceding_aggs
        )
    else:
        carry_rows = scan_whole(totals, keys, [block_col], **preceding_aggs)
    carry_rows = carry_rows.dropna("all", subset=list(columns))
    # Carry rows have a null sequence value, so they sort first in either direction.
    blocks = values.unionByName(carry_rows, allowMissingColumns=True)
    # Fix the partition count: AQE coalesces by compressed size and would recombine identical rows.
    blocks = blocks.repartition(shuffle_partitions(spark), *keys, block_col)
    scanned = scan_whole(blocks, [*keys, block_col], order, **columns)
    return scanned.filter(sequence.isNotNull()).drop(block_col)


def scan_sorted(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Like :func:`scan_whole`, for keys of any size and an ``order`` of any distribution."""
    return scan_in_blocks(
        with_sort_index(rows, *keys, *order), keys, ["place"], **columns
    ).drop("place")


def with_sort_index(rows: DataFrame, *order: ColumnOrName) -> DataFrame:
    """Add ``place``, a unique index that increases with ``order`` and has gaps between partitions.

    Ties are broken by a salt, so even large runs of identical rows are spread across partitions.
    """
    return _sort_and_index(with_salt(rows, "place"), [*order, "place"])


def sort_partition_id(place: ColumnOrName) -> Column:
    """Return the partition ID of sort index ``place``. Partitions are equal, consecutive row ranges."""
    return floor_div(place, ROWS_PER_TASK).cast("int")


def with_row_number(
    rows: DataFrame, name: str, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add column ``name``, a consecutive zero-based row number per key. ``order`` must be unique.

    Sort indexes are consecutive within a partition, so they only need an offset. The offsets are
    broadcast, one per partition plus one per key, so ``keys`` must have a small, fixed cardinality.
    """
    indexed = _sort_and_index(rows, [*keys, *order]).withColumn(
        "_task", sort_partition_id("place")
    )
    preceding_count = F.sum("n").over(Window.partitionBy(*keys).orderBy("_task")) - col(
        "n"
    )
    index_offsets = (
        indexed.groupBy(*keys, "_task")
        .agg(count("*").alias("n"), F.min("place").alias("first_place"))
        .select(*keys, "_task", (preceding_count - col("first_place")).alias("_shift"))
    )
    return (
        indexed.join(broadcast(index_offsets), [*keys, "_task"])
        .withColumn(name, col("place") + col("_shift"))
        .drop("place", "_task", "_shift")
    )


def _sort_and_index(rows: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    num_partitions = shuffle_partitions(rows.sparkSession)
    ordered = rows.repartitionByRange(num_partitions, *order).sortWithinPartitions(
        *order
    )
    # Materialize, since recomputing could sample different range boundaries and change the indexes.
    return freeze(ordered.withColumn("place", monotonically_increasing_id()))


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _block_total(agg: RunningAggregate, order: Sequence[str]) -> Column:
    if agg.aggregate is not _last_non_null:
        return agg.aggregate(agg.value)
    # groupBy does not preserve row order, so select the last value explicitly by sort key.
    last_by = min_by if agg.backward else max_by
    return last_by(agg.value, when(agg.value.isNotNull(), struct(*order)))


def _running_window_aggregate(
    agg: RunningAggregate, keys: Sequence[str], order: Sequence[str]
) -> Column:
    direction = desc_nulls_first if agg.backward else asc_nulls_first
    window_spec = (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, 0 if agg.inclusive else -1)
    )
    return agg.aggregate(agg.value).over(window_spec)
