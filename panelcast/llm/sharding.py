"""Partition a corpus into contiguous shards, minimizing the largest shard without splitting any group.

Each group's cumulative end offset in bytes is a candidate shard boundary. A binary search finds the smallest
capacity at which greedy packing fits the whole corpus. It runs on a coarse sketch of the end offsets, which Spark
refines only around the chosen boundaries, so the result is exact while the groups stay distributed.
Full rows are not involved in the search; a final join attaches their shard and slot.
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    when,
)

from panelcast.functions.reshape import create_small_dataframe
from panelcast.llm.columns import text_digest, to_valid_utf8, unpack_row, pack_row
from panelcast.llm.ordering import with_prefix_sums
from panelcast.operators.joins import join_null_safe
from panelcast.workspace import materialize

# Each sketch refinement collects on the order of 2**SKETCH_BITS intervals, regardless of corpus size.
SKETCH_BITS = 16


def text_size(column: str = "text") -> Column:
    """Return a text's size in a shard: its UTF-8 byte length (0 if null) plus one separator byte."""
    return octet_length(to_valid_utf8(column)).cast("long") + 1


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    size: Column | None = None,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot``, a consecutive zero-based index within that shard.

    Rows with the same ``group`` (by default, the same text) stay contiguous. Groups are ordered by minimum
    ``doc_id``, then by group key, and rows within a group by ``doc_id``, with null ids last. ``size`` defaults to
    ``text_size``; null sizes and sizes below 1 count as 1. Null and empty texts form one group, duplicate rows
    each get a slot, and existing ``shard`` or ``slot`` columns are overwritten. Shards are empty only when there
    are fewer groups than shards. Empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError(f"There must be at least one shard, not {n_shards}")
    group = text_digest("text") if group is None else group
    size = greatest(text_size() if size is None else size.cast("long"), lit(1))
    row_id = monotonically_increasing_id().alias("handle")
    packed_docs = materialize(
        docs.select(
            pack_row(docs), row_id, "doc_id", group.alias("group"), size.alias("size")
        )
    )
    rows = packed_docs.drop("row")
    rows = join_null_safe(
        rows,
        rows.groupBy("group").agg(F.min("doc_id").alias("first_id")),
        ["group"],
        "inner",
    )
    sum_columns = {"bytes_before": col("size"), "rows_before": lit(1)}
    rows = materialize(
        with_prefix_sums(rows, ["first_id", "group", "doc_id", "handle"], sum_columns)
    )

    group_ends = (
        rows.groupBy("group")
        .agg(F.max(col("bytes_before") + col("size")).alias("end"))
        .select("end")
    )
    boundaries = find_minimax_boundaries(materialize(group_ends), n_shards, sketch_bits)
    rows = rows.withColumn(
        "shard", _bisect_boundaries(col("bytes_before"), boundaries, 0, len(boundaries))
    )
    shard_starts = rows.groupBy("shard").agg(F.min("rows_before")).collect()
    rows = rows.join(
        broadcast(
            create_small_dataframe(
                docs.sparkSession, shard_starts, "shard INT, first_row BIGINT"
            )
        ),
        "shard",
    )
    assignments = rows.select(
        "handle", "shard", (col("rows_before") - col("first_row")).alias("slot")
    )
    return unpack_row(
        packed_docs.join(assignments, "handle").select("row", "shard", "slot")
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by shard, with files in slot order."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)


def find_minimax_boundaries(
    group_ends: DataFrame, n_shards: int, sketch_bits: int = SKETCH_BITS
) -> list[int]:
    """Choose ``n_shards - 1`` boundaries from the positive ``end`` offsets to minimize the largest shard."""
    total = group_ends.agg(F.max("end")).first()[0] or 0
    sketch = _Outline(group_ends, total, max(1, sketch_bits - n_shards.bit_length()))
    while True:
        capacity = bisect_left(
            range(total),
            True,
            key=lambda candidate: sketch.fill(candidate, n_shards)[-1] == total,
        )
        if not sketch.refine(sketch.fill(capacity, n_shards)):
            break
    while True:
        boundaries, probed_offsets = _balance_boundaries(sketch, capacity, n_shards)
        if not sketch.refine(probed_offsets):
            return boundaries


def _balance_boundaries(
    sketch: "_Outline", capacity: int, n_shards: int
) -> tuple[list[int], list[int]]:
    """Choose boundaries that balance shards within ``capacity``; greedy packing leaves all slack in the last shard.

    Also returns every offset the choice depends on.
    """
    lower_bounds = [sketch.total]
    for _ in range(n_shards - 1):
        lower_bounds.append(sketch.at_or_after(lower_bounds[-1] - capacity))
    boundaries = [0]
    probed_offsets = list(lower_bounds)
    for remaining in range(n_shards - 1, 0, -1):
        even_split = sketch.at_or_before(
            boundaries[-1] + (sketch.total - boundaries[-1]) // (remaining + 1)
        )
        next_group_end = sketch.at_or_after(boundaries[-1] + 1)
        probed_offsets += [even_split, next_group_end]
        boundaries.append(max(even_split, next_group_end, lower_bounds[remaining]))
    return boundaries[1:], probed_offsets


class _Outline:
    """A sketch of the group end offsets: disjoint intervals that cover them all and whose endpoints are group ends.

    Every offset in an interval is treated as a group end until the interval is refined. A capacity that is infeasible
    on the sketch is therefore infeasible on the data, and one whose boundaries are all interval endpoints is feasible.
    """

    def __init__(self, group_ends: DataFrame, total: int, step_bits: int) -> None:
        self.total = total
        self._ends = group_ends
        self._step = step_bits
        # Within an interval (first, last, shift), end offsets differ only in their lowest ``shift`` bits.
        self._stretches = [(0, 0, 0), (0, total, total.bit_length())]

    def at_or_before(self, offset: int) -> int:
        return min(offset, self._starting_by(offset)[1])

    def at_or_after(self, offset: int) -> int:
        offset = min(offset, self.total)
        return max(
            offset,
            self._stretches[
                bisect_left(self._stretches, offset, key=lambda interval: interval[1])
            ][0],
        )

    def fill(self, capacity: int, n_shards: int) -> list[int]:
        """Return the boundaries produced by greedily packing each shard up to ``capacity``."""
        boundaries = [0]
        for _ in range(n_shards):
            boundaries.append(self.at_or_before(boundaries[-1] + capacity))
        return boundaries

    def refine(self, offsets: Iterable[int]) -> bool:
        """Split the intervals that strictly contain any of ``offsets``, and return whether any were split."""
        candidates = ((offset, self._starting_by(offset)) for offset in offsets)
        unresolved = {
            interval
            for offset, interval in candidates
            if interval[0] < offset < interval[1]
        }
        if not unresolved:
            return False
        prefixes = defaultdict(list)
        for first, _, shift in unresolved:
            prefixes[shift].append(first >> shift)
        new_shifts = (
            when(shiftright("end", shift).isin(values), max(shift - self._step, 0))
            for shift, values in prefixes.items()
        )
        unresolved_ends = self._ends.withColumn("shift", coalesce(*new_shifts)).dropna()
        buckets = (
            unresolved_ends.groupBy("shift", expr("end >> shift"))
            .agg(F.min("end"), F.max("end"))
            .collect()
        )
        refined = {(first, last, shift) for shift, _, first, last in buckets}
        self._stretches = sorted(set(self._stretches) - unresolved | refined)
        return True

    def _starting_by(self, offset: int) -> tuple[int, int, int]:
        return self._stretches[
            bisect_right(self._stretches, offset, key=lambda interval: interval[0]) - 1
        ]


def _bisect_boundaries(
    offset: Column, boundaries: Sequence[int], low: int, high: int
) -> Column:
    """Build a binary search expression that counts the ``boundaries`` at or before ``offset``."""
    if low == high:
        return lit(low)
    mid = (low + high) // 2
    left = _bisect_boundaries(offset, boundaries, low, mid)
    right = _bisect_boundaries(offset, boundaries, mid + 1, high)
    return when(offset < boundaries[mid], left).otherwise(right)
