"""Skew-resistant window functions over ordered groups of any size.

A Spark window processes an entire group in one task. :class:`Series` first samples the keys. If all
groups are small, it uses regular windows. Otherwise it splits the large groups into consecutive slices,
partitions by group and slice, and passes each slice only what it needs from the preceding ones: their
last few rows, or their totals. Both strategies produce the same results.
"""

import math
from bisect import bisect_right
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc_nulls_first,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from panelcast.functions.names import quote_identifier
from panelcast.functions.reshape import create_small_dataframe
from panelcast.operators.cuts import Cuts, sort_key
from panelcast.operators.joins import join_null_safe

SLICE_ROWS_SETTING = "spark.panelcast.sliceRows"
DEFAULT_SLICE_ROWS = 25_000

# The slice size grows to keep the slice count within this limit. This bounds the sample, the slice
# boundaries and every table with one row per slice, making them safe to broadcast.
MAX_SLICES = 20_000
SAMPLES_PER_SLICE = 32

# Windows cost far more per row than the shuffle size suggests, so tasks are sized by row count instead.
MIN_TASK_ROWS, USUAL_TASK_ROWS = 2_500, 500_000

SLICE = "_slice"
_HAS_NEXT = "_has_next_slice"

# Spark sorts fastest when keys differ in their 8-byte prefix. IDs often share a prefix, so sort by a hash first.
_SORT_HASH = "_sort_hash"


@dataclass(frozen=True)
class WindowAggregate:
    """An aggregate of one column over the row frame ``start`` to ``end``. Neither bound may follow the current row."""

    function: str
    column: str
    start: int
    end: int = 0


@dataclass(frozen=True)
class Series:
    """Rows grouped by ``by`` and sorted by ``order``, ascending with nulls last.

    Create one with :meth:`of`, add columns with the ``with_*`` methods, which share one shuffle, and
    finish with :meth:`to_rows`. The methods read input columns only, not each other's results.
    """

    source: DataFrame
    joined: DataFrame
    rows: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    n_tasks: int | None = None
    shortest_slice: int | None = None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        longest: int | None = None,
    ) -> "Series":
        """Create a series, scanning the key columns to detect large groups and split them into slices.

        ``order`` should be unique within a group, since tied rows stay in the same slice. Pass a
        known upper bound on the group size as ``longest``, which can avoid the scan.
        """
        by, order = tuple(by), tuple(name for name in order if name not in by)
        target_slice_rows = int(
            rows.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        if not by:
            total_rows = rows.count() if longest is None else longest
            target_slice_rows = min(
                target_slice_rows,
                max(
                    total_rows // (4 * _get_default_parallelism(rows)),
                    SAMPLES_PER_SLICE,
                ),
            )
        elif longest is not None and longest < 2 * target_slice_rows:
            return cls._over(rows, by, order)
        else:
            total_rows, longest = _estimate_sizes(
                rows, by, order, min(1.0, SAMPLES_PER_SLICE / target_slice_rows)
            )
        slice_rows = max(target_slice_rows, math.ceil(total_rows / MAX_SLICES))
        n_tasks = _choose_num_partitions(rows, total_rows)
        if by and longest < 2 * slice_rows:
            return cls._over(rows, by, order, n_tasks=n_tasks)
        step = min(SAMPLES_PER_SLICE, slice_rows)
        boundaries = Cuts.at(
            _select_slice_boundaries(
                _sample_by_hash(rows, by + order, step / slice_rows), by, order, step
            ),
            by + order,
        )
        sliced_df = boundaries.locate(rows, SLICE).withColumn(
            _HAS_NEXT, boundaries.agrees(col(SLICE), len(by))
        )
        return cls._over(sliced_df, by, order, n_tasks=n_tasks, shortest_slice=step)

    @classmethod
    def _over(
        cls,
        source_df: DataFrame,
        by: tuple[str, ...],
        order: tuple[str, ...],
        **sizes: int,
    ) -> "Series":
        series = cls(source_df, source_df, source_df, by, order, **sizes)
        return replace(series, rows=series._spread(source_df))

    @property
    def is_sliced(self) -> bool:
        return self.shortest_slice is not None

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition columns: the group keys, plus the slice ID if the series is sliced."""
        return (*self.by, SLICE) if self.is_sliced else self.by

    def with_joined(self, join_fn: Callable[[DataFrame], DataFrame]) -> "Series":
        """Add columns with ``join_fn`` while the rows are still narrow. It must keep each row exactly once.

        Call this before any other ``with_*`` method. The passes that prepare the slices do not rerun the join.
        """
        joined_df = join_fn(self.joined)
        return replace(self, joined=joined_df, rows=self._spread(joined_df))

    def with_frames(self, frames: Mapping[str, WindowAggregate]) -> "Series":
        """Add one column per sliding window frame. Call this after joins and before the other ``with_*`` methods."""
        if not frames:
            return self
        window_exprs = [
            f"{frame.function}({quote_identifier(frame.column)}) OVER ({self._window} "
            f"ROWS BETWEEN {-frame.start} PRECEDING AND {-frame.end} PRECEDING) AS {quote_identifier(name)}"
            for name, frame in frames.items()
        ]
        if not self.is_sliced:
            return replace(self, rows=self.rows.selectExpr("*", *window_exprs))
        lookback_df = self._lead_in(
            reach=max(-frame.start for frame in frames.values())
        )
        padded_df = self.joined.unionByName(
            lookback_df.withColumn("_lead_in", lit(True)), allowMissingColumns=True
        )
        windowed_df = self._spread(padded_df).selectExpr("*", *window_exprs)
        return replace(
            self, rows=windowed_df.filter("_lead_in IS NULL").drop("_lead_in")
        )

    def with_running_sums(self, exprs: Mapping[str, str]) -> "Series":
        """Add a per-group running sum, including the current row, of each SQL expression. Values must be non-null."""
        window_exprs = [
            f"sum({expr}) OVER ({self._window} ROWS UNBOUNDED PRECEDING) AS {name}"
            for name, expr in exprs.items()
        ]
        windowed_df = self.rows.selectExpr("*", *window_exprs)
        if not self.is_sliced:
            return replace(self, rows=windowed_df)
        slice_totals = self.unfinished_slices().groupBy(
            *map(quote_identifier, self.partition)
        )
        slice_totals = slice_totals.agg(
            *(F.expr(f"sum({expr}) AS {name}") for name, expr in exprs.items())
        )
        cumulative_window = Window.partitionBy(*map(quote_identifier, self.by)).orderBy(
            SLICE
        )
        offset_cols = {name: f"_earlier_{name}" for name in exprs}
        offsets_df = slice_totals.withColumns(
            {offset_cols[name]: F.sum(name).over(cumulative_window) for name in exprs}
        ).drop(*exprs)
        running_sums = {
            name: col(name) + coalesce(offset_cols[name], lit(0)) for name in exprs
        }
        return replace(
            self,
            rows=self.hand_over(windowed_df, offsets_df)
            .withColumns(running_sums)
            .drop(*offset_cols.values()),
        )

    def with_tied_aggregates(self, agg_exprs: Mapping[str, str]) -> "Series":
        """Add SQL aggregates over rows tied on the first order column. Raises if sliced, since ties could span slices."""
        if self.is_sliced:
            raise ValueError("Tied rows may lie in different slices")
        peer_window = f"{self._window_by(self.order[:1])} RANGE CURRENT ROW"
        window_exprs = (
            f"{expr} OVER ({peer_window}) AS {quote_identifier(name)}"
            for name, expr in agg_exprs.items()
        )
        # Sort by all order columns up front so that later windows need no second sort.
        return replace(
            self, rows=self.arrange(self.rows).selectExpr("*", *window_exprs)
        )

    def with_position(self, name: str) -> "Series":
        """Add the 1-based row number within each group."""
        return self.with_running_sums({name: "1"})

    def with_opening_flag(self, name: str) -> "Series":
        """Flag the first row of each slice, or of each group if the series is not sliced."""
        is_first = F.expr(f"row_number() OVER ({self._window}) = 1")
        return replace(self, rows=self.rows.withColumn(name, is_first))

    def with_last_flag(self, name: str) -> "Series":
        """Flag the last row of each group, across all of its slices."""
        is_last = f"lead(false, 1, true) OVER ({self._window})" + (
            f" AND NOT {_HAS_NEXT}" if self.is_sliced else ""
        )
        return replace(self, rows=self.rows.withColumn(name, F.expr(is_last)))

    def to_rows(self) -> DataFrame:
        """Return the input rows with the added columns."""
        return self.rows.drop(SLICE, _HAS_NEXT, _SORT_HASH)

    def unfinished_slices(self) -> DataFrame:
        """Return the input rows of every slice except the last in each group."""
        return self.source.filter(_HAS_NEXT)

    def hand_over(self, rows: DataFrame, slice_results_df: DataFrame) -> DataFrame:
        """Broadcast join ``slice_results_df``, one row per non-final slice, to the ``rows`` of the next slice."""
        return join_null_safe(
            rows,
            broadcast(slice_results_df.withColumn(SLICE, col(SLICE) + 1)),
            self.partition,
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` by slice and sort within partitions. This adds no cost directly after a window."""
        sort_cols = (asc_nulls_last(quote_identifier(name)) for name in self.order)
        return self._spread(rows).sortWithinPartitions(
            _SORT_HASH, *map(quote_identifier, self.partition), *sort_cols
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        keys = list(map(quote_identifier, self.partition))
        repartitioned_df = (
            rows.repartition(self.n_tasks, *keys)
            if self.n_tasks
            else rows.repartition(*keys)
        )
        return (
            repartitioned_df
            if _SORT_HASH in rows.columns
            else repartitioned_df.withColumn(_SORT_HASH, xxhash64(*keys))
        )

    @property
    def _window(self) -> str:
        return self._window_by(self.order)

    def _window_by(self, columns: Sequence[str]) -> str:
        order_clause = ", ".join(
            f"{quote_identifier(name)} ASC NULLS LAST" for name in columns
        )
        return f"PARTITION BY {_SORT_HASH}, {', '.join(map(quote_identifier, self.partition))} ORDER BY {order_clause}"

    def _lead_in(self, reach: int) -> DataFrame:
        """Replicate each slice's last ``reach`` rows to the later slices whose window frames may include them."""
        descending_window = Window.partitionBy(SLICE).orderBy(
            *(desc_nulls_first(quote_identifier(name)) for name in self.order)
        )
        ranked_df = self.unfinished_slices().withColumn(
            "_from_end", row_number().over(descending_window)
        )
        n_target_slices = max(1, math.ceil(reach / self.shortest_slice))
        target_slices = explode(sequence(col(SLICE) + 1, col(SLICE) + n_target_slices))
        return (
            ranked_df.filter(col("_from_end") <= reach)
            .drop("_from_end")
            .withColumn(SLICE, target_slices)
        )


def find_rows_at_positions(
    rows: DataFrame,
    order: Sequence[str],
    weight_col: str,
    positions: Sequence[int],
    n_rows: int,
) -> DataFrame:
    """Find the rows at the given ``positions`` in the cumulative sum of ``weight_col``, sorted by ``order``.

    Returns each position (``place``), its ``order`` columns and the first position of that key
    (``starts``). Slice weights are summed first, so only slices containing a requested position are shuffled.
    """
    sliced_df = Series.of(
        rows.select(*order, weight_col), [], order, longest=n_rows
    ).source
    slice_ids, slice_weights = zip(
        *sorted(sliced_df.groupBy(SLICE).agg(F.sum(weight_col)).collect())
    )
    offsets = [0, *accumulate(slice_weights)]
    indexed_positions = (
        (bisect_right(offsets, position) - 1, position) for position in positions
    )
    lookup_rows = [
        (slice_ids[index], offsets[index], position)
        for index, position in indexed_positions
    ]
    lookup_df = create_small_dataframe(
        rows.sparkSession, lookup_rows, f"{SLICE} INT, _offset BIGINT, place BIGINT"
    )
    candidates_df = sliced_df.join(broadcast(lookup_df), SLICE)
    window = Window.partitionBy("place").orderBy(*map(asc_nulls_last, order))
    end_position = col("_offset") + F.sum(weight_col).over(window)
    ranges_df = candidates_df.withColumns(
        {
            "_ends": end_position,
            "starts": end_position - F.sum(weight_col).over(window.rangeBetween(0, 0)),
        }
    )
    return (
        ranges_df.filter("starts <= place AND place < _ends")
        .select("place", *order, "starts")
        .distinct()
    )


def _estimate_sizes(
    rows: DataFrame, by: tuple[str, ...], order: tuple[str, ...], fraction: float
) -> tuple[float, float]:
    """Estimate the total row count and the size of the largest group from a sample."""
    group_sizes_df = (
        _sample_by_hash(rows, by + order, fraction)
        .groupBy(*map(quote_identifier, by))
        .agg(F.expr("count(*) AS _size"))
    )
    total_rows, max_group_rows = group_sizes_df.selectExpr(
        "sum(_size)", "max(_size)"
    ).first()
    return (total_rows or 0) / fraction, (max_group_rows or 0) / fraction


def _choose_num_partitions(rows: DataFrame, total_rows: float) -> int:
    """Choose one partition per core given enough rows, adding waves of tasks as the data grows to avoid spills."""
    target_partitions = _get_default_parallelism(rows) * math.ceil(
        total_rows / (_get_default_parallelism(rows) * USUAL_TASK_ROWS)
    )
    return max(2, min(target_partitions, math.ceil(total_rows / MIN_TASK_ROWS)))


def _get_default_parallelism(rows: DataFrame) -> int:
    return rows.sparkSession.sparkContext.defaultParallelism


def _sample_by_hash(rows: DataFrame, keys: Sequence[str], fraction: float) -> DataFrame:
    """Sample about ``fraction`` of the rows by hashing ``keys``, so that Spark can push the filter down to the scan."""
    n_buckets = 1 << 40
    return rows.filter(
        f"pmod(xxhash64({', '.join(map(quote_identifier, keys))}), {n_buckets}) < {math.ceil(fraction * n_buckets)}"
    )


def _select_slice_boundaries(
    sample_df: DataFrame, by: tuple[str, ...], order: tuple[str, ...], step: int
) -> DataFrame:
    """Return the keys that start a new slice: one after every ``step`` distinct sampled keys in a group.

    The sample has at most about ``MAX_SLICES * SAMPLES_PER_SLICE`` keys, regardless of table size.
    """
    keyed_df = sample_df.withColumn(
        "_key",
        struct(
            sort_key(order), struct(*map(quote_identifier, by + order)).alias("row")
        ),
    )
    group_keys_df = keyed_df.groupBy(*map(quote_identifier, by)).agg(
        sort_array(collect_set("_key")).alias("_keys")
    )
    return group_keys_df.select(
        inline(
            F.filter(
                "_keys.row", lambda _, position: (position > 0) & (position % step == 0)
            )
        )
    )
