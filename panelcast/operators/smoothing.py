"""Exponentially weighted means (EWM) over a :class:`~panelcast.operators.series.Series`.

The mean starts at a group's first value and is unchanged by null rows. A value ``x`` that follows
``g`` null rows updates it to ``(d * mean + a * x) / (d + a)``, where ``a = 2 / (span + 1)`` and
``d = (1 - a) ** (g + 1)``. No Spark window function expresses this recurrence, so the sorted rows
stream through NumPy one Arrow batch at a time; memory usage does not grow with group size.

The mean after a slice is a linear function of the mean before it. For a sliced group, every slice
is first reduced to that function and the functions are composed, so each slice starts from the
exact mean of all preceding rows.

Rolling means can be computed in the same pass at a fraction of the cost of Spark's sliding window frames.
They only need the last few values of the preceding batch or slice.
"""

import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import BinaryType, DoubleType, StructField, StructType

from panelcast.functions.names import quote_identifier
from panelcast.operators.series import SLICE, Series

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_IS_PARTITION_START = "_opens_partition"
_PACKED_DOUBLES = "_doubles"
_INITIAL_STATE = "_carried"
_INITIAL_STATE_FIELD = StructField(_INITIAL_STATE, BinaryType())


@dataclass(frozen=True)
class WeightedMean:
    """An exponentially weighted mean of a numeric column, including or excluding the current row."""

    column: str
    span: int
    include_current: bool = True


@dataclass(frozen=True)
class RollingMean:
    """A simple moving average of a numeric column over ``width`` rows, ending at the current or previous row."""

    column: str
    width: int
    include_current: bool = True


def with_weighted_means(
    series: Series,
    means: Mapping[str, WeightedMean],
    rolling: Mapping[str, RollingMean] | None = None,
) -> Series:
    """Add one column per weighted mean, computed over the group's full history, and one per ``rolling`` mean."""
    rolling = dict(rolling or {})
    if rolling and not means:
        raise ValueError("Rolling means on their own are frames of the series")
    if not means:
        return series
    df = series.with_opening_flag(_IS_PARTITION_START).rows
    if series.is_sliced:
        df = series.hand_over(
            df,
            _compute_slice_end_states(
                series, list(means.values()), list(rolling.values())
            ),
        )
        df = df.selectExpr(
            f"* EXCEPT ({_INITIAL_STATE})",
            f"if({_IS_PARTITION_START}, {_INITIAL_STATE}, NULL) AS {_INITIAL_STATE}",
        )
    # Serializing rows to Python has a per-column, per-row cost, so pack the doubles into one array.
    packed_cols = [
        field.name
        for field in series.rows.schema
        if isinstance(field.dataType, DoubleType)
    ]
    packed_array = expr(
        f"CAST(array({', '.join(map(quote_identifier, packed_cols))}) AS ARRAY<DOUBLE>)"
    )
    df = series.arrange(df).withColumn(_PACKED_DOUBLES, packed_array).drop(*packed_cols)
    double_fields = (
        StructField(name, DoubleType()) for name in (*packed_cols, *means, *rolling)
    )
    schema = StructType([*series.rows.drop(*packed_cols).schema, *double_fields])
    return replace(
        series,
        rows=df.mapInArrow(
            partial(_append_means, dict(means), rolling, packed_cols), schema
        ),
    )


def _compute_slice_end_states(
    series: Series,
    ewm_specs: Sequence[WeightedMean],
    rolling_specs: Sequence[RollingMean],
) -> DataFrame:
    """Return one row per non-final slice, containing the group's state at the end of that slice."""
    required_cols = dict.fromkeys(
        (
            *series.partition,
            *series.order,
            *(spec.column for spec in (*ewm_specs, *rolling_specs)),
        )
    )
    sorted_df = series.arrange(
        series.unfinished_slices().select(*map(quote_identifier, required_cols))
    )
    schema = StructType(
        [*(sorted_df.schema[name] for name in series.partition), _INITIAL_STATE_FIELD]
    )
    summaries_df = sorted_df.mapInArrow(
        partial(_summarize_slices, ewm_specs, rolling_specs, list(series.partition)),
        schema,
    )
    groups = summaries_df.groupBy(*map(quote_identifier, series.by))
    return groups.applyInArrow(
        lambda summaries: _merge_slice_states(ewm_specs, rolling_specs, summaries),
        schema,
    )


class _State(NamedTuple):
    """Each weighted mean's current value (NaN until initialized) and the number of null rows since its last update."""

    mean: np.ndarray
    gap: np.ndarray

    @classmethod
    def blank(cls, size: int) -> "_State":
        return cls(np.full(size, np.nan), np.zeros(size))


def _append_means(
    means: Mapping[str, WeightedMean],
    rolling: Mapping[str, RollingMean],
    packed_cols: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    ewm_specs = list(means.values())
    rolling_specs = list(rolling.values())
    state = _State.blank(len(ewm_specs))
    tail = np.empty((len(rolling_specs), 0))
    for batch in (_unpack_columns(batch, packed_cols) for batch in batches):
        is_sliced = _INITIAL_STATE in batch.schema.names
        for chunk in _split_batch(
            batch, np.flatnonzero(batch[_INITIAL_STATE].is_valid()) if is_sliced else []
        ):
            reset_mask = np.array(chunk[_IS_PARTITION_START])
            if is_sliced and chunk[_INITIAL_STATE][0].is_valid:
                initial_state, tail = _deserialize_state(
                    chunk[_INITIAL_STATE][0], 2, ewm_specs, rolling_specs
                )
                state, reset_mask[0] = _State(*initial_state), False
            ewm_values, _, state = _compute_ewm(
                _extract_input_matrix(chunk, ewm_specs),
                reset_mask,
                _smoothing_factors(ewm_specs),
                state,
            )
            rolling_outputs, tail = _roll(
                _extract_input_matrix(chunk, rolling_specs),
                reset_mask,
                rolling_specs,
                tail,
            )
            ewm_outputs = (
                (
                    vector[1:]
                    if spec.include_current
                    else np.where(reset_mask, np.nan, vector[:-1])
                )
                for spec, vector in zip(ewm_specs, ewm_values)
            )
            chunk = chunk.drop_columns(
                [_IS_PARTITION_START, _INITIAL_STATE]
                if is_sliced
                else [_IS_PARTITION_START]
            )
            output_arrays = (
                pa.array(vector, from_pandas=True)
                for vector in (*ewm_outputs, *rolling_outputs)
            )
            yield pa.record_batch(
                [*chunk.columns, *output_arrays],
                [*chunk.schema.names, *means, *rolling],
            )


def _roll(
    values: np.ndarray,
    reset_mask: np.ndarray,
    rolling_specs: Sequence[RollingMean],
    tail: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling means of ``values`` and the last group's tail. ``tail`` holds the first group's preceding values.

    Each window is summed starting from its oldest row to match Spark's floating-point rounding.
    """
    lookback = _max_window_width(rolling_specs)
    n_rows = len(reset_mask)
    indices = np.arange(n_rows)
    n_preceding = indices - np.maximum.accumulate(
        np.where(reset_mask, indices, -tail.shape[1])
    )
    padded = np.hstack(
        [np.full((len(rolling_specs), lookback - tail.shape[1]), np.nan), tail, values]
    )
    sums = np.zeros_like(values)
    counts = np.zeros(values.shape, np.int32)
    with np.errstate(invalid="ignore", over="ignore"):
        for spec, vector, not_null, total, count in zip(
            rolling_specs, padded, ~np.isnan(padded), sums, counts
        ):
            for lag in np.arange(spec.width)[::-1] + (not spec.include_current):
                lagged_rows = slice(lookback - lag, lookback - lag + n_rows)
                valid_mask = not_null[lagged_rows] & (n_preceding >= lag)
                total += np.where(valid_mask, vector[lagged_rows], 0.0)
                count += valid_mask
        return (
            sums / counts,
            padded[:, lookback + n_rows - min(lookback, n_preceding[-1] + 1) :],
        )


def _compute_ewm(
    values: np.ndarray, reset_mask: np.ndarray, alphas: np.ndarray, state: _State
) -> tuple[np.ndarray, np.ndarray, _State]:
    """Apply the EWM recurrence to each vector in ``values``, resetting the state wherever ``reset_mask`` is true.

    Returns the running means, starting with those in ``state``, the weight given to the previous
    mean at each step, and the final state.
    """
    values = np.column_stack([state.mean, values])
    reset_mask = np.append(True, reset_mask)
    not_null = ~np.isnan(values)
    indices = np.arange(len(reset_mask))
    last_update = np.maximum.accumulate(
        np.where(not_null | reset_mask, indices, 0), axis=1
    )
    is_initialized = np.take_along_axis(not_null, last_update, axis=1)
    gap = indices - last_update + (last_update == 0) * state.gap[:, None]

    prev_weights = np.zeros_like(values)
    prev_weights[:, 1:] = np.where(
        not_null[:, 1:],
        is_initialized[:, :-1] * _previous_mean_weight(alphas[:, None], gap[:, :-1]),
        1.0,
    )
    prev_weights[:, reset_mask] = 0.0
    ewm_values = np.where(not_null, (1.0 - prev_weights) * values, 0.0)
    for vector, decay in zip(ewm_values, prev_weights.copy()):
        # Prefix scan: each pass covers twice as many preceding rows, until all remaining weights are zero.
        stride = 1
        while decay.any():
            vector[stride:] += decay[stride:] * vector[:-stride]
            decay[stride:] *= decay[:-stride]
            stride *= 2
    ewm_values[~is_initialized] = np.nan
    return ewm_values, prev_weights, _State(ewm_values[:, -1], gap[:, -1])


def _summarize_slices(
    ewm_specs: Sequence[WeightedMean],
    rolling_specs: Sequence[RollingMean],
    keys: list[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each slice to its local end state, first non-null value, that value's weight, leading null count and tail."""
    chunks = (
        chunk
        for batch in batches
        for chunk in _split_batch(batch, np.flatnonzero(np.diff(batch[SLICE])) + 1)
    )
    for _, slice_chunks in groupby(chunks, key=lambda chunk: chunk[SLICE][0].as_py()):
        state = _State.blank(len(ewm_specs))
        tail = np.empty((len(rolling_specs), 0))
        first_value = np.full(len(ewm_specs), np.nan)
        first_weight = np.ones(len(ewm_specs))
        leading_nulls = np.zeros(len(ewm_specs))
        for chunk in slice_chunks:
            ewm_values, prev_weights, state = _compute_ewm(
                _extract_input_matrix(chunk, ewm_specs),
                np.zeros(len(chunk), bool),
                _smoothing_factors(ewm_specs),
                state,
            )
            is_uninitialized = np.isnan(ewm_values)
            first_value = np.where(
                is_uninitialized[:, 0],
                ewm_values[np.arange(len(ewm_specs)), is_uninitialized.argmin(axis=1)],
                first_value,
            )
            first_weight *= np.where(
                is_uninitialized[:, :-1], 1.0, prev_weights[:, 1:]
            ).prod(axis=1)
            leading_nulls += is_uninitialized[:, 1:].sum(axis=1)
            tail = _update_tail(
                tail, _extract_input_matrix(chunk, rolling_specs), rolling_specs
            )
        summary = np.concatenate(
            [*state, first_value, first_weight, leading_nulls, *tail]
        )
        yield chunk.select(keys).slice(0, 1).append_column(
            _INITIAL_STATE, pa.array([summary.tobytes()])
        )


def _merge_slice_states(
    ewm_specs: Sequence[WeightedMean],
    rolling_specs: Sequence[RollingMean],
    summaries: pa.Table,
) -> pa.Table:
    """Merge one group's slice summaries in order and return the cumulative state after each slice."""
    summaries = summaries.sort_by(SLICE)
    state = _State.blank(len(ewm_specs))
    tail = np.empty((len(rolling_specs), 0))
    serialized_states = []
    for summary in summaries[_INITIAL_STATE]:
        (
            slice_mean,
            slice_gap,
            first_value,
            first_weight,
            leading_nulls,
        ), slice_tail = _deserialize_state(summary, 5, ewm_specs, rolling_specs)
        tail = _update_tail(tail, slice_tail, rolling_specs)
        correction = (
            first_weight
            * _previous_mean_weight(
                _smoothing_factors(ewm_specs), state.gap + leading_nulls
            )
            * (state.mean - first_value)
        )
        is_all_null = np.isnan(slice_mean)
        state = _State(
            np.where(is_all_null, state.mean, slice_mean + np.nan_to_num(correction)),
            np.where(is_all_null, state.gap + leading_nulls, slice_gap),
        )
        serialized_states.append(np.concatenate([*state, *tail]).tobytes())
    return summaries.drop_columns(_INITIAL_STATE).append_column(
        _INITIAL_STATE, pa.array(serialized_states)
    )


def _previous_mean_weight(alphas: np.ndarray, gap: np.ndarray) -> np.ndarray:
    decay = (1.0 - alphas) ** (gap + 1)
    return decay / (decay + alphas)


def _smoothing_factors(ewm_specs: Sequence[WeightedMean]) -> np.ndarray:
    return np.array([2.0 / (spec.span + 1) for spec in ewm_specs])


def _max_window_width(rolling_specs: Sequence[RollingMean]) -> int:
    return max((spec.width for spec in rolling_specs), default=0)


def _update_tail(
    tail: np.ndarray, values: np.ndarray, rolling_specs: Sequence[RollingMean]
) -> np.ndarray:
    return np.hstack([tail, values])[:, -max(_max_window_width(rolling_specs), 1) :]


def _extract_input_matrix(
    batch: pa.RecordBatch, specs: Sequence[WeightedMean | RollingMean]
) -> np.ndarray:
    vectors = [
        batch[spec.column].cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)
        for spec in specs
    ]
    return np.array(vectors).reshape(len(specs), len(batch))


def _unpack_columns(batch: pa.RecordBatch, names: Sequence[str]) -> pa.RecordBatch:
    vectors = (
        np.asarray(batch[_PACKED_DOUBLES].flatten()).reshape(len(batch), len(names)).T
    )
    base_batch = batch.drop_columns(_PACKED_DOUBLES)
    columns = (
        pa.array(vector, from_pandas=True) for vector in np.ascontiguousarray(vectors)
    )
    return pa.record_batch(
        [*base_batch.columns, *columns], [*base_batch.schema.names, *names]
    )


def _deserialize_state(
    serialized: pa.BinaryScalar,
    n_fields: int,
    ewm_specs: Sequence[WeightedMean],
    rolling_specs: Sequence[RollingMean],
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary state holding ``n_fields`` doubles per weighted mean, followed by each rolling mean's tail."""
    fields, tail = np.split(
        np.frombuffer(serialized.as_py()), [n_fields * len(ewm_specs)]
    )
    return fields.reshape(n_fields, -1), tail.reshape(
        len(rolling_specs), -1 if rolling_specs else 0
    )


def _split_batch(
    batch: pa.RecordBatch, positions: Sequence[int]
) -> list[pa.RecordBatch]:
    return [
        batch[start:end] for start, end in pairwise(sorted({0, *positions, len(batch)}))
    ]
