"""Poisson and logistic regression on unscaled features, fitting multiple models in shared passes over the data.

Poisson models minimize the mean of ``m - y * ln(m)`` plus ``POISSON_PENALTY / 2`` times the squared
coefficients; logistic models minimize the summed log loss plus ``LOGISTIC_PENALTY / 2`` times the
squared coefficients. The intercept is not penalized.

Each Newton step is one Spark aggregation: tasks compute partial sums of the loss, gradient and Hessian
for all targets and folds at once, and Spark combines them. MLlib would scan the data separately for
each model, and its logistic solver takes hundreds of passes on such highly correlated features.
"""

import math
import sys
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from panelcast.functions.names import quote_identifier
from panelcast.models.linear import LinearModel
from panelcast.models.targets import POISSON, FitSpec
from panelcast.operators.labels import WEIGHT, label_column_name, min_label_column_name
from panelcast.workspace import (
    CODEGEN_LIMIT_SETTINGS,
    UDF_TIMEOUT_SETTINGS,
    session_settings,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POISSON_PENALTY = 1e-4
LOGISTIC_PENALTY = 1.0
MAX_ITERATIONS = 500

# Each block is a single row, so only a byte limit prevents a task from buffering many blocks at once.
PASS_SETTINGS = {
    **CODEGEN_LIMIT_SETTINGS,
    **UDF_TIMEOUT_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
}

# A fit converges when a step's expected improvement is below this fraction of the label variance. The tolerance
# is tight because features are nearly collinear early in a season, which makes the objective very flat.
TOLERANCE = 1e-13

# Fits share a row's Hessian contribution if their weights for it agree within this factor. This only affects
# the steps taken: loss and gradient are always exact for each fit, so the optimum is unchanged.
SHARED_HESSIAN_RATIO = 1.1


def fit_linear_models(
    examples: DataFrame, fits: Sequence[FitSpec]
) -> Iterator[dict[FitSpec, LinearModel]]:
    """Fit all ``fits``, yielding the newly converged models after each pass.

    Raises if a fit has no examples, has a negative count label, or does not converge.
    """
    if not fits:
        return
    fit_exprs = list(map(_get_fit_expressions, fits))
    columns = list(dict.fromkeys(column for exprs in fit_exprs for column in exprs))
    problems = [
        _Problem(fit.target.family == POISSON, list(map(columns.index, exprs)))
        for fit, exprs in zip(fits, fit_exprs)
    ]
    vectors_df = examples.selectExpr(f"array({', '.join(columns)}) AS numbers")
    blocks = vectors_df.mapInArrow(
        partial(_pack_blocks, [problem.lines[0] for problem in problems]),
        "block BINARY",
    )
    # The JVM rounds multi-megabyte arrays up to whole heap regions, so blocks cached in memory
    # could use twice as much space as Spark estimates.
    with session_settings(blocks.sparkSession, PASS_SETTINGS):
        blocks.persist(StorageLevel.DISK_ONLY)
    try:
        solvers = dict(enumerate(map(_NewtonSolver, fits)))
        for _ in range(MAX_ITERATIONS):
            trials = {i: (problems[i], solver.trial) for i, solver in solvers.items()}
            for i, sums in _sum_over(blocks, len(columns), trials).items():
                solvers[i].advance(sums)
            yield {
                fits[i]: solvers.pop(i).model() for i in trials if solvers[i].is_done
            }
            if not solvers:
                return
        names = ", ".join(
            dict.fromkeys(solver.target.name for solver in solvers.values())
        )
        raise RuntimeError(
            f"No convergence in {MAX_ITERATIONS} iterations for: {names}"
        )
    finally:
        blocks.unpersist()


def _get_fit_expressions(fit: FitSpec) -> list[str]:
    """Return SQL for a fit's weight, label and inputs. A negative minimum label replaces the mean, which could mask it."""
    label = quote_identifier(label_column_name(fit.target.name))
    min_label = quote_identifier(min_label_column_name(fit.target.name))
    inputs = ("1", *map(quote_identifier, fit.target.features))
    return [
        f"if({fit.where}, {WEIGHT}, 0)",
        f"if({min_label} < 0, {min_label}, {label})",
        *inputs,
    ]


class _Problem(NamedTuple):
    """Executor-side description of a fit. ``lines`` holds the indices of its weight, label and inputs in a block."""

    is_poisson: bool
    lines: list[int]


class _Sums(NamedTuple):
    """Weighted sums over a fit's examples at the trial coefficients, excluding the penalty."""

    weight: float
    label: float
    negatives: float
    loss: float
    gradient: np.ndarray
    curvature: np.ndarray

    def flatten(self) -> np.ndarray:
        return np.concatenate(
            [
                self[:4],
                self.gradient,
                self.curvature[np.triu_indices(len(self.gradient))],
            ]
        )

    @classmethod
    def unflatten(cls, values: np.ndarray, size: int) -> "_Sums":
        hessian = np.zeros((size, size))
        hessian[np.triu_indices(size)] = hessian.T[np.triu_indices(size)] = values[
            4 + size :
        ]
        return cls(*values[:4], values[4 : 4 + size], hessian)


class _NewtonSolver:
    """Newton's method for one fit, halving any step that does not lower the objective."""

    def __init__(self, fit: FitSpec) -> None:
        self.target = fit.target
        self.trial: np.ndarray | None = None
        self.is_done = False
        self._best = np.zeros(1 + len(fit.target.features))
        self._best_objective = math.inf

    def advance(self, sums: _Sums) -> None:
        """Choose the next trial coefficients from the sums evaluated at the current ``trial``."""
        is_poisson = self.target.family == POISSON
        penalty = np.full(
            len(self._best),
            POISSON_PENALTY * sums.weight if is_poisson else LOGISTIC_PENALTY,
        )
        penalty[0] = 0.0
        if self.trial is None:
            self._start_from_mean(sums, is_poisson)
            self.trial = (
                self._best
                if self.is_done
                else -_solve(sums.curvature + np.diag(penalty), sums.gradient)
            )
            return
        objective = sums.loss + penalty @ self.trial**2 / 2
        rounding_tolerance = 1e-12 * (abs(self._best_objective) + sums.weight)
        if np.isnan(objective) or objective > self._best_objective + rounding_tolerance:
            self.trial = (self.trial + self._best) / 2
            return
        gradient = sums.gradient + penalty * self.trial
        step = _solve(sums.curvature + np.diag(penalty), gradient)
        self._best, self._best_objective, self.trial = (
            self.trial,
            objective,
            self.trial - step,
        )
        self.is_done = gradient @ step <= TOLERANCE * sums.curvature[0, 0]

    def model(self) -> LinearModel:
        intercept, *coefficients = self.trial.tolist()
        return LinearModel(
            self.target.family, self.target.features, intercept, tuple(coefficients)
        )

    def _start_from_mean(self, sums: _Sums, is_poisson: bool) -> None:
        """Validate the labels and initialize the best solution to the intercept-only model."""
        if not sums.weight:
            raise ValueError(f"There are no training rows for {self.target.name}")
        if sums.negatives:
            raise ValueError(f"The count {self.target.name} has a negative label")
        mean = sums.label / sums.weight
        if mean == 0 or (mean == 1 and not is_poisson):
            self._best[0], self.is_done = math.inf if mean else -math.inf, True
            return
        self._best[0] = intercept = _link(is_poisson, mean)
        self._best_objective = (
            sums.weight * _moments(is_poisson, intercept)[0] - sums.label * intercept
        )


def _solve(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve the Newton system, scaled to a unit diagonal to preserve precision when feature scales differ widely."""
    scale = np.sqrt(np.diag(hessian))
    return (
        np.linalg.lstsq(hessian / np.outer(scale, scale), gradient / scale)[0] / scale
    )


def _sum_over(
    blocks: DataFrame,
    n_columns: int,
    trials: Mapping[int, tuple[_Problem, np.ndarray | None]],
) -> dict[int, _Sums]:
    """Aggregate each fit's sums in one pass. The collected size depends only on the number of fits and features."""
    partial_sums = blocks.mapInArrow(
        partial(_sum_blocks, n_columns, trials), "sums ARRAY<DOUBLE>"
    )
    with session_settings(blocks.sparkSession, PASS_SETTINGS):
        aggregated = (
            partial_sums.selectExpr("posexplode(sums)")
            .groupBy("pos")
            .sum("col")
            .toArrow()
        )
    sizes = [len(problem.lines) - 2 for problem, _ in trials.values()]
    end_offsets = np.cumsum([4 + size * (size + 3) // 2 for size in sizes])
    totals = np.zeros(end_offsets[-1])
    totals[aggregated[0].to_numpy()] = aggregated[1].to_numpy()
    return {
        i: _Sums.unflatten(values, size)
        for i, values, size in zip(trials, np.split(totals, end_offsets), sizes)
    }


def _pack_blocks(
    weight_indices: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch into one dense block so later passes avoid row-by-row conversion.

    Rows used by the same fits are stored contiguously, and rows that no fit uses are dropped.
    """
    for batch in batches:
        block = np.asarray(batch["numbers"].flatten()).reshape(len(batch), -1).T
        used_mask = block[weight_indices] != 0
        order = np.lexsort(used_mask)[np.count_nonzero(~used_mask.any(axis=0)) :]
        if len(order):
            yield pa.record_batch({"block": [block.take(order, axis=1).tobytes()]})


def _sum_blocks(
    n_columns: int,
    trials: Mapping[int, tuple[_Problem, np.ndarray | None]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    blocks = (
        np.frombuffer(packed.as_buffer()).reshape(n_columns, -1)
        for batch in batches
        for packed in batch["block"]
    )
    partial_sums = (_sum_block(block, trials) for block in blocks)
    # A trial that overshoots may overflow; its objective is then not finite, and the step is halved.
    with np.errstate(over="ignore", invalid="ignore"):
        total = sum(partial_sums)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"sums": [total]})


def _sum_block(
    block: np.ndarray, trials: Mapping[int, tuple[_Problem, np.ndarray | None]]
) -> np.ndarray:
    fit_groups, sums = defaultdict(list), {}
    for i, (problem, _) in trials.items():
        fit_groups[problem.is_poisson, *problem.lines[1:]].append(i)
    for group in fit_groups.values():
        sums.update(zip(group, _sum_fit_group(block, *zip(*map(trials.get, group)))))
    return np.concatenate([sums[i].flatten() for i in trials])


def _sum_fit_group(
    block: np.ndarray, problems: Sequence[_Problem], trials: Sequence[np.ndarray | None]
) -> Iterator[_Sums]:
    """Compute the sums for fits that differ only in their training rows.

    When ``trials`` has no coefficients yet, linearize around the labels to get a good initial estimate.
    """
    (is_poisson, column_indices), is_first_pass = problems[0], trials[0] is None
    weights = block[[problem.lines[0] for problem in problems]]
    if not (used_mask := weights.any(axis=0)).all():
        block = block.compress(used_mask, axis=1)
        weights = weights.compress(used_mask, axis=1)
    label = block[column_indices[1]]
    inputs = block[column_indices[2:]]
    margins = (
        _link(is_poisson, (np.abs(label) + 0.25) / 1.5)
        if is_first_pass
        else np.stack(trials) @ inputs
    )
    margins = np.where(weights == 0, 0.0, margins)
    normalizer, mean, variance = _moments(is_poisson, margins)
    gradients = (
        weights * (mean - label - variance * margins if is_first_pass else mean - label)
    ) @ inputs.T
    losses = np.vecdot(weights, normalizer - label * margins)
    hessians = _compute_hessians(inputs, weights * variance, weights != 0)
    return map(
        _Sums,
        weights.sum(axis=1),
        weights @ label,
        weights @ (label < 0),
        losses,
        gradients,
        hessians,
    )


def _compute_hessians(
    inputs: np.ndarray, weights: np.ndarray, used_mask: np.ndarray
) -> np.ndarray:
    """Return one Hessian per fit in ``weights``. A row's term is computed once if its fits all weight it similarly."""
    max_weight = weights.max(axis=0)
    min_weight = np.where(used_mask, weights, np.inf).min(axis=0)
    is_shared = max_weight <= min_weight * SHARED_HESSIAN_RATIO
    hessians = np.zeros((len(weights), len(inputs), len(inputs)))
    for start, end in pairwise(
        np.flatnonzero(np.diff(used_mask, prepend=False, append=False).any(axis=0))
    ):
        fits = np.flatnonzero(used_mask[:, start])
        rows = np.arange(start, end)
        shared_rows = rows[is_shared[start:end]]
        per_fit_rows = rows[~is_shared[start:end]]
        hessians[fits] += _gram(
            inputs.take(shared_rows, axis=1),
            (max_weight[shared_rows] + min_weight[shared_rows]) / 2,
        )
        per_fit_inputs = inputs.take(per_fit_rows, axis=1)
        for fit in fits if len(per_fit_rows) else ():
            hessians[fit] += _gram(per_fit_inputs, weights[fit, per_fit_rows])
    return hessians


def _gram(inputs: np.ndarray, weight: np.ndarray) -> np.ndarray:
    scaled = inputs * np.sqrt(weight)
    return scaled @ scaled.T


def _link(is_poisson: bool, mean: np.ndarray) -> np.ndarray:
    return np.log(mean if is_poisson else mean / (1.0 - mean))


def _moments(
    is_poisson: bool, level: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log-normalizer at the linear predictor ``level`` and its first two derivatives: mean and variance."""
    if is_poisson:
        return (np.exp(level),) * 3
    normalizer = np.logaddexp(0.0, level)
    return normalizer, np.exp(level - normalizer), np.exp(level - 2 * normalizer)
