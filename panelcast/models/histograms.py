"""Histogram aggregation and split finding for boosting. Tasks sum residuals per leaf, feature and bin."""

import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from panelcast.models.trees import Tree, TreeSettings

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_SCHEMA = (
    "fit INT, bins BINARY, key BINARY, weight BINARY, residual BINARY, place DOUBLE"
)
TREES_SCHEMA = """
    fit BIGINT, gains ARRAY<DOUBLE>,
    trees ARRAY<STRUCT<features: ARRAY<BIGINT>, cuts: ARRAY<BIGINT>, values: ARRAY<DOUBLE>>>"""

# Stored blocks stay below the JVM's humongous allocation threshold. NumPy is faster on longer
# arrays, so tasks concatenate several blocks.
BLOCK_BYTES, BLOCKS_PER_RUN = 400_000, 8

# Multiples of this step (mod 1) form a low-discrepancy sequence that covers [0, 1) evenly at any length.
GOLDEN_STEP = (5**0.5 - 1) / 2

# Two columns are aggregated in one joint histogram as long as it has at most this many cells.
PAIRED_CELLS = 1 << 14

Batches = Iterator[pa.RecordBatch]


class LevelRequest(NamedTuple):
    """A histogram request for the ``wanted`` leaves and sampled ``columns`` of partially grown tree ``number``.

    Terms are quantized to multiples of ``grid``, a power of two far below the labels' precision. This makes their
    sums exact, so splits do not depend on row order or partitioning.
    """

    number: int
    tree: Tree
    columns: np.ndarray
    wanted: np.ndarray
    grid: float


class Binning(NamedTuple):
    """Binning parameters for one fit. ``lines`` indexes its weight, label and features in the ``numbers`` array."""

    lines: list[int]
    edges: np.ndarray
    mean: float


class Block(NamedTuple):
    """A columnar block of rows from one fit, with one array of bin indices per feature."""

    fit: int
    bins: np.ndarray
    key: np.ndarray
    weight: np.ndarray
    residual: np.ndarray

    @classmethod
    def of(
        cls, fit: int, bins: bytes, key: bytes, weight: bytes, residual: bytes
    ) -> "Block":
        keys = np.frombuffer(key, np.uint64)
        bin_matrix = np.frombuffer(bins, np.uint8).reshape(-1, len(keys))
        return cls(
            fit, bin_matrix, keys, np.frombuffer(weight), np.frombuffer(residual)
        )

    @classmethod
    def joined(cls, blocks: Iterable["Block"]) -> "Block":
        fit_indices, *fields = zip(*blocks)
        return cls(
            fit_indices[0], *(np.concatenate(arrays, axis=-1) for arrays in fields)
        )

    def pieces(self) -> Iterator["Block"]:
        n_chunks = min(
            len(self.key), -(-sum(array.nbytes for array in self[1:]) // BLOCK_BYTES)
        )
        return (
            Block(self.fit, *chunk)
            for chunk in zip(
                *(np.array_split(array, n_chunks, -1) for array in self[1:])
            )
        )

    def cells(self) -> tuple:
        return self.fit, *(array.tobytes() for array in self[1:])

    def write(self, position: float) -> pa.RecordBatch:
        columns = ([value] for value in self.cells()[1:])
        return pa.record_batch(
            [pa.array([self.fit], pa.int32()), *columns, [position]],
            [*self._fields, "place"],
        )

    def after(self, trees: Sequence[Tree]) -> "Block":
        residual = self.residual
        for tree in trees:
            residual = residual - tree.predict(self.bins)
        return self._replace(residual=residual)


class Histogram:
    """Sums of weights and weighted residuals over a tree's sampled rows, by column, requested leaf and bin.

    Both values are packed into one complex number, so a single scatter-add updates them. With many rows and few
    cells, columns are also paired in a joint histogram, whose marginals give the per-column sums.
    """

    def __init__(
        self, level: LevelRequest, settings: TreeSettings, n_rows: int
    ) -> None:
        self.level = level
        self.settings = settings
        n_leaves = int(level.wanted.sum())
        self.width = (
            2
            if n_leaves * settings.max_bins**2 <= min(PAIRED_CELLS, n_rows // 4)
            else 1
        )
        self.groups = list(batched(level.columns.tolist(), self.width))
        self.tables = np.zeros(
            (len(self.groups), n_leaves * settings.max_bins**self.width), complex
        )

    def add(self, block: Block) -> None:
        level, n_bins = self.level, self.settings.max_bins
        leaves = level.tree.leaves(block.bins)
        is_requested = level.wanted.take(leaves, mode="wrap")
        row_indices = np.flatnonzero(
            is_requested & _is_sampled(block.key, level.number, self.settings)
        )
        weight = block.weight.take(row_indices)
        offsets = (leaves.take(row_indices) >> 1) * n_bins**self.width
        terms = weight.astype(complex)
        terms.imag = level.grid * np.rint(
            weight * block.residual.take(row_indices) / level.grid
        )
        for table, group in zip(self.tables, self.groups):
            bins = block.bins[group[0]]
            if self.width == 2:
                bins = bins * np.uint16(n_bins) + block.bins[group[-1]]
            np.add.at(table, offsets + bins.take(row_indices, mode="wrap"), terms)

    def sums(self) -> np.ndarray:
        if self.width == 1:
            return self.tables
        tables = self.tables.reshape(
            len(self.groups), -1, self.settings.max_bins, self.settings.max_bins
        )
        marginals = np.stack([tables.sum(axis=3), tables.sum(axis=2)], axis=1)
        return marginals.reshape(2 * len(self.groups), -1)[: len(self.level.columns)]


class Booster:
    """Boosting state for one fit. Each tree is grown level by level on the residuals of all previous trees."""

    def __init__(self, settings: TreeSettings, n_features: int, grid: float) -> None:
        self.settings = settings
        self.gains = np.zeros(n_features)
        self.trees: list[Tree] = []
        self.level = self._root(grid)
        self._parents = np.zeros(0)

    def split(self, sums: np.ndarray) -> None:
        """Grow the current tree by one level, using the fully merged histograms requested by ``level``."""
        settings, (_, tree, columns, leaf_mask, grid) = self.settings, self.level
        sums = sums.reshape(len(columns), -1, settings.max_bins).swapaxes(0, 1)
        if tree.depth:
            # Histogram subtraction: only the lower-weight child was aggregated, so derive its sibling from the parent.
            child_sums = sums
            sums = np.empty((len(leaf_mask), *sums.shape[1:]), complex)
            sums[leaf_mask], sums[~leaf_mask] = child_sums, self._parents - child_sums
        column, threshold, gain, split_sums = _find_best_splits(sums, settings)
        np.add.at(self.gains, columns[column], gain)
        leaf_values = (
            settings.learning_rate
            * split_sums.imag
            / (split_sums.real + settings.leaf_penalty)
        )
        tree = Tree(
            np.append(tree.features, columns[column]),
            np.append(tree.cuts, threshold),
            leaf_values.ravel(),
        )
        if tree.depth == settings.max_depth:
            self.trees.append(tree)
            self.level = self._root(grid)
        else:
            is_smaller_child = split_sums.real.argmin(axis=1)[:, None] == np.arange(2)
            self.level, self._parents = (
                self.level._replace(tree=tree, wanted=is_smaller_child.ravel()),
                sums,
            )

    def _root(self, grid: float) -> LevelRequest:
        shuffled = np.random.default_rng(
            [self.settings.seed, len(self.trees)]
        ).permutation(len(self.gains))
        columns = np.sort(
            shuffled[: max(1, int(len(shuffled) * self.settings.column_sample))]
        )
        empty_tree = Tree(np.zeros(0, int), np.zeros(0, np.uint8), np.zeros(1))
        return LevelRequest(
            len(self.trees), empty_tree, columns, np.ones(1, bool), grid
        )


def sketch_features(
    indices_by_fit: Sequence[list[int]], strides: Sequence[int], batches: Batches
) -> Batches:
    """Downsample each fit's features by sorting them within each batch and keeping every ``stride``-th value.

    Each feature's minimum is also emitted, since a quantile sketch of the full data would retain it.
    """

    def to_record_batch(fit_idx: int, inputs: np.ndarray) -> pa.RecordBatch:
        rows = pa.ListArray.from_arrays(
            np.arange(0, inputs.size + 1, len(inputs)), inputs.T.ravel()
        )
        return pa.record_batch(
            {"fit": np.full(len(rows), fit_idx, np.int32), "inputs": rows}
        )

    min_values: dict[int, np.ndarray] = {}
    for batch in batches:
        values = np.asarray(batch["numbers"].flatten()).reshape(len(batch), -1).T
        keys = np.asarray(batch["key"])
        for fit_idx, (column_indices, stride) in enumerate(
            zip(indices_by_fit, strides)
        ):
            row_indices = np.flatnonzero(values[column_indices[0]])
            if len(row_indices):
                sorted_values = np.sort(values[np.ix_(column_indices[2:], row_indices)])
                min_values[fit_idx] = np.minimum(
                    min_values.get(fit_idx, np.inf), sorted_values[:, :1]
                )
                yield to_record_batch(
                    fit_idx, sorted_values[:, keys[row_indices[0]] % stride :: stride]
                )
    yield from map(to_record_batch, min_values, min_values.values())


def bin_rows(binnings: Sequence[Binning], batches: Batches) -> Batches:
    """Bin training rows into blocks for each fit that uses them, spreading its ``place`` values evenly over [0, 1)."""
    positions: dict[int, float] = {}
    for batch in batches:
        values = np.asarray(batch["numbers"].flatten()).reshape(len(batch), -1).T
        keys = np.asarray(batch["key"])
        for fit_idx, (column_indices, edges, mean) in enumerate(binnings):
            row_indices = np.flatnonzero(values[column_indices[0]])
            if len(row_indices):
                weight, label, *inputs = values[np.ix_(column_indices, row_indices)]
                bins = np.array(list(map(_compute_bin_indices, edges, inputs)))
                for chunk in Block(
                    fit_idx, bins, keys[row_indices], weight, label - mean
                ).pieces():
                    positions[fit_idx] = (
                        positions.get(fit_idx, int(keys[0]) % 1009 / 1009) + GOLDEN_STEP
                    ) % 1
                    yield chunk.write(positions[fit_idx])


def coalesce_blocks(shard: Iterable[tuple]) -> Iterator[Block]:
    """Deserialize each fit's stored blocks and concatenate them into larger blocks."""
    for _, fit_records in groupby(shard, key=lambda record: record[0]):
        for batch in batched(fit_records, BLOCKS_PER_RUN):
            yield Block.joined(Block.of(*record) for record in batch)


def apply_trees(
    trees: Sequence[Sequence[Tree]], shard: Iterable[tuple]
) -> Iterator[tuple]:
    """Subtract the predictions of each fit's ``trees`` from the residuals of its blocks."""
    return (
        chunk.cells()
        for block in coalesce_blocks(shard)
        for chunk in block.after(trees[block.fit]).pieces()
    )


def compute_level_histograms(
    trees: Sequence[Sequence[Tree]],
    levels: Sequence[LevelRequest],
    settings: TreeSettings,
    size: int,
    shard: Iterable[tuple],
) -> Iterator[tuple[int, np.ndarray]]:
    """Compute each fit's level histograms over a shard of about ``size`` rows, applying pending ``trees`` first."""
    for fit_idx, blocks in groupby(coalesce_blocks(shard), key=lambda block: block.fit):
        histogram = Histogram(levels[fit_idx], settings, size)
        for block in blocks:
            histogram.add(block.after(trees[fit_idx]))
        yield fit_idx, histogram.sums()


def merge_sums(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> list[tuple[int, np.ndarray]]:
    """Merge partial histogram sums by fit."""
    totals: dict[int, np.ndarray] = {}
    for fit_idx, sums in partial_sums:
        totals[fit_idx] = totals.get(fit_idx, 0) + sums
    return list(totals.items())


def grow_single_shard(boosters: Sequence[Booster], batches: Batches) -> Batches:
    """Train all trees of a single-shard fit within one task, since its histograms need no merging."""
    block = Block.joined(
        Block.of(**row) for batch in batches for row in batch.to_pylist()
    )
    booster = boosters[block.fit]
    for _ in range(booster.settings.n_trees):
        for _ in range(booster.settings.max_depth):
            histogram = Histogram(booster.level, booster.settings, len(block.key))
            histogram.add(block)
            booster.split(histogram.sums())
        block = block.after(booster.trees[-1:])
    fields = [[array.tolist() for array in arrays] for arrays in zip(*booster.trees)]
    trees = pa.ListArray.from_arrays(
        [0, len(booster.trees)], pa.StructArray.from_arrays(fields, Tree._fields)
    )
    yield pa.record_batch(
        {"fit": [block.fit], "gains": [booster.gains], "trees": trees}
    )


def _find_best_splits(
    sums: np.ndarray, settings: TreeSettings
) -> tuple[np.ndarray, ...]:
    """Return each leaf's best column, threshold, gain and left/right sums. If no gain is positive, all rows go left."""
    left_sums = sums.cumsum(axis=2)
    split_sums = np.stack([left_sums, left_sums[..., -1:] - left_sums]).reshape(
        2, len(left_sums), -1
    )
    scores = (split_sums.imag**2 / (split_sums.real + settings.leaf_penalty)).sum(
        axis=0
    )
    no_split_idx = settings.max_bins - 1
    leaves = np.arange(len(left_sums))
    gains = scores - scores[:, [no_split_idx]]
    best_idx = np.where(gains.max(axis=1) > 0, gains.argmax(axis=1), no_split_idx)
    column, threshold = np.divmod(best_idx, settings.max_bins)
    return (
        column,
        threshold.astype(np.uint8),
        gains[leaves, best_idx],
        split_sums[:, leaves, best_idx].T,
    )


def _is_sampled(keys: np.ndarray, tree_idx: int, settings: TreeSettings) -> np.ndarray:
    multiplier = (
        np.random.SeedSequence([settings.seed, tree_idx]).generate_state(1, np.uint64)
        | 1
    )
    return (keys * multiplier) >> 32 < int(settings.row_sample * (1 << 32))


def _compute_bin_indices(edges: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Count the edges below each value. With so few edges, comparing them all is faster than a binary search."""
    return (values > edges[:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8)
