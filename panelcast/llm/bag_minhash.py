"""BagMinHash (Ertl, 2018): signatures whose per-register collision probability is the weighted Jaccard similarity.

A text is a bag of word shingles weighted by frequency. Each shingle has one Poisson process per weight level,
and each point of a process is assigned to a random register. A register keeps the earliest point across all
levels covered by the bag's weights. Levels form a hierarchy: the process for a range of levels is split in half
only while its first point could still update a register, so most processes are never generated.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from panelcast.llm.batches import (
    get_lengths,
    lengths_to_offsets,
    iter_batch_slices,
    to_python_list,
)

# SplitMix64 constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

POINTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Bags:
    """Distinct shingles and their counts for a batch of texts. The shingles of text i start at ``offsets[i]``."""

    offsets: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray

    def __getitem__(self, span: slice) -> "Bags":
        bounds = self.offsets[span.start : span.stop + 1]
        return Bags(
            bounds - bounds[0],
            self.shingles[bounds[0] : bounds[-1]],
            self.weights[bounds[0] : bounds[-1]],
        )

    def sum_each(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-shingle ``values`` for each text."""
        return np.add.reduceat(values, self.offsets[:-1])


def build_shingle_bags(texts: pa.Array, shingle_size: int) -> Bags:
    """Hash and count shingles of ``shingle_size`` lowercased words. A shorter or empty text is a single shingle."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(pc.utf8_lower(texts)))
    encoded = words.flatten().dictionary_encode()
    word_counts = get_lengths(words)
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest,
            to_python_list(encoded.dictionary.cast(pa.binary())),
        ),
        np.uint64,
    )
    padding = np.maximum(shingle_size - word_counts, 0)
    hashes = np.insert(
        hashes[encoded.indices.to_numpy()],
        np.repeat(np.cumsum(word_counts), padding),
        0,
    )
    window_hashes = np.zeros(len(hashes) - shingle_size + 1, np.uint64)
    for i in range(shingle_size):
        window_hashes = mix64(window_hashes + hashes[i : i + len(window_hashes)])
    bounds = lengths_to_offsets(word_counts + padding).tolist()
    shingles = np.concatenate(
        [
            np.sort(window_hashes[start : end - shingle_size + 1])
            for start, end in zip(bounds, bounds[1:])
        ]
    )
    offsets = lengths_to_offsets(word_counts + padding - shingle_size + 1)
    is_run_start = np.concatenate(([True], shingles[1:] != shingles[:-1], [True]))
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start)
    return Bags(
        np.searchsorted(run_starts, offsets),
        shingles[run_starts[:-1]],
        np.diff(run_starts),
    )


def compute_signatures(bags: Bags, n_registers: int) -> np.ndarray:
    """Compute ``n_registers`` registers per bag. Each identifies the shingle and level of its earliest point."""
    n_points = int(n_registers * (np.log(n_registers) + 2))
    spans = iter_batch_slices(np.diff(bags.offsets) + n_points, POINTS_PER_BATCH)
    return np.concatenate(
        [_fill_registers(bags[span], n_registers, n_points) for span in spans]
    )


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and hash each band to a signed 64-bit key."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for row in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = mix64(keys + row)
    return keys.view(np.int64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _fill_registers(bags: Bags, n_registers: int, n_points: int) -> np.ndarray:
    """Process points up to a time limit covering about ``n_points`` per bag, doubling it until all registers fill."""
    time_limits = n_points / bags.sum_each(bags.weights)
    bag_ids = np.repeat(np.arange(len(time_limits)), np.diff(bags.offsets))
    min_times = np.full(len(time_limits) * n_registers, np.inf)
    signatures = np.zeros(len(time_limits) * n_registers, np.uint64)
    shingles, weights = bags.shingles, bags.weights
    while len(bag_ids):
        shingle_idx, seeds, times = map(
            np.concatenate,
            zip(*_generate_first_points(shingles, weights, time_limits[bag_ids])),
        )
        for bag_id, seed, time, bits in _generate_all_points(
            bag_ids[shingle_idx], seeds, times, time_limits
        ):
            register = bag_id * n_registers + (
                ((bits & 0xFFFFF) * n_registers) >> 20
            ).view(np.int64)
            np.minimum.at(min_times, register, time)
            min_idx = np.flatnonzero(min_times[register] == time)
            signatures[register[min_idx]] = seed[min_idx]
        unfilled = (min_times.reshape(-1, n_registers).max(axis=1) > time_limits)[
            bag_ids
        ]
        bag_ids = bag_ids[unfilled]
        shingles = shingles[unfilled]
        weights = weights[unfilled]
        time_limits = 2 * time_limits
    return signatures.reshape(-1, n_registers)


def _generate_first_points(
    shingles: np.ndarray, weights: np.ndarray, time_limits: np.ndarray
) -> Iterator[tuple]:
    """Yield the shingle index, seed and first arrival time of each level within its shingle's weight and time limit.

    The roots are the level ranges (0, 1], (1, 2], (2, 4] and so on. A range's rate equals its width. Its first point
    is assigned to a random half, and the other half's first point follows after an exponential waiting time.
    """

    def compute_seeds() -> np.ndarray:
        return mix64(
            shingles[shingle_idx] + GOLDEN_GAMMA * (2 * lower + width).view(np.uint64)
        )

    for root in range(int(weights.max() - 1).bit_length() + 1):
        root_lower = (1 << root) // 2
        shingle_idx, width = np.flatnonzero(weights > root_lower), max(root_lower, 1)
        lower = np.full(len(shingle_idx), root_lower)
        times = _exponential(compute_seeds()) / width
        while True:
            active = np.flatnonzero(
                (times <= time_limits[shingle_idx]) & (lower < weights[shingle_idx])
            )
            shingle_idx, lower, times = (
                shingle_idx[active],
                lower[active],
                times[active],
            )
            if width == 1:
                break
            bits, width = mix64(compute_seeds() + GOLDEN_GAMMA), width // 2
            half_offset = (bits & 1).view(np.int64) * width
            shingle_idx, lower = np.tile(shingle_idx, 2), np.concatenate(
                [lower + half_offset, lower + width - half_offset]
            )
            times = np.concatenate([times, times + _exponential(bits) / width])
        yield shingle_idx, compute_seeds(), times


def _generate_all_points(
    bag_ids: np.ndarray, seeds: np.ndarray, times: np.ndarray, time_limits: np.ndarray
) -> Iterator[tuple]:
    """Yield each level's points and their random bits in growing chunks until its bag's time limit is exceeded."""
    n_generated = 0
    while len(seeds):
        chunk_size = n_generated // 4 + 1
        bits = mix64(
            seeds
            + GOLDEN_GAMMA
            * np.arange(n_generated + 1, n_generated + chunk_size + 1, dtype=np.uint64)[
                :, None
            ]
        )
        arrival_times = np.cumsum(np.vstack([times, _exponential(bits)]), axis=0)
        yield np.tile(bag_ids, chunk_size), np.tile(seeds, chunk_size), arrival_times[
            :-1
        ].ravel(), bits.ravel()
        active = np.flatnonzero(arrival_times[-1] <= time_limits[bag_ids])
        bag_ids = bag_ids[active]
        seeds = seeds[active]
        times = arrival_times[-1][active]
        n_generated = n_generated + chunk_size


def _exponential(bits: np.ndarray) -> np.ndarray:
    """Derive standard exponential variates from the upper 44 bits, leaving the lower 20 for other random draws."""
    return -np.log(((bits >> 20).view(np.int64) + 0.5) * 2.0**-44)
