"""Simple-8b integer encoding: each 64-bit word has a selector in its top 4 bits and 60 bits of equal-width values.

Values are encoded in blocks of ``BLOCK_VALUES``. Words never cross block boundaries, so any range of blocks can be
decoded independently. A value that does not fit in 60 bits, such as a negative mask id, is replaced by an escape
word and stored in a separate array.
"""

from dataclasses import dataclass

import numpy as np

from panelcast.llm.batches import lengths_to_offsets

BLOCK_VALUES = 1024

# Values per word and bits per value for Simple-8b selectors 0 to 15.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)
ESCAPE = (1 << 60) - 1


@dataclass(frozen=True)
class PackedValues:
    """Encoded values, with per-block offsets (plus a final end offset) into ``words`` and ``escapes``."""

    word_offsets: np.ndarray
    escape_offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    def unpack(self, start: int, stop: int) -> np.ndarray:
        """Return the values in ``[start, stop)``, decoding only the overlapping blocks, one selector at a time."""
        start_block = start // BLOCK_VALUES
        end_block = -(-stop // BLOCK_VALUES)
        words = self.words[
            self.word_offsets[start_block] : self.word_offsets[end_block]
        ]
        selectors = (words >> 60) & 15
        offsets = lengths_to_offsets(np.take(COUNTS, selectors))
        values = np.empty(offsets[-1], np.int64)
        for selector in np.flatnonzero(np.bincount(selectors)):
            indices = np.flatnonzero(selectors == selector)
            width = WIDTHS[selector]
            slots = np.arange(COUNTS[selector])[:, None]
            values[offsets[indices] + slots] = (words[indices] >> slots * width) & (
                (1 << width) - 1
            )
        values[values == ESCAPE] = self.escapes[
            self.escape_offsets[start_block] : self.escape_offsets[end_block]
        ]
        return values[
            start - start_block * BLOCK_VALUES : stop - start_block * BLOCK_VALUES
        ]


def pack(values: np.ndarray) -> PackedValues:
    """Encode signed 64-bit values, greedily packing as many as possible into each word."""
    values = values.astype(np.int64)
    escape_indices = np.flatnonzero((values < 0) | (values >= ESCAPE))
    escapes = values[escape_indices]
    values[escape_indices] = ESCAPE
    selectors = _find_densest_selectors(values)
    starts = _find_word_starts(selectors)
    selectors = selectors[starts]
    words = selectors.astype(np.int64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        indices = np.flatnonzero(selectors == selector)
        slots = np.arange(COUNTS[selector])[:, None]
        words[indices] |= np.bitwise_or.reduce(
            values[starts[indices] + slots] << slots * WIDTHS[selector]
        )
    block_offsets = np.arange(0, len(values) + BLOCK_VALUES, BLOCK_VALUES)
    return PackedValues(
        np.searchsorted(starts, block_offsets),
        np.searchsorted(escape_indices, block_offsets),
        words,
        escapes,
    )


def _find_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    bit_widths = np.full(len(values) + COUNTS[0], 64, np.uint8)
    bit_widths[: len(values)] = np.frexp(values)[1]
    remaining_in_block = np.resize(
        np.arange(BLOCK_VALUES, 0, -1, dtype=np.int16), len(values)
    )
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    max_widths = bit_widths[: len(values)].copy()
    for selector in reversed(range(len(COUNTS) - 1)):
        for slot in range(COUNTS[selector + 1], COUNTS[selector]):
            np.maximum(
                max_widths, bit_widths[slot : slot + len(values)], out=max_widths
            )
        fits = (max_widths <= WIDTHS[selector]) & (
            remaining_in_block >= COUNTS[selector]
        )
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, using a scan vectorized across blocks."""
    is_start = np.zeros(len(selectors), bool)
    counts = np.array(COUNTS)
    cursors = np.arange(0, len(selectors), BLOCK_VALUES)
    while len(cursors):
        is_start[cursors] = True
        cursors = cursors + counts[selectors[cursors]]
        cursors = cursors[(cursors % BLOCK_VALUES > 0) & (cursors < len(selectors))]
    return np.flatnonzero(is_start)
