"""Detect benchmark contamination in documents, allowing for word substitutions, deletions and insertions.

An item that allows k word edits is split into k + 1 segments, so any passage within that distance contains at least
one segment unchanged. An Aho-Corasick automaton finds all exact segment matches in a document, and Myers'
bit-parallel edit distance verifies the window around each. The documents are never shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, octet_length, pmod, size, xxhash64

from panelcast.llm.batches import map_texts, cache_per_worker
from panelcast.llm.columns import to_valid_utf8, unpack_row, pack_row

ERROR_PERCENT = 20
MIN_ITEM_WORDS = 4
BLOCK_BYTES = 8 << 20

# Thai, kana and Han are written without spaces, so each of their characters counts as a word.
_UNSPACED = "฀-๿぀-ヿ㐀-鿿"
WORD = re.compile(rf"[^\W{_UNSPACED}]+|[{_UNSPACED}]")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per matching pair of document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``).

    An item matches if some passage differs from it in at most ``error_percent`` of its words, ignoring case,
    punctuation and whitespace. ``distance`` is the minimum word-level edit distance, and the first passage at that
    distance spans ``start_word`` to ``end_word`` (exclusive). Items shorter than ``min_item_words``, including null
    and empty ones, are not evidence of leakage and never match. Items are deduplicated; documents are not.
    Null ids are preserved, null texts are treated as empty, other columns are ignored, and empty input yields no rows.

    The benchmark is broadcast in blocks of at most ``block_bytes`` plus one item, and each block is matched against
    all documents.
    """
    matchers = _build_block_matchers(
        benchmark, error_percent, min_item_words, block_bytes
    )
    match_dfs = (
        matcher(docs.select("doc_id", "text")).select("doc_id", inline("matches"))
        for matcher in matchers
    )
    return reduce(DataFrame.union, match_dfs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = ERROR_PERCENT,
    min_item_words: int = MIN_ITEM_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``find_contamination`` finds no match."""
    df = docs.select(pack_row(docs), "text")
    for matcher in _build_block_matchers(
        benchmark, error_percent, min_item_words, block_bytes
    ):
        df = matcher(df).filter(size("matches") == 0)
    return unpack_row(df.select("row"))


def _build_block_matchers(
    benchmark: DataFrame, error_percent: int, min_item_words: int, block_bytes: int
) -> list[Callable[[DataFrame], DataFrame]]:
    """Return one transform per benchmark block, each of which searches ``text`` and adds a ``matches`` column."""
    if not 0 <= error_percent < 100:
        raise ValueError(
            f"The error budget must be from 0 to 99 percent, not {error_percent}"
        )
    items = benchmark.select("item_id", to_valid_utf8("text").alias("text")).distinct()
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"matches ARRAY<STRUCT<item_id: {id_type}, distance: INT, start_word: INT, end_word: INT>>"
    build_index = partial(
        PieceIndex, error_percent=error_percent, min_words=max(min_item_words, 1)
    )

    def build_matcher(block_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
        get_index = cache_per_worker(
            benchmark.sparkSession, build_index, block_df.toArrow()
        )
        return lambda df: map_texts(
            df, "text", lambda text: (get_index().matches(text),), schema
        )

    num_blocks, item_bytes = 1, octet_length("text") + 8
    while True:
        block_id = pmod(xxhash64("item_id", "text"), num_blocks)
        block_sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        if (block_sizes.agg(F.max("load")).first()[0] or 0) <= block_bytes:
            return [
                build_matcher(items.filter(block_id == i)) for i in range(num_blocks)
            ]
        num_blocks *= 2


class PieceIndex:
    """An Aho-Corasick index over the segments of a set of benchmark items."""

    def __init__(self, items: pa.Table, error_percent: int, min_words: int) -> None:
        self._items = []
        self._automaton = ahocorasick.Automaton()
        postings_by_segment = defaultdict(list)
        for item in items.to_pylist():
            words = split_words(item["text"])
            if len(words) < min_words:
                continue
            max_edits = len(words) * error_percent // 100
            boundaries = [
                len(words) * i // (max_edits + 1) for i in range(max_edits + 2)
            ]
            for start, end in zip(boundaries, boundaries[1:]):
                postings_by_segment[_join_padded(words[start:end])].append(
                    (len(self._items), end)
                )
            self._items.append((item["item_id"], words, max_edits))
        for segment, postings in postings_by_segment.items():
            self._automaton.add_word(segment, postings)
        self._automaton.make_automaton()

    def matches(self, text: str) -> list[tuple]:
        """Return ``(item_id, distance, start_word, end_word)`` for each item in ``text`` within its edit limit."""
        words, results = split_words(text), []
        for item_index, starts in sorted(self._implied_starts(words).items()):
            item_id, pattern, max_edits = self._items[item_index]
            windows = _merge_windows(
                (max(pos - max_edits, 0), pos + len(pattern) + max_edits)
                for pos in sorted(starts)
            )
            distance, end = min(
                find_closest_passage(pattern, words[low:high], low)
                for low, high in windows
            )
            if distance <= max_edits:
                _, length = find_closest_passage(
                    pattern[::-1],
                    words[max(end - len(pattern) - max_edits, 0) : end][::-1],
                )
                results.append((item_id, distance, end - length, end))
        return results

    def _implied_starts(self, words: list[str]) -> dict[int, set[int]]:
        """Return candidate start offsets in ``words`` by item index, assuming no edits before the matched segment."""
        starts = defaultdict(set)
        padded_text = _join_padded(words)
        char_offset = 0
        word_offset = 0
        for match_end, postings in (
            self._automaton.iter(padded_text) if self._items else ()
        ):
            word_offset = word_offset + padded_text.count(" ", char_offset, match_end)
            char_offset = match_end
            for item_index, segment_end in postings:
                starts[item_index].add(word_offset - segment_end)
        return starts


def split_words(text: str) -> list[str]:
    """Tokenize ``text`` into case-folded runs of letters and digits."""
    return WORD.findall(text.casefold())


def find_closest_passage(
    pattern: Sequence[str], words: Sequence[str], offset: int = 0
) -> tuple[int, int]:
    """Return ``(distance, offset + end)`` for the first passage of ``words`` with minimum edit distance to ``pattern``.

    Uses Myers' algorithm (1999): each column of the distance matrix is encoded as two bit vectors, holding the positive
    (``vp``) and negative (``vn``) vertical deltas. Python's arbitrary-precision integers support any pattern length.
    """
    masks: dict[str, int] = {}
    for position, word in enumerate(pattern):
        masks[word] = masks.get(word, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, offset)
    for end, word in enumerate(words, offset + 1):
        eq = masks.get(word, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += (hp >> high_bit & 1) - (hn >> high_bit & 1)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = hp << 1 & d0 & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _join_padded(words: Sequence[str]) -> str:
    return f" {' '.join(words)} "


def _merge_windows(windows: Iterator[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for low, high in windows:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = high
        else:
            merged.append([low, high])
    return merged
