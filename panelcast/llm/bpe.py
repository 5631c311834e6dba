"""Byte-level BPE implemented as SQL queries that run in an embedded DuckDB within each Spark partition.

Each word is a set of token-position rows. A recursive query joins them to the merge table and merges each word's
leftmost lowest-rank pair until none remain. Decoding is an ordered aggregation. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Callable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col

from panelcast.functions.names import quote_identifier
from panelcast.llm.batches import (
    concatenate_list_groups,
    get_lengths,
    map_batches,
    lengths_to_offsets,
    cache_per_worker,
)
from panelcast.llm.columns import to_valid_utf8
from panelcast.llm.pieces import SPLIT_PATTERN, PieceCache

# One merge per iteration is quadratic in word length, so longer words use an equivalent heap-based algorithm.
MAX_SQL_WORD_LENGTH = 256
DECODE_ROWS = 1 << 18

# Each row covers bytes [start, stop) and stores the next token. A merge drops the pair's left row, extends its right
# row over both spans, and updates the preceding row's next token. A word with no mergeable pair is marked settled.
MERGE_UNTIL_FIXPOINT = """
WITH RECURSIVE state (word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM word_bytes
    UNION ALL (
        WITH chosen AS (
            SELECT word, min(rank) AS rank,
                   arg_min(start, (rank::BIGINT << 32) + start) AS pair_start,
                   arg_min(stop, (rank::BIGINT << 32) + start) AS seam
            FROM state JOIN merges USING (token, following)
            WHERE NOT settled
            GROUP BY word
        )
        SELECT word, if(start = seam, pair_start, start), stop, if(start = seam, rank, token),
               if(stop = pair_start, rank, following), rank IS NULL
        FROM state LEFT JOIN chosen USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM pair_start
    )
)
SELECT word, token FROM state WHERE settled ORDER BY start
"""

CONCATENATE_IN_ORDER = """
SELECT owner, unhex(string_agg(hex, '' ORDER BY place)), count(*)
FROM token_ids JOIN vocabulary USING (token)
GROUP BY owner
"""


def encode_texts(
    docs: DataFrame, rank_file: str, column: str = "text", round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids``, matching tiktoken's encoding of each full text with the ranks in ``rank_file``.

    With ``round_trip``, also decode the ids into the binary column ``decoded``. Special tokens are treated as
    ordinary text. Null and empty texts have no tokens. All rows are kept, including duplicates, and existing
    columns with the same name as an output column are replaced.
    """
    get_codec = _make_codec_getter(docs, rank_file)

    def encode_batch(texts: pa.Array) -> list:
        ids = get_codec().encode(texts)
        return [ids, get_codec().decode(ids)] if round_trip else [ids]

    schema = (
        "token_ids ARRAY<INT>, decoded BINARY" if round_trip else "token_ids ARRAY<INT>"
    )
    return map_batches(docs, to_valid_utf8(column), encode_batch, schema)


def decode_ids(df: DataFrame, rank_file: str, column: str = "token_ids") -> DataFrame:
    """Decode token ids into the binary column ``decoded``: empty for a null list, null if any id is null or unknown."""
    get_codec = _make_codec_getter(df, rank_file)
    ids = coalesce(col(quote_identifier(column)), array()).cast("array<bigint>")
    return map_batches(
        df, ids, lambda batch: [get_codec().decode(batch)], "decoded BINARY"
    )


def _make_codec_getter(df: DataFrame, rank_file: str) -> Callable[[], "Codec"]:
    return cache_per_worker(df.sparkSession, Codec, Path(rank_file).read_bytes())


class Codec:
    """BPE encoder and decoder that loads the contents of a tiktoken rank file into an in-process DuckDB."""

    def __init__(self, rank_lines: bytes) -> None:
        fields = rank_lines.split()
        self._ranks = ranks = dict(
            zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))
        )
        self._byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._cache = PieceCache(self._encode_pieces)
        self._database = duckdb.connect(config={"threads": 1})
        merges = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        merge_table = pa.table(
            list(np.array(merges, np.int32).reshape(-1, 3).T),
            ["token", "following", "rank"],
        )
        vocabulary = pa.table(
            {"token": list(ranks.values()), "hex": [token.hex() for token in ranks]}
        )
        self._database.from_arrow(merge_table).create("merges")
        self._database.from_arrow(vocabulary).create("vocabulary")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> list[bytes | None]:
        """Decode each list of token ids to bytes, or to None if it contains an out-of-vocabulary id."""
        tokens = ids.flatten()
        unmatched_counts = get_lengths(ids).tolist()
        token_table = pa.table(
            {
                "owner": pc.list_parent_indices(ids),
                "place": np.arange(len(tokens)),
                "token": tokens,
            }
        )
        chunks = [[] for _ in unmatched_counts]
        for start in range(0, len(token_table), DECODE_ROWS):
            self._database.register("token_ids", token_table.slice(start, DECODE_ROWS))
            for row_idx, chunk, n_matched in self._database.execute(
                CONCATENATE_IN_ORDER
            ).fetchall():
                chunks[row_idx].append(chunk)
                unmatched_counts[row_idx] -= n_matched
        return [
            None if n_unmatched else b"".join(row_chunks)
            for row_chunks, n_unmatched in zip(chunks, unmatched_counts)
        ]

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        matches = [self._pattern.findall(piece) for piece in pieces]
        words = [word.encode() for piece_words in matches for word in piece_words]
        unique_words = dict.fromkeys(words)
        ids_by_word = {
            word: [self._ranks[word]] for word in unique_words if word in self._ranks
        }
        pending = [word for word in unique_words if word not in ids_by_word]
        ids_by_word |= {
            word: self._merge_long(word)
            for word in pending
            if len(word) > MAX_SQL_WORD_LENGTH
        }
        pending = [word for word in pending if word not in ids_by_word]
        ids = pa.concat_arrays(
            [pa.array(ids_by_word.values(), pa.list_(pa.int32())), self._merge(pending)]
        )
        index_by_word = {word: i for i, word in enumerate([*ids_by_word, *pending])}
        return concatenate_list_groups(
            ids.take([index_by_word[word] for word in words]),
            lengths_to_offsets(list(map(len, matches))),
        )

    def _merge(self, words: list[bytes]) -> pa.ListArray:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        tokens = self._byte_ranks[np.frombuffer(b"".join(words), np.uint8)]
        next_tokens = np.roll(tokens, -1)
        next_tokens[np.cumsum(lengths) - 1] = -1
        columns = {
            "word": np.repeat(np.arange(len(words), dtype=np.int32), lengths),
            "start": np.arange(len(tokens), dtype=np.int32),
            "token": tokens,
            "following": next_tokens,
        }
        merged = (
            self._database.register("word_bytes", pa.table(columns))
            .execute(MERGE_UNTIL_FIXPOINT)
            .fetchnumpy()
        )
        token_counts = np.bincount(merged["word"], minlength=len(words))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(token_counts), merged["token"]
        )

    def _merge_long(self, word: bytes) -> list[int]:
        stops = {start: start + 1 for start in range(len(word))}
        starts = {stop: start for start, stop in stops.items()}
        heap: list[tuple[int, int, int, int]] = []

        def push_candidate(boundary: int) -> None:
            if boundary in starts and boundary in stops:
                rank = self._ranks.get(word[starts[boundary] : stops[boundary]])
                if rank is not None:
                    heapq.heappush(
                        heap, (rank, starts[boundary], boundary, stops[boundary])
                    )

        for boundary in range(1, len(word)):
            push_candidate(boundary)
        while heap:
            _, start, boundary, stop = heapq.heappop(heap)
            if stops.get(start) == boundary and stops.get(boundary) == stop:
                del starts[boundary], stops[boundary]
                stops[start], starts[stop] = stop, start
                push_candidate(start)
                push_candidate(stop)
        return [self._ranks[word[start:stop]] for start, stop in stops.items()]
