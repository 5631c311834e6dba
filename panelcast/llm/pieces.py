"""Split texts at byte-level pre-tokenization boundaries and tokenize each distinct piece once."""

import os
import string
from collections.abc import Callable
from itertools import count, repeat

import numpy as np
import pyarrow as pa

from panelcast.llm.batches import concatenate_list_groups, to_python_list

# Pre-tokenization regex for the byte-level vocabularies. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-worker memory budget for the piece cache, and the overhead per entry on top of its text and token ids.
CACHE_BYTES, ENTRY_BYTES = 128 << 20, 120

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"


def vocabulary_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def split_into_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the pieces of all ``texts`` in order, and the offset of each text's first piece plus the end offset.

    ``SPLIT_PATTERN`` finds the same matches in the pieces as in the full texts. Texts are split before a
    space or line feed followed by a visible character, after such a line feed, and between an ASCII
    letter or digit and a punctuation mark.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    text_offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = data_buffer[text_offsets[0] : text_offsets[-1]].to_pybytes()
    text_offsets = text_offsets - text_offsets[0]

    def is_in(byte_values: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_values for byte in range(256))), bool
        )

    is_visible = ~is_in(bytes(range(0x21)) + _WIDE_SPACE_LEADS)
    is_visible[text_offsets[text_offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_in(b" \n")[:-1] & is_visible[1:]
    is_boundary[1:-1] |= is_in(b"\n")[:-1] & is_visible[1:]
    is_boundary[1:-1] |= (
        is_in((string.ascii_letters + string.digits).encode())[:-1]
        & is_in(string.punctuation.encode())[1:]
    )
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(piece_offsets) - 1, pa.py_buffer(piece_offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(piece_offsets, text_offsets)


class PieceCache:
    """Tokenizes texts piece by piece, calling ``encode`` only on cache misses.

    Pieces are cached without eviction until they fill ``capacity`` bytes. Those seen first tend to be the most frequent.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.ListArray], capacity: int = CACHE_BYTES
    ) -> None:
        self._encode, self._room = encode, capacity
        self._places: dict[str, int] = {}
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        pieces, offsets = split_into_pieces(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids
        cache_indices = np.fromiter(
            map(self._places.get, to_python_list(dict_encoded.dictionary), repeat(-1)),
            np.int32,
        )
        new_pieces = to_python_list(dict_encoded.dictionary.filter(cache_indices < 0))
        if new_pieces:
            cache_indices[cache_indices < 0] = np.arange(
                len(ids), len(ids) + len(new_pieces)
            )
            new_ids = self._encode(new_pieces).cast(ids.type)
            ids = pa.concat_arrays([ids, new_ids])
            if self._room > 0:
                self._places.update(zip(new_pieces, count(len(self._ids))))
                self._room -= (
                    sum(map(len, new_pieces))
                    + ENTRY_BYTES * len(new_pieces)
                    + new_ids.nbytes
                )
                self._ids = ids
        return concatenate_list_groups(
            ids.take(cache_indices[dict_encoded.indices.to_numpy()]), offsets
        )
