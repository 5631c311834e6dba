"""Tokenize a corpus into Simple-8b encoded binary files, in ``doc_id`` order, and read them back.

A ``.s8b`` file is a sequence of little-endian 64-bit integers, so a trainer can memory-map it. It contains a magic
number, a CRC-32 of the rest of the file, seven section lengths, and the sections: doc ids, their null mask,
each document's token offset within the file, and the four arrays of ``simple8b.PackedValues``. The ``index``
Parquet table lists each file with the global offset of its first token; unlisted files are ignored.
"""

import json
import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, xxhash64
from tokenizers import Tokenizer

from panelcast.llm.batches import (
    limit_arrow_batch_size,
    get_lengths,
    lengths_to_offsets,
    cache_per_worker,
    iter_batch_slices,
    to_python_list,
)
from panelcast.llm.columns import to_valid_utf8
from panelcast.llm.ordering import with_prefix_sums
from panelcast.llm.pieces import PieceCache
from panelcast.llm.simple8b import PackedValues, pack
from panelcast.llm.task_files import open_file, write_file_atomically
from panelcast.operators.joins import get_max_parallelism
from panelcast.sources import files
from panelcast.workspace import materialize

MAGIC = b"S8BTOK01"
SECTIONS = 7
FILE_TOKENS = 1 << 21
DOCUMENT_FIELDS = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids_crc32 BIGINT, token_ids ARRAY<INT>"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    file_tokens: int = FILE_TOKENS,
) -> None:
    """Write the token ids of each full ``text``, followed by ``end_id``, to the new shared directory ``path``.

    ``tokenizer_file`` is a Hugging Face ``tokenizers`` file; special tokens are neither added nor recognized. Each
    output file holds about ``file_tokens`` tokens, and documents are never split across files. Null and empty texts
    produce only ``end_id``. Rows are ordered by ``doc_id`` (nulls last), then by text hash, and duplicate rows are
    preserved. Other columns are ignored. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    directory = files.full_uri(spark, path)
    get_encoder = cache_per_worker(
        spark, TextEncoder, Path(tokenizer_file).read_bytes()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(get_lengths(batch["text"]))
        )
        encoded = (
            pa.table(
                {"doc_id": chunk["doc_id"], "ids": get_encoder().encode(chunk["text"])}
            )
            for chunk in chunks
        )
        for file_index, documents in enumerate(_group_into_files(encoded, file_tokens)):
            name = f"part-{TaskContext.get().partitionId():07d}-{file_index:07d}.s8b"
            write_file_atomically(
                directory, name, _serialize_documents(documents, end_id)
            )
            n_tokens = int(get_lengths(documents["ids"]).sum()) + len(documents)
            yield pa.record_batch(
                {"file": [name], "n_docs": [len(documents)], "n_tokens": [n_tokens]}
            )

    limit_arrow_batch_size(spark)
    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    texts = docs.select(col("doc_id").cast("long"), to_valid_utf8("text").alias("text"))
    texts = texts.repartitionByRange(
        get_max_parallelism(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    manifest = materialize(
        texts.mapInArrow(write_partition, "file STRING, n_docs BIGINT, n_tokens BIGINT")
    )
    with_prefix_sums(manifest, ["file"], {"start": col("n_tokens")}).write.parquet(
        f"{path}/index"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per stored document with its ``token_ids``. A corrupt file raises an error naming the file.

    ``start`` is the document's global token offset, and ``ids_crc32`` is the CRC-32 of its token ids as
    little-endian unsigned 32-bit integers.
    """
    directory = files.full_uri(spark, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            yield from _read_documents(directory, entry["file"], entry["start"])

    index = spark.read.parquet(f"{path}/index")
    return index.repartition(get_max_parallelism(index), "file").mapInArrow(
        read_partition, DOCUMENT_FIELDS
    )


class TextEncoder:
    """Wrapper for a Hugging Face tokenizer. For plain byte-level tokenizers, ids are cached per distinct text piece."""

    def __init__(self, tokenizer_json: bytes) -> None:
        # Keep the library from starting its own threads, which would compete with Spark tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = (
            PieceCache(self._encode_each)
            if _supports_piece_cache(json.loads(tokenizer_json))
            else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return (
            self._cache.encode(texts)
            if self._cache
            else self._encode_each(to_python_list(texts))
        )

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        batches = (
            self._tokenizer.encode_batch_fast(batch, add_special_tokens=False)
            for batch in batched(texts, 256)
        )
        return pa.array(
            (encoding.ids for batch in batches for encoding in batch),
            pa.list_(pa.int32()),
        )


def _supports_piece_cache(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
    )
    return (
        is_plain_byte_level
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )


def _group_into_files(
    encoded: Iterable[pa.Table], file_tokens: int
) -> Iterator[pa.Table]:
    """Rebatch encoded documents into tables of about ``file_tokens`` tokens."""
    pending = []
    for documents in encoded:
        documents = pa.concat_tables([*pending, documents])
        *full_spans, last_span = iter_batch_slices(
            get_lengths(documents["ids"]) + 1, file_tokens
        )
        yield from (documents[span] for span in full_spans)
        pending = [documents[last_span]]
    yield from pending


def _serialize_documents(documents: pa.Table, end_id: int) -> bytes:
    doc_ids = documents["doc_id"]
    token_ids = documents["ids"].combine_chunks()
    lengths = get_lengths(token_ids)
    packed = pack(np.insert(token_ids.flatten().to_numpy(), np.cumsum(lengths), end_id))
    sections = [
        doc_ids.fill_null(0).to_numpy(),
        doc_ids.is_null().to_numpy(),
        lengths_to_offsets(lengths + 1),
    ]
    sections += [
        packed.word_offsets,
        packed.escape_offsets,
        packed.words,
        packed.escapes,
    ]
    body = np.concatenate([list(map(len, sections)), *sections], dtype="<i8").tobytes()
    return _build_file_header(body) + body


def _build_file_header(body: bytes | memoryview) -> bytes:
    return MAGIC + zlib.crc32(body).to_bytes(8, "little")


def _read_documents(directory: str, name: str, start: int) -> Iterator[pa.RecordBatch]:
    with open_file(f"{directory}/{name}") as stream:
        header, body = stream.read(16), stream.read()
    if header != _build_file_header(body):
        raise ValueError(f"Damaged token file {directory}/{name}")
    data = np.frombuffer(body, "<i8")
    doc_ids, null_mask, offsets, *packed_arrays = np.split(
        data[SECTIONS:], np.cumsum(data[: SECTIONS - 1])
    )
    for span in iter_batch_slices(np.diff(offsets), FILE_TOKENS):
        doc_offsets = offsets[span.start : span.stop + 1]
        token_ids = (
            PackedValues(*packed_arrays)
            .unpack(doc_offsets[0], doc_offsets[-1])
            .astype("<i4")
        )
        columns = {
            "doc_id": pa.array(doc_ids[span], mask=null_mask[span] > 0),
            "start": start + doc_offsets[:-1],
            "n_tokens": np.diff(doc_offsets),
            "ids_crc32": [
                zlib.crc32(document)
                for document in np.split(token_ids, doc_offsets[1:-1] - doc_offsets[0])
            ],
            "token_ids": pa.ListArray.from_arrays(
                doc_offsets - doc_offsets[0], token_ids
            ),
        }
        yield pa.record_batch(columns)
