"""Read and write standard WARC files, the format used by crawlers and archive exports."""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, substring

from panelcast.llm.batches import BATCH_BYTES
from panelcast.llm.task_files import open_file

# Defined by the WARC standard: a blank line ends a header, and two CRLFs terminate a record.
RECORD_END = b"\r\n\r\n"

_LENGTH = re.compile(rb"(?im)^Content-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^Content-Type:[ \t]*application/http")


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from plain or gzip WARC files at ``path``, with their source ``file`` and record ``number``.

    ``header`` holds the raw bytes before the ``payload``, including any HTTP header. Files are streamed regardless
    of size. A malformed or truncated file fails the read with an error that names the file.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            with open_file(uri) as stream:
                for record_idx, (header, payload) in enumerate(
                    _parse_records(stream, uri)
                ):
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows)
                        rows, buffered_bytes = [], 0
                    rows.append(
                        {
                            "file": uri,
                            "number": record_idx,
                            "header": header,
                            "payload": payload,
                        }
                    )
                    buffered_bytes += len(header) + len(payload)
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    paths_df = spark.read.format("binaryFile").load(path).select("_metadata.file_path")
    return paths_df.mapInArrow(
        read_partition, "file STRING, number BIGINT, header BINARY, payload BINARY"
    )


def write_warc_files(records_df: DataFrame, path: str) -> None:
    """Write the complete records in the ``record`` column to one gzip file per partition, preserving row order."""
    unterminated_record = substring(
        "record", 1, length("record") - len(RECORD_END)
    ).cast("string")
    records_df.select(unterminated_record).write.text(
        path, compression="gzip", lineSep=RECORD_END.decode()
    )


def _parse_records(stream: BinaryIO, uri: str) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while (
            header.startswith(b"WARC/")
            and not header.endswith(RECORD_END)
            and (line := stream.readline())
        ):
            header += line
        length_match = _LENGTH.search(header)
        block = stream.read(int(length_match[1])) if length_match else b""
        if not length_match or stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(f"Malformed WARC record in {uri}")
        http_header, sep, payload = (
            block.partition(RECORD_END)
            if _HTTP_CONTENT_TYPE.search(header)
            else (b"", b"", block)
        )
        yield header + http_header + sep, payload
