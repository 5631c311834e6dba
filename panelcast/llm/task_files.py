"""Binary files on shared storage, as tasks read and write them through Arrow's file systems."""

import io
import re
import uuid

from pyarrow.fs import FileSystem


def open_file(uri: str) -> io.BufferedReader:
    """A stream of the file's content, decompressed if its name ends like that of a compressed file."""
    system, location = _resolve_uri(uri)
    return io.BufferedReader(system.open_input_stream(location))


def write_file_atomically(folder: str, name: str, content: bytes) -> None:
    """Make a file appear whole or not at all, so that a retried task can simply write it again."""
    system, location = _resolve_uri(folder)
    system.create_dir(location)
    draft = f"{location}/_draft-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as stream:
        stream.write(content)
    system.move(draft, f"{location}/{name}")


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
