"""Files that tasks write to and read from the shared work folder themselves.

Paths are URIs of a store that all executors reach. Every attempt writes a new file and
reports its name; only names that reach a stored table count, so files of lost or repeated
attempts are never read.
"""

from __future__ import annotations

import re
import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem


def _located(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def new_file(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file below folder: its URI and a stream to write."""
    store, path = _located(folder)
    store.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder.rstrip('/')}/{name}", store.open_output_stream(f"{path}/{name}", compression=None)


def open_file(uri: str) -> pa.NativeFile:
    store, path = _located(uri)
    return store.open_input_stream(path, compression=None, buffer_size=1 << 20)
