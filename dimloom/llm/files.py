"""Files that tasks write and read themselves, in a folder shared by all executors.

A folder is a URI such as ``file:///shared/x`` or ``hdfs://host/x``, or a plain path.  A
file appears under its name only once it is whole, so a task that is tried again, or runs
twice, replaces it by the same bytes and never leaves a part of one.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    system, path = fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)
    return system, path.rstrip("/")


@contextmanager
def new_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """A file to write to, which gets its name when the block ends without an error."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    partial = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(partial, compression=None) as out:
        yield out
    system.move(partial, f"{path}/{name}")


def read_file(folder: str, name: str) -> pa.Buffer:
    """All bytes of a file."""
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{name}") as f:
        return f.read_buffer()
