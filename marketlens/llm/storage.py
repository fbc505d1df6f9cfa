"""Files that tasks write and read by range in the shared folder, on any store that Arrow reaches."""

from __future__ import annotations

import uuid

from pyarrow import fs


def new_file(folder: str, suffix: str) -> tuple[fs.FileSystem, str, str]:
    """A file system, a path in it and the file's address.

    Names are never reused: a repeated task writes another file, and only the
    addresses that finished tasks return are read.
    """
    address = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = fs.FileSystem.from_uri(address)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    return store, path, address


def read_range(address: str, start: int, length: int) -> bytes:
    store, path = fs.FileSystem.from_uri(address)
    with store.open_input_file(path) as file:
        return file.read_at(length, start)
