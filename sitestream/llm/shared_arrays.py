"""Numpy arrays in files of a shared folder, written by tasks and memory-mapped by others."""

from __future__ import annotations

import os
import tempfile
import uuid
from functools import lru_cache

import numpy as np
from pyarrow import fs


def save(folder: str, array: np.ndarray) -> str:
    """Write an array to a new file and return its name.

    The name is new for each attempt of a task, so that one that is run twice
    cannot spoil the file of the other.
    """
    name = f"{uuid.uuid4().hex}.{array.dtype.str[1:]}"
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
    return name


@lru_cache(maxsize=4096)
def load(folder: str, name: str) -> np.ndarray:
    """Memory-map an array.

    A file in a remote store is copied first, to a temporary file that has no
    name any more when the copy begins, so nothing stays behind.
    """
    kind = np.dtype(name.rpartition(".")[2])
    store, path = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (fs.LocalFileSystem(), folder)
    size = store.get_file_info(f"{path}/{name}").size
    if not size:
        return np.zeros(0, dtype=kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(f"{path}/{name}", dtype=kind, mode="r")
    with tempfile.TemporaryFile() as copy, store.open_input_stream(f"{path}/{name}") as source:
        while data := source.read(8 << 20):
            copy.write(data)
        copy.flush()
        return np.memmap(os.fdopen(os.dup(copy.fileno()), "rb"), dtype=kind, mode="r")
