"""Files that tasks exchange through the cluster's shared storage.

Paths are URIs under the folder that ``spark.checkpoint.dir`` names. A file
appears under its name only when it is complete, so a task that is run again or
lost half-way leaves nothing that could be read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
from pyarrow import NativeFile, fs


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


@contextmanager
def new_file(uri: str) -> Iterator[NativeFile]:
    """Write a file under a name of its own; it gets its final name once it is whole."""
    storage, path = _resolve(uri)
    storage.create_dir(path.rpartition("/")[0], recursive=True)
    written = f"{path}.{uuid.uuid4().hex}"
    with storage.open_output_stream(written) as out:
        yield out
    storage.move(written, path)


def open_file(uri: str) -> NativeFile:
    """A stored file for reads at any place."""
    storage, path = _resolve(uri)
    return storage.open_input_file(path)


def write_array(uri: str, array: np.ndarray) -> None:
    out = io.BytesIO()
    np.save(out, array)
    with new_file(uri) as stream:
        stream.write(out.getbuffer())


def exists(uri: str) -> bool:
    storage, path = _resolve(uri)
    return storage.get_file_info(path).type == fs.FileType.File


def remove_folder(uri: str) -> None:
    """Delete a folder of intermediate files, if it was written; only for folders that the same run made."""
    storage, path = _resolve(uri)
    if storage.get_file_info(path).type == fs.FileType.Directory:
        storage.delete_dir(path)


def read_array(uri: str) -> np.ndarray:
    """An array file: memory-mapped where storage is mounted, else read whole."""
    storage, path = _resolve(uri)
    if isinstance(storage, fs.LocalFileSystem):
        return np.load(path, mmap_mode="r")
    with storage.open_input_file(path) as source:
        return np.load(io.BytesIO(source.read()))


@lru_cache(maxsize=64)
def cached_array(uri: str) -> np.ndarray:
    return read_array(uri)


@lru_cache(maxsize=256)
def _numbers(uri: str) -> np.ndarray | NativeFile:
    storage, path = _resolve(uri)
    return np.memmap(path, np.uint64, "r") if isinstance(storage, fs.LocalFileSystem) else storage.open_input_file(path)


def read_numbers(uri: str, start: int, size: int) -> np.ndarray:
    """A stretch of a file of plain 64-bit numbers."""
    numbers = _numbers(uri)
    return numbers[start : start + size] if isinstance(numbers, np.ndarray) else np.frombuffer(numbers.read_at(8 * size, 8 * start), np.uint64)
