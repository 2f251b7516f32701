"""Files that tasks write to and read from the cluster's shared folder."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import uuid

import numpy as np
from pyarrow import fs

from basketlens.sinks.bulk import file_system


def write_stream(folder: str, suffix: str):
    """(path, binary stream) of a new file.  A task that runs again writes another file, so no reader sees half of one."""
    system, path = file_system(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    return f"{folder}/{name}", system.open_output_stream(f"{path}/{name}")


def read_stream(uri: str):
    system, path = file_system(uri)
    return system.open_input_stream(path)


def write_array(folder: str, values: np.ndarray) -> str:
    path, out = write_stream(folder, ".npy")
    with out:
        np.lib.format.write_array_header_1_0(out, np.lib.format.header_data_from_array_1_0(values))
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if len(values) else b"")
    return path


_copies: dict[str, str] = {}


def _local(uri: str) -> str:
    """A path that can be mapped: the file's own in a mounted folder, else a copy that this process deletes when it ends."""
    system, path = file_system(uri)
    if isinstance(system, fs.LocalFileSystem):
        return path
    if uri not in _copies:
        if not _copies:
            _copies[""] = folder = tempfile.mkdtemp(prefix="arrays-")
            atexit.register(shutil.rmtree, folder, True)
        _copies[uri] = os.path.join(_copies[""], uuid.uuid4().hex)
        fs.copy_files(path, _copies[uri], source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
    return _copies[uri]


def map_array(uri: str) -> np.ndarray:
    """The array of a file, read from disk as it is used."""
    return np.load(_local(uri), mmap_mode="r")
