"""Helpers for tasks to write and memory-map binary files on shared storage.

Paths are URIs that Arrow can open: a mounted directory, HDFS or an object store.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


@contextmanager
def writing(uri: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temp file that is moved to ``uri`` on success, so tasks can be rerun."""
    fs, path = _resolve_uri(uri)
    temp_path = f"{path.rpartition('/')[0]}/_unfinished-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def read_buffer(uri: str) -> pa.Buffer:
    """Return a file's bytes, memory-mapped on mounted storage and downloaded otherwise."""
    fs, path = _resolve_uri(uri)
    is_local = isinstance(fs, LocalFileSystem)
    with pa.memory_map(path) if is_local else fs.open_input_file(path) as file:
        return file.read_buffer()


def serialize_arrays(
    arrays: Iterable[np.ndarray], compression: str | None = "zstd"
) -> bytes:
    """Serialize 1-D arrays as one Arrow IPC batch. Uncompressed output allows zero-copy reads."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(columns, names=[""] * len(columns))
    options = pa.ipc.IpcWriteOptions(compression=compression, use_threads=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_arrays(payload: bytes | pa.Buffer) -> list[np.ndarray]:
    """Deserialize the output of :func:`serialize_arrays` into read-only arrays."""
    reader = pa.ipc.open_stream(
        payload, options=pa.ipc.IpcReadOptions(use_threads=False)
    )
    return [column.values.to_numpy() for column in reader.read_next_batch().columns]
