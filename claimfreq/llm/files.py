"""Whole files in the shared folder, written and read by tasks through Arrow's
filesystems (local or mounted paths, HDFS, S3, GCS)."""

from __future__ import annotations

import uuid

from pyarrow import fs


def write_file(uri: str, data: bytes) -> None:
    """Put `data` at `uri` in one step, so a repeated task leaves one whole file."""
    store, path = fs.FileSystem.from_uri(uri)
    store.create_dir(path.rpartition("/")[0], recursive=True)
    part = f"{path}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(data)
    store.move(part, path)


def read_file(uri: str) -> bytes:
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        return file.read()
