"""Files that tasks write or read themselves, on any storage the cluster shares.

Spark's own readers and writers cover tables.  Archives (ZIP, WARC) are binary
files, so tasks open them through Arrow's file systems: local and mounted
folders, HDFS, and the common object stores.  A path whose scheme has no file
system here is refused when the job is built, before any work is done.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path inside it."""
    if uri.startswith("file:") or "://" not in uri:
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/") if uri.startswith("file:") else uri
    try:
        return fs.FileSystem.from_uri(uri)
    except pa.ArrowInvalid as error:
        raise ValueError(f"no file system for {uri}: {error}") from error


def make_folder(uri: str) -> None:
    """Create a folder and its parents where the storage has folders."""
    system, path = locate(uri)
    system.create_dir(path, recursive=True)


@contextlib.contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file that appears under its name only once it is complete.

    A failed or repeated task leaves at most a file with a temporary name.
    """
    system, path = locate(uri)
    partial = f"{path}.{uuid.uuid4().hex}.tmp"
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(partial, compression=None) as out:
        yield out
    system.move(partial, path)


def read_file(uri: str) -> bytes | None:
    """The contents of a small file, or None where there is none."""
    system, path = locate(uri)
    if system.get_file_info(path).type != fs.FileType.File:
        return None
    with system.open_input_stream(path, compression=None) as source:
        return source.read()


def child_folders(uri: str) -> list[str]:
    """Names of the folders right below a folder."""
    system, path = locate(uri)
    found = system.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(f.base_name for f in found if f.type == fs.FileType.Directory)
