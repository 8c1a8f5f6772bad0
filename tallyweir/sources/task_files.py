"""File access from Spark tasks via PyArrow, on a shared mount, HDFS, S3 or GCS.

Spark's built-in file sources skip empty files and names that start with `_`, and cannot open some
names at all. These functions apply no such filtering.
"""

import sys
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI, as given by `Folder.path`, to a filesystem and a path within it."""
    scheme, _, location = path.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, '/:@')}"
    )


def walk_files(files: fs.FileSystem, folder: str) -> Iterator[fs.FileInfo]:
    """Recursively yield a folder's files in name order. A missing folder yields nothing."""
    entries = files.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    for entry in sorted(entries, key=lambda entry: entry.path):
        if entry.type == fs.FileType.Directory:
            yield from walk_files(files, entry.path)
        else:
            yield entry


def list_entries(files: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
    """List a folder's direct children, backslash-escaping invalid UTF-8 bytes in their names."""
    return [
        _escape_invalid_name(entry)
        for entry in files.get_file_info(fs.FileSelector(folder))
    ]


def iter_delivered_files(
    files: fs.FileSystem, entry: fs.FileInfo
) -> Iterator[fs.FileInfo]:
    """Yield the files at or below an entry. An unreadable or missing folder is yielded as is."""
    try:
        children = (
            list_entries(files, entry.path)
            if entry.type == fs.FileType.Directory
            else None
        )
    except (FileNotFoundError, PermissionError):
        children = None
    if children is None:
        yield entry
    for child in children or ():
        yield from iter_delivered_files(files, child)


@contextmanager
def writing(files: fs.FileSystem, path: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it to `path` only once the write completes."""
    folder = path.rpartition("/")[0]
    files.create_dir(folder)
    temp_path = f"{folder}/.{uuid.uuid4().hex}.draft"
    with files.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    files.move(temp_path, path)


def _escape_invalid_name(entry: fs.FileInfo) -> fs.FileInfo:
    try:
        path = entry.path
    except UnicodeDecodeError as error:
        path = error.object.decode(errors="backslashreplace")
    return fs.FileInfo(path, entry.type, mtime_ns=entry.mtime_ns, size=entry.size)
