"""Files that tasks write and read themselves in the shared folder.

Spark writes tables; the binary formats of this package are written by the tasks
through pyarrow's file systems, which take plain paths, ``file:`` URIs and the
URIs of HDFS and object stores.
"""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlsplit

import pyarrow.fs as pafs


def open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder or file, and its path there."""
    scheme = urlsplit(folder).scheme
    if scheme in ("", "file"):
        return pafs.LocalFileSystem(), os.path.abspath(unquote(urlsplit(folder).path) if scheme else folder)
    return pafs.FileSystem.from_uri(folder)


def new_file(folder: str, suffix: str) -> tuple[pafs.FileSystem, str]:
    """A file system and the path of a file that no other task attempt writes."""
    fs, path = open_folder(folder)
    fs.create_dir(path, recursive=True)
    return fs, f"{path}/{uuid.uuid4().hex}{suffix}"


def local_file(path: str) -> str | None:
    """The path under which this machine can map a file into memory, if it can."""
    fs, inner = open_folder(path)
    return inner if isinstance(fs, pafs.LocalFileSystem) else None
