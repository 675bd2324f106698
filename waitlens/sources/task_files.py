"""Helpers for listing and reading files inside executor tasks.

Spark's built-in readers list on the driver, ignore names that start with `_` or `.`, and skip empty files.
Hadoop file systems aren't accessible from a Python task, so these helpers use Arrow's, which support local and
mounted directories, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import io
import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

from pyarrow import fs
from pyspark import cloudpickle

# Pickle these helpers by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_QUALIFIED_PATH_PATTERN = re.compile(r"([^:]+):(?://([^/]*))?(.*)", re.DOTALL)
_file_system_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a path from `folders.qualify_path` to its file system and the path within that file system."""
    scheme, authority, uri_path = _QUALIFIED_PATH_PATTERN.fullmatch(path).groups("")
    root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
    if root_uri not in _file_system_cache:
        _file_system_cache[root_uri] = fs.FileSystem.from_uri(root_uri)
    file_system, root_path = _file_system_cache[root_uri]
    return file_system, root_path.rstrip("/") + uri_path


def _is_symlink_cycle(file_system: fs.FileSystem, folder: str) -> bool:
    """Return whether `folder` resolves to one of its own ancestors through a symbolic link."""
    if not isinstance(file_system, fs.LocalFileSystem):
        return False
    path = Path(folder)
    return path.resolve() != path and any(map(path.samefile, path.parents))


def walk(paths: Iterable[str], extra_folders: int) -> Iterator[tuple[str, int | None]]:
    """Yield the path and length of each file at or under `paths`, visiting at most `extra_folders` subdirectories.

    Unvisited subdirectories are yielded last, with a length of None. Missing paths are ignored, but a directory that
    can't be listed raises an error, since there would be no way to report which files were skipped. Symbolic links
    are followed unless they form a cycle.
    """
    queue = deque()
    for path in paths:
        file_system, fs_path = resolve_file_system(path)
        entry = file_system.get_file_info(fs_path)
        if entry.is_file:
            yield path, entry.size
        elif entry.type == fs.FileType.Directory:
            queue.append(path)
    remaining_visits = len(queue) + extra_folders
    while queue and remaining_visits:
        folder, remaining_visits = queue.popleft(), remaining_visits - 1
        file_system, fs_path = resolve_file_system(folder)
        for entry in file_system.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        ):
            if entry.is_file:
                yield f"{folder}/{entry.base_name}", entry.size
            elif entry.type == fs.FileType.Directory and not _is_symlink_cycle(
                file_system, entry.path
            ):
                queue.append(f"{folder}/{entry.base_name}")
    yield from ((folder, None) for folder in queue)


def read_lines(path: str, length: int, start: int, stop: int) -> bytes | None:
    """Read the complete lines that begin in the byte range [`start`, `stop`), or return None if the read fails.

    Only the first `length` bytes are considered, so data appended after the file was listed is ignored.
    """
    file_system, fs_path = resolve_file_system(path)
    try:
        with io.BufferedReader(file_system.open_input_file(fs_path)) as file:
            if start:
                file.seek(start - 1)
                start += len(file.readline(stop - start + 1)) - 1
            block = file.read(max(stop - start, 0))
            if len(block) < stop - start:
                return None
            return (
                block
                if block[-1:] in (b"", b"\n")
                else block + file.readline(length - stop)
            )
    except OSError:
        return None
