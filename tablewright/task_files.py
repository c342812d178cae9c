"""Executor-side file I/O on shared storage, for files that need explicit names instead of Spark-generated ones."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress
from io import BufferedReader

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, LocalFileSystem

_URI_PATTERN = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL
)
_UNSAFE_CHARS_PATTERN = re.compile(r"[\x00-\x1f%/:\\]|\A[._]")
_MAX_NAME_BYTES = 200


def build_child_uri(folder: str, *segments: str) -> str:
    """Build a URI under ``folder``.

    Segments come from data, so they are sanitized to prevent path traversal, hidden files and name collisions.
    """
    return "/".join([folder, *map(_sanitize_name, segments)])


def _sanitize_name(name: str) -> str:
    escaped = (
        _UNSAFE_CHARS_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name).encode()
        or b"%"
    )
    if len(escaped) > _MAX_NAME_BYTES:
        escaped = (
            escaped[:100]
            + b"%-"
            + hashlib.sha256(escaped).hexdigest().encode()
            + escaped[-16:]
        )
    return escaped.decode(errors="ignore")


class TaskFileSystem:
    """Reads and writes files by URI, caching one connection per file system."""

    def __init__(self) -> None:
        self._connections: dict[tuple[str, str], tuple[FileSystem, str]] = {}

    def open(self, uri: str) -> BufferedReader:
        """Open a file for sequential reading."""
        file_system, path = self._locate(uri)
        return BufferedReader(file_system.open_input_stream(path, compression=None))

    def open_seekable(self, uri: str) -> BufferedReader:
        """Open a file for random-access reading."""
        file_system, path = self._locate(uri)
        return BufferedReader(file_system.open_input_file(path), 2**20)

    def entries(self, folder: str) -> list[str]:
        """Return the URIs of a folder's direct children, or an empty list if the folder does not exist."""
        file_system, path = self._locate(folder)
        file_infos = file_system.get_file_info(FileSelector(path, allow_not_found=True))
        return [f"{folder}/{entry.base_name}" for entry in file_infos]

    def walk(self, uri: str) -> list[str]:
        """Recursively list the URIs of all files under ``uri``, or return ``[uri]`` if it is a file."""
        file_system, path = self._locate(uri)
        if file_system.get_file_info(path).is_file:
            return [uri]
        file_infos = file_system.get_file_info(FileSelector(path, recursive=True))
        return [
            uri + entry.path.removeprefix(path) for entry in file_infos if entry.is_file
        ]

    def write(
        self,
        folder: str,
        segments: Sequence[str],
        write_fn: Callable[[pa.NativeFile], object],
    ) -> tuple[str, int]:
        """Create or overwrite a file under ``folder`` using ``write_fn``, and return its URI and size in bytes.

        The file is staged in ``<folder>.drafts`` and moved into place when complete, so even a killed task leaves
        no partial file in the folder.
        """
        uri = build_child_uri(folder, *segments)
        file_system, path = self._locate(uri)
        _, staging_path = self._locate(
            f"{folder.rstrip('/')}.drafts/{uuid.uuid4().hex}"
        )
        for file_path in (staging_path, path):
            file_system.create_dir(posixpath.dirname(file_path))
        try:
            with file_system.open_output_stream(
                staging_path, compression=None, buffer_size=2**16
            ) as stream:
                write_fn(stream)
                n_bytes = stream.tell()
            file_system.move(staging_path, path)
        except BaseException:
            with suppress(OSError):
                file_system.delete_file(staging_path)
            raise
        return uri, n_bytes

    def _locate(self, uri: str) -> tuple[FileSystem, str]:
        scheme, authority, path = _URI_PATTERN.fullmatch(uri).groups("")
        if scheme in ("", "file"):
            return LocalFileSystem(), path
        if (scheme, authority) not in self._connections:
            root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
            self._connections[scheme, authority] = FileSystem.from_uri(root_uri)
        file_system, base_path = self._connections[scheme, authority]
        return file_system, base_path.rstrip("/") + path
