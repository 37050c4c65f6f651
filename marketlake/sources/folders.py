"""File access from inside a task, on any store that `pyarrow.fs` supports."""

import hashlib
import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO

from pyarrow import fs

CHUNK_BYTES = 1 << 20

# Files whose paths cannot be used lie here under a hash, each beside a note of its path.
ESCAPED_DIR = "_escaped"

_PATH_SIDECAR_SUFFIX = ".path"
_MAX_NAME_LENGTH = 255
_TEMP_FILE_PATTERN = re.compile(r"\.[0-9a-f]{32}\.part")


class Folder:
    """The files below a root URI, addressed by relative path."""

    def __init__(self, uri: str):
        self._fs, base = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
        self._base = base.rstrip("/")

    def open(self, path: str) -> BinaryIO:
        """Open a file for seekable reading. A small one is fetched with a single request."""
        raw = self._fs.open_input_file(self._locate(path))
        if raw.size() > CHUNK_BYTES:
            return io.BufferedReader(raw, CHUNK_BYTES)
        with raw:
            return io.BytesIO(raw.read())

    @contextmanager
    def create(self, path: str) -> Iterator[BinaryIO]:
        """Write a file under a hidden name, and give it its own name only once it is complete.

        Readers never see half a file, and a retried or speculative task does no harm.
        """
        target = self._locate(path)
        parent = posixpath.dirname(target)
        unfinished = f"{parent}/.{uuid.uuid4().hex}.part"
        self._fs.create_dir(parent)
        if target != f"{self._base}/{path}":
            with self._fs.open_output_stream(target + _PATH_SIDECAR_SUFFIX) as note:
                note.write(path.encode())
        try:
            with self._fs.open_output_stream(unfinished, compression=None) as stream:
                yield stream
            self._fs.move(unfinished, target)
        except BaseException:
            with suppress(OSError):
                self._fs.delete_file(unfinished)
            raise

    def details(self, path: str) -> fs.FileInfo:
        """A file's size and modified time, both None if it is absent."""
        return self._fs.get_file_info(self._locate(path))

    def stored_at(self, path: str) -> int | None:
        """When the file was written by the store's clock, in microseconds; None if it is absent."""
        nanoseconds = self.details(path).mtime_ns
        return None if nanoseconds is None else nanoseconds // 1000

    def entries(self, path: str, recursive: bool) -> Iterator[tuple[str, fs.FileInfo]]:
        """The relative path and details of each finished entry in a folder, if it exists."""
        folder = self._locate(path) if path else self._base
        selector = fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
        for entry in self._fs.get_file_info(selector):
            if _TEMP_FILE_PATTERN.fullmatch(entry.base_name):
                continue
            if path != ESCAPED_DIR:
                yield entry.path.removeprefix(f"{self._base}/"), entry
            elif not entry.path.endswith(_PATH_SIDECAR_SUFFIX):
                with self._fs.open_input_stream(
                    entry.path + _PATH_SIDECAR_SUFFIX
                ) as note:
                    yield note.read().decode(), entry

    def _locate(self, path: str) -> str:
        """Paths come from data, so one that could leave the root or is no file name is hashed."""
        names = path.encode().split(b"/")
        if any(
            n in (b"", b".", b"..") or b"\0" in n or len(n) > _MAX_NAME_LENGTH
            for n in names
        ):
            path = f"{ESCAPED_DIR}/{hashlib.sha256(path.encode()).hexdigest()}"
        return f"{self._base}/{path}"
