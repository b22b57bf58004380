"""Reading and writing shared storage from inside tasks."""

import uuid
import zlib
from collections.abc import Iterator
from typing import Self
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from funnelspark.session import write_scratch
from funnelspark.sources.folder import Folder

# On members of a few kilobytes, higher levels take much longer and save little.
COMPRESSION_LEVEL = 1
_GZIP_WBITS = zlib.MAX_WBITS + 16


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path with a scheme, and the path within it."""
    return pafs.FileSystem.from_uri(quote(path, safe="/:@"))


def share(rows: DataFrame) -> str:
    """Store rows for every task to `read_blocks`. Unlike a broadcast, they need not fit memory."""
    return Folder(rows.sparkSession, write_scratch(rows)).path


def read_blocks(path: str, rows_per_block: int) -> Iterator[pa.RecordBatch]:
    """The rows of a folder of Parquet files."""
    files, folder = file_system(path)
    for entry in files.get_file_info(pafs.FileSelector(folder)):
        if entry.extension == "parquet":
            with pq.ParquetFile(entry.path, filesystem=files) as file:
                yield from file.iter_batches(rows_per_block, use_threads=False)


class _SingleFileHandle:
    def __init__(self, folder: str):
        self._files, self._folder = file_system(folder)
        self._name = self._stream = None

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._close()

    def _close(self) -> None:
        if self._stream is not None:
            self._stream.close()


class MemberWriter(_SingleFileHandle):
    """Appends gzip members to newly named files, starting another after `file_bytes`."""

    def __init__(self, folder: str, extension: str, file_bytes: int):
        super().__init__(folder)
        self._extension = extension
        self._file_bytes = file_bytes
        self._size = 0

    def write(self, content: bytes) -> tuple[str, int, int]:
        """Returns the file, offset and length of the member."""
        if self._stream is None or self._size >= self._file_bytes:
            self._close()
            self._files.create_dir(self._folder)
            self._name, self._size = f"{uuid.uuid4().hex}.{self._extension}", 0
            path = f"{self._folder}/{self._name}"
            self._stream = self._files.open_output_stream(
                path, compression=None, buffer_size=2**20
            )
        length = self._stream.write(
            zlib.compress(content, COMPRESSION_LEVEL, _GZIP_WBITS)
        )
        self._size += length
        return self._name, self._size - length, length


class MemberReader(_SingleFileHandle):
    """Reads single gzip members by range, keeping the last file open."""

    def read(self, file: str, offset: int, length: int) -> bytes:
        """The uncompressed content of a member."""
        if file != self._name:
            self._close()
            self._name, self._stream = file, self._files.open_input_file(
                f"{self._folder}/{file}"
            )
        return zlib.decompress(self._stream.read_at(length, offset), _GZIP_WBITS)
