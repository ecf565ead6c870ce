"""Read ZIP archives as tables. An archive is valid only if all of its members are readable.

Input rows provide either a ``content`` or a ``location`` column. Members of any size are streamed
in a single pass, and extracted files are written directly to a ``ContentAddressedStore``.
"""

from __future__ import annotations

import hashlib
import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame

from modulelake.sources.files import (
    ContentAddressedStore,
    Opener,
    iter_blocks,
    repartition_by_location,
    metadata_columns,
    expand_files,
)
from modulelake.sources.records import expand_records, register_pickle_by_value

_MEMBER_SCHEMA = "position INT, member STRING, size BIGINT, sha256 STRING, error STRING"


class CorruptArchiveError(Exception):
    """The content is not a ZIP archive, or one of its members is unreadable."""


class StorageError(Exception):
    """Reading an archive from storage failed. The task should be retried."""


class _ArchiveReader(io.RawIOBase):
    """Distinguishes storage failures from corruption, for which some codecs also raise OSError."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._size = file.size()
        self._position = 0

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        if whence == io.SEEK_SET and offset < 0:
            raise ValueError("an offset points before the start")
        self._position = max((0, self._position, self._size)[whence] + offset, 0)
        return self._position

    def read(self, size: int = -1) -> bytes:
        if (remaining := self._size - self._position) <= 0:
            return b""
        try:
            data = self._file.read_at(
                remaining if size < 0 else min(size, remaining), self._position
            )
        except OSError as error:
            raise StorageError(str(error)) from error
        self._position += len(data)
        return data


@contextmanager
def _wrap_archive_errors() -> Iterator[None]:
    try:
        yield
    except (MemoryError, StorageError):
        raise
    except Exception as error:
        # Each codec raises its own exception types for corrupt data.
        raise CorruptArchiveError(
            f"bad archive: {str(error) or type(error).__name__}"
        ) from error


def _iter_members(file: pa.NativeFile) -> Iterator[tuple[int, str, Iterator[bytes]]]:
    """Yield each file's position, name and blocks. Exhausting the blocks verifies the checksum."""

    def decompress_member(info: zipfile.ZipInfo) -> Iterator[bytes]:
        with _wrap_archive_errors(), archive.open(info) as member:
            yield from iter_blocks(member)

    with file:
        with _wrap_archive_errors():
            archive = zipfile.ZipFile(_ArchiveReader(file))
        for position, info in enumerate(archive.infolist(), start=1):
            if info.filename.endswith("/"):
                _digest(decompress_member(info))
            else:
                yield position, info.filename, decompress_member(info)


def _digest(blocks: Iterator[bytes]) -> str:
    digest = hashlib.sha256()
    for block in blocks:
        digest.update(block)
    return digest.hexdigest()


def compute_edition_digest(file: pa.NativeFile) -> str:
    """Hash an archive's file names and uncompressed contents. Raises ``CorruptArchiveError``."""
    member_digests = sorted(
        {(name, _digest(blocks)) for _, name, blocks in _iter_members(file)}
    )
    return hashlib.sha256(ascii(member_digests).encode()).hexdigest()


def _unpack_archive(
    file: pa.NativeFile, file_store: ContentAddressedStore
) -> list[dict]:
    staged_members = []
    try:
        for position, name, blocks in _iter_members(file):
            staged_members.append((position, name, file_store.draft(blocks)))
    except CorruptArchiveError as error:
        for *_, staged_file in staged_members:
            file_store.discard(staged_file)
        return [{"position": 0, "error": str(error)}]
    for *_, staged_file in staged_members:
        file_store.keep(staged_file)
    return [
        {
            "position": position,
            "member": name,
            "size": staged_file.size,
            "sha256": staged_file.sha256,
        }
        for position, name, staged_file in staged_members
    ]


def unpack(archives: DataFrame, file_store: ContentAddressedStore) -> DataFrame:
    """Extract archives to ``file_store``, returning one row per file with the metadata columns.

    ``position`` is the 1-based member index; directories are counted but produce no row. A corrupt
    archive leaves no files behind, and produces a single row with position 0 and the ``error``.
    """
    opener = Opener()

    def decode(source: bytes | str | None) -> list[dict]:
        return _unpack_archive(opener.open(source), file_store)

    return expand_files(
        archives, decode, [], metadata_columns(archives), _MEMBER_SCHEMA
    )


def unpack_first_valid(
    choices: DataFrame, file_store: ContentAddressedStore
) -> DataFrame:
    """Like ``unpack``, but try each row's (url, location) ``copies`` until one is valid."""
    opener = Opener()

    def decode(candidates: list[dict]) -> Iterator[dict]:
        for candidate in candidates:
            members = _unpack_archive(opener.open(candidate["location"]), file_store)
            yield from (member | {"url": candidate["url"]} for member in members)
            if not any("error" in member for member in members):
                return

    # Each task decodes at least one row group, so the partition count must not grow with the input.
    num_partitions = 2 * choices.sparkSession.sparkContext.defaultParallelism
    partitioned = repartition_by_location(
        choices.selectExpr("copies", "copies[0].location AS location"), num_partitions
    )
    return expand_records(
        partitioned, decode, ["copies"], [], f"url STRING, {_MEMBER_SCHEMA}"
    )


def verify_archives(archives: DataFrame) -> DataFrame:
    """Return each archive's metadata columns with its ``edition`` digest or an ``error``."""
    opener = Opener()

    def decode(source: bytes | str | None) -> Iterator[dict]:
        try:
            yield {"edition": compute_edition_digest(opener.open(source))}
        except CorruptArchiveError as error:
            yield {"error": str(error)}

    return expand_files(
        archives, decode, [], metadata_columns(archives), "edition STRING, error STRING"
    )


register_pickle_by_value(__name__)
