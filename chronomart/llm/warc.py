"""Corruption-tolerant streaming reader for WARC files (ISO 28500), uncompressed or gzipped per record."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.texts import ddl_to_arrow_schema, rows_to_record_batch
from chronomart.sources.files import HadoopFileSystem

RECORD_SCHEMA = (
    "replica string, file string, offset long, length long, digest binary, is_intact boolean, "
    "record_id string, target_uri string"
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**20
_RECORDS_PER_BATCH = 4096

# Positional read: takes (length, offset) and returns up to `length` bytes starting at `offset`.
ReadAt = Callable[[int, int], bytes]


class Segment(NamedTuple):
    """A record, or a corrupt byte range if `is_intact` is false. `digest` is the SHA-256 of the raw stored bytes."""

    offset: int
    length: int
    digest: bytes
    is_intact: bool
    record_id: str | None = None
    target_uri: str | None = None


def read_warc_files(spark: SparkSession, replica_dirs: Mapping[str, str]) -> DataFrame:
    """Read the WARC files under each replica's directory into `RECORD_SCHEMA` rows, with relative file paths.

    Spark lists the files and distributes them to tasks, which stream them through Arrow's file systems, so
    memory usage is independent of file and record size.
    """
    listings = []
    for replica, directory in replica_dirs.items():
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup="true", pathGlobFilter="*.{warc,warc.gz}"
        )
        relative_path = F.substr(
            "path",
            F.lit(len(HadoopFileSystem(spark, directory).full_name(directory)) + 2),
        )
        listings.append(
            reader.load(directory).select(
                F.lit(replica), relative_path, "_metadata.file_path"
            )
        )
    return _scan(reduce(DataFrame.union, listings), _open_file)


def parse_warc_archives(archives: DataFrame) -> DataFrame:
    """Parse rows of `replica`, `file` and `content` into `RECORD_SCHEMA` rows. Null content is treated as empty."""
    contents = archives.select("replica", "file", F.coalesce("content", F.lit(b"")))
    return _scan(contents, lambda content: pa.BufferReader(content.as_buffer()))


def read_segments(read_at: ReadAt, file_size: int) -> Iterator[Segment]:
    """Split a file into segments that cover each byte once. An empty file yields one zero-length corrupt segment.

    A record is intact if its framing, length, gzip checksum and WARC-Block-Digest are valid, where present.
    After a corrupt record, reading resumes at the start of the next intact one.
    """
    last_end = offset = 0
    while offset < file_size:
        if record := _read_record(read_at, offset):
            if last_end < offset:
                yield Segment(
                    last_end,
                    offset - last_end,
                    _sha256(read_at, last_end, offset),
                    False,
                )
            yield record
            last_end = offset = offset + record.length
        else:
            offset = _find_next_record_start(read_at, offset + 1, file_size)
    if last_end < file_size or not file_size:
        yield Segment(
            last_end, file_size - last_end, _sha256(read_at, last_end, file_size), False
        )


def _open_file(uri: pa.Scalar) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri.as_py()))
    return fs.open_input_file(path)


def _scan(
    files: DataFrame, open_source: Callable[[pa.Scalar], pa.NativeFile]
) -> DataFrame:
    schema = ddl_to_arrow_schema(RECORD_SCHEMA)

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for *file_key, source in zip(
                batch["replica"].to_pylist(), batch["file"].to_pylist(), batch["source"]
            ):
                with open_source(source) as file:
                    for segment in read_segments(
                        _make_buffered_reader(file), file.size()
                    ):
                        rows.append((*file_key, *segment))
                        if len(rows) == _RECORDS_PER_BATCH:
                            yield rows_to_record_batch(rows, schema)
                            rows = []
        yield rows_to_record_batch(rows, schema)

    return files.toDF("replica", "file", "source").mapInArrow(
        scan_partition, RECORD_SCHEMA
    )


def _make_buffered_reader(file: pa.NativeFile, buffer_size: int = 2**22) -> ReadAt:
    """Serve small reads from a read-ahead buffer, since each file read may be a request to remote storage."""
    buffer_start, buffer, file_size = 0, b"", file.size()

    def read_at(length: int, offset: int) -> bytes:
        nonlocal buffer_start, buffer
        if offset < buffer_start or min(
            offset + length, file_size
        ) > buffer_start + len(buffer):
            buffer_start, buffer = offset, file.read_at(
                min(buffer_size, file_size - offset), offset
            )
        return buffer[offset - buffer_start : offset - buffer_start + length]

    return read_at


class _ContentReader:
    """Reads a file sequentially from an offset, decompressing the gzip member if one starts there."""

    def __init__(self, read_at: ReadAt, offset: int):
        self._read_at = read_at
        self._next = offset
        self._held = b""
        self._gzip = (
            zlib.decompressobj(16 + zlib.MAX_WBITS)
            if read_at(len(_GZIP_MAGIC), offset) == _GZIP_MAGIC
            else None
        )

    def header(self) -> bytes:
        while (
            _BLANK_LINE not in self._held
            and len(self._held) < _MAX_HEADER_BYTES
            and (chunk := self._more())
        ):
            self._held += chunk
        header, _, self._held = self._held.partition(_BLANK_LINE)
        return header

    def take(self, length: int) -> Iterator[bytes]:
        while length > 0 and (chunk := self._held or self._more()):
            yield chunk[:length]
            self._held, length = chunk[length:], length - len(chunk)

    def end(self) -> int | None:
        """Return the file offset after the consumed bytes, or None if the gzip member does not end there."""
        if not self._gzip:
            return self._next - len(self._held)
        is_exhausted = not (self._held or self._more()) and self._gzip.eof
        return self._next - len(self._gzip.unused_data) if is_exhausted else None

    def _more(self) -> bytes:
        if not self._gzip:
            return self._stored()
        while not self._gzip.eof and (
            compressed := self._gzip.unconsumed_tail or self._stored()
        ):
            if decompressed := self._gzip.decompress(compressed, _MAX_HEADER_BYTES):
                return decompressed
        return b""

    def _stored(self) -> bytes:
        raw_bytes = self._read_at(_READ_BYTES, self._next)
        self._next += len(raw_bytes)
        return raw_bytes


def _read_record(read_at: ReadAt, offset: int) -> Segment | None:
    reader = _ContentReader(read_at, offset)
    try:
        version, *lines = reader.header().decode(errors="replace").split("\r\n")
        fields = {
            name.lower(): value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        if not re.fullmatch(
            r"WARC/1\.[01] [0-9]{1,18}", f"{version} {fields.get('content-length')}"
        ):
            return None
        is_block_valid = _verify_digest(
            reader.take(int(fields["content-length"])),
            fields.get("warc-block-digest", ""),
        )
        if (
            not is_block_valid
            or b"".join(reader.take(len(_BLANK_LINE))) != _BLANK_LINE
            or not (end := reader.end())
        ):
            return None
    except zlib.error:
        return None
    digest = _sha256(read_at, offset, end)
    return Segment(
        offset,
        end - offset,
        digest,
        True,
        fields.get("warc-record-id"),
        fields.get("warc-target-uri"),
    )


def _verify_digest(block: Iterable[bytes], expected_digest: str) -> bool:
    """Consume a block and verify it against a base32 or hex digest. Unknown algorithms pass unchecked."""
    algorithm, _, value = expected_digest.lower().partition(":")
    is_supported = algorithm in ("md5", "sha1", "sha256", "sha512")
    digest = hashlib.new(algorithm if is_supported else "sha1", usedforsecurity=False)
    for chunk in block:
        digest.update(chunk)
    value = value.rstrip("=")
    return not is_supported or value in (
        digest.hexdigest(),
        base64.b32encode(digest.digest()).decode().lower().rstrip("="),
    )


def _find_next_record_start(read_at: ReadAt, offset: int, file_size: int) -> int:
    for start in range(offset, file_size, _READ_BYTES):
        if match := _RECORD_START_PATTERN.search(
            read_at(_READ_BYTES + len("WARC/1.0\r\n"), start)
        ):
            return start + match.start()
    return file_size


def _sha256(read_at: ReadAt, start: int, end: int) -> bytes:
    digest = hashlib.sha256()
    for offset in range(start, end, _READ_BYTES):
        digest.update(read_at(min(_READ_BYTES, end - offset), offset))
    return digest.digest()
