"""Write WARC files (ISO 28500) and scan them byte for byte, including corrupt regions.

Files contain either uncompressed records or one gzip member per record. Spark lists the files and tasks stream
them through ``pyarrow.fs``, so there is no file size limit. The folder must be accessible from every executor.
"""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, substr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from undertone.llm.columns import named, text_or_empty
from undertone.sources.files import FileSystem, open_folder
from undertone.sources.scratch import materialize

FILE_BYTES = 1 << 30
BUFFER_BYTES = 8 << 20
READ_BYTES = 16 << 10
HEADER_BYTES = 1 << 20
BATCH_ROWS = 10_000

GZIP_START = b"\x1f\x8b\x08"
PLAIN_START = b"WARC/1."
RECORD_END = b"\r\n\r\n"

# Spark and Hadoop ignore directories whose names start with an underscore.
STAGING_DIR = "_drafts"

FILES_SCHEMA = "file string, records bigint, bytes bigint"
STAGED_FILES_SCHEMA = f"{FILES_SCHEMA}, draft string"
EXTENTS_SCHEMA = "file string, offset bigint, length bigint, digest binary, intact boolean, record_id string, uri string"


class Extent(NamedTuple):
    """A byte range in a file: either one valid record or the corrupt bytes up to the next valid record."""

    offset: int
    length: int
    digest: bytes
    intact: bool
    record_id: str | None
    uri: str | None


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str,
    file_bytes: int = FILE_BYTES,
    url: str = "url",
    content: str = "html",
) -> DataFrame:
    """Write one compressed ``resource`` record per row to a new folder and return ``(file, records, bytes)``.

    ``date`` is the capture timestamp, e.g. ``2024-05-01T00:00:00Z``. A null URL or content is written as empty.
    Record ids derive from URL, date and content, so duplicate rows produce identical records. Tasks stage their files
    and only the attempt Spark accepts is committed, so a lost executor leaves no partial or duplicate files.
    """
    store = FileSystem(pages.sparkSession, folder)
    if store.exists(folder):
        raise FileExistsError(f"{folder} already exists")
    target = store.qualified(folder)
    fs, root = open_folder(target)
    fs.create_dir(f"{root}/{STAGING_DIR}")
    body = coalesce(named(content).cast("binary"), lit(b""))
    records = pages.select(text_or_empty(url).alias("url"), body.alias("body"))
    staged = materialize(
        records.mapInArrow(
            partial(_write_staged_files, target, date, file_bytes), STAGED_FILES_SCHEMA
        )
    )
    committed = materialize(
        staged.mapInArrow(partial(_commit_staged_files, target), FILES_SCHEMA)
    )
    fs.delete_dir(f"{root}/{STAGING_DIR}")
    return committed


def scan_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively scan a folder's ``.warc`` and ``.warc.gz`` files and return rows of ``EXTENTS_SCHEMA``.

    ``file`` is relative to the folder. Extents cover each byte of a file exactly once, and ``digest`` is the SHA-256
    of an extent's raw bytes. A record is valid if its framing, gzip checksum and declared block digest are correct.
    An empty file has no extents, so it is indistinguishable from a missing file.
    """
    source = FileSystem(spark, folder).qualified(folder)
    schema = StructType.fromDDL(EXTENTS_SCHEMA)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_paths = reader.load(source).select(
        substr("path", lit(len(source.rstrip("/")) + 2)).alias("file")
    )
    return relative_paths.mapInArrow(
        partial(_scan_files, source, to_arrow_schema(schema)), schema
    )


def format_record(url: str, date: str, body: bytes) -> bytes:
    block_digest = hashlib.sha256(body).digest()
    record_hash = hashlib.sha256(f"{url} {date} ".encode() + block_digest).digest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{UUID(bytes=record_hash[:16], version=4).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda match: quote(match[0]), url),
        "WARC-Block-Digest": "sha256:" + base64.b32encode(block_digest).decode(),
        "Content-Type": "text/html",
        "Content-Length": len(body),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + RECORD_END + body + RECORD_END


def scan_file(source: pa.NativeFile, compressed: bool) -> Iterator[Extent]:
    """Yield the extents of a seekable file in offset order."""
    file = _BufferedFile(source)
    size, last_record_end, offset = file.size, 0, 0
    while offset < size:
        if record := _parse_valid_record(file, offset, compressed):
            if last_record_end < offset:
                yield _build_extent(file, last_record_end, offset, None)
            last_record_end, fields = record
            yield _build_extent(file, offset, last_record_end, fields)
            offset = last_record_end
        else:
            offset = _find_marker(
                file, GZIP_START if compressed else PLAIN_START, offset + 1
            )
    if last_record_end < size:
        yield _build_extent(file, last_record_end, size, None)


def _write_staged_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_folder(folder)
    members = (
        gzip.compress(
            format_record(url.as_py(), date, body.as_py()), compresslevel=1, mtime=0
        )
        for batch in batches
        for url, body in zip(*batch.columns)
    )
    for file_index, member in enumerate(members):
        name = f"part-{TaskContext.get().partitionId():05d}-{file_index:03d}.warc.gz"
        staged_name = uuid4().hex
        num_records = 1
        with fs.open_output_stream(
            f"{root}/{STAGING_DIR}/{staged_name}",
            compression=None,
            buffer_size=BUFFER_BYTES,
        ) as file:
            size = file.write(member)
            while size < file_bytes and (member := next(members, None)):
                size, num_records = size + file.write(member), num_records + 1
        yield pa.record_batch(
            {
                "file": [name],
                "records": [num_records],
                "bytes": [size],
                "draft": [staged_name],
            }
        )


def _commit_staged_files(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_folder(folder)
    for batch in batches:
        for name, staged_name in zip(
            batch["file"].to_pylist(), batch["draft"].to_pylist()
        ):
            if not fs.get_file_info(f"{root}/{name}").is_file:
                fs.move(f"{root}/{STAGING_DIR}/{staged_name}", f"{root}/{name}")
        yield batch.drop_columns("draft")


def _scan_files(
    folder: str, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = open_folder(folder)
    for name in (name for batch in batches for name in batch["file"].to_pylist()):
        with fs.open_input_file(f"{root}/{name}") as file:
            extents = scan_file(file, name.endswith(".gz"))
            while chunk := list(islice(extents, BATCH_ROWS)):
                yield pa.record_batch(
                    [[name] * len(chunk), *zip(*chunk)], schema=schema
                )


class _BufferedFile:
    """Read buffer that serves many small, overlapping reads from a few large ones to limit remote storage requests."""

    def __init__(self, source: pa.NativeFile):
        self._source, self.size = source, source.size()
        self._start, self._held = 0, b""

    def read_at(self, max_bytes: int, offset: int) -> bytes:
        if offset < self._start or min(
            offset + max_bytes, self.size
        ) > self._start + len(self._held):
            self._start, self._held = offset, self._source.read_at(BUFFER_BYTES, offset)
        return self._held[offset - self._start : offset - self._start + max_bytes]


class _ContentReader:
    """Sequential reader that starts at an offset and decompresses one gzip member if the file is compressed."""

    def __init__(self, file: _BufferedFile, start: int, compressed: bool):
        self._file, self._at = file, start
        self._inflater = zlib.decompressobj(wbits=31) if compressed else None

    def read(self, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` bytes. The result is empty only at the end of the stream."""
        if not self._inflater:
            return self._stored(max_bytes)
        while not self._inflater.eof:
            raw = self._inflater.unconsumed_tail or self._stored(READ_BYTES)
            if (decompressed := self._inflater.decompress(raw, max_bytes)) or not raw:
                return decompressed
        return b""

    def end(self, extra_bytes: int) -> int | None:
        """Return the record's end offset given ``extra_bytes`` read past it; ``None`` if its gzip member doesn't end there."""
        if not self._inflater:
            return self._at - extra_bytes
        at_member_end = not extra_bytes and not self.read(1) and self._inflater.eof
        return self._at - len(self._inflater.unused_data) if at_member_end else None

    def _stored(self, max_bytes: int) -> bytes:
        data = self._file.read_at(max_bytes, self._at)
        self._at += len(data)
        return data


def _parse_valid_record(
    file: _BufferedFile, start: int, compressed: bool
) -> tuple[int, dict[str, str]] | None:
    """Return the end offset and header fields of the record at ``start``, or ``None`` if it is invalid."""
    reader = _ContentReader(file, start, compressed)
    try:
        data = b""
        while (
            RECORD_END not in data
            and len(data) < HEADER_BYTES
            and (chunk := reader.read(READ_BYTES))
        ):
            data += chunk
        header, _, data = data.partition(RECORD_END)
        lines = (
            line.partition(":")
            for line in header.decode(errors="replace").split("\r\n")[1:]
        )
        fields = {name.lower(): value.strip() for name, _, value in lines}
        if not header.startswith(PLAIN_START) or not re.fullmatch(
            "[0-9]{1,18}", fields.get("content-length", "")
        ):
            return None

        algorithm, _, expected = (
            fields.get("warc-block-digest", "").lower().partition(":")
        )
        verify_digest = algorithm in ("md5", "sha1", "sha256", "sha512")
        hasher, remaining = hashlib.new(algorithm if verify_digest else "sha1"), int(
            fields["content-length"]
        )
        while len(data) < remaining + len(RECORD_END) and (
            chunk := reader.read(READ_BYTES)
        ):
            hasher.update(data[:remaining])
            data, remaining = data[remaining:] + chunk, max(remaining - len(data), 0)
        hasher.update(data[:remaining])
        if (
            not data.startswith(RECORD_END, remaining)
            or verify_digest
            and not _digest_matches(expected, hasher.digest())
        ):
            return None
        end = reader.end(len(data) - remaining - len(RECORD_END))
    except zlib.error:
        return None
    return (end, fields) if end else None


def _digest_matches(expected: str, digest: bytes) -> bool:
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")


def _build_extent(
    file: _BufferedFile, start: int, end: int, fields: dict[str, str] | None
) -> Extent:
    hasher = hashlib.sha256()
    for offset in range(start, end, READ_BYTES):
        hasher.update(file.read_at(min(READ_BYTES, end - offset), offset))
    identifiers = [
        (fields or {}).get(name) for name in ("warc-record-id", "warc-target-uri")
    ]
    return Extent(start, end - start, hasher.digest(), fields is not None, *identifiers)


def _find_marker(file: _BufferedFile, marker: bytes, start: int) -> int:
    """Return the offset of the next ``marker``, or the file size if there is none."""
    for offset in range(start, file.size, READ_BYTES):
        if (
            match_index := file.read_at(READ_BYTES + len(marker) - 1, offset).find(
                marker
            )
        ) >= 0:
            return offset + match_index
    return file.size
