"""Write pages to WARC files (ISO 28500) and list the records in potentially corrupt files.

Tasks stream files through Arrow file systems, so memory usage is independent of file and record size.
Each file is read by a single task; web archives typically keep files to about 1 GB.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import batched
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substr
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger import folders
from skyledger.llm.arrays import iter_blocks
from skyledger.llm.columns import with_row_id, whole_text

_INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "intact": pa.bool_(),
        "url": pa.string(),
    }
)

_GZIP_START = b"\x1f\x8b\x08"
_RECORD_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 8 << 10
_BUFFER_BYTES = 1 << 20
_ROWS_PER_BATCH = 10_000


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", path), safe=":/@"))


def _build_resource_record(
    page_id: int | None, url: str | None, html: str, row_id: int, captured: str
) -> bytes:
    block = html.encode()
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    record_id = uuid.uuid5(
        uuid.NAMESPACE_URL, f"{url} {page_id} {digest} {row_id} {captured}"
    )
    header = (
        "WARC/1.1",
        "WARC-Type: resource",
        f"WARC-Record-ID: <{record_id.urn}>",
        f"WARC-Date: {captured}",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe='%/:?#[]@!$&()*+,;=\'')}",
        f"WARC-Block-Digest: sha1:{digest}",
        "Content-Type: text/html; charset=utf-8",
        f"Content-Length: {len(block)}",
    )
    return "\r\n".join(header).encode() + _BLANK_LINE + block + _BLANK_LINE


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, captured: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_filesystem(folder)
    for block in iter_blocks(batches, file_bytes):
        name = f"{block['row'][0].as_py():016x}.warc.gz"
        temp_path = f"{root}/.{uuid.uuid4().hex}"
        index = []
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for page in (
                page for batch in block.to_batches() for page in batch.to_pylist()
            ):
                record = _build_resource_record(
                    page["page_id"], page["url"], page["text"], page["row"], captured
                )
                index.append(
                    (
                        page["page_id"],
                        name,
                        file.tell(),
                        file.write(gzip.compress(record, 6, mtime=0)),
                    )
                )
        file_system.move(temp_path, f"{root}/{name}")
        yield pa.record_batch(list(zip(*index)), schema=_INDEX_SCHEMA)


def write_archive(
    pages: DataFrame,
    folder: str,
    *,
    captured: datetime | None = None,
    file_bytes: int = 128 << 20,
) -> DataFrame:
    """Write each row's ``html`` and ``url`` as a record to gzipped WARC files in ``folder``, which must not exist.

    Returns the index, also saved as ``<folder>/index``, which maps each ``page_id`` to its ``file``, ``offset`` and
    ``length``. Each file holds about ``file_bytes`` of page data and is renamed into place only when complete.
    Task retries write identical bytes. Null HTML is written as an empty page and a null URL as ``about:blank``.
    Rows are not deduplicated, and empty input produces no WARC files.
    """
    spark = pages.sparkSession
    folder = folders.qualify_path(spark, folder)
    if folders.exists(spark, folder):
        raise FileExistsError(folder)
    folders.make_dirs(spark, folder)
    timestamp = f"{(captured or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    text_cols = whole_text("url").alias("url"), whole_text("html").alias("text")
    rows = pages.select(col("page_id").cast("bigint"), *text_cols)
    write = partial(
        _write_files, folder=folder, captured=timestamp, file_bytes=file_bytes
    )
    with_row_id(rows).mapInArrow(write, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return spark.read.parquet(f"{folder}/index")


class _RecordValidator:
    """Incrementally validate the structure and block digest of a single WARC record."""

    def __init__(self) -> None:
        self.fields: dict[str, str] = {}
        self._header, self._trailer = b"", b""
        self._block_left: int | None = None
        self._hash = None

    @property
    def complete(self) -> bool:
        return len(self._trailer) == len(_BLANK_LINE)

    def feed(self, data: bytes) -> int:
        """Parse ``data`` and return the number of bytes consumed. Raises ``ValueError`` on a malformed header."""
        start = self._read_header(data) if self._block_left is None else 0
        if self._block_left is None:
            return start
        block = data[start : start + self._block_left]
        self._block_left -= len(block)
        if self._hash:
            self._hash.update(block)
        trailer = data[start + len(block) :][: len(_BLANK_LINE) - len(self._trailer)]
        self._trailer += trailer
        return start + len(block) + len(trailer)

    def _read_header(self, data: bytes) -> int:
        self._header, terminator, rest = (self._header + data).partition(_BLANK_LINE)
        if len(self._header) > _BUFFER_BYTES or not _RECORD_START.startswith(
            self._header[: len(_RECORD_START)]
        ):
            raise ValueError("not a WARC header")
        if terminator:
            lines = (
                line.partition(":")
                for line in self._header.decode(errors="replace").split("\r\n")[1:]
            )
            self.fields = {name.lower(): value.strip() for name, _, value in lines}
            if not self.fields.get("content-length", "").isdecimal():
                raise ValueError("no content length")
            self._block_left = int(self.fields["content-length"])
            algorithm = (
                self.fields.get("warc-block-digest", "")
                .partition(":")[0]
                .lower()
                .replace("-", "")
            )
            self._hash = (
                hashlib.new(algorithm)
                if algorithm in ("md5", "sha1", "sha256", "sha512")
                else None
            )
        return len(data) - len(rest)

    def passed(self) -> bool:
        if self._trailer != _BLANK_LINE:
            return False
        expected_digest = (
            self.fields.get("warc-block-digest", "")
            .partition(":")[2]
            .upper()
            .rstrip("=")
        )
        return not self._hash or expected_digest in (
            base64.b32encode(self._hash.digest()).decode().rstrip("="),
            self._hash.hexdigest().upper(),
        )


def _read_plain_record(file: BinaryIO, check: _RecordValidator) -> Iterator[bytes]:
    while not check.complete and (data := file.read(_CHUNK_BYTES)):
        yield data[: check.feed(data)]


def _read_gzip_member(file: BinaryIO, check: _RecordValidator) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while not decompressor.eof:
        if not (data := file.read(_CHUNK_BYTES)):
            raise ValueError("the file ends inside a record")
        check.feed(decompressor.decompress(data))
        yield data[: len(data) - len(decompressor.unused_data)]


def _read_until_marker(file: BinaryIO, marker: bytes) -> Iterator[bytes]:
    """Yield one byte unconditionally, then all bytes before the next ``marker`` or the end of the file."""
    yield file.read(1)
    buffer = b""
    while data := file.read(_CHUNK_BYTES):
        buffer, found, _ = (buffer + data).partition(marker)
        if found:
            break
        yield buffer[: -len(marker)]
        buffer = buffer[-len(marker) :]
    yield buffer


def _compute_length_and_digest(chunks: Iterator[bytes]) -> tuple[int, bytes]:
    length, digest = 0, hashlib.sha256()
    for chunk in chunks:
        length += len(chunk)
        digest.update(chunk)
    return length, digest.digest()


def scan_records(
    file: BinaryIO, compressed: bool
) -> Iterator[tuple[int, int, bytes, bool, str | None]]:
    """Yield ``(offset, length, sha256, intact, url)`` for each record. Every byte belongs to exactly one record.

    If validation fails, the bytes up to the next start marker are reported as one corrupt record.
    """
    read_record, marker = (
        (_read_gzip_member, _GZIP_START)
        if compressed
        else (_read_plain_record, _RECORD_START)
    )
    offset, size = 0, file.seek(0, io.SEEK_END)
    while offset < size:
        validator = _RecordValidator()
        file.seek(offset)
        try:
            length, digest = _compute_length_and_digest(read_record(file, validator))
            intact = validator.passed()
        except (ValueError, zlib.error):
            intact = False
        if not intact:
            file.seek(offset)
            length, digest = _compute_length_and_digest(
                _read_until_marker(file, marker)
            )
        yield offset, length, digest, intact, (
            validator.fields.get("warc-target-uri") if intact else None
        )
        offset += length


def _scan_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        file_system, path = resolve_filesystem(entry["path"])
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            rows = (
                (entry["replica"], entry["file"], *record)
                for record in scan_records(file, path.endswith(".gz"))
            )
            for chunk in batched(rows, _ROWS_PER_BATCH):
                yield pa.record_batch(list(zip(*chunk)), schema=_RECORD_SCHEMA)


def read_records(spark: SparkSession, replicas: dict[str, str]) -> DataFrame:
    """Recursively list the records in all ``.warc`` and ``.warc.gz`` files. ``replicas`` maps names to folders.

    Each row has the ``replica``, the relative ``file`` path, the ``offset``, ``length`` and SHA-256 ``digest`` of
    the stored record, an ``intact`` flag based on the record's own checksums, and its ``url`` if intact.
    """

    def list_files(replica: str, folder: str) -> DataFrame:
        folder = folders.qualify_path(spark, folder)
        files = spark.read.load(
            folder,
            "binaryFile",
            pathGlobFilter="*.{warc,warc.gz}",
            recursiveFileLookup=True,
        )
        relative_path = substr("path", lit(len(folder) + 2))
        return files.select(
            lit(replica).alias("replica"), relative_path.alias("file"), "path"
        )

    all_files = reduce(
        DataFrame.union,
        (list_files(replica, folder) for replica, folder in replicas.items()),
    )
    return all_files.mapInArrow(_scan_files, from_arrow_schema(_RECORD_SCHEMA))
