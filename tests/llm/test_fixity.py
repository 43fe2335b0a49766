"""Test WARC writing, scanning, and corruption detection. All pages and corruption are synthetic."""

import gzip
import io
from datetime import UTC, datetime
from hashlib import sha256
from itertools import accumulate

import pytest

from skyledger.llm import fixity, warc
from tests.llm.corpora import generate_text
from tests.support import assert_rows_equal, make_dataframe, collect_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string, row string"


def record(page_id, text=None):
    block = (generate_text(page_id) if text is None else text).encode()
    fields = f"WARC-Target-URI: http://site.invalid/{page_id}\r\nWARC-Block-Digest: sha256:{sha256(block).hexdigest()}"
    return (
        f"WARC/1.0\r\n{fields}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def flipped(data, at=None):
    at = len(data) // 2 if at is None else at
    return data[:at] + bytes([data[at] ^ 4]) + data[at + 1 :]


def write_replicas(tmp_path, **files_by_replica):
    for replica, files in files_by_replica.items():
        (tmp_path / f"copy {replica}" / "crawl").mkdir(parents=True)
        for name, records in files.items():
            (tmp_path / f"copy {replica}" / "crawl" / name).write_bytes(
                b"".join(records)
            )
    return {replica: str(tmp_path / f"copy {replica}") for replica in files_by_replica}


@pytest.mark.parametrize("compressed", [False, True])
def test_scan_covers_every_byte_and_resynchronizes_after_corruption(compressed):
    uncompressed = [
        record(0, ""),
        record(1, "word"),
        record(2, generate_text(2, 9000)),
        record(3, record(4).decode()),
    ]
    records = list(map(gzip.compress, uncompressed)) if compressed else uncompressed
    for offset in range(len(records[1])):
        stored = [
            records[0],
            flipped(records[1], offset),
            *records[2:],
            records[1][:-3],
        ]
        scanned = list(warc.scan_records(io.BytesIO(b"".join(stored)), compressed))
        assert [row[1:3] for row in scanned] == [
            (len(data), sha256(data).digest()) for data in stored
        ]
        assert [row[3] for row in scanned[:1] + scanned[2:]] == [
            True,
            True,
            True,
            False,
        ]


def test_pages_round_trip_via_index_offsets(spark, tmp_path):
    rows = [
        (n, f"http://site.invalid/{n}", generate_text(n), "extra") for n in range(30)
    ]
    rows += [
        rows[0],
        (None, None, None, None),
        (40, "http://site.invalid/é \r\nX: y", "é" * 300_000, None),
    ]
    archive_dir = tmp_path / "new archive"
    captured_at = datetime(2024, 1, 2, tzinfo=UTC)
    index = warc.write_archive(
        make_dataframe(spark, PAGE_SCHEMA, rows),
        str(archive_dir),
        captured=captured_at,
        file_bytes=2000,
    )

    pages = []
    for page_id, file, offset, length in collect_tuples(index):
        member = (archive_dir / file).read_bytes()[offset : offset + length]
        header, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
        assert (
            b"WARC-Date: 2024-01-02T00:00:00Z" in header and header.count(b"\r\n") == 7
        )
        pages.append((page_id, block[:-4].decode()))
    assert sorted(pages, key=repr) == sorted(
        ((row[0], row[2] or "") for row in rows), key=repr
    )
    scanned = warc.read_records(spark, {"only": str(archive_dir)})
    assert_rows_equal(
        scanned.filter("intact").select("file", "offset", "length"),
        index.drop("page_id"),
    )
    assert fixity.audit_replicas(
        spark, {"one": str(archive_dir), "same": str(archive_dir)}
    ).isEmpty()
    with pytest.raises(FileExistsError):
        warc.write_archive(make_dataframe(spark, PAGE_SCHEMA, rows), str(archive_dir))


def test_audit_locates_every_problem_type(spark, tmp_path):
    intact = [gzip.compress(record(page_id), mtime=0) for page_id in range(6)]
    corrupted = [intact[0], *map(flipped, intact[1:3]), *intact[3:5]]
    offsets = [0, *accumulate(map(len, intact))]
    version_1 = record(9, "one")
    version_2 = record(9, "two")
    version_3 = record(9, "six")
    corrupt_record = flipped(record(9), -9)
    replica_dirs = write_replicas(
        tmp_path,
        a={
            "x.warc.gz": intact,
            "y.warc": [version_1, version_1, corrupt_record],
            "z.warc": [version_1],
        },
        b={
            "x.warc.gz": corrupted,
            "y.warc": [version_1, version_2, corrupt_record],
            "z.warc": [version_1],
        },
        c={
            "x.warc.gz": [*intact, intact[0]],
            "y.warc": [version_2, version_3, corrupt_record],
        },
    )
    assert_rows_equal(
        fixity.audit_replicas(spark, replica_dirs).select(
            "replica", "file", "offset", "problem", "repair_from"
        ),
        [
            ("b", "crawl/x.warc.gz", offsets[1], "corrupt", "a"),
            ("b", "crawl/x.warc.gz", offsets[2], "corrupt", "a"),
            ("b", "crawl/x.warc.gz", offsets[5], "missing", "a"),
            ("c", "crawl/x.warc.gz", offsets[6], "extra", None),
            ("c", "crawl/y.warc", 0, "altered", "a"),
            *(
                (replica, "crawl/y.warc", len(version_1), "disputed", None)
                for replica in "abc"
            ),
            *(
                (replica, "crawl/y.warc", 2 * len(version_1), "corrupt", None)
                for replica in "abc"
            ),
            ("c", "crawl/z.warc", 0, "missing", "a"),
        ],
    )


def test_merkle_traversal_isolates_corrupt_range(spark, tmp_path):
    intact = [record(page_id) for page_id in range(100)]
    corrupted = [*intact[:70], flipped(intact[70]), *intact[71:]]
    replica_dirs = write_replicas(
        tmp_path,
        a={"x.warc": intact, "y.warc": intact},
        b={"x.warc": corrupted, "y.warc": intact},
    )
    forest = fixity.build_merkle_trees(
        warc.read_records(spark, replica_dirs),
        list(replica_dirs),
        range_bytes=1000,
        fanout=8,
    )

    assert len(forest.levels) >= 3
    distinct_roots = (
        forest.roots.select("file", "digest").distinct().groupBy("file").count()
    )
    assert_rows_equal(distinct_roots, [("crawl/x.warc", 2), ("crawl/y.warc", 1)])
    assert_rows_equal(
        fixity.find_suspect_ranges(forest),
        [("crawl/x.warc", sum(map(len, intact[:70])) // 1000)],
    )


def test_empty_archive_passes_audit(spark, tmp_path):
    assert warc.write_archive(
        make_dataframe(spark, PAGE_SCHEMA, []), str(tmp_path / "empty")
    ).isEmpty()
    assert fixity.audit_replicas(
        spark, {"one": str(tmp_path / "empty"), "other": str(tmp_path / "empty")}
    ).isEmpty()
