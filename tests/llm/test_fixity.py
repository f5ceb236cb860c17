"""WARC fixity tests. All pages and file corruption are synthetic."""

import gzip
import random
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal, rows
from tests.llm.samples import EDGE_CASE_TEXTS
from undertone.llm.fixity import (
    audit_replicas,
    build_forest,
    locate_corruption,
    find_mismatched_nodes,
)
from undertone.llm.warc import format_record, scan_file, scan_warc, write_warc
from undertone.sources.tables import create_small_table

DATE = "2024-01-01T00:00:00Z"


def make_warc_record(
    page_id: int, compressed: bool = True, body_size: int = 300
) -> bytes:
    record = format_record(
        f"http://a.test/{page_id}", DATE, random.Random(page_id).randbytes(body_size)
    )
    return gzip.compress(record, mtime=0) if compressed else record


def corrupt_byte(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]


@pytest.mark.parametrize("compressed", [True, False])
def test_corrupt_byte_affects_only_its_own_extent(compressed):
    records = [
        make_warc_record(0, compressed, 0),
        make_warc_record(1, compressed, 20),
        make_warc_record(2, compressed, 70_000),
    ]
    warc_bytes = b"".join(records)
    offsets = list(accumulate(map(len, records), initial=0))
    intact_extents = list(scan_file(pa.BufferReader(warc_bytes), compressed))
    expected = [
        (offset, len(record), sha256(record).digest(), True)
        for offset, record in zip(offsets, records)
    ]
    assert [extent[:4] for extent in intact_extents] == expected
    for offset in range(offsets[1], offsets[2]):
        first, corrupted, last = scan_file(
            pa.BufferReader(corrupt_byte(warc_bytes, offset)), compressed
        )
        assert (first, last) == (intact_extents[0], intact_extents[2])
        assert (
            corrupted[:2] == intact_extents[1][:2]
            and corrupted.digest != intact_extents[1].digest
        )


def test_written_archive_round_trips_all_rows_and_passes_self_audit(spark, tmp_path):
    pages = [
        (None if i % 2 else "http://a.test/a b\r\n", text, 0)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    pages = create_small_table(spark, pages, "url string, html string, body int")
    archive_dir = tmp_path / "an archive"
    manifest = rows(write_warc(pages, str(archive_dir), DATE, file_bytes=1000))
    assert {file.name: file.stat().st_size for file in archive_dir.iterdir()} == {
        entry["file"]: entry["bytes"] for entry in manifest
    }

    def read_body(extent: dict) -> str:
        record = (archive_dir / extent["file"]).read_bytes()[extent["offset"] :][
            : extent["length"]
        ]
        return gzip.decompress(record).split(b"\r\n\r\n", 1)[1][:-4].decode()

    extents = rows(scan_warc(spark, str(archive_dir)))
    assert (
        sorted(map(read_body, extents))
        == sorted(text or "" for text in EDGE_CASE_TEXTS * 2)
        and len(manifest) > 3
    )
    assert all(extent["intact"] for extent in extents)
    assert {extent["uri"] for extent in extents} == {"", "http://a.test/a%20b%0D%0A"}
    assert audit_replicas(spark, str(archive_dir), str(archive_dir)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(pages, str(archive_dir), DATE)


def test_empty_table_writes_empty_archive(spark, tmp_path):
    assert write_warc(
        create_small_table(spark, [], "url string, html string"),
        f"{tmp_path}/none",
        DATE,
    ).isEmpty()
    assert audit_replicas(spark, f"{tmp_path}/none", f"{tmp_path}/none").isEmpty()


def write_replicas(
    base_dir, files: dict[str, tuple[bytes | None, bytes | None]]
) -> list[str]:
    for name, contents in files.items():
        for side, content in zip(("primary", "replica"), contents):
            (base_dir / side / name).parent.mkdir(parents=True, exist_ok=True)
            if content is not None:
                (base_dir / side / name).write_bytes(content)
    return [f"{base_dir}/primary", f"{base_dir}/replica"]


def test_audit_reports_location_and_faulty_replica_for_each_corruption_type(
    spark, tmp_path
):
    a, b, c = (make_warc_record(page_id, compressed=False) for page_id in range(3))
    files = {
        "same.warc": (a + b, a + b),
        "deep/flipped.warc": (a + corrupt_byte(b, 500) + c, a + b + c),
        "both.warc": (corrupt_byte(a, 500), corrupt_byte(a, 501)),
        "cut.warc": (a + b + c, a + b[:40]),
        "altered.warc": (a + b, a + c),
        "absent.warc": (None, a),
        "emptied.warc": (a, b""),
    }
    size = len(a)
    expected = [
        ("deep/flipped.warc", size, size, "corrupt", "primary", "http://a.test/1"),
        ("both.warc", 0, size, "corrupt", "both", None),
        ("cut.warc", size, 40, "corrupt", "replica", "http://a.test/1"),
        ("cut.warc", 2 * size, size, "missing", "replica", "http://a.test/2"),
        ("altered.warc", size, size, "altered", None, "http://a.test/1"),
        ("absent.warc", 0, size, "missing", "primary", "http://a.test/0"),
        ("emptied.warc", 0, size, "missing", "replica", "http://a.test/0"),
    ]
    assert_rows_equal(
        audit_replicas(spark, *write_replicas(tmp_path, files)).drop("record_id"),
        expected,
    )


def test_merkle_traversal_follows_single_branch_to_corrupt_record(spark, tmp_path):
    records = [make_warc_record(page_id) for page_id in range(200)]
    warc_bytes = b"".join(records)
    offset = sum(map(len, records[:150]))
    replica_dirs = write_replicas(
        tmp_path,
        {
            "a.warc.gz": (warc_bytes, corrupt_byte(warc_bytes, offset + 99)),
            "b.warc.gz": (warc_bytes, warc_bytes),
        },
    )
    forests = [
        build_forest(scan_warc(spark, replica_dir), leaf_bytes=2000, fanout=8)
        for replica_dir in replica_dirs
    ]
    expected_path = [
        [("a.warc.gz", node)] for node in (0, offset // 16_000, offset // 2000)
    ]
    assert [
        list(map(tuple, level.collect())) for level in find_mismatched_nodes(*forests)
    ] == expected_path
    assert_rows_equal(
        locate_corruption(*forests).select("offset", "uri"),
        [(offset, "http://a.test/150")],
    )
