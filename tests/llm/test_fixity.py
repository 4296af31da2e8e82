"""Tests for WARC parsing and replica audits, using synthetic records and simulated corruption."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random

import pytest

from chronomart.llm import fixity, warc
from tests.llm.support import prose, table, add_conflicting_columns
from tests.support import to_multiset

ARCHIVE_SCHEMA = "replica string, file string, content binary"


def record(
    record_id: int, block: bytes | None = None, date: str = "2024-01-01"
) -> bytes:
    block = prose(record_id, 30).encode() if block is None else block
    digest = base64.b32encode(hashlib.sha1(block).digest()).decode()
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:test:{record_id:03d}>\r\nWARC-Date: {date}\r\n"
        f"WARC-Target-URI: https://example.org/{record_id:03d}\r\nWARC-Block-Digest: sha1:{digest}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [record(record_id) for record_id in range(200)]
RECORD_SIZE = len(RECORDS[0])
INTACT_ARCHIVE = b"".join(RECORDS)


def flip_bit(content: bytes, offset: int) -> bytes:
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def scan_segments(content: bytes) -> list[warc.Segment]:
    segments = list(
        warc.read_segments(
            lambda length, offset: content[offset : offset + length], len(content)
        )
    )
    assert (
        b"".join(
            content[segment.offset : segment.offset + segment.length]
            for segment in segments
        )
        == content
    )
    assert all(
        segment.digest
        == hashlib.sha256(
            content[segment.offset : segment.offset + segment.length]
        ).digest()
        for segment in segments
    )
    return segments


def trees_of(spark, rows):
    archives_df = add_conflicting_columns(
        table(spark, rows, ARCHIVE_SCHEMA), "offset", "source"
    )
    records_df = add_conflicting_columns(
        warc.parse_warc_archives(archives_df), "parent", "node"
    )
    return fixity.build_merkle_trees(records_df, range_bytes=4 * RECORD_SIZE, fan_out=8)


def get_audit_findings(trees, replicas):
    return to_multiset(
        fixity.audit_replicas(trees, replicas).select(
            "file", "replica", "problem", "offset", "record_id", "repair_from"
        )
    )


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_reads_empty_very_long_and_nested_blocks(pack):
    blocks = [
        b"",
        random.Random(1).randbytes(3_000_000),
        bytes(5_000_000),
        RECORDS[9],
        b"\r\n\r\n",
    ]
    segments = scan_segments(
        b"".join(
            pack(record(record_id, block)) for record_id, block in enumerate(blocks)
        )
    )
    assert all(segment.is_intact for segment in segments)
    assert [segment.target_uri for segment in segments] == [
        f"https://example.org/00{record_id}" for record_id in range(5)
    ]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_bit_flip_or_truncation_affects_only_the_corrupted_record(pack):
    first, middle, last = map(pack, RECORDS[:3])
    intact_segments = scan_segments(first + middle + last)
    for offset in range(len(middle)):
        segments = scan_segments(first + flip_bit(middle, offset) + last)
        assert [
            actual == expected
            for actual, expected in zip(segments, intact_segments, strict=True)
        ] == [True, False, True]
        assert [
            segment.is_intact for segment in scan_segments(first + middle[:offset])
        ] == [True, False][: 1 + bool(offset)]


def test_audit_reports_location_and_repair_source_for_each_problem_type(spark):
    replica_a_files = {
        "flipped": flip_bit(INTACT_ARCHIVE, 78 * RECORD_SIZE - 10),
        "rewritten": b"".join(
            [*RECORDS[:5], record(5, date="2025-01-01"), *RECORDS[6:]]
        ),
        "gap": b"".join([*RECORDS[:198], RECORDS[199]]),
        "longer": INTACT_ARCHIVE + record(200) + b"junk",
        "same": INTACT_ARCHIVE,
    }
    rows = [
        (replica, file, content if replica == "a" else INTACT_ARCHIVE)
        for file, content in replica_a_files.items()
        for replica in "abc"
    ]
    assert get_audit_findings(trees_of(spark, rows), ["a", "b", "c"]) == to_multiset(
        [
            ("flipped", "a", "damaged", 77 * RECORD_SIZE, "<urn:test:077>", "b"),
            ("rewritten", "a", "altered", 5 * RECORD_SIZE, "<urn:test:005>", "b"),
            ("gap", "a", "missing", None, "<urn:test:198>", "b"),
            ("gap", "a", "moved", 198 * RECORD_SIZE, "<urn:test:199>", "b"),
            ("longer", "a", "extra", 200 * RECORD_SIZE, "<urn:test:200>", None),
            ("longer", "a", "damaged", 201 * RECORD_SIZE, None, None),
        ]
    )


def test_merkle_tree_traversal_returns_only_the_differing_range(spark):
    corrupted_archive = flip_bit(INTACT_ARCHIVE, 78 * RECORD_SIZE - 10)
    trees = trees_of(
        spark,
        [
            ("a", "f", INTACT_ARCHIVE),
            ("b", "f", corrupted_archive),
            ("a", "g", INTACT_ARCHIVE),
            ("b", "g", INTACT_ARCHIVE),
        ],
    )
    differing_df = fixity.find_differing_records(trees, ["a", "b"]).select(
        "file", "offset"
    )
    assert len(trees.levels) == 3
    assert to_multiset(differing_df) == to_multiset(
        [("f", record_id * RECORD_SIZE) for record_id in range(76, 80)] * 2
    )


def test_merkle_root_depends_on_record_order_but_not_on_other_files(spark):
    short_archive = RECORDS[0] + RECORDS[1]
    swapped_archive = RECORDS[1] + RECORDS[0]
    single_file_root = (
        trees_of(spark, [("a", "short", short_archive)]).roots().first().root
    )
    multi_file_trees = trees_of(
        spark,
        [
            ("a", "short", short_archive),
            ("a", "swapped", swapped_archive),
            ("a", "long", INTACT_ARCHIVE),
        ],
    )
    roots = {row.file: row.root for row in multi_file_trees.roots().collect()}
    assert single_file_root == roots["short"] != roots["swapped"]


def test_audit_handles_nulls_duplicate_rows_missing_files_and_ties(spark):
    rows = [
        ("a", None, RECORDS[0]),
        ("a", None, RECORDS[0]),
        ("b", None, record(0, date="2025-01-01")),
        ("a", "lost", RECORDS[1]),
        ("a", "emptied", None),
        ("b", "emptied", RECORDS[2]),
        (None, "lost", b"junk"),
    ]
    assert get_audit_findings(trees_of(spark, rows), ["a", "b"]) == to_multiset(
        [
            (None, "b", "altered", 0, "<urn:test:000>", "a"),
            ("lost", "b", "missing", None, "<urn:test:001>", "a"),
            ("emptied", "a", "damaged", 0, "<urn:test:002>", "b"),
        ]
    )


def test_audits_replica_directories(spark, tmp_path):
    gzip_members = [gzip.compress(warc_record, mtime=0) for warc_record in RECORDS]
    compressed_archive = b"".join(gzip_members)
    for replica, content in (
        ("a", compressed_archive),
        ("b", flip_bit(compressed_archive, len(gzip_members[0]) + 50)),
    ):
        (tmp_path / replica / "day 1").mkdir(parents=True)
        (tmp_path / replica / "day 1" / "x.warc.gz").write_bytes(content)
        (tmp_path / replica / "x.warc").write_bytes(INTACT_ARCHIVE)
        (tmp_path / replica / "notes.txt").write_text(replica)
    records_df = warc.read_warc_files(
        spark, {"a": f"{tmp_path}/a/", "b": f"file://{tmp_path}/b"}
    )
    expected = [
        ("day 1/x.warc.gz", "b", "damaged", len(gzip_members[0]), "<urn:test:001>", "a")
    ]
    assert get_audit_findings(
        fixity.build_merkle_trees(records_df), ["a", "b"]
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "rows",
    [[], [("a", "f", INTACT_ARCHIVE), ("b", "f", INTACT_ARCHIVE)]],
    ids=["no files", "equal files"],
)
def test_audit_reports_no_findings_when_replicas_match(spark, rows):
    assert not get_audit_findings(trees_of(spark, rows), ["a", "b"])
