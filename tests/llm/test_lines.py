"""Tests for line deduplication against hand-computed results and the reference SQL."""

from __future__ import annotations

import random
from unittest import mock

import pytest
from pyspark.sql import functions as F

from chronomart.llm import lines
from chronomart.llm.queries_sql import LINE_DEDUP_SQL
from chronomart.llm.texts import ddl_to_arrow_schema, rows_to_record_batch
from tests.llm.support import (
    EDGE_CASE_ROWS,
    run_duckdb_query,
    table,
    add_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan, settings


def get_deduplicated_digests(docs_df):
    return lines.deduplicate_lines(docs_df).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256)
    )


def test_keeps_duplicate_line_only_in_first_document(spark):
    rows = [
        (2, "  SHARED LINE here\r\nshort\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé"),
        (1, "shared line here\nshort\nshared line here\néééééééééé\nééééééééé"),
        (3, "shared line here\néééééééééé"),
        (None, "shared line here\nonly without an id"),
    ]
    assert to_multiset(lines.deduplicate_lines(table(spark, rows))) == to_multiset(
        [
            (1, rows[1][1], 5, 0),
            (2, "short\nÉÉÉÉÉÉÉÉÉÉ\nééééééééé", 4, 1),
            (3, "", 2, 2),
            (None, "only without an id", 2, 1),
        ]
    )


@pytest.mark.parametrize("remembered", [0, lines._LINES_REMEMBERED])
def test_random_and_edge_case_rows_match_reference_sql_with_small_batches(
    spark, remembered
):
    rng = random.Random(1)
    line_pool = [
        "",
        "short",
        *(
            f"{pad}Line number {n}{pad}"
            for n in range(150)
            for pad in ("", " \x0b", "\xa0")
        ),
    ]
    rows = [
        (
            rng.choice([None, *range(120)]),
            "\n".join(rng.choices(line_pool, k=rng.randrange(9))),
        )
        for _ in range(200)
    ]
    docs_df = table(spark, [*rows, *rows[:20], *EDGE_CASE_ROWS])
    small_batches = settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    with small_batches, mock.patch.object(lines, "_LINES_REMEMBERED", remembered):
        assert to_multiset(get_deduplicated_digests(docs_df)) == to_multiset(
            run_duckdb_query(LINE_DEDUP_SQL, documents=docs_df)
        )


def test_long_text_bitmap_is_compact_and_sort_excludes_text_column(spark):
    long_text = "\n".join(
        ["a line of the first one"] * 100_000 + ["a line of its very own"]
    )
    bitmaps_df = lines.build_keep_bitmaps(
        table(spark, [(2, long_text), (1, "a line of the first one")])
    )
    row = bitmaps_df.where("doc_id = 2").first()
    assert (row.n_lines, row.n_dropped) == (100_001, 100_000) and len(
        row.keep_bitmap
    ) < 100
    assert lines.unpack_bitmap(row.keep_bitmap, row.n_lines).nonzero()[0].tolist() == [
        100_000
    ]
    assert "rangepartitioning(line_hash" in get_physical_plan(
        bitmaps_df
    ) and "text#" not in get_physical_plan(bitmaps_df)


def test_line_shared_by_all_documents_is_deduplicated_map_side(spark):
    rows = [(doc_id, doc_id, "all rights reserved") for doc_id in range(1000, 0, -1)]
    batch = rows_to_record_batch(
        rows, ddl_to_arrow_schema("doc_id long, text_hash long, text string")
    )
    (hashed_batch,) = lines._hash_lines(
        [batch], 10, ddl_to_arrow_schema(lines._HASHED_LINE)
    )
    assert [row["doc_id"] for row in hashed_batch.to_pylist() if row["line_hash"]] == [
        1
    ]


def test_preserves_passthrough_columns_with_conflicting_names(spark):
    docs_df = add_conflicting_columns(
        table(spark, EDGE_CASE_ROWS), "text_hash", "keep_bitmap", "position", "N_LINES"
    )
    deduplicated_df = lines.deduplicate_lines(docs_df)
    assert deduplicated_df.columns == [
        *(name for name in docs_df.columns if name != "N_LINES"),
        "n_lines",
        "n_dropped",
    ]
    assert to_multiset(
        deduplicated_df.select("doc_id", "text", "keep_bitmap")
    ) == to_multiset((i, text or "", "clash") for i, text in EDGE_CASE_ROWS)


def test_stale_bitmap_is_not_applied_to_modified_text(spark):
    bitmaps_df = lines.build_keep_bitmaps(
        table(spark, [(1, "the same long line"), (2, "the same long line")])
    )
    assert to_multiset(
        lines.apply_bitmaps(table(spark, [(2, "a new text")]), bitmaps_df)
    ) == to_multiset([(2, "a new text", None, None)])


def test_handles_empty_input(spark):
    assert get_deduplicated_digests(table(spark, [])).collect() == []
