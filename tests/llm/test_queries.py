"""Validate each corpus query on the sample tables against reference SQL, plain Python or held-out labels."""

from __future__ import annotations

import html
import os
import re
import zlib
from hashlib import sha256

from sentencepiece import SentencePieceProcessor

from chronomart.llm import queries
from chronomart.llm.pieces import DEFAULT_MODEL
from chronomart.llm.queries_sql import LINE_DEDUP_SQL, NEAREST_VECTORS_SQL
from tests.llm.support import read_rows, run_duckdb_query
from tests.llm.test_simhash import compute_expected_groups
from tests.support import to_multiset


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_piece_round_trip_matches_sentencepiece(spark, sample_dir):
    tokenizer = SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    encoded = [
        (doc_id, tokenizer.encode(text))
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = [
        (i, len(ids), digest(",".join(map(str, ids))), digest(tokenizer.decode(ids)))
        for i, ids in encoded
    ]
    assert to_multiset(queries.piece_round_trip(spark, sample_dir)) == to_multiset(
        expected
    )


def test_line_dedup_matches_sql(spark, sample_dir):
    expected = run_duckdb_query(
        LINE_DEDUP_SQL, documents=spark.read.parquet(f"{sample_dir}/documents.parquet")
    )
    assert to_multiset(queries.line_dedup(spark, sample_dir)) == to_multiset(expected)


def test_main_texts_extracts_article_content(spark, data_root):
    expected = []
    for page_id, url, page_html in read_rows(
        f"{data_root}/sf0.1", "pages", "page_id", "url", "html"
    ):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page_id, url, text, len(text)))
    actual = queries.main_texts(spark, f"{data_root}/sf0.1").select(
        "page_id", "url", "text", "n_chars"
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_toxicity_precision_and_recall_on_held_out_documents(spark, data_root):
    scored = queries.toxicity_scores(spark, f"{data_root}/sf0.1").collect()
    labels = dict(read_rows(f"{data_root}/sf0.1", "labels", "doc_id", "toxic"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored)
    confusion_matrix = to_multiset(
        (labels[row.doc_id], row.predicted)
        for row in scored
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] > 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )


def test_training_labels_exclude_held_out_documents(spark, sample_dir):
    labeled_ids = [doc_id for (doc_id,) in read_rows(sample_dir, "labels", "doc_id")]
    training_ids = [
        row.doc_id for row in queries.training_labels(spark, sample_dir).collect()
    ]
    assert sorted(training_ids) == sorted(
        doc_id for doc_id in labeled_ids if zlib.crc32(str(doc_id).encode()) % 4 != 2
    )


def test_simhash_groups_match_brute_force(spark, data_root):
    expected = compute_expected_groups(
        read_rows(f"{data_root}/sf0.01", "documents", "doc_id", "text")
    )
    actual = queries.simhash_groups(spark, f"{data_root}/sf0.01")
    assert to_multiset(actual) == to_multiset(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in expected
    )


def test_temperature_mix_matches_token_budget(spark, sample_dir):
    token_counts = {
        doc_id: len(text.split()) + 1
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    }
    sampled_rows = queries.temperature_mix(spark, sample_dir).collect()
    assert all(row.n_tokens == token_counts[row.doc_id] for row in sampled_rows)
    assert (
        0.95
        < sum(row.n_tokens for row in sampled_rows) / sum(token_counts.values())
        < 1.05
    )


def test_nearest_vectors_match_sql(spark, sample_dir):
    expected = run_duckdb_query(
        NEAREST_VECTORS_SQL,
        embeddings=spark.read.parquet(f"{sample_dir}/embeddings.parquet"),
    )
    actual = queries.nearest_vectors(spark, sample_dir)
    assert (
        actual.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert to_multiset(actual) == to_multiset(expected)
