"""End-to-end tests of the corpus pipeline on a small synthetic corpus. The toxic terms are fictional."""

from __future__ import annotations

import pytest

import corpus_pipeline
from chronomart.llm.queries import temperature_mix
from chronomart.llm.tables import read_corpus_table
from chronomart.sources.scratch import materialize
from tests.llm.support import EDGE_CASE_ROWS, prose, table, add_conflicting_columns
from tests.llm.test_simhash import reference_simhash
from tests.support import to_multiset

FOOTER = "All rights reserved by nobody."
LONG_TEXT = prose(1000, 4000)
CLEAN_DOCS = [(doc_id, f"{prose(doc_id, 40, 300)}\n{FOOTER}") for doc_id in range(200)]
TOXIC_DOCS = [
    (doc_id, f"{prose(doc_id, 40, 300)} grobnik snerk") for doc_id in range(200, 260)
]
DUPLICATE_DOCS = [(300, LONG_TEXT), (301, f"{LONG_TEXT} more"), (302, CLEAN_DOCS[5][1])]


def write_input_tables(spark, folder, rows, labels) -> str:
    documents = [
        (i, text, None, "rare" if i and i % 5 == 4 else "common", len(text or ""))
        for i, text in rows
    ]
    table(spark, documents, "documents").write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "labels").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    labels = [(doc_id, None, int(doc_id >= 200)) for doc_id in range(20, 250)]
    return write_input_tables(
        spark,
        tmp_path_factory.mktemp("corpus"),
        [*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_DOCS, *EDGE_CASE_ROWS],
        labels,
    )


@pytest.fixture(scope="module")
def results(spark, folder):
    """Return each stage's output by stage name, with conflicting columns added to every stage's input."""
    docs = read_corpus_table(spark, folder, "documents")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage_outputs[name] = materialize(
            stage(
                spark,
                add_conflicting_columns(docs, "score", "ids", "n_lines", "weight"),
                folder,
            )
        )
    return stage_outputs


def test_all_stages_except_last_preserve_documents_schema(spark, folder, results):
    expected = read_corpus_table(spark, folder, "documents").dtypes
    assert [result.dtypes == expected for result in results.values()] == [
        True,
        True,
        True,
        True,
        False,
    ]


def test_toxicity_stage_drops_only_toxic_documents(results):
    assert to_multiset(results["toxicity"].select("doc_id", "text")) == to_multiset(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *EDGE_CASE_ROWS]
    )


def test_line_dedup_keeps_first_occurrence_and_updates_n_chars(results):
    rows = results["line_dedup"].collect()
    assert len(rows) == results["toxicity"].count()
    assert [row.doc_id for row in rows if FOOTER in row.text] == [0]
    assert all(row.n_chars == len(row.text) for row in rows)


def test_near_dedup_drops_near_duplicates_and_keeps_one_empty_text(results):
    assert (
        reference_simhash(LONG_TEXT) ^ reference_simhash(f"{LONG_TEXT} more")
    ).bit_count() <= 4
    dropped_ids = to_multiset(results["line_dedup"].select("doc_id")) - to_multiset(
        results["simhash_near_dedup"].select("doc_id")
    )
    assert dropped_ids == to_multiset(zip([301, 901, 902, 903, 904, None]))


def test_source_mixing_upsamples_small_source_and_downsamples_large_source(results):
    before, after = (
        to_multiset(results[name].select("source", "text"))
        for name in ("simhash_near_dedup", "source_mixing")
    )
    assert set(after) <= set(before)
    assert {source for source, _ in after - before} == {"rare"}
    assert {source for source, _ in before - after} == {"common"}


def test_source_mixing_keeps_all_documents_when_sources_are_balanced(spark, tmp_path):
    docs = table(
        spark,
        [(n, prose(n, 9), None, f"source {n % 4}", 53) for n in range(200)],
        "documents",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for sampled_df in (
        corpus_pipeline.mix_sources(spark, docs, str(tmp_path)),
        temperature_mix(spark, str(tmp_path)),
    ):
        assert to_multiset(sampled_df.select("doc_id")) == to_multiset(zip(range(200)))


def test_full_run_encodes_every_sampled_document_losslessly(spark, folder, results):
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert to_multiset((row.doc_id,) for row in encoded) == to_multiset(
        results["source_mixing"].select("doc_id")
    )
    assert all(row.is_lossless and row.n_tokens == len(row.ids) for row in encoded)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(spark, tmp_path, [], [])
        ).collect()
        == []
    )
