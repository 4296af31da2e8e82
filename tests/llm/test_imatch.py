"""Tests for I-Match lexicon selection by IDF range and fingerprint stability under text edits."""

from __future__ import annotations

import math
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from chronomart.llm import imatch
from tests.llm.support import EDGE_CASE_ROWS, prose, table, add_conflicting_columns

CORPUS = [(doc_id, f"the {prose(doc_id, 150)} and") for doc_id in range(300)]


@pytest.fixture(scope="module")
def lexicon(spark):
    """Build a lexicon of the terms that occur in 2 to 30 of the 300 documents."""
    return imatch.build_lexicon(
        table(spark, CORPUS), min_idf=math.log(9.9), max_idf=math.log(151)
    )


def sign(spark, lexicon, texts):
    return [
        fingerprint
        for _, fingerprint in sorted(
            imatch.compute_fingerprints(
                table(spark, enumerate(texts)), lexicon
            ).collect()
        )
    ]


def compute_similarities(spark, pairs):
    pairs = table(
        spark, [(n, *pair) for n, pair in enumerate(pairs)], "n int, a string, b string"
    )
    return [
        row[0]
        for row in pairs.sort("n")
        .select(imatch.fingerprint_similarity("a", "b"))
        .collect()
    ]


@pytest.mark.parametrize("held", [50, imatch._COUNTS_HELD])
def test_document_frequencies_are_exact_regardless_of_flush_threshold(spark, held):
    with mock.patch.object(imatch, "_COUNTS_HELD", held):
        doc_frequencies = imatch.compute_document_frequencies(
            table(spark, CORPUS)
        ).collect()
    expected = Counter(word for _, text in CORPUS for word in set(text.split()))
    assert sorted(row.n_docs for row in doc_frequencies) == sorted(expected.values())


def test_lexicon_contains_only_terms_in_idf_range(lexicon):
    expected = Counter(word for _, text in CORPUS for word in set(text.split()))
    assert sorted(row.n_docs for row in lexicon.collect()) == sorted(
        n for n in expected.values() if 2 <= n <= 30
    )


def test_fingerprint_ignores_order_case_duplicates_and_non_lexicon_terms(
    spark, lexicon
):
    text = CORPUS[0][1]
    variants = [
        text,
        text.upper(),
        " ".join(sorted(text.split())),
        f"{text}, {text}!",
        text[4:],
        f"{text} neverseen",
    ]
    assert len(set(sign(spark, lexicon, variants))) == 1


def test_adding_lexicon_term_changes_first_signature_and_at_most_one_per_size(
    spark, lexicon
):
    doc_frequencies = Counter(word for _, text in CORPUS for word in set(text.split()))
    added_term = next(
        word
        for word, n in doc_frequencies.items()
        if n == 9 and word not in CORPUS[0][1]
    )
    before, after = (
        fingerprint.split(".")
        for fingerprint in sign(
            spark, lexicon, [CORPUS[0][1], f"{CORPUS[0][1]} {added_term}"]
        )
    )
    changed_indices = [
        index
        for index, pair in enumerate(zip(before, after, strict=True))
        if pair[0] != pair[1]
    ]
    assert len(before) == 81 and changed_indices[0] == 0
    assert (
        len({(index - 1) // 16 for index in changed_indices})
        == len(changed_indices)
        >= 2
    )


def test_edited_texts_are_more_similar_than_unrelated_texts_at_any_length(
    spark, lexicon
):
    texts = []
    for length in (15, 150, 1500):
        text = prose(1000 + length, length)
        texts += [
            text,
            f"{text[: len(text) * 2 // 3]} {prose(2000, length // 3)}",
            prose(3000, length),
        ]
    fingerprints = sign(spark, lexicon, texts)
    edited_scores = compute_similarities(
        spark, zip(fingerprints[::3], fingerprints[1::3])
    )
    unrelated_scores = compute_similarities(
        spark, zip(fingerprints[::3], fingerprints[2::3])
    )
    assert all(
        edited > 2 * unrelated and edited > 0.05
        for edited, unrelated in zip(edited_scores, unrelated_scores)
    )


def test_similarity_ignores_signatures_empty_on_both_sides(spark):
    assert compute_similarities(
        spark, [("a.b..", "a.c.d."), ("..", ".."), ("a..", ".."), (None, "..")]
    ) == [1 / 3, 1, 0, None]


def test_fingerprints_edge_case_rows_and_long_text_without_truncation(spark, lexicon):
    filler = "the and " * 200_000
    rows = [*EDGE_CASE_ROWS, (1, filler + CORPUS[1][1]), (2, CORPUS[1][1])]
    docs_df = add_conflicting_columns(table(spark, rows), "fingerprint", "term")
    result_rows = imatch.compute_fingerprints(
        docs_df, lexicon, keep=["doc_id", "text", "fingerprint"]
    ).collect()
    fingerprint_by_text = {row.text: row.fingerprint for row in result_rows}
    assert Counter(row[:2] for row in result_rows) == Counter(rows)
    assert (
        fingerprint_by_text[None]
        == fingerprint_by_text[""]
        == fingerprint_by_text[" \t\r\n"]
        == "." * 80
    )
    assert fingerprint_by_text[rows[-1][1]] == fingerprint_by_text[rows[-2][1]]
    assert len(set(fingerprint_by_text.values())) == len(fingerprint_by_text) - 3


def test_handles_empty_input(spark):
    docs_df = table(spark, []).withColumn("n_docs", F.lit(1))
    assert (
        imatch.compute_fingerprints(docs_df, imatch.build_lexicon(docs_df)).collect()
        == []
    )
