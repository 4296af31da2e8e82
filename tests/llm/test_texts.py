"""Tests for chunking, column passthrough in Python tasks, and term hashing."""

from __future__ import annotations

import os
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from chronomart.llm.arrays import ranges, slice_by_size
from chronomart.llm.terms import distinct_terms
from chronomart.llm.texts import map_texts
from tests.llm.support import EDGE_CASE_ROWS, prose, table, add_conflicting_columns
from tests.support import to_multiset


def test_slices_cover_each_item_once_and_exceed_limit_only_for_single_items():
    slices = list(slice_by_size(np.array([3, 3, 9, 0, 1, 5, 1]), 6))
    assert [(chunk.start, chunk.stop) for chunk in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]


def test_ranges_are_concatenated():
    assert ranges(np.array([5, 9, 2]), np.array([2, 0, 3])).tolist() == [5, 6, 2, 3, 4]


def test_map_texts_passes_columns_through_and_replaces_conflicting_column(spark):
    docs = add_conflicting_columns(table(spark, EDGE_CASE_ROWS), "Size")
    result_df = map_texts(
        docs,
        lambda texts: [pc.utf8_length(texts)],
        "size int",
        docs.columns,
        chunk_bytes=100,
    )
    assert result_df.columns == [
        "doc_id",
        "text",
        "a.b`c",
        "carried_0",
        "read_0",
        "size",
    ]
    assert to_multiset(result_df.select("doc_id", "text", "size")) == to_multiset(
        (*row, len(row[1] or "")) for row in EDGE_CASE_ROWS
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    docs = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        map_texts(docs, lambda texts: [texts.to_pylist()], "seen string", [])
        .first()
        .seen
        == "a\ufffdb"
    )


def test_terms_match_regex_tokenization_regardless_of_position_in_chunk():
    texts = ["Été, ÉTÉ; été-x2 x2", "", "...", prose(1, 3000), "ab ba", prose(1, 3000)]
    terms = distinct_terms(pa.array(texts))
    for row_index, text in enumerate(texts):
        word_counts = Counter(re.findall(r"\w+", text.lower()))
        word_hashes = distinct_terms(pa.array(list(word_counts), pa.string())).hashes
        row_mask = terms.rows == row_index
        assert dict(zip(terms.hashes[row_mask], terms.counts[row_mask])) == dict(
            zip(word_hashes, word_counts.values())
        )
        assert len(set(word_hashes)) == len(word_counts)


def test_non_bmp_letters_are_tokenized_as_terms():
    adlam = "\U0001e900\U0001e901\U0001e902"
    han = "\U00020000\U00020001"
    bold = "\U0001d41a"
    texts = [
        f"{adlam}😀{adlam.lower()}",
        f"{han} {han[::-1]}",
        f"a{bold}b",
        "😀",
        adlam[:2],
    ]
    terms = distinct_terms(pa.array(texts))
    assert (terms.rows.tolist(), terms.counts.tolist()) == (
        [0, 1, 1, 2, 4],
        [2, 1, 1, 1, 1],
    )
    assert len(set(terms.hashes)) == 5
    assert (
        terms.hashes[-1] in distinct_terms(pa.array([adlam]), stem_lengths=[2]).hashes
    )


def test_pickled_task_functions_run_without_package_installed(tmp_path):
    script = "import pickle, sys, pyarrow; print(*pickle.load(sys.stdin.buffer)(pyarrow.array(['a b a'])).counts)"
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    command = [sys.executable, "-c", script]
    pickled_func = cloudpickle.dumps(distinct_terms)
    result = subprocess.run(
        command, input=pickled_func, cwd=tmp_path, env=environment, capture_output=True
    )
    assert sorted(result.stdout.split()) == [b"1", b"2"], result.stderr
