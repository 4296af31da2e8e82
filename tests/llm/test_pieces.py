"""Tests that encoding and decoding match the SentencePiece library."""

from __future__ import annotations

import base64
import os
import random
from unittest import mock

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from chronomart.llm import merges, pieces
from tests.llm.support import EDGE_CASE_ROWS, prose, table, add_conflicting_columns
from tests.support import get_physical_plan

FRAGMENTS = [
    *"aab  \n\t▁é漢😀\x00\U0010ffff=-.1",
    "the",
    "ing",
    "tion",
    "<s>",
    "<0x41>",
    "    ",
    "Привет",
    "ａ",
]


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


@pytest.mark.parametrize("longest_in_rounds", [0, merges.LONGEST_WORD_IN_ROUNDS])
def test_round_based_and_heap_merging_match_sentencepiece_on_random_texts(
    model, library, longest_in_rounds
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(2000)]
    texts += [library.decode(rng.choices(range(259, 32000), k=8)) for _ in range(2000)]
    texts += [
        char * length + suffix
        for char in " a=-."
        for length in range(70)
        for suffix in ("", "x")
    ]
    with mock.patch.object(merges, "LONGEST_WORD_IN_ROUNDS", longest_in_rounds):
        assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_encode_matches_sentencepiece_on_very_long_words(model, library):
    texts = [
        "a" * 30_000,
        " " * 30_001 + "x",
        prose(2, 5000).replace(" ", ""),
        "漢字" * 10_000,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_text_without_spaces_is_split_and_merged_without_heap_fallback(model, library):
    rng = random.Random(3)
    chinese_text = "".join(chr(rng.randrange(0x4E00, 0x5800)) for _ in range(5000))
    texts = [
        chinese_text,
        base64.b64encode(rng.randbytes(5000)).decode(),
        rng.randbytes(5000).hex(),
    ]
    with mock.patch.object(
        merges.MergeTable, "_merge_from_heap", side_effect=AssertionError
    ):
        assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


@pytest.mark.parametrize("texts", [[], [""], ["", ""]])
def test_handles_empty_batches_and_empty_strings(model, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert (
        ids.to_pylist() == [[] for _ in texts]
        and model.decode(ids).to_pylist() == texts
    )


def test_decode_matches_sentencepiece_with_control_ids_and_invalid_utf8(model, library):
    rng = random.Random(2)
    id_pool = [
        0,
        1,
        2,
        35,
        259,
        264,
        28705,
        300,
        *(3 + byte for byte in "é▁😀".encode()),
        3 + 0xED,
        3 + 0xA0,
        3 + 0xC0,
    ]
    sequences = [rng.choices(id_pool, k=rng.randrange(8)) for _ in range(5000)]
    assert model.decode(pa.array(sequences)).to_pylist() == [
        library.decode(ids) for ids in sequences
    ]


def test_round_trip_preserves_edge_case_rows_and_very_long_text(spark, model, library):
    rows = [*EDGE_CASE_ROWS, (1, prose(3, 500_000))]
    docs_df = add_conflicting_columns(table(spark, rows), "ids", "decoded")
    keep_columns = ["doc_id", "text", "ids", "decoded"]
    two_step_df = pieces.decode(
        pieces.encode(docs_df, model, keep_columns), model, keep_columns
    )
    for result_df in (pieces.round_trip(docs_df, model, keep_columns), two_step_df):
        result_rows = result_df.toArrow().to_pylist()
        assert len(result_rows) == len(rows)
        assert all(
            row["ids"] == library.encode(row["text"] or "") for row in result_rows
        )
        assert all(row["decoded"] == (row["text"] or "") for row in result_rows)
        assert "Exchange" not in get_physical_plan(result_df)


def test_decode_handles_nulls_and_out_of_vocabulary_ids(spark, model):
    ids_df = table(
        spark,
        [(1, None), (2, [264, None]), (3, [-1, 32000])],
        "doc_id long, ids array<int>",
    )
    assert dict(pieces.decode(ids_df, model).collect()) == {
        1: "",
        2: "a ⁇ ",
        3: " ⁇  ⁇ ",
    }


def test_handles_empty_input(spark, model):
    assert pieces.decode(pieces.encode(table(spark, []), model), model).collect() == []


def test_load_model_raises_when_encoding_differs_from_sentencepiece():
    with mock.patch.object(
        SentencePieceProcessor, "encode", return_value=[0]
    ), pytest.raises(ValueError):
        pieces.load_model()
