"""SentencePiece encoding and decoding that matches the library's output, using vectorised BPE merge rounds.

The library is only used to load the model file on the driver. Tasks receive the fixed-size vocabulary, split
each chunk of texts into words, and apply the merges to all distinct words at once. No shuffle is required.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from chronomart.llm.arrays import lengths_to_offsets, ranges, slice_by_size
from chronomart.llm.merges import MergeTable
from chronomart.llm.texts import (
    CHUNK_BYTES,
    from_byte_buffer,
    to_byte_buffer,
    map_texts,
    named,
    exclude_columns,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "\u2581"
# Larger than the default chunk size, because a word is encoded once per chunk that contains it.
_ENCODE_CHUNK_BYTES = 2**21
# The surrogates that Python's `surrogateescape` handler substitutes for invalid UTF-8 bytes.
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceModel:
    """The vocabulary of a BPE model with byte fallback. Pieces are stored with spaces in place of U+2581."""

    def __init__(
        self,
        ids: dict[str, int],
        scores: np.ndarray,
        byte_ids: list[int],
        unknown: tuple[int, str],
    ):
        self._size = len(scores)
        self._merges = MergeTable(ids, scores)
        self._byte_ids = np.array(byte_ids, np.int32)
        self._unknown_id, unknown_text = unknown

        # An out-of-vocabulary (OOV) character becomes a symbol above the vocabulary's id range and never merges.
        char_ids = {
            ord(piece): piece_id for piece, piece_id in ids.items() if len(piece) == 1
        }
        self._character_ids = np.full(max(char_ids) + 2, -1, np.int32)
        self._character_ids[list(char_ids)] = list(char_ids.values())

        piece_texts = {piece_id: piece.encode() for piece, piece_id in ids.items()}
        leading_texts = {
            piece_id: text.removeprefix(b" ") for piece_id, text in piece_texts.items()
        }
        special_texts = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        special_texts[self._unknown_id] = unknown_text.encode()
        # Decoding table: the text of each id, then its start-of-sequence variant without the space added by encoding.
        texts = [
            lookup.get(piece_id, b"")
            for lookup in (piece_texts | special_texts, leading_texts | special_texts)
            for piece_id in range(self._size)
        ]
        self._texts = pa.array(texts, pa.large_binary())
        self._is_control = np.array([not text for text in texts[: self._size]])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, without BOS or EOS ids."""
        prefixed_texts = [
            f" {text}".replace(_SPACE_MARK, " ") if text else ""
            for text in texts.to_pylist()
        ]
        data, text_offsets = to_byte_buffer(pa.array(prefixed_texts, pa.large_string()))
        # No piece contains a space after a non-space character, so merges never cross these word boundaries.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids, offsets = self._encode_words(words.dictionary)
        word_indices = words.indices.to_numpy()
        lengths = np.diff(offsets)[word_indices]
        id_offsets = lengths_to_offsets(lengths)[
            np.searchsorted(word_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), ids[ranges(offsets[word_indices], lengths)]
        )

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = pc.fill_null(sequences.flatten(), self._unknown_id).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._unknown_id)
        offsets = lengths_to_offsets(sequences.value_lengths().to_numpy())

        is_control = self._is_control[ids]
        non_control_indices = np.append(np.flatnonzero(~is_control), len(ids))
        first_indices = non_control_indices[
            np.searchsorted(non_control_indices, offsets[:-1])
        ]
        ids[first_indices[first_indices < offsets[1:]]] += self._size

        # Split at control ids, because bytes on either side of one never form a single character.
        split_points = np.union1d(offsets, np.flatnonzero(is_control))
        data, piece_offsets = to_byte_buffer(self._texts.take(ids))
        segments = _decode_utf8(from_byte_buffer(data, piece_offsets[split_points]))
        return pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(split_points, offsets).astype(np.int32), segments
            ),
            "",
        )

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words, and each word's offset into them."""
        code_points = np.frombuffer(
            to_byte_buffer(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        symbols = self._character_ids.take(code_points, mode="clip")
        symbols = np.where(symbols < 0, code_points + self._size, symbols)
        symbols, lengths = self._merges.merge(
            symbols, pc.utf8_length(words.view(pa.large_string())).to_numpy()
        )

        is_oov = symbols >= self._size
        oov_code_points = (symbols[is_oov] - self._size).astype(np.int32)
        widths = np.ones(len(symbols), np.int64)
        widths[is_oov] += np.searchsorted(
            [0x80, 0x800, 0x10000], oov_code_points, "right"
        )
        fallback_bytes = np.frombuffer(
            oov_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids = np.repeat(symbols, widths)
        ids[np.repeat(is_oov, widths)] = self._byte_ids[fallback_bytes]
        return ids, lengths_to_offsets(widths)[lengths_to_offsets(lengths)]


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, by default `DEFAULT_MODEL` in the directory set by the TOKENIZER_DIR environment variable.

    It must be a BPE model with byte fallback that adds a leading space, applies no other normalisation, and
    has no pieces spanning multiple words. Other models raise `ValueError`.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = SentencePieceProcessor(model_file=path)
    all_ids = list(range(processor.get_piece_size()))
    is_special = np.any(
        [
            predicate(all_ids)
            for predicate in (
                processor.is_byte,
                processor.is_control,
                processor.is_unknown,
            )
        ],
        axis=0,
    )
    pieces = [
        piece.replace(_SPACE_MARK, " ") for piece in processor.id_to_piece(all_ids)
    ]
    ids = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces)
        if not is_special[piece_id]
    }
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    unknown = processor.unk_id(), processor.decode([processor.unk_id()])
    model = PieceModel(ids, np.array(processor.get_score(all_ids)), byte_ids, unknown)

    sample_text = "  Unquestionably \ufb01ne,\tＡ  tokenisations 12345 \U0010fffd "
    if (
        any(processor.is_unused(all_ids))
        or any(" " in piece.lstrip(" ") for piece in ids)
        or model.encode(pa.array([sample_text])).to_pylist()
        != [processor.encode(sample_text)]
    ):
        raise ValueError(
            f"{path} is not a BPE model with byte fallback and without normalisation"
        )
    return model


def encode(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and token `ids` of each row, including duplicates. Null and empty texts have no ids."""
    return map_texts(
        docs,
        lambda texts: [model.encode(texts)],
        "ids array<int>",
        keep,
        chunk_bytes=_ENCODE_CHUNK_BYTES,
    )


def decode(
    df: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns and the text `decoded` from its `ids`.

    A null list is treated as empty. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 bytes as U+FFFD.
    """
    keep = exclude_columns(keep, ["decoded"])
    input_df = df.select(
        *map(named, keep), F.coalesce(F.col("ids").cast("array<long>"), F.array())
    )
    input_df = input_df.toDF(*(f"carried_{index}" for index in range(len(keep))), "ids")

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch["ids"].value_lengths().to_numpy(), CHUNK_BYTES
            ):
                yield batch[chunk].append_column(
                    "decoded", model.decode(batch["ids"][chunk])
                ).drop_columns("ids")

    schema = StructType(input_df.schema.fields[:-1]).add("decoded", "string")
    return input_df.mapInArrow(decode_batches, schema).toDF(*keep, "decoded")


def round_trip(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Encode and decode in one pass. `decoded` equals the input text, except that each U+2581 becomes a space."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        return [ids, model.decode(ids)]

    return map_texts(
        docs,
        encode_and_decode,
        "ids array<int>, decoded string",
        keep,
        chunk_bytes=_ENCODE_CHUNK_BYTES,
    )


def _decode_utf8(segments: pa.Array) -> pa.Array:
    try:
        return segments.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (
            segment.decode(errors="surrogateescape") for segment in segments.to_pylist()
        )
        return pa.array(
            [_INVALID_BYTE_PATTERN.sub("\ufffd", text) for text in escaped], pa.string()
        )
