"""Deduplicate lines across documents, removing those that appear in an earlier document.

Lines are shuffled as 128-bit hashes. These are range-partitioned and sorted by document and position, so a
task reads each line's earliest document first and only tracks one line at a time. The result is a compressed
keep bitmap for each document, which can be stored and applied to the texts later.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chronomart.llm.texts import (
    ddl_to_arrow_schema,
    rows_to_record_batch,
    chunks,
    named,
    exclude_columns,
    text_hash,
    whole_text,
)
from chronomart.operators.joins import null_safe_join
from chronomart.sources.scratch import materialize

# Number of distinct lines each task caches while reading, at about 150 bytes per entry.
_LINES_REMEMBERED = 2**19

_DOCUMENT = ["doc_id", "text_hash", "n_lines"]
_LINE = "doc_id long, text_hash long, n_lines long, position int"
_HASHED_LINE = f"{_LINE}, line_hash binary"
_BITMAP = (
    "doc_id long, text_hash long, n_lines long, n_dropped long, keep_bitmap binary"
)


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_lines`, `n_dropped` and the per-line `keep_bitmap` for each document.

    Texts are split on line feeds; a null or empty text is one empty line. The deduplication key is the line
    with ASCII whitespace trimmed and A-Z lowercased. A key of at least `min_chars` code points is kept only
    in the smallest `doc_id` that contains it, where all its occurrences are retained.

    Rows with the same id are never deduplicated against each other, and null ids sort last. Rows with the
    same id and text share one bitmap. Use `unpack_bitmap` to decode it.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        whole_text().alias("text"),
    )
    hash_lines = partial(
        _hash_lines, min_chars=min_chars, schema=ddl_to_arrow_schema(_HASHED_LINE)
    )
    lines = materialize(texts.mapInArrow(hash_lines, _HASHED_LINE))
    duplicates = (
        lines.where("line_hash IS NOT NULL")
        .repartitionByRange("line_hash")
        .sortWithinPartitions("line_hash", F.asc_nulls_last("doc_id"), "position")
        .mapInArrow(_find_duplicate_lines, _LINE)
    )
    locally_resolved = lines.where("line_hash IS NULL").drop("line_hash")
    dropped = (
        locally_resolved.unionByName(duplicates)
        .groupBy(*_DOCUMENT)
        .agg(F.collect_set("position").alias("positions"))
    )
    return dropped.mapInArrow(_pack_bitmaps, _BITMAP)


def unpack_bitmap(bitmap: bytes, n_lines: int) -> np.ndarray:
    """Decode a bitmap (raw DEFLATE, most significant bit first) into one flag per line, true if the line is kept."""
    packed = np.frombuffer(zlib.decompress(bitmap, wbits=-zlib.MAX_WBITS), np.uint8)
    return np.unpackbits(packed, count=n_lines).view(bool)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return every row of `docs` with `text` filtered to the kept lines, adding `n_lines` and `n_dropped`.

    A document whose lines are all dropped is retained with an empty text. A document without a bitmap keeps
    its text and has null counts.
    """
    columns = exclude_columns(docs.columns, ["n_lines", "n_dropped"])
    passthrough_aliases = {
        name: f"carried_{index}"
        for index, name in enumerate(exclude_columns(columns, ["text"]))
    }
    texts = docs.select(
        *(named(name).alias(alias) for name, alias in passthrough_aliases.items()),
        F.col("doc_id").cast("long"),
        text_hash().alias("text_hash"),
        whole_text().alias("text"),
    )
    joined = null_safe_join(texts, bitmaps, ["doc_id", "text_hash"], "left").drop(
        "doc_id", "text_hash"
    )
    filtered = joined.mapInArrow(_filter_lines, joined.drop("keep_bitmap").schema)
    return filtered.select(
        *(F.col(passthrough_aliases.get(name, "text")).alias(name) for name in columns),
        "n_lines",
        "n_dropped",
    )


def deduplicate_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Remove cross-document duplicate lines by applying the bitmaps from `build_keep_bitmaps`."""
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars))


def _hash_lines(
    batches: Iterable[pa.RecordBatch], min_chars: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Emit one row with a null position per document, and one row per line of at least `min_chars` characters.

    A line this task has already seen under a smaller id is a duplicate regardless of other tasks, so it is emitted
    with a null hash. This limits skew: a line found in a third of the corpus sends only a few rows per task to the sort.
    """
    min_doc_id_by_hash: dict[bytes, float] = {}
    seen_docs: set[tuple] = set()
    for batch in batches:
        for chunk in chunks([batch.sort_by("doc_id")], "text"):
            if len(min_doc_id_by_hash) + len(seen_docs) > _LINES_REMEMBERED:
                min_doc_id_by_hash.clear()
                seen_docs.clear()
            rows = []
            doc_keys = zip(chunk["doc_id"].to_pylist(), chunk["text_hash"].to_pylist())
            for doc_key, text in zip(
                doc_keys, chunk["text"].cast(pa.large_binary()).to_pylist()
            ):
                if doc_key in seen_docs:
                    continue
                seen_docs.add(doc_key)
                lines = text.lower().split(b"\n")
                sort_id = math.inf if doc_key[0] is None else doc_key[0]
                rows.append((*doc_key, len(lines), None, None))
                for position, line_key in enumerate(map(bytes.strip, lines)):
                    if (
                        len(line_key) >= 4 * min_chars
                        or len(line_key.decode()) >= min_chars
                    ):
                        digest = xxh3_128_digest(line_key)
                        min_doc_id = min_doc_id_by_hash[digest] = min(
                            sort_id, min_doc_id_by_hash.get(digest, sort_id)
                        )
                        rows.append(
                            (
                                *doc_key,
                                len(lines),
                                position,
                                digest if min_doc_id == sort_id else None,
                            )
                        )
            yield rows_to_record_batch(rows, schema)


def _find_duplicate_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that are not in the first document for their hash. Input must be sorted by hash and `doc_id`."""
    current_hash = first_doc_id = None
    for batch in batches:
        is_duplicate = []
        for line_hash, doc_id in zip(
            batch["line_hash"].to_pylist(), batch["doc_id"].to_pylist()
        ):
            if line_hash != current_hash:
                current_hash, first_doc_id = line_hash, doc_id
            is_duplicate.append(doc_id != first_doc_id)
        yield batch.drop_columns("line_hash").filter(pa.array(is_duplicate, pa.bool_()))


def _pack_bitmaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bitmaps = []
        for n_lines, positions in zip(
            batch["n_lines"].to_pylist(), batch["positions"].to_pylist()
        ):
            keep_mask = np.ones(n_lines, bool)
            keep_mask[positions] = False
            bitmaps.append(zlib.compress(np.packbits(keep_mask), wbits=-zlib.MAX_WBITS))
        with_counts = batch.append_column(
            "n_dropped", batch["positions"].value_lengths().cast(pa.int64())
        )
        yield with_counts.drop_columns("positions").append_column(
            "keep_bitmap", pa.array(bitmaps, pa.binary())
        )


def _filter_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches, "text"):
        texts = chunk["text"].cast(pa.large_binary()).to_pylist()
        for row, (n_dropped, bitmap) in enumerate(
            zip(chunk["n_dropped"].to_pylist(), chunk["keep_bitmap"].to_pylist())
        ):
            if n_dropped:
                lines = texts[row].split(b"\n")
                texts[row] = b"\n".join(
                    compress(lines, unpack_bitmap(bitmap, len(lines)).tolist())
                )
        filtered_texts = pa.array(texts, chunk["text"].type)
        yield chunk.set_column(
            chunk.schema.get_field_index("text"), "text", filtered_texts
        ).drop_columns("keep_bitmap")
