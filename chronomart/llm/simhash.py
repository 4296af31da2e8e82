"""Near-duplicate detection with SimHash (Charikar, 2002), linking fingerprints via anchor points from `covering`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chronomart.llm.arrays import lengths_to_segment_ids, ranges
from chronomart.llm.covering import BLOCK_BITS, find_spanning_edges
from chronomart.llm.texts import map_texts, named, exclude_columns, text_hash
from chronomart.operators.graphs import connected_components
from chronomart.operators.joins import profile_hot_keys, lookup_join
from chronomart.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_SHINGLES_PER_BATCH = 2**17
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def compute_simhashes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns and its SimHash `fingerprint` as a signed 64-bit integer.

    Text is split on ASCII whitespace, with A-Z lowercased. Each shingle of `shingle_words` words (or all words
    of a shorter text) is joined with spaces and hashed with XXH64. A bit is set if it is set in more than half
    of the hashes, counting duplicates, so ties resolve to 0. Null, empty and blank texts have fingerprint zero.
    """
    return map_texts(
        docs,
        partial(_simhash_texts, shingle_words=shingle_words),
        "fingerprint long",
        keep,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_bits: Sequence[int] = BLOCK_BITS,
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each row.

    Fingerprints, including zero, are linked if their Hamming distance is at most `max_distance`. `component_id`
    is the smallest id in the connected component, and is null only if all its ids are null. `is_first` marks
    the row with that id, breaking ties by lowest `text_hash`, along with any exact duplicates of that row.

    Fingerprints are deduplicated before comparison, so identical documents add no comparison cost.
    """
    hashed_docs = docs.select("doc_id", "text", text_hash().alias("text_hash"))
    fingerprints = materialize(
        compute_simhashes(hashed_docs, shingle_words, ["doc_id", "text_hash"])
    )
    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "text_hash")
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )

    components = connected_components(
        find_spanning_edges(distinct_fingerprints, max_distance, block_bits)
    )
    members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    linked = lookup_join(
        members.drop("first"),
        representatives,
        ["component"],
        "inner",
        *profile_hot_keys(members, ["component"]),
    )
    groups = distinct_fingerprints.join(linked, "fingerprint", "left").selectExpr(
        "fingerprint", "coalesce(leader, first) AS leader"
    )
    return lookup_join(
        fingerprints,
        groups,
        ["fingerprint"],
        "inner",
        *profile_hot_keys(fingerprints, ["fingerprint"]),
    ).select(
        *fingerprints.columns,
        F.col("leader.doc_id").alias("component_id"),
        (sort_key == F.col("leader")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the first row of each group from `find_near_duplicate_groups`, unchanged.

    Among rows with the same id and text, keep the one whose other columns sort first when cast to a string.
    """
    join_key = F.struct("doc_id", "text_hash").alias("identity")
    first_keys = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .where("is_first")
        .select(join_key)
        .distinct()
    )
    tiebreaker = F.struct(*map(named, exclude_columns(docs.columns, ["text"]))).cast(
        "string"
    )
    rows = docs.select(
        "doc_id",
        text_hash().alias("text_hash"),
        tiebreaker.alias("rest"),
        F.struct("*").alias("row"),
    )
    # Match the key types exactly, including field nullability, so the window and the join share one shuffle.
    return (
        rows.select(
            join_key.cast(first_keys.schema["identity"].dataType).alias("identity"),
            "rest",
            "row",
        )
        .withColumn(
            "copy", F.row_number().over(Window.partitionBy("identity").orderBy("rest"))
        )
        .where("copy = 1")
        .join(first_keys, "identity")
        .select("row.*")
    )


def _simhash_texts(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    # Follow every word with exactly one space, so each shingle is a slice of a single buffer.
    normalised = [
        b" ".join([*text.lower().split(), b""])
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    n_words = np.array([text.count(b" ") for text in normalised])
    buffer = b"".join(normalised)
    word_offsets = np.append(
        0, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1
    )

    widths = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - widths + 1, 0)
    row_ids = lengths_to_segment_ids(n_shingles)
    first_words = ranges(np.cumsum(n_words) - n_words, n_shingles)
    starts = word_offsets[first_words]
    ends = word_offsets[first_words + widths[row_ids]] - 1

    bit_counts = np.zeros((len(texts), 8, 8), np.int64)
    for batch_start in range(0, len(row_ids), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        # Building a histogram of byte values and converting it to bit counts takes 8 steps per hash instead of 64.
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            histogram = np.bincount(
                row_ids[batch] * 256 + byte_values, minlength=len(texts) * 256
            )
            bit_counts[:, byte_index] += histogram.reshape(-1, 256) @ _BYTE_TO_BITS
    is_set = 2 * bit_counts.reshape(-1, 64) > n_shingles[:, None]
    return [np.packbits(is_set, axis=1, bitorder="little").view("<i8").ravel()]
