"""I-Match fingerprints with randomised lexicons (Chowdhury et al., 2002; Kołcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) is within a range: frequent terms are
uninformative, and very rare ones are typos and serial numbers. A signature is the hash of a text's sorted,
distinct lexicon terms. Changing a single term changes the signature, so additional signatures use random
subsets of the lexicon, and an edit only affects those whose subset contains an edited term. The subsets come
in several sizes because long texts receive more edits than short ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronomart.llm.arrays import splitmix64, lengths_to_offsets, ranges, runs
from chronomart.llm.terms import DocumentTerms, distinct_terms
from chronomart.llm.texts import chunks, from_byte_buffer, map_texts, whole_text

# The lexicon is broadcast as a Bloom filter of this many 64-bit words, 8 MB regardless of corpus size. With a
# million terms, the false positive rate is about 0.02%, and the false positives are the same for every text.
FILTER_WORDS = 2**20
# Offsets into a term's hash from which its three Bloom filter bit positions are read.
_FILTER_SHIFTS = (30, 36, 42)

# A task aggregates its buffered terms at this size, and flushes the counts at this many distinct terms.
_COUNTS_HELD = 2**21


@dataclass(frozen=True)
class SubsetConfig:
    """Random lexicon subsets: for each `n` in `one_in`, up to `per_size` disjoint subsets, each 1/n of the lexicon.

    A text with fewer than `min_terms` lexicon terms falls back to using all its terms, so that unrelated
    short texts do not collide on the empty signature.
    """

    one_in: tuple[int, ...] = (1, 16, 64, 256, 1024, 4096)
    per_size: int = 16
    min_terms: int = 5
    seed: int = 0


def compute_document_frequencies(docs: DataFrame) -> DataFrame:
    """Return the exact number of rows, `n_docs`, containing each `term` hash. Pre-aggregates before the shuffle."""
    counts = docs.select(whole_text().alias("text")).mapInArrow(
        _count_terms, "term long, n_docs long"
    )
    return counts.groupBy("term").agg(F.sum("n_docs").alias("n_docs"))


def build_lexicon(
    docs: DataFrame, min_idf: float = math.log(10), max_idf: float = math.log(100_000)
) -> DataFrame:
    """Return the `term` hashes whose `idf`, ln(rows / rows with the term), is within the range. All rows count.

    Regardless of row count, the lexicon size is at most exp(`max_idf`) times the mean distinct terms per text.
    """
    idf = F.log(F.lit(docs.count()) / F.col("n_docs"))
    return (
        compute_document_frequencies(docs)
        .withColumn("idf", idf)
        .where(F.col("idf").between(min_idf, max_idf))
    )


def compute_fingerprints(
    docs: DataFrame,
    lexicon: DataFrame,
    subsets: SubsetConfig = SubsetConfig(),
    columns: Mapping[str, str] | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep` columns and the `fingerprint` of its text.

    A fingerprint is a dot-separated list with one signature per subset: eight hex digits, or an empty string
    if the text has no term in the subset. It depends only on the text, so identical texts and duplicate rows
    get the same fingerprint, and ids may be null. Texts that are null, empty or have no terms get only empty
    signatures. `columns` optionally maps multiple text columns to their fingerprint column names.
    """
    columns = columns or {"text": "fingerprint"}
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(lexicon)
    )

    def fingerprint_batch(*text_columns: pa.Array) -> list[pa.Array]:
        return [
            _format_signatures(
                _compute_signatures(
                    distinct_terms(texts), len(texts), bloom_filter.value, subsets
                )
            )
            for texts in text_columns
        ]

    return map_texts(
        docs,
        fingerprint_batch,
        ", ".join(f"`{name}` string" for name in columns.values()),
        keep,
        list(columns),
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching signatures among those non-empty on either side, or 1 if all are empty."""
    matches = F.zip_with(
        F.split(left, r"\."),
        F.split(right, r"\."),
        lambda a, b: F.when((a != "") | (b != ""), a == b),
    )
    return F.aggregate(
        F.array_compact(matches),
        F.struct(F.lit(0).alias("same"), F.lit(0).alias("all")),
        lambda acc, is_match: F.struct(
            (acc["same"] + is_match.cast("int")).alias("same"),
            (acc["all"] + 1).alias("all"),
        ),
        lambda acc: F.coalesce(F.try_divide(acc["same"], acc["all"]), F.lit(1.0)),
    )


def _count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    terms = np.empty(0, np.int64)
    counts = np.empty(0, np.int64)
    for term_hashes in _iter_document_terms(batches):
        new_terms, new_counts = np.unique(term_hashes, return_counts=True)
        terms, inverse = np.unique(
            np.concatenate([terms, new_terms]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, new_counts])).astype(
            np.int64
        )
        if len(terms) >= _COUNTS_HELD:
            yield pa.record_batch({"term": terms, "n_docs": counts})
            terms, counts = terms[:0], counts[:0]
    yield pa.record_batch({"term": terms, "n_docs": counts})


def _iter_document_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the distinct term hashes of each text, batched into arrays of about `_COUNTS_HELD` elements."""
    buffer: list[np.ndarray] = []
    for chunk in chunks(batches, "text"):
        buffer.append(distinct_terms(chunk["text"]).hashes.view(np.int64))
        if sum(map(len, buffer)) >= _COUNTS_HELD:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _build_bloom_filter(lexicon: DataFrame) -> np.ndarray:
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(term, {shift}) & 63))"
        for shift in _FILTER_SHIFTS
    )
    nonzero_words = (
        lexicon.groupBy(F.expr(f"term % {FILTER_WORDS} AS word"))
        .agg(F.expr(f"bit_or({mask_expr}) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _in_lexicon(hashes: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    hashes = hashes.view(np.int64)
    word = bloom_filter[hashes & (FILTER_WORDS - 1)]
    found = 1
    for shift in _FILTER_SHIFTS:
        found = found & (word >> (hashes >> shift & 63))
    return found.astype(bool)


def _compute_signatures(
    terms: DocumentTerms, n_texts: int, bloom_filter: np.ndarray, subsets: SubsetConfig
) -> np.ndarray:
    """Return a signature matrix with one row per text and one column per subset. Zero means no terms in the subset."""
    is_lexicon_term = _in_lexicon(terms.hashes, bloom_filter)
    has_too_few_terms = (
        np.bincount(terms.rows[is_lexicon_term], minlength=n_texts) < subsets.min_terms
    )
    is_used = is_lexicon_term | has_too_few_terms[terms.rows]
    rows = terms.rows[is_used]
    hashes = terms.hashes[is_used]

    blocks = []
    salts = splitmix64(
        np.arange(1, len(subsets.one_in) + 1, dtype=np.uint64)
        + (subsets.seed << 32) % 2**64
    )
    for one_in, salt in zip(subsets.one_in, salts):
        n_subsets = min(one_in, subsets.per_size)
        subset_ids = ((splitmix64(hashes ^ salt) >> 32) * one_in >> 32).view(np.int64)
        sampled = np.flatnonzero(subset_ids < n_subsets)
        # A stable sort preserves the sorted term order within each subset and text.
        sampled = sampled[
            np.argsort(
                subset_ids[sampled].astype(np.min_scalar_type(n_subsets)), kind="stable"
            )
        ]
        flat_indices = rows[sampled] * n_subsets + subset_ids[sampled]
        starts, lengths = runs(flat_indices)
        positional_hashes = splitmix64(
            hashes[sampled] + ranges(1, lengths).view(np.uint64) * salt
        )
        block = np.zeros(n_texts * n_subsets, np.uint32)
        block[flat_indices[starts]] = np.maximum(
            np.add.reduceat(positional_hashes, starts) >> 32, 1
        )
        blocks.append(block.reshape(n_texts, n_subsets))
    return np.hstack(blocks)


def _format_signatures(signatures: np.ndarray) -> pa.Array:
    hex_bytes = f"{signatures.astype('>u4').tobytes().hex('.', 4)}.".encode()
    keep_mask = np.ones((*signatures.shape, 9), bool)
    keep_mask[signatures == 0, :8] = False
    keep_mask[:, -1, 8] = False
    output_bytes = np.frombuffer(hex_bytes, np.uint8)[keep_mask.ravel()]
    return from_byte_buffer(
        output_bytes, lengths_to_offsets(keep_mask.sum(axis=(1, 2)))
    ).cast(pa.string())
