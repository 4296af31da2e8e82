"""Extract the main text of web pages using a suffix array over the pages of each host.

Each page is tokenized into words and block-level tags. The token streams of a host are concatenated, and their
suffix array finds long substrings shared by distinct pages, which make up the site template. Blocks covered by
those substrings are removed. Of the remaining runs of unique text, those in or next to the main element are kept.

Repetition cannot detect boilerplate that varies between pages, such as ads and comments, or any boilerplate on a
single-page host. Page chrome (link lists and elements the markup identifies as non-content) is therefore removed too.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from chronomart.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    runs,
)
from chronomart.llm.markup import Block, Element, parse_blocks
from chronomart.llm.packing import (
    compress_in_blocks,
    pack,
    pack_sorted,
    unpack,
    unpack_sorted,
)
from chronomart.llm.suffixes import (
    max_over_covering_substrings,
    count_substring_streams,
)
from chronomart.llm.texts import (
    ddl_to_arrow_schema,
    rows_to_record_batch,
    chunks,
    from_byte_buffer,
    to_byte_buffer,
    whole_text,
)
from chronomart.operators.joins import null_safe_join
from chronomart.sources.scratch import materialize

_SHARD_KEYS = ["host", "shard"]
_BUCKET_KEYS = ["host", "bucket"]
_SIZE_COLUMNS = ["own_chars", "main_chars"]
# Messages exchanged between shards and buckets. A bucket is a hash range. The binary columns are packed arrays ordered
# like the shard's sorted distinct substring hashes in that range. Replies refer to those hashes by index in `places`.
_MESSAGE_SCHEMA = "host string, shard long, bucket long"
_HASH_PREFIXES_SCHEMA = (
    f"{_MESSAGE_SCHEMA}, tail_bits long, heads binary, counts binary"
)
_MATCHES_SCHEMA = f"{_MESSAGE_SCHEMA}, places binary"
_HASH_SUFFIXES_SCHEMA = f"{_MESSAGE_SCHEMA}, tails binary"
_TOTALS_SCHEMA = f"{_MESSAGE_SCHEMA}, places binary, counts binary"
# Sentinel for the empty substring. Every page contains it, so its count is the page count. It sorts first.
_EMPTY_SUBSTRING_HASH = np.uint64(0)
# Elements that can contain several blocks but are still only part of an article.
_CONTENT_PART_TAGS = set("blockquote dd dl figure li ol p pre ul".split())


@dataclass(frozen=True)
class ExtractionConfig:
    """Thresholds for repeated content, and shard size limits.

    A block is repeated on n pages if three quarters of its words are covered by substrings of at least
    `min_tokens` tokens shared by n distinct pages. A block repeated on two pages is boilerplate. Because articles
    quote and copy each other, prose in the main element has a higher threshold: it must be repeated on a
    `template_share` fraction of the pages, and on at least `template_pages` pages.

    Large hosts are hash-partitioned into shards of at most roughly `shard_pages` pages and `shard_bytes` of HTML,
    each with its own suffix array. Counts are aggregated per host, counting each distinct page once, before any
    block is classified, so shard size does not affect the results.
    """

    min_tokens: int = 6
    template_share: float = 0.8
    template_pages: int = 5
    shard_pages: int = 128
    shard_bytes: int = 2**24


def extract_main_text(
    pages: DataFrame, settings: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` extracted from `html` for each row, with one block per line.

    `n_blocks` is the page's block count, `n_repeated` the number removed as repeated on the host, and `n_kept`
    the number in the text. The text is empty if the HTML is null, empty or only page chrome. A page whose URL is
    null or has no host is processed on its own. Duplicate pages count once, but every input row gets an output
    row. IDs may be null, and other columns are ignored.
    """
    pages_df = pages.select(
        "page_id",
        "url",
        _extract_host().alias("host"),
        whole_text("html").alias("html"),
    )
    html_bytes = F.sum(F.octet_length("html"))
    host_stats_df = pages_df.groupBy("host").agg(
        F.ceil(
            F.greatest(
                F.count("*") / settings.shard_pages, html_bytes / settings.shard_bytes
            )
        ).alias("shards"),
        F.ceil((html_bytes + 1) / settings.shard_bytes).alias("buckets"),
        # This leaves four to eight possible hash prefixes per byte of HTML, so prefix collisions are uncommon.
        (62 - F.ceil(F.log2(html_bytes + 1))).alias("tail_bits"),
    )
    large_hosts_df = materialize(host_stats_df.where("shards > 1 AND host != ''"))

    row_hash = F.xxhash64("page_id", "url", "html")
    shard_id = F.when(F.col("host") == "", row_hash).otherwise(
        F.pmod(row_hash, F.coalesce("shards", F.lit(1)))
    )
    sharded_df = null_safe_join(pages_df, large_hosts_df, ["host"], "left")
    # Single-shard hosts need no cross-shard aggregation, so they get no buckets.
    sharded_df = (
        sharded_df.withColumn("shard", shard_id)
        .fillna(0, ["buckets", "tail_bits"])
        .drop("shards")
    )
    # Parse before the shuffle, since most of a page's bytes are markup and scripts.
    parsed_df = sharded_df.mapInArrow(
        _parse_pages,
        f"{sharded_df.drop('html').schema.toDDL()}, copies long, page binary",
    )

    def extract_shard(table: pa.Table, totals: pa.Table) -> pa.Table:
        shard = _Shard(table, totals, settings)
        sizes = (
            [pc.max(totals[name]).as_py() for name in _SIZE_COLUMNS]
            if _get_bucket_count(table)
            else shard.main_sizes()
        )
        results = shard.main_texts(*sizes)
        passthrough = table.select(["page_id", "url", "copies"])
        return pa.table(
            [*passthrough.columns, *results.columns],
            [*passthrough.column_names, *results.column_names],
        )

    id_columns_ddl = pages_df.select("page_id", "url").schema.toDDL()
    # Every step reuses the same shuffle output, so pages are parsed and shuffled only once.
    counts_df = _count_host_substrings(parsed_df, settings)
    totals_df = counts_df.unionByName(
        _aggregate_host_sizes(parsed_df, counts_df, settings), allowMissingColumns=True
    )
    cogrouped = parsed_df.groupBy(*_SHARD_KEYS).cogroup(totals_df.groupBy(*_SHARD_KEYS))
    extracted_df = cogrouped.applyInArrow(
        extract_shard,
        f"{id_columns_ddl}, copies long, text string, n_blocks long, n_repeated long, n_kept long",
    )
    return extracted_df.withColumn(
        "copies", F.expr("explode(sequence(1, copies))")
    ).drop("copies")


def _assign_pages_to_shards(parsed_df: DataFrame) -> DataFrame:
    """Return the `content` hash of each distinct page of a multi-shard host, and the shard assigned to count it.

    Duplicates stay in their original shards, since all copies of a very common page would not fit in one task.
    """
    schema = "host string, shard long, content binary"
    arrow_schema = ddl_to_arrow_schema(schema)

    def get_content_hashes(table: pa.Table) -> pa.Table:
        hashes = (
            {content_hash for content_hash, _ in _decompress_pages(table)}
            if _get_bucket_count(table)
            else ()
        )
        return pa.table(
            rows_to_record_batch(
                [(*_get_shard_key(table), content_hash) for content_hash in hashes],
                arrow_schema,
            )
        )

    hashes_df = parsed_df.groupBy(*_SHARD_KEYS).applyInArrow(get_content_hashes, schema)
    return (
        hashes_df.groupBy("host", "content")
        .agg(F.min("shard").alias("shard"))
        .select(*_SHARD_KEYS, "content")
    )


def _count_host_substrings(
    parsed_df: DataFrame, settings: ExtractionConfig
) -> DataFrame:
    """Return host-wide counts of the repeated substrings in each shard of a multi-shard host, as `_TOTALS_SCHEMA`.

    Shards emit distinct substrings rather than occurrences, so even template text has about one entry per shard.
    Most substrings occur in only one shard, which a hash prefix (`heads`) is enough to establish. The remaining
    bits (`tails`) are sent only for matching prefixes (Sanders, Schlag and Müller, 2013). Totals use full hashes.
    """
    prefix_schema = ddl_to_arrow_schema(_HASH_PREFIXES_SCHEMA)
    suffix_schema = ddl_to_arrow_schema(_HASH_SUFFIXES_SCHEMA)

    def emit_prefixes(table: pa.Table, assignments: pa.Table) -> pa.Table:
        if not _get_bucket_count(table):
            return prefix_schema.empty_table()
        pages = dict(_decompress_pages(table))
        assigned = set(assignments["content"].to_pylist())
        # Pages assigned to another shard do not contribute to the counts, but still need the totals.
        streams = _TokenStreams(
            [
                pages[content_hash]
                for content_hash in (*assigned, *pages.keys() - assigned)
            ],
            settings.min_tokens,
        )
        (hashes, counts), shard_key, suffix_bits = (
            streams.tally(len(assigned)),
            _get_shard_key(table),
            _get_tail_bits(table),
        )
        messages = [
            (
                *shard_key,
                bucket,
                suffix_bits,
                pack_sorted(hashes[bucket_slice] >> suffix_bits),
                pack(counts[bucket_slice]),
            )
            for bucket, bucket_slice in _split_by_bucket(
                hashes, _get_bucket_count(table)
            )
        ]
        return pa.table(rows_to_record_batch(messages, prefix_schema))

    def match_prefixes(messages: pa.Table) -> pa.Table:
        prefixes, split_points = _concat_hash_prefixes(messages)
        return _build_replies(messages, split_points, _is_duplicate_prefix(prefixes))

    def emit_suffixes(table: pa.Table, matches: pa.Table) -> pa.Table:
        if not _get_bucket_count(table):
            return suffix_schema.empty_table()
        _, hashes = _TokenStreams(
            [*dict(_decompress_pages(table)).values()], settings.min_tokens
        ).substrings()
        shard_key = _get_shard_key(table)
        suffix_mask = 2 ** _get_tail_bits(table) - 1
        messages = [
            (*shard_key, bucket, pack(requested & suffix_mask))
            for bucket, requested in _select_requested_hashes(
                matches, hashes, _get_bucket_count(table)
            )
        ]
        return pa.table(rows_to_record_batch(messages, suffix_schema))

    def sum_counts(prefix_messages: pa.Table, suffix_messages: pa.Table) -> pa.Table:
        prefix_messages = prefix_messages.sort_by("shard")
        (prefixes, split_points), counts = _concat_hash_prefixes(
            prefix_messages
        ), _joined(prefix_messages, "counts", "shard")
        is_matched = _is_duplicate_prefix(prefixes)
        full_hashes = prefixes[is_matched] << _get_tail_bits(prefix_messages) | _joined(
            suffix_messages, "tails", "shard"
        )
        hash_ids = pa.array(full_hashes).dictionary_encode().indices.to_numpy()
        counts[is_matched] = np.bincount(hash_ids, counts[is_matched])[hash_ids]
        totals = pa.array(
            [
                pack(shard_counts[shard_counts > 1])
                for shard_counts in np.split(counts, split_points)
            ]
        )
        return _build_replies(prefix_messages, split_points, counts > 1).append_column(
            "counts", totals
        )

    prefixes_df = (
        parsed_df.groupBy(*_SHARD_KEYS)
        .cogroup(_assign_pages_to_shards(parsed_df).groupBy(*_SHARD_KEYS))
        .applyInArrow(emit_prefixes, _HASH_PREFIXES_SCHEMA)
    )
    matches_df = prefixes_df.groupBy(*_BUCKET_KEYS).applyInArrow(
        match_prefixes, _MATCHES_SCHEMA
    )
    suffixes_df = (
        parsed_df.groupBy(*_SHARD_KEYS)
        .cogroup(matches_df.groupBy(*_SHARD_KEYS))
        .applyInArrow(emit_suffixes, _HASH_SUFFIXES_SCHEMA)
    )
    return (
        prefixes_df.groupBy(*_BUCKET_KEYS)
        .cogroup(suffixes_df.groupBy(*_BUCKET_KEYS))
        .applyInArrow(sum_counts, _TOTALS_SCHEMA)
    )


def _aggregate_host_sizes(
    parsed_df: DataFrame, counts_df: DataFrame, settings: ExtractionConfig
) -> DataFrame:
    """Return `_Shard.main_sizes` summed over the host's distinct pages, for each shard of a multi-shard host."""
    schema = "host string, shard long, own_chars long, main_chars long"
    arrow_schema = ddl_to_arrow_schema(schema)

    def compute_shard_sizes(table: pa.Table, metadata: pa.Table) -> pa.Table:
        if not _get_bucket_count(table):
            return arrow_schema.empty_table()
        sizes = _Shard(table, metadata, settings).main_sizes(
            set(metadata["content"].drop_null().to_pylist())
        )
        return pa.table(
            rows_to_record_batch([(*_get_shard_key(table), *sizes)], arrow_schema)
        )

    metadata_df = counts_df.unionByName(
        _assign_pages_to_shards(parsed_df), allowMissingColumns=True
    )
    sizes_df = (
        parsed_df.groupBy(*_SHARD_KEYS)
        .cogroup(metadata_df.groupBy(*_SHARD_KEYS))
        .applyInArrow(compute_shard_sizes, schema)
    )
    return sizes_df.withColumns(
        {name: F.sum(name).over(Window.partitionBy("host")) for name in _SIZE_COLUMNS}
    )


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the sorted, deduplicated substring hashes, including `_EMPTY_SUBSTRING_HASH`."""
    sorted_hashes = np.sort(np.append(hashes, _EMPTY_SUBSTRING_HASH))
    return sorted_hashes[runs(sorted_hashes)[0]]


def _split_by_bucket(
    sorted_hashes: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, slice]]:
    """Range-partition sorted hashes into equal-width buckets, yielding the ID and slice of each non-empty one."""
    bucket_ids = (sorted_hashes >> 32) * n_buckets >> 32
    for start, length in zip(*runs(bucket_ids)):
        yield int(bucket_ids[start]), slice(start, start + length)


def _concat_hash_prefixes(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated prefixes of `_HASH_PREFIXES_SCHEMA` rows, and the split points between rows."""
    prefixes = [*map(unpack_sorted, messages["heads"].to_pylist())]
    return np.concatenate(prefixes), lengths_to_offsets([*map(len, prefixes)])[1:-1]


def _is_duplicate_prefix(prefixes: np.ndarray) -> np.ndarray:
    sorted_prefixes = np.sort(prefixes)
    duplicates = sorted_prefixes[1:][sorted_prefixes[1:] == sorted_prefixes[:-1]]
    return pc.is_in(prefixes, pa.array(duplicates)).to_numpy(zero_copy_only=False)


def _build_replies(
    messages: pa.Table, split_points: np.ndarray, is_selected: np.ndarray
) -> pa.Table:
    """Build one reply per message, with the indices of its selected substrings in `places`."""
    packed_indices = pa.array(
        [
            pack_sorted(np.flatnonzero(mask))
            for mask in np.split(is_selected, split_points)
        ]
    )
    return messages.select([*_SHARD_KEYS, "bucket"]).append_column(
        "places", packed_indices
    )


def _select_requested_hashes(
    replies: pa.Table, hashes: np.ndarray, n_buckets: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each bucket in order, with the subset of the shard's `hashes` that its reply refers to."""
    distinct_hashes = _unique_hashes(hashes)
    indices_by_bucket = dict(
        zip(replies["bucket"].to_pylist(), replies["places"].to_pylist())
    )
    for bucket, bucket_slice in _split_by_bucket(distinct_hashes, n_buckets):
        yield bucket, distinct_hashes[bucket_slice][
            unpack_sorted(indices_by_bucket[bucket])
        ]


def _joined(messages: pa.Table, column: str, sort_column: str) -> np.ndarray:
    """Unpack and concatenate the non-null arrays in `column`, with rows ordered by `sort_column`."""
    return np.concatenate(
        [*map(unpack, messages.sort_by(sort_column)[column].drop_null().to_pylist())]
    )


def _get_shard_key(shard: pa.Table) -> tuple:
    return tuple(shard[name][0].as_py() for name in _SHARD_KEYS)


def _get_bucket_count(shard: pa.Table) -> int:
    return shard["buckets"][0].as_py()


def _get_tail_bits(rows: pa.Table) -> int:
    return rows["tail_bits"][0].as_py()


def _extract_host() -> Column:
    host = F.regexp_extract(
        "url",
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)",
        1,
    )
    return F.coalesce(F.regexp_replace(F.lower(host), r"^www\.", ""), F.lit(""))


def _parse_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace HTML with compressed elements and blocks, collapsing duplicate rows in a chunk into a `copies` count."""
    compressor = zstandard.ZstdCompressor(level=6)
    for chunk in chunks(batches, "html", limit=2**23):
        rows = (
            pa.table(chunk)
            .group_by(chunk.schema.names, use_threads=False)
            .aggregate([([], "count_all")])
        )
        compressed = pa.array(
            [
                compress_in_blocks(compressor, _serialize_page(html))
                for html in rows["html"].to_pylist()
            ],
            pa.binary(),
        )
        rows = (
            rows.drop_columns("html")
            .rename_columns({"count_all": "copies"})
            .append_column("page", compressed)
        )
        yield from rows.to_batches()


def _decompress_pages(shard: pa.Table) -> Iterator[tuple[bytes, bytes]]:
    """Yield the content hash and serialized page for each row."""
    for page in map(zstandard.ZstdDecompressor().decompress, shard["page"].to_pylist()):
        yield xxh3_128_digest(page), page


def _serialize_page(html: str) -> tuple[bytes, bytes]:
    """Serialize a page as one JSON line for its structure, then a line of tags and a line of text per block.

    The output is deterministic, so pages can be deduplicated by hash.
    """
    elements, blocks = parse_blocks(html)
    structure = json.dumps(
        [[*zip(*elements)], [*zip(*blocks)][2:]], separators=(",", ":")
    )
    return (
        f"{structure}\n".encode(),
        "".join(f"{block.tags}\n{block.text}\n" for block in blocks).encode(),
    )


def _deserialize_page(content: bytes) -> tuple[list[Element], list[Block]]:
    structure, *lines, _ = content.decode().split("\n")
    elements, blocks = json.loads(structure)
    return [*map(Element._make, zip(*elements))], [
        *map(Block._make, zip(lines[1::2], lines[::2], *blocks))
    ]


class _Shard:
    """The distinct pages of one shard, with layouts computed from host-wide substring counts."""

    def __init__(self, rows: pa.Table, totals: pa.Table, settings: ExtractionConfig):
        page_indices = {}
        self.page_of_row = [
            page_indices.setdefault(page, len(page_indices))
            for page in _decompress_pages(rows)
        ]
        self.contents, pages = zip(*page_indices)
        streams = _TokenStreams(pages, settings.min_tokens)
        if _get_bucket_count(rows):
            n_pages, counts = streams.counts_in(totals, _get_bucket_count(rows))
        else:
            n_pages = len(pages)
            counts = streams.counts(len(pages))
        self.settings = settings
        self.quorum = max(2.0, settings.template_share * n_pages)
        doc_freqs_by_page = streams.spreads(counts)
        self.layouts = [
            _PageLayout(*_deserialize_page(page), doc_freqs, self.quorum)
            for page, doc_freqs in zip(pages, doc_freqs_by_page)
        ]

    def main_sizes(self, content_hashes: set[bytes] | None = None) -> tuple[int, int]:
        """Return the non-template and total character counts of the pages' main elements.

        If `content_hashes` is given, only pages with those hashes are included.
        """
        layouts = [
            layout
            for layout, content_hash in zip(self.layouts, self.contents)
            if content_hashes is None or content_hash in content_hashes
        ]
        block_stats = [
            (len(layout.blocks[i].text), layout.spreads[i])
            for layout in layouts
            for i in layout.main
        ]
        return sum(
            size for size, doc_freq in block_stats if doc_freq < self.quorum
        ), sum(size for size, _ in block_stats)

    def main_texts(self, non_template_chars: int, main_chars: int) -> pa.Table:
        """Return the extraction result for each row, given the host-wide `main_sizes`.

        If most of the main text appears on most pages, they are treated as versions of one article, not a template.
        """
        prose_threshold = (
            np.inf
            if 4 * non_template_chars < main_chars
            else max(self.quorum, self.settings.template_pages)
        )
        return pa.Table.from_pylist(
            [layout.main_text(prose_threshold) for layout in self.layouts]
        ).take(self.page_of_row)


class _TokenStreams:
    """The concatenated token streams of pages serialized by `_serialize_page`."""

    def __init__(self, pages: Sequence[bytes], min_tokens: int):
        streams = [page.partition(b"\n")[2] for page in pages]
        lines = b"".join(streams)
        # Each token includes its trailing space.
        token_bytes = np.frombuffer(lines.replace(b"\n", b" "), np.uint8)
        token_ends = np.flatnonzero(token_bytes == ord(" "))
        self.tokens = from_byte_buffer(token_bytes, np.append(0, token_ends + 1))
        self.sizes = np.diff(
            np.flatnonzero(np.frombuffer(lines, np.uint8)[token_ends] == ord("\n")),
            prepend=-1,
        )
        self.min_tokens = min_tokens
        self.block_offsets = lengths_to_offsets(
            [stream.count(b"\n") // 2 for stream in streams]
        )
        self.page_offsets = lengths_to_offsets(self.sizes)[2 * self.block_offsets]

    def counts(self, n_pages: int) -> np.ndarray:
        """Return the document frequency of the substring starting at each token, within the first `n_pages` pages."""
        tokens = self.tokens[: self.page_offsets[n_pages]].dictionary_encode()
        return count_substring_streams(
            tokens.indices.to_numpy(),
            np.diff(self.page_offsets)[:n_pages],
            self.min_tokens,
        )

    def tally(self, n_pages: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the `_unique_hashes` of all substrings, and how many of the first `n_pages` pages contain each."""
        starts, hashes = self.substrings()
        distinct_hashes = _unique_hashes(hashes)
        is_counted = starts < self.page_offsets[n_pages]
        counts = np.zeros(len(distinct_hashes), np.int64)
        counts[pc.index_in(hashes[is_counted], pa.array(distinct_hashes))] = (
            self.counts(n_pages)[starts[is_counted]]
        )
        counts[0] = n_pages
        return distinct_hashes, counts

    def counts_in(self, totals: pa.Table, n_buckets: int) -> tuple[int, np.ndarray]:
        """Return the host-wide page count and per-token `counts`, given this shard's `_TOTALS_SCHEMA` rows."""
        starts, hashes = self.substrings()
        repeated_hashes = np.concatenate(
            [
                bucket_hashes
                for _, bucket_hashes in _select_requested_hashes(
                    totals, hashes, n_buckets
                )
            ]
        )
        indices = pc.index_in(
            np.append(hashes, _EMPTY_SUBSTRING_HASH), pa.array(repeated_hashes)
        )
        host_counts = (
            pa.array(_joined(totals, "counts", "bucket"))
            .take(indices)
            .fill_null(1)
            .to_numpy()
        )
        counts = np.ones(len(self.tokens), np.uint32)
        counts[starts] = host_counts[:-1]
        return int(host_counts[-1]), counts

    def spreads(self, counts: np.ndarray) -> list[list[int]]:
        """Return each block's document frequency by page: the number of pages it is repeated on, including its own."""
        sorted_counts = (
            np.sort(
                lengths_to_segment_ids(self.sizes) << 32
                | max_over_covering_substrings(counts, self.min_tokens)
            )
            & 0xFFFFFFFF
        )
        lower_quartiles = sorted_counts[
            (lengths_to_offsets(self.sizes)[:-1] + self.sizes // 4)[1::2]
        ].tolist()
        return [
            lower_quartiles[start:end]
            for start, end in zip(self.block_offsets, self.block_offsets[1:])
        ]

    def substrings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of each `min_tokens`-token substring that lies within a single page."""
        starts = ranges(
            self.page_offsets[:-1],
            np.maximum(np.diff(self.page_offsets) - self.min_tokens + 1, 0),
        )
        token_hashes = _hash_tokens(self.tokens)
        hashes = np.zeros(max(len(token_hashes) - self.min_tokens + 1, 0), np.uint64)
        for offset in range(self.min_tokens):
            hashes = splitmix64(hashes ^ token_hashes[offset : offset + len(hashes)])
        return starts, hashes[starts]


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    """Hash each token by summing its 8-byte chunks, each mixed with its position. Tokens must be non-empty."""
    data, offsets = to_byte_buffer(tokens)
    n_chunks = (np.diff(offsets) + 7) // 8
    starts = np.repeat(offsets[:-1], n_chunks) + 8 * ranges(0, n_chunks)
    remaining_bytes = (np.repeat(offsets[1:], n_chunks) - starts).view(np.uint64)
    sliding_windows = np.ndarray(len(data), "<u8", np.pad(data, (0, 7)), strides=1)
    # The shift drops any bytes past the end of the token.
    chunk_values = sliding_windows[starts] << 64 - 8 * np.minimum(remaining_bytes, 8)
    return np.add.reduceat(
        splitmix64(chunk_values ^ splitmix64(remaining_bytes)),
        lengths_to_offsets(n_chunks)[:-1],
    )


class _PageLayout:
    """Identifies which blocks of a page are page chrome (`is_furniture`) and which are in its main element."""

    def __init__(
        self,
        elements: list[Element],
        blocks: list[Block],
        doc_freqs: list[int],
        template_threshold: float,
    ):
        self.elements = elements
        self.blocks = blocks
        self.spreads = doc_freqs
        self.is_link = [2 * block.link_chars > len(block.text) for block in blocks]
        self.is_furniture = [
            is_marked or in_link_list
            for is_marked, in_link_list in zip(
                self._named_furniture(), self._link_lists()
            )
        ]
        # Template text gets a small nonzero weight, as a fallback for pages with no other text.
        weights = [
            (
                0
                if is_chrome
                else max(1, len(block.text) - block.link_chars)
                * (1 if doc_freq >= template_threshold else 10)
            )
            for block, doc_freq, is_chrome in zip(blocks, doc_freqs, self.is_furniture)
        ]
        self.is_whole, containers = self._main_elements(weights)
        self.main = {
            i
            for container in containers
            for i in range(container.first, container.end)
            if weights[i]
        }
        self.prose = self._prose(weights)

    def main_text(self, prose_threshold: float) -> dict:
        indices = range(len(self.blocks))
        is_repeated = [
            self.spreads[i] >= (prose_threshold if i in self.prose else 2)
            for i in indices
        ]

        def is_unique(i: int) -> bool:
            return not (
                is_repeated[i]
                or self.is_furniture[i]
                or (self.is_link[i] and i not in self.main)
            )

        unique_runs = [
            list(run) for unique, run in groupby(indices, is_unique) if unique
        ]
        kept_indices = [
            i
            for run in unique_runs
            if not self.main.isdisjoint(run)
            for i in run
            if i in self.main or not self.is_whole or self._is_title(self.blocks[i])
        ]
        text = "\n".join(self.blocks[i].text for i in kept_indices)
        return {
            "text": text,
            "n_blocks": len(indices),
            "n_repeated": sum(is_repeated),
            "n_kept": len(kept_indices),
        }

    def _prose(self, weights: list[int]) -> set[int]:
        """Return the main element's block indices, excluding `div` elements unlike the kind holding most of its text."""
        kind_by_block = {
            i: self.elements[self.blocks[i].element][:2] for i in sorted(self.main)
        }
        weight_by_kind = Counter()
        for i, kind in kind_by_block.items():
            weight_by_kind[kind] += weights[i]
        dominant_kind = max(weight_by_kind, key=weight_by_kind.get, default=None)
        return {
            i
            for i, kind in kind_by_block.items()
            if kind[0] != "div" or kind == dominant_kind
        }

    def _is_title(self, block: Block) -> bool:
        return self.elements[block.element].tag == "h1"

    def _named_furniture(self) -> list[bool]:
        """Flag blocks in elements marked as page chrome, except wrappers around the title and most remaining text."""
        title_counts = _sum_by_element(self.elements, map(self._is_title, self.blocks))
        chrome_indices = {
            i for i, element in enumerate(self.elements) if element.is_furniture
        }
        wrapper_candidates = {
            i
            for i in chrome_indices
            if title_counts[i] and self.elements[i].tag != "header"
        }
        is_chrome = self._inside(chrome_indices - wrapper_candidates)
        if not wrapper_candidates:
            return is_chrome
        remaining_chars = (
            0 if is_removed else len(block.text) - block.link_chars
            for block, is_removed in zip(self.blocks, is_chrome)
        )
        sizes = _sum_by_element(self.elements, remaining_chars)
        return self._inside(
            chrome_indices - {i for i in wrapper_candidates if 2 * sizes[i] > sizes[0]}
        )

    def _inside(self, element_indices: set[int]) -> list[bool]:
        """Return whether each block is nested in any of the given elements."""
        is_inside = [False]
        for i, element in enumerate(self.elements[1:], 1):
            is_inside.append(i in element_indices or is_inside[element.parent])
        return [is_inside[block.element] for block in self.blocks]

    def _link_lists(self) -> Iterator[bool]:
        for is_link, run in groupby(
            zip(self.is_link, self.blocks), lambda pair: pair[0]
        ):
            link_counts = [block.n_links for _, block in run]
            yield from [is_link and sum(link_counts) >= 3] * len(link_counts)

    def _main_elements(self, weights: list[int]) -> tuple[bool, list[Element]]:
        """Find the top-weighted declared article, or else the top-weighted paragraph container, plus matching siblings.

        Also return whether they are known to be the whole article, meaning they are declared as such or contain its title.
        """
        element_weights = _sum_by_element(self.elements, weights)
        scores = [
            total * element.is_article
            for element, total in zip(self.elements, element_weights)
        ]
        if not (is_declared := any(scores)):
            container_indices = [0]
            for i, element in enumerate(self.elements[1:], 1):
                is_part = (
                    element.end - element.first == 1
                    or element.tag in _CONTENT_PART_TAGS
                )
                container_indices.append(
                    container_indices[element.parent] if is_part else i
                )
            for block, weight in zip(self.blocks, weights):
                scores[container_indices[block.element]] += weight
        best = self.elements[scores.index(max(scores))]
        has_title = best.tag != "header" and any(
            map(self._is_title, self.blocks[best.first : best.end])
        )
        if best.label or best.tag in ("article", "section"):
            return is_declared or has_title, [
                element for element in self.elements if element[:3] == best[:3]
            ]
        return is_declared or has_title, [best]


def _sum_by_element(elements: list[Element], block_values: Iterable[int]) -> list[int]:
    """Return, for each element, the sum of `block_values` over the blocks it contains."""
    prefix_sums = list(accumulate(block_values, initial=0))
    return [
        prefix_sums[element.end] - prefix_sums[element.first] for element in elements
    ]
