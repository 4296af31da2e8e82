"""Queries that run each corpus operator on a full table in a data directory, replacing long outputs with hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm import (
    boilerplate,
    impact_search,
    lines,
    mixing,
    personal_data,
    pieces,
    simhash,
    toxicity,
)
from chronomart.llm.tables import read_corpus_table


def is_held_out() -> Column:
    """Return true for the 25% of document ids whose labels are held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").where(~is_held_out())


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, and hashes of its token ids and decoded text."""
    encoded = pieces.round_trip(
        read_corpus_table(spark, data_dir, "documents"), pieces.load_model()
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a hash of its deduplicated text.

    Lines are dropped when they duplicate those of an earlier document.
    """
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = lines.deduplicate_lines(docs)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text, its length, and the total, repeated and retained block counts."""
    extracted = boilerplate.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_repeated", "n_kept"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, from a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, data_dir))
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's email, IPv4, card and phone spans, plus all its PII spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialise_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.name for rule in personal_data.BASE_PII_RULES]
    return personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialise_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        serialise_spans(F.col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for a near-uniform source mix, returning one row per sample with its position in the mix."""
    return mixing.mix_sources(
        read_corpus_table(spark, data_dir, "documents"), mixing.Mix(budget=1.0)
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by quantised inner product for every 20th embedding, excluding itself."""
    vectors = impact_search.quantise(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return impact_search.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)
