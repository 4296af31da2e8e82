"""Convert raw documents to token IDs: filter toxicity, deduplicate lines and documents, mix sources, tokenize.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the input tables, and processes the
full output of the previous stage. All stages but the last return exactly the columns of `documents`. Nulls,
empty texts and duplicate rows are handled as each operator documents, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm import lines, mixing, pieces, simhash, toxicity
from chronomart.llm.queries import training_labels
from chronomart.llm.tables import read_corpus_table
from chronomart.llm.texts import whole_text
from chronomart.sources.scratch import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity model trained on the `labels` table in `sf_dir`."""
    docs = docs.select(*COLUMNS)
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, training_labels(spark, sf_dir))
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in a document with a smaller ID. All documents are kept; null text becomes empty."""
    deduplicated_df = lines.deduplicate_lines(docs.select(*COLUMNS))
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates. All empty texts form a single cluster."""
    return simhash.drop_near_duplicates(
        docs.select(*COLUMNS), shingle_words=4, max_distance=4
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to a nearly uniform mix of sources. Each document may appear zero or more times."""
    return mixing.mix_sources(docs.select(*COLUMNS), mixing.Mix(budget=1.0)).select(
        *COLUMNS
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into SentencePiece `ids` and flag whether they decode back to the original text."""
    hashed_df = docs.select(*COLUMNS).withColumn(
        "text_sha256", F.sha2(whole_text(), 256)
    )
    encoded_df = pieces.round_trip(
        hashed_df, pieces.load_model(), keep=["doc_id", "lang", "source", "text_sha256"]
    )
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("text_sha256")).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
