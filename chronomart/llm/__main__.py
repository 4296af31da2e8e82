"""CLI for the corpus operators. Each command reads Parquet or directories of WARC files, and writes Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chronomart.llm import (
    boilerplate,
    fixity,
    imatch,
    impact_search,
    lines,
    mixing,
    personal_data,
    pieces,
    simhash,
    toxicity,
    warc,
)
from chronomart.session import build_session


def fingerprint(spark: SparkSession, run: Namespace) -> DataFrame:
    """Compute the I-Match fingerprint of each document."""
    docs_df = spark.read.parquet(*run.inputs)
    return imatch.compute_fingerprints(docs_df, imatch.build_lexicon(docs_df))


def encode(spark: SparkSession, run: Namespace) -> DataFrame:
    """Encode documents as SentencePiece token IDs."""
    return pieces.encode(spark.read.parquet(*run.inputs), pieces.load_model(run.model))


def decode(spark: SparkSession, run: Namespace) -> DataFrame:
    """Decode SentencePiece token IDs to text."""
    return pieces.decode(spark.read.parquet(*run.inputs), pieces.load_model(run.model))


def drop_lines(spark: SparkSession, run: Namespace) -> DataFrame:
    """Deduplicate lines across documents, keeping each line in the document with the lowest ID."""
    return lines.deduplicate_lines(spark.read.parquet(*run.inputs))


def extract(spark: SparkSession, run: Namespace) -> DataFrame:
    """Extract the main text of web pages."""
    return boilerplate.extract_main_text(spark.read.parquet(*run.inputs))


def drop_toxic(spark: SparkSession, run: Namespace) -> DataFrame:
    """Train a toxicity classifier on labeled documents and filter out those scored as toxic."""
    docs_df = spark.read.parquet(*run.inputs)
    return toxicity.drop_toxic(
        docs_df,
        toxicity.fit_toxicity(docs_df, spark.read.parquet(run.labels)),
        run.threshold,
    )


def redact(spark: SparkSession, run: Namespace) -> DataFrame:
    """Redact PII, replacing each match with its entity type."""
    return personal_data.redact(spark.read.parquet(*run.inputs))


def drop_copies(spark: SparkSession, run: Namespace) -> DataFrame:
    """Deduplicate documents with SimHash, keeping one per near-duplicate cluster."""
    return simhash.drop_near_duplicates(
        spark.read.parquet(*run.inputs), max_distance=run.distance
    )


def mix(spark: SparkSession, run: Namespace) -> DataFrame:
    """Sample documents so that the source mixture matches a target entropy."""
    return mixing.mix_sources(
        spark.read.parquet(*run.inputs),
        mixing.Mix(run.budget, run.entropy, run.max_epochs),
    )


def audit(spark: SparkSession, run: Namespace) -> DataFrame:
    """Compare replica directories of WARC files and list the mismatched records."""
    records_df = warc.read_warc_files(spark, {folder: folder for folder in run.inputs})
    return fixity.audit_replicas(fixity.build_merkle_trees(records_df), run.inputs)


def search(spark: SparkSession, run: Namespace) -> DataFrame:
    """Find the top-k embeddings by inner product for each query embedding."""
    queries_df, vectors_df = (
        impact_search.quantise(spark.read.parquet(*paths))
        for paths in ([run.queries], run.inputs)
    )
    return impact_search.top_k(queries_df, vectors_df, run.k)


_MODEL_OPTIONS = {
    "--model": {
        "help": f"a model file; {pieces.DEFAULT_MODEL} in TOKENIZER_DIR by default"
    }
}

# Maps each command handler to its options, excluding the shared `inputs` and `--output` arguments.
COMMANDS = {
    fingerprint: {},
    encode: _MODEL_OPTIONS,
    decode: _MODEL_OPTIONS,
    drop_lines: {},
    extract: {},
    drop_toxic: {
        "--labels": {"required": True},
        "--threshold": {"type": float, "default": toxicity.THRESHOLD},
    },
    redact: {},
    drop_copies: {"--distance": {"type": int, "default": simhash.MAX_DISTANCE}},
    mix: {
        "--budget": {"type": float, "default": mixing.Mix.budget},
        "--entropy": {"type": float, "default": mixing.Mix.entropy},
        "--max-epochs": {"type": float, "default": mixing.Mix.max_epochs},
    },
    audit: {},
    search: {"--queries": {"required": True}, "--k": {"type": int, "default": 20}},
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="chronomart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument("inputs", nargs="+")
        subparser.add_argument("--output", required=True, help="a new folder")
        for name, settings in options.items():
            subparser.add_argument(name, **settings)
    args = parser.parse_args(argv)
    args.handler(build_session(), args).write.parquet(args.output)


if __name__ == "__main__":
    main()
