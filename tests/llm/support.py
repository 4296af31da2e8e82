"""Test data and helpers for the corpus operator tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.llm.tables import SCHEMAS
from chronomart.llm.texts import ddl_to_arrow_schema, rows_to_record_batch
from tests.support import to_tuples

TEXT_SCHEMA = "doc_id bigint, text string"

# Null and empty texts, null and duplicate IDs, a duplicate row, and unusual characters.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "a row that is there twice"),
    (904, "a row that is there twice"),
    (905, "one id with a first text"),
    (905, "and the same id with another"),
    (None, "a text without any id"),
    (None, None),
    (-(2**63), "Ünï\x00cödé\xa0İ ẞ 漢字 😀\u2028end"),
    (2**63 - 1, "word"),
]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = TEXT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with up to three partitions, so that rows are spread across tasks."""
    schema = SCHEMAS.get(schema, schema)
    rows = list(rows)
    return spark.createDataFrame(
        rows and pa.table(rows_to_record_batch(rows, ddl_to_arrow_schema(schema))),
        schema,
    ).coalesce(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with the given names, plus a few with edge-case names and types."""
    edge_case_columns = [
        F.lit(1).alias("a.b`c"),
        F.create_map(F.lit(1), F.lit(2)).alias("carried_0"),
        F.lit(2).alias("read_0"),
    ]
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in names), *edge_case_columns
    )


def prose(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text by sampling words uniformly from a vocabulary shared by all seeds."""
    word_ids = random.Random(seed).choices(range(vocab_size), k=n_words)
    return " ".join(
        f"{word_id * 7919 % 100_003:05d}" for word_id in word_ids
    ).translate(_DIGITS_TO_LETTERS)


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return to_tuples(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    )


def run_duckdb_query(sql: str, **tables: DataFrame) -> list[tuple]:
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return connection.sql(sql).fetchall()


_DIGITS_TO_LETTERS = str.maketrans("0123456789", "aeioulmnrs")
