"""Helpers for passing full texts to Python tasks in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chronomart.llm.arrays import slice_by_size

# Processing a chunk needs tens of bytes of intermediate arrays per byte of text.
CHUNK_BYTES = 2**19
# A batch is copied several times on its way to Python, and all copies are off-heap, so they cannot spill.
BATCH_BYTES = 2**22
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any dots or backticks."""
    return F.col("`{}`".format(name.replace("`", "``")))


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(named(name).cast("string")), F.lit(""))


def text_hash() -> Column:
    """Hash the text to distinguish rows with a duplicate or null `doc_id`."""
    return F.xxhash64(whole_text())


def exclude_columns(columns: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the columns that are not in `excluded`, comparing case-insensitively as Spark does."""
    excluded = {name.lower() for name in excluded}
    return [name for name in columns if name.lower() not in excluded]


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def rows_to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [[row[index] for row in rows] for index in range(len(schema))], schema=schema
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a limit.

    The setting is not restored, because Spark only reads it at execution time. Larger rows are not split.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))


def chunks(
    batches: Iterable[pa.RecordBatch], *text_cols: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `limit` bytes in `text_cols`, or a single oversized row.

    Each row counts as at least 64 bytes, which also bounds the row count.
    """
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in text_cols
        )
        for row_slice in slice_by_size(np.maximum(row_sizes, 64), limit):
            yield batch[row_slice]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array that has no nulls."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array without copying the data. This is the inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def map_texts(
    df: DataFrame,
    func: Callable[..., Sequence],
    result_ddl: str,
    keep_cols: Sequence[str],
    text_cols: Sequence[str] = ("text",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each input row to its `keep_cols` followed by the columns in `result_ddl`, without a shuffle.

    `func` receives a chunk of each of the `text_cols` as an Arrow array without nulls, and returns the
    values of each result column.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_types = to_arrow_schema(result_schema).types
    keep_cols = exclude_columns(keep_cols, result_schema.names)
    keep_aliases = [f"carried_{index}" for index in range(len(keep_cols))]
    text_aliases = [f"read_{index}" for index in range(len(text_cols))]
    output_cols = [*keep_aliases, *result_schema.names]

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, *text_aliases, limit=chunk_bytes):
            values = func(*(chunk[name].cast(pa.string()) for name in text_aliases))
            yield pa.record_batch(
                [
                    *(chunk[name] for name in keep_aliases),
                    *map(pa.array, values, result_types),
                ],
                names=output_cols,
            )

    limit_arrow_batch_size(df.sparkSession)
    input_df = df.select(*map(named, keep_cols), *map(whole_text, text_cols)).toDF(
        *keep_aliases, *text_aliases
    )
    schema = StructType(
        [*input_df.schema.fields[: len(keep_cols)], *result_schema.fields]
    )
    return input_df.mapInArrow(map_batches, schema).toDF(
        *keep_cols, *result_schema.names
    )
