"""Tests that texts are sent to Python in size-bounded Arrow batches without being split."""

from __future__ import annotations

import pyarrow.compute as pc
import pytest

from chronomart.llm.texts import map_texts
from tests.support import settings

MAX_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def default_batches(spark):
    with settings(spark, {MAX_BATCH_BYTES_SETTING: "1"}):
        spark.conf.unset(MAX_BATCH_BYTES_SETTING)
        yield


def measure_batch_sizes(df) -> list:
    """Return the length of each text and the size of its batch, both in bytes."""

    def measure_batch(texts):
        return [pc.binary_length(texts), [texts.buffers()[2].size] * len(texts)]

    return map_texts(df, measure_batch, "length int, batch long", []).collect()


def test_default_batch_size_is_limited_to_a_few_megabytes(spark, default_batches):
    sizes = measure_batch_sizes(
        spark.range(0, 3000, 1, 1).selectExpr("repeat('word ', 2000) AS text")
    )
    assert [row.length for row in sizes] == [10_000] * 3000
    assert max(row.batch for row in sizes) < 2**23


def test_oversized_text_is_not_split_and_configured_batch_size_is_preserved(spark):
    with settings(spark, {MAX_BATCH_BYTES_SETTING: "1000"}):
        sizes = measure_batch_sizes(
            spark.range(0, 3, 1, 1).selectExpr("repeat('word ', 2000) AS text")
        )
        assert spark.conf.get(MAX_BATCH_BYTES_SETTING) == "1000"
    assert [row.length for row in sizes] == [10_000] * 3
