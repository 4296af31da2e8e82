"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import json
import math
import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from chronomart.sources.tables import SCHEMAS

# Spark local property key. Streaming queries inherit the property from the thread that starts them.
QUERY_NAME = "chronomart.test.query"

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or the name of an input table."""
    fields = [field.split() for field in SCHEMAS.get(schema, schema).split(",")]
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[index] for row in rows], ARROW_TYPES[dtype])
            for index, (name, dtype) in enumerate(fields)
        }
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for order-independent comparison."""
    return Counter(to_tuples(rows.toArrow()) if isinstance(rows, DataFrame) else rows)


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection


def assert_matches_sql(result: DataFrame | pa.Table, sql: str, data_dir: str) -> None:
    """Assert that `result` has the same schema and rows as the DuckDB query, with a 1e-9 tolerance for doubles."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    double_columns = [
        field.name for field in actual.schema if field.type == pa.float64()
    ]
    actual_rows, expected_rows = (
        Counter(to_tuples(table.drop_columns(double_columns)))
        for table in (actual, expected)
    )
    unexpected = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    sort_keys = [
        (name, "ascending")
        for name in actual.column_names
        if name not in double_columns
    ]
    for name in double_columns:
        for a, b in zip(
            actual.sort_by(sort_keys)[name].to_pylist(),
            expected.sort_by(sort_keys)[name].to_pylist(),
        ):
            assert a == b or math.isclose(
                a, b, rel_tol=1e-9, abs_tol=1e-9
            ), f"{name}: {a} is not {b}"


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[dict[str, list[str]]]:
    """Capture the physical plan of each Parquet write in the block, keyed by the writing thread's `QUERY_NAME`."""
    plans = defaultdict(list)
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **options) -> None:
        plans[writer._spark.sparkContext.getLocalProperty(QUERY_NAME)].append(
            get_physical_plan(writer._df)
        )
        original_write(writer, *args, **options)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the total number of rows its tasks read from files."""
    return sum(
        metrics["Input Metrics"]["Records Read"]
        for metrics in collect_task_metrics(spark, action)
    )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[dict]:
    """Run `action` and return the metrics of each of its tasks from the Spark event log."""
    event_log_dir = Path(
        urlparse(spark.sparkContext.getConf().get("spark.eventLog.dir")).path
    )
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    listener_bus.waitUntilEmpty()
    with next(event_log_dir.glob("local-*")).open("rb") as event_log:
        event_log.seek(0, os.SEEK_END)
        action()
        listener_bus.waitUntilEmpty()
        task_end_events = (
            json.loads(line)
            for line in event_log
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"')
        )
        return [
            event["Task Metrics"]
            for event in task_end_events
            if "Task Metrics" in event
        ]


class SimulatedJobFailure(Exception):
    """Raised to simulate a job being killed."""


def stop(target_class: type, method_name: str):
    """Return a context manager that patches the given method to raise `SimulatedJobFailure`."""
    return mock.patch.object(target_class, method_name, side_effect=SimulatedJobFailure)
