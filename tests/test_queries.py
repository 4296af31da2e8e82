"""Tests that every query uses distributed plans and exactly matches its DuckDB reference SQL."""

from __future__ import annotations

import re
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec
from typing import NamedTuple

import pyarrow as pa
import pytest

from chronomart.catalog import discover_queries
from chronomart.operators.sequence import MIN_SLICE_ROWS_SETTING
from chronomart.plans.loading import KEYS_PER_RANGE_SETTING
from chronomart.sources.tables import SCHEMAS
from tests.support import (
    QUERY_NAME,
    assert_matches_sql,
    get_physical_plan,
    settings,
    written_plans,
)

QUERIES = discover_queries()
MAX_CONCURRENT_QUERIES = 6

# Maps each input directory fixture to the Spark settings used when querying it.
SETTINGS_BY_INPUT = {
    "sample_dir": {},
    "awkward_dir": {
        MIN_SLICE_ROWS_SETTING: "1",
        KEYS_PER_RANGE_SETTING: "100",
        "spark.sql.session.timeZone": "America/New_York",
    },
    "empty_dir": {},
}

SKEWED_JOIN_QUERIES = (
    "order_history_load",
    "order_history_schedule_replay",
    "order_audit_trail",
    "order_state_restatements",
    "phone_mart_build",
    "contact_duplicate_counts",
    "contact_quality_by_source",
    "customer_phone_clusters",
)

CROSS_JOIN_OR_PYTHON_PATTERN = re.compile("Cartesian|NestedLoop|Python|Pandas")
# Per-slice summaries are small, so sorting them in a single partition is allowed.
SINGLE_PARTITION_SORT_PATTERN = re.compile(
    r"Sort \[(?!_slice).*\n.*Exchange SinglePartition"
)


class QueryRuns(NamedTuple):
    data_dir: str
    is_empty: bool
    has_hot_keys: bool
    results: dict[str, Future[pa.Table]]
    plans: dict[str, list[str]]


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module_name), f"{name.upper()}_SQL", None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module", params=SETTINGS_BY_INPUT)
def runs(request, spark) -> QueryRuns:
    """Run the selected queries on one input directory, concurrently because they mostly wait on such small inputs."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    )
    query_names = sorted(
        {case["name"] for case in cases if case["runs"] == request.param}
    )

    def run_query(name: str) -> pa.Table:
        spark.sparkContext.setLocalProperty(QUERY_NAME, name)
        result_df = QUERIES[name](spark, data_dir)
        plans[name].append(get_physical_plan(result_df))
        return result_df.toArrow()

    with settings(
        spark, SETTINGS_BY_INPUT[request.param]
    ), written_plans() as plans, ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
        results = {name: pool.submit(run_query, name) for name in query_names}
        return QueryRuns(
            data_dir,
            request.param == "empty_dir",
            request.param == "awkward_dir",
            results,
            plans,
        )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_result_matches_reference_sql(runs, name):
    assert_matches_sql(
        runs.results[name].result(), get_reference_sql(name), runs.data_dir
    )


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_estimates_have_nulls_only_in_label_and_input_columns(runs, name):
    result = runs.results[name].result()
    nullable_columns = {
        "label",
        *(
            column_ddl.split()[0]
            for schema in SCHEMAS.values()
            for column_ddl in schema.split(",")
        ),
    }
    assert {
        column for column in result.column_names if result[column].null_count
    } <= nullable_columns


@pytest.mark.parametrize("name", QUERIES)
def test_every_plan_is_distributed(runs, name):
    runs.results[name].result()
    plans = "\n".join(runs.plans[name])
    assert CROSS_JOIN_OR_PYTHON_PATTERN.findall(plans) == []
    assert runs.is_empty or SINGLE_PARTITION_SORT_PATTERN.findall(plans) == []


@pytest.mark.parametrize("name", SKEWED_JOIN_QUERIES)
def test_joins_on_hot_keys_are_salted(runs, name):
    runs.results[name].result()
    assert not runs.has_hot_keys or "_salt" in "".join(runs.plans[name])


def test_plan_checks_detect_cross_joins_and_single_partition_sorts(spark):
    assert CROSS_JOIN_OR_PYTHON_PATTERN.search(
        get_physical_plan(spark.sql("SELECT * FROM range(9), range(9)"))
    )
    assert SINGLE_PARTITION_SORT_PATTERN.search(
        get_physical_plan(spark.sql("SELECT rank() OVER (ORDER BY id) FROM range(9)"))
    )
