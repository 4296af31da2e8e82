"""Size shuffles by row count, so that per-task memory does not grow with the table.

Adaptive query execution sizes partitions by compressed bytes and never exceeds the session's shuffle partition
count. A row takes many times its compressed size in each sort and aggregation that its task runs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.chronomart.rowsPerTask"
ROWS_PER_TASK = 250_000
# Once this cap is reached, tasks grow and spill to disk instead.
MAX_TASKS = 32_768
# Maximum factor by which the task count is increased to use idle cores.
_MAX_SPLITS = 5

TASK = "_task"


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the task count for `row_count` rows, rounded up to a multiple of the core count within the caps."""
    required_tasks = row_count / get_rows_per_task(spark)
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        1,
        min(
            math.ceil(required_tasks / num_cores) * num_cores,
            math.ceil(required_tasks * _MAX_SPLITS),
            MAX_TASKS,
        ),
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by `keys`, sizing the shuffle from the approximate total `row_count`."""
    if row_count <= get_rows_per_task(df.sparkSession):
        return df.repartition(*keys)
    return df.repartition(get_task_count(df.sparkSession, row_count), *keys)


def copartition_by_ranges(
    dfs: Sequence[DataFrame], keys: Sequence[str], ranges: str, profile: DataFrame
) -> list[DataFrame]:
    """Co-partition DataFrames so that each key range spans as few tasks as its row count in `profile` allows.

    `ranges` is a SQL expression that maps the keys to a small zero-based range ID, or null. A key's position is
    its range's cumulative row offset plus a hash-based offset within that range, and positions are divided evenly
    among tasks. A window or join whose keys include the added `TASK` column needs no further shuffle, and
    neither does a write by range.
    """
    range_index_sql = f"int(coalesce({ranges} + 1, 0))"
    range_counts = dict(profile.groupBy(F.expr(range_index_sql)).count().collect())
    range_sizes = [
        range_counts.get(index, 1) for index in range(max(range_counts, default=0) + 1)
    ]
    num_tasks = get_task_count(profile.sparkSession, sum(range_counts.values()))

    def lookup_by_range(values: Iterable[int]) -> str:
        return f"get(array({', '.join(f'{value}L' for value in values)}), {range_index_sql})"

    position_sql = f"{lookup_by_range(accumulate(range_sizes, initial=0))} + pmod(xxhash64({', '.join(keys)}), {lookup_by_range(range_sizes)})"
    task_id = F.expr(
        f"int(coalesce({position_sql}, 0) div {math.ceil(sum(range_sizes) / num_tasks)})"
    )
    return [
        df.withColumn(TASK, task_id).repartitionById(num_tasks, F.col(TASK))
        for df in dfs
    ]
