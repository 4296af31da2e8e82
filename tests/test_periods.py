"""Test period operators against brute-force implementations that enumerate every day and every pair of rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from chronomart.operators import periods
from chronomart.operators.election import select_winners_over_time
from tests.support import to_multiset, create_df

SCHEMA = "owner int, value string, rank int, begins date, ends date"
PERIOD = periods.Period("begins", "ends")


@pytest.fixture(scope="module")
def rows():
    """Generate short periods around 1970, where epoch days change sign, including some with reversed or null bounds."""
    rng, records = random.Random(3), []
    for _ in range(300):
        start_date = date(1969, 9, 1) + timedelta(rng.randrange(250))
        end_date = start_date + timedelta(
            rng.choice([-2, 0, 0, 1, 3, 9, rng.randrange(120)])
        )
        bounds = (
            None if rng.random() < 0.04 else bound for bound in (start_date, end_date)
        )
        records.append(
            (
                rng.choice([1, rng.randrange(12)]),
                rng.choice("aaabcde"),
                rng.randrange(6),
                *bounds,
            )
        )
    return records + records[:30]


def expand_to_dates(row: tuple) -> list[date]:
    *_, start_date, end_date = row
    return (
        [
            start_date + timedelta(offset)
            for offset in range((end_date - start_date).days + 1)
        ]
        if start_date and end_date
        else []
    )


def runs(value_by_day: dict) -> list[tuple]:
    """Return (first day, last day, value) for each run of consecutive days with the same value (gaps and islands)."""
    indexed_days = enumerate(sorted(value_by_day))
    islands = groupby(
        indexed_days,
        key=lambda item: (item[1].toordinal() - item[0], value_by_day[item[1]]),
    )
    return [
        (days[0][1], days[-1][1], value)
        for (_, value), group in islands
        if (days := list(group))
    ]


def test_select_winners_over_time_matches_daily_ranking(spark, rows):
    expected = []
    for owner in {row[0] for row in rows}:
        rows_by_rank_desc = sorted(
            (row for row in rows if row[0] == owner),
            key=lambda row: (row[2], row[1]),
            reverse=True,
        )
        expected += [
            (owner, *run)
            for run in runs(
                {
                    day: row[1]
                    for row in rows_by_rank_desc
                    for day in expand_to_dates(row)
                }
            )
        ]
    assert to_multiset(
        select_winners_over_time(
            create_df(spark, SCHEMA, rows), ["owner"], PERIOD, ["rank"], "value"
        )
    ) == to_multiset(expected)


def test_merged_periods_and_coverage_match_daily_counts(spark, rows):
    expected_merged, expected_coverage = [], []
    for owner in {row[0] for row in rows}:
        owner_rows = [row for row in rows if row[0] == owner]
        counts_by_day = Counter(
            day for row in owner_rows for day in expand_to_dates(row)
        )
        for first_day, last_day, _ in runs(dict.fromkeys(counts_by_day)):
            expected_merged.append(
                (
                    owner,
                    first_day,
                    last_day,
                    len(
                        {
                            r[3:]
                            for r in owner_rows
                            if expand_to_dates(r) and first_day <= r[3] <= last_day
                        }
                    ),
                )
            )
        gap_days = (
            (max(counts_by_day) - min(counts_by_day)).days + 1 - len(counts_by_day)
        )
        expected_coverage.append(
            (
                owner,
                len(owner_rows),
                sum(not expand_to_dates(r) for r in owner_rows),
                sum(n > 1 for n in counts_by_day.values()),
                gap_days,
            )
        )
    df = create_df(spark, SCHEMA, rows)
    assert to_multiset(periods.merge_periods(df, ["owner"], PERIOD)) == to_multiset(
        expected_merged
    )
    assert to_multiset(
        periods.summarize_coverage(df, ["owner"], PERIOD)
    ) == to_multiset(expected_coverage)


def test_count_and_flag_ends_within_match_pairwise_comparison(spark, rows):
    rows = rows + [(1, None, 0, date(1970, 1, 1), date(1970, 1, 2))] * 2
    expected_counts = [
        sum(
            row[1] is not None
            and other[1] == row[1]
            and other[4] in expand_to_dates(row)
            for other in rows
        )
        for row in rows
    ]
    df = create_df(spark, SCHEMA, rows)
    counted_df = periods.count_ends_within(df, "value", PERIOD, "n")
    flagged_df = periods.flag_ends_within(
        df, df.withColumn("copies", F.lit(1)), "value", PERIOD, "copies", "flag"
    )
    assert to_multiset(counted_df) == to_multiset(
        (*row, n if n > 1 else None) for row, n in zip(rows, expected_counts)
    )
    assert to_multiset(flagged_df) == to_multiset(
        (*row, n > 1) for row, n in zip(rows, expected_counts)
    )


def test_count_overlaps_matches_pairwise_comparison(spark, rows, small_slices):
    ownership_periods = {
        (owner, value, 0, *bounds)
        for owner, value, _, *bounds in rows
        if expand_to_dates(bounds)
    }
    expected = [
        (
            *row,
            sum(
                other[0] != row[0]
                and other[1] == row[1]
                and other[3] <= row[4]
                and row[3] <= other[4]
                for other in ownership_periods
            ),
        )
        for row in ownership_periods
    ]
    assert to_multiset(
        periods.count_overlaps(
            create_df(spark, SCHEMA, ownership_periods), "value", "owner", PERIOD, "n"
        )
    ) == to_multiset(expected)
