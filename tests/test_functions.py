"""Validate column expressions against plain Python equivalents."""

from __future__ import annotations

import hashlib
from datetime import UTC, date, datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chronomart.functions import codes, dates, scaling, times
from chronomart.functions.fingerprint import digest_to_hex, is_sampled, row_fingerprint
from chronomart.operators.calendar import build_date_dimension
from chronomart.operators.constraints import check_primary_key
from chronomart.sources.tables import CHANGES
from tests.support import create_df, settings

TEN_AM = datetime(2023, 5, 18, 10)


def values(df, column) -> list:
    return [row[0] for row in df.select(column).collect()]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_timestamp_formatting_ignores_session_time_zone(spark, zone):
    expected = {
        TEN_AM: "1684404000",
        TEN_AM.replace(microsecond=500000): "1684404000.5",
        datetime(2023, 3, 12, 2, 30, 0, 10): "1678588200.00001",
        datetime(1970, 1, 1): "0",
        datetime(1969, 12, 31, 23, 59, 59, 750000): "-0.25",
        datetime(2999, 12, 31, 23, 59, 59): "32503679999",
        None: None,
    }
    df = create_df(spark, "at timestamp_ntz", [(ts,) for ts in expected])
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert values(df, times.format_epoch_seconds("at")) == list(expected.values())
        assert values(df, times.format_timestamp("at")) == [
            ts and f"{ts:%Y-%m-%d %H:%M:%S.%f}" for ts in expected
        ]


def test_time_buckets_are_start_inclusive_and_support_pre_epoch_timestamps(spark):
    width = timedelta(minutes=10)
    df = create_df(
        spark,
        "at timestamp_ntz",
        [
            (TEN_AM,),
            (TEN_AM - timedelta(microseconds=1),),
            (datetime(1969, 1, 1, 0, 5),),
        ],
    )
    bucket_starts = values(
        df, times.time_bucket_start(times.time_bucket_index("at", width), width)
    )
    assert bucket_starts == [TEN_AM, TEN_AM - width, datetime(1969, 1, 1)]


def test_load_timestamp_is_in_utc():
    assert times.get_load_timestamp(TEN_AM) == TEN_AM
    assert times.get_load_timestamp(
        TEN_AM.replace(tzinfo=timezone(timedelta(hours=3)))
    ) == TEN_AM - timedelta(hours=3)
    assert abs(
        times.get_load_timestamp() - datetime.now(UTC).replace(tzinfo=None)
    ) < timedelta(minutes=1)


def test_row_fingerprint_is_sha256_of_concatenated_fields(spark):
    df = create_df(
        spark,
        CHANGES,
        [
            (1, "отложен", TEN_AM, TEN_AM, "I", TEN_AM),
            (None, None, None, TEN_AM, "U", TEN_AM),
        ],
    )
    hash_inputs = [
        "1отложен16844040001684404000I1684404000",
        "#$%^&#$%^&#$%^&1684404000U1684404000",
    ]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs]
    assert values(df, digest_to_hex(row_fingerprint(df, df.columns))) == digests


def test_separator_prevents_fingerprint_collisions_across_field_boundaries(spark):
    df = create_df(spark, "id bigint, text string", [(1, "2x"), (12, "x")])
    assert len(set(values(df, row_fingerprint(df, df.columns)))) == 1
    assert len(set(values(df, row_fingerprint(df, df.columns, "|")))) == 2


def test_sampling_is_uniform_across_groups_and_independent_across_seeds(spark):
    ids_df = spark.range(100_000)
    for _, sampled_count in (
        ids_df.groupBy(F.col("id") % 10)
        .agg(F.count_if(is_sampled(["id"], 0.1, 42)))
        .collect()
    ):
        assert abs(sampled_count - 1000) <= 151
    assert (
        850
        < ids_df.where(
            is_sampled(["id"], 0.1, 42) & is_sampled(["id"], 0.1, 43)
        ).count()
        < 1150
    )
    assert [
        ids_df.where(is_sampled(["id"], fraction, 1)).count() for fraction in (0, 1)
    ] == [0, 100_000]


def test_date_dimension_matches_python_for_every_day(spark):
    date_dim_df = build_date_dimension(spark)
    days = [date(2000, 1, 1) + timedelta(offset) for offset in range(36_890)]
    assert days[-1] == date(2100, 12, 31)
    assert [tuple(row) for row in date_dim_df.collect()] == [
        (
            int(f"{day:%Y%m%d}"),
            day,
            day.year,
            (day.month + 2) // 3,
            day.month,
            day.isocalendar().week,
            day.day,
        )
        + (
            day.isoweekday(),
            day.isoweekday() < 6,
            day.isoweekday() >= 6,
            day.year + (day.month >= 4),
        )
        for day in days
    ]
    assert check_primary_key(date_dim_df, ["date_key"]).first().is_valid


def test_fiscal_year_can_start_in_any_month(spark):
    df = create_df(spark, "day date", [(date(2023, 9, 30),), (date(2023, 10, 1),)])
    assert values(df, dates.fiscal_year("day", 10)) == [2023, 2024]
    assert values(df, dates.fiscal_year("day", 1)) == [2023, 2023]
    with pytest.raises(ValueError):
        dates.fiscal_year("day", 13)


def test_working_days_between_matches_brute_force_count(spark):
    spans = [
        (date(1969, 12, 22) + timedelta(start), length)
        for start in range(7)
        for length in range(-1, 17)
    ]
    df = create_df(
        spark,
        "a date, b date",
        [(start, start + timedelta(length)) for start, length in spans],
    )
    assert values(df, dates.working_days_between("a", "b")) == [
        (
            sum((start + timedelta(day + 1)).weekday() < 5 for day in range(length))
            if length >= 0
            else None
        )
        for start, length in spans
    ]


def test_binning_and_rounding_are_exact_at_boundaries(spark):
    span = 2 * 10**17
    offsets = [
        max(0, min(span, span * step // 20 + delta))
        for step in range(21)
        for delta in (-1, 0, 1)
    ]
    df = create_df(spark, "offset bigint", [(offset,) for offset in offsets])
    bins = values(df, scaling.equal_width_bin(F.col("offset"), F.lit(span), 5))
    scaled_values = values(
        df, scaling.scale_and_round(F.col("offset"), F.lit(span), 10)
    )
    assert bins == [min(5, 1 + 5 * offset // span) for offset in offsets]
    assert scaled_values == [round(Fraction(10 * offset, span)) for offset in offsets]


def test_codes_map_to_priority_ranks_and_boolean_flags(spark):
    df = create_df(
        spark, "code string, flag string", [("atm", "1"), ("ATM", "0"), (None, None)]
    )
    assert values(df, codes.priority_rank("code", ["home", "atm"])) == [2, 3, 3]
    assert values(
        df, codes.priority_rank("code", ["home", "atm"], unlisted_first=True)
    ) == [2, 0, 0]
    assert values(df, codes.matches_like("code", "AT%")) == [True, True, None]
    assert values(df, codes.matches_like("code", "AT%", case_sensitive=True)) == [
        False,
        True,
        None,
    ]
    assert values(df, codes.is_true("flag")) == [True, False, False]
