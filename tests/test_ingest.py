"""Test ingestion of text dumps and database extracts. The malformed lines are synthetic."""

from __future__ import annotations

from datetime import datetime

import pytest
from chronomart.sources.exports import parse_lines
from chronomart.sources.tables import EXPORT_LINES, ORDERS, SCHEMAS
from tests.support import create_df, stop

TIMESTAMP_STR = "2023-01-09 08:15:02.25"


def make_export_line(
    order_id="7",
    status="sent",
    created=TIMESTAMP_STR,
    operation="U",
    captured=TIMESTAMP_STR,
) -> str:
    return "\t".join([order_id, status, created, r"\N", operation, captured])


def test_parse_lines_assigns_first_matching_reject_reason(spark):
    expected_reasons = {
        make_export_line(): None,
        make_export_line(order_id=r"\N", status=""): None,
        make_export_line(order_id="-9223372036854775808"): None,
        make_export_line(order_id="0" * 30 + "7"): None,
        None: "field_count",
        make_export_line(order_id="x") + "\t": "field_count",
        make_export_line(order_id="", created="x"): "bad_id",
        make_export_line(order_id="9223372036854775808"): "bad_id",
        make_export_line(order_id="7\n"): "bad_id",
        make_export_line(created="2023-02-29 00:00:00", operation=r"\N"): "bad_time",
        make_export_line(created="0000-01-01 00:00:00"): "bad_time",
        make_export_line(captured=TIMESTAMP_STR + "Z"): "bad_time",
        make_export_line(operation="x", captured=r"\N"): "missing_required",
        make_export_line(operation="u"): "bad_operation",
    }
    parsed_rows = parse_lines(
        create_df(
            spark, EXPORT_LINES, [(0, "a.tsv", line) for line in expected_reasons]
        )
    ).collect()
    assert {row.line_txt: row.reject_reason for row in parsed_rows} == expected_reasons
    expected_timestamp = datetime(2023, 1, 9, 8, 15, 2, 250000)
    assert parsed_rows[1][4:] == (
        None,
        "",
        expected_timestamp,
        None,
        "U",
        expected_timestamp,
    )
    assert all(row[4:] == (None,) * 6 for row in parsed_rows if row.reject_reason)
