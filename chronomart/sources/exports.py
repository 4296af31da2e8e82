"""Parsing of change log text exports: one change per line, with six tab-separated fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronomart.functions.columns import first_matching_label
from chronomart.operators.cdc import OPERATIONS

NULL_FIELD = "\\N"

_FIELDS = (
    "order_id",
    "status_nm",
    "create_dttm",
    "update_dttm",
    "operation_cd",
    "updated_dttm",
)
_TIME_FIELDS = ("create_dttm", "update_dttm", "updated_dttm")
# Spark's casts also accept padding, signs, time zones and short forms, so validate the format before casting.
_ID_PATTERN = r"\A-?[0-9]+\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3])(:[0-5][0-9]){2}(\.[0-9]{1,6})?\z"


def to_export_lines(text_df: DataFrame) -> DataFrame:
    """Map a batch or streaming `text` source to the export line schema. `line_id` is null and `file_nm` is the path."""
    return text_df.selectExpr(
        "bigint(NULL) AS line_id", "_metadata.file_path AS file_nm", "value AS line_txt"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add `reject_reason` and the six typed change log columns, which are all null for rejected lines.

    There is no trimming, quoting or escaping, and only `NULL_FIELD` is parsed as null. IDs are 64-bit integers.
    Timestamps look like `2023-01-09 08:15:02`, with up to six fractional digits. Each line requires a capture
    timestamp and one of the three operation codes.
    """
    fields = F.col("_fields")
    null_field = F.lit(NULL_FIELD)
    raw_cols = {
        name: F.nullif(F.get(fields, index), null_field)
        for index, name in enumerate(_FIELDS)
    }
    typed_cols = dict(raw_cols)
    typed_cols["order_id"] = F.when(
        raw_cols["order_id"].rlike(_ID_PATTERN), raw_cols["order_id"].try_cast("bigint")
    )
    for name in _TIME_FIELDS:
        typed_cols[name] = F.when(
            raw_cols[name].rlike(_TIMESTAMP_PATTERN),
            raw_cols[name].try_cast("timestamp_ntz"),
        )

    invalid_id, *invalid_timestamps = (
        raw_cols[name].isNotNull() & F.isnull(name)
        for name in ("order_id", *_TIME_FIELDS)
    )
    reject_reason = first_matching_label(
        {
            "field_count": fields.isNull() | (F.size(fields) != len(_FIELDS)),
            "bad_id": invalid_id,
            "bad_time": F.greatest(*invalid_timestamps),
            "missing_required": F.isnull("operation_cd") | F.isnull("updated_dttm"),
            "bad_operation": ~F.col("operation_cd").isin(*OPERATIONS),
        }
    )
    is_valid = F.isnull("reject_reason")
    # `explode` blocks predicate pushdown on `reject_reason`. Without it, the optimizer would inline the
    # split into every condition, and each line would be split dozens of times.
    return (
        lines.withColumn("_fields", F.split("line_txt", "\t"))
        .withColumns(typed_cols)
        .withColumn("reject_reason", F.explode(F.array(reject_reason)))
        .select(
            *lines.columns,
            "reject_reason",
            *(F.when(is_valid, F.col(name)).alias(name) for name in _FIELDS),
        )
    )
