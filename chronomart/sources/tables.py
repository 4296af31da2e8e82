"""Input table schemas and the readers that apply them."""

from __future__ import annotations

from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.sources.files import HadoopFileSystem

_ORDER_SCHEMA = "order_id bigint, status_nm string, create_dttm timestamp_ntz, update_dttm timestamp_ntz"
_PERIOD_SCHEMA = "effective_from_date date, effective_to_date date"

ORDERS = "order_data"
INITIAL_ORDERS = "order_data_initial"
CHANGES = "order_data_changes"
REQUESTS = "order_requests"
EXPORT_LINES = "order_change_export"
EVENTS = "events"
PARTIES = "counterparty"
PARTY_TYPES = "dict_counterparty_type_cd"
LINKS = "counterparty_x_uniq_counterparty"
CONTACTS = "counterparty_contact"

SCHEMAS = {
    ORDERS: _ORDER_SCHEMA,
    INITIAL_ORDERS: _ORDER_SCHEMA,
    CHANGES: f"{_ORDER_SCHEMA}, operation_cd string, updated_dttm timestamp_ntz",
    REQUESTS: "request_id bigint, action_cd string, order_id bigint, status_no int, "
    "requested_dttm timestamp_ntz",
    EXPORT_LINES: "line_id bigint, file_nm string, line_txt string",
    EVENTS: "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string",
    PARTIES: f"counterparty_rk bigint, counterparty_type_cd bigint, src_cd string, {_PERIOD_SCHEMA}",
    PARTY_TYPES: f"counterparty_type_cd bigint, counterparty_type_desc string, {_PERIOD_SCHEMA}",
    LINKS: "counterparty_rk bigint, uniq_counterparty_rk bigint, src_cd string",
    CONTACTS: "counterparty_rk bigint, contact_desc string, contact_type_cd string, "
    f"contact_quality_code string, trust_system_flg boolean, src_cd string, {_PERIOD_SCHEMA}",
}


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a Parquet file or folder using the declared schema of `table`."""
    return spark.read.schema(SCHEMAS[table]).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `<data_dir>/<table>.parquet` using its declared schema."""
    return read_path(spark, f"{data_dir}/{table}.parquet", table)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables from `data_dir`."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_file_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the declared schema of `table`."""
    return spark.readStream.schema(SCHEMAS[table]).parquet(folder)


def compute_data_version(df: DataFrame) -> str:
    """Return a fingerprint that changes when the data does.

    A plain file scan is fingerprinted by file paths and modification times, anything else by a row checksum.
    """
    if df._jdf.queryExecution().analyzed().children().isEmpty() and (
        uris := df.inputFiles()
    ):
        paths = sorted(map(unquote, uris))
        fs = HadoopFileSystem(df.sparkSession, paths[0])
        return sha256(
            repr([(path, fs.modified_at(path)) for path in paths]).encode()
        ).hexdigest()
    # `xxhash64` skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).cast("decimal(19,0)")
    return df.agg(F.concat_ws(":", F.count("*"), F.sum(row_hash))).first()[0]
