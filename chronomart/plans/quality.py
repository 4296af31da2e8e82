"""Primary key checks for the source tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronomart.operators.constraints import check_primary_key
from chronomart.sources import tables

PRIMARY_KEYS = {
    tables.ORDERS: ("order_id",),
    tables.CHANGES: ("order_id", "operation_cd", "updated_dttm"),
    tables.PARTIES: ("counterparty_rk", "effective_from_date"),
    tables.PARTY_TYPES: ("counterparty_type_cd", "effective_from_date"),
    tables.LINKS: ("counterparty_rk", "src_cd"),
    tables.CONTACTS: (
        "counterparty_rk",
        "contact_type_cd",
        "contact_desc",
        "effective_from_date",
    ),
}


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and duplicate primary keys in each source table."""
    checks = (
        check_primary_key(
            tables.read_table(spark, data_dir, table), key_columns
        ).select(F.lit(table).alias("table_nm"), "*")
        for table, key_columns in PRIMARY_KEYS.items()
    )
    return reduce(DataFrame.unionByName, checks)
