"""Reading the stored tables of a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "instruments",
    "contract_master",
    "cash_bars",
    "futures_bars",
    "bar_payloads",
    "cash_eod",
    "delivery_report",
    "futures_eod",
    "participant_positions",
    "landed_payloads",
    "report_files",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a warehouse folder, stored as ``<root>/<name>.parquet``.

    The scan is lazy: Catalyst prunes columns and pushes filters into it.
    """
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
