"""Readers for the four normalized tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class ProcurementTables:
    """The four normalized tables of one load."""

    supplier_data: DataFrame
    order_summary: DataFrame
    order_line_details: DataFrame
    invoice_payment: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in TABLE_SCHEMAS}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str) -> ProcurementTables:
    """Reads the four normalized tables from one folder, lazily."""
    return ProcurementTables(**{name: read_table(spark, data_dir, name) for name in TABLE_SCHEMAS})


def read_staging_path(data_dir: str) -> str:
    return table_path(data_dir, "po_staging")
