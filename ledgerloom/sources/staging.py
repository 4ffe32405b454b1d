"""Reading the flat purchase-order extract with its declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.functions.cleaning import blank_to_null
from ledgerloom.schemas import STAGING_SCHEMA, STAGING_TEXT_COLUMNS


class SchemaMismatchError(ValueError):
    """Raised when a source's columns or types differ from the declared schema."""


def _shape(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def check_schema(actual: StructType, declared: StructType, what: str) -> None:
    """Raises unless ``actual`` has exactly the declared column names and types, in order."""
    if _shape(actual) != _shape(declared):
        raise SchemaMismatchError(
            f"{what}: columns {_shape(actual)} differ from the declared {_shape(declared)}"
        )


def normalize_staging(df: DataFrame) -> DataFrame:
    """Checks an extract DataFrame against the declared schema and maps '' to NULL.

    Every other value, white space and case included, is kept as it is.
    """
    check_schema(df.schema, STAGING_SCHEMA, "staging extract")
    return df.select(
        F.col("src_seq"),
        F.col("extracted_at"),
        *[blank_to_null(c).alias(c) for c in STAGING_TEXT_COLUMNS],
    )


def scan_staging(spark: SparkSession, source: str, fmt: str = "parquet", partitions: int | None = None) -> DataFrame:
    """Scans the extract at ``source``, enforcing the declared schema.

    The files' own schema is checked first (merged over all files, so one odd
    file is caught); the data is then read with the declared schema so that
    Catalyst can prune columns and push filters into the scan. ``partitions``
    shuffles the rows into so many parts, for an extract of one or a few row
    groups, which a single task would clean otherwise.
    """
    found = spark.read.format(fmt).option("mergeSchema", "true").load(source).schema
    check_schema(found, STAGING_SCHEMA, f"staging extract at {source}")
    rows = spark.read.format(fmt).schema(STAGING_SCHEMA).load(source)
    return normalize_staging(rows.repartition(partitions, "src_seq") if partitions else rows)
