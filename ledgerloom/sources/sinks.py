"""Sinks: report refresh, CSV export and named views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.operators.joins import missing_rows
from ledgerloom.sources.store import TableStore

# How to read the files that export_csv writes: header line, fields quoted when
# they hold a comma, quote, line break or edge spaces, inner quotes doubled,
# NULL as an empty field, UTF-8.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def refresh_report(df: DataFrame, store: TableStore, table: str) -> DataFrame:
    """Replaces the contents of a report table and returns the published rows."""
    run = store.begin()
    run.write(table, df, mode="replace")
    run.commit()
    return store.read(table, df.schema)


def append_new_rows(df: DataFrame, store: TableStore, table: str, keys: list[str]) -> DataFrame:
    """Appends the rows of ``df`` whose key the table does not hold yet; returns them.

    The new rows are written before they are published, so the anti-join never
    sees its own output, and a rerun with the same rows appends nothing.
    """
    existing = store.read(table, df.schema)
    new = missing_rows(df, existing, keys)
    run = store.begin()
    path = run.write(table, new, mode="append")
    run.commit()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Names a DataFrame so SQL and other reports can scan it."""
    df.createOrReplaceTempView(name)
    return df


def export_csv(df: DataFrame, path: str) -> str:
    """Writes ``df`` as a folder of CSV files, each with a header line.

    Spark's CSV writer leaves fields with edge spaces bare, which other readers
    trim, so the lines are put together here. The first row of each task brings
    the header; a table without rows gives a file with the header alone.
    """
    header = ",".join(_quoted(name) for name in df.columns)
    fields = [F.coalesce(_quoted_field(F.col(f"`{c}`").cast("string")), F.lit("")) for c in df.columns]
    row_in_task = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lines = df.select(row_in_task.alias("_row"), F.concat_ws(",", *fields).alias("_line"))
    lines = lines.select(F.explode(F.when(F.col("_row") == 0, F.array(F.lit(header), "_line")).otherwise(F.array("_line"))).alias("value"))
    if df.isEmpty():
        lines = df.sparkSession.createDataFrame([(header,)], "value string").coalesce(1)
    lines.write.mode("errorifexists").option("lineSep", "\n").text(path)
    _name_as_csv(df.sparkSession, path)
    return path


def _name_as_csv(spark: SparkSession, folder: str) -> None:
    """Gives the text files just written to ``folder`` the ending that says what they hold."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    for status in files.listStatus(path):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            files.rename(status.getPath(), spark._jvm.org.apache.hadoop.fs.Path(path, name[:-4] + ".csv"))


def _quoted(text: str) -> str:
    needs = any(c in text for c in ',"\r\n') or text != text.strip()
    return '"' + text.replace('"', '""') + '"' if needs else text


def _quoted_field(value: Column) -> Column:
    needs = value.rlike(r'[,"\r\n]|^\s|\s\z')
    return F.when(needs, F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(value)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a CSV folder written by :func:`export_csv` with standard CSV rules.

    An empty field reads as NULL; Spark's reader does not tell a quoted empty
    string from an empty field, so text columns should not hold ''.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
