"""A folder of parquet tables published through an append-only commit log.

Each run writes its tables into its own folder, ``<root>/runs/<run_id>/<table>``,
and only then appends one JSON file to ``<root>/_log`` naming what it wrote.
Readers take only what the log names, so:

* several tables written by one run appear together or not at all;
* a run that dies half way leaves folders nobody reads;
* a table is replaced by logging a new full version ("replace"), never by
  deleting files, and grown by logging extra folders ("append");
* a streaming batch that is replayed logs the same ``batch_key`` again and
  readers keep only its latest entry, so no batch counts twice.

Existing parquet locations (for example tables an earlier system loaded) can be
attached to the log without copying them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerloom.session import new_run_id, store_root

#: Tables take about three quarters of the space that they need with Spark's default.
COMPRESSION = "zstd"

_LOG_SCHEMA = StructType(
    [
        StructField("run_id", StringType()),
        StructField("table", StringType()),
        StructField("path", StringType()),
        StructField("mode", StringType()),
        StructField("batch_key", StringType()),
    ]
)


@dataclass
class Run:
    """One unit of publication: tables written now, visible after ``commit``."""

    store: TableStore
    run_id: str
    entries: list[dict] = field(default_factory=list)

    @property
    def folder(self) -> str:
        return f"{self.store.root}/runs/{self.run_id}"

    def write(self, table: str, df: DataFrame, mode: str = "append", batch_key: str | None = None) -> str:
        """Writes ``df`` as this run's part of ``table``; returns the folder written."""
        path = f"{self.folder}/{table}"
        df.write.mode("errorifexists").parquet(path, compression=COMPRESSION)
        self.attach(table, path, mode=mode, batch_key=batch_key)
        return path

    def attach(self, table: str, path: str, mode: str = "append", batch_key: str | None = None) -> None:
        """Names an existing parquet location as this run's part of ``table``."""
        if mode not in ("append", "replace"):
            raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
        self.entries.append(
            {"run_id": self.run_id, "table": table, "path": path, "mode": mode, "batch_key": batch_key}
        )

    def commit(self) -> None:
        """Publishes everything this run wrote, in one log file.

        The file is written in the run's own folder and then moved into the log, because Spark
        writers that share a folder remove each other's unfinished files.
        """
        if not self.entries:
            return
        spark = self.store.spark
        unpublished = f"{self.folder}/_log-{uuid.uuid4().hex}"
        spark.createDataFrame(self.entries, schema=_LOG_SCHEMA).coalesce(1).write.json(unpublished)
        path = spark._jvm.org.apache.hadoop.fs.Path
        log_dir = path(self.store.log_dir)
        files = log_dir.getFileSystem(spark._jsc.hadoopConfiguration())
        files.mkdirs(log_dir)
        for status in files.listStatus(path(unpublished)):
            name = status.getPath().getName()
            if name.startswith("part-") and not files.rename(status.getPath(), path(log_dir, name)):
                raise OSError(f"could not publish {status.getPath()} in {self.store.log_dir}")


class TableStore:
    """Tables under one root folder, published through an append-only log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_dir = f"{self.root}/_log"

    def begin(self) -> Run:
        return Run(self, new_run_id())

    def log(self) -> DataFrame:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).json(self.log_dir)
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def paths(self, table: str, before_batch: str | None = None, entries: list | None = None) -> list[str]:
        """Folders that make up ``table`` now: the last replace and every later append.

        With ``before_batch``, entries of that batch key and later keys of the same
        stream are left out: the state a replayed batch must start from.
        ``entries`` is a log already read (see :meth:`snapshot`).
        """
        if entries is None:
            rows = self.log().where(F.col("table") == table).collect()
        else:
            rows = [r for r in entries if r["table"] == table]
        if before_batch is not None:
            stream = before_batch.rsplit(":", 1)[0] + ":"
            rows = [
                r for r in rows
                if not (r["batch_key"] and r["batch_key"].startswith(stream) and r["batch_key"] >= before_batch)
            ]
        latest: dict[str, dict] = {}
        for row in sorted(rows, key=lambda r: r["run_id"]):
            key = row["batch_key"] or f"run:{row['run_id']}:{row['path']}"
            latest[key] = row.asDict()
        entries = sorted(latest.values(), key=lambda r: r["run_id"])
        start = 0
        for i, entry in enumerate(entries):
            if entry["mode"] == "replace":
                start = i
        return [e["path"] for e in entries[start:]]

    def tables(self) -> list[str]:
        return sorted({r["table"] for r in self.log().select("table").distinct().collect()})

    def snapshot(self) -> list:
        """The log as it stands now, read once, for consistent reads of several tables."""
        return self.log().collect()

    def read(self, table: str, schema: StructType | str, before_batch: str | None = None,
             entries: list | None = None) -> DataFrame:
        """The current rows of ``table``; an empty DataFrame when nothing is published."""
        paths = self.paths(table, before_batch, entries)
        if not paths:
            return no_rows(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_batch_keys(self, table: str) -> DataFrame:
        """Committed (batch_key, path) pairs of a table, latest entry per key."""
        return self.log().where(F.col("table") == table).where(F.col("batch_key").isNotNull())


def no_rows(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """A table without rows. Its filter tells Spark so before it runs, and joins with it move nothing."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def written(rows: DataFrame, job: str) -> DataFrame:
    """The rows, written once to a folder of their own, so that later steps don't compute them again."""
    path = f"{store_root(rows.sparkSession, job)}/{new_run_id()}"
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
