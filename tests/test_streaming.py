"""Streams over an extract split into files in arrival order, with a stop and restart."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from builders import line
from comparison import rows_of
from pyspark.sql import functions as F

from ledgerloom.operators.constraints import validate_tables
from ledgerloom.plans import jobs
from ledgerloom.plans.extraction import first_rows, prepare_staging, staging_violations
from ledgerloom.session import RUN_CONF
from ledgerloom.sources.staging import scan_staging
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import table_path

PIECES = 5


@pytest.fixture(scope="module")
def extract(spark, sf0001):
    return scan_staging(spark, table_path(sf0001, "po_staging"))


@pytest.fixture(scope="module")
def arriving(spark, sf0001, extract):
    """The extract as several files, written one after another in src_seq order."""
    folder = tempfile.mkdtemp(prefix="arriving-")
    cuts = extract.approxQuantile("src_seq", [i / PIECES for i in range(1, PIECES)], 0.0)
    edges = [None, *cuts, None]
    raw = spark.read.parquet(table_path(sf0001, "po_staging"))
    for i in range(PIECES):
        part = raw
        if edges[i] is not None:
            part = part.where(F.col("src_seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("src_seq") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/written_{i}")
        produced = [f for f in os.listdir(f"{folder}/written_{i}") if f.endswith(".parquet")][0]
        os.rename(f"{folder}/written_{i}/{produced}", f"{folder}/part-{i:03d}.parquet")
    return folder


def places(spark, name: str):
    root = tempfile.mkdtemp(prefix=f"{name}-")
    return TableStore(spark, f"{root}/store"), f"{root}/checkpoint"


class SimulatedStop(RuntimeError):
    pass


def stop_after(handle, batch: int):
    """Runs ``handle``, then fails once right after ``batch`` has been published."""
    state = {"stopped": False}

    def wrapped(df, batch_id):
        handle(df, batch_id)
        if batch_id == batch and not state["stopped"]:
            state["stopped"] = True
            raise SimulatedStop(f"stopped after batch {batch}")

    return wrapped


def natural_rows(df, drop):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


def test_named_run_goes_on_after_a_stop(spark, sf0001):
    spark.conf.set(RUN_CONF, f"test-{uuid.uuid4().hex}")
    try:
        first = rows_of(jobs.staging_daily_counts_stream_job(spark, sf0001))
        assert rows_of(jobs.staging_daily_counts_stream_job(spark, sf0001)) == first
        assert {r.rows_added for r in jobs.migrate_staging_incremental_job(spark, sf0001).collect()} != {0}
        assert {r.rows_added for r in jobs.migrate_staging_incremental_job(spark, sf0001).collect()} == {0}
    finally:
        spark.conf.unset(RUN_CONF)


def test_lookups_in_tables_not_published_yet_move_nothing(spark, extract, tmp_path):
    refs = TableStore(spark, str(tmp_path)).read("orders", "order_ref string")
    joined = extract.join(refs, "order_ref", "left_anti")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == extract.count()
