"""Spark session helpers and the shared locations jobs write to."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

STORE_CONF = "spark.ledgerloom.store"
RUN_CONF = "spark.ledgerloom.run"


def build_session(app_name: str = "ledgerloom", master: str | None = None, **conf: str) -> SparkSession:
    """A session tuned for the library: adaptive execution with skew handling, UTC.

    On a cluster pass no ``master`` and let the launcher decide; extra settings
    go through ``conf`` with dots written as underscores-free keys, e.g.
    ``build_session(**{"spark.sql.shuffle.partitions": "2000"})``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is read from the session (``spark.checkpoint.dir``). Only when the session
    names none is a folder under the session's warehouse used instead, which on
    a cluster is shared storage as well.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_dir(spark).rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def warehouse_dir(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir")


def store_root(spark: SparkSession, name: str) -> str:
    """Root folder of a named table store: ``spark.ledgerloom.store`` or the warehouse."""
    base = spark.conf.get(STORE_CONF, None) or (warehouse_dir(spark).rstrip("/") + "/ledgerloom")
    return f"{base.rstrip('/')}/{name}"


def new_run_id() -> str:
    """A run id that sorts by start time and is unique across concurrent runs."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def run_name(spark: SparkSession) -> str:
    """The run that a job belongs to: ``spark.ledgerloom.run``, or a new one.

    A job under a run of the same name goes on with the store and the checkpoint of the one before.
    """
    return spark.conf.get(RUN_CONF, None) or new_run_id()
