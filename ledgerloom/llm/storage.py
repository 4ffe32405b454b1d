"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.session import checkpoint_dir

#: Folders that the operator now running has written.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def written(table: DataFrame) -> DataFrame:
    """The table, written once under the session's checkpoint folder and read back.

    Later steps start from the files, so a lost executor costs none of the work before.
    """
    path = f"{checkpoint_dir(table.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    table.write.parquet(path)
    if _made.get() is not None:
        _made.get().append(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def leaves_only_its_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Makes an operator write its result, then remove the intermediate tables of this call.

    Nothing is removed that the call hasn't written itself, and nothing if it fails.
    """

    @functools.wraps(operator)
    def run(*args, **options) -> DataFrame:
        made: list[str] = []
        outer = _made.set(made)
        try:
            result = operator(*args, **options)
        finally:
            _made.reset(outer)
        result = written(result)
        _remove(result.sparkSession, made)
        return result

    return run


def _remove(spark: SparkSession, folders: list[str]) -> None:
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
