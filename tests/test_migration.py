"""The load: validated output, repeat loads, batches and partitioning."""

from __future__ import annotations

import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

import pytest
from builders import header, line, staging
from comparison import rows_of

from ledgerloom.operators.constraints import validate_tables
from ledgerloom.plans.extraction import LINE_KEY, first_rows, first_rows_of, prepare_staging
from ledgerloom.sources.sinks import append_new_rows
from ledgerloom.sources.staging import scan_staging
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import table_path

NATURAL_KEYS = {
    "supplier_data": ["supplier_name", "supp_contact_name"],
    "order_summary": ["order_ref"],
    "order_line_details": ["order_ref", "order_description", "order_line_amount"],
}


def fresh_store(spark) -> TableStore:
    return TableStore(spark, tempfile.mkdtemp(prefix="store-"))


@pytest.fixture(scope="module")
def staged(spark, sf0001):
    return scan_staging(spark, table_path(sf0001, "po_staging"))


def natural(tables, name):
    df = tables.as_dict()[name]
    return sorted(tuple(r) for r in df.select(*NATURAL_KEYS[name]).collect())


def test_store_keeps_uncommitted_runs_invisible(spark):
    store = fresh_store(spark)
    df = spark.range(3).withColumnRenamed("id", "x")
    run = store.begin()
    run.write("t", df, mode="replace")
    assert store.paths("t") == []
    run.commit()
    assert store.read("t", df.schema).count() == 3
    run2 = store.begin()
    run2.write("t", df, mode="append")
    run2.commit()
    assert store.read("t", df.schema).count() == 6
    run3 = store.begin()
    run3.write("t", df.limit(1), mode="replace")
    run3.commit()
    assert store.read("t", df.schema).count() == 1
    assert os.path.isdir(run.folder)  # replaced versions stay on disk; nothing is deleted


def test_append_new_rows_appends_each_key_once(spark):
    store = fresh_store(spark)
    first = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v long")
    assert append_new_rows(first, store, "t", ["k"]).count() == 3
    again = spark.createDataFrame([("a", 9), ("c", 4), (None, 5)], "k string, v long")
    assert sorted(r["k"] for r in append_new_rows(again, store, "t", ["k"]).collect()) == ["c"]
    assert store.read("t", first.schema).count() == 4


def test_a_commit_leaves_the_unfinished_files_of_another_commit(spark):
    store = fresh_store(spark)
    unfinished = os.path.join(store.log_dir, "_temporary", "0", "task")
    os.makedirs(unfinished)
    run = store.begin()
    run.write("numbers", spark.range(3))
    run.commit()
    assert os.path.isdir(unfinished)
    assert store.read("numbers", "id long").count() == 3


def test_commits_at_the_same_time_are_all_published(spark):
    store = fresh_store(spark)

    def publish(number: int) -> None:
        run = store.begin()
        run.attach(f"table_{number}", f"/nowhere/{number}")
        run.commit()

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(publish, range(16)))
    assert len(store.tables()) == 16


def test_loaded_keys_leave_out_their_rows_in_the_same_aggregate(spark):
    rows = [header(1, 1), line(2, 1, 1, order_description=None), line(3, 1, 2)]
    prep = prepare_staging(staging(spark, rows))
    want = first_rows(prep).where("src_seq <> 2 or kind <> 'line'")
    known = first_rows_of(first_rows(prep).where("src_seq = 2"), "line").select(*LINE_KEY)
    found = first_rows(prep, loaded={"line": known.union(known)})
    assert rows_of(found) == rows_of(want)
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
