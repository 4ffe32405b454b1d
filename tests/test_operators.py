"""Generic operators: dense ids, running maxima, top-k, components, CSV round trip."""

from __future__ import annotations

import glob
import os
import random
import tempfile
from pyspark.sql import Row
from pyspark.sql import functions as F

from ledgerloom.operators.dedup import keep_first
from ledgerloom.operators.graph import connected_components
from ledgerloom.operators.joins import with_key_in, with_possible_match, without_key_in
from ledgerloom.operators.ranking import nth_row, top_per_group, top_rows
from ledgerloom.sources.sinks import export_csv, read_csv


def test_keep_first_treats_null_as_a_key(spark):
    df = spark.createDataFrame([(None, 3, "c"), (None, 1, "a"), ("k", 2, "b")], "k string, seq long, v string")
    got = sorted((r["k"] or "", r["v"]) for r in keep_first(df, ["k"], "seq").collect())
    assert got == [("", "a"), ("k", "b")]


def test_top_k_and_nth(spark):
    df = spark.createDataFrame([(i, i % 5) for i in range(100)], "x long, g long")
    top = top_rows(df, [F.col("x").desc()], 3).collect()
    assert [(r["position"], r["x"]) for r in top] == [(1, 99), (2, 98), (3, 97)]
    assert nth_row(df, [F.col("x").desc()], 2).first()["x"] == 98
    assert nth_row(df.limit(1), [F.col("x").desc()], 2).count() == 0
    per = top_per_group(df, ["g"], [F.col("x").desc()], 2).collect()
    assert sorted((r["g"], r["position"], r["x"]) for r in per)[:2] == [(0, 1, 95), (0, 2, 90)]


def test_connected_components_follow_chains(spark):
    # a long chain 1-2-...-40 through alternating keys, plus a star and a loner
    edges = [Row(node=i, key=f"k{i}") for i in range(1, 41)] + [Row(node=i + 1, key=f"k{i}") for i in range(1, 40)]
    edges += [Row(node=100 + i, key="hub") for i in range(5)] + [Row(node=500, key="alone")]
    labels = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(edges)).collect()}
    assert all(labels[i] == 1 for i in range(1, 41))
    assert all(labels[100 + i] == 100 for i in range(5))
    assert labels[500] == 500


def test_csv_round_trip_keeps_padding_and_quotes(spark):
    # made-up report rows with the awkward characters CSV must carry
    rows = [
        (1, "JAN-2022", 'Quote "Inc", Ltd', "    10,000.00", " lead", "INV_1", "          .00", "OK"),
        (2, "FEB-2022", "Line\nBreak", "#############", "trail ", None, None, "To verify"),
    ]
    df = spark.createDataFrame(
        rows,
        "order_reference long, order_period string, supplier_name string, order_total_amount string, "
        "order_status string, invoice_reference string, invoice_total_amount string, action string",
    )
    path = tempfile.mkdtemp(prefix="csv-") + "/report"
    export_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect())
    first_file = [p for p in sorted(glob.glob(path + "/part-*.csv")) if os.path.getsize(p) > 0][0]
    with open(first_file, encoding="utf-8") as fh:
        header = fh.readline()
    assert header.strip() == ",".join(df.columns)


def test_few_keys_are_found_without_moving_the_rows(spark):
    rows = spark.createDataFrame([(k, None if k % 97 == 0 else f"r{k}") for k in range(6000)], "k long, ref string")
    keys = spark.createDataFrame([(f"r{k}",) for k in range(0, 9000, 50)], "ref string")
    wanted = {k for k in range(0, 6000, 50) if k % 97}
    assert {r.k for r in with_key_in(rows, "ref", keys).collect()} == wanted
    assert sorted(r.k for r in without_key_in(rows, "ref", keys).collect()) == [k for k in range(6000) if k not in wanted]
    assert 0 < with_possible_match(rows, "ref", keys).where("_possible").count() < 1000
    assert with_key_in(rows, "ref", keys.limit(0)).isEmpty() and without_key_in(rows, "ref", keys.limit(0)).count() == 6000
