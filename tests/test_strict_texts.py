"""Texts that look right at first sight: final line breaks, and padding in exported files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import parse_amount, parse_day_first_date
from ledgerloom.functions.formatting import order_number
from ledgerloom.sources.sinks import export_csv, read_csv


def test_a_final_line_break_is_not_part_of_a_value(spark):
    row = spark.createDataFrame([("1250\n", "03/01/2022\n", "PO12\n")], "a string, d string, r string")
    assert tuple(row.select(parse_amount("a"), parse_day_first_date("d"), order_number("r")).first()) == (None, None, None)


def test_exported_fields_are_quoted_where_readers_would_change_them(spark, tmp_path):
    rows = [("       500.00", 1), (None, 2), ('a "b", c', None), ("plain", 4), ("two\nlines", 5)]
    table = spark.createDataFrame(rows, "money string, n long").coalesce(1)
    path = export_csv(table, str(tmp_path / "out"))
    text = "".join(p.read_text() for p in Path(path).glob("part-*"))
    assert text == 'money,n\n"       500.00",1\n,2\n"a ""b"", c",\nplain,4\n"two\nlines",5\n'
    assert sorted(map(str, read_csv(spark, path, table.schema).collect())) == sorted(map(str, table.collect()))


def test_every_file_and_an_empty_export_have_a_header(spark, tmp_path):
    table = spark.range(100).repartition(3).select("id", F.lit("x").alias("a,b"))
    files = list(Path(export_csv(table, str(tmp_path / "many"))).glob("part-*"))
    assert len(files) == 3 and all(p.read_text().startswith('id,"a,b"\n') for p in files)
    files = Path(export_csv(table.limit(0), str(tmp_path / "none"))).glob("part-*")
    assert "".join(p.read_text() for p in files) == 'id,"a,b"\n'
