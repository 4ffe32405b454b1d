"""Joins between the extract and the normalized tables, and among the tables.

All are equi-joins; the join method is left to Catalyst and adaptive execution,
which broadcasts a side only once its measured size is below the threshold and
splits skewed partitions (one supplier may own a third of all orders) otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_supplier_ids(headers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Each header row with the id of every supplier of its exact name and contact name.

    NULL matches nothing; a key held by several suppliers gives one row per id.
    """
    s = suppliers.select(
        F.col("supplier_name").alias("_name"), F.col("supp_contact_name").alias("_contact"), "supplier_id"
    )
    cond = (headers["supplier_name"] == s["_name"]) & (headers["supp_contact_name"] == s["_contact"])
    return headers.join(s, cond, "inner").drop("_name", "_contact")


def resolve_order_line_ids(invoiced: DataFrame, lines: DataFrame) -> DataFrame:
    """Each invoiced line row with the id of every loaded line of equal reference,
    description and parsed amount (``line_amount`` on the left)."""
    ln = lines.select(
        F.col("order_ref").alias("_ref"),
        F.col("order_description").alias("_desc"),
        F.col("order_line_amount").alias("_amount"),
        "order_line_id",
    )
    cond = (
        (invoiced["order_ref"] == ln["_ref"])
        & (invoiced["order_description"] == ln["_desc"])
        & (invoiced["line_amount"] == ln["_amount"])
    )
    return invoiced.join(ln, cond, "inner").drop("_ref", "_desc", "_amount")


def missing_rows(df: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose key equals no key of ``existing`` (NULL equals NULL)."""
    ex = existing.select(*[F.col(k).alias(f"_x_{k}") for k in keys])
    cond = None
    for k in keys:
        term = df[k].eqNullSafe(ex[f"_x_{k}"])
        cond = term if cond is None else cond & term
    return df.join(ex, cond, "left_anti")


#: A key bitmap's bits for each key, and at most: 16 MB.
BITS_PER_KEY, MOST_BITS = 16, 1 << 27


def with_possible_match(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Adds ``_possible``: false where no key equals the row's value, true where one does or may.

    Without moving the rows. ``keys`` has one column and is read twice. Every task gets a bitmap of
    the keys' hashes, much smaller than the keys. About one in sixteen of the other rows is true by
    chance, and more if the keys are too many for the largest bitmap, so an exact join has to follow.
    """
    bits = min(BITS_PER_KEY * keys.count() + 1, MOST_BITS)

    def place(key: str):
        return F.pmod(F.xxhash64(key), F.lit(bits)) + 1

    marked = keys.select(place(keys.columns[0]).alias("_place"))
    bitmaps = marked.groupBy(F.bitmap_bucket_number("_place").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bitmap")
    )
    position = F.bitmap_bit_position(place(column))
    byte = F.substring("_bitmap", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))
    bit = F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), position.bitwiseAND(F.lit(7)).cast("int"))
    found = rows.join(F.broadcast(bitmaps), F.bitmap_bucket_number(place(column)) == F.col("_bucket"), "left")
    return found.select(*rows.columns, F.coalesce(bit == 1, F.lit(False)).alias("_possible"))


def with_key_in(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose value equals one of few ``keys`` (one column); hardly any others are moved."""
    possible = with_possible_match(rows, column, keys).where("_possible").drop("_possible")
    return possible.join(keys.toDF("_key"), F.col(column) == F.col("_key"), "left_semi")


def without_key_in(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows whose value equals none of few ``keys`` (one column), NULL included; hardly any are moved."""
    flagged = with_possible_match(rows, column, keys)
    possible = flagged.where("_possible").join(keys.toDF("_key"), F.col(column) == F.col("_key"), "left_anti")
    return flagged.where("not _possible").unionByName(possible).drop("_possible")


def join_order_invoices(
    orders: DataFrame, suppliers: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Orders with their supplier, their lines by parent reference and each line's payment.

    Inner joins: anything without a partner vanishes, and a repeated order row
    repeats its rows. Lines meet payments first (both keyed by line id), then
    orders by parent reference, then the supplier dimension.
    """
    paid_lines = lines.select("order_line_id", "order_parent_ref").join(
        payments.select("order_line_id", "payment_id", "invoice_reference", "invoice_amount", "invoice_status"),
        "order_line_id",
    )
    with_orders = orders.select(
        "order_ref", "order_date", "supplier_id", "order_total_amount", "order_status"
    ).join(paid_lines, F.col("order_ref") == F.col("order_parent_ref"))
    with_suppliers = with_orders.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    return with_suppliers.select(
        "order_ref",
        "order_date",
        "supplier_id",
        "supplier_name",
        "order_total_amount",
        "order_status",
        "order_line_id",
        "payment_id",
        "invoice_reference",
        "invoice_amount",
        "invoice_status",
    )


def join_suppliers_by_name(details: DataFrame, suppliers: DataFrame, name_col: str = "supplier_name") -> DataFrame:
    """Pairs each row with every supplier whose name matches ignoring case (no trimming).

    A name shared by several contacts pairs each row once per contact.
    """
    s = suppliers.select(
        F.upper("supplier_name").alias("_upper_name"),
        "supplier_id",
        "supp_contact_name",
        "supp_mobile_number",
        "supp_phone_number",
    )
    return details.join(s, F.upper(details[name_col]) == s["_upper_name"], "inner").drop("_upper_name")
