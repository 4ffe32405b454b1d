"""Forecasts how much each supplier will invoice in the coming months.

Past orders show after how many months their lines are invoiced. Recent lines without an invoice
aren't late yet: they count as "not so far", for the months that have passed, and not as "never".
With these odds, lines still open are spread over the coming months, and so are the orders that
are expected next.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.commitments import ordered_lines
from ledgerloom.sources.tables import ProcurementTables

#: New orders are expected at the average of this many months.
USUAL_MONTHS = 12


def last_full_month(t: ProcurementTables) -> _dt.date | None:
    """The first day of the last month whose orders are all there; None without orders."""
    latest = t.order_summary.agg(F.max("order_date")).first()[0]
    if latest is None:
        return None
    ends = (latest + _dt.timedelta(days=1)).day == 1
    return latest.replace(day=1) if ends else (latest.replace(day=1) - _dt.timedelta(days=1)).replace(day=1)


def chances_by_month(cohorts: list, horizon: int) -> list[tuple[int, int, float]]:
    """(age, ahead, chance): how likely a line of so many months is invoiced so many months ahead.

    ``cohorts`` has (age, delay, amount, invoiced): what was ordered ``age`` months ago and invoiced after
    ``delay`` months, or not so far (None). A line is at risk in every month up to its invoice or
    to today. Ages below 0 are orders yet to come. Invoices can be for less than the line, so the
    chance is of the amount: it counts the share of billed lines that is invoiced.
    """
    at_risk, billed = defaultdict(float), defaultdict(float)
    for age, delay, amount, _ in cohorts:
        for month in range((age if delay is None else delay) + 1):
            at_risk[month] += amount
        if delay is not None:
            billed[delay] += amount
    share = sum(invoiced for _, delay, _, invoiced in cohorts if delay is not None) / (sum(billed.values()) or 1.0)
    oldest = max(at_risk, default=-1)
    odds = []
    for age in range(-horizon, oldest + 1):
        left = 1.0
        for ahead in range(max(1, -age), horizon + 1):
            risk = at_risk[age + ahead]
            chance = billed[age + ahead] / risk if risk else 0.0
            odds.append((age, ahead, share * left * chance))
            left *= 1 - chance
    return odds


def invoice_forecast(t: ProcurementTables, as_of: _dt.date | None = None, horizon: int = 3) -> DataFrame:
    """Expected invoices per supplier for the ``horizon`` months after the month of ``as_of``.

    Only orders and invoices up to the end of that month count; by default it is the last month with
    all its orders. Returns supplier_id, invoice_month (its first day), what comes from lines still
    open and from new orders, and the sum. Cancelled lines, and lines without an amount or an order
    date, are left out. Without orders there is no forecast.
    """
    spark = t.order_summary.sparkSession
    month = (as_of or last_full_month(t) or _dt.date(1970, 1, 1)).replace(day=1)
    now = F.lit(month)
    between = lambda later, earlier: F.months_between(F.trunc(later, "month"), F.trunc(earlier, "month")).cast("int")
    months_late = between(F.col("invoice_date"), F.col("order_date"))
    delay = F.when(months_late < 0, 0).otherwise(months_late)
    lines = (
        ordered_lines(t)
        .withColumn("age", between(now, F.col("order_date")))
        .where("age >= 0 AND order_line_amount > 0")
        .select("supplier_id", "age", F.when(delay <= F.col("age"), delay).alias("delay"), F.col("order_line_amount").cast("double").alias("amount"), F.coalesce(F.col("invoiced_amount").cast("double"), F.lit(0.0)).alias("invoiced"))
    )
    # From here on there is one row per supplier, age and delay, whatever the number of lines.
    groups = lines.groupBy("supplier_id", "age", "delay").agg(F.sum("amount").alias("amount"), F.sum("invoiced").alias("invoiced"))
    # By age and delay alone: as many rows as the square of the months since the first order.
    cohorts = [tuple(r) for r in groups.groupBy("age", "delay").agg(F.sum("amount"), F.sum("invoiced")).collect()]
    odds = spark.createDataFrame(chances_by_month(cohorts, horizon), "age int, ahead int, chance double")

    months = min(USUAL_MONTHS, max((age for age, *_ in cohorts), default=0) + 1)
    usual = groups.where(F.col("age") < months).groupBy("supplier_id").agg((F.sum("amount") / months).alias("amount"))
    coming = usual.select("supplier_id", F.explode(F.sequence(F.lit(-horizon), F.lit(-1))).alias("age"), F.lit(0.0).alias("waiting"), F.col("amount").alias("new"))
    waiting = groups.where("delay IS NULL").select("supplier_id", "age", F.col("amount").alias("waiting"), F.lit(0.0).alias("new"))
    expected = lambda amount: F.sum(F.col(amount) * F.col("chance"))
    return (
        waiting.unionByName(coming)
        .join(F.broadcast(odds), "age")
        .groupBy("supplier_id", F.add_months(now, F.col("ahead")).alias("invoice_month"))
        .agg(expected("waiting").alias("from_open_lines"), expected("new").alias("from_new_orders"))
        .withColumn("expected_amount", F.col("from_open_lines") + F.col("from_new_orders"))
    )
