"""Dated versions of each supplier's details, and the version that each order was placed under.

The load keeps a supplier's first row only. Here every reported change counts. A supplier can own a
third of the extract, so no step sorts all its rows: rows are cut by hour, what one hour leaves to
the next is worked out on one row per supplier and hour, and put in front of the hour's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dedup import null_safe_join_condition
from ledgerloom.plans.extraction import SUPPLIER_KEY, kept_headers
from ledgerloom.sources.store import Run

DETAILS = ["supp_address", "supp_mobile_number", "supp_phone_number", "supp_email"]
ARRIVAL = ["extracted_at", "src_seq"]


def reported_details(prep: DataFrame) -> DataFrame:
    """Each row's supplier, arrival and the details that it reports; NULL reports nothing."""
    number = lambda c: F.when(F.col(c).rlike(r"^[0-9]{7,8}\z"), F.col(c))
    return prep.select(
        *SUPPLIER_KEY,
        *ARRIVAL,
        "supp_address",
        number("mobile_number").alias("supp_mobile_number"),
        number("phone_number").alias("supp_phone_number"),
        F.when(F.col("supp_email").like("%@%.%"), F.lower("supp_email")).alias("supp_email"),
    )


def _hour() -> Column:
    return F.date_trunc("hour", "extracted_at").cast("timestamp_ntz").alias("hour")


def supplier_versions(reports: DataFrame) -> DataFrame:
    """One row per version of a supplier: a new one starts whenever a detail changes."""
    key = [*SUPPLIER_KEY, "hour"]
    rows = reports.withColumn("hour", _hour())
    arrival = F.struct(*ARRIVAL)
    # What was last known before each hour, as a row that comes first in it.
    latest = rows.groupBy(*key).agg(*[F.max_by(d, F.when(F.col(d).isNotNull(), arrival)).alias(d) for d in DETAILS])
    before = Window.partitionBy(*SUPPLIER_KEY).orderBy("hour")
    earlier = before.rowsBetween(Window.unboundedPreceding, -1)
    known = latest.select(*key, F.lag("hour").over(before).isNotNull().alias("_known"), *[F.last(d, ignorenulls=True).over(earlier).alias(d) for d in DETAILS])
    rows = rows.unionByName(known.where("_known").drop("_known"), allowMissingColumns=True)

    # The carried row has no arrival, and NULL sorts first.
    within = Window.partitionBy(*key).orderBy(*ARRIVAL)
    filled = rows.select(*key, *ARRIVAL, *[F.last(d, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, 0)).alias(d) for d in DETAILS])
    state = F.struct(*DETAILS)
    changes = filled.withColumn("_before", F.lag(state).over(within)).where(F.col("src_seq").isNotNull() & ~state.eqNullSafe(F.col("_before"))).drop("_before")

    # Versions are numbered, and end where the next one starts, by hour in the same way.
    hours = changes.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"), F.min("extracted_at").alias("_first"))
    offsets = hours.select(*key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"), F.lead("_first").over(before).alias("_next"))
    joined = changes.join(offsets, null_safe_join_condition(changes, offsets, key)).select(changes["*"], "_offset", "_next")
    return joined.select(
        *SUPPLIER_KEY,
        (F.col("_offset") + F.row_number().over(within)).alias("version"),
        F.col("extracted_at").alias("valid_from"),
        F.coalesce(F.lead("extracted_at").over(within), "_next").alias("valid_to"),
        *DETAILS,
    )


def orders_with_versions(versions: DataFrame, headers: DataFrame) -> DataFrame:
    """Ties each order to its supplier's last version from its day or before, else to the first.

    Per supplier one row a day is enough on both sides, so the search runs over days.
    """
    dated = headers.where("order_date_value IS NOT NULL").select(*SUPPLIER_KEY, "order_ref", F.col("order_date_value").alias("day"))
    starts = versions.groupBy(*SUPPLIER_KEY, F.to_date("valid_from").alias("day")).agg(F.max("version").alias("version"))
    asked = dated.select(*SUPPLIER_KEY, "day").distinct().withColumn("version", F.lit(None).cast("long"))
    days = starts.unionByName(asked).groupBy(*SUPPLIER_KEY, "day").agg(F.max("version").alias("version"))
    so_far = Window.partitionBy(*SUPPLIER_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    days = days.withColumn("version", F.coalesce(F.max("version").over(so_far), F.lit(1)))
    return dated.join(days, null_safe_join_condition(dated, days, [*SUPPLIER_KEY, "day"])).select("order_ref", *[dated[c] for c in SUPPLIER_KEY], "version")


def supplier_history(prep: DataFrame, run: Run) -> DataFrame:
    """Writes ``supplier_versions`` and ``order_versions`` to ``run``; returns the versions with their orders."""
    spark = prep.sparkSession
    versions = spark.read.parquet(run.write("supplier_versions", supplier_versions(reported_details(prep)), mode="replace"))
    tied = spark.read.parquet(run.write("order_versions", orders_with_versions(versions, kept_headers(prep)), mode="replace"))
    counts = tied.groupBy(*SUPPLIER_KEY, "version").agg(F.count(F.lit(1)).alias("orders"))
    joined = versions.join(counts, null_safe_join_condition(versions, counts, [*SUPPLIER_KEY, "version"]), "left")
    return joined.select(versions["*"], F.coalesce("orders", F.lit(0)).alias("orders"))
