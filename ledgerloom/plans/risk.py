"""Which payments are likely to go pending, learnt from past payment statuses.

Every payment gets features built by joins and aggregates on the four tables:

* its supplier's pending rate in the training period, smoothed towards the
  overall rate (a supplier with few payments says little);
* the log of the invoiced amount, whether it is below the line amount (a
  partial payment), and how many payments share its invoice reference;
* whether the line is cancelled and whether the order is still open.

A logistic regression (Spark ML) is fitted on the payments dated before a
cutoff (by default the 75th percentile of invoice dates) and scores every
payment; later payments are the held-out set on which :func:`evaluate` reports
the area under the ROC curve. The hold reason is left out: it is written when a
payment goes pending, so it would leak the answer.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.plans.diagnostics import distinct_orders
from ledgerloom.sources.store import written
from ledgerloom.sources.tables import ProcurementTables

FEATURES = ["supplier_rate", "log_amount", "partial", "invoice_payments", "cancelled_line", "open_order"]
SMOOTHING = 50.0


def payment_facts(t: ProcurementTables) -> DataFrame:
    """One row per payment with its label and the raw facts the features use."""
    lines = t.order_line_details.select("order_line_id", "order_parent_ref", "order_line_amount", F.col("order_status").alias("line_status"))
    orders = distinct_orders(t.order_summary).select(
        F.col("order_ref").alias("order_parent_ref"), "supplier_id", F.col("order_status").alias("order_status")
    )
    per_invoice = t.invoice_payment.where(F.col("invoice_reference").isNotNull()).groupBy("invoice_reference").agg(
        F.count(F.lit(1)).alias("invoice_payments")
    )
    return (
        t.invoice_payment.select("payment_id", "invoice_reference", "order_line_id", "invoice_date", "invoice_status", "invoice_amount")
        .join(lines, "order_line_id", "left")
        .join(orders, "order_parent_ref", "left")
        .join(per_invoice, "invoice_reference", "left")
        .select(
            "payment_id",
            "supplier_id",
            "invoice_date",
            (F.col("invoice_status") == "Pending").cast("int").alias("pending"),
            F.log1p(F.greatest(F.coalesce(F.col("invoice_amount").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_amount"),
            F.coalesce((F.col("invoice_amount") < F.col("order_line_amount")).cast("double"), F.lit(0.0)).alias("partial"),
            F.coalesce(F.col("invoice_payments").cast("double"), F.lit(1.0)).alias("invoice_payments"),
            F.coalesce((F.col("line_status") == "Cancelled").cast("double"), F.lit(0.0)).alias("cancelled_line"),
            F.coalesce((F.col("order_status") == "Open").cast("double"), F.lit(0.0)).alias("open_order"),
        )
    )


def default_cutoff(facts: DataFrame, share: float = 0.75) -> _dt.date | None:
    """The invoice date below which ``share`` of the payments fall; None without payments."""
    days = facts.select(F.datediff("invoice_date", F.lit("1970-01-01")).alias("d")).agg(
        F.percentile_approx("d", share, 10_000)
    ).first()[0]
    return None if days is None else _dt.date(1970, 1, 1) + _dt.timedelta(days=int(days))


def with_supplier_rates(facts: DataFrame, training: DataFrame) -> DataFrame:
    """Adds the smoothed training-period pending rate of each payment's supplier."""
    overall = training.agg(F.avg("pending")).first()[0] or 0.0
    rates = training.groupBy("supplier_id").agg(F.sum("pending").alias("_p"), F.count(F.lit(1)).alias("_n"))
    smoothed = (F.col("_p") + F.lit(SMOOTHING * overall)) / (F.col("_n") + F.lit(SMOOTHING))
    return facts.join(rates.select("supplier_id", smoothed.alias("supplier_rate")), "supplier_id", "left").withColumn(
        "supplier_rate", F.coalesce("supplier_rate", F.lit(float(overall)))
    )


def pending_risk(t: ProcurementTables, cutoff: _dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """Scores every payment; returns (scores, held-out rows with their scores).

    Without any dated payment both are empty.
    """
    # written once, with each payment's few facts: the cutoff, the rates, the fit and the scores all read them
    facts = written(payment_facts(t).where(F.col("invoice_date").isNotNull()), "pending_invoice_risk")
    cutoff = cutoff or default_cutoff(facts)
    if cutoff is None:
        nothing = facts.select("payment_id", "supplier_id", "invoice_date", "pending", F.lit(0.0).alias("risk_score"), F.lit(False).alias("held_out"))
        return nothing, nothing
    training = facts.where(F.col("invoice_date") < F.lit(cutoff))
    featured = with_supplier_rates(facts, training)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="pending", maxIter=50, regParam=0.01),
        ]
    ).fit(featured.where(F.col("invoice_date") < F.lit(cutoff)))
    scored = model.transform(featured).select(
        "payment_id",
        "supplier_id",
        "invoice_date",
        "pending",
        vector_to_array("probability")[1].alias("risk_score"),
        (F.col("invoice_date") >= F.lit(cutoff)).alias("held_out"),
    )
    return scored, scored.where("held_out")


def evaluate(held_out: DataFrame) -> float:
    """Area under the ROC curve of the scores on the held-out payments."""
    return BinaryClassificationEvaluator(
        rawPredictionCol="risk_score", labelCol="pending", metricName="areaUnderROC"
    ).evaluate(held_out.withColumn("pending", F.col("pending").cast("double")))
