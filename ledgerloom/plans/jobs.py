"""One job per query: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the extract (``po_staging.parquet``) and the loaded tables
(``supplier_data``, ``order_summary``, ``order_line_details``,
``invoice_payment``, each ``<name>.parquet``). Jobs that publish tables or
reports write them to the session's table store (``spark.ledgerloom.store``,
else a folder under the warehouse) and return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators import constraints as K
from ledgerloom.operators.aggregates import collapse_orders, list_order_invoices
from ledgerloom.operators.joins import missing_rows, resolve_order_line_ids, resolve_supplier_ids
from ledgerloom.operators.ids import assign_dense_ids
from ledgerloom.operators.routing import orders_in_period
from ledgerloom.operators.sketches import heavy_hitters
from ledgerloom.plans import audit
from ledgerloom.plans import diagnostics as D
from ledgerloom.plans import extraction as X
from ledgerloom.plans import reports as R
from ledgerloom.plans import risk
from ledgerloom.plans.catalogue import item_catalogue
from ledgerloom.plans.commitments import open_commitments
from ledgerloom.plans.forecast import invoice_forecast
from ledgerloom.plans.migration import attach_existing, empty_tables, load, load_late_invoices
from ledgerloom.plans.report_changes import load_and_update_report
from ledgerloom.plans.schema_split import enforce_schema
from ledgerloom.plans.supplier_history import supplier_history
from ledgerloom.plans.supplier_master import merge_suppliers, misspelled_suppliers
from ledgerloom.schemas import FOREIGN_KEYS, NORMALIZED_TABLES, STAGING_SCHEMA, STAGING_TEXT_COLUMNS
from ledgerloom.session import checkpoint_dir, new_run_id, run_name, store_root
from ledgerloom.sources.sinks import export_csv, read_csv, refresh_report
from ledgerloom.sources.staging import scan_staging
from ledgerloom.sources.store import TableStore, written
from ledgerloom.sources.tables import read_table, read_tables, table_path
from ledgerloom.streaming import migrate_stream as MS
from ledgerloom.streaming import staging_stream as S


def _staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_staging(spark, table_path(data_dir, "po_staging"))


def _prep(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.prepare_staging(_staging(spark, data_dir))


def _details(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.order_details(read_tables(spark, data_dir))


def _store(spark: SparkSession, job: str) -> TableStore:
    """The job's own store for this run (see ``session.run_name``)."""
    return TableStore(spark, store_root(spark, f"{job}/{run_name(spark)}"))


def _loaded_store(spark: SparkSession, data_dir: str, job: str) -> TableStore:
    """The job's store, which starts from the loaded tables of ``data_dir``."""
    store = _store(spark, job)
    if not store.tables():
        attach_existing(store, {name: table_path(data_dir, name) for name in NORMALIZED_TABLES})
    return store


def _reports_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, store_root(spark, "reports"))


# --- extract: scan, cleaning, parsing, routing ---------------------------------------


def scan_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract with its declared schema and empty strings as NULL."""
    return _staging(spark, data_dir)


def clean_contact_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).select("src_seq", "contact_number")


def split_contact_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).select("src_seq", "mobile_number", "phone_number")


def repair_line_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).where(F.col("row_kind") == "line").select("src_seq", "line_amount_text")


def repair_invoice_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).where(F.col("row_kind") == "line").select("src_seq", "invoice_amount_text")


def parse_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).select(
        "src_seq", "order_total", "line_amount", F.col("invoice_amount_value").alias("invoice_amount")
    )


def parse_dates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).select(
        "src_seq", F.col("order_date_value").alias("order_date"), F.col("invoice_date_value").alias("invoice_date")
    )


def derive_parent_refs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).where(F.col("row_kind") == "line").select("src_seq", "order_ref", "order_parent_ref")


def header_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).where(F.col("row_kind") == "header").select("src_seq", "order_ref")


def line_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _prep(spark, data_dir).where(F.col("row_kind") == "line").select("src_seq", "order_ref")


def invoiced_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _prep(spark, data_dir)
        .where((F.col("row_kind") == "line") & F.col("invoice_reference").isNotNull())
        .select("src_seq", "order_ref", "invoice_reference")
    )


# --- extraction and load ------------------------------------------------------------


def extract_suppliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    return X.extract_suppliers(prep, X.staging_bounds(prep))


def extract_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    return X.extract_orders(prep, X.staging_bounds(prep))


def extract_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    prep = _prep(spark, data_dir)
    return X.extract_order_lines(prep, X.staging_bounds(prep))


def extract_invoice_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numbered lines are written once, as payments are numbered on their own."""
    prep = _prep(spark, data_dir)
    bounds = X.staging_bounds(prep)
    return X.payments_of(written(X.numbered_lines(prep, bounds), "extract_invoice_payments"), bounds)


def assign_surrogate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """New line ids after the largest loaded id, dense in src_seq order over all line rows."""
    prep = _prep(spark, data_dir)
    lines = prep.where(F.col("row_kind") == "line").select("src_seq")
    start = read_table(spark, data_dir, "order_line_details").agg(F.max("order_line_id")).first()[0] or 0
    return assign_dense_ids(lines, "src_seq", "new_id", start=int(start), bounds=X.staging_bounds(prep))


def resolve_supplier_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = _prep(spark, data_dir).where(F.col("row_kind") == "header")
    return resolve_supplier_ids(headers, read_table(spark, data_dir, "supplier_data")).select(
        "src_seq", "order_ref", "supplier_id"
    )


def resolve_order_line_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    invoiced = _prep(spark, data_dir).where(
        (F.col("row_kind") == "line") & F.col("invoice_reference").isNotNull()
    )
    return resolve_order_line_ids(invoiced, read_table(spark, data_dir, "order_line_details")).select(
        "src_seq", "invoice_reference", "order_line_id"
    )


def missing_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = (
        _prep(spark, data_dir)
        .where(F.col("row_kind") == "header")
        .groupBy("order_ref")
        .agg(F.min("src_seq").alias("first_src_seq"), F.count(F.lit(1)).alias("header_rows_count"))
    )
    loaded = read_table(spark, data_dir, "order_summary").select("order_ref").where(F.col("order_ref").isNotNull())
    return missing_rows(headers, loaded, ["order_ref"])


def staging_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine list. Survivors of all kinds are found and written once."""
    return X.violations_of_first_rows(written(X.first_rows(_prep(spark, data_dir)), "staging_violations"))


def quarantine_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined staging rows per rule and supplier."""
    return X.quarantine_summary(_prep(spark, data_dir), staging_violations_job(spark, data_dir))


def migrate_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full load of the extract into a fresh store; rows written per table."""
    store = TableStore(spark, store_root(spark, f"migrate_staging/{new_run_id()}"))
    result = load(_prep(spark, data_dir), store, existing=empty_tables(spark))
    return result.added.withColumnRenamed("rows", "rows_written")


def migrate_staging_incremental_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat load against the loaded tables of ``data_dir``; rows added per table.

    The loaded tables are attached to the run's store as they are (no copy), and
    the new rows are appended next to them. A second call under the same
    ``spark.ledgerloom.run`` goes on with that store and adds nothing.
    """
    store = _loaded_store(spark, data_dir, "migrate_staging_incremental")
    result = load(_prep(spark, data_dir), store)
    return result.added.withColumnRenamed("rows", "rows_added")


def load_late_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments for loaded lines whose invoice came only with a later extract row."""
    return load_late_invoices(_prep(spark, data_dir), _loaded_store(spark, data_dir, "load_late_invoices"))


def orphan_staging_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.orphan_lines(_prep(spark, data_dir))


def dropped_repeat_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.dropped_repeat_invoices(_prep(spark, data_dir))


def repeated_staging_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.repeated_keys(_prep(spark, data_dir))


def supplier_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.name_variants(_staging(spark, data_dir))


def late_staging_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stg = _staging(spark, data_dir)
    return D.late_rows(stg, bounds=X.staging_bounds(stg))


def approx_top_suppliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supplier keys with at least 1% of the extract's rows."""
    stg = _staging(spark, data_dir).select("supplier_name", "supp_contact_name")
    return heavy_hitters(stg, ["supplier_name", "supp_contact_name"], 0.01)


def profile_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each text column of the raw extract is written: patterns with counts and an example."""
    raw = spark.read.schema(STAGING_SCHEMA).parquet(table_path(data_dir, "po_staging"))
    return X.profile_patterns(raw, STAGING_TEXT_COLUMNS)


def misspelled_suppliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract supplier names that are probably misspelt names of loaded suppliers."""
    return misspelled_suppliers(_staging(spark, data_dir), read_table(spark, data_dir, "supplier_data"))


def supplier_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated versions of every supplier's details, with the number of orders placed under each."""
    run = _store(spark, "supplier_history").begin()
    versions = supplier_history(_prep(spark, data_dir), run)
    run.commit()
    return versions


# --- constraint checks on the loaded tables ------------------------------------------


def check_not_null_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir).as_dict()
    return _union([K.check_not_null(df, name) for name, df in t.items()])


def check_domain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir).as_dict()
    return _union([K.check_domain(t[name], name) for name in ("order_summary", "order_line_details", "invoice_payment")])


def check_email_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.check_email(read_table(spark, data_dir, "supplier_data"))


def check_primary_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir).as_dict()
    return _union([K.check_primary_key(df, name) for name, df in t.items()])


def check_foreign_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir).as_dict()
    return _union([K.check_foreign_key(t[c], c, col, t[p], pc) for c, col, p, pc in FOREIGN_KEYS])


def check_width_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir).as_dict()
    return _union([K.check_width(df, name) for name, df in t.items()])


def validate_normalized_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return K.validate_tables(read_tables(spark, data_dir).as_dict())


def enforce_schema_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Splits the loaded tables into clean tables and rejected rows; returns the rejected ones."""
    run = _store(spark, "enforce_schema").begin()
    rejected = enforce_schema(read_tables(spark, data_dir), run)
    run.commit()
    return rejected


def _union(parts: list[DataFrame]) -> DataFrame:
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# --- details view and reports ------------------------------------------------------------


def join_order_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.joined_order_invoices(read_tables(spark, data_dir))


def distinct_invoice_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_invoice_rows(read_tables(spark, data_dir))


def purchase_order_details_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.purchase_order_details(read_tables(spark, data_dir))


def invoice_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.invoice_status_counts(_details(spark, data_dir))


def invoice_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.invoice_totals(_details(spark, data_dir))


def invoice_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.invoice_actions(_details(spark, data_dir))


def invoice_summary_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the invoice summary and replaces the report table's contents with it."""
    report = R.invoice_summary_report(_details(spark, data_dir))
    return refresh_report(report, _reports_store(spark), "invoice_summary_report")


def export_report_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the invoice summary as CSV and returns the rows read back from the files."""
    report = R.invoice_summary_report(_details(spark, data_dir))
    path = store_root(spark, f"exports/invoice_summary_report/{new_run_id()}")
    export_csv(report, path)
    return read_csv(spark, path, report.schema)


def collapse_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return collapse_orders(_details(spark, data_dir))


def list_order_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_order_invoices(_details(spark, data_dir))


def rank_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ranked_orders(_details(spark, data_dir), 100)


def second_highest_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.nth_highest_order(_details(spark, data_dir), 2)


def join_suppliers_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return R.details_with_suppliers(R.order_details(t), t)


def supplier_order_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return R.supplier_groups(R.order_details(t), t).select(
        "supplier_name", "supp_contact_name", "supp_mobile_number", "supp_phone_number", "total_orders"
    )


def supplier_order_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir)
    return R.supplier_groups(R.order_details(t), t).select(
        "supplier_name", "supp_contact_name", "supp_mobile_number", "supp_phone_number", "distinct_total"
    )


def supplier_order_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computes the supplier report for 1 January to 31 August 2022 and replaces its table."""
    t = read_tables(spark, data_dir)
    report = R.supplier_order_report(R.order_details(t), t)
    published = refresh_report(report, _reports_store(spark), "supplier_order_report")
    return published.orderBy(F.col("total_orders").desc(), "supplier_name", "supplier_contact_name")


def orders_in_period_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders_in_period(read_table(spark, data_dir, "order_summary"))


def refresh_reports_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes the details view and the three reports in one commit; rows and control totals."""
    return R.refresh_reports(read_tables(spark, data_dir), _reports_store(spark))


def invoice_report_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the repeat load and lists the invoice summary rows that it added or removed."""
    return load_and_update_report(_prep(spark, data_dir), _loaded_store(spark, data_dir, "invoice_report_changes"))


# --- formatting ----------------------------------------------------------------------------


def order_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.order_numbers(read_table(spark, data_dir, "order_summary"))


def case_supplier_names_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.case_supplier_names(read_table(spark, data_dir, "supplier_data"))


def format_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.format_amounts(read_table(spark, data_dir, "order_summary"))


def format_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.format_periods(read_table(spark, data_dir, "order_summary"))


def format_contact_numbers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.format_contact_numbers(read_table(spark, data_dir, "supplier_data"))


# --- diagnostics on the loaded tables --------------------------------------------------------


def uninvoiced_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.uninvoiced_orders(read_tables(spark, data_dir))


def order_total_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.order_total_mismatches(read_tables(spark, data_dir))


def pending_invoices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.pending_invoices(read_tables(spark, data_dir))


def partial_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.partial_payments(read_tables(spark, data_dir))


def duplicate_invoice_references_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invoice references paid on lines of more than one order."""
    return D.duplicate_invoice_references(read_tables(spark, data_dir))


def invoice_payment_delays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from order to invoice per supplier and order month."""
    return D.invoice_payment_delays(read_tables(spark, data_dir))


def supplier_monthly_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.supplier_monthly_spend(read_table(spark, data_dir, "order_summary"))


def top_orders_per_supplier_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.top_orders_per_supplier(read_table(spark, data_dir, "order_summary"))


def supplier_period_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.supplier_period_summary(read_tables(spark, data_dir))


def approx_distinct_suppliers_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_distinct_suppliers_by_month(read_table(spark, data_dir, "order_summary"))


def approx_order_total_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.approx_order_total_quantiles(read_table(spark, data_dir, "order_summary"))


def open_commitments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per supplier that were ordered but not invoiced at each month's end."""
    return open_commitments(read_tables(spark, data_dir))


def possible_double_billing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items billed at the same amount on several orders of one supplier within a month."""
    return audit.possible_double_billing(read_tables(spark, data_dir))


def load_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract against the loaded tables, order by order."""
    return audit.load_reconciliation(_prep(spark, data_dir), read_tables(spark, data_dir))


def invoice_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each supplier is expected to invoice in the next three months."""
    return invoice_forecast(read_tables(spark, data_dir))


def item_catalogue_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each supplier charges for each item, whatever words it adds to the item's name."""
    return item_catalogue(read_tables(spark, data_dir))


def invoice_allocation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which order lines each payment covers, and what is open or paid in excess."""
    return audit.invoice_allocation(read_tables(spark, data_dir))


# --- streaming ------------------------------------------------------------------------------


def _stream_places(spark: SparkSession, name: str) -> tuple[TableStore, str]:
    """Store and checkpoint of a stream. Under a named run, a stopped stream goes on from both."""
    run = run_name(spark)
    store = TableStore(spark, store_root(spark, f"streams/{name}/{run}"))
    return store, f"{checkpoint_dir(spark).rstrip('/')}/streams/{name}/{run}"


def staging_daily_counts_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per extraction day and row kind, kept current by a stream over the extract."""
    store, checkpoint = _stream_places(spark, "staging_daily_counts")
    return S.run_daily_counts(spark, table_path(data_dir, "po_staging"), store, checkpoint)


def supplier_spend_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and amount per supplier contact and month, from a stream over the extract."""
    store, checkpoint = _stream_places(spark, "supplier_spend")
    return S.run_supplier_spend(spark, table_path(data_dir, "po_staging"), store, checkpoint)


def migrate_staging_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load as a stream over the extract, settled at the end of input; rows per table."""
    store, checkpoint = _stream_places(spark, "migrate_staging")
    return MS.run_migration(spark, table_path(data_dir, "po_staging"), store, checkpoint)


def staging_violations_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine list, maintained by a stream over the extract."""
    store, checkpoint = _stream_places(spark, "staging_violations")
    return S.run_staging_violations(spark, table_path(data_dir, "po_staging"), store, checkpoint)


# --- models and entity resolution ------------------------------------------------------------


def supplier_entity_resolution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of supplier rows that likely denote one supplier."""
    return D.supplier_entity_resolution(read_table(spark, data_dir, "supplier_data"))


def merge_duplicate_suppliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One master row per supplier, with the orders of all rows that denote it."""
    run = _store(spark, "merge_duplicate_suppliers").begin()
    masters = merge_suppliers(read_table(spark, data_dir, "supplier_data"), read_table(spark, data_dir, "order_summary"), run)
    run.commit()
    return masters


def pending_invoice_risk_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment scored by its learnt risk of going pending."""
    scores, _ = risk.pending_risk(read_tables(spark, data_dir))
    return scores
