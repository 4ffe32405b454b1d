"""From the flat extract to supplier, order, order-line and payment rows.

``prepare_staging`` adds every cleaned and parsed value as a column of one
projection; the extraction functions then keep the first row per key by
``src_seq`` and number the survivors. Columns nobody reads are pruned by
Catalyst, so each job only computes the expressions it needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.cleaning import (
    clean_contact_number,
    parent_ref,
    parse_amount,
    parse_day_first_date,
    repair_invoice_amount,
    repair_line_amount,
    split_contact_number,
)
from ledgerloom.operators.dedup import keep_first, null_safe_join_condition
from ledgerloom.operators.ids import assign_dense_ids, bucket_count, quantile_bounds
from ledgerloom.operators.routing import is_line, row_kind
from ledgerloom.schemas import HEADER_REF_LENGTH, INVOICE_STATUSES, LINE_STATUSES, ORDER_STATUSES

SUPPLIER_KEY = ["supplier_name", "supp_contact_name"]
LINE_KEY = ["order_ref", "order_description", "line_amount"]


def prepare_staging(stg: DataFrame, header_len: int = HEADER_REF_LENGTH) -> DataFrame:
    """The scanned extract plus its cleaned and parsed values.

    Added columns: ``row_kind``; ``contact_number``, ``mobile_number``,
    ``phone_number``; on line rows ``line_amount_text`` and
    ``invoice_amount_text`` (after repair) and ``order_parent_ref``; parsed
    ``order_total``, ``line_amount``, ``invoice_amount_value``,
    ``order_date_value`` and ``invoice_date_value``.
    """
    contact = clean_contact_number("supp_contact_number")
    mobile, phone = split_contact_number(contact)
    line = is_line(header_len)
    line_text = F.when(line, repair_line_amount("order_line_amount"))
    invoice_text = F.when(line, repair_invoice_amount("invoice_amount", "order_line_amount"))
    return stg.select(
        *[F.col(c) for c in stg.columns],
        row_kind(header_len).alias("row_kind"),
        contact.alias("contact_number"),
        mobile.alias("mobile_number"),
        phone.alias("phone_number"),
        line_text.alias("line_amount_text"),
        invoice_text.alias("invoice_amount_text"),
        parse_amount("order_total_amount").alias("order_total"),
        parse_amount(line_text).alias("line_amount"),
        parse_amount(invoice_text).alias("invoice_amount_value"),
        parse_day_first_date("order_date").alias("order_date_value"),
        parse_day_first_date("invoice_date").alias("invoice_date_value"),
        F.when(line, parent_ref("order_ref", header_len)).alias("order_parent_ref"),
    )


def staging_bounds(prep: DataFrame, buckets: int | None = None) -> list:
    """Bucket boundaries of ``src_seq`` over the whole extract, for numbering any subset."""
    return quantile_bounds(prep.select("src_seq"), "src_seq", bucket_count(prep, buckets))


# --- first-wins survivors -----------------------------------------------------


def kept_suppliers(prep: DataFrame) -> DataFrame:
    """The first row of every exact (supplier_name, supp_contact_name), from all rows."""
    cols = SUPPLIER_KEY + ["supp_address", "mobile_number", "phone_number", "supp_email", "order_ref", "src_seq"]
    return keep_first(prep.select(*cols), SUPPLIER_KEY)


def kept_headers(prep: DataFrame) -> DataFrame:
    """The first header row per order_ref; later repeats never count."""
    cols = [
        "order_ref",
        "supplier_name",
        "supp_contact_name",
        "order_date_value",
        "order_total",
        "order_description",
        "order_status",
        "src_seq",
    ]
    return keep_first(prep.where(F.col("row_kind") == "header").select(*cols), ["order_ref"])


def kept_lines(prep: DataFrame) -> DataFrame:
    """The first line row per (order_ref, order_description, parsed line amount)."""
    cols = LINE_KEY + [
        "order_parent_ref",
        "order_status",
        "invoice_reference",
        "invoice_date_value",
        "invoice_status",
        "invoice_hold_reason",
        "invoice_amount_value",
        "invoice_description",
        "supplier_name",
        "supp_contact_name",
        "src_seq",
    ]
    return keep_first(prep.where(F.col("row_kind") == "line").select(*cols), LINE_KEY)


FIRST_ROW_KEYS = ["kind", "k1", "k2", "k3"]
SURVIVOR_KINDS = ("supplier", "header", "line", "bad_line_amount")
#: The columns of a survivor, with the kinds that read them and those whose key holds them.
_PAYLOAD = {
    "supplier_name": (["header"], {"supplier": "k1"}),
    "supp_contact_name": (["header"], {"supplier": "k2"}),
    "supp_address": (["supplier"], {}),
    "mobile_number": (["supplier"], {}),
    "phone_number": (["supplier"], {}),
    "supp_email": (["supplier"], {}),
    "order_ref": (["supplier", "bad_line_amount"], {"header": "k1", "line": "k1"}),
    "order_date_value": (["header"], {}),
    "order_total": (["header"], {}),
    "order_description": (["header"], {"line": "k2"}),
    "order_status": (["header", "line"], {}),
    "line_amount": ([], {"line": "k3"}),
    "order_parent_ref": (["line"], {}),
    "invoice_reference": (["line"], {}),
    "invoice_date_value": (["line"], {}),
    "invoice_status": (["line"], {}),
    "invoice_hold_reason": (["line"], {}),
    "invoice_amount_value": (["line"], {}),
    "invoice_description": (["line"], {}),
}


#: Stands before the src_seq of every row.
_LOADED = -(1 << 63)


def first_rows(prep: DataFrame, kinds: Sequence[str] = SURVIVOR_KINDS, loaded: dict[str, DataFrame] | None = None) -> DataFrame:
    """Every first-wins survivor of the extract, of the given kinds.

    Each row offers its supplier key and, if it is one, its header or line key;
    a line row whose amount does not parse also offers a 'bad_line_amount' entry
    keyed by its own src_seq. A ``min_by`` aggregate over (kind, key) then
    keeps the lowest src_seq per key. An entry carries only what its kind reads,
    as the aggregate sorts all entries of a map task; the other columns are NULL,
    and those that none of the kinds reads are added after the aggregate.
    For the same reason suppliers, which collapse on the map side, are found
    apart from orders and lines. They share hardly a column, so nothing is parsed
    twice. A stream may aggregate only once and finds all kinds together.

    ``loaded`` holds the keys of loaded rows for each kind. They take part in the same aggregate and
    win it, and survivors with such a key are left out, so they need not be moved to meet the tables.

    Meant to be written once and read back: filtering an unmaterialized result
    by kind lets Catalyst push the filter below the aggregate, which turns the
    one pass back into one pass per kind. Select a kind with :func:`first_rows_of`.
    """
    others = [kind for kind in kinds if kind != "supplier"]
    if prep.isStreaming or len(others) in (0, len(kinds)):
        return _first_of_kinds(prep, kinds, loaded or {})
    return _first_of_kinds(prep, ["supplier"], loaded or {}).unionByName(_first_of_kinds(prep, others, loaded or {}))


def _first_of_kinds(prep: DataFrame, kinds: Sequence[str], loaded: dict[str, DataFrame]) -> DataFrame:
    none = {name: F.lit(None).cast(prep.schema[name].dataType) for name in _PAYLOAD}
    none_text, none_money = none["order_ref"], none["line_amount"]

    def key(kind: str, k1, k2, k3):
        return F.struct(F.lit(kind).alias("kind"), k1.alias("k1"), k2.alias("k2"), k3.alias("k3"))

    kind = F.col("row_kind")
    offers = {
        "supplier": key("supplier", F.col("supplier_name"), F.col("supp_contact_name"), none_money),
        "header": F.when(kind == "header", key("header", F.col("order_ref"), none_text, none_money)),
        "line": F.when(kind == "line", key("line", F.col("order_ref"), F.col("order_description"), F.col("line_amount"))),
        "bad_line_amount": F.when(
            (kind == "line") & F.col("line_amount").isNull(),
            key("bad_line_amount", F.col("src_seq").cast("string"), none_text, none_money),
        ),
    }

    readers = {name: [k for k in _PAYLOAD[name][0] if k in kinds] for name in _PAYLOAD}
    carried = [F.when(F.col("_offer.kind").isin(found), F.col(name)).alias(name) for name, found in readers.items() if found]

    def with_key(name: str):
        value = F.col(name) if readers[name] else none[name]
        for k, part in _PAYLOAD[name][1].items():
            value = F.when(F.col("kind") == k, F.col(part)).otherwise(value)
        return value.alias(name)

    keyed = (
        prep.select(F.explode(F.array(*[offers[k] for k in kinds])).alias("_offer"), *_PAYLOAD, "src_seq")
        .where(F.col("_offer").isNotNull())
        .select("_offer.*", *carried, "src_seq")
    )
    for name in [k for k in kinds if k in loaded]:
        parts = [F.col(c).alias(k) for k, c in zip(FIRST_ROW_KEYS[1:], loaded[name].columns)]
        known = loaded[name].select(F.lit(name).alias("kind"), *parts, F.lit(_LOADED).alias("src_seq"))
        keyed = keyed.unionByName(known, allowMissingColumns=True)
    first = keep_first(keyed, FIRST_ROW_KEYS)
    if loaded:
        first = first.where(F.col("src_seq") != _LOADED)
    return first.select(*FIRST_ROW_KEYS, *[with_key(name) for name in _PAYLOAD], "src_seq")


def first_rows_of(rows: DataFrame, kind: str) -> DataFrame:
    """The survivors of one kind ('supplier', 'header', 'line', 'bad_line_amount')."""
    return rows.where(F.col("kind") == kind).drop(*FIRST_ROW_KEYS)


def columns_of(kind: str) -> list[str]:
    """The columns that survivors of a kind have; the others of :func:`first_rows` are NULL for it."""
    return [name for name, (readers, keys) in _PAYLOAD.items() if kind in readers or kind in keys] + ["src_seq"]


# --- extracted tables -----------------------------------------------------------


def extract_suppliers(prep: DataFrame, bounds: list | None = None) -> DataFrame:
    """Supplier rows with ids dense from 1 in the kept rows' src_seq order."""
    numbered = assign_dense_ids(kept_suppliers(prep), "src_seq", "supplier_id", bounds=bounds)
    return numbered.select(
        "supplier_id",
        "supplier_name",
        "supp_contact_name",
        "supp_address",
        F.col("mobile_number").alias("supp_mobile_number"),
        F.col("phone_number").alias("supp_phone_number"),
        "supp_email",
        "src_seq",
    )


def attach_supplier_ids(headers: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Adds the id of the supplier with the header's exact name and contact name."""
    s = suppliers.select(*SUPPLIER_KEY, "supplier_id")
    joined = headers.join(s, null_safe_join_condition(headers, s, SUPPLIER_KEY), "inner")
    return joined.select(*[headers[c] for c in headers.columns], s["supplier_id"])


def extract_orders(prep: DataFrame, bounds: list | None = None) -> DataFrame:
    """Order rows from the first header per reference, with the supplier id attached."""
    orders = attach_supplier_ids(kept_headers(prep), extract_suppliers(prep, bounds))
    return orders.select(
        "order_ref",
        F.col("order_date_value").alias("order_date"),
        "supplier_id",
        F.col("order_total").alias("order_total_amount"),
        "order_description",
        "order_status",
        "src_seq",
    )


def numbered_lines(prep: DataFrame, bounds: list | None) -> DataFrame:
    return assign_dense_ids(kept_lines(prep), "src_seq", "order_line_id", bounds=bounds)


def line_table_columns(lines: DataFrame) -> DataFrame:
    return lines.select(
        "order_line_id",
        "order_ref",
        "order_parent_ref",
        "order_description",
        "order_status",
        F.col("line_amount").alias("order_line_amount"),
        "src_seq",
    )


def payments_of(lines: DataFrame, bounds: list | None = None, start=0) -> DataFrame:
    """One payment per numbered kept line whose kept row carries an invoice."""
    invoiced = lines.where(F.col("invoice_reference").isNotNull())
    return payment_table_columns(assign_dense_ids(invoiced, "src_seq", "payment_id", start=start, bounds=bounds))


def payment_table_columns(payments: DataFrame) -> DataFrame:
    return payments.select(
        "payment_id",
        "invoice_reference",
        "order_line_id",
        F.col("invoice_date_value").alias("invoice_date"),
        "invoice_status",
        "invoice_hold_reason",
        F.col("invoice_amount_value").alias("invoice_amount"),
        "invoice_description",
        "src_seq",
    )


def extract_order_lines(prep: DataFrame, bounds: list | None = None) -> DataFrame:
    """Order line rows with ids dense from 1 in the kept rows' src_seq order."""
    return line_table_columns(numbered_lines(prep, bounds))


def extract_invoice_payments(prep: DataFrame, bounds: list | None = None) -> DataFrame:
    """Payment rows: a repeated line's invoice is dropped, even when the kept row had none."""
    return payments_of(numbered_lines(prep, bounds), bounds)


# --- quarantine rules ------------------------------------------------------------


def _longer(col: str, n: int):
    return F.length(col) > n


def _not_in(col: str, values) -> F.Column:
    return F.col(col).isNull() | ~F.col(col).isin(*values)


def _rules(df: DataFrame, flagged: list) -> DataFrame:
    rules = F.filter(F.array(*flagged), lambda r: r.isNotNull())
    return df.select("src_seq", F.explode(rules).alias("rule"), "order_ref")


def supplier_rule_flags() -> list:
    """Rules on a kept supplier row: name, contact and address present, 'email' (format, or missing), 'width'."""
    width = (
        _longer("supplier_name", 100)
        | _longer("supp_contact_name", 100)
        | _longer("supp_address", 200)
        | _longer("mobile_number", 15)
        | _longer("phone_number", 15)
        | _longer("supp_email", 50)
    )
    email = F.col("supp_email").isNull() | ~F.col("supp_email").like("%@%.%")
    missing = F.col("supplier_name").isNull() | F.col("supp_contact_name").isNull() | F.col("supp_address").isNull()
    return [F.when(missing, F.lit("not_null")), F.when(email, F.lit("email")), F.when(width, F.lit("width"))]


def header_rule_flags() -> list:
    """Rules on a kept header: date, total, status, description present, width."""
    return [
        F.when(F.col("order_date_value").isNull(), F.lit("order_date")),
        F.when(F.col("order_total").isNull(), F.lit("order_total")),
        F.when(_not_in("order_status", ORDER_STATUSES), F.lit("order_status")),
        F.when(F.col("order_description").isNull(), F.lit("not_null")),
        F.when(_longer("order_description", 100), F.lit("width")),
    ]


def line_rule_flags() -> list:
    """Row-local rules on a kept line: status, description present, width."""
    return [
        F.when(_not_in("order_status", LINE_STATUSES), F.lit("line_status")),
        F.when(F.col("order_description").isNull(), F.lit("not_null")),
        F.when(_longer("order_description", 100) | _longer("order_ref", 14), F.lit("width")),
    ]


def payment_rule_flags() -> list:
    """Rules on the payment of a kept line that carries an invoice."""
    invoiced = F.col("invoice_reference").isNotNull()
    width = _longer("invoice_reference", 20) | _longer("invoice_hold_reason", 100) | _longer("invoice_description", 50)
    return [
        F.when(invoiced & F.col("invoice_date_value").isNull(), F.lit("invoice_date")),
        F.when(invoiced & F.col("invoice_amount_value").isNull(), F.lit("invoice_amount")),
        F.when(invoiced & _not_in("invoice_status", INVOICE_STATUSES), F.lit("invoice_status")),
        F.when(invoiced & width, F.lit("width")),
    ]


def supplier_violations(suppliers: DataFrame) -> DataFrame:
    return _rules(suppliers, supplier_rule_flags())


def header_violations(headers: DataFrame) -> DataFrame:
    return _rules(headers, header_rule_flags())


def line_amount_violations(prep: DataFrame) -> DataFrame:
    """Every line row, kept or not, whose amount is missing or does not parse."""
    return (
        prep.where((F.col("row_kind") == "line") & F.col("line_amount").isNull())
        .select("src_seq", F.lit("line_amount").alias("rule"), "order_ref")
    )


def line_violations(lines: DataFrame, parent_refs: DataFrame) -> DataFrame:
    """Rules on kept lines: the row-local ones and 'orphan'.

    ``parent_refs`` holds one column, ``order_ref``, of the orders a line may
    belong to.
    """
    parents = parent_refs.select(F.col("order_ref").alias("_parent"))
    refs = lines.select("src_seq", F.lit("orphan").alias("rule"), "order_ref", "order_parent_ref")
    orphans = refs.join(parents, refs["order_parent_ref"] == parents["_parent"], "left_anti").drop("order_parent_ref")
    return _rules(lines, line_rule_flags()).unionByName(orphans)


def payment_violations(lines: DataFrame) -> DataFrame:
    """Rules on the payments of kept lines: date, amount, status and widths."""
    return _rules(lines.where(F.col("invoice_reference").isNotNull()), payment_rule_flags())


def local_rule_set() -> F.Column:
    """For a :func:`first_rows` survivor, the array of row-local rules it breaks.

    Every rule except 'orphan', which depends on which headers exist.
    """
    kind = F.col("kind")
    flags = (
        F.when(kind == "supplier", F.array(*supplier_rule_flags()))
        .when(kind == "header", F.array(*header_rule_flags()))
        .when(kind == "line", F.array(*line_rule_flags(), *payment_rule_flags()))
        .when(kind == "bad_line_amount", F.array(F.lit("line_amount")))
    )
    return F.filter(flags, lambda r: r.isNotNull())


def violations_of_first_rows(rows: DataFrame, extra_parents: DataFrame | None = None) -> DataFrame:
    """Every (src_seq, rule) whose kept values would break a constraint of the tables.

    ``rows`` is :func:`first_rows` output, written or a stream's state. Rules that depend on other
    rows (which row wins a key, whether a parent header exists) are judged over the whole extract.

    ``extra_parents`` (one column, ``order_ref``) names loaded orders a line may
    also belong to, for repeat loads.
    """
    headers = first_rows_of(rows, "header")
    lines = first_rows_of(rows, "line")
    parents = headers.select("order_ref")
    if extra_parents is not None:
        parents = parents.unionByName(extra_parents.select("order_ref"))
    bad_amounts = first_rows_of(rows, "bad_line_amount").select(
        "src_seq", F.lit("line_amount").alias("rule"), "order_ref"
    )
    parts = [
        supplier_violations(first_rows_of(rows, "supplier")),
        header_violations(headers),
        bad_amounts,
        line_violations(lines, parents),
        payment_violations(lines),
    ]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result.dropDuplicates(["src_seq", "rule"])


def staging_violations(prep: DataFrame) -> DataFrame:
    """The quarantine list of a prepared extract.

    Each rule set reads the survivors again. For a large extract write :func:`first_rows` once and use
    :func:`violations_of_first_rows`.
    """
    return violations_of_first_rows(first_rows(prep))


# --- diagnostics on the extract -----------------------------------------------------


def orphan_lines(prep: DataFrame) -> DataFrame:
    """Kept lines whose parent order has no kept header in the same extract."""
    headers = kept_headers(prep).select(F.col("order_ref").alias("_parent"))
    lines = kept_lines(prep)
    return lines.join(headers, lines["order_parent_ref"] == headers["_parent"], "left_anti").select(
        "src_seq", "order_ref", "order_parent_ref"
    )


def dropped_repeat_invoices(prep: DataFrame) -> DataFrame:
    """Invoiced line rows that lose first-wins to an earlier row with the same line key."""
    rows = prep.where(F.col("row_kind") == "line").select(*LINE_KEY, "src_seq", "invoice_reference")
    winners = keep_first(rows, LINE_KEY).select(
        *LINE_KEY,
        F.col("src_seq").alias("winner_src_seq"),
        F.col("invoice_reference").alias("winner_invoice_reference"),
    )
    losers = rows.where(F.col("invoice_reference").isNotNull())
    joined = losers.join(winners, null_safe_join_condition(losers, winners, LINE_KEY), "inner")
    return joined.where(losers["src_seq"] != winners["winner_src_seq"]).select(
        losers["src_seq"],
        losers["order_ref"],
        losers["invoice_reference"],
        winners["winner_src_seq"],
        winners["winner_invoice_reference"],
    )


def repeated_keys(prep: DataFrame) -> DataFrame:
    """Supplier, order and line keys the extract delivers more than once, with the winner."""

    def repeated(df: DataFrame, kind: str, keys: list) -> DataFrame:
        text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        return (
            df.groupBy(*keys)
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.min("src_seq").alias("winner_src_seq"),
                F.max("src_seq").alias("last_src_seq"),
            )
            .where(F.col("copies") > 1)
            .select(F.lit(kind).alias("kind"), text.alias("key_text"), "copies", "winner_src_seq", "last_src_seq")
        )

    return (
        repeated(prep.select(*SUPPLIER_KEY, "src_seq"), "supplier", SUPPLIER_KEY)
        .unionByName(repeated(prep.where(F.col("row_kind") == "header").select("order_ref", "src_seq"), "order", ["order_ref"]))
        .unionByName(repeated(prep.where(F.col("row_kind") == "line").select(*LINE_KEY, "src_seq"), "line", LINE_KEY))
    )


def name_variants(prep: DataFrame) -> DataFrame:
    """Folded supplier names (trimmed, upper-cased) that stand for several exact names.

    Rows are first reduced to one per exact (name, contact) key with a row count,
    so the distinct counts run over suppliers, not over the extract.
    """
    folded = F.upper(F.regexp_replace("supplier_name", r"(?U)^\s+|\s+$", ""))
    keys = prep.groupBy(*SUPPLIER_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        keys.withColumn("folded_name", folded)
        .groupBy("folded_name")
        .agg(
            F.count_distinct("supplier_name").alias("variants"),
            F.count(F.lit(1)).alias("suppliers"),
            F.sum("_rows").alias("staging_rows"),
        )
        .where(F.col("variants") > 1)
        .select("folded_name", "variants", "suppliers", F.col("staging_rows").cast("bigint"))
    )


def quarantine_summary(prep: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Quarantined staging rows per rule and supplier: which sources send which bad rows.

    ``rules`` is the quarantine list, if it has been worked out already.
    """
    rules = staging_violations(prep) if rules is None else rules
    who = prep.select("src_seq", *SUPPLIER_KEY)
    return (
        rules.join(who, "src_seq")
        .groupBy("rule", *SUPPLIER_KEY)
        .agg(F.count_distinct("src_seq").alias("rows"))
    )


def profile_patterns(raw: DataFrame, columns: list[str]) -> DataFrame:
    """How the values of each text column are written: its patterns, with counts and an example.

    ``raw`` is the extract before its empty strings become NULL. In a pattern 'A' stands for a run
    of letters and '9' for a digit; everything else stays. Rows are first counted per different
    value, so patterns are worked out once per value.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = raw.select("src_seq", F.explode(cells).alias("cell")).groupBy("cell.column_name", "cell.value").agg(
        F.count(F.lit(1)).alias("rows"), F.min("src_seq").alias("first_seq")
    )
    pattern = F.regexp_replace(F.regexp_replace("value", r"\p{L}+", "A"), "[0-9]", "9")
    return values.groupBy("column_name", pattern.alias("pattern")).agg(
        F.sum("rows").alias("rows"), F.count("value").alias("distinct_values"), F.min_by("value", "first_seq").alias("example")
    )
