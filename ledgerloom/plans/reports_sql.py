"""Cross-check SQL (DuckDB dialect) for the queries over the loaded tables.

Each constant is a complete query over views named ``supplier_data``,
``order_summary``, ``order_line_details`` and ``invoice_payment``. The tests
run them in DuckDB and compare with the Spark jobs.
"""

from ledgerloom.schemas import (
    AMOUNT_COLUMNS,
    COLUMN_WIDTHS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    REQUIRED_COLUMNS,
    STATUS_DOMAINS,
)


def _money(expr: str, width: int, limit: int, zero: str) -> str:
    return (
        f"CASE WHEN ({expr}) IS NULL THEN NULL WHEN abs({expr}) > {limit} THEN repeat('#', {width}) "
        f"ELSE lpad(CASE WHEN ({expr}) = 0 THEN '{zero}' ELSE format('{{:,.2f}}', CAST({expr} AS DOUBLE)) END, {width}, ' ') END"
    )


def money13_sql(expr: str) -> str:
    return _money(expr, 13, 9999999, ".00")


def money14_sql(expr: str) -> str:
    return _money(expr, 14, 99999999, "0.00")


def title_case_sql(expr: str) -> str:
    return (
        f"CASE WHEN {expr} IS NOT NULL THEN array_to_string(list_transform("
        f"regexp_extract_all(lower({expr}), '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), "
        f"lambda x: CASE WHEN regexp_matches(x, '^[\\p{{L}}\\p{{N}}]') THEN upper(substring(x, 1, 1)) || substring(x, 2) ELSE x END), '') END"
    )


def order_number_sql(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(replace({expr}, 'PO', ''), '[0-9]+') "
        f"THEN try_cast(replace({expr}, 'PO', '') AS BIGINT) END"
    )


JOINED_CTE = """
joined AS (
    SELECT os.order_ref, os.order_date, os.supplier_id, sd.supplier_name, os.order_total_amount, os.order_status,
           l.order_line_id, p.payment_id, p.invoice_reference, p.invoice_amount, p.invoice_status
    FROM order_summary os
    JOIN supplier_data sd ON os.supplier_id = sd.supplier_id
    JOIN order_line_details l ON os.order_ref = l.order_parent_ref
    JOIN invoice_payment p ON l.order_line_id = p.order_line_id
)"""

DETAILS_CTES = f"""
WITH {JOINED_CTE.strip()},
details AS (
    SELECT DISTINCT
        {order_number_sql('order_ref')} AS order_reference,
        order_date AS order_period,
        {title_case_sql('supplier_name')} AS supplier_name,
        {money13_sql('order_total_amount')} AS order_total_amount,
        order_status, invoice_reference, invoice_amount, invoice_status,
        order_total_amount AS order_total
    FROM joined
),
collapsed AS (
    SELECT order_reference, max(order_period) AS order_date, max(upper(supplier_name)) AS supplier_name,
           max(order_total) AS order_total, max(order_status) AS order_status, count(*) AS invoice_rows
    FROM details GROUP BY order_reference
),
invoice_lists AS (
    SELECT order_reference, string_agg(DISTINCT invoice_reference, '|' ORDER BY invoice_reference) AS invoice_references,
           count(DISTINCT invoice_reference) AS invoice_count
    FROM details GROUP BY order_reference
),
groups AS (
    SELECT order_reference, invoice_reference, count(*) AS rows_total,
           count(*) FILTER (WHERE invoice_status = 'Paid') AS rows_paid,
           count(*) FILTER (WHERE invoice_status = 'Pending') AS rows_pending,
           sum(invoice_amount) AS invoice_total, max(order_period) AS order_period, max(supplier_name) AS supplier_name,
           max(order_total_amount) AS order_total_amount, max(order_status) AS order_status
    FROM details WHERE invoice_reference IS NOT NULL GROUP BY order_reference, invoice_reference
    UNION ALL
    SELECT order_reference, invoice_reference, 1, CASE WHEN invoice_status = 'Paid' THEN 1 ELSE 0 END,
           CASE WHEN invoice_status = 'Pending' THEN 1 ELSE 0 END, invoice_amount, order_period, supplier_name,
           order_total_amount, order_status
    FROM details WHERE invoice_reference IS NULL
),
actions AS (
    SELECT *, CASE WHEN invoice_reference IS NULL THEN 'OK'
                   WHEN rows_paid = rows_total THEN 'OK'
                   WHEN rows_pending > 0 THEN 'To follow up'
                   ELSE 'To verify' END AS action
    FROM groups
),
supplier_groups AS (
    SELECT d.supplier_name, s.supp_contact_name, s.supp_mobile_number, s.supp_phone_number,
           count(DISTINCT d.order_reference) AS total_orders, sum(DISTINCT d.order_total) AS distinct_total
    FROM details d JOIN supplier_data s ON upper(d.supplier_name) = upper(s.supplier_name)
    GROUP BY d.supplier_name, s.supp_contact_name, s.supp_mobile_number, s.supp_phone_number
),
period_groups AS (
    SELECT d.supplier_name, s.supp_contact_name, s.supp_mobile_number, s.supp_phone_number,
           count(DISTINCT d.order_reference) AS total_orders, sum(DISTINCT d.order_total) AS distinct_total
    FROM details d JOIN supplier_data s ON upper(d.supplier_name) = upper(s.supplier_name)
    WHERE d.order_period BETWEEN DATE '2022-01-01' AND DATE '2022-08-31'
    GROUP BY d.supplier_name, s.supp_contact_name, s.supp_mobile_number, s.supp_phone_number
)
"""

JOIN_ORDER_INVOICES = f"WITH {JOINED_CTE.strip()} SELECT * FROM joined"

DISTINCT_INVOICE_ROWS = f"""
WITH {JOINED_CTE.strip()}
SELECT order_ref, order_date, supplier_name, order_total_amount, order_status, invoice_reference, invoice_amount,
       invoice_status, count(*) AS joined_rows
FROM joined
GROUP BY order_ref, order_date, supplier_name, order_total_amount, order_status, invoice_reference, invoice_amount, invoice_status
"""

PURCHASE_ORDER_DETAILS = DETAILS_CTES + """
SELECT order_reference, order_period, supplier_name, order_total_amount, order_status, invoice_reference,
       invoice_amount, invoice_status
FROM details ORDER BY order_reference
"""

INVOICE_STATUS_COUNTS = DETAILS_CTES + """
SELECT order_reference, invoice_reference, rows_total, rows_paid, rows_pending FROM groups
"""

INVOICE_TOTALS = DETAILS_CTES + """
SELECT order_reference, invoice_reference, CAST(invoice_total AS DECIMAL(30, 0)) AS invoice_total FROM groups
"""

INVOICE_ACTIONS = DETAILS_CTES + "SELECT order_reference, invoice_reference, action FROM actions"

INVOICE_SUMMARY_REPORT = (
    DETAILS_CTES
    + f"""
SELECT order_reference, upper(strftime(order_period, '%b-%Y')) AS order_period, supplier_name, order_total_amount,
       order_status, invoice_reference, {money13_sql('invoice_total')} AS invoice_total_amount, action
FROM actions
"""
)

EXPORT_REPORT_CSV = INVOICE_SUMMARY_REPORT

COLLAPSE_ORDERS = DETAILS_CTES + """
SELECT order_reference, order_date, supplier_name, order_total, order_status, invoice_rows FROM collapsed
"""

LIST_ORDER_INVOICES = DETAILS_CTES + "SELECT order_reference, invoice_references, invoice_count FROM invoice_lists"

RANK_ORDERS = DETAILS_CTES + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY order_total DESC, order_reference) AS position, order_reference, order_total,
           supplier_name
    FROM collapsed
) WHERE position <= 100
"""

SECOND_HIGHEST_ORDER = (
    DETAILS_CTES
    + f"""
SELECT c.order_reference, strftime(c.order_date, '%B %-d, %Y') AS order_period, c.supplier_name,
       {money13_sql('c.order_total')} AS order_total_amount, c.order_status, i.invoice_references
FROM (SELECT *, row_number() OVER (ORDER BY order_total DESC, order_reference) AS position FROM collapsed) c
JOIN invoice_lists i ON c.order_reference IS NOT DISTINCT FROM i.order_reference
WHERE c.position = 2
"""
)

JOIN_SUPPLIERS_BY_NAME = DETAILS_CTES + """
SELECT d.order_reference, d.order_period, d.invoice_reference, d.invoice_amount, d.invoice_status,
       d.supplier_name AS details_supplier_name, s.supplier_id, s.supp_contact_name
FROM details d JOIN supplier_data s ON upper(d.supplier_name) = upper(s.supplier_name)
"""

SUPPLIER_ORDER_COUNTS = DETAILS_CTES + """
SELECT supplier_name, supp_contact_name, supp_mobile_number, supp_phone_number, total_orders FROM supplier_groups
"""

SUPPLIER_ORDER_TOTALS = DETAILS_CTES + """
SELECT supplier_name, supp_contact_name, supp_mobile_number, supp_phone_number,
       CAST(distinct_total AS DECIMAL(30, 0)) AS distinct_total
FROM supplier_groups
"""

SUPPLIER_ORDER_REPORT = (
    DETAILS_CTES
    + f"""
SELECT supplier_name, supp_contact_name AS supplier_contact_name,
       CASE WHEN length(supp_mobile_number) = 8 THEN substring(supp_mobile_number, 1, 4) || '-' || substring(supp_mobile_number, 5)
            ELSE supp_mobile_number END AS supplier_contact1,
       CASE WHEN length(supp_phone_number) = 7 THEN substring(supp_phone_number, 1, 3) || '-' || substring(supp_phone_number, 4)
            ELSE supp_phone_number END AS supplier_contact2,
       total_orders, {money14_sql('distinct_total')} AS order_total_amount
FROM period_groups ORDER BY total_orders DESC
"""
)

ORDERS_IN_PERIOD = """
SELECT * FROM order_summary WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31'
"""

ORDER_NUMBERS = f"SELECT DISTINCT order_ref, {order_number_sql('order_ref')} AS order_reference FROM order_summary"

CASE_SUPPLIER_NAMES = f"""
SELECT supplier_id, {title_case_sql('supplier_name')} AS title_name, upper(supplier_name) AS upper_name FROM supplier_data
"""

FORMAT_AMOUNTS = f"""
SELECT order_ref, {money13_sql('order_total_amount')} AS money13, {money14_sql('order_total_amount')} AS money14
FROM (SELECT DISTINCT order_ref, order_total_amount FROM order_summary)
"""

FORMAT_PERIODS = """
SELECT order_ref, order_date, upper(strftime(order_date, '%b-%Y')) AS month_period,
       strftime(order_date, '%B %-d, %Y') AS long_date
FROM (SELECT DISTINCT order_ref, order_date FROM order_summary)
"""

FORMAT_CONTACT_NUMBERS = """
SELECT supplier_id,
       CASE WHEN length(supp_mobile_number) = 8 THEN substring(supp_mobile_number, 1, 4) || '-' || substring(supp_mobile_number, 5)
            ELSE supp_mobile_number END AS contact1,
       CASE WHEN length(supp_phone_number) = 7 THEN substring(supp_phone_number, 1, 3) || '-' || substring(supp_phone_number, 4)
            ELSE supp_phone_number END AS contact2
FROM supplier_data
"""

ORDERS_ONCE = "orders AS (SELECT DISTINCT ON (order_ref) * FROM order_summary)"

UNINVOICED_ORDERS = f"""
WITH {ORDERS_ONCE}
SELECT o.order_ref, o.order_date, o.supplier_id, o.order_total_amount,
       (SELECT count(*) FROM order_line_details l WHERE l.order_parent_ref = o.order_ref) AS lines,
       (SELECT count(*) FROM order_line_details l WHERE l.order_parent_ref = o.order_ref AND l.order_status = 'Cancelled')
           AS cancelled_lines
FROM orders o
WHERE NOT EXISTS (SELECT 1 FROM order_line_details l JOIN invoice_payment p ON l.order_line_id = p.order_line_id
                  WHERE l.order_parent_ref = o.order_ref)
"""

ORDER_TOTAL_MISMATCHES = f"""
WITH {ORDERS_ONCE},
sums AS (SELECT order_parent_ref, sum(order_line_amount) AS s, count(*) AS n FROM order_line_details GROUP BY order_parent_ref)
SELECT o.order_ref, o.supplier_id, o.order_total_amount, CAST(coalesce(s.s, 0) AS DECIMAL(30, 0)) AS line_total,
       coalesce(s.n, 0) AS line_count,
       CAST(o.order_total_amount - coalesce(s.s, 0) AS DECIMAL(31, 0)) AS difference
FROM orders o LEFT JOIN sums s ON s.order_parent_ref = o.order_ref
WHERE o.order_total_amount <> coalesce(s.s, 0)
"""

PENDING_INVOICES = f"""
WITH {ORDERS_ONCE}
SELECT p.payment_id, p.invoice_reference, l.order_parent_ref AS order_ref, o.supplier_id, p.invoice_date,
       l.order_line_amount, p.invoice_amount, p.invoice_hold_reason
FROM invoice_payment p
LEFT JOIN order_line_details l ON l.order_line_id = p.order_line_id
LEFT JOIN orders o ON o.order_ref = l.order_parent_ref
WHERE p.invoice_status = 'Pending'
"""

PARTIAL_PAYMENTS = """
SELECT p.payment_id, p.invoice_reference, p.order_line_id, l.order_ref, l.order_line_amount, p.invoice_amount,
       CAST(l.order_line_amount - p.invoice_amount AS DECIMAL(21, 0)) AS unpaid
FROM invoice_payment p JOIN order_line_details l ON l.order_line_id = p.order_line_id
WHERE p.invoice_amount < l.order_line_amount
"""

DUPLICATE_INVOICE_REFERENCES = """
SELECT p.invoice_reference, count(DISTINCT l.order_parent_ref) AS orders, count(*) AS payments
FROM invoice_payment p JOIN order_line_details l ON l.order_line_id = p.order_line_id
WHERE p.invoice_reference IS NOT NULL
GROUP BY p.invoice_reference
HAVING count(DISTINCT l.order_parent_ref) > 1
"""

INVOICE_PAYMENT_DELAYS = f"""
WITH {ORDERS_ONCE}
SELECT o.supplier_id, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month, count(*) AS payments,
       avg(date_diff('day', o.order_date, p.invoice_date)) AS avg_days,
       CAST(max(date_diff('day', o.order_date, p.invoice_date)) AS INTEGER) AS max_days
FROM invoice_payment p
JOIN order_line_details l ON l.order_line_id = p.order_line_id
JOIN orders o ON o.order_ref = l.order_parent_ref
WHERE p.invoice_date IS NOT NULL AND o.order_date IS NOT NULL
GROUP BY 1, 2
"""

SUPPLIER_MONTHLY_SPEND = f"""
WITH {ORDERS_ONCE}
SELECT supplier_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, count(*) AS orders,
       CAST(sum(order_total_amount) AS DECIMAL(30, 0)) AS total
FROM orders GROUP BY 1, 2
"""

TOP_ORDERS_PER_SUPPLIER = f"""
WITH {ORDERS_ONCE}
SELECT supplier_id, position, order_ref, order_date, order_total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_id ORDER BY order_total_amount DESC NULLS LAST, order_ref) AS position
    FROM orders
) WHERE position <= 3
"""

SUPPLIER_PERIOD_SUMMARY = f"""
WITH {ORDERS_ONCE},
per AS (
    SELECT supplier_id, count(*) AS n, sum(order_total_amount) AS s FROM orders
    WHERE order_date BETWEEN DATE '2022-01-01' AND DATE '2022-08-31' GROUP BY supplier_id
)
SELECT sd.supplier_id, sd.supplier_name, sd.supp_contact_name, coalesce(per.n, 0) AS total_orders,
       CAST(coalesce(per.s, 0) AS DECIMAL(30, 0)) AS order_total_amount
FROM supplier_data sd LEFT JOIN per ON per.supplier_id = sd.supplier_id
"""


def _key(table: str) -> str:
    return f"CAST({PRIMARY_KEYS[table]} AS VARCHAR)"


def _not_null_sql() -> str:
    parts = []
    for table, cols in REQUIRED_COLUMNS.items():
        for c in cols:
            parts.append(f"SELECT '{table}' AS table_name, 'not_null:{c}' AS rule, {_key(table)} AS row_key FROM {table} WHERE {c} IS NULL")
    return "\nUNION ALL\n".join(parts)


def _domain_sql() -> str:
    parts = []
    for table, (col, values) in STATUS_DOMAINS.items():
        allowed = ", ".join(f"'{v}'" for v in values)
        parts.append(
            f"SELECT '{table}' AS table_name, 'domain:{col}' AS rule, {_key(table)} AS row_key FROM {table} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN ({allowed})"
        )
    return "\nUNION ALL\n".join(parts)


def _email_sql() -> str:
    return (
        "SELECT 'supplier_data' AS table_name, 'email' AS rule, CAST(supplier_id AS VARCHAR) AS row_key "
        "FROM supplier_data WHERE supp_email NOT LIKE '%@%.%'"
    )


def _primary_key_sql() -> str:
    parts = []
    for table, key in PRIMARY_KEYS.items():
        parts.append(
            f"SELECT '{table}' AS table_name, 'primary_key:duplicate' AS rule, CAST({key} AS VARCHAR) AS row_key "
            f"FROM {table} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1"
        )
        parts.append(
            f"SELECT '{table}', 'primary_key:null', CAST(NULL AS VARCHAR) FROM {table} WHERE {key} IS NULL"
        )
    return "\nUNION ALL\n".join(parts)


def _foreign_key_sql() -> str:
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{child}' AS table_name, 'foreign_key:{col}' AS rule, {_key(child)} AS row_key FROM {child} c "
            f"WHERE c.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
        )
    return "\nUNION ALL\n".join(parts)


def _width_sql() -> str:
    parts = []
    for table, limits in COLUMN_WIDTHS.items():
        for col, n in limits.items():
            parts.append(
                f"SELECT '{table}' AS table_name, 'width:{col}' AS rule, {_key(table)} AS row_key FROM {table} "
                f"WHERE length({col}) > {n}"
            )
        for col in AMOUNT_COLUMNS.get(table, []):
            parts.append(
                f"SELECT '{table}', 'width:{col}', {_key(table)} FROM {table} "
                f"WHERE length(CAST(trunc(abs({col})) AS VARCHAR)) > 20"
            )
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL = _not_null_sql()
CHECK_DOMAIN = _domain_sql()
CHECK_EMAIL = _email_sql()
CHECK_PRIMARY_KEY = _primary_key_sql()
CHECK_FOREIGN_KEY = _foreign_key_sql()
CHECK_WIDTH = _width_sql()
VALIDATE_NORMALIZED_TABLES = "\nUNION ALL\n".join(
    [CHECK_NOT_NULL, CHECK_DOMAIN, CHECK_EMAIL, CHECK_PRIMARY_KEY, CHECK_FOREIGN_KEY, CHECK_WIDTH]
)
