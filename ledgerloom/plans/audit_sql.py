"""Cross-check SQL (DuckDB dialect) for the audits, the supplier history and the report refresh.

Each constant is a complete query over views named after the tables. Where the Spark jobs reduce
rows before they compare them, these queries compare all rows directly.
"""

from ledgerloom.plans.extraction_sql import STAGING_PREPARED_CTES
from ledgerloom.plans.reports_sql import (
    CHECK_DOMAIN,
    CHECK_EMAIL,
    CHECK_FOREIGN_KEY,
    CHECK_NOT_NULL,
    CHECK_WIDTH,
    DETAILS_CTES,
    ORDERS_ONCE,
)

# Every line against every month end.
OPEN_COMMITMENTS = f"""
WITH {ORDERS_ONCE},
dates AS (SELECT order_date AS d FROM order_summary UNION ALL SELECT invoice_date FROM invoice_payment),
months AS (
    SELECT last_day(CAST(m AS DATE)) AS month_end
    FROM (SELECT unnest(generate_series(date_trunc('month', (SELECT min(order_date) FROM order_summary)),
                                        date_trunc('month', (SELECT max(d) FROM dates)), INTERVAL 1 MONTH)) AS m)
)
SELECT o.supplier_id, m.month_end, count(*) AS open_lines,
       CAST(coalesce(sum(l.order_line_amount), 0) AS DECIMAL(30, 0)) AS open_amount
FROM order_line_details l JOIN orders o ON o.order_ref = l.order_parent_ref JOIN months m ON o.order_date <= m.month_end
WHERE l.order_status IS DISTINCT FROM 'Cancelled'
  AND NOT EXISTS (SELECT 1 FROM invoice_payment p WHERE p.order_line_id = l.order_line_id AND p.invoice_date <= m.month_end)
GROUP BY o.supplier_id, m.month_end
"""

# Chains over all payments of a key, one by one.
POSSIBLE_DOUBLE_BILLING = f"""
WITH {ORDERS_ONCE},
billed AS (
    SELECT o.supplier_id, upper(trim(l.order_description, ' ')) AS item, p.invoice_amount, p.invoice_date, o.order_ref
    FROM invoice_payment p JOIN order_line_details l ON l.order_line_id = p.order_line_id JOIN orders o ON o.order_ref = l.order_parent_ref
    WHERE o.supplier_id IS NOT NULL AND l.order_description IS NOT NULL AND p.invoice_amount IS NOT NULL AND p.invoice_date IS NOT NULL
),
gaps AS (
    SELECT *, invoice_date - lag(invoice_date) OVER (PARTITION BY supplier_id, item, invoice_amount ORDER BY invoice_date) > 30 AS far FROM billed
),
chains AS (
    SELECT *, sum(CASE WHEN far THEN 1 ELSE 0 END) OVER (PARTITION BY supplier_id, item, invoice_amount ORDER BY invoice_date) AS chain FROM gaps
)
SELECT supplier_id, item, invoice_amount, min(invoice_date) AS first_date, max(invoice_date) AS last_date, count(*) AS payments,
       count(DISTINCT order_ref) AS orders
FROM chains GROUP BY supplier_id, item, invoice_amount, chain HAVING count(DISTINCT order_ref) > 1
"""

# Both sides joined outright.
LOAD_RECONCILIATION = STAGING_PREPARED_CTES + f"""
, {ORDERS_ONCE},
staged_lines AS (
    SELECT order_parent_ref AS ref, count(*) AS n, sum(line_amount) AS amount,
           sum(CASE WHEN invoice_reference IS NOT NULL THEN invoice_amount_value END) AS invoiced
    FROM kept_lines GROUP BY 1
),
loaded_lines AS (
    SELECT l.order_parent_ref AS ref, count(*) AS n, sum(l.order_line_amount) AS amount,
           sum((SELECT sum(p.invoice_amount) FROM invoice_payment p WHERE p.order_line_id = l.order_line_id)) AS invoiced
    FROM order_line_details l GROUP BY 1
),
sides AS (
    SELECT coalesce(k.order_ref, o.order_ref) AS order_ref, k.src_seq, o.order_ref AS loaded_ref,
           k.order_date_value IS NOT DISTINCT FROM o.order_date AND k.order_status IS NOT DISTINCT FROM o.order_status AS same,
           k.order_total AS staged_total, o.order_total_amount AS loaded_total
    FROM kept_headers k FULL JOIN orders o ON k.order_ref = o.order_ref
),
measured AS (
    SELECT s.*, coalesce(a.n, 0) AS staged_lines, coalesce(b.n, 0) AS loaded_lines,
           CAST(coalesce(a.amount, 0) AS DECIMAL(30, 0)) AS staged_line_total, CAST(coalesce(b.amount, 0) AS DECIMAL(30, 0)) AS loaded_line_total,
           CAST(coalesce(a.invoiced, 0) AS DECIMAL(30, 0)) AS staged_invoiced, CAST(coalesce(b.invoiced, 0) AS DECIMAL(30, 0)) AS loaded_invoiced
    FROM sides s LEFT JOIN staged_lines a ON a.ref = s.order_ref LEFT JOIN loaded_lines b ON b.ref = s.order_ref
)
SELECT order_ref,
       CASE WHEN loaded_ref IS NULL THEN 'not_loaded' WHEN src_seq IS NULL THEN 'not_staged'
            WHEN same AND staged_total IS NOT DISTINCT FROM loaded_total AND staged_lines = loaded_lines
                 AND staged_line_total = loaded_line_total AND staged_invoiced = loaded_invoiced THEN 'equal'
            ELSE 'different' END AS outcome,
       staged_total, loaded_total, staged_lines, loaded_lines, staged_line_total, loaded_line_total, staged_invoiced, loaded_invoiced
FROM measured
"""

# Every payment against every line of its order.
INVOICE_ALLOCATION = """
WITH lines AS (
    SELECT order_parent_ref AS ref, order_line_id,
           sum(order_line_amount) OVER w - order_line_amount AS low, sum(order_line_amount) OVER w AS high
    FROM order_line_details WHERE order_status IS DISTINCT FROM 'Cancelled' AND order_line_amount > 0
    WINDOW w AS (PARTITION BY order_parent_ref ORDER BY order_line_id)
),
paid AS (
    SELECT l.order_parent_ref AS ref, p.payment_id, sum(p.invoice_amount) OVER w - p.invoice_amount AS low, sum(p.invoice_amount) OVER w AS high
    FROM invoice_payment p JOIN order_line_details l ON l.order_line_id = p.order_line_id WHERE p.invoice_amount > 0
    WINDOW w AS (PARTITION BY l.order_parent_ref ORDER BY p.invoice_date, p.payment_id)
),
shared AS (
    SELECT p.ref, p.payment_id, l.order_line_id, least(p.high, l.high) - greatest(p.low, l.low) AS amount
    FROM paid p JOIN lines l ON l.ref = p.ref AND l.low < p.high AND p.low < l.high
    UNION ALL
    SELECT p.ref, p.payment_id, NULL, p.high - greatest(p.low, coalesce((SELECT max(high) FROM lines l WHERE l.ref = p.ref), 0)) FROM paid p
    UNION ALL
    SELECT l.ref, NULL, l.order_line_id, l.high - greatest(l.low, coalesce((SELECT max(high) FROM paid p WHERE p.ref = l.ref), 0)) FROM lines l
)
SELECT ref AS order_ref, payment_id, order_line_id, CAST(amount AS DECIMAL(20, 0)) AS amount FROM shared WHERE amount > 0
"""

ENFORCE_SCHEMA = f"""
WITH {ORDERS_ONCE},
own AS (SELECT DISTINCT table_name, row_key FROM ({" UNION ALL ".join([CHECK_NOT_NULL, CHECK_DOMAIN, CHECK_EMAIL, CHECK_FOREIGN_KEY, CHECK_WIDTH])})),
suppliers AS (
    SELECT supplier_id, CAST(supplier_id AS VARCHAR) AS row_key, false AS parent FROM supplier_data
),
bad_suppliers AS (SELECT s.supplier_id FROM suppliers s JOIN own w ON w.table_name = 'supplier_data' AND w.row_key = s.row_key),
bad_orders AS (
    SELECT order_ref FROM orders
    WHERE order_ref IN (SELECT row_key FROM own WHERE table_name = 'order_summary') OR supplier_id IN (SELECT supplier_id FROM bad_suppliers)
),
bad_lines AS (
    SELECT order_line_id FROM order_line_details
    WHERE CAST(order_line_id AS VARCHAR) IN (SELECT row_key FROM own WHERE table_name = 'order_line_details')
       OR order_parent_ref IN (SELECT order_ref FROM bad_orders)
),
bad_payments AS (
    SELECT payment_id FROM invoice_payment
    WHERE CAST(payment_id AS VARCHAR) IN (SELECT row_key FROM own WHERE table_name = 'invoice_payment')
       OR order_line_id IN (SELECT order_line_id FROM bad_lines)
),
rejected AS (
    SELECT 'supplier_data' AS table_name, CAST(supplier_id AS VARCHAR) AS row_key FROM bad_suppliers
    UNION ALL SELECT 'order_summary', order_ref FROM bad_orders
    UNION ALL SELECT 'order_line_details', CAST(order_line_id AS VARCHAR) FROM bad_lines
    UNION ALL SELECT 'invoice_payment', CAST(payment_id AS VARCHAR) FROM bad_payments
)
SELECT r.table_name, r.row_key, CASE WHEN w.row_key IS NULL THEN 'parent' ELSE 'own' END AS cause
FROM rejected r LEFT JOIN own w ON w.table_name = r.table_name AND w.row_key = r.row_key
"""

# Each supplier's rows in one window.
SUPPLIER_HISTORY = STAGING_PREPARED_CTES + r"""
, reported AS (
    SELECT supplier_name, supp_contact_name, extracted_at, src_seq, supp_address,
           CASE WHEN regexp_full_match(mobile_number, '[0-9]{7,8}') THEN mobile_number END AS mobile,
           CASE WHEN regexp_full_match(phone_number, '[0-9]{7,8}') THEN phone_number END AS phone,
           CASE WHEN supp_email LIKE '%@%.%' THEN lower(supp_email) END AS email
    FROM prep
),
filled AS (
    SELECT supplier_name, supp_contact_name, extracted_at, src_seq, last_value(supp_address IGNORE NULLS) OVER w AS address,
           last_value(mobile IGNORE NULLS) OVER w AS mobile, last_value(phone IGNORE NULLS) OVER w AS phone, last_value(email IGNORE NULLS) OVER w AS email
    FROM reported WINDOW w AS (PARTITION BY supplier_name, supp_contact_name ORDER BY extracted_at, src_seq)
),
changes AS (
    SELECT * FROM filled
    WINDOW w AS (PARTITION BY supplier_name, supp_contact_name ORDER BY extracted_at, src_seq)
    QUALIFY row_number() OVER w = 1 OR lag(address) OVER w IS DISTINCT FROM address OR lag(mobile) OVER w IS DISTINCT FROM mobile
         OR lag(phone) OVER w IS DISTINCT FROM phone OR lag(email) OVER w IS DISTINCT FROM email
),
versions AS (
    SELECT *, row_number() OVER w AS version, lead(extracted_at) OVER w AS valid_to
    FROM changes WINDOW w AS (PARTITION BY supplier_name, supp_contact_name ORDER BY extracted_at, src_seq)
),
tied AS (
    SELECT h.order_ref, h.supplier_name, h.supp_contact_name, coalesce(max(v.version), 1) AS version
    FROM kept_headers h LEFT JOIN versions v
      ON v.supplier_name IS NOT DISTINCT FROM h.supplier_name AND v.supp_contact_name IS NOT DISTINCT FROM h.supp_contact_name
     AND CAST(v.extracted_at AS DATE) <= h.order_date_value
    WHERE h.order_date_value IS NOT NULL GROUP BY ALL
)
SELECT v.supplier_name, v.supp_contact_name, v.version, v.extracted_at AS valid_from, v.valid_to, v.address AS supp_address,
       v.mobile AS supp_mobile_number, v.phone AS supp_phone_number, v.email AS supp_email, count(t.order_ref) AS orders
FROM versions v LEFT JOIN tied t
  ON t.supplier_name IS NOT DISTINCT FROM v.supplier_name AND t.supp_contact_name IS NOT DISTINCT FROM v.supp_contact_name AND t.version = v.version
GROUP BY ALL
"""

PROFILE_STAGING = r"""
WITH cells AS (
    SELECT src_seq, column_name, value
    FROM po_staging UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (src_seq, extracted_at))))
)
SELECT column_name, regexp_replace(regexp_replace(value, '\p{L}+', 'A', 'g'), '[0-9]', '9', 'g') AS pattern, count(*) AS rows,
       count(DISTINCT value) AS distinct_values, arg_min(value, src_seq) AS example
FROM cells GROUP BY ALL
"""

REFRESH_REPORTS = DETAILS_CTES + """
, second AS (SELECT order_total FROM (SELECT *, row_number() OVER (ORDER BY order_total DESC, order_reference) AS position FROM collapsed) WHERE position = 2),
amounts AS (
    SELECT 'purchase_order_details' AS table_name, invoice_amount AS amount FROM details
    UNION ALL SELECT 'invoice_summary_report', invoice_total FROM groups
    UNION ALL SELECT 'second_highest_order', order_total FROM second
    UNION ALL SELECT 'supplier_order_report', distinct_total FROM period_groups
),
names AS (SELECT unnest(['purchase_order_details', 'invoice_summary_report', 'second_highest_order', 'supplier_order_report']) AS table_name)
SELECT n.table_name, count(a.table_name) AS rows_written, CAST(coalesce(sum(a.amount), 0) AS DECIMAL(38, 0)) AS control_total
FROM names n LEFT JOIN amounts a ON a.table_name = n.table_name GROUP BY n.table_name
"""

# Of each staged invoice row all loaded lines that it could belong to, then the first of both.
LOAD_LATE_INVOICES = STAGING_PREPARED_CTES + """
, belonging AS (
    SELECT r.src_seq, min(l.order_line_id) AS order_line_id
    FROM prep r JOIN order_line_details l
      ON l.order_ref = r.order_ref AND l.order_description = r.order_description AND l.order_line_amount = r.line_amount
    WHERE r.row_kind = 'line' AND r.invoice_reference IS NOT NULL GROUP BY r.src_seq
),
first_rows AS (
    SELECT order_line_id, min(src_seq) AS src_seq FROM belonging
    WHERE order_line_id NOT IN (SELECT order_line_id FROM invoice_payment WHERE order_line_id IS NOT NULL) GROUP BY order_line_id
)
SELECT coalesce((SELECT max(payment_id) FROM invoice_payment), 0) + row_number() OVER (ORDER BY p.src_seq) AS payment_id, p.invoice_reference,
       f.order_line_id, p.invoice_date_value AS invoice_date, p.invoice_status, p.invoice_hold_reason, p.invoice_amount_value AS invoice_amount,
       p.invoice_description, p.src_seq
FROM first_rows f JOIN prep p ON p.src_seq = f.src_seq
WHERE p.invoice_date_value IS NOT NULL AND p.invoice_amount_value IS NOT NULL AND p.invoice_status IN ('Paid', 'Pending')
  AND length(p.invoice_reference) <= 20 AND coalesce(length(p.invoice_hold_reason), 0) <= 100 AND coalesce(length(p.invoice_description), 0) <= 50
"""
