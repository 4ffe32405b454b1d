"""Cross-check SQL (DuckDB dialect) for the queries over the staging extract.

Each constant is a complete query over a view named ``po_staging`` (and, where
stated, the loaded tables under their own names). The tests run them in DuckDB
and compare with the Spark jobs, so the two implementations check each other.
"""

# The extract with '' as NULL, routed, and with every cleaned and parsed value.
STAGING_PREPARED_CTES = r"""
WITH stg AS (
    SELECT src_seq, extracted_at,
        nullif(order_ref, '') AS order_ref, nullif(order_date, '') AS order_date,
        nullif(supplier_name, '') AS supplier_name, nullif(supp_contact_name, '') AS supp_contact_name,
        nullif(supp_address, '') AS supp_address, nullif(supp_contact_number, '') AS supp_contact_number,
        nullif(supp_email, '') AS supp_email, nullif(order_total_amount, '') AS order_total_amount,
        nullif(order_description, '') AS order_description, nullif(order_status, '') AS order_status,
        nullif(order_line_amount, '') AS order_line_amount, nullif(invoice_reference, '') AS invoice_reference,
        nullif(invoice_date, '') AS invoice_date, nullif(invoice_status, '') AS invoice_status,
        nullif(invoice_hold_reason, '') AS invoice_hold_reason, nullif(invoice_amount, '') AS invoice_amount,
        nullif(invoice_description, '') AS invoice_description
    FROM po_staging
),
routed AS (
    SELECT *,
        CASE WHEN order_total_amount IS NOT NULL AND length(order_ref) = 11 THEN 'header'
             WHEN length(order_ref) > 11 THEN 'line'
             ELSE 'other' END AS row_kind,
        nullif(CASE WHEN contains(supp_contact_number, '.') THEN replace(supp_contact_number, '.', '')
                    WHEN contains(supp_contact_number, 'o') THEN replace(supp_contact_number, 'o', '0')
                    WHEN contains(supp_contact_number, 'S') THEN replace(supp_contact_number, 'S', '5')
                    WHEN contains(supp_contact_number, ' ') THEN replace(supp_contact_number, ' ', '')
                    ELSE supp_contact_number END, '') AS contact_number,
        CASE WHEN length(order_ref) > 11 THEN
            CASE WHEN contains(order_line_amount, 'S') THEN replace(order_line_amount, 'S', '5')
                 WHEN contains(order_line_amount, 'o') THEN replace(order_line_amount, 'o', '0')
                 WHEN contains(order_line_amount, 'I') THEN replace(order_line_amount, 'I', '1')
                 ELSE order_line_amount END END AS line_amount_text,
        CASE WHEN length(order_ref) > 11 THEN
            CASE WHEN contains(invoice_amount, 'S') THEN replace(order_line_amount, 'S', '5')
                 WHEN contains(invoice_amount, 'o') THEN replace(order_line_amount, 'o', '0')
                 WHEN contains(invoice_amount, 'I') THEN replace(order_line_amount, 'I', '1')
                 ELSE invoice_amount END END AS invoice_amount_text,
        CASE WHEN length(order_ref) > 11 THEN substring(order_ref, 1, 11) END AS order_parent_ref
    FROM stg
),
tokens AS (
    SELECT *,
        nullif(trim(regexp_extract_all(contact_number, '[^,]+')[1]), '') AS tok1,
        nullif(trim(regexp_extract_all(contact_number, '[^,]+')[2]), '') AS tok2,
        replace(order_total_amount, ',', '') AS total_digits,
        replace(line_amount_text, ',', '') AS line_digits,
        replace(invoice_amount_text, ',', '') AS invoice_digits,
        regexp_extract(order_date, '^ *([0-9]{1,2})[/. -]([0-9]{1,2}|[A-Za-z]+)[/. -]([0-9]{4}) *$', ['d', 'm', 'y']) AS od,
        regexp_extract(invoice_date, '^ *([0-9]{1,2})[/. -]([0-9]{1,2}|[A-Za-z]+)[/. -]([0-9]{4}) *$', ['d', 'm', 'y']) AS idt
    FROM routed
),
prep AS (
    SELECT *,
        CASE WHEN contains(contact_number, ',') THEN (CASE WHEN starts_with(tok1, '5') THEN tok1 ELSE tok2 END)
             WHEN starts_with(contact_number, '5') THEN contact_number END AS mobile_number,
        CASE WHEN contains(contact_number, ',') THEN (CASE WHEN starts_with(tok1, '5') THEN tok2 ELSE tok1 END)
             WHEN NOT starts_with(contact_number, '5') THEN contact_number END AS phone_number,
        CASE WHEN regexp_full_match(total_digits, '-?[0-9]+(\.[0-9]+)?')
             THEN try_cast(round(try_cast(total_digits AS DECIMAL(38, 8))) AS DECIMAL(20, 0)) END AS order_total,
        CASE WHEN regexp_full_match(line_digits, '-?[0-9]+(\.[0-9]+)?')
             THEN try_cast(round(try_cast(line_digits AS DECIMAL(38, 8))) AS DECIMAL(20, 0)) END AS line_amount,
        CASE WHEN regexp_full_match(invoice_digits, '-?[0-9]+(\.[0-9]+)?')
             THEN try_cast(round(try_cast(invoice_digits AS DECIMAL(38, 8))) AS DECIMAL(20, 0)) END AS invoice_amount_value,
        CASE WHEN od.y <> '' THEN try_strptime(
            od.y || '-' || CASE WHEN regexp_full_match(od.m, '[0-9]+') THEN lpad(od.m, 2, '0')
                                ELSE lpad(CAST(coalesce(nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(od.m)), 0),
                                                        list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(od.m))) AS VARCHAR), 2, '0') END
                     || '-' || lpad(od.d, 2, '0'), '%Y-%m-%d')::DATE END AS order_date_value,
        CASE WHEN idt.y <> '' THEN try_strptime(
            idt.y || '-' || CASE WHEN regexp_full_match(idt.m, '[0-9]+') THEN lpad(idt.m, 2, '0')
                                 ELSE lpad(CAST(coalesce(nullif(list_position(['january','february','march','april','may','june','july','august','september','october','november','december'], lower(idt.m)), 0),
                                                         list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(idt.m))) AS VARCHAR), 2, '0') END
                     || '-' || lpad(idt.d, 2, '0'), '%Y-%m-%d')::DATE END AS invoice_date_value
    FROM tokens
),
kept_suppliers AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY supplier_name, supp_contact_name ORDER BY src_seq) AS rn FROM prep) WHERE rn = 1
),
kept_headers AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_ref ORDER BY src_seq) AS rn FROM prep WHERE row_kind = 'header') WHERE rn = 1
),
kept_lines AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_ref, order_description, line_amount ORDER BY src_seq) AS rn
                   FROM prep WHERE row_kind = 'line') WHERE rn = 1
),
numbered_suppliers AS (
    SELECT *, row_number() OVER (ORDER BY src_seq) AS supplier_id FROM kept_suppliers
),
numbered_lines AS (
    SELECT *, row_number() OVER (ORDER BY src_seq) AS order_line_id FROM kept_lines
)
"""

SCAN_STAGING = STAGING_PREPARED_CTES + """
SELECT src_seq, extracted_at, order_ref, order_date, supplier_name, supp_contact_name, supp_address,
       supp_contact_number, supp_email, order_total_amount, order_description, order_status, order_line_amount,
       invoice_reference, invoice_date, invoice_status, invoice_hold_reason, invoice_amount, invoice_description
FROM stg
"""

CLEAN_CONTACT_NUMBERS = STAGING_PREPARED_CTES + "SELECT src_seq, contact_number FROM prep"

SPLIT_CONTACT_NUMBERS = STAGING_PREPARED_CTES + "SELECT src_seq, mobile_number, phone_number FROM prep"

REPAIR_LINE_AMOUNTS = STAGING_PREPARED_CTES + "SELECT src_seq, line_amount_text FROM prep WHERE row_kind = 'line'"

REPAIR_INVOICE_AMOUNTS = STAGING_PREPARED_CTES + "SELECT src_seq, invoice_amount_text FROM prep WHERE row_kind = 'line'"

PARSE_AMOUNTS = STAGING_PREPARED_CTES + """
SELECT src_seq, order_total, line_amount, invoice_amount_value AS invoice_amount FROM prep
"""

PARSE_DATES = STAGING_PREPARED_CTES + """
SELECT src_seq, order_date_value AS order_date, invoice_date_value AS invoice_date FROM prep
"""

DERIVE_PARENT_REFS = STAGING_PREPARED_CTES + """
SELECT src_seq, order_ref, order_parent_ref FROM prep WHERE row_kind = 'line'
"""

HEADER_ROWS = STAGING_PREPARED_CTES + "SELECT src_seq, order_ref FROM prep WHERE row_kind = 'header'"

LINE_ROWS = STAGING_PREPARED_CTES + "SELECT src_seq, order_ref FROM prep WHERE row_kind = 'line'"

INVOICED_ROWS = STAGING_PREPARED_CTES + """
SELECT src_seq, order_ref, invoice_reference FROM prep WHERE row_kind = 'line' AND invoice_reference IS NOT NULL
"""

EXTRACT_SUPPLIERS = STAGING_PREPARED_CTES + """
SELECT supplier_id, supplier_name, supp_contact_name, supp_address, mobile_number AS supp_mobile_number,
       phone_number AS supp_phone_number, supp_email, src_seq
FROM numbered_suppliers
"""

EXTRACT_ORDERS = STAGING_PREPARED_CTES + """
SELECT h.order_ref, h.order_date_value AS order_date, s.supplier_id, h.order_total AS order_total_amount,
       h.order_description, h.order_status, h.src_seq
FROM kept_headers h
JOIN numbered_suppliers s
  ON h.supplier_name IS NOT DISTINCT FROM s.supplier_name AND h.supp_contact_name IS NOT DISTINCT FROM s.supp_contact_name
"""

EXTRACT_ORDER_LINES = STAGING_PREPARED_CTES + """
SELECT order_line_id, order_ref, order_parent_ref, order_description, order_status,
       line_amount AS order_line_amount, src_seq
FROM numbered_lines
"""

EXTRACT_INVOICE_PAYMENTS = STAGING_PREPARED_CTES + """
SELECT row_number() OVER (ORDER BY src_seq) AS payment_id, invoice_reference, order_line_id,
       invoice_date_value AS invoice_date, invoice_status, invoice_hold_reason,
       invoice_amount_value AS invoice_amount, invoice_description, src_seq
FROM numbered_lines WHERE invoice_reference IS NOT NULL
"""

ASSIGN_SURROGATE_IDS = STAGING_PREPARED_CTES + """
SELECT src_seq, (SELECT coalesce(max(order_line_id), 0) FROM order_line_details)
                + row_number() OVER (ORDER BY src_seq) AS new_id
FROM prep WHERE row_kind = 'line'
"""

RESOLVE_SUPPLIER_IDS = STAGING_PREPARED_CTES + """
SELECT p.src_seq, p.order_ref, s.supplier_id
FROM prep p JOIN supplier_data s
  ON p.supplier_name = s.supplier_name AND p.supp_contact_name = s.supp_contact_name
WHERE p.row_kind = 'header'
"""

RESOLVE_ORDER_LINE_IDS = STAGING_PREPARED_CTES + """
SELECT p.src_seq, p.invoice_reference, l.order_line_id
FROM prep p JOIN order_line_details l
  ON p.order_ref = l.order_ref AND p.order_description = l.order_description AND p.line_amount = l.order_line_amount
WHERE p.row_kind = 'line' AND p.invoice_reference IS NOT NULL
"""

MISSING_ROWS = STAGING_PREPARED_CTES + """
SELECT order_ref, min(src_seq) AS first_src_seq, count(*) AS header_rows_count
FROM prep WHERE row_kind = 'header' AND order_ref NOT IN (SELECT order_ref FROM order_summary WHERE order_ref IS NOT NULL)
GROUP BY order_ref
"""

ORPHAN_STAGING_LINES = STAGING_PREPARED_CTES + """
SELECT src_seq, order_ref, order_parent_ref FROM kept_lines
WHERE order_parent_ref NOT IN (SELECT order_ref FROM kept_headers)
"""

DROPPED_REPEAT_INVOICES = STAGING_PREPARED_CTES + """
SELECT l.src_seq, l.order_ref, l.invoice_reference, k.src_seq AS winner_src_seq,
       k.invoice_reference AS winner_invoice_reference
FROM prep l JOIN kept_lines k
  ON l.order_ref IS NOT DISTINCT FROM k.order_ref
 AND l.order_description IS NOT DISTINCT FROM k.order_description
 AND l.line_amount IS NOT DISTINCT FROM k.line_amount
WHERE l.row_kind = 'line' AND l.invoice_reference IS NOT NULL AND l.src_seq <> k.src_seq
"""

REPEATED_STAGING_KEYS = STAGING_PREPARED_CTES + """
SELECT 'supplier' AS kind, coalesce(supplier_name, '') || '|' || coalesce(supp_contact_name, '') AS key_text,
       count(*) AS copies, min(src_seq) AS winner_src_seq, max(src_seq) AS last_src_seq
FROM prep GROUP BY supplier_name, supp_contact_name HAVING count(*) > 1
UNION ALL
SELECT 'order', coalesce(order_ref, ''), count(*), min(src_seq), max(src_seq)
FROM prep WHERE row_kind = 'header' GROUP BY order_ref HAVING count(*) > 1
UNION ALL
SELECT 'line', coalesce(order_ref, '') || '|' || coalesce(order_description, '') || '|' || coalesce(CAST(line_amount AS VARCHAR), ''),
       count(*), min(src_seq), max(src_seq)
FROM prep WHERE row_kind = 'line' GROUP BY order_ref, order_description, line_amount HAVING count(*) > 1
"""

SUPPLIER_NAME_VARIANTS = STAGING_PREPARED_CTES + r"""
SELECT upper(regexp_replace(supplier_name, '^\s+|\s+$', '', 'g')) AS folded_name,
       count(DISTINCT supplier_name) AS variants,
       count(DISTINCT (supplier_name, supp_contact_name)) AS suppliers,
       count(*) AS staging_rows
FROM stg GROUP BY 1 HAVING count(DISTINCT supplier_name) > 1
"""

LATE_STAGING_ROWS = """
WITH marked AS (
    SELECT src_seq, order_ref, extracted_at,
           max(extracted_at) OVER (ORDER BY src_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_at
    FROM po_staging
)
SELECT src_seq, nullif(order_ref, '') AS order_ref, extracted_at, watermark_at,
       CAST(floor(epoch(watermark_at) - epoch(extracted_at)) AS BIGINT) AS lateness_seconds
FROM marked WHERE watermark_at > extracted_at + INTERVAL 24 HOURS
"""

STAGING_VIOLATIONS = STAGING_PREPARED_CTES + """
, rules AS (
    SELECT src_seq, 'not_null' AS rule, order_ref FROM kept_suppliers
     WHERE supplier_name IS NULL OR supp_contact_name IS NULL OR supp_address IS NULL
    UNION ALL
    SELECT src_seq, 'email', order_ref FROM kept_suppliers
     WHERE supp_email IS NULL OR supp_email NOT LIKE '%@%.%'
    UNION ALL
    SELECT src_seq, 'width', order_ref FROM kept_suppliers
     WHERE length(supplier_name) > 100 OR length(supp_contact_name) > 100 OR length(supp_address) > 200
        OR length(mobile_number) > 15 OR length(phone_number) > 15 OR length(supp_email) > 50
    UNION ALL
    SELECT src_seq, 'order_date', order_ref FROM kept_headers WHERE order_date_value IS NULL
    UNION ALL
    SELECT src_seq, 'order_total', order_ref FROM kept_headers WHERE order_total IS NULL
    UNION ALL
    SELECT src_seq, 'order_status', order_ref FROM kept_headers
     WHERE order_status IS NULL OR order_status NOT IN ('Open', 'Closed')
    UNION ALL
    SELECT src_seq, 'not_null', order_ref FROM kept_headers WHERE order_description IS NULL
    UNION ALL
    SELECT src_seq, 'width', order_ref FROM kept_headers WHERE length(order_description) > 100
    UNION ALL
    SELECT src_seq, 'line_amount', order_ref FROM prep WHERE row_kind = 'line' AND line_amount IS NULL
    UNION ALL
    SELECT src_seq, 'line_status', order_ref FROM kept_lines
     WHERE order_status IS NULL OR order_status NOT IN ('Received', 'Cancelled')
    UNION ALL
    SELECT src_seq, 'not_null', order_ref FROM kept_lines WHERE order_description IS NULL
    UNION ALL
    SELECT src_seq, 'width', order_ref FROM kept_lines WHERE length(order_description) > 100 OR length(order_ref) > 14
    UNION ALL
    SELECT src_seq, 'orphan', order_ref FROM kept_lines WHERE order_parent_ref NOT IN (SELECT order_ref FROM kept_headers)
    UNION ALL
    SELECT src_seq, 'invoice_date', order_ref FROM kept_lines WHERE invoice_reference IS NOT NULL AND invoice_date_value IS NULL
    UNION ALL
    SELECT src_seq, 'invoice_amount', order_ref FROM kept_lines WHERE invoice_reference IS NOT NULL AND invoice_amount_value IS NULL
    UNION ALL
    SELECT src_seq, 'invoice_status', order_ref FROM kept_lines
     WHERE invoice_reference IS NOT NULL AND (invoice_status IS NULL OR invoice_status NOT IN ('Paid', 'Pending'))
    UNION ALL
    SELECT src_seq, 'width', order_ref FROM kept_lines
     WHERE invoice_reference IS NOT NULL
       AND (length(invoice_reference) > 20 OR length(invoice_hold_reason) > 100 OR length(invoice_description) > 50)
)
SELECT DISTINCT src_seq, rule, order_ref FROM rules
"""

STAGING_DAILY_COUNTS = STAGING_PREPARED_CTES + """
SELECT CAST(extracted_at AS DATE) AS extract_day, row_kind AS kind, count(*) AS rows
FROM prep GROUP BY 1, 2
"""

SUPPLIER_SPEND = STAGING_PREPARED_CTES + """
SELECT supplier_name, supp_contact_name, CAST(date_trunc('month', order_date_value) AS DATE) AS order_month,
       count(*) AS orders, CAST(sum(order_total) AS DECIMAL(30, 0)) AS total
FROM kept_headers WHERE order_date_value IS NOT NULL AND order_total IS NOT NULL
GROUP BY 1, 2, 3
"""

APPROX_TOP_SUPPLIERS = STAGING_PREPARED_CTES + """
SELECT supplier_name, supp_contact_name, count(*) AS rows_estimate
FROM stg GROUP BY supplier_name, supp_contact_name
HAVING count(*) >= 0.01 * (SELECT count(*) FROM stg)
"""

# Row counts of a full load: survivors minus quarantined rows, with the cascade.
MIGRATE_STAGING = STAGING_VIOLATIONS.replace(
    "SELECT DISTINCT src_seq, rule, order_ref FROM rules",
    """, bad AS (SELECT DISTINCT src_seq FROM rules),
w_sup AS (SELECT * FROM kept_suppliers WHERE src_seq NOT IN (SELECT src_seq FROM bad)),
w_ord AS (
    SELECT h.* FROM kept_headers h
    WHERE h.src_seq NOT IN (SELECT src_seq FROM bad)
      AND EXISTS (SELECT 1 FROM w_sup s WHERE s.supplier_name IS NOT DISTINCT FROM h.supplier_name
                                          AND s.supp_contact_name IS NOT DISTINCT FROM h.supp_contact_name)
),
w_line AS (
    SELECT l.* FROM kept_lines l
    WHERE l.src_seq NOT IN (SELECT src_seq FROM bad) AND l.order_parent_ref IN (SELECT order_ref FROM w_ord)
)
SELECT 'supplier_data' AS table_name, (SELECT count(*) FROM w_sup) AS rows_written
UNION ALL SELECT 'order_summary', (SELECT count(*) FROM w_ord)
UNION ALL SELECT 'order_line_details', (SELECT count(*) FROM w_line)
UNION ALL SELECT 'invoice_payment', (SELECT count(*) FROM w_line WHERE invoice_reference IS NOT NULL)""",
)

MIGRATE_STAGING_STREAM = MIGRATE_STAGING

# Row counts of a repeat load against the loaded tables.
MIGRATE_STAGING_INCREMENTAL = STAGING_PREPARED_CTES + """
, new_sup AS (
    SELECT * FROM kept_suppliers k WHERE NOT EXISTS (
        SELECT 1 FROM supplier_data s WHERE s.supplier_name IS NOT DISTINCT FROM k.supplier_name
                                        AND s.supp_contact_name IS NOT DISTINCT FROM k.supp_contact_name)
),
new_hdr AS (SELECT * FROM kept_headers k WHERE NOT EXISTS (SELECT 1 FROM order_summary o WHERE o.order_ref = k.order_ref)),
new_line AS (
    SELECT * FROM kept_lines k WHERE NOT EXISTS (
        SELECT 1 FROM order_line_details l WHERE l.order_ref IS NOT DISTINCT FROM k.order_ref
                                             AND l.order_description IS NOT DISTINCT FROM k.order_description
                                             AND l.order_line_amount IS NOT DISTINCT FROM k.line_amount)
),
parents AS (SELECT order_ref FROM kept_headers UNION SELECT order_ref FROM order_summary),
rules AS (
    SELECT src_seq FROM new_sup
     WHERE supp_email IS NULL OR supp_email NOT LIKE '%@%.%'
        OR supplier_name IS NULL OR supp_contact_name IS NULL OR supp_address IS NULL
        OR length(supplier_name) > 100 OR length(supp_contact_name) > 100 OR length(supp_address) > 200
        OR length(mobile_number) > 15 OR length(phone_number) > 15 OR length(supp_email) > 50
    UNION ALL
    SELECT src_seq FROM new_hdr
     WHERE order_date_value IS NULL OR order_total IS NULL OR order_status IS NULL
        OR order_status NOT IN ('Open', 'Closed') OR order_description IS NULL OR length(order_description) > 100
    UNION ALL
    SELECT src_seq FROM prep WHERE row_kind = 'line' AND line_amount IS NULL
    UNION ALL
    SELECT src_seq FROM new_line
     WHERE order_status IS NULL OR order_status NOT IN ('Received', 'Cancelled') OR order_description IS NULL
        OR length(order_description) > 100 OR length(order_ref) > 14
        OR order_parent_ref NOT IN (SELECT order_ref FROM parents WHERE order_ref IS NOT NULL)
        OR (invoice_reference IS NOT NULL AND (invoice_date_value IS NULL OR invoice_amount_value IS NULL
            OR invoice_status IS NULL OR invoice_status NOT IN ('Paid', 'Pending')
            OR length(invoice_reference) > 20 OR length(invoice_hold_reason) > 100 OR length(invoice_description) > 50))
),
bad AS (SELECT DISTINCT src_seq FROM rules),
w_sup AS (SELECT * FROM new_sup WHERE src_seq NOT IN (SELECT src_seq FROM bad)),
w_ord AS (
    SELECT h.* FROM new_hdr h
    WHERE h.src_seq NOT IN (SELECT src_seq FROM bad)
      AND (EXISTS (SELECT 1 FROM w_sup s WHERE s.supplier_name IS NOT DISTINCT FROM h.supplier_name
                                           AND s.supp_contact_name IS NOT DISTINCT FROM h.supp_contact_name)
           OR EXISTS (SELECT 1 FROM supplier_data s WHERE s.supplier_name IS NOT DISTINCT FROM h.supplier_name
                                                      AND s.supp_contact_name IS NOT DISTINCT FROM h.supp_contact_name))
),
w_line AS (
    SELECT l.* FROM new_line l
    WHERE l.src_seq NOT IN (SELECT src_seq FROM bad)
      AND (l.order_parent_ref IN (SELECT order_ref FROM w_ord)
           OR l.order_parent_ref IN (SELECT order_ref FROM order_summary WHERE order_ref IS NOT NULL))
)
SELECT 'supplier_data' AS table_name, (SELECT count(*) FROM w_sup) AS rows_added
UNION ALL SELECT 'order_summary', (SELECT count(*) FROM w_ord)
UNION ALL SELECT 'order_line_details', (SELECT count(*) FROM w_line)
UNION ALL SELECT 'invoice_payment', (SELECT count(*) FROM w_line WHERE invoice_reference IS NOT NULL)
"""

QUARANTINE_SUMMARY = STAGING_VIOLATIONS.replace(
    "SELECT DISTINCT src_seq, rule, order_ref FROM rules",
    """SELECT r.rule, p.supplier_name, p.supp_contact_name, count(DISTINCT r.src_seq) AS rows
FROM (SELECT DISTINCT src_seq, rule FROM rules) r JOIN prep p ON p.src_seq = r.src_seq
GROUP BY r.rule, p.supplier_name, p.supp_contact_name""",
)
