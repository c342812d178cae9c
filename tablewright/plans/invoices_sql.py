"""DuckDB reference SQL for the ``invoices`` plans that do not require strict JSON parsing."""

WITH_OPEN_ORDERS = """
    WITH open_entries AS (SELECT DISTINCT * FROM ledger_entries WHERE company_id = 'TF' AND unmatched),
    open_orders AS (
        SELECT order_number, count(*) AS n_entries, count(DISTINCT nullif(invoice_number, '')) AS n_invoices,
               first(coalesce(invoice_number, '') ORDER BY entry_id) AS first_invoice,
               last(coalesce(invoice_number, '') ORDER BY entry_id) AS last_invoice,
               min(entry_id) AS first_entry_id, min(posted_ts) AS oldest_posted_ts
        FROM open_entries WHERE order_number <> '' GROUP BY order_number)"""

_WITH_KEYS = rf"""{WITH_OPEN_ORDERS},
    typed AS (
        SELECT lookup_id,
               nullif(regexp_replace(order_number, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '') AS order_key
        FROM order_lookups)"""

CLEAN_KEYS = f"{_WITH_KEYS} SELECT *, order_key IS NOT NULL AS is_valid FROM typed"

INVOICE_LOOKUP = f"""{_WITH_KEYS}
    SELECT lookup_id, order_key, coalesce(first_invoice, '') AS invoice_number,
           CASE WHEN order_key IS NULL THEN 'rejected' WHEN first_invoice <> '' THEN 'found'
                ELSE 'not_found' END AS outcome
    FROM typed LEFT JOIN open_orders ON order_number = order_key"""

FILTER_OPEN_ITEMS = f"""{_WITH_KEYS}
    SELECT entry_id, order_number, invoice_number FROM open_entries SEMI JOIN typed ON order_number = order_key"""

RECONCILE_KEYS = f"""{_WITH_KEYS},
    requested AS (SELECT order_key, count(*) AS n_lookups FROM typed WHERE order_key IS NOT NULL GROUP BY ALL)
    SELECT order_key, n_lookups, coalesce(first_invoice <> '', false) AS found,
           coalesce(first_invoice, '') AS invoice_number,
           CASE WHEN first_invoice <> '' THEN 'found'
                WHEN n_entries > 0 THEN 'blank_invoice'
                WHEN order_key IN (SELECT order_number FROM ledger_entries WHERE company_id = 'TF') THEN 'not_open'
                WHEN order_key IN (SELECT order_number FROM ledger_entries) THEN 'other_company'
                ELSE 'unknown_order' END AS reason
    FROM requested LEFT JOIN open_orders ON order_number = order_key"""

AMBIGUOUS_ORDERS = f"""{WITH_OPEN_ORDERS}
    SELECT order_number, n_entries, n_invoices, first_invoice, last_invoice FROM open_orders WHERE n_invoices >= 2"""

UNREQUESTED_OPEN_ORDERS = f"""{_WITH_KEYS}
    SELECT order_number, n_entries, oldest_posted_ts,
           ((SELECT max(posted_ts)::DATE FROM ledger_entries) - oldest_posted_ts::DATE)::INT AS days_open
    FROM open_orders ANTI JOIN typed ON order_number = order_key"""
