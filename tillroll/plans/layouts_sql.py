"""Plain SQL (DuckDB dialect) statements of the layout jobs in `layouts`."""

INVOICES_IN_RANGE_SQL = """
SELECT invoice_no, invoice_date FROM invoices
WHERE invoice_date BETWEEN TIMESTAMP '2010-01-01 00:00:00' AND TIMESTAMP '2010-01-31 00:00:00'
"""

LAYOUT_BY_DATE_SQL = """
SELECT invoice_no, invoice_date, customer_id, is_cancelled, strftime(invoice_date, '%Y-%m') AS invoice_month
FROM invoices
"""

LAYOUT_BY_CUSTOMER_SQL = "SELECT invoice_no, invoice_date, customer_id, is_cancelled FROM invoices"

LAYOUT_SCAN_REPORT_SQL = """
SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE strftime(invoice_date, '%Y-%m') = '2010-01') AS candidate_rows,
       count(*) FILTER (WHERE invoice_date BETWEEN TIMESTAMP '2010-01-01 00:00:00'
                                              AND TIMESTAMP '2010-01-31 00:00:00') AS matching_rows
FROM invoices
"""

WRITE_INVOICE_LAYOUTS_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS invoice_month, count(*) AS row_count FROM invoices GROUP BY 1
"""
